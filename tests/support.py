"""Helpers for building small inputs and for comparing results."""

import contextlib
import io
import math
import os
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from callsieve.schema import RAW_SCHEMA, RECORD_FIELDS
from callsieve.sources.tables import create_local_dataframe

HEADER = ",".join(RECORD_FIELDS)

_DEFAULT_ROW = {
    "call_id": "K1",
    "customer_id": "A1",
    "call_start": "2024-03-01T10:00:00",
    "call_end": "2024-03-01T10:01:00",
    "duration_seconds": "60",
    "call_type": "VOICE",
    "origin_country": "DE",
    "destination_country": "FR",
    "cost_usd": "0.5",
    "ingestion_date": "2024-03-01",
    "source_file": "a.csv",
}


def data_folder(scale_factor: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


def make_call(**overrides: str | None) -> dict:
    """Return the default raw row with the given fields overridden."""
    return _DEFAULT_ROW | overrides


def make_csv_line(**overrides: str) -> str:
    row = make_call(**overrides)
    return ",".join(row[name] for name in RECORD_FIELDS)


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_local_dataframe(
        spark, ([row[name] for name in RAW_SCHEMA.names] for row in rows), RAW_SCHEMA
    )


def write_files(directory: Path, files: dict[str, str]) -> Path:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return directory


def _table_rows(table: pa.Table) -> list[tuple]:
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the session and system time zones."""
    return _table_rows(df.toArrow())


def collect_dicts(df: DataFrame) -> list[dict]:
    return [dict(zip(df.columns, row, strict=True)) for row in collect_rows(df)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-12
        )
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. NaN equals NaN."""

    def sort_key(row: tuple) -> tuple:
        floats = [repr(value + 0.0) for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run a query in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the DataFrame's columns and rows match the DuckDB result for ``sql``."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), _table_rows(expected))


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"]
        for row in df.select(spark_partition_id().alias("id"))
        .groupBy("id")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
