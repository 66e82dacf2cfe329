"""Validate the written outputs against their schemas and reconcile them with each other."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)
from pyspark.sql.types import StructType

from callsieve.plans import outputs
from callsieve.plans.report import read_report
from callsieve.schema import CUSTOMER_AGGREGATE_SCHEMA, DETAIL_SCHEMA
from callsieve.sinks.exports import read_csv_copy
from callsieve.sources.files import Location, join_path
from callsieve.sources.tables import create_local_dataframe, read_parquet
from callsieve.workspace import run_concurrently

_VALIDATION_RESULT_SCHEMA = (
    "table_name string, column_name string, column_position int, data_type string, is_required boolean,"
    " row_count bigint, null_count bigint, distinct_keys bigint"
)


class InvalidOutputError(ValueError):
    """Raised when an output table violates its declared schema or a data quality rule."""


def validate_schema(
    df: DataFrame, expected_schema: StructType, table_name: str
) -> None:
    """Raise unless the column names, types and order exactly match the expected schema."""
    expected = [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    if df.dtypes != expected:
        missing = [column for column in expected if column not in df.dtypes]
        extra = [column for column in df.dtypes if column not in expected]
        reason = (
            f"lacks {missing} and has {extra}"
            if missing or extra
            else "has its columns out of order"
        )
        raise InvalidOutputError(f"{table_name} {reason}")


def validate_outputs(spark: SparkSession, output_path: Location) -> DataFrame:
    """Validate both Parquet tables in an output directory and return a profile of each column.

    Raises ``InvalidOutputError`` for a missing, extra or mistyped column, a duplicate key, a null
    in a required column, a negative duration, or aggregates that do not match the detail table.
    """
    (detail_profiles, detail_stats), (aggregate_profiles, aggregate_stats) = (
        run_concurrently(
            spark,
            lambda: _check_table(
                "silver_detail",
                read_parquet(spark, join_path(output_path, outputs.DETAIL_PATH)),
                DETAIL_SCHEMA,
                count_if(col("duration_seconds") < 0).alias("negative"),
                count("customer_id").alias("calls"),
            ),
            lambda: _check_table(
                "customer_aggregates",
                read_parquet(spark, join_path(output_path, outputs.AGGREGATES_PATH)),
                CUSTOMER_AGGREGATE_SCHEMA,
                coalesce(F.sum("total_calls"), lit(0)).alias("calls"),
            ),
        )
    )
    if detail_stats.negative:
        raise InvalidOutputError(
            f"silver_detail has {detail_stats.negative} negative durations"
        )
    if aggregate_stats.calls != detail_stats.calls:
        raise InvalidOutputError(
            f"customer_aggregates counts {aggregate_stats.calls} calls, but {detail_stats.calls} detail rows have a customer"
        )
    return create_local_dataframe(
        spark, detail_profiles + aggregate_profiles, _VALIDATION_RESULT_SCHEMA
    )


def _check_table(
    table_name: str, df: DataFrame, schema: StructType, *agg_exprs: Column
) -> tuple[list[tuple], Row]:
    """Validate and profile a table, also computing ``agg_exprs``. The first column is the primary key."""
    validate_schema(df, schema, table_name)
    key = schema.names[0]
    # Count distinct keys separately so that only the key is shuffled, not a counter for every column.
    stats, distinct_keys = run_concurrently(
        df.sparkSession,
        df.agg(
            count("*").alias("rows"),
            array(*map(count, df.columns)).alias("filled"),
            *agg_exprs,
        ).first,
        df.select(key).dropna().distinct().count,
    )
    column_profiles = []
    for position, (field, non_null_count) in enumerate(
        zip(schema, stats.filled, strict=True), start=1
    ):
        null_count = stats.rows - non_null_count
        if null_count and not field.nullable:
            raise InvalidOutputError(
                f"{table_name} has {null_count} nulls in the required column {field.name}"
            )
        distinct_count = distinct_keys if field.name == key else None
        column_metadata = (
            field.name,
            position,
            field.dataType.simpleString(),
            not field.nullable,
        )
        column_profiles.append(
            (table_name, *column_metadata, stats.rows, null_count, distinct_count)
        )
    if distinct_keys != stats.rows:
        raise InvalidOutputError(
            f"{table_name} repeats its key {key} in {stats.rows - distinct_keys} rows"
        )
    return column_profiles, stats


def reconcile_outputs(spark: SparkSession, output_path: Location) -> DataFrame:
    """Return the row count, distinct key count and reported row count for each of the four output tables."""
    reported_counts = read_report(spark, join_path(output_path, outputs.REPORT_PATH))[
        "outputs"
    ]
    tables = (
        (outputs.DETAIL_PATH, read_parquet, DETAIL_SCHEMA, "silver_detail_rows"),
        (outputs.DETAIL_CSV_PATH, read_csv_copy, DETAIL_SCHEMA, "silver_detail_rows"),
        (
            outputs.AGGREGATES_PATH,
            read_parquet,
            CUSTOMER_AGGREGATE_SCHEMA,
            "customer_aggregate_rows",
        ),
        (
            outputs.AGGREGATES_CSV_PATH,
            read_csv_copy,
            CUSTOMER_AGGREGATE_SCHEMA,
            "customer_aggregate_rows",
        ),
    )
    count_dfs = (
        reader(spark, join_path(output_path, path), schema).agg(
            lit(path).alias("output_path"),
            count("*").alias("row_count"),
            count_distinct(schema.names[0]).alias("distinct_keys"),
            lit(reported_counts[metric_name]).cast("long").alias("reported_rows"),
        )
        for path, reader, schema, metric_name in tables
    )
    return reduce(DataFrame.union, count_dfs)
