"""Build the JSON data quality report for a run.

Only the reported data is collected to the driver: a fixed number of metrics and one entry per batch file.
"""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from callsieve.operators.layouts import header_profile
from callsieve.operators.quality import BLANK_COUNTS, quality_counts_by_file
from callsieve.operators.quantiles import QUINTILES, TAIL_COUNTS
from callsieve.plans import outputs
from callsieve.sources.files import Location, exists, read_text, write_text
from callsieve.sources.tables import create_local_dataframe

# Static report metadata.
OUTLIER_METHOD = "a value is an outlier candidate if it lies outside the closed range from p20 to p80"
IDEMPOTENCY = {
    "strategy": "canonical_sha256_record_hash",
    "key_column": "record_hash",
    "write_mode": "overwrite",
}
OUTPUT_PATHS = {
    "silver_detail_path": outputs.DETAIL_PATH,
    "customer_aggregate_path": outputs.AGGREGATES_PATH,
    "silver_detail_csv_path": outputs.DETAIL_CSV_PATH,
    "customer_aggregate_csv_path": outputs.AGGREGATES_CSV_PATH,
}


def count_input(raw_df: DataFrame, headers_df: DataFrame | None = None) -> list[Row]:
    """Return the raw-row quality counts for each batch file, plus its header ``profile`` if read from CSV."""
    counts_df = quality_counts_by_file(raw_df)
    if headers_df is None:
        return counts_df.collect()
    profile = struct("columns", "unexpected_columns", "missing_columns").alias(
        "profile"
    )
    return (
        header_profile(headers_df)
        .select("source_file", profile)
        .join(counts_df, "source_file", "full")
        .fillna(0)
        .collect()
    )


def count_output(detail_df: DataFrame, aggregates_df: DataFrame) -> Row:
    """Count the detail ``records``, the ``customers`` in the aggregates, and the records ``attributed`` to them."""
    calls_df = detail_df.select(lit(None).alias("calls")).union(
        aggregates_df.select("total_calls")
    )
    return calls_df.agg(
        count_if(col("calls").isNull()).alias("records"),
        F.count("calls").alias("customers"),
        coalesce(F.sum("calls"), lit(0)).alias("attributed"),
    ).first()


def build_report(
    file_stats: list[Row],
    output_counts: Row,
    outliers: list[Row],
    input_path: Location = "",
) -> dict:
    """Build the report from the results of ``count_input``, ``count_output`` and ``quintile_outliers``."""
    raw_count, discarded_count = (
        sum(stats[name] for stats in file_stats)
        for name in ("raw_rows", "negative_duration")
    )
    null_counts = {
        field: sum(stats[name] for stats in file_stats)
        for field, name in BLANK_COUNTS.items()
    }
    input_summary = {
        "path": str(input_path),
        "files": {
            stats.source_file: stats.profile.asDict()
            for stats in file_stats
            if "profile" in stats
        },
        "records_by_file": {
            stats.source_file: stats.raw_rows for stats in file_stats if stats.raw_rows
        },
    }
    checks = {
        "raw_record_count": raw_count,
        "duplicates_removed": raw_count - discarded_count - output_counts.records,
        "customer_id_nulls_in_silver": output_counts.records - output_counts.attributed,
        "critical_nulls": {
            field: {
                "null_count": count,
                "null_percentage": round(count / max(raw_count, 1) * 100, 2),
            }
            for field, count in null_counts.items()
        },
        "discarded_records": {
            "negative_duration": discarded_count,
            "total": discarded_count,
        },
        "quintile_outlier_candidates": {
            row.column_name: _outlier_entry(row) for row in outliers
        },
    }
    output_summary = OUTPUT_PATHS | {
        "silver_detail_rows": output_counts.records,
        "customer_aggregate_input_rows": output_counts.attributed,
        "customer_aggregate_rows": output_counts.customers,
    }
    return {
        "input": input_summary,
        "quality_checks": checks,
        "outputs": output_summary,
        "idempotency": dict(IDEMPOTENCY),
    }


def _outlier_entry(row: Row) -> dict:
    entry = {"quintiles": {name: row[name] for name in QUINTILES}} | {
        name: row[name] for name in TAIL_COUNTS
    }
    return entry if row.p20 is None else entry | {"method": OUTLIER_METHOD}


def render_report(report: dict) -> str:
    """Serialize the report as JSON with sorted keys."""
    return json.dumps(report, indent=2, sort_keys=True) + "\n"


def write_report(spark: SparkSession, report: dict, path: Location) -> None:
    write_text(spark, path, render_report(report))


def invalidate_report(spark: SparkSession, path: Location) -> None:
    """Overwrite any existing report with an in-progress marker, so stale metrics are not attributed to newer tables."""
    if exists(spark, path):
        write_report(
            spark,
            {"status": "a run has begun to replace the outputs and has not finished"},
            path,
        )


def read_report(spark: SparkSession, path: Location) -> dict:
    return json.loads(read_text(spark, path))


def flatten_report_metrics(spark: SparkSession, report: dict) -> DataFrame:
    """Flatten the report's numeric and null values into (``path``, ``value``) rows for a metrics store."""

    def iter_metrics(section: dict, prefix: str) -> Iterator[tuple[str, float | None]]:
        for key, value in section.items():
            if isinstance(value, dict):
                yield from iter_metrics(value, f"{prefix}{key}/")
            elif not isinstance(value, str | list):
                yield prefix + key, None if value is None else float(value)

    return create_local_dataframe(
        spark, iter_metrics(report, ""), "path string, value double"
    )
