"""Queries that write the output tables and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from callsieve.operators import quality
from callsieve.operators.customers import customer_aggregates, customer_totals
from callsieve.plans import outputs
from callsieve.plans.batch import run_on_rows
from callsieve.plans.validation import validate_outputs
from callsieve.queries.cleaning import silver_detail, cleaning_cte_sql
from callsieve.queries.customers import CUSTOMER_TOTALS_SQL
from callsieve.schema import CUSTOMER_AGGREGATE_SCHEMA, DETAIL_SCHEMA
from callsieve.sinks.exports import (
    publish_csv,
    publish_parquet,
    read_csv_copy,
    with_row_position,
)
from callsieve.sources.files import join_path
from callsieve.sources.tables import read_raw_calls
from callsieve.workspace import new_scratch_path


def export_detail_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detail table to CSV and read it back. The result matches ``SILVER_DETAIL_SQL``."""
    path = join_path(new_scratch_path(spark, "outputs"), outputs.DETAIL_CSV_PATH)
    publish_csv(silver_detail(spark, data_dir), path)
    return read_csv_copy(spark, path, DETAIL_SCHEMA)


def export_aggregates_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer totals to CSV sorted by customer ID and read them back with row positions."""
    path = join_path(new_scratch_path(spark, "outputs"), outputs.AGGREGATES_CSV_PATH)
    publish_csv(
        customer_totals(silver_detail(spark, data_dir)), path, order_by=["customer_id"]
    )
    return with_row_position(read_csv_copy(spark, path, CUSTOMER_AGGREGATE_SCHEMA))


EXPORT_AGGREGATES_CSV_SQL = f"""{cleaning_cte_sql()}
SELECT *, row_number() OVER (ORDER BY customer_id) AS row_position FROM ({CUSTOMER_TOTALS_SQL})
"""


def inspection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export up to 20 records per batch file to CSV for manual review and read them back."""
    sample_df = quality.inspection_sample(silver_detail(spark, data_dir))
    path = new_scratch_path(spark, "sample")
    publish_csv(sample_df, path)
    return read_csv_copy(spark, path, sample_df.schema)


INSPECTION_SAMPLE_SQL = f"""{cleaning_cte_sql()}
SELECT
    *, row_number() OVER (PARTITION BY source_file ORDER BY record_hash)::INTEGER AS sample_rank,
    count(*) OVER (PARTITION BY source_file) AS file_rows
FROM detail QUALIFY sample_rank <= 20
"""


def validate_written_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both Parquet tables, validate them against their schemas, and profile their columns."""
    output_dir = new_scratch_path(spark, "outputs")
    detail_df = publish_parquet(
        silver_detail(spark, data_dir), join_path(output_dir, outputs.DETAIL_PATH)
    )
    publish_parquet(
        customer_aggregates(detail_df), join_path(output_dir, outputs.AGGREGATES_PATH)
    )
    return validate_outputs(spark, output_dir)


VALIDATE_WRITTEN_OUTPUTS_SQL = f"""{cleaning_cte_sql()},
silver_detail AS (FROM detail), customer_aggregates AS ({CUSTOMER_TOTALS_SQL})
""" + " UNION ALL ".join(
    f"""
    SELECT
        '{table}' AS table_name, '{field.name}' AS column_name, {position} AS column_position,
        '{field.dataType.simpleString()}' AS data_type, {not field.nullable} AS is_required, count(*) AS row_count,
        count(*) - count({field.name}) AS null_count,
        CASE WHEN {position} = 1 THEN count(DISTINCT {field.name}) END AS distinct_keys
    FROM {table}"""
    for table, schema in (
        ("silver_detail", DETAIL_SCHEMA),
        ("customer_aggregates", CUSTOMER_AGGREGATE_SCHEMA),
    )
    for position, field in enumerate(schema, start=1)
)


def batch_rerun_replaces_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on the new delivery and then twice on the history, writing to the same output directory.

    Returns the written customer totals with each customer's row count in the written detail table.
    """
    output_dir = new_scratch_path(spark, "outputs")
    for table in ("new_calls", "raw_calls", "raw_calls"):
        raw_df = read_raw_calls(spark, data_dir, table)
        result = run_on_rows(
            raw_df, output_dir, input_path=join_path(data_dir, f"{table}.parquet")
        )
    detail_counts_df = result.silver_detail.groupBy("customer_id").agg(
        count("*").alias("detail_rows")
    )
    return result.customer_aggregates.join(
        detail_counts_df, "customer_id", "left"
    ).fillna(0, ["detail_rows"])


BATCH_RERUN_REPLACES_OUTPUTS_SQL = f"{cleaning_cte_sql()} SELECT *, total_calls AS detail_rows FROM ({CUSTOMER_TOTALS_SQL})"
