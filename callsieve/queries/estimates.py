"""Approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from callsieve.operators import sketches
from callsieve.queries.cleaning import silver_detail
from callsieve.sinks.exports import publish_parquet
from callsieve.sources.tables import read_raw_calls
from callsieve.workspace import new_scratch_path


def approx_quintile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration and cost quintiles within a small rank error, with exact tail counts for those bounds."""
    return sketches.approx_quintile_outliers(silver_detail(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct customer counts from stored daily sketches."""
    sketches_df = sketches.daily_customer_sketches(silver_detail(spark, data_dir))
    return sketches.active_customers(
        publish_parquet(sketches_df, new_scratch_path(spark, "customer-sketches"))
    )


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate rate per ingestion date without deduplicating."""
    return sketches.duplicate_load(read_raw_calls(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers that account for roughly 0.5% or more of the raw rows."""
    return sketches.heavy_customers(read_raw_calls(spark, data_dir))
