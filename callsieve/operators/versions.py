"""Calls with multiple versions in the call detail due to corrections or redeliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from callsieve.functions.identity import marker_bits
from callsieve.functions.totals import rounded_totals, usage_sums
from callsieve.operators.cleaning import clean
from callsieve.workspace import materialize

# Switches reuse call IDs, so the key also needs the start time to identify a call.
CALL_KEY = ("call_id", "call_start")
VERSION_COLUMNS = (
    *CALL_KEY,
    "record_hash",
    "customer_id",
    "duration_seconds",
    "cost_usd",
    "ingestion_date",
)


def latest_versions(records: DataFrame) -> DataFrame:
    """Return each call's latest record by ingestion date (null is oldest), breaking ties by the greatest hash.

    ``records`` must have ``record_hash`` and may contain duplicates. Among duplicates, this picks the
    same row that the call detail retains.
    """
    # Spark also applies the rank limit before the shuffle, so even a call with many versions shuffles few rows.
    newest_first = Window.partitionBy("call_start", "call_id").orderBy(
        desc("ingestion_date"), desc("record_hash"), "source_file", marker_bits()
    )
    return (
        records.dropna(subset=list(CALL_KEY))
        .withColumn("age", row_number().over(newest_first))
        .where(col("age") == 1)
        .select(*VERSION_COLUMNS)
    )


def superseded_usage(raw: DataFrame) -> DataFrame:
    """Sum the calls, minutes and finite costs of records superseded by a later version, per customer.

    The customer totals include every version of a call, so subtract this usage from them for billing.
    """
    versions = materialize(clean(raw).dropna(subset=list(CALL_KEY)))
    return (
        versions.join(latest_versions(versions), "record_hash", "left_anti")
        .where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*usage_sums(finite_costs_only=True))
        .select("customer_id", *rounded_totals())
    )
