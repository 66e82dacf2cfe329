"""Incremental loads of a new delivery into tables of historical data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from callsieve.operators.redelivery import rerun_changes
from callsieve.plans.call_versions import CallVersions
from callsieve.plans.maintenance import RetainedDetail
from callsieve.plans.quarantine import QuarantineTable
from callsieve.plans.stored_detail import (
    PartitionedDetailTable,
    AppendOnlyDetailTable,
    MergedDetailTable,
    ReplaceableDetailTable,
)
from callsieve.plans.summaries import CustomerTotals
from callsieve.queries.cleaning import detail_sql, cleaning_cte_sql
from callsieve.queries.customers import TOTALS_SQL
from callsieve.sources.tables import read_raw_calls
from callsieve.workspace import new_scratch_path

_HISTORY_SQL = detail_sql("FROM raw_calls")
_DELIVERY_SQL = detail_sql("FROM new_calls")
_RERUN_SQL = detail_sql(
    "FROM new_calls UNION ALL FROM raw_calls ANTI JOIN new_calls USING (source_file)"
)

# Existing records plus the new records from the delivery, flagged by "is_added".
_WITH_ADDED_SQL = f"""
WITH history AS {_HISTORY_SQL},
records AS (
    SELECT *, false AS is_added FROM history
    UNION ALL SELECT *, true FROM {_DELIVERY_SQL} ANTI JOIN history USING (record_hash)
)"""


def _read_history_and_delivery(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw_calls(spark, data_dir), read_raw_calls(spark, data_dir, "new_calls")


def merge_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table after merging the delivery twice. The second merge is a no-op."""
    history_df, delivery_df = _read_history_and_delivery(spark, data_dir)
    table = MergedDetailTable(spark, new_scratch_path(spark, "merged-detail"))
    for raw_df in (history_df, delivery_df, delivery_df):
        table.load(raw_df)
    return table.read()


MERGE_NEW_BATCHES_SQL = f"""
SELECT * EXCLUDE (turn) FROM (SELECT *, 1 AS turn FROM {_HISTORY_SQL} UNION ALL SELECT *, 2 FROM {_DELIVERY_SQL})
QUALIFY row_number() OVER (PARTITION BY record_hash ORDER BY source_file, turn) = 1
"""


def upsert_customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery twice and return the upserted customer totals with each row's load action."""
    history_df, delivery_df = _read_history_and_delivery(spark, data_dir)
    detail_table = AppendOnlyDetailTable(spark, new_scratch_path(spark, "ledger"))
    totals_table = CustomerTotals(spark, new_scratch_path(spark, "customer-totals"))
    for raw_df in (history_df, delivery_df, delivery_df):
        detail_table.load(raw_df)
        totals_table.catch_up(detail_table)
    return totals_table.read_with_changes(since=0)


UPSERT_CUSTOMER_AGGREGATES_SQL = f"""{_WITH_ADDED_SQL}
SELECT
    customer_id, {TOTALS_SQL}, count(*) FILTER (is_added) AS added_calls,
    CASE WHEN bool_and(is_added) THEN 'inserted' WHEN bool_or(is_added) THEN 'updated' ELSE 'unchanged' END
        AS load_action
FROM records WHERE customer_id IS NOT NULL GROUP BY 1
"""


def replace_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table after redelivered files replace previously loaded files of the same name."""
    table = ReplaceableDetailTable(spark, new_scratch_path(spark, "replaceable-detail"))
    for raw_df in _read_history_and_delivery(spark, data_dir):
        table.load(raw_df)
    return table.read()


REPLACE_REDELIVERED_FILES_SQL = f"FROM {_RERUN_SQL}"


def diff_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail records that a rerun with the delivery would add, remove or move to another source file."""
    return rerun_changes(*_read_history_and_delivery(spark, data_dir))


DIFF_BETWEEN_RUNS_SQL = f"""
SELECT
    record_hash,
    CASE WHEN a.source_file IS NULL THEN 'added' WHEN b.source_file IS NULL THEN 'removed' ELSE 'moved' END
        AS change_kind,
    a.source_file AS old_source_file, b.source_file AS new_source_file
FROM {_HISTORY_SQL} a FULL JOIN {_RERUN_SQL} b USING (record_hash)
WHERE a.source_file IS DISTINCT FROM b.source_file
"""


def upsert_latest_call_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history and then the delivery, and return the latest version of each call."""
    table = CallVersions(spark, new_scratch_path(spark, "call-versions"))
    for raw_df in _read_history_and_delivery(spark, data_dir):
        table.load(raw_df)
    return table.read()


UPSERT_LATEST_CALL_VERSION_SQL = f"""
SELECT call_id, call_start, record_hash, customer_id, duration_seconds, cost_usd, ingestion_date
FROM (SELECT *, 1 AS turn FROM {_HISTORY_SQL} UNION ALL SELECT *, 2 FROM {_DELIVERY_SQL})
WHERE call_id IS NOT NULL AND call_start IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY call_id, call_start ORDER BY ingestion_date DESC NULLS LAST, record_hash DESC, turn
) = 1
"""


def refresh_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery and return the existing, added and final row counts per ingestion date partition."""
    history_df, delivery_df = _read_history_and_delivery(spark, data_dir)
    table = PartitionedDetailTable(spark, new_scratch_path(spark, "dated-detail"))
    # Each stage is a snapshot: a DataFrame's file listing is fixed at creation, and loads only append files.
    stages = {
        "rows_before": table.load(history_df),
        "rows_added": table.load(delivery_df),
        "rows_after": table.read(),
    }
    before_df, added_df, after_df = (
        df.select("ingestion_date", lit(name).alias("stage"))
        for name, df in stages.items()
    )
    return (
        before_df.union(added_df)
        .union(after_df)
        .groupBy("ingestion_date")
        .agg(*(count_if(col("stage") == name).alias(name) for name in stages))
    )


REFRESH_DATE_PARTITIONS_SQL = f"""{_WITH_ADDED_SQL}
SELECT
    ingestion_date, count(*) FILTER (NOT is_added) AS rows_before, count(*) FILTER (is_added) AS rows_added,
    count(*) AS rows_after
FROM records GROUP BY 1
"""


def resolve_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined records from the history and delivery, and whether a valid call resolves each one."""
    history_df, delivery_df = _read_history_and_delivery(spark, data_dir)
    table = QuarantineTable(spark, new_scratch_path(spark, "quarantine"))
    for raw_df in (history_df, delivery_df, delivery_df):
        table.load(raw_df)
    return table.read()


SETTLE_QUARANTINE_SQL = f"""{cleaning_cte_sql("FROM raw_calls UNION ALL FROM new_calls")},
held AS (
    SELECT record_hash, source_file, call_id, call_start FROM typed WHERE duration_seconds < 0
    QUALIFY row_number() OVER (PARTITION BY record_hash ORDER BY source_file, call_id NULLS FIRST) = 1
),
settlers AS (
    SELECT call_id, call_start, record_hash AS settled_by FROM (FROM {_HISTORY_SQL} UNION ALL FROM {_DELIVERY_SQL})
    WHERE duration_seconds IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY call_id, call_start ORDER BY ingestion_date DESC NULLS LAST, record_hash DESC
    ) = 1
)
SELECT
    held.*,
    CASE WHEN call_id IS NULL OR call_start IS NULL THEN 'unmatchable' WHEN settled_by IS NULL THEN 'open'
        ELSE 'settled' END AS status,
    settled_by
FROM held LEFT JOIN settlers USING (call_id, call_start)
"""


def expire_old_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime customer totals after expiring February, loading the delivery and expiring one more week."""
    table = RetainedDetail(spark, new_scratch_path(spark, "retained-detail"))
    for raw_df, cutoff in zip(
        _read_history_and_delivery(spark, data_dir),
        (date(2024, 3, 1), date(2024, 3, 8)),
        strict=True,
    ):
        table.load(raw_df)
        table.expire(cutoff)
    return table.lifetime_totals()


EXPIRE_OLD_DETAIL_SQL = f"""{_WITH_ADDED_SQL}
SELECT customer_id, expired_calls, total_calls - expired_calls AS stored_calls, total_duration_minutes, total_cost
FROM (
    SELECT customer_id, count(*) FILTER (ingestion_date < '2024-03-08') AS expired_calls, {TOTALS_SQL}
    FROM records WHERE (is_added AND ingestion_date < '2024-03-01') IS NOT TRUE GROUP BY 1
)
"""
