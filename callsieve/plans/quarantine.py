"""Track rejected records across deliveries until the same call arrives with a valid duration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl2, struct, when
from pyspark.sql.types import StructType

from callsieve.operators.cleaning import (
    is_discarded,
    normalize,
    parsed,
    with_record_hash,
)
from callsieve.operators.joins import KeyFilter, salted_join
from callsieve.operators.versions import CALL_KEY, latest_versions
from callsieve.plans.lookup import (
    call_day,
    day_partition_value,
    ingestion_day_partition,
    count_rows_per_day,
)
from callsieve.plans.stored_detail import AppendOnlyDetailTable
from callsieve.sinks.commits import INSERT, UPSERT, AppendTable, KeyedTable
from callsieve.sources.files import Location, join_path
from callsieve.workspace import run_concurrently, materialize

_QUARANTINE_SCHEMA = "record_hash string, source_file string, call_id string, call_start timestamp, status string, settled_by string"
_CALL_DAY_SCHEMA = "call_day string, ingestion_date date"


class QuarantineTable:
    """Detail table with a quarantine that tracks the ``status`` of records rejected for a negative duration.

    A record is 'settled' once a version with the same call ID and start time has a valid, non-null
    duration, whichever arrived first. ``settled_by`` is the hash of the latest such version. Until then
    the record is 'open', or 'unmatchable' if its ID or start time is null. Load order does not matter.

    A small index table maps call dates to ingestion dates, so a load scans only the relevant detail
    partitions for valid versions.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self.detail = AppendOnlyDetailTable(spark, join_path(folder, "detail"))
        self.call_days = AppendTable(
            spark, join_path(folder, "call_days"), StructType.fromDDL(_CALL_DAY_SCHEMA)
        )
        schema = StructType.fromDDL(_QUARANTINE_SCHEMA)
        self.table = KeyedTable(
            spark, join_path(folder, "entries"), schema, ["record_hash"], call_day()
        )

    def load(self, raw_df: DataFrame) -> None:
        """Load a delivery and re-evaluate the quarantine entries for its call dates. This is idempotent."""
        call_dates, _ = run_concurrently(
            raw_df.sparkSession,
            lambda: count_rows_per_day(normalize(raw_df), call_day()),
            lambda: self._load_detail(raw_df),
        )

        record = struct("source_file", *CALL_KEY)
        state = struct("source_file", *CALL_KEY, "settled_by")
        rejected_df = with_record_hash(normalize(raw_df.where(is_discarded()))).select(
            "record_hash", record.alias("copy")
        )
        entries_df = materialize(
            self.table.read(call_dates)
            .select("record_hash", record.alias("copy"), state.alias("stored"))
            .unionByName(rejected_df, allowMissingColumns=True)
            .groupBy("record_hash")
            .agg(F.min("copy").alias("copy"), F.max("stored").alias("stored"))
            .select("record_hash", "copy.*", "stored")
        )
        valid_versions_df = self._valid_versions(entries_df, list(call_dates)).select(
            *CALL_KEY, col("record_hash").alias("settled_by")
        )
        is_unmatchable = col("call_id").isNull() | col("call_start").isNull()
        status = (
            when(is_unmatchable, "unmatchable")
            .when(col("settled_by").isNull(), "open")
            .otherwise("settled")
        )
        self.table.commit(
            salted_join(
                entries_df, valid_versions_df, CALL_KEY, "left", spread_by="record_hash"
            )
            .where(~state.eqNullSafe(col("stored")))
            .withColumns(
                {"status": status, "change": nvl2("stored", lit(UPSERT), lit(INSERT))}
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _load_detail(self, raw_df: DataFrame) -> None:
        """Load the detail table and index the dates of all unindexed writes, including those of interrupted loads."""
        self.detail.load(raw_df)
        indexed_writes = {entry.origin for entry in self.call_days.log()}
        for write_id in (
            entry.write
            for entry in self.detail.log()
            if entry.write not in indexed_writes
        ):
            dates_df = self.detail.read_write(write_id).select(
                day_partition_value(call_day()).alias("call_day"), "ingestion_date"
            )
            self.call_days.commit(dates_df.distinct(), origin=write_id)

    def _valid_versions(
        self, entries_df: DataFrame, call_dates: list[str]
    ) -> DataFrame:
        """Return the latest version with a non-null duration for each quarantined call.

        The calls must start on ``call_dates``. The result may include Bloom filter false positives.
        """
        ingestion_dates = count_rows_per_day(
            self.call_days.read().where(col("call_day").isin(call_dates)),
            ingestion_day_partition(),
        )
        valid_df = self.detail.read(ingestion_dates).where(
            col("duration_seconds").isNotNull()
        )
        return latest_versions(KeyFilter.of(entries_df, CALL_KEY).candidates(valid_df))
