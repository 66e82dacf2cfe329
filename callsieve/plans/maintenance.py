"""Detail table maintenance: small-file compaction and partition retention.

Both operations first make the old files obsolete in one atomic step, so they are safe to interrupt
and rerun. They then delete the obsolete files written by the same table instance. Directories from
earlier runs are never deleted here; they are returned for the storage owner to clean up.
"""

from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from callsieve.functions.totals import SUM_SCHEMA, rounded_totals, usage_sums
from callsieve.operators.cleaning import parsed, with_derived_columns
from callsieve.plans.lookup import upsert_totals, day_partition_value
from callsieve.plans.stored_detail import AppendOnlyDetailTable
from callsieve.schema import RAW_SCHEMA, RECORD_FIELDS
from callsieve.sinks.commits import NULL_PARTITION, CommitEntry, KeyedTable
from callsieve.sources.files import Location, join_path
from callsieve.sources.tables import load_paths, create_local_dataframe


@dataclass(frozen=True)
class CompactionResult:
    """The rewritten date partitions and the obsolete directories that remain in storage."""

    days: list[str]
    obsolete_folders: list[str]


def files_per_day(table: AppendOnlyDetailTable) -> DataFrame:
    """Return the number of ``files`` and total ``bytes`` per ``ingestion_date`` without opening any data files."""
    folders = list(chain(*table.live_folders().values()))
    listing_schema = "path string, modificationTime timestamp, length long, content binary, ingestion_date date, write string"
    reader = (
        table.spark.read.format("binaryFile")
        .schema(listing_schema)
        .option("basePath", table.folder)
    )
    files_df = (
        load_paths(reader, folders)
        if folders
        else create_local_dataframe(table.spark, [], listing_schema)
    )
    return files_df.groupBy("ingestion_date").agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    table: AppendOnlyDetailTable, target_bytes: int = 128 << 20
) -> CompactionResult:
    """Rewrite only the date partitions that have more files than needed at ``target_bytes`` per file.

    The new files are committed only after their records are verified against the originals. Summary
    tables must be caught up beforehand, since they consume the table commit by commit.
    """
    target_file_count = ceil(col("bytes") / target_bytes)
    partition_targets = dict(
        files_per_day(table)
        .where(col("files") > target_file_count)
        .select(day_partition_value(table.day), target_file_count)
        .collect()
    )
    if partition_targets:
        original_df = table.read(partition_targets)
        # Safe to broadcast: there is only one row per date.
        targets_df = broadcast(
            create_local_dataframe(
                table.spark, partition_targets.items(), "day string, files long"
            )
        )
        # Derived columns would double the shuffle size, so recompute them afterwards. The checksums cover them too.
        joined_df = original_df.select(*RAW_SCHEMA.names).join(
            targets_df, day_partition_value(table.day) == col("day")
        )
        repartitioned_df = joined_df.repartition(
            table.day.value, pmod(xxhash64(*RECORD_FIELDS), "files")
        )
        write_id = table.stage(with_derived_columns(repartitioned_df))
        if _checksums(table.read_write(write_id)) != _checksums(original_df):
            raise RuntimeError(
                f"The rewritten records of {table.folder} differ from the old ones, which stay in use"
            )
        table.publish(
            CommitEntry(table.next_number() - 1, "snapshot", write_id, "compaction")
        )
    return CompactionResult(
        sorted(partition_targets), table.release(table.superseded_folders())
    )


def _checksums(detail_df: DataFrame) -> set:
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")
    return set(
        detail_df.groupBy(col("ingestion_date").cast("string"))
        .agg(count("*"), F.sum(row_hash))
        .collect()
    )


class RetainedDetail:
    """Detail table that expires records before a cutoff date, keeping only their per-customer totals.

    The cutoff is stored in the same commit as those totals. Later loads reject records before the
    cutoff, since redeliveries could no longer be deduplicated. Records with no ingestion date never expire.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self.ledger = AppendOnlyDetailTable(spark, join_path(folder, "detail"))
        schema = StructType.fromDDL(f"customer_id string, {SUM_SCHEMA}")
        self.expired = KeyedTable(
            spark, join_path(folder, "expired_totals"), schema, ["customer_id"]
        )

    def cutoff(self) -> date:
        return max(
            (date.fromisoformat(entry.origin) for entry in self.expired.log()),
            default=date.min,
        )

    def load(self, raw_df: DataFrame) -> None:
        is_expired = parsed("ingestion_date") < lit(self.cutoff().isoformat()).cast(
            "date"
        )
        self.ledger.load(raw_df.where(~is_expired.eqNullSafe(True)))

    def expire(self, cutoff: date) -> list[str]:
        """Expire partitions before ``cutoff``, reading only those. Return the expired directories still in storage."""
        previous_cutoff = self.cutoff()
        if cutoff > previous_cutoff:
            expiring_df = self.ledger.read(
                self._days_before(cutoff) - self._days_before(previous_cutoff)
            )
            upsert_totals(
                self.expired,
                expiring_df.groupBy("customer_id").agg(*usage_sums()),
                cutoff.isoformat(),
            )
        return self.ledger.release(
            list(chain(*self.ledger.folders(self._days_before(self.cutoff())).values()))
        )

    def read(self) -> DataFrame:
        return self.ledger.read(
            self.ledger.folders().keys() - self._days_before(self.cutoff())
        )

    def lifetime_totals(self) -> DataFrame:
        """Return ``expired_calls``, ``stored_calls`` and their combined minutes and cost per customer.

        Null customer IDs form a single group.
        """
        total_calls, zero = col("total_calls"), lit(0)
        stored_df = self.read().groupBy("customer_id").agg(*usage_sums())
        combined_df = stored_df.withColumns(
            {"expired_calls": zero, "stored_calls": total_calls}
        ).unionByName(
            self.expired.read().withColumns(
                {"expired_calls": total_calls, "stored_calls": zero}
            )
        )
        totals_df = combined_df.groupBy("customer_id").agg(
            *(F.sum(name).alias(name) for name in combined_df.columns[1:])
        )
        return totals_df.select(
            "customer_id", "expired_calls", "stored_calls", *rounded_totals()
        ).drop("total_calls")

    def _days_before(self, cutoff: date) -> set[str]:
        return {
            day
            for day in self.ledger.folders()
            if day != NULL_PARTITION and day < cutoff.isoformat()
        }
