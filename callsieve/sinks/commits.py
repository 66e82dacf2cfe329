"""Partitioned Parquet tables updated through atomic, numbered commits.

Data is stored under ``DAY/write=ID``, and a write becomes visible once an empty marker file in ``_log``
references it. A failed job therefore leaves the table unchanged, updates write only changed rows, and
reads list only the requested partitions. Data files are immutable. Concurrent writers are not supported.
"""

import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from callsieve.functions.transit import NO_PACKING, Packing
from callsieve.operators.joins import KeyFilter, null_safe_join
from callsieve.sources.files import (
    Location,
    join_path,
    find_paths,
    resolve_hadoop_path,
    total_bytes,
    write_text,
)
from callsieve.sources.tables import load_paths, create_local_dataframe
from callsieve.workspace import materialize

# Row-level change types. For an insert, the caller guarantees that the key is not already in the table.
INSERT = "insert"
UPSERT = "upsert"
DELETE = "delete"

# Partition values match the directory names: yyyy-MM-dd, or this for null dates. None selects all partitions.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PartitionDates = Collection[str] | None

# Columns that a commit computes after repartitioning by date, to keep them out of the shuffle.
DerivedColumns = dict[str, Column] | None

# Hex hashes make up most of a stored record. Zstandard halves their size, while Snappy cannot compress them.
COMPRESSION = "zstd"

# For files that only this library reads. Parquet v2 delta-encodes numbers and IDs.
PARQUET_WRITE_OPTIONS = {"compression": COMPRESSION, "parquet.writer.version": "v2"}


class DatePartitionSpec(NamedTuple):
    """A table's partition column name, its date expression, and how rows are packed for the shuffle."""

    name: str
    value: Column
    packing: Packing = NO_PACKING


class CommitEntry(NamedTuple):
    """Log entry for a committed write. A 'snapshot' supersedes all earlier writes in the partitions it has rows for."""

    number: int
    kind: str
    write: str
    origin: str


class AppendTable:
    """An append-only table backed by a commit log."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        schema: StructType,
        day: DatePartitionSpec | None = None,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.day = day
        self._stored_schema = schema
        self._own_writes: set[str] = set()

    def log(self) -> list[CommitEntry]:
        name_parts = (
            path.rpartition("/")[2].split(".")
            for path in find_paths(self.spark, self.folder, "_log/[0-9]*")
        )
        return sorted(CommitEntry(int(number), *rest) for number, *rest in name_parts)

    def is_new(self) -> bool:
        return not self.log()

    def next_number(self) -> int:
        return max((entry.number for entry in self.log()), default=-1) + 1

    def commit(
        self, df: DataFrame, origin: str = "load", derived: DerivedColumns = None
    ) -> CommitEntry:
        """Append ``df`` as the next commit. ``origin`` is a one-word source label recorded in the log."""
        return self.publish(
            CommitEntry(
                self.next_number(),
                "commit",
                self.stage(self._by_day(df, derived)),
                origin,
            )
        )

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` without repartitioning and return the write ID. Table reads ignore it until published."""
        write_id = uuid.uuid4().hex
        self._own_writes.add(write_id)
        partition_cols = ({self.day.name: self.day.value} if self.day else {}) | {
            "write": lit(write_id)
        }
        staged_df = df.select(*self._stored_schema.names).withColumns(partition_cols)
        staged_df.write.options(**PARQUET_WRITE_OPTIONS).partitionBy(
            *partition_cols
        ).parquet(self.folder, mode="append")
        return write_id

    def publish(self, entry: CommitEntry) -> CommitEntry:
        write_text(
            self.spark,
            join_path(self.folder, "_log/{:010d}.{}.{}.{}".format(*entry)),
            "",
        )
        return entry

    def read(self, dates: PartitionDates = None) -> DataFrame:
        """Read the committed rows, optionally limited to the given partition dates."""
        return self._read(list(chain(*self.live_folders(dates).values())))

    def read_write(self, write: str) -> DataFrame:
        """Read the rows stored under the given write ID."""
        return self._read(list(chain(*self.folders(write=write).values())))

    def folders(
        self, dates: PartitionDates = None, write: str = "*"
    ) -> dict[str, list[str]]:
        """List committed and uncommitted write directories, grouped by partition date."""
        date_glob = "*" if dates is None else "{" + ",".join(dates) + "}"
        pattern = (
            f"{self.day.name}={date_glob}/write={write}"
            if self.day
            else f"write={write}"
        )
        paths_by_date = defaultdict(list)
        for path in find_paths(self.spark, self.folder, pattern):
            paths_by_date[
                path.split("/")[-2].partition("=")[2] if self.day else NULL_PARTITION
            ].append(path)
        return paths_by_date

    def live_folders(
        self, dates: PartitionDates = None, through: int | None = None
    ) -> dict[str, list[str]]:
        """List each partition's latest snapshot and later commit directories, oldest first, up to commit ``through``."""
        entries = {
            entry.write: entry
            for entry in self.log()
            if through is None or entry.number <= through
        }
        live_paths = {}
        for date, paths in self.folders(dates).items():
            for entry, path in sorted(
                (entries[_parse_write_id(path)], path)
                for path in paths
                if _parse_write_id(path) in entries
            ):
                live_paths[date] = (
                    [path]
                    if entry.kind == "snapshot"
                    else [*live_paths.get(date, ()), path]
                )
        return live_paths

    def superseded_folders(self) -> list[str]:
        """List directories the current table version does not use: superseded by a snapshot or never committed."""
        return sorted(
            set(chain(*self.folders().values()))
            - set(chain(*self.live_folders().values()))
        )

    def release(self, paths: Sequence[str]) -> list[str]:
        """Delete the directories in ``paths`` that this instance wrote. Return the rest for their owner to delete."""
        for path in paths:
            if _parse_write_id(path) in self._own_writes:
                file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
                file_system.delete(hadoop_path, True)
        return [path for path in paths if _parse_write_id(path) not in self._own_writes]

    def _by_day(self, df: DataFrame, derived: DerivedColumns) -> DataFrame:
        """Rebalance by date so small partitions get one file and large ones span many tasks, then add ``derived``."""
        if self.day:
            partition_col, date_expr, packing = self.day
            df = packing.carry(
                df.withColumn(partition_col, date_expr),
                lambda packed_df: packed_df.hint("rebalance", partition_col),
            )
        return df.withColumns(derived) if derived else df

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], self._stored_schema)
        schema = StructType(list(self._stored_schema)).add("write", "string")
        reader = (
            self.spark.read.format("parquet")
            .schema(schema)
            .option("basePath", self.folder)
        )
        return load_paths(reader, paths).select(*self._stored_schema.names)


def _parse_write_id(path: str) -> str:
    return path.rpartition("/write=")[2]


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, supporting inserts, upserts and deletes.

    An upsert or delete must be in the same date partition as the row it targets. Reads merge each
    partition's base with its later commits (deltas). Once the deltas reach both a count and a relative
    size threshold, they are compacted into a snapshot, keeping reads fast with bounded write amplification.
    """

    SNAPSHOT_AFTER_COMMITS = 16
    SNAPSHOT_AFTER_SHARE = 0.25

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        schema: StructType,
        keys: Sequence[str],
        day: DatePartitionSpec | None = None,
    ):
        super().__init__(spark, folder, schema, day)
        self.keys = list(keys)
        self._stored_schema = (
            StructType(list(schema)).add("change", "string").add("commit", "long")
        )

    def commit(
        self, df: DataFrame, origin: str = "load", derived: DerivedColumns = None
    ) -> CommitEntry:
        """Apply ``df`` as the next commit. Rows are upserted unless a ``change`` column specifies otherwise."""
        entry = self._write_changes(df, self.next_number(), "commit", origin, derived)
        affected_partitions = self.live_folders(list(self.folders(write=entry.write)))
        if dates_to_compact := [
            date
            for date, paths in affected_partitions.items()
            if self._snapshot_is_due(*paths)
        ]:
            self._write_changes(
                self.read(dates_to_compact), entry.number, "snapshot", origin
            )
        return entry

    def read(
        self, dates: PartitionDates = None, through: int | None = None
    ) -> DataFrame:
        """Read the current table, or its state as of commit ``through``.

        A row is current until a later commit upserts or deletes its key. Those keys are materialized
        first so that Spark has accurate size statistics. Only rows that may match one are anti-joined,
        and the rest of the table is read without a shuffle.
        """
        live_paths = self.live_folders(dates, through).values()
        df = self._read(list(chain(*live_paths))).where(col("change") != DELETE)
        if delta_paths := [path for paths in live_paths for path in paths[1:]]:
            changes_df = self._read(delta_paths).where(col("change") != INSERT)
            changed_keys_df = materialize(
                changes_df.groupBy(*self.keys).agg(F.max("commit").alias("ended_by"))
            )
            key_filter = KeyFilter.of(changed_keys_df, self.keys)
            is_superseded = col("commit") < col("ended_by")
            current_df = null_safe_join(
                key_filter.candidates(df),
                changed_keys_df,
                self.keys,
                "left_anti",
                also=[is_superseded],
            )
            df = key_filter.others(df).unionByName(current_df)
        return df.select(*self.schema.names)

    def _write_changes(
        self,
        df: DataFrame,
        commit_number: int,
        kind: str,
        origin: str,
        derived: DerivedColumns = None,
    ) -> CommitEntry:
        change_type = col("change") if "change" in df.columns else lit(UPSERT)
        changes_df = df.withColumns(
            {"change": change_type, "commit": lit(commit_number).cast("long")}
        )
        return self.publish(
            CommitEntry(
                commit_number,
                kind,
                self.stage(self._by_day(changes_df, derived)),
                origin,
            )
        )

    def _snapshot_is_due(self, base_path: str, *delta_paths: str) -> bool:
        if len(delta_paths) < self.SNAPSHOT_AFTER_COMMITS:
            return False
        delta_bytes = sum(total_bytes(self.spark, path) for path in delta_paths)
        return delta_bytes >= self.SNAPSHOT_AFTER_SHARE * total_bytes(
            self.spark, base_path
        )
