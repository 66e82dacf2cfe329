"""Incremental load strategies for the call detail table.

Every load takes raw rows and is idempotent: reloading the same delivery changes nothing.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl2, struct, when
from pyspark.sql.types import StructType

from callsieve.functions.identity import record_key
from callsieve.operators.cleaning import (
    clean,
    deduplicate,
    deduplicate_within_files,
    derived_columns,
    valid_records,
    with_derived_columns,
)
from callsieve.operators.joins import KeyFilter, broadcast_join_by_file
from callsieve.operators.redelivery import distinct_source_files
from callsieve.plans.lookup import (
    day_partition_value,
    ingestion_day_partition,
    record_packing,
    count_rows_per_day,
    split_new_and_candidate_rows,
)
from callsieve.schema import DETAIL_SCHEMA, RAW_SCHEMA
from callsieve.sinks.commits import (
    COMPRESSION,
    DELETE,
    INSERT,
    UPSERT,
    AppendTable,
    PartitionDates,
    KeyedTable,
)
from callsieve.sources.files import Location, join_path, exists
from callsieve.sources.tables import read_parquet
from callsieve.workspace import materialize

_FILE_DATE_COLUMNS = ("source_file", "ingestion_date")


def _record_keys() -> list[Column]:
    return list(record_key().values())


def _join_stored_records(
    raw_df: DataFrame, table: "AppendTable | DatedDetail"
) -> DataFrame:
    """Return deduplicated valid records without derived columns, with any existing copy's file in ``stored``.

    ``source_file`` is the minimum across the incoming and stored copies. The result may also include
    stored records that are absent from the input, each matched to itself.
    """
    valid_df = valid_records(raw_df).select(*RAW_SCHEMA.names)
    new_df, candidates_df, stored_df = split_new_and_candidate_rows(
        valid_df, table, _record_keys(), record_packing()
    )
    existing_df = stored_df.select(
        *RAW_SCHEMA.names, struct("source_file").alias("stored")
    )
    combined_df = candidates_df.unionByName(existing_df, allowMissingColumns=True)
    # Packing is lossless, so deduplicating packed records is equivalent to deduplicating the originals.
    deduplicated_df = record_packing().carry(
        combined_df,
        lambda packed_df: deduplicate(packed_df, F.min("stored").alias("stored")),
    )
    return deduplicated_df.unionByName(new_df, allowMissingColumns=True)


def _find_new_records(
    raw_df: DataFrame, table: "AppendTable | DatedDetail"
) -> DataFrame:
    """Return the deduplicated valid records that are not yet in the table, without derived columns."""
    return (
        _join_stored_records(raw_df, table).where(col("stored").isNull()).drop("stored")
    )


class MergedDetailTable:
    """Detail table maintained by upserts that always matches a full recompute over all deliveries.

    New records are inserted. An existing record is replaced only by a duplicate whose file name sorts earlier.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self.table = KeyedTable(
            spark, folder, DETAIL_SCHEMA, ["record_hash"], ingestion_day_partition()
        )

    def load(self, raw_df: DataFrame) -> None:
        """Merge raw rows into the table, writing only new or changed records."""
        stored = col("stored")
        change_type = when(stored.isNull(), INSERT).when(
            col("source_file") < stored["source_file"], UPSERT
        )
        changes_df = (
            _join_stored_records(raw_df, self.table)
            .withColumn("change", change_type)
            .dropna(subset="change")
        )
        self.table.commit(changes_df, derived=derived_columns())

    def read(self) -> DataFrame:
        return self.table.read()


class AppendOnlyDetailTable(AppendTable):
    """Append-only detail table that keeps the first loaded copy of each record.

    Each commit contains exactly the new records from its delivery, so summary tables that consume
    the commit log count every record once.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        super().__init__(spark, folder, DETAIL_SCHEMA, ingestion_day_partition())

    def load(self, raw_df: DataFrame, origin: str = "load") -> None:
        """Append the new records as the next commit."""
        self.commit(_find_new_records(raw_df, self), origin, derived_columns())


class ReplaceableDetailTable:
    """Detail table in which a redelivered file replaces the previous file with the same name.

    One row is stored per record and source file, and one row per record is flagged ``is_kept``. If that
    row is deleted, another file's copy is promoted without rereading the old input. A small index table
    maps files to ingestion dates, so a load reads only the partitions it can affect.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        schema = StructType(list(DETAIL_SCHEMA)).add("is_kept", "boolean")
        self.table = KeyedTable(
            spark,
            join_path(folder, "copies"),
            schema,
            ["record_hash", "source_file"],
            ingestion_day_partition(),
        )
        self.file_days = AppendTable(
            spark,
            join_path(folder, "file_days"),
            StructType([schema[n] for n in _FILE_DATE_COLUMNS]),
        )

    def load(self, raw_df: DataFrame) -> None:
        """Replace the stored rows of every source file in ``raw_df`` with its valid incoming records."""
        incoming_df = materialize(
            valid_records(raw_df).select(*RAW_SCHEMA.names), compression=COMPRESSION
        )
        # Extra index entries are harmless, so the index can be committed before the data.
        self.file_days.commit(incoming_df.select(*_FILE_DATE_COLUMNS).distinct())
        deleted_df, remaining_df = self._affected(raw_df, incoming_df)

        # Records with no duplicates are always kept, so they can skip the shuffle.
        duplicate_filter = KeyFilter.of_repeats(
            [incoming_df, remaining_df], _record_keys()
        )
        unique_df = duplicate_filter.others(incoming_df).withColumn(
            "is_kept", lit(True)
        )
        candidates_df = deduplicate_within_files(
            duplicate_filter.candidates(incoming_df)
        ).unionByName(remaining_df, allowMissingColumns=True)
        # Each window partition has one row per file, however many duplicates the record has.
        row_number = F.row_number().over(
            Window.partitionBy(*_record_keys()).orderBy("source_file")
        )
        changes_df = (
            candidates_df.withColumn("is_kept", row_number == 1)
            .where(~col("is_kept").eqNullSafe(col("was_kept")))
            .unionByName(unique_df, allowMissingColumns=True)
            .withColumn("change", nvl2("was_kept", lit(UPSERT), lit(INSERT)))
            .unionByName(
                deleted_df.withColumn("change", lit(DELETE)), allowMissingColumns=True
            )
        )
        self.table.commit(changes_df, derived=derived_columns())

    def read(self) -> DataFrame:
        return self.table.read().where("is_kept").drop("is_kept")

    def _affected(
        self, raw_df: DataFrame, incoming_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the redelivered files' stored rows, and other files' possible duplicates of added or deleted rows."""
        columns = (*RAW_SCHEMA.names, col("is_kept").alias("was_kept"))
        if self.table.is_new():
            empty_df = self.table.read().select(*columns)
            return empty_df, empty_df
        files_df = materialize(
            distinct_source_files(raw_df).withColumn("is_withdrawn", lit(True))
        )
        affected_dates = count_rows_per_day(
            self.file_days.read().join(files_df, "source_file", "left_semi"),
            ingestion_day_partition(),
        )
        stored_df = broadcast_join_by_file(
            self.table.read(affected_dates), files_df, "left"
        )
        deleted_df = stored_df.where("is_withdrawn").select(*columns)
        affected_filter = KeyFilter.of(
            incoming_df.unionByName(deleted_df.drop("was_kept")), _record_keys()
        )
        return deleted_df, affected_filter.candidates(
            stored_df.where(col("is_withdrawn").isNull()).select(*columns)
        )


class PartitionedDetailTable:
    """Plain Parquet table partitioned by ``ingestion_date``, compatible with any Parquet reader.

    A load appends files only to partitions with new records. If it fails partway through, rerunning
    it adds the missing records.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self.spark = spark
        self.folder = str(folder)
        self.day = ingestion_day_partition()

    def load(self, raw_df: DataFrame) -> DataFrame:
        """Append and return the records that are not yet stored."""
        if self.is_new():
            self._append(clean(raw_df))
            return self.read()
        new_df = materialize(
            with_derived_columns(_find_new_records(raw_df, self)).select(
                *DETAIL_SCHEMA.names
            )
        )
        self._append(new_df)
        return new_df

    def is_new(self) -> bool:
        return not exists(self.spark, self.folder)

    def read(self, partition_dates: PartitionDates = None) -> DataFrame:
        df = read_parquet(self.spark, self.folder, DETAIL_SCHEMA)
        return (
            df
            if partition_dates is None
            else df.where(day_partition_value(self.day).isin(list(partition_dates)))
        )

    def _append(self, detail_df: DataFrame) -> None:
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        # Recompute the derived columns afterwards, since the hash would dominate the shuffle size.
        rebalanced_df = with_derived_columns(
            detail_df.select(*RAW_SCHEMA.names).hint("rebalance", "ingestion_date")
        )
        rebalanced_df.select(*DETAIL_SCHEMA.names).write.partitionBy(
            "ingestion_date"
        ).parquet(self.folder, mode="append")
