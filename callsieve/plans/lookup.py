"""Partition pruning and Bloom filter lookups that keep the cost of a load proportional to its input size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from callsieve.functions.times import utc_date
from callsieve.functions.transit import NO_PACKING, Packing, span_packing
from callsieve.operators.joins import FILTER_WORDS, KeyFilter, null_safe_join
from callsieve.sinks.commits import (
    PARQUET_WRITE_OPTIONS,
    INSERT,
    NULL_PARTITION,
    UPSERT,
    AppendTable,
    DatePartitionSpec,
    KeyedTable,
)
from callsieve.workspace import materialize

# With more keys than this, the Bloom filter would pass most stored rows and is not worth broadcasting.
MAX_BROADCAST_KEYS = 32 * FILTER_WORDS

# Building a filter shuffles up to one word per key, so it only pays off with multiple stored rows per key.
_MIN_ROWS_PER_KEY = 2


def record_packing() -> Packing:
    """Return a compact encoding of ``call_end``, which usually equals the start time plus the duration."""
    return span_packing("call_start", "call_end", "duration_seconds")


def ingestion_day_partition() -> DatePartitionSpec:
    """Partition by ingestion date. It is part of the record hash, so duplicates share a partition."""
    return DatePartitionSpec("ingestion_date", col("ingestion_date"), record_packing())


def call_day() -> DatePartitionSpec:
    """Partition by UTC start date. The start is part of the call key, so all versions share a partition."""
    return DatePartitionSpec("call_date", utc_date("call_start"))


def day_partition_value(partition_spec: DatePartitionSpec) -> Column:
    """Return a row's partition value as it appears in the directory name."""
    return coalesce(partition_spec.value.cast("string"), lit(NULL_PARTITION))


def count_rows_per_day(
    df: DataFrame, partition_spec: DatePartitionSpec
) -> dict[str, int]:
    """Count rows per date partition. Only one row per date is collected to the driver."""
    return dict(df.groupBy(day_partition_value(partition_spec)).count().collect())


def should_use_bloom_filter(incoming_count: int, stored_count: int) -> bool:
    """Return whether the shuffle savings of a Bloom filter on the incoming keys can outweigh its build cost."""
    return (
        incoming_count <= MAX_BROADCAST_KEYS
        and stored_count > _MIN_ROWS_PER_KEY * incoming_count
    )


def prune_for_join(
    incoming_df: DataFrame,
    table: AppendTable,
    keys: Sequence[Column | str] = ("record_hash",),
) -> tuple[DataFrame, DataFrame]:
    """Return the incoming rows and the stored rows that may match them on ``keys``.

    The join keys must determine a row's date partition. If the table is partitioned, only partitions
    present in the input are read. Stored rows are pruned during the scan by a bounded-size Bloom
    filter, which allows false positives. Incoming rows are materialized to scratch storage so that
    they are cleaned only once.
    """
    incoming_df, stored_df, lookup_count = _load_matching_partitions(incoming_df, table)
    if table.is_new() or lookup_count > MAX_BROADCAST_KEYS:
        return incoming_df, stored_df
    return incoming_df, KeyFilter.of(incoming_df, keys).candidates(stored_df)


def _load_matching_partitions(
    incoming_df: DataFrame, table: AppendTable, packing: Packing = NO_PACKING
) -> tuple[DataFrame, DataFrame, int]:
    """Return the materialized input, the stored rows in its partitions, and the number of rows to look up."""
    incoming_df = packing.carry(
        incoming_df, lambda packed_df: materialize(packed_df, **PARQUET_WRITE_OPTIONS)
    )
    if table.is_new():
        return incoming_df, table.read(), 0
    partition_counts = (
        count_rows_per_day(incoming_df, table.day)
        if table.day
        else {NULL_PARTITION: incoming_df.count()}
    )
    return incoming_df, table.read(partition_counts), sum(partition_counts.values())


def split_new_and_candidate_rows(
    incoming_df: DataFrame,
    table: AppendTable,
    keys: Sequence[Column | str],
    packing: Packing = NO_PACKING,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return incoming rows with definitely new, unique keys, the other incoming rows, and possible stored matches.

    Only the last two need to be shuffled and compared by key, and both may contain false positives.
    As in ``prune_for_join``, ``keys`` must determine a row's date partition. Incoming rows are encoded
    with ``packing`` and materialized to scratch storage.
    """
    incoming_df, stored_df, lookup_count = _load_matching_partitions(
        incoming_df, table, packing
    )
    pruned_df = (
        KeyFilter.of(incoming_df, keys).candidates(stored_df)
        if should_use_bloom_filter(lookup_count, stored_df.count())
        else stored_df
    )
    duplicate_filter = KeyFilter.of_repeats([incoming_df, pruned_df], keys)
    return (
        duplicate_filter.others(incoming_df),
        duplicate_filter.candidates(incoming_df),
        duplicate_filter.candidates(stored_df),
    )


def upsert_totals(
    table: KeyedTable, totals_df: DataFrame, origin: str = "load"
) -> None:
    """Add ``totals_df`` (one row per key) to the stored totals in a new commit, ignoring null amounts.

    New keys are committed as inserts, so later reads need not look for rows they supersede.
    """
    if table.log():
        totals_df, stored_df = prune_for_join(totals_df, table, table.keys)
        renames = {
            name: f"earlier_{name}"
            for name in table.schema.names
            if name not in table.keys
        }
        previous_df = stored_df.withColumnsRenamed(renames).withColumn(
            "change", lit(UPSERT)
        )
        sums = {
            name: coalesce(col(name) + col(previous_col), name, previous_col)
            for name, previous_col in renames.items()
        }
        totals_df = (
            null_safe_join(totals_df, previous_df, table.keys, "left")
            .withColumns(sums)
            .fillna({"change": INSERT})
        )
    table.commit(totals_df, origin)
