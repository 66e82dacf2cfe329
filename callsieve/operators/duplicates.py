"""Trace duplicate records to their source files and detect near-duplicates that deduplication misses.

Each report takes raw rows, scans them once, and merges duplicates before the first shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    lit,
    lower,
    nvl2,
    to_json,
    unhex,
    when,
    xxhash64,
)

from callsieve.functions.identity import record_hash
from callsieve.functions.numbers import finite_or_null
from callsieve.operators.cleaning import clean, normalize, valid_records
from callsieve.operators.components import connected_components
from callsieve.operators.joins import KeyFilter, salted_join
from callsieve.schema import RAW_SCHEMA, RECORD_FIELDS
from callsieve.workspace import materialize


def _count_shared_records(records: DataFrame, hash_col: Column) -> DataFrame:
    """Count ``shared_records`` per ``source_file`` and ``kept_file``, the file whose copy deduplication retains.

    Rows with a null ``hash_col`` never match another file. Each window partition has one row per
    file, regardless of the number of duplicates.
    """
    retained_file = F.min("source_file").over(Window.partitionBy("record"))
    return materialize(
        records.select(unhex(hash_col).alias("record"), "source_file")
        .distinct()
        .withColumn("kept_file", nvl2("record", retained_file, "source_file"))
        .groupBy("source_file", "kept_file")
        .agg(count("*").alias("shared_records"))
    )


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Summarize the occurrences, source files and raw text variants of each duplicated valid record.

    Variants are counted with ``dense_rank`` because a second distinct count would triple the shuffled
    rows. Each window partition has one row per file and variant, regardless of the number of duplicates.
    """
    with_variant_hash = raw.withColumn(
        "spelling", xxhash64(to_json(array(*RECORD_FIELDS)))
    )
    return (
        valid_records(with_variant_hash)
        .groupBy(unhex(record_hash()).alias("record_hash"), "source_file", "spelling")
        .agg(count("*").alias("copies"))
        .withColumn(
            "spelling_number",
            dense_rank().over(Window.partitionBy("record_hash").orderBy("spelling")),
        )
        .groupBy("record_hash")
        .agg(
            F.sum("copies").alias("copy_count"),
            count_distinct("source_file").alias("file_count"),
            F.min("source_file").alias("kept_file"),
            F.max("source_file").alias("last_file"),
            F.max("spelling_number").cast("long").alias("spelling_count"),
        )
        .where(col("copy_count") > 1)
        .withColumn("record_hash", lower(F.hex("record_hash")))
    )


def duplicate_file_pairs(raw: DataFrame) -> DataFrame:
    """Find files that duplicate records retained from other files. A ``shared_share`` near 1 indicates a renamed batch.

    Each file containing a record is paired only with that record's retained file, so the number of
    pairs grows linearly with the duplicates rather than quadratically.
    """
    pairs = _count_shared_records(valid_records(raw), record_hash())
    file_record_counts = pairs.groupBy("source_file").agg(
        F.sum("shared_records").alias("file_records")
    )
    return (
        pairs.where(col("source_file") != col("kept_file"))
        .join(file_record_counts, "source_file")
        .select(
            col("source_file").alias("repeating_file"),
            "kept_file",
            "shared_records",
            "file_records",
            (col("shared_records") / col("file_records")).alias("shared_share"),
        )
    )


def file_families(raw: DataFrame) -> DataFrame:
    """Group files that share records into connected components, each of which must be reprocessed as a unit.

    Records without a call ID create no edges, because unrelated files can share the all-blank record.
    """
    is_linkable = col("call_id").isNotNull() & (
        coalesce("duration_seconds", lit(0)) >= 0
    )
    edges = _count_shared_records(
        normalize(raw), when(is_linkable, record_hash())
    ).select("source_file", "kept_file")
    roots = connected_components(edges).withColumnRenamed("node", "source_file")
    members = materialize(
        edges.select("source_file")
        .distinct()
        .join(roots, "source_file", "left")
        .select("source_file", coalesce("root", "source_file").alias("family_id"))
    )
    component_sizes = members.groupBy("family_id").count()
    with_sizes = salted_join(
        members,
        component_sizes,
        ["family_id"],
        spread_by="source_file",
        counts=component_sizes,
    )
    return with_sizes.withColumnRenamed("count", "family_files")


def call_id_conflicts(raw: DataFrame) -> DataFrame:
    """Find call IDs shared by multiple detail records and list the fields that differ.

    A simple count first filters out most unique IDs. Distinct counts are aggregated separately
    from the field comparison, for which Spark would otherwise sort and shuffle three times the rows.
    """

    def has_conflict(field: str) -> Column:
        non_null_count = count(field)
        return (non_null_count > 0) & (
            (non_null_count < count("*")) | (F.min(field) != F.max(field))
        )

    differing_fields = array(
        *(
            when(has_conflict(field), field)
            for field in RECORD_FIELDS
            if field != "call_id"
        )
    )
    records = materialize(
        clean(raw).where(col("call_id").isNotNull()).select(*RAW_SCHEMA.names)
    )
    by_id = (
        KeyFilter.of_repeats([records], ["call_id"])
        .candidates(records)
        .groupBy("call_id")
    )
    diffs = by_id.agg(
        count("*").alias("record_count"),
        array_compact(differing_fields).alias("differing_columns"),
    )
    distinct_counts = by_id.agg(
        count_distinct("customer_id").alias("customer_count"),
        count_distinct("source_file").alias("file_count"),
    )
    conflicts = diffs.where(col("record_count") > 1).join(
        distinct_counts.hint("merge"), "call_id"
    )
    return conflicts.select(
        "call_id", "record_count", "customer_count", "file_count", "differing_columns"
    )


def redelivered_charges(raw: DataFrame) -> DataFrame:
    """Find calls that appear in the detail under multiple ingestion dates and compute the overcounted cost."""
    call_keys = [field for field in RECORD_FIELDS if field != "ingestion_date"]
    return (
        clean(raw)
        .where(col("call_id").isNotNull())
        .groupBy(*call_keys)
        .agg(
            F.min("record_hash").alias("record_hash"),
            count("*").alias("delivery_count"),
            F.min("ingestion_date").alias("first_ingestion_date"),
            F.max("ingestion_date").alias("last_ingestion_date"),
        )
        .where(col("delivery_count") > 1)
        .select(
            "record_hash",
            "call_id",
            "customer_id",
            "delivery_count",
            "first_ingestion_date",
            "last_ingestion_date",
            (finite_or_null(col("cost_usd")) * (col("delivery_count") - 1)).alias(
                "excess_cost"
            ),
        )
    )
