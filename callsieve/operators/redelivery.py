"""Changes to the call detail when batches are redelivered under the same file names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from callsieve.functions.identity import cost_from_key, record_hash, record_key
from callsieve.operators.cleaning import valid_records
from callsieve.operators.joins import broadcast_join_by_file


def distinct_source_files(raw: DataFrame) -> DataFrame:
    return raw.select("source_file").distinct()


def rerun_changes(raw: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the records that a rerun with ``delivery`` would add, remove or move in the call detail of ``raw``.

    A delivered file replaces the raw rows with the same file name. Neither detail table is built: each
    row is tagged with its source file for the runs it belongs to (old, new or both), and a single
    aggregation finds the file whose copy survives deduplication in each run.
    """
    source_file = col("source_file")
    replaced_files = distinct_source_files(delivery).withColumn("replaced", lit(True))
    existing_rows = broadcast_join_by_file(raw, replaced_files, "left").withColumns(
        {
            "old_source_file": source_file,
            "new_source_file": when(col("replaced").isNull(), source_file),
        }
    )
    all_rows = existing_rows.unionByName(
        delivery.withColumn("new_source_file", source_file), allowMissingColumns=True
    )
    dedup_key = record_key()
    old_file = col("old_source_file")
    new_file = col("new_source_file")
    return (
        valid_records(all_rows)
        .withColumns(dedup_key)
        .groupBy(*dedup_key)
        .agg(
            F.min(old_file).alias("old_source_file"),
            F.min(new_file).alias("new_source_file"),
        )
        .where(~old_file.eqNullSafe(new_file))
        .withColumn("cost_usd", cost_from_key())
        .select(
            record_hash().alias("record_hash"),
            when(old_file.isNull(), "added")
            .when(new_file.isNull(), "removed")
            .otherwise("moved")
            .alias("change_kind"),
            old_file,
            new_file,
        )
    )
