"""Data quality gate that quarantines entire batches if they are malformed or have too many invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, count, count_if, lit, when

from callsieve.operators.cleaning import is_discarded, is_incomplete
from callsieve.operators.joins import broadcast_join_by_file
from callsieve.operators.layouts import header_profile
from callsieve.plans import outputs
from callsieve.plans.batch import run_on_rows
from callsieve.schema import CRITICAL_FIELDS, RAW_SCHEMA
from callsieve.sinks.exports import publish_parquet
from callsieve.sources.files import Location, join_path
from callsieve.sources.landing import Delivery, read_delivery

ACCEPTED = "accepted"


def validate_batches(delivery: Delivery, max_invalid_ratio: float) -> DataFrame:
    """Return ``raw_rows``, ``faulty_rows`` (incomplete or with a negative duration) and ``verdict`` per batch.

    ``verdict`` is the first status that applies: 'empty', 'missing_columns', 'too_faulty' or 'accepted'.
    """
    counts_df = delivery.rows.groupBy("source_file").agg(
        count("*").alias("raw_rows"),
        count_if(is_incomplete() | is_discarded()).alias("faulty_rows"),
    )
    status = (
        when(col("raw_rows") == 0, "empty")
        .when(
            arrays_overlap("missing_columns", lit(list(CRITICAL_FIELDS))),
            "missing_columns",
        )
        .when(col("faulty_rows") / col("raw_rows") > max_invalid_ratio, "too_faulty")
        .otherwise(ACCEPTED)
    )
    stats_df = (
        header_profile(delivery.headers)
        .join(counts_df, "source_file", "left")
        .fillna(0)
    )
    return stats_df.select(
        "source_file", "raw_rows", "faulty_rows", status.alias("verdict")
    )


def publish_accepted(
    spark: SparkSession,
    input_path: Location,
    output_path: Location,
    max_invalid_ratio: float = 0.25,
) -> DataFrame:
    """Run the pipeline on accepted batches only and return every batch's status and ``published_rows``.

    The validation results and the raw rows of quarantined batches are written alongside the outputs.
    If no batch is accepted, the previous run's outputs are left in place.
    """
    delivery = read_delivery(spark, input_path)
    status_df = publish_parquet(
        validate_batches(delivery, max_invalid_ratio),
        join_path(output_path, outputs.BATCH_STATUS_PATH),
    )
    is_accepted = col("verdict") == ACCEPTED
    accepted_df, rejected_df = (
        status_df.where(condition).select("source_file")
        for condition in (is_accepted, ~is_accepted)
    )
    quarantined_df = broadcast_join_by_file(delivery.rows, rejected_df).select(
        *RAW_SCHEMA.names
    )
    publish_parquet(
        quarantined_df, join_path(output_path, outputs.QUARANTINED_BATCHES_PATH)
    )
    if accepted_df.isEmpty():
        return status_df.withColumn("published_rows", lit(0).cast("long"))

    headers_df = delivery.headers.join(accepted_df, "source_file")
    result = run_on_rows(
        broadcast_join_by_file(delivery.rows, accepted_df),
        output_path,
        headers=headers_df,
        input_path=input_path,
    )
    published_counts_df = result.silver_detail.groupBy("source_file").agg(
        count("*").alias("published_rows")
    )
    return status_df.join(published_counts_df, "source_file", "left").fillna(0)
