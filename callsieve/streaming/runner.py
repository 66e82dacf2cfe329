"""Shared file source and query startup helpers for streaming jobs."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from callsieve.schema import RAW_SCHEMA
from callsieve.sinks.commits import AppendTable
from callsieve.sources.files import Location, join_path, exists, literal, read_text

_ENCODED_PATTERN_CHARACTER = r"%(5B|5D|7B|7D|3F|5C)|\*"

# Writes a micro-batch as a single commit tagged with the given origin.
BatchWriter = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Pace:
    """Stream settings: trigger every ``interval`` or, if it is unset, process the available data and stop.

    Spark tracks the names of files within ``max_file_age`` of the newest file and ignores older ones.
    The default effectively disables this limit; streams with millions of files should lower it.
    """

    interval: str | None = None
    max_files_per_batch: int = 10_000
    max_file_age: str = "36500d"


def create_stream_reader(spark: SparkSession, config: Pace) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=config.max_files_per_batch, maxFileAge=config.max_file_age
    )


def read_raw_calls_stream(
    spark: SparkSession, raw_dir: Location, config: Pace
) -> DataFrame:
    """Return a streaming DataFrame of raw rows from the Parquet files in ``raw_dir``.

    Spark's file source reads a micro-batch's files more than once if any of their paths looks like
    a glob pattern. The query fails on such a path rather than producing incorrect counts.
    """
    raw_df = (
        create_stream_reader(spark, config).schema(RAW_SCHEMA).parquet(literal(raw_dir))
    )
    path = col("_metadata.file_path")
    error_message = concat(
        lit("A streamed file must not have any of []{}*?\\ in its path: "), path
    )
    return raw_df.where(
        assert_true(~path.rlike(_ENCODED_PATTERN_CHARACTER), error_message).isNull()
    )


def start_stream(
    stream_df: DataFrame,
    table: AppendTable,
    write_batch: BatchWriter,
    base_dir: Location,
    config: Pace,
) -> StreamingQuery:
    """Commit each micro-batch to ``table`` once via ``write_batch``, resuming from the checkpoint in ``base_dir``.

    A commit's origin combines the stream ID and the batch ID. A micro-batch is skipped as a replay
    only if that exact origin is already in the table's commit log.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        origin = f"{_read_stream_id(table.spark, base_dir)}-{batch_id}"
        if all(entry.origin != origin for entry in table.log()):
            write_batch(batch_df, origin)

    writer = stream_df.writeStream.foreachBatch(write_if_uncommitted)
    writer = (
        writer.trigger(processingTime=config.interval)
        if config.interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", join_path(base_dir, "progress")).start()


def require_matching_checkpoint(table: AppendTable, base_dir: Location) -> None:
    """Raise if ``table`` was written under a different checkpoint, to protect non-idempotent sinks from reprocessing."""
    stream_id = _read_stream_id(table.spark, base_dir)
    if any(
        entry.origin.startswith("stream-")
        and entry.origin.rpartition("-")[0] != stream_id
        for entry in table.log()
    ):
        raise RuntimeError(
            f"The stream that filled {table.folder} has lost its progress, and would store its input again. "
            f"Restore {join_path(base_dir, 'progress')}, or start anew in an empty folder."
        )


def _read_stream_id(spark: SparkSession, base_dir: Location) -> str | None:
    """Return the checkpoint's stream ID, which is stable across restarts, or None if there is no checkpoint."""
    metadata_path = join_path(base_dir, "progress/metadata")
    return (
        f"stream-{json.loads(read_text(spark, metadata_path))['id']}"
        if exists(spark, metadata_path)
        else None
    )
