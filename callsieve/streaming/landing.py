"""Streaming ingestion from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callsieve.schema import RAW_SCHEMA
from callsieve.sinks.commits import AppendTable
from callsieve.sources.files import Location, join_path, literal, qualify_path
from callsieve.sources.heads import BatchFile
from callsieve.sources.landing import filter_batch_files, read_batches
from callsieve.streaming.runner import (
    Pace,
    BatchWriter,
    create_stream_reader,
    require_matching_checkpoint,
    start_stream,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_landing_stream(
    landing_dir: Location,
    table: AppendTable,
    write_batch: BatchWriter,
    base_dir: Location,
    config: Pace,
) -> StreamingQuery:
    """Pass the raw rows of new CSV batch files to ``write_batch``, with the semantics of ``start_stream``.

    The stream is only used for file discovery. The batch reader parses each file using its own
    header, so a new column layout can appear at any time. Files must arrive atomically (e.g. via
    a rename), and each file name is processed once.
    """
    spark = table.spark
    landing_path = qualify_path(spark, landing_dir)
    reader = (
        create_stream_reader(spark, config)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    # With a glob in the path, every listing would run one task for each file that has ever arrived.
    paths_df = reader.load(
        literal(landing_path), recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).select("path")

    def ingest_files(new_files_df: DataFrame, origin: str) -> None:
        # Spark lists duplicate files if a name in the micro-batch looks like a glob pattern.
        # config.max_files_per_batch bounds the number of distinct files collected.
        batch_files = sorted(
            map(
                BatchFile._make,
                filter_batch_files(new_files_df, landing_path).distinct().collect(),
            )
        )
        if batch_files:
            write_batch(read_batches(spark, batch_files).rows, origin)

    return start_stream(paths_df, table, ingest_files, base_dir, config)


class LandingStream:
    """Appends each new batch file in a landing directory to a raw table, exactly once."""

    def __init__(self, spark: SparkSession, base_dir: Location):
        self.spark = spark
        self.folder = base_dir
        self.table = AppendTable(spark, join_path(base_dir, "raw"), RAW_SCHEMA)

    def start(self, landing_dir: Location, config: Pace = Pace()) -> StreamingQuery:
        """Start ingesting CSV batch files from ``landing_dir``."""
        require_matching_checkpoint(self.table, self.folder)
        return start_landing_stream(
            landing_dir, self.table, self.table.commit, self.folder, config
        )

    def read(self) -> DataFrame:
        return self.table.read()
