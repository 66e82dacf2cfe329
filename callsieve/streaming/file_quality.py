"""Streaming data quality metrics per batch file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callsieve.operators.quality import blank_counts, quality_counts_by_file
from callsieve.plans.lookup import upsert_totals
from callsieve.schema import RAW_SCHEMA
from callsieve.sinks.commits import KeyedTable
from callsieve.sources.files import Location, join_path
from callsieve.sources.tables import create_local_dataframe
from callsieve.streaming.runner import (
    Pace,
    require_matching_checkpoint,
    start_stream,
    read_raw_calls_stream,
)


class FileQualityStream:
    """Counts each file's rows, negative durations and blank critical fields while its rows arrive.

    Each micro-batch's counts are added to the stored ones. A streaming aggregation would keep a
    second copy of them for good, and write state files for every shuffle partition each time.
    """

    def __init__(self, spark: SparkSession, base_dir: Location):
        self.spark = spark
        self.folder = base_dir
        schema = quality_counts_by_file(
            create_local_dataframe(spark, [], RAW_SCHEMA)
        ).schema
        self.table = KeyedTable(
            spark, join_path(base_dir, "counts"), schema, ["source_file"]
        )

    def start(self, raw_dir: Location, config: Pace = Pace()) -> StreamingQuery:
        """Start streaming raw rows from the Parquet files in ``raw_dir``."""
        require_matching_checkpoint(self.table, self.folder)
        return start_stream(
            read_raw_calls_stream(self.spark, raw_dir, config),
            self.table,
            self._store,
            self.folder,
            config,
        )

    def read(self) -> DataFrame:
        """Return the quality counts, with one row per source file and critical field."""
        counts_df = blank_counts(
            self.table.read(), "source_file", "raw_rows", "negative_duration"
        )
        return counts_df.select(
            "source_file", "column_name", "null_count", "raw_rows", "negative_duration"
        )

    def _store(self, raw_df: DataFrame, origin: str) -> None:
        upsert_totals(self.table, quality_counts_by_file(raw_df), origin)
