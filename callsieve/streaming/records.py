"""Streaming cleaning, deduplication and aggregation of raw rows.

Duplicates must be detected no matter how late they arrive, and late records must not be dropped, so
a watermark cannot bound the state of Spark's streaming deduplication. That operator also shuffles
all duplicates of a record to one task. Instead, each micro-batch is deduplicated by aggregation and
then compared with the detail table for the same dates, which keeps the executors stateless.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callsieve.plans.stored_detail import AppendOnlyDetailTable
from callsieve.plans.summaries import SummaryTable
from callsieve.sources.files import Location, join_path
from callsieve.streaming.landing import start_landing_stream
from callsieve.streaming.runner import Pace, start_stream, read_raw_calls_stream


class RecordStream:
    """Incrementally updates a detail table and any summary tables, such as ``CustomerTotals``.

    A summary added on a later start is backfilled from the existing records. The detail table may
    already contain data. Loads are idempotent, so losing the checkpoint does not create duplicates.
    """

    def __init__(
        self, spark: SparkSession, base_dir: Location, *summaries: SummaryTable
    ):
        self.spark = spark
        self.folder = base_dir
        self.summaries = summaries
        self.ledger = AppendOnlyDetailTable(spark, join_path(base_dir, "detail"))

    def start(self, raw_dir: Location, config: Pace = Pace()) -> StreamingQuery:
        """Start streaming raw rows from the Parquet files in ``raw_dir``."""
        self._update_summaries()
        return start_stream(
            read_raw_calls_stream(self.spark, raw_dir, config),
            self.ledger,
            self._store,
            self.folder,
            config,
        )

    def start_on_landing(
        self, landing_dir: Location, config: Pace = Pace()
    ) -> StreamingQuery:
        """Start ingesting CSV batch files from ``landing_dir``. An existing stream cannot switch sources."""
        self._update_summaries()
        return start_landing_stream(
            landing_dir, self.ledger, self._store, self.folder, config
        )

    def read(self) -> DataFrame:
        return self.ledger.read()

    def _store(self, raw_df: DataFrame, origin: str) -> None:
        self.ledger.load(raw_df, origin)
        self._update_summaries()

    def _update_summaries(self) -> None:
        for summary in self.summaries:
            summary.catch_up(self.ledger)
