"""Summary tables updated incrementally from an ``AppendOnlyDetailTable``, counting each record exactly once.

A summary has one commit per source table commit. After any interruption, ``catch_up`` applies
only the missing commits.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from callsieve.functions.times import utc_date
from callsieve.functions.totals import SUM_SCHEMA, rounded_totals
from callsieve.functions.transit import span_packing
from callsieve.operators.customers import customer_sums
from callsieve.operators.intervals import (
    merge_sessions,
    session_aggregates,
    partial_sessions,
    with_session_ids,
)
from callsieve.operators.joins import KeyFilter
from callsieve.operators.traffic import hourly_sums
from callsieve.plans.lookup import (
    upsert_totals,
    count_rows_per_day,
    should_use_bloom_filter,
)
from callsieve.plans.stored_detail import AppendOnlyDetailTable
from callsieve.sinks.commits import (
    DELETE,
    INSERT,
    NULL_PARTITION,
    DatePartitionSpec,
    KeyedTable,
)
from callsieve.sources.files import Location

# Spark sizes tasks by shuffle bytes, which is a poor estimate of the memory needed to sort packed rows.
PIECES_PER_TASK = 1_000_000


class SummaryTable(ABC):
    """Base class for keyed tables derived from an append-only detail table."""

    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: Location):
        self.table = KeyedTable(
            spark, folder, StructType.fromDDL(self.schema), self.keys, self._day()
        )

    def catch_up(self, source_table: AppendOnlyDetailTable) -> None:
        """Apply the source table's commits that this summary has not yet processed."""
        next_commit = self.table.next_number()
        pending_commits = [
            entry for entry in source_table.log() if entry.number >= next_commit
        ]
        if any(entry.kind == "snapshot" for entry in pending_commits):
            raise RuntimeError(
                f"{source_table.folder} was compacted before {self.table.folder} had seen all its commits"
            )
        for entry in pending_commits:
            self._apply(source_table.read_write(entry.write))

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _day() -> DatePartitionSpec | None:
        """Return the partition spec, if any. Override for summaries that grow with call volume."""
        return None

    @abstractmethod
    def _apply(self, new_df: DataFrame) -> None:
        """Commit the summary changes resulting from the new detail rows."""


class _RunningTotals(SummaryTable):
    """Running totals of calls, minutes and cost per key, stored unrounded so rounding errors do not accumulate."""

    @staticmethod
    @abstractmethod
    def _sums(detail_df: DataFrame) -> DataFrame:
        """Aggregate detail rows into ``usage_sums`` per key."""

    def _apply(self, new_df: DataFrame) -> None:
        upsert_totals(self.table, self._sums(new_df))

    def read(self) -> DataFrame:
        return self.table.read().select(*self.keys, *rounded_totals())


class CustomerTotals(_RunningTotals):
    """Total calls, minutes and cost per customer."""

    schema = f"customer_id string, {SUM_SCHEMA}"
    keys = ("customer_id",)
    _sums = staticmethod(customer_sums)

    def read_with_changes(self, since: int) -> DataFrame:
        """Return the totals with each customer's ``added_calls`` and ``load_action`` after commit ``since``."""
        previous_df = self.table.read(through=since).select(
            "customer_id", col("total_calls").alias("calls_before")
        )
        added_calls = col("total_calls") - coalesce("calls_before", lit(0))
        action = (
            when(col("calls_before").isNull(), "inserted")
            .when(added_calls > 0, "updated")
            .otherwise("unchanged")
        )
        joined_df = self.read().join(previous_df, "customer_id", "left")
        return joined_df.withColumns(
            {"added_calls": added_calls, "load_action": action}
        ).drop("calls_before")


class HourlyTraffic(_RunningTotals):
    """Calls, minutes and finite cost per UTC hour and call type. Late-arriving records update past hours."""

    schema = f"hour_start timestamp, call_type string, {SUM_SCHEMA}"
    keys = ("hour_start", "call_type")
    _sums = staticmethod(hourly_sums)


class CustomerSessions(SummaryTable):
    """Call sessions per customer. A late-arriving record that bridges sessions merges them into one."""

    schema = (
        "customer_id string, first_start timestamp, last_start timestamp,"
        " total_calls bigint, international_calls bigint"
    )
    keys = ("customer_id", "first_start")

    @staticmethod
    def _day() -> DatePartitionSpec:
        """Partition by session start date.

        The few sessions that extend past the next day go in the null partition, which is always read.
        """
        first_date = utc_date("first_start")
        last_date = utc_date("last_start")
        partition_date = when(datediff(last_date, first_date) <= 1, first_date)
        return DatePartitionSpec(
            "start_date", partition_date, span_packing("first_start", "last_start")
        )

    def _apply(self, new_df: DataFrame) -> None:
        partials_df = partial_sessions(new_df)
        call_count = new_df.count()
        if self.table.is_new():
            self.table.commit(
                merge_sessions(self._by_customer(partials_df, call_count))
            )
            return
        stored_df = self._near(new_df)
        session_count = stored_df.count()
        if should_use_bloom_filter(call_count, session_count):
            stored_df = KeyFilter.of(new_df, ["customer_id"]).candidates(stored_df)
        combined_df = stored_df.withColumn("is_new", lit(False)).unionByName(
            partials_df.withColumn("is_new", lit(True))
        )
        self.table.commit(
            self._changes(self._by_customer(combined_df, call_count + session_count))
        )

    def _near(self, new_df: DataFrame) -> DataFrame:
        """Read the stored sessions in the partitions that the new calls can affect."""
        # A call can merge with a session on an adjacent day, and that session may have started a day earlier.
        offsets_df = new_df.select(
            utc_date("call_start").alias("day"),
            explode(lit([-2, -1, 0, 1])).alias("offset"),
        )
        affected_dates = count_rows_per_day(
            offsets_df, DatePartitionSpec("reached", date_add("day", col("offset")))
        )
        return self.table.read([*affected_dates, NULL_PARTITION])

    def _by_customer(self, partials_df: DataFrame, max_rows: int) -> DataFrame:
        """Repartition by customer, sized for up to ``max_rows``, so all per-customer windows share one shuffle."""
        num_partitions = max(
            self.table.spark.sparkContext.defaultParallelism,
            max_rows // PIECES_PER_TASK + 1,
        )
        return self.table.day.packing.carry(
            partials_df,
            lambda packed_df: packed_df.repartition(num_partitions, "customer_id"),
        )

    @staticmethod
    def _changes(partials_df: DataFrame) -> DataFrame:
        """Return an insert for each merged session with new calls, and deletes for the stored sessions it replaces."""
        is_new = col("is_new")
        new_first_window = Window.partitionBy("customer_id", "session").orderBy(
            is_new.desc()
        )
        session_window = new_first_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        merged_session = struct(
            *(
                agg_expr.over(session_window).alias(name)
                for name, agg_expr in session_aggregates().items()
            )
        )
        window_columns = {
            "whole": merged_session,
            "has_new": F.max(is_new).over(session_window),
            "place": row_number().over(new_first_window),
        }
        session_columns = {
            name: when(is_new, col("whole")[name]).otherwise(col(name))
            for name in session_aggregates()
        }
        return (
            with_session_ids(partials_df)
            .withColumns(window_columns)
            .where(col("has_new") & (~is_new | (col("place") == 1)))
            .withColumns(
                session_columns | {"change": when(is_new, INSERT).otherwise(DELETE)}
            )
        )
