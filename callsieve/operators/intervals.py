"""Interval analysis of calls: overlaps, peak concurrency and sessionization.

Overlaps and peaks use a sweep-line algorithm over start and end events. This avoids a self-join,
and the processing cost of a call is independent of its duration.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    pmod,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from callsieve.functions.times import elapsed_seconds, periods_since_epoch, utc_date
from callsieve.operators.running import running_totals

SESSION_GAP_SECONDS = 1_800

# Number of customer hash buckets. Bounds the data shuffled and collected to detect skew.
CUSTOMER_GROUPS = 4_096

# A hash bucket with more calls than this is considered hot.
BUSY_GROUP_CALLS = 50_000


def is_timed_voice_call() -> Column:
    """Check whether a record is a voice call that starts before it ends."""
    return (col("call_type") == "VOICE") & (col("call_start") < col("call_end"))


def _to_call_events(calls: DataFrame) -> DataFrame:
    """Unpivot each call into two events, with a timestamp ``at`` and ``starts`` and ``ends`` flags."""
    return calls.select(
        "*", F.expr("stack(2, call_start, 1, 0, call_end, 0, 1) AS (at, starts, ends)")
    )


def overlapping_calls(detail: DataFrame) -> DataFrame:
    """Return voice calls that overlap others by the same customer, with their overlap counts.

    Records with the same customer, start and end count as one call. Back-to-back calls do not overlap.
    A call's count is the number of other calls that start before its end, minus those that end by its start.
    """
    call_keys = ["customer_id", "call_start", "call_end"]
    calls = (
        detail.where(is_timed_voice_call() & col("customer_id").isNotNull())
        .select(*call_keys)
        .distinct()
    )
    # End events sort before start events with the same timestamp.
    sort_cols = ["at", "starts", "call_start", "call_end"]
    running_counts = running_totals(
        _to_call_events(calls), ["customer_id"], sort_cols, ["starts", "ends"]
    )
    contribution = when(col("ends") == 1, col("starts_so_far") - 1).otherwise(
        -col("ends_so_far")
    )
    return (
        running_counts.groupBy(*call_keys)
        .agg(F.sum(contribution).alias("overlap_count"))
        .where(col("overlap_count") > 0)
    )


def peak_concurrent_calls(detail: DataFrame) -> DataFrame:
    """Return peak voice call concurrency and when it was first reached, per origin country and UTC day.

    Days with no call starts are omitted. Events are aggregated per second, so a daily window has at
    most 86,400 rows. Calls carried over from earlier days add a constant offset that does not affect
    the time of the peak, so they are added afterwards from the daily aggregates.
    """
    calls = detail.where(is_timed_voice_call() & col("origin_country").isNotNull())
    events_per_second = (
        _to_call_events(calls)
        .groupBy("origin_country", "at")
        .agg(
            F.sum("starts").alias("starts"),
            F.sum(col("starts") - col("ends")).alias("change"),
        )
        .withColumn("call_date", utc_date("at"))
    )
    day_window = Window.partitionBy("origin_country", "call_date").orderBy("at")
    peak_candidate = struct("level", (-unix_seconds("at")).alias("earliness"), "at")
    daily_peaks = (
        events_per_second.withColumn("level", F.sum("change").over(day_window))
        .groupBy("origin_country", "call_date")
        .agg(
            F.sum("starts").alias("calls_started"),
            F.sum("change").alias("change"),
            F.max(when(col("starts") > 0, peak_candidate)).alias("peak"),
        )
    )
    carryover = F.sum("change").over(
        Window.partitionBy("origin_country").orderBy("call_date")
    ) - col("change")
    return daily_peaks.select(
        "origin_country",
        "call_date",
        "calls_started",
        (col("peak.level") + carryover).alias("peak_calls"),
        col("peak.at").alias("peak_at"),
    ).where(col("calls_started") > 0)


def partial_sessions(
    detail: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return partial sessions: one per call, or one per ``gap_seconds`` tumbling window for customers in hot buckets.

    Calls in one window always share a session, so rows per customer are bounded by ``BUSY_GROUP_CALLS``
    or by the number of windows. Other customers rarely call twice in a window, so they skip this shuffle.
    """
    calls = detail.where(
        col("customer_id").isNotNull() & col("call_start").isNotNull()
    ).select(
        "customer_id",
        col("call_start").alias("first_start"),
        col("call_start").alias("last_start"),
        lit(1).cast("long").alias("total_calls"),
        col("is_international_call")
        .eqNullSafe(True)
        .cast("long")
        .alias("international_calls"),
    )
    bucket = pmod(xxhash64("customer_id"), CUSTOMER_GROUPS)
    hot_buckets = [
        row[0]
        for row in calls.groupBy(bucket)
        .count()
        .where(col("count") > BUSY_GROUP_CALLS)
        .collect()
    ]
    preaggregated = (
        calls.where(bucket.isin(hot_buckets))
        .groupBy(
            "customer_id", periods_since_epoch("first_start", gap_seconds).alias("slot")
        )
        .agg(*(expr.alias(name) for name, expr in session_aggregates().items()))
    )
    return calls.where(~bucket.isin(hot_buckets)).unionByName(
        preaggregated.drop("slot")
    )


def with_session_ids(
    partials: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Add a ``session`` column that numbers each customer's sessions.

    Partial or previously merged sessions share an ID if they overlap or are at most ``gap_seconds`` apart.
    """
    window = Window.partitionBy("customer_id").orderBy("first_start", "last_start")
    latest_prior_start = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = elapsed_seconds(latest_prior_start, "first_start") > gap_seconds
    flagged = partials.withColumn("opens_session", is_new_session)
    return flagged.withColumn("session", count_if("opens_session").over(window)).drop(
        "opens_session"
    )


def session_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions used to merge partial sessions."""
    return {
        "first_start": F.min("first_start"),
        "last_start": F.max("last_start"),
        "total_calls": F.sum("total_calls"),
        "international_calls": F.sum("international_calls"),
    }


def merge_sessions(
    partials: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge partial sessions into one row per customer and session."""
    aggregates = (expr.alias(name) for name, expr in session_aggregates().items())
    return (
        with_session_ids(partials, gap_seconds)
        .groupBy("customer_id", "session")
        .agg(*aggregates)
        .drop("session")
    )
