"""UTC date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def utc_ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a timestamp, with second precision."""
    return timestamp_seconds((timestamp_ntz - _epoch()).cast("long"))


def timestamp_to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC, with second precision."""
    return _epoch() + unix_seconds(timestamp).cast("interval second")


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Count the whole periods of ``period_seconds`` between the Unix epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the UTC hour."""
    return timestamp_seconds(
        periods_since_epoch(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return pmod(periods_since_epoch(timestamp, SECONDS_PER_HOUR), 24)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)
