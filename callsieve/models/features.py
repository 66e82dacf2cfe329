"""Shared feature expressions and the train/test split for call detail records."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, lit, log2, when

from callsieve.functions.times import elapsed_seconds
from callsieve.operators.customers import STANDARD_CALL_TYPES

UNKNOWN = "?"


def row_role(is_labelled: Column, split_date: date, unlabelled_role: str) -> Column:
    """Assign labelled rows to 'train' if ingested before ``split_date``, otherwise to 'test'.

    Unlabelled rows get ``unlabelled_role``.
    """
    return (
        when(~coalesce(is_labelled, lit(False)), unlabelled_role)
        .when(col("ingestion_date") < lit(split_date), "train")
        .otherwise("test")
    )


def standard_call_type() -> Column:
    """Return the call type if standard, otherwise ``UNKNOWN``. The raw field is free text of unbounded cardinality."""
    return when(
        col("call_type").isin(*STANDARD_CALL_TYPES), col("call_type")
    ).otherwise(UNKNOWN)


def zone() -> Column:
    """Classify a call as 'domestic', 'international' or ``UNKNOWN``."""
    is_international = col("is_international_call")
    return (
        when(is_international, "international")
        .when(~is_international, "domestic")
        .otherwise(UNKNOWN)
    )


def route() -> Column:
    """Return 'domestic' for domestic calls, otherwise the two-letter destination code (``UNKNOWN`` if invalid)."""
    destination = col("destination_country")
    country_code = when(destination.rlike(r"^[A-Z]{2}\z"), destination).otherwise(
        UNKNOWN
    )
    return when(~col("is_international_call"), "domestic").otherwise(country_code)


def effective_duration_seconds() -> Column:
    """Return the duration as a double, falling back to the elapsed time from start to end if non-negative."""
    elapsed = elapsed_seconds("call_start", "call_end")
    return coalesce("duration_seconds", when(elapsed >= 0, elapsed)).cast("double")


def log_bucket(value: Column, steps_per_doubling: int = 1) -> Column:
    """Return the zero-based log-scale bucket of a finite, non-negative value, or -1 for null."""
    return coalesce(floor(log2(value + 1) * steps_per_doubling), lit(-1)).cast("int")
