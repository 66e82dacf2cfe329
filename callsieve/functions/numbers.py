"""Predicates, rounding and string formatting for doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    format_string,
    isnan,
    lit,
    regexp_replace,
    replace,
    when,
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def is_comparable(value: Column) -> Column:
    """Check whether the value is orderable, meaning neither null nor NaN."""
    return value.isNotNull() & ~isnan(value)


def is_negative_zero(value: Column) -> Column:
    """Check whether the value is -0.0, which Spark compares and groups as 0.0. Never returns null."""
    return value.eqNullSafe(0.0) & (value.cast("string") == "-0.0")


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the exact binary value, as Python's ``round`` does: 3.125 to 3.12, 2.675 to 2.67.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead.
    """
    formatted = replace(format_number(finite_or_null(value), decimals), lit(","))
    return coalesce(formatted.cast("double"), value)


def double_text(value: Column) -> Column:
    """Format a double as its shortest round-trip string, such as ``2.0``, ``0.75`` or ``2.5E7``.

    This matches Spark's string cast, except that before Java 19 the cast emits extra digits for some
    very large and very small values (2.0E23 as 1.9999999999999998E23). Those are removed here so
    that hashes of the string are stable across Java versions.
    """
    magnitude = F.abs(value)
    has_exponent = magnitude.between(1e7, 1.7976931348623157e308) | (
        (magnitude > 0) & (magnitude < 1e-3)
    )
    candidates = [format_string(f"%.{decimals}E", value) for decimals in (14, 15, 16)]
    shortest = coalesce(
        *(when(text.try_cast("double") == value, text) for text in candidates)
    )
    normalized = regexp_replace(shortest, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
    return when(has_exponent, normalized).otherwise(value.cast("string"))
