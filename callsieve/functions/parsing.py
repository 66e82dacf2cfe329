"""Permissive parsers for raw strings: malformed values become null regardless of ANSI mode.

``try_cast`` throws and catches an exception for each malformed value, which is much slower than a regex
match. Values are therefore matched first, so files full of blanks or decimal commas parse just as fast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    trim,
    upper,
    when,
)

from callsieve.functions.times import utc_ntz_to_timestamp

# The only accepted date and timestamp formats: yyyy-MM-dd and yyyy-MM-ddTHH:mm:ss.
DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"

# Accepted integer formats: the common case and a more permissive fallback.
INTEGER_PATTERN = r"^-?\d++\z"
DECIMAL_PATTERN = r"^\s*(?<sign>[+-]?)(?=[\d.])(?<whole>\d*)(?:\.\d*)?\s*\z"

# Characters allowed in a double. Spark's cast alone would also accept surrounding control characters.
FLOAT_CHARS_PATTERN = r"^\s*+[\w.+-]++\s*+\z"


def blank_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (not tabs), returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces. Never returns null."""
    return coalesce(trim(text) == "", lit(True))


def parse_code(text: Column | str) -> Column:
    """Trim and uppercase a code, such as a call type or country."""
    return upper(blank_to_null(text))


def parse_timestamp(text: Column | str) -> Column:
    """Parse a valid timestamp in strict yyyy-MM-ddTHH:mm:ss format as UTC."""
    value = trim(text)
    return when(
        value.rlike(TIMESTAMP_PATTERN),
        utc_ntz_to_timestamp(value.try_cast("timestamp_ntz")),
    )


def parse_date(text: Column | str) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    value = trim(text)
    return when(value.rlike(DATE_PATTERN), value.try_cast("date"))


def parse_whole_number(text: Column | str) -> Column:
    """Parse a 64-bit integer, truncating toward zero (``-0.4`` becomes 0). Scientific notation is rejected."""
    value = trim(text)
    truncated = regexp_replace(value, DECIMAL_PATTERN, "${sign}0${whole}")
    return (
        when(value.rlike(INTEGER_PATTERN), value)
        .when(value.rlike(DECIMAL_PATTERN), truncated)
        .try_cast("long")
    )


def parse_real_number(text: Column | str) -> Column:
    """Parse a double in decimal or scientific notation. NaN and infinities are accepted."""
    value = trim(text)
    return when(value.rlike(FLOAT_CHARS_PATTERN), value).try_cast("double")
