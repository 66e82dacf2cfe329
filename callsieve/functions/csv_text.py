"""Column expressions for parsing single CSV lines, shared by batch ingestion and auditing."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Delimiters that a batch with format drift may use. The default comes first.
DELIMITERS = (",", ";", "\t", "|")

# Inside double quotes, a backslash escapes the next character. An unclosed quote extends to the end of the line.
_QUOTED_TEXT_PATTERN = r'"((?:[^"\\]++|\\.?)*+)"?'


def has_content(line: Column) -> Column:
    """Check for anything besides ASCII whitespace. Control characters indicate corruption and count as content."""
    return line.rlike(r"\S")


def field_count(line: Column, separator: str = ",") -> Column:
    """Count the fields in the line, including empty ones."""
    escaped_sep = re.escape(separator)
    stripped = regexp_replace(
        line, rf"(?s)(?<![^{escaped_sep}]){_QUOTED_TEXT_PATTERN}", ""
    )
    unquoted = when(line.contains('"'), stripped).otherwise(line)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(separator))) + 1


def split_fields(line: Column, separator: str = ",", lone_quote: str = "") -> Column:
    """Split the line into an array of unquoted, untrimmed fields. Empty fields become ''."""
    escaped_sep = re.escape(separator)
    field_pattern = (
        rf"(?s)\G{escaped_sep}((?:{_QUOTED_TEXT_PATTERN})?+[^{escaped_sep}]*+)"
    )
    raw_fields = regexp_extract_all(concat(lit(separator), line), lit(field_pattern), 1)

    def unquote(text: Column) -> Column:
        inner = regexp_replace(
            regexp_replace(text, rf"(?s)^{_QUOTED_TEXT_PATTERN}", "$1"),
            r'\\(["\\])',
            "$1",
        )
        return (
            when(~text.startswith('"'), text)
            .when(text == '"', lone_quote)
            .otherwise(inner)
        )

    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, escaped_sep)
    )


def split_record(line: Column, separator: str = ",") -> Column:
    """Split like ``split_fields``, but keep a trailing opening quote, which indicates a truncated value."""
    return split_fields(line, separator, lone_quote='"')


def split_record_by_delimiter(line: Column, delimiter: Column) -> Column:
    """Apply ``split_record`` with a per-row delimiter from ``DELIMITERS``."""
    return coalesce(
        *(when(delimiter == sep, split_record(line, sep)) for sep in DELIMITERS)
    )
