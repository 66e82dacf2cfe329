"""Schema drift and malformed line detection from the headers and lines of CSV batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    count,
    inline,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from callsieve.functions.csv_text import field_count, has_content
from callsieve.operators.cleaning import normalize, with_record_hash
from callsieve.operators.joins import broadcast_join_by_file
from callsieve.schema import RECORD_FIELDS
from callsieve.sources.landing import with_line_position
from callsieve.workspace import materialize


def header_profile(headers: DataFrame) -> DataFrame:
    """Return each batch's ``columns``, along with its unexpected columns and missing record fields.

    Names are compared exactly: ``CALL_ID`` is unexpected and leaves ``call_id`` missing.
    """
    expected_columns = lit(list(RECORD_FIELDS))
    return headers.select(
        "source_file",
        "columns",
        F.filter("columns", lambda name: ~array_contains(expected_columns, name)).alias(
            "unexpected_columns"
        ),
        array_except(expected_columns, "columns").alias("missing_columns"),
    )


def header_drift(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per distinct header layout, with its schema differences and file and record counts."""
    record_counts = (
        lines.where(has_content(col("line")))
        .groupBy("source_file")
        .agg((count("*") - 1).alias("records"))
    )
    expected_columns = lit(list(RECORD_FIELDS))
    return (
        header_profile(headers)
        .join(record_counts, "source_file", "left")
        .groupBy("columns")
        .agg(
            F.min("source_file").alias("first_file"),
            count("*").alias("file_count"),
            F.sum(coalesce("records", lit(0))).alias("record_count"),
            F.max(size("unexpected_columns")).alias("unexpected_count"),
            F.max(size("missing_columns")).alias("missing_count"),
        )
        .select(
            "first_file",
            "columns",
            "file_count",
            "record_count",
            "unexpected_count",
            "missing_count",
            (size(array_distinct("columns")) < size("columns")).alias("has_repeats"),
            (
                array_intersect("columns", expected_columns)
                != array_intersect(expected_columns, "columns")
            ).alias("is_reordered"),
        )
    )


def unexpected_values(headers: DataFrame, rows_with_cells: DataFrame) -> DataFrame:
    """Return the values in unexpected columns, which schema conformance drops, each with its record hash."""
    indexed_columns = transform(
        "columns",
        lambda name, index: struct(
            (index + 1).alias("column_position"), name.alias("column_name")
        ),
    )
    extra_columns = headers.select(
        "source_file",
        F.filter(
            indexed_columns, lambda column: ~column["column_name"].isin(*RECORD_FIELDS)
        ).alias("extras"),
    )
    affected_rows = broadcast_join_by_file(
        rows_with_cells, extra_columns.where(size("extras") > 0)
    )
    return (
        with_record_hash(normalize(affected_rows))
        .select("source_file", "record_hash", "cells", inline("extras"))
        .withColumn("raw_value", try_element_at("cells", col("column_position")))
        .where(col("raw_value") != "")
        .drop("cells")
    )


def malformed_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines whose field count differs from their header's, with their line numbers.

    A single pass keeps the malformed lines and aggregates the rest into a count per block. The
    cumulative count of the preceding blocks then converts a position in a block to a line number in the file.
    """
    expected_counts = headers.select(
        "source_file", size("columns").alias("expected_fields")
    )
    lines_with_counts = with_line_position(
        broadcast_join_by_file(lines, expected_counts, "left")
    ).withColumn("found_fields", field_count(col("line")))
    is_malformed = (col("found_fields") != col("expected_fields")) & has_content(
        col("line")
    )
    malformed_line = when(
        is_malformed, struct("sequence", "expected_fields", "found_fields", "line")
    )
    aggregated_lines = materialize(
        lines_with_counts.groupBy(
            "source_file", "block", malformed_line.alias("finding")
        ).agg(count("*").alias("lines"), F.min("sequence").alias("first_sequence"))
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("block")
    ) - col("lines")
    block_offsets = (
        aggregated_lines.groupBy("source_file", "block")
        .agg(
            F.sum("lines").alias("lines"),
            F.min("first_sequence").alias("first_sequence"),
        )
        .select(
            "source_file",
            "block",
            (lines_before + 1 - col("first_sequence")).alias("shift"),
        )
    )
    return (
        aggregated_lines.where(col("finding").isNotNull())
        .join(block_offsets, ["source_file", "block"])
        .select(
            "source_file",
            (col("finding.sequence") + col("shift")).alias("line_no"),
            "finding.expected_fields",
            "finding.found_fields",
            col("finding.line").alias("line_text"),
        )
    )
