"""Infer the record field of unrecognized or headerless columns, using well-formed batches as reference.

A value's pattern (the ``shape`` column) is its upper-cased text with every digit replaced by 9.
Each column's pattern distribution is compared with that of each field in the well-formed batches.
Column name and position disambiguate fields with similar patterns, such as start and end times.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from callsieve.functions.csv_text import (
    DELIMITERS,
    has_content,
    split_record_by_delimiter,
)
from callsieve.operators.joins import broadcast_join_by_file, salted_join
from callsieve.operators.repairs import remapped_rows
from callsieve.schema import RECORD_FIELDS
from callsieve.sources.landing import field_positions
from callsieve.workspace import materialize

# Minimum content similarity (0 to 1) required to suggest a field for a column.
MIN_CONTENT_MATCH = 0.5

# Weights of content, name and position in the confidence score.
_WEIGHTS = {"content_match": 0.6, "name_match": 0.25, "place_match": 0.15}

_COLUMN_KEYS = ["source_file", "column_position"]


def _value_pattern(text: Column) -> Column:
    return regexp_replace(upper(trim(text)), "[0-9]", "9")


def _infer_file_layouts(headers: DataFrame) -> DataFrame:
    """Return each non-empty batch's most likely ``delimiter`` and the ``positions`` of its currently mapped fields."""
    header = col("header")
    delimiter_scores = (
        struct(
            length(header) - length(replace(header, lit(sep))),
            lit(-index),
            lit(sep).alias("mark"),
        )
        for index, sep in enumerate(DELIMITERS)
    )
    return (
        headers.where(header.isNotNull())
        .select("source_file", "header", field_positions().alias("positions"))
        .withColumn("delimiter", greatest(*delimiter_scores)["mark"])
        .withColumn("names", split_record_by_delimiter(header, col("delimiter")))
    )


def _count_column_patterns(layouts: DataFrame, lines: DataFrame) -> DataFrame:
    """Count values per file, column and pattern, excluding the header line."""
    line_patterns = split_record_by_delimiter(
        _value_pattern(col("line")), col("delimiter")
    )
    cells = (
        broadcast_join_by_file(
            lines.where(has_content(col("line"))),
            layouts.select("source_file", "header", "delimiter"),
        )
        .where(col("line") != col("header"))
        .select("source_file", posexplode(line_patterns).alias("index", "shape"))
    )
    return (
        cells.groupBy(
            "source_file",
            (col("index") + 1).alias("column_position"),
            trim("shape").alias("shape"),
        )
        .agg(count("*").alias("values"))
        .where(col("shape") != "")
    )


def suggest_header_mapping(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Suggest field mappings, returning one row per unmapped column of each non-empty batch.

    ``suggested_field`` is a field missing from the batch that the column appears to contain, or null.
    Each field is suggested at most once per batch. ``delimiter`` and ``has_header`` are the read
    options required for the suggestion to apply.
    """
    layouts = materialize(_infer_file_layouts(headers))
    column_patterns = materialize(_count_column_patterns(layouts, lines))
    fields = layouts.select(
        "source_file",
        (size(array_compact("positions")) == len(RECORD_FIELDS)).alias("well_formed"),
        explode(map_from_arrays(lit(list(RECORD_FIELDS)), "positions")).alias(
            "field", "column_position"
        ),
    )
    examples = fields.where("well_formed")
    field_patterns = materialize(
        column_patterns.join(examples, _COLUMN_KEYS)
        .groupBy("field", "shape")
        .agg(F.sum("values").alias("seen"))
    )
    columns = materialize(_unmapped_columns(layouts, field_patterns))

    missing_fields = fields.where(col("column_position").isNull()).select(
        "source_file", "field"
    )
    candidates = (
        _content_similarity(
            column_patterns.join(columns, _COLUMN_KEYS, "left_semi"), field_patterns
        )
        .where(col("content_match") >= MIN_CONTENT_MATCH)
        .join(missing_fields, ["source_file", "field"], "left_semi")
        .join(columns, _COLUMN_KEYS)
        .join(
            _field_position_frequencies(examples), ["field", "column_position"], "left"
        )
        .withColumn("name_match", _name_similarity())
        .fillna(0.0, list(_WEIGHTS))
        .withColumn(
            "confidence", sum(col(score) * weight for score, weight in _WEIGHTS.items())
        )
    )
    return columns.join(
        _assign_columns_to_fields(candidates), _COLUMN_KEYS, "left"
    ).select(
        "source_file",
        "delimiter",
        "has_header",
        "column_position",
        "column_name",
        col("field").alias("suggested_field"),
        "content_match",
        "confidence",
    )


def recover_drifted_batches(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Re-parse batches that have suggested mappings, returning their raw rows with the mappings applied."""
    headers = materialize(headers)
    return remapped_rows(headers, lines, suggest_header_mapping(headers, lines))


def _unmapped_columns(layouts: DataFrame, field_patterns: DataFrame) -> DataFrame:
    """Return unmapped columns. The first line is treated as data if at least half its cells match known patterns."""
    cells = layouts.select(
        "source_file",
        "delimiter",
        "positions",
        posexplode("names").alias("index", "name"),
    )
    data_cells = cells.withColumn("shape", _value_pattern(col("name"))).join(
        field_patterns, "shape", "left_semi"
    )
    data_cell_counts = data_cells.groupBy("source_file").agg(
        count("*").alias("data_cells")
    )
    has_header = coalesce("data_cells", lit(0)) * 2 < count("*").over(
        Window.partitionBy("source_file")
    )
    return (
        cells.join(data_cell_counts, "source_file", "left")
        .withColumns({"has_header": has_header, "column_position": col("index") + 1})
        .where(~array_contains(array_compact("positions"), col("column_position")))
        .select(
            *_COLUMN_KEYS,
            "delimiter",
            "has_header",
            when(col("has_header"), col("name")).alias("column_name")
        )
    )


def _content_similarity(
    column_patterns: DataFrame, field_patterns: DataFrame
) -> DataFrame:
    """Compute the Bhattacharyya coefficient between the pattern distributions of each column and field."""
    column_sizes = column_patterns.groupBy(*_COLUMN_KEYS).agg(
        F.sum("values").alias("column_size")
    )
    field_sizes = field_patterns.groupBy("field").agg(F.sum("seen").alias("field_size"))
    return (
        salted_join(column_patterns, field_patterns, ["shape"], spread_by="source_file")
        .groupBy(*_COLUMN_KEYS, "field")
        .agg(F.sum(sqrt("values") * sqrt("seen")).alias("overlap"))
        .join(column_sizes, _COLUMN_KEYS)
        .join(field_sizes, "field")
        .withColumn(
            "content_match", col("overlap") / sqrt("column_size") / sqrt("field_size")
        )
        .select(*_COLUMN_KEYS, "field", "content_match")
    )


def _field_position_frequencies(examples: DataFrame) -> DataFrame:
    """Compute the fraction of well-formed batches that have each field at each position."""
    frequency = col("count") / F.sum("count").over(Window.partitionBy("field"))
    return (
        examples.groupBy("field", "column_position")
        .count()
        .withColumn("place_match", frequency)
        .drop("count")
    )


def _name_similarity() -> Column:
    """Score the similarity of ``column_name`` to ``field``, from 0 to 1, by edit distance or token overlap.

    The higher score is squared because related fields, such as start and end, share half their names.
    """
    name_tokens, field_tokens = (
        regexp_extract_all(lower(column), lit("[a-z]+"), 0)
        for column in ("column_name", "field")
    )
    name = array_join(name_tokens, "")
    field = array_join(field_tokens, "")
    edit_similarity = 1 - levenshtein(name, field) / greatest(
        length(name), length(field)
    )
    token_overlap = try_divide(
        array_size(array_intersect(name_tokens, field_tokens)), array_size(name_tokens)
    )
    return greatest(edit_similarity, token_overlap) ** 2


def _assign_columns_to_fields(candidates: DataFrame) -> DataFrame:
    """Greedily match each batch's columns to fields one-to-one, in descending order of confidence.

    Each of the other fields can claim at most one column, so a field's top ten candidates are
    sufficient. This limits the collected list to 100 pairs per batch.
    """
    rank_window = Window.partitionBy("source_file", "field").orderBy(
        desc("confidence"), "column_position"
    )
    ranked = candidates.withColumn("place", row_number().over(rank_window))
    top_candidates = ranked.where(col("place") <= len(RECORD_FIELDS))
    pair = struct(
        (-col("confidence")).alias("order"),
        "column_position",
        "field",
        "content_match",
        "confidence",
    )

    def append_if_unassigned(acc: Column, next_pair: Column) -> Column:
        has_conflict = exists(
            acc,
            lambda x: (x["field"] == next_pair["field"])
            | (x["column_position"] == next_pair["column_position"]),
        )
        return when(has_conflict, acc).otherwise(concat(acc, array(next_pair)))

    pairs = top_candidates.groupBy("source_file").agg(
        sort_array(collect_list(pair)).alias("pairs")
    )
    assignments = aggregate("pairs", F.slice("pairs", 1, 0), append_if_unassigned)
    return pairs.select("source_file", inline(assignments)).drop("order")
