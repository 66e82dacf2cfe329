"""Proposed repairs to recover rows lost during cleaning. These operators do not modify the call detail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, when, zip_with

from callsieve.functions.csv_text import has_content, split_record_by_delimiter
from callsieve.functions.times import elapsed_seconds
from callsieve.operators.cleaning import discarded_rows, is_discarded, parsed
from callsieve.operators.joins import broadcast_join_by_file, salted_join
from callsieve.schema import RAW_SCHEMA, RECORD_FIELDS
from callsieve.sources.landing import field_positions, fields_from_cells
from callsieve.workspace import materialize

MAX_PLAUSIBLE_SECONDS = 12 * 3600


def repaired_durations(
    raw: DataFrame, max_duration_seconds: int = MAX_PLAUSIBLE_SECONDS
) -> DataFrame:
    """Recompute the duration of discarded rows from start and end, returning the non-negative ones as raw rows.

    ``delivered_duration`` is the original negative duration. ``fault`` is 'sign' if only its sign was wrong,
    which confirms the timestamps, and 'value' otherwise. Load only rows whose ``status`` is 'loadable'. The
    status is 'already_present' if a valid row has the same call ID and start, which would double-count the
    call, and 'implausible' if the duration exceeds ``max_duration_seconds``, which suggests a wrong end time.
    """
    elapsed = col("elapsed")
    original_duration = col("parsed_duration_seconds")
    call_key = {"id": parsed("call_id"), "start": parsed("call_start")}
    repairable_rows = materialize(
        discarded_rows(raw)
        .withColumns(
            call_key
            | {"elapsed": elapsed_seconds(parsed("call_start"), parsed("call_end"))}
        )
        .where(elapsed >= 0)
    )
    existing_calls = (
        raw.where(~is_discarded())
        .withColumns(call_key)
        .select(*call_key, col("id").alias("present"))
        .distinct()
    )
    status = when(col("present").isNotNull(), "already_present").when(
        elapsed > max_duration_seconds, "implausible"
    )
    return (
        salted_join(
            repairable_rows,
            existing_calls,
            list(call_key),
            "left",
            spread_by="_metadata.row_index",
        )
        .withColumn("duration_seconds", elapsed.cast("string"))
        .select(
            *RAW_SCHEMA.names,
            original_duration.alias("delivered_duration"),
            when(original_duration == -elapsed, "sign")
            .otherwise("value")
            .alias("fault"),
            status.otherwise("loadable").alias("status"),
        )
    )


def remapped_rows(
    headers: DataFrame, lines: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Reparse into raw rows the batches for which ``mapping`` suggests a field, applying its column positions.

    ``mapping`` has the columns of ``suggest_header_mapping`` and may have been edited by hand. Unmapped
    fields keep their position from the header. Lines equal to the header are skipped,
    unless the batch has no header and its first line is a record.
    """
    field = col("suggested_field")
    suggested_positions = array(
        *(F.min(when(field == name, col("column_position"))) for name in RECORD_FIELDS)
    )
    layouts = (
        mapping.where(field.isNotNull())
        .groupBy("source_file", "delimiter", "has_header")
        .agg(suggested_positions.alias("suggested"))
        .join(headers, "source_file")
        .select(
            "source_file",
            "delimiter",
            when(col("has_header"), col("header")).alias("header"),
            zip_with(
                "suggested", field_positions(), lambda new, old: coalesce(new, old)
            ).alias("positions"),
        )
    )
    line = col("line")
    return (
        broadcast_join_by_file(lines, layouts)
        .where(has_content(line) & ~line.eqNullSafe(col("header")))
        .withColumn("cells", split_record_by_delimiter(line, col("delimiter")))
        .select(*fields_from_cells(), "source_file")
    )
