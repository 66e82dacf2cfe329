"""Transform raw string rows into the cleaned call detail.

``conform_to_raw_schema`` produces raw rows, ``normalize`` parses them into typed records, and
``build_detail`` filters and deduplicates those records. ``clean`` combines the last two steps.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from callsieve.functions import parsing
from callsieve.functions.identity import (
    NULL_MARKER,
    fields_from_key,
    marker_bits,
    record_hash,
    record_key,
)
from callsieve.functions.reuse import built_once
from callsieve.schema import CRITICAL_FIELDS, DETAIL_SCHEMA, RAW_SCHEMA

PARSERS = {
    "call_id": parsing.blank_to_null,
    "customer_id": parsing.blank_to_null,
    "call_start": parsing.parse_timestamp,
    "call_end": parsing.parse_timestamp,
    "duration_seconds": parsing.parse_whole_number,
    "call_type": parsing.parse_code,
    "origin_country": parsing.parse_code,
    "destination_country": parsing.parse_code,
    "cost_usd": parsing.parse_real_number,
    "ingestion_date": parsing.parse_date,
}


@built_once
def parsed(field: str) -> Column:
    """Return the normalized value of a raw field."""
    return PARSERS[field](field)


@built_once
def is_missing(field: str) -> Column:
    """Check whether a raw field is blank. Unparseable text does not count as missing."""
    return parsing.is_blank(field)


@built_once
def is_discarded() -> Column:
    """Check whether a raw row has a negative duration. Unparseable durations do not count as negative."""
    is_negative = col("duration_seconds").contains("-") & (
        parsed("duration_seconds") < 0
    )
    return coalesce(is_negative, lit(False))


@built_once
def is_incomplete() -> Column:
    """Check whether any critical field of a raw row is blank."""
    return reduce(or_, map(is_missing, CRITICAL_FIELDS))


def conform_to_raw_schema(*feeds: DataFrame) -> DataFrame:
    """Align feeds to the raw schema by case-sensitive column name and union them.

    Missing fields are null, extra columns are dropped, and values are only cast to string.
    """

    def align_schema(feed: DataFrame) -> DataFrame:
        # Spark resolves names case-insensitively, so reference the columns by position.
        cols_by_name = {
            name: col(f"_{position}") for position, name in enumerate(feed.columns)
        }
        positional_df = feed.toDF(
            *(f"_{position}" for position in range(len(feed.columns)))
        )
        return positional_df.select(
            *(
                cols_by_name.get(name, lit(None)).cast("string").alias(name)
                for name in RAW_SCHEMA.names
            )
        )

    return reduce(DataFrame.unionByName, map(align_schema, feeds))


def normalize(raw: DataFrame) -> DataFrame:
    """Trim, upper-case and cast the ten fields; invalid values become null. Other columns are preserved."""
    return raw.withColumns({field: parsed(field) for field in PARSERS})


def with_record_hash(records: DataFrame) -> DataFrame:
    """Add ``record_hash``, the content hash that makes reloads idempotent."""
    return records.withColumn("record_hash", record_hash())


def drop_negative_durations(records: DataFrame) -> DataFrame:
    """Keep records whose duration is non-negative or null."""
    return records.where(coalesce("duration_seconds", lit(0)) >= 0)


def valid_records(raw: DataFrame) -> DataFrame:
    """Normalize raw rows and drop those with a negative duration, preserving duplicates and extra columns.

    A single-row generator emits the fields, so each is parsed exactly once. With a plain projection,
    Spark would inline the parsers into every downstream filter, once per field reference.
    """
    extra_cols = [name for name in raw.columns if name not in PARSERS]
    return drop_negative_durations(raw.select(_parsed_fields(), *extra_cols))


@built_once
def _parsed_fields() -> Column:
    return inline(array(struct(*(parsed(field).alias(field) for field in PARSERS))))


def deduplicate(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep the row with the smallest ``source_file`` per record, computing ``aggregates`` over all its duplicates.

    Partial aggregation merges duplicates before the single shuffle, so heavily duplicated
    records do not cause skew.
    """
    key_cols = record_key()
    keyed = records.withColumns(
        key_cols | {"_copy": struct("source_file", marker_bits().alias("bits"))}
    )
    deduplicated = keyed.groupBy(*key_cols).agg(
        F.min("_copy").alias("_kept"), *aggregates
    )
    restored_cols = fields_from_key("_kept.bits") | {
        "source_file": col("_kept.source_file")
    }
    return deduplicated.withColumns(restored_cols).drop("_kept", "_negative_zero")


def deduplicate_within_files(records: DataFrame) -> DataFrame:
    """Return one row per record and source file."""
    key_cols = record_key()
    keyed = records.withColumns(key_cols | {"_bits": marker_bits()})
    deduplicated = keyed.groupBy(*key_cols, "source_file").agg(
        F.min("_bits").alias("_bits")
    )
    return deduplicated.withColumns(fields_from_key("_bits")).drop(
        "_bits", "_negative_zero"
    )


def records_with_field(raw: DataFrame, field: str) -> DataFrame:
    """Return detail records whose string ``field`` is non-null, for consumers that tolerate duplicates.

    Most rows skip the shuffle that ``clean`` requires. Duplicates can only disagree on the field
    when it is null or the null marker, so only those rows are deduplicated.
    """
    is_ambiguous = coalesce(parsed(field), lit(NULL_MARKER)) == NULL_MARKER
    deduplicated = deduplicate(valid_records(raw.where(is_ambiguous))).where(
        col(field).isNotNull()
    )
    return valid_records(raw.where(~is_ambiguous)).unionByName(deduplicated)


@built_once
def derived_columns() -> dict[str, Column]:
    """Return the detail columns derived from the normalized fields."""
    return {
        "record_hash": record_hash(),
        "customer_id_is_null": col("customer_id").isNull(),
        "call_duration_minutes": col("duration_seconds") / 60.0,
        "is_international_call": col("origin_country") != col("destination_country"),
    }


def with_derived_columns(records: DataFrame) -> DataFrame:
    """Add the ``derived_columns``."""
    return records.withColumns(derived_columns())


def build_detail(records: DataFrame) -> DataFrame:
    """Build the call detail from normalized records, dropping negative durations and duplicates.

    The hash is added last, so it is computed once per deduplicated record, and not at all if the
    caller does not select it.
    """
    return _deduplicate_and_enrich(drop_negative_durations(records))


def clean(raw: DataFrame) -> DataFrame:
    """Build the call detail from raw rows."""
    return _deduplicate_and_enrich(valid_records(raw))


def _deduplicate_and_enrich(records: DataFrame) -> DataFrame:
    return with_derived_columns(deduplicate(records)).select(*DETAIL_SCHEMA.names)


def discarded_rows(raw: DataFrame) -> DataFrame:
    """Return the original raw rows that cleaning discards, with the parsed duration and rejection reason."""
    return raw.where(is_discarded()).withColumns(
        {
            "parsed_duration_seconds": parsed("duration_seconds"),
            "reason": lit("negative_duration"),
        }
    )
