"""Record hashes and deduplication keys for normalized rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, nullif, sha2, to_json, when

from callsieve.functions.numbers import double_text, is_negative_zero
from callsieve.functions.reuse import built_once
from callsieve.functions.times import timestamp_to_utc_ntz
from callsieve.schema import RECORD_FIELDS, TEXT_FIELDS

# Sentinel for null in the hash input. A field containing this exact string hashes the same as null.
NULL_MARKER = "__NULL__"


@built_once
def record_hash() -> Column:
    """Return the SHA-256 hex digest of the ten normalized fields, serialized as a JSON array of strings.

    The source file and all other columns are excluded, so a redelivered record has the same hash.
    """
    string_columns = {name: col(name).cast("string") for name in RECORD_FIELDS} | {
        "call_start": timestamp_to_utc_ntz("call_start").cast("string"),
        "call_end": timestamp_to_utc_ntz("call_end").cast("string"),
        "cost_usd": double_text(col("cost_usd")),
    }
    null_marker = lit(NULL_MARKER)
    return sha2(
        to_json(
            array(
                *(coalesce(column, null_marker) for column in string_columns.values())
            )
        ),
        256,
    )


@built_once
def record_key() -> dict[str, Column]:
    """Return named grouping columns that match if and only if ``record_hash`` matches.

    Grouping by these avoids computing and shuffling the hash. ``call_start`` comes first because
    Spark's sort only compares the remaining columns when the first one ties.
    """
    non_text_fields = (
        "call_start",
        "call_end",
        "duration_seconds",
        "cost_usd",
        "ingestion_date",
    )
    return (
        {name: col(name) for name in non_text_fields}
        | {name: nullif(name, lit(NULL_MARKER)) for name in TEXT_FIELDS}
        | {"_negative_zero": is_negative_zero(col("cost_usd"))}
    )


@built_once
def marker_bits() -> Column:
    """Return a bitmask of the text fields equal to ``NULL_MARKER``, which ``record_key`` maps to null."""
    return sum(
        when(col(name) == NULL_MARKER, 1 << position).otherwise(0)
        for position, name in enumerate(TEXT_FIELDS)
    )


def cost_from_key() -> Column:
    """Return ``cost_usd`` with the sign of zero restored after grouping by ``record_key``."""
    cost = col("cost_usd")
    return when(col("_negative_zero"), -F.abs(cost)).otherwise(cost)


@built_once
def fields_from_key(bits_column: str) -> dict[str, Column]:
    """Restore the fields that ``record_key`` alters, using the key and the row's ``marker_bits``."""
    bitmask = col(bits_column)
    return {"cost_usd": cost_from_key()} | {
        name: when(bitmask.bitwiseAND(1 << position) != 0, NULL_MARKER).otherwise(
            col(name)
        )
        for position, name in enumerate(TEXT_FIELDS)
    }
