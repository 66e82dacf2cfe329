"""Column expressions shared by the document operators, using only Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    decode,
    element_at,
    encode,
    flatten,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    sort_array,
    sqrt,
    substring,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def content_hash() -> Column:
    """Return a 128-bit hash of the text, so results can be reused across exact duplicates with any ``doc_id``."""
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Reproducible outside Spark."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array.

    Appending to an array copies it, so a single scan would be quadratic. The array is therefore
    scanned in blocks of about sqrt(n) elements.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )

    def split_into_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        return transform(
            sequence(lit(1), size(values) + 1, block_size),
            lambda i: F.slice(values, i, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(scan(totals, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(scan(block, offset), 2, size(block)),
            )
        )

    return let(let(numbers, split_into_blocks), scan_blocks)


def mask_row() -> Column:
    """Return the ``row`` struct with each span of its ``text`` replaced by a tag. ``spans`` must be sorted by start."""
    masked = when(
        size("spans") > 0, _mask_spans(sanitize_text("row.text"), col("spans"))
    ).otherwise(col("row.text"))
    return col("row").withField("text", masked).alias("row")


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags in linear time, using fixed-width UTF-32 for constant-time offset lookups."""

    def replace_spans(utf32_bytes: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            stop = coalesce(span["start"], (length(utf32_bytes) / 4).cast("int"))
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
            unmasked = concat(
                lit(b"\x00\x00\xfe\xff"),
                substring(utf32_bytes, 4 * prev_end + 1, 4 * (stop - prev_end)),
            )
            tag = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                stop >= prev_end, concat_ws("", decode(unmasked, "UTF-32"), tag)
            )

        return array_join(
            zip_with(spans, array_prepend(sort_array(spans["end"]), 0), build_segment),
            "",
        )

    return let(encode(text, "UTF-32"), replace_spans)
