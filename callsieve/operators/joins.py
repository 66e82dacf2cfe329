"""Null-safe, salted and broadcast joins, and a Bloom filter for pre-filtering join inputs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from callsieve.functions.reuse import built_once
from callsieve.workspace import materialize

# Size limit for each broadcast of a per-file lookup table, measured as serialized JSON.
MAX_FILE_TABLE_BYTES = 100 << 20

# A key with more rows than this is hot. Salting replicates its lookup rows once per this many rows.
ROWS_PER_SALT = 128

# Caps the hot key broadcast at 160 kB. Any key beyond the limit has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000

# Maximum number of 64-bit words in a broadcast Bloom filter (under 90 MB in memory).
FILTER_WORDS = 2_000_000

# Below that cap, the filter scales with the key count for a false positive rate of at most about 1 in 30.
_KEYS_PER_WORD = 8
_SPARE_WORDS = 10_000

# The low 18 bits select bit positions within a word; the rest select the word. More would only increase shuffle size.
_FINGERPRINT_BITS = 40


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, plus any extra conditions in ``also``.

    The result keeps the left side's key columns.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        *(col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
        *also,
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted ``null_safe_join`` between a potentially skewed ``df`` and a ``table`` of any size.

    Rows with a hot key are distributed across tasks by the hash of ``spread_by``, and the matching
    ``table`` rows are replicated per salt. ``how`` must not preserve unmatched ``table`` rows, and
    the join keys must have the same types on both sides. ``counts`` is an optional precomputed
    ``df.groupBy(keys).count()``; keys missing from it are not treated as hot.
    """
    counts = df.groupBy(*keys).count() if counts is None else counts
    key_hash = xxhash64(*keys)
    salts_per_hot_key = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTED_KEYS))
    hot_keys = broadcast(
        counts.where(col("count") > ROWS_PER_SALT)
        .select(key_hash.alias("_hot"), "count")
        .orderBy(desc("count"), "_hot")
        .limit(MAX_SALTED_KEYS)
        .select("_hot", salts_per_hot_key.alias("_salts"))
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, key_hash == col("_hot"), "left")
            .withColumn("_salt", salt)
            .drop("_hot", "_salts")
        )

    num_salts = coalesce("_salts", lit(1))
    salted_df = add_salt(df, pmod(xxhash64(spread_by), num_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted_df, replicated_table, [*keys, "_salt"], how).drop(
        "_salt"
    )


def broadcast_join_by_file(
    df: DataFrame, table: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast join on ``source_file`` to avoid shuffling ``df``, which may be skewed by file.

    ``table`` is split into chunks based on its size, and each chunk is joined to the rows of its own
    files. If ``df`` holds lines scanned from those files, each file is still read only once.
    """
    table = materialize(table)
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    num_chunks = size_bytes // MAX_FILE_TABLE_BYTES + 1

    def join_chunk(chunk_id: int) -> DataFrame:
        in_chunk = pmod(xxhash64("source_file"), lit(num_chunks)) == chunk_id
        return df.where(in_chunk).join(
            broadcast(table.where(in_chunk)), "source_file", how
        )

    return reduce(DataFrame.union, map(join_chunk, range(num_chunks)))


class KeyFilter:
    """A Bloom filter that tests rows for key membership without shuffling them.

    There are no false negatives, and rows with equal keys get the same result. The false positive
    rate rises as the filter fills, so ``candidates`` must be followed by an exact join or
    aggregation. The keys must have the same types in all DataFrames.
    """

    def __init__(self, fingerprints: DataFrame, keys: Sequence[Column | str]):
        num_words = min(
            fingerprints.count() // _KEYS_PER_WORD + _SPARE_WORDS, FILTER_WORDS
        )
        self.keys = keys
        self._word = shiftrightunsigned("_fingerprint", 18) % num_words
        words = fingerprints.groupBy(self._word.alias("_word")).agg(
            bit_or(_bloom_filter_bits()).alias("_set_bits")
        )
        self._words = broadcast(materialize(words))

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[Column | str]) -> "KeyFilter":
        """Build a filter from all keys in ``df``. Scans ``df`` twice."""
        return cls(df.select(_fingerprint(keys)), keys)

    @classmethod
    def of_repeats(
        cls, dfs: Sequence[DataFrame], keys: Sequence[Column | str]
    ) -> "KeyFilter":
        """Build a filter from the duplicate keys in the union of ``dfs``. Only fingerprints are shuffled."""
        fingerprints = reduce(
            DataFrame.union, (df.select(_fingerprint(keys)) for df in dfs)
        )
        return cls(
            materialize(
                fingerprints.groupBy("_fingerprint").count().where(col("count") > 1)
            ),
            keys,
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the set."""
        return self._select(df, True)

    def others(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the set (the complement of ``candidates``)."""
        return self._select(df, False)

    def _select(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        mask = _bloom_filter_bits()
        joined = df.select("*", _fingerprint(self.keys)).join(
            self._words, self._word == col("_word"), "left"
        )
        is_match = col("_set_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined.where(is_match if keep_matches else ~is_match).drop(
            "_fingerprint", "_word", "_set_bits"
        )


def _fingerprint(keys: Sequence[Column | str]) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 64 - _FINGERPRINT_BITS).alias(
        "_fingerprint"
    )


@built_once
def _bloom_filter_bits() -> Column:
    """Return the mask of the three bits that a row's fingerprint sets in its Bloom filter word."""
    offsets = (
        shiftrightunsigned("_fingerprint", shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    return first.bitwiseOR(second).bitwiseOR(third)
