"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from callsieve.sources.tables import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count score spans kept component_id content row scan chosen version leader fingerprint ids "
    "shard kind start size digest rank toxic _salt _bytes"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "...",
    "\ufeffa byte order mark\x00and a NUL",
    "ÉCOLE İstanbul ΟΔΟΣ e\u0301 straße \u00a0 no\u2003break 😀😀 漢字のテキスト",
    "x" * 30_000,
]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40):x}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and all ``CONFLICTING_COLUMNS`` to expose name collisions."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def make_empty_documents_df(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, [])
