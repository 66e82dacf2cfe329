"""Detect and mask credentials using known patterns and entropy analysis.

Unknown keys are detected as runs from a single character class, such as hexadecimal digits, whose
entropy is close to that of a random string. Shannon entropy is computed over a sliding window with
incrementally updated character counts. An allowlist suppresses harmless high-entropy strings.
The scan is a single pass with no shuffle, and only texts that pass a prefilter reach the Python loop.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from callsieve.llm.columns import mask_row
from callsieve.llm.tasks import apply_text_udf

# Known secret formats, as (regex, minimum length of its last capture group).
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}


class CharacterClass(NamedTuple):
    """Detection rule for an alphabet of ``symbols`` characters.

    A run is flagged if any window's entropy is at least that of a random string minus ``slack`` bits.
    """

    run: str
    must_have: tuple[str, ...]
    symbols: int
    slack: float


# Ordered by alphabet size. Larger alphabets get a tighter tolerance because they also match names and paths.
CHARACTER_CLASSES = {
    "entropy_hex": CharacterClass("[0-9a-fA-F]{20,}", ("[0-9]", "[a-fA-F]"), 16, 0.55),
    "entropy_upper": CharacterClass("[0-9A-Z]{20,}", ("[0-9]", "[A-Z]"), 36, 0.4),
    "entropy_lower": CharacterClass(
        "[0-9a-z]{20,}", ("[0-9][a-z]", "[a-z][0-9]"), 36, 0.35
    ),
    "entropy_base64": CharacterClass(
        "[0-9A-Za-z+/_-]{20,}", ("[0-9]", "[a-z]", "[A-Z]"), 64, 0.3
    ),
}
SECRET_KINDS = (*KNOWN_SECRET_PATTERNS, *CHARACTER_CLASSES)

_CANDIDATE_PATTERN = re.compile("[0-9A-Za-z+/_-]{20,}")

# Matches every text that could yield a finding. An entropy candidate must have a digit in one of its halves.
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in KNOWN_SECRET_PATTERNS.values()),
        "[0-9][0-9A-Za-z+/_-]{9}",
        "[0-9A-Za-z+/_-]{10}[0-9]",
    ]
)


@dataclass(frozen=True)
class AllowList:
    """Suppresses false positives by exact ``values``, a ``contents`` regex or a preceding-text regex (``after``)."""

    values: frozenset[str] = frozenset()
    contents: str = (
        r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|example|placeholder|dummy|abcdefgh|01234567"
    )
    after: str = (
        r"(?i)\b(sha-?\d+|md5|checksum|commit|digest|etag|integrity|base64)\W{0,3}$"
    )

    def allows(self, candidate: re.Match) -> bool:
        prefix = candidate.string[max(candidate.start() - 32, 0) : candidate.start()]
        is_listed = candidate[0] in self.values
        return is_listed or bool(
            re.search(self.contents, candidate[0]) or re.search(self.after, prefix)
        )


def find_secrets(
    documents: DataFrame, allowed: AllowList = AllowList(), *, window: int = 32
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``, peak ``entropy`` in bits).

    Offsets are in code points, with an exclusive end. Spans are sorted by start, with ties broken by
    ``SECRET_KINDS`` order. Known patterns span the full match and bypass the allowlist. Null or empty
    texts have no spans, and long texts are not truncated. Null ids and duplicate rows are preserved,
    and empty input returns an empty DataFrame.
    """
    return documents.select(
        "doc_id", _secret_spans(documents.sparkSession, allowed, window)
    )


def mask_secrets(
    documents: DataFrame, allowed: AllowList = AllowList(), *, window: int = 32
) -> DataFrame:
    """Replace each secret in ``text`` with a tag such as ``<HEX>``, preserving all rows and columns.

    Overlapping spans are merged under the first span's tag. Texts without secrets, including null
    and empty ones, are unchanged. Long texts, null ids, duplicate rows and empty input are handled
    as in ``find_secrets``. No shuffle is required.
    """
    spans_df = documents.select(
        struct("*").alias("row"), _secret_spans(documents.sparkSession, allowed, window)
    )
    return spans_df.select(mask_row()).select("row.*")


def _secret_spans(spark: SparkSession, allowed: AllowList, window: int) -> Column:
    span_type = "array<struct<kind: string, start: int, end: int, entropy: double>>"
    return apply_text_udf(
        spark, partial(_scan_texts, allowed, window), span_type
    ).alias("spans")


def window_entropies(run: str, window: int) -> Iterator[float]:
    """Yield the entropy of each sliding window, log w - sum(c log c) / w, updating two terms of the sum per step."""
    terms = _entropy_terms(window)
    counts = Counter(run[:window])
    total = sum(terms[count] for count in counts.values())
    yield (terms[window] - total) / window
    for outgoing, incoming in zip(run, run[window:], strict=False):
        counts[outgoing] -= 1
        total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        yield (terms[window] - total) / window


@cache
def _entropy_terms(window: int) -> list[float]:
    return [0.0, *(count * math.log2(count) for count in range(1, window + 1))]


@cache
def random_entropy(symbols: int, window: int) -> float:
    """Return the expected entropy of ``window`` uniformly random symbols, using binomial symbol counts."""
    p = 1 / symbols
    probabilities = (
        math.comb(window, n) * p**n * (1 - p) ** (window - n) for n in range(window + 1)
    )
    expected_term = sum(
        prob * term
        for prob, term in zip(probabilities, _entropy_terms(window), strict=True)
    )
    return math.log2(window) - symbols * expected_term / window


def _scan_texts(allowed: AllowList, window: int, texts: pa.Array) -> list[list[tuple]]:
    spans = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        findings = [
            *_find_known_secrets(text, window),
            *_find_high_entropy_runs(text, allowed, window),
        ]
        spans[row] = sorted(
            findings, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))
        )
    return spans


def _peak_entropy(run: str, window: int) -> float:
    return max(window_entropies(run, min(window, len(run))))


def _find_known_secrets(text: str, window: int) -> Iterator[tuple]:
    for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield kind, *match.span(), _peak_entropy(match[1], window)


def _find_high_entropy_runs(
    text: str, allowed: AllowList, window: int
) -> Iterator[tuple]:
    """Yield the full span of each high-entropy run once, under the narrowest character class that flags it."""
    for candidate in _CANDIDATE_PATTERN.finditer(text):
        if allowed.allows(candidate):
            continue
        reported = set()
        for kind, rule in CHARACTER_CLASSES.items():
            for run in re.compile(rule.run).finditer(text, *candidate.span()):
                if run.span() in reported or not all(
                    re.search(pattern, run[0]) for pattern in rule.must_have
                ):
                    continue
                peak = _peak_entropy(run[0], window)
                if (
                    peak
                    >= random_entropy(rule.symbols, min(window, len(run[0])))
                    - rule.slack
                ):
                    reported.add(run.span())
                    yield kind, *run.span(), peak
