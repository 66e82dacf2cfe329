"""Tests for PII seed detection, bootstrapping and masking. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import array_repeat, col, inline, lit

from callsieve.llm import queries
from callsieve.llm.columns import prefix_sums
from callsieve.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_empty_documents_df,
    random_text,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(extract_digits(text)[::-1])
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


PII_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
]


def test_prefix_sums_on_small_arrays(spark):
    sums_df = spark.range(40).select(
        "id", prefix_sums(array_repeat(lit(2), col("id").cast("int")))
    )
    assert collect_rows(sums_df) == [
        (size, list(range(2, 2 * size + 1, 2))) for size in range(40)
    ]


def test_seed_counts_and_digests_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "4111 1111 1111 1111",
        "+1 (555)",
        "1.",
        "0255.",
        "10.0.",
        "256",
        "7",
        "12345",
        "a",
        "@",
        "b.c",
    ]
    fragments += ["_", "x@y.z", " ", " ", "-", ".", "+", ")", "😀", "é", "\n", "٣"]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=50)) for _ in range(600)),
    ]
    rows = [*enumerate(texts), (None, texts[20]), *[(3, texts[21])] * 200]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def compute_expected(text: str) -> tuple:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, is_valid) in enumerate(PII_PATTERNS)
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        )
        digest = hashlib.sha256(
            ",".join(span[2] for span in spans).encode()
        ).hexdigest()
        return *(sum(span[1] == rank for span in spans) for rank in range(4)), digest

    expected = [(doc_id, *compute_expected(text or "")) for doc_id, text in rows]
    assert all(sum(row[index] for row in expected) > 10 for index in (1, 2, 3, 4))
    report_df = queries.personal_data(spark, str(tmp_path))
    assert_same_rows(collect_rows(report_df.drop("spans")), expected)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(report_df))


def test_long_runs_and_many_seeds_do_not_overflow_stack_or_hang(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "1@",
        "1 " * 100_000,
        "a@" + "b." * 100_000,
        "é 10.0.0.1 x " * 5_000,
    ]
    masked = dict(
        collect_rows(
            mask_personal_data(make_documents_df(spark, enumerate(texts))).select(
                "doc_id", "text"
            )
        )
    )
    assert masked == dict(enumerate([*texts[:3], "<EMAIL>.", "é <IP> x " * 5_000]))


@pytest.fixture(scope="module")
def chatter():
    """Build a corpus where local numbers share a context with valid phones, and extensions only with local numbers."""
    rng = random.Random(2)
    local_numbers = [f"030 555-{n:04d}" for n in range(30)]
    extensions = [f"x-77{n:04d}" for n in range(4)]
    phrases = [f"Ring me on +49 30 555 {n:04d}" for n in range(70)] + [
        f"ring me on: {number}." for number in local_numbers
    ]
    phrases += [f"desk line {number}" for number in local_numbers + extensions]
    phrases += [f"order {rng.randrange(10**7, 10**8)}" for _ in range(600)] + [
        "order +49 30 555 9999",
        extensions[0],
    ]
    return (
        list(
            enumerate(
                f"{random_text(rng, 3)} {phrase} {random_text(rng, 3)}"
                for phrase in phrases
            )
        ),
        local_numbers,
        extensions,
    )


@pytest.mark.parametrize("rounds", [1, 4])
def test_bootstrapping_discovers_patterns_and_identifiers_iteratively(
    spark, chatter, rounds
):
    rows, local_numbers, extensions = chatter
    spans_df = find_personal_data(
        make_documents_df(spark, rows), BootstrapConfig(rounds)
    ).select("doc_id", inline("spans"))
    actual = [
        (kind, rows[doc_id][1][start:end])
        for doc_id, kind, start, end, _ in collect_rows(spans_df)
        if kind != "phone"
    ]
    expected = 2 * local_numbers + ([*extensions, extensions[0]] if rounds > 1 else [])
    assert_same_rows(actual, [("likely_phone", number) for number in expected])


def test_masking_only_changes_detected_spans(spark):
    cases = {
        "\ufeff😀 ann@mail.example,\ufeff 10.0.0.1": "\ufeff😀 <EMAIL>,\ufeff <IP>",
        "+378282246310005 and x@10.0.0.1.example!": "<PHONE> and <EMAIL>!",
        "4111-1111-1111-1111 but 4111-1111-1111-1112, 1.2.3.256": "<CARD> but 4111-1111-1111-1112, 1.2.3.256",
        "version 2.0 of 20240101": "version 2.0 of 20240101",
    } | {text: text for text in EDGE_CASE_TEXTS}
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in cases]
    documents_df = make_documents_df(spark, rows)
    masked_df = mask_personal_data(documents_df)
    assert masked_df.dtypes == documents_df.dtypes
    assert_same_rows(
        collect_rows(masked_df.select("doc_id", "text", "spans")),
        [(i, cases[text], "extra") for i, text in rows],
    )


def test_empty_input_produces_no_spans(spark):
    assert find_personal_data(make_empty_documents_df(spark)).count() == 0
