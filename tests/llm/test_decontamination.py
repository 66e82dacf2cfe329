"""Tests for benchmark decontamination against a brute-force comparison of all document-item pairs."""

import random

import pytest
import regex

from callsieve.llm import queries
from callsieve.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contamination,
)
from callsieve.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_empty_documents_df,
    random_text,
)
from tests.support import (
    assert_same_rows,
    data_folder,
    get_query_plan,
    collect_rows,
    count_shuffles,
)

ITEMS_SCHEMA = "item_id long, text string"


def shingle_set(text: str | None) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def matches_by_brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_shingles = [
        (item_id, shingle_set(text))
        for item_id, text in set(items)
        if shingle_set(text)
    ]
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    pairs = [
        (doc_id, item_id, len(item & doc), len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
    ]
    return [(*pair, pair[2] / pair[3]) for pair in pairs if 4 * pair[2] >= 3 * pair[3]]


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)
    items = [
        random_text(rng, num_words)
        for num_words in (5, 6, 8, 13, 24, 24, 44, 60, 200, 900)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Yes!",
        "yes and no",
        *(random_text(rng, 300) for _ in range(20)),
    ]
    for item in items:
        words = item.split()
        midpoint = len(item.split()) // 2
        min_match_words = 4 + -(-3 * (len(words) - 4) // 4)
        split_item = f"{' '.join(words[: midpoint + 4])} {random_text(rng, 500)} {' '.join(words[midpoint:])}"
        variants = [
            item,
            ", ".join(words).upper(),
            replace_random_words(rng, item, 1),
            split_item,
        ]
        variants += [
            " ".join(words[:min_match_words]),
            " ".join(words[: min_match_words - 1]),
        ]
        texts += [
            item,
            *(
                f"{random_text(rng, 150)} “{variant}” {random_text(rng, 150)}"
                for variant in variants
            ),
        ]
    texts.append(f"{random_text(rng, 200_000)} {items[0]} {items[3]}")
    rows = [*enumerate(texts), (None, items[4]), (0, items[5]), (0, items[5])]
    return rows, [
        *enumerate(items),
        (0, items[0]),
        (None, items[1]),
        (50, None),
        (51, "?"),
        (52, "yes"),
    ]


@pytest.mark.parametrize(
    "rule", [ContainmentRule(), ContainmentRule(max_index_bytes=20_000)]
)
def test_single_and_multi_pass_results_match_brute_force(spark, planted, rule):
    rows, items = planted
    docs_df = make_documents_df(spark, rows)
    benchmark_df = create_local_dataframe(spark, items, ITEMS_SCHEMA)
    expected = matches_by_brute_force(rows, items)
    assert any(match[-1] == 0.75 for match in expected)
    assert_same_rows(
        collect_rows(find_contamination(docs_df, benchmark_df, rule)), expected
    )

    clean_df = drop_contaminated(docs_df, benchmark_df, rule)
    assert clean_df.dtypes == docs_df.dtypes
    expected_clean_rows = [
        row for row in rows if not matches_by_brute_force([row], items)
    ]
    assert_same_rows(
        collect_rows(clean_df.select("doc_id", "text")), expected_clean_rows
    )


def test_scans_sample_documents_in_one_pass_without_shuffle(spark):
    data_dir = data_folder("sf0.01")
    matches_df = queries.benchmark_contamination(spark, str(data_dir))
    assert (
        count_shuffles(matches_df) == 0
        and get_query_plan(matches_df).count(") ArrowEvalPython") == 1
    )
    rows, items = (
        collect_rows(spark.read.parquet(str(data_dir / f"{name}.parquet")))
        for name in ("documents", "benchmark")
    )
    expected = matches_by_brute_force([row[:2] for row in rows], items)
    assert expected
    assert_same_rows(collect_rows(matches_df), expected)


def test_empty_input_returns_no_matches(spark):
    docs_df = make_documents_df(spark, [(1, "a b c d e f")])
    assert (
        drop_contaminated(
            docs_df, create_local_dataframe(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_empty_documents_df(spark),
            create_local_dataframe(spark, [(1, "a b c d e")], ITEMS_SCHEMA),
        ).count()
        == 0
    )
