"""Tests for near-duplicate grouping against a brute-force comparison of all pairs."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from callsieve.llm import near_duplicates, queries
from callsieve.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_empty_documents_df,
    random_text,
)
from tests.support import assert_same_rows, data_folder, collect_rows


def groups_by_brute_force(rows: list[tuple]) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id in shingles:
        for right_id, overlap in Counter(
            candidate_id
            for shingle in shingles[left_id]
            for candidate_id in inverted_index[shingle]
        ).items():
            if right_id not in groups[left_id] and 100 * overlap >= 75 * (
                len(shingles[left_id]) + len(shingles[right_id]) - overlap
            ):
                merged_group = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged_group, merged_group))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        random_text(rng, rng.randint(1, 200)) for _ in range(60)
    ] + EDGE_CASE_TEXTS * 2
    repeated_text = random_text(rng, 120)
    texts += [
        repeated_text,
        repeated_text.upper(),
        repeated_text.replace(" ", "\n\t"),
    ] * 70
    texts += [
        replace_random_words(rng, repeated_text, rng.randint(1, 6)) for _ in range(150)
    ]
    edit_chain = [random_text(rng, 100)]
    while len(edit_chain) < 12:
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    template = random_text(rng, 60)
    texts += edit_chain + [
        f"{template} {random_text(rng, rng.randint(6, 30))}" for _ in range(80)
    ]
    # Pairs with Jaccard similarity exactly at and just below the 0.75 threshold.
    for num_extra_words in [10, 11] * 15:
        base_text = random_text(rng, 34)
        texts += [base_text, f"{base_text} {random_text(rng, num_extra_words)}"]
    long_text = random_text(rng, 30_000)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        f"{long_text[:60_000]} {random_text(rng, 20_000)}",
        "É b",
        "é b",
    ]
    return list(zip(rng.sample(range(-500, 10**6), len(texts)), texts, strict=True))


@pytest.mark.parametrize("block_load", [4_000, near_duplicates.MAX_BLOCK_LOAD])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_load
):
    monkeypatch.setattr(near_duplicates, "MAX_BLOCK_LOAD", block_load)
    rows = make_near_duplicate_corpus()
    assert_same_rows(
        collect_rows(near_duplicate_groups(make_documents_df(spark, rows))),
        groups_by_brute_force(rows),
    )


def test_groups_match_brute_force_on_sample_documents(spark):
    data_dir = data_folder("sf0.01")
    rows = collect_rows(
        spark.read.parquet(str(data_dir / "documents.parquet")).select("doc_id", "text")
    )
    assert_same_rows(
        collect_rows(queries.near_duplicates(spark, str(data_dir))),
        groups_by_brute_force(rows),
    )


def test_tensored_lsh_collision_rate_matches_theoretical_probability():
    rng, config = random.Random(2), SimilarityConfig()
    assert config.miss_probability(0.75) < 5e-5
    base_texts = [random_text(rng, 44) for _ in range(1_500)]
    texts = [
        text
        for base_text in base_texts
        for text in (base_text, f"{base_text} {random_text(rng, 60)}")
    ]
    signatures = near_duplicates._compute_signatures(
        config, pa.array(texts)
    ).to_pylist()
    pairs = zip(signatures[::2], signatures[1::2], strict=True)
    collisions = [
        all(set(sig_a[side]) & set(sig_b[side]) for side in ("left", "right"))
        for sig_a, sig_b in pairs
    ]
    assert sum(collisions) / len(collisions) == pytest.approx(
        1 - config.miss_probability(0.4), abs=0.05
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(3), 50)
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        (None, text),
        (None, text),
        (1, None),
        (2, None),
        (3, ""),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (7, "one version"), (7, "another version")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "kept")),
        [(doc_id, "extra") for doc_id in (5, None, None, 1, 2, 3, 7)],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_empty_documents_df(spark)).count() == 0
