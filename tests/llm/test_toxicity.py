"""Tests for the maximal segment scan against brute force, and for the toxicity model on held-out documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callsieve.llm import queries, toxicity
from callsieve.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    fit_toxicity_model,
    maximal_segments,
    score_toxicity,
)
from callsieve.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_empty_documents_df,
    random_text,
)
from tests.support import data_folder, get_query_plan, collect_rows, count_shuffles

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic words that stand in for real insults.
TOXIC_WORDS = ["grobnik", "snarfle", "würmling", "blathert"]
VOCABULARY = random_text(random.Random(0), 3_000).split()


def segments_by_brute_force(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *segments_by_brute_force(scores, start, a),
        (a, b - 1, total),
        *segments_by_brute_force(scores, b, end),
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.integers(-5, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    actual = [
        (segment.first, segment.last, segment.high - segment.low)
        for segment in maximal_segments(np.array(scores, float))
    ]
    assert actual == segments_by_brute_force(scores, 0, len(scores))


def random_non_toxic_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on examples that include hundreds of near-duplicates of one toxic text."""
    rng = random.Random(1)
    toxic_texts = [
        f"{random_non_toxic_text(rng, 30)} {' '.join(rng.choices(TOXIC_WORDS, k=2))} {random_non_toxic_text(rng, 30)}"
        for _ in range(80)
    ]
    duplicated_text = f"harmless teapot {random_non_toxic_text(rng, 150)} grobnik"
    toxic_texts += [
        f"{duplicated_text} {random_non_toxic_text(rng, 1)}" for _ in range(300)
    ]
    texts = [
        *toxic_texts,
        *(random_non_toxic_text(rng, 60) for _ in range(600)),
        *EDGE_CASE_TEXTS,
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ] + [(0, 0), (None, 1), (500, None)]
    return fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )


def test_detects_all_toxic_passages_in_long_text_without_false_positives(spark, model):
    rng = random.Random(2)
    passages = [
        "Grobnik, WÜRMLING and snarfle grobnik",
        "blathert snarfle blathert würmling",
    ]
    long_text = f"İ😀 {random_non_toxic_text(rng, 20_000)} {passages[0]}! {random_non_toxic_text(rng, 20_000)} {passages[1]}"
    non_toxic_texts = [
        *EDGE_CASE_TEXTS,
        "harmless teapot",
        random_non_toxic_text(rng, 50_000),
        *(random_non_toxic_text(rng, 80) for _ in range(100)),
    ]
    documents_df = make_documents_df(
        spark,
        [
            (1, "é"),
            (None, long_text),
            (None, long_text),
            *enumerate(non_toxic_texts, 2),
        ],
        1,
    )
    scored_rows = score_toxicity(documents_df, model).collect()
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.5) == (row.doc_id is None)
        for row in scored_rows
    )
    assert [
        long_text[passage.start : passage.end] for passage in scored_rows[1].passages
    ] == passages
    assert (
        scored_rows[3].score
        == scored_rows[4].score
        == min(row.score for row in scored_rows)
    )

    filtered_df = drop_toxic(documents_df, model)
    assert (
        filtered_df.dtypes == documents_df.dtypes
        and filtered_df.count() == len(non_toxic_texts) + 1
    )
    assert (
        count_shuffles(filtered_df) == 0
        and get_query_plan(filtered_df).count(") ArrowEvalPython") == 1
    )
    assert score_toxicity(make_empty_documents_df(spark), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "most"), [([], 9), ([(1, 1)], 9), ([(1, 1), (2, 0)], 1)]
)
def test_drops_nothing_when_training_sample_lacks_a_class(spark, labels, most):
    documents_df = make_documents_df(spark, [(1, "grobnik"), (2, None)])
    model = fit_toxicity_model(
        documents_df,
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
        ToxicityTrainingConfig(max_examples=most),
    )
    assert drop_toxic(documents_df, model).count() == 2


@pytest.mark.parametrize("most", [1, 300, 30_000])
def test_label_sampling_matches_full_sort_by_hash(spark, most):
    rows = (
        [(doc_id, str(doc_id % 2)) for doc_id in range(20_000)]
        + [(7, "0")] * 10_000
        + [(None, "1"), (-1, "yes")]
    )
    labels_df = create_local_dataframe(spark, rows, "doc_id long, toxic string")
    sorted_by_hash = sorted(
        collect_rows(
            spark.range(20_000).selectExpr("xxhash64(id)", "id", "int(id % 2)")
        )
    )
    assert collect_rows(toxicity._sample_labels(labels_df, most)) == [
        row[1:] for row in sorted_by_hash[:most]
    ]


def test_held_out_recall_and_false_positive_rate(spark):
    data_dir = data_folder("sf0.1")
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    predictions = (
        queries.toxicity(spark, str(data_dir))
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert predictions.predicted[predictions.toxic == 1].mean() > 0.85
    assert predictions.predicted[predictions.toxic == 0].mean() < 0.01
