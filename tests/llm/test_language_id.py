"""Tests for language identification on held-out texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from callsieve.llm import queries
from callsieve.llm.language_id import (
    LanguageTrainingConfig,
    fit_language_model,
    identify_languages,
)
from callsieve.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_empty_documents_df,
    random_text,
)
from tests.support import data_folder, get_query_plan, count_shuffles

# Synthetic languages. The first two share most letters, so single words are often ambiguous.
LETTERS = {"aa": "aeioustnk", "bb": "aeioustnr", "cc": "абвгдеж"}
LABELLED_SCHEMA = "text string, lang string"
FAST_TRAINING_CONFIG = LanguageTrainingConfig(steps=500, buckets=1 << 14)


def make_labelled_rows() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (random_text(rng, 100, letters), lang)
        for lang, letters in LETTERS.items()
        for _ in range(120)
    ]
    return [*rows, *rows[:1] * 500, (None, "zz"), ("123", "zz"), ("unlabelled", None)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_local_dataframe(spark, make_labelled_rows(), LABELLED_SCHEMA),
        FAST_TRAINING_CONFIG,
    )


def test_rejects_low_confidence_predictions_and_scores_are_calibrated(spark, model):
    rng = random.Random(2)
    labels = [lang for lang in LETTERS for _ in range(700)]
    rows = [
        (doc_id, random_text(rng, rng.choice([1, 1, 2, 40]), LETTERS[lang]))
        for doc_id, lang in enumerate(labels)
    ]
    predictions = identify_languages(make_documents_df(spark, rows), model).toPandas()
    is_correct = predictions.language == np.array(labels)[predictions.doc_id]
    assert model.languages == list(LETTERS)
    assert 0.7 < predictions.accepted.mean() < 1
    assert (
        is_correct[predictions.accepted].mean()
        > 0.95
        > 0.8
        > is_correct[~predictions.accepted].mean()
    )
    assert predictions.score.mean() == pytest.approx(is_correct.mean(), abs=0.03)


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(3)
    long_text = f"{random_text(rng, 5_000, LETTERS['aa'])} {random_text(rng, 200_000, LETTERS['cc'])}"
    docs_df = make_documents_df(
        spark,
        [*enumerate([*EDGE_CASE_TEXTS, "12 ٣"]), (None, long_text), (None, long_text)],
        1,
    )
    predictions = identify_languages(docs_df, model).collect()
    assert [row.doc_id for row in predictions if row[1:] == ("und", 0.0, False)] == [
        0,
        1,
        2,
        4,
        8,
    ]
    assert all(0 <= row.score <= 1 for row in predictions)
    assert [row.language for row in predictions[-2:]] == ["cc", "cc"]
    assert identify_languages(make_empty_documents_df(spark), model).count() == 0


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    retrained = fit_language_model(
        create_local_dataframe(
            spark, list(dict.fromkeys(make_labelled_rows()))[::-1], LABELLED_SCHEMA
        ),
        FAST_TRAINING_CONFIG,
    )
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.threshold == model.threshold
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], "und"), ([("one", "aa")], "aa"), ([("x" * 101, "aa")], "und")],
)
def test_trains_with_zero_or_one_example_within_byte_limit(spark, rows, expected):
    model = fit_language_model(
        create_local_dataframe(spark, rows, LABELLED_SCHEMA),
        LanguageTrainingConfig(steps=5, max_bytes=100),
    )
    assert (
        identify_languages(make_documents_df(spark, [(1, "text")]), model)
        .first()
        .language
        == expected
    )


def test_classifies_held_out_documents_in_one_pass(spark):
    data_dir = data_folder("sf0.01")
    predictions_df = queries.languages(spark, str(data_dir))
    assert (
        count_shuffles(predictions_df) == 0
        and get_query_plan(predictions_df).count(") ArrowEvalPython") == 1
    )
    held_out_df = predictions_df.where("held_out").join(
        spark.read.parquet(str(data_dir / "documents.parquet")), "doc_id"
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )
