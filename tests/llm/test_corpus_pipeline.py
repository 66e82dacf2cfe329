"""Tests that each pipeline stage drops or modifies only the rows it targets."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from callsieve.sources.tables import create_local_dataframe, read_table
from callsieve.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_empty_documents_df,
    random_text,
)
from tests.support import assert_same_rows, collect_rows


def write_input_tables(data_dir, docs_df, labels: list, benchmark_items: list) -> str:
    spark = docs_df.sparkSession
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    create_local_dataframe(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus with test cases for every stage. The toxic words and the email address are synthetic."""
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    rows = [(n, random_text(rng, 80)) for n in range(100)]
    rows += [
        (n, f"{random_text(rng, 40)} grobnik snarfle {random_text(rng, 40)}")
        for n in range(100, 130)
    ]
    rows += [
        (200, rows[0][1]),
        (201, replace_random_words(rng, rows[1][1], 1)),
        (300, f"{random_text(rng, 900)} {benchmark_text}"),
    ]
    rows += [
        (400, "Write to ann@mail.example today"),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, 500),
        rows[5],
    ]
    labels = [(n, int(n >= 100)) for n in range(125)]
    return write_input_tables(
        tmp_path_factory.mktemp("corpus"),
        make_documents_df(spark, rows),
        labels,
        [(0, benchmark_text)],
    ), dict(rows)


def test_each_stage_affects_only_targeted_rows(spark, planted):
    data_dir, texts_by_id = planted
    docs_df, expected_texts = read_table(spark, data_dir, "documents"), dict(
        texts_by_id
    )
    dropped_ids_by_stage = {
        "toxicity": range(100, 130),
        "near_duplicates": [200, 201],
        "decontamination": [300],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected_texts = {
            doc_id: text
            for doc_id, text in expected_texts.items()
            if doc_id not in dropped_ids_by_stage.get(name, ())
        }
        expected_texts |= (
            {400: "Write to <EMAIL> today"} if name == "personal_data" else {}
        )
        rows = [
            *expected_texts.items(),
            *([(5, texts_by_id[5])] if name == "toxicity" else []),
        ]
        assert docs_df.dtypes == input_df.dtypes
        expected = [
            (doc_id, text, None if text is None else len(text)) for doc_id, text in rows
        ]
        assert_same_rows(
            collect_rows(docs_df.select("doc_id", "text", "n_chars")), expected
        )


def test_pipeline_writes_tokens_for_retained_documents(spark, planted, tmp_path):
    corpus_pipeline.main(["--data", planted[0], "--output", str(tmp_path / "tokens")])
    decoded = dict(
        collect_rows(
            spark.read.parquet(str(tmp_path / "tokens")).select("doc_id", "decoded")
        )
    )
    assert decoded.keys() == {
        *range(100),
        400,
        None,
        *range(500, 500 + len(EDGE_CASE_TEXTS)),
    }
    assert decoded[400] == "write</w> to</w> <</w> email</w> ></w> today</w>"


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(tmp_path, make_empty_documents_df(spark), [], [])
        ).count()
        == 0
    )
