"""Filter, deduplicate, mask and tokenize raw documents for model training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py --data TABLES --output TOKENS

The data directory contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage's
output is materialized in the shared scratch space, so losing an executor only reruns its own tasks.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from callsieve.llm.chunked_bpe import encode_documents
from callsieve.llm.decontamination import drop_contaminated
from callsieve.llm.near_duplicates import drop_near_duplicates
from callsieve.llm.personal_data import mask_personal_data
from callsieve.llm.queries import WORD_VOCABULARY
from callsieve.llm.toxicity import drop_toxic, fit_toxicity_model
from callsieve.llm.vocabulary import resolve_vocabulary_path
from callsieve.session import get_spark_session
from callsieve.sources.tables import read_table
from callsieve.workspace import Scratch, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop rows with a toxicity probability above 0.5.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Nothing is dropped
    unless the labels include both classes. All stages accept empty input and process long texts without
    truncation. Extra columns of any name are passed through until the final stage drops them.
    """
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. Rows with no words or a null ID are all kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least 75% of a benchmark item, regardless of ID. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for non-null texts. No rows are dropped."""
    masked_df = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and their decoded text. Null and empty texts produce no tokens."""
    return encode_documents(docs, resolve_vocabulary_path(WORD_VOCABULARY))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_identifiers),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Intermediate tables are deleted afterwards."""
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mask and tokenize a corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the tokenized documents"
    )
    args = parser.parse_args(argv)
    run(get_spark_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
