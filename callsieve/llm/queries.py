"""Queries that run each operator with production settings on the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from callsieve.llm import neighbours
from callsieve.llm.chunked_bpe import encode_documents
from callsieve.llm.columns import in_fold
from callsieve.llm.decontamination import find_contamination
from callsieve.llm.language_id import fit_language_model, identify_languages
from callsieve.llm.main_text import extract_main_text
from callsieve.llm.near_duplicates import near_duplicate_groups
from callsieve.llm.packing import write_packed
from callsieve.llm.personal_data import SEED_PATTERNS, find_personal_data
from callsieve.llm.secret_scan import KNOWN_SECRET_PATTERNS, find_secrets
from callsieve.llm.toxicity import fit_toxicity_model, score_toxicity
from callsieve.llm.vocabulary import resolve_vocabulary_path
from callsieve.sources.tables import read_table
from callsieve.workspace import new_scratch_path

LOSSLESS_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed training sequences of 2,048 tokens, and return the written table."""
    documents = read_table(spark, data_dir, "documents")
    return write_packed(
        documents,
        resolve_vocabulary_path(LOSSLESS_VOCABULARY),
        new_scratch_path(spark, "sequences"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spans of known credential formats and other random-looking strings, with counts per known format."""
    return _span_report(
        find_secrets(read_table(spark, data_dir, "documents")),
        list(KNOWN_SECRET_PATTERNS),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~held_out))
    )
    language = col("language").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), language, "score", "accepted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's validated and context-inferred PII spans, with counts per validated kind."""
    return _span_report(
        find_personal_data(read_table(spark, data_dir, "documents")),
        list(SEED_PATTERNS),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests for comparing runs or tokenizers."""
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(
        documents, resolve_vocabulary_path(WORD_VOCABULARY), packed_ids=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings), embeddings.where(col("vec_id") % 50 == 0), 5
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages. A fifth of the labels are held out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the fraction of it that matches."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the deterministic rule-based spans, plus all spans serialized as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )
