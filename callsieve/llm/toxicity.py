"""Detect toxic passages with a maximum-scoring segment search over per-word log-odds.

Each word's log-odds of appearing in a toxic document is estimated from labelled data and smoothed
with a Dirichlet prior. Words with high odds score positive and all others get a small penalty. The
Ruzzo-Tompa algorithm then finds all maximal segments in linear time. The top segment score in clean
text follows an extreme-value distribution (Karlin-Altschul), which gives each passage a
length-adjusted significance. A few insults are therefore still detected in a long text, while
length alone does not cause false positives.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_max,
    broadcast,
    col,
    desc,
    exp,
    greatest,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from callsieve.llm.arrays import (
    Ragged,
    tokenize_alphanumeric,
    minhash_signatures,
    matrix_to_ragged,
    shingles,
)
from callsieve.llm.columns import sanitize_text
from callsieve.llm.tasks import map_slices, apply_text_udf
from callsieve.workspace import Scratch

# Maximum E-value (expected number of chance occurrences in a clean text) of a significant passage.
SIGNIFICANCE_LEVEL = 0.05

# E-value at which a passage gives its text a 50% probability of being toxic, before calibration.
_EVEN_ODDS = 0.002

# MinHash signature length. An example is kept if it is the first occurrence of a majority of its hashes.
_DEDUP_HASH_COUNT = 5


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters and size limits for training the toxicity model.

    ``prior`` is the Dirichlet pseudocount in documents per word, split in proportion to class size.
    A word scores its log-odds minus ``floor`` if it qualifies, and ``-gap`` otherwise. At most
    ``max_examples`` labelled documents are sampled by hash and at most ``max_terms`` words are kept,
    which bounds both broadcasts at 16 bytes per entry.
    """

    prior: float = 3.0
    floor: float = 1.5
    gap: float = 0.02
    max_examples: int = 500_000
    max_terms: int = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null distribution of segment scores, and a logistic mapping from evidence to probability.

    A clean text of n words is expected to have ``rate * n * exp(-decay * s)`` segments scoring at least s.
    """

    terms: np.ndarray
    scores: np.ndarray
    gap: float
    rate: float = 1e-3
    decay: float = 1.0
    slope: float = 3.0
    intercept: float = 0.0


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Other labels and null ids are ignored, and conflicting labels resolve to 1. Exact and near
    duplicates are removed so that a heavily duplicated text does not bias the scores of its words.
    If either class has no examples, the returned model flags nothing as toxic.
    """
    with Scratch(documents.sparkSession) as scratch:
        examples = _deduplicate_examples(
            documents, _sample_labels(labels, config.max_examples), scratch
        )
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), config.gap)
        lexicon = _build_lexicon(
            examples, class_counts[1] / (class_counts[0] + class_counts[1]), config
        )

        def build_model(score_col: str) -> ToxicityModel:
            return ToxicityModel(
                lexicon["term"].to_numpy(), lexicon[score_col].to_numpy(), config.gap
            )

        # Use leave-one-out scores so that an example's own rare words do not leak its label.
        clean_df, toxic_df = (
            _scan_documents(
                examples.where(col("toxic") == label),
                build_model(f"without_{label}"),
                "toxic",
            )
            for label in (0, 1)
        )
        return _calibrate(build_model("score"), scratch.store(clean_df.union(toxic_df)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and significant ``passages``.

    A passage has ``start`` and ``end`` offsets in code points, a ``score``, and an E-value (``expected``):
    the expected number of passages scoring at least as high in a clean text of the same length. Null
    or empty texts have no passages and get the minimum score. Texts are not truncated, and score ties
    go to the shorter segment. Null ids and duplicate rows are preserved, and empty input returns an
    empty DataFrame.
    """
    scanned_df = _scan_documents(documents, model, "doc_id")
    passages = F.filter(
        _passages(model), lambda passage: passage["expected"] <= SIGNIFICANCE_LEVEL
    )
    return scanned_df.select(
        "doc_id", _probability(model).alias("score"), passages.alias("passages")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below ``threshold``, with all columns and no shuffle."""
    scanned_df = _scan_documents(documents, model, struct("*").alias("row"))
    return scanned_df.where(_probability(model) < threshold).select("row.*")


class Segment(NamedTuple):
    """Inclusive word range ``first`` to ``last``, where the cumulative score rises from ``low`` to ``high``."""

    first: int
    last: int
    low: float
    high: float
    lower_before: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments in order, using the linear-time Ruzzo-Tompa algorithm.

    Each new segment finds the nearest predecessor with a smaller ``low`` and merges with it if that
    predecessor also has a smaller ``high``. ``lower_before`` caches the search result to avoid rescans.
    """
    indices = np.flatnonzero(scores > 0)
    totals = np.concatenate([[0], np.cumsum(scores)])
    segments: list[Segment] = []
    for last, low, high in zip(
        indices.tolist(),
        totals[indices].tolist(),
        totals[indices + 1].tolist(),
        strict=True,
    ):
        first, prev_idx = last, len(segments) - 1
        while prev_idx >= 0 and (
            segments[prev_idx].low >= low or segments[prev_idx].high < high
        ):
            previous = segments[prev_idx]
            if previous.low < low:
                first, low = previous.first, previous.low
                del segments[prev_idx:]
            prev_idx = previous.lower_before
        segments.append(Segment(first, last, low, high, prev_idx))
    return segments


def _scan_documents(
    documents: DataFrame, model: ToxicityModel, passthrough_col: Column | str
) -> DataFrame:
    """Return ``passthrough_col`` and a ``scan`` struct with each text's ``n_words`` and maximal ``segments``."""
    spark = documents.sparkSession
    lexicon = spark.sparkContext.broadcast(
        (pd.Index(model.terms), np.append(model.scores, -model.gap))
    )
    scan_type = "struct<n_words: long, segments: array<struct<start: int, end: int, score: double>>>"
    scan = apply_text_udf(
        spark, lambda texts: _scan_texts(texts, *lexicon.value), scan_type
    )
    return documents.select(passthrough_col, scan.alias("scan"))


def _scan_texts(
    texts: pa.Array, terms: pd.Index, term_scores: np.ndarray
) -> list[tuple]:
    words = tokenize_alphanumeric(texts)
    scores = Ragged(
        term_scores[terms.get_indexer(words.hashes().values.view(np.int64))],
        words.bounds,
    )
    segments = [maximal_segments(scores[row]) for row in range(len(texts))]
    byte_spans = [
        (
            words.texts.bounds[row],
            words.starts[first_word + segment.first],
            words.ends[first_word + segment.last],
        )
        for row, first_word in enumerate(words.bounds[:-1].tolist())
        for segment in segments[row]
    ]
    offsets = np.array(byte_spans, np.int64).reshape(-1, 3)
    # Convert byte offsets to code point offsets by subtracting the preceding UTF-8 continuation bytes.
    offsets -= np.searchsorted(
        np.flatnonzero((words.texts.values & 0xC0) == 0x80), offsets
    )
    spans = iter((offsets[:, 1:] - offsets[:, :1]).tolist())
    return [
        (
            n_words,
            [(*next(spans), segment.high - segment.low) for segment in row_segments],
        )
        for n_words, row_segments in zip(scores.lengths.tolist(), segments, strict=True)
    ]


def _log_e_value(segment: Column, model: ToxicityModel) -> Column:
    return log(model.rate * col("scan.n_words")) - model.decay * segment["score"]


def _passages(model: ToxicityModel) -> Column:
    return transform(
        "scan.segments",
        lambda seg: seg.withField("expected", exp(_log_e_value(seg, model))),
    )


def _evidence(model: ToxicityModel) -> Column:
    """Return the log-scaled total surprisal of the top segment and all other significant segments.

    The result is centred on even odds, so changing the logistic slope does not shift the midpoint.
    """

    def surprisal(segment: Column) -> Column:
        """Compute log(1 + 1 / E-value) without overflow. This approximates the segment's negative log-probability."""
        log_expected = _log_e_value(segment, model)
        return greatest(-log_expected, lit(0.0)) + log1p(exp(-F.abs(log_expected)))

    surprisals = transform("scan.segments", surprisal)
    significant = F.filter(
        surprisals, lambda x: x >= math.log1p(1 / SIGNIFICANCE_LEVEL)
    )
    total = aggregate(significant, lit(0.0), lambda acc, x: acc + x)
    return log1p(greatest(total, array_max(surprisals))) - math.log1p(
        math.log1p(1 / _EVEN_ODDS)
    )


def _probability(model: ToxicityModel) -> Column:
    return 1 / (1 + exp(-(model.intercept + model.slope * _evidence(model))))


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample the ``limit`` labelled ids with the smallest hashes, along with their labels.

    A plain top-k would send ``limit`` rows from every partition to a single task, so rows are first
    filtered to a hash range expected to contain about twice that many ids.
    """
    label = col("toxic").try_cast("int")
    id_hash = xxhash64("doc_id")
    valid_df = labels.where(col("doc_id").isNotNull() & label.isin(0, 1))
    num_ids = valid_df.agg(approx_count_distinct("doc_id")).first()[0]
    in_range = id_hash / 2.0**64 + 0.5 <= 2 * (limit + 100) / max(num_ids, 1)
    return (
        valid_df.where(in_range)
        .groupBy("doc_id")
        .agg(F.max(label).alias("toxic"))
        .orderBy(id_hash)
        .limit(limit)
    )


def _deduplicate_examples(
    documents: DataFrame, sampled_labels: DataFrame, scratch: Scratch
) -> DataFrame:
    signature = apply_text_udf(
        documents.sparkSession, _compute_signatures, "array<long>"
    )
    labelled_df = documents.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = scratch.store(
        labelled_df.withColumns(
            {"signature": signature, "row": monotonically_increasing_id()}
        )
    )
    first_occurrences = scratch.store(
        examples.select("doc_id", "row", "toxic", posexplode("signature"))
        .groupBy("toxic", "pos", "col")
        .agg(F.min(struct("doc_id", "row"))["row"].alias("row"))
        .groupBy("row")
        .count()
        .where(col("count") > _DEDUP_HASH_COUNT / 2)
    )
    return examples.join(broadcast(first_occurrences), "row", "left_semi").select(
        "text", "toxic"
    )


def _compute_signatures(texts: pa.Array) -> pa.Array:
    return matrix_to_ragged(
        minhash_signatures(
            shingles(tokenize_alphanumeric(texts).hashes(), 3), _DEDUP_HASH_COUNT
        )
    ).to_lists()


def _build_lexicon(
    examples: DataFrame, toxic_rate: float, config: ToxicityTrainingConfig
) -> pa.Table:
    """Return each predictive ``term`` with its ``score`` and a leave-one-out score for each label."""

    def score(n_toxic: Column, n_clean: Column) -> Column:
        log_odds = log(n_toxic / toxic_rate + config.prior) - log(
            n_clean / (1 - toxic_rate) + config.prior
        )
        return when(
            (n_toxic >= 2) & (log_odds > config.floor), log_odds - config.floor
        ).otherwise(-config.gap)

    n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
    return (
        map_slices(examples, _count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(
            score(n_toxic, n_clean).alias("score"),
            score(n_toxic, greatest(n_clean - 1, lit(0))).alias("without_0"),
            score(n_toxic - 1, n_clean).alias("without_1"),
        )
        .where(col("without_0") > 0)
        .orderBy(desc("score"), "term")
        .limit(config.max_terms)
        .toArrow()
    )


def _count_terms(examples: pa.RecordBatch) -> dict:
    term_sets = tokenize_alphanumeric(examples["text"]).hashes().distinct()
    codes, terms = pd.factorize(term_sets.values.view(np.int64))
    is_toxic = examples["toxic"].to_numpy()[term_sets.owners] == 1
    n_toxic, n_clean = (
        np.bincount(codes[mask], minlength=len(terms)) for mask in (is_toxic, ~is_toxic)
    )
    return {"term": terms, "toxic": n_toxic, "clean": n_clean}


def _calibrate(model: ToxicityModel, scanned_df: DataFrame) -> ToxicityModel:
    """Fit the null distribution on the clean examples, then the logistic calibration on all examples."""
    total_score = aggregate("scan.segments.score", lit(0.0), lambda acc, x: acc + x)
    sums = (
        F.sum("scan.n_words"),
        F.sum(size("scan.segments")),
        F.sum(total_score.cast("decimal(24, 6)")),
    )
    n_words, n_segments, score_sum = (
        scanned_df.where(col("toxic") == 0).agg(*sums).first()
    )
    model = replace(
        model,
        rate=(n_segments + 1) / (n_words + 1000),
        decay=(n_segments + 1) / (float(score_sum) + 1),
    )
    histogram = (
        scanned_df.groupBy(F.round(_evidence(model), 2), "toxic").count().collect()
    )
    intercept, slope = _fit_logistic_regression(
        *np.array(sorted(histogram)).T, np.array([model.intercept, model.slope])
    )
    return replace(model, intercept=float(intercept), slope=max(float(slope), 0.0))


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit the intercept and slope with damped Newton steps.

    A weak L2 penalty toward ``prior`` keeps the coefficients finite when the classes are separable.
    """
    l2_penalty, coefs = 0.05, prior.copy()
    features = np.stack([np.ones_like(evidence), evidence], axis=1)
    for _ in range(200):
        predicted = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        gradient = features.T @ (weights * (predicted - labels)) + l2_penalty * (
            coefs - prior
        )
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / math.hypot(1, 2 * np.linalg.norm(step))
    return coefs
