"""Language identification using averaged embeddings of hashed subwords and a linear softmax classifier.

The model is trained by stochastic gradient descent on a bounded sample of labelled texts, and is
then applied to all texts in one pass without a shuffle. Part of the sample is held out to
calibrate the probabilities, since short texts warrant less confidence than long ones, and to
select the confidence threshold below which a prediction is rejected.
"""

from collections import Counter
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    min_by,
    octet_length,
    pmod,
    xxhash64,
)

from callsieve.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    tokenize_alphanumeric,
    mix64,
    concat_ranges,
)
from callsieve.llm.columns import sanitize_text
from callsieve.llm.tasks import apply_text_udf, to_struct_array
from callsieve.sources.tables import create_local_dataframe

UNDETERMINED = "und"

# Subword lengths in bytes. Subwords at the start or end of a word are marked as such.
_SUBWORD_BYTES = (2, 3, 5)

# Maximum words per training example. Longer texts are no harder to classify, so confidence scaling is capped here.
_MAX_EXAMPLE_LENGTH = 64


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling, training and calibration settings for language identification.

    The sample is balanced across languages and limited to ``max_documents`` whole texts and
    ``max_bytes`` in total. The model uses ``4 * buckets * dimensions`` bytes. Calibration selects the
    lowest confidence threshold at which accepted predictions reach ``target_precision``.
    """

    max_documents: int = 20_000
    max_documents_per_language: int = 1_000
    max_bytes: int = 6 << 20
    buckets: int = 1 << 17
    dimensions: int = 16
    steps: int = 2_000
    batch: int = 32
    learning_rate: float = 0.3
    target_precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Logits for a text of n words are scaled by ``sharpness * n ** growth``."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = 0.5

    def probabilities(
        self, mean_embeddings: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        logits = (
            mean_embeddings
            @ self.weights
            * (self.sharpness * n_words.clip(1, _MAX_EXAMPLE_LENGTH) ** self.growth)[
                :, None
            ]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_model(
    documents: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Rows with no language or no letters are ignored, and duplicates count once. If there is no
    training data, the model labels every text as undetermined.
    """
    sample = _sample_by_language(documents, config)
    languages = sorted(set(sample["lang"].to_pylist()))
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.dimensions, config.buckets), np.float32)
    weights = rng.normal(0, 1, (config.dimensions, len(languages))).astype(np.float32)
    model = LanguageModel(languages, embeddings, weights)
    if not languages:
        return model
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    word_ids, subwords = _extract_subword_features(sample["text"], config.buckets)
    is_holdout = sample["rank"].to_numpy() % 8 == 0

    def sample_examples(
        rows: np.ndarray, n_examples: int
    ) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Sample random word spans from ``rows`` and return their subwords, word counts and labels."""
        rows = rng.choice(rows, n_examples)
        text_lengths = word_ids.bounds[rows + 1] - word_ids.bounds[rows]
        n_words = np.minimum(
            (_MAX_EXAMPLE_LENGTH ** rng.random(n_examples)).astype(int), text_lengths
        )
        span_starts = word_ids.bounds[rows] + rng.integers(text_lengths - n_words + 1)
        word_features = subwords.take(
            word_ids.values[concat_ranges(span_starts, n_words)]
        )
        return (
            Ragged(
                word_features.values, word_features.bounds[lengths_to_offsets(n_words)]
            ),
            n_words,
            labels[rows],
        )

    train_rows = np.flatnonzero(~is_holdout)
    for step in range(config.steps):
        _gradient_step(
            model,
            *sample_examples(train_rows, config.batch),
            config.learning_rate * (1 - step / config.steps),
        )
    if not is_holdout.any():
        return model
    return _calibrate(
        model,
        *sample_examples(np.flatnonzero(is_holdout), 4_000),
        config.target_precision,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely ``language``, its probability as ``score``, and ``accepted`` for each row.

    A prediction is accepted if its score reaches the model's calibrated threshold. A text that is
    null or has no letters gets ``und`` with score 0. Texts are not truncated, and ties are broken
    by language name. Null ids and duplicate rows are passed through, and empty input gives an empty result.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = "struct<language: string, score: double, accepted: boolean>"
    prediction = apply_text_udf(
        spark, lambda texts: _predict(broadcast_model.value, texts), result_type
    )
    return documents.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def _sample_by_language(
    documents: DataFrame, config: LanguageTrainingConfig
) -> pa.Table:
    """Sample texts round-robin across languages, within the document and byte limits.

    Texts are hashed into a fixed number of slots per language, and each slot keeps its minimum hash.
    Because this is an aggregation, frequent languages do not cause task skew.
    """
    labelled = documents.where(
        col("lang").isNotNull() & sanitize_text().rlike(r"\p{L}")
    ).select(
        col("lang").cast("string"),
        sanitize_text().alias("text"),
        xxhash64("lang", "text").alias("draw"),
    )
    slot = pmod("draw", lit(config.max_documents_per_language)).alias("slot")
    slots = labelled.groupBy("lang", slot).agg(
        F.min("draw"), min_by(octet_length("text"), "draw")
    )
    language_counts, ranked = Counter(), []
    for language, _, text_hash, text_bytes in slots.orderBy("slot", "lang").take(
        config.max_documents
    ):
        language_counts[language] += 1
        ranked.append((language_counts[language], text_hash, text_bytes))
    selected, remaining_bytes = [], config.max_bytes
    for rank, text_hash, text_bytes in sorted(ranked):
        if text_bytes <= remaining_bytes:
            selected.append((text_hash, rank))
            remaining_bytes -= text_bytes
    sample_keys = broadcast(
        create_local_dataframe(documents.sparkSession, selected, "draw long, rank int")
    )
    return (
        labelled.join(sample_keys, "draw")
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )


def _extract_subword_features(texts: pa.Array, n_buckets: int) -> tuple[Ragged, Ragged]:
    """Return the word ids of each text and the subword hash buckets of each distinct word."""
    words = tokenize_alphanumeric(texts)
    word_ids, vocabulary = pd.factorize(words.hashes().values)
    token_index_by_word = np.empty(len(vocabulary), np.int64)
    token_index_by_word[word_ids] = np.arange(len(word_ids))
    starts = words.starts[token_index_by_word]
    ends = words.ends[token_index_by_word]
    positions = concat_ranges(starts, ends - starts)
    packed_bytes = words.packed(positions, np.repeat(ends, ends - starts) - positions)
    is_word_start = positions == np.repeat(starts, ends - starts)
    bucket_ids = [
        (
            mix64((packed_bytes << 64 - 8 * size) + np.uint64(2 * size) + is_word_start)
            % np.uint64(n_buckets)
        ).view(np.int64)
        for size in _SUBWORD_BYTES
    ]
    subwords = Ragged(
        np.stack(bucket_ids, axis=1).ravel(),
        len(bucket_ids) * lengths_to_offsets(ends - starts),
    )
    return Ragged(word_ids, words.bounds), subwords


def _sums(embeddings: np.ndarray, bags: Ragged) -> np.ndarray:
    """Sum the columns of ``embeddings`` indexed by each bag."""
    return np.stack(
        [bags.holding(dimension.take(bags.values)).reduce() for dimension in embeddings]
    )


def _gradient_step(
    model: LanguageModel,
    bags: Ragged,
    n_words: np.ndarray,
    labels: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one SGD step on a batch's cross-entropy loss. Embeddings of subwords outside the batch are unchanged."""
    mean_embeddings = (_sums(model.embeddings, bags) / bags.lengths.clip(1)).T
    errors = model.probabilities(mean_embeddings, n_words)
    errors[np.arange(len(labels)), labels] -= 1
    embedding_updates = (
        learning_rate * model.weights @ errors.T / bags.lengths.clip(1)
    ).astype(np.float32)
    model.weights[:] -= learning_rate * mean_embeddings.T @ errors / len(labels)
    for dimension, update in zip(
        model.embeddings,
        np.repeat(embedding_updates, bags.lengths, axis=1),
        strict=True,
    ):
        np.subtract.at(dimension, bags.values, update)


def _calibrate(
    model: LanguageModel,
    bags: Ragged,
    n_words: np.ndarray,
    labels: np.ndarray,
    target_precision: float,
) -> LanguageModel:
    """Select the logit scaling that maximizes held-out likelihood, then select the rejection threshold."""
    mean_embeddings = (_sums(model.embeddings, bags) / bags.lengths.clip(1)).T

    def compute_log_likelihood(candidate: LanguageModel) -> float:
        return np.log(
            candidate.probabilities(mean_embeddings, n_words)[
                np.arange(len(labels)), labels
            ]
            + 1e-6
        ).sum()

    param_grid = product(np.geomspace(0.1, 4, 17), np.linspace(0, 1, 6))
    model = max(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in param_grid
        ),
        key=compute_log_likelihood,
    )
    probabilities = model.probabilities(mean_embeddings, n_words)
    order = np.argsort(-probabilities.max(axis=1), kind="stable")
    is_correct = (probabilities.argmax(axis=1) == labels)[order]
    meets_precision = np.cumsum(is_correct) >= target_precision * np.arange(
        1, len(is_correct) + 1
    )
    return replace(
        model,
        threshold=max(
            probabilities.max(axis=1)[order][meets_precision].min(initial=1.0),
            model.threshold,
        ),
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    predicted_labels = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        word_ids, subwords = _extract_subword_features(texts, model.embeddings.shape[1])
        n_subwords = word_ids.holding(subwords.lengths[word_ids.values]).reduce()
        mean_embeddings = (
            _sums(_sums(model.embeddings, subwords), word_ids)
            / np.maximum(n_subwords, 1)
        ).T
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        probabilities = model.probabilities(mean_embeddings, word_ids.lengths)[
            has_letters
        ]
        predicted_labels[has_letters], scores[has_letters] = probabilities.argmax(
            axis=1
        ), probabilities.max(axis=1)
    language_names = pa.array([*model.languages, UNDETERMINED])
    return to_struct_array(
        language=language_names.take(predicted_labels),
        score=scores,
        accepted=scores >= model.threshold,
    )
