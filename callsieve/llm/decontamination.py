"""Benchmark decontamination using size-partitioned MinHash containment search.

A short item and a long document have a tiny Jaccard similarity even if the document contains the
item, so plain MinHash cannot match them. Instead, items are partitioned by size, and for each
partition a document is split into windows as long as the partition's upper bound. This turns the
containment threshold into a lower bound on the MinHash collision rate, which determines how many
hashes the partition needs. Every candidate is then verified against the whole document.

The benchmark is broadcast as indexes of bounded size, so the documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, size

from callsieve.llm.arrays import (
    Ragged,
    tokenize_alphanumeric,
    minhash_signatures,
    minhash_multipliers,
    concat_ranges,
    shingles,
)
from callsieve.llm.tasks import to_list_array, apply_text_udf, to_struct_array
from callsieve.workspace import materialize

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, shared_shingles: long, item_shingles: long>>"
)

# Upper bound on the index size of one item's signature, with the default settings.
_INDEX_BYTES_PER_ITEM = 3_200


@dataclass(frozen=True)
class ContainmentRule:
    """A document is contaminated by an item if it contains at least ``percent`` of the item's distinct shingles.

    ``miss_probability`` bounds the probability that candidate generation misses such a pair,
    wherever the shingles occur in the document. A benchmark whose index would exceed
    ``max_index_bytes`` is searched in multiple passes over the documents.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_probability: float = 1e-9
    max_index_bytes: int = 128 << 20

    def shingles(self, texts: pa.Array) -> Ragged:
        return shingles(tokenize_alphanumeric(texts).hashes(), self.shingle_words)

    def hashes_needed(self, min_item_size: int, window_size: int) -> int:
        """Return the number of hashes needed to stay within ``miss_probability``.

        Each shared shingle is the minimum of both the item and its window with probability
        1 / (item size + window size).
        """
        collision_probability = (
            self.percent / 100 * min_item_size / (min_item_size + window_size)
        )
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Return one row for each document and each ``benchmark`` item (``item_id``, ``text``) it contains.

    Output columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``.
    Words are lowercased runs of letters and digits, so matching ignores case and punctuation.
    Null texts and texts without words never match, and an item shorter than a shingle only matches
    a document of exactly those words. Null ids are passed through. Duplicate document rows produce
    duplicate matches, while benchmark rows are deduplicated. If either input is empty, so is the result.
    """
    pass_dfs = (
        documents.select("doc_id", inline(matches))
        for matches in _iter_match_columns(benchmark, rule)
    )
    matches_df = reduce(DataFrame.union, pass_dfs)
    return matches_df.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Return the rows with no ``find_contamination`` match, keeping all columns. Does not shuffle the documents."""
    for pass_index, matches in enumerate(_iter_match_columns(benchmark, rule)):
        # Materialize between passes so that a task never holds two indexes in memory.
        documents = (materialize(documents) if pass_index else documents).where(
            size(matches) == 0
        )
    return documents


def _iter_match_columns(
    benchmark: DataFrame, rule: ContainmentRule
) -> Iterator[Column]:
    """Yield a column of each text's matches per batch of benchmark items. Always yields at least one column."""
    spark = benchmark.sparkSession

    def build_match_column(items: list) -> Column:
        broadcast_index = spark.sparkContext.broadcast(_BenchmarkIndex(items, rule))
        return apply_text_udf(
            spark, lambda texts: broadcast_index.value.matches(texts), _MATCHES_SCHEMA
        )

    shingle_set_col = apply_text_udf(
        spark, lambda texts: rule.shingles(texts).distinct().to_binary(), "binary"
    )
    shingle_sets = benchmark.select(
        col("item_id").cast("long"), shingle_set_col.alias("shingles")
    ).distinct()
    batch, batch_bytes = [], 0
    for item in shingle_sets.toLocalIterator():
        item_bytes = len(item.shingles) + _INDEX_BYTES_PER_ITEM
        if batch and batch_bytes + item_bytes > rule.max_index_bytes:
            yield build_match_column(batch)
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += item_bytes
    yield build_match_column(batch)


class _BenchmarkIndex:
    """Shingle sets and signatures for a batch of items. Set sizes within a partition differ by less than 2x."""

    def __init__(self, items: list, rule: ContainmentRule):
        self.rule = rule
        self.item_ids = pa.array([item.item_id for item in items], pa.int64())
        packed = Ragged.of_bytes(
            pa.array([item.shingles for item in items], pa.large_binary())
        )
        self.sets = Ragged(packed.values.view(np.uint64), packed.bounds // 8)
        _, size_classes = np.frexp(self.sets.lengths)
        self.partitions = [
            _IndexPartition(np.flatnonzero(size_classes == size_class), self.sets, rule)
            for size_class in np.unique(size_classes[self.sets.lengths > 0])
        ]

    def matches(self, texts: pa.Array) -> pa.Array:
        doc_shingles = self.rule.shingles(texts)
        collisions = [
            pairs
            for partition in self.partitions
            for pairs in partition.collisions(doc_shingles)
        ]
        pair_keys = [
            doc_indices * len(self.sets) + item_indices
            for doc_indices, item_indices in collisions
        ]
        doc_indices, item_indices = np.divmod(
            np.unique(np.concatenate([np.empty(0, np.int64), *pair_keys])),
            max(len(self.sets), 1),
        )
        candidates = Ragged(
            item_indices, np.searchsorted(doc_indices, np.arange(len(doc_shingles) + 1))
        )
        shared_counts = candidates.holding(np.zeros_like(item_indices))
        for row in np.flatnonzero(candidates.lengths):
            item_sets = self.sets.take(candidates[row])
            sorted_shingles = np.sort(doc_shingles[row])
            nearest = sorted_shingles.take(
                np.searchsorted(sorted_shingles, item_sets.values), mode="clip"
            )
            shared_counts[row][:] = item_sets.holding(
                nearest == item_sets.values
            ).reduce()
        item_sizes = self.sets.lengths[item_indices]
        is_contained = 100 * shared_counts.values >= self.rule.percent * item_sizes
        matches = to_struct_array(
            item_id=self.item_ids.take(item_indices),
            shared_shingles=shared_counts.values,
            item_shingles=item_sizes,
        )
        return to_list_array(
            matches.filter(is_contained), candidates.where(is_contained).bounds
        )


class _IndexPartition:
    """An index of similarly sized items, with one sorted hash table per MinHash function."""

    def __init__(
        self, item_indices: np.ndarray, all_sets: Ragged, rule: ContainmentRule
    ):
        item_sets = all_sets.take(item_indices)
        self.window = int(item_sets.lengths.max())
        self.shortest_document = math.ceil(rule.percent * item_sets.lengths.min() / 100)
        signatures = minhash_signatures(
            item_sets, rule.hashes_needed(item_sets.lengths.min(), self.window)
        ).T
        self.items = item_indices.astype(np.int32)[np.argsort(signatures, axis=1)]
        self.values = np.ascontiguousarray(np.sort(signatures, axis=1))
        # Bitmaps of the values' low bits reject most probes without a binary search.
        self.low_bits = (16 << len(item_indices).bit_length()) - 1
        self.occupied = np.zeros((len(signatures), self.low_bits + 1), bool)
        np.put_along_axis(self.occupied, signatures & self.low_bits, True, axis=1)

    def collisions(
        self, doc_shingles: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of document and item indices where a document window and an item share a MinHash value."""
        window_counts = np.where(
            doc_shingles.lengths >= self.shortest_document,
            -(-doc_shingles.lengths // self.window),
            0,
        )
        doc_indices = np.repeat(np.arange(len(doc_shingles)), window_counts)
        window_starts = doc_shingles.bounds[doc_indices] + self.window * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        # One column per window. A short final window is padded with its last shingle, which does not affect the minimum.
        positions = np.minimum(
            window_starts + np.arange(self.window)[:, None],
            doc_shingles.bounds[doc_indices + 1] - 1,
        )
        windows = doc_shingles.values.astype(np.uint32)[positions]
        tables = zip(
            minhash_multipliers(len(self.values)),
            self.occupied,
            self.values,
            self.items,
            strict=True,
        )
        for multiplier, occupied, values, item_indices in tables:
            min_hashes = (windows * multiplier).min(axis=0)
            probes = np.flatnonzero(occupied.take(min_hashes & self.low_bits))
            # Deduplicate probes per document so that a phrase repeated across windows is looked up only once.
            probes = probes[
                np.unique(
                    doc_indices[probes] << 32 | min_hashes[probes], return_index=True
                )[1]
            ]
            starts, ends = (
                np.searchsorted(values, min_hashes[probes], side)
                for side in ("left", "right")
            )
            yield np.repeat(doc_indices[probes], ends - starts), item_indices[
                concat_ranges(starts, ends - starts)
            ]
