"""Near-duplicate detection using MinHash with tensored banding and exact verification.

1. Each document gets two small collections of half keys. Documents with identical shingle sets are
   deduplicated to a single representative.
2. Each pair of a left and a right half key is the key of one hash table. Only half keys shared with
   another document are expanded, so a document with no collisions is never added to a table.
3. The most central member of a bucket is its leader, and buckets with the same leader form a candidate
   group. Every candidate pair therefore shares a group, without the pairs ever being materialized.
4. Candidate groups are verified on full shingle sets, in blocks of bounded size. Each block emits
   only the edges needed to span its connected components.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from callsieve.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    minhash_signatures,
    mix64,
    matrix_to_ragged,
    shingles,
    tokenize_whitespace,
)
from callsieve.llm.columns import sanitize_text
from callsieve.llm.tasks import map_groups, apply_text_udf, to_struct_array
from callsieve.operators.components import connected_components
from callsieve.operators.joins import salted_join
from callsieve.workspace import Scratch, materialize

# Block load is measured in shingles, plus this fixed overhead per document.
LOAD_PER_DOCUMENT = 256

# For parallelism, blocks target the minimum load until a group has ENOUGH_BLOCKS. They never far exceed the maximum.
MIN_BLOCK_LOAD = 1 << 16
MAX_BLOCK_LOAD = 1 << 20
ENOUGH_BLOCKS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are near-duplicates if their shingle sets have a Jaccard similarity of at least ``percent``.

    The left and right collections each have ``halves`` half keys of ``hashes_per_half`` MinHash values.
    The defaults give 400 tables with six-value keys from 120 hashes, whereas plain banding needs 2,400.
    """

    shingle_words: int = 5
    percent: int = 75
    halves: int = 20
    hashes_per_half: int = 3

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that a pair with this similarity shares no table key.

        With the defaults, this is 4e-5 at 0.75 and 1e-6 at 0.8.
        """
        side_miss_probability = (1 - jaccard**self.hashes_per_half) ** self.halves
        return 1 - (1 - side_miss_probability) ** 2

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        return shingles(
            tokenize_whitespace(texts).hashes(), self.shingle_words
        ).distinct()


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept.
    Words are split on ASCII whitespace, with A to Z lowercased, and shingles are compared by 64-bit
    hash. A text shorter than a shingle counts as one shingle. A null or blank text has no shingles
    and never matches. Rows are deduplicated by id, keeping the text with the largest hash. Rows with
    a null id are excluded, and empty input gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    sketch = apply_text_udf(spark, partial(_compute_signatures, similarity), _SKETCH)
    with Scratch(spark) as scratch:
        sketches = scratch.store(
            _deduplicate_by_id(texts, sketch).select("doc_id", "chosen.*")
        )
        representatives = scratch.store(
            sketches.groupBy("fingerprint").agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("count"),
                *(first(name).alias(name) for name in ("n_shingles", "left", "right")),
            )
        )
        memberships = _build_candidate_groups(
            representatives.where(col("n_shingles") > 0), scratch
        )
        roots = connected_components(
            _verify_candidates(memberships, texts, similarity, scratch)
        )
        components = representatives.join(
            roots, col("doc_id") == col("node"), "left"
        ).select("fingerprint", coalesce("root", "doc_id").alias("root"))
        labelled = salted_join(
            sketches,
            components,
            ["fingerprint"],
            spread_by="doc_id",
            counts=representatives,
        )
        component_id = when(col("n_shingles") > 0, col("root")).otherwise(col("doc_id"))
        is_kept = component_id == col("doc_id")
        return materialize(
            labelled.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``near_duplicate_groups`` group, with all columns. Rows with a null id are always kept."""
    duplicate_ids = (
        near_duplicate_groups(documents, similarity)
        .where(~col("kept"))
        .select("doc_id")
    )
    unique_by_id = _deduplicate_by_id(
        documents.where(col("doc_id").isNotNull()), struct("*")
    )
    deduplicated = unique_by_id.join(duplicate_ids, "doc_id", "left_anti").select(
        "chosen.*"
    )
    return deduplicated.union(documents.where(col("doc_id").isNull()))


def _deduplicate_by_id(documents: DataFrame, value: Column) -> DataFrame:
    """For each id, return ``value`` from the row with the largest text hash, as the ``chosen`` column."""
    versions = documents.select(
        "doc_id", value.alias("chosen"), xxhash64(sanitize_text()).alias("version")
    )
    return versions.groupBy("doc_id").agg(max_by("chosen", "version").alias("chosen"))


_SKETCH = "struct<n_shingles: long, fingerprint: binary, left: array<long>, right: array<long>>"


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Compute the size, 128-bit fingerprint, and left and right half keys of each text's shingle set."""
    shingle_sets = similarity.shingle_sets(texts)
    fingerprints = np.stack(
        [
            shingle_sets.reduce(),
            shingle_sets.holding(mix64(shingle_sets.values)).reduce(),
        ],
        axis=1,
    )
    n_half_keys = 2 * similarity.halves
    half_keys = np.arange(n_half_keys, dtype=np.uint64)
    for min_hashes in np.hsplit(
        minhash_signatures(shingle_sets, n_half_keys * similarity.hashes_per_half),
        similarity.hashes_per_half,
    ):
        half_keys = mix64(half_keys * GOLDEN_GAMMA + min_hashes)
    left, right = (
        matrix_to_ragged(side).to_lists()
        for side in np.hsplit(half_keys.view(np.int64), 2)
    )
    return to_struct_array(
        n_shingles=shingle_sets.lengths,
        fingerprint=matrix_to_ragged(fingerprints).to_binary(),
        left=left,
        right=right,
    )


def _build_candidate_groups(representatives: DataFrame, scratch: Scratch) -> DataFrame:
    """Return distinct (``leader``, ``doc_id``, ``load``) membership rows for buckets with more than one member."""
    half_keys = representatives.select("doc_id", explode("left").alias("half"))
    shared_half_keys = scratch.store(
        half_keys.groupBy("half").count().where(col("count") > 1)
    )
    candidates = scratch.store(
        salted_join(
            half_keys,
            shared_half_keys,
            ["half"],
            spread_by="doc_id",
            counts=shared_half_keys,
        )
        .groupBy("doc_id")
        .agg(collect_list("half").alias("left"), F.sum("count").alias("collisions"))
        .join(representatives.select("doc_id", "n_shingles", "right"), "doc_id")
    )
    # An original text collides more than its variants. Making it the leader verifies them all in one pass.
    centrality = shiftleft("collisions", 20) + pmod(xxhash64("doc_id"), lit(1 << 20))
    bucket_entries = (
        candidates.withColumns(
            {"centrality": centrality, "load": col("n_shingles") + LOAD_PER_DOCUMENT}
        )
        .withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
        .select("doc_id", "load", "centrality", xxhash64("left", "right").alias("key"))
    )
    buckets = scratch.store(
        bucket_entries.groupBy("key")
        .agg(max_by("doc_id", "centrality").alias("leader"), count("*").alias("count"))
        .where(col("count") > 1)
    )
    memberships = salted_join(
        bucket_entries,
        buckets.drop("count"),
        ["key"],
        spread_by="doc_id",
        counts=buckets,
    )
    return scratch.store(memberships.select("leader", "doc_id", "load").distinct())


def _verify_candidates(
    memberships: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return edges that span the components of verified near-duplicates within each candidate group."""
    total_load = F.sum("load")
    n_blocks = greatest(
        least(ceil(total_load / MIN_BLOCK_LOAD), lit(ENOUGH_BLOCKS)),
        ceil(total_load / MAX_BLOCK_LOAD),
    )
    group_sizes = scratch.store(
        memberships.groupBy("leader").agg(
            count("*").alias("count"), n_blocks.alias("blocks")
        )
    )
    members = scratch.store(
        salted_join(
            memberships,
            group_sizes.drop("count"),
            ["leader"],
            spread_by="doc_id",
            counts=group_sizes,
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("leader", "blocks", "load")).alias("seats"))
        .join(
            _deduplicate_by_id(texts, col("text")).withColumnRenamed("chosen", "text"),
            "doc_id",
        )
    )

    def verify_blocks(block_members: DataFrame) -> DataFrame:
        schema = "leader long, blocks long, block long, load long, doc_id long, root long, in_core boolean"
        return map_groups(
            block_members,
            ["leader", "block"],
            partial(_verify_block, similarity),
            schema,
        )

    first_pass = scratch.store(
        verify_blocks(
            _build_leader_blocks(members.select("doc_id", "text", inline("seats")))
        )
    )
    multi_block_members = first_pass.where(
        (col("blocks") > 1) & ((col("doc_id") != col("leader")) | (col("block") == 0))
    )
    non_core_blocks = _build_non_core_blocks(
        multi_block_members, members.select("doc_id", "text"), scratch
    )
    return first_pass.union(verify_blocks(non_core_blocks)).select("doc_id", "root")


def _build_leader_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each candidate group into blocks, replicating the leader to every block.

    The leader and the documents connected to it form the group's core.
    """
    assigned_block = array(pmod(xxhash64("doc_id"), "blocks"))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    flagged = members.withColumn("in_core", col("doc_id") == col("leader"))
    return flagged.withColumn(
        "block", explode(when(col("in_core"), all_blocks).otherwise(assigned_block))
    )


def _build_non_core_blocks(
    members: DataFrame, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build blocks that pair each non-core member of a multi-block candidate group with every other member.

    Non-core and core members are split into shards, and each block holds one non-core shard and one
    other shard. The core is already connected, so a large group of duplicates with a few outliers
    takes linear work.
    """
    in_core = col("in_core")
    non_core_load, core_load = (
        F.sum(when(condition, col("load"))) for condition in (~in_core, in_core)
    )
    shard_load = least(
        greatest(non_core_load, lit(MIN_BLOCK_LOAD)), lit(MAX_BLOCK_LOAD)
    )
    shard_counts = scratch.store(
        members.groupBy("leader")
        .agg(
            count("*").alias("count"),
            ceil(non_core_load / shard_load).alias("outer"),
            ceil(core_load / shard_load).alias("inner"),
        )
        .where(col("outer") > 0)
    )
    n_non_core_shards = col("outer")
    n_core_shards = col("inner")
    doc_hash = xxhash64("doc_id")
    shard = when(in_core, n_non_core_shards + pmod(doc_hash, n_core_shards)).otherwise(
        pmod(doc_hash, n_non_core_shards)
    )
    partner_shards = sequence(
        lit(0),
        when(in_core, n_non_core_shards).otherwise(n_non_core_shards + n_core_shards)
        - 1,
    )
    return (
        salted_join(
            members,
            shard_counts.drop("count"),
            ["leader"],
            spread_by="doc_id",
            counts=shard_counts,
        )
        .join(texts, "doc_id")
        .withColumn("partner", explode(array_remove(partner_shards, shard)))
        .withColumn(
            "block",
            greatest(shard, "partner") * n_non_core_shards + least(shard, "partner"),
        )
    )


def _verify_block(similarity: SimilarityConfig, block: pa.Table) -> dict:
    doc_ids = block["doc_id"].to_numpy()
    in_core = block["in_core"].to_numpy()
    labels = _label_components(
        similarity.shingle_sets(block["text"]), in_core, similarity.percent
    )
    roots = np.full(labels.max() + 1, doc_ids.max())
    np.minimum.at(roots, labels, doc_ids)
    passthrough_columns = {
        name: block[name] for name in ("leader", "blocks", "block", "load", "doc_id")
    }
    return passthrough_columns | {"root": roots[labels], "in_core": labels == 0}


def _label_components(
    shingle_sets: Ragged, in_core: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Label the connected components of a block. The core and everything connected to it get label 0.

    Each visited set is compared with the unvisited ones. Shingles that occur only once in the block
    are excluded, and the remaining counts prune most pairs without computing their intersection.
    """
    _, shingle_ids, shingle_counts = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    shared_shingles = shingle_sets.holding(shingle_ids).where(
        shingle_counts[shingle_ids] > 1
    )
    sizes = shingle_sets.lengths
    shared_sizes = shared_shingles.lengths
    labels = np.zeros(len(shingle_sets), np.int64)
    current_label = 0
    stack = np.flatnonzero(in_core).tolist()
    unvisited = np.flatnonzero(~in_core)
    pivot_by_shingle = np.full(len(shingle_counts), -1, np.int32)
    while len(unvisited):
        if not stack:
            current_label += 1
            stack, unvisited = [unvisited[0]], unvisited[1:]
            labels[stack] = current_label
        pivot = stack.pop()
        # 100 * overlap >= threshold_percent * union, where union = sum of both sizes - overlap.
        min_scaled_overlap = threshold_percent * (sizes[pivot] + sizes[unvisited])
        is_match = (100 + threshold_percent) * np.minimum(
            shared_sizes[pivot], shared_sizes[unvisited]
        ) >= min_scaled_overlap
        if is_match.any():
            pivot_by_shingle[shared_shingles[pivot]] = pivot
            candidates = shared_shingles.take(unvisited[is_match])
            overlaps = candidates.holding(
                pivot_by_shingle[candidates.values] == pivot
            ).reduce()
            is_match[is_match] = (
                100 + threshold_percent
            ) * overlaps >= min_scaled_overlap[is_match]
            labels[unvisited[is_match]] = current_label
            stack += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
    return labels
