"""Approximate nearest neighbour search by cosine similarity, using sharded Vamana-style graphs.

Identical vectors are deduplicated into a single node. Nodes are hash-partitioned into shards of
bounded size, and one task builds each shard's graph. Queries are sent to every shard in blocks,
where beam search generates candidates that are then scored exactly and merged.

Input tables need an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
Rows are dropped if the id is null or the vector is null, zero, or has a null or non-finite
component. Duplicate rows count once, and only vectors of the same dimensionality are compared.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    explode,
    first,
    forall,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    try_element_at,
    xxhash64,
)

from callsieve.llm.arrays import matrix_to_ragged
from callsieve.llm.pruned_graph import Graph, build_graph
from callsieve.llm.tasks import arrow_schema, map_groups, configure_executors
from callsieve.workspace import Scratch, materialize

# Target number of vector components per query block. A task holds one shard and one block in memory.
QUERY_BLOCK_COMPONENTS = 1 << 21

_HITS = "query_id long, node_id long, vec_ids array<long>, score double"


@dataclass(frozen=True)
class GraphIndex:
    """A vector index stored as two ordinary DataFrames, which can be saved and loaded like any table.

    ``nodes`` has one row per distinct vector, with its shard and edges. ``members`` maps each
    ``vec_id`` to the ``digest`` of its node.
    """

    nodes: DataFrame
    members: DataFrame


def build_index(
    vectors: DataFrame,
    *,
    shard_vectors: int = 4096,
    degree: int = 32,
    beam: int = 64,
    alpha: float = 1.2,
) -> GraphIndex:
    """Index all valid vectors. ``alpha`` above 1 relaxes pruning, which keeps more edges and shortens searches."""
    digest = struct(
        *(xxhash64(lit(half), "embedding").alias(half) for half in ("high", "low"))
    )
    valid_df = _filter_valid_vectors(vectors).withColumn("digest", digest)
    with Scratch(vectors.sparkSession) as scratch:
        distinct_df = scratch.store(
            valid_df.groupBy("dimensions", "digest").agg(
                F.min("vec_id").alias("node_id"), first("embedding").alias("embedding")
            )
        )
        shard_counts = {
            dim: math.ceil(count / shard_vectors)
            for dim, count in _count_by_dimensions(distinct_df).items()
        }
        sharded_df = distinct_df.withColumn(
            "shard", pmod("digest.high", _lookup_by_dimensions(shard_counts))
        )
        schema = f"{sharded_df.schema.toDDL()}, node int, edges array<int>"
        nodes = map_groups(
            sharded_df,
            ["dimensions", "shard"],
            partial(_build_shard, degree, beam, alpha),
            schema,
        )
        return GraphIndex(
            materialize(nodes),
            materialize(valid_df.select("digest", "vec_id").distinct()),
        )


def search(
    index: GraphIndex, queries: DataFrame, k: int = 5, *, beam: int | None = 96
) -> DataFrame:
    """Return the top ``k`` neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A query never matches its own id. The score is the cosine similarity of the original vectors in
    double precision, and ties go to the smaller id. A query with fewer than ``k`` candidates returns
    all of them, and empty inputs return no rows. A wider ``beam`` improves recall, and None runs a
    brute-force search over all nodes.
    """
    configure_executors(queries.sparkSession)
    # Keep k + 1 ids per node, since one of them may be the query's own id.
    top_members = _top_k_per_key(index.members, "digest", k + 1, "vec_id")
    member_ids = top_members.groupBy("digest").agg(
        collect_list("vec_id").alias("vec_ids")
    )
    queries = _filter_valid_vectors(queries)
    num_shards = _lookup_by_dimensions(
        dict(index.nodes.groupBy("dimensions").agg(F.max("shard") + 1).collect())
    )
    query_counts = _count_by_dimensions(queries)
    num_blocks = _lookup_by_dimensions(
        {
            dim: math.ceil(n * dim / QUERY_BLOCK_COMPONENTS)
            for dim, n in query_counts.items()
        }
    )

    group_keys = ("dimensions", "shard", "block")
    nodes = (
        index.nodes.join(member_ids, "digest")
        .drop("digest")
        .withColumn("block", _explode_range(num_blocks))
    )
    query_blocks = queries.withColumn(
        "block", pmod(xxhash64("vec_id"), num_blocks)
    ).withColumn("shard", _explode_range(num_shards))
    hits_schema = arrow_schema(_HITS)

    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return hits_schema.empty_table()
        return pa.table(_search_shard(shard, block, k + 1, beam), schema=hits_schema)

    hits = (
        nodes.groupBy(*group_keys)
        .cogroup(query_blocks.groupBy(*group_keys))
        .applyInArrow(search_group, _HITS)
    )
    candidates = (
        _top_k_per_key(hits, "query_id", k + 1, desc("score"), "node_id")
        .select("query_id", explode("vec_ids").alias("vec_id"), "score")
        .where(col("vec_id") != col("query_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return _top_k_per_key(candidates, "query_id", k, desc("score"), "vec_id").select(
        "query_id", "rank", "vec_id", "score"
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` (``beam=None``) neighbours in ``approximate``, or 1 if ``exact`` is empty."""
    joined = exact.join(
        approximate.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    hits, total = joined.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )
    dimensions = size("embedding").alias("dimensions")
    return vectors.where(is_valid).select(
        col("vec_id").cast("long"), "embedding", dimensions
    )


def _count_by_dimensions(vectors: DataFrame) -> dict[int, int]:
    return dict(vectors.groupBy("dimensions").count().collect())


def _lookup_by_dimensions(values: dict[int, int]) -> Column:
    """Look up each row's ``dimensions`` in ``values``, returning null if the key is missing."""
    lookup = map_from_arrays(
        lit(list(values)).cast("array<int>"),
        lit(list(values.values())).cast("array<long>"),
    )
    return try_element_at(lookup, col("dimensions"))


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _top_k_per_key(
    df: DataFrame, key: str, count: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``count`` rows per key with their ``rank``. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.where(col("rank") <= count)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _rescale_with_norms(embeddings: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their L2 norms.

    Scaling by a power of two preserves cosine similarity and avoids overflow and underflow in the norms.
    """
    vectors = _to_matrix(embeddings).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _build_shard(degree: int, beam: int, alpha: float, shard: pa.Table) -> dict:
    """Build one shard's graph. The vector nearest the centroid becomes node 0, and the rest follow in hash order."""
    shard = shard.take(np.argsort(shard["digest"].combine_chunks().field("low")))
    vectors, norms = _rescale_with_norms(shard["embedding"])
    unit_vectors = vectors / norms[:, None]
    order = np.roll(
        np.arange(len(unit_vectors)),
        -np.argmax(unit_vectors @ unit_vectors.mean(axis=0)),
    )
    graph = build_graph(unit_vectors[order], degree, beam, alpha)
    shard = shard.take(order)
    columns = dict(zip(shard.column_names, shard.columns, strict=True))
    return columns | {
        "node": np.arange(len(unit_vectors)),
        "edges": matrix_to_ragged(graph.edges).to_lists(),
    }


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, beam: int | None
) -> list:
    """Return a shard's top ``count`` nodes for each query in a block. Queries are deduplicated by id."""
    shard = shard.sort_by("node")
    (vectors, norms), (queries, query_norms) = _rescale_with_norms(
        shard["embedding"]
    ), _rescale_with_norms(block["embedding"])
    graph = Graph(vectors / norms[:, None], _to_matrix(shard["edges"]))
    node_ids = shard["node_id"].to_numpy()
    query_order = np.lexsort(queries.T)
    unique_rows = query_order[
        np.unique(block["vec_id"].to_numpy()[query_order], return_index=True)[1]
    ]
    hits = []
    for rows in np.array_split(unique_rows, math.ceil(len(unique_rows) / graph.batch)):
        unit_queries = queries[rows] / query_norms[rows, None]
        if beam is None:
            candidates = np.argsort(-unit_queries @ graph.vectors.T, axis=1)[
                :, : 16 * count
            ]
        else:
            candidates, _ = graph.search(unit_queries, max(beam, count))
        dot_products = np.einsum("qnd,qd->qn", vectors[candidates], queries[rows])
        scores = np.where(
            candidates >= 0,
            dot_products / (norms[candidates] * query_norms[rows, None]),
            -np.inf,
        )
        top_k = np.lexsort([node_ids[candidates], -scores])[:, :count]
        candidates = np.take_along_axis(candidates, top_k, axis=1)
        scores = np.take_along_axis(scores, top_k, axis=1)
        hits.append(
            (
                rows[np.nonzero(candidates >= 0)[0]],
                candidates[candidates >= 0],
                scores[candidates >= 0],
            )
        )
    query_idx, node_idx, hit_scores = map(np.concatenate, zip(*hits, strict=True))
    return [
        block["vec_id"].take(query_idx),
        node_ids[node_idx],
        shard["vec_ids"].take(node_idx),
        hit_scores,
    ]
