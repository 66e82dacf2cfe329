"""Tests for graph-based nearest neighbour search against brute-force cosine similarity in NumPy."""

import math

import numpy as np
from pyspark.sql.functions import lit

from callsieve.llm import neighbours, queries
from callsieve.llm.neighbours import build_index, recall, search
from callsieve.llm.pruned_graph import Graph, build_graph
from callsieve.sources.tables import create_local_dataframe
from tests.llm.support import CONFLICTING_COLUMNS
from tests.support import assert_same_rows, data_folder, collect_rows


def make_vectors_df(spark, rows):
    df = create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_by_brute_force(rows: list[tuple], query_stride: int) -> list[tuple]:
    ids = [row[0] for row in rows]
    vectors = normalize_vectors(np.array([row[1] for row in rows]))
    results = []
    for query_id, query in zip(ids, vectors, strict=True):
        if query_id % query_stride == 0:
            scores = (vectors * query).sum(axis=1)
            candidates = sorted(
                (-score, vec_id)
                for vec_id, score in zip(ids, scores, strict=True)
                if vec_id != query_id
            )
            results += [
                (query_id, rank, vec_id, float(-neg_score))
                for rank, (neg_score, vec_id) in enumerate(candidates[:5], 1)
            ]
    return results


def test_pruning_drops_edges_occluded_by_closer_neighbours():
    angles = np.radians([0, 10, 20, -40, 100])
    graph = Graph(np.column_stack([np.cos(angles), np.sin(angles)]), np.empty((5, 0)))
    node = np.array([0])
    candidates = np.array([[2, 4, 1, 0, 3, -1, 1]])
    assert graph.prune(node, candidates, 4, 1.0).tolist() == [[1, 3, -1, -1]]
    assert graph.prune(node, candidates, 4, 1.2).tolist() == [[1, 3, 4, -1]]


def test_narrow_beam_has_high_recall_and_few_expansions_on_clustered_data():
    rng = np.random.default_rng(1)
    points = normalize_vectors(
        rng.normal(size=(20, 24))[rng.integers(20, size=3_200)]
        + 0.05 * rng.normal(size=(3_200, 24))
    )
    graph = build_graph(points[200:], 16, 32, 1.2)
    query_vectors = points[:200]
    neighbour_ids, expanded_nodes = graph.search(query_vectors, 24)
    assert graph.edges.shape == (3_000, 17) and expanded_nodes.shape[1] < 60
    assert (
        neighbour_ids == (query_vectors @ graph.vectors.T).argmax(axis=1)[:, None]
    ).any(axis=1).mean() > 0.95


def test_merges_shards_and_query_blocks_and_computes_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_COMPONENTS", 1_500)
    vectors = np.random.default_rng(2).normal(size=(1_500, 32))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    index = build_index(vectors_df, shard_vectors=300)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    assert index.members.count() == 1_500 and index.nodes.count() == 1_001
    exact_df = search(index, queries_df, beam=None)
    assert_same_rows(collect_rows(exact_df), nearest_by_brute_force(rows, 10))
    assert (
        0.9
        <= recall(search(index, queries_df, beam=6), exact_df)
        <= recall(search(index, queries_df), exact_df)
    )
    assert recall(exact_df.where("rank <= 2"), exact_df) == 0.4


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (9, [1e200, 0.0]),
        (4, [2e-200, 0.0]),
        (5, [-3.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 20)]
    )
    result_df = search(
        build_index(vectors_df), vectors_df.where("vec_id = 0 OR vec_id >= 20")
    )
    assert_same_rows(
        collect_rows(result_df), [(0, 1, 4, 1.0), (0, 2, 9, 1.0), (0, 3, 5, -1.0)]
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert (
        search(build_index(empty_df), single_row_df).count()
        == search(build_index(single_row_df), empty_df).count()
        == 0
    )


def test_recall_on_sample_embeddings(spark):
    data_dir = data_folder("sf0.1")
    expected = nearest_by_brute_force(
        collect_rows(spark.read.parquet(str(data_dir / "embeddings.parquet"))), 50
    )
    expected_scores = {(row[0], row[2]): row[3] for row in expected}
    actual = collect_rows(queries.nearest_neighbours(spark, str(data_dir)))
    assert len(actual) == len(expected)
    num_correct = sum(
        math.isclose(expected_scores.get((row[0], row[2]), 2), row[3], rel_tol=1e-12)
        for row in actual
    )
    assert num_correct >= 0.95 * len(expected)
