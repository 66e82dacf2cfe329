"""Proximity graph over one shard of unit vectors, with Vamana-style greedy beam search and robust pruning.

Searches are vectorized, so each NumPy call processes a whole batch of queries. Each row of ``edges``
is a node's adjacency list, padded with -1.
"""

from dataclasses import dataclass

import numpy as np

# Approximate number of vector components that a search batch gathers per neighbour slot.
_BATCH_COMPONENTS = 1 << 14


@dataclass(frozen=True)
class Graph:
    """A proximity graph with node 0 as the entry point for every search."""

    vectors: np.ndarray
    edges: np.ndarray

    @property
    def batch(self) -> int:
        return int(np.clip(_BATCH_COMPONENTS // self.vectors.shape[1], 8, 256))

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` nearest nodes found for each query, and all nodes expanded during its search."""
        rows = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[:, [0, -1]] = True
        beam = np.full((len(queries), beam_width), -1)
        scores = np.full((len(queries), beam_width), -np.inf)
        beam[:, 0], scores[:, 0] = 0, queries @ self.vectors[0]
        unexpanded, path = beam == 0, []
        while unexpanded.any():
            best = np.where(unexpanded, scores, -np.inf).argmax(axis=1)[:, None]
            path.append(np.where(unexpanded[rows, best], beam[rows, best], -1))
            unexpanded[rows, best] = False
            neighbours = np.where(path[-1] >= 0, self.edges[path[-1][:, 0]], -1)
            neighbours[visited[rows, neighbours]] = -1
            visited[rows, neighbours] = True
            new_scores = np.where(
                neighbours >= 0,
                _cosine_similarities(self.vectors.take(neighbours, axis=0), queries),
                -np.inf,
            )
            pools = (
                np.hstack([beam, neighbours]),
                np.hstack([scores, new_scores]),
                np.hstack([unexpanded, neighbours >= 0]),
            )
            top_idx = (
                np.argpartition(-pools[1], beam_width - 1, axis=1)[:, :beam_width]
                + rows * pools[1].shape[1]
            )
            beam, scores, unexpanded = (pool.take(top_idx) for pool in pools)
        return beam, np.hstack(path)

    def prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> np.ndarray:
        """Select up to ``degree`` diverse neighbours for each node, nearest first.

        A candidate is dropped once a selected neighbour is ``alpha`` times closer to it than the node
        is. If the neighbour is closer by a smaller factor, the candidate is only deprioritized until
        other directions are covered, so that a dense cluster cannot displace the edges leading out of it.
        """
        rows = np.arange(len(nodes))
        candidate_vectors = self.vectors.take(candidates, axis=0)
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        node_dist = 1 - _cosine_similarities(candidate_vectors, self.vectors[nodes])
        pairwise_dist = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        priority = np.where(
            (candidates < 0) | (candidates == nodes[:, None]), np.inf, node_dist
        )
        selected = np.full((len(nodes), degree), -1)
        for slot in range(degree):
            best = priority.argmin(axis=1)
            selected[:, slot] = np.where(
                priority[rows, best] < np.inf, candidates[rows, best], -1
            )
            selected_dist = pairwise_dist[rows, best]
            np.maximum(
                priority, node_dist + 4, out=priority, where=selected_dist <= node_dist
            )
            priority[
                (alpha**2 * selected_dist <= node_dist)
                | (candidates == selected[:, slot, None])
            ] = np.inf
        return selected


def _cosine_similarities(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (vectors @ queries[:, :, None])[:, :, 0]


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> Graph:
    """Build a graph with at most ``degree + 1`` edges per node, inserting vectors in order in growing batches.

    For each new vector, beam search generates candidates, pruning selects its neighbours, and reverse
    edges are added. The last slot links to the next node, which keeps every node reachable.
    """
    graph = Graph(vectors, np.full((len(vectors), degree + degree // 2), -1))
    num_inserted = 1
    while num_inserted < len(vectors):
        nodes = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted // 4 + 1, graph.batch), len(vectors)),
        )
        _, candidates = graph.search(vectors[nodes], beam_width)
        graph.edges[nodes, :degree] = graph.prune(nodes, candidates, degree, alpha)
        _add_reverse_edges(graph, nodes, degree, alpha)
        num_inserted += len(nodes)
    nodes = np.arange(len(vectors))
    edges = _prune_in_batches(graph, nodes, graph.edges, degree, alpha)
    next_nodes = np.roll(nodes, -1)
    return Graph(
        vectors,
        np.column_stack(
            [
                edges,
                np.where((edges == next_nodes[:, None]).any(axis=1), -1, next_nodes),
            ]
        ),
    )


def _add_reverse_edges(
    graph: Graph, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    """Add reverse edges in rounds of up to ``degree`` per node, pruning any adjacency list that overflows."""
    source_idx, slots = np.nonzero(graph.edges[nodes] >= 0)
    targets = graph.edges[nodes[source_idx], slots]
    order = np.argsort(targets, kind="stable")
    sources = nodes[source_idx][order]
    targets = targets[order]
    round_ids, columns = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets), degree
    )
    capacity = graph.edges.shape[1]
    for round_id in np.unique(round_ids):
        in_round = round_ids == round_id
        unique_targets, rows = np.unique(targets[in_round], return_inverse=True)
        adjacency = np.hstack(
            [graph.edges[unique_targets], np.full((len(unique_targets), degree), -1)]
        )
        adjacency[rows, capacity + columns[in_round]] = sources[in_round]
        adjacency = np.sort(adjacency, axis=1)[:, ::-1]
        overflow = adjacency[:, capacity] >= 0
        graph.edges[unique_targets] = np.where(
            overflow[:, None], -1, adjacency[:, :capacity]
        )
        graph.edges[unique_targets[overflow], :degree] = _prune_in_batches(
            graph, unique_targets[overflow], adjacency[overflow], degree, alpha
        )


def _prune_in_batches(
    graph: Graph, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    batches = (
        slice(start, start + graph.batch)
        for start in range(0, len(nodes) + 1, graph.batch)
    )
    return np.vstack(
        [
            graph.prune(nodes[batch], candidates[batch], degree, alpha)
            for batch in batches
        ]
    )
