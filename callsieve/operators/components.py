"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct

from callsieve.operators.joins import salted_join
from callsieve.workspace import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each iteration links every node to its smallest
    neighbour and contracts the resulting trees to their roots. The node count at least halves
    every two iterations, and long chains take a logarithmic number of jobs.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.store(_normalize_edges(edges))
        roots = edges.limit(0)
        while not edges.isEmpty():
            parents = _compress_paths(
                scratch.store(edges.groupBy("node").agg(F.min("root").alias("root"))),
                scratch,
            )
            relabelled = _follow_links(edges, parents, "node")
            edges = scratch.store(
                _normalize_edges(
                    _follow_links(
                        relabelled,
                        parents,
                        "root",
                        counts=edges.groupBy("root").count(),
                    )
                )
            )
            roots = scratch.store(
                _follow_links(roots, parents, "root").unionByName(parents)
            )
        return materialize(roots)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``root``, dropping self-loops and duplicates."""
    src, dst = edges.columns
    directed_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return directed_edges.where(col("node") != col("root")).distinct()


def _with_target(
    edges: DataFrame, parents: DataFrame, column: str, counts: DataFrame | None = None
) -> DataFrame:
    """Add ``target``, the parent (if any) of the node in ``column``. Salted because one node may be in most edges."""
    targets = parents.select(col("node").alias(column), col("root").alias("target"))
    return salted_join(
        edges,
        targets,
        [column],
        "left",
        spread_by=struct("node", "root"),
        counts=counts,
    )


def _follow_links(
    edges: DataFrame, parents: DataFrame, column: str, counts: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    return (
        _with_target(edges, parents, column, counts)
        .withColumn(column, coalesce("target", column))
        .drop("target")
    )


def _compress_paths(parents: DataFrame, scratch: Scratch) -> DataFrame:
    """Link every node in a forest directly to its root by pointer jumping. Each iteration halves the depth."""
    while True:
        grandparents = scratch.store(_with_target(parents, parents, "root"))
        if grandparents.where(col("target").isNotNull()).isEmpty():
            return parents
        parents = grandparents.select("node", coalesce("target", "root").alias("root"))
