"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps is
logarithmic in the component size, so long chains are cheap. Each step is an aggregation and a
join, and never collects a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadreflow.operators.joins import find_hot_keys, salted_join
from cadreflow.operators.sizing import fits_broadcast
from cadreflow.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (a, b), map each ``node`` to its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted.
    """
    directed_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    directed_edges = materialize(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        is_large = not fits_broadcast(directed_edges)
        large_star_edges = _large_star(directed_edges, is_large)
        directed_edges = materialize(
            _small_star(
                materialize(large_star_edges) if is_large else large_star_edges,
                is_large,
            )
        )
    return directed_edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_lowest_neighbour(edges: DataFrame, use_salting: bool) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    if not use_salting:
        return edges.join(min_neighbours, "node")
    return salted_join(
        edges, min_neighbours, ["node"], "inner", hot_left=find_hot_keys(edges, "node")
    )


def _large_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    edges_with_min = _with_lowest_neighbour(_symmetrize_edges(edges), use_salting)
    return edges_with_min.filter("other > node").selectExpr(
        "other AS node", "least(node, lowest) AS other"
    )


def _small_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = _with_lowest_neighbour(edges, use_salting)
    return edges_with_min.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), F.count("*").alias("links"))
        .filter("lowest < node AND links > 1")
        .isEmpty()
    )
