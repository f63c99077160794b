"""Iterative graph algorithms over an edge list."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from dugout.operators.columns import aggregate_by
from dugout.operators.joins import allow_skew_split
from dugout.workspace import stage

# Within one plan the edges are shuffled only once, but planning slows down as the plan grows.
_CHECKPOINT_INTERVAL = 10


def join_node_values(
    edges: DataFrame, node_values: DataFrame, node_column: str
) -> DataFrame:
    """Join node values to edges with a shuffle hash join, which avoids sorting the edges. Skewed nodes are split."""
    return edges.join(allow_skew_split(node_values).hint("shuffle_hash"), node_column)


def run_steps(
    state: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply steps that each reference the state once, staging it periodically to truncate its lineage."""
    for index, step in enumerate(steps):
        state = step(
            stage(state) if index and index % _CHECKPOINT_INTERVAL == 0 else state
        )
    return state


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = allow_skew_split(
        aggregate_by(edges, ["high"], least="min(low)")
    ).toDF("low", "least")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = allow_skew_split(aggregate_by(edges, ["high"], least="min(low)"))
    return edges.join(min_neighbours, "high").selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        aggregate_by(endpoints, ["node"], unsettled="any(is_leaf) AND count(*) > 1")
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the smallest node in its component as ``root``.

    Root nodes are omitted. The algorithm alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
    logarithm of the longest path, and no step collects a node's adjacency list.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    stars = stage(oriented_edges.distinct())
    while not _is_star_forest(stars):
        stars = stage(_small_star(_large_star(stars)).distinct())
    return stars.selectExpr("high AS node", "low AS root")
