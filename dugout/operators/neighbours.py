"""Exact k-nearest-neighbour search over low-dimensional vectors.

Points are partitioned into cells of roughly equal size, one dimension at a time, as in a k-d tree. Each point
first searches its own cell to bound its search radius, then searches only the cells within that radius. Split points
are stored in DataFrames, so no state accumulates on one machine, and a task holds at most one cell and its queries.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dugout.operators.columns import aggregate_by, union_all
from dugout.operators.ranking import top_n_per_key
from dugout.workspace import checkpoint, register_pickle_by_value, stage

register_pickle_by_value(__name__)

# Maximum jitter added to coordinates when splitting, so that duplicate values cannot skew cell sizes.
_EPSILON = 1e-9
_QUERIES_PER_BLOCK = 256


def _compute_fanouts(num_points: int, dimensions: int, cell_size: int) -> list[int]:
    """Return the number of subcells to split each successive dimension into."""
    num_cells = math.ceil(num_points / cell_size)
    fanouts = []
    while num_cells > 1:
        fanouts.append(max(2, round(num_cells ** (1 / (dimensions - len(fanouts))))))
        num_cells = math.ceil(num_cells / fanouts[-1])
    return fanouts


def _cut(points: DataFrame, dimension: int, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Split every cell at its quantiles. Return the reassigned points and each parent cell's split points."""
    coordinate = f"vector[{dimension}] + xxhash64(id) / pow(2, 63) * {_EPSILON}"
    quantiles = ", ".join(f"{i / fanout}D" for i in range(1, fanout))
    splits = stage(
        aggregate_by(
            points,
            ["cell"],
            cuts=f"percentile_approx({coordinate}, array({quantiles}))",
        )
    )
    child_cell = f"cell * {fanout} + size(filter(cuts, cut -> cut < {coordinate}))"
    return (
        points.join(splits, "cell").selectExpr(f"{child_cell} AS cell", "id", "vector"),
        splits,
    )


def _route_to_subcells(
    queries: DataFrame, splits: DataFrame, dimension: int, fanout: int
) -> DataFrame:
    """Replicate each query point to the subcells of its cell that lie within its search radius."""
    coord = f"vector[{dimension}]"
    axis_distance = f"greatest(get(cuts, part - 1) - {coord} - {_EPSILON}, {coord} - get(cuts, part) - {_EPSILON}, 0)"
    subcells = queries.join(splits, "cell").selectExpr(
        "*", f"explode(sequence(0, {fanout - 1})) AS part"
    )
    return subcells.selectExpr(
        f"cell * {fanout} + part AS cell",
        "id",
        "vector",
        "home",
        "reach",
        f"hypot(away, {axis_distance}) AS away",
    ).filter("away <= reach")


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _search_cell(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    query_indices = [np.empty(0, int)]
    point_indices = [np.empty(0, int)]
    distances = [np.empty(0)]
    if len(queries) and len(points):
        query_vectors = _to_matrix(queries)
        point_vectors = _to_matrix(points)
        radii = queries["reach"].to_numpy()
        kth = min(k, len(points)) - 1
        for start in range(0, len(queries), _QUERIES_PER_BLOCK):
            block = slice(start, start + _QUERIES_PER_BLOCK)
            # The matrix product is fast but imprecise, so use it only to select candidates, then recompute distances.
            sq_norms = (query_vectors[block] ** 2).sum(axis=1)[:, None] + (
                point_vectors**2
            ).sum(axis=1)
            sq_distances = sq_norms - 2 * query_vectors[block] @ point_vectors.T
            threshold = np.minimum(
                np.partition(sq_distances, kth, axis=1)[:, kth], radii[block] ** 2
            )
            rows, columns = np.nonzero(
                sq_distances <= threshold[:, None] + 1e-12 * sq_norms.max()
            )
            query_indices.append(rows + start)
            point_indices.append(columns)
            distances.append(
                np.linalg.norm(
                    query_vectors[block][rows] - point_vectors[columns], axis=1
                )
            )
    id_columns = queries["id"].take(np.concatenate(query_indices)), points["id"].take(
        np.concatenate(point_indices)
    )
    return pa.table(
        [*id_columns, np.concatenate(distances)], names=["id", "neighbour", "distance"]
    )


def _search_neighbours(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest points in the same cell and within its search radius, including ties."""
    id_type = dict(points.dtypes)["id"]
    cogrouped = (
        queries.toDF(*queries.columns).groupBy("cell").cogroup(points.groupBy("cell"))
    )
    return cogrouped.applyInArrow(
        lambda left, right: _search_cell(left, right, k),
        f"id {id_type}, neighbour {id_type}, distance double",
    )


def _candidate_neighbours(
    points: DataFrame, k: int, dimensions: int, cell_size: int
) -> DataFrame:
    """Return a superset of each point's ``k`` nearest neighbours, including the point itself."""
    partitioned = points.selectExpr("0L AS cell", "id", "vector")
    levels = []
    for dimension, fanout in enumerate(
        _compute_fanouts(points.count(), dimensions, cell_size)
    ):
        partitioned, splits = _cut(partitioned, dimension, fanout)
        levels.append((splits, dimension, fanout))
    if not levels:
        return _search_neighbours(
            partitioned.selectExpr("*", "double('inf') AS reach"), partitioned, k
        )

    partitioned = stage(partitioned)
    local_pairs = stage(
        _search_neighbours(
            partitioned.selectExpr("*", "double('inf') AS reach"), partitioned, k
        )
    )
    radii = aggregate_by(
        local_pairs, ["id"], reach=f"if(count(*) < {k}, double('inf'), max(distance))"
    )
    queries = partitioned.join(radii, "id").selectExpr(
        "0L AS cell", "id", "vector", "cell AS home", "reach", "0D AS away"
    )
    for level in levels:
        queries = _route_to_subcells(queries, *level)
    return local_pairs.union(
        _search_neighbours(queries.filter("cell != home"), partitioned, k)
    )


def nearest_neighbours(
    points: DataFrame, k: int, dimensions: int, cell_size: int = 4096
) -> DataFrame:
    """Return each point's ``k`` nearest other points as ``id``, ``place``, ``neighbour`` and Euclidean ``distance``.

    ``points`` must have a unique ``id`` and a ``vector`` of finite, standardised doubles. It is read twice.
    Ties are broken by the lower id.
    """
    # Among identical vectors, only the first k + 1 can be neighbours. The rest skip the search and match the first k.
    search_points = checkpoint(top_n_per_key(points, ["vector"], ["id"], k + 1, "copy"))
    exact_matches = search_points.filter(f"copy <= {k}").selectExpr(
        "vector", "id AS neighbour", "0D AS distance"
    )
    duplicate_pairs = (
        points.join(search_points, "id", "left_anti")
        .join(exact_matches, "vector")
        .drop("vector")
    )
    pairs = union_all(
        [
            _candidate_neighbours(search_points, k + 1, dimensions, cell_size),
            duplicate_pairs,
        ]
    )
    nearest = top_n_per_key(
        pairs.filter("id != neighbour"), ["id"], ["distance", "neighbour"], k
    )
    return nearest.select("id", "place", "neighbour", "distance")
