"""Skew-safe ranking and sorting that never move a large group, or the whole table, into a single task."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from dugout.functions.core import ColumnOrName
from dugout.workspace import checkpoint

# monotonically_increasing_id stores the row offset in this many low bits, and the partition id above them.
_POSITION_BITS = 33

# The largest rank limit that Spark also applies before the shuffle.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000
_SALT_BUCKETS = 256


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_column``.

    Each task emits at most ``n`` rows per key, regardless of skew. For small ``n``, Spark's window group limit ensures
    this. For larger ``n``, rows are ranked within salt buckets, and the top rows are merged into fewer buckets each round.
    """
    num_buckets = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if n > _WINDOW_GROUP_LIMIT_THRESHOLD
        else 1
    )
    while num_buckets > 1:
        salted = df.withColumn("_share", pmod(xxhash64("*"), lit(num_buckets)))
        bucket_rank = row_number().over(
            Window.partitionBy(*keys, "_share").orderBy(*order)
        )
        df = (
            salted.withColumn(rank_column, bucket_rank)
            .filter(f"{rank_column} <= {n}")
            .drop("_share")
        )
        num_buckets = ceil(num_buckets / _SALT_BUCKETS)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, rank).filter(f"{rank_column} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order``."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def desc_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return descending sort expressions for ``columns``, with nulls last."""
    return [desc(name) for name in columns]


def sort_with_row_numbers(
    df: DataFrame, keys: Sequence[str], row_number_column: str = "line_no"
) -> DataFrame:
    """Sort by ``keys``, ascending with nulls last, and prepend a 1-based row number column.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are
    collected to the driver, to compute each partition's offset.
    """
    sorted_df = df.orderBy(*[asc_nulls_last(key) for key in keys])
    indexed_df = checkpoint(
        sorted_df.withColumn("_id", monotonically_increasing_id())
    ).selectExpr(
        "* EXCEPT (_id)",
        f"int(shiftright(_id, {_POSITION_BITS})) AS _partition",
        f"_id & {2**_POSITION_BITS - 1} AS _position",
    )
    partition_sizes = dict(indexed_df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offsets_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})"
    return indexed_df.selectExpr(
        f"{offsets_sql}[_partition] + _position AS {row_number_column}",
        "* EXCEPT (_partition, _position)",
    )
