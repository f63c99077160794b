"""Skew-safe point-in-time (as-of) operators.

A window partitioned by a raw key puts all of a hot key's rows in one task. These operators first aggregate to
one row per key and day, or partition by period, so that the date range bounds the size of every window.
``union_facts_and_events`` instead salts a hot key's facts across several window partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, coalesce, col, expr, lag, lead, struct

from dugout.functions.core import quoted
from dugout.operators.columns import aggregate_by, union_all, with_expressions
from dugout.operators.joins import join_null_safe

SALT_COLUMN = "_share"

_FACTS_PER_SALT_BUCKET = 50_000

# A task can sort this many rows in memory, assuming a few hundred bytes per row.
_ROWS_PER_TASK = 400_000


def find_skewed_keys(
    facts: DataFrame, keys: Sequence[str], per_share: int = _FACTS_PER_SALT_BUCKET
) -> DataFrame:
    """Return the keys, including null, with more than ``per_share`` facts, and their salt bucket count ``_shares``."""
    return aggregate_by(
        facts, keys, _shares=f"int(ceil(count(*) / {per_share}))"
    ).filter("_shares > 1")


def union_facts_and_events(
    facts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    day: str,
    skewed_keys: DataFrame,
    total_rows: int = 0,
) -> DataFrame:
    """Union facts and events so that a window over ``keys`` and ``SALT_COLUMN`` gives each fact all its key's events.

    Each fact row is packed into the ``fact`` struct, which is null for events. Windows can then enrich facts in
    place, avoiding the shuffle that a join would add. Facts for ``skewed_keys`` (see ``find_skewed_keys``) are
    salted into buckets, and the key's events are replicated to every bucket.

    Pass the approximate combined row count as ``total_rows`` to scale the partition count so that sorts do not spill.
    """
    num_partitions = max(
        total_rows // _ROWS_PER_TASK + 1,
        facts.sparkSession.sparkContext.defaultParallelism,
    )
    partitioning = [num_partitions, *keys] if total_rows > _ROWS_PER_TASK else keys
    window_columns = [*map(quoted, keys), quoted(day)]
    packed_facts = facts.selectExpr(*window_columns, "struct(*) AS fact")
    salt_specs = [
        (packed_facts, "if(_shares IS NULL, 0, int(pmod(xxhash64(fact), _shares)))"),
        (events, "explode(sequence(0, coalesce(_shares, 1) - 1))"),
    ]
    return union_all(
        join_null_safe(df, broadcast(skewed_keys), keys, "left").selectExpr(
            "* EXCEPT (_shares)", f"{salt_sql} AS {SALT_COLUMN}"
        )
        for df, salt_sql in salt_specs
    ).repartition(*partitioning, SALT_COLUMN)


def day_window_sql(
    keys: Sequence[str],
    day: str,
    first: str = "UNBOUNDED PRECEDING",
    last: str = "CURRENT ROW",
) -> str:
    """Return SQL for a per-key range window over ``day``, by default up to and including the current row's day."""
    return f"OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {quoted(day)} RANGE BETWEEN {first} AND {last})"


def latest_version_sql(version: str, keys: Sequence[str], day: str) -> str:
    """Return SQL for the key's latest ``version`` as of each row's day. The struct's leading fields define recency."""
    return f"max({quoted(version)}) {day_window_sql(keys, day)}"


def prior_sum_sql(column: str, keys: Sequence[str], day: str) -> str:
    """Return SQL that sums ``column`` over the key's strictly earlier days. Assumes few rows per key and day."""
    return f"coalesce(sum({quoted(column)}) {day_window_sql(keys, day, last='1 PRECEDING')}, 0)"


def compute_prior_totals(
    df: DataFrame, keys: Sequence[str], day: str, /, **measures: str
) -> DataFrame:
    """Return one row per key and day, with each SQL measure summed over the key's strictly earlier days.

    Nulls count as 0, so totals are zero on a key's first day.
    """
    daily_totals = aggregate_by(
        df, [*keys, day], **{name: f"sum({sql})" for name, sql in measures.items()}
    )
    return with_expressions(
        daily_totals, {name: prior_sum_sql(name, keys, day) for name in measures}
    )


def latest_as_of(
    days: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    day: str,
    valid_from: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per distinct key and ``day``, with the key's latest version as of that day.

    A version is visible from its ``valid_from`` date onward. The latest is the one with the greatest ``order_by``
    values, then the greatest ``valid_from``. All value columns come from that version, including its nulls, or are
    all null if no version is visible.
    """
    value_columns = [name for name in versions.columns if name not in keys]
    latest_sql = f"max(struct({', '.join(map(quoted, dict.fromkeys([*order_by, valid_from, *value_columns])))}))"
    events = union_all(
        [
            aggregate_by(
                versions, [*keys, col(valid_from).alias(day)], _version=latest_sql
            ),
            days.select(*keys, day).distinct(),
        ]
    )
    as_of_df = events.withColumn(
        "_known", expr(latest_version_sql("_version", keys, day))
    ).filter("_version IS NULL")
    return as_of_df.selectExpr(
        *map(quoted, [*keys, day]),
        *[f"_known.{quoted(name)}" for name in value_columns],
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    period: Column,
    value_columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``value_columns`` from the key's preceding row, or null on its first row.

    ``period`` must be non-null and non-decreasing along ``order``. The lag is computed within each period first.
    Only each period's first and last rows then share a second window, which fills the lag across period boundaries.
    """
    period_window = Window.partitionBy(*keys, "_period").orderBy(*order)
    lagged_df = df.withColumns(
        {"_period": period, "_values": struct(*value_columns)}
    ).withColumns(
        {
            "previous": lag("_values").over(period_window),
            "_next": lead("_period").over(period_window),
        }
    )
    boundary_key = expr("if(previous IS NULL OR _next IS NULL, NULL, _period)")
    boundary_window = Window.partitionBy(*keys, boundary_key).orderBy(*order)
    filled_df = lagged_df.withColumn(
        "previous", coalesce("previous", lag("_values").over(boundary_window))
    )
    return filled_df.drop("_period", "_values", "_next")
