"""Lookup joins that enrich a fact table with provider data.

Null keys never match, and duplicate keys produce one row per match. These tables are unbounded in size,
so nothing here forces a broadcast: Spark broadcasts a side that it estimates to be small, and otherwise
uses a sort-merge join and splits skewed partitions.
"""

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from dugout.functions.core import ColumnOrName, as_column, quoted
from dugout.functions.text import normalize_code
from dugout.operators.columns import suffix_columns
from dugout.operators.ranking import first_per_key

_UNMATCHABLE_PARTITION_COUNT = 2**24


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Hide this DataFrame's partitioning from the planner so that Spark can split skewed keys in an adjacent join.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle and no later
    step relies on its partitioning. Aggregating on the join key before or after the join prevents this. Coalescing
    to more partitions than exist moves no data, and costs nothing if the table is broadcast.
    """
    return df.coalesce(_UNMATCHABLE_PARTITION_COUNT)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast, for tables whose size Spark underestimates.

    Spark estimates a few columns of a wide Parquet table as their share of its compressed size, so millions of
    rows can look small enough to broadcast. A sort-merge join can spill to disk and still splits skewed keys.
    """
    return df.hint("merge")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, ColumnOrName],
    suffix: str = "",
    how: str = "left",
) -> DataFrame:
    """Join the non-key columns of ``lookup``, adding ``suffix``. ``on`` maps its join keys to columns of ``facts``."""
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(on)}
    renamed = lookup.toDF(
        *[key_aliases.get(name, name + suffix) for name in lookup.columns]
    )
    condition = reduce(
        operator.and_,
        [as_column(value) == col(key_aliases[name]) for name, value in on.items()],
    )
    return facts.join(renamed, condition, how).drop(*key_aliases.values())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def join_crosswalk(facts: DataFrame, crosswalk: DataFrame, key: str) -> DataFrame:
    """Join the IDs that other providers use for ``key``. Unmatched rows are kept."""
    return join_lookup(facts, crosswalk, {key: key})


def join_role_crosswalk(
    facts: DataFrame, crosswalk: DataFrame, foreign_key: str, key: str, suffix: str
) -> DataFrame:
    """Join the crosswalk for a secondary role in each fact row, such as the opposing pitcher."""
    return join_lookup(facts, crosswalk, {key: foreign_key}, suffix)


def join_derived_key(
    facts: DataFrame, lookup: DataFrame, key: str, key_expr: Column
) -> DataFrame:
    """Join ``lookup`` on ``key``, which is derived for each fact row from ``key_expr``."""
    return join_lookup(facts.withColumn(key, key_expr), lookup, {key: key})


def join_overall_stats(
    facts: DataFrame, stats: DataFrame, key: str, suffix: str
) -> DataFrame:
    """Join overall (non-split) statistics on ``key``."""
    return join_lookup(facts, stats, {key: key}, suffix)


def join_split_stats(
    facts: DataFrame,
    split_stats: DataFrame,
    key: str,
    situation: ColumnOrName,
    suffix: str,
    foreign_key: str | None = None,
    tag_column: str = "split",
) -> DataFrame:
    """Join the rows of a unioned splits table whose ``tag_column`` equals each fact row's ``situation``."""
    return join_lookup(
        facts, split_stats, {key: foreign_key or key, tag_column: situation}, suffix
    )


def join_matching_side(
    facts: DataFrame,
    lookup: DataFrame,
    foreign_key: str,
    key: str,
    hand: ColumnOrName,
    suffix: str = "",
    side_column: str = "side",
) -> DataFrame:
    """Join the rows whose ``side_column`` starts with the fact row's ``hand``. Unmatched fact rows are dropped."""
    normalized = lookup.withColumn(side_column, normalize_code(side_column, width=1))
    return join_lookup(
        facts, normalized, {key: foreign_key, side_column: hand}, suffix, "inner"
    )


def join_current_forecast(
    facts: DataFrame,
    forecast: DataFrame,
    foreign_key: str,
    key: str,
    run_date: date,
    order_by: Sequence[str],
    suffix: str,
    current_only: bool = True,
    date_column: str = "today",
) -> DataFrame:
    """Join each key's first forecast for ``run_date``, sorted by ``order_by``, so that fact rows never fan out.

    With ``current_only=False``, every forecast for the key matches, regardless of date.
    """
    if current_only:
        current = forecast.filter(col(date_column) == run_date)
        forecast = allow_skew_split(
            first_per_key(current, [key], [asc_nulls_last(name) for name in order_by])
        )
    return join_lookup(facts, forecast.drop(date_column), {key: foreign_key}, suffix)


def join_labels(
    facts: DataFrame,
    outcomes: DataFrame,
    keys: Sequence[str],
    suffix: str,
    how: str = "inner",
) -> DataFrame:
    """Join outcomes on ``keys``, usually a player and a date. Unmatched fact rows are dropped by default."""
    return facts.join(
        prevent_broadcast(suffix_columns(outcomes, suffix, keep=keys)), list(keys), how
    )
