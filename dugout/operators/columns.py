"""Helpers for renaming and selecting columns and for unioning DataFrames.

Wide projections use SQL strings: a ``selectExpr`` is a single JVM call, whereas ``Column`` objects
cost several calls per column, which adds up over a hundred columns.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, expr, inline, lit, struct

from dugout.functions.core import ColumnOrName, quoted


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position. Raise ``ValueError`` if the number of names does not match."""
    if len(df.columns) != len(names):
        raise ValueError(f"Expected {len(names)} columns but found {len(df.columns)}")
    return df.toDF(*names)


def suffix_columns(df: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Append ``suffix`` to every column name except those in ``keep``."""
    return df.toDF(*[name if name in keep else name + suffix for name in df.columns])


def project_columns(
    df: DataFrame, columns: Iterable[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in order, applying ``renames``."""
    columns, renames = list(columns), renames or {}
    if not renames and columns == df.columns:
        return df
    return df.selectExpr(
        *[f"{quoted(name)} AS {quoted(renames.get(name, name))}" for name in columns]
    )


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like ``withColumns`` for SQL strings: replace existing columns in place and append new ones."""
    select_exprs = {name: quoted(name) for name in df.columns}
    select_exprs |= {
        name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()
    }
    return df.selectExpr(*select_exprs.values())


def aggregate_by(
    df: DataFrame, keys: Sequence[ColumnOrName], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *[expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items()]
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Predicate pushdown inlines a projected expression into every filter that references it. The optimizer does
    not look inside generators, so the columns are wrapped in one that yields exactly one row per input row.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames by column name, adding each one's mapping key as a leading ``tag_column``."""
    return union_all(
        df.select(lit(value).alias(tag_column), "*") for value, df in dfs.items()
    )


def coalesce_ids(df: DataFrame, precedence: Mapping[str, Sequence[str]]) -> DataFrame:
    """Set each ID column to the first non-null value among its candidate columns."""
    return df.withColumns(
        {name: coalesce(*candidates) for name, candidates in precedence.items()}
    )


def with_run_date(
    df: DataFrame, run_date: date | Column, column: str = "today"
) -> DataFrame:
    """Add the run date as a column, for provider data that does not include its own date."""
    return df.withColumn(column, lit(run_date))
