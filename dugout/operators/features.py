"""Prepare feature and target columns for a model."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from dugout.functions.core import quoted
from dugout.operators.columns import aggregate_by, with_expressions
from dugout.operators.joins import join_lookup
from dugout.operators.timeline import compute_prior_totals
from dugout.operators.vectors import filled
from dugout.workspace import checkpoint


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute column means in a single pass, omitting columns that are entirely null or NaN."""
    means = df.selectExpr(
        *[f"avg(nanvl({quoted(name)}, NULL))" for name in columns]
    ).first()
    return {
        name: mean
        for name, mean in zip(columns, means, strict=True)
        if mean is not None
    }


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in double columns with the column mean. All-null columns stay null.

    The means are computed eagerly, so ``df`` is read twice; stage it first if it is expensive to compute.
    """
    means = column_means(df, columns)
    return df.fillna(means) if means else df


def compute_vector_means(
    df: DataFrame, vector_column: str, size: int
) -> list[float | None]:
    """Return the element-wise means of a vector column, with None for elements that are always null."""
    values = df.selectExpr(f"posexplode({quoted(vector_column)}) AS (position, value)")
    return list(
        map(
            dict(aggregate_by(values, ["position"], mean="avg(value)").collect()).get,
            range(size),
        )
    )


def compute_prior_day_means(
    df: DataFrame, vector_column: str, date_column: str
) -> DataFrame:
    """For each date, eagerly compute the element-wise ``means`` of a vector column over strictly earlier dates."""
    values = df.selectExpr(
        quoted(date_column), f"posexplode({quoted(vector_column)}) AS (position, value)"
    )
    prior_totals = compute_prior_totals(
        values, ["position"], date_column, total="value", known="int(value IS NOT NULL)"
    )
    sorted_means = (
        "sort_array(collect_list(struct(position, try_divide(total, known) AS mean)))"
    )
    return checkpoint(
        aggregate_by(prior_totals, [date_column], means=f"{sorted_means}.mean")
    )


def impute_by_day(df: DataFrame, vector_column: str, means: DataFrame) -> DataFrame:
    """Fill nulls in a vector column from ``compute_prior_day_means`` output, which has one row per calendar day."""
    with_means = join_lookup(
        df, broadcast(means), {means.columns[0]: means.columns[0]}, "_so_far"
    )
    return with_expressions(
        with_means, {vector_column: filled(quoted(vector_column), "means_so_far")}
    ).drop("means_so_far")


def standardise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to mean 0 and population standard deviation 1. Nulls and constant columns become 0.

    The statistics are computed eagerly, so ``df`` is read twice.
    """
    stats = df.selectExpr(
        *[
            f"struct(avg({quoted(name)}), stddev_pop({quoted(name)}))"
            for name in columns
        ]
    ).first()

    def z_score_sql(name: str, mean: float | None, stddev: float | None) -> str:
        is_constant = mean is None or stddev <= 1e-12 * abs(mean)
        return (
            "0D"
            if is_constant
            else f"coalesce(({quoted(name)} - {mean!r}D) / {stddev!r}D, 0D)"
        )

    return with_expressions(
        df,
        {
            name: z_score_sql(name, *col_stats)
            for name, col_stats in zip(columns, stats, strict=True)
        },
    )


def override_current(
    df: DataFrame, date_column: str, run_date: date, overrides: Mapping[str, str]
) -> DataFrame:
    """On rows dated ``run_date``, overwrite each column in ``overrides`` with its mapped column, even if null."""
    is_run_date = col(date_column) == run_date
    replacements = {
        old: when(is_run_date, col(new)).otherwise(col(old))
        for old, new in overrides.items()
    }
    return df.withColumns(replacements).drop(*overrides.values())


def with_null_targets(df: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Add or overwrite ``targets`` with nulls so that scoring data matches the training schema."""
    return with_expressions(df, dict.fromkeys(targets, "CAST(NULL AS double)"))
