"""Exact ranks and medians from value counts, for groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint

from dugout.functions.core import quoted
from dugout.operators.columns import aggregate_by
from dugout.operators.joins import allow_skew_split


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_column: str, band_width: float
) -> DataFrame:
    """Return each key and value with its count (``copies``), rows ranked ``below`` it and the key's ``total`` rows.

    Keys and values must be non-null. Running counts are computed within buckets of ``band_width``, so only
    the bucket totals go through a single window per key. The width affects performance, never the result.
    """
    counts = aggregate_by(df, [*keys, value_column], copies="count(*)").withColumn(
        "_band", rint(col(value_column) / band_width)
    )
    key_window = Window.partitionBy(*keys)
    band_totals = aggregate_by(
        counts, [*keys, "_band"], _size="sum(copies)"
    ).withColumns(
        {
            "_through_band": F.sum("_size").over(key_window.orderBy("_band")),
            "total": F.sum("_size").over(key_window),
        }
    )
    running_count = F.sum("copies").over(
        Window.partitionBy(*keys, "_band").orderBy(value_column)
    )
    joined = counts.withColumn("_through_value", running_count).join(
        allow_skew_split(band_totals), [*keys, "_band"]
    )
    below_expr = "_through_band - _size + _through_value - copies AS below"
    return joined.selectExpr(
        *map(quoted, [*keys, value_column]), "copies", below_expr, "total"
    )


def median_from_ranks_sql(value_column: str) -> str:
    """Return a SQL aggregate for a key's median over ``compute_value_ranks`` output.

    For an even row count, the median is the mean of the two middle values.
    """

    def value_at(position: str) -> str:
        return f"max({quoted(value_column)}) FILTER (WHERE below <= {position})"

    return f"({value_at('(total - 1) DIV 2')} + {value_at('total DIV 2')}) / 2"
