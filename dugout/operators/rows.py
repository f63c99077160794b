"""Helpers for filtering, deduplicating, splitting and counting rows."""

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dugout.functions.core import quoted, text_literal
from dugout.operators.columns import aggregate_by, union_all


def filter_role(df: DataFrame, column: str = "p_h", value: str = "H") -> DataFrame:
    """Keep the rows for one role, hitters by default. The match is case-sensitive."""
    return df.where(col(column) == value)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows where none of ``columns`` is null. Unlike ``dropna``, this is pushed down to the file scan."""
    return df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct rows of ``columns``, or of all columns by default. Nulls compare as equal."""
    return (df.select(*columns) if columns else df).distinct()


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add ``digest``, a 128-bit row hash, so that duplicates can be found without shuffling whole rows.

    ``xxhash64`` skips nulls, so the null mask is hashed too.
    """
    columns = list(map(quoted, df.columns))
    hash_args = f"{', '.join(columns)}, array({', '.join(f'{name} IS NULL' for name in columns)})"
    return df.selectExpr(
        "*",
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low) AS digest",
    )


def split_by_date(
    df: DataFrame, column: str, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows for all other dates, including later ones, and the rows for ``run_date``."""
    is_run_date = col(column).eqNullSafe(run_date)
    return df.where(~is_run_date), df.where(is_run_date)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python workers that a plain list would start."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def count_rows_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named DataFrame, as ``stage`` and ``total``."""
    spark = next(iter(stages.values())).sparkSession
    zero_counts = create_local_dataframe(
        spark, [(name, 0) for name in stages], "stage string, rows bigint"
    )
    unit_counts = [
        df.selectExpr(f"{text_literal(name)} AS stage", "1L AS rows")
        for name, df in stages.items()
    ]
    return aggregate_by(
        union_all([zero_counts, *unit_counts]), ["stage"], total="sum(rows)"
    )
