"""Helpers for packing many numeric columns into a single array column.

Spark disables whole-stage code generation beyond 100 fields, and copies, compiles and plans each field
separately. Packing values into arrays keeps rows narrow through joins and shuffles; they are unpacked on write.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from dugout.functions.core import quoted
from dugout.operators.casting import select_numeric_columns
from dugout.operators.columns import with_expressions


def vector_sql(expressions: Iterable[str | float | None]) -> str:
    """Return SQL that builds an array of doubles from SQL expressions, numbers and None values."""

    def element_sql(value: str | float | None) -> str:
        return (
            value
            if isinstance(value, str)
            else "NULL" if value is None else f"{float(value)!r}D"
        )

    return f"CAST(array({', '.join(map(element_sql, expressions))}) AS array<double>)"


def coalesce_vector_sql(vector: str, size: int) -> str:
    """Return SQL that replaces a null vector, such as from an unmatched join, with an array of ``size`` nulls."""
    return f"coalesce({vector}, array_repeat(CAST(NULL AS double), {size}))"


def filled(vector: str, fallback_vector: str) -> str:
    """Return SQL that fills null elements of ``vector`` with the corresponding elements of ``fallback_vector``."""
    return f"zip_with({vector}, {fallback_vector}, (value, stand_in) -> coalesce(value, stand_in))"


def pack_numbers(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], keep_sign: bool = True
) -> DataFrame:
    """Apply ``select_numeric_columns`` and pack the numeric columns into a single ``stats`` vector."""
    numeric_df = select_numeric_columns(df, keys, columns, keep_sign)
    return numeric_df.selectExpr(
        *map(quoted, keys), f"{vector_sql(map(quoted, columns))} AS stats"
    )


def unpack_vector(df: DataFrame, vector: str, names: Iterable[str]) -> DataFrame:
    """Replace a vector column with one column per element."""
    return with_expressions(
        df, {name: f"get({vector}, {index})" for index, name in enumerate(names)}
    ).drop(vector)
