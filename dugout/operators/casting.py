"""Cast columns to their target types, whether they arrive as raw provider strings or already typed."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date, transform

from dugout.functions.core import quoted
from dugout.functions.dates import DateStyle, normalize_date
from dugout.functions.numbers import clean_numeric, whole_number
from dugout.functions.text import normalize_key, null_if_missing
from dugout.layouts import ColumnTypes
from dugout.operators.columns import evaluate_once, with_expressions


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column, since one such value would corrupt a mean."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return with_expressions(
        df,
        {
            name: f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)"
            for name in double_columns
        },
    )


@cache
def _build_array_parser(
    texts: str, kind: str, date_style: DateStyle, keep_sign: bool
) -> Column:
    """Build an expression that parses a string array column as ``kind``. Cached because it takes many JVM calls."""
    parsers = {
        "string": null_if_missing,
        "double": lambda text: clean_numeric(text, keep_sign),
        "bigint": whole_number,
        "date": lambda text: normalize_date(text, date_style),
    }
    return transform(
        texts, parsers.get(kind, lambda text: null_if_missing(text).try_cast(kind))
    )


def parse_columns(
    df: DataFrame,
    schema: ColumnTypes,
    date_style: DateStyle = "iso",
    keep_sign: bool = True,
) -> DataFrame:
    """Parse string columns into the types in ``schema``. Invalid and missing values become null.

    All columns of the same type share one ``transform``. This keeps the plan and its generated code the
    same size for any number of columns, and is faster than one regex operator per column.
    """
    if not schema:
        return df
    array_exprs, parsed_arrays, element_exprs = {}, {}, {}
    for type_index, dtype in enumerate(sorted(set(schema.values()))):
        names = [name for name in schema if schema[name] == dtype]
        array_exprs[f"_texts_{type_index}"] = (
            f"array({', '.join(map(quoted, names))}) AS _texts_{type_index}"
        )
        parsed_arrays[f"_parsed_{type_index}"] = _build_array_parser(
            f"_texts_{type_index}", dtype, date_style, keep_sign
        )
        element_exprs |= {
            name: f"get(_parsed_{type_index}, {index}) AS {quoted(name)}"
            for index, name in enumerate(names)
        }
    with_arrays = evaluate_once(
        df.selectExpr("*", *array_exprs.values()), **parsed_arrays
    )
    return with_arrays.selectExpr(
        *[element_exprs.get(name, quoted(name)) for name in df.columns]
    )


def select_numeric_columns(
    df: DataFrame, keys: Iterable[str], columns: Iterable[str], keep_sign: bool = True
) -> DataFrame:
    """Select ``keys`` unchanged and ``columns`` as finite doubles, parsing any that are strings."""
    dtypes, columns = dict(df.dtypes), list(columns)
    cast_template = "double({})" if keep_sign else "abs(double({}))"
    cast_exprs = {
        name: cast_template.format(quoted(name))
        for name in columns
        if dtypes[name] != "string"
    }
    finite_exprs = {
        name: f"if(abs({sql}) < double('inf'), {sql}, NULL)"
        for name, sql in cast_exprs.items()
    }
    selected = df.selectExpr(
        *map(quoted, keys),
        *[
            f"{finite_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in columns
        ],
    )
    parse_schema = {name: "double" for name in columns if name not in cast_exprs}
    return parse_columns(selected, parse_schema, keep_sign=keep_sign)


def column_as_date(df: DataFrame, column: str = "game_date") -> Column:
    """Return ``column`` as a date, whether it is an ISO string, a yyyyMMdd number, a date or a timestamp."""
    dtype = dict(df.dtypes)[column]
    if dtype == "date" or dtype.startswith("timestamp"):
        return to_date(column)
    return normalize_date(column, "iso" if dtype == "string" else "number")


def with_date_column(df: DataFrame, column: str = "game_date") -> DataFrame:
    """Cast ``column`` to a date. Invalid dates become null."""
    return df.withColumn(column, column_as_date(df, column))


def filter_valid_dates(df: DataFrame, column: str = "game_date") -> DataFrame:
    """Cast ``column`` to a date and drop rows where it is null or invalid."""
    return with_date_column(df, column).filter(f"{quoted(column)} IS NOT NULL")


def with_string_key(df: DataFrame, key: str) -> DataFrame:
    """Cast ``key`` to a string, if present, so that joins work regardless of its inferred type."""
    dtype = dict(df.dtypes).get(key, "string")
    return df if dtype == "string" else df.withColumn(key, normalize_key(key, dtype))
