"""Helpers for building expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, transform, try_element_at

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row no matter how often ``body`` references it.

    Spark does not eliminate common subexpressions across the branches of a ``when``, so regular
    expressions and JSON parsing would otherwise be evaluated repeatedly.
    """
    return transform(array(value), lambda x: body(x))[0]


def map_codes(code: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up a code in a small static mapping. Unknown codes return null."""
    map_args = ", ".join(
        text_literal(text) for pair in mapping.items() for text in pair
    )
    return try_element_at(expr(f"map({map_args})"), code)
