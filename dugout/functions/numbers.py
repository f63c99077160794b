"""Numeric parsing for raw provider strings.

A *numeric string* contains one signed decimal number with an optional exponent, possibly surrounded by units or
spaces. Dollar signs and commas are ignored, and percentages keep their 0 to 100 scale.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from dugout.functions.core import ColumnOrName, as_column, let

_NUMERIC_TEXT_PATTERN = (
    r"\A[^0-9.+-]*+([-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?)[^0-9.]*+\z"
)
_ZERO_PATTERN = r"\A[-+0.]+([eE]|\z)"

# Fast path: nearly all values match one of these patterns, and a direct cast parses them in half the time.
_PLAIN_NUMBER_PATTERN = r"\A-?\d{1,18}+(?:\.\d*+)?+ ?%?\z"
_PLAIN_DIGITS_PATTERN = r"\A\d{1,18}+\z"


def _extract_number_token(text: ColumnOrName) -> Column:
    """Extract the number from a numeric string, or return an empty string if there is none."""
    return regexp_extract(
        replace(replace(text, lit("$")), lit(",")), _NUMERIC_TEXT_PATTERN, 1
    )


def _token_to_double(token: Column) -> Column:
    # Checking for an empty token is much cheaper than try_cast, which throws internally on failure.
    return when(token != "", token).cast("double")


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, as_column(number))


def clean_numeric(text: ColumnOrName, keep_sign: bool = True) -> Column:
    """Parse a numeric string as a double, or null if invalid: ``12.5 %`` is 12.5 and ``$4,500`` is 4500.

    With ``keep_sign=False``, everything except digits and dots is stripped first, for models that were
    trained on unsigned values.
    """
    if not keep_sign:
        text = regexp_replace(text, "[^0-9.]+", "")
    fallback = let(
        _extract_number_token(text), lambda token: finite(_token_to_double(token))
    )
    return when(
        as_column(text).rlike(_PLAIN_NUMBER_PATTERN),
        replace(text, lit("%")).cast("double"),
    ).otherwise(fallback)


def whole_number(text: ColumnOrName) -> Column:
    """Parse a numeric string as a bigint, or null if it is invalid, fractional or out of range."""

    def parse_token(token: Column) -> Column:
        # Parse values such as 12.0 and 1e3 as decimals, because a double would lose precision on long ids.
        as_double = _token_to_double(token)
        as_decimal = token.try_cast("decimal(38,19)")
        is_integer = F.abs(as_double).between(1, 2.0**63) & (
            as_decimal == floor(as_decimal)
        )
        fallback = when(token.rlike(_ZERO_PATTERN), 0).when(
            is_integer, as_decimal.try_cast("bigint")
        )
        return when(token != "", coalesce(token.try_cast("bigint"), fallback))

    text = as_column(text)
    return when(text.rlike(_PLAIN_DIGITS_PATTERN), text.cast("bigint")).otherwise(
        let(_extract_number_token(text), parse_token)
    )


def extract_int(text: ColumnOrName, pattern: str = r"(\d+)") -> Column:
    """Extract the first capture group (by default the first run of digits) as an int, or null if there is no match."""
    return regexp_extract(text, pattern, 1).try_cast("int")
