"""String extraction, cleaning and normalization."""

import string
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    get,
    lit,
    locate,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    translate,
    when,
)

from dugout.functions.core import ColumnOrName, as_column

# Strings that providers use to represent missing values.
NULL_STRINGS = ("", "null", "N/A", "NaN")

# No code point at or above this limit decomposes into a Latin letter.
_LATIN_CODEPOINT_LIMIT = 0x2200


def escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace any value in ``NULL_STRINGS`` with null."""
    text = as_column(text)
    return when(~text.isin(*NULL_STRINGS), text)


def extract_first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. Unlike ``regexp_extract``, return null if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def extract_between(text: ColumnOrName, start: str, end: str) -> Column:
    """Extract the substring between the first ``start`` and the next ``end``, or null if either is missing."""
    return extract_first_match(
        text, rf"(?s)\A(?>.*?{escape_regex(start)})(.*?){escape_regex(end)}"
    )


def replace_literals(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Apply the literal replacements in order, each in a single left-to-right pass."""
    result = as_column(text)
    for old, new in replacements.items():
        result = replace(result, lit(old), lit(new))
    return result


def content_lines(text: ColumnOrName) -> Column:
    """Split on LF or CRLF and return an array of the non-blank lines."""
    return F.filter(
        split(replace_literals(text, {"\r\n": "\n"}), "\n"),
        lambda line: trim(line) != "",
    )


def has_phrase_near_start(
    text: ColumnOrName, phrase: str, max_position: int = 500
) -> Column:
    """Check whether ``phrase`` starts within the first ``max_position`` characters."""
    return locate(phrase, text).between(1, max_position)


def normalize_code(
    code: ColumnOrName, upper: bool = False, width: int | None = None
) -> Column:
    """Optionally truncate a code to ``width`` characters and convert it to uppercase."""
    truncated = as_column(code) if width is None else substring(code, 1, width)
    return F.upper(truncated) if upper else truncated


def normalize_key(key: ColumnOrName, dtype: str) -> Column:
    """Cast a key of Spark type ``dtype`` to a string, so that ids inferred as 123.0 still match 123."""
    key = as_column(key)
    is_fractional = dtype in ("float", "double") or dtype.startswith("decimal")
    return (key.try_cast("bigint") if is_fractional else key).cast("string")


def invert_name(name: ColumnOrName) -> Column:
    """Convert ``Last, First`` to ``First Last``, splitting on the first comma. Names without one are unchanged."""
    return regexp_replace(name, r"(?s)\A([^,]*),[ \t\r\n]*(.*)\z", "$2 $1")


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each character whose canonical decomposition (NFD) starts with a Latin letter to that letter."""
    base_chars = {
        c: unicodedata.normalize("NFD", c)[0]
        for c in map(chr, range(0x80, _LATIN_CODEPOINT_LIMIT))
    }
    return {c: base for c, base in base_chars.items() if base in string.ascii_letters}


def fold_name(name: ColumnOrName) -> Column:
    """Normalize a name to the letters a-z, so that matching ignores case, accents, spaces and punctuation."""
    accent_map = _build_accent_map()
    unaccented = translate(name, "".join(accent_map), "".join(accent_map.values()))
    return lower(regexp_replace(unaccented, "[^A-Za-z]+", ""))
