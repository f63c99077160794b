"""Ballpark forecast parsing and wind direction encoding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    try_element_at,
    when,
)

from dugout.functions.core import ColumnOrName, as_column, map_codes
from dugout.functions.numbers import extract_int
from dugout.functions.text import extract_first_match, escape_regex

# Wind blowing out increases fly ball distance; wind blowing in reduces it.
WIND_OUT_DIRECTIONS = ("Out to LF", "Out to CF", "Out to RF")
WIND_IN_DIRECTIONS = ("In from LF", "In from CF", "In from RF")

# Maps the compass bearing the wind comes from to a field direction. Assumes that all parks face north.
COMPASS_TO_FIELD_DIRECTION = {
    "n": "In from CF",
    "ne": "In from RF",
    "e": "R to L",
    "se": "Out to LF",
    "s": "Out to CF",
    "sw": "Out to RF",
    "w": "L to R",
    "nw": "In from LF",
}
COMPASS_BEARINGS = tuple("n nne ne ene e ese se sse s ssw sw wsw w wnw nw nnw".split())

# Daylight saving time zones that are one, two and three hours behind Eastern time, in that order.
_ZONES_BEHIND_EASTERN = ["CDT", "MDT", "PDT"]

_CELL_START_PATTERN = r"<td\b[^>]*+>"
_CELL_CONTENT_PATTERN = r"(?:[^<]++|<(?!/?t[dr]\b))*+"


def encode_wind(direction: ColumnOrName = "w_dir") -> Column:
    """Encode wind direction as 1 (blowing out), -1 (blowing in) or 0 (anything else, including null)."""
    direction = as_column(direction)
    return (
        when(direction.isin(*WIND_OUT_DIRECTIONS), 1)
        .when(direction.isin(*WIND_IN_DIRECTIONS), -1)
        .otherwise(0)
    )


def compass_to_field(bearing: ColumnOrName) -> Column:
    """Map a compass bearing to a field direction. Three-letter bearings use their last two letters."""
    return map_codes(
        regexp_replace(bearing, r"\A.(?=..\z)", ""), COMPASS_TO_FIELD_DIRECTION
    )


def extract_row_cells(
    html: ColumnOrName, label: str, unit: str = "", count: int = 9
) -> Column:
    """Extract the cells that follow ``label`` in an HTML table row, stripping the ``unit`` suffix.

    Returns null unless a row has exactly ``count`` cells after the label.
    """
    label_pattern = (
        rf"<tr\b[^>]*+>\s*{_CELL_START_PATTERN}\s*{escape_regex(label)}\s*</td>"
    )
    row = extract_first_match(
        html,
        rf"{label_pattern}((?:\s*{_CELL_START_PATTERN}{_CELL_CONTENT_PATTERN}</td>){{{count}}})\s*</tr>",
    )
    if unit:
        row = regexp_replace(row, rf"{escape_regex(unit)}(?=\s*</td>)", "")
    return regexp_extract_all(
        row, lit(f"{_CELL_START_PATTERN}({_CELL_CONTENT_PATTERN})</td>"), 1
    )


def lookup_or_first(
    keys: ColumnOrName, values: ColumnOrName, lookup_key: ColumnOrName
) -> Column:
    """Return the value for the first key equal to ``lookup_key``, falling back to the first value."""
    position = greatest(array_position(keys, as_column(lookup_key)), lit(1))
    return try_element_at(values, position.cast("int"))


def eastern_clock(clock: ColumnOrName) -> Column:
    """Convert a time string to an HH.MM number in Eastern time: ``7:05 CDT`` becomes 20.05.

    Source pages omit AM/PM, so all games are assumed to start at noon or later. Unknown time zones are
    treated as Eastern.
    """
    hour = extract_int(clock, r"(\d\d?):")
    minute = extract_int(clock, r":(\d\d)")
    zone = regexp_extract(clock, r":\d\d\s+(\w+)", 1)
    eastern_hour = when(hour == 12, 12).otherwise(hour + 12) + array_position(
        lit(_ZONES_BEHIND_EASTERN), zone
    )
    return (eastern_hour * 100 + minute) / 100
