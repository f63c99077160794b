"""Column expressions for baseball rules and fantasy site scoring."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    expr,
    split,
    substring_index,
    when,
)

from dugout.functions.core import ColumnOrName, as_column, map_codes
from dugout.functions.numbers import clean_numeric

# Fantasy site codes. Each has ``<site>_points``, ``<site>_salary`` and ``<site>_pos`` columns in the game feed.
SITES = ("fd", "dk", "dd", "yh")

# Box score stats used as labels, mapped to their point values on the dk site.
POINTS_PER_STAT = {
    "one_b": 3,
    "two_b": 5,
    "three_b": 8,
    "hr": 10,
    "rbi": 2,
    "r": 2,
    "bb": 2,
    "hbp": 2,
    "sb": 5,
}
BOX_SCORE_COLUMNS = tuple(POINTS_PER_STAT)


def derive_venue(
    flag: ColumnOrName = "h_a", own: ColumnOrName = "team", other: ColumnOrName = "oppt"
) -> Column:
    """Return the home team: ``own`` if the flag is exactly ``h``, otherwise ``other``."""
    return when(as_column(flag) == "h", as_column(own)).otherwise(as_column(other))


def resolve_switch_hand(
    hand: ColumnOrName = "hand", opposing: ColumnOrName = "oppt_pitch_hand"
) -> Column:
    """Return the side a hitter bats from. A switch hitter (``B``) bats opposite the pitcher's hand."""
    hand = as_column(hand)
    return coalesce(when(hand == "B", map_codes(opposing, {"L": "R", "R": "L"})), hand)


def pitcher_hand_split(hand: ColumnOrName = "oppt_pitch_hand") -> Column:
    """Map the opposing pitcher's hand to the corresponding batting split."""
    return map_codes(hand, {"L": "lhp", "R": "rhp"})


def batter_hand_split(hand: ColumnOrName = "bat_hand") -> Column:
    """Map the batter's side to the corresponding pitching split."""
    return map_codes(hand, {"L": "lhb", "R": "rhb"})


def home_away_split(flag: ColumnOrName = "h_a") -> Column:
    """Map a case-insensitive home/away flag to the corresponding split."""
    return map_codes(flag, {"h": "home", "H": "home", "a": "away", "A": "away"})


def classify_position(code: ColumnOrName) -> Column:
    """Return ``p`` for position code 1 (pitcher) and ``h`` for anything else, including null."""
    return when(clean_numeric(code) == 1, "p").otherwise("h")


def primary_position(positions: ColumnOrName) -> Column:
    """Return the first position in a slash-delimited string such as ``1B/OF``."""
    return substring_index(positions, "/", 1)


def eligible_positions(positions: ColumnOrName) -> Column:
    """Split a string such as ``1B/OF`` into an array of distinct, non-empty positions."""
    return array_distinct(array_remove(split(positions, "/"), ""))


def box_score_points() -> Column:
    """Compute dk points from a game log's box score stats, treating nulls as zero."""
    return expr(
        " + ".join(
            f"{points}D * coalesce({stat}, 0)"
            for stat, points in POINTS_PER_STAT.items()
        )
    )
