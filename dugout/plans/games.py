"""Base views of the stored tables, shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.baseball import SITES, derive_venue, resolve_switch_hand
from dugout.functions.text import normalize_code
from dugout.operators.casting import filter_valid_dates
from dugout.operators.joins import allow_skew_split
from dugout.operators.rows import distinct_rows, filter_role, filter_not_null
from dugout.sources.tables import Tables, read_table

# Matches hitter rows that can be included in a wOBA calculation.
HAS_BATTED = "pa > 0 AND woba_num IS NOT NULL"


def read_hitter_rows(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Read the feed's hitter rows, dropping those with a null in any of ``required_cols``. Duplicates are kept."""
    hitters = filter_role(read_table(spark, data_dir, "player_games"))
    return filter_not_null(hitters, *required_cols) if required_cols else hitters


def read_dated_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batter game logs that have a non-null ``fg_id`` and a valid date."""
    return filter_valid_dates(
        filter_not_null(read_table(spark, data_dir, "fg_batters_daily"), "fg_id")
    )


def distinct_id_pairs(player_link: DataFrame) -> DataFrame:
    """Return the distinct non-null (``mlb_id``, ``fg_id``) pairs in the crosswalk."""
    return allow_skew_split(
        distinct_rows(
            filter_not_null(player_link, "mlb_id", "fg_id"), "mlb_id", "fg_id"
        )
    )


def park_factors_by_venue(tables: Tables) -> DataFrame:
    """Join each ``park_factor`` row to every ``venue`` mapped to its park, normalizing ``side`` to its initial."""
    venues = distinct_rows(tables["team_link"], "team_guru", "team_park").toDF(
        "venue", "team"
    )
    park_factors = tables["park_factor"].withColumn(
        "side", normalize_code("side", width=1)
    )
    return park_factors.join(venues, "team").drop("team")


def with_venue_and_hand(games: DataFrame) -> DataFrame:
    """Add the home team as ``venue`` and the side that the hitter bats from as ``bat_hand``."""
    return games.withColumns(
        {"venue": derive_venue(), "bat_hand": resolve_switch_hand()}
    )


def unpivot_by_site(
    games: DataFrame, *id_cols: str, sites: tuple[str, ...] = SITES
) -> DataFrame:
    """Unpivot to one row per feed row and site with a positive salary.

    The output columns are ``id_cols``, ``site``, ``pos``, ``salary`` and ``points``.
    """
    stack_args = ", ".join(
        f"'{site}', {site}_pos, {site}_salary, {site}_points" for site in sites
    )
    return games.selectExpr(
        *id_cols, f"stack({len(sites)}, {stack_args}) AS (site, pos, salary, points)"
    ).filter("salary > 0")
