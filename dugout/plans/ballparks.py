"""Jobs that measure park and weather effects on scoring and check the accuracy of park factors and forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dugout.functions.baseball import derive_venue
from dugout.functions.weather import encode_wind
from dugout.operators.casting import filter_valid_dates
from dugout.operators.columns import aggregate_by
from dugout.operators.joins import join_lookup, allow_skew_split
from dugout.operators.ranking import first_per_key
from dugout.operators.rows import filter_not_null
from dugout.plans import job
from dugout.plans.games import (
    HAS_BATTED,
    read_hitter_rows,
    park_factors_by_venue,
    with_venue_and_hand,
)
from dugout.sources.landing import newest_page_first, read_pages
from dugout.sources.records import parse_pages
from dugout.sources.registry import select_sources
from dugout.sources.tables import StoredTables, read_table

_BIG_GAME_POINTS = 20

_WEATHER_BUCKETS = {
    "wind": "CASE wind_sign WHEN 1 THEN 'out' WHEN -1 THEN 'in' ELSE 'other' END",
    "warmth": """
        CASE WHEN temp < 60 THEN 'cold' WHEN temp < 80 THEN 'mild' WHEN temp >= 80 THEN 'hot' ELSE 'unknown' END
    """,
    "matchup": """
        CASE WHEN (bat_hand IN ('L', 'R') AND oppt_pitch_hand IN ('L', 'R')) IS NOT TRUE THEN 'unknown'
             WHEN bat_hand = oppt_pitch_hand THEN 'same' ELSE 'opposite' END
    """,
}


def read_venue_forecasts(
    pages: DataFrame, team_link: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse forecast records and join each to every ``venue`` mapped to its team. ``pages`` may be a stream."""
    forecasts = parse_pages(
        pages, select_sources("weather_today"), ["team", "today", *columns]
    )
    venues = (
        filter_not_null(team_link, "team_guru")
        .selectExpr("team_weather AS team", "team_guru AS venue")
        .distinct()
    )
    return forecasts.join(allow_skew_split(venues), "team")


@job
def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecasts used for inference with the observed weather used for training, per venue."""
    team_link = read_table(spark, data_dir, "team_link")
    forecasts = read_venue_forecasts(
        read_pages(spark, data_dir), team_link, ["temp", "w_speed"]
    )
    latest_forecasts = first_per_key(
        forecasts, ["venue", "team", "today"], newest_page_first()
    )
    games = filter_valid_dates(
        read_table(spark, data_dir, "player_games").filter("game_num = 1")
    )
    observed_weather = aggregate_by(
        games.withColumn("venue", derive_venue()),
        ["venue", "game_date"],
        temp="avg(temp)",
        w_speed="avg(w_speed)",
    )
    joined_df = join_lookup(
        latest_forecasts,
        observed_weather,
        {"venue": "venue", "game_date": "today"},
        "_seen",
        "inner",
    )
    return aggregate_by(
        filter_not_null(joined_df, "temp", "temp_seen", "w_speed", "w_speed_seen"),
        ["venue"],
        pairs="count(*)",
        forecast_temp="avg(temp)",
        observed_temp="avg(temp_seen)",
        forecast_wind="avg(w_speed)",
        observed_wind="avg(w_speed_seen)",
        temp_error="avg(abs(temp - temp_seen))",
        wind_error="avg(abs(w_speed - w_speed_seen))",
    )


@job
def observed_park_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute park factors per venue and batting side from season data, alongside the manually maintained values.

    The factor compares both teams' wOBA at the park with both teams' wOBA in the home team's road games.
    """
    games = with_venue_and_hand(
        read_hitter_rows(spark, data_dir, "team", "oppt").filter(HAS_BATTED)
    )
    # Each row counts as a home game for the home team and as a road game for the visiting team.
    home_road_df = (
        games.filter("bat_hand IN ('L', 'R')")
        .selectExpr(
            "bat_hand",
            "pa",
            "woba_num",
            "venue AS host",
            "if(team = venue, oppt, team) AS visitor",
        )
        .selectExpr("*", "stack(2, host, true, visitor, false) AS (venue, at_home)")
        .filter("at_home OR visitor != host")
    )
    observed_factors = aggregate_by(
        home_road_df,
        ["venue", "bat_hand"],
        home_pa="sum(if(at_home, pa, 0))",
        home_woba="try_divide(sum(if(at_home, woba_num, 0)), sum(if(at_home, pa, 0)))",
        road_pa="sum(if(at_home, 0, pa))",
        road_woba="try_divide(sum(if(at_home, 0, woba_num)), sum(if(at_home, 0, pa)))",
    ).selectExpr("*", "try_divide(100 * home_woba, road_woba) AS observed_factor")

    listed_factors = aggregate_by(
        park_factors_by_venue(StoredTables(spark, data_dir)),
        ["venue", "side"],
        listed_factor="avg(runs_factor)",
    )
    return join_lookup(
        observed_factors.filter("home_pa > 0"),
        listed_factors,
        {"venue": "venue", "side": "bat_hand"},
    )


@job
def weather_scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise hitters' DraftKings points by wind, temperature and handedness matchup, with subtotals marked ``all``."""
    games = with_venue_and_hand(
        read_hitter_rows(spark, data_dir, "dk_points")
    ).withColumn("wind_sign", encode_wind())
    # Pre-aggregate so the cube expands at most 36 rows instead of making eight copies of every game.
    bucket_totals = aggregate_by(
        games,
        [expr(f"{sql} AS {name}") for name, sql in _WEATHER_BUCKETS.items()],
        games="count(*)",
        pa="sum(coalesce(pa, 0))",
        big_games=f"count_if(dk_points >= {_BIG_GAME_POINTS})",
        points="sum(dk_points)",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("games", "pa", "big_games")]
    return (
        bucket_totals.cube(*_WEATHER_BUCKETS)
        .agg(*sum_exprs, expr("sum(points) / sum(games) AS mean_points"))
        .fillna("all")
    )
