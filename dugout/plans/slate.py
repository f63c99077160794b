"""The daily player slate, enriched with pregame salaries, odds and weather forecasts."""

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.baseball import derive_venue
from dugout.operators.columns import aggregate_by
from dugout.operators.joins import join_lookup, allow_skew_split
from dugout.operators.ranking import first_per_key
from dugout.operators.rows import filter_not_null
from dugout.plans import job
from dugout.plans.ballparks import read_venue_forecasts
from dugout.plans.odds import get_closing_lines, read_odds_lines
from dugout.sources.landing import RECORD_ORDER_COLUMNS, newest_page_first, read_pages
from dugout.sources.records import parse_pages
from dugout.sources.registry import SALARY_TABLES, select_sources
from dugout.sources.tables import read_table

_PLAYER_COLUMNS = ("name", "p_h", "team", "oppt", "h_a")
_WEATHER_COLUMNS = ("temp", "precip_perc", "w_dir")


@job
def slate_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each player's daily salaries on both sites with the game's latest odds and weather forecast."""
    pages = read_pages(spark, data_dir)
    listings = parse_pages(
        pages, select_sources(*SALARY_TABLES), ["guru_id", *_PLAYER_COLUMNS, "salary"]
    )
    latest_listing_expr = f"max_by(struct({', '.join(_PLAYER_COLUMNS)}, salary), struct({', '.join(RECORD_ORDER_COLUMNS)}))"
    players = aggregate_by(
        filter_not_null(listings, "guru_id"),
        ["run_date", "guru_id"],
        dk=f"{latest_listing_expr} FILTER (WHERE table_name = 'draftkings')",
        fd=f"{latest_listing_expr} FILTER (WHERE table_name = 'fanduels')",
    ).selectExpr(
        "run_date",
        "guru_id",
        *[f"coalesce(dk, fd).{name} AS {name}" for name in _PLAYER_COLUMNS],
        "dk.salary AS dk_salary",
        "fd.salary AS fd_salary",
    )

    odds = get_closing_lines(read_odds_lines(pages))
    forecasts = read_venue_forecasts(
        pages, read_table(spark, data_dir, "team_link"), _WEATHER_COLUMNS
    )
    weather = first_per_key(forecasts, ["venue", "today"], newest_page_first()).select(
        "venue", "today", *_WEATHER_COLUMNS
    )
    players_with_odds = join_lookup(
        players,
        allow_skew_split(odds),
        {"today": "run_date", "team": "team", "oppo": "oppt"},
    )
    return join_lookup(
        players_with_odds,
        allow_skew_split(weather),
        {"today": "run_date", "venue": derive_venue()},
    )
