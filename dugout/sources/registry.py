"""Registry of the twenty source tables, with the page format and schema of each."""

from collections.abc import Mapping
from dataclasses import dataclass

from dugout import layouts
from dugout.layouts import ColumnTypes
from dugout.sources.formats import (
    FooterFeed,
    ForecastPage,
    OddsPage,
    PageFormat,
    QuotedCsv,
    SalaryPage,
    ScriptJson,
)


@dataclass(frozen=True, eq=False)
class Source:
    """A page format and schema. Tables that share an instance can be parsed together."""

    format: PageFormat
    layout: ColumnTypes


Sources = Mapping[str, Source]

# The tables in each group share a schema; the name suffix identifies the situational split.
BATTER_SPLITS = (
    "fg_batters_home",
    "fg_batters_away",
    "fg_batters_lhp",
    "fg_batters_rhp",
)
PITCHER_SPLITS = (
    "fg_pitchers_home",
    "fg_pitchers_away",
    "fg_pitchers_lhb",
    "fg_pitchers_rhb",
)
TEAM_SPLITS = ("fg_team_batters_hand_lhp", "fg_team_batters_hand_rhp")

SALARY_TABLES = ("draftkings", "fanduels")

EXPORTS: Sources = {
    "fg_batters": Source(QuotedCsv(), layouts.BATTER_SEASON_SCHEMA),
    "fg_batters_daily": Source(QuotedCsv(), layouts.BATTER_LOG_SCHEMA),
    "fg_pitchers": Source(QuotedCsv(), layouts.PITCHER_SEASON_SCHEMA),
    "fg_pitchers_daily": Source(QuotedCsv(), layouts.PITCHER_LOG_SCHEMA),
    **dict.fromkeys(BATTER_SPLITS, Source(QuotedCsv(), layouts.BATTER_SPLIT_SCHEMA)),
    **dict.fromkeys(PITCHER_SPLITS, Source(QuotedCsv(), layouts.PITCHER_SPLIT_SCHEMA)),
    **dict.fromkeys(TEAM_SPLITS, Source(QuotedCsv(), layouts.TEAM_SPLIT_SCHEMA)),
}

SOURCES: Sources = {
    "player_games": Source(
        FooterFeed(separator=":", footer="*-ADI"), layouts.GAME_FEED_SCHEMA
    ),
    "vegas_lines": Source(OddsPage(), layouts.ODDS_SCHEMA),
    "weather_today": Source(ForecastPage(), layouts.FORECAST_SCHEMA),
    **dict.fromkeys(SALARY_TABLES, Source(SalaryPage(), layouts.SALARIES_SCHEMA)),
    "statcast_batters": Source(
        ScriptJson("leaderboard_data"), layouts.BATTED_BALLS_SCHEMA
    ),
    **EXPORTS,
}


def select_sources(*table_names: str) -> Sources:
    """Return the subset of ``SOURCES`` for the given table names."""
    return {name: SOURCES[name] for name in table_names}
