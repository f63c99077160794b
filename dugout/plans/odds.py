"""Betting odds analysis: intraday line movement and calibration against game results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lower

from dugout.operators.casting import filter_valid_dates
from dugout.operators.columns import aggregate_by
from dugout.operators.joins import join_lookup
from dugout.operators.ranking import first_per_key
from dugout.operators.rows import filter_not_null
from dugout.operators.timeline import with_previous_row
from dugout.plans import job
from dugout.sources.landing import (
    PAGE_ORDER_COLUMNS,
    landing_minute,
    newest_page_first,
    read_pages,
)
from dugout.sources.records import parse_pages
from dugout.sources.registry import select_sources
from dugout.sources.tables import read_table

MATCHUP_KEYS = ("today", "team", "oppo")


def read_odds_lines(pages: DataFrame) -> DataFrame:
    """Parse odds pages into matchup keys, projected runs and moneyline. ``pages`` may be a streaming DataFrame."""
    return parse_pages(
        pages,
        select_sources("vegas_lines"),
        [*MATCHUP_KEYS, "projected_runs", "moneyline"],
    )


def deduplicate_quotes(lines: DataFrame) -> DataFrame:
    """Keep one line with non-null projected runs per page and matchup. For a doubleheader, keep the first."""
    return first_per_key(
        filter_not_null(lines, "oppo", "projected_runs"),
        [*MATCHUP_KEYS, "page_id"],
        ["record_no"],
    )


def get_closing_lines(lines: DataFrame) -> DataFrame:
    """Return the latest line for each matchup, with team codes lowercased to match the game feed."""
    normalized = lines.withColumns({"team": lower("team"), "oppo": lower("oppo")})
    return first_per_key(normalized, MATCHUP_KEYS, newest_page_first()).select(
        *MATCHUP_KEYS, "projected_runs", "moneyline"
    )


@job
def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each team's projected runs and moneyline move from the day's first download to its last."""
    order_key = f"struct({', '.join(PAGE_ORDER_COLUMNS)})"
    quotes = deduplicate_quotes(read_odds_lines(read_pages(spark, data_dir)))
    return aggregate_by(
        with_previous_row(
            quotes,
            MATCHUP_KEYS,
            PAGE_ORDER_COLUMNS,
            landing_minute(),
            ["projected_runs"],
        ),
        MATCHUP_KEYS,
        quotes="count(*)",
        moves="count_if(projected_runs != previous.projected_runs)",
        open_runs=f"min_by(projected_runs, {order_key})",
        close_runs=f"max_by(projected_runs, {order_key})",
        low_runs="min(projected_runs)",
        high_runs="max(projected_runs)",
        open_moneyline=f"min_by(moneyline, {order_key})",
        close_moneyline=f"max_by(moneyline, {order_key})",
    )


@job
def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare closing odds with actual wins and runs, in 10-percentage-point buckets of implied probability."""
    lines = filter_not_null(
        read_odds_lines(read_pages(spark, data_dir)), "oppo", "projected_runs"
    )
    closing_lines = get_closing_lines(lines.filter("moneyline NOT BETWEEN -99 AND 99"))
    games = filter_not_null(
        read_table(spark, data_dir, "player_games"), "team_score", "oppt_score"
    ).filter("game_num = 1")
    results = aggregate_by(
        filter_valid_dates(games),
        ["game_date", "team", "oppt"],
        runs="max(team_score)",
        allowed="max(oppt_score)",
    )
    settled_lines = join_lookup(
        closing_lines,
        results,
        {"game_date": "today", "team": "team", "oppt": "oppo"},
        how="inner",
    )
    # Use decimal arithmetic so a probability of exactly 0.6 (moneyline -150) does not fall into the lower bucket.
    payouts = settled_lines.selectExpr(
        "*", "abs(CAST(moneyline AS decimal(20))) + 100 AS payout"
    )
    return aggregate_by(
        payouts.selectExpr("*", "if(moneyline > 0, 100, payout - 100) AS stake"),
        [expr("int(10 * stake DIV payout) AS band")],
        games="count(*)",
        wins="count_if(runs > allowed)",
        mean_chance="avg(double(stake) / double(payout))",
        mean_projected="avg(projected_runs)",
        mean_runs="avg(runs)",
    )
