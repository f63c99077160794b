"""Model training labels and cross-provider reconciliation checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from dugout.functions.baseball import BOX_SCORE_COLUMNS, box_score_points
from dugout.operators.casting import filter_valid_dates
from dugout.operators.columns import project_columns, aggregate_by, union_tagged
from dugout.operators.rows import distinct_rows, filter_not_null, with_row_hash
from dugout.plans import job
from dugout.plans.games import read_hitter_rows, distinct_id_pairs
from dugout.settings import RUN_DATE
from dugout.sources.tables import StoredTables, read_table

_RECONCILED_STATS = ("pa", "h", "hr", "bb", "so", "sb")
_POINTS_TOLERANCE = 0.001


def _deduplicate_dated_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop exact duplicates and rows with invalid dates, keeping the row hash, ``game_date`` and ``columns``."""
    return filter_valid_dates(
        distinct_rows(with_row_hash(df), "digest", "game_date", *columns)
    )


def _join_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hitter's daily totals from the feed and the game logs, after dropping exact duplicates.

    Both sides are aggregated by day before the join, so a doubleheader produces a single row.
    """
    join_keys = ["mlb_id", "game_date"]
    sum_exprs = {name: f"sum({name})" for name in BOX_SCORE_COLUMNS}
    games = _deduplicate_dated_rows(
        read_hitter_rows(spark, data_dir, "mlb_id"), "mlb_id", "dk_points", "fd_points"
    )
    feed_totals = aggregate_by(
        games,
        join_keys,
        feed_rows="count(*)",
        dk_points="sum(dk_points)",
        fd_points="sum(fd_points)",
    )
    logs = _deduplicate_dated_rows(
        filter_not_null(read_table(spark, data_dir, "fg_batters_daily"), "fg_id"),
        "fg_id",
        *BOX_SCORE_COLUMNS,
    )
    linked_logs = logs.join(
        distinct_id_pairs(read_table(spark, data_dir, "player_link")), "fg_id"
    )
    return feed_totals.join(
        aggregate_by(linked_logs, join_keys, log_rows="count(*)", **sum_exprs),
        join_keys,
    )


@job
def label_hitter_days(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build box score and fantasy point labels for each hitter and game date, excluding the run date."""
    daily_totals = _join_daily_totals(spark, data_dir).filter(
        col("game_date") != run_date
    )
    return project_columns(
        daily_totals,
        [
            "mlb_id",
            "game_date",
            "feed_rows",
            "log_rows",
            *BOX_SCORE_COLUMNS,
            "dk_points",
            "fd_points",
        ],
    )


@job
def reconcile_fantasy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hitter days where the feed's DraftKings points differ from the points computed from the game logs."""
    daily_points = _join_daily_totals(spark, data_dir).select(
        "mlb_id",
        "game_date",
        col("dk_points").alias("feed_points"),
        box_score_points().alias("log_points"),
    )
    return daily_points.filter(
        expr("abs(feed_points - log_points)") > _POINTS_TOLERANCE
    )


@job
def reconcile_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batter season totals that differ from the sum of the game logs, home/away splits or LHP/RHP splits."""
    tables = StoredTables(spark, data_dir)
    splits = tables["fg_batter_splits"]
    sources = {
        "season_total": tables["fg_batters"],
        "from_logs": tables["fg_batters_daily"],
        "from_venues": splits.filter("split IN ('home', 'away')"),
        "from_hands": splits.filter("split IN ('lhp', 'rhp')"),
    }
    stats_by_source = {
        name: project_columns(df, ["fg_id", *_RECONCILED_STATS])
        for name, df in sources.items()
    }

    def build_total_sql(source: str, stat: str) -> str:
        # A batter's season rows are cumulative snapshots, so take the max instead of summing them.
        agg_func = "max" if source == "season_total" else "sum"
        return f"coalesce({agg_func}({stat}) FILTER (WHERE account = '{source}'), 0) AS {source}"

    stat_structs = [
        f"struct('{stat}' AS stat, {', '.join(build_total_sql(source, stat) for source in sources)})"
        for stat in _RECONCILED_STATS
    ]
    batter_totals = aggregate_by(
        filter_not_null(union_tagged(stats_by_source, "account"), "fg_id"),
        ["fg_id"],
        is_listed="any(account = 'season_total')",
        totals=f"array({', '.join(stat_structs)})",
    )
    has_mismatch = f"least({', '.join(sources)}) < greatest({', '.join(sources)})"
    return (
        batter_totals.filter("is_listed")
        .selectExpr("fg_id", "inline(totals)")
        .filter(has_mismatch)
    )
