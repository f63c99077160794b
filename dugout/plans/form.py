"""Point-in-time player and team features. Each row excludes its own game date's results to avoid leakage."""

from pyspark.sql import DataFrame, SparkSession

from dugout.operators.casting import filter_valid_dates
from dugout.operators.columns import aggregate_by, union_all
from dugout.operators.joins import join_lookup, allow_skew_split
from dugout.operators.rows import filter_role, filter_not_null
from dugout.operators.timeline import latest_as_of, compute_prior_totals
from dugout.plans import job
from dugout.plans.games import HAS_BATTED, read_dated_logs, read_hitter_rows
from dugout.sources.landing import RECORD_ORDER_COLUMNS, read_pages
from dugout.sources.records import parse_pages
from dugout.sources.registry import select_sources
from dugout.sources.tables import read_table

_EXPORT_STATS = ("pa", "obp", "woba", "wraa", "wrc_plus", "bb_perc", "k_perc")


@job
def point_in_time_batter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's season-to-date totals and rates before each game date."""
    stat_exprs = {
        name: name for name in ("pa", "h", "hr", "bb", "so", "ab", "hbp", "sf")
    }
    return compute_prior_totals(
        read_dated_logs(spark, data_dir),
        ["fg_id"],
        "game_date",
        games="1",
        **stat_exprs,
    ).selectExpr(
        "* EXCEPT (ab, hbp, sf)",
        "try_divide(100D * bb, pa) AS bb_perc",
        "try_divide(100D * so, pa) AS k_perc",
        "try_divide(h + bb + hbp, ab + bb + hbp + sf) AS obp",
    )


@job
def asof_season_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each batter's game dates to the latest season export record on or before that date."""
    exports = parse_pages(
        read_pages(spark, data_dir),
        select_sources("fg_batters"),
        ["fg_id", *_EXPORT_STATS],
    )
    versions = filter_not_null(exports, "fg_id").drop("table_name", "division")
    joined = latest_as_of(
        read_dated_logs(spark, data_dir),
        versions,
        ["fg_id"],
        "game_date",
        "run_date",
        RECORD_ORDER_COLUMNS,
    )
    return joined.selectExpr(
        "fg_id",
        "game_date",
        "page_id",
        "run_date AS export_date",
        "datediff(game_date, run_date) AS age_days",
        *_EXPORT_STATS,
    )


@job
def rolling_batter_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics of each hitter's DraftKings points over the 7 and 30 days before each game date."""
    daily_stats = aggregate_by(
        filter_valid_dates(read_hitter_rows(spark, data_dir, "mlb_id")),
        ["mlb_id", "game_date"],
        games="count(dk_points)",
        total="sum(dk_points)",
        squares="sum(dk_points * dk_points)",
        worst="min(dk_points)",
        best="max(dk_points)",
    )
    window_7d, window_30d = (
        f"OVER (PARTITION BY mlb_id ORDER BY game_date RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"
        for days in (7, 30)
    )
    rolling_stats = daily_stats.selectExpr(
        "mlb_id",
        "game_date",
        f"coalesce(sum(games) {window_7d}, 0) AS games_7",
        f"sum(total) {window_7d} AS total_7",
        f"coalesce(sum(games) {window_30d}, 0) AS games_30",
        f"sum(total) {window_30d} AS total_30",
        f"sum(squares) {window_30d} AS squares_30",
        f"min(worst) {window_30d} AS worst_30",
        f"max(best) {window_30d} AS best_30",
    )
    # Constant values must have a standard deviation of exactly 0, which floating-point error in the sums can prevent.
    sum_squared_deviations = "if(worst_30 = best_30, 0, greatest(squares_30 - total_30 * total_30 / games_30, 0))"
    return rolling_stats.selectExpr(
        "mlb_id",
        "game_date",
        "games_7",
        "try_divide(total_7, games_7) AS mean_7",
        "games_30",
        "try_divide(total_30, games_30) AS mean_30",
        "best_30",
        f"if(games_30 > 1, sqrt({sum_squared_deviations} / (games_30 - 1)), NULL) AS spread_30",
    )


@job
def batter_vs_pitcher_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's prior stats against each game date's opposing starter and opposing team."""
    matchup_keys = ["mlb_id", "oppt_pitch_mlb_id", "oppt"]
    games = filter_valid_dates(read_hitter_rows(spark, data_dir, *matchup_keys))
    stat_exprs = {"games": "1", "pa": "pa", "on_base": "woba_num"}
    stat_exprs = {
        name: f"if({HAS_BATTED}, {sql}, 0)" for name, sql in stat_exprs.items()
    }
    history = games.select(*matchup_keys, "game_date").distinct()
    for prefix, opponent_col in {
        "pitcher": "oppt_pitch_mlb_id",
        "club": "oppt",
    }.items():
        join_keys = ["mlb_id", opponent_col, "game_date"]
        prior_stats = compute_prior_totals(
            games, ["mlb_id", opponent_col], "game_date", **stat_exprs
        ).selectExpr(
            *join_keys,
            f"games AS {prefix}_games",
            f"pa AS {prefix}_pa",
            f"try_divide(on_base, pa) AS {prefix}_woba",
        )
        history = join_lookup(
            history, allow_skew_split(prior_stats), {key: key for key in join_keys}
        )
    return history


@job
def team_offense_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's batting splits by starter handedness and its distinct batter count before each game date."""
    games = filter_valid_dates(read_hitter_rows(spark, data_dir, "team"))
    batting = games.selectExpr(
        "team",
        "game_date",
        "pa",
        "woba_num",
        f"if({HAS_BATTED}, oppt_pitch_hand, '') AS faced",
    )
    # Compute the running distinct count of batters as a running sum of their first appearances.
    debuts = aggregate_by(
        filter_not_null(games, "mlb_id").filter(HAS_BATTED),
        ["team", "mlb_id"],
        game_date="min(game_date)",
    )
    totals = compute_prior_totals(
        union_all([batting, debuts.selectExpr("team", "game_date", "1 AS debut")]),
        ["team"],
        "game_date",
        pa_lhp="if(faced = 'L', pa, 0)",
        on_base_lhp="if(faced = 'L', woba_num, 0)",
        pa_rhp="if(faced = 'R', pa, 0)",
        on_base_rhp="if(faced = 'R', woba_num, 0)",
        batters_used="debut",
    )
    return totals.selectExpr(
        "team",
        "game_date",
        "pa_lhp",
        "try_divide(on_base_lhp, pa_lhp) AS woba_lhp",
        "pa_rhp",
        "try_divide(on_base_rhp, pa_rhp) AS woba_rhp",
        "batters_used",
    )


@job
def starting_pitcher_form(
    spark: SparkSession, data_dir: str, recent_starts: int = 3
) -> DataFrame:
    """Compute each starter's days of rest and recent average innings and DraftKings points before each start.

    A pitcher starts at most once a day, so duplicate rows for a start are averaged into one.
    """
    pitchers = filter_role(
        filter_not_null(read_table(spark, data_dir, "player_games"), "mlb_id"),
        value="P",
    )
    starts = aggregate_by(
        filter_valid_dates(pitchers.filter("gs = 1")),
        ["mlb_id", "game_date"],
        ip="avg(ip)",
        points="avg(dk_points)",
    )
    pitcher_window = "PARTITION BY mlb_id ORDER BY game_date"
    recent_window = (
        f"{pitcher_window} ROWS BETWEEN {recent_starts} PRECEDING AND 1 PRECEDING"
    )
    return starts.selectExpr(
        "mlb_id",
        "game_date",
        f"row_number() OVER ({pitcher_window}) - 1 AS earlier_starts",
        f"datediff(game_date, lag(game_date) OVER ({pitcher_window})) - 1 AS days_rest",
        f"avg(ip) OVER ({recent_window}) AS recent_ip",
        f"avg(points) OVER ({recent_window}) AS recent_points",
    )
