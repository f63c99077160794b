"""Approximate aggregations using fixed-size sketches, which are merged map-side before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, date_format, expr

from dugout.functions.baseball import primary_position
from dugout.operators.casting import filter_valid_dates
from dugout.operators.columns import aggregate_by
from dugout.operators.rows import filter_not_null
from dugout.plans import job
from dugout.plans.games import read_hitter_rows
from dugout.sources.tables import read_table

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_METRICS = (
    "avg_hit_speed",
    "max_hit_speed",
    "avg_distance",
    "avg_hr_distance",
    "brl_percent",
    "ev95percent",
)

# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# Gives a resolution of half a percentile point.
_PERCENTILE_STEPS = 200
# Distinct counts are exact up to 2 ** _SKETCH_BITS and have a standard error of 0.8% beyond that.
_SKETCH_BITS = 14


@job
def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50, p90 and p99 of DraftKings points by position and salary band."""
    games = filter_not_null(
        read_table(spark, data_dir, "player_games"), "dk_points", "dk_pos"
    ).filter("dk_salary > 0")
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    band_quantiles = aggregate_by(
        games,
        [
            primary_position("dk_pos").alias("pos"),
            expr("dk_salary DIV 1000 * 1000 AS salary_band"),
        ],
        games="count(*)",
        quantiles=f"percentile_approx(dk_points, array({probabilities}), {_RANK_ACCURACY})",
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    ]
    return band_quantiles.selectExpr("pos", "salary_band", "games", *quantile_exprs)


@job
def approx_distinct_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of hitters and batter-pitcher matchups by team, month and overall.

    Sketches are built once per team and month, then merged for the higher aggregation levels. A theta sketch
    retains the smallest hashes, so estimates are unaffected by duplicates or row order.
    """
    games = filter_valid_dates(read_hitter_rows(spark, data_dir, "team", "mlb_id"))
    matchup_hash_sql = (
        "if(oppt_pitch_mlb_id IS NULL, NULL, xxhash64(mlb_id, oppt_pitch_mlb_id))"
    )
    team_month_sketches = aggregate_by(
        games,
        ["team", date_format("game_date", "yyyy-MM").alias("month")],
        row_count="count(*)",
        hitters=f"theta_sketch_agg(mlb_id, {_SKETCH_BITS})",
        matchups=f"theta_sketch_agg({matchup_hash_sql}, {_SKETCH_BITS})",
    )
    estimate_exprs = [
        expr(
            f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS})) AS {name}"
        )
        for name in ("hitters", "matchups")
    ]
    grouping_level = expr(
        "elt(int(grouping_id()) + 1, 'team_month', 'team', 'month', 'all') AS level"
    )
    cube_df = team_month_sketches.cube("team", "month").agg(
        grouping_level, F.sum("row_count").alias("row_count"), *estimate_exprs
    )
    return cube_df.fillna("").select(
        "level", "team", "month", "row_count", "hitters", "matchups"
    )


@job
def approx_batted_ball_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batter's percentile rank for each batted-ball metric, accurate to within one point."""
    leaderboard = filter_not_null(
        read_table(spark, data_dir, "statcast_batters"), "mlb_id"
    )
    max_per_batter = aggregate_by(
        leaderboard, ["mlb_id"], **{name: f"max({name})" for name in _METRICS}
    )
    metric_values = filter_not_null(
        max_per_batter.unpivot("mlb_id", list(_METRICS), "metric", "value"), "value"
    )
    probabilities = ", ".join(
        f"{step / _PERCENTILE_STEPS}D" for step in range(1, _PERCENTILE_STEPS + 1)
    )
    cut_points = aggregate_by(
        metric_values,
        ["metric"],
        steps=f"percentile_approx(value, array({probabilities}), {_RANK_ACCURACY})",
    )
    percentile_sql = f"100D * size(filter(steps, step -> step <= value)) / {_PERCENTILE_STEPS} AS percentile"
    # Safe to broadcast: there is one fixed-length array of cut points per metric.
    return metric_values.join(broadcast(cut_points), "metric").selectExpr(
        "mlb_id", "metric", "value", percentile_sql
    )
