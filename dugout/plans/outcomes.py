"""Monte Carlo simulation of each portfolio lineup's score by resampling its teams' prior games."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from dugout import workspace
from dugout.operators.casting import filter_valid_dates
from dugout.operators.columns import aggregate_by
from dugout.operators.distribution import compute_value_ranks
from dugout.operators.rows import filter_not_null
from dugout.plans import job
from dugout.plans.lineups import SITE_RULES
from dugout.plans.portfolio import LINEUPS, projected_lineup_portfolio
from dugout.settings import RUN_DATE
from dugout.sources.storage import has_snapshot, read_snapshot, write_snapshot
from dugout.sources.tables import read_table

_TEAM = ["site", "team"]
_PLAYER = ["site", "guru_id"]
_LINEUP = ["site", "lineup_no"]

# Enough trials to estimate a mean to within 0.02 standard deviations with high probability.
_TRIALS = 20_000


def get_prior_results(games: DataFrame, run_date: date) -> DataFrame:
    """Return the maximum ``points`` per site, player, team and game before ``run_date``."""
    prior_games = filter_not_null(
        filter_valid_dates(games), "guru_id", "team", "game_id"
    ).filter(col("game_date") < run_date)
    stack_args = ", ".join(f"'{site}', {site}_points" for site in SITE_RULES)
    points_by_site = prior_games.selectExpr(
        "guru_id",
        "team",
        "game_id",
        f"stack({len(SITE_RULES)}, {stack_args}) AS (site, points)",
    )
    return aggregate_by(
        filter_not_null(points_by_site, "points"),
        [*_PLAYER, "team", "game_id"],
        points="max(points)",
    )


def _with_draw_index(
    games: DataFrame, group_keys: Sequence[str], prefix: str
) -> DataFrame:
    """Return each group's distinct games with a zero-based index ``<prefix>_draw`` and a count ``<prefix>_games``."""
    ranks = compute_value_ranks(
        games.select(*group_keys, "game").distinct(),
        group_keys,
        "game",
        band_width=2**56,
    )
    return ranks.selectExpr(
        *group_keys, "game", f"below AS {prefix}_draw", f"total AS {prefix}_games"
    )


def _simulate_lineup_totals(
    lineups: DataFrame, results: DataFrame, trials: int
) -> DataFrame:
    """Simulate each lineup's ``total`` per ``trial``. Hash-based sampling is consistent across teammates and task retries."""
    results = results.withColumn("game", xxhash64("team", "game_id"))
    player_results = results.join(lineups, _PLAYER, "left_semi").select(
        *_PLAYER, "game", "points"
    )
    team_games, player_results = workspace.stage_all(
        _with_draw_index(results.join(lineups, _TEAM, "left_semi"), _TEAM, "team"),
        player_results.join(
            _with_draw_index(player_results, _PLAYER, "own"), [*_PLAYER, "game"]
        ),
    )
    players = (
        lineups.select(*_PLAYER, "team")
        .distinct()
        .join(
            team_games.filter("team_draw = 0").select(*_TEAM, "team_games"),
            _TEAM,
            "left",
        )
        .join(
            player_results.filter("own_draw = 0").select(*_PLAYER, "own_games"),
            _PLAYER,
            "left",
        )
    )
    # Repartition by batch and explode into trials only after the shuffle, so each task aggregates complete trials.
    num_batches = min(trials, 8 * lineups.sparkSession.sparkContext.defaultParallelism)
    draws = (
        players.selectExpr("*", f"explode(sequence(1, {num_batches})) AS batch")
        .repartition(num_batches // 8 + 1, "batch")
        .selectExpr("*", f"explode(sequence(batch, {trials}, {num_batches})) AS trial")
        .selectExpr(
            *_PLAYER,
            *("team", "trial"),
            "pmod(xxhash64(trial, site, team), team_games) AS team_draw",
            "pmod(xxhash64(trial, site, guru_id), own_games) AS own_draw",
        )
    )
    scores = (
        draws.join(team_games, [*_TEAM, "team_draw"], "left")
        .join(
            player_results.select(*_PLAYER, "game", "points"),
            [*_PLAYER, "game"],
            "left",
        )
        .join(
            player_results.selectExpr(*_PLAYER, "own_draw", "points AS stand_in"),
            [*_PLAYER, "own_draw"],
            "left",
        )
        .join(lineups.select(*_LINEUP, "guru_id"), _PLAYER)
    )
    # Scale points to whole millionths so the floating-point sum is order-independent and equal totals tie exactly.
    scaled_points = "rint(coalesce(points, stand_in, 0) * 1e6)"
    return aggregate_by(
        scores, [*_LINEUP, "trial"], total=f"sum({scaled_points}) / 1e6"
    )


def lineup_outcomes(
    lineups: DataFrame, results: DataFrame, trials: int = _TRIALS
) -> DataFrame:
    """Return each lineup's ``guru_ids``, ``mean_points``, ``p10``, ``p90`` and ``best_share`` (win rate within its site).

    ``lineups`` has one row per site, lineup and player, including the player's team. Each trial samples one prior
    game per team, which preserves the correlation between teammates. A player who missed that game falls back to a
    sample of their own results, or 0 if they have none. Lineups tied for the highest total split the win equally.
    """
    trial_window = "OVER (PARTITION BY site, trial)"
    shares = (
        _simulate_lineup_totals(lineups, results, trials)
        .selectExpr("*", f"int(total = max(total) {trial_window}) AS is_best")
        .selectExpr("*", f"is_best / sum(is_best) {trial_window} AS share")
    )
    percentiles_expr = "percentile_approx(total, array(0.1, 0.9), 1000)"
    outcomes = aggregate_by(
        shares,
        _LINEUP,
        mean_points="avg(total)",
        ends=percentiles_expr,
        best_share="avg(share)",
    )
    lineup_players = aggregate_by(
        lineups, _LINEUP, guru_ids="sort_array(collect_list(guru_id))"
    )
    return lineup_players.join(outcomes, _LINEUP).selectExpr(
        *_LINEUP,
        "guru_ids",
        "mean_points",
        "ends[0] AS p10",
        "ends[1] AS p90",
        "best_share",
    )


@job
def simulate_lineup_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    trials: int = _TRIALS,
) -> DataFrame:
    """Estimate each portfolio lineup's floor (p10), ceiling (p90) and probability of being its site's top scorer.

    The run date's portfolio is read from ``output_dir`` and is built first only if no snapshot exists. The result
    is written alongside it as the ``lineup_outcomes`` snapshot.
    """
    root = output_dir or workspace.new_scratch_dir(spark, "outcomes")
    if not has_snapshot(spark, root, LINEUPS, run_date):
        projected_lineup_portfolio(spark, data_dir, root, run_date)
    lineups = read_snapshot(spark, root, LINEUPS, run_date)
    results = get_prior_results(read_table(spark, data_dir, "player_games"), run_date)
    return write_snapshot(
        lineup_outcomes(lineups, results, trials), root, "lineup_outcomes", run_date
    )
