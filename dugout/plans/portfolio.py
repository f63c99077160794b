"""Build lineup portfolios from daily projections, and evaluate the projections against actual results."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

from dugout import workspace
from dugout.functions.baseball import eligible_positions, primary_position
from dugout.operators.casting import filter_valid_dates
from dugout.operators.columns import aggregate_by, union_all, with_expressions
from dugout.operators.joins import join_lookup, allow_skew_split
from dugout.operators.portfolios import DiversityRules, build_roster_portfolios
from dugout.operators.ranking import desc_nulls_last, first_per_key
from dugout.operators.regression import fit_and_predict_day
from dugout.operators.rows import filter_role, filter_not_null
from dugout.operators.vectors import coalesce_vector_sql, vector_sql
from dugout.plans import job
from dugout.plans.games import distinct_id_pairs, unpivot_by_site
from dugout.plans.lineups import UTILITY_SLOT, SITE_RULES
from dugout.plans.matrix_columns import FEATURES, PITCHING_SPLIT_STATS, POINT_TARGETS
from dugout.plans.point_in_time import build_point_in_time_games
from dugout.plans.pooled_rates import PITCHING
from dugout.settings import RUN_DATE
from dugout.sources.landing import RECORD_ORDER_COLUMNS, read_pages
from dugout.sources.records import parse_pages
from dugout.sources.registry import select_sources
from dugout.sources.storage import has_snapshot, read_snapshot, write_snapshot
from dugout.sources.tables import StoredTables, Tables

log = logging.getLogger(__name__)

PROJECTIONS = "projected_players"
LINEUPS = "lineup_portfolio"

# Feed columns that are available before a game starts.
_PREGAME_COLUMNS = ("bat_order", "dk_salary", "fd_salary")

_CANDIDATE_COLUMNS = ("site", "guru_id", "team", "position", "salary", "projected")


def _predict_points(
    starts: DataFrame, features: Sequence[str], run_date: date
) -> DataFrame:
    """Fit a ridge regression on earlier starts and predict ``modelled`` points per site and starter on the run date."""
    starts = with_expressions(
        starts, {"features": f"concat(features, {vector_sql(_PREGAME_COLUMNS)})"}
    )
    # The season's first games have no history, and would be outliers if their missing features were zero-filled.
    predictions = fit_and_predict_day(
        starts,
        "guru_id",
        [*features, *_PREGAME_COLUMNS],
        POINT_TARGETS,
        "game_date",
        run_date,
    )
    points_by_site = map_from_arrays(
        lit([target.removesuffix("_points") for target in POINT_TARGETS]), "predicted"
    )
    return predictions.select(
        "guru_id", explode(points_by_site).alias("site", "modelled")
    )


def _predict_hitter_points(
    tables: Tables, pages: DataFrame, run_date: date
) -> DataFrame:
    start_filter = f"gs = 1 AND game_date <= DATE '{run_date}'"
    excluded_columns = ("name_first_last", "team", "dk_pos", "fd_pos")
    starts = build_point_in_time_games(
        tables,
        pages,
        run_date,
        start_filter,
        "guru_id",
        "bat_order",
        without=excluded_columns,
    )
    return _predict_points(starts, FEATURES, run_date)


def _predict_pitcher_points(tables: Tables, run_date: date) -> DataFrame:
    starts = filter_valid_dates(
        filter_role(tables["player_games"], value="P").filter("gs = 1")
    )
    starts = starts.join(distinct_id_pairs(tables["player_link"]), "mlb_id", "left")
    daily_stats = PITCHING.daily(tables["fg_pitchers_daily"], ["fg_id"])
    prior_rates = allow_skew_split(
        PITCHING.before(starts, daily_stats, ["fg_id"], PITCHING_SPLIT_STATS)
    )
    starts_with_rates = join_lookup(
        starts, prior_rates, {"fg_id": "fg_id", "game_date": "game_date"}
    )
    feature_exprs = {
        "features": coalesce_vector_sql("rates", len(PITCHING_SPLIT_STATS))
    }
    return _predict_points(
        with_expressions(starts_with_rates, feature_exprs),
        PITCHING_SPLIT_STATS,
        run_date,
    )


def projected_players(tables: Tables, pages: DataFrame, run_date: date) -> DataFrame:
    """Return one row per site and player listed on the run date, with the ``projected`` points.

    Starter models are trained on point-in-time features: they read no season tables and no results from the run date
    onward. Other players fall back to the historical mean for their site, role (pitcher or hitter) and starter status.
    """
    pages = pages.filter(col("run_date") <= run_date)
    model_tasks = [
        partial(_predict_hitter_points, tables, pages, run_date),
        partial(_predict_pitcher_points, tables, run_date),
    ]
    predictions = union_all(workspace.run_concurrently(pages.sparkSession, model_tasks))

    role_keys = ["site", "is_pitcher", "starts"]
    player_keys = ["site", "guru_id"]
    select_exprs = "guru_id", "team", "game_date", "coalesce(gs, 1) = 1 AS starts"
    site_games = filter_not_null(
        unpivot_by_site(
            filter_valid_dates(tables["player_games"]),
            *select_exprs,
            sites=tuple(SITE_RULES),
        ),
        "pos",
    )
    site_games = site_games.selectExpr(
        "*", "pos AS position", "pos = 'P' AS is_pitcher"
    )
    # Only four roles per site, so this is small enough to broadcast.
    role_means = aggregate_by(
        site_games.filter(col("game_date") < run_date), role_keys, usual="avg(points)"
    )
    listed_players = filter_not_null(
        site_games.filter(col("game_date") == run_date), "guru_id", "team"
    )
    candidates = (
        first_per_key(
            listed_players, player_keys, ["salary", "position", "team", desc("starts")]
        )
        .join(
            aggregate_by(predictions, player_keys, modelled="avg(modelled)"),
            player_keys,
            "left",
        )
        .join(broadcast(role_means), role_keys, "left")
    )
    # Round so that floating-point noise from the fit's summation order cannot break ties between players.
    return candidates.withColumn(
        "projected", expr("round(coalesce(modelled, usual, 0), 6)")
    ).select(*_CANDIDATE_COLUMNS)


def _build_site_lineups(
    players: DataFrame, site: str, diversity_rules: DiversityRules
) -> DataFrame:
    positions = eligible_positions("position")
    is_utility_eligible = (col("slot") == UTILITY_SLOT) & (col("position") != "P")
    entries = players.filter(col("site") == site).withColumn(
        "slot", explode(lit(list(SITE_RULES[site].slots)))
    )
    entries = entries.filter(
        is_utility_eligible | arrays_overlap(positions, eligible_positions("slot"))
    )
    entries = entries.selectExpr("*", "team AS club", "projected AS points")
    return build_roster_portfolios(
        entries, ["site"], "guru_id", SITE_RULES[site], diversity_rules
    )


@job
def projected_lineup_portfolio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    lineups: int = DiversityRules.rosters,
    min_difference: int = DiversityRules.min_difference,
    max_exposure: float = DiversityRules.max_exposure,
    tolerance: float = DiversityRules.tolerance,
) -> DataFrame:
    """Build diverse lineups from the run date's projections under each site's rules, one row per lineup and player.

    Each lineup differs from every earlier one by at least ``min_difference`` players, and is within the fraction
    ``tolerance`` of the best such lineup. No player appears in more than the fraction ``max_exposure`` of the requested
    ``lineups``. A warning is logged if fewer are found. Lineup 0 is a sentinel that lists all candidates, with no slot.

    Candidates are written to the ``projected_players`` snapshot, and lineups to ``lineup_portfolio``.
    """
    output_root = output_dir or workspace.new_scratch_dir(spark, "portfolio")
    projections = projected_players(
        StoredTables(spark, data_dir), read_pages(spark, data_dir), run_date
    )
    players = write_snapshot(projections, output_root, PROJECTIONS, run_date)
    diversity_rules = DiversityRules(lineups, min_difference, max_exposure, tolerance)
    picks = union_all(
        _build_site_lineups(players, site, diversity_rules) for site in SITE_RULES
    )
    picks = picks.selectExpr(
        "site", "roster_no AS lineup_no", "guru_id", "slot", *_CANDIDATE_COLUMNS[2:]
    )
    portfolio = write_snapshot(picks, output_root, LINEUPS, run_date)

    lineup_counts = dict(
        aggregate_by(portfolio, ["site"], found="max(lineup_no)").collect()
    )
    for site in SITE_RULES:
        if lineup_counts.get(site, 0) < lineups:
            log.warning(
                "Found only %d of %d lineups for site %s on %s",
                lineup_counts.get(site, 0),
                lineups,
                site,
                run_date,
            )
    return union_all([portfolio, players.withColumn("lineup_no", lit(0))])


def read_actual_points(pages: DataFrame, game_date: date) -> DataFrame:
    """Return mean ``actual`` points per game for each player and site on a date, using each game's latest record."""
    game_keys = ["guru_id", "game_id"]
    later_pages = pages.filter(col("run_date") >= game_date)
    records = parse_pages(
        later_pages,
        select_sources("player_games"),
        [*game_keys, "game_date", *POINT_TARGETS],
    )
    latest_records = first_per_key(
        filter_not_null(records, *game_keys),
        game_keys,
        desc_nulls_last(RECORD_ORDER_COLUMNS),
    ).filter(col("game_date") == game_date)
    mean_points = aggregate_by(
        latest_records,
        ["guru_id"],
        **{site: f"avg({site}_points)" for site in SITE_RULES},
    )
    return filter_not_null(
        mean_points.unpivot("guru_id", list(SITE_RULES), "site", "actual"), "actual"
    )


@job
def settle_projections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Evaluate the run date's projections against the actual results, per site and role.

    Projections are read from the portfolio job's snapshot in ``output_dir``, and recomputed only if it is missing.
    ``error`` is the mean squared error, to be compared with the ``variance`` of the results. A ``slope`` below 1
    means that the projections are more dispersed than the results justify.
    """
    pages = read_pages(spark, data_dir)
    if output_dir and has_snapshot(spark, output_dir, PROJECTIONS, run_date):
        projections = read_snapshot(spark, output_dir, PROJECTIONS, run_date)
    else:
        projections = projected_players(StoredTables(spark, data_dir), pages, run_date)
    return aggregate_by(
        projections.join(read_actual_points(pages, run_date), ["site", "guru_id"]),
        [
            "site",
            when(primary_position("position") == "P", "pitcher")
            .otherwise("hitter")
            .alias("role"),
        ],
        players="count(*)",
        mean_projected="avg(projected)",
        mean_actual="avg(actual)",
        error="avg(pow(projected - actual, 2))",
        variance="var_pop(actual)",
        slope="regr_slope(actual, projected)",
    )
