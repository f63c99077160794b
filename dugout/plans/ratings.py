"""Opponent-adjusted ratings, computed iteratively over pre-aggregated results.

Games are first aggregated per pair of opponents, so the cost of a pass does not depend on how often they met.
Each pass is a join whose skewed keys Spark can split, followed by a sum with partial aggregation before the
shuffle, so even a team that appears in a third of all games is not a bottleneck.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from dugout.functions.baseball import derive_venue
from dugout.operators.columns import aggregate_by
from dugout.operators.graph import run_steps, join_node_values
from dugout.operators.rows import distinct_rows, filter_not_null
from dugout.plans import job
from dugout.plans.games import read_hitter_rows
from dugout.sources.tables import read_table
from dugout.workspace import stage

_ROLE_COLUMNS = {"batter": "mlb_id", "pitcher": "oppt_pitch_mlb_id", "venue": "venue"}


def _update_effects(terms: DataFrame, effects: DataFrame) -> DataFrame:
    """Compute each node's next effect as a weighted sum of the current effects."""
    terms_with_effects = join_node_values(terms, effects, "source")
    return aggregate_by(
        terms_with_effects,
        [expr("node AS source")],
        effect="sum(constant + weight * effect) / sum(divisor)",
    )


@job
def opponent_adjusted_ratings(
    spark: SparkSession, data_dir: str, passes: int = 10, prior_games: int = 10
) -> DataFrame:
    """Decompose hitters' DraftKings points into batter, opposing starter and venue effects.

    Uses backfitting: each pass fits each role in turn to the residuals of the other two. Every effect is shrunk
    toward zero by a prior of ``prior_games`` average games. The ``rating`` is the global mean plus the effect.
    """
    games = filter_not_null(
        read_hitter_rows(spark, data_dir, "dk_points").withColumn(
            "venue", derive_venue()
        ),
        *_ROLE_COLUMNS.values(),
    )
    global_mean = games.agg(avg("dk_points")).first()[0] or 0.0
    # A node id is the role's initial followed by the entity id. Self-loops hold each node's own totals.
    node_exprs = [
        f"concat('{role[0]}', {column})" for role, column in _ROLE_COLUMNS.items()
    ]
    edge_exprs = [f"{node}, {source}" for node in node_exprs for source in node_exprs]
    game_edges = games.selectExpr(
        "dk_points",
        f"stack({len(edge_exprs)}, {', '.join(edge_exprs)}) AS (node, source)",
    )
    surplus_expr = f"sum(if(node = source, dk_points - {global_mean!r}D, 0))"
    edges = stage(
        aggregate_by(
            game_edges, ["node", "source"], games="count(*)", surplus=surplus_expr
        )
    )

    def build_update_terms(role: str) -> DataFrame:
        """Build the terms that refit this role's nodes to the residuals and leave all other effects unchanged."""
        is_updated = f"startswith(node, '{role[0]}')"
        return edges.filter(f"{is_updated} OR node = source").selectExpr(
            "node",
            "source",
            f"if({is_updated}, surplus, 0) AS constant",
            f"CASE WHEN node != source THEN -games WHEN {is_updated} THEN 0 ELSE 1 END AS weight",
            f"CASE WHEN node != source THEN 0 WHEN {is_updated} THEN games + {prior_games} ELSE 1 END AS divisor",
        )

    game_counts = edges.filter("node = source").select("source", "games")
    steps_per_pass = [
        partial(_update_effects, build_update_terms(role)) for role in _ROLE_COLUMNS
    ]
    effects = run_steps(
        game_counts.selectExpr("source", "0D AS effect"), steps_per_pass * passes
    )
    role_expr = f"CASE left(source, 1) {' '.join(f'WHEN {name[0]!r} THEN {name!r}' for name in _ROLE_COLUMNS)} END AS role"
    return effects.join(game_counts, "source").selectExpr(
        role_expr,
        "substr(source, 2) AS entity",
        "games",
        f"{global_mean!r}D + effect AS rating",
    )


@job
def team_strength_ratings(
    spark: SparkSession, data_dir: str, passes: int = 20
) -> DataFrame:
    """Rate teams by their wins, adjusted for opponent strength, using a Bradley-Terry model.

    A team of ``strength`` s beats one of strength t with probability s / (s + t). As a prior, every team gets one win
    and one loss against an average team of strength 1, which keeps unbeaten and winless teams' estimates finite.
    """
    home_games = filter_not_null(
        read_table(spark, data_dir, "player_games"), "game_id"
    ).filter("h_a = 'h' AND team != oppt AND team_score != oppt_score")
    team_results = distinct_rows(
        home_games, "game_id", "team", "oppt", "team_score", "oppt_score"
    ).selectExpr(
        "stack(2, team, oppt, team_score > oppt_score, oppt, team, oppt_score > team_score) AS (team, oppt, won)"
    )
    head_to_head = stage(
        aggregate_by(
            team_results, ["team", "oppt"], met="count(*)", won="count_if(won)"
        )
    )
    team_totals = aggregate_by(
        head_to_head, ["team"], games="sum(met)", wins="sum(won)"
    )
    # Explode each matchup into one row per team, so that a single join fetches both strengths.
    matchup_teams = head_to_head.selectExpr("*", "explode(array(team, oppt)) AS club")

    def update_strengths(strengths: DataFrame) -> DataFrame:
        matchups = aggregate_by(
            join_node_values(matchup_teams, strengths, "club"),
            ["team", "oppt", "met", "won"],
            own="max(strength) FILTER (WHERE club = team)",
            together="sum(strength)",
        )
        strength_expr = "(sum(won) + 1) / (2 / (max(own) + 1) + sum(met / together))"
        return aggregate_by(matchups, [expr("team AS club")], strength=strength_expr)

    strengths = run_steps(
        team_totals.selectExpr("team AS club", "1D AS strength"),
        [update_strengths] * passes,
    )
    return team_totals.join(strengths.toDF("team", "strength"), "team")
