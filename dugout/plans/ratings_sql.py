"""DuckDB SQL equivalents of ``dugout.plans.ratings``, with the iterations unrolled into CTEs."""

from dugout.sources.tables_sql import HITTERS

_ROLES = ("batter", "pitcher", "venue")


def _effect_update_sql(step: int, role: str) -> str:
    other_effects = " - ".join(f"{other}_effect" for other in _ROLES if other != role)
    return f"""
        step_{step} AS MATERIALIZED (
            SELECT * REPLACE (sum(dk_points - m - {other_effects}) OVER w / (count(*) OVER w + 10) AS {role}_effect)
            FROM step_{step - 1} WINDOW w AS (PARTITION BY {role})
        )"""


def _role_ratings_sql(role: str) -> str:
    return f"""
        SELECT '{role}' AS role, {role}::VARCHAR AS entity, count(*) AS games, max(m + {role}_effect) AS rating
        FROM step_30 GROUP BY {role}
    """


OPPONENT_ADJUSTED_RATINGS = f"""
    WITH step_0 AS (
        SELECT mlb_id AS batter, oppt_pitch_mlb_id AS pitcher, venue, dk_points, avg(dk_points) OVER () AS m,
               0 AS batter_effect, 0 AS pitcher_effect, 0 AS venue_effect
        FROM {HITTERS}
        WHERE mlb_id IS NOT NULL AND oppt_pitch_mlb_id IS NOT NULL AND venue IS NOT NULL AND dk_points IS NOT NULL
    ), {",".join(_effect_update_sql(step, role) for step, role in enumerate(_ROLES * 10, 1))}
    {"UNION ALL".join(map(_role_ratings_sql, _ROLES))}
"""


def _strength_update_sql(step: int) -> str:
    return f"""
        step_{step} AS MATERIALIZED (
            SELECT g.team, count(*) AS games, count(*) FILTER (won) AS wins,
                   (count(*) FILTER (won) + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength)))
                       AS strength
            FROM sides g JOIN step_{step - 1} own ON own.team = g.team JOIN step_{step - 1} other ON other.team = g.oppt
            GROUP BY g.team, own.strength
        )"""


TEAM_STRENGTH_RATINGS = f"""
    WITH results AS (
        SELECT DISTINCT game_id, team, oppt, team_score, oppt_score FROM player_games
        WHERE h_a = 'h' AND game_id IS NOT NULL AND team != oppt AND team_score != oppt_score
    ), sides AS MATERIALIZED (
        SELECT team, oppt, team_score > oppt_score AS won FROM results
        UNION ALL SELECT oppt, team, oppt_score > team_score FROM results
    ), step_0 AS (SELECT DISTINCT team, 1::DOUBLE AS strength FROM sides),
    {",".join(map(_strength_update_sql, range(1, 21)))}
    SELECT * FROM step_20
"""
