"""DuckDB SQL equivalents of the ``dugout.plans.lineups`` jobs.

Optimal lineups are omitted because several lineups can tie for the best score on a given day.
"""

from dugout.sources.tables_sql import HITTERS

_BATTING_ORDER_ROWS = f"""(
    SELECT game_id, team, bat_order::INT AS place, dk_points FROM {HITTERS}
    WHERE game_id IS NOT NULL AND team IS NOT NULL AND guru_id IS NOT NULL AND dk_points IS NOT NULL
      AND bat_order BETWEEN 1 AND 9
    QUALIFY row_number() OVER (PARTITION BY game_id, team, bat_order ORDER BY guru_id, dk_points DESC) = 1
)"""

LINEUP_STACKS = f"""
    WITH members AS (
        SELECT *, unnest(list_transform(range(4), lambda back: (place - back + 8) % 9 + 1))::INT AS first_place
        FROM {_BATTING_ORDER_ROWS}
    ), stacks AS (
        SELECT game_id, team, first_place, sum(dk_points) AS points FROM members GROUP BY ALL HAVING count(*) = 4
    )
    SELECT team, first_place, count(*) AS stacks, avg(points) AS mean_points, median(points) AS median_points,
           max(points) AS best_points
    FROM stacks GROUP BY ALL
"""

BATTING_ORDER_CORRELATION = f"""
    WITH places AS MATERIALIZED {_BATTING_ORDER_ROWS}
    SELECT a.place AS place_a, b.place AS place_b, count(*) AS lineups, avg(a.dk_points) AS mean_a,
           avg(b.dk_points) AS mean_b,
           if(count(DISTINCT a.dk_points) > 1 AND count(DISTINCT b.dk_points) > 1, corr(a.dk_points, b.dk_points), NULL)
               AS correlation
    FROM places a JOIN places b ON a.game_id = b.game_id AND a.team = b.team AND a.place < b.place
    GROUP BY a.place, b.place
"""
