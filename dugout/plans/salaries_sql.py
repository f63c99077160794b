"""DuckDB SQL equivalents of ``dugout.plans.salaries``."""

from dugout.functions.baseball import SITES
from dugout.functions.values_sql import expand_template
from dugout.sources.tables_sql import GAMES, HITTERS

_BY_SITE = f"""(
    SELECT guru_id, game_date, unnest({list(SITES)}) AS site, unnest([{expand_template("#_pos", SITES)}]) AS positions,
           unnest([{expand_template("#_salary", SITES)}]) AS salary, unnest([{expand_template("#_points", SITES)}]) AS points
    FROM {GAMES}
)"""

SALARY_HISTORY = f"""
    WITH prices AS (
        SELECT guru_id, site, game_date, max(salary) AS salary FROM {_BY_SITE}
        WHERE guru_id IS NOT NULL AND game_date IS NOT NULL AND salary > 0 GROUP BY ALL
    ), islands AS (
        SELECT *, row_number() OVER (PARTITION BY guru_id, site ORDER BY game_date)
                  - row_number() OVER (PARTITION BY guru_id, site, salary ORDER BY game_date) AS island
        FROM prices
    ), runs AS (
        SELECT guru_id, site, salary, island, min(game_date) AS valid_from, count(*) AS days_priced
        FROM islands GROUP BY ALL
    )
    SELECT guru_id, site, valid_from, lead(valid_from) OVER w AS valid_to, salary,
           salary - lag(salary) OVER w AS salary_change, days_priced
    FROM runs WINDOW w AS (PARTITION BY guru_id, site ORDER BY valid_from)
"""

SALARY_VALUE_LEADERS = f"""
    WITH entries AS (
        SELECT *, unnest(string_split(positions, '/')) AS pos, 1000 * points / salary AS value FROM {_BY_SITE}
        WHERE site IN ('dk', 'fd') AND guru_id IS NOT NULL AND game_date IS NOT NULL AND points IS NOT NULL
            AND salary > 0
    ), kept AS (
        SELECT * FROM entries WHERE pos != ''
        QUALIFY row_number() OVER (PARTITION BY game_date, site, pos, guru_id ORDER BY value DESC, salary) = 1
    )
    SELECT game_date, site, pos,
           row_number() OVER (PARTITION BY game_date, site, pos ORDER BY value DESC, salary, guru_id)::INT AS place,
           guru_id, salary, points, value
    FROM kept QUALIFY place <= 10
"""

CROSS_SITE_PRICE_GAPS = f"""
    WITH hitters AS (
        SELECT game_date, guru_id, max(dk_salary) AS dk_salary, max(fd_salary) AS fd_salary FROM {HITTERS}
        WHERE guru_id IS NOT NULL AND game_date IS NOT NULL AND dk_salary > 0 AND fd_salary > 0 GROUP BY ALL
    ), ranked AS (
        SELECT *, count(*) OVER (PARTITION BY game_date) AS players,
               {expand_template("rank() OVER (PARTITION BY game_date ORDER BY #_salary) - 1 AS #_cheaper", ["dk", "fd"])}
        FROM hitters
    )
    SELECT *, if(dk_cheaper < fd_cheaper, 'dk', 'fd') AS bargain_on
    FROM ranked WHERE 4 * abs(dk_cheaper - fd_cheaper) >= players
"""

SALARY_POINTS_FIT = f"""
    SELECT site, split_part(positions, '/', 1) AS pos, count(*) AS games, avg(salary) AS mean_salary,
           avg(points) AS mean_points,
           if(count(DISTINCT salary) > 1, regr_slope(points, salary / 1000), NULL) AS points_per_1000,
           if(count(DISTINCT salary) > 1, regr_intercept(points, salary / 1000), NULL) AS intercept,
           if(count(DISTINCT salary) > 1 AND count(DISTINCT points) > 1, corr(points, salary) ** 2, NULL) AS r_squared
    FROM {_BY_SITE} WHERE points IS NOT NULL AND positions IS NOT NULL AND salary > 0 GROUP BY site, pos
"""
