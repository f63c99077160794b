"""DuckDB SQL equivalents of the jobs in ``dugout.plans.odds``."""

from dugout.sources.records_sql import NEWEST_PAGE_FIRST, ODDS_ROWS
from dugout.sources.tables_sql import GAMES

QUOTES = f"""(
    SELECT * FROM {ODDS_ROWS} WHERE oppo IS NOT NULL AND projected_runs IS NOT NULL
    QUALIFY record_no = min(record_no) OVER (PARTITION BY page_id, team, oppo)
)"""

LINE_MOVEMENT = f"""
    WITH quotes AS (
        SELECT *, row_number() OVER w AS turn, projected_runs != lag(projected_runs) OVER w AS moved
        FROM {QUOTES} WINDOW w AS (PARTITION BY today, team, oppo ORDER BY fetched_at, page_id)
    )
    SELECT today, team, oppo, count(*) AS quotes, count(*) FILTER (moved) AS moves,
           first(projected_runs ORDER BY turn) AS open_runs, last(projected_runs ORDER BY turn) AS close_runs,
           min(projected_runs) AS low_runs, max(projected_runs) AS high_runs,
           first(moneyline ORDER BY turn) AS open_moneyline, last(moneyline ORDER BY turn) AS close_moneyline
    FROM quotes GROUP BY ALL
"""

ODDS_CALIBRATION = f"""
    WITH closing AS (
        SELECT today AS game_date, lower(o.team) AS team, lower(oppo) AS oppt, projected_runs,
               if(moneyline > 0, 100, -moneyline) AS stake, abs(moneyline) + 100 AS payout
        FROM {ODDS_ROWS} o WHERE oppo IS NOT NULL AND projected_runs IS NOT NULL AND abs(moneyline) >= 100
        QUALIFY row_number() OVER (
            PARTITION BY today, lower(o.team), lower(oppo) ORDER BY {NEWEST_PAGE_FIRST}, record_no
        ) = 1
    ), results AS (
        SELECT game_date, team, oppt, max(team_score) AS runs, max(oppt_score) AS allowed FROM {GAMES}
        WHERE game_num = 1 AND team_score IS NOT NULL AND oppt_score IS NOT NULL GROUP BY ALL
    )
    SELECT (10 * stake // payout)::INT AS band, count(*) AS games, count(*) FILTER (runs > allowed) AS wins,
           avg(stake / payout) AS mean_chance, avg(projected_runs) AS mean_projected, avg(runs) AS mean_runs
    FROM closing JOIN results USING (game_date, team, oppt) GROUP BY band
"""
