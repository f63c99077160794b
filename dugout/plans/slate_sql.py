"""DuckDB SQL equivalent of ``dugout.plans.slate``."""

from dugout.functions.values_sql import expand_template
from dugout.sources.records_sql import (
    FORECAST_ROWS,
    NEWEST_PAGE_FIRST,
    ODDS_ROWS,
    typed_rows_sql,
)

SLATE_BOARD = f"""
    WITH listings AS MATERIALIZED (
        SELECT * FROM {typed_rows_sql("draftkings", "fanduels")} WHERE guru_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY table_name, run_date, guru_id ORDER BY {NEWEST_PAGE_FIRST}, record_no DESC
        ) = 1
    ), players AS (
        SELECT run_date, guru_id,
               {expand_template("if(dk.page_id IS NULL, fd.#, dk.#) AS #", ["name", "p_h", "team", "oppt", "h_a"])},
               dk.salary AS dk_salary, fd.salary AS fd_salary
        FROM (FROM listings WHERE table_name = 'draftkings') dk
        FULL JOIN (FROM listings WHERE table_name = 'fanduels') fd USING (run_date, guru_id)
    ), odds AS (
        SELECT * FROM {ODDS_ROWS}
        QUALIFY row_number() OVER (PARTITION BY today, lower(team), lower(oppo) ORDER BY {NEWEST_PAGE_FIRST},
            record_no) = 1
    ), weather AS (
        SELECT * FROM {FORECAST_ROWS} JOIN team_link ON team_weather = team
        QUALIFY row_number() OVER (PARTITION BY today, team_guru ORDER BY {NEWEST_PAGE_FIRST}, record_no) = 1
    )
    SELECT p.*, projected_runs, moneyline, "temp", precip_perc, w_dir
    FROM players p
    LEFT JOIN odds o ON o.today = p.run_date AND lower(o.team) = p.team AND lower(o.oppo) = p.oppt
    LEFT JOIN weather w ON w.today = p.run_date AND w.team_guru = CASE WHEN h_a = 'h' THEN p.team ELSE p.oppt END
"""
