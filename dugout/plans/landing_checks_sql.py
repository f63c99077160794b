"""DuckDB SQL equivalents of the jobs in ``dugout.plans.landing_checks``."""

from dugout.plans.ingest_sql import EXPORT_LAYOUTS
from dugout.settings import LANDING_DATE
from dugout.sources.records_sql import (
    ALL_RECORDS,
    EXPORT_RECORDS,
    NEWEST_PAGE_FIRST,
    TABLE_NAMES,
    typed_rows_sql,
)

EXPORT_HEADER_DRIFT = f"""
    WITH headers AS MATERIALIZED (SELECT page_id, table_name, f FROM {EXPORT_RECORDS} WHERE record_no = 0 AND ok),
    usual AS (
        SELECT table_name, f AS usual FROM headers GROUP BY table_name, f
        QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, min(page_id)) = 1
    ), positions AS (
        SELECT page_id, generate_subscripts(f, 1)::INT AS ordinal, table_name, unnest(layout) AS column_name,
               unnest(usual) AS expected, unnest(f) AS found
        FROM headers JOIN usual USING (table_name) JOIN {EXPORT_LAYOUTS} USING (table_name)
    )
    SELECT * FROM positions WHERE expected != found
"""

SOURCE_FRESHNESS = f"""
    WITH downloads AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY division, table_name ORDER BY {NEWEST_PAGE_FIRST}) AS recency
        FROM {ALL_RECORDS} WHERE record_no = 0 AND run_date <= DATE '{LANDING_DATE}'
    ), states AS (
        SELECT division, table_name, arg_min(page_id, recency) FILTER (ok) AS page_id,
               (DATE '{LANDING_DATE}' - max(run_date) FILTER (ok))::INT AS days_behind,
               coalesce(min(recency) FILTER (ok) - 1, count(*)) AS failed
        FROM downloads GROUP BY ALL
    ), expected AS (
        SELECT DISTINCT division, unnest((SELECT list(table_name) FROM {TABLE_NAMES})) AS table_name FROM downloads
    )
    SELECT division, table_name, page_id, days_behind,
           CASE WHEN page_id IS NULL THEN 'missing' WHEN days_behind = 0 THEN 'fresh' ELSE 'stale' END AS status,
           coalesce(failed, 0) AS failed_since
    FROM expected LEFT JOIN states USING (division, table_name)
"""

FEED_CORRECTIONS = f"""
    WITH versions AS (
        SELECT * FROM {typed_rows_sql("player_games")} WHERE guru_id IS NOT NULL AND game_id IS NOT NULL
        QUALIFY record_no = max(record_no) OVER (PARTITION BY guru_id, game_id, page_id)
    ), fields AS (
        SELECT *, unnest(['dk_points', 'fd_points', 'dk_salary', 'fd_salary']) AS field,
               unnest([dk_points, fd_points, dk_salary, fd_salary]) AS new_value
        FROM versions
    ), compared AS (
        SELECT guru_id, game_id, page_id, field, lag(page_id) OVER w AS previous_page_id,
               lag(new_value) OVER w AS old_value, new_value
        FROM fields WINDOW w AS (PARTITION BY guru_id, game_id, field ORDER BY run_date, fetched_at, page_id)
    )
    SELECT *, CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared'
           ELSE 'corrected' END AS kind
    FROM compared WHERE previous_page_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

LANDED_PAGE_STATUS = f"""
    SELECT page_id, table_name, division, run_date,
           CASE WHEN NOT ok THEN 'broken' WHEN page_id = in_use THEN 'current' ELSE 'superseded' END AS status,
           in_use AS current_page_id
    FROM (
        SELECT *, first_value(if(ok, page_id, NULL))
                      OVER (PARTITION BY table_name, division ORDER BY ok DESC, {NEWEST_PAGE_FIRST}) AS in_use
        FROM {ALL_RECORDS} WHERE record_no = 0
    )
"""
