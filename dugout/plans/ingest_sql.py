"""DuckDB SQL equivalents of the jobs in ``dugout.plans.ingest``."""

from dugout.functions.values_sql import (
    expand_template,
    iso_date,
    number,
    present,
    whole,
)
from dugout.layouts import SALARIES_SCHEMA
from dugout.sources.records_sql import (
    ALL_RECORDS,
    EXPORT_RECORDS,
    FORECAST_ROWS,
    NEWEST_PAGE_FIRST,
    ODDS_ROWS,
    TABLE_NAMES,
    good,
    typed_rows_sql,
)
from dugout.sources.registry import BATTER_SPLITS, EXPORTS, PITCHER_SPLITS, TEAM_SPLITS

INGEST_ALL_SOURCES = f"""
    WITH records AS MATERIALIZED {ALL_RECORDS},
    used AS (
        SELECT page_id FROM records WHERE record_no = 0 AND ok
        QUALIFY row_number() OVER (PARTITION BY table_name, division ORDER BY {NEWEST_PAGE_FIRST}) = 1
    ), marked AS (SELECT *, page_id IN (SELECT page_id FROM used) AS is_used FROM records)
    SELECT table_name, count(*) FILTER (is_used AND record_no = 0) AS pages,
           count(*) FILTER (is_used AND record_no > 0 AND ok) AS row_count,
           count(*) FILTER (is_used AND NOT ok) AS bad_records,
           count(*) FILTER (record_no = 0 AND NOT ok) AS broken_pages, max(run_date) FILTER (is_used) AS newest_run_date
    FROM {TABLE_NAMES} LEFT JOIN marked USING (table_name) GROUP BY table_name
"""

_EXPORT_LAYOUTS = ", ".join(
    f"({name!r}, {list(source.layout)})" for name, source in EXPORTS.items()
)
EXPORT_LAYOUTS = (
    f"(SELECT * FROM (VALUES {_EXPORT_LAYOUTS}) layouts(table_name, layout))"
)


def _field_sql(name: str) -> str:
    return f"f[list_position(layout, '{name}')]"


INGEST_STAT_EXPORTS = f"""
    SELECT page_id, run_date, record_no::INT AS record_no, table_name,
           {expand_template(present(_field_sql("#")) + " AS #", ["name", "team", "fg_id"])},
           {whole(_field_sql("season"))} AS season, {iso_date(_field_sql("game_date"))} AS game_date,
           list_transform(list_filter(f, lambda v,
               i: layout[i] NOT IN ('name', 'team', 'fg_id', 'season', 'game_date')),
                          lambda v: {number("v")}) AS stats
    FROM {good(EXPORT_RECORDS)} JOIN {EXPORT_LAYOUTS} USING (table_name)
"""

INGEST_GAME_FEED = f"SELECT * EXCLUDE (table_name, division, fetched_at) FROM {typed_rows_sql('player_games')}"

INGEST_SALARY_PAGES = f"""
    SELECT page_id, run_date, record_no, table_name, {expand_template('"#"', SALARIES_SCHEMA)} FROM {typed_rows_sql("draftkings", "fanduels")}
"""

INGEST_BATTED_BALL_BOARD = f"SELECT * EXCLUDE (table_name, division, fetched_at) FROM {typed_rows_sql('statcast_batters')}"

INGEST_ODDS = (
    f"SELECT * EXCLUDE (table_name, division, run_date, fetched_at) FROM {ODDS_ROWS}"
)

INGEST_FORECAST = f"SELECT * EXCLUDE (table_name, division, run_date, fetched_at) FROM {FORECAST_ROWS}"

# The rejects report without the reason column, which is free-form text.
REFUSED_INPUT = f"""
    SELECT page_id, record_no::INT AS record_no, table_name, division, run_date,
           if(record_no = 0, 'page', 'record') AS level
    FROM {ALL_RECORDS} WHERE NOT ok
    UNION ALL
    SELECT page_id, 0, table_name, division, run_date, 'table'
    FROM landed_pages ANTI JOIN {TABLE_NAMES} USING (table_name)
"""

STACK_SPLIT_EXPORTS = f"""
    SELECT page_id, record_no, family, string_split(table_name, '_')[-1] AS split, name, fg_id, team, season, pa, tbf,
           hr, so, obp, w_oba, k_perc, bb_perc, wrc_plus, fip
    FROM (
        SELECT 'batter' AS family, * FROM {typed_rows_sql(*BATTER_SPLITS, newest_only=True)}
        UNION ALL BY NAME SELECT 'pitcher' AS family, * FROM {typed_rows_sql(*PITCHER_SPLITS, newest_only=True)}
        UNION ALL BY NAME SELECT 'team' AS family, * FROM {typed_rows_sql(*TEAM_SPLITS, newest_only=True)}
    )
"""
