"""DuckDB SQL equivalents of the jobs in ``dugout.plans.merges``."""

from dugout.functions.baseball import BOX_SCORE_COLUMNS
from dugout.functions.values_sql import expand_template
from dugout.layouts import GAME_FEED_SCHEMA
from dugout.sources.records_sql import NEWEST_PAGE_FIRST, typed_rows_sql
from dugout.sources.tables_sql import GAMES, GAME_LOGS

UPSERT_GAME_FEED = f"""
    WITH newest AS MATERIALIZED (
        SELECT * FROM {typed_rows_sql("player_games")} WHERE guru_id IS NOT NULL AND game_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY guru_id, game_id ORDER BY {NEWEST_PAGE_FIRST}, record_no DESC) = 1
    )
    SELECT {expand_template('"#"', GAME_FEED_SCHEMA)}, if(is_stored, 'updated', 'inserted') AS action, page_id AS source_page_id
    FROM newest LEFT JOIN (SELECT DISTINCT guru_id, game_id, true AS is_stored FROM player_games)
        USING (guru_id, game_id)
    UNION ALL
    SELECT {expand_template('"#"', GAME_FEED_SCHEMA)}, 'kept', NULL FROM {GAMES} ANTI JOIN newest USING (guru_id, game_id)
"""

MERGE_GAME_LOGS = f"""
    WITH newest AS MATERIALIZED (
        SELECT * FROM {typed_rows_sql("fg_batters_daily")} WHERE fg_id IS NOT NULL AND game_date IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY fg_id, game_date ORDER BY {NEWEST_PAGE_FIRST}) = 1
    )
    SELECT fg_id, game_date, name, team, pa, {expand_template("#", BOX_SCORE_COLUMNS)}, page_id AS source_page_id FROM newest
    UNION ALL
    SELECT fg_id, game_date, name, team, pa, {expand_template("#", BOX_SCORE_COLUMNS)}, NULL
    FROM {GAME_LOGS} ANTI JOIN newest USING (fg_id, game_date)
"""
