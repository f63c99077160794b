"""DuckDB SQL equivalents of the jobs in ``dugout.plans.matrix_checks``."""

from dugout.functions.values_sql import expand_template, iso_date
from dugout.plans.context_sql import TODAY
from dugout.plans.matrix_columns import FEATURES
from dugout.plans.matrix_sql import merged_rows_sql
from dugout.sources.tables_sql import HITTERS, ID_PAIRS, GAME_LOGS, table

MATRIX_STAGE_COUNTS = f"""
    WITH hitters AS {HITTERS}, logs AS {GAME_LOGS}, merged AS MATERIALIZED (SELECT fg_id, game_date FROM {merged_rows_sql()}),
    history AS (SELECT * FROM merged WHERE game_date != {TODAY})
    SELECT 'hitters' AS stage, count(*) AS total FROM hitters
    UNION ALL SELECT 'bad_dates', count(*) FROM hitters WHERE game_date IS NULL
    UNION ALL SELECT 'merged', count(*) FROM merged
    UNION ALL SELECT 'valid', count(*) FROM merged WHERE game_date = {TODAY}
    UNION ALL SELECT 'unlabelled', count(*) FROM history ANTI JOIN logs USING (fg_id, game_date)
    UNION ALL SELECT 'train', count(*) FROM history JOIN logs USING (fg_id, game_date)
    UNION ALL SELECT 'features', 122
"""

DROPPED_HITTER_ROWS = f"""
    WITH parks AS (SELECT team_guru, side FROM team_link JOIN park_factor ON team = team_park),
    logged AS (SELECT mlb_id, game_date FROM {GAME_LOGS} JOIN player_link USING (fg_id)),
    explained AS (
        SELECT guru_id, game_id, mlb_id, name_first_last, raw_date, venue, CASE
            WHEN game_date IS NULL THEN 'bad_date'
            WHEN NOT EXISTS (FROM team_link WHERE team_guru = g.venue) THEN 'unknown_venue'
            WHEN NOT EXISTS (FROM parks WHERE team_guru = g.venue) THEN 'no_park'
            WHEN NOT EXISTS (FROM parks WHERE team_guru = g.venue AND left(side, 1) = g.bat_hand) THEN 'no_side'
            WHEN game_date = {TODAY} THEN NULL
            WHEN NOT EXISTS (FROM {ID_PAIRS} p WHERE p.mlb_id = g.mlb_id) THEN 'unlinked'
            WHEN NOT EXISTS (FROM logged l WHERE l.mlb_id = g.mlb_id AND l.game_date = g.game_date) THEN 'no_game_log'
        END AS reason
        FROM {HITTERS} g
    )
    SELECT * FROM explained WHERE reason IS NOT NULL
"""


def _duplicate_keys_sql(table_name: str, first_key: str, second_key: str = "''") -> str:
    return f"""
        SELECT '{table_name}' AS table_name, ({first_key})::VARCHAR AS key_1, ({second_key})::VARCHAR AS key_2,
               sum(copies)::BIGINT AS row_count, count(*) AS variants
        FROM (SELECT *, count(*) AS copies FROM {table(table_name)} GROUP BY ALL)
        WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL GROUP BY key_1, key_2 HAVING row_count > 1
    """


REPEATED_KEY_REPORT = "UNION ALL".join(
    [
        _duplicate_keys_sql("player_games", "guru_id", "game_id"),
        _duplicate_keys_sql("player_link", "mlb_id"),
        _duplicate_keys_sql("team_link", "team_guru"),
        _duplicate_keys_sql("park_factor", "team", "left(side, 1)"),
        _duplicate_keys_sql("fg_batters", "fg_id"),
        _duplicate_keys_sql("fg_batter_splits", "fg_id", "split"),
        _duplicate_keys_sql("fg_pitcher_splits", "fg_id", "split"),
        _duplicate_keys_sql("statcast_batters", "mlb_id"),
        _duplicate_keys_sql("weather_today", "team", iso_date("today")),
        _duplicate_keys_sql("fg_batters_daily", "fg_id", iso_date("game_date")),
    ]
)

_FEATURE_VALUES = f"""
    (SELECT unnest({list(FEATURES)}) AS feature)
    LEFT JOIN (
        SELECT game_date, unnest({list(FEATURES)}) AS feature, unnest([{expand_template('"#"', FEATURES)}]) AS value
        FROM {merged_rows_sql()}
    ) USING (feature)
"""

FEATURE_FILL_RATES = f"""
    SELECT feature, count(game_date) AS row_count, count(game_date) - count(value) AS missing,
           count(*) FILTER (game_date = {TODAY}) AS rows_today,
           count(*) FILTER (game_date = {TODAY} AND value IS NULL) AS missing_today,
           avg(value) AS fill_value, min(value) AS lowest, max(value) AS highest
    FROM {_FEATURE_VALUES} GROUP BY feature
"""

FEATURE_DRIFT = f"""
    SELECT feature, avg(value) FILTER (game_date < {TODAY}) AS history_mean,
           stddev_pop(value) FILTER (game_date < {TODAY}) AS history_deviation,
           avg(value) FILTER (game_date = {TODAY}) AS today_mean,
           (today_mean - history_mean) / nullif(history_deviation, 0) AS shift
    FROM {_FEATURE_VALUES} GROUP BY feature
"""
