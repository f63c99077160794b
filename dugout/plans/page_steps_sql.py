"""DuckDB SQL equivalents of the jobs in ``dugout.plans.page_steps``."""

from dugout.functions.values_sql import number, trim_whitespace
from dugout.layouts import PITCHER_SEASON_SCHEMA
from dugout.plans.links_sql import AUDIT_PLAYER_LINKS
from dugout.sources.records_sql import (
    EXPORT_RECORDS,
    FORECAST_BLOCKS,
    FORECAST_ROWS,
    ODDS_RECORDS,
    SALARY_LIST,
    SALARY_RECORDS,
    good,
    pages,
    typed_rows_sql,
)

_RECORD_KEYS = "page_id, record_no::INT AS record_no"


def _current_table_sql(table_name: str) -> str:
    return f"SELECT * EXCLUDE (table_name, division, fetched_at) FROM {typed_rows_sql(table_name, newest_only=True)}"


CURRENT_GAME_FEED = _current_table_sql("player_games")

CURRENT_DK_SALARIES = _current_table_sql("draftkings")

CURRENT_BATTED_BALLS = _current_table_sql("statcast_batters")

AUDIT_CURRENT_PAGES = f"""
    WITH player_games AS ({CURRENT_GAME_FEED}), statcast_batters AS ({CURRENT_BATTED_BALLS}),
         fg_batters AS ({_current_table_sql("fg_batters")}), fg_pitchers AS ({_current_table_sql("fg_pitchers")})
    {AUDIT_PLAYER_LINKS}
"""

PITCHER_EXPORT_FIELDS = f"""
    SELECT {_RECORD_KEYS}, {", ".join(f"f[{position}] AS {name}" for position, name in enumerate(PITCHER_SEASON_SCHEMA, 1))}
    FROM {good(EXPORT_RECORDS)} WHERE table_name = 'fg_pitchers'
"""

SALARY_LISTS = f"SELECT page_id, {SALARY_LIST} AS salary_list FROM {pages(['draftkings', 'fanduels'])}"

REPAIRED_SALARY_LISTS = f"""
    SELECT page_id, replace(salary_list, ';;;;;', ';;;;') AS repaired,
           len(regexp_extract_all(salary_list, ';;;;;'))::INT AS repairs
    FROM ({SALARY_LISTS})
"""

SALARY_ROLES = f"SELECT {_RECORD_KEYS}, f[2] AS code, if({number('f[2]')} = 1, 'p', 'h') AS p_h FROM {good(SALARY_RECORDS)}"

ODDS_DAYS = f"""
    SELECT {_RECORD_KEYS}, {trim_whitespace("f[1]")} AS team, fetched_at::DATE AS landed_on, run_date AS today
    FROM {good(ODDS_RECORDS)}
"""

FORECAST_START_HOURS = (
    f"SELECT {_RECORD_KEYS}, opening.clock, start_hour FROM {FORECAST_BLOCKS}"
)

FORECAST_START_TIMES = (
    f"SELECT {_RECORD_KEYS}, opening.clock, game_time FROM {FORECAST_BLOCKS}"
)

FORECAST_WIND_DIRECTIONS = (
    f"SELECT {_RECORD_KEYS}, bearing, direction AS w_dir FROM {FORECAST_BLOCKS}"
)

FORECAST_SHELTER_FLAGS = (
    f"SELECT {_RECORD_KEYS}, roof AS has_roof, dome AS is_dome FROM {FORECAST_BLOCKS}"
)

FORECAST_HOURLY_TEMPERATURES = f"""
    SELECT {_RECORD_KEYS}, (generate_subscripts(temps, 1) - 1)::INT AS slot, replace(unnest(temps), '&deg;', '') AS "temp"
    FROM {FORECAST_BLOCKS} WHERE len(temps) = 9
"""

FORECAST_CHOSEN_SLOTS = f"SELECT {_RECORD_KEYS}, opening.clock, times[b.slot] AS slot FROM {FORECAST_BLOCKS} b"

SHELTERED_FORECASTS = f"""
    SELECT {_RECORD_KEYS}, b.team, {trim_whitespace("skies[slot]")} AS sky_outside, {number("speed")} AS wind_outside,
           w_condition, precip_perc, w_speed, w_dir, "temp", humidity, feels_like
    FROM {FORECAST_BLOCKS} b JOIN {FORECAST_ROWS} USING (page_id, record_no)
"""
