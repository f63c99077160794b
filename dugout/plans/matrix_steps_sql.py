"""DuckDB SQL equivalents of the jobs in ``dugout.plans.matrix_steps``."""

from dugout.functions.baseball import BOX_SCORE_COLUMNS
from dugout.functions.values_sql import (
    expand_template,
    to_first_last_name,
    number,
    unsigned_number,
    wind,
)
from dugout.layouts import BATTED_BALLS_SCHEMA, STORED_SCHEMAS
from dugout.plans.context_sql import FIRST_FORECASTS, TODAY
from dugout.plans.links_sql import LINK_CANDIDATES, UNLINKED_PIVOT, UNLINKED
from dugout.plans.matrix_columns import (
    BATTED_BALL_STATS,
    BATTING_SPLIT_STATS,
    PARK_FACTORS,
    SEASON_STATS,
    TARGETS,
    WEATHER,
)
from dugout.plans.matrix_sql import batter_matrix_sql
from dugout.sources.tables_sql import HITTERS, GAME_LOGS, numbers, table

HITTER_GAMES = f"SELECT * FROM {table('player_games')} WHERE p_h = 'H'"

HITTER_IDENTITIES = f"""
    SELECT name_first_last AS name, team, raw_date, dk_pos, fd_pos, dk_salary, fd_salary FROM {HITTERS}
"""

GAME_VENUES = f"SELECT guru_id, game_id, team, oppt, h_a, venue FROM {HITTERS}"

BATTING_HANDS = (
    f"SELECT guru_id, game_id, hand, oppt_pitch_hand, bat_hand FROM {HITTERS}"
)

WIND_SIGNS = f"SELECT guru_id, game_id, w_dir, {wind('w_dir')} AS wind FROM {HITTERS}"

PARK_SIDE_CODES = "SELECT team, side, left(side, 1) AS initial, upper(initial) AS upper_initial FROM park_factor"

GAME_LOG_DATES = f"SELECT fg_id, raw_date, game_date FROM {GAME_LOGS}"

SEASON_PERCENTAGES = f"""
    SELECT fg_id, stat, "text", {number('"text"')} AS value, {unsigned_number('"text"')} AS unsigned_value
    FROM fg_batters UNPIVOT INCLUDE NULLS ("text" FOR stat IN (COLUMNS('_perc$')))
"""

BATTED_BALL_NAMES = f"SELECT mlb_id, name, {to_first_last_name('name')} AS name_first_last FROM statcast_batters"

SUFFIXED_BATTED_BALLS = f"SELECT {expand_template('# AS #_sc', BATTED_BALLS_SCHEMA)} FROM {table('statcast_batters')}"

CROSSWALK_AS_TEXT = "SELECT mlb_id::VARCHAR AS mlb_id, fg_id, dk_name FROM player_link"

HAND_SPLITS = f"""
    SELECT upper(split[1]) AS oppt_pitch_hand, * EXCLUDE (split) FROM {table("fg_batter_splits")}
    WHERE split IN ('lhp', 'rhp')
"""

GAMES_WITH_BATTER_LINKS = f"""
    SELECT guru_id, game_id, mlb_id, game_date, oppt_pitch_hand, fg_id, dk_name
    FROM {HITTERS} LEFT JOIN player_link USING (mlb_id)
"""

GAMES_WITH_PITCHER_LINKS = f"""
    SELECT guru_id, game_id, oppt_pitch_mlb_id, fg_id AS fg_id_pl, dk_name AS dk_name_pl
    FROM {HITTERS} LEFT JOIN player_link p ON p.mlb_id = oppt_pitch_mlb_id
"""

_GAMES_WITH_VENUE = f"""(
    SELECT guru_id, game_id, game_date, team, oppt, h_a, hand, oppt_pitch_hand, "temp", w_speed, w_dir,
           venue AS team_guru, team_park, team_weather, bat_hand
    FROM {HITTERS} LEFT JOIN team_link t ON t.team_guru = venue
)"""

GAMES_WITH_VENUE_LINKS = f"SELECT * EXCLUDE (bat_hand) FROM {_GAMES_WITH_VENUE}"

GAMES_WITH_BATTED_BALLS = f"""
    SELECT guru_id, game_id, mlb_id, {expand_template("#_sc", BATTED_BALL_STATS)}
    FROM {HITTERS} LEFT JOIN {numbers("statcast_batters", "mlb_id", BATTED_BALL_STATS, "_sc")} USING (mlb_id)
"""

GAMES_WITH_HAND_SPLITS = f"""
    SELECT g.*, {expand_template("#_bh", BATTING_SPLIT_STATS)} FROM ({GAMES_WITH_BATTER_LINKS}) g
    LEFT JOIN {numbers("fg_batter_splits", "fg_id, split", BATTING_SPLIT_STATS, "_bh")} s
        ON s.fg_id = g.fg_id AND split = CASE oppt_pitch_hand WHEN 'L' THEN 'lhp' WHEN 'R' THEN 'rhp' END
"""

GAMES_WITH_PARK_FACTORS = f"""
    SELECT g.* EXCLUDE (bat_hand), {expand_template("# AS #_pf", PARK_FACTORS)}
    FROM {_GAMES_WITH_VENUE} g JOIN {table("park_factor")} p ON p.team = team_park AND left(side, 1) = bat_hand
"""

GAMES_WITH_FORECASTS = f"""
    SELECT g.* EXCLUDE (bat_hand), {expand_template("w.# AS #_wt", ["game_time", *WEATHER])}
    FROM {_GAMES_WITH_VENUE} g LEFT JOIN {FIRST_FORECASTS} w ON w.team = team_weather
"""

GAMES_WITH_EFFECTIVE_WEATHER = f"""
    SELECT * EXCLUDE ({expand_template("#_wt", WEATHER)}) REPLACE ({expand_template(f'if(game_date = {TODAY}, #_wt, "#") AS "#"', WEATHER)})
    FROM ({GAMES_WITH_FORECASTS})
"""

GAMES_WITH_BOX_SCORES = f"""
    SELECT fg_id, game_date, guru_id, game_id, mlb_id, oppt_pitch_hand, dk_name,
           {expand_template("d.#::DOUBLE AS #_bd", BOX_SCORE_COLUMNS)}
    FROM ({GAMES_WITH_BATTER_LINKS}) JOIN {GAME_LOGS} d USING (fg_id, game_date)
"""

GAMES_BY_DATASET = f"""
    SELECT if(game_date = {TODAY}, 'valid', 'train') AS dataset, guru_id, game_id, game_date FROM {HITTERS}
"""

GAMES_TO_SCORE = f"""
    SELECT guru_id, game_id, game_date, {expand_template("NULL::DOUBLE AS #", [*TARGETS[-2:], *TARGETS[:-2]])}
    FROM {HITTERS} WHERE game_date = {TODAY}
"""

FILLED_SEASON_STATS = f"""
    SELECT fg_id, name, {expand_template("coalesce(s.#, avg(s.#) OVER ()) AS #", SEASON_STATS)}
    FROM {numbers("fg_batters", "fg_id, name", SEASON_STATS)} s
"""

DISTINCT_GAME_LOGS = f"SELECT DISTINCT * FROM {table('fg_batters_daily')}"

INPUT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS stage, count(*) AS total FROM {name}"
    for name in STORED_SCHEMAS
)

UNLINKED_BY_PROVIDER = f"SELECT * FROM {UNLINKED}"

UNLINKED_BY_NAME = f"SELECT * FROM {UNLINKED_PIVOT}"

UNLINKED_WITH_BEST_IDS = f"SELECT * FROM {LINK_CANDIDATES}"

CROSSWALK_LISTING = """
    SELECT row_number() OVER (ORDER BY dk_name NULLS LAST, mlb_id NULLS LAST, fg_id NULLS LAST) AS line_no,
           dk_name, mlb_id, fg_id
    FROM player_link ORDER BY line_no
"""

UNSIGNED_BATTER_MATRIX = batter_matrix_sql(
    signed=False, forecasts=table("weather_today")
)
