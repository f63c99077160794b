"""DuckDB SQL reference queries for ``dugout.plans.context``."""

from collections.abc import Sequence

from dugout.functions.values_sql import expand_template, iso_date, wind
from dugout.plans.matrix_columns import (
    BATTED_BALL_STATS,
    PARK_FACTORS,
    PITCHING_SPLIT_STATS,
    SEASON_STATS,
    WEATHER,
)
from dugout.settings import RUN_DATE
from dugout.sources.tables_sql import HITTERS, ID_PAIRS, numbers, table

TODAY = f"DATE '{RUN_DATE}'"

FIRST_FORECASTS = f"""(
    SELECT * FROM {table("weather_today")} WHERE {iso_date("today")} = {TODAY}
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY {expand_template('"#" NULLS LAST', ["game_time", *WEATHER])}) = 1
)"""


def split_joins_sql(
    batting_stats: Sequence[str], pitching_stats: Sequence[str], keep_sign: bool = True
) -> str:
    """Return the JOIN clauses from hitter rows ``g`` to the batter's and pitcher's IDs and split statistics."""
    return f"""
        LEFT JOIN player_link batter ON batter.mlb_id = g.mlb_id
        LEFT JOIN player_link pitcher ON pitcher.mlb_id = g.oppt_pitch_mlb_id
        LEFT JOIN {numbers("fg_batter_splits", "fg_id, split", batting_stats, "_bh", keep_sign)} bh ON bh.fg_id = batter.fg_id
            AND bh.split = CASE g.oppt_pitch_hand WHEN 'L' THEN 'lhp' WHEN 'R' THEN 'rhp' END
        LEFT JOIN {numbers("fg_batter_splits", "fg_id, split", batting_stats, "_ha", keep_sign)} ha ON ha.fg_id = batter.fg_id
            AND ha.split = CASE upper(g.h_a) WHEN 'H' THEN 'home' WHEN 'A' THEN 'away' END
        LEFT JOIN {numbers("fg_pitcher_splits", "fg_id, split", pitching_stats, "_ph", keep_sign)} ph ON ph.fg_id = pitcher.fg_id
            AND ph.split = CASE g.bat_hand WHEN 'L' THEN 'lhb' WHEN 'R' THEN 'rhb' END
    """


def games_with_park_sql(forecasts: str = FIRST_FORECASTS) -> str:
    """Return a subquery joining hitter rows with valid dates to park factors, using the forecast for today's games."""
    return f"""(
        SELECT g.* REPLACE ({expand_template(f'if(g.game_date = {TODAY}, w."#", g."#") AS "#"', WEATHER)}), t.team_park,
               {expand_template("p.# AS #_pf", PARK_FACTORS)}
        FROM {HITTERS} g
        JOIN team_link t ON t.team_guru = g.venue
        JOIN {table("park_factor")} p ON p.team = t.team_park AND left(p.side, 1) = g.bat_hand
        LEFT JOIN {forecasts} w ON w.team = t.team_weather
        WHERE g.game_date IS NOT NULL
    )"""


LINK_BATTERS_AND_PITCHERS = """
    SELECT guru_id, game_id, g.mlb_id, b.fg_id, b.dk_name, oppt_pitch_mlb_id, p.fg_id AS fg_id_pl,
           p.dk_name AS dk_name_pl
    FROM player_games g
    LEFT JOIN player_link b ON b.mlb_id = g.mlb_id
    LEFT JOIN player_link p ON p.mlb_id = g.oppt_pitch_mlb_id
    WHERE p_h = 'H'
"""

BATTER_PROFILES = f"""
    SELECT fg_id, name, mlb_id, {expand_template("#_b", SEASON_STATS)}, {expand_template("#_sc", BATTED_BALL_STATS)}
    FROM {numbers("fg_batters", "fg_id, name", SEASON_STATS, "_b")}
    LEFT JOIN {ID_PAIRS} USING (fg_id)
    LEFT JOIN {numbers("statcast_batters", "mlb_id", BATTED_BALL_STATS, "_sc")} USING (mlb_id)
"""

_RATES = ("w_oba", "k_perc", "bb_perc")

PLATOON_MATCHUPS = f"""
    SELECT guru_id, game_id, g.mlb_id, oppt_pitch_hand, bat_hand,
           {expand_template("#_bh", _RATES)}, {expand_template("#_ha", _RATES)}, {expand_template("#_ph", _RATES)}
    FROM {HITTERS} g {split_joins_sql(_RATES, _RATES)}
"""

PARK_AND_WEATHER_CONTEXT = f"""
    SELECT guru_id, game_id, mlb_id, game_date, venue, team_park, bat_hand, {expand_template("#_pf AS #", PARK_FACTORS)},
           "temp", w_speed, w_dir, {wind("w_dir")} AS wind
    FROM {games_with_park_sql()}
"""

IMPUTE_PITCHER_SPLITS = f"""
    SELECT split, fg_id, name, {expand_template("coalesce(s.#, avg(s.#) OVER ()) AS #", PITCHING_SPLIT_STATS)},
           list_sum([{expand_template("(s.# IS NULL)::INT", PITCHING_SPLIT_STATS)}])::INT AS gaps
    FROM {numbers("fg_pitcher_splits", "split, fg_id, name", PITCHING_SPLIT_STATS)} s
"""
