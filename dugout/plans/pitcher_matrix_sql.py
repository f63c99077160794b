"""DuckDB SQL equivalent of ``dugout.plans.pitcher_matrix``."""

from dugout.functions.values_sql import expand_template
from dugout.plans.context_sql import TODAY
from dugout.plans.pitcher_matrix import (
    PITCHER_FEATURES,
    PITCHER_ID_COLUMNS,
    PITCHER_TARGETS,
)
from dugout.sources.records_sql import typed_rows_sql
from dugout.sources.registry import TEAM_SPLITS
from dugout.sources.tables_sql import GAMES, ID_PAIRS, numbers, table

_SEASON_STATS = ("swstr_perc", "contact_perc", "gb_perc", "hard_perc", "wfb_c")

BUILD_PITCHER_MATRIX = f"""
    WITH seasons AS (
        SELECT mlb_id, {expand_template("avg(#) AS #_p", _SEASON_STATS)}
        FROM {numbers("fg_pitchers", "fg_id", _SEASON_STATS)} JOIN {ID_PAIRS} USING (fg_id) GROUP BY ALL
    ), splits AS (
        SELECT mlb_id, split, avg(w_oba) AS w_oba, avg(k_perc) AS k_perc, avg(fip) AS fip, avg(whip) AS whip
        FROM {numbers("fg_pitcher_splits", "fg_id, split", ["w_oba", "k_perc", "fip", "whip"])}
        JOIN {ID_PAIRS} USING (fg_id) GROUP BY ALL
    ), opponents AS (
        SELECT lower(team) AS club, upper(table_name[-3]) AS throws,
               {expand_template("avg(#) AS #_opp", ["w_oba", "k_perc", "iso"])}
        FROM {typed_rows_sql(*TEAM_SPLITS, newest_only=True)} GROUP BY ALL
    ), parks AS (
        SELECT team_guru, avg(hr_factor) AS hr_factor_pf, avg(runs_factor) AS runs_factor_pf
        FROM (SELECT DISTINCT team_guru, team_park FROM team_link) JOIN {table("park_factor")} ON team = team_park
        GROUP BY ALL
    ), starts AS (
        SELECT g.*, {expand_template("#_p", _SEASON_STATS)}, l.w_oba AS w_oba_lhb, l.k_perc AS k_perc_lhb, r.w_oba AS w_oba_rhb,
               r.k_perc AS k_perc_rhb, v.fip AS fip_ha, v.whip AS whip_ha, opponents.*, parks.*
        FROM {GAMES} g
        LEFT JOIN seasons s ON s.mlb_id = g.mlb_id
        LEFT JOIN splits l ON l.mlb_id = g.mlb_id AND l.split = 'lhb'
        LEFT JOIN splits r ON r.mlb_id = g.mlb_id AND r.split = 'rhb'
        LEFT JOIN splits v ON v.mlb_id = g.mlb_id
            AND v.split = CASE upper(h_a) WHEN 'H' THEN 'home' WHEN 'A' THEN 'away' END
        LEFT JOIN opponents ON club = g.oppt AND throws = g.hand
        LEFT JOIN parks ON team_guru = g.venue
        WHERE p_h = 'P' AND gs = 1 AND game_date IS NOT NULL
    )
    SELECT if(game_date = {TODAY}, 'valid', 'train') AS dataset, {expand_template("#", PITCHER_ID_COLUMNS)},
           {expand_template("coalesce(#, avg(#) OVER ()) AS #", PITCHER_FEATURES)},
           {expand_template(f"if(game_date = {TODAY}, NULL, #) AS #", PITCHER_TARGETS)}
    FROM starts
"""
