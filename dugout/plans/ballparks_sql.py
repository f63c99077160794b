"""DuckDB SQL reference queries for ``dugout.plans.ballparks``."""

from dugout.functions.values_sql import expand_template, wind
from dugout.sources.records_sql import FORECAST_ROWS, NEWEST_PAGE_FIRST
from dugout.sources.tables_sql import GAMES, HITTERS, table

FORECAST_ACCURACY = f"""
    WITH forecasts AS (
        SELECT * FROM {FORECAST_ROWS}
        QUALIFY row_number() OVER (PARTITION BY team, today ORDER BY {NEWEST_PAGE_FIRST}, record_no) = 1
    ), observed AS (
        SELECT venue, game_date, avg("temp") AS "temp", avg(w_speed) AS w_speed FROM {GAMES} WHERE game_num = 1
        GROUP BY ALL
    )
    SELECT venue, count(*) AS pairs, avg(f.temp) AS forecast_temp, avg(o.temp) AS observed_temp,
           avg(f.w_speed) AS forecast_wind, avg(o.w_speed) AS observed_wind,
           avg(abs(f.temp - o.temp)) AS temp_error, avg(abs(f.w_speed - o.w_speed)) AS wind_error
    FROM forecasts f
    JOIN (SELECT DISTINCT team_guru, team_weather FROM team_link) ON team_weather = f.team
    JOIN observed o ON venue = team_guru AND game_date = today
    WHERE f.temp + o.temp + f.w_speed + o.w_speed IS NOT NULL GROUP BY venue
"""

OBSERVED_PARK_FACTORS = f"""
    WITH games AS MATERIALIZED (
        SELECT venue, team, oppt, bat_hand, sum(pa) AS pa, sum(woba_num) AS on_base FROM {HITTERS}
        WHERE team IS NOT NULL AND oppt IS NOT NULL AND woba_num IS NOT NULL AND pa > 0 AND bat_hand IN ('L', 'R')
        GROUP BY ALL
    ), home AS (
        SELECT venue, bat_hand, sum(pa)::BIGINT AS home_pa, sum(on_base) / sum(pa) AS home_woba FROM games GROUP BY ALL
    ), road AS (
        SELECT h.venue, h.bat_hand, sum(pa)::BIGINT AS pa, sum(on_base) / sum(pa) AS road_woba
        FROM home h JOIN games g ON g.bat_hand = h.bat_hand AND g.venue != h.venue AND h.venue IN (g.team, g.oppt)
        GROUP BY ALL
    ), listed AS (
        SELECT team_guru AS venue, left(side, 1) AS bat_hand, avg(runs_factor) AS listed_factor
        FROM (SELECT DISTINCT team_guru, team_park FROM team_link) JOIN {table("park_factor")} ON team = team_park
        GROUP BY ALL
    )
    SELECT home.*, coalesce(pa, 0) AS road_pa, road_woba, 100 * home_woba / nullif(road_woba, 0) AS observed_factor,
           listed_factor
    FROM home LEFT JOIN road USING (venue, bat_hand) LEFT JOIN listed USING (venue, bat_hand)
"""

WEATHER_SCORING_SUMMARY = f"""
    WITH games AS (
        SELECT pa, dk_points, ['in', 'other', 'out'][2 + {wind("w_dir")}] AS wind,
               CASE WHEN "temp" IS NULL THEN 'unknown' WHEN "temp" < 60 THEN 'cold' WHEN "temp" < 80 THEN 'mild'
                    ELSE 'hot' END AS warmth,
               CASE WHEN bat_hand || '/' || oppt_pitch_hand IN ('L/L', 'R/R') THEN 'same'
                    WHEN bat_hand || '/' || oppt_pitch_hand IN ('L/R', 'R/L') THEN 'opposite'
                        ELSE 'unknown' END AS matchup
        FROM {HITTERS} WHERE dk_points IS NOT NULL
    )
    SELECT {expand_template("coalesce(g.#, 'all') AS #", ["wind", "warmth", "matchup"])}, count(*) AS games,
           coalesce(sum(pa), 0)::BIGINT AS pa, count(*) FILTER (dk_points >= 20) AS big_games,
               avg(dk_points) AS mean_points
    FROM games g GROUP BY CUBE (g.wind, g.warmth, g.matchup) HAVING count(*) > 0
"""
