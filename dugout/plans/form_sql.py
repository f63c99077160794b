"""DuckDB SQL equivalents of the jobs in ``dugout.plans.form``."""

from dugout.functions.values_sql import expand_template
from dugout.sources.records_sql import NEWEST_PAGE_FIRST, typed_rows_sql
from dugout.sources.tables_sql import GAMES, HITTERS, GAME_LOGS

_LOG_DAYS = f"(SELECT DISTINCT fg_id, game_date FROM {GAME_LOGS} WHERE fg_id IS NOT NULL AND game_date IS NOT NULL)"

POINT_IN_TIME_BATTER_STATS = f"""
    WITH totals AS (
        SELECT d.fg_id, d.game_date, count(e.fg_id) AS games,
               {expand_template("coalesce(sum(e.#), 0)::BIGINT AS #", ["pa", "h", "hr", "bb", "so", "ab", "hbp", "sf"])}
        FROM {_LOG_DAYS} d LEFT JOIN {GAME_LOGS} e ON e.fg_id = d.fg_id AND e.game_date < d.game_date GROUP BY ALL
    )
    SELECT * EXCLUDE (ab, hbp, sf), 100 * bb / nullif(pa, 0) AS bb_perc, 100 * so / nullif(pa, 0) AS k_perc,
           (h + bb + hbp) / nullif(ab + bb + hbp + sf, 0) AS obp
    FROM totals
"""

ASOF_SEASON_EXPORT = f"""
    SELECT d.fg_id, game_date, page_id, run_date AS export_date, (game_date - run_date)::INT AS age_days,
           pa, obp, woba, wraa, wrc_plus, bb_perc, k_perc
    FROM {_LOG_DAYS} d LEFT JOIN {typed_rows_sql("fg_batters")} e ON e.fg_id = d.fg_id AND run_date <= game_date
    QUALIFY row_number() OVER (PARTITION BY d.fg_id, game_date ORDER BY {NEWEST_PAGE_FIRST}, record_no DESC) = 1
"""

ROLLING_BATTER_FORM = f"""
    WITH games AS (SELECT * FROM {HITTERS} WHERE mlb_id IS NOT NULL AND game_date IS NOT NULL)
    SELECT d.mlb_id, d.game_date,
           count(dk_points) FILTER (d.game_date - e.game_date <= 7) AS games_7,
           avg(dk_points) FILTER (d.game_date - e.game_date <= 7) AS mean_7,
           count(dk_points) AS games_30, avg(dk_points) AS mean_30, max(dk_points) AS best_30,
           stddev_samp(dk_points) AS spread_30
    FROM (SELECT DISTINCT mlb_id, game_date FROM games) d
    LEFT JOIN games e ON e.mlb_id = d.mlb_id AND e.game_date BETWEEN d.game_date - 30 AND d.game_date - 1
    GROUP BY d.mlb_id, d.game_date
"""


def _record(prefix: str, opponent_col: str) -> str:
    opponent_filter = f"FILTER (e.{opponent_col} = d.{opponent_col})"
    return f"""
        count(*) {opponent_filter} AS {prefix}_games, coalesce(sum(pa) {opponent_filter}, 0)::BIGINT AS {prefix}_pa,
        sum(woba_num) {opponent_filter} / sum(pa) {opponent_filter} AS {prefix}_woba
    """


BATTER_VS_PITCHER_HISTORY = f"""
    WITH games AS (
        SELECT * FROM {HITTERS}
        WHERE mlb_id IS NOT NULL AND oppt_pitch_mlb_id IS NOT NULL AND oppt IS NOT NULL AND game_date IS NOT NULL
    )
    SELECT d.*, {_record("pitcher", "oppt_pitch_mlb_id")}, {_record("club", "oppt")}
    FROM (SELECT DISTINCT mlb_id, oppt_pitch_mlb_id, oppt, game_date FROM games) d
    LEFT JOIN (FROM games WHERE pa > 0 AND woba_num IS NOT NULL) e ON e.mlb_id = d.mlb_id AND e.game_date < d.game_date
    GROUP BY d.mlb_id, d.oppt_pitch_mlb_id, d.oppt, d.game_date
"""


def _hand_split_sql(hand: str, suffix: str) -> str:
    hand_filter = f"FILTER (oppt_pitch_hand = '{hand}')"
    return f"coalesce(sum(pa) {hand_filter}, 0)::BIGINT AS pa_{suffix}, sum(woba_num) {hand_filter} / sum(pa) {hand_filter} AS woba_{suffix}"


TEAM_OFFENSE_TO_DATE = f"""
    WITH games AS (SELECT * FROM {HITTERS} WHERE team IS NOT NULL AND game_date IS NOT NULL)
    SELECT d.*, {_hand_split_sql("L", "lhp")}, {_hand_split_sql("R", "rhp")}, count(DISTINCT mlb_id) AS batters_used
    FROM (SELECT DISTINCT team, game_date FROM games) d
    LEFT JOIN (FROM games WHERE pa > 0 AND woba_num IS NOT NULL) e ON e.team = d.team AND e.game_date < d.game_date
    GROUP BY d.team, d.game_date
"""

STARTING_PITCHER_FORM = f"""
    WITH starts AS (
        SELECT mlb_id, game_date, avg(ip) AS ip, avg(dk_points) AS points FROM {GAMES}
        WHERE p_h = 'P' AND gs = 1 AND mlb_id IS NOT NULL AND game_date IS NOT NULL GROUP BY ALL
    ), pairs AS (
        SELECT s.mlb_id, s.game_date, e.game_date AS earlier, e.ip, e.points,
               rank() OVER (PARTITION BY s.mlb_id, s.game_date ORDER BY e.game_date DESC) AS recency
        FROM starts s LEFT JOIN starts e ON e.mlb_id = s.mlb_id AND e.game_date < s.game_date
    )
    SELECT mlb_id, game_date, count(earlier)::INT AS earlier_starts, (game_date - max(earlier) - 1)::INT AS days_rest,
           avg(ip) FILTER (recency <= 3) AS recent_ip, avg(points) FILTER (recency <= 3) AS recent_points
    FROM pairs GROUP BY mlb_id, game_date
"""
