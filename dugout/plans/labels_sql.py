"""DuckDB SQL equivalents of the jobs in ``dugout.plans.labels``."""

from dugout.functions.baseball import BOX_SCORE_COLUMNS
from dugout.functions.values_sql import expand_template
from dugout.plans.context_sql import TODAY
from dugout.sources.tables_sql import HITTERS, ID_PAIRS, GAME_LOGS

_HITTER_DAYS = f"""
    (SELECT mlb_id, game_date, count(*) AS feed_rows, sum(dk_points) AS dk_points, sum(fd_points) AS fd_points
     FROM (SELECT DISTINCT * FROM {HITTERS}) GROUP BY ALL)
    JOIN
    (SELECT mlb_id, game_date, count(*) AS log_rows, {expand_template("sum(d.#)::BIGINT AS #", BOX_SCORE_COLUMNS)},
            sum(list_sum([0, 3 * d.one_b, 5 * d.two_b, 8 * d.three_b, 10 * d.hr, 5 * d.sb,
                          2 * d.rbi, 2 * d.r, 2 * d.bb, 2 * d.hbp]))::DOUBLE AS log_points
     FROM (SELECT DISTINCT * FROM {GAME_LOGS}) d JOIN {ID_PAIRS} USING (fg_id) GROUP BY ALL)
    USING (mlb_id, game_date)
"""

LABEL_HITTER_DAYS = f"""
    SELECT mlb_id, game_date, feed_rows, log_rows, {expand_template("#", BOX_SCORE_COLUMNS)}, dk_points, fd_points
    FROM {_HITTER_DAYS} WHERE game_date != {TODAY}
"""

RECONCILE_FANTASY_POINTS = f"""
    SELECT mlb_id, game_date, dk_points AS feed_points, log_points FROM {_HITTER_DAYS}
    WHERE abs(dk_points - log_points) > 0.001
"""


def _stat_totals_sql(source: str, agg_func: str) -> str:
    return f"""(
        SELECT fg_id, stat, {agg_func}(amount)::BIGINT AS total
        FROM (UNPIVOT (FROM {source}) ON pa, h, hr, bb, so, sb INTO NAME stat VALUE amount) GROUP BY ALL
    )"""


RECONCILE_SEASON_TOTALS = f"""
    SELECT fg_id, stat, coalesce(s.total, 0) AS season_total, coalesce(l.total, 0) AS from_logs,
           coalesce(v.total, 0) AS from_venues, coalesce(p.total, 0) AS from_hands
    FROM (SELECT DISTINCT fg_id, unnest(['pa', 'h', 'hr', 'bb', 'so', 'sb']) AS stat FROM fg_batters)
    LEFT JOIN {_stat_totals_sql("fg_batters", "max")} s USING (fg_id, stat)
    LEFT JOIN {_stat_totals_sql("fg_batters_daily", "sum")} l USING (fg_id, stat)
    LEFT JOIN {_stat_totals_sql("fg_batter_splits WHERE split IN ('home', 'away')", "sum")} v USING (fg_id, stat)
    LEFT JOIN {_stat_totals_sql("fg_batter_splits WHERE split IN ('lhp', 'rhp')", "sum")} p USING (fg_id, stat)
    WHERE season_total != from_logs OR season_total != from_venues OR season_total != from_hands
"""
