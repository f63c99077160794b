"""DuckDB SQL equivalent of ``dugout.plans.point_in_time``. Joins each game date to all of the player's prior logs."""

from collections.abc import Iterable, Mapping

from dugout.functions.baseball import BOX_SCORE_COLUMNS
from dugout.functions.values_sql import expand_template, iso_date, wind
from dugout.plans.context_sql import TODAY, games_with_park_sql
from dugout.plans.matrix_columns import (
    BATTED_BALL_STATS,
    FEATURES,
    ID_COLUMNS,
    PITCHING_SPLIT_STATS,
    POINT_TARGETS,
    SEASON_STATS,
    STATS_BY_SUFFIX,
    TARGETS,
    WEATHER,
    features_with_suffixes,
)
from dugout.plans.matrix_sql import merged_rows_sql
from dugout.sources.records_sql import NEWEST_PAGE_FIRST, typed_rows_sql
from dugout.sources.tables_sql import HITTERS, GAME_LOGS, numbers

_BATTED_BALL_RATES = PITCHING_SPLIT_STATS[PITCHING_SPLIT_STATS.index("ld_perc") :]
_INNINGS = "(floor(ip) + (ip - floor(ip)) * 10 / 3)"


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"sum({numerator}) / nullif(sum({denominator}), 0)"


def _weighted_means_sql(columns: Iterable[str], weight: str) -> dict[str, str]:
    filter_clause = f"FILTER (# IS NOT NULL AND {weight} > 0)"
    return {
        name: expand_template(
            f"sum(# * {weight}) {filter_clause} / sum({weight}) {filter_clause}", [name]
        )
        for name in columns
    }


_BATTING_RATES = {
    "bb_perc": _ratio_sql("100 * bb", "pa"),
    "k_perc": _ratio_sql("100 * so", "pa"),
    "bb_k": _ratio_sql("bb", "so"),
    "obp": _ratio_sql("h + bb + hbp", "ab + bb + hbp + sf"),
    "w_rc": "sum(w_rc)",
    "w_raa": "sum(w_raa)",
    **_weighted_means_sql(["w_oba", "wrc_plus"], "pa"),
    **_weighted_means_sql(_BATTED_BALL_RATES, "(pa - so - bb - hbp)"),
}
_SEASON_RATES = {name.replace("w_", "w"): sql for name, sql in _BATTING_RATES.items()}
_PITCHING_RATES = {
    "bb_perc": _ratio_sql("100 * bb", "tbf"),
    "k_perc": _ratio_sql("100 * so", "tbf"),
    "k_bb_perc": _ratio_sql("100 * (so - bb)", "tbf"),
    "k_bb": _ratio_sql("so", "bb"),
    "whip": _ratio_sql("h + bb", _INNINGS),
    **{
        f"{name}_9": _ratio_sql(f"9 * {count}", _INNINGS)
        for name, count in {"k": "so", "bb": "bb", "hr": "hr"}.items()
    },
    **_weighted_means_sql(["obp", "w_oba"], "tbf"),
    **_weighted_means_sql(["fip", "x_fip"], _INNINGS),
    **_weighted_means_sql(_BATTED_BALL_RATES, "(tbf - so - bb - hbp)"),
}


def _logs(table_name: str, keys: str, count_columns: str, rate_columns: str) -> str:
    select_list = f"{keys}, {iso_date('game_date')} AS log_date, {expand_template('coalesce(#, 0) AS #', count_columns.split())}"
    return numbers(
        table_name, select_list, [*rate_columns.split(), *_BATTED_BALL_RATES]
    )


def _pooled_rates_join_sql(
    keys: str, logs_join: str, rates: Mapping[str, str], suffix: str
) -> str:
    """Return a LEFT JOIN clause that adds ``rates`` pooled over prior logs, per ``keys`` and game date."""
    rate_exprs = ", ".join(
        f"if(abs({sql}) <= 1e-9, 0, {sql}) AS {name}{suffix}"
        for name, sql in rates.items()
    )
    return f"""
        LEFT JOIN (
            SELECT d.*, {rate_exprs} FROM (SELECT DISTINCT {keys}, game_date FROM games) d JOIN {logs_join}
            WHERE log_date < d.game_date GROUP BY ALL
        ) USING ({keys}, game_date)
    """


def _same_split_logs_sql(split_column: str) -> str:
    return f"""
        batting ON batting.fg_id = d.fg_id
        SEMI JOIN hitters h ON h.mlb_id = d.mlb_id AND h.game_date = log_date AND h.{split_column} = d.{split_column}
    """


_SPLIT_COLUMNS = """
    CASE WHEN oppt_pitch_hand IN ('L', 'R') THEN oppt_pitch_hand END AS facing,
    CASE WHEN upper(h_a) IN ('H', 'A') THEN upper(h_a) END AS ground
"""

_PITCHING_LOGS_BY_SIDE = """
    pitching ON pitching.fg_id = pitcher_id AND split = CASE bat_hand WHEN 'L' THEN 'lhb' WHEN 'R' THEN 'rhb' END
"""

_FEATURE_ARRAYS = [
    f"[{expand_template('#', features_with_suffixes(suffix))}] AS features{suffix}"
    for suffix in STATS_BY_SUFFIX
]
_GROUPED_COLUMNS = ", ".join(
    [*ID_COLUMNS, *_FEATURE_ARRAYS, expand_template('"#"', [*WEATHER, "prior_adi"])]
)

BUILD_POINT_IN_TIME_MATRIX = f"""
    WITH hitters AS MATERIALIZED (SELECT mlb_id, game_date, {_SPLIT_COLUMNS} FROM {HITTERS}),
    batting AS MATERIALIZED {_logs("fg_batters_daily", "fg_id", "pa ab h bb so hbp sf", "w_rc w_raa w_oba wrc_plus")},
    pitching AS MATERIALIZED
        {_logs("fg_pitcher_splits_daily", "fg_id, split", "tbf h hr bb so hbp", "ip obp w_oba fip x_fip")},
    games AS MATERIALIZED (
        SELECT g.* REPLACE ({wind("w_dir")} AS w_dir), batter.fg_id, pitcher.fg_id AS pitcher_id, {_SPLIT_COLUMNS}
        FROM {games_with_park_sql()} g
        LEFT JOIN player_link batter ON batter.mlb_id = g.mlb_id
        LEFT JOIN player_link pitcher ON pitcher.mlb_id = g.oppt_pitch_mlb_id
        WHERE game_date < {TODAY}
    ), exports AS (
        SELECT d.*, {expand_template("e.# AS #_b", [name for name in SEASON_STATS if name not in _SEASON_RATES])}
        FROM (SELECT DISTINCT fg_id, game_date FROM games) d
        JOIN {typed_rows_sql("fg_batters")} e ON e.fg_id = d.fg_id AND run_date <= game_date
        QUALIFY row_number() OVER (PARTITION BY d.fg_id, game_date ORDER BY {NEWEST_PAGE_FIRST}, record_no DESC) = 1
    ), boards AS (
        SELECT d.*, {expand_template("avg(#) AS #_sc", BATTED_BALL_STATS)}
        FROM (SELECT DISTINCT mlb_id, game_date FROM games) d
        JOIN {numbers("statcast_history", "mlb_id, run_date", BATTED_BALL_STATS)} b
            ON b.mlb_id = d.mlb_id AND run_date <= game_date
        GROUP BY d.mlb_id, game_date, run_date
        QUALIFY run_date = max(run_date) OVER (PARTITION BY d.mlb_id, game_date)
    ), merged AS MATERIALIZED (
        SELECT {expand_template("#", ID_COLUMNS)}, fg_id, {expand_template('"#"::DOUBLE AS "#"', [*FEATURES, *POINT_TARGETS])}
        FROM games LEFT JOIN exports USING (fg_id, game_date) LEFT JOIN boards USING (mlb_id, game_date)
        {_pooled_rates_join_sql("fg_id", "batting ON batting.fg_id = d.fg_id", _SEASON_RATES, "_b")}
        {_pooled_rates_join_sql("mlb_id, fg_id, facing", _same_split_logs_sql("facing"), _BATTING_RATES, "_bh")}
        {_pooled_rates_join_sql("mlb_id, fg_id, ground", _same_split_logs_sql("ground"), _BATTING_RATES, "_ha")}
        {_pooled_rates_join_sql("pitcher_id, bat_hand", _PITCHING_LOGS_BY_SIDE, _PITCHING_RATES, "_ph")}
        UNION ALL SELECT * FROM {merged_rows_sql()} WHERE game_date >= {TODAY}
    ), filled AS MATERIALIZED (
        SELECT * REPLACE ({expand_template('coalesce("#", avg("#") OVER earlier) AS "#"', FEATURES)}) FROM merged
        WINDOW earlier AS (ORDER BY game_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
    ), labelled AS (
        SELECT m.*, {expand_template("d.#::DOUBLE AS #_bd", BOX_SCORE_COLUMNS)}
        FROM filled m JOIN {GAME_LOGS} d USING (fg_id, game_date) WHERE game_date != {TODAY}
    )
    SELECT 'train' AS dataset, {_GROUPED_COLUMNS}, {expand_template("coalesce(#, avg(#) OVER ()) AS #", TARGETS)} FROM labelled
    UNION ALL
    SELECT 'valid', {_GROUPED_COLUMNS}, {expand_template("NULL", TARGETS)} FROM filled WHERE game_date = {TODAY}
"""
