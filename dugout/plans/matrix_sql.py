"""DuckDB SQL equivalent of ``dugout.plans.matrix``."""

from dugout.functions.baseball import BOX_SCORE_COLUMNS
from dugout.functions.values_sql import expand_template, wind
from dugout.plans.context_sql import (
    FIRST_FORECASTS,
    TODAY,
    games_with_park_sql,
    split_joins_sql,
)
from dugout.plans.matrix_columns import (
    BATTED_BALL_STATS,
    BATTING_SPLIT_STATS,
    FEATURES,
    ID_COLUMNS,
    PITCHING_SPLIT_STATS,
    POINT_TARGETS,
    SEASON_STATS,
    TARGETS,
)
from dugout.sources.tables_sql import GAME_LOGS, numbers


def merged_rows_sql(signed: bool = True, forecasts: str = FIRST_FORECASTS) -> str:
    """Build the subquery of joined feature rows from which the imputation means are computed."""
    cast_template = '"#"::DOUBLE AS "#"' if signed else 'abs("#"::DOUBLE) AS "#"'
    return f"""(
        SELECT {expand_template("#", ID_COLUMNS)}, batter.fg_id, {expand_template(cast_template, [*FEATURES, *POINT_TARGETS])}
        FROM (SELECT * REPLACE ({wind("w_dir")} AS w_dir) FROM {games_with_park_sql(forecasts)}) g
        {split_joins_sql(BATTING_SPLIT_STATS, PITCHING_SPLIT_STATS, signed)}
        LEFT JOIN {numbers("fg_batters", "fg_id", SEASON_STATS, "_b", signed)} b ON b.fg_id = batter.fg_id
        LEFT JOIN {numbers("statcast_batters", "mlb_id", BATTED_BALL_STATS, "_sc")} sc ON sc.mlb_id = g.mlb_id
    )"""


def batter_matrix_sql(signed: bool = True, forecasts: str = FIRST_FORECASTS) -> str:
    """Build the query for the matrix's ``train`` and ``valid`` datasets."""
    count_template = "d.#::DOUBLE AS #_bd" if signed else "abs(d.#::DOUBLE) AS #_bd"
    select_list = expand_template('"#"', [*ID_COLUMNS, *FEATURES])
    return f"""
        WITH filled AS MATERIALIZED (
            SELECT * REPLACE ({expand_template('coalesce("#", avg("#") OVER ()) AS "#"', FEATURES)})
            FROM {merged_rows_sql(signed, forecasts)}
        ), labelled AS (
            SELECT m.*, {expand_template(count_template, BOX_SCORE_COLUMNS)}
            FROM filled m JOIN {GAME_LOGS} d USING (fg_id, game_date) WHERE game_date != {TODAY}
        )
        SELECT 'train' AS dataset, {select_list}, {expand_template("coalesce(#, avg(#) OVER ()) AS #", TARGETS)} FROM labelled
        UNION ALL
        SELECT 'valid', {select_list}, {expand_template("NULL", TARGETS)} FROM filled WHERE game_date = {TODAY}
    """


BUILD_BATTER_MATRIX = batter_matrix_sql()
