"""Build the point-in-time batter matrix, where every feature uses only data available before the game.

The rows and columns match ``dugout.plans.matrix``, and games on or after the run date are joined to the season tables
in the same way. For earlier games that would leak data, because the season totals include those games. Instead:

* Rates that can be derived from game logs are pooled over the player's logs from prior days. A batter's splits for
  each day come from the game feed, so a whole game is attributed to the opposing starter's handedness.
* Other season stats come from the latest export with a run date on or before the game date, and batted-ball
  metrics from the latest leaderboard snapshot as of that date.

None of these lookups duplicates rows. In all rows, a missing feature is imputed with its mean over prior days, and
stays null if there is no prior value.
"""

import logging
from collections import ChainMap
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dugout import workspace
from dugout.functions.weather import encode_wind
from dugout.operators.casting import (
    column_as_date,
    select_numeric_columns,
    filter_valid_dates,
)
from dugout.operators.columns import project_columns, aggregate_by, union_all
from dugout.operators.features import (
    with_null_targets,
    compute_prior_day_means,
    impute_by_day,
    impute_mean,
)
from dugout.operators.joins import join_crosswalk, join_role_crosswalk
from dugout.operators.rows import (
    distinct_rows,
    filter_role,
    filter_not_null,
    split_by_date,
)
from dugout.operators.timeline import (
    SALT_COLUMN,
    find_skewed_keys,
    union_facts_and_events,
    latest_version_sql,
    day_window_sql,
)
from dugout.operators.vectors import coalesce_vector_sql, vector_sql
from dugout.plans import job
from dugout.plans.context import join_park_and_weather, venue_sides, with_split_keys
from dugout.plans.matrix import (
    to_matrix_columns,
    merge_features,
    store_matrix,
    with_logs,
)
from dugout.plans.matrix_columns import (
    BATTED_BALL_STATS,
    BATTING_SPLIT_STATS,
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
from dugout.plans.pooled_rates import BATTING, PITCHING
from dugout.settings import RUN_DATE
from dugout.sources.landing import RECORD_ORDER_COLUMNS, read_pages
from dugout.sources.records import parse_pages
from dugout.sources.registry import select_sources
from dugout.sources.tables import StoredTables, Tables

log = logging.getLogger(__name__)

_POOLED_STATS = [name for name in SEASON_STATS if name in BATTING.rates()]
_EXPORTED_STATS = [name for name in SEASON_STATS if name not in _POOLED_STATS]
_GAME_CONDITIONS = (*WEATHER, "prior_adi")

_BATTER = ("mlb_id", "fg_id")
_PITCHER = ("fg_id_pl", "side_split")

# Maps each feature suffix to its split column and that column's possible values.
_SPLITS = {
    "_bh": ("hand_split", ("lhp", "rhp")),
    "_ha": ("venue_split", ("home", "away")),
}

# A batter's splits for one day are encoded as a bitmask.
_SPLIT_BITS = {"lhp": 1, "rhp": 2, "home": 4, "away": 8}

# Game columns used only to look up and compute features.
_CONTEXT_COLUMNS = (
    "mlb_id",
    *_PITCHER,
    "hand_split",
    "venue_split",
    *features_with_suffixes("_pf"),
    *_GAME_CONDITIONS,
)


def _hitter_games(tables: Tables) -> DataFrame:
    return with_split_keys(filter_valid_dates(filter_role(tables["player_games"])))


def _read_season_exports(pages: DataFrame) -> DataFrame:
    exports = parse_pages(
        pages, select_sources("fg_batters"), ["fg_id", *_EXPORTED_STATS]
    )
    return exports.selectExpr(
        "fg_id", *RECORD_ORDER_COLUMNS, f"{vector_sql(_EXPORTED_STATS)} AS rates"
    )


def _batted_ball_snapshots(tables: Tables) -> DataFrame:
    snapshots = select_numeric_columns(
        tables["statcast_history"], ["mlb_id", "run_date"], BATTED_BALL_STATS
    )
    return aggregate_by(
        snapshots,
        ["mlb_id", "run_date"],
        rates=vector_sql(f"avg({name})" for name in BATTED_BALL_STATS),
    )


def _count_input_rows(games: DataFrame, tables: Tables, *table_names: str) -> int:
    """Count the total rows in the staged games and the named tables without reading any columns."""
    return union_all(
        df.select() for df in [games, *map(tables.get, table_names)]
    ).count()


def _with_pitching_features(games: DataFrame, tables: Tables) -> DataFrame:
    """Add the opposing starter's ``rates_ph``."""
    logs = PITCHING.events(tables["fg_pitcher_splits_daily"], ["fg_id", "split"]).toDF(
        *_PITCHER, "game_date", "log"
    )
    total_rows = _count_input_rows(games, tables, "fg_pitcher_splits_daily")
    timeline = union_facts_and_events(
        games,
        logs,
        _PITCHER,
        "game_date",
        find_skewed_keys(games, _PITCHER),
        total_rows,
    )
    keys = [*_PITCHER, SALT_COLUMN]
    timeline_with_rates = PITCHING.with_rates(
        PITCHING.sum_days(timeline, keys), keys, PITCHING_SPLIT_STATS, "rates_ph"
    )
    return filter_not_null(timeline_with_rates, "fact").select("fact.*", "rates_ph")


def _build_batting_events(
    batters: DataFrame, tables: Tables, pages: DataFrame
) -> DataFrame:
    """Build batter events keyed by both player IDs and date.

    Each row holds a game ``log``, a season ``export``, a batted-ball snapshot (``board``) or the feed's ``splits``.
    """
    bit_exprs = [
        f"if({column} = '{name}', {_SPLIT_BITS[name]}, 0)"
        for column, names in _SPLITS.values()
        for name in names
    ]
    date_expr = "run_date AS game_date"
    export_expr = f"struct({', '.join(RECORD_ORDER_COLUMNS)}, rates) AS export"
    events_by_join_key = {
        "fg_id": [
            BATTING.events(tables["fg_batters_daily"], ["fg_id"]),
            _read_season_exports(pages).selectExpr("fg_id", date_expr, export_expr),
        ],
        "mlb_id": [
            _batted_ball_snapshots(tables).selectExpr(
                "mlb_id", date_expr, "struct(run_date, rates) AS board"
            ),
            aggregate_by(
                _hitter_games(tables),
                ["mlb_id", "game_date"],
                splits=f"bit_or({' + '.join(bit_exprs)})",
            ),
        ],
    }
    return union_all(
        union_all(event_dfs).join(batters, key)
        for key, event_dfs in events_by_join_key.items()
    )


def _with_batting_features(
    games: DataFrame, events: DataFrame, skewed_keys: DataFrame, total_rows: int
) -> DataFrame:
    """Add all five batter feature vectors using a single shuffle and sort."""
    keys = [*_BATTER, SALT_COLUMN]
    same_day_window = day_window_sql(keys, "game_date", first="CURRENT ROW")
    timeline = union_facts_and_events(
        games, events, _BATTER, "game_date", skewed_keys, total_rows
    ).selectExpr(
        "* EXCEPT (splits, board, export)",
        f"first(splits, true) {same_day_window} AS splits",
        f"({latest_version_sql('board', keys, 'game_date')}).rates AS rates_sc",
        f"({latest_version_sql('export', keys, 'game_date')}).rates AS rates_export",
    )
    timeline = BATTING.sum_days(timeline, keys)
    timeline = BATTING.with_rates(timeline, keys, _POOLED_STATS, "rates_b")
    split_rate_exprs = []
    for suffix, (column, splits) in _SPLITS.items():
        for split in splits:
            day_condition = f"(splits & {_SPLIT_BITS[split]}) > 0"
            fact_condition = f"fact.{column} = '{split}'"
            timeline = BATTING.with_rates(
                timeline,
                keys,
                BATTING_SPLIT_STATS,
                split,
                day_condition,
                fact_condition,
            )
        split_rate_exprs.append(f"coalesce({', '.join(splits)}) AS rates{suffix}")
    return filter_not_null(timeline, "fact").selectExpr(
        "fact.*", "rates_sc", "rates_export", "rates_b", *split_rate_exprs
    )


def _feature_vector_sql() -> str:
    """Return SQL that assembles the ``FEATURES`` vector from the rate vectors and game-level columns."""
    season_exprs = {
        name: f"rates_b[{index}]" for index, name in enumerate(_POOLED_STATS)
    }
    season_exprs |= {
        name: f"rates_export[{index}]" for index, name in enumerate(_EXPORTED_STATS)
    }
    vector_exprs = {
        suffix: coalesce_vector_sql(f"rates{suffix}", len(stats))
        for suffix, stats in STATS_BY_SUFFIX.items()
    }
    vector_exprs |= {
        "_b": vector_sql(map(season_exprs.get, SEASON_STATS)),
        "_pf": vector_sql(features_with_suffixes("_pf")),
    }
    return f"concat({', '.join(vector_exprs.values())}, {vector_sql(_GAME_CONDITIONS)})"


def _select_narrow_games(
    tables: Tables, run_date: date, condition: str, *extra_columns: str
) -> DataFrame:
    crosswalk = tables["player_link"].select("mlb_id", "fg_id")
    hitters = _hitter_games(tables).filter(condition)
    games_with_ids = join_role_crosswalk(
        join_crosswalk(hitters, crosswalk, "mlb_id"),
        crosswalk,
        "oppt_pitch_mlb_id",
        "mlb_id",
        "_pl",
    )
    games_with_context = join_park_and_weather(
        games_with_ids, venue_sides(tables, run_date), run_date
    ).withColumn("w_dir", encode_wind())
    return project_columns(
        games_with_context,
        [*ID_COLUMNS, "fg_id", *POINT_TARGETS, *extra_columns, *_CONTEXT_COLUMNS],
    )


def _with_point_in_time_features(
    games: DataFrame, tables: Tables, pages: DataFrame
) -> DataFrame:
    """Replace ``_CONTEXT_COLUMNS`` with the ``features`` vector. Rows stay narrow until after the last shuffle."""
    games = workspace.stage(games)
    events = _build_batting_events(
        workspace.stage(distinct_rows(games, *_BATTER)), tables, pages
    )
    total_rows = _count_input_rows(
        games, tables, "fg_batters_daily", "statcast_history", "player_games"
    )
    games_with_rates = _with_batting_features(
        _with_pitching_features(games, tables),
        events,
        find_skewed_keys(games, _BATTER),
        total_rows,
    )
    passthrough_columns = [
        name for name in games.columns if name not in _CONTEXT_COLUMNS
    ]
    return games_with_rates.selectExpr(
        *passthrough_columns, f"{_feature_vector_sql()} AS features"
    )


def build_point_in_time_games(
    tables: Tables,
    pages: DataFrame,
    run_date: date,
    condition: str,
    *extra_columns: str,
    without: Sequence[str] = (),
) -> DataFrame:
    """Return the merged hitter games that match the SQL ``condition``, with point-in-time features.

    The result has ``ID_COLUMNS``, ``fg_id``, ``POINT_TARGETS``, the feed's ``extra_columns`` and a ``features`` vector
    that may contain nulls. Any ``ID_COLUMNS`` listed in ``without`` are never read, shuffled or staged.
    """
    return _with_point_in_time_features(
        _select_narrow_games(tables, run_date, condition, *extra_columns).drop(
            *without
        ),
        tables,
        pages,
    )


def _build_historical_games(
    tables: Tables, pages: DataFrame, run_date: date
) -> DataFrame:
    """Return games before the run date with point-in-time features, joining labels while the rows are still narrow."""
    games = _select_narrow_games(tables, run_date, f"game_date < DATE '{run_date}'")
    return _with_point_in_time_features(
        with_logs(games, tables, run_date), tables, pages
    )


def _build_current_games(tables: Tables, run_date: date) -> DataFrame:
    """Return games on or after the run date with labels and features.

    The season tables do not include these games yet, so they can be joined without leakage.
    """
    feed = tables["player_games"]
    merged = merge_features(
        ChainMap(
            {"player_games": feed.filter(column_as_date(feed) >= run_date)}, tables
        ),
        run_date,
    )
    games = merged.with_features(with_logs(merged.games, tables, run_date), means={})
    return games.select(*ID_COLUMNS, *TARGETS, "log_no_bd", "features")


def build_point_in_time_datasets(
    tables: Tables, pages: DataFrame, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Build the leakage-free (train, valid) datasets, both with ``MATRIX_COLUMNS``.

    Logs a warning listing any features that are null for every game before the run date.
    """
    build_historical = partial(_build_historical_games, tables, pages, run_date)
    game_dfs = workspace.run_concurrently(
        pages.sparkSession,
        [build_historical, partial(_build_current_games, tables, run_date)],
    )
    merged = workspace.stage_with_small_splits(union_all(game_dfs).drop("fg_id"))
    # Count each game once in the means, even if it has multiple logs.
    means = compute_prior_day_means(
        merged.filter("coalesce(log_no_bd, 1) = 1"), "features", "game_date"
    )
    for (feature_means,) in (
        means.filter(col("game_date") == run_date).select("means").collect()
    ):
        if missing_features := [
            name
            for name, mean in zip(FEATURES, feature_means, strict=True)
            if mean is None
        ]:
            log.warning(
                "No earlier game has a value for %s", ", ".join(missing_features)
            )

    history, valid = split_by_date(
        impute_by_day(merged, "features", means), "game_date", run_date
    )
    train = filter_not_null(history, "log_no_bd")
    return to_matrix_columns(impute_mean(train, TARGETS)), to_matrix_columns(
        with_null_targets(valid, TARGETS)
    )


@job
def build_point_in_time_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build the point-in-time batter matrix and write it as snapshots for the run date.

    The ``batters_point_in_time_train`` and ``_valid`` snapshots have all 140 matrix columns. The returned DataFrame
    groups the features into one array column per suffix.
    """
    train, valid = build_point_in_time_datasets(
        StoredTables(spark, data_dir), read_pages(spark, data_dir), run_date
    )
    feature_arrays = [
        f"{vector_sql(features_with_suffixes(suffix))} AS features{suffix}"
        for suffix in STATS_BY_SUFFIX
    ]
    matrix = store_matrix(train, valid, output_dir, "batters_point_in_time", run_date)
    return matrix.selectExpr(
        "dataset", *ID_COLUMNS, *feature_arrays, *_GAME_CONDITIONS, *TARGETS
    )
