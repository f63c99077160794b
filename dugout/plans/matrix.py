"""Build the batter feature matrix: one wide row per hitter game, split into labelled history and today's games.

Of the 122 features, 109 depend only on a player's situation (the player and split keys) and are shared by all games
in that situation. They are kept in two lookup tables while the games are joined and labelled as narrow rows. The last
of those joins adds the 24 pitcher features, and the 85 batter features are added at output time, so wide rows are
never shuffled. Player tables are never broadcast either: Spark estimates a vector as the size of a single number,
so it greatly underestimates their size.

Historical games use the *latest* season totals, which include the game itself. This target leakage inflates
evaluation metrics. ``dugout.plans.point_in_time`` builds the same columns without leakage.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dugout import workspace
from dugout.functions.baseball import BOX_SCORE_COLUMNS
from dugout.functions.weather import encode_wind
from dugout.operators.casting import select_numeric_columns, filter_valid_dates
from dugout.operators.columns import (
    project_columns,
    aggregate_by,
    union_all,
    union_tagged,
    with_expressions,
)
from dugout.operators.features import with_null_targets, impute_mean
from dugout.operators.joins import (
    join_labels,
    join_overall_stats,
    prevent_broadcast,
    allow_skew_split,
)
from dugout.operators.rows import filter_role, filter_not_null, split_by_date
from dugout.operators.vectors import (
    filled,
    coalesce_vector_sql,
    pack_numbers,
    unpack_vector,
    vector_sql,
)
from dugout.plans import job
from dugout.plans.context import (
    BATTER_SPLIT_KEYS,
    PITCHER_SPLIT_KEYS,
    join_park_and_weather,
    join_player_stats,
    batter_situations,
    pitcher_situations,
    venue_sides,
    with_split_keys,
)
from dugout.plans.matrix_columns import (
    BATTED_BALL_STATS,
    BATTING_SPLIT_STATS,
    COUNT_TARGETS,
    FEATURES,
    ID_COLUMNS,
    MATRIX_COLUMNS,
    PARK_FACTORS,
    PITCHING_SPLIT_STATS,
    POINT_TARGETS,
    SEASON_STATS,
    STATS_BY_SUFFIX,
    TARGETS,
    WEATHER,
    features_with_suffixes,
)
from dugout.settings import RUN_DATE
from dugout.sources.storage import FileFormat, read_snapshot, write_snapshot
from dugout.sources.tables import StoredTables, Tables

LABEL_KEYS = ("fg_id", "game_date")

_BATTER_SUFFIXES = ("_b", "_bh", "_ha", "_sc")

# Maps each vector column to the features it contains.
_VECTORS = {
    "game": (*features_with_suffixes("_pf"), *WEATHER, "prior_adi"),
    "batter": features_with_suffixes(*_BATTER_SUFFIXES),
    "pitcher": features_with_suffixes("_ph"),
}


@dataclass(frozen=True)
class MergedGames:
    """Narrow representation of the feature matrix, before the vectors are expanded into columns.

    ``games`` holds the merged rows, with game-level features in the ``game`` vector. Its ``batter_row`` and
    ``pitcher_row`` columns are foreign keys into ``batters`` and ``pitchers``, which hold the other two vectors.
    The ``pitcher`` vector is also denormalized into ``games`` to avoid a shuffle. If labels were joined during the
    merge, ``labelled`` has one row per game and matching game log.
    """

    games: DataFrame
    batters: DataFrame
    pitchers: DataFrame
    labelled: DataFrame | None = None

    def feature_values(self, **conditions: str) -> DataFrame:
        """Return features in long format: ``position`` in ``FEATURES``, ``value``, and game counts for that value.

        ``rows`` counts all games. Each entry in ``conditions`` adds a count of the games matching a SQL predicate.
        """
        conditions = {"rows": "true", **conditions}
        vector_dfs = {
            "game": self.games.selectExpr(
                "game",
                *[f"bigint({sql}) AS {name}" for name, sql in conditions.items()],
            )
        }
        for role, situations in {
            "batter": self.batters,
            "pitcher": self.pitchers,
        }.items():
            game_counts = aggregate_by(
                self.games,
                [f"{role}_row"],
                **{name: f"count_if({sql})" for name, sql in conditions.items()},
            )
            vector_dfs[role] = situations.join(
                prevent_broadcast(game_counts), f"{role}_row"
            )
        return union_all(
            vector_dfs[vector]
            .selectExpr(*conditions, f"posexplode({vector}) AS (index, value)")
            .selectExpr(
                f"array{tuple(map(FEATURES.index, feature_names))}[index] AS position",
                "value",
                *conditions,
            )
            for vector, feature_names in _VECTORS.items()
        )

    def feature_means(self) -> dict[str, float]:
        """Return the mean of each feature over all merged rows, omitting features that are entirely null."""
        non_null = self.feature_values().filter("value IS NOT NULL")
        means = aggregate_by(
            non_null, ["position"], mean="sum(value * rows) / sum(rows)"
        )
        return {FEATURES[position]: mean for position, mean in means.collect()}

    def with_features(
        self, games_df: DataFrame, means: Mapping[str, float]
    ) -> DataFrame:
        """Add the ``features`` vector to a DataFrame derived from ``games``, imputing nulls from ``means``."""

        def impute(df: DataFrame, vector: str) -> DataFrame:
            return with_expressions(
                df,
                {vector: filled(vector, vector_sql(map(means.get, _VECTORS[vector])))},
            )

        imputed = impute(impute(games_df, "game"), "pitcher")
        joined = imputed.join(
            prevent_broadcast(impute(self.batters, "batter")), "batter_row", "left"
        )
        # In FEATURES, the pitcher features come between the park factors and the weather features.
        num_park = len(PARK_FACTORS)
        num_game = len(_VECTORS["game"])
        features_expr = f"concat(batter, slice(game, 1, {num_park}), pitcher, slice(game, {num_park + 1}, {num_game - num_park}))"
        return joined.selectExpr(
            "* EXCEPT (game, batter, pitcher)", f"{features_expr} AS features"
        )


def _stage_with_row_ids(
    situations: DataFrame, role: str, keys: Sequence[str], suffixes: Sequence[str]
) -> DataFrame:
    """Stage a role's situations with a feature vector and row ID. The IDs are arbitrary but stable once staged."""
    vector_exprs = ", ".join(
        coalesce_vector_sql(f"stats{suffix}", len(STATS_BY_SUFFIX[suffix]))
        for suffix in suffixes
    )
    row_id_expr = f"monotonically_increasing_id() AS {role}_row"
    return workspace.stage(
        situations.selectExpr(*keys, row_id_expr, f"concat({vector_exprs}) AS {role}")
    )


def _stage_batters(hitters: DataFrame, tables: Tables, keep_sign: bool) -> DataFrame:
    season_stats = prevent_broadcast(
        pack_numbers(tables["fg_batters"], ["fg_id"], SEASON_STATS, keep_sign)
    )
    batted_balls = prevent_broadcast(
        pack_numbers(
            tables["statcast_batters"], ["mlb_id"], BATTED_BALL_STATS, keep_sign
        )
    )
    situations = batter_situations(hitters, tables, BATTING_SPLIT_STATS, keep_sign)
    situations = join_overall_stats(
        join_overall_stats(situations, batted_balls, "mlb_id", "_sc"),
        season_stats,
        "fg_id",
        "_b",
    )
    return _stage_with_row_ids(
        situations, "batter", [*BATTER_SPLIT_KEYS, "fg_id"], _BATTER_SUFFIXES
    )


def _stage_pitchers(hitters: DataFrame, tables: Tables, keep_sign: bool) -> DataFrame:
    situations = pitcher_situations(hitters, tables, PITCHING_SPLIT_STATS, keep_sign)
    return _stage_with_row_ids(situations, "pitcher", PITCHER_SPLIT_KEYS, ["_ph"])


def merge_features(
    tables: Tables,
    run_date: date,
    keep_sign: bool = True,
    current_only: bool = True,
    labelled: bool = False,
) -> MergedGames:
    """Join numeric features, not yet imputed, to every hitter game with a valid date and a matching park.

    Duplicate join keys produce one row per match. With ``labelled``, the game logs are joined during the merge,
    while the rows are narrowest, so ``label_games`` needs no further shuffle.
    """
    hitters = with_split_keys(filter_role(tables["player_games"]))
    batters, pitchers, venues = workspace.run_concurrently(
        hitters.sparkSession,
        [
            partial(_stage_batters, hitters, tables, keep_sign),
            partial(_stage_pitchers, hitters, tables, keep_sign),
            partial(venue_sides, tables, run_date, current_only),
        ],
    )
    player_lookups = prevent_broadcast(batters.drop("batter")), prevent_broadcast(
        pitchers
    )
    add_labels = (
        partial(with_logs, tables=tables, run_date=run_date, keep_sign=keep_sign)
        if labelled
        else None
    )
    label_columns = [*COUNT_TARGETS, "log_no_bd"] if labelled else []
    # Join the park last to keep its factors out of the player join shuffles.
    with_players = join_player_stats(
        filter_valid_dates(hitters), *player_lookups, add_labels
    )
    merged = join_park_and_weather(with_players, venues, run_date).withColumn(
        "w_dir", encode_wind()
    )
    passthrough_columns = [
        *ID_COLUMNS,
        "guru_id",
        "fg_id",
        "batter_row",
        "pitcher_row",
        "pitcher",
        *label_columns,
    ]
    numeric_df = select_numeric_columns(
        merged, passthrough_columns, [*_VECTORS["game"], *POINT_TARGETS], keep_sign
    )
    narrow_df = numeric_df.selectExpr(
        *passthrough_columns, *POINT_TARGETS, f"{vector_sql(_VECTORS['game'])} AS game"
    )
    games = workspace.stage_with_small_splits(narrow_df)
    player_vectors = batters.select("batter_row", "batter"), pitchers.select(
        "pitcher_row", "pitcher"
    )
    if not labelled:
        return MergedGames(games, *player_vectors)
    deduplicated = games.filter("coalesce(log_no_bd, 1) = 1").drop(*label_columns)
    return MergedGames(
        deduplicated,
        *player_vectors,
        filter_not_null(games, "log_no_bd").drop("log_no_bd"),
    )


def extract_game_outcomes(tables: Tables, keep_sign: bool = True) -> DataFrame:
    """Return ``LABEL_KEYS`` and the box-score counts for every game log with a valid date."""
    return select_numeric_columns(
        filter_valid_dates(tables["fg_batters_daily"]),
        LABEL_KEYS,
        BOX_SCORE_COLUMNS,
        keep_sign,
    )


def with_logs(
    games: DataFrame, tables: Tables, run_date: date, keep_sign: bool = True
) -> DataFrame:
    """Left join historical game logs to ``games``, numbering each game's matching logs in ``log_no_bd``."""
    outcomes, _ = split_by_date(
        extract_game_outcomes(tables, keep_sign), "game_date", run_date
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(LABEL_KEYS)} ORDER BY {', '.join(BOX_SCORE_COLUMNS)}) AS log_no"
    return join_labels(
        games,
        allow_skew_split(outcomes.selectExpr("*", row_number_expr)),
        LABEL_KEYS,
        "_bd",
        how="left",
    )


def label_games(
    merged: MergedGames, tables: Tables, run_date: date, keep_sign: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split the narrow game rows into (train, valid). Training rows require a game log; targets are not imputed."""
    history, today = split_by_date(merged.games, "game_date", run_date)
    if (train := merged.labelled) is None:
        train = join_labels(
            history, extract_game_outcomes(tables, keep_sign), LABEL_KEYS, "_bd"
        )
    return train, with_null_targets(today, TARGETS)


def to_matrix_columns(df: DataFrame) -> DataFrame:
    """Expand the ``features`` vector into columns and select ``MATRIX_COLUMNS``."""
    return project_columns(unpack_vector(df, "features", FEATURES), MATRIX_COLUMNS)


def build_feature_table(
    tables: Tables, run_date: date, keep_sign: bool = True, current_only: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Build the feature matrix as (train, valid), both with ``MATRIX_COLUMNS``. ``valid`` holds ``run_date``'s games.

    Feature means are computed over all merged rows, before rows without a game log are dropped.

    Two flags provide backward compatibility for models trained on an older version of the matrix: ``keep_sign=False``
    strips all minus signs, and ``current_only=False`` joins every stored forecast for a venue.
    """
    merged = merge_features(tables, run_date, keep_sign, current_only, labelled=True)
    labelled, valid = label_games(merged, tables, run_date, keep_sign)
    actions = [merged.feature_means, partial(impute_mean, labelled, TARGETS)]
    means, train = workspace.run_concurrently(valid.sparkSession, actions)
    return to_matrix_columns(merged.with_features(train, means)), to_matrix_columns(
        merged.with_features(valid, means)
    )


def store_matrix(
    train: DataFrame,
    valid: DataFrame,
    output_dir: str | None,
    name: str,
    run_date: date,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Write the ``<name>_train`` and ``<name>_valid`` snapshots and return their union, tagged by ``dataset``."""
    spark = train.sparkSession
    datasets = {"train": train, "valid": valid}
    output_root = output_dir or workspace.new_scratch_dir(spark, name)
    writes = [
        partial(write_snapshot, df, output_root, f"{name}_{tag}", run_date, file_format)
        for tag, df in datasets.items()
    ]
    return union_tagged(
        dict(zip(datasets, workspace.run_concurrently(spark, writes), strict=True)),
        "dataset",
    )


def read_matrix(
    spark: SparkSession,
    output_dir: str,
    run_date: date,
    name: str = "batters",
    file_format: FileFormat = "parquet",
) -> tuple[DataFrame, DataFrame]:
    """Read the (train, valid) snapshots written for ``run_date``."""
    read = partial(
        read_snapshot, spark, output_dir, run_date=run_date, file_format=file_format
    )
    return read(f"{name}_train"), read(f"{name}_valid")


@job
def build_batter_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    file_format: FileFormat = "parquet",
    keep_sign: bool = True,
    current_only: bool = True,
) -> DataFrame:
    """Denormalize ten source tables into batter training and scoring sets, and write both as daily snapshots."""
    train, valid = build_feature_table(
        StoredTables(spark, data_dir), run_date, keep_sign, current_only
    )
    return store_matrix(train, valid, output_dir, "batters", run_date, file_format)
