"""Data quality reports for the batter matrix: dropped rows, duplicate join keys, imputation and feature drift."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lit

from dugout.functions.text import normalize_code
from dugout.operators.casting import column_as_date, with_date_column
from dugout.operators.columns import aggregate_by, union_all, union_tagged
from dugout.operators.joins import prevent_broadcast, allow_skew_split
from dugout.operators.rows import create_local_dataframe, filter_not_null, with_row_hash
from dugout.plans import job
from dugout.plans.games import (
    read_dated_logs,
    read_hitter_rows,
    distinct_id_pairs,
    park_factors_by_venue,
    with_venue_and_hand,
)
from dugout.plans.matrix import LABEL_KEYS, extract_game_outcomes, merge_features
from dugout.plans.matrix_columns import FEATURES
from dugout.settings import RUN_DATE
from dugout.sources.tables import StoredTables

# Join key columns for each table. Each key is expected to be unique within its table.
_JOIN_KEYS = {
    "player_games": ("guru_id", "game_id"),
    "player_link": ("mlb_id",),
    "team_link": ("team_guru",),
    "park_factor": ("team", "side"),
    "fg_batters": ("fg_id",),
    "fg_batter_splits": ("fg_id", "split"),
    "fg_pitcher_splits": ("fg_id", "split"),
    "statcast_batters": ("mlb_id",),
    "weather_today": ("team", "today"),
    "fg_batters_daily": ("fg_id", "game_date"),
}


@job
def matrix_stage_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the rows at each stage of the matrix job, without building the wide rows."""
    tables = StoredTables(spark, data_dir)
    feed_counts = with_date_column(read_hitter_rows(spark, data_dir)).selectExpr(
        "count(*) AS hitters", "count_if(game_date IS NULL) AS bad_dates"
    )
    log_counts = prevent_broadcast(
        allow_skew_split(
            aggregate_by(extract_game_outcomes(tables), LABEL_KEYS, logs="count(*)")
        )
    )
    is_today = f"game_date = DATE '{run_date}'"
    merged = merge_features(tables, run_date).games.join(
        log_counts, list(LABEL_KEYS), "left"
    )
    matrix_counts = merged.selectExpr(
        "count(*) AS merged",
        f"count_if({is_today}) AS valid",
        f"count_if(NOT {is_today} AND logs IS NULL) AS unlabelled",
        f"coalesce(sum(logs) FILTER (WHERE NOT {is_today}), 0) AS train",
        f"{len(FEATURES)}L AS features",
    )
    return union_all(
        counts.unpivot([], None, "stage", "total")
        for counts in (feed_counts, matrix_counts)
    )


@job
def dropped_hitter_rows(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List every hitter row dropped from the matrix, with the first ``reason`` that applies."""
    tables = StoredTables(spark, data_dir)
    # Both lookups have one row per join key. The collected sets are bounded: sides are single letters, and there is
    # at most one day per calendar date.
    park_sides = aggregate_by(
        park_factors_by_venue(tables), ["venue"], sides="collect_set(side)"
    )
    known_venues = (
        tables["team_link"]
        .selectExpr("team_guru AS venue", "true AS is_known")
        .distinct()
    )
    dates_by_fg_id = aggregate_by(
        read_dated_logs(spark, data_dir), ["fg_id"], days="collect_set(game_date)"
    )
    linked_dates = distinct_id_pairs(tables["player_link"]).join(
        allow_skew_split(dates_by_fg_id), "fg_id", "left"
    )
    dates_by_mlb_id = aggregate_by(
        linked_dates.withColumn("day", explode_outer("days")),
        ["mlb_id"],
        logged_days="collect_set(day)",
    )

    games = with_date_column(
        with_venue_and_hand(read_hitter_rows(spark, data_dir)).selectExpr(
            "*", "game_date AS raw_date"
        )
    )
    games = games.join(
        allow_skew_split(known_venues.join(park_sides, "venue", "left")),
        "venue",
        "left",
    )
    games = games.join(allow_skew_split(dates_by_mlb_id), "mlb_id", "left")
    reason_expr = f"""
        CASE WHEN game_date IS NULL THEN 'bad_date'
             WHEN is_known IS NULL THEN 'unknown_venue'
             WHEN sides IS NULL THEN 'no_park'
             WHEN array_contains(sides, bat_hand) IS NOT TRUE THEN 'no_side'
             WHEN game_date = DATE '{run_date}' THEN NULL
             WHEN logged_days IS NULL THEN 'unlinked'
             WHEN NOT array_contains(logged_days, game_date) THEN 'no_game_log'
        END AS reason
    """
    with_reason = games.selectExpr(
        "guru_id",
        "game_id",
        "mlb_id",
        "name_first_last",
        "raw_date",
        "venue",
        reason_expr,
    )
    return filter_not_null(with_reason, "reason")


def _join_key_as_string(df: DataFrame, column: str) -> Column:
    """Normalize a join key column the same way the join does, and return it as a string."""
    if column in ("game_date", "today"):
        return column_as_date(df, column).cast("string")
    return (
        normalize_code(column, width=1)
        if column == "side"
        else col(column).cast("string")
    )


def _find_duplicate_keys(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    key_aliases = ["key_1", "key_2"]
    key_exprs = [*[_join_key_as_string(df, column) for column in key_columns], lit("")]
    hashed = filter_not_null(
        with_row_hash(df).select(*key_exprs[:2], "digest").toDF(*key_aliases, "digest"),
        *key_aliases,
    )
    variant_counts = aggregate_by(hashed, [*key_aliases, "digest"], copies="count(*)")
    return aggregate_by(
        variant_counts, key_aliases, row_count="sum(copies)", variants="count(*)"
    ).filter("row_count > 1")


@job
def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate join keys in the matrix's input tables, which cause join fan-out.

    ``variants`` is 1 for exact duplicates, which are safe to drop, and greater than 1 when the rows conflict.
    """
    tables = StoredTables(spark, data_dir)
    return union_tagged(
        {
            name: _find_duplicate_keys(tables[name], key)
            for name, key in _JOIN_KEYS.items()
        },
        "table_name",
    )


def _reindex_by_feature(stats_by_position: DataFrame) -> DataFrame:
    """Replace ``position`` with the ``feature`` name, adding a row of nulls for each feature missing from the input."""
    feature_names = create_local_dataframe(
        stats_by_position.sparkSession,
        list(enumerate(FEATURES)),
        "position int, feature string",
    )
    return feature_names.join(stats_by_position, "position", "left").drop("position")


@job
def feature_fill_rates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report each feature's null counts, overall and for ``run_date``, and the mean used to impute it."""
    merged = merge_features(StoredTables(spark, data_dir), run_date)
    values = merged.feature_values(today=f"game_date = DATE '{run_date}'")
    count_aggs = {
        "row_count": "sum(rows)",
        "missing": "sum(rows) FILTER (WHERE value IS NULL)",
        "rows_today": "sum(today)",
        "missing_today": "sum(today) FILTER (WHERE value IS NULL)",
    }
    mean_expr = "sum(value * rows) / sum(rows) FILTER (WHERE value IS NOT NULL)"
    value_aggs = {
        "fill_value": mean_expr,
        "lowest": "min(value)",
        "highest": "max(value)",
    }
    return _reindex_by_feature(
        aggregate_by(values, ["position"], **count_aggs, **value_aggs)
    ).fillna(0, list(count_aggs))


@job
def feature_drift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report how far each feature's ``run_date`` mean is from its historical mean, in historical standard deviations.

    A large ``shift`` means the scoring data differs from the training data, for example when a provider changes
    a unit or forecasts run warmer than the recorded weather. Imputed values are excluded.
    """
    merged = merge_features(StoredTables(spark, data_dir), run_date)
    values = merged.feature_values(
        today=f"game_date = DATE '{run_date}'", history=f"game_date < DATE '{run_date}'"
    )
    moments = aggregate_by(
        filter_not_null(values, "value"),
        ["position"],
        history_mean="try_divide(sum(value * history), sum(history))",
        mean_square="try_divide(sum(value * value * history), sum(history))",
        varies="min(value) FILTER (WHERE history > 0) < max(value) FILTER (WHERE history > 0)",
        today_mean="try_divide(sum(value * today), sum(today))",
    )
    stddev_expr = "sqrt(int(varies) * abs(mean_square - history_mean * history_mean))"
    return _reindex_by_feature(moments).selectExpr(
        "feature",
        "history_mean",
        f"{stddev_expr} AS history_deviation",
        "today_mean",
        f"try_divide(today_mean - history_mean, {stddev_expr}) AS shift",
    )
