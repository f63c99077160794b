"""Train models on the batter feature matrix, then score the holdout week and the run date."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dugout import workspace
from dugout.operators.columns import union_tagged
from dugout.operators.features import column_means, impute_mean
from dugout.operators.regression import (
    LinearModel,
    chance,
    fit_logistic,
    fit_ridge,
    compute_gram_matrices,
    solve_ridge,
)
from dugout.operators.rows import create_local_dataframe
from dugout.operators.vectors import unpack_vector
from dugout.plans import job
from dugout.plans.matrix import label_games, merge_features
from dugout.plans.matrix_columns import (
    COUNT_TARGETS,
    FEATURES,
    ID_COLUMNS,
    POINT_TARGETS,
)
from dugout.settings import HOLDOUT_START, RUN_DATE
from dugout.sources.storage import write_snapshot
from dugout.sources.tables import StoredTables, Tables

_PREDICTION_ID_COLUMNS = ("dataset", "name_first_last", "team", "game_date")
_HOME_RUN_LABEL = "(hr_bd >= 1) IS TRUE"


def _split_model_datasets(
    tables: Tables, targets: Sequence[str], run_date: date, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    """Return the training set and the scoring set, whose rows are tagged ``holdout`` or ``valid``."""
    merged = merge_features(tables, run_date, labelled=True)
    (history_df, valid_df), is_before_holdout = (
        label_games(merged, tables, run_date),
        col("game_date") < holdout_start,
    )
    # The matrix imputes missing targets with a mean that includes the holdout.
    # Impute the training rows separately to avoid leakage.
    impute_tasks = [
        partial(impute_mean, df, targets)
        for df in (history_df.filter(is_before_holdout), history_df)
    ]
    feature_means, train_df, imputed_df = workspace.run_concurrently(
        history_df.sparkSession, [merged.feature_means, *impute_tasks]
    )
    scoring_df = union_tagged(
        {"holdout": imputed_df.filter(~is_before_holdout), "valid": valid_df}, "dataset"
    )
    return merged.with_features(train_df, feature_means), merged.with_features(
        scoring_df, feature_means
    )


def _fit_and_score(
    train_df: DataFrame,
    scoring_df: DataFrame,
    targets: Sequence[str],
    output_root: str,
    snapshot_name: str,
    run_date: date,
) -> DataFrame:
    """Fit a ridge model, save it as a snapshot, and add the ``predicted`` vector using the saved model."""
    model = fit_ridge(train_df, FEATURES, targets, "game_date")
    if model is None:
        return scoring_df.limit(0).selectExpr(
            "*", "CAST(NULL AS array<double>) AS predicted"
        )
    model_df = write_snapshot(
        model.to_table(scoring_df.sparkSession).coalesce(1),
        output_root,
        snapshot_name,
        run_date,
    )
    return scoring_df.withColumn(
        "predicted", LinearModel.from_table(model_df).predictions()
    )


def _publish_predictions(
    predictions: DataFrame, output_root: str, snapshot_name: str, run_date: date
) -> DataFrame:
    """Materialise the predictions so they are computed once, and write the run date's rows as a snapshot."""
    staged_df = workspace.stage(predictions)
    write_snapshot(
        staged_df.filter("dataset = 'valid'"), output_root, snapshot_name, run_date
    )
    return staged_df


@job
def predict_fantasy_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict hitters' fantasy points on both sites, for the holdout week and the run date."""
    output_root = output_dir or workspace.new_scratch_dir(spark, "projections")
    datasets = _split_model_datasets(
        StoredTables(spark, data_dir), POINT_TARGETS, run_date, holdout_start
    )
    scored_df = _fit_and_score(
        *datasets, POINT_TARGETS, output_root, "points_model", run_date
    )
    selected_df = scored_df.selectExpr(
        "dataset", *ID_COLUMNS, *POINT_TARGETS, "predicted"
    )
    predictions = unpack_vector(
        selected_df, "predicted", ["dk_predicted", "fd_predicted"]
    )
    return _publish_predictions(
        predictions, output_root, "points_predictions", run_date
    )


@job
def predict_stat_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict each of the nine box-score counts, for the holdout week and the run date."""
    output_root = output_dir or workspace.new_scratch_dir(spark, "projections")
    datasets = _split_model_datasets(
        StoredTables(spark, data_dir), COUNT_TARGETS, run_date, holdout_start
    )
    scored_df = _fit_and_score(
        *datasets, COUNT_TARGETS, output_root, "stat_line_model", run_date
    )
    stack_args = ", ".join(
        f"'{name}', {name}, greatest(predicted[{index}], 0D)"
        for index, name in enumerate(COUNT_TARGETS)
    )
    predictions = scored_df.selectExpr(
        *_PREDICTION_ID_COLUMNS,
        f"stack({len(COUNT_TARGETS)}, {stack_args}) AS (target, actual, predicted)",
    )
    return _publish_predictions(
        predictions, output_root, "stat_line_predictions", run_date
    )


@job
def predict_home_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Estimate each hitter's home run probability by logistic regression, for the holdout week and the run date."""
    output_root = output_dir or workspace.new_scratch_dir(spark, "projections")
    train_df, scoring_df = _split_model_datasets(
        StoredTables(spark, data_dir), ["hr_bd"], run_date, holdout_start
    )
    model = fit_logistic(train_df, FEATURES, _HOME_RUN_LABEL, penalty=0.02)
    scored_df = (
        scoring_df.withColumn("chance", chance(model))
        if model
        else scoring_df.limit(0).withColumn("chance", lit(0.0))
    )
    scored_df = scored_df.selectExpr(
        *_PREDICTION_ID_COLUMNS,
        f"if(dataset = 'valid', NULL, {_HOME_RUN_LABEL}) AS homered",
        "chance",
    )
    return _publish_predictions(
        scored_df, output_root, "home_run_predictions", run_date
    )


@job
def points_model_weights(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, penalty: float = 0.1
) -> DataFrame:
    """Return the coefficients of a ridge model of DraftKings points, in points per feature standard deviation."""
    tables = StoredTables(spark, data_dir)
    merged = merge_features(tables, run_date)
    train_df, _ = label_games(merged, tables, run_date)
    feature_means, target_means = workspace.run_concurrently(
        spark, [merged.feature_means, partial(column_means, train_df, ["dk_points"])]
    )
    if not target_means:
        return create_local_dataframe(spark, [], "term string, weight double")
    (gram_matrix,) = compute_gram_matrices(
        merged.with_features(train_df.fillna(target_means), feature_means),
        ["dk_points"],
    ).values()
    return (
        solve_ridge(gram_matrix, FEATURES, ["dk_points"], penalty)
        .to_table(spark)
        .select("term", "weight")
    )
