"""Tests for predicting one day's rows with a model fitted in a single pass over earlier rows."""

import random
from datetime import timedelta
from unittest.mock import patch

from pyspark.sql.functions import col, expr

from dugout import workspace
from dugout.operators.features import compute_vector_means
from dugout.operators.regression import fit_ridge, fit_and_predict_day
from dugout.operators.vectors import filled, vector_sql
from dugout.settings import RUN_DATE
from tests.support import assert_rows_equal, make_df, to_tuples

SCHEMA = "id int, day date, features array<double>, points double"
NAMES = ["a", "b", "constant", "unknown"]


def test_single_pass_matches_mean_imputed_fit_without_materializing_training_rows(
    spark,
):
    rng, rows = random.Random(1), []
    for row_id in range(600):
        a, b = rng.gauss(50, 3), rng.gauss(0, 1)
        *features, points = [
            None if rng.random() < 0.2 else value
            for value in (a, b, 0.1, a - 2 * b + rng.random())
        ]
        rows.append(
            (row_id, RUN_DATE - timedelta(row_id % 30 - 1), [*features, None], points)
        )
    df = make_df(spark, SCHEMA, *rows).repartition(2)
    train_df = df.filter(col("day") < RUN_DATE)
    today_df = df.filter(col("day") == RUN_DATE)
    imputed = expr(
        filled(
            "features",
            vector_sql(compute_vector_means(train_df, "features", len(NAMES))),
        )
    )
    model = fit_ridge(
        train_df.filter("points IS NOT NULL").withColumn("features", imputed),
        NAMES,
        ["points"],
        "day",
    )

    with patch.object(workspace, "_store", wraps=workspace._store) as store_spy:
        predictions_df = fit_and_predict_day(
            df, "id", NAMES, ["points"], "day", RUN_DATE
        )
    assert_rows_equal(
        predictions_df,
        to_tuples(
            today_df.withColumn("features", imputed).select("id", model.predictions())
        ),
    )
    # The day's 20 rows, plus four partial aggregates from each of two tasks: three folds and the unlabeled rows.
    assert [call.args[0].count() for call in store_spy.call_args_list] == [20 + 2 * 4]


def test_predictions_are_null_without_training_data(spark):
    df = make_df(spark, SCHEMA, (1, RUN_DATE, [1.0, None, 0.1, None], 5.0))
    assert to_tuples(
        fit_and_predict_day(df, "id", NAMES, ["points"], "day", RUN_DATE)
    ) == [(1, [None])]
