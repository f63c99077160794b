"""Walk-forward backtest of a points model: each week is predicted by a model trained only on earlier weeks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from dugout import workspace
from dugout.functions.baseball import SITES, derive_venue
from dugout.functions.dates import week_start
from dugout.functions.weather import encode_wind
from dugout.operators.casting import filter_valid_dates
from dugout.operators.columns import aggregate_by
from dugout.operators.joins import join_lookup, allow_skew_split
from dugout.operators.regression import cross_validated_ridge, compute_gram_matrices
from dugout.operators.rows import create_local_dataframe, filter_not_null
from dugout.operators.timeline import compute_prior_totals
from dugout.operators.vectors import vector_sql
from dugout.plans import job
from dugout.plans.games import read_hitter_rows
from dugout.sources.storage import write_current

_WARM_UP_WEEKS = 2
_GAME_COLUMNS = ("week_start", "game_date", "mlb_id", "game_id", "dk_points")

# Shrinkage per grouping key: the number of earlier hitter games at which the key's history gets 50% weight.
_PRIOR_WEIGHTS = {"mlb_id": 20, "oppt_pitch_mlb_id": 50, "venue": 200}


def _model_inputs() -> dict[str, str]:
    """Return the SQL for each feature. Optional features get an indicator so the model can learn a fill value."""
    presence_checks = {f"{site}_salary": f"{site}_salary > 0" for site in SITES}
    presence_checks |= {
        "bat_order": "bat_order BETWEEN 1 AND 9",
        "temp": "temp IS NOT NULL",
    }
    features = {"tailwind": "wind * w_speed"}
    for name, is_present in presence_checks.items():
        features |= {
            name: f"if({is_present}, {name}, 0)",
            f"has_{name}": f"if({is_present}, 1, 0)",
        }
    for key, prior_weight in _PRIOR_WEIGHTS.items():
        features |= {
            f"{metric}_{key}": f"{metric}_{key} / (games_{key} + {prior_weight})"
            for metric in ("points", "games")
        }
    return features


_INPUTS = _model_inputs()


def _with_features(hitters: DataFrame) -> DataFrame:
    games = hitters.withColumns(
        {
            "venue": derive_venue(),
            "wind": encode_wind(),
            "week_start": week_start("game_date"),
        }
    )
    enriched_df = games
    for key in _PRIOR_WEIGHTS:
        prior_totals = compute_prior_totals(
            filter_not_null(games, key),
            [key],
            "game_date",
            games="1",
            points="dk_points",
        )
        enriched_df = join_lookup(
            enriched_df,
            allow_skew_split(prior_totals),
            {key: key, "game_date": "game_date"},
            f"_{key}",
        )
    return enriched_df.selectExpr(
        *_GAME_COLUMNS,
        f"{vector_sql(f'coalesce({sql}, 0)' for sql in _INPUTS.values())} AS features",
    )


def _fit_weekly_models(games: DataFrame) -> DataFrame:
    """Return one row per week after the warm-up, with a ridge model fitted on all earlier weeks and their mean points."""
    gram_by_week = compute_gram_matrices(
        games, ["dk_points"], group="unix_date(week_start)"
    )
    weeks = list(gram_by_week)
    gram_matrices = list(gram_by_week.values())
    models = []
    for index in range(_WARM_UP_WEEKS, len(weeks)):
        model = cross_validated_ridge(
            gram_matrices[:index], list(_INPUTS), ["dk_points"]
        )
        (intercept,), slopes = model.coefficients()
        models.append((weeks[index], model.base[0], intercept, slopes.ravel()))
    return create_local_dataframe(
        games.sparkSession,
        models,
        "week int, baseline double, constant double, slopes array<double>",
    )


@job
def backtest_points_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest DraftKings points predictions week by week to measure out-of-sample accuracy.

    Features are a game's salaries, batting order and weather, plus prior-day history for its batter, pitcher
    and venue. ``baseline`` is the mean over earlier weeks. Each week's row count and the baseline and model
    mean squared errors are written to ``backtest_errors``.
    """
    games = workspace.stage(
        _with_features(
            filter_valid_dates(read_hitter_rows(spark, data_dir, "mlb_id", "dk_points"))
        )
    )
    # Safe to broadcast: there is only one model per calendar week.
    games_with_models = games.join(
        broadcast(_fit_weekly_models(games)), expr("unix_date(week_start) = week")
    )
    dot_product_sql = " + ".join(
        f"slopes[{index}] * features[{index}]" for index in range(len(_INPUTS))
    )
    predictions = games_with_models.selectExpr(
        *_GAME_COLUMNS, "baseline", f"constant + {dot_product_sql} AS predicted"
    )
    weekly_errors = aggregate_by(
        predictions,
        ["week_start"],
        row_count="count(*)",
        baseline_error="avg(pow(baseline - dk_points, 2))",
        model_error="avg(pow(predicted - dk_points, 2))",
    )
    write_current(
        weekly_errors,
        output_dir or workspace.new_scratch_dir(spark, "backtest"),
        "backtest_errors",
    )
    return predictions
