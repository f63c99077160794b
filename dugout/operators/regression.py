"""Linear models over a ``features`` vector column.

Ridge regression fits many targets, or many periods, from a single pass in which executors accumulate Gram
matrices. These are sufficient statistics for least squares, their size does not depend on the number of
rows, and they are additive across sets of rows. Logistic regression takes a few such passes.
Null features are treated as 0, except in ``fit_and_predict_day``.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, col, exp, expr, lit

from dugout.operators.columns import aggregate_by
from dugout.operators.features import compute_vector_means
from dugout.operators.vectors import filled, vector_sql
from dugout.workspace import cached, register_pickle_by_value, stage_with_small_splits

register_pickle_by_value(__name__)

INTERCEPT = "intercept"

_PENALTIES = (0.001, 0.01, 0.1, 0.3, 1.0, 3.0, 10.0, 100.0)
_DEFAULT_PENALTY = 1.0
_FOLDS = 3

# Sentinel group ids outside the folds: unlabelled rows, used only for the feature means, and rows to predict.
_UNLABELLED, _WANTED = -1, -2

# A variance this small relative to the squared mean is floating-point error, so the feature is treated as constant.
_ARITHMETIC_NOISE = 1e-12

# Newton's method has converged once a step changes the log-odds by less than this; the next would be far smaller.
_SETTLED = 0.03
_LONGEST_STEP = 2.0
_MOST_STEPS = 100


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().fill_null(0.0).to_numpy().reshape(len(vectors), -1)


def _select_examples(
    df: DataFrame, targets: Sequence[str], group: str = "0", *extra_columns: str
) -> DataFrame:
    example_sql = f"concat(array(1D), features, {vector_sql(targets)}) AS example"
    return df.selectExpr(f"int({group}) AS part", example_sql, *extra_columns)


def _sum_matrices_by_group(
    examples: DataFrame, term: Callable[[np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    """Apply ``term`` to batches of each group's rows and sum the resulting square matrices, ordered by group id."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            group_ids = batch["part"].to_numpy()
            rows = _as_matrix(batch["example"])
            for group_id in np.unique(group_ids):
                sums[group_id] += term(rows[group_ids == group_id])
        for group_id, total in sums.items():
            cells = np.arange(total.size, dtype=np.int32)
            yield pa.record_batch(
                {
                    "part": np.full_like(cells, group_id),
                    "cell": cells,
                    "total": total.ravel(),
                }
            )

    partial_sums = examples.mapInArrow(
        sum_partition, "part int, cell int, total double"
    )
    totals = aggregate_by(partial_sums, ["part", "cell"], total="sum(total)").toArrow()
    totals = totals.sort_by([("part", "ascending"), ("cell", "ascending")])
    group_ids = totals["part"].unique().to_pylist()
    if not group_ids:
        return {}
    size = round((len(totals) / len(group_ids)) ** 0.5)
    return dict(
        zip(group_ids, totals["total"].to_numpy().reshape(-1, size, size), strict=True)
    )


def compute_gram_matrices(
    df: DataFrame, targets: Sequence[str], group: str = "0"
) -> dict[int, np.ndarray]:
    """Return the Gram matrix of ``[1, *features, *targets]`` for each group, ordered by group id.

    ``group`` is a low-cardinality integer SQL expression, such as a week number.
    """
    return _sum_matrices_by_group(
        _select_examples(df, targets, group), lambda rows: rows.T @ rows
    )


@dataclass(frozen=True)
class LinearModel:
    """A multi-target linear model: the intercept ``base`` plus a weighted sum of the standardised features."""

    features: Sequence[str]
    targets: Sequence[str]
    means: np.ndarray
    # Reciprocal of each feature's standard deviation, or 0 for a constant feature.
    scales: np.ndarray
    base: np.ndarray
    weights: np.ndarray

    def coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the intercepts and slopes on the original feature scale, with one column of slopes per target."""
        slopes = self.weights * self.scales[:, None]
        return self.base - self.means @ slopes, slopes

    def predictions(self) -> Column:
        """Return an array column with one prediction per target, computed from the ``features`` column."""
        intercepts, slopes = self.coefficients()

        def predict(intercept: float, target_slopes: np.ndarray) -> Column:
            terms = expr(
                f"zip_with(features, {vector_sql(target_slopes)}, (value, slope) -> coalesce(value, 0D) * slope)"
            )
            return aggregate(
                terms, lit(float(intercept)), lambda total, term: total + term
            )

        return array(*map(predict, intercepts, slopes.T))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row per ``target`` and ``term``, with its ``weight``, ``mean`` and ``scale``."""
        terms = [INTERCEPT, *self.features]
        num_targets = len(self.targets)
        table = {
            "row_no": np.arange(len(terms) * num_targets),
            "target": np.repeat(self.targets, len(terms)),
            "term": terms * num_targets,
            "weight": np.vstack([self.base, self.weights]).T.ravel(),
            "mean": np.tile([0.0, *self.means], num_targets),
            "scale": np.tile([1.0, *self.scales], num_targets),
        }
        return spark.createDataFrame(pa.table(table))

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        """Load a model from the output of ``to_table``."""
        rows = table.toArrow().sort_by("row_no")
        targets = rows["target"].unique().to_pylist()
        terms, weights, means, scales = (
            rows[name].to_numpy().reshape(len(targets), -1).T
            for name in ("term", "weight", "mean", "scale")
        )
        return cls(
            terms[1:, 0].tolist(),
            targets,
            means[1:, 0],
            scales[1:, 0],
            weights[0],
            weights[1:],
        )


def solve_ridge(
    sums: np.ndarray,
    features: Sequence[str],
    targets: Sequence[str],
    penalty: float | np.ndarray,
) -> LinearModel:
    """Fit ridge regression from a ``compute_gram_matrices`` matrix. ``features`` names the vector's elements.

    Each target's weights minimise the mean squared error plus its ``penalty`` times their squared L2 norm,
    on standardised features. Constant features get weight 0.
    """
    num_rows, width = sums[0, 0], len(features)
    means = sums[0, 1:] / num_rows
    covariance = sums[1:, 1:] / num_rows - np.outer(means, means)
    variance = np.diag(covariance)[:width]
    has_variance = variance > _ARITHMETIC_NOISE * means[:width] ** 2
    scales = has_variance / np.sqrt(np.where(has_variance, variance, 1.0))

    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[:width, :width] * np.outer(scales, scales)
    )
    projected_cov = eigenvectors.T @ (covariance[:width, width:] * scales[:, None])
    weights = np.where(
        has_variance[:, None],
        eigenvectors @ (projected_cov / (eigenvalues[:, None] + penalty)),
        0.0,
    )
    return LinearModel(
        list(features), list(targets), means[:width], scales, means[width:], weights
    )


def cross_validated_ridge(
    folds: Sequence[np.ndarray], features: Sequence[str], targets: Sequence[str]
) -> LinearModel:
    """Fit ridge regression on all folds' Gram matrices, choosing each target's penalty by cross-validation."""
    total = sum(folds)
    if len(folds) < 2:
        return solve_ridge(total, features, targets, _DEFAULT_PENALTY)

    def compute_holdout_errors(fold: np.ndarray, penalty: float) -> np.ndarray:
        model = solve_ridge(total - fold, features, targets, penalty)
        residual_weights = np.vstack([*model.coefficients(), -np.eye(len(targets))])
        return (residual_weights * (fold @ residual_weights)).sum(axis=0)

    errors = [
        sum(compute_holdout_errors(fold, penalty) for fold in folds)
        for penalty in _PENALTIES
    ]
    return solve_ridge(
        total, features, targets, np.array(_PENALTIES)[np.argmin(errors, axis=0)]
    )


def _fold_sql(day: str) -> str:
    return f"pmod(weekofyear({day}), {_FOLDS})"


def fit_ridge(
    df: DataFrame, features: Sequence[str], targets: Sequence[str], day: str
) -> LinearModel | None:
    """Fit ``cross_validated_ridge`` on all rows of ``df``, or return None if it is empty.

    Folds consist of whole weeks of ``day``, so that a game and its duplicates cannot leak across folds.
    """
    folds = compute_gram_matrices(df, targets, group=_fold_sql(day))
    return (
        cross_validated_ridge(list(folds.values()), features, targets)
        if folds
        else None
    )


def _aggregate_training_rows(examples: DataFrame, width: int) -> DataFrame:
    """Pass ``_WANTED`` rows through unchanged, and aggregate the rest into one row per partition and group.

    Each aggregated row holds the Gram matrix of the examples, augmented with a non-null indicator for each of
    the ``width`` features.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            group_ids = batch["part"].to_numpy()
            values = _as_matrix(batch["example"])
            not_null = (
                batch["example"]
                .flatten()
                .is_valid()
                .to_numpy(zero_copy_only=False)
                .reshape(values.shape)
            )
            augmented = np.hstack([values, not_null[:, 1 : width + 1]])
            for group_id in np.unique(group_ids[group_ids != _WANTED]).tolist():
                rows = augmented[group_ids == group_id]
                sums[group_id] += rows.T @ rows
            yield batch.filter(group_ids == _WANTED)
        for group_id, total in sums.items():
            yield pa.RecordBatch.from_pylist(
                [{"part": group_id, "example": total.ravel()}], batch.schema
            )

    return examples.mapInArrow(aggregate_partition, examples.schema.toNullable())


def _imputation_matrix(means: Sequence[float], num_targets: int) -> np.ndarray:
    """Return the matrix that mean-imputes an augmented example: a feature becomes ``value + mean * (1 - not_null)``."""
    width = len(means)
    size = 1 + len(means) + num_targets
    imputation = np.eye(size + width, size)
    imputation[0, 1 : width + 1] = means
    imputation[size:, 1 : width + 1] = -np.diag(means)
    return imputation


def fit_and_predict_day(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    targets: Sequence[str],
    day: str,
    today: date,
) -> DataFrame:
    """Fit ``fit_ridge``'s model on rows before ``today``, and return ``key`` and ``predicted`` for today's rows.

    Null features are imputed with their mean over all earlier rows. The model trains on the rows that have every
    target, and predicts nulls if there are none. Mean imputation is linear, so it can be applied to the Gram
    matrices after aggregation: ``df`` is computed once, and its earlier rows are never materialised.
    """
    width = len(features)
    size = 1 + len(features) + len(targets)
    is_labelled = " AND ".join(f"{target} IS NOT NULL" for target in targets)
    group = f"CASE WHEN {day} = DATE '{today}' THEN {_WANTED} WHEN {is_labelled} THEN {_fold_sql(day)} ELSE {_UNLABELLED} END"
    aggregated = stage_with_small_splits(
        _aggregate_training_rows(
            _select_examples(df.filter(col(day) <= today), targets, group, key), width
        )
    )

    # The Gram matrix's first row (products with the constant 1) holds the column sums and the non-null counts.
    totals = aggregated.filter(f"part != {_WANTED}").selectExpr(
        f"slice(example, 1, {size + width}) AS totals"
    )
    totals = compute_vector_means(totals, "totals", size + width)
    means = [
        total / count if count else 0.0
        for total, count in zip(totals[1 : width + 1], totals[size:], strict=True)
    ]
    imputation = _imputation_matrix(means, len(targets))

    def impute_gram_matrix(sums: np.ndarray) -> np.ndarray:
        return imputation.T @ sums.sum(axis=0).reshape(size + width, -1) @ imputation

    folds = list(
        _sum_matrices_by_group(
            aggregated.filter("part >= 0"), impute_gram_matrix
        ).values()
    )
    model = cross_validated_ridge(folds, features, targets) if folds else None
    predicted = (
        model.predictions() if model else expr(vector_sql([None] * len(targets)))
    )
    features_sql = (
        f"{filled(f'slice(example, 2, {width})', vector_sql(means))} AS features"
    )
    return (
        aggregated.filter(f"part = {_WANTED}")
        .selectExpr(key, features_sql)
        .select(key, predicted.alias("predicted"))
    )


def _newton_step(
    examples: DataFrame, rows: float, model: LinearModel, penalty: float
) -> np.ndarray:
    """Return the Newton update to ``[base, *weights]`` for the L2-penalised log-loss."""
    coefficients = np.vstack(model.coefficients()).ravel()

    def compute_hessian_and_gradient(batch: np.ndarray) -> np.ndarray:
        inputs, labels = batch[:, :-1], batch[:, -1]
        probs = 0.5 + 0.5 * np.tanh(inputs @ coefficients / 2)
        return batch.T @ np.column_stack(
            [inputs * (probs * (1 - probs))[:, None], labels - probs]
        )

    averages = (
        _sum_matrices_by_group(examples, compute_hessian_and_gradient)[0][:-1] / rows
    )
    standardiser = np.diag([1.0, *model.scales])
    standardiser[1:, 0] = -model.means * model.scales
    hessian = standardiser @ averages[:, :-1] @ standardiser.T + np.diag(
        [0.0] + [penalty] * len(model.features)
    )
    return np.linalg.solve(
        hessian,
        standardiser @ averages[:, -1] - penalty * np.append(0.0, model.weights),
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> LinearModel | None:
    """Fit a logistic regression for the log-odds of the SQL condition ``label``, or return None if ``df`` is empty.

    Uses Newton's method, which needs a few passes over the data where gradient methods need dozens.
    """
    with cached(_select_examples(df, [f"if({label}, 1, 0)"])) as examples:
        sums = _sum_matrices_by_group(examples, lambda rows: rows.T @ rows)
        if not sums:
            return None
        num_rows = sums[0][0, 0]
        base_rate = sums[0][0, -1] / sums[0][0, 0]
        ridge = solve_ridge(sums[0], features, ["log_odds"], _DEFAULT_PENALTY)
        if base_rate in (0, 1):
            return replace(ridge, base=np.array([np.inf if base_rate else -np.inf]))
        model = replace(
            ridge,
            base=np.log([base_rate / (1 - base_rate)]),
            weights=ridge.weights / (base_rate * (1 - base_rate)) ** 0.5,
        )
        for _ in range(_MOST_STEPS):
            step = _newton_step(examples, num_rows, model, penalty)
            step_norm = np.linalg.norm(step)
            step /= max(1.0, step_norm / _LONGEST_STEP)
            model = replace(
                model, base=model.base + step[0], weights=model.weights + step[1:, None]
            )
            if step_norm < _SETTLED:
                return model
    raise ArithmeticError(
        f"The logistic regression did not settle in {_MOST_STEPS} steps; raise its penalty"
    )


def chance(model: LinearModel) -> Column:
    """Return each row's predicted probability under a ``fit_logistic`` model."""
    return 1 / (1 + exp(-model.predictions()[0]))
