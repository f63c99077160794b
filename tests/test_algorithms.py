"""Test the optimized operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from dugout.operators import regression
from dugout.operators.fuzzy import find_fuzzy_matches
from dugout.operators.graph import connected_components
from dugout.operators.neighbours import nearest_neighbours
from dugout.operators.regression import (
    LinearModel,
    chance,
    fit_logistic,
    fit_ridge,
    compute_gram_matrices,
    solve_ridge,
)
from dugout.operators.rosters import RosterRules, build_optimal_rosters
from tests.support import assert_rows_equal, make_df, to_tuples


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100, 300), 200)
    leaves = range(300, 400)
    edges = [
        *itertools.pairwise(chain),
        *[(999, leaf) for leaf in leaves],
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (5, 5),
        (6, None),
    ]
    expected = [
        (node, min(group))
        for group in (chain, [*leaves, 999], [1, 2, 3])
        for node in group
        if node != min(group)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a int, b int", *edges)), expected
    )


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


@pytest.mark.parametrize("max_distance", [0, 1, 2])
def test_fuzzy_matching_finds_all_pairs_for_any_string_length(spark, max_distance):
    rng = random.Random(2)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "a", "c"])
                + text[position + rng.randrange(2) :]
            )
        return text

    left = {
        "".join(rng.choices("abc", k=size))
        for size in [0, 1, 2, 3, 5, 8, 38, 39, 40, 41, 42, 43, 90] * 3
    }
    right = {add_typos(text) for text in sorted(left) for _ in range(6)}
    pairs = [
        (a, b, levenshtein(a, b))
        for a in left
        for b in right
        if abs(len(a) - len(b)) <= max_distance
    ]
    actual_df = find_fuzzy_matches(
        make_df(spark, "a string", *[(text,) for text in left]),
        make_df(spark, "b string", (None,), *[(text,) for text in right] * 2),
        max_distance,
    )
    assert_rows_equal(actual_df, [pair for pair in pairs if pair[2] <= max_distance])


@pytest.mark.parametrize(
    ("size", "cell_size"), [(1, 40), (3, 40), (600, 4096), (600, 40)]
)
def test_nearest_neighbours_are_exact_with_many_duplicate_points(
    spark, size, cell_size
):
    vectors = np.random.default_rng(3).normal(size=(size, 3))
    vectors[:, 0] = vectors[:, 0].round()
    vectors[::3] = vectors[0]
    expected = []
    for i, vector in enumerate(vectors):
        neighbours = sorted(
            (float(np.linalg.norm(vector - vectors[j])), j)
            for j in range(size)
            if j != i
        )
        expected += [
            (i, rank, j, distance)
            for rank, (distance, j) in enumerate(neighbours[:4], 1)
        ]
    points_df = make_df(
        spark, "id int, vector array<double>", *enumerate(vectors.tolist())
    )
    assert_rows_equal(nearest_neighbours(points_df, 4, 3, cell_size), expected)


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(4)
    features = rng.normal([0, 400, 0], [1, 15, 0.01], size=(800, 3))
    z_scores = (features - features.mean(axis=0)) / features.std(axis=0)
    target = z_scores @ [1.0, -2.0, 0.5] - 2 + rng.normal(size=800)
    rows = [
        ([*row, 0.1, None], value)
        for row, value in zip(features.tolist(), target.tolist(), strict=True)
    ]
    return (
        make_df(spark, "features array<double>, y double", *rows).repartition(3),
        z_scores,
        target,
    )


def test_ridge_solves_normal_equations_and_round_trips_through_table(spark, examples):
    df, z_scores, target = examples
    fitted = solve_ridge(
        compute_gram_matrices(df, ["y", "2 * y"])[0],
        list("edcba"),
        ["once", "twice"],
        0.1,
    )
    model = LinearModel.from_table(fitted.to_table(spark).repartition(2))
    weights = np.linalg.solve(
        z_scores.T @ z_scores / 800 + 0.1 * np.eye(3), z_scores.T @ target / 800
    )
    assert model.features == list("edcba")
    assert model.weights[:, 0] == pytest.approx([*weights, 0, 0])
    predicted = z_scores @ weights + target.mean()
    assert_rows_equal(
        df.select("y", model.predictions()),
        [(y, [p, 2 * p]) for y, p in zip(target, predicted, strict=True)],
    )


def test_cross_validation_keeps_stable_weights_and_shrinks_weights_that_flip_weekly(
    examples,
):
    weekly_df = examples[0].selectExpr(
        "*", "stack(2, DATE '2018-06-04', 2 * y, DATE '2018-06-11', -y) AS (day, fluke)"
    )
    model = fit_ridge(weekly_df, list("abcde"), ["y", "fluke"], "day")
    assert model.weights[:3, 0] == pytest.approx([1.0, -2.0, 0.5], abs=0.1)
    assert model.weights[:, 1] == pytest.approx(0, abs=0.03)


def test_logistic_fit_minimizes_regularized_loss(examples):
    df, z_scores, target = examples
    model = fit_logistic(df, list("abcde"), "y > 0", penalty=0.01)
    probabilities = dict(to_tuples(df.select("y", chance(model))))
    residuals = (target > 0) - np.array([probabilities[y] for y in target])
    assert residuals.mean() == pytest.approx(0, abs=1e-4)
    assert z_scores.T @ residuals / 800 == pytest.approx(
        0.01 * model.weights[:3, 0], abs=1e-4
    )


def test_logistic_fit_raises_if_not_converged(examples, monkeypatch):
    monkeypatch.setattr(regression, "_MOST_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        fit_logistic(examples[0], list("abcde"), "y > 0", penalty=0.0001)


def test_fit_handles_empty_and_single_class_input(examples):
    df, feature_names = examples[0], list("abcde")
    assert (
        fit_ridge(df.filter("y > 99"), feature_names, ["y"], "current_date()") is None
    )
    assert fit_logistic(df.filter("y > 99"), feature_names, "y > 0", 0.01) is None
    assert set(
        to_tuples(df.select(chance(fit_logistic(df, feature_names, "y > 99", 0.01))))
    ) == {(0.0,)}


RULES = RosterRules({"P": 2, "C": 1}, cap=16)
CANDIDATES_SCHEMA = (
    "pool int, player int, position string, salary bigint, points double, club string"
)


def test_optimal_rosters_match_brute_force(spark):
    rng = random.Random(5)
    rows = [
        (
            pool,
            player,
            rng.choice(["P", "P", "C", "DH"]),
            rng.randrange(1, 19),
            rng.randrange(-9, 20) / 2,
            "a",
        )
        for pool in range(40)
        for player in range(pool)
    ]
    max_points = defaultdict(lambda: -np.inf)
    for pool, players in itertools.groupby(rows, key=lambda row: row[0]):
        for roster in itertools.combinations(players, 3):
            if (
                Counter(row[2] for row in roster) == RULES.slots
                and sum(row[3] for row in roster) <= RULES.cap
            ):
                max_points[pool] = max(max_points[pool], sum(row[4] for row in roster))

    actual_rosters = defaultdict(set)
    for row in to_tuples(
        build_optimal_rosters(
            make_df(spark, CANDIDATES_SCHEMA, *rows), ["pool"], "player", RULES
        )
    ):
        actual_rosters[row[0]].add(row)
    assert {
        pool: sum(row[4] for row in roster) for pool, roster in actual_rosters.items()
    } == max_points
    for roster in actual_rosters.values():
        assert (
            Counter(row[2] for row in roster) == RULES.slots
            and sum(row[3] for row in roster) <= RULES.cap
        )
