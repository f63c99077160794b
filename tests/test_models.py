"""Tests that evaluate the models on held-out data."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from dugout.plans import matrix_sql, projections, styles_sql
from dugout.plans.backtest import backtest_points_model
from dugout.plans.lineups import SITE_RULES, best_lineup_under_cap
from dugout.plans.matcher import learn_player_matcher
from dugout.plans.matrix_columns import (
    COUNT_TARGETS,
    FEATURES,
    ID_COLUMNS,
    POINT_TARGETS,
)
from dugout.plans.outcomes import lineup_outcomes, simulate_lineup_outcomes
from dugout.plans.portfolio import (
    projected_lineup_portfolio,
    projected_players,
    settle_projections,
)
from dugout.plans.styles import STYLE_STATS, batter_archetypes
from dugout.settings import HOLDOUT_START, RUN_DATE
from dugout.sources.landing import read_pages
from dugout.sources.storage import read_current, read_snapshot, write_snapshot
from dugout.sources.tables import StoredTables
from tests.pages import feed_text
from tests.support import (
    LAYOUTS,
    assert_rows_equal,
    make_df,
    page,
    run_sql,
    sample_dir,
    sample_rows,
    to_tuples,
    write_data_dir,
)

SCALE = "sf0.01"


def write_modified_sample(folder, **tables) -> str:
    return write_data_dir(
        folder,
        **{name: tables.get(name) or sample_rows(SCALE, name) for name in LAYOUTS},
    )


def feed_with_fake_points_from(start_date: int) -> list[dict]:
    """Return the dated feed rows, with fake results for those with non-zero DK points from ``start_date`` onwards."""
    return [
        (
            {**row, "dk_points": 99.0, "fd_points": 0.0, "pa": 9}
            if row["game_date"] >= start_date and row["dk_points"]
            else row
        )
        for row in sample_rows(SCALE, "player_games")
        if row["game_date"]
    ]


@pytest.fixture(scope="module")
def matrix():
    """Build the reference matrix with DuckDB, labelling the last week of training rows ``holdout``."""
    matrix_pdf = run_sql(sample_dir(SCALE), matrix_sql.BUILD_BATTER_MATRIX).to_pandas()
    matrix_pdf.loc[
        (matrix_pdf.dataset == "train") & (matrix_pdf.game_date >= HOLDOUT_START),
        "dataset",
    ] = "holdout"
    return matrix_pdf


def test_points_model_beats_mean_baseline_without_holdout_leakage(
    spark, matrix, tmp_path
):
    result_df = projections.predict_fantasy_points(
        spark, sample_dir(SCALE), str(tmp_path)
    )
    columns = ["dataset", *ID_COLUMNS, *POINT_TARGETS]
    expected = matrix.loc[matrix.dataset != "train", columns]
    assert_rows_equal(
        result_df.select(*columns),
        expected.astype(object).where(expected.notna(), None).itertuples(index=False),
    )
    holdout = result_df.where("dataset = 'holdout'").toArrow().to_pandas()
    for site in ("dk", "fd"):
        actual = holdout[f"{site}_points"]
        baseline = matrix.loc[matrix.dataset == "train", f"{site}_points"].mean()
        assert ((holdout[f"{site}_predicted"] - actual) ** 2).mean() < 0.97 * (
            (baseline - actual) ** 2
        ).mean()
    snapshot_df = read_snapshot(spark, str(tmp_path), "points_predictions", RUN_DATE)
    assert_rows_equal(snapshot_df, to_tuples(result_df.where("dataset = 'valid'")))

    modified_dir = write_modified_sample(
        tmp_path / "changed", player_games=feed_with_fake_points_from(20180608)
    )
    assert_rows_equal(
        projections.predict_fantasy_points(spark, modified_dir).drop(*POINT_TARGETS),
        to_tuples(result_df.drop(*POINT_TARGETS)),
    )


def test_stat_line_model_beats_mean_baseline(spark, matrix):
    stat_lines = (
        projections.predict_stat_lines(spark, sample_dir(SCALE)).toArrow().to_pandas()
    )
    assert Counter(stat_lines.target) == dict.fromkeys(
        COUNT_TARGETS, (matrix.dataset != "train").sum()
    )
    assert (stat_lines.predicted >= 0).all() and (
        stat_lines.actual.isna() == (stat_lines.dataset == "valid")
    ).all()
    baseline = stat_lines.target.map(
        matrix.loc[matrix.dataset == "train", list(COUNT_TARGETS)].mean()
    )
    assert ((stat_lines.predicted - stat_lines.actual) ** 2).sum() < (
        (baseline - stat_lines.actual) ** 2
    ).sum()


def test_both_models_beat_mean_baseline_by_margin_on_large_sample(spark):
    data_dir = sample_dir("sf0.1")
    targets = [*POINT_TARGETS, *COUNT_TARGETS]
    means_sql = f"""
        SELECT {", ".join(f"avg({name}) AS {name}" for name in targets)}
        FROM ({matrix_sql.BUILD_BATTER_MATRIX}) WHERE dataset = 'train' AND game_date < DATE '{HOLDOUT_START}'
    """
    (means,) = run_sql(data_dir, means_sql).to_pylist()
    points = (
        projections.predict_fantasy_points(spark, data_dir)
        .where("dataset = 'holdout'")
        .toArrow()
        .to_pandas()
    )
    for site in ("dk", "fd"):
        actual = points[f"{site}_points"]
        baseline = means[f"{site}_points"]
        assert ((points[f"{site}_predicted"] - actual) ** 2).sum() <= 0.95 * (
            (baseline - actual) ** 2
        ).sum()
    stat_lines = (
        projections.predict_stat_lines(spark, data_dir)
        .where("dataset = 'holdout'")
        .toArrow()
        .to_pandas()
    )
    assert ((stat_lines.predicted - stat_lines.actual) ** 2).sum() <= 0.97 * (
        (stat_lines.target.map(means) - stat_lines.actual) ** 2
    ).sum()


def test_home_run_probabilities_meet_auc_threshold_and_are_calibrated(spark):
    predictions = (
        projections.predict_home_run(spark, sample_dir(SCALE)).toArrow().to_pandas()
    )
    assert (
        predictions.chance.between(0, 1).all()
        and (predictions.homered.isna() == (predictions.dataset == "valid")).all()
    )
    holdout = predictions[predictions.dataset == "holdout"]
    homered = holdout.homered.astype(bool)
    auc = (holdout.chance.rank()[homered].mean() - (homered.sum() + 1) / 2) / (
        ~homered
    ).sum()
    assert auc >= 0.6
    assert holdout.chance.mean() == pytest.approx(homered.mean(), abs=0.03)


def test_weights_match_closed_form_ridge_solution(spark, matrix):
    train = matrix[matrix.dataset != "valid"]
    features = train[list(FEATURES)].to_numpy()
    z_scores = (features - features.mean(axis=0)) / features.std(axis=0)
    weights = np.linalg.solve(
        z_scores.T @ z_scores + 0.1 * len(train) * np.eye(122),
        z_scores.T @ train.dk_points.to_numpy(),
    )
    expected = [
        ("intercept", train.dk_points.mean()),
        *zip(FEATURES, weights, strict=True),
    ]
    assert_rows_equal(
        projections.points_model_weights(spark, sample_dir(SCALE)), expected
    )


def test_backtest_beats_baseline_without_same_day_leakage(spark, tmp_path):
    result_df = backtest_points_model(spark, sample_dir(SCALE), str(tmp_path))
    expected_sql = """
        WITH games AS (
            SELECT date_trunc('week', day)::DATE AS week, *
            FROM (SELECT try_strptime(game_date::VARCHAR, '%Y%m%d')::DATE AS day, mlb_id, game_id, dk_points
                  FROM player_games WHERE p_h = 'H' AND game_date > 1e7)
            WHERE day IS NOT NULL AND mlb_id IS NOT NULL AND dk_points IS NOT NULL
        )
        SELECT *, (SELECT avg(dk_points) FROM games e WHERE e.day < g.week) FROM games g
        QUALIFY dense_rank() OVER (ORDER BY week) > 2
    """
    assert_rows_equal(
        result_df.drop("predicted"), to_tuples(run_sql(sample_dir(SCALE), expected_sql))
    )
    weekly_errors = (
        read_current(spark, str(tmp_path), "backtest_errors").toArrow().to_pandas()
    )
    assert weekly_errors.row_count.sum() == result_df.count()
    assert (
        weekly_errors.model_error @ weekly_errors.row_count
        <= 0.98 * weekly_errors.baseline_error @ weekly_errors.row_count
    )

    modified_df = backtest_points_model(
        spark,
        write_modified_sample(
            tmp_path / "changed", player_games=feed_with_fake_points_from(20180530)
        ),
    )
    before_df, after_df = (
        df.where("game_date <= '2018-05-30'").drop("dk_points")
        for df in (result_df, modified_df)
    )
    assert_rows_equal(after_df, to_tuples(before_df))


def test_archetype_clusters_are_compact_and_converged(spark):
    profiles = dict(to_tuples(run_sql(sample_dir(SCALE), styles_sql.STYLE_PROFILES)))
    ids, labels, distances = map(
        np.array,
        zip(*to_tuples(batter_archetypes(spark, sample_dir(SCALE))), strict=True),
    )
    assert sorted(ids) == sorted(profiles) and set(labels) == set(range(5))
    vectors = np.array([profiles[fg_id] for fg_id in ids])
    centroid_distances = np.array(
        [
            np.linalg.norm(vectors - vectors[labels == label].mean(axis=0), axis=1)
            for label in range(5)
        ]
    )
    assert distances == pytest.approx(np.choose(labels, centroid_distances))
    assert (centroid_distances.argmin(axis=0) == labels).mean() >= 0.95
    assert (distances**2).sum() <= 0.65 * (vectors**2).sum()


@pytest.mark.parametrize("styles", [1, 5, 6])
def test_no_archetype_cluster_is_empty_when_most_batters_are_identical(
    spark, tmp_path, styles
):
    stats = {name: "5 %" for name in STYLE_STATS if name.endswith("_perc")}
    batters = [
        {
            "fg_id": str(n),
            "pa": 60,
            "iso": 0.1,
            "spd": 50.0 ** min(n, styles - 1),
            **stats,
        }
        for n in range(300)
    ]
    archetypes_df = batter_archetypes(
        spark, write_data_dir(tmp_path, fg_batters=batters)
    )
    assert_rows_equal(
        archetypes_df.select("archetype").distinct(),
        [(label,) for label in range(min(styles, 5))],
    )


def test_matcher_recovers_held_out_links(spark, tmp_path):
    links = sample_rows(SCALE, "player_link")
    id_counts = Counter(
        value for row in links for value in (row["mlb_id"], row["fg_id"])
    )
    valid_links = [
        row
        for row in links
        if None not in row.values()
        and id_counts[row["mlb_id"]] == id_counts[row["fg_id"]] == 1
    ]
    # Relief pitchers are linked, but neither season table lists them, so there is nothing to match them to.
    season_fg_ids = {
        row["fg_id"]
        for name in ("fg_batters", "fg_pitchers")
        for row in sample_rows(SCALE, name)
    }
    valid_links = [row for row in valid_links if row["fg_id"] in season_fg_ids]
    held_out = {
        row["mlb_id"]: row["fg_id"] for row in random.Random(1).sample(valid_links, 120)
    }
    data_dir = write_modified_sample(
        tmp_path, player_link=[row for row in links if row["mlb_id"] not in held_out]
    )

    matches = to_tuples(
        learn_player_matcher(spark, data_dir)
        .where("status = 'matched'")
        .select("mlb_id", "fg_id")
    )
    assert len(matches) == len(dict(matches)) == len(set(dict(matches).values()))
    is_correct = [
        held_out[mlb_id] == fg_id for mlb_id, fg_id in matches if mlb_id in held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(is_correct) >= 0.95 * len(held_out)


def test_matcher_disambiguates_duplicate_and_misspelt_names_by_game_history(
    spark, tmp_path
):
    rng = random.Random(2)
    feed = sample_rows(SCALE, "player_games")
    logs = sample_rows(SCALE, "fg_batters_daily")
    # Synthetic players: twelve with the same name who play daily, one whose misspelt name collides with another's,
    # two who share only a surname, two who share only a first name, and two who are indistinguishable.
    name_pairs = [("Zed Quux", "Zed Quux")] * 12 + [
        ("Yan Xylo", "Yan Xyla"),
        ("Yan Xylo", "Yan Xylo"),
    ]
    name_pairs += [("Mike Stone", "Michael Stone"), ("Bob Stone", "Robert Stone")]
    name_pairs += [("Wyn Vega", "Wyn Vega Ortiz"), ("Wyn Upton", "Wyn Upton III")]
    for ambiguous_id in (98, 99):
        feed.append(
            {
                "team": "hub",
                "mlb_id": -ambiguous_id,
                "name_first_last": "Tam Twin",
                "p_h": "H",
            }
        )
        logs.append({"team": "hub", "fg_id": f"new{ambiguous_id}", "name": "Tam Twin"})
    for index, (feed_name, log_name) in enumerate(name_pairs):
        for day in range(10, 30):
            shared_fields = {"team": "hub", "pa": rng.randint(3, 5)}
            hitter = {"mlb_id": -1 - index, "name_first_last": feed_name, "p_h": "H"}
            feed.append({**shared_fields, **hitter, "game_date": 20180500 + day})
            if day != 10 + index:
                logs.append(
                    {
                        **shared_fields,
                        "fg_id": f"new{index}",
                        "name": log_name,
                        "game_date": f"2018-05-{day}",
                    }
                )
    matches_df = learn_player_matcher(
        spark, write_modified_sample(tmp_path, player_games=feed, fg_batters_daily=logs)
    )
    assert_rows_equal(
        matches_df.where("mlb_id < 0 OR startswith(fg_id, 'new')").select(
            "status", "mlb_id", "fg_id"
        ),
        [
            *[
                ("matched", -1 - index, f"new{index}")
                for index in range(len(name_pairs))
            ],
            *[
                ("undecided", *ids)
                for ambiguous_id in (98, 99)
                for ids in [(-ambiguous_id, None), (None, f"new{ambiguous_id}")]
            ],
        ],
    )


def test_portfolio_has_valid_and_diverse_lineups_for_both_sites(spark):
    portfolio = (
        projected_lineup_portfolio(spark, sample_dir(SCALE)).toArrow().to_pandas()
    )
    assert list(portfolio) == [
        "site",
        "lineup_no",
        "guru_id",
        "slot",
        "team",
        "position",
        "salary",
        "projected",
    ]
    for site, rules in SITE_RULES.items():
        candidates, *lineups = (
            lineup
            for _, lineup in portfolio[portfolio.site == site].groupby("lineup_no")
        )
        expected_sql = f"""
            SELECT DISTINCT ON (guru_id) guru_id, team, {site}_pos, {site}_salary FROM player_games
            WHERE game_date = 20180615 AND {site}_salary > 0 AND guru_id || team || {site}_pos IS NOT NULL
            ORDER BY guru_id, {site}_salary, {site}_pos, team
        """
        candidate_rows = sorted(
            candidates[["guru_id", "team", "position", "salary"]].itertuples(
                index=False
            )
        )
        assert candidate_rows == to_tuples(run_sql(sample_dir(SCALE), expected_sql))
        assert (
            candidates.slot.isna().all()
            and np.isfinite(candidates.projected).all()
            and len(lineups) == 100
        )
        for lineup in lineups:
            assert (
                Counter(lineup.slot) == rules.slots
                and lineup.guru_id.is_unique
                and lineup.salary.sum() <= rules.cap
            )
            assert (
                lineup[lineup.slot != "P"].team.value_counts().max()
                <= rules.max_per_club
            )
            for slot, position in zip(lineup.slot, lineup.position, strict=True):
                assert (
                    position != "P"
                    if slot == "UTIL"
                    else set(slot.split("/")) & set(position.split("/"))
                )
            assert lineup.projected.sum() >= 0.95 * lineups[0].projected.sum()
        assert all(
            len(set(a.guru_id) - set(b.guru_id)) >= 3
            for a, b in itertools.combinations(lineups, 2)
        )


def test_projections_ignore_season_totals_and_results_on_or_after_run_date(
    spark, tmp_path
):
    # Stub each season table with a single row that matches no player.
    season_tables = dict.fromkeys(
        ("fg_batters", "fg_pitchers", "fg_batter_splits", "fg_pitcher_splits"),
        [{"fg_id": "x"}],
    )
    before, after = (
        projected_players(
            StoredTables(spark, data_dir), read_pages(spark, data_dir), RUN_DATE
        )
        .toArrow()
        .to_pandas()
        for data_dir in (
            sample_dir(SCALE),
            write_modified_sample(
                tmp_path,
                player_games=feed_with_fake_points_from(20180615),
                **season_tables,
            ),
        )
    )
    joined = before.merge(after, on=["site", "guru_id"], validate="1:1")
    assert len(joined) == len(before) and joined.projected_x.nunique() > 0.9 * len(
        joined
    )
    assert joined.projected_y.tolist() == pytest.approx(
        joined.projected_x.tolist(), abs=1e-5
    )


def test_simulation_and_settlement_reuse_stored_snapshots(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    player_sql = (
        "'dk' AS site, 1L AS guru_id, 'a' AS team, 'P' AS position, 12D AS projected"
    )
    write_snapshot(
        spark.sql(f"SELECT {player_sql}"), output_dir, "projected_players", RUN_DATE
    )
    write_snapshot(
        spark.sql(f"SELECT {player_sql}, 1 AS lineup_no"),
        output_dir,
        "lineup_portfolio",
        RUN_DATE,
    )
    game_result = {"guru_id": 1, "game_id": "g", "game_date": 20180615, "dk_points": 10}
    data_dir = write_data_dir(
        tmp_path, landed_pages=[page(1, "player_games", feed_text(game_result))]
    )
    assert_rows_equal(
        settle_projections(spark, data_dir, output_dir),
        [("dk", "pitcher", 1, 12, 10, 4, 0, None)],
    )
    assert_rows_equal(
        simulate_lineup_outcomes(spark, data_dir, output_dir, trials=10),
        [("dk", 1, [1], 0, 0, 0, 1)],
    )


def test_portfolio_logs_when_too_few_lineups_are_found(spark, tmp_path, caplog):
    assert projected_lineup_portfolio(
        spark, write_data_dir(tmp_path), lineups=3
    ).isEmpty()
    assert "Found only 0 of 3 lineups for site dk" in caplog.text


def test_simulated_outcomes_approximate_exact_distribution(spark):
    # Players 1 and 2 have perfectly correlated scores. Player 3 missed one of the two games, and player 4 never played.
    game_rows = [
        (1, "a", "x", 10),
        (1, "a", "y", 0),
        (2, "a", "x", 10),
        (2, "a", "y", 0),
    ]
    game_rows += [(3, "a", "x", 20), (3, "b", "z", 0)]
    results_df = make_df(
        spark, "guru_id bigint, team string, game_id string, points double", *game_rows
    )
    lineup_rows = [(1, 1, "a"), (1, 2, "a"), (2, 3, "a"), (2, 4, None), (3, 1, "a")]
    lineups_df = make_df(
        spark, "lineup_no int, guru_id bigint, team string", *lineup_rows
    )
    outcomes_df = lineup_outcomes(
        *[df.selectExpr("'dk' AS site", "*") for df in (lineups_df, results_df)]
    ).orderBy("lineup_no")
    assert [row.guru_ids for row in outcomes_df.collect()] == [[1, 2], [3, 4], [1]]
    expected = [(10, 0, 20, 1 / 3), (15, 0, 20, 7 / 12), (5, 0, 10, 1 / 12)]
    assert np.array([row[3:] for row in to_tuples(outcomes_df)]) == pytest.approx(
        np.array(expected), rel=0.04
    )


def test_simulated_lineups_match_portfolio_and_best_shares_sum_to_one(spark, tmp_path):
    outcomes = (
        simulate_lineup_outcomes(
            spark, sample_dir("sf0.001"), str(tmp_path), trials=500
        )
        .toArrow()
        .to_pandas()
    )
    portfolio = (
        read_snapshot(spark, str(tmp_path), "lineup_portfolio", RUN_DATE)
        .toArrow()
        .to_pandas()
    )
    expected_ids = portfolio.groupby(["site", "lineup_no"]).guru_id.agg(sorted)
    assert (
        outcomes.set_index(["site", "lineup_no"]).guru_ids.map(list).to_dict()
        == expected_ids.to_dict()
    )
    assert outcomes.groupby("site").best_share.sum().tolist() == pytest.approx([1, 1])
    assert (
        (outcomes.p10 < outcomes.mean_points) & (outcomes.mean_points < outcomes.p90)
    ).all()


def test_settlement_uses_latest_result_per_game(spark, tmp_path):
    starter = {
        "p_h": "P",
        "gs": 1,
        "team": "a",
        "dk_pos": "P",
        "dk_salary": 9000,
        "game_id": "g",
        "game_date": 20180615,
    }
    prior_game = {
        **starter,
        "guru_id": 1,
        "game_date": 20180610,
        "dk_points": 10.0,
        "fd_points": 20.0,
    }
    results = [
        {**starter, "guru_id": guru_id, "dk_points": points}
        for guru_id, points in [(1, 99), (1, 7), (2, 15)]
    ]
    data_dir = write_data_dir(
        tmp_path,
        player_games=[
            prior_game,
            *[{**starter, "guru_id": guru_id} for guru_id in (1, 2, 3)],
        ],
        landed_pages=[page(1, "player_games", feed_text(*results))],
    )
    assert_rows_equal(
        settle_projections(spark, data_dir),
        [("dk", "pitcher", 2, 10, 11, 17, 16, None)],
    )


def test_best_lineup_prefers_two_cheaper_players_over_top_scorer(spark, tmp_path):
    def make_game(
        guru_id: int,
        position: str,
        salary: int,
        points: float,
        game_date: int = 20180601,
    ) -> dict:
        return {
            "guru_id": guru_id,
            "game_date": game_date,
            "dk_pos": position,
            "dk_salary": salary,
            "dk_points": points,
        }

    base_players = [
        make_game(n, position, 4000, 1.0)
        for n, position in enumerate("P P C 1B 2B 3B SS OF OF OF/C".split())
    ]
    alternatives = [
        make_game(20, "C", 14000, 30.0),
        make_game(21, "1B", 9000, 18.0),
        make_game(21, "1B", 100, 2.0),
        make_game(22, "SS", 9000, 15.0),
    ]
    data_dir = write_data_dir(
        tmp_path,
        player_games=[
            *base_players,
            *alternatives,
            make_game(23, "DH", 1, 99.0),
            make_game(1, "P", 1, 1.0, 20180602),
        ],
    )
    lineup_df = best_lineup_under_cap(spark, data_dir).drop("game_date")
    assert_rows_equal(lineup_df, [(14, 41.0, 50000, [0, 1, 2, 4, 5, 7, 8, 9, 21, 22])])
