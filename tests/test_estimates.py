"""Tests comparing sketch estimates with exact results, on synthetic data large enough to force approximation."""

import bisect
import math
import random

import pytest

from dugout.plans.estimates import (
    approx_batted_ball_percentiles,
    approx_distinct_matchups,
    approx_points_quantiles,
)
from tests.support import assert_rows_equal, to_tuples, write_data_dir


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(1)
    groups = {
        ("OF", 3000): [rng.expovariate(0.1) for _ in range(60_000)],
        ("C", 0): [4.0],
        ("P", 9000): [1.0, 2.0, 2.0],
    }
    games = [
        {
            "dk_pos": f"{position}/1B",
            "dk_salary": salary_band + 999,
            "dk_points": points,
        }
        for (position, salary_band), values in groups.items()
        for points in [*values, None, math.nan]
    ]
    actual = to_tuples(
        approx_points_quantiles(spark, write_data_dir(tmp_path, player_games=games))
    )
    assert {row[:2]: row[2] for row in actual} == {
        group: len(values) for group, values in groups.items()
    }
    for position, salary_band, size, *estimates in actual:
        values = sorted(groups[position, salary_band])
        for probability, estimate in zip([0.1, 0.5, 0.9, 0.99], estimates, strict=True):
            ranks = range(
                bisect.bisect_left(values, estimate) + 1,
                bisect.bisect_right(values, estimate) + 1,
            )
            assert any(
                abs(rank - probability * size) <= 0.001 * size + 1 for rank in ranks
            )


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark, tmp_path):
    hitter = {"p_h": "H", "team": "hub", "game_date": 20180501}
    games = [
        {**hitter, "mlb_id": index // 2, "oppt_pitch_mlb_id": index}
        for index in range(80_000)
    ]
    games.append({**hitter, "mlb_id": 1, "game_date": 20180601})
    counts_df = approx_distinct_matchups(
        spark, write_data_dir(tmp_path / "once", player_games=games)
    )
    approx_counts = pytest.approx((40_000, 80_000), rel=0.03)
    assert {row[:4]: row[4:] for row in to_tuples(counts_df)} == {
        ("team_month", "hub", "2018-05", 80_000): approx_counts,
        ("team_month", "hub", "2018-06", 1): (1, 0),
        ("team", "hub", "", 80_001): approx_counts,
        ("month", "", "2018-05", 80_000): approx_counts,
        ("month", "", "2018-06", 1): (1, 0),
        ("all", "", "", 80_001): approx_counts,
    }
    with_duplicates_df = approx_distinct_matchups(
        spark, write_data_dir(tmp_path / "again", player_games=games[::-3] + games)
    )
    assert_rows_equal(
        with_duplicates_df.drop("row_count"), to_tuples(counts_df.drop("row_count"))
    )


@pytest.mark.parametrize("size", [1, 7, 30_000])
def test_percentiles_are_monotonic_and_within_one_point(spark, tmp_path, size):
    rng = random.Random(2)
    speeds = sorted(round(rng.gauss(88, 3), 1) for _ in range(size))
    leaderboard = [
        {"mlb_id": mlb_id, "avg_hit_speed": value, "avg_hr_distance": math.nan}
        for mlb_id, speed in enumerate(speeds)
        for value in (speed, speed - 5)
    ]
    actual = sorted(
        to_tuples(
            approx_batted_ball_percentiles(
                spark, write_data_dir(tmp_path, statcast_batters=leaderboard)
            )
        )
    )
    assert [row[2] for row in actual] == speeds
    percentiles = [row[3] for row in actual]
    assert percentiles == sorted(percentiles)
    assert percentiles == pytest.approx(
        [100 * bisect.bisect_right(speeds, speed) / size for speed in speeds], abs=0.7
    )
