"""Test reports against small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest

from dugout.layouts import SALARIES_SCHEMA
from dugout.plans.form import rolling_batter_form
from dugout.plans.labels import label_hitter_days
from dugout.plans.landing_checks import feed_corrections, source_freshness
from dugout.plans.odds import line_movement, odds_calibration
from dugout.plans.pitcher_matrix import build_pitcher_matrix
from dugout.plans.ratings import opponent_adjusted_ratings, team_strength_ratings
from dugout.plans.salaries import salary_history
from dugout.plans.slate import slate_board
from tests.pages import export_text, feed_text, forecast_block, odds_text
from tests.support import assert_rows_equal, page, to_tuples, write_data_dir


def june(day: int) -> date:
    return date(2018, 6, day)


def odds_quote_json(team: str, moneyline: int | str, runs: float) -> str:
    return f'{{"team": "{team}", "opponent": "vs. BBB", "moneyline": {moneyline}, "projected": {runs}}}'


def salary_text(*rows: dict) -> str:
    lines = [
        ";".join(str(row.get(name, 0)) for name in SALARIES_SCHEMA) for row in rows
    ]
    return "\n".join(
        [
            "semicolons(;)</P><hr><P>" + ";".join(SALARIES_SCHEMA),
            *lines,
            "<hr><center>Statistical",
        ]
    )


def test_labels_aggregate_doubleheader_into_one_day(spark, tmp_path):
    game = {"p_h": "H", "mlb_id": 1, "game_date": 20180610}
    game_log = {"fg_id": "a", "game_date": "2018-6-10"}
    data_dir = write_data_dir(
        tmp_path,
        player_games=[{**game, "dk_points": points} for points in (3.0, 3.0, 10.0)]
        + [{**game, "game_date": 20180611}],
        fg_batters_daily=[
            {**game_log, "one_b": 1, "hr": 0},
            {**game_log, "hr": 1},
            {**game_log, "hr": 1},
        ],
        player_link=[{"mlb_id": 1, "fg_id": "a"}] * 2,
    )
    result_df = label_hitter_days(spark, data_dir).select(
        "feed_rows", "log_rows", "one_b", "hr", "sb", "dk_points"
    )
    assert_rows_equal(result_df, [(2, 2, 1, 1, None, 13)])


def test_rolling_form_uses_calendar_day_windows(spark, tmp_path):
    game_points = [
        (20180509, 20.0),
        (20180601, 2.0),
        (20180602, 4.0),
        (20180602, 9.0),
        (20180609, None),
    ]
    games = [
        {"p_h": "H", "mlb_id": 1, "game_date": day, "dk_points": points}
        for day, points in game_points
    ]
    assert_rows_equal(
        rolling_batter_form(spark, write_data_dir(tmp_path, player_games=games)).drop(
            "mlb_id"
        ),
        [
            (date(2018, 5, 9), 0, None, 0, None, None, None),
            (june(1), 0, None, 1, 20, 20, None),
            (june(2), 1, 2, 2, 11, 20, 162**0.5),
            (june(9), 2, 6.5, 3, 5, 9, 13**0.5),
        ],
    )


def test_missing_salary_does_not_close_validity_period(spark, tmp_path):
    salaries = [(1, 3000), (2, 0), (3, 3000), (4, 2800), (4, 3500), (6, 3000)]
    games = [
        {"guru_id": 1, "game_date": 20180600 + day, "dk_salary": salary}
        for day, salary in salaries
    ]
    assert_rows_equal(
        salary_history(spark, write_data_dir(tmp_path, player_games=games)).drop(
            "guru_id", "site"
        ),
        [
            (june(1), june(4), 3000, None, 2),
            (june(4), june(6), 3500, 500, 1),
            (june(6), None, 3000, -500, 1),
        ],
    )


def test_line_movement_follows_ingestion_order(spark, tmp_path):
    pages = [
        page(
            9,
            "vegas_lines",
            f"[{odds_quote_json('AAA', -120, 4.5)}, {odds_quote_json('AAA', 999, 9.9)}]",
            minute=1,
        ),
        page(3, "vegas_lines", odds_text(4.5), minute=2),
        page(4, "vegas_lines", odds_text(3.5), minute=2),
        page(1, "vegas_lines", f"[{odds_quote_json('AAA', 'null', 4.0)}]", minute=3),
    ]
    result_df = line_movement(spark, write_data_dir(tmp_path, landed_pages=pages))
    assert_rows_equal(
        result_df, [(june(16), "AAA", "BBB", 4, 2, 4.5, 4.0, 3.5, 4.5, -120, None)]
    )


def test_corrections_compare_with_previous_page_containing_game(spark, tmp_path):
    game = {"guru_id": 1, "game_id": "g"}
    pages = [
        page(
            3,
            "player_games",
            feed_text({**game, "dk_salary": 3000, "fd_salary": 2000}),
            day=16,
        ),
        page(2, "player_games", feed_text({**game, "guru_id": 2}), day=17),
        page(
            1,
            "player_games",
            feed_text(
                {**game, "dk_points": 1}, {**game, "dk_points": 7, "dk_salary": 3100}
            ),
            18,
        ),
    ]
    assert_rows_equal(
        feed_corrections(spark, write_data_dir(tmp_path, landed_pages=pages)).drop(
            "guru_id", "game_id"
        ),
        [
            (1, "dk_points", 3, None, 7, "filled"),
            (1, "dk_salary", 3, 3000, 3100, "corrected"),
            (1, "fd_salary", 3, 2000, None, "cleared"),
        ],
    )


def test_calibration_bins_closing_odds_by_implied_probability(spark, tmp_path):
    closing_odds = [
        odds_quote_json("AAA", -150, 5),
        odds_quote_json("CCC", -200, 4),
        odds_quote_json("DDD", 300, 3),
        odds_quote_json("EEE", 100, 4),
    ]
    pages = [
        page(1, "vegas_lines", f"[{odds_quote_json('AAA', 400, 1)}]"),
        page(2, "vegas_lines", f"[{', '.join(closing_odds)}]"),
    ]
    game = {"oppt": "bbb", "game_date": 20180616, "game_num": 1, "oppt_score": 3}
    games = [
        {**game, "team": team, "team_score": runs}
        for team, runs in [("aaa", 8), ("ccc", 2), ("ddd", 3)]
    ]
    result_df = odds_calibration(
        spark, write_data_dir(tmp_path, landed_pages=pages, player_games=games)
    )
    assert_rows_equal(
        result_df, [(6, 2, 1, (3 / 5 + 2 / 3) / 2, 4.5, 5), (2, 1, 0, 0.25, 3, 3)]
    )


def test_slate_board_joins_weather_on_home_team(spark, tmp_path):
    away_player = {
        "guru_id": 1,
        "name": "Al",
        "p_h": 1,
        "team": "aaa",
        "oppt": "bbb",
        "h_a": "a",
    }
    unmatched_player = {
        "guru_id": 2,
        "name": "Bo",
        "p_h": 7,
        "team": "ccc",
        "oppt": "bbb",
        "h_a": "h",
        "salary": 2500,
    }
    pages = [
        page(
            1,
            "draftkings",
            salary_text(
                {**away_player, "salary": 8000}, {**away_player, "salary": 9000}
            ),
        ),
        page(
            2,
            "fanduels",
            salary_text(
                {**away_player, "name": "Albert", "salary": 7000}, unmatched_player
            ),
        ),
        page(3, "vegas_lines", f"[{odds_quote_json('AAA', 110, 4.25)}]"),
        page(4, "weather_today", forecast_block("Beta", "6:05 EDT", "s")),
    ]
    data_dir = write_data_dir(
        tmp_path,
        landed_pages=pages,
        team_link=[{"team_guru": "bbb", "team_weather": "Beta"}],
    )
    assert_rows_equal(
        slate_board(spark, data_dir).drop("run_date"),
        [
            (
                1,
                "Al",
                "p",
                "aaa",
                "bbb",
                "a",
                9000,
                7000,
                4.25,
                110,
                72,
                12,
                "Out to CF",
            ),
            (2, "Bo", "h", "ccc", "bbb", "h", None, 2500, None, None, None, None, None),
        ],
    )


def test_freshness_counts_failures_since_last_valid_page(spark, tmp_path):
    pages = [
        page(1, "vegas_lines", "503 busy", day=16),
        page(2, "vegas_lines", odds_text(4), day=17),
        page(3, "vegas_lines", None, day=19),
        page(4, "vegas_lines", odds_text(4), day=20),
        page(5, "player_games", feed_text(), day=19),
        page(6, "fanduels", "404", day=18),
    ]
    result_df = source_freshness(
        spark, write_data_dir(tmp_path, landed_pages=pages)
    ).drop("division")
    assert result_df.count() == 20
    assert_rows_equal(
        result_df.filter("status != 'missing' OR failed_since > 0"),
        [
            ("vegas_lines", 2, 2, "stale", 1),
            ("player_games", 5, 0, "fresh", 0),
            ("fanduels", None, None, "missing", 1),
        ],
    )


def test_pitcher_matrix_averages_features_and_masks_current_day_labels(spark, tmp_path):
    start = {
        "p_h": "P",
        "gs": 1,
        "hand": "L",
        "team": "aaa",
        "oppt": "bbb",
        "h_a": "a",
        "dk_points": 12.0,
    }
    opponent_stats = export_text(
        "fg_team_batters_hand_lhp",
        {"team": "BBB", "iso": 0.2},
        {"team": "AAA", "iso": 0.9},
    )
    data_dir = write_data_dir(
        tmp_path,
        player_games=[
            {**start, "mlb_id": mlb_id, "game_date": 20180600 + day, "gs": started}
            for mlb_id, day, started in [(1, 10, 1), (2, 11, 1), (3, 15, 1), (1, 12, 0)]
        ],
        player_link=[{"mlb_id": 1, "fg_id": "a"}, {"mlb_id": 2, "fg_id": "b"}],
        fg_pitchers=[
            {"fg_id": fg_id, "gb_perc": rate}
            for fg_id, rate in [("a", "30 %"), ("a", "50%"), ("b", "60")]
        ],
        fg_pitcher_splits=[
            {"fg_id": "a", "split": "away", "fip": 3.0},
            {"fg_id": "a", "split": "home", "fip": 9.0},
        ],
        team_link=[{"team_guru": "bbb", "team_park": "Park"}],
        park_factor=[{"team": "Park", "hr_factor": factor} for factor in (90.0, 120.0)],
        landed_pages=[page(1, "fg_team_batters_hand_lhp", opponent_stats)],
    )
    result_df = build_pitcher_matrix(spark, data_dir)
    assert_rows_equal(
        result_df.select(
            "dataset", "gb_perc_p", "fip_ha", "iso_opp", "hr_factor_pf", "dk_points"
        ),
        [
            ("train", 40, 3, 0.2, 105, 12),
            ("train", 60, 3, 0.2, 105, 12),
            ("valid", 50, 3, 0.2, 105, None),
        ],
    )


def test_ratings_shrink_towards_the_mean(spark, tmp_path):
    # Each batter has ten games, 4 points above or below the mean of 6. Shrinkage halves the batter effects,
    # and the residuals cancel out, so the pitcher and venue effects are zero.
    game = {"p_h": "H", "oppt_pitch_mlb_id": 9, "team": "aaa", "h_a": "h"}
    games = [
        {**game, "mlb_id": 1, "dk_points": 10.0},
        {**game, "mlb_id": 2, "dk_points": 2.0},
    ] * 10
    assert_rows_equal(
        opponent_adjusted_ratings(spark, write_data_dir(tmp_path, player_games=games)),
        [
            ("batter", "1", 10, 8),
            ("batter", "2", 10, 4),
            ("pitcher", "9", 20, 6),
            ("venue", "aaa", 20, 6),
        ],
    )


def test_team_strength_increases_after_win_but_not_split_series(spark, tmp_path):
    games = [
        {
            "h_a": "h",
            "game_id": game_id,
            "team": team,
            "oppt": oppt,
            "team_score": 5,
            "oppt_score": 2,
        }
        for game_id, team, oppt in ["1ab", "1ab", "2cd", "3dc"]
    ]
    ratings_df = team_strength_ratings(
        spark, write_data_dir(tmp_path, player_games=games)
    )
    actual = {team: values for team, *values in to_tuples(ratings_df)}
    # The winner's strength converges to s and the loser's to 1 / s, where s^3 - s^2 - 2 = 0.
    expected = {
        "a": [1, 1, 1.6956],
        "b": [1, 0, 1 / 1.6956],
        "c": [2, 1, 1],
        "d": [2, 1, 1],
    }
    assert actual == {
        team: pytest.approx(values, abs=1e-3) for team, values in expected.items()
    }
