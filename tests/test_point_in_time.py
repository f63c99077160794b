from datetime import date

from dugout.operators.vectors import unpack_vector
from dugout.plans.form import point_in_time_batter_stats
from dugout.plans.matrix import read_matrix
from dugout.plans.matrix_columns import (
    FEATURES,
    ID_COLUMNS,
    MATRIX_COLUMNS,
    TARGETS,
    features_with_suffixes,
)
from dugout.plans.matrix_sql import BUILD_BATTER_MATRIX
from dugout.plans.point_in_time import (
    build_point_in_time_matrix,
    build_point_in_time_games,
)
from dugout.plans.pooled_rates import BATTING
from dugout.settings import RUN_DATE
from dugout.sources.landing import read_pages
from dugout.sources.tables import StoredTables
from tests.pages import export_text
from tests.support import (
    LAYOUTS,
    assert_rows_equal,
    page,
    run_sql,
    sample_dir,
    sample_rows,
    to_tuples,
    write_data_dir,
)


def write_and_read_matrix(spark, data_dir: str, folder):
    build_point_in_time_matrix(spark, data_dir, str(folder / "out"))
    train_df, valid_df = read_matrix(
        spark, str(folder / "out"), RUN_DATE, "batters_point_in_time"
    )
    assert train_df.columns == valid_df.columns == list(MATRIX_COLUMNS)
    return train_df.union(valid_df)


def test_features_use_values_known_at_start_of_game_day(spark, tmp_path, caplog):
    game = {
        "mlb_id": 1,
        "p_h": "H",
        "hand": "L",
        "team": "aaa",
        "h_a": "h",
        "oppt_pitch_mlb_id": 9,
    }
    data_dir = write_data_dir(
        tmp_path,
        player_games=[
            {
                **game,
                "game_date": 20180600 + day,
                "oppt_pitch_hand": hand,
                "temp": 5.0 * day,
            }
            for day, hand in [(12, "R"), (13, "L"), (14, "R"), (15, "L")]
        ],
        fg_batters_daily=[
            {"fg_id": "a", "game_date": f"2018-06-{day}", "pa": 4, "bb": walks}
            for day, walks in [(12, 1), (13, 3), (14, 2)]
        ],
        fg_pitcher_splits_daily=[
            {
                "split": split,
                "fg_id": "p",
                "game_date": f"2018-06-{day}",
                "tbf": 20,
                "bb": walks,
                "ip": 4.2,
            }
            for split, day, walks in [("lhb", 12, 5), ("lhb", 13, 15), ("rhb", 12, 19)]
        ],
        statcast_history=[
            {"mlb_id": 1, "run_date": date(2018, 6, day), "barrels": barrels}
            for day, barrels in [
                (11, 11.0),
                (14, 13.0),
                (14, 15.0),
                (14, None),
                (16, 99.0),
            ]
        ],
        player_link=[{"mlb_id": 1, "fg_id": "a"}, {"mlb_id": 9, "fg_id": "p"}],
        team_link=[{"team_guru": "aaa", "team_park": "Park"}],
        park_factor=[{"team": "Park", "side": "LHB"}],
        fg_batters=[
            {"fg_id": "a", "spd": speed, "bb_perc": "99 %"} for speed in (3.0, 4.0)
        ],
        landed_pages=[
            page(
                speed,
                "fg_batters",
                export_text("fg_batters", {"fg_id": "a", "spd": speed}),
                day=10 + 2 * speed,
            )
            for speed in (1, 2)
        ],
    )
    columns = (
        "bb_perc_b bb_perc_bh bb_perc_ph bb_9_ph spd_b barrels_sc temp bb_bd".split()
    )
    assert_rows_equal(
        write_and_read_matrix(spark, data_dir, tmp_path).selectExpr(
            "day(game_date)", *columns
        ),
        [
            (12, None, None, None, None, 1, 11, 60, 1),
            (13, 25, None, 25, 135 / 14, 1, 11, 65, 3),
            (14, 50, 25, 50, 270 / 14, 2, 14, 70, 2),
            *[(15, 99, 25, 37.5, 405 / 28, speed, 12, 65, None) for speed in (3, 4)],
        ],
    )
    assert "fbld_sc" in caplog.text and "barrels_sc" not in caplog.text


def test_handles_doubleheaders_and_logs_without_matching_game(spark, tmp_path):
    def make_game(day: int, game_num: int, home_away: str) -> dict:
        base_fields = {
            "mlb_id": 1,
            "p_h": "H",
            "hand": "L",
            "team": "aaa",
            "oppt": "aaa",
            "h_a": home_away,
        }
        return {
            **base_fields,
            "game_date": 20180600 + day,
            "game_num": game_num,
            "dk_points": day + game_num / 10,
        }

    def make_game_log(day: int, **counts: int) -> dict:
        return {
            "fg_id": "a",
            "game_date": f"2018-06-{day}",
            "pa": 4,
            "ab": 3,
            "so": 1,
            **counts,
        }

    data_dir = write_data_dir(
        tmp_path,
        player_games=[
            make_game(11, 1, "h"),
            make_game(11, 2, "a"),
            make_game(12, 1, "H"),
            make_game(13, 1, "a"),
        ],
        fg_batters_daily=[
            make_game_log(10, bb=4),
            make_game_log(11, hr=1, h=1),
            make_game_log(11, hr=3, bb=2),
            make_game_log(12, bb=1),
            make_game_log(13),
        ],
        player_link=[{"mlb_id": 1, "fg_id": "a"}],
        team_link=[{"team_guru": "aaa", "team_park": "Park"}],
        park_factor=[{"team": "Park", "side": "LHB"}],
    )
    matrix_df = write_and_read_matrix(spark, data_dir, tmp_path)
    assert_rows_equal(
        matrix_df.select("dk_points", "hr_bd", "bb_perc_b", "bb_perc_ha"),
        [
            *[
                (points, home_runs, 100, None)
                for points in (11.1, 11.2)
                for home_runs in (1, 3)
            ],
            (12.1, 2, 100 * 6 / 12, 25),
            (13.1, 2, 100 * 7 / 16, 25),
        ],
    )
    prior_stats_df = point_in_time_batter_stats(spark, data_dir).where(
        "game_date > '2018-06-10'"
    )
    assert_rows_equal(
        matrix_df.select("game_date", "bb_perc_b", "k_perc_b", "obp_b").distinct(),
        to_tuples(prior_stats_df.select("game_date", "bb_perc", "k_perc", "obp")),
    )


def test_results_do_not_leak_into_same_day_or_earlier_features(spark, tmp_path):
    tables = {name: sample_rows("sf0.001", name) for name in LAYOUTS}
    # Use fake values for all results from June onwards, and for the season totals that would include them.
    for row in tables["fg_batters_daily"]:
        if (row["game_date"] or "").startswith(("2018-06", "2018-6")):
            row.update(pa=9, h=7, hr=5, bb=2, w_oba=0.9, hard_perc="99%")
    for row in tables["fg_pitcher_splits_daily"]:
        if (row["game_date"] or "").startswith(("2018-06", "2018-6")):
            row.update(tbf=50, bb=20, w_oba=0.9)
    for row in tables["player_games"]:
        if (row["game_date"] or 0) >= 20180601:
            row.update(pa=9, dk_points=77.0, fd_points=88.0)
    for name, column in {
        "fg_batters": "wpa",
        "fg_batter_splits": "obp",
        "statcast_batters": "barrels",
    }.items():
        for row in tables[name]:
            row[column] = 55.0

    before_df, after_df = (
        build_point_in_time_matrix(spark, data_dir).drop(*TARGETS)
        for data_dir in (sample_dir("sf0.001"), write_data_dir(tmp_path, **tables))
    )
    assert_rows_equal(
        after_df.where("game_date <= '2018-06-01'"),
        to_tuples(before_df.where("game_date <= '2018-06-01'")),
    )
    # From the next day onwards, the modified results are historical data and must affect the features.
    mean_obp_sql = f"avg(features_b[{FEATURES.index('obp_b')}])"
    obp_before, obp_after = (
        df.where("game_date = '2018-06-02'").selectExpr(mean_obp_sql).first()[0]
        for df in (before_df, after_df)
    )
    assert obp_after > obp_before + 0.01


def test_matrix_and_recomputed_rates_match_provider_totals_on_run_date(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    run_date_filter = f"game_date = '{RUN_DATE}'"
    matrix_df = write_and_read_matrix(spark, data_dir, tmp_path)
    assert all(
        matrix_df.where(f"game_date < '{RUN_DATE}'")
        .selectExpr(*[f"count({name})" for name in FEATURES])
        .first()
    )
    recomputed_df = build_point_in_time_games(
        StoredTables(spark, data_dir),
        read_pages(spark, data_dir),
        RUN_DATE,
        run_date_filter,
    )
    # Exclude runs created: the logs round it to whole numbers, so its sum differs from the season total.
    pooled_features = {
        name + suffix
        for name in BATTING.rates().keys() - {"w_rc", "wrc"}
        for suffix in ("_b", "_bh", "_ha")
    }
    provider_totals = run_sql(data_dir, BUILD_BATTER_MATRIX).to_pandas()
    for run_date_df, feature_names in [
        (
            matrix_df.where(run_date_filter),
            features_with_suffixes("_b", "_bh", "_ha", "_sc"),
        ),
        (
            unpack_vector(recomputed_df, "features", FEATURES),
            pooled_features.intersection(FEATURES),
        ),
    ]:
        joined = (
            run_date_df.toArrow()
            .to_pandas()
            .merge(provider_totals, on=list(ID_COLUMNS), suffixes=("", "_given"))
        )
        for name in feature_names:
            # These two rates need a wider tolerance: they are weighted by all balls in play,
            # whereas the provider divides by fly balls and ground balls respectively.
            expected = joined[f"{name}_given"]
            tolerance = 0.5 if name.startswith(("iffb_perc", "ifh_perc")) else 0.1
            assert (
                joined[name] - expected
            ).abs().median() <= tolerance * expected.std(), name
