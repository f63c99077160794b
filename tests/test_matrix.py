"""Tests for the batter matrix and player links, using a season small enough to verify by hand."""

import shutil
from datetime import date

import pytest

from dugout.plans.links import (
    audit_player_links,
    player_identity_clusters,
    repair_player_links,
)
from dugout.plans.matrix import build_batter_matrix, read_matrix
from dugout.plans.matrix_checks import dropped_hitter_rows, matrix_stage_counts
from dugout.plans.matrix_columns import FEATURES, ID_COLUMNS, MATRIX_COLUMNS, TARGETS
from tests.support import assert_rows_equal, to_tuples, write_data_dir


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


SEASON = {
    "player_games": rows(
        "mlb_id name_first_last p_h hand game_date team oppt h_a "
        "oppt_pitch_hand oppt_pitch_mlb_id temp w_dir dk_points",
        (
            1,
            "Al Able",
            "H",
            "L",
            20180614,
            "aaa",
            "bbb",
            "h",
            "R",
            9,
            70,
            "In from CF",
            12,
        ),
        (
            2,
            "Bo Baker",
            "H",
            "B",
            20180614,
            "bbb",
            "aaa",
            "a",
            "L",
            None,
            None,
            "L to R",
            None,
        ),
        (1, "Al Able", "H", "L", 20180615, "aaa", "bbb", "a", "R", 9, 50, None, 5),
        (
            9,
            "Pat Pitch",
            "P",
            "R",
            20180614,
            "bbb",
            "aaa",
            "a",
            "L",
            None,
            70,
            None,
            20,
        ),
        (3, "Cy Cole", "H", "B", 20180614, "aaa", "bbb", "h", None, None, 99, None, 1),
        (
            4,
            "Di Dunn",
            "H",
            "R",
            20180614,
            "aaa",
            "bbb",
            "h",
            "R",
            9,
            60,
            "Out to LF",
            3,
        ),
    ),
    "player_link": rows(
        "mlb_id fg_id dk_name",
        (1, "101", "Al Able"),
        (2, "102", "Bo Baker"),
        (3, "103", None),
        (9, "sa9", "Pat Pitch"),
    ),
    "team_link": rows(
        "team_guru team_park team_weather",
        ("aaa", "ParkA", "Alpha"),
        ("bbb", "ParkB", "Beta"),
    ),
    "park_factor": rows(
        "team side hr_factor",
        ("ParkA", "LHB", 110),
        ("ParkA", "RHB", 100),
        ("ParkB", "LHB", 90),
        ("ParkB", "RHB", 95),
    ),
    "fg_batters": rows(
        "name fg_id bb_perc wraa",
        ("Al Able", "101", "10.0 %", -4),
        ("Bo Baker", "102", "7.0 %", 2),
        ("Di Dunn", "104", "1.0 %", 0),
    ),
    "fg_batter_splits": rows(
        "split fg_id obp",
        ("lhp", "101", 0.30),
        ("lhp", "102", 0.34),
        ("rhp", "101", 0.40),
        ("home", "101", 0.38),
        ("away", "101", 0.32),
    ),
    "fg_pitchers": rows("name fg_id", ("Pat Pitch", "sa9"), ("Ed East", "105")),
    "fg_pitcher_splits": rows(
        "split fg_id whip", ("lhb", "sa9", 1.2), ("rhb", "sa9", 1.5)
    ),
    "statcast_batters": rows(
        "name mlb_id barrels", ("Dunn, Di", 4, 6), ("Fox, Flo", 6, 9)
    ),
    "weather_today": rows(
        "team today game_time temp w_dir",
        ("Beta", "2018-06-15", 13.05, 83, "Out to RF"),
        ("Beta", "2018-06-15", 19.05, 75, "L to R"),
    ),
    "fg_batters_daily": rows(
        "fg_id game_date hr",
        ("101", "2018-06-14", 1),
        ("101", "2018-06-13", 2),
        ("102", "2018-6-14", 0),
    ),
}


@pytest.fixture(scope="module")
def season(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("season"), **SEASON)


def test_builds_and_writes_expected_matrix(spark, season, tmp_path):
    matrix_df = build_batter_matrix(spark, season, str(tmp_path))
    assert (len(ID_COLUMNS), len(FEATURES), len(TARGETS)) == (7, 122, 11)
    assert matrix_df.columns == ["dataset", *MATRIX_COLUMNS]
    columns = "dataset bb_perc_b wraa_b obp_bh obp_ha barrels_sc hr_factor_pf whip_ph temp w_dir spd_b hr_bd dk_points"
    # Di Dunn has no game log, so that row is dropped, but only after contributing to the imputation means.
    assert_rows_equal(
        matrix_df.select(*columns.split()),
        [
            ("train", 10, -4, 0.40, 0.38, 6, 110, 1.2, 70, -1, None, 1, 12),
            ("train", 7, 2, 0.34, 0.35, 6, 100, 1.3, 71, 0, None, 0, 12),
            ("valid", 10, -4, 0.40, 0.32, 6, 90, 1.2, 83, 1, None, None, None),
        ],
    )
    assert [
        split_df.count()
        for split_df in read_matrix(spark, str(tmp_path), date(2018, 6, 15))
    ] == [2, 1]


def test_legacy_options_drop_signs_and_join_all_forecasts(spark, season):
    matrix_df = build_batter_matrix(
        spark, season, file_format="csv", keep_sign=False, current_only=False
    )
    assert_rows_equal(
        matrix_df.select("dataset", "wraa_b", "temp", "w_dir"),
        [
            ("train", 4, 70, 1),
            ("train", 2, 72, 0),
            ("valid", 4, 83, 1),
            ("valid", 4, 75, 0),
        ],
    )


def test_reports_account_for_every_row(spark, season):
    counts = {
        "hitters": 5,
        "bad_dates": 0,
        "merged": 4,
        "valid": 1,
        "unlabelled": 1,
        "train": 2,
        "features": 122,
    }
    assert_rows_equal(matrix_stage_counts(spark, season), counts.items())
    dropped_df = dropped_hitter_rows(spark, season).select("name_first_last", "reason")
    assert_rows_equal(dropped_df, [("Cy Cole", "no_side"), ("Di Dunn", "unlinked")])


def test_link_audit_is_sorted(spark, season):
    assert to_tuples(audit_player_links(spark, season)) == [
        (1, "Cy Cole", 3, None),
        (2, "Di Dunn", 4, "104"),
        (3, "Ed East", None, "105"),
        (4, "Flo Fox", 6, None),
    ]


def test_link_repair_is_idempotent(spark, season, tmp_path):
    repaired_df = repair_player_links(spark, season, str(tmp_path / "out"))
    assert_rows_equal(
        repaired_df.filter("action != 'kept'"), [(4, "104", "Di Dunn", "inserted")]
    )
    data_dir = shutil.copytree(
        season, tmp_path / "data", ignore=shutil.ignore_patterns("player_link.*")
    )
    repaired_df.write.parquet(str(data_dir / "player_link.parquet"))
    assert_rows_equal(
        repair_player_links(spark, str(data_dir)),
        [(*row[:3], "kept") for row in to_tuples(repaired_df)],
    )


def test_identity_clusters_distinguish_equal_ids_from_different_sources(
    spark, tmp_path
):
    links = rows(
        "mlb_id fg_id",
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (7, None),
        (None, "7"),
        (None, "8"),
    )
    connected_ids = [("mlb", "1"), ("mlb", "2"), ("mlb", "3"), ("fg", "a"), ("fg", "b")]
    singletons = [
        ("mlb", "7", 7, 1, 0, False),
        ("fg", "7", None, 0, 1, False),
        ("fg", "8", None, 0, 1, False),
    ]
    clusters_df = player_identity_clusters(
        spark, write_data_dir(tmp_path, player_link=links)
    )
    assert_rows_equal(
        clusters_df,
        [*[(*member, 1, 3, 2, True) for member in connected_ids], *singletons],
    )
