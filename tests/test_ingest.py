"""Tests for ingestion, page history and merges. All pages, including malformed ones, are synthetic."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from dugout import workspace
from dugout.layouts import BATTER_LOG_SCHEMA
from dugout.plans import ingest, ingest_sql
from dugout.plans.archive import summarise_history, import_csv_root, load_page_history
from dugout.plans.daily import run_daily_batch
from dugout.plans.downloads import load_downloaded_files, load_export_files
from dugout.plans.links import repair_player_links
from dugout.plans.matrix import build_batter_matrix, read_matrix
from dugout.plans.matrix_columns import MATRIX_COLUMNS
from dugout.plans.merges import (
    merge_game_logs,
    read_merge_rejects,
    merged_table,
    upsert_game_feed,
)
from dugout.settings import LANDING_DATE
from dugout.sources.history import PageHistory
from dugout.sources.landing import read_pages
from dugout.sources.records import LINEAGE_LAYOUT
from dugout.sources.records_sql import ALL_RECORDS
from dugout.sources.registry import SOURCES
from dugout.sources.storage import read_current, write_current
from dugout.sources.tables import read_table
from tests.pages import export_text, feed_text, forecast_block, odds_text
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    page,
    run_sql,
    sample_dir,
    sample_rows,
    corrupt_file,
    session_settings,
    to_tuples,
    write_data_dir,
)


def test_current_tables_contain_latest_valid_page_per_division(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_pages = [
        page(1, "vegas_lines", odds_text(9.9)),
        page(2, "player_games", feed_text({"guru_id": 1})),
    ]
    ingest.ingest_all_sources(
        spark,
        write_data_dir(tmp_path / "a", landed_pages=initial_pages),
        output_dir,
        "csv",
    )
    pages = [
        page(1, "vegas_lines", odds_text(1.0), day=16),
        page(2, "vegas_lines", odds_text(2.0, 2.0), day=17),
        page(3, "vegas_lines", "503 busy", day=18),
        page(4, "vegas_lines", odds_text(3.0), day=16, division="west"),
        page(5, "vegas_lines", "[{}]", day=16, minute=1, division="west"),
        page(6, "other_table", "ignored"),
    ]
    summary_df = ingest.ingest_all_sources(
        spark, write_data_dir(tmp_path / "b", landed_pages=pages), output_dir, "csv"
    )

    empty_summaries = [
        (name, 0, 0, 0, 0, None) for name in SOURCES if name != "vegas_lines"
    ]
    assert_rows_equal(
        summary_df, [("vegas_lines", 2, 2, 1, 1, date(2018, 6, 17)), *empty_summaries]
    )
    stored_df = read_current(spark, output_dir, "vegas_lines", file_format="csv")
    assert stored_df.columns == [*LINEAGE_LAYOUT, *SOURCES["vegas_lines"].layout]
    assert_rows_equal(stored_df.select("projected_runs"), [(2.0,), (2.0,)])
    rejects_df = read_current(spark, f"{output_dir}/rejects", "all_sources")
    assert_rows_equal(
        rejects_df.select("page_id", "level", "text"),
        [(3, "page", "503 busy"), (5, "record", "{}")],
    )


def test_strict_ingestion_fails_before_writing(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data", landed_pages=[page(7, "vegas_lines", "[{}]")]
    )
    with pytest.raises(
        ingest.RejectedInputError, match="Page 7, record 1 of vegas_lines: no team"
    ):
        ingest.ingest_all_sources(spark, data_dir, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()
    with pytest.raises(ingest.RejectedInputError):
        ingest.ingest_rejects_report(spark, data_dir, strict=True)


def test_rejects_report_lists_all_rejected_input_with_reasons(spark):
    report_df = ingest.ingest_rejects_report(spark, sample_dir("sf0.01"))
    assert_matches_sql(
        report_df.drop("reason"), sample_dir("sf0.01"), ingest_sql.REFUSED_INPUT
    )
    assert {
        level
        for level, reason in to_tuples(report_df.select("level", "reason"))
        if reason
    } == {"table", "page", "record"}
    assert report_df.filter("coalesce(reason, '') = ''").isEmpty()


def test_always_roofed_teams_are_configurable(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        landed_pages=[page(1, "weather_today", forecast_block("Alpha", "7:05 EDT"))],
    )
    assert_rows_equal(
        ingest.ingest_forecast(spark, data_dir, always_roofed=["Alpha"]).select(
            "w_condition"
        ),
        [("Roof",)],
    )


def test_interrupted_load_exposes_only_committed_tables_and_resumes(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    history = PageHistory(spark, str(tmp_path))
    pages_df = read_pages(spark, data_dir)

    def interrupt_load(table: str):
        raise InterruptedError(table)

    with pytest.raises(InterruptedError):
        history.load_new(pages_df, on_stored=interrupt_load)
    committed_tables = {
        name for (name,) in to_tuples(history.pages().select("table_name"))
    }
    assert 0 < len(committed_tables) < 20
    assert {
        name for (name,) in to_tuples(history.rejects().select("table_name"))
    } <= committed_tables
    assert {row[0] for row in to_tuples(summarise_history(history))} <= committed_tables

    assert committed_tables.isdisjoint(history.load_new(pages_df))
    assert history.load_new(pages_df) == []
    expected_sql = f"""
        SELECT table_name, run_date, count(DISTINCT page_id), count(*) FROM {ALL_RECORDS}
        WHERE ok AND record_no > 0 GROUP BY ALL
    """
    assert_rows_equal(
        load_page_history(spark, data_dir, str(tmp_path)),
        to_tuples(run_sql(data_dir, expected_sql)),
    )
    expected_rejects = run_sql(
        data_dir, f"SELECT page_id, record_no FROM {ALL_RECORDS} WHERE NOT ok"
    )
    assert_rows_equal(
        history.rejects().select("page_id", "record_no"), to_tuples(expected_rejects)
    )


def test_late_arriving_page_does_not_overwrite_newer_data(spark, tmp_path):
    game = {"guru_id": 1, "game_id": "g"}
    output_dir = str(tmp_path / "out")
    existing_rows = [
        {**game, "dk_points": 1.0},
        {**game, "dk_points": 2.0},
        {"game_id": "g", "dk_points": 3.0},
    ]
    newer = page(
        1,
        "player_games",
        feed_text({**game, "dk_points": 8}, game, {"guru_id": 5}),
        day=18,
    )
    older = page(
        2,
        "player_games",
        feed_text({**game, "dk_points": 5}, {**game, "guru_id": 2, "dk_points": 6}),
        day=17,
    )

    upsert_game_feed(
        spark,
        write_data_dir(
            tmp_path / "a", player_games=existing_rows, landed_pages=[newer]
        ),
        output_dir,
    )
    merged_df = upsert_game_feed(
        spark, write_data_dir(tmp_path / "b", landed_pages=[older]), output_dir
    )
    rejects_df = read_merge_rejects(spark, output_dir, "player_games")
    assert_rows_equal(
        rejects_df.select("record_no", "reason"), [(3, "no guru_id or game_id")]
    )
    assert_rows_equal(
        merged_df.select("guru_id", "dk_points", "action", "source_page_id"),
        [(1, None, "kept", 1), (2, 6.0, "inserted", 2), (None, 3.0, "kept", None)],
    )


def test_game_log_merge_replaces_all_rows_per_player_day_and_is_idempotent(
    spark, tmp_path
):
    key = {"fg_id": "1", "game_date": "2018-06-14"}
    output_dir = str(tmp_path / "out")
    data_dir = write_data_dir(
        tmp_path / "data",
        fg_batters_daily=[
            {"fg_id": "1", "game_date": "2018-6-14", "hr": 9},
            {"fg_id": "1", "hr": 4, "k_perc": "5 %"},
        ],
        landed_pages=[
            page(
                1,
                "fg_batters_daily",
                export_text("fg_batters_daily", {**key, "hr": 1}, {**key, "hr": 1}),
                day=17,
            ),
            page(
                2,
                "fg_batters_daily",
                export_text("fg_batters_daily", {**key, "hr": 2}, {"fg_id": "1"}),
                day=16,
            ),
        ],
    )
    for _ in range(2):
        assert_rows_equal(
            merge_game_logs(spark, data_dir, output_dir).select("hr", "source_page_id"),
            [(1, 1), (1, 1), (4, None)],
        )
    stored_df = merged_table(spark, output_dir, "fg_batters_daily").read()
    assert dict(stored_df.dtypes[: len(BATTER_LOG_SCHEMA)]) == BATTER_LOG_SCHEMA
    assert_rows_equal(stored_df.filter("hr = 4").select("k_perc"), [(5.0,)])


def test_incremental_merge_reads_only_new_pages_rewrites_only_affected_files_and_is_atomic(
    spark, tmp_path, monkeypatch
):
    game = {"guru_id": 1, "game_id": "g"}
    output_dir = str(tmp_path / "out")
    existing_rows = [
        {"guru_id": guru_id, "game_id": "old", "game_date": 20180501}
        for guru_id in (1, 2)
    ]
    first_page = page(1, "player_games", feed_text({**game, "game_date": 20180615}, {}))
    upsert_game_feed(
        spark,
        write_data_dir(
            tmp_path / "a", player_games=existing_rows, landed_pages=[first_page]
        ),
        output_dir,
    )
    table = merged_table(spark, output_dir, "player_games")
    old_game_df = make_df(spark, "game_id string, game_date date", ("old", None))
    rows_before = to_tuples(table.read())
    old_files = set(table.files_holding(old_game_df, ["game_id"]))

    # Page 1 has a different body here, so reprocessing it would change the result.
    pages = [
        page(1, "player_games", feed_text({"guru_id": 9, "game_id": "unread"})),
        page(2, "player_games", feed_text({**game, "game_date": 20180401}, {}), day=17),
    ]
    data_dir = write_data_dir(tmp_path / "b", landed_pages=pages)
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(workspace, "publish_text", Mock(side_effect=InterruptedError))
        upsert_game_feed(spark, data_dir, output_dir)
    assert_rows_equal(table.read(), rows_before)

    merged_df = upsert_game_feed(spark, data_dir, output_dir).select(
        "guru_id", "game_date", "action"
    )
    assert_rows_equal(
        merged_df,
        [
            (1, date(2018, 4, 1), "updated"),
            *[(guru_id, date(2018, 5, 1), "kept") for guru_id in (1, 2)],
        ],
    )
    assert old_files and old_files < set(table.files())
    assert_rows_equal(
        read_merge_rejects(spark, output_dir, "player_games").select(
            "page_id", "record_no"
        ),
        [(1, 2), (2, 2)],
    )


def test_correction_reads_and_rewrites_only_affected_partitions_with_broadcast_disabled(
    spark, tmp_path
):
    def upsert_row(batch_no: int, row: dict) -> None:
        pages = [
            page(10**9 + batch_no, "player_games", feed_text(row), day=20 + batch_no)
        ]
        upsert_game_feed(
            spark,
            write_data_dir(tmp_path / str(batch_no), landed_pages=pages),
            output_dir,
        )

    def get_partitions(files: set[str]) -> set[str]:
        return {Path(file).parent.name.removeprefix("day=") for file in files}

    output_dir = str(tmp_path / "out")
    games = sample_rows("sf0.01", "player_games")
    existing_row = next(
        row
        for row in games
        if row["game_date"] == 20180510 and row["guru_id"] and row["game_id"]
    )
    key = {name: existing_row[name] for name in ("guru_id", "game_id")}
    table = merged_table(spark, output_dir, "player_games")
    with session_settings(spark, NO_BROADCAST_CONF):
        upsert_game_feed(spark, sample_dir("sf0.01"), output_dir)
        files_before = set(table.files())
        # The file holding rows without a valid date spans all games, so it is still scanned for matching keys.
        for file in files_before:
            if "day=2018" in file and "day=2018-05-10" not in file:
                corrupt_file(Path(table.path, "rows", file))
        upsert_row(1, key | {"game_date": 20180510, "dk_points": 99})
        assert (
            get_partitions(files_before ^ (files_after := set(table.files())))
            == {"2018-05-10"}
            and len(files_before) > 40
        )
        upsert_row(2, key | {"game_date": 20180401, "dk_points": 98})
        upsert_row(3, key | {"game_date": 20180402, "dk_points": 97})
    assert get_partitions(changed_files := set(table.files()) - files_after) == {
        "2018-05-10",
        "2018-04-02",
    }
    updated_df = table.read(sorted(changed_files)).filter(
        "guru_id = {guru_id} AND game_id = '{game_id}'".format(**key)
    )
    assert_rows_equal(
        updated_df.select("game_date", "dk_points"), [(date(2018, 4, 2), 97.0)]
    )


def test_rerunning_link_repair_preserves_manual_edits(spark, tmp_path):
    for run_no, links in enumerate(
        [[(1, "wrong", "Al")], [(1, "right", "Al"), (2, "new", "Bo")]]
    ):
        rows = [
            dict(zip(("mlb_id", "fg_id", "dk_name"), link, strict=True))
            for link in links
        ]
        data_dir = write_data_dir(tmp_path / str(run_no), player_link=rows)
        assert_rows_equal(
            repair_player_links(spark, data_dir, str(tmp_path / "out")),
            [(*link, "kept") for link in links],
        )


def test_load_reports_status_of_every_downloaded_file(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    bodies = [
        ("vegas_lines", '[{"team":"ÄB","projected":4},{}]'),
        ("vegas_lines", "503 busy"),
        ("fanduels", "unread"),
    ]
    paths = [landing_dir / "stray.page"]
    for page_id, (table, _) in enumerate(bodies, 1):
        paths.append(
            landing_dir
            / f"table_name={table}/run_date=2018-06-16/{page_id}_20180616T090000.000000_east.page"
        )
    for path, body in zip(
        paths, ["no page", *[body for _, body in bodies]], strict=True
    ):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode("latin-1"))

    odds_partition = ("vegas_lines", date(2018, 6, 16))
    assert_rows_equal(
        load_downloaded_files(spark, str(landing_dir), output_dir, ["vegas_lines"]),
        [
            (1, *odds_partition, "sound", 1, 1, 5, 2),
            (2, *odds_partition, "broken", 0, 0, 0, 0),
            (None, None, None, "stray", 0, 0, 0, 0),
        ],
    )
    rejects_df = read_current(
        spark, f"{output_dir}/rejects", "downloaded_files"
    ).select("level", "path")
    assert_rows_equal(
        rejects_df,
        zip(
            ["file", "record", "page"], [f"file:{path}" for path in paths], strict=False
        ),
    )
    assert_rows_equal(
        ingest.ingest_odds(spark, "unused", output_dir, "csv", str(landing_dir)).select(
            "team"
        ),
        [("ÄB",)],
    )


def test_export_files_overwrite_target_table(spark, tmp_path):
    (tmp_path / "board.csv").write_text(
        export_text("fg_pitchers", {"fg_id": "7", "gb_perc": "41.5 %"})
    )
    load_export_files(
        spark, [str(tmp_path / "board.csv")], "fg_pitchers", str(tmp_path / "out")
    )
    assert_rows_equal(
        read_current(spark, str(tmp_path / "out"), "fg_pitchers").select(
            "fg_id", "gb_perc"
        ),
        [("7", 41.5)],
    )


def test_daily_batch_includes_games_found_only_in_new_pages(spark, tmp_path):
    counts = dict(
        to_tuples(run_daily_batch(spark, sample_dir("sf0.001"), str(tmp_path)))
    )
    train_df, validation_df = read_matrix(spark, f"{tmp_path}/output", LANDING_DATE)
    assert train_df.columns == validation_df.columns == list(MATRIX_COLUMNS)
    assert (train_df.count(), validation_df.count()) == (
        counts["batters_train"],
        counts["batters_valid"],
    )
    assert_rows_equal(validation_df.select("game_date").distinct(), [(LANDING_DATE,)])
    assert train_df.filter("game_date > '2018-06-15'").count() > 0
    assert all(
        validation_df.select(name).distinct().count() > 1
        for name in ("obp_b", "obp_bh", "obp_ph", "barrels_sc")
    )
    assert SOURCES.keys() < counts.keys() and counts["unlinked_players"] > 0


def test_import_normalizes_ids_and_headers_from_external_tools(spark, tmp_path):
    (tmp_path / "player_link.csv").write_text(
        "mlbId,FG_ID,dk_name\n1.0,123.0,Al\n2.0,sa9,\n"
    )
    import_csv_root(spark, str(tmp_path), str(tmp_path / "data"))
    assert_rows_equal(
        read_table(spark, str(tmp_path / "data"), "player_link"),
        [(1, "123", "Al"), (2, "sa9", None)],
    )
