"""Tests for stable table paths and obsolete file detection. All files left by killed writers are simulated."""

import csv
import shutil
from pathlib import Path
from unittest.mock import Mock

import pyarrow.dataset
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from dugout import workspace
from dugout.operators.ranking import first_per_key
from dugout.plans.merges import read_merge_rejects, merged_table, upsert_game_feed
from dugout.sources import history
from dugout.sources.commits import CommitLog
from dugout.sources.landing import read_pages
from dugout.sources.registry import select_sources
from dugout.sources.retention import find_obsolete_files
from dugout.sources.storage import (
    read_current,
    read_snapshots,
    write_current,
    write_snapshot,
)
from dugout.streaming.sinks import UpsertTable
from tests.pages import feed_text, odds_text
from tests.support import assert_rows_equal, page, write_file, to_tuples, write_data_dir
from tests.test_storage import MONDAY, TUESDAY


def read_raw_csv(path: Path) -> tuple[set[tuple], list[tuple]]:
    """Return the distinct headers and sorted rows of all CSV files under a path, ignoring table versioning."""
    tables = []
    for file in path.rglob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            tables.append(list(map(tuple, csv.reader(csv_file))))
    return {table[0] for table in tables}, sorted(
        row for table in tables for row in table[1:]
    )


def read_all_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def copy_without_obsolete_files(spark, store: Path) -> tuple[Path, dict[str, str]]:
    """Copy a store without its obsolete files. Return the copy's path and the exclusion reasons keyed by relative path."""
    contents = read_all_files(store)
    obsolete = find_obsolete_files(spark, str(store)).collect()
    reasons = {Path(row.path.removeprefix("file:")): row.reason for row in obsolete}
    assert read_all_files(store) == contents and sum(
        row.size for row in obsolete
    ) == sum(len(contents[path]) for path in reasons)
    cleaned_store = store.with_name("cleared")
    for path in contents.keys() - reasons.keys():
        (cleaned_store / path.relative_to(store)).parent.mkdir(
            parents=True, exist_ok=True
        )
        shutil.copy(path, cleaned_store / path.relative_to(store))
    assert find_obsolete_files(spark, str(cleaned_store)).isEmpty()
    return cleaned_store, {
        str(path.relative_to(store)): reason for path, reason in reasons.items()
    }


def summarize_reasons_by_folder(
    reasons: dict[str, str], depth: int
) -> set[tuple[str, str]]:
    return {
        ("/".join(path.split("/")[:depth]), reason) for path, reason in reasons.items()
    }


def test_direct_read_ignores_versions_and_pointer_resolves_to_current_version(
    spark, tmp_path
):
    for num_rows in (3, 2):
        write_current(spark.range(num_rows), str(tmp_path), "ids")
        write_snapshot(spark.range(num_rows), str(tmp_path), "days", MONDAY)
    for table, folder in [
        ("ids", tmp_path / "ids"),
        ("days", tmp_path / f"days/run_date={MONDAY}"),
    ]:
        assert spark.read.schema("id bigint").parquet(str(tmp_path / table)).isEmpty()
        assert pyarrow.dataset.dataset(tmp_path / table).files == []
        assert (
            len(pq.read_table(folder / (folder / "_CURRENT").read_text().strip())) == 2
        )


def test_superseded_and_failed_versions_are_obsolete_but_unknown_files_are_retained(
    spark, tmp_path
):
    store = tmp_path / "my store"
    for num_rows in (1, 2):
        write_current(spark.range(num_rows), str(store), "ids")
        write_snapshot(
            spark.range(num_rows), str(store / "deep/down"), "days", TUESDAY, "csv"
        )
    write_snapshot(spark.range(1), str(store / "deep/down"), "days", MONDAY, "csv")
    orphan_files = [
        "ids/_versions/3/_temporary/0/part-0.parquet",
        "never/_versions/1/part-0.csv",
        f"_draft-{'0' * 32}",
    ]
    for path in [
        *orphan_files,
        "README.txt",
        "progress/offsets/0",
        "photos/manifests/1.json",
        "photos/manifests/2.json",
    ]:
        write_file(store / path, "{}")

    cleaned_store, reasons = copy_without_obsolete_files(spark, store)
    assert {path for path in reasons if reasons[path] == "unfinished"} == set(
        orphan_files
    )
    superseded = {
        path.rpartition("/")[0] for path in reasons if reasons[path] == "superseded"
    }
    assert superseded == {
        "ids/_versions/1",
        f"deep/down/days/run_date={TUESDAY}/_versions/1",
    }
    assert_rows_equal(read_current(spark, str(cleaned_store), "ids"), [(0,), (1,)])
    snapshots = read_snapshots(
        spark, str(cleaned_store / "deep/down"), "days", {"id": "bigint"}, "csv"
    )
    assert_rows_equal(snapshots, [(0, MONDAY), (0, TUESDAY), (1, TUESDAY)])


def test_merged_table_retains_oldest_live_files_and_accepts_upserts_after_cleanup(
    spark, tmp_path, monkeypatch
):
    def run_upsert(root: Path, num_pages: int) -> list[tuple]:
        landed = [
            page(n, "player_games", feed_text(games[1] | {"pa": n}, {}), day=15 + n)
            for n in range(num_pages)
        ]
        data_dir = write_data_dir(
            tmp_path / str(num_pages), player_games=games, landed_pages=landed
        )
        return sorted(
            to_tuples(
                upsert_game_feed(spark, data_dir, str(root)).select(
                    "game_id", "pa", "action"
                )
            )
        )

    store = tmp_path / "store"
    games = [
        {"guru_id": 1, "game_id": f"game {day}", "game_date": 20180500 + day, "pa": 9}
        for day in (1, 2)
    ]
    run_upsert(store, 1)
    run_upsert(store, 2)
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(workspace, "publish_text", Mock(side_effect=InterruptedError))
        run_upsert(store, 3)

    cleaned_store, reasons = copy_without_obsolete_files(spark, store)
    assert {
        (path, reason)
        for path, reason in summarize_reasons_by_folder(reasons, 3)
        if not path.endswith(".crc")
    } == {
        ("player_games/manifests/0.json", "superseded"),
        ("player_games/rows/commit=0", "superseded"),
        *[
            (f"player_games/{name}/commit=2", "unfinished")
            for name in ("rows", "pages", "rejects")
        ],
    }
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in (cleaned_store / "player_games/rows").rglob("*.parquet")
        )
        == 2
    )
    assert (
        merged_table(spark, str(cleaned_store), "player_games")
        .files()[0]
        .startswith("commit=0/")
    )
    assert run_upsert(cleaned_store, 3) == [
        ("game 1", 9, "kept"),
        ("game 2", 2, "updated"),
    ]
    assert_rows_equal(
        read_merge_rejects(spark, str(cleaned_store), "player_games").select("page_id"),
        [(0,), (1,), (2,)],
    )


def test_history_retains_all_commits_and_marks_failed_load_files_obsolete(
    spark, tmp_path, monkeypatch
):
    def load_history(root: Path, num_pages: int) -> history.PageHistory:
        landed = [
            page(page_id, "vegas_lines", odds_text(page_id))
            for page_id in range(num_pages)
        ]
        page_history = history.PageHistory(
            spark, str(root), select_sources("vegas_lines")
        )
        page_history.load_new(
            read_pages(
                spark, write_data_dir(tmp_path / str(num_pages), landed_pages=landed)
            )
        )
        return page_history

    load_history(tmp_path / "store", 1)
    load_history(tmp_path / "store", 2)
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(history, "stored_rows", Mock(side_effect=InterruptedError))
        load_history(tmp_path / "store", 3)
    cleaned_store, reasons = copy_without_obsolete_files(spark, tmp_path / "store")
    assert summarize_reasons_by_folder(reasons, 2) == {
        ("ledger/commit=2", "unfinished"),
        ("rejects/commit=2", "unfinished"),
    }
    assert_rows_equal(
        load_history(cleaned_store, 3).tables()["vegas_lines"].select("projected_runs"),
        [(0.0,), (1.0,), (2.0,)],
    )


def test_stream_commits_are_obsolete_once_a_later_full_snapshot_cannot_be_replayed(
    spark, tmp_path
):
    def open_table(root: Path) -> UpsertTable:
        def get_latest_records(df):
            return first_per_key(df, ["id"], [desc("commit")]).drop("commit")

        return UpsertTable(
            CommitLog(spark, str(root / "totals")),
            "id bigint",
            get_latest_records,
            full_every=2,
        )

    for batch_id in range(5):
        open_table(tmp_path / "store").upsert(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    cleaned_store, reasons = copy_without_obsolete_files(spark, tmp_path / "store")
    assert summarize_reasons_by_folder(reasons, 2) == {
        ("totals/commit=0", "superseded"),
        ("totals/commit=1", "superseded"),
    }
    assert (
        open_table(cleaned_store).read().count(),
        open_table(cleaned_store).read(before=4).count(),
    ) == (5, 4)
