import math
import re
import threading
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from dugout import workspace
from dugout.layouts import LANDED_PAGES_SCHEMA, to_ddl
from dugout.plans.archive import fingerprint_pages, profile_csv_root
from dugout.sources.commits import CommitLog
from dugout.sources.csv_files import ingest_csv_export, read_csv_table, scan_catalog
from dugout.sources.landing import (
    decode_pages,
    landing_path,
    read_landing_folder,
    find_unrecognized_files,
)
from dugout.sources.storage import (
    read_current,
    read_snapshot,
    read_snapshots,
    write_current,
    write_snapshot,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    page,
    plan_of,
    write_file,
    session_settings,
    to_tuples,
)

MONDAY = date(2018, 6, 11)
TUESDAY = date(2018, 6, 12)
EDGE_CASE_TEXTS = [
    ' "Al", Jr. ',
    "two\nlines",
    "crlf\r\nlines",
    "lone\rreturn",
    "Peña \\",
    "#1",
    "\ttab",
    " ",
]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_current_table_is_overwritten_and_round_trips(spark, tmp_path, file_format):
    rows = [(text, 1e-7, 2**62 + 1, MONDAY) for text in EDGE_CASE_TEXTS] + [
        (None, None, None, None)
    ]
    df = make_df(spark, "name string, rate double, id bigint, day date", *rows)
    write_current(df.union(df), str(tmp_path), "players", file_format)
    assert_rows_equal(
        write_current(df.coalesce(1), str(tmp_path), "players", file_format), rows
    )
    assert_rows_equal(
        read_current(spark, str(tmp_path), "players", file_format=file_format), rows
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_rerun_overwrites_only_its_date_partition_even_with_empty_input(
    spark, tmp_path, file_format
):
    root, schema = str(tmp_path), {"id": "bigint"}
    for run_date, num_rows in [(MONDAY, 2), (TUESDAY, 3), (TUESDAY, 1)]:
        write_snapshot(spark.range(num_rows), root, "ids", run_date, file_format)
    assert_rows_equal(
        read_snapshots(spark, root, "ids", schema, file_format),
        [(0, MONDAY), (1, MONDAY), (0, TUESDAY)],
    )
    write_snapshot(spark.range(0), root, "ids", MONDAY, file_format)
    assert_rows_equal(
        read_snapshot(spark, root, "ids", MONDAY, schema, file_format), []
    )
    assert_rows_equal(
        read_snapshots(spark, root, "ids", schema, file_format), [(0, TUESDAY)]
    )


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_table_name_validation_prevents_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="Not a table name"):
        write_current(spark.range(1), str(tmp_path / "a" / "root"), name)


def test_reading_missing_snapshot_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, str(tmp_path), "ids", MONDAY)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_failed_write_preserves_existing_rows_and_needs_no_cleanup(
    spark, tmp_path, file_format
):
    root, schema = str(tmp_path), {"id": "bigint"}
    failing_df = spark.range(50).selectExpr(
        "if(id < 49, id, raise_error('stopped')) AS id"
    )
    write_current(spark.range(1), root, "ids", file_format)
    write_snapshot(spark.range(1), root, "days", MONDAY, file_format)
    for name in ("ids", "never"):
        with pytest.raises(PySparkException):
            write_current(failing_df, root, name, file_format)
    for run_date in (MONDAY, TUESDAY):
        with pytest.raises(PySparkException):
            write_snapshot(failing_df, root, "days", run_date, file_format)
    # Simulate uncommitted files left by killed writers.
    for table in ("ids", "never", f"days/run_date={TUESDAY}"):
        write_file(
            tmp_path / table / "_versions/9" / f"part-0.{file_format}", "id\n7\n"
        )

    assert_rows_equal(read_current(spark, root, "ids", schema, file_format), [(0,)])
    assert_rows_equal(
        read_snapshots(spark, root, "days", schema, file_format), [(0, MONDAY)]
    )
    with pytest.raises(FileNotFoundError):
        read_current(spark, root, "never")
    write_current(spark.range(5, 6), root, "ids", file_format)
    assert_rows_equal(read_current(spark, root, "ids", schema, file_format), [(5,)])
    if file_format == "csv":
        rows_by_table = {
            name: to_tuples(table) for name, table in scan_catalog(spark, root).items()
        }
        assert rows_by_table == {"ids": [(5,)], "days": [(0, MONDAY)]}


def test_failed_commit_is_invisible_to_readers_and_can_be_retried(spark, tmp_path):
    commits = CommitLog(spark, str(tmp_path))
    assert commits.numbers() == [] and commits.write(spark.range(1), 0)
    with pytest.raises(PySparkException):
        commits.write(
            spark.range(50).selectExpr("if(id < 49, id, raise_error('stopped')) AS id"),
            1,
        )
    # Simulate a truncated Parquet file left by a killed writer.
    write_file(tmp_path / "commit=1" / "_versions/1" / "part-0.parquet", "PAR1")
    assert_rows_equal(commits.read(), [(0, 0)])
    assert commits.write(spark.range(5, 6), 1)
    assert not commits.write(spark.range(9), 1)
    assert_rows_equal(commits.read(), [(0, 0), (5, 1)])


def test_catalog_discovers_files_and_directories_and_excludes_outputs(spark, tmp_path):
    root = tmp_path / "output" / "my root"
    links = make_df(
        spark,
        "mlb_id bigint, fg_id string, dk_name string",
        *[(1, "007", text) for text in EDGE_CASE_TEXTS],
    )
    write_current(links, str(root / "data"), "player_link", "csv")
    write_file(
        root / "data" / "output_notes" / "extra.csv",
        "fg_id,n,rate,code,ok\r\n123.0,1,N/A,01,true\r\n,null,-2.5,2,\r\n",
    )
    write_file(root / "data" / "notes.csv.txt", "no table")
    write_file(root / "output" / "old" / "old.csv", "a\n1\n")

    tables = scan_catalog(spark, str(root))
    assert tables.keys() == {"player_link", "extra"}
    assert_rows_equal(tables["player_link"], to_tuples(links))
    assert [dtype for _, dtype in tables["extra"].dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
        "boolean",
    ]
    assert_rows_equal(
        tables["extra"], [("123", 1, None, "01", True), (None, None, -2.5, "2", None)]
    )
    assert scan_catalog(spark, str(root), exclude=()).keys() == {
        "player_link",
        "extra",
        "old",
    }


def test_catalog_profile_respects_encoding_and_counts_missing_values(spark, tmp_path):
    write_file(
        tmp_path / "team_link.csv",
        "team_weather,team_guru,team_park\nÑandú,N/A,\nNaN,ab,null\n".encode("latin-1"),
    )
    assert_rows_equal(
        profile_csv_root(spark, str(tmp_path), encoding="ISO-8859-1").drop(
            "table_name"
        ),
        [
            ("team_guru", 1, 2, 1, 2),
            ("team_park", 2, 2, 2, 0),
            ("team_weather", 3, 2, 1, 5),
        ],
    )


def test_catalog_rejects_duplicate_table_names_and_missing_columns(spark, tmp_path):
    write_file(tmp_path / "a" / "team_link.csv", "team_guru\nx\n")
    with pytest.raises(ValueError, match="lacks the columns team_park, team_weather"):
        scan_catalog(spark, str(tmp_path))
    write_file(tmp_path / "b" / "team_link" / "part-0.csv", "team_guru\nx\n")
    with pytest.raises(ValueError, match="More than one table .* team_link"):
        scan_catalog(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("last", "spans_lines"), [('"a, ""b"""', False), ('"two\nlines"', True)]
)
def test_large_csv_is_split_and_uses_arrow_only_for_multiline_values(
    spark, tmp_path, last, spans_lines
):
    path = write_file(
        tmp_path / "names.csv", "id,name\n" + "1,plain\n" * 5000 + f"2,{last}\n"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        table = read_csv_table(spark, path)
        assert table.rdd.getNumPartitions() > 1 and table.count() == 5001
        assert ("MapInArrow" in plan_of(table)) == spans_lines
        assert_rows_equal(
            table.filter("id = 2").select("name"), [(last[1:-1].replace('""', '"'),)]
        )


def test_csv_export_columns_are_mapped_by_position(spark, tmp_path):
    path = write_file(
        tmp_path / "board.csv",
        '"Name","AVG","AVG"\n"Al ""Ace""","12.5 %",-3\nN/A,Infinity,\n',
    )
    schema = {"name": "string", "rate": "double", "hits": "bigint"}
    assert_rows_equal(
        ingest_csv_export(spark, path, schema),
        [('Al "Ace"', 12.5, -3), (None, None, None)],
    )
    with pytest.raises(ValueError, match="Expected 1 columns"):
        ingest_csv_export(spark, path, {"name": "string"})


def test_pages_round_trip_through_landing_folder(spark, tmp_path):
    all_bytes_text = bytes(range(256)).decode("latin-1")
    rows = [
        page(1, "fg_batters", all_bytes_text),
        page(-2, "_odd/name=1", "Ã©\r\n", division="north_east / 50%*"),
    ]
    landed = make_df(
        spark, to_ddl(LANDED_PAGES_SCHEMA), *[tuple(row.values()) for row in rows]
    )
    for path, body in to_tuples(landed.select(landing_path(), "body")):
        write_file(tmp_path / path, body)
    partition = "table_name=fg_batters/run_date=2018-06-16"
    invalid_paths = [
        "readme.txt",
        "stray.page",
        f"{partition}/x.page",
        f"{partition}/3_20180631T090000.000000_east.page",
    ]
    invalid_paths += [
        f"old/{partition}/4_20180616T090000.000000_east.page",
        f"{partition[:-2]}31/5_20180616T090000.000000_east.page",
    ]
    for path in invalid_paths:
        write_file(tmp_path / path, "no page")
    unrecognized = find_unrecognized_files(spark, str(tmp_path), ["fg_batters"]).filter(
        "path NOT LIKE '%odd%'"
    )
    assert_rows_equal(
        unrecognized, [(f"file:{tmp_path / path}",) for path in invalid_paths]
    )

    pages = read_landing_folder(spark, str(tmp_path))
    assert_rows_equal(pages, to_tuples(decode_pages(landed)))
    assert_rows_equal(
        fingerprint_pages(pages).select("chars", "non_ascii"), [(256, 128), (4, 2)]
    )
    assert re.search(
        r"PartitionFilters: \[\w", plan_of(pages.filter("table_name = 'fg_batters'"))
    )
    utf8_pages = read_landing_folder(spark, str(tmp_path), "UTF-8").filter(
        "page_id = -2"
    )
    assert_rows_equal(utf8_pages.select("text"), [("é\r\n",)])


def test_intermediate_tables_are_staged_in_checkpoint_dir(spark):
    staged = workspace.stage(make_df(spark, "a double", (math.pi,)))
    assert all(
        workspace.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in staged.inputFiles()
    )
    assert_rows_equal(staged, [(math.pi,)])


def test_staged_table_is_deleted_on_context_exit(spark):
    with workspace.staged(spark.range(1)) as table:
        files = table.inputFiles()
        assert_rows_equal(table, [(0,)])
    assert files and not any(workspace.exists(spark, path) for path in files)


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)


def test_failed_action_cancels_pending_actions(spark):
    started, never_set = [], threading.Event()

    def slow_action():
        started.append(True)
        never_set.wait(0.5)

    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, [lambda: 1 / 0, *[slow_action] * 40])
    assert len(started) < 8


def test_landing_files_are_listed_and_read_on_executors(spark, tmp_path):
    for page_id in range(40):
        write_file(
            tmp_path
            / f"table_name=odds/run_date=2018-06-16/{page_id}_20180616T090000.000000_east.page",
            "x" * page_id,
        )
    pages = read_landing_folder(spark, str(tmp_path))
    assert not any(file.endswith(".page") for file in pages.inputFiles())
    assert_rows_equal(
        pages.select("page_id", "text"),
        [(page_id, "x" * page_id) for page_id in range(1, 40)],
    )
