"""Tests for reading multiline CSV files. All test data, including malformed input, is synthetic."""

import csv
import io
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from dugout.sources import csv_files, csv_ranges
from dugout.sources.csv_files import read_csv_table, scan_catalog
from dugout.sources.csv_ranges import align_ranges
from dugout.sources.storage import CSV_OPTIONS, write_snapshot
from tests.support import assert_rows_equal, make_df, session_settings, to_tuples

# Includes values whose lines resemble complete records or the end of a quoted record.
VALUES = [
    "plain",
    "Peña",
    "a, b",
    'say "hi"',
    "two\nlines",
    "\n\n",
    '1,"x",y\n2,"z",w\n',
    '",\n,"',
    " ",
    "#",
]


def csv_text(rows, line_end: str = "\n") -> str:
    def format_field(value: object) -> str:
        return (
            '"{}"'.format(value.replace('"', '""'))
            if set(str(value)) & set('",\r\n')
            else str(value)
        )

    return "".join(",".join(map(format_field, row)) + line_end for row in rows)


def random_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (row_id, *["".join(rng.choices(VALUES, k=rng.randint(1, 3))) for _ in "ab"])
        for row_id in range(count)
    ]


def partition_size_conf(max_bytes: int):
    return {"spark.sql.files.maxPartitionBytes": str(max_bytes)}


def parsed(content: bytes) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(content.decode(), newline="")) if row]


@pytest.fixture
def closed_store(monkeypatch):
    """Simulate a filesystem that only Spark's built-in readers can access."""
    monkeypatch.setattr(csv_files, "tasks_can_open", lambda spark, path: False)


@pytest.fixture(params=["ranges", "blocks"])
def any_store(request):
    if request.param == "blocks":
        request.getfixturevalue("closed_store")


def test_large_file_is_split_across_tasks_and_matches_whole_file_read(
    spark, tmp_path, any_store
):
    rows = [*random_rows(6000), (6000, "long\n" * 20_000, "x" * 70_000)]
    (tmp_path / "notes.csv").write_text(
        csv_text([("id", "a", "b"), *rows]) + "6001,6'2\" tall,last"
    )
    unsplit_df = spark.read.options(**CSV_OPTIONS).csv(
        str(tmp_path), "id bigint, a string, b string", multiLine=True
    )
    with session_settings(spark, partition_size_conf(20_000)):
        df = scan_catalog(spark, str(tmp_path))["notes"]
        partition_sizes = [
            size for _, size in to_tuples(df.groupBy(spark_partition_id()).count())
        ]
    assert_rows_equal(df, to_tuples(unsplit_df))
    assert_rows_equal(df, [*rows, (6001, "6'2\" tall", "last")])
    assert (
        unsplit_df.rdd.getNumPartitions() == 1
        and len(partition_sizes) >= 10
        and max(partition_sizes) < len(rows) / 5
    )


@pytest.mark.parametrize("range_bytes", [1, 7, 40])
def test_ranges_start_on_record_boundaries_regardless_of_quoting(
    spark, tmp_path, range_bytes
):
    rng, contents = random.Random(range_bytes), {}
    for index in range(60):
        content = "".join(
            rng.choices(['"', '"', '""', ",", ',"', "\n", "\n", "\r\n", "a", "é"], k=80)
        ).encode()
        contents[str(tmp_path / f"{index}.csv")] = content
        (tmp_path / f"{index}.csv").write_bytes(content)
    files_df = make_df(
        spark,
        "path string, length bigint",
        *[(path, len(content)) for path, content in contents.items()],
    )

    actual = {path: [] for path in contents}
    for byte_range in (
        align_ranges(files_df, range_bytes, tasks=4).orderBy("start").collect()
    ):
        assert byte_range.has_header == (not actual[byte_range.path])
        actual[byte_range.path] += parsed(
            contents[byte_range.path][byte_range.start : byte_range.stop]
        )
    assert actual == {path: parsed(content) for path, content in contents.items()}


@settings(deadline=None, max_examples=500, derandomize=True)
@given(st.lists(st.sampled_from(['"', '""', ",", "\n", "\r\n", "a", " "]), max_size=40))
def test_record_splitting_matches_sequential_parser(tokens):
    content = "".join(tokens).encode()
    records = csv_ranges._LineBuffer(content, b"\n").records().to_pylist()
    assert [row for (row,) in map(parsed, records)] == parsed(content)


@pytest.mark.parametrize(
    ("line_end", "written", "declared"),
    [
        ("\r\n", "utf-8-sig", "UTF-8"),
        ("\r", "utf-8", "UTF-8"),
        ("\n", "latin-1", "ISO-8859-1"),
    ],
)
def test_reads_other_line_endings_and_encodings(
    spark, tmp_path, any_store, line_end, written, declared
):
    rows = [*random_rows(200), (200, "crlf\r\nkept", "lone\rreturn")]
    (tmp_path / "notes.csv").write_bytes(
        csv_text([("id", "año", "b"), *rows], line_end).encode(written)
    )
    with session_settings(spark, partition_size_conf(1000)):
        df = read_csv_table(spark, str(tmp_path / "notes.csv"), encoding=declared)
        assert df.columns == ["id", "año", "b"] and df.rdd.getNumPartitions() > 5
    assert_rows_equal(df, rows)


def test_snapshots_preserve_dates_and_empty_files_add_no_rows(
    spark, tmp_path, any_store
):
    snapshots = {
        date(2018, 6, 11): [(1, "two\nlines")],
        date(2018, 6, 12): [(2, "plain")],
        date(2018, 6, 13): [],
    }
    for day, rows in snapshots.items():
        write_snapshot(
            make_df(spark, "id bigint, note string", *rows),
            str(tmp_path),
            "notes",
            day,
            "csv",
        )
    with session_settings(spark, partition_size_conf(20)):
        df = scan_catalog(spark, str(tmp_path))["notes"]
    assert_rows_equal(df, [(*row, day) for day in snapshots for row in snapshots[day]])


@pytest.mark.parametrize("note", ["plain", "two\nlines"])
def test_missing_and_duplicate_headers_get_positional_names(
    spark, tmp_path, any_store, note
):
    rows = [(row_id, 0.25, note, 0.5, "x") for row_id in range(2)]
    for row in rows:
        (tmp_path / f"part-{row[0]}.csv").write_text(
            csv_text([("", "avg", "a.b `c`", "AVG", "path"), row])
        )
    df = read_csv_table(spark, str(tmp_path))
    assert df.columns == ["_c0", "avg1", "a.b `c`", "AVG3", "path"]
    assert_rows_equal(df, rows)


def test_catalog_scan_tolerates_blank_file(spark, tmp_path):
    (tmp_path / "blank.csv").write_text("\n")
    (tmp_path / "team_link.csv").write_text(
        ",team_guru,team_park,team_weather\n0,hub,Hub Park,Hub City\n"
    )
    tables = scan_catalog(spark, str(tmp_path))
    assert tables["blank"].columns == [] and tables["blank"].isEmpty()
    assert_rows_equal(tables["team_link"], [("hub", "Hub Park", "Hub City")])


@pytest.mark.parametrize(("name", "note"), [("a", "two\nlines"), ("", "plain")])
def test_mismatched_headers_raise(spark, tmp_path, name, note):
    for index, header in enumerate([(name, "b"), ("b", name)]):
        (tmp_path / f"part-{index}.csv").write_text(csv_text([header, (note, "x")]))
    with pytest.raises(PythonException, match="The header of .* is"):
        read_csv_table(spark, str(tmp_path)).collect()


def test_file_on_spark_only_filesystem_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "notes.csv").write_text(csv_text([("id", "a", "b"), *random_rows(300)]))
    mount_conf = {"fs.viewfs.mounttable.notes.link./data": tmp_path.as_uri()}
    assert not csv_files.tasks_can_open(spark, "http://store.example/notes.csv")
    with session_settings(spark, mount_conf | partition_size_conf(1000)):
        df = read_csv_table(spark, "viewfs://notes/data/notes.csv")
        assert df.groupBy(spark_partition_id()).count().count() > 5
        assert_rows_equal(df, random_rows(300))


def test_single_line_blocks_with_mixed_file_sizes_and_line_endings(
    spark, tmp_path, closed_store, monkeypatch
):
    monkeypatch.setattr(csv_ranges, "_BLOCK_BYTES", 1)
    rows_by_line_end = {
        "\n": random_rows(90),
        "\r": random_rows(80),
        "\r\n": random_rows(70),
        "\n\n": random_rows(2),
    }
    for index, (line_end, rows) in enumerate(rows_by_line_end.items()):
        (partition_dir := tmp_path / f"part={index}").mkdir()
        (partition_dir / "100% [new].csv").write_bytes(
            csv_text([("id", "a", "b"), *rows], line_end).encode()
        )
    with session_settings(spark, partition_size_conf(1000)):
        df = read_csv_table(spark, str(tmp_path))
    assert_rows_equal(
        df,
        [
            (*row, index)
            for index, rows in enumerate(rows_by_line_end.values())
            for row in rows
        ],
    )


@pytest.mark.parametrize(
    ("declared", "written", "line_end"),
    [
        (
            "UTF-16",
            [("\ufeff", "utf-16-le"), ("\ufeff", "utf-16-be"), ("", "utf-16-be")],
            "\r\n",
        ),
        ("UTF-16LE", [("", "utf-16-le")], "\r"),
        ("UTF-32", [("\ufeff", "utf-32-le"), ("", "utf-32-be")], "\n"),
    ],
)
def test_utf16_and_utf32_files_are_split_in_either_byte_order(
    spark, tmp_path, declared, written, line_end
):
    # The quote, comma, CR and LF bytes occur within and across these characters' code units.
    lookalikes = "\u2222\u0a0a\u0100\u0a00\u0d2c\u2200\u010a\U0001f622"
    rows = [
        (row_id, a + lookalikes, lookalikes + b) for row_id, a, b in random_rows(150)
    ]
    for index, (bom, encoding) in enumerate(written):
        text = bom + csv_text([("id", "año", "b"), *rows], line_end)
        (tmp_path / f"part-{index}.csv").write_bytes(text.encode(encoding))
    with session_settings(spark, partition_size_conf(2999)):
        df = read_csv_table(spark, str(tmp_path), encoding=declared)
        assert df.groupBy(spark_partition_id()).count().count() > 2 * len(written)
    assert df.columns == ["id", "año", "b"]
    assert_rows_equal(df, rows * len(written))


def test_utf16_code_units_stay_intact_when_multiline_is_disabled(spark, tmp_path):
    rows = [(1, "Peña"), (2, "\u010a")]
    (tmp_path / "names.csv").write_text(csv_text([("id", "name"), *rows]), "utf-16")
    assert_rows_equal(
        read_csv_table(spark, str(tmp_path), encoding="UTF-16", spans_lines=False), rows
    )


def test_opening_quote_is_recognized_after_bom(spark, tmp_path):
    (tmp_path / "notes.csv").write_text(
        csv_text([("row\nid", "a", "b"), *random_rows(20)]), "utf-8-sig"
    )
    df = read_csv_table(spark, str(tmp_path))
    assert df.columns == ["row\nid", "a", "b"]
    assert_rows_equal(df, random_rows(20))


def test_unsplittable_file_is_read_by_one_task_with_warning(
    spark, tmp_path, closed_store, caplog
):
    (tmp_path / "notes.csv").write_text(
        csv_text([("id", "a", "b"), *random_rows(20)]), "utf-16"
    )
    assert_rows_equal(
        read_csv_table(spark, str(tmp_path), encoding="UTF-16"), random_rows(20)
    )
    assert "is read by one task" in caplog.text
