"""Tests for reading and writing WARC archives. All pages and archives are synthetic."""

import gzip
import io
import json
import zipfile
from base64 import b32encode
from collections import defaultdict
from hashlib import sha1, sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from dugout.llm import queries, warc_writer
from dugout.llm.warc_reader import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from dugout.llm.warc_records import GZIP_WBITS, parse_record
from dugout.llm.warc_writer import write_archives
from dugout.llm.zip_directory import inflate, list_members, stream_member
from tests.llm.corpora import LONG_TEXT, nulls_last, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, sample_dir, sample_rows, to_tuples

COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
WARC_LIKE_PAYLOAD = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06"
PAGES = [
    (1, "http://www.a.example/x?y#z", WARC_LIKE_PAYLOAD),
    (2, "http://b.example/ü b\r\nPage-ID: 99", WARC_LIKE_PAYLOAD),
    (None, "http://c.example", WARC_LIKE_PAYLOAD),
    (3, None, None),
    (4, "", ""),
    (5, "http://d.example", "<p>twice</p>"),
    (5, "http://d.example", "<p>twice</p>"),
    (5, "http://d.example", "<p>same id</p>"),
    (7, "!important", "<p>odd hosts</p>"),
    (8, "http://a.example.!/x", "<p>odd hosts</p>"),
    *[(9, "http://e.example", "<p>again</p>")] * 6,
    (-6, "http://long.example", LONG_TEXT),
    *[(100 + i, f"http://hot.example/{i}", "<p>not found</p>") for i in range(30)],
]


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", *rows)
    )


def brute_force(rows, min_bytes: int = 0) -> list[tuple]:
    ids_by_payload, result = defaultdict(list), []
    for page_id, _, html in sorted(
        rows, key=lambda row: nulls_last(row[0] and -row[0])
    ):
        ids_by_payload[(html or "").encode()].append(page_id)
    for payload, ids in ids_by_payload.items():
        for position, page_id in enumerate(ids):
            type_and_ref = (
                ("revisit", ids[0])
                if position and len(payload) >= min_bytes
                else ("response", None)
            )
            result.append(
                (
                    page_id,
                    len(payload),
                    b32encode(sha1(payload).digest()).decode(),
                    *type_and_ref,
                )
            )
    return result


def make_zip(members: dict[str, tuple[bytes, int]], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, (content, method) in members.items():
            package.writestr(name, content, method)
    return buffer.getvalue()


@pytest.mark.parametrize("min_bytes", [0, 13])
def test_round_trip(spark, tmp_path, monkeypatch, min_bytes):
    monkeypatch.setattr(warc_writer, "_RECORDS_PER_PACKAGE", 7)
    monkeypatch.setattr(warc_writer, "_REPEATS_AT_ONCE", 2)
    output_dir = tmp_path / "my archives"
    write_archives(pages(spark, PAGES), str(output_dir), min_bytes)
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert (
                package.testzip() is None
                and len(package.read("indexes/index.cdxj").splitlines()) <= 7
            )
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\nWARC-Type: re"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{sha256(package.read(resource['path'])).hexdigest()}"
                )

    (output_dir / "left-by-a-lost-task.wacz").write_bytes(b"unfinished")
    index_df = read_index(list_packages(spark, str(output_dir)))
    assert_rows_equal(
        resolve_revisits(read_records(index_df)).select(*COLUMNS),
        brute_force(PAGES, min_bytes),
    )
    single_page_df = read_records(index_df.filter("url = 'http://long.example'"))
    assert to_tuples(single_page_df.select("page_id", "payload")) == [
        (-6, LONG_TEXT.encode())
    ]


@pytest.mark.parametrize("zip64_from", [0, 500, 2**31])
def test_zip_directory_matches_standard_library(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "large": (b"x" * 3_000_000, zipfile.ZIP_STORED),
        "déjà/vu": (LONG_TEXT.encode(), zipfile.ZIP_DEFLATED),
        "empty": (b"", zipfile.ZIP_STORED),
    }
    data = make_zip(
        members, comment=b"PK\x05\x06" + b" is only a comment here " * 3 + b"PK\x05\x06"
    )
    assert (b"PK\x06\x06" in data) == (zip64_from < 2**31)
    file = pa.BufferReader(data)
    assert {
        m.name: (b"".join(stream_member(file, m)), m.method) for m in list_members(file)
    } == members
    assert list_members(pa.BufferReader(make_zip({}))) == []
    with pytest.raises(ValueError, match="cut short"):
        list_members(pa.BufferReader(data[:-200]))


def test_corrupt_index_raises_instead_of_silently_dropping_records():
    index = b'a)/ 2020 {"offset": 0}\nb)/ 2020 {"offset": 9}\n'
    # Simulate corruption: changing one byte turns the second entry into a comment.
    file = pa.BufferReader(
        make_zip({"index.cdxj": (index, zipfile.ZIP_STORED)}).replace(
            b"\nb)/", b"\n!)/"
        )
    )
    with pytest.raises(ValueError, match="checksum"):
        list(stream_member(file, *list_members(file)))


@pytest.mark.parametrize("step", [1, 1000, 10**6])
def test_inflate_yields_bounded_chunks_and_rejects_truncated_streams(step):
    contents = [b"x" * 2**22, b"", b"y" * 3_000_000, b"last"]
    data = b"".join(map(gzip.compress, contents))
    chunks = list(
        inflate(
            (data[start : start + step] for start in range(0, len(data), step)),
            GZIP_WBITS,
        )
    )
    assert b"".join(chunks) == b"".join(contents) and max(map(len, chunks)) <= 2**20
    with pytest.raises(ValueError, match="cut short"):
        list(inflate([data[:-3]], GZIP_WBITS))


def test_reads_third_party_package(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 0)
    plain_record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:a\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    orphan_revisit = gzip.compress(
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <x>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )

    def make_entry(name: str, offset: int, record: bytes) -> bytes:
        return f'a)/ 2020 {{"filename": "{name}", "offset": "{offset}", "length": "{len(record)}"}}'.encode()

    members = {
        "indexes/a.cdx.gz": (
            gzip.compress(b"!meta 0 {}\n")
            + gzip.compress(make_entry("a.warc", 5, plain_record)),
            0,
        ),
        "indexes/b.cdxj": (
            make_entry("b.warc.gz", 0, orphan_revisit),
            zipfile.ZIP_DEFLATED,
        ),
        "archive/a.warc": (b"other" + plain_record, zipfile.ZIP_STORED),
        "archive/b.warc.gz": (orphan_revisit, zipfile.ZIP_STORED),
    }
    (tmp_path / "good.wacz").write_bytes(make_zip(members))
    (tmp_path / "bare.wacz").write_bytes(
        make_zip({"archive/a.warc": members["archive/a.warc"]})
    )
    valid_df, no_index_df = (
        make_df(spark, "path string", (str(tmp_path / name),))
        for name in ("good.wacz", "bare.wacz")
    )
    actual_df = resolve_revisits(read_records(read_index(valid_df))).select(
        "record_type", "url", "payload_bytes"
    )
    assert_rows_equal(actual_df, [("resource", "urn:a", 2), ("revisit", None, None)])
    with pytest.raises(PythonException, match="has no index"):
        read_index(no_index_df).collect()


@pytest.mark.parametrize(
    "data", [b"<html>", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"]
)
def test_corrupt_record_raises(data):
    with pytest.raises(ValueError, match="not a WARC record|cut short"):
        parse_record(data)


def test_empty_table(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "none"))
    assert resolve_revisits(
        read_records(read_index(list_packages(spark, str(tmp_path / "none"))))
    ).isEmpty()


def test_query_matches_brute_force(spark):
    rows = [
        (row["page_id"], row["url"], row["html"])
        for row in sample_rows("sf0.01", "pages")
    ]
    assert_rows_equal(
        queries.archived_pages(spark, sample_dir("sf0.01")), brute_force(rows)
    )


def test_arbitrary_urls_produce_one_row_each(spark, tmp_path):
    @settings(max_examples=300, derandomize=True)
    @given(st.text())
    def generate_urls(url):
        urls.append(url)

    urls = [
        "".join(parts)
        for parts in product(["", "http://", "www.", *"!.a/#? \n\x85\u2028{"], repeat=3)
    ]
    generate_urls()
    rows = [(page_id, url, str(page_id % 7)) for page_id, url in enumerate(urls)]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert_rows_equal(queries.archived_pages(spark, str(tmp_path)), brute_force(rows))


def test_package_with_missing_index_entries_raises(spark, tmp_path):
    write_archives(pages(spark, PAGES[:1]), str(tmp_path / "archives"))
    packages_df = list_packages(spark, str(tmp_path / "archives")).selectExpr(
        "path", "records + 1 AS records"
    )
    with pytest.raises(
        PythonException, match="written with 2 records, but its index has 1"
    ):
        read_index(packages_df).collect()
