"""Tests for parsing the six page formats. All pages, including malformed ones, are synthetic."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dugout.layouts import FORECAST_SCHEMA, LANDED_PAGES_SCHEMA, ODDS_SCHEMA, to_ddl
from dugout.sources.formats import (
    FooterFeed,
    ForecastPage,
    OddsPage,
    QuotedCsv,
    SalaryPage,
    ScriptJson,
)
from dugout.sources.landing import decode_pages
from dugout.sources.records import (
    parse_pages,
    read_records,
    rejects,
    cast_valid_records,
)
from dugout.sources.registry import SOURCES, Source, select_sources
from tests.pages import forecast_block
from tests.support import make_df, page, to_tuples

TODAY = date(2018, 6, 16)


def make_pages(spark, *bodies):
    rows = [
        tuple(page(page_id, "table", body).values())
        for page_id, body in enumerate(bodies)
    ]
    return decode_pages(make_df(spark, to_ddl(LANDED_PAGES_SCHEMA), *rows))


def parse(spark, page_format, schema, *bodies) -> tuple[dict, list]:
    """Return valid rows keyed by (page_id, record_no) and the sorted keys of rejects. Record 0 is the page itself."""
    source = Source(page_format, schema)
    records_df = read_records(make_pages(spark, *bodies), {"table": source})
    rows = to_tuples(
        cast_valid_records(records_df, source).select("page_id", "record_no", *schema)
    )
    return {row[:2]: row[2:] for row in rows}, sorted(
        to_tuples(rejects(records_df).select("page_id", "record_no"))
    )


def test_quoted_csv(spark):
    schema = {"name": "string", "rate": "double", "day": "date"}
    lines = [
        '"Any","Header","Any"',
        '"Al ""Ace"", Jr. ",-1.5 %,2018-6-3',
        " \t",
        "N/A,1.2.3,2018-02-30",
        'stray"quote,1,',
        '"unclosed,1,',
        '"closed"early,1,',
        "short,1",
        "long,1,,",
        '"",,""',
    ]
    rows, rejected = parse(
        spark,
        QuotedCsv(),
        schema,
        "\r\n".join(lines),
        "a,b\n1,2,3",
        None,
        "",
        " \n",
        "a,b,c",
    )
    assert rows == {
        (0, 1): ('Al "Ace", Jr. ', -1.5, date(2018, 6, 3)),
        (0, 2): (None,) * 3,
        (0, 8): (None,) * 3,
    }
    assert rejected == [
        (0, 3),
        (0, 4),
        (0, 5),
        (0, 6),
        (0, 7),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.text('a", \\é\x85', max_size=6)] * 3), min_size=1, max_size=40
    ),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_quoted_csv_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("a", "b", "c"), *records])
    rows, rejected = parse(
        spark, QuotedCsv(), dict.fromkeys("abc", "string"), buffer.getvalue()
    )
    assert rows == {
        (0, record_no): tuple(value or None for value in row)
        for record_no, row in enumerate(records, 1)
    }
    assert not rejected


def test_quoted_csv_does_not_truncate_long_fields(spark):
    long_value = 'x",' * 200_000
    rows, _ = parse(
        spark,
        QuotedCsv(),
        {"a": "string", "b": "bigint"},
        'a,b\n"' + long_value.replace('"', '""') + '",7',
    )
    assert rows == {(0, 1): (long_value, 7)}


def test_footer_feed(spark):
    schema = {"id": "bigint", "name": "string", "day": "date"}
    lines = [
        "ID:Name:Day:",
        '1:"Able, Al:20180614:',
        "2:*-ADI::",
        "3:Cy:20180631",
        "4:Di",
        "5:Ed::x",
        "6:Flo:::",
    ]
    bodies = (
        "\r\n".join([*lines, "*-ADI notes", "7:Gus:"]),
        "ID:Name:Day\n8:Hal:",
        "*-ADI\nID:Name:Day",
    )
    rows, rejected = parse(
        spark, FooterFeed(separator=":", footer="*-ADI"), schema, *bodies
    )
    assert rows == {
        (0, 1): (1, '"Able, Al', date(2018, 6, 14)),
        (0, 2): (2, "*-ADI", None),
        (0, 3): (3, "Cy", None),
        (1, 1): (8, "Hal", None),
    }
    assert rejected == [(0, 4), (0, 5), (0, 6), (2, 0)]


def test_salary_page(spark):
    schema = {
        "id": "bigint",
        "p_h": "string",
        "a": "bigint",
        "b": "bigint",
        "c": "bigint",
        "name": "string",
    }
    start = "<P>By semicolons(;)</P><hr><P>"
    end = "<hr><center>Statistical notes"
    table = "ID;Pos;A;B;C;Name\n1;1;5;6;$7,000;Pat Pitch\n2;7;;;;;Al Able\n"
    rows, rejected = parse(
        spark,
        SalaryPage(),
        schema,
        start + table + end,
        start + table,
        end + table + end,
    )
    assert rows == {
        (0, 1): (1, "p", 5, 6, 7000, "Pat Pitch"),
        (0, 2): (2, "h", None, None, None, "Al Able"),
    }
    assert rejected == [(1, 0), (2, 0)]


def test_script_json(spark):
    schema = {"name": "string", "rate": "double", "id": "bigint"}
    objects = [
        r'{"z":"D\u00fcnn: \"Di\", {x}","b":"7.5%","a":"4"}',
        '{"n":"Fox","n":null,"n":6}',
        '{"n":"short"}',
        '{"n":"nested","b":[1],"id":true}',
        '{"n":"N/A", "b":-1e-2,\n"id":"x"}',
    ]
    valid_page = (
        f'var year = 1; var data = [{",".join(objects)}]; var tabs = [{{"id":1}}];'
    )
    invalid_pages = (
        "var data = [{'n':1}];",
        'var data = [{"n":"cut',
        'var data = []; var tabs = [{"id":1}];',
        "503",
    )
    rows, rejected = parse(
        spark, ScriptJson("data"), schema, valid_page, *invalid_pages
    )
    assert rows == {
        (0, 1): ('Dünn: "Di", {x}', 7.5, 4),
        (0, 2): ("Fox", None, 6),
        (0, 5): (None, -0.01, None),
    }
    assert rejected == [(0, 3), (0, 4), (1, 0), (2, 0), (3, 0), (4, 0)]


def test_odds_page(spark):
    valid_page = """<script>show([
        {"time":"7:05","team":" AAA ","opponent":"vs. BBB ","line:":"-1.5","line":"9","moneyline":"-150",
         "overunder":8.5,"projected":4.7,"projectedchange":{"value":-0.2}},
        {"team":null}, {"team":" "}, {},
        {"projectedchange":null,"moneyline":"EVEN","line":"+1.5","line:":null,"opponent":"AAA","team":"N/A"}
    ])</script>"""
    rows, rejected = parse(
        spark,
        OddsPage(),
        ODDS_SCHEMA,
        valid_page,
        "show([])",
        '[{"team":"A"}] see [1]',
        '[{"team":',
        "[1]",
        "x",
    )
    assert rows == {
        (0, 1): ("AAA", "BBB", -1.5, -150, 8.5, 4.7, -0.2, TODAY),
        (0, 5): ("N/A", None, 1.5, None, None, None, None, TODAY),
    }
    assert rejected == [(0, 2), (0, 3), (0, 4), (2, 0), (3, 0), (4, 0), (5, 0)]


def test_forecast_page(spark):
    roof = "may neutralize some weather"
    dome = "weather details are not relevant"
    blocks = [
        forecast_block("Alpha-Über", "7:05 CDT", "ssw"),
        forecast_block("Beta", "1:10 EDT", "n"),
        forecast_block("Gamma", "6:40 MDT", "e", roof),
        forecast_block("San Francisco Giants", "7:15 PDT", "w"),
        forecast_block("Delta", "12:35 EDT", None, dome),
        forecast_block("Both", "12:35 EDT", None, dome + roof),
    ]
    rows, rejected = parse(
        spark, ForecastPage(), FORECAST_SCHEMA, "".join(blocks), "No games."
    )
    assert [rows[0, record_no] for record_no in range(1, 7)] == [
        ("Alpha-Über", TODAY, 20.05, None, 73, 43, 63, "Clear", 13, 12, "Out to RF"),
        ("Beta", TODAY, 13.10, None, 70, 40, 60, "Clear", 10, 12, "In from CF"),
        ("Gamma", TODAY, 20.40, None, 72, 42, 62, "Roof", 0, 0, "N/A"),
        ("San Francisco Giants", TODAY, 22.15, None, 73, 43, 63, "Roof", 0, 0, "N/A"),
        ("Delta", TODAY, 12.35, None, 80, 50, 80, "Dome", 0, 0, "N/A"),
        ("Both", TODAY, 12.35, None, 80, 50, 80, "Roof", 0, 0, "N/A"),
    ]
    assert len(rows) == 6 and not rejected


def test_forecast_blocks_are_validated_independently(spark):
    valid_block = forecast_block("Alpha", "7:05 EDT")
    blocks = [
        forecast_block("Bare", "7:05 EDT", None),
        forecast_block("Dome", "7:05 EDT", None, "weather details are not relevant"),
        forecast_block("Untimed", "TBA"),
        forecast_block("Shifting", "7:05 EDT", "vrb"),
        valid_block.replace('<td class="slot">48%</td>', ""),
        valid_block.replace("73&deg;", "--&deg;") + "may neutralize some weather",
    ]
    rows, rejected = parse(
        spark, ForecastPage(always_roofed=()), FORECAST_SCHEMA, "".join(blocks)
    )
    assert rejected == [(0, 1), (0, 3), (0, 4), (0, 5)]
    assert rows[0, 6] == (
        "Alpha",
        TODAY,
        19.05,
        None,
        None,
        43,
        63,
        "Clear",
        13,
        12,
        "In from CF",
    )


def test_schema_column_counts():
    column_counts = {
        "player_games": 47,
        "fg_batters": 65,
        "fg_batters_daily": 51,
        "fg_pitchers": 36,
        "fg_pitchers_lhb": 48,
    }
    assert {name: len(SOURCES[name].layout) for name in column_counts} == column_counts
    assert len(SOURCES) == 20


def test_parsing_sources_with_different_schemas_raises(spark):
    with pytest.raises(ValueError, match="differ"):
        parse_pages(make_pages(spark, "x"), select_sources("fg_batters", "fg_pitchers"))
