import math
import re
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from dugout.functions import baseball, dates, numbers, text, weather
from tests.support import make_df, to_tuples


def evaluate_function(spark, function, values, data_type="string") -> list:
    """Apply a column function to each value or tuple of arguments and return the results."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    columns = [f"c{index}" for index in range(len(rows[0]))]
    df = make_df(spark, ", ".join(f"{name} {data_type}" for name in columns), *rows)
    return [result for (result,) in to_tuples(df.select(function(*columns)))]


def assert_cases(spark, function, cases: dict, data_type="string") -> None:
    assert (
        dict(
            zip(
                cases, evaluate_function(spark, function, cases, data_type), strict=True
            )
        )
        == cases
    )


def test_clean_numeric(spark):
    valid = {
        "12.5 %": 12.5,
        "$4,500": 4500,
        "12 mph": 12,
        ".300": 0.3,
        "-.5%": -0.5,
        "1e-05": 1e-5,
        "+7.": 7,
    }
    invalid = [
        None,
        "",
        "N/A",
        "NaN",
        "Infinity",
        "-",
        "1.2.3",
        "--3",
        "1 2",
        "a-b 3",
        "1e999",
        "0x1p3",
        "٣",
    ]
    assert_cases(spark, numbers.clean_numeric, valid | dict.fromkeys(invalid))


def test_clean_numeric_without_signs(spark):
    cases = {"-3.2": 3.2, "1e-05": 105, "$4,500": 4500, "1.2.3": None, "N/A": None}
    assert_cases(
        spark, lambda column: numbers.clean_numeric(column, keep_sign=False), cases
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=50)
)
def test_clean_numeric_round_trips_floats(spark, values):
    assert (
        evaluate_function(
            spark, numbers.clean_numeric, [f" {value!r} %" for value in values]
        )
        == values
    )


def test_whole_numbers(spark):
    valid = {
        "+140": 140,
        "$4,500": 4500,
        "12.0": 12,
        "1e3": 1000,
        "-0.0": 0,
        "9007199254740993.0": 2**53 + 1,
    }
    limits = {str(2**63 - 1): 2**63 - 1, str(2**63): None}
    invalid = dict.fromkeys(
        [
            "12.5",
            "1e-30",
            "1e-999999999x",
            "9007199254740993.5",
            "1e30",
            "EVEN",
            "",
            None,
        ]
    )
    assert_cases(spark, numbers.whole_number, valid | limits | invalid)


def test_finite(spark):
    assert evaluate_function(
        spark, numbers.finite, [1.5, math.nan, math.inf, -math.inf], "double"
    ) == [1.5, None, None, None]


def test_extract_int(spark):
    assert_cases(
        spark,
        numbers.extract_int,
        {"7 PM": 7, "Avg 12 mph": 12, "noon": None, "99999999999": None},
    )


def test_normalize_date(spark):
    day = date(2018, 5, 3)
    invalid = [
        "2018-02-30",
        "2018-05-03 ",
        "2018-05-03\n",
        "2018-05",
        "18-5-3",
        "0000-01-01",
        "Total",
        None,
    ]
    assert_cases(
        spark,
        dates.normalize_date,
        {"2018-05-03": day, "2018-5-3": day, **dict.fromkeys(invalid)},
    )
    compact = {
        "20180503": day,
        **dict.fromkeys(["20180631", "201806", "+20180503", "2018-5-3"]),
    }
    assert_cases(spark, lambda column: dates.normalize_date(column, "compact"), compact)
    numeric = {
        20180503: day,
        **dict.fromkeys([20180631, 20181301, 201806, -20180503, 2**62, None]),
    }
    assert_cases(
        spark, lambda column: dates.normalize_date(column, "number"), numeric, "bigint"
    )


def test_unknown_date_style_raises(spark):
    with pytest.raises(ValueError, match="date style"):
        dates.normalize_date("day", "roman")


def test_weeks_start_on_monday(spark):
    monday = date(2018, 6, 11)
    assert_cases(
        spark, dates.week_start, {monday: monday, date(2018, 6, 17): monday}, "date"
    )


def test_invert_name(spark):
    cases = {
        "Able, Al": "Al Able",
        "Able Jr.,Al": "Al Able Jr.",
        "A, B, III": "B, III A",
        "Solo": "Solo",
        None: None,
    }
    assert_cases(spark, text.invert_name, cases)


def test_fold_name_matches_unicode_decomposition(spark):
    characters = "".join(
        chr(code) for code in range(1, 0x10000) if not 0xD800 <= code < 0xE000
    )
    names = [
        "José  Peña-O'Neil Jr.",
        *[characters[start : start + 500] for start in range(0, len(characters), 500)],
    ]
    expected = [
        re.sub("[^a-z]", "", unicodedata.normalize("NFD", name).lower())
        for name in names
    ]
    assert evaluate_function(spark, text.fold_name, names) == expected


def test_extract_between(spark):
    cases = {"a(;)x\ny.z(;)w.z": "x\ny", "(;).z": "", ".z(;)x": None, "x.z": None}
    assert_cases(spark, lambda column: text.extract_between(column, "(;)", ".z"), cases)


def test_replace_literals_makes_a_single_pass(spark):
    cases = {";" * 4: ";" * 4, ";" * 6: ";" * 5, ";" * 10: ";" * 8}
    assert_cases(
        spark, lambda column: text.replace_literals(column, {";;;;;": ";;;;"}), cases
    )


def test_content_lines_preserve_whitespace_and_skip_blank_lines(spark):
    assert_cases(
        spark,
        text.content_lines,
        {" a \r\n\r\n \t\nb\x85c\n": [" a ", "b\x85c"], "": []},
    )


def test_phrase_must_start_within_first_500_characters(spark):
    cases = {"x" * 499 + "roof": True, "x" * 500 + "roof": False, "open air": False}
    assert_cases(
        spark, lambda column: text.has_phrase_near_start(column, "roof"), cases
    )


def test_normalize_keys_and_codes(spark):
    assert_cases(
        spark,
        lambda column: text.normalize_key(column, "double"),
        {12345678.0: "12345678", None: None},
        "double",
    )
    assert_cases(
        spark,
        lambda column: text.normalize_code(column, upper=True, width=1),
        {"rhb": "R", "": "", None: None},
    )


def test_venue_is_the_opponent_unless_the_flag_is_exactly_h(spark):
    assert_cases(
        spark,
        baseball.derive_venue,
        {
            (flag, "us", "them"): "us" if flag == "h" else "them"
            for flag in [*"hHa", None]
        },
    )


def test_switch_hitters_bat_opposite_the_pitcher(spark):
    cases = {
        ("B", "L"): "R",
        ("B", "R"): "L",
        ("B", None): "B",
        ("L", "L"): "L",
        (None, "R"): None,
    }
    assert_cases(spark, baseball.resolve_switch_hand, cases)


def test_positions(spark):
    assert_cases(
        spark,
        baseball.classify_position,
        {"1": "p", " 1.0": "p", "7": "h", "P": "h", None: "h"},
    )
    assert_cases(spark, baseball.primary_position, {"1B/OF": "1B", "C": "C", "/OF": ""})
    assert_cases(
        spark,
        baseball.eligible_positions,
        {"1B/OF": ["1B", "OF"], "OF//OF": ["OF"], None: None},
    )


def test_wind(spark):
    assert_cases(
        spark,
        weather.encode_wind,
        {"Out to CF": 1, "In from LF": -1, "L to R": 0, "out to cf": 0, None: 0},
    )
    assert_cases(
        spark,
        weather.compass_to_field,
        {"ssw": "Out to RF", "n": "In from CF", "ene": "In from RF", "vrb": None},
    )


def test_eastern_clock(spark):
    cases = {
        "7:05 CDT": 20.05,
        "1:10 EDT": 13.1,
        "6:40 MDT": 20.4,
        "12:35 PDT": 15.35,
        "11:05 MST": 23.05,
        "TBA": None,
    }
    assert_cases(spark, weather.eastern_clock, cases)


def test_extract_row_cells_stops_at_row_boundary(spark):
    cases = {
        '<tr><td>T:</td><td a="b">1%</td> <td><b>2</b>%</td></tr>': ["1", "<b>2</b>"],
        "<tr><td>T:</td><td>1%</td></tr><tr><td>2%</td></tr>": None,
        "<tr><td>T:</td><td>1%</td><td>2%</td><td>3%</td></tr>": None,
    }
    assert_cases(
        spark,
        lambda column: weather.extract_row_cells(column, "T:", unit="%", count=2),
        cases,
    )


def test_lookup_returns_first_match_or_falls_back_to_first_value(spark):
    def lookup(key):
        return weather.lookup_or_first(
            lit([11, 12, 1, 12]), lit(["a", "b", "c", "d"]), key
        )

    assert_cases(spark, lookup, {12: "b", 1: "c", 7: "a", None: "a"}, "int")
