"""Parser for ballpark forecast pages, which have one HTML block per game with nine hourly slots."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    expr,
    isnull,
    regexp_replace,
    split,
    transform,
    when,
)

from dugout.functions.core import let
from dugout.functions.numbers import extract_int
from dugout.functions.text import (
    extract_first_match,
    has_phrase_near_start,
    escape_regex,
    trim,
)
from dugout.functions.weather import (
    COMPASS_BEARINGS,
    compass_to_field,
    eastern_clock,
    lookup_or_first,
    extract_row_cells,
)
from dugout.layouts import ColumnTypes
from dugout.operators.casting import parse_columns
from dugout.operators.columns import with_run_date
from dugout.sources.formats.base import PageFormat, fields_to_columns

# Teams whose ballparks are sheltered enough to be treated as roofed.
ALWAYS_ROOFED_TEAMS = ("San Francisco Giants", "Fogmere Gulls")

# Weather overrides for roofed and domed venues.
ROOF_WEATHER = {
    "w_condition": "Roof",
    "precip_perc": 0.0,
    "w_speed": 0.0,
    "w_dir": "N/A",
}
DOME_WEATHER = {
    **ROOF_WEATHER,
    "w_condition": "Dome",
    "temp": 80.0,
    "humidity": 50.0,
    "feels_like": 80.0,
}

# Markers and phrases to match in the page, and the hourly row label for each output column.
_BLOCK_START = 'target="_blank" class="weather">'
ROOF_PHRASE = "may neutralize some weather"
DOME_PHRASE = "weather details are not relevant"
_BLOCK_HEADER_PATTERN = (
    r"\A(?>[^\x96]*? at )\s*+([^\x96]++)\x96\s*(\d\d?:\d\d\s+\w+)\s*-"
)
_WIND_SUMMARY_PATTERN = r"Wind: <br>([^<]*) mph<br>"
_WIND_IMAGE_PATTERN = rf"/weather/wind/[^/\"<>]*+/({'|'.join(COMPASS_BEARINGS)})\.gif"
_TIME_LABEL = "Time:"
_HOURLY_LABELS = {
    "temp": "Temp:",
    "humidity": "Humidity:",
    "feels_like": "Feels like:",
    "w_condition": "Condition:",
    "precip_perc": "Precip%:",
}

BLOCK_FIELDS = (
    "team",
    "clock",
    "has_roof",
    "is_dome",
    "w_speed",
    "bearing",
    "slot",
    *_HOURLY_LABELS,
)
_NUMBERS = ("temp", "humidity", "feels_like", "precip_perc", "w_speed")


def strip_block_header(block: Column) -> Column:
    """Remove the header containing the team names and start time from a block."""
    return regexp_replace(block, _BLOCK_HEADER_PATTERN, "")


def parse_outdoor_weather(blocks_df: DataFrame) -> DataFrame:
    """Parse the fields of valid blocks into typed columns, without applying roof or dome overrides."""
    return parse_columns(
        fields_to_columns(blocks_df, BLOCK_FIELDS), dict.fromkeys(_NUMBERS, "double")
    ).withColumns(
        {
            "game_time": eastern_clock("clock"),
            "adi": expr("CAST(NULL AS double)"),
            "w_condition": trim("w_condition"),
            "w_dir": compass_to_field("bearing"),
            "has_roof": expr("boolean(has_roof)"),
            "is_dome": expr("boolean(is_dome)"),
        }
    )


def apply_venue_overrides(
    forecasts_df: DataFrame,
    is_dome: Column,
    has_roof: Column,
    always_roofed: Sequence[str] = ALWAYS_ROOFED_TEAMS,
) -> DataFrame:
    """Override the outdoor weather for domed and roofed venues. Roof values take precedence when both apply."""
    is_roofed = has_roof | col("team").isin(*always_roofed)
    overrides = {
        name: when(is_dome, value).otherwise(col(name))
        for name, value in DOME_WEATHER.items()
    }
    overrides |= {
        name: when(is_roofed, value).otherwise(overrides[name])
        for name, value in ROOF_WEATHER.items()
    }
    return forecasts_df.withColumns(overrides)


def _extract_game_time_cells(block: Column, start_time: Column) -> Column:
    """Extract each hourly row's cell for the game's start hour, or null if the row is missing."""
    hourly_rows = array(
        *[
            extract_row_cells(block, label)
            for label in (_TIME_LABEL, *_HOURLY_LABELS.values())
        ]
    )

    def select_start_hour(table: Column) -> Column:
        hours = transform(table[0], lambda slot: extract_int(slot))
        return let(
            hours,
            lambda keys: transform(
                table, lambda row: lookup_or_first(keys, row, extract_int(start_time))
            ),
        )

    return let(hourly_rows, select_start_hour)


@dataclass(frozen=True)
class ForecastPage(PageFormat):
    """Extracts the home team and game-time weather. Each block is parsed and validated independently."""

    always_roofed: tuple[str, ...] = ALWAYS_ROOFED_TEAMS

    def parts(self, text: Column) -> Column:
        return split(text, escape_regex(_BLOCK_START))

    def fields(self, record: Column) -> Column:
        start_time = extract_first_match(record, _BLOCK_HEADER_PATTERN, 2)
        body = strip_block_header(record)
        summary_fields = array(
            trim(extract_first_match(record, _BLOCK_HEADER_PATTERN, 1)),
            start_time,
            has_phrase_near_start(body, ROOF_PHRASE).cast("string"),
            has_phrase_near_start(body, DOME_PHRASE).cast("string"),
            extract_first_match(record, _WIND_SUMMARY_PATTERN),
            extract_first_match(record, _WIND_IMAGE_PATTERN),
        )
        return concat(summary_fields, _extract_game_time_cells(record, start_time))

    def record_fault(self, fields: Column, num_columns: Column) -> Column:
        is_outdoors = fields[BLOCK_FIELDS.index("is_dome")] == "false"
        return when(
            fields[BLOCK_FIELDS.index("team")].isNull(), "no home club and start time"
        ).when(
            is_outdoors & exists(fields, isnull),
            "no wind summary, bearing or complete hourly rows",
        )

    def rows(
        self, records_df: DataFrame, schema: ColumnTypes, columns: Sequence[str]
    ) -> DataFrame:
        outdoor_df = with_run_date(parse_outdoor_weather(records_df), col("run_date"))
        return apply_venue_overrides(
            outdoor_df, col("is_dome"), col("has_roof"), self.always_roofed
        )
