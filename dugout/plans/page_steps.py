"""Individual ingestion steps, each applied to all landed pages of a table.

Use these to find where parsing fails when a provider changes its page format. Steps that read only the latest pages
accept the daily ingestion's output as ``index_dir``, in which case they open only the files containing those pages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from dugout.functions.baseball import classify_position
from dugout.functions.numbers import extract_int
from dugout.functions.text import (
    extract_between,
    has_phrase_near_start,
    replace_literals,
)
from dugout.functions.weather import (
    compass_to_field,
    eastern_clock,
    lookup_or_first,
    extract_row_cells,
)
from dugout.operators.columns import rename_by_position, project_columns, with_run_date
from dugout.plans import job
from dugout.plans.links import audit_links
from dugout.sources.formats import SalaryPage, forecast
from dugout.sources.formats.base import fields_to_columns
from dugout.sources.landing import open_landing, read_pages
from dugout.sources.page_index import newest_pages
from dugout.sources.records import (
    IS_VALID_RECORD,
    filter_pages_by_source,
    read_records,
    stored_rows,
)
from dugout.sources.registry import SALARY_TABLES, SOURCES, select_sources
from dugout.sources.tables import StoredTables

_RECORD_KEYS = ("page_id", "record_no")


def _read_valid_records(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    return read_records(
        read_pages(spark, data_dir), select_sources(*table_names)
    ).filter(IS_VALID_RECORD)


def _read_current_tables(
    spark: SparkSession, data_dir: str, index_dir: str | None, *table_names: str
) -> list[DataFrame]:
    pages = newest_pages(
        open_landing(spark, data_dir), select_sources(*table_names), index_dir
    )
    return [
        stored_rows(read_records(pages, select_sources(name)), name, SOURCES[name])
        for name in table_names
    ]


def _select_forecast_fields(
    spark: SparkSession, data_dir: str, *fields: str, **derived: Column
) -> DataFrame:
    """Select the record keys, raw ``fields`` and ``derived`` columns of every valid forecast block.

    Derived columns can reference the block's fields or its text.
    """
    blocks = fields_to_columns(
        _read_valid_records(spark, data_dir, "weather_today"), forecast.BLOCK_FIELDS
    )
    return project_columns(
        blocks.withColumns(derived), [*_RECORD_KEYS, *fields, *derived]
    )


@job
def current_game_feed(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the game feed rows from each division's latest valid page."""
    return _read_current_tables(spark, data_dir, index_dir, "player_games")[0]


@job
def current_dk_salaries(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the DraftKings salaries from each division's latest valid page."""
    return _read_current_tables(spark, data_dir, index_dir, "draftkings")[0]


@job
def current_batted_balls(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the batted-ball leaderboard from each division's latest valid page."""
    return _read_current_tables(spark, data_dir, index_dir, "statcast_batters")[0]


@job
def audit_current_pages(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Audit player links in the latest pages to detect new players before they reach the stored tables."""
    table_names = ("player_games", "fg_batters", "fg_pitchers", "statcast_batters")
    current_tables = dict(
        zip(
            table_names,
            _read_current_tables(spark, data_dir, index_dir, *table_names),
            strict=True,
        )
    )
    return audit_links(StoredTables(spark, data_dir).replacing(**current_tables))


@job
def pitcher_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pitcher season exports as raw strings, with fields mapped to column names by position."""
    layout = SOURCES["fg_pitchers"].layout
    field_exprs = [f"fields[{position}]" for position in range(len(layout))]
    raw_records = _read_valid_records(spark, data_dir, "fg_pitchers").selectExpr(
        *_RECORD_KEYS, *field_exprs
    )
    return rename_by_position(raw_records, [*_RECORD_KEYS, *layout])


@job
def salary_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text between each salary page's start and end markers, or null if either is missing."""
    pages = filter_pages_by_source(
        read_pages(spark, data_dir), select_sources(*SALARY_TABLES)
    )
    return pages.select(
        "page_id",
        extract_between("text", SalaryPage.start, SalaryPage.end).alias("salary_list"),
    )


@job
def repaired_salary_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove extra delimiters from each salary list and count how many were removed."""
    repaired_col = replace_literals("salary_list", dict(SalaryPage.repairs))
    repaired_lists = salary_lists(spark, data_dir).withColumn("repaired", repaired_col)
    return repaired_lists.selectExpr(
        "page_id", "repaired", "length(salary_list) - length(repaired) AS repairs"
    )


@job
def salary_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salary record's position code and the role it maps to (pitcher or hitter)."""
    position_codes = _read_valid_records(spark, data_dir, *SALARY_TABLES).selectExpr(
        *_RECORD_KEYS, "fields[1] AS code"
    )
    return position_codes.withColumn("p_h", classify_position("code"))


@job
def odds_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date assigned to each odds record, which is its run date rather than its landing date."""
    records = with_run_date(
        _read_valid_records(spark, data_dir, "vegas_lines"), col("run_date")
    )
    return records.selectExpr(
        *_RECORD_KEYS, "fields[0] AS team", "date(fetched_at) AS landed_on", "today"
    )


@job
def forecast_start_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game's local start hour for each forecast block."""
    return _select_forecast_fields(
        spark, data_dir, "clock", start_hour=extract_int("clock")
    )


@job
def forecast_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast block's start time, both raw and converted to Eastern time."""
    return _select_forecast_fields(
        spark, data_dir, "clock", game_time=eastern_clock("clock")
    )


@job
def forecast_wind_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast block's compass bearing and the wind direction relative to the field."""
    return _select_forecast_fields(
        spark, data_dir, "bearing", w_dir=compass_to_field("bearing")
    )


@job
def forecast_shelter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each forecast block mentions a roof or a dome near the start of the text after its header."""
    block_body = forecast.strip_block_header(col("text"))
    phrases = {"has_roof": forecast.ROOF_PHRASE, "is_dome": forecast.DOME_PHRASE}
    return _select_forecast_fields(
        spark,
        data_dir,
        **{
            flag: has_phrase_near_start(block_body, phrase)
            for flag, phrase in phrases.items()
        },
    )


@job
def forecast_hourly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nine hourly temperature cells into rows, for each forecast block that has them."""
    blocks = _select_forecast_fields(
        spark, data_dir, cells=extract_row_cells("text", "Temp:", unit="&deg;")
    )
    return blocks.selectExpr(*_RECORD_KEYS, "posexplode(cells) AS (slot, temp)")


@job
def forecast_chosen_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly slot used for each forecast block's weather."""
    slots = extract_row_cells("text", "Time:")
    selected_slot = lookup_or_first(
        transform(slots, lambda slot: extract_int(slot)), slots, extract_int("clock")
    )
    return _select_forecast_fields(spark, data_dir, "clock", slot=selected_slot)


@job
def sheltered_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast block's weather after roof and dome overrides, plus the outdoor condition and wind speed."""
    outdoor_weather = forecast.parse_outdoor_weather(
        _read_valid_records(spark, data_dir, "weather_today")
    )
    with_outdoor_columns = outdoor_weather.selectExpr(
        "*", "w_condition AS sky_outside", "w_speed AS wind_outside"
    )
    adjusted_weather = forecast.apply_venue_overrides(
        with_outdoor_columns, col("is_dome"), col("has_roof")
    )
    return project_columns(
        adjusted_weather,
        [*_RECORD_KEYS, "team", "sky_outside", "wind_outside", *forecast.DOME_WEATHER],
    )
