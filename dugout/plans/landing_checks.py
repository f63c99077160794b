"""Data quality checks on landed downloads: header drift, source freshness and changed values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, explode, expr, lit, split

from dugout.functions.core import map_codes
from dugout.operators.columns import aggregate_by
from dugout.operators.joins import allow_skew_split
from dugout.operators.ranking import first_per_key
from dugout.operators.rows import filter_not_null
from dugout.operators.timeline import with_previous_row
from dugout.plans import job
from dugout.settings import LANDING_DATE
from dugout.sources.formats import QuotedCsv
from dugout.sources.landing import (
    PAGE_ORDER_COLUMNS,
    landing_minute,
    open_landing,
    read_pages,
)
from dugout.sources.page_index import page_index
from dugout.sources.records import validate_pages, filter_pages_by_source, parse_pages
from dugout.sources.registry import EXPORTS, SOURCES, select_sources
from dugout.workspace import checkpoint

_TRACKED_FIELDS = ("dk_points", "fd_points", "dk_salary", "fd_salary")


@job
def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export pages with renamed or reordered columns, which positional parsing does not detect.

    Each valid page's header is compared, position by position, with the most common header for its table.
    """
    valid_pages = validate_pages(
        filter_pages_by_source(read_pages(spark, data_dir), EXPORTS), EXPORTS
    ).filter("fault IS NULL")
    headers = checkpoint(
        valid_pages.select(
            "page_id",
            "table_name",
            QuotedCsv().fields(expr("parts[0]")).alias("header"),
        )
    )
    header_counts = aggregate_by(
        headers, ["table_name", "header"], pages="count(*)", first_page="min(page_id)"
    )
    column_names = map_codes(
        "table_name",
        {name: " ".join(source.layout) for name, source in EXPORTS.items()},
    )
    expected_headers = first_per_key(
        header_counts, ["table_name"], [desc("pages"), "first_page"]
    ).select(
        "table_name",
        col("header").alias("usual"),
        split(column_names, " ").alias("layout"),
    )
    # Safe to broadcast: there is only one expected header per export table.
    return (
        headers.join(broadcast(expected_headers), "table_name")
        .filter("header != usual")
        .selectExpr("*", "posexplode(header) AS (position, found)")
        .filter("found != usual[position]")
        .selectExpr(
            "page_id",
            "position + 1 AS ordinal",
            "table_name",
            "layout[position] AS column_name",
            "usual[position] AS expected",
            "found",
        )
    )


@job
def source_freshness(
    spark: SparkSession, data_dir: str, run_date: date = LANDING_DATE
) -> DataFrame:
    """Report whether the latest valid page for each division and table is fresh, stale or missing.

    ``failed_since`` counts the invalid downloads after that page, which distinguishes a provider outage from a
    download that was never attempted.
    """
    pages = filter_pages_by_source(read_pages(spark, data_dir), SOURCES).filter(
        col("run_date") <= run_date
    )
    keys = ["division", "table_name"]
    sort_key_sql = f"struct({', '.join(PAGE_ORDER_COLUMNS)}) AS age"
    downloads = checkpoint(
        validate_pages(pages, SOURCES).selectExpr(
            *keys, sort_key_sql, "fault IS NULL AS is_sound"
        )
    )
    latest_valid = allow_skew_split(
        aggregate_by(downloads.filter("is_sound"), keys, newest="max(age)")
    )
    freshness = aggregate_by(
        allow_skew_split(downloads.join(latest_valid, keys, "left")),
        keys,
        page_id="max(newest.page_id)",
        days_behind=f"datediff(DATE '{run_date}', max(newest.run_date))",
        failed_since="count_if(newest IS NULL OR age > newest)",
    )
    table_names = explode(split(lit(" ".join(SOURCES)), " "))
    expected_keys = (
        downloads.select("division").distinct().withColumn("table_name", table_names)
    )
    return expected_keys.join(freshness, keys, "left").selectExpr(
        *keys,
        "page_id",
        "days_behind",
        "CASE WHEN days_behind = 0 THEN 'fresh' WHEN days_behind > 0 THEN 'stale' ELSE 'missing' END AS status",
        "coalesce(failed_since, 0) AS failed_since",
    )


@job
def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the points and salaries that were filled, cleared or corrected between consecutive feed pages."""
    keys = ["guru_id", "game_id"]
    records = parse_pages(
        read_pages(spark, data_dir),
        select_sources("player_games"),
        [*keys, *_TRACKED_FIELDS],
    )
    versions = first_per_key(
        filter_not_null(records, *keys), [*keys, "page_id"], [desc("record_no")]
    )
    with_previous = with_previous_row(
        versions,
        keys,
        PAGE_ORDER_COLUMNS,
        landing_minute(),
        ["page_id", *_TRACKED_FIELDS],
    )
    stack_args = ", ".join(
        f"'{name}', double(previous.{name}), double({name})" for name in _TRACKED_FIELDS
    )
    change_type_sql = "CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared' ELSE 'corrected' END"
    changes = (
        with_previous.filter("previous IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(_TRACKED_FIELDS)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
    return changes.selectExpr(
        *keys,
        "page_id",
        "field",
        "previous.page_id AS previous_page_id",
        "old_value",
        "new_value",
        f"{change_type_sql} AS kind",
    )


@job
def landed_page_status(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Classify every page of the twenty tables as ``current``, ``superseded`` or ``broken``.

    ``current_page_id`` is the page in use for the same table and division. If ``index_dir`` is the daily
    ingestion's output directory, only files that have landed since its last run are read.
    """
    with page_index(
        open_landing(spark, data_dir, landing_dir), SOURCES, index_dir
    ) as index:
        current_pages = index.newest().entries.selectExpr(
            "table_name", "division", "page_id AS current_page_id"
        )
        pages = index.entries.join(
            allow_skew_split(current_pages), ["table_name", "division"], "left"
        )
    status_sql = "if(fault IS NOT NULL, 'broken', if(page_id = current_page_id, 'current', 'superseded')) AS status"
    return pages.selectExpr(
        "page_id", "table_name", "division", "run_date", status_sql, "current_page_id"
    )
