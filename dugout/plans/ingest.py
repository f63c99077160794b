"""Jobs that ingest landed downloads into typed tables.

Each job overwrites its tables under ``output_dir``, one directory per table, and quarantines rejected input in
``rejects/<job>``. Without an ``output_dir``, it writes to a new directory under ``spark.checkpoint.dir``.
Pages are read from the raw files in ``landing_dir`` if given, otherwise from the table in the data directory.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index, transform

from dugout import layouts, workspace
from dugout.functions.numbers import clean_numeric
from dugout.operators.casting import parse_columns
from dugout.operators.columns import (
    project_columns,
    aggregate_by,
    union_tagged,
    with_expressions,
)
from dugout.operators.rows import count_rows_by_stage
from dugout.plans import job
from dugout.sources.formats.forecast import ALWAYS_ROOFED_TEAMS, ForecastPage
from dugout.sources.landing import open_landing, read_pages
from dugout.sources.page_index import PageIndex, newest_pages, page_index
from dugout.sources.records import (
    IS_VALID_RECORD,
    LINEAGE_LAYOUT,
    validate_pages,
    filter_pages_by_source,
    read_records,
    rejects,
    split_records,
    stage_by_table,
    stored_rows,
    cast_valid_records,
)
from dugout.sources.registry import (
    BATTER_SPLITS,
    EXPORTS,
    PITCHER_SPLITS,
    SALARY_TABLES,
    SOURCES,
    TEAM_SPLITS,
    Source,
    Sources,
    select_sources,
)
from dugout.sources.storage import FileFormat, write_current

_EXPORT_IDS = {
    "name": "string",
    "team": "string",
    "fg_id": "string",
    "season": "bigint",
    "game_date": "date",
}
_SPLIT_FAMILIES = {
    "batter": BATTER_SPLITS,
    "pitcher": PITCHER_SPLITS,
    "team": TEAM_SPLITS,
}
_SPLIT_OVERVIEW_COLUMNS = """
    page_id record_no family split name fg_id team season pa tbf hr so obp w_oba k_perc bb_perc wrc_plus fip
""".split()


class RejectedInputError(ValueError):
    """Raised when a page or record is rejected in strict mode."""


def _raise_if_rejected(rejected_df: DataFrame) -> None:
    if first_reject := rejected_df.select(
        "page_id", "record_no", "table_name", "reason"
    ).first():
        raise RejectedInputError("Page {}, record {} of {}: {}".format(*first_reject))


def store_tables(
    records: DataFrame,
    sources: Sources,
    output_dir: str | None,
    job_name: str,
    file_format: FileFormat = "parquet",
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite each source's table with its valid records, quarantine the rest, and return the stored tables.

    With ``strict``, any rejected input raises ``RejectedInputError`` before any table is written.
    """
    spark = records.sparkSession
    output_root = output_dir or workspace.new_scratch_dir(spark, job_name)
    if strict:
        _raise_if_rejected(rejects(records))

    def write_source_table(name: str) -> DataFrame:
        return write_current(
            stored_rows(records, name, sources[name]), output_root, name, file_format
        )

    write_rejects = partial(
        write_current, rejects(records), f"{output_root}/rejects", job_name
    )
    _, *tables = workspace.run_concurrently(
        spark, [write_rejects, *[partial(write_source_table, name) for name in sources]]
    )
    return dict(zip(sources, tables, strict=True))


def ingest_all(
    index: PageIndex,
    output_dir: str | None = None,
    sources: Sources = SOURCES,
    file_format: FileFormat = "parquet",
    strict: bool = False,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Rebuild every table from each division's latest valid page, and return the stored tables and a summary."""
    validated_pages = validate_pages(
        index.of(sources).newest().fetch(), sources
    ).unionByName(index.of(sources).broken())
    records = stage_by_table(split_records(validated_pages, sources))
    tables = store_tables(
        records, sources, output_dir, "all_sources", file_format, strict
    )
    is_valid_page = "record_no = 0 AND reason IS NULL"
    metrics = aggregate_by(
        records,
        ["table_name"],
        pages=f"count_if({is_valid_page})",
        bad_records="count_if(record_no > 0 AND reason IS NOT NULL)",
        broken_pages="count_if(record_no = 0 AND reason IS NOT NULL)",
        newest_run_date=f"max(run_date) FILTER (WHERE {is_valid_page})",
    )
    summary = (
        count_rows_by_stage(tables)
        .toDF("table_name", "row_count")
        .join(metrics, "table_name", "left")
        .fillna(0)
    )
    return tables, summary.select(
        "table_name",
        "pages",
        "row_count",
        "bad_records",
        "broken_pages",
        "newest_run_date",
    )


@job
def ingest_all_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: FileFormat = "parquet",
    strict: bool = False,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run the daily ingestion of all twenty current tables and return a summary row for each.

    A newer invalid page never replaces a valid one, so a provider outage leaves the previous rows in
    place. ``row_count`` is counted from the stored table. Later runs with the same ``output_dir`` are
    incremental: they read only newly landed files and files that contain a page still in use.
    """
    with page_index(
        open_landing(spark, data_dir, landing_dir), SOURCES, output_dir
    ) as index:
        return ingest_all(index, output_dir, SOURCES, file_format, strict)[1]


def _ingest_all_pages(
    pages: DataFrame,
    sources: Sources,
    output_dir: str | None,
    job_name: str,
    file_format: FileFormat,
) -> dict[str, DataFrame]:
    return store_tables(
        stage_by_table(read_records(pages, sources)),
        sources,
        output_dir,
        job_name,
        file_format,
    )


def _case_by_table_sql(sql_by_table: Mapping[str, str]) -> str:
    return f"CASE table_name {' '.join(f'WHEN {name!r} THEN {sql}' for name, sql in sql_by_table.items())} END"


@job
def ingest_stat_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: FileFormat = "parquet",
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest all pages of the fourteen statistics exports and return their records in a common schema.

    The result keeps the identifier and date columns, and collects all other fields into the numeric array
    ``stats``, in the column order of the source schema.
    """
    records = stage_by_table(
        read_records(read_pages(spark, data_dir, landing_dir), EXPORTS)
    )
    store_tables(records, EXPORTS, output_dir, "stat_exports", file_format)

    columns_by_table = {table: list(source.layout) for table, source in EXPORTS.items()}
    id_exprs = {
        column: _case_by_table_sql(
            {
                table: f"fields[{cols.index(column)}]"
                for table, cols in columns_by_table.items()
                if column in cols
            }
        )
        for column in _EXPORT_IDS
    }
    # The stat columns are contiguous in every schema, so a single slice extracts them.
    stat_positions = {
        table: [i for i, name in enumerate(cols, 1) if name not in _EXPORT_IDS]
        for table, cols in columns_by_table.items()
    }
    stats_sql = _case_by_table_sql(
        {
            table: f"slice(fields, {positions[0]}, {len(positions)})"
            for table, positions in stat_positions.items()
        }
    )
    parsed = parse_columns(
        with_expressions(records.filter(IS_VALID_RECORD), id_exprs), _EXPORT_IDS
    )
    numeric_stats = transform(expr(stats_sql), lambda text: clean_numeric(text))
    return parsed.select(
        *LINEAGE_LAYOUT, "table_name", *_EXPORT_IDS, numeric_stats.alias("stats")
    )


@job
def ingest_game_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: FileFormat = "parquet",
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest and return the records from all pages of the colon-delimited player-game feed."""
    pages = read_pages(spark, data_dir, landing_dir)
    sources = select_sources("player_games")
    return _ingest_all_pages(pages, sources, output_dir, "game_feed", file_format)[
        "player_games"
    ]


@job
def ingest_salary_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: FileFormat = "parquet",
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest the salary lists of both fantasy sites into one table per site, and return their union."""
    pages = read_pages(spark, data_dir, landing_dir)
    sources = select_sources(*SALARY_TABLES)
    site_tables = _ingest_all_pages(
        pages, sources, output_dir, "salary_pages", file_format
    )
    return project_columns(
        union_tagged(site_tables, "table_name"),
        [*LINEAGE_LAYOUT, "table_name", *layouts.SALARIES_SCHEMA],
    )


@job
def ingest_batted_ball_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: FileFormat = "parquet",
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest and return the batted-ball leaderboard, which is embedded in a script variable on each page."""
    pages = read_pages(spark, data_dir, landing_dir)
    sources = select_sources("statcast_batters")
    return _ingest_all_pages(
        pages, sources, output_dir, "batted_ball_board", file_format
    )["statcast_batters"]


@job
def ingest_odds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: FileFormat = "parquet",
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest and return the betting lines and projected runs from all schedule pages."""
    pages = read_pages(spark, data_dir, landing_dir)
    sources = select_sources("vegas_lines")
    return _ingest_all_pages(pages, sources, output_dir, "odds", file_format)[
        "vegas_lines"
    ].drop("run_date")


@job
def ingest_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: FileFormat = "parquet",
    landing_dir: str | None = None,
    always_roofed: Sequence[str] = ALWAYS_ROOFED_TEAMS,
) -> DataFrame:
    """Ingest and return the game-time weather from all forecast pages, accounting for roofs and domes."""
    sources = {
        "weather_today": Source(
            ForecastPage(tuple(always_roofed)), layouts.FORECAST_SCHEMA
        )
    }
    tables = _ingest_all_pages(
        read_pages(spark, data_dir, landing_dir),
        sources,
        output_dir,
        "forecast",
        file_format,
    )
    return tables["weather_today"].drop("run_date")


@job
def ingest_rejects_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report every invalid page, invalid record and page of an unknown table, so nothing is silently dropped.

    The stored report also includes the rejected text. With ``strict``, any entry raises ``RejectedInputError``
    after the report is written.
    """
    records = split_records(
        validate_pages(read_pages(spark, data_dir), SOURCES), SOURCES
    )
    output_root = output_dir or workspace.new_scratch_dir(spark, "rejects_report")
    report = write_current(rejects(records), f"{output_root}/rejects", "all_pages")
    if strict:
        _raise_if_rejected(report)
    return report.drop("text")


@job
def stack_split_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the latest batter, pitcher and team split exports into one table, tagged by family and split.

    The stored table ``stat_splits`` has every column of the three schemas; only the main ones are returned.
    """
    split_sources = select_sources(*BATTER_SPLITS, *PITCHER_SPLITS, *TEAM_SPLITS)
    pages = newest_pages(open_landing(spark, data_dir), split_sources, output_dir)
    records = stage_by_table(read_records(pages, split_sources))
    records_by_family = {
        family: cast_valid_records(
            filter_pages_by_source(records, select_sources(*table_names)),
            SOURCES[table_names[0]],
        )
        for family, table_names in _SPLIT_FAMILIES.items()
    }
    all_splits = union_tagged(records_by_family, "family").withColumn(
        "split", substring_index("table_name", "_", -1)
    )
    output_root = output_dir or workspace.new_scratch_dir(spark, "stat_splits")
    return project_columns(
        write_current(all_splits, output_root, "stat_splits"), _SPLIT_OVERVIEW_COLUMNS
    )
