"""Jobs for archiving and profiling stored data: download history, snapshots and CSV tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_format, regexp_replace

from dugout import workspace
from dugout.functions.core import quoted, text_literal
from dugout.functions.dates import normalize_date
from dugout.functions.numbers import whole_number
from dugout.layouts import STORED_SCHEMAS, ColumnTypes
from dugout.operators.casting import filter_valid_dates
from dugout.operators.columns import aggregate_by, union_tagged
from dugout.operators.rows import count_rows_by_stage
from dugout.plans import job
from dugout.plans.ingest import ingest_all_sources
from dugout.settings import RUN_DATE
from dugout.sources.csv_files import find_csv_tables, read_csv_table, scan_catalog
from dugout.sources.history import PageHistory
from dugout.sources.landing import open_landing
from dugout.sources.page_index import page_index
from dugout.sources.storage import write_current, write_snapshot
from dugout.sources.tables import (
    SPLIT_TABLE_GROUPS,
    Tables,
    read_table,
    union_split_tables,
)


def summarise_history(history: PageHistory) -> DataFrame:
    """Count the pages and records in the history per table and run date."""
    return aggregate_by(
        history.records_per_page(),
        ["table_name", "run_date"],
        pages="count(*)",
        records="sum(records)",
    )


@job
def load_page_history(
    spark: SparkSession, data_dir: str, output_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Incrementally load new downloads into each table's history and return a summary of the full history.

    Safe to rerun after an interruption or when more pages land: files with only already loaded pages are skipped.
    """
    history = PageHistory(spark, output_dir)
    with page_index(
        open_landing(spark, data_dir, landing_dir), history.sources, output_dir
    ) as index:
        history.load_next(index.without(history.pages()).fetch())
    return summarise_history(history)


def fingerprint_pages(pages: DataFrame) -> DataFrame:
    """Compute each page's length, non-ASCII character count and SHA-256 to detect encoding errors or changed files."""
    return pages.selectExpr(
        "page_id",
        "table_name",
        "run_date",
        "bigint(length(text)) AS chars",
        r"bigint(length(regexp_replace(text, r'\p{ASCII}+', ''))) AS non_ascii",
        "sha2(text, 256) AS sha256",
    )


def _profile_table(df: DataFrame) -> DataFrame:
    def column_profile_sql(ordinal: int, name: str, dtype: str) -> str:
        char_count_sql = (
            f"coalesce(sum(length({quoted(name)})), 0)" if dtype == "string" else "0L"
        )
        return f"{text_literal(name)}, {ordinal}, count(*), count(*) - count({quoted(name)}), {char_count_sql}"

    stack_args = ", ".join(
        column_profile_sql(ordinal, *field)
        for ordinal, field in enumerate(df.dtypes, 1)
    )
    return df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, ordinal, row_count, missing, text_chars)"
    )


def profile_tables(tables: Tables) -> DataFrame:
    """Return one row per table and column with its row count, null count and total string length."""
    return union_tagged(
        {name: _profile_table(df) for name, df in tables.items()}, "table_name"
    )


@job
def profile_csv_root(
    spark: SparkSession,
    data_dir: str,
    include_output: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Find and load every CSV table under a storage root, and profile its columns."""
    return profile_tables(
        scan_catalog(
            spark, data_dir, () if include_output else ("output",), encoding=encoding
        )
    )


def _importable_layouts() -> dict[str, ColumnTypes]:
    """Return the schemas of the stored tables and of the per-split tables that are unioned into two of them."""
    schemas = {
        **STORED_SCHEMAS,
        "player_games": {**STORED_SCHEMAS["player_games"], "game_date": "string"},
    }
    for union_name, split_names in SPLIT_TABLE_GROUPS.items():
        schemas |= dict.fromkeys(
            split_names,
            {
                name: dtype
                for name, dtype in STORED_SCHEMAS[union_name].items()
                if name != "split"
            },
        )
    return schemas


def _to_stored_layout(df: DataFrame, name: str) -> DataFrame:
    if "fg_id" in df.columns:
        # Tools that infer types write the ID 123 as 123.0 when the column contains nulls.
        df = df.withColumn("fg_id", regexp_replace("fg_id", r"\A(\d+)\.0\z", "$1"))
    if name == "player_games":
        compact_date = coalesce(
            date_format(normalize_date("game_date"), "yyyyMMdd"), "game_date"
        )
        df = df.withColumn("game_date", whole_number(compact_date))
    return df


@job
def import_csv_root(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    feed_name: str = "player_games",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Convert a directory of CSV tables into a new Parquet data directory for other jobs, and return row counts.

    Splits may be in one combined table or one table each. The game feed is read from ``feed_name`` and may use
    either date format. Tables that no job reads are skipped, and nothing in ``output_dir`` is overwritten.
    """
    discovered_paths = find_csv_tables(spark, data_dir)
    paths = {**discovered_paths, "player_games": discovered_paths.get(feed_name)}
    tables = {
        name: _to_stored_layout(
            read_csv_table(spark, paths[name], schema, encoding), name
        )
        for name, schema in _importable_layouts().items()
        if paths.get(name)
    }
    output_tables = {
        name: df
        for name, df in (union_split_tables(tables) | tables).items()
        if name in STORED_SCHEMAS
    }
    if not output_tables:
        raise FileNotFoundError(f"No known CSV table under {data_dir}")
    write_tasks = [
        partial(df.write.parquet, f"{output_dir}/{name}.parquet")
        for name, df in output_tables.items()
    ]
    workspace.run_concurrently(spark, write_tasks)
    return count_rows_by_stage(
        {name: read_table(spark, output_dir, name) for name in output_tables}
    ).toDF("table_name", "row_count")


@job
def export_current_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the twenty current tables as CSV for tools that cannot read Parquet, and return row counts."""
    return ingest_all_sources(spark, data_dir, output_dir, "csv").select(
        "table_name", "row_count"
    )


@job
def export_stored_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "statcast_batters",
) -> DataFrame:
    """Export one stored table as CSV, overwriting any previous export, and return the written rows."""
    output_root = output_dir or workspace.new_scratch_dir(spark, "export")
    return write_current(read_table(spark, data_dir, name), output_root, name, "csv")


@job
def snapshot_game_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Snapshot the game feed rows with valid dates so the run's feature matrix can be rebuilt later."""
    games = filter_valid_dates(read_table(spark, data_dir, "player_games"))
    return write_snapshot(
        games,
        output_dir or workspace.new_scratch_dir(spark, "snapshots"),
        "player_games",
        run_date,
    )
