"""Jobs that load raw provider files directly, without an intermediate table of landed pages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from dugout import workspace
from dugout.functions.core import quoted
from dugout.layouts import ColumnTypes
from dugout.operators.casting import parse_columns
from dugout.operators.columns import aggregate_by, union_all
from dugout.operators.joins import prevent_broadcast
from dugout.plans import job
from dugout.sources.csv_files import ingest_csv_export
from dugout.sources.landing import (
    LATIN_1,
    LandingFolder,
    landing_path,
    read_landing_folder,
    find_unrecognized_files,
)
from dugout.sources.records import (
    PAGE_STATUS_EXPR,
    read_records,
    rejects,
    stage_by_table,
    stored_rows,
)
from dugout.sources.registry import EXPORTS, SOURCES, select_sources
from dugout.sources.storage import FileFormat, write_current

_PROFILE_METRICS = ("row_count", "bad_records", "missing", "text_chars")


def _profile_rows(table: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Return each stored row's page ID, count of values that load as null, and total length of its non-null strings."""
    string_columns = {
        name: dtype for name, dtype in schema.items() if dtype == "string"
    }
    null_count_sql = " + ".join(f"int({quoted(name)} IS NULL)" for name in schema)
    char_count_sql = f"length(concat_ws('', {', '.join(map(quoted, string_columns))}))"
    profile_exprs = (
        "page_id",
        "1 AS row_count",
        f"{null_count_sql} AS missing",
        f"{char_count_sql} AS text_chars",
    )
    return parse_columns(table, string_columns).selectExpr(*profile_exprs)


@job
def load_downloaded_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = tuple(SOURCES),
    encoding: str = LATIN_1,
) -> DataFrame:
    """Load downloads into CSV tables and report each file as sound (valid), broken (malformed) or stray (unrecognized).

    Each of ``tables`` is overwritten with the valid records from all its files; other tables' files are not read.
    Rejects are quarantined in ``rejects/downloaded_files`` with their path and never fail the load. ``row_count``,
    ``missing`` and ``text_chars`` are computed from the written CSV files. Empty downloads are reported as broken,
    and hidden files other than checksums as stray.
    """
    output_root = output_dir or workspace.new_scratch_dir(spark, "downloads")
    sources = select_sources(*tables)
    non_empty_pages = read_landing_folder(spark, landing_dir, encoding)
    all_pages = non_empty_pages.unionByName(
        LandingFolder(spark, landing_dir, encoding).empty_pages().drop("file", "stamp")
    )
    records = stage_by_table(read_records(all_pages, sources))
    records_with_path = records.withColumn(
        "path",
        concat(lit(f"{workspace.qualify_path(spark, landing_dir)}/"), landing_path()),
    )
    unrecognized_files = find_unrecognized_files(
        spark, landing_dir, SOURCES
    ).selectExpr("path", "'file' AS level", "'stray file' AS reason")

    def write_and_profile(name: str) -> DataFrame:
        written_df = write_current(
            stored_rows(records, name, sources[name]), output_root, name, "csv"
        )
        return _profile_rows(written_df, sources[name].layout)

    rejected_df = union_all([rejects(records_with_path, "path"), unrecognized_files])
    quarantine_task = partial(
        write_current, rejected_df, f"{output_root}/rejects", "downloaded_files"
    )
    rejected_df, *profiles = workspace.run_concurrently(
        spark,
        [quarantine_task, *[partial(write_and_profile, name) for name in sources]],
    )

    bad_records = rejected_df.filter("level = 'record'").selectExpr(
        "page_id", "1 AS bad_records"
    )
    page_metrics = aggregate_by(
        union_all([bad_records, *profiles]),
        ["page_id"],
        **{name: f"sum({name})" for name in _PROFILE_METRICS},
    )
    page_statuses = records.filter("record_no = 0").selectExpr(
        "page_id", "table_name", "run_date", PAGE_STATUS_EXPR
    )
    page_report = page_statuses.join(prevent_broadcast(page_metrics), "page_id", "left")
    report_dfs = [
        page_report,
        rejected_df.filter("level = 'file'").selectExpr("'stray' AS status"),
    ]
    return union_all(report_dfs).fillna(0, _PROFILE_METRICS)


@job
def load_export_files(
    spark: SparkSession,
    paths: Sequence[str],
    table: str,
    output_dir: str | None = None,
    file_format: FileFormat = "parquet",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Overwrite a statistics table with the contents of CSV export files of any size, and return it.

    Columns are matched by position, ignoring header names. A line with the wrong number of fields is an error.
    """
    if table not in EXPORTS:
        raise ValueError(f"{table} is none of the exported tables {', '.join(EXPORTS)}")
    export_df = ingest_csv_export(spark, paths, EXPORTS[table].layout, encoding)
    return write_current(
        export_df,
        output_dir or workspace.new_scratch_dir(spark, "exports"),
        table,
        file_format,
    )
