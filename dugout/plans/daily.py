"""End-to-end daily batch job, from landed pages to the model's feature matrix."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dugout import workspace
from dugout.operators.rows import count_rows_by_stage
from dugout.plans import job
from dugout.plans.ingest import ingest_all
from dugout.plans.links import audit_links
from dugout.plans.matrix import build_feature_table, read_matrix, store_matrix
from dugout.plans.merges import MERGE_RULES, merge_indexed_pages
from dugout.settings import LANDING_DATE
from dugout.sources.landing import open_landing
from dugout.sources.page_index import PageIndex, page_index
from dugout.sources.registry import SOURCES
from dugout.sources.storage import FileFormat, write_snapshot
from dugout.sources.tables import StoredTables, Tables, union_split_tables


def refresh_tables(
    stored_tables: StoredTables,
    index: PageIndex,
    output_root: str,
    file_format: FileFormat = "parquet",
) -> Tables:
    """Refresh the season's tables from the indexed pages and return them.

    Feed and game-log pages cover only the last few days, so they are merged into ``<output_root>/history``. All
    other downloads overwrite their tables in ``<output_root>/data``. Manually maintained tables are unchanged.
    """
    merge_tasks = [
        partial(
            merge_indexed_pages,
            index,
            stored_tables[name],
            name,
            f"{output_root}/history",
        )
        for name in MERGE_RULES
    ]
    ingest_task = partial(
        ingest_all, index, f"{output_root}/data", file_format=file_format
    )
    (current_tables, _), *history_dfs = workspace.run_concurrently(
        index.landing.spark, [ingest_task, *merge_tasks]
    )
    return stored_tables.replacing(
        **current_tables
        | dict(zip(MERGE_RULES, history_dfs, strict=True))
        | union_split_tables(current_tables)
    )


@job
def run_daily_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = LANDING_DATE,
    file_format: FileFormat = "parquet",
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest the downloads, update the history, build the batter feature matrix and audit the player ID links.

    The matrix and the audit are written to ``<output_dir>/output`` as snapshots for the run date. Returns the
    row count of each input and output table. Pages are read from the raw files in ``landing_dir`` if given,
    otherwise from the pages table in ``data_dir``.
    """
    output_root = output_dir or workspace.new_scratch_dir(spark, "daily")
    with page_index(
        open_landing(spark, data_dir, landing_dir),
        SOURCES,
        output_dir and f"{output_root}/data",
    ) as index:
        as_of_index = index.filter(col("run_date") <= run_date)
        tables = refresh_tables(
            StoredTables(spark, data_dir), as_of_index, output_root, file_format
        )

    def write_feature_matrix() -> tuple[DataFrame, DataFrame]:
        store_matrix(
            *build_feature_table(tables, run_date),
            f"{output_root}/output",
            "batters",
            run_date,
            file_format,
        )
        return read_matrix(
            spark, f"{output_root}/output", run_date, file_format=file_format
        )

    def write_link_audit() -> DataFrame:
        return write_snapshot(
            audit_links(tables),
            f"{output_root}/output",
            "unlinked_players",
            run_date,
            file_format,
        )

    (train_df, valid_df), unlinked_df = workspace.run_concurrently(
        spark, [write_feature_matrix, write_link_audit]
    )
    row_counts = count_rows_by_stage(
        {
            **tables,
            "batters_train": train_df,
            "batters_valid": valid_df,
            "unlinked_players": unlinked_df,
        }
    )
    return row_counts.toDF("table_name", "row_count")
