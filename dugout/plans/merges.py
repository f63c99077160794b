"""Incremental upserts of landed pages into the stored history tables.

A merged table is stored in ``<output_dir>/<table>``, and the initial merge seeds it from the data directory.
Later merges parse only unprocessed pages and rewrite only the daily files that contain their keys. Each row
tracks its source record in ``source_`` lineage columns, which prevents a late-arriving page from overwriting
newer data.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dugout import workspace
from dugout.functions.baseball import BOX_SCORE_COLUMNS
from dugout.layouts import GAME_FEED_SCHEMA, LANDED_PAGES_SCHEMA, to_ddl
from dugout.operators.casting import parse_columns, with_date_column
from dugout.operators.columns import project_columns, with_expressions
from dugout.operators.merging import replace_groups
from dugout.plans import job
from dugout.sources.landing import (
    PAGE_ORDER_COLUMNS,
    RECORD_ORDER_COLUMNS,
    open_landing,
    read_pages,
    filter_new_pages,
)
from dugout.sources.merged_table import MergedTable
from dugout.sources.page_index import PageIndex, page_index
from dugout.sources.records import (
    IS_VALID_RECORD,
    LINEAGE_LAYOUT,
    PAGE_STATUS_EXPR,
    REJECT_LAYOUT,
    filter_pages_by_source,
    read_records,
    rejects,
    cast_and_validate_keys,
    clear_valid_record_text,
)
from dugout.sources.registry import SOURCES, select_sources
from dugout.sources.tables import read_table


class MergeRule(NamedTuple):
    """Merge configuration: rows sharing ``keys`` are replaced together by the latest records, ordered by ``age``.

    ``range_key`` is the merge key whose values are clustered within a day.
    """

    keys: tuple[str, ...]
    age: tuple[str, ...]
    range_key: str


# The feed keeps one record per key. Game logs have no game number, so a player's day keeps all records from one page.
MERGE_RULES = {
    "player_games": MergeRule(("guru_id", "game_id"), RECORD_ORDER_COLUMNS, "game_id"),
    "fg_batters_daily": MergeRule(
        ("fg_id", "game_date"), PAGE_ORDER_COLUMNS, "game_date"
    ),
}


def merged_table(spark: SparkSession, output_dir: str, name: str) -> MergedTable:
    """Return the stored history table for an entry in ``MERGE_RULES``."""
    lineage_schema = {
        f"source_{column}": {**LANDED_PAGES_SCHEMA, **LINEAGE_LAYOUT}[column]
        for column in MERGE_RULES[name].age
    }
    schema = to_ddl({**SOURCES[name].layout, **lineage_schema, "action": "string"})
    return MergedTable(
        spark, f"{output_dir}/{name}", schema, "game_date", MERGE_RULES[name].range_key
    )


def _read_merged_page_ids(table: MergedTable) -> DataFrame:
    return table.notes("pages", "page_id bigint, status string")


def read_merge_rejects(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the malformed pages, invalid records and records with missing keys rejected by any merge into a table."""
    return merged_table(spark, output_dir, name).notes("rejects", to_ddl(REJECT_LAYOUT))


def _align_seed_schema(seed: DataFrame, incoming: DataFrame) -> DataFrame:
    """Cast the seed table to the incoming records' types and add the missing lineage columns as nulls."""
    target_types = dict(incoming.dtypes)
    casts = {
        name: "double"
        for name, dtype in seed.dtypes
        if dtype == "string" and target_types[name] == "double"
    }
    missing_columns = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in target_types.items()
        if name not in seed.columns
    }
    return with_expressions(
        parse_columns(with_date_column(seed), casts), missing_columns
    )


def _merge_new_pages(
    new_pages: DataFrame, seed: DataFrame, name: str, table: MergedTable
) -> DataFrame:
    sources, (keys, order_columns, _) = select_sources(name), MERGE_RULES[name]
    is_initial_load = not table.merges()
    lineage_aliases = {column: f"source_{column}" for column in order_columns}
    records = workspace.stage(
        clear_valid_record_text(
            cast_and_validate_keys(
                read_records(new_pages, sources), SOURCES[name], keys
            )
        )
    )
    incoming = project_columns(
        records.filter(IS_VALID_RECORD),
        [*SOURCES[name].layout, *lineage_aliases],
        lineage_aliases,
    )

    affected_files = [] if is_initial_load else table.files_holding(incoming, keys)
    existing = (
        _align_seed_schema(seed, incoming)
        if is_initial_load
        else table.read(affected_files).drop("action", "commit")
    )
    # The initial load reads the whole season. Most rows cannot match an incoming key, so avoid shuffling them.
    in_key_range = table.within_reach(incoming) if is_initial_load else lit(True)
    upserted = replace_groups(
        existing.filter(in_key_range), incoming, keys, list(lineage_aliases.values())
    )
    unchanged = (
        existing.filter(~in_key_range).withColumn("action", lit("kept"))
        if is_initial_load
        else None
    )
    page_statuses = records.filter("record_no = 0").selectExpr(
        "page_id", PAGE_STATUS_EXPR
    )
    commit_id = table.replace(
        affected_files,
        upserted,
        unchanged,
        pages=page_statuses,
        rejects=rejects(records),
    )
    return with_expressions(
        table.read(), {"action": f"if(commit = {commit_id}, action, 'kept')"}
    ).drop("commit")


def merge_pages(
    pages: DataFrame, seed: DataFrame, name: str, output_dir: str
) -> DataFrame:
    """Merge new pages into history table ``name``, initializing it from ``seed`` if needed, and return the full table.

    The ``action`` column records how this merge affected each row.
    """
    table = merged_table(pages.sparkSession, output_dir, name)
    pages = filter_pages_by_source(pages, select_sources(name))
    return _merge_new_pages(
        (
            filter_new_pages(pages, _read_merged_page_ids(table))
            if table.merges()
            else pages
        ),
        seed,
        name,
        table,
    )


def merge_indexed_pages(
    index: PageIndex, seed: DataFrame, name: str, output_dir: str
) -> DataFrame:
    """Like ``merge_pages``, but read only files containing new pages or malformed pages that have since been fixed."""
    table = merged_table(seed.sparkSession, output_dir, name)
    return _merge_new_pages(
        index.of(select_sources(name)).without(_read_merged_page_ids(table)).fetch(),
        seed,
        name,
        table,
    )


def _merge_landed_pages(
    spark: SparkSession, data_dir: str, name: str, output_dir: str | None
) -> DataFrame:
    seed = read_table(spark, data_dir, name)
    if not output_dir:
        return merge_pages(
            read_pages(spark, data_dir),
            seed,
            name,
            workspace.new_scratch_dir(spark, "history"),
        )
    with page_index(
        open_landing(spark, data_dir), select_sources(name), output_dir
    ) as index:
        return merge_indexed_pages(index, seed, name, output_dir)


@job
def upsert_game_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's late-arriving results and corrections into the player-game history and return the full table.

    The latest record for each player and game fully overwrites the stored rows for that key, even with nulls.
    """
    merged = _merge_landed_pages(spark, data_dir, "player_games", output_dir)
    return project_columns(merged, [*GAME_FEED_SCHEMA, "action", "source_page_id"])


@job
def merge_game_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new pages into the batters' game logs and return the label columns of the full table.

    All rows for a player and date are replaced by the records from the latest page containing that key.
    """
    merged = _merge_landed_pages(spark, data_dir, "fg_batters_daily", output_dir)
    return project_columns(
        merged,
        [
            "fg_id",
            "game_date",
            "name",
            "team",
            "pa",
            *BOX_SCORE_COLUMNS,
            "source_page_id",
        ],
    )
