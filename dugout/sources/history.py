"""Append-only history of every table's records. An interrupted load cannot corrupt or duplicate data.

Under the root, each table, the page ``ledger`` and the ``rejects`` have their own commit log, and a load
uses the same commit number in all of them. The ledger and the rejects are written first. A table's own
commit then atomically makes its records, its pages and their rejects visible, so tables commit
independently and a restart only retries the uncommitted ones.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dugout import workspace
from dugout.layouts import to_ddl
from dugout.operators.columns import aggregate_by, union_tagged
from dugout.operators.joins import join_lookup
from dugout.operators.rows import create_local_dataframe
from dugout.sources.commits import CommitLog, list_completed_commits
from dugout.sources.landing import filter_new_pages
from dugout.sources.records import (
    LINEAGE_LAYOUT,
    PAGE_STATUS_EXPR,
    REJECT_LAYOUT,
    filter_pages_by_source,
    read_records,
    rejects,
    stored_rows,
    clear_valid_record_text,
)
from dugout.sources.registry import SOURCES, Sources

LEDGER, REJECTS = "ledger", "rejects"

_LEDGER_SCHEMA = (
    "page_id bigint, table_name string, division string, run_date date, status string"
)


@dataclass(frozen=True)
class PageHistory:
    """The table histories stored under ``root``. Concurrent writers are not supported."""

    spark: SparkSession
    root: str
    sources: Sources = field(default_factory=lambda: SOURCES)

    def _folder(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/{name}")

    def _commits(self) -> dict[str, list[int]]:
        completed_commits = defaultdict(list)
        for name, commit_number in list_completed_commits(self.spark, f"{self.root}/*"):
            completed_commits[name].append(commit_number)
        return completed_commits

    def _of_finished_tables(self, name: str, schema: str) -> DataFrame:
        commits = self._commits()
        table_commits = [
            (table, commit_number)
            for table in self.sources
            for commit_number in commits[table]
        ]
        committed_df = create_local_dataframe(
            self.spark, table_commits, "table_name string, commit int"
        )
        df = self._folder(name).read(commits[name], schema)
        return join_lookup(
            df,
            committed_df,
            {"table_name": "table_name", "commit": "commit"},
            how="left_semi",
        ).drop("commit")

    def pages(self) -> DataFrame:
        """Return the committed pages, each with a ``status`` of ``sound`` or ``broken``."""
        return self._of_finished_tables(LEDGER, _LEDGER_SCHEMA)

    def rejects(self) -> DataFrame:
        """Return the invalid pages and records among the committed pages."""
        return self._of_finished_tables(REJECTS, to_ddl(REJECT_LAYOUT))

    def tables(self) -> dict[str, DataFrame]:
        """Return each table's typed records, with lineage columns for their source page and position."""
        commits = self._commits()
        return {
            name: self._folder(name)
            .read(commits[name], to_ddl({**LINEAGE_LAYOUT, **source.layout}))
            .drop("commit")
            for name, source in self.sources.items()
        }

    def records_per_page(self) -> DataFrame:
        """Count the stored ``records`` per page from the tables themselves, omitting pages that have none."""
        lineage_df = union_tagged(
            {name: df.select(*LINEAGE_LAYOUT) for name, df in self.tables().items()},
            "table_name",
        )
        return aggregate_by(
            lineage_df, ["page_id", "table_name", "run_date"], records="count(*)"
        )

    def load(
        self,
        pages: DataFrame,
        commit_number: int,
        on_stored: Callable[[str], None] | None = None,
    ) -> list[str]:
        """Load pages under ``commit_number`` and return the names of their tables.

        Idempotent: retrying a commit number with the same pages completes that commit without duplicates.
        ``on_stored`` is called with the name of each table as it commits.
        """
        with workspace.staged(
            clear_valid_record_text(read_records(pages, self.sources)), ["table_name"]
        ) as records:
            return self._commit(records, commit_number, on_stored)

    def _commit(
        self,
        records: DataFrame,
        commit_number: int,
        on_stored: Callable[[str], None] | None,
    ) -> list[str]:
        ledger_df = records.filter("record_no = 0").selectExpr(
            "page_id", "table_name", "division", "run_date", PAGE_STATUS_EXPR
        )
        _, _, table_name_rows = workspace.run_concurrently(
            self.spark,
            [
                partial(self._folder(LEDGER).write, ledger_df, commit_number),
                partial(self._folder(REJECTS).write, rejects(records), commit_number),
                ledger_df.select("table_name").distinct().collect,
            ],
        )

        def write_table(name: str) -> None:
            self._folder(name).write(
                stored_rows(records, name, self.sources[name]), commit_number
            )
            if on_stored:
                on_stored(name)

        table_names = [name for name in self.sources if (name,) in table_name_rows]
        workspace.run_concurrently(
            self.spark, [partial(write_table, name) for name in table_names]
        )
        return table_names

    def load_next(
        self, pages: DataFrame, on_stored: Callable[[str], None] | None = None
    ) -> list[str]:
        """Load pages under the next commit number. None of the pages may already be committed."""
        if pages.isEmpty():
            return []
        next_commit = 1 + max(
            (number for numbers in self._commits().values() for number in numbers),
            default=-1,
        )
        return self.load(pages, next_commit, on_stored)

    def load_new(
        self, pages: DataFrame, on_stored: Callable[[str], None] | None = None
    ) -> list[str]:
        """Load only the pages that are not yet committed, and return the names of their tables."""
        return self.load_next(
            filter_new_pages(filter_pages_by_source(pages, self.sources), self.pages()),
            on_stored,
        )
