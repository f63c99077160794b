"""Tables updated through atomic, numbered commits.

A commit is a Parquet directory ``<table>/commit=<n>`` with one version per write attempt. It becomes visible and
immutable once a version completes, so readers never see a partial commit, even if the writer fails.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dugout import workspace
from dugout.sources.storage import find_latest_versions, write_version

# Marker file in a commit directory, indicating that the commit is a full snapshot of the table.
FULL_SNAPSHOT_MARKER = "_WHOLE_TABLE"


def list_completed_commits(
    spark: SparkSession, table_glob: str
) -> dict[tuple[str, int], str]:
    """Map (table name, commit number) to the data path of each completed commit in the tables matching the glob."""
    paths = find_latest_versions(spark, f"{table_glob}/commit=*")
    matches = (re.search(r"([^/]+)/commit=(\d+)/[^/]+/\d+\Z", path) for path in paths)
    return {(match[1], int(match[2])): match.string for match in matches}


@dataclass(frozen=True)
class CommitLog:
    """The commit log of a single table. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def _finished(self) -> dict[int, str]:
        return {
            number: path
            for (_, number), path in list_completed_commits(
                self.spark, self.path
            ).items()
        }

    def numbers(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        return sorted(self._finished())

    def write(self, df: DataFrame, number: int) -> bool:
        """Write ``df`` as a commit, ignoring incomplete attempts. Return False if the commit is already complete."""
        commit_dir = f"{self.path}/commit={number}"
        if find_latest_versions(self.spark, commit_dir):
            return False
        write_version(df, commit_dir)
        return True

    def mark_whole(self, number: int) -> None:
        """Mark a completed commit as a full snapshot, so that earlier commits can be deleted."""
        workspace.publish_text(
            self.spark, f"{self.path}/commit={number}/{FULL_SNAPSHOT_MARKER}", ""
        )

    def read(
        self, numbers: Iterable[int] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read the given commits (by default, all completed ones), with the commit number in the ``commit`` column.

        With no commits to read, return an empty DataFrame if ``schema`` is given, or else raise ``FileNotFoundError``.
        """
        completed_commits = self._finished()
        paths = [
            completed_commits[number]
            for number in (completed_commits if numbers is None else numbers)
        ]
        reader = (
            self.spark.read.option("basePath", self.path) if paths else self.spark.read
        )
        if schema:
            reader = reader.schema(f"{schema}, commit int")
        elif not paths:
            raise FileNotFoundError(f"No finished commit in {self.path}")
        return reader.parquet(*paths)
