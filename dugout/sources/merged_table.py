"""A copy-on-write table in which a merge rewrites only the files that contain its keys.

Each merge writes its rows, and any side tables (``notes``), under one new commit number. It then publishes a
manifest that lists the completed merges and the table's data files. Readers use the latest manifest, so an
interrupted merge leaves either the old table or the new one, and uncommitted side table rows are never visible.

Data files are partitioned by day regardless of the query plan, so an update rewrites no other day. The manifest
stores min/max statistics of one key for each file, so the search for the rows to update can skip most files.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, expr, lit

from dugout import workspace
from dugout.operators.columns import aggregate_by, union_all
from dugout.operators.rows import filter_not_null
from dugout.sources.commits import CommitLog
from dugout.sources.storage import write_version

ROWS, MANIFESTS = "rows", "manifests"
MANIFEST_SCHEMA = (
    "merges array<bigint>, files array<struct<path: string, low: string, high: string>>"
)

_RELATIVE_PATH_EXPR = f"substring_index(_metadata.file_path, '/{ROWS}/', -1) AS path"

# A Parquet split can decompress to over a gigabyte. Divide its days among this many tasks so each can sort in memory.
_TASKS_PER_SPLIT = 4


@dataclass(frozen=True)
class MergedTable:
    """The table stored under ``path`` with the given ``schema``. Concurrent writers are not supported.

    Rows are partitioned by the date column ``day``. ``range_key`` is a string or date column in every merge key.
    """

    spark: SparkSession
    path: str
    schema: str
    day: str
    range_key: str

    def _last_number(self, pattern: str) -> int:
        paths = workspace.glob(self.spark, f"{self.path}/{pattern}")
        return max((int(re.findall(r"\d+", path)[-1]) for path in paths), default=-1)

    def _manifest(self) -> dict:
        if (commit_number := self._last_number(f"{MANIFESTS}/*.json")) < 0:
            return {"merges": [], "files": []}
        return json.loads(
            workspace.read_text(
                self.spark, f"{self.path}/{MANIFESTS}/{commit_number}.json"
            )
        )

    def _ranges(self, df: DataFrame, group_expr: str) -> list[dict]:
        aggregations = {
            "low": f"min(string({self.range_key}))",
            "high": f"max(string({self.range_key}))",
        }
        return [
            row.asDict()
            for row in aggregate_by(df, [expr(group_expr)], **aggregations).collect()
        ]

    def merges(self) -> list[int]:
        """Return the commit numbers of the completed merges, oldest first."""
        return self._manifest()["merges"]

    def files(self) -> list[str]:
        """Return the data files in the current manifest."""
        return [file["path"] for file in self._manifest()["files"]]

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the rows in ``files`` (default: all), with the number of the merge that wrote them in ``commit``."""
        paths = [
            f"{self.path}/{ROWS}/{file}"
            for file in (self.files() if files is None else files)
        ]
        return self.spark.read.schema(f"{self.schema}, commit int").parquet(*paths)

    def files_holding(self, df: DataFrame, keys: Sequence[str]) -> list[str]:
        """Return the files that contain a row matching ``df`` on ``keys``, even in a different day partition.

        Reads only the key columns, and only from files whose key range overlaps a per-day key range of ``df``.
        """
        key_ranges = self._ranges(filter_not_null(df, self.range_key), self.day)
        candidate_files = [
            file["path"]
            for file in self._manifest()["files"]
            if file["low"] is not None
            and any(
                file["low"] <= r["high"] and r["low"] <= file["high"]
                for r in key_ranges
            )
        ]
        matched_df = (
            self.read(candidate_files)
            .selectExpr(*keys, _RELATIVE_PATH_EXPR)
            .join(df, list(keys), "left_semi")
        )
        return [path for (path,) in matched_df.select("path").distinct().collect()]

    def within_reach(self, df: DataFrame) -> Column:
        """Return a predicate for ``range_key`` lying in a per-day key range of ``df``. No other rows can match its keys."""
        key_ranges = self._ranges(filter_not_null(df, self.range_key), self.day)
        key = col(self.range_key).cast("string")
        # Plain comparisons are code-generated with the scan; a lambda would materialize and interpret every row.
        range_checks = array(
            lit(False), *[key.between(r["low"], r["high"]) for r in key_ranges]
        )
        return key.isNotNull() & array_contains(range_checks, True)

    def notes(self, name: str, schema: str) -> DataFrame:
        """Read the side table ``name`` across all completed merges."""
        return (
            CommitLog(self.spark, f"{self.path}/{name}")
            .read(self.merges(), schema)
            .drop("commit")
        )

    def _write_rows(
        self, df: DataFrame, unchanged_df: DataFrame | None, commit_number: int
    ) -> list[dict]:
        """Write a commit partitioned by day and return its file statistics. Rebalancing splits oversized days."""
        if unchanged_df is None:
            dfs = [df.hint("rebalance", self.day)]
        else:
            bucket_expr = (
                f"pmod(coalesce(unix_date({self.day}), 0), {_TASKS_PER_SPLIT})"
            )
            dfs = [
                df,
                *[
                    unchanged_df.filter(f"{bucket_expr} = {bucket}")
                    for bucket in range(_TASKS_PER_SPLIT)
                ],
            ]
        output_df = union_all(dfs).selectExpr(
            "*", f"{commit_number} AS commit", f"{self.day} AS day"
        )
        version_path = write_version(
            output_df,
            f"{self.path}/{ROWS}/commit={commit_number}",
            partition_by=["day"],
            compression="zstd",
        )
        return self._ranges(
            self.spark.read.schema(self.schema).parquet(version_path),
            _RELATIVE_PATH_EXPR,
        )

    def replace(
        self,
        files: Sequence[str],
        df: DataFrame,
        unchanged_df: DataFrame | None = None,
        **side_tables: DataFrame,
    ) -> int:
        """Replace ``files`` with the rows of ``df``, and return the commit number of this merge.

        The initial merge also passes the rest of the season as ``unchanged_df``. In that case each task partitions
        its own rows by day without a shuffle, so a day may have several files.
        """
        previous_manifest = self._manifest()
        replaced_files = set(files)
        commit_number = (
            max([self._last_number("*/commit=*"), *previous_manifest["merges"]]) + 1
        )
        side_writes = [
            partial(
                CommitLog(self.spark, f"{self.path}/{name}").write,
                side_tables[name],
                commit_number,
            )
            for name in side_tables
        ]
        new_files, *_ = workspace.run_concurrently(
            self.spark,
            [partial(self._write_rows, df, unchanged_df, commit_number), *side_writes],
        )
        retained_files = [
            file
            for file in previous_manifest["files"]
            if file["path"] not in replaced_files
        ]
        manifest = {
            "merges": [*previous_manifest["merges"], commit_number],
            "files": retained_files + new_files,
        }
        workspace.publish_text(
            self.spark,
            f"{self.path}/{MANIFESTS}/{commit_number}.json",
            json.dumps(manifest),
        )
        return commit_number
