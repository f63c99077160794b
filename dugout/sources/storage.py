"""Versioned output tables: *current* tables overwritten by each run, and *snapshots* partitioned by run date.

Every write creates a new ``_versions/<n>`` directory, and readers use the latest version with a ``_SUCCESS``
marker. The previous version stays readable until the new one is complete, and a failed write needs no cleanup.
Nothing is ever deleted: ``retention`` reports which files are safe to remove.

Spark, Hive and Arrow skip directories prefixed with ``_``, so a direct read never combines two versions.
For other tools, the sibling ``_CURRENT`` file holds the relative path of the current version.
"""

import re
from collections.abc import Iterable
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from dugout import workspace
from dugout.layouts import ColumnTypes, to_ddl

FileFormat = Literal["parquet", "csv"]

VERSIONS, POINTER = "_versions", "_CURRENT"

# Readers rely on the _SUCCESS marker to detect completed writes, and some clusters disable it.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Standard CSV: include a header, escape quotes by doubling them, and preserve whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _table_path(root: str, name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name):
        raise ValueError(f"Not a table name: {name!r}")
    return f"{root}/{name}"


def _snapshot_path(root: str, name: str, run_date: date | str) -> str:
    return f"{_table_path(root, name)}/run_date={run_date}"


def _parse_version_number(version: str) -> int:
    return int(version.rpartition("/")[2])


def find_latest_versions(spark: SparkSession, pattern: str) -> list[str]:
    """Return the path of the latest completed version, if any, in each directory matching a glob pattern."""
    markers = workspace.glob(spark, f"{pattern}/{VERSIONS}/[0-9]*/_SUCCESS")
    completed = sorted(
        (marker.removesuffix("/_SUCCESS") for marker in markers),
        key=_parse_version_number,
    )
    return list({version.rpartition("/")[0]: version for version in completed}.values())


def _load_versions(
    spark: SparkSession,
    versions: Iterable[str],
    layout: ColumnTypes | None,
    file_format: FileFormat,
    **options: str,
) -> DataFrame:
    if file_format == "csv":
        options |= {**CSV_OPTIONS, "multiLine": True, "inferSchema": layout is None}
    return spark.read.load(
        list(versions), format=file_format, schema=layout and to_ddl(layout), **options
    )


def _read(
    spark: SparkSession,
    path: str,
    layout: ColumnTypes | None,
    file_format: FileFormat,
    **options: str,
) -> DataFrame:
    versions = find_latest_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"No finished table at {path}")
    return _load_versions(spark, versions, layout, file_format, **options)


def write_version(
    df: DataFrame,
    path: str,
    file_format: FileFormat = "parquet",
    partition_by: Iterable[str] = (),
    **options: str,
) -> str:
    """Write the next version under ``path`` and return the new version's path."""
    existing_versions = workspace.glob(df.sparkSession, f"{path}/{VERSIONS}/[0-9]*")
    version = f"{path}/{VERSIONS}/{max(map(_parse_version_number, existing_versions), default=0) + 1}"
    options |= _SUCCESS_MARKER_OPTIONS | (CSV_OPTIONS if file_format == "csv" else {})
    df.write.partitionBy(*partition_by).save(version, format=file_format, **options)
    return version


def _replace(df: DataFrame, path: str, file_format: FileFormat) -> DataFrame:
    version = write_version(df, path, file_format)
    workspace.publish_text(
        df.sparkSession,
        f"{path}/{POINTER}",
        f"{VERSIONS}/{_parse_version_number(version)}\n",
    )
    return _load_versions(df.sparkSession, [version], dict(df.dtypes), file_format)


def write_current(
    df: DataFrame, root: str, name: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Overwrite the table ``<root>/<name>`` and return it read back from storage."""
    return _replace(df, _table_path(root, name), file_format)


def read_current(
    spark: SparkSession,
    root: str,
    name: str,
    layout: ColumnTypes | None = None,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Read a table written by ``write_current``. Raise ``FileNotFoundError`` if no write has completed."""
    return _read(spark, _table_path(root, name), layout, file_format)


def write_snapshot(
    df: DataFrame,
    root: str,
    name: str,
    run_date: date,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Overwrite the ``run_date`` partition of ``<root>/<name>``, even if ``df`` is empty, and read it back."""
    return _replace(df, _snapshot_path(root, name, run_date), file_format)


def has_snapshot(spark: SparkSession, root: str, name: str, run_date: date) -> bool:
    """Return whether the table ``<root>/<name>`` has a completed snapshot for ``run_date``."""
    return bool(find_latest_versions(spark, _snapshot_path(root, name, run_date)))


def read_snapshot(
    spark: SparkSession,
    root: str,
    name: str,
    run_date: date,
    layout: ColumnTypes | None = None,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Read one snapshot written by ``write_snapshot``. Raise ``FileNotFoundError`` if it is missing or incomplete."""
    return _read(spark, _snapshot_path(root, name, run_date), layout, file_format)


def read_snapshots(
    spark: SparkSession,
    root: str,
    name: str,
    layout: ColumnTypes | None = None,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Read all completed snapshots written by ``write_snapshot``, with ``run_date`` as a partition column."""
    pattern = _snapshot_path(root, name, "*")
    schema = layout and {**layout, "run_date": "date"}
    return _read(spark, pattern, schema, file_format, basePath=_table_path(root, name))
