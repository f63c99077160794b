"""Read individual CSV tables, or load all tables under a storage root as a catalog."""

import logging
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from dugout import workspace
from dugout.functions.core import quoted
from dugout.layouts import STORED_SCHEMAS, ColumnTypes
from dugout.operators.casting import nullify_non_finite, parse_columns, with_string_key
from dugout.operators.columns import rename_by_position, with_expressions
from dugout.sources.csv_ranges import read_in_blocks, read_in_ranges, code_unit_size
from dugout.sources.files import GLOB_CHAR_PATTERN, tasks_can_open
from dugout.sources.storage import CSV_OPTIONS, VERSIONS, find_latest_versions

log = logging.getLogger(__name__)

# Candidate types for schema inference, most specific first, each with the regex its values must match.
# Values with a leading zero are treated as codes rather than numbers.
_INFERABLE = {
    "bigint": r"[-+]?(0|[1-9]\d{0,17})",
    "double": r"[-+]?(((0|[1-9]\d{0,17})(\.\d*)?|\.\d+)([eE][-+]?\d+)?|Infinity|inf)",
    "boolean": "(?i)true|false",
}

_PART_FILE = r"(/[^/=]+=[^/]*)*/part-[^/]*\z"

_WHOLE_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
_WHOLE_RECORD = rf"\A{_WHOLE_FIELD}(?:,{_WHOLE_FIELD})*+\z"


def _infer_types(texts: DataFrame) -> DataFrame:
    """Cast each string column to the most specific type that fits all of its values.

    Spark's schema inference supports only one null marker, so a single ``N/A`` would leave a column as a string.
    """
    string_columns = [name for name, dtype in texts.dtypes if dtype == "string"]
    if not string_columns:
        return texts
    cleaned_df = parse_columns(texts, dict.fromkeys(string_columns, "string"))

    def build_inference_expr(name: str) -> str:
        cases = [
            rf"WHEN every({name} RLIKE r'\A({pattern})\z') THEN '{dtype}'"
            for dtype, pattern in _INFERABLE.items()
        ]
        return f"CASE {' '.join(cases)} ELSE 'string' END"

    dtypes = cleaned_df.selectExpr(
        *[build_inference_expr(quoted(name)) for name in string_columns]
    ).first()
    casts = {
        name: f"CAST({quoted(name)} AS {dtype})"
        for name, dtype in zip(string_columns, dtypes, strict=True)
    }
    return nullify_non_finite(with_expressions(cleaned_df, casts))


def _normalize_column_name(column: str) -> str:
    """Lowercase a column name and remove underscores, so that ``rowId`` matches ``row_id``."""
    return column.lower().replace("_", "")


def _resolve_data_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the table path or, for a versioned table, the latest committed version for each run date."""
    for pattern in (path, f"{path}/run_date=*"):
        if workspace.glob(spark, f"{pattern}/{VERSIONS}"):
            return find_latest_versions(spark, pattern)
    return [path]


def _has_multiline_records(spark: SparkSession, paths: list[str]) -> bool:
    """Check whether any line ends inside quotes. The scan is splittable and stops at the first match."""
    lines_df = spark.read.text(paths, pathGlobFilter="*.csv")
    return not lines_df.filter(
        col("value").contains('"') & ~col("value").rlike(_WHOLE_RECORD)
    ).isEmpty()


def _base_path_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the reader options that preserve partition columns when reading individual files of a table."""
    return {} if workspace.is_file(spark, path) else {"basePath": path}


def _has_positional_names(columns: Sequence[str]) -> bool:
    """Check whether Spark may have renamed missing or duplicate column names, which fails its header validation."""
    base_names = [
        name.lower().removesuffix(str(i))
        for i, name in enumerate(columns)
        if name.endswith(str(i))
    ]
    return "_c" in base_names or len(set(base_names)) < len(base_names)


def _read_as_strings(
    spark: SparkSession, path: str, encoding: str, spans_lines: bool | None
) -> DataFrame:
    """Read a table's data columns as strings, followed by any partition columns."""
    # Spark's line reader searches for single-byte terminators, so it would split multi-byte code units.
    paths = _resolve_data_paths(spark, path)
    is_wide_encoding = code_unit_size(encoding) > 1
    if is_wide_encoding or spans_lines is None:
        spans_lines = is_wide_encoding or _has_multiline_records(spark, paths)
    listing_options = {"pathGlobFilter": "*.csv"} | (
        {} if paths == [path] else {"basePath": path}
    )
    # With enforceSchema disabled, the read fails if any file's header differs from the first file's.
    reader = spark.read.options(
        **CSV_OPTIONS, **listing_options, encoding=encoding, enforceSchema=False
    )
    if not spans_lines and not _has_positional_names(
        (single_line_df := reader.csv(paths)).columns
    ):
        return single_line_df
    files_df = spark.read.load(paths, "binaryFile", **listing_options).drop(
        "content", "modificationTime"
    )
    # Spark treats file names as glob patterns when it infers the header in multiLine mode.
    has_no_glob_chars = files_df.filter(col("path").rlike(GLOB_CHAR_PATTERN)).isEmpty()
    multiline_df = reader.csv(
        paths, None if has_no_glob_chars else reader.csv(paths).schema, multiLine=True
    )
    num_partition_columns = len(files_df.columns) - len(["path", "length"])
    header = multiline_df.columns[: len(multiline_df.columns) - num_partition_columns]
    if tasks_can_open(spark, path):
        return read_in_ranges(files_df, header, encoding)
    if is_wide_encoding:
        log.warning(
            "Each file of %s is read by one task, because of its encoding and its store",
            path,
        )
        return multiline_df

    # Block reads need a staged copy, so use them only for files that Spark rejects or that are too large for one task.
    sql_conf = spark._jsparkSession.sessionState().conf()
    max_task_bytes = (
        0 if _has_positional_names(header) else sql_conf.filesMaxPartitionBytes()
    )
    if (large_files_df := files_df.filter(col("length") > max_task_bytes)).isEmpty():
        return multiline_df
    small_file_rows_df = multiline_df.filter(
        col("_metadata.file_size") <= max_task_bytes
    )
    return small_file_rows_df.union(
        read_in_blocks(
            large_files_df,
            spark.read.options(**_base_path_options(spark, path)),
            header,
            encoding,
        )
    )


def read_csv_table(
    spark: SparkSession,
    path: str,
    layout: ColumnTypes | None = None,
    encoding: str = "UTF-8",
    spans_lines: bool | None = None,
) -> DataFrame:
    """Read a CSV file or directory with a header, using ``layout`` as the schema or inferring one if omitted.

    Files of any size are split across tasks. Multiline values require an extra pass to find record boundaries.
    Set ``spans_lines`` to ``True`` or ``False`` to skip the scan that detects them.

    An unnamed column is named ``_c`` plus its zero-based index, and duplicate names get their index as a suffix.
    A file containing only blank lines yields no columns and no rows.
    """
    raw_df = _read_as_strings(spark, path, encoding, spans_lines)
    if layout is None:
        return with_string_key(_infer_types(raw_df), "fg_id")
    source_columns = {_normalize_column_name(name): name for name in raw_df.columns}
    if missing_columns := [
        name for name in layout if _normalize_column_name(name) not in source_columns
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    selected_df = raw_df.selectExpr(
        *[
            f"string({quoted(source_columns[_normalize_column_name(name)])}) AS {quoted(name)}"
            for name in layout
        ]
    )
    return parse_columns(selected_df, layout)


def ingest_csv_export(
    spark: SparkSession,
    paths: str | Sequence[str],
    layout: ColumnTypes,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read downloaded exports, mapping columns to ``layout`` by position. Fail if the column count differs.

    Fields must not span lines, which lets Spark split files of any size.
    """
    reader = spark.read.options(**CSV_OPTIONS, encoding=encoding, mode="FAILFAST")
    raw_df = reader.csv(paths if isinstance(paths, str) else list(paths))
    return parse_columns(rename_by_position(raw_df, list(layout)), layout)


def _find_versioned_tables(spark: SparkSession, root: str) -> set[str]:
    """Find the current-state and snapshot tables under ``root`` whose latest version is stored as CSV."""
    directories = [
        versions_path.removesuffix(f"/{VERSIONS}")
        for versions_path in workspace.find(spark, root, VERSIONS)
    ]
    return {
        re.sub(r"/run_date=[^/]*\Z", "", directory)
        for directory in directories
        if "/commit=" not in directory
        for version in find_latest_versions(spark, directory)
        if workspace.glob(spark, f"{version}/part-00000-*.csv")
    }


def find_csv_tables(
    spark: SparkSession, root: str, exclude: Sequence[str] = ("output",)
) -> dict[str, str]:
    """Map the name of each CSV table under ``root`` to its path, skipping the directories named in ``exclude``.

    A table is a ``<name>.csv`` file, or a ``<name>`` directory of part files or versions. Tables with no committed
    write are skipped, and duplicate table names raise ``ValueError``.
    """
    files_df = spark.read.load(
        root, format="binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    unversioned_locations = {
        location
        for (location,) in files_df.select(regexp_replace("path", _PART_FILE, ""))
        .distinct()
        .collect()
    }
    prefix = workspace.qualify_path(spark, root)
    locations = [
        location
        for location in sorted(
            unversioned_locations | _find_versioned_tables(spark, root)
        )
        if set(exclude).isdisjoint(location.removeprefix(prefix).split("/"))
    ]
    names = [location.rsplit("/", 1)[-1].removesuffix(".csv") for location in locations]
    if duplicate_names := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(
            f"More than one table under {root} is called {', '.join(duplicate_names)}"
        )
    return {
        name: location
        for name, location in zip(names, locations, strict=True)
        if _resolve_data_paths(spark, location)
    }


def scan_catalog(
    spark: SparkSession,
    root: str,
    exclude: Sequence[str] = ("output",),
    layouts: Mapping[str, ColumnTypes] = STORED_SCHEMAS,
    encoding: str = "UTF-8",
) -> dict[str, DataFrame]:
    """Load every CSV table under ``root``, keyed by name. Pass ``exclude=()`` to include previous outputs."""
    tables = find_csv_tables(spark, root, exclude)
    loaders = [
        partial(read_csv_table, spark, path, layouts.get(name), encoding)
        for name, path in tables.items()
    ]
    return dict(zip(tables, workspace.run_concurrently(spark, loaders), strict=True))
