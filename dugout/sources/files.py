"""List files as DataFrames and read them from within tasks.

Spark's built-in readers skip names that start with ``_`` or ``.``, and cannot read arbitrary byte ranges. When
either is needed, tasks use Arrow's file systems, which support shared mounts, HDFS, S3 and GCS.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat_ws, unix_millis
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from dugout import workspace

workspace.register_pickle_by_value(__name__)

# Hadoop URI schemes mapped to their Arrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Matches a Hadoop glob metacharacter.
GLOB_CHAR_PATTERN = r"[\[\]{}*?\\]"

# Directories have a null size.
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.timestamp("us", "UTC")}
)

# Repartition the listing at this many directory levels, enough to reach a table's date partitions and commits.
_DISTRIBUTED_LISTING_DEPTH = 3


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and the path within it."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", path
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), fs_path
    return fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}://{authority}{quote(fs_path)}"
    )


def tasks_can_open(spark: SparkSession, path: str) -> bool:
    """Check whether Arrow supports the path's file system."""
    try:
        locate(workspace.qualify_path(spark, path))
    except (pa.ArrowException, OSError):
        return False
    return True


def file_metadata_columns() -> list[Column]:
    """Return columns for a row's source ``file`` and its ``stamp``, a fingerprint of size and modification time."""
    fingerprint = concat_ws(
        "@", "_metadata.file_size", unix_millis("_metadata.file_modification_time")
    )
    return [col("_metadata.file_path").alias("file"), fingerprint.alias("stamp")]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers match the path literally."""
    return re.sub(GLOB_CHAR_PATTERN, r"\\\g<0>", path)


def readable_path(file: str) -> str:
    """Convert a ``file`` URI from ``file_metadata_columns`` to a reader path that matches only that file."""
    return escape_glob(unquote(file))


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_metadata_columns`` for each file Spark would read at a path, without opening any of them."""
    return spark.read.load(path, "binaryFile").select(*file_metadata_columns())


def _make_directory_lister(
    recursive: bool,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def list_directory(directory: str) -> Iterator[dict]:
        filesystem, fs_path = locate(directory)
        for entry in filesystem.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True, recursive=recursive)
        ):
            if entry.is_file or not recursive:
                size = entry.size if entry.is_file else None
                yield {
                    "path": directory + entry.path.removeprefix(fs_path),
                    "size": size,
                    "modified": entry.mtime,
                }

    def expand_directories(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["size"].is_valid()).cast(_LISTING_SCHEMA)
            for directory in batch.filter(batch["size"].is_null())["path"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(list_directory(directory)), _LISTING_SCHEMA
                )

    return expand_directories


def list_all_files(spark: SparkSession, root: str) -> DataFrame:
    """List the full ``path``, ``size`` and ``modified`` time of every file under ``root``, including hidden files."""
    if not workspace.exists(spark, root):
        raise FileNotFoundError(f"No folder at {root}")
    entries_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [{"path": workspace.qualify_path(spark, root)}], _LISTING_SCHEMA
        )
    )
    for depth in range(_DISTRIBUTED_LISTING_DEPTH + 1):
        partitioned_df = (
            entries_df.repartition(spark.sparkContext.defaultParallelism, "path")
            if depth
            else entries_df
        )
        entries_df = partitioned_df.mapInArrow(
            _make_directory_lister(recursive=depth == _DISTRIBUTED_LISTING_DEPTH),
            from_arrow_schema(_LISTING_SCHEMA),
        )
    return entries_df


def _read_file_content(path: Column, arrow_type: pa.DataType) -> Column:
    def read_file(file_path: str) -> bytes:
        filesystem, fs_path = locate(file_path)
        with filesystem.open_input_file(fs_path) as file:
            return file.read()

    def read_batch(paths: pa.Array) -> pa.Array:
        return pa.array(
            [read_file(file_path) for file_path in paths.to_pylist()], arrow_type
        )

    return arrow_udf(read_batch, from_arrow_type(arrow_type))(path)


def read_file_text(path: Column) -> Column:
    """Read the small UTF-8 file at each path as a string. Hidden files are supported."""
    return _read_file_content(path, pa.string())


def read_file_bytes(path: Column) -> Column:
    """Read the file at each path as binary. A task holds a whole batch in memory, so partition by file size."""
    return _read_file_content(path, pa.binary())
