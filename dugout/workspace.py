"""Utilities for Hadoop-compatible filesystems and for staging intermediate results on shared storage.

Intermediate results are written under ``spark.checkpoint.dir``, which every node can read, so they
survive executor loss.
"""

import re
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import partial
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_JOBS_AT_ONCE = 8

# Spark splits Parquet files only at row group boundaries, and row groups default to 128 MB.
_SMALL_ROW_GROUPS = {"parquet.block.size": 2**21}

# Matches the temporary path that a file is written to before being renamed to its destination.
DRAFT_PATTERN = "/_draft-[0-9a-f]{32}"

# Directories staged by this thread in its innermost ``scratch`` block.
_SCRATCH: ContextVar[list[str]] = ContextVar("scratch")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the form Spark reports for input files."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths matching a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def find(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Recursively find fully qualified paths matching a glob pattern under ``root``, skipping hidden directories."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, root)
    if not filesystem.globStatus(hadoop_path):
        return []
    return glob(spark, f"{root}/{pattern}") + find(spark, f"{root}/[^_.]*", pattern)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def read_head(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(size))


def _make_temp_path(path: str) -> str:
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def atomic_replace(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the fully written file ``draft`` to ``path``, overwriting any existing file."""
    (filesystem, target), (_, source) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, draft)
    # Some filesystems require an explicit OVERWRITE option to rename onto an existing file.
    if not filesystem.rename(source, target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            filesystem.getUri(), filesystem.getConf()
        ).rename(source, target, options)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, so readers never see partial content."""
    temp_path = _make_temp_path(path)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    atomic_replace(spark, temp_path, path)


@contextmanager
def draft_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique path for a hidden temporary directory next to ``path``, and delete it on exit."""
    temp_path = _make_temp_path(path)
    try:
        yield temp_path
    finally:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        filesystem.delete(hadoop_path, True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="dugout-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory. Jobs write there when given no output location."""
    return f"{get_checkpoint_dir(spark)}/dugout/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _store(
    df: DataFrame, partition_by: Sequence[str], **options: object
) -> tuple[DataFrame, str]:
    """Write a DataFrame to a new staging directory that is deleted when the application exits."""
    spark = df.sparkSession
    path = new_scratch_dir(spark, "stage")
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path), path


def _delete_staged_dir(spark: SparkSession, stored: str) -> None:
    """Delete a directory created by ``_store`` without waiting for the application to exit."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, stored)
    filesystem.delete(hadoop_path, True)
    filesystem.cancelDeleteOnExit(hadoop_path)


def _register_staged_path(table: DataFrame, path: str) -> DataFrame:
    _SCRATCH.get([]).append(path)
    return table


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet, retained until the application or an enclosing ``scratch`` block exits.

    Unlike a checkpoint, this allows column and partition pruning downstream and gives the planner
    accurate size statistics.
    """
    return _register_staged_path(*_store(df, partition_by))


def stage_with_small_splits(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Stage a DataFrame with small row groups, so expensive processing can be parallelized without a shuffle."""
    return _register_staged_path(
        *_store(df, partition_by, compression="zstd", **_SMALL_ROW_GROUPS)
    )


@contextmanager
def staged(df: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Stage a DataFrame and delete it on exit, so long-running streams do not accumulate staged data."""
    staged_df, path = _store(df, partition_by)
    try:
        yield staged_df
    finally:
        _delete_staged_dir(df.sparkSession, path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread staged in the block. Results must be written elsewhere before then."""
    token = _SCRATCH.set(paths := [])
    try:
        yield
    finally:
        _SCRATCH.reset(token)
        for path in paths:
            _delete_staged_dir(spark, path)


def apply_staged_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply transformations in sequence, staging each result as the input to the next.

    Once a result is written, the previous result and any data staged within the step are deleted, so a chain of
    any length retains at most two results at a time.
    """
    spark, previous_path = df.sparkSession, None
    for step in steps:
        with scratch(spark):
            df, path = _store(step(df), ())
        if previous_path:
            _delete_staged_dir(spark, previous_path)
        previous_path = path
    return _register_staged_path(df, previous_path) if previous_path else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def stage_all(*tables: DataFrame) -> list[DataFrame]:
    """Stage several independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(stage, df) for df in tables]
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    On failure, pending actions are skipped and the first error is raised once running actions have finished.
    """
    failed = threading.Event()

    def run_action(action: Callable[[], T]) -> T | None:
        try:
            return None if failed.is_set() else action()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(_JOBS_AT_ONCE) as pool:
        # Each action gets a copy of the caller's job group and other thread-local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
    return [future.result() for future in futures]
