"""Helpers for tasks that read and write binary files on shared storage.

Each task attempt writes uniquely named files and records them in a Parquet manifest that Spark commits. Readers
use only the manifest, so a failed or duplicate attempt leaves at most an orphaned file.
"""

import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from dugout.sources.files import locate
from dugout.workspace import exists, qualify_path


def resolve_new_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, raising ``FileExistsError`` if it already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    return qualify_path(spark, path)


def task_attempt_filename(extension: str) -> str:
    """Return a unique file name for the current task attempt. Names sort by partition id."""
    return f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.{extension}"


def create(path: str) -> pa.NativeFile:
    """Open a new file for sequential writing."""
    filesystem, fs_path = locate(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=2**20)


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for random access with ``read_range``."""
    filesystem, fs_path = locate(path)
    return filesystem.open_input_file(fs_path)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset`` in a single request."""
    data = file.read_at(length, offset)
    if len(data) != length:
        raise ValueError(f"The file ends before byte {offset + length}")
    return data


def read_ranges(
    file: pa.NativeFile, offsets: list[int], lengths: list[int]
) -> list[bytes]:
    """Read multiple byte ranges, coalescing contiguous ones into a single request."""
    chunks, first = [], 0
    for last, (offset, length) in enumerate(zip(offsets, lengths, strict=True)):
        if last + 1 == len(offsets) or offsets[last + 1] != offset + length:
            base = offsets[first]
            data = read_range(file, base, offset + length - base)
            chunks += [
                data[offsets[i] - base : offsets[i] - base + lengths[i]]
                for i in range(first, last + 1)
            ]
            first = last + 1
    return chunks
