"""Read CSV files in parallel even when their values contain line breaks.

A task that starts in the middle of such a file cannot tell whether it is inside quotes, so reading takes three steps:

1. Tasks scan byte ranges. Each computes its range's first record offset and final quote state for both possible
   initial states: outside quotes and inside quotes.
2. A window function over this small result propagates the quote state through each file, which resolves the first
   record boundary in each range.
3. Tasks extract the records between that boundary and the next range's, and Spark parses them.

File contents are not shuffled. As in Spark's parser, a quote within an unquoted value, such as ``6'2"``, is a literal.
A line can therefore preserve the quote state, flip it, or reset it regardless of the initial state. Offsets start
after any byte order mark (BOM), and for UTF-16 and UTF-32 they are measured in code units instead of bytes.

On file systems that only Spark's own readers support, tasks cannot seek to a byte offset. In that case the ranges are
staged *blocks* of lines from Spark's text reader, and each block is extended with the remainder of its last record.
"""

import codecs
import csv
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count, starmap
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    decode,
    expr,
    from_csv,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dugout.functions.core import quoted
from dugout.operators.columns import aggregate_by, union_all
from dugout.sources.files import escape_glob, locate
from dugout.sources.storage import CSV_OPTIONS
from dugout.workspace import (
    read_head,
    register_pickle_by_value,
    stage,
    stage_with_small_splits,
)

register_pickle_by_value(__name__)

# A task holds one range in memory at a time.
_MOST_RANGE_BYTES = 2**24
_READ_AHEAD_BYTES = 2**16

# Keep blocks small, because Parquet writes and reads at least 100 of them at a time.
_BLOCK_BYTES = 2**18

# The byte orders a BOM can select for each encoding. Without a BOM, Spark defaults to the first.
_BYTE_ORDERS = {
    "utf-16": ["utf-16-be", "utf-16-le"],
    "utf-32": ["utf-32-be", "utf-32-le"],
}

_IN_QUOTES = '(?:[^"]|"")*'
_UNQUOTED = '(?:[^",][^,]*)?'
_LEFT_OPEN = f'(?:(?:"{_IN_QUOTES}")?{_UNQUOTED},)*"{_IN_QUOTES}'

# Patterns for lines that end inside quotes, indexed by initial quote state (0 = outside, 1 = inside).
_ENDS_INSIDE = (
    rf"\A{_LEFT_OPEN}\z",
    rf'\A{_IN_QUOTES}(?:"{_UNQUOTED},{_LEFT_OPEN})?\z',
)

# Schema of a range's scan result: its first record offset and final quote state, each indexed by initial quote state.
_FINDINGS = "firsts array<bigint>, ends array<int>"

_IN_FILE = "PARTITION BY path ORDER BY start"
_EARLIER = f"OVER ({_IN_FILE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _detect_line_terminator(head: bytes) -> bytes:
    """Return CR if the first line in a file's ``head`` ends with a bare CR, otherwise LF."""
    cr_line_pattern = rb'(?:[^"\r\n]++|"[^"]*+")*+\r[^\n]'
    return b"\r" if re.match(cr_line_pattern, head[:_READ_AHEAD_BYTES]) else b"\n"


class _LineBuffer:
    """A buffer of complete lines from a CSV file, with quote state tracking."""

    def __init__(self, content: bytes, line_terminator: bytes):
        self._data = np.frombuffer(content, np.uint8)
        line_breaks = np.flatnonzero(self._data == ord(line_terminator))
        self.starts = np.append(0, line_breaks + 1)
        stops = np.append(line_breaks, len(content))
        self._stops = stops - (
            (stops > self.starts)
            & (np.append(self._data, np.uint8(0))[stops - 1] == ord("\r"))
        )

        lines = self._cut(self.starts, self._stops)
        quoted_indices = pc.indices_nonzero(pc.match_substring(lines, '"')).to_numpy()
        self._ends_inside = np.repeat([[False], [True]], len(lines), axis=1)
        for end_states, pattern in zip(self._ends_inside, _ENDS_INSIDE, strict=True):
            end_states[quoted_indices] = pc.match_substring_regex(
                lines.take(quoted_indices), pattern
            )

    def _cut(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        offsets = np.append(np.stack([starts, stops], axis=1), len(self._data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), buffers).take(
            2 * np.arange(len(starts))
        )

    def sides(self, initial_state: int) -> np.ndarray:
        """Return the quote state (1 = inside quotes) at the start of each line, followed by the final state."""
        from_outside, from_inside = self._ends_inside
        flip_counts = np.append(0, np.cumsum(from_outside & ~from_inside))
        is_reset = np.append(True, from_outside == from_inside)
        last_reset = np.maximum.accumulate(
            np.where(is_reset, np.arange(len(flip_counts)), 0)
        )
        return (
            np.append(initial_state, from_outside)[last_reset]
            + flip_counts
            - flip_counts[last_reset]
        ) % 2

    def openings(self, sides: np.ndarray) -> np.ndarray:
        """Return the indices of the lines that start a record, skipping empty lines."""
        return np.flatnonzero((sides[:-1] == 0) & (self._stops > self.starts))

    def findings(self, offset: int = 0) -> dict:
        """Return the scan result (see ``_FINDINGS``) for a buffer that starts at ``offset``."""
        result = {"firsts": [], "ends": []}
        for quote_states in map(self.sides, (0, 1)):
            first_lines = self.openings(quote_states)
            result["firsts"].append(
                offset + self.starts[first_lines[0]] if len(first_lines) else None
            )
            result["ends"].append(quote_states[-1])
        return result

    def records(self) -> pa.Array:
        """Return the records without line terminators, assuming the buffer starts at a record boundary."""
        quote_states = self.sides(0)
        first_lines = self.openings(quote_states)
        last_lines = np.append(
            np.flatnonzero(quote_states[1:] == 0), len(self.starts) - 1
        )
        return self._cut(
            self.starts[first_lines],
            self._stops[last_lines[np.searchsorted(last_lines, first_lines)]],
        )


def code_unit_size(encoding: str) -> int:
    """Return an encoding's code unit size in bytes, measured by encoding one ASCII character."""
    return len(",".encode(encoding)) - len("".encode(encoding))


class _EncodedFile:
    """A random-access file reader with offsets in code units, starting after any BOM."""

    def __init__(self, file: pa.NativeFile, encoding: str):
        codec_name = codecs.lookup(encoding).name
        head = file.read_at(len(codecs.BOM_UTF32), 0)
        boms = {
            codec: "\ufeff".encode(codec, "ignore")
            for codec in _BYTE_ORDERS.get(codec_name, [codec_name])
        }
        bom_lengths = {
            codec: len(bom) * head.startswith(bom) for codec, bom in boms.items()
        }
        self._file = file
        self._encoding = max(bom_lengths, key=bom_lengths.get)
        self._width = code_unit_size(codec_name)
        self._skipped = bom_lengths[self._encoding]
        self.line_end = _detect_line_terminator(self.outline(0, _READ_AHEAD_BYTES))

    def _read(self, start: int, stop: int) -> bytes:
        offset = self._skipped + start * self._width
        return (
            self._file.read_at((stop - start) * self._width, offset)
            if offset < self._file.size()
            else b""
        )

    def outline(self, start: int, stop: int) -> bytes:
        """Read a range as one byte per code unit. ASCII is preserved, and other units map to non-ASCII bytes."""
        content = self._read(start, stop)
        if self._width == 1:
            return content
        dtype = f"{'<' if self._encoding.endswith('le') else '>'}u{self._width}"
        return (
            np.minimum(np.frombuffer(content, dtype, len(content) // self._width), 255)
            .astype(np.uint8)
            .tobytes()
        )

    def lines(self, start: int, stop: int) -> _LineBuffer:
        """Read the complete lines between two offsets, transcoding UTF-16 and UTF-32 to UTF-8."""
        content = self._read(start, stop)
        if self._width > 1:
            content = content.decode(self._encoding, "replace").encode()
        return _LineBuffer(content, self.line_end)


@contextmanager
def _open_encoded_file(path: str, encoding: str) -> Iterator[_EncodedFile]:
    filesystem, fs_path = locate(path)
    with filesystem.open_input_file(fs_path) as file:
        yield _EncodedFile(file, encoding)


def _scan_range(path: str, start: int, stop: int, encoding: str) -> dict:
    """Return the scan result (see ``_FINDINGS``) for the lines that start within a range."""
    with _open_encoded_file(path, encoding) as file:
        line_terminator = file.line_end
        chunks = [
            line_terminator * (start == 0) + file.outline(max(start - 1, 0), stop)
        ]
        if (first_break := chunks[0].find(line_terminator, 0, -1)) < 0:
            return {"firsts": [None, None], "ends": [0, 1]}
        while not chunks[-1].endswith(line_terminator) and (
            next_chunk := file.outline(stop, stop + _READ_AHEAD_BYTES)
        ):
            chunks.append(b"".join(next_chunk.partition(line_terminator)[:2]))
            stop += len(next_chunk)
    return _LineBuffer(b"".join(chunks)[first_break + 1 :], line_terminator).findings(
        start + first_break
    )


def _resolve_record_starts(scanned_df: DataFrame) -> DataFrame:
    """Replace each range's ``_FINDINGS`` columns with ``first``, its first record offset (null if it has none)."""
    last_reset_expr = (
        f"last(if(ends[0] = ends[1], ends[0] + flips, NULL)) IGNORE NULLS {_EARLIER}"
    )
    return (
        scanned_df.selectExpr("*", f"count_if(ends[0] > ends[1]) {_EARLIER} AS flips")
        .withColumn(
            "first", expr(f"firsts[int((flips + coalesce({last_reset_expr}, 0)) % 2)]")
        )
        .drop("firsts", "ends", "flips")
    )


def align_ranges(
    files: DataFrame, range_bytes: int, tasks: int, encoding: str = "UTF-8"
) -> DataFrame:
    """Split files, given by ``path`` and ``length``, into record-aligned ranges from ``start`` to ``stop``.

    ``has_header`` flags the first range of each file. Other columns are passed through.
    """
    unit_size = code_unit_size(encoding)
    range_units = ceil(range_bytes / unit_size)
    unit_lengths_df = files.withColumn(
        "length", expr(f"(length + {unit_size - 1}) DIV {unit_size}")
    )
    ranges_df = unit_lengths_df.selectExpr(
        "*", f"explode(sequence(0L, length - 1, {range_units})) AS start"
    )
    spark_schema = StructType(
        ranges_df.schema.fields + StructType.fromDDL(_FINDINGS).fields
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def scan_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            stop = min(row["start"] + range_units, row["length"])
            yield pa.RecordBatch.from_pylist(
                [row | _scan_range(row["path"], row["start"], stop, encoding)],
                arrow_schema,
            )

    return (
        _resolve_record_starts(
            ranges_df.repartition(tasks).mapInArrow(scan_ranges, spark_schema)
        )
        .where("first IS NOT NULL")
        .selectExpr(
            "* EXCEPT (start)",
            f"coalesce(lead(first) OVER ({_IN_FILE}), length) AS stop",
            f"row_number() OVER ({_IN_FILE}) = 1 AS has_header",
        )
        .withColumnRenamed("first", "start")
    )


def _normalize_header(header: Sequence[str]) -> list[str]:
    """Lowercase header names and suffix missing or duplicate ones with their index, as Spark's reader does."""
    name_counts = Counter(names := [name.lower() for name in header])
    return [
        name if name and name_counts[name] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(names)
    ]


def _strip_header(
    records: pa.Array, path: str, header: Sequence[str], encoding: str
) -> pa.Array:
    """Validate that the first record matches the table's header, and return the remaining records."""
    (file_header,) = csv.reader(
        [records[0].as_py().removeprefix(codecs.BOM_UTF8).decode(encoding, "replace")]
    )
    if _normalize_header(file_header) != _normalize_header(header):
        raise ValueError(
            f"The header of {path} is {file_header}, but that of the table is {list(header)}"
        )
    return records[1:]


def _parse_ranges(
    runs: DataFrame,
    read_lines: Callable[[dict], _LineBuffer],
    header: Sequence[str],
    extra_columns: Sequence[str],
    encoding: str,
) -> DataFrame:
    """Parse the records of each record-aligned range into string columns, followed by its ``extra_columns``."""

    def extract_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                records = read_lines(row).records().cast(pa.binary())
                if row["has_header"]:
                    records = _strip_header(records, row["path"], header, encoding)
                extra_values = {
                    name: pa.repeat(batch[name][i], len(records))
                    for name in extra_columns
                }
                yield pa.record_batch(extra_values | {"_record": records})

    records_df = runs.mapInArrow(
        extract_records, runs.select(*extra_columns).schema.add("_record", "binary")
    )
    # Unlike decode, a cast accepts malformed UTF-8, which the parser then replaces as it does when reading a file.
    is_utf8 = codecs.lookup(encoding).name == "utf-8"
    text = col("_record").cast("string") if is_utf8 else decode("_record", encoding)
    fields = from_csv(
        text, ", ".join(f"{quoted(name)} string" for name in header), CSV_OPTIONS
    )
    return records_df.select(inline(array(fields)), *extra_columns)


def read_in_ranges(files: DataFrame, header: Sequence[str], encoding: str) -> DataFrame:
    """Read CSV files as string columns, followed by the columns of ``files`` other than ``path`` and ``length``.

    Each task gets as many bytes as Spark's built-in readers would assign to it.
    """

    def read_range(row: dict) -> _LineBuffer:
        with _open_encoded_file(row["path"], encoding) as file:
            return file.lines(row["start"], row["stop"])

    spark = files.sparkSession
    extra_columns = [name for name in files.columns if name not in ("path", "length")]
    sql_conf = spark._jsparkSession.sessionState().conf()
    total_bytes = files.agg(F.sum("length")).first()[0] or 1
    bytes_per_core = max(
        ceil(total_bytes / spark.sparkContext.defaultParallelism),
        sql_conf.filesOpenCostInBytes(),
    )
    task_bytes = min(bytes_per_core, sql_conf.filesMaxPartitionBytes())
    num_tasks = ceil(total_bytes / task_bytes)
    ranges_df = stage(
        align_ranges(files, min(task_bytes, _MOST_RANGE_BYTES), num_tasks, encoding)
    ).repartition(num_tasks)
    return _parse_ranges(
        ranges_df,
        read_range,
        header,
        extra_columns,
        encoding if code_unit_size(encoding) == 1 else "UTF-8",
    )


def _group_lines_into_blocks(
    lines_df: DataFrame, line_terminator: bytes, extra_columns: Sequence[str]
) -> DataFrame:
    """Concatenate the rows of a text scan into blocks, each with ``content`` and the ``_FINDINGS`` columns.

    A block's ``start`` is only a sort key within its file: the input split's offset, then its position in that split.
    """
    content_df = lines_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("start"),
        *extra_columns,
        concat(col("value").cast("binary"), lit(line_terminator)).alias("content"),
    )
    spark_schema = StructType(
        content_df.schema.fields
        + StructType.fromDDL(f"_place bigint, {_FINDINGS}").fields
    )
    arrow_schema = to_arrow_schema(spark_schema)
    block_bytes = _BLOCK_BYTES

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_counter = count()
        for batch in batches:
            size_buckets = (
                np.cumsum(pc.binary_length(batch["content"]).to_numpy(), dtype=np.int64)
                // block_bytes
            )
            group_keys = np.stack(
                [
                    batch["path"].dictionary_encode().indices,
                    batch["start"],
                    size_buckets,
                ]
            )
            block_starts = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))
            grouped_lines = pa.ListArray.from_arrays(
                np.append(block_starts, len(batch)), batch["content"]
            )
            for row, content in zip(
                batch.take(block_starts).to_pylist(),
                pc.binary_join(grouped_lines, b""),
                strict=True,
            ):
                block = {"content": content.as_py(), "_place": next(block_counter)}
                yield pa.RecordBatch.from_pylist(
                    [
                        row
                        | block
                        | _LineBuffer(block["content"], line_terminator).findings()
                    ],
                    arrow_schema,
                )

    return (
        content_df.mapInArrow(build_blocks, spark_schema)
        .withColumn("start", struct("start", "_place"))
        .drop("_place")
    )


def _align_blocks(blocks: DataFrame) -> DataFrame:
    """Align staged blocks to record boundaries by moving each leading partial record to its ``owner`` block."""
    block_keys = ["path", "start"]
    owner_expr = (
        f"last(if(first IS NULL, NULL, start)) IGNORE NULLS {_EARLIER} AS owner"
    )
    owners_df = stage(
        _resolve_record_starts(blocks.select(*block_keys, "firsts", "ends")).selectExpr(
            "*", owner_expr
        )
    )
    resolved_df = blocks.drop("firsts", "ends").join(owners_df, block_keys)
    fragments_df = resolved_df.where(
        "owner IS NOT NULL AND first IS DISTINCT FROM 0"
    ).selectExpr(
        "path",
        "owner",
        "struct(start, substring(content, 1, int(coalesce(first, length(content)))) AS text) AS head",
    )
    ordered_concat_expr = "aggregate(sort_array(collect_list(head)), X'', (joined, next) -> concat(joined, next.text))"
    tails_df = stage(
        aggregate_by(
            fragments_df,
            ["path", col("owner").alias("start")],
            _tail=ordered_concat_expr,
        )
    )
    aligned_content_expr = (
        "concat(substring(content, int(first) + 1), coalesce(_tail, X''))"
    )
    ranges_df = resolved_df.where("first IS NOT NULL").join(
        tails_df, block_keys, "left"
    )
    return ranges_df.withColumns(
        {"content": expr(aligned_content_expr), "has_header": isnull("owner")}
    ).drop("_tail")


def read_in_blocks(
    files: DataFrame, reader: DataFrameReader, header: Sequence[str], encoding: str
) -> DataFrame:
    """Read a few large files like ``read_in_ranges``, but on any file system and at the cost of a staged copy.

    ``reader`` must have the options needed to discover partition columns. File contents are shuffled only if the
    record fragments that cross block boundaries are too large to broadcast. The encoding must use 1-byte code units.
    """
    spark = files.sparkSession
    extra_columns = [name for name in files.columns if name not in ("path", "length")]
    paths_by_terminator: dict[bytes, list[str]] = {}
    for (path,) in files.select("path").collect():
        paths_by_terminator.setdefault(
            _detect_line_terminator(read_head(spark, path, _READ_AHEAD_BYTES)), []
        ).append(escape_glob(path))

    def read_files(line_terminator: bytes, paths: list[str]) -> DataFrame:
        lines_df = reader.text(paths, lineSep=line_terminator.decode())
        ranges_df = _align_blocks(
            stage_with_small_splits(
                _group_lines_into_blocks(lines_df, line_terminator, extra_columns)
            )
        )
        return _parse_ranges(
            ranges_df,
            lambda row: _LineBuffer(row["content"], line_terminator),
            header,
            extra_columns,
            encoding,
        )

    return union_all(starmap(read_files, paths_by_terminator.items()))
