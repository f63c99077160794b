"""Read ZIP-packaged WARC archives (WACZ) in place, without extracting them.

A package's central directory locates its WARC members and CDXJ indexes. The indexes are loaded into a DataFrame
with each record's byte range in the package. It can be filtered freely, and the remaining ranges are distributed
across tasks, so a package of any size is read in parallel and a single page costs a single request.

Records are read in full regardless of size, and each index entry produces one row. Missing fields are null, and
empty input gives an empty result. An error is raised for a corrupt package or record, a package without an index,
or an index whose entry count differs from the count recorded by its writer.
"""

import json
import posixpath
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from dugout.llm.batches import slice_by_size, find_equal_runs
from dugout.llm.corpus import get_shuffle_partitions
from dugout.llm.files import open_random_access, read_ranges
from dugout.llm.warc_records import GZIP_WBITS, parse_record, payload_digest
from dugout.llm.zip_directory import (
    STORED,
    ZipMember,
    get_data_offset,
    inflate,
    list_members,
    stream_member,
)
from dugout.operators.columns import aggregate_by
from dugout.operators.joins import allow_skew_split
from dugout.workspace import qualify_path, stage

_INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "original_record_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_INDEX_BATCH_SIZE = 10_000

# Input split size. Records that start in the same split of a package are read by the same task.
_SPLIT_BYTES = 2**24


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``records`` count of each package that ``write_archives`` completed in a folder."""
    packages_df = spark.read.schema("file string, records bigint").parquet(
        f"{folder}/packages"
    )
    return packages_df.select(
        concat(lit(f"{qualify_path(spark, folder)}/"), "file").alias("path"), "records"
    )


def _iter_index_lines(file: pa.NativeFile, index: ZipMember) -> Iterator[bytes]:
    chunks = stream_member(file, index)
    partial_line = b""
    for chunk in inflate(chunks, GZIP_WBITS) if index.name.endswith(".gz") else chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _entries(path: str) -> Iterator[dict]:
    with open_random_access(path) as file:
        members = list_members(file)
        warcs = {
            posixpath.basename(member.name): member
            for member in members
            if member.name.startswith("archive/")
        }
        data_offsets = {
            name: get_data_offset(file, member)
            for name, member in warcs.items()
            if member.method == STORED
        }
        indexes = [
            member
            for member in members
            if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", member.name)
        ]
        if not indexes:
            raise ValueError(f"{path} has no index")
        for line in (
            line for index in indexes for line in _iter_index_lines(file, index)
        ):
            if not line.strip() or line.startswith(b"!"):
                continue
            _, timestamp, entry_json = line.decode().split(" ", 2)
            entry = json.loads(entry_json)
            name, offset, length = (
                posixpath.basename(entry["filename"]),
                int(entry["offset"]),
                int(entry["length"]),
            )
            if name not in data_offsets or offset + length > warcs[name].size:
                raise ValueError(
                    f"{path} has no stored member {name} that reaches byte {offset + length}"
                )
            byte_range = {"offset": data_offsets[name] + offset, "length": length}
            yield {
                "path": path,
                "url": entry.get("url"),
                "timestamp": timestamp,
                **byte_range,
            }


def _iter_validated_entries(path: str, records: int | None = None) -> Iterator[dict]:
    entry_count = 0
    for entry_count, entry in enumerate(_entries(path), 1):
        yield entry
    if records not in (None, entry_count):
        raise ValueError(
            f"{path} was written with {records} records, but its index has {entry_count}"
        )


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return the ``path``, ``url``, ``timestamp``, ``offset`` and ``length`` of each record in the given packages.

    The input needs a ``path`` column. If it also has ``records``, each index's entry count is validated against it.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for row in batch.to_pylist()
            for entry in _iter_validated_entries(**row)
        )
        while rows := list(islice(entries, _INDEX_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)

    partitioned_df = packages_df.select(
        packages_df.colRegex("`path|records`")
    ).repartition(get_shuffle_partitions(packages_df), "path")
    return partitioned_df.mapInArrow(read_partition, from_arrow_schema(_INDEX_SCHEMA))


def _record_to_row(data: bytes) -> dict:
    fields, payload = parse_record(data)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "original_record_id": fields.get("warc-refers-to"),
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
        "payload": payload,
    }


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the records referenced by rows from ``read_index``, with the size and digest of their own payloads."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in (
                batch[rows]
                for rows in find_equal_runs(
                    batch["path"].to_numpy(zero_copy_only=False)
                )
            ):
                with open_random_access(entries["path"][0].as_py()) as file:
                    for chunk in (
                        entries[rows] for rows in slice_by_size(entries["length"])
                    ):
                        raw_records = read_ranges(
                            file,
                            chunk["offset"].to_pylist(),
                            chunk["length"].to_pylist(),
                        )
                        yield pa.RecordBatch.from_pylist(
                            [_record_to_row(data) for data in raw_records],
                            _RECORDS_SCHEMA,
                        )

    ranges_df = index_df.select("path", "offset", "length")
    partitioned_df = ranges_df.repartition(
        get_shuffle_partitions(index_df), "path", expr(f"offset DIV {_SPLIT_BYTES}")
    )
    return partitioned_df.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and give each revisit record the payload size and digest of the response it references.

    ``refers_to`` is that response's ``page_id``. All three columns are null if the response is not in ``records``.
    """
    headers_df = stage(records.drop("payload"))
    responses_df = headers_df.where("record_type = 'response'").withColumn(
        "original_record_id", col("record_id")
    )
    originals_df = aggregate_by(
        responses_df,
        ["original_record_id"],
        original="max(struct(page_id, payload_bytes, payload_digest))",
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_columns = {
        name: col("original")[name] for name in ("payload_bytes", "payload_digest")
    }
    revisits_df = headers_df.where(is_revisit).join(
        allow_skew_split(originals_df), "original_record_id", "left"
    )
    revisits_df = revisits_df.withColumns(
        payload_columns | {"refers_to": col("original.page_id")}
    ).drop("original")
    return headers_df.where(~is_revisit).unionByName(
        revisits_df, allowMissingColumns=True
    )
