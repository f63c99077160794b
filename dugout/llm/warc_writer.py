"""Write web pages as ZIP-packaged WARC archives with a WACZ-style layout.

Each package contains a WARC file (stored without ZIP compression so that record byte ranges stay valid), a CDXJ
index of those ranges and a ``datapackage.json``. A ``packages`` table in the same directory lists completed packages.

Each row produces one record, regardless of page size. A null ``html`` becomes an empty payload, a null ``url``
becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded. A null ``page_id`` is omitted
from its record and ranks last when choosing the response. Among duplicate rows, only one can be the response that
revisit records refer to. An empty table produces a directory with no packages.
"""

import json
import re
import uuid
import zipfile
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    expr,
    lit,
    nullif,
    sha1,
    sha2,
    unhex,
)

from dugout.llm.corpus import null_to_empty
from dugout.llm.files import task_attempt_filename, create, resolve_new_path
from dugout.llm.warc_records import format_record
from dugout.operators.columns import aggregate_by, union_all
from dugout.operators.joins import allow_skew_split
from dugout.operators.ranking import first_per_key

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_WARC_NAME = "data.warc.gz"
_INDEX_NAME = "index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The index is sorted in memory, so each task rolls over to a new package after this many records.
_RECORDS_PER_PACKAGE = 100_000
_ROWS_AT_ONCE = 64
_REPEATS_AT_ONCE = 2**16


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per WARC record. Responses have a ``payload``; revisits have the response's ``original_url``."""
    payload = null_to_empty("html").cast("binary")
    hashed = pages.select(
        col("page_id").cast("bigint"),
        coalesce(nullif(col("url").cast("string"), lit("")), lit("about:blank")).alias(
            "url"
        ),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        unhex(sha1(payload)).alias("sha1"),
        # SHA-1 collisions can be crafted, so deduplicate payloads by SHA-256.
        sha2(payload, 256).alias("identity"),
    )
    is_small = col("size") < min_revisit_bytes
    eligible = hashed.filter(~is_small)
    response_order = [desc_nulls_last("page_id"), "url"]

    # Revisits need no payload, so even a page that makes up a third of the table is shuffled only once per task.
    captures = aggregate_by(
        eligible, ["identity", "sha1", "size", "page_id", "url"], copies="count(*)"
    )
    originals = first_per_key(captures, ["identity"], response_order)
    originals = originals.selectExpr(
        "identity", "page_id AS original_id", "url AS original_url"
    )
    n_revisits = expr("copies - int(page_id <=> original_id AND url = original_url)")
    counts = (
        captures.join(allow_skew_split(originals), "identity")
        .withColumn("copies", n_revisits)
        .filter("copies > 0")
    )
    # Explode in two steps to bound the array size for heavily duplicated rows.
    revisits = counts.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {_REPEATS_AT_ONCE})) AS done"
    ).selectExpr(
        "* EXCEPT (copies, done, original_id)",
        f"explode(array_repeat(true, int(least(copies - done, {_REPEATS_AT_ONCE})))) AS revisits",
    )
    responses = first_per_key(eligible, ["identity"], response_order)
    return union_all([responses, revisits, hashed.filter(is_small).drop("identity")])


def _build_record(row: dict, captured_at: datetime) -> tuple[bytes, dict]:
    """Return the serialized WARC record and the CDXJ index entry for a row."""
    url, original_url = (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), row[name] or "")
        for name in ("url", "original_url")
    )
    digest = f"sha1:{b32encode(row['sha1']).decode()}"
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    # Derive the response ID from the payload hash so that revisits in other tasks can reference it without a lookup.
    response_id = (
        uuid.uuid5(uuid.NAMESPACE_URL, f"urn:sha256:{row['identity']}")
        if row["identity"]
        else uuid.uuid4()
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{response_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if row["revisits"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{response_id.urn}>",
            "WARC-Refers-To-Target-URI": original_url,
            "WARC-Refers-To-Date": date,
        }
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    entry = {
        "url": url,
        "mime": "warc/revisit" if row["revisits"] else "text/html",
        "status": 200,
        "digest": digest,
    }
    return format_record(fields, headers.encode() + (row["payload"] or b"")), entry


def _to_surt_key(url: str) -> str:
    """Convert a URL to a SURT key (``com,example)/path``), reversing the host so that a site's pages sort together.

    A leading ``!`` is escaped because CDXJ lines that start with it are not treated as entries.
    """
    host, rest = re.fullmatch(r"(?:[a-z]+://)?([^/?#]*)([^#]*).*", url.lower()).groups()
    return re.sub(
        r"\A!",
        "%21",
        f"{','.join(reversed(host.removeprefix('www.').split('.')))}){rest or '/'}",
    )


def _write_package(path: str, rows: Iterable[dict], captured_at: datetime) -> int:
    """Write one package sequentially and return its record count."""
    index_lines, size, checksum = [], 0, sha256()
    with create(path) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(
            zipfile.ZipInfo(f"archive/{_WARC_NAME}"), "w", force_zip64=True
        ) as warc:
            for row in rows:
                record, entry = _build_record(row, captured_at)
                entry |= {"filename": _WARC_NAME, "offset": size, "length": len(record)}
                index_lines.append(
                    f"{_to_surt_key(entry['url'])} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"
                )
                size += warc.write(record)
                checksum.update(record)
        index = "".join(sorted(index_lines)).encode()
        package.writestr(zipfile.ZipInfo(f"indexes/{_INDEX_NAME}"), index)
        contents = ("archive", _WARC_NAME, checksum, size), (
            "indexes",
            _INDEX_NAME,
            sha256(index),
            len(index),
        )
        resources = [
            {
                "name": name,
                "path": f"{folder}/{name}",
                "hash": f"sha256:{hasher.hexdigest()}",
                "bytes": length,
            }
            for folder, name, hasher, length in contents
        ]
        manifest = {"profile": "data-package", "resources": resources}
        package.writestr(
            zipfile.ZipInfo("datapackage.json"), json.dumps(manifest, indent=2)
        )
    return len(index_lines)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = EPOCH,
) -> None:
    """Write a table of ``page_id``, ``url`` and ``html`` to a new directory of packages. Other columns are ignored.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id``
    becomes the response and the others become revisit records. Smaller payloads are always written as responses.
    """
    path, captured_at = resolve_new_path(
        pages.sparkSession, path
    ), captured_at.astimezone(UTC)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(row, _ROWS_AT_ONCE)
            for batch in batches
            for row in range(0, len(batch), _ROWS_AT_ONCE)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for first_row in rows:
            name = task_attempt_filename("wacz")
            package_rows = chain([first_row], islice(rows, _RECORDS_PER_PACKAGE - 1))
            yield pa.record_batch(
                {
                    "file": [name],
                    "records": [
                        _write_package(f"{path}/{name}", package_rows, captured_at)
                    ],
                }
            )

    packages = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, "file string, records bigint"
    )
    packages.write.parquet(f"{path}/packages")
