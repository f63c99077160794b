"""Serialize and parse WARC 1.1 records. Each is compressed independently so that it can be read by byte range."""

import re
import zlib
from base64 import b32encode
from collections.abc import Mapping
from hashlib import sha1
from typing import NamedTuple

GZIP_WBITS = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4
_HEADER_TERMINATOR = b"\r\n\r\n"


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its payload without HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return a payload's SHA-1 in uppercase base32, without the algorithm prefix used in WARC headers."""
    return b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a single gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        _GZIP_LEVEL,
        GZIP_WBITS,
    )


def parse_record(data: bytes) -> Record:
    """Parse a gzipped or uncompressed record. Any HTTP encoding of the payload is left as is."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WBITS)
    header, _, body = data.partition(_HEADER_TERMINATOR)
    if not header.startswith(b"WARC/"):
        raise ValueError("The bytes that the index points to are not a WARC record")
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields["content-length"])
    if len(body) < length:
        raise ValueError(f"Record {fields.get('warc-record-id')} was cut short")
    is_http = fields.get("content-type", "").startswith("application/http")
    return Record(
        fields,
        body[:length].partition(_HEADER_TERMINATOR)[2] if is_http else body[:length],
    )
