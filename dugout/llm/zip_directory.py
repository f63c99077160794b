"""Locate ZIP members with a few range reads, following the ZIP specification (APPNOTE)."""

import zlib
from collections.abc import Iterable, Iterator
from struct import calcsize, iter_unpack, unpack_from
from typing import NamedTuple

import pyarrow as pa

from dugout.llm.files import read_range

STORED, DEFLATED = 0, 8


class _ZipStruct(NamedTuple):
    """A fixed-size ZIP structure, defined by its signature and a ``struct`` format for the fields of interest."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError(
                f"Damaged ZIP file: expected a structure that begins {self.signature!r}"
            )
        return unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.parse(read_range(file, offset, self.size))


_EOCD = _ZipStruct(
    b"PK\x05\x06", "<10xHIIH"
)  # entry count, directory size, directory offset, comment length
_ZIP64_LOCATOR = _ZipStruct(b"PK\x06\x07", "<8xQ4x")  # offset of the ZIP64 EOCD record
_ZIP64_EOCD = _ZipStruct(
    b"PK\x06\x06", "<32xQQQ"
)  # entry count, directory size, directory offset
_CENTRAL_DIRECTORY_ENTRY = _ZipStruct(
    b"PK\x01\x02", "<8xHH4xIIIHHH8xI"
)  # flags, method, CRC, two sizes, three lengths, header offset
_LOCAL_HEADER = _ZipStruct(b"PK\x03\x04", "<26xHH")  # name length, extra length
_EXTRA_FIELD = _ZipStruct(b"", "<HH")  # tag, length

_ZIP64_TAG = 0x0001
_SEE_ZIP64 = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800

_READ_CHUNK_BYTES = 2**20


class ZipMember(NamedTuple):
    """A file in a ZIP archive. ``size`` is the compressed size; ``crc`` is the CRC-32 of the uncompressed content."""

    name: str
    method: int
    size: int
    header_offset: int
    crc: int


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _LONGEST_COMMENT)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the signature, but only the real EOCD record's comment ends at EOF.
    eocd_offset = tail.rfind(
        _EOCD.signature, 0, max(tail_size - _EOCD.size + len(_EOCD.signature), 0)
    )
    while (
        eocd_offset >= 0
        and eocd_offset + _EOCD.size + _EOCD.parse(tail, eocd_offset)[-1] != tail_size
    ):
        eocd_offset = tail.rfind(_EOCD.signature, 0, eocd_offset)
    if eocd_offset < 0:
        raise ValueError("Not a ZIP file, or one that was cut short")
    locator_offset = eocd_offset - _ZIP64_LOCATOR.size
    if locator_offset >= 0 and tail.startswith(
        _ZIP64_LOCATOR.signature, locator_offset
    ):
        return _ZIP64_EOCD.read(file, *_ZIP64_LOCATOR.parse(tail, locator_offset))
    return _EOCD.parse(tail, eocd_offset)[:-1]


def _apply_zip64_extra(values: Iterable[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, which stores only those values."""
    zip64_values, offset = [], 0
    while offset + _EXTRA_FIELD.size <= len(extra):
        tag, length = _EXTRA_FIELD.parse(extra, offset)
        offset += _EXTRA_FIELD.size + length
        if tag == _ZIP64_TAG:
            zip64_values = [
                value
                for (value,) in iter_unpack(
                    "<Q", extra[offset - length : offset - length % 8]
                )
            ]
    return [
        zip64_values.pop(0) if value == _SEE_ZIP64 and zip64_values else value
        for value in values
    ]


def list_members(file: pa.NativeFile) -> list[ZipMember]:
    """Return the members listed in the central directory."""
    entry_count, directory_size, directory_offset = _locate_central_directory(file)
    directory = read_range(file, directory_offset, directory_size)
    offset = 0
    members = []
    for _ in range(entry_count):
        flags, method, crc, size, uncompressed_size, *lengths, header_offset = (
            _CENTRAL_DIRECTORY_ENTRY.parse(directory, offset)
        )
        name_size, extra_size, comment_size = lengths
        name_end = offset + _CENTRAL_DIRECTORY_ENTRY.size + name_size
        name = directory[name_end - name_size : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        _, size, header_offset = _apply_zip64_extra(
            (uncompressed_size, size, header_offset),
            directory[name_end : name_end + extra_size],
        )
        members.append(ZipMember(name, method, size, header_offset, crc))
        offset = name_end + extra_size + comment_size
    return members


def get_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data. Its local header and directory entry may have different extra fields."""
    return (
        member.header_offset
        + _LOCAL_HEADER.size
        + sum(_LOCAL_HEADER.read(file, member.header_offset))
    )


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Incrementally decompress one or more concatenated streams."""
    decompressor = None
    for data in chunks:
        while data:
            decompressor = decompressor or zlib.decompressobj(window_bits)
            # A chunk may expand a thousandfold, so cap the output size of each call.
            while not decompressor.eof and (
                content := decompressor.decompress(data, _READ_CHUNK_BYTES)
            ):
                yield content
                data = decompressor.unconsumed_tail
            data, decompressor = (
                (decompressor.unused_data, None)
                if decompressor.eof
                else (b"", decompressor)
            )
    if decompressor:
        raise ValueError("A compressed stream was cut short")


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in chunks. The checksum is verified after the last chunk."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is compressed by the unsupported method {member.method}"
        )
    start = get_data_offset(file, member)
    offsets = range(0, member.size, _READ_CHUNK_BYTES)
    chunks = (
        read_range(file, start + offset, min(_READ_CHUNK_BYTES, member.size - offset))
        for offset in offsets
    )
    crc = 0
    for content in (
        chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)
    ):
        crc = zlib.crc32(content, crc)
        yield content
    if crc != member.crc:
        raise ValueError(f"{member.name} does not match its checksum")
