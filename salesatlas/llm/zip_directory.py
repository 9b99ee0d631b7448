"""Locate the members of a ZIP file with a few range reads, without extracting them."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa


class DamagedArchiveError(ValueError):
    """Raised when an archive's contents don't match its directory metadata."""


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, pos: int = 0) -> tuple:
        if not data.startswith(self.signature, pos) or pos + self.size > len(data):
            raise DamagedArchiveError(
                f"a ZIP record {self.signature!r} is missing or cut off"
            )
        return struct.unpack_from(self.layout, data, pos)


# ZIP record signatures and struct formats. Unused fields are skipped.
_EOCD = _RecordLayout(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")

_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_LENGTH = 0xFFFF

STORED, DEFLATED = 0, 8


class ZipMember(NamedTuple):
    """A ZIP member whose raw, possibly compressed data spans `length` bytes from `offset`."""

    name: str
    method: int
    offset: int
    length: int


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the archive's members in central directory order."""
    directory = file.read_at(*_locate_central_directory(file))
    pos = 0
    while pos < len(directory):
        (
            flags,
            method,
            length,
            uncompressed_length,
            name_length,
            extra_length,
            comment_length,
            header_offset,
        ) = _DIRECTORY_ENTRY.unpack(directory, pos)
        name_offset = pos + _DIRECTORY_ENTRY.size
        extra_offset = name_offset + name_length
        pos = extra_offset + extra_length + comment_length
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise DamagedArchiveError(f"{name} is encrypted")

        extra = directory[extra_offset : extra_offset + extra_length]
        _, length, header_offset = _resolve_zip64_values(
            [uncompressed_length, length, header_offset], extra
        )
        # The local header repeats the name, and its extra field may differ from the directory's.
        header = file.read_at(_LOCAL_HEADER.size, header_offset)
        yield ZipMember(
            name,
            method,
            header_offset + len(header) + sum(_LOCAL_HEADER.unpack(header)),
            length,
        )


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the length and offset of the central directory."""
    file_size = file.size()
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file_size, locator_size + _EOCD.size + _MAX_COMMENT_LENGTH)
    tail = file.read_at(tail_size, file_size - tail_size)

    # The signature can also appear in a comment. The real EOCD record's comment ends at EOF.
    pos = len(tail) - _EOCD.size + 1
    while pos > 0 and (pos := tail.rfind(_EOCD.signature, 0, pos + 3)) >= 0:
        length, offset, comment_length = _EOCD.unpack(tail, pos)
        if pos + _EOCD.size + comment_length == len(tail):
            locator = tail[:pos][-locator_size:]
            if not locator.startswith(_ZIP64_LOCATOR.signature):
                return length, offset
            (zip64_eocd_offset,) = _ZIP64_LOCATOR.unpack(locator)
            return _ZIP64_EOCD.unpack(file.read_at(_ZIP64_EOCD.size, zip64_eocd_offset))
    raise DamagedArchiveError("no ZIP directory ends the file")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace sizes and offsets that overflow 32 bits with values from the ZIP64 extra field."""
    pos = 0
    while _SEE_ZIP64 in values:
        if pos + 4 > len(extra):
            raise DamagedArchiveError("a directory entry lacks its ZIP64 field")
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        pos += 4 + length
    return values
