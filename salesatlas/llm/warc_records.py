"""Encode and decode WARC (ISO 28500) records, and resolve filesystems for access from tasks."""

from __future__ import annotations

import zlib
from collections.abc import Mapping

from pyarrow import fs

from salesatlas.llm.zip_directory import DamagedArchiveError

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = zlib.MAX_WBITS | 16

_HEADER_TERMINATOR = b"\r\n\r\n"


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it.

    Spark's readers can't seek, so tasks use Arrow to access packages on shared disks, HDFS or S3.
    """
    scheme, separator, rest = path.partition(":/")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/") if separator else path
    return fs.FileSystem.from_uri(f"s3:/{rest}" if scheme == "s3a" else path)


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as an independently readable gzip member, omitting null fields."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    compressor = zlib.compressobj(level=3, wbits=GZIP_WBITS)
    return (
        compressor.compress(header.encode() + block + _HEADER_TERMINATOR)
        + compressor.flush()
    )


def decode_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's fields, keyed by lowercase name, and its payload (body only for HTTP)."""
    record = zlib.decompress(data, GZIP_WBITS) if data.startswith(GZIP_MAGIC) else data
    fields, start = parse_header(record)
    block = record[start : start + int(fields["content-length"])]
    if len(block) < int(fields["content-length"]):
        raise DamagedArchiveError("a WARC record is cut off")
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_HEADER_TERMINATOR)[2] if is_http else block


def parse_header(record: bytes) -> tuple[dict[str, str], int]:
    """Return an uncompressed record's header fields and the offset of its content block."""
    end = record.find(_HEADER_TERMINATOR)
    header = record[: max(end, 0)].replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    version, *lines = header.decode(errors="replace").split("\r\n")
    field_parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in field_parts}
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise DamagedArchiveError("no WARC record begins where one should")
    return fields, end + len(_HEADER_TERMINATOR)
