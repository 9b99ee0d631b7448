"""Write pages as WARC records in ZIP packages that follow the WACZ layout.

Each task streams its partition into size-limited packages, so writing needs no extra shuffle.
The archive and its index are stored as uncompressed ZIP members so that readers can seek in them.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, unhex

from salesatlas.llm.frames import stage_lookup, configure_text_session, sanitize_text
from salesatlas.llm.warc_records import encode_record, resolve_filesystem
from salesatlas.storage.scratch import stage

# A revisit record saves no space for payloads smaller than this.
MIN_REVISIT_BYTES = 100

TARGET_PACKAGE_BYTES = 256 << 20

# Constant record parts defined by the WARC and HTTP standards.
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ARCHIVE_NAME = "data.warc.gz"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")


class _Capture(NamedTuple):
    page_id: int | None
    url: str | None
    payload: bytes
    original_id: int | None


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    package_bytes: int = TARGET_PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) and return each package's `path`.

    Identical payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the smallest `page_id` is
    written as the response and the rest as revisit records. Rows tied for the smallest ID are all
    responses, and null IDs sort last. Null HTML becomes an empty payload and a null URL becomes
    `about:blank`. Other columns are ignored, and empty input produces no packages.

    Each task attempt writes to new file names. Read packages from the returned paths, which
    exclude any orphaned files that a lost executor left in `output_dir`.
    """
    configure_text_session(pages.sparkSession)
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    captures = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    originals = (
        captures.filter(length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    captures = captures.join(stage_lookup(originals), "digest", "left").select(
        *_Capture._fields
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = (_Capture(**row) for batch in batches for row in batch.to_pylist())
        for first in pending:
            path = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            _write_package(path, chain([first], pending), capture_time, package_bytes)
            yield pa.record_batch({"path": [path]})

    return stage(captures.mapInArrow(write_partition, "path string"))


def _write_package(
    path: str, captures: Iterable[_Capture], capture_time: datetime, target_bytes: int
) -> None:
    """Write captures to one package until they are exhausted or the archive reaches `target_bytes`."""
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    index = []

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for capture in captures:
            url = _UNSAFE_URL_CHARS.sub(
                lambda m: f"%{ord(m[0]):02X}", capture.url or "about:blank"
            )
            record = _encode_capture(capture, url, warc_date)
            entry = {
                "url": url,
                "filename": _ARCHIVE_NAME,
                "offset": offset,
                "length": len(record),
            }
            index.append(
                f"{_surt_key(url)} {cdx_timestamp} {json.dumps(entry)}\n".encode()
            )
            yield record
            if (offset := offset + len(record)) >= target_bytes:
                return

    file_system, fs_path = resolve_filesystem(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    with file_system.open_output_stream(fs_path, buffer_size=1 << 20) as file:
        with zipfile.ZipFile(file, "w") as package:
            resources = [
                _add_member(package, f"archive/{_ARCHIVE_NAME}", iter_records())
            ]
            resources.append(_add_member(package, "indexes/index.cdxj", sorted(index)))
            manifest = {
                "profile": "data-package",
                "created": warc_date,
                "resources": resources,
            }
            package.writestr("datapackage.json", json.dumps(manifest))


def _add_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member and return its manifest entry."""
    digest = hashlib.sha256()
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    size = package.getinfo(name).file_size
    return {"path": name, "bytes": size, "hash": f"sha256:{digest.hexdigest()}"}


def _encode_capture(capture: _Capture, url: str, warc_date: str) -> bytes:
    digest = hashlib.sha256(capture.payload).hexdigest()
    is_revisit = capture.original_id not in (None, capture.page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture.page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(capture.original_id, digest)
    body = b"" if is_revisit else capture.payload
    return encode_record(headers, _HTTP_HEADER_TEMPLATE % len(capture.payload) + body)


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic ID, so a revisit can reference a response written by any task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _surt_key(url: str) -> str:
    """Return the URL's SURT form (host labels reversed), the sort key of web archive indexes."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(host.split('.')[::-1])})/{path}"
