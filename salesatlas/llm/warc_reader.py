"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

The first pass reads each package's directory and indexes to build a table of record locations,
which can be filtered, e.g. by URL. The second pass partitions that table by byte range and fetches
the records, so large packages are read in parallel and filtered-out records are skipped.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from salesatlas.llm.warc_records import (
    GZIP_MAGIC,
    GZIP_WBITS,
    decode_record,
    resolve_filesystem,
    parse_header,
)
from salesatlas.llm.zip_directory import (
    DEFLATED,
    STORED,
    DamagedArchiveError,
    ZipMember,
    list_members,
)
from salesatlas.operators.joins import skew_safe_join
from salesatlas.operators.rows import repartition_for_fanout

# Records that start in the same split of a package are read by the same task.
SPLIT_BYTES = 1 << 20

# Reads of nearby records are coalesced across gaps of up to this size.
_MAX_GAP_BYTES = 1 << 16

_INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.string(),
        "payload": pa.binary(),
    }
)
_RECORD_FIELDS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-refers-to",
    "warc-page-id",
)


def find_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` of each file in a directory or matching a glob pattern."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def read_index(packages: DataFrame) -> DataFrame:
    """Return the `path`, `offset`, `length` and `url` of every indexed record in the packages.

    Archives not covered by a CDXJ index are scanned sequentially. Null and duplicate `path` values
    are dropped. A corrupt package fails the job with an error that includes its path.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with _PackageReader(path) as reader:
                    entries = ((path, *entry) for entry in reader.entries())
                    while rows := list(islice(entries, 10_000)):
                        yield _to_record_batch(rows, _INDEX_SCHEMA)

    paths_df = repartition_for_fanout(
        packages.select("path").dropna(), "path"
    ).distinct()
    return paths_df.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by the output of `read_index`, or by a subset of it.

    Columns are `record_id`, `record_type`, `url`, `date`, `refers_to`, `page_id` and `payload`.
    Missing fields are null. The payload is returned as captured and is empty for revisit records.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (
            location
            for batch in batches
            for location in zip(*batch.to_pydict().values())
        )
        for path, ranges in _group_nearby_ranges(locations):
            with _PackageReader(path) as reader:
                records = reader.records(ranges)
            rows = [
                (*map(fields.get, _RECORD_FIELDS), payload)
                for fields, payload in records
            ]
            yield _to_record_batch(rows, _RECORD_SCHEMA)

    splits_df = index.selectExpr(
        "path", "offset", "length", f"offset div {SPLIT_BYTES} AS split"
    )
    locations_df = (
        repartition_for_fanout(splits_df, "path", "split")
        .drop("split")
        .sortWithinPartitions("path", "offset")
    )
    records_df = locations_df.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records_df.withColumn("page_id", col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its response, whose `page_id` becomes `original_id`.

    These are null if the referenced response isn't in `records`. The input is scanned three times,
    so stage it first if it is expensive to compute.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits_df = records.where(~is_revisit)
    responses_df = non_revisits_df.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_id"),
        *columns,
    ).dropDuplicates(["refers_to"])
    resolved_df = skew_safe_join(
        records.where(is_revisit).drop(*columns), responses_df, "refers_to", "left"
    )
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True)


class _PackageReader:
    """Context manager that reads a package and re-raises corruption errors with its path."""

    def __init__(self, path: str):
        filesystem, fs_path = resolve_filesystem(path)
        self.path = path
        self.file = filesystem.open_input_file(fs_path)

    def __enter__(self) -> _PackageReader:
        return self

    def __exit__(self, kind, error, traceback) -> None:
        self.file.close()
        if isinstance(error, (ValueError, KeyError, struct.error, zlib.error)):
            raise DamagedArchiveError(f"{self.path}: {error}") from error

    def entries(self) -> Iterator[tuple[int, int, str | None]]:
        """Yield (offset, length, URL) for each record. Offsets are relative to the package."""
        members = list(list_members(self.file))
        archives = [
            member for member in members if member.name.endswith((".warc", ".warc.gz"))
        ]
        if compressed := [
            member.name for member in archives if member.method != STORED
        ]:
            raise DamagedArchiveError(
                f"{compressed[0]} isn't stored, so it can't be read by range"
            )
        archives_by_name = {
            archive.name.removeprefix("archive/"): archive for archive in archives
        }

        indexed = set()
        for member in members:
            if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj")):
                for line in self._lines(member):
                    if (start := line.find(b" {")) > 0 and not line.startswith(b"!"):
                        entry = json.loads(line[start:])
                        indexed.add(archive := archives_by_name[entry["filename"]])
                        offset = archive.offset + int(entry["offset"])
                        yield offset, int(entry["length"]), entry.get("url")
        for archive in archives:
            if archive not in indexed:
                yield from self._walk(archive)

    def records(
        self, ranges: list[tuple[int, int]]
    ) -> list[tuple[dict[str, str], bytes]]:
        """Fetch and decode the records at sorted (offset, length) ranges using a single read."""
        start = ranges[0][0]
        data = self.file.read_at(max(map(sum, ranges)) - start, start)
        return [
            decode_record(data[offset - start : offset - start + length])
            for offset, length in ranges
        ]

    def _chunks(self, start: int, end: int, size: int = 1 << 16) -> Iterator[bytes]:
        return (
            self.file.read_at(min(size, end - offset), offset)
            for offset in range(start, end, size)
        )

    def _lines(self, member: ZipMember) -> Iterator[bytes]:
        chunks = self._chunks(member.offset, member.offset + member.length)
        partial_line = b""
        if member.method == DEFLATED:
            chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
        if member.name.endswith(".gz"):
            chunks = _decompress_chunks(chunks, GZIP_WBITS)
        for chunk in chunks:
            *lines, partial_line = (partial_line + chunk).split(b"\n")
            yield from lines
        yield partial_line

    def _walk(self, archive: ZipMember) -> Iterator[tuple[int, int, str | None]]:
        """Scan an unindexed archive for entries, using each record's length to locate the next."""
        offset = archive.offset
        end = archive.offset + archive.length
        while offset < end:
            head = next(self._chunks(offset, end))
            if head.startswith(GZIP_MAGIC):
                head, length = _read_first_gzip_member(self._chunks(offset, end))
                fields, _ = parse_header(head)
            else:
                fields, block_offset = parse_header(head)
                length = block_offset + int(fields["content-length"]) + len(b"\r\n\r\n")
            yield offset, length, fields.get("warc-target-uri")
            offset += length


def _decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, chunk by chunk."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)


def _read_first_gzip_member(chunks: Iterable[bytes]) -> tuple[bytes, int]:
    """Return the first gzip member's leading decompressed bytes and its compressed length."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    head = b""
    length = 0
    for chunk in chunks:
        content = decompressor.decompress(chunk)
        length = length + len(chunk)
        head = head or content
        if decompressor.eof:
            return head, length - len(decompressor.unused_data)
    raise DamagedArchiveError("a WARC record is cut off")


def _group_nearby_ranges(
    places: Iterable[tuple[str, int, int]],
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Group nearby byte ranges within each package split. Input must be sorted by (path, offset)."""
    current_split, ranges = None, []
    for path, offset, length in places:
        record_split = (path, offset // SPLIT_BYTES)
        if ranges and (
            record_split != current_split or offset > sum(ranges[-1]) + _MAX_GAP_BYTES
        ):
            yield current_split[0], ranges
            ranges = []
        current_split = record_split
        ranges.append((offset, length))
    if ranges:
        yield current_split[0], ranges


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
