"""Read text from ZIP archives, which Spark does not support natively.

Python only decompresses, returning the text in blocks of bounded size. Spark then rebalances the
blocks across the cluster and splits them into lines, so one large archive doesn't cause skew.
"""

from __future__ import annotations

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    posexplode_outer,
    raise_error,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from salesatlas.sources.text_files import scan_files

NAMED = "named"
FALLBACK = "fallback"
NO_TEXT = "no_text"
UNREADABLE = "unreadable"

BLOCK_CHARACTERS = 1 << 20

_BLOCK_SCHEMA = pa.schema(
    {
        "archive_no": pa.int64(),
        "stem": pa.string(),
        "status": pa.string(),
        "member_name": pa.string(),
        "lines_before": pa.int64(),
        "block": pa.string(),
    }
)
# Exceptions the standard library raises for corrupt, encrypted or incorrectly encoded content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Serialize this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ZIP files in a directory as `archive_no`, `file_name` and `zip_bytes`."""
    return scan_files(spark, directory, ".{zip,ZIP}").toDF(
        "archive_no", "file_name", "zip_bytes"
    )


def unzip_blocks(
    archives_df: DataFrame, block_characters: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Decompress the data member of each archive into blocks of complete lines.

    For `XE.zip` (`stem` XE), the data member is the first whose name ends in `XE.txt` (`status`
    'named'), or else the first `.txt` member ('fallback'). Matching is case-insensitive. An archive
    with status 'unreadable' or 'no_text', or with no lines, yields one row with a null `block`.
    """

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_chars = [], 0
        for batch in batches:
            for archive_no, stem, zip_bytes in zip(*batch.columns):
                metadata = {"archive_no": archive_no.as_py(), "stem": stem.as_py()}
                for row in _iter_archive_rows(
                    metadata["stem"], zip_bytes.as_py(), block_characters
                ):
                    buffered_rows.append(metadata | row)
                    buffered_chars += len(row.get("block", "")) + 1
                    if buffered_chars >= block_characters:
                        yield pa.RecordBatch.from_pylist(buffered_rows, _BLOCK_SCHEMA)
                        buffered_rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, _BLOCK_SCHEMA)

    stem = regexp_replace("file_name", r"\.(zip|ZIP)\z", "").alias("stem")
    with_stem_df = archives_df.select("archive_no", stem, "zip_bytes")
    return with_stem_df.mapInArrow(
        decompress_batches, from_arrow_schema(_BLOCK_SCHEMA)
    ).hint("rebalance")


def split_blocks_into_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into `line_no` and `line_text`. Both are null when `block` is null."""
    exploded_df = blocks_df.select("*", posexplode_outer(split("block", "\n")))
    line_columns = {
        "line_no": col("lines_before") + col("pos") + 1,
        "line_text": col("col"),
    }
    return exploded_df.withColumns(line_columns).drop(
        "lines_before", "block", "pos", "col"
    )


def scan_zipped_text(spark: SparkSession, path: str) -> DataFrame:
    """Read one archive's data member as `line_no` and `line_text`. Fail if it can't be read."""
    is_unusable = col("status").isin(NO_TEXT, UNREADABLE)
    error_message = concat(lit(f"cannot use {path}: "), "status")
    blocks_df = unzip_blocks(scan_archives(spark, path))
    blocks_df = blocks_df.where(
        when(is_unusable, raise_error(error_message)).otherwise(True)
    )
    return (
        split_blocks_into_lines(blocks_df)
        .where(col("line_no").isNotNull())
        .select("line_no", "line_text")
    )


def _iter_archive_rows(
    stem: str, zip_bytes: bytes, block_characters: int
) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        member, status = _find_data_member(archive, stem)
        # Corruption may only surface at the end, and an archive must yield all its lines or none.
        # Validate with a full pass first; the typical single-block member needs no second read.
        blocks = _blocks(archive, member, block_characters) if member else iter(())
        first_block = next(blocks, {})
        has_multiple_blocks = sum(1 for _ in blocks) > 0
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"status": UNREADABLE}
        return
    for block in (
        _blocks(archive, member, block_characters)
        if has_multiple_blocks
        else [first_block]
    ):
        yield {"status": status, "member_name": member and member.filename} | block


def _find_data_member(
    archive: zipfile.ZipFile, stem: str
) -> tuple[zipfile.ZipInfo | None, str]:
    for suffix, status in ((f"{stem}.txt".lower(), NAMED), (".txt", FALLBACK)):
        for member in archive.infolist():
            if member.filename.lower().endswith(suffix):
                return member, status
    return None, NO_TEXT


def _blocks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, block_characters: int
) -> Iterator[dict]:
    lines_before = 0
    with io.TextIOWrapper(archive.open(member), encoding="utf-8") as stream:
        while block := stream.read(block_characters) + stream.readline():
            yield {"lines_before": lines_before, "block": block.removesuffix("\n")}
            lines_before += block.count("\n")
