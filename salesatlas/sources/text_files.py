"""Read order-sensitive text files: large files by line, small files as one row each."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    split,
    struct,
)

from salesatlas.functions.text import strip
from salesatlas.session import create_local_df
from salesatlas.storage.files import require_paths

# Matches the end of a path: an optional delivery number, the file name and, for a Spark output
# directory, the part and chunk numbers.
_FILE_PATH_PATTERN = r"/(?:(-?\d+)_)?([^/]+)(?:/part-(\d+)-[^/]*-c(\d+)\.\w+)?$"
_CHUNKS_PER_PART = 1_000_000


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of UTF-8 text files as `line_no` and `line_text`.

    Large files are read in parallel, so `line_no` is a sort key rather than a sequential number.
    It orders lines by file path, then by position within the file.
    """
    require_paths(spark, path)
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(sort_key, "value").toDF("line_no", "line_text")


def split_tsv_line(line: Column | str) -> Column:
    """Trim a line and split it on tabs. Quoting is not supported."""
    return split(strip(line), "\t")


def scan_files(
    spark: SparkSession,
    directory: str,
    suffix: str,
    file_names: Collection[str] | None = None,
) -> DataFrame:
    """Recursively read files ending in `suffix` as `file_no`, `file_name` and `content`.

    Files with the same name form one sequence. They either have a delivery number prefix, as in
    `0007_cantones.sql`, or are part files in a Spark output directory of that name. An unprefixed
    `cantones.sql` has number 0. Number and name uniquely identify a file, so duplicates raise an
    error. If `file_names` is given, other files are ignored.
    """
    require_paths(spark, directory)
    reader = spark.read.format("binaryFile")
    raw_df = reader.options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}").load(
        directory
    )
    delivery, name, part, chunk = (
        regexp_extract("path", _FILE_PATH_PATTERN, n) for n in (1, 2, 3, 4)
    )
    part_no = part.try_cast("bigint") * _CHUNKS_PER_PART + chunk.try_cast("bigint")
    files_df = raw_df.select(
        coalesce(part_no, delivery.try_cast("bigint"), lit(0)).alias("file_no"),
        name.alias("file_name"),
        "content",
    ).filter(lit(True) if file_names is None else col("file_name").isin(*file_names))

    # Spark lists zero-byte files but returns no rows for them, so add them back.
    file_listing = _parse_file_paths(raw_df.inputFiles(), file_names)
    file_listing = create_local_df(
        spark, file_listing, "file_no bigint, file_name string"
    )
    empty_files_df = file_listing.join(files_df, ["file_no", "file_name"], "left_anti")
    return files_df.union(empty_files_df.withColumn("content", lit(b"")))


def scan_text_files(
    spark: SparkSession,
    directory: str,
    suffix: str,
    file_names: Sequence[str],
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read the named files with `scan_files` and decode their content as `file_text`."""
    files_df = scan_files(spark, directory, suffix, file_names)
    return files_df.select(
        "file_no", "file_name", decode("content", encoding).alias("file_text")
    )


def _parse_file_paths(
    file_uris: Sequence[str], file_names: Collection[str] | None
) -> list[tuple[int, str]]:
    file_keys, seen_paths = [], {}
    for path in sorted(map(unquote, file_uris)):
        delivery, name, part, chunk = re.search(
            _FILE_PATH_PATTERN, path, re.ASCII
        ).groups()
        if file_names is None or name in file_names:
            file_no = (
                int(part) * _CHUNKS_PER_PART + int(chunk)
                if part
                else int(delivery or 0)
            )
            first_path = seen_paths.setdefault((file_no, name.rpartition(".")[0]), path)
            if first_path != path:
                raise ValueError(
                    f"{first_path} and {path} need different numbers, as in 1_{name}"
                )
            file_keys.append((file_no, name))
    return file_keys
