"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised before a job writes any output, listing every missing input."""

    def __init__(self, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__("missing input: " + ", ".join(self.missing))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str):
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or []


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, sorted by name."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a glob pattern, keyed by file name."""
    return {
        status.getPath().getName(): status.getLen() for status in _glob(spark, pattern)
    }


def get_total_bytes(spark: SparkSession, *patterns: str) -> int:
    """Return the total size in bytes of all files at or under paths matching the glob patterns."""
    return sum(
        _resolve_hadoop_path(spark, pattern)[0]
        .getContentSummary(status.getPath())
        .getLength()
        for pattern in patterns
        for status in _glob(spark, pattern)
    )


def find_last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path by name that matches a glob pattern, or None if nothing matches."""
    statuses = _glob(spark, pattern)
    return statuses[-1].getPath().toString() if statuses else None


def find_missing_paths(spark: SparkSession, patterns: Iterable[str]) -> list[str]:
    return [pattern for pattern in patterns if not _glob(spark, pattern)]


def require_paths(spark: SparkSession, *patterns: str) -> None:
    if missing := find_missing_paths(spark, patterns):
        raise MissingInputError(missing)


def read_small_file(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_small_file(spark: SparkSession, location: str, content: str) -> None:
    """Create a file atomically, raising `FileExistsError` if it already exists.

    Concurrent writers are only safe on file systems where rename fails if the target exists, such
    as HDFS. On object stores and local disks, callers must serialize their writes.
    """
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.unfinished")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)
