"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Skip the _SUCCESS marker for directories that are only read after the write has returned.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# For datasets as large as the order lines: ascending keys are delta-encoded. Avoid these options
# for the small side of a join, as the planner would underestimate its size.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    active_dir = sc.getCheckpointDir()
    if configured_dir:
        if not active_dir or urlparse(configured_dir).path not in active_dir:
            sc.setCheckpointDir(configured_dir)
    elif not active_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesatlas-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, preserving partitioning and row order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    Unlike `checkpoint_reliably`, this gives the planner accurate size statistics, so a join can
    broadcast a small result and avoid shuffling the large side.
    """
    staging_dir = new_scratch_path(rows.sparkSession, "stage")
    rows.write.options(
        **NO_SUCCESS_FILE_OPTIONS, **(COMPACT_PARQUET_OPTIONS if compact else {})
    ).parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def stage_with_count(rows: DataFrame, compact: bool = False) -> tuple[DataFrame, int]:
    """Stage a DataFrame and return it with its row count, collected during the write."""
    rows, observation = observed(rows, count=count("*"))
    return stage(rows, compact), observation.get["count"]


def observed(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to collect on the next write, `checkpoint_reliably` or `stage`."""
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *aliased_metrics), observation
