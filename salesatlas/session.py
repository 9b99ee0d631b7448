"""SparkSession configuration and session-level helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Joins rely on adaptive query execution (AQE) to handle skew. By default, AQE does not split a
# skewed join whose partitioning is reused by the next aggregation, as it is in the fact load.
FORCE_OPTIMIZE_SKEWED_JOIN = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Spark sizes tasks by compressed bytes. Rows of keys and amounts are about 20x larger in a sort or
# hash table, so the 64 MB and 128 MB defaults would need gigabytes of memory per task. The same
# applies to the default 256 MB threshold for splitting a skewed partition.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "16m",
}
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
INPUT_BYTES_PER_PARTITION = 8 << 20
ROWS_PER_PARTITION = 500_000
_AUTO_INITIAL_PARTITIONS = "salesatlas.initialPartitionNum"

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_OPTIMIZE_SKEWED_JOIN: "true",
    # A load compiles more classes than the default 100, and streaming runs one per micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project settings. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("salesatlas").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on an externally created session, unless already configured."""
    if spark.conf.get(FORCE_OPTIMIZE_SKEWED_JOIN, None) is None:
        spark.conf.set(FORCE_OPTIMIZE_SKEWED_JOIN, "true")


def tune_shuffle_partitions(
    spark: SparkSession, input_bytes: int = 0, rows: int = 0
) -> None:
    """Scale the partition count with input size, without overriding user-configured settings.

    AQE coalesces shuffle partitions but does not split them, so the initial count must be high
    enough. Pass `rows` when the row count is known, since size on disk depends on compression.
    """
    conf = spark.conf
    for name, size in PARTITION_SIZE_SETTINGS.items():
        if conf.get(name, None) is None:
            conf.set(name, size)
    target_partitions = max(
        input_bytes // INPUT_BYTES_PER_PARTITION, rows // ROWS_PER_PARTITION
    )
    initial_partitions = conf.get(INITIAL_PARTITIONS, None)
    can_override = initial_partitions in (
        None,
        conf.get(_AUTO_INITIAL_PARTITIONS, None),
    )
    if can_override and target_partitions > int(
        initial_partitions or conf.get("spark.sql.shuffle.partitions")
    ):
        conf.set(INITIAL_PARTITIONS, str(target_partitions))
        conf.set(_AUTO_INITIAL_PARTITIONS, str(target_partitions))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently so that small jobs do not leave the cluster idle.

    Results are returned in submission order. If any job fails, the first error in that order is
    raised after all jobs have finished.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    The result is a local relation, which has a known size and needs no Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
