"""Run streaming queries that write to a store with exactly-once semantics."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesatlas.schema import Table
from salesatlas.storage.store import Transaction, Snapshot, Store


class TableOwnershipError(RuntimeError):
    """Raised when another job has written to a table a stream owns, risking double counting."""


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def merge_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    merge_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
    owns: Sequence[Table] = (),
) -> StreamingQuery:
    """Start merging a stream into a store, resuming from the checkpoint for `name`.

    Processes the available data and stops, unless `every` sets a trigger interval like '1 minute'.

    The batch ID is committed atomically with the batch's writes, so a batch that Spark replays
    after a failure is either reprocessed against unmodified tables or skipped as already committed.

    The tables in `owns` must start empty and must not be modified by any other job.
    """
    _require_table_ownership(store.snapshot(), name, owns)

    def merge_idempotently(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with store.edit() as txn:
            last_commit = txn.manifest.progress.get(
                name, {"query": query_id, "batch": -1}
            )
            if last_commit["query"] != query_id:
                raise RuntimeError(
                    f"{name} has lost its checkpoint and would merge old rows again"
                )
            if batch_id > last_commit["batch"]:
                _require_table_ownership(txn, name, owns)
                merge_batch(txn, batch)
                table_versions = {
                    table.name: _get_table_version(txn, table) for table in owns
                }
                txn.manifest.progress[name] = {
                    "query": query_id,
                    "batch": batch_id,
                    "left": table_versions,
                }

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(merge_idempotently)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def _require_table_ownership(
    snapshot: Snapshot, name: str, tables: Sequence[Table]
) -> None:
    expected_versions = snapshot.manifest.progress.get(name, {}).get("left", {})
    for table in tables:
        if _get_table_version(snapshot, table) != expected_versions.get(table.name):
            raise TableOwnershipError(
                f"{table.name} in {snapshot.root} was written by another job, so the stream {name}"
                " can't tell which rows it already counts; give the stream a store of its own"
            )


def _get_table_version(snapshot: Snapshot, table: Table) -> str | None:
    """Return a layout hash that changes with every write, or None if the table is empty."""
    layout = snapshot.manifest.tables.get(table.name)
    return hashlib.sha256(repr(layout).encode()).hexdigest() if layout else None
