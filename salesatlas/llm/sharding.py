"""Reshard a corpus to new capacities while minimizing data movement.

Spark computes the size of each existing shard and hash-partitions it into small blocks. A
minimum-cost flow from the old sizes to the new capacities determines how many bytes to transfer
between shards, and whole blocks are assigned accordingly. Only shards that gain or lose a block are
rewritten. The planner collects one row per block, never the documents themselves.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from salesatlas.llm.flow import Arc, min_cost_flow
from salesatlas.llm.frames import salt_duplicates, unwrap_rows, wrapped
from salesatlas.operators.rows import union_all
from salesatlas.session import create_local_df
from salesatlas.storage.files import create_small_file, read_small_file

# Storage overhead per row in bytes, excluding the text.
ROW_OVERHEAD = 16

# Shards are balanced to within one block: 1/BLOCKS_PER_SHARD of a shard, unless a document is larger.
BLOCKS_PER_SHARD = 256
FILE_BYTES = 128 << 20

# Limit the size of the plan, which is collected and broadcast. Block size grows to fit MAX_BLOCKS.
MAX_SHARDS = 100_000
MAX_BLOCKS = 1_000_000

# Cost of moving a byte across zones (e.g. racks or regions), relative to moving it within a zone.
CROSS_ZONE_COST = 4

UNASSIGNED = -1

_MANIFEST = "_shards.json"


class Block(NamedTuple):
    old_shard: int
    number: int
    size: int
    rows: int


@dataclass(frozen=True)
class ShardSet:
    """Persisted shards. `roots` maps each non-empty shard to the parent of its `shard=<n>` path."""

    roots: Mapping[int, str]
    schema: StructType

    @classmethod
    def open(cls, spark: SparkSession, directory: str) -> ShardSet:
        """Load a directory's manifest. It may reference shards written to earlier directories."""
        manifest = json.loads(read_small_file(spark, f"{directory}/{_MANIFEST}"))
        return cls(dict(manifest["roots"]), StructType.fromJson(manifest["schema"]))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including the `shard` and `slot` columns."""
        paths_by_root = defaultdict(list)
        for shard, root in self.roots.items():
            paths_by_root[root].append(f"{root}/shard={shard}")
        dfs = (
            spark.read.schema(self.schema).option("basePath", root).parquet(*paths)
            for root, paths in paths_by_root.items()
        )
        return union_all(create_local_df(spark, [], self.schema), *dfs)


@dataclass(frozen=True)
class Resharding:
    """A resharding plan: rows with their new `shard` and `slot`, and bytes per (old, new) pair."""

    rows: DataFrame
    transfers: Mapping[tuple[int, int], int]

    @property
    def moved_bytes(self) -> int:
        return sum(size for (src, dst), size in self.transfers.items() if src != dst)

    @property
    def affected(self) -> set[int]:
        """The shards that gain or lose rows."""
        return {
            shard for route in self.transfers if route[0] != route[1] for shard in route
        }

    def write(self, output_dir: str, existing: ShardSet | None = None) -> ShardSet:
        """Write the shards to a new directory, skipping unaffected shards already in `existing`.

        The manifest is written last, so `ShardSet.open` can't load the output of a failed write.
        """
        affected = self.affected
        existing_roots = existing.roots if existing else {}
        reused_roots = {
            shard: root
            for shard, root in existing_roots.items()
            if shard not in affected
        }
        new_roots = {
            dst: output_dir for _, dst in self.transfers if dst not in reused_roots
        }
        if new_roots:
            output_df = self.rows.filter(~col("shard").isin(list(reused_roots)))
            output_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
        shards = ShardSet(reused_roots | new_roots, self.rows.schema)
        manifest = {
            "roots": sorted(shards.roots.items()),
            "schema": shards.schema.jsonValue(),
        }
        create_small_file(
            self.rows.sparkSession, f"{output_dir}/{_MANIFEST}", json.dumps(manifest)
        )
        return shards


def stored_size(text: Column | str) -> Column:
    """Return a document's stored size in bytes. Null text counts only the row overhead."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + ROW_OVERHEAD


def plan_resharding(
    documents: DataFrame,
    old_shard: Column,
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> Resharding:
    """Assign each document a `shard` so that shard sizes in bytes are proportional to `capacities`.

    `slot` is a contiguous, zero-based row index within the shard. Existing `shard` and `slot`
    columns are overwritten; all others are preserved. Rows with a null `old_shard` are new and go
    to any shard with spare capacity. Null ids and texts are assigned like any other value. Rows
    with the same id and text each get a slot: small groups stay together, while large groups are
    distributed like distinct rows. Documents are never split, so an oversized one overflows its
    shard. Empty input produces no transfers.
    """
    spark = documents.sparkSession
    rows_df = wrapped(
        documents,
        old_shard=coalesce(old_shard.cast("int"), lit(UNASSIGNED)),
        size=stored_size("text"),
        draw=xxhash64("doc_id", "text"),
    )
    rows_df, sizes_df = salt_duplicates(rows_df)
    old_sizes = dict(
        sizes_df.groupBy("old_shard").agg(F.sum("size")).take(MAX_SHARDS + 1)
    )
    if max(len(old_sizes), len(capacities)) > MAX_SHARDS:
        raise ValueError(f"there may be at most {MAX_SHARDS} old and new shards")
    total_bytes = sum(old_sizes.values())
    new_sizes = _allocate_proportionally(total_bytes, capacities)

    block_bytes = min(total_bytes // (len(capacities) * BLOCKS_PER_SHARD), FILE_BYTES)
    block_bytes = max(block_bytes, total_bytes // MAX_BLOCKS + 1)
    block_counts = [
        (shard, size // block_bytes + 1) for shard, size in old_sizes.items()
    ]
    block_counts = broadcast(
        create_local_df(spark, block_counts, "old_shard int, n int")
    )

    def with_block_id(df: DataFrame) -> DataFrame:
        return df.join(block_counts, "old_shard").withColumn(
            "block", pmod("draw", "n").cast("int")
        )

    block_stats_df = (
        with_block_id(sizes_df)
        .groupBy("old_shard", "block")
        .agg(F.sum("size"), count("*"))
    )
    blocks = [Block(*row) for row in block_stats_df.collect()]

    assignments = _assign_blocks_to_shards(
        blocks, plan_transfers(old_sizes, new_sizes, zones), new_sizes
    )
    file_plan_df = create_local_df(
        spark,
        _plan_output_files(assignments),
        "old_shard int, block int, shard int, first bigint",
    )
    file_window = Window.partitionBy("shard", "first").orderBy("draw", "row.doc_id")
    assigned_df = with_block_id(rows_df).join(
        broadcast(file_plan_df), ["old_shard", "block"]
    )
    assigned_df = assigned_df.withColumn(
        "slot", col("first") + row_number().over(file_window) - 1
    )

    transfers = Counter()
    for block, shard in assignments.items():
        transfers[block.old_shard, shard] += block.size
    return Resharding(unwrap_rows(assigned_df, "shard", "slot"), dict(transfers))


def shard_evenly(documents: DataFrame, num_shards: int) -> Resharding:
    """Plan equally sized shards, starting from a hash partitioning on `source`.

    Each source stays in its initial shard as far as capacity allows. Null is a separate source.
    """
    return plan_resharding(
        documents, pmod(xxhash64("source"), lit(num_shards)), [1] * num_shards
    )


def reshard(
    spark: SparkSession,
    existing: ShardSet,
    capacities: Sequence[int],
    output_dir: str,
    zones: Mapping[int, Hashable] | None = None,
) -> ShardSet:
    """Rebalance to new capacities, writing affected shards to `output_dir`. Nothing is deleted."""
    plan = plan_resharding(existing.read(spark), col("shard"), capacities, zones)
    return plan.write(output_dir, existing)


def plan_transfers(
    old_sizes: Mapping[int, int],
    new_sizes: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> dict[tuple[int, int], int]:
    """Compute minimum-cost transfers in bytes per (old, new) shard pair. Unmoved data is free.

    Shards are connected through one hub node per zone, so the flow network grows linearly with
    the number of shards.
    """
    total_bytes = sum(old_sizes.values())
    shards = sorted({*old_sizes, *range(len(new_sizes))})
    hubs = {shard: ("zone", (zones or {}).get(shard)) for shard in shards}
    arcs = [Arc("old", shard, size) for shard, size in sorted(old_sizes.items())]
    arcs += [Arc(shard, "new", size) for shard, size in enumerate(new_sizes)]
    for shard, hub in hubs.items():
        arcs += [Arc(shard, hub, total_bytes, cost=1), Arc(hub, shard, total_bytes)]
    for hub in dict.fromkeys(hubs.values()):
        arcs += [
            Arc(hub, "backbone", total_bytes, CROSS_ZONE_COST - 1),
            Arc("backbone", hub, total_bytes),
        ]

    transfers = Counter()
    for path, size in min_cost_flow(arcs, "old", "new"):
        transfers[path[0], path[-1]] += size
    return dict(transfers)


def _allocate_proportionally(total: int, capacities: Sequence[int]) -> list[int]:
    total_capacity = sum(capacities)
    if total_capacity <= 0 or min(capacities) < 0:
        raise ValueError("capacities can't be negative or all zero")
    bounds = [
        total * cumulative // total_capacity
        for cumulative in accumulate(capacities, initial=0)
    ]
    return [end - start for start, end in pairwise(bounds)]


def _assign_blocks_to_shards(
    blocks: Sequence[Block],
    transfers: Mapping[tuple[int, int], int],
    new_sizes: Sequence[int],
) -> dict[Block, int]:
    """Greedily assign blocks to new shards, largest first so that small blocks fill the gaps.

    Among planned destinations with capacity for at least half the block, pick the one with the most
    bytes left to transfer. If none qualifies, fall back to the shard with the most free space.
    """
    pending_bytes = defaultdict(Counter)
    for (src, dst), size in transfers.items():
        pending_bytes[src][dst] = size
    free_bytes, assignments = list(new_sizes), {}
    capacity_heap = sorted((-size, shard) for shard, size in enumerate(free_bytes))

    for block in sorted(blocks, key=lambda block: (-block.size, block)):
        pending_by_dst = pending_bytes[block.old_shard]
        candidates = [
            shard for shard in pending_by_dst if 2 * free_bytes[shard] >= block.size
        ]
        if candidates:
            shard = max(candidates, key=pending_by_dst.__getitem__)
            pending_by_dst[shard] -= block.size
        else:
            while -capacity_heap[0][0] != free_bytes[shard := capacity_heap[0][1]]:
                heapq.heapreplace(capacity_heap, (-free_bytes[shard], shard))
        free_bytes[shard] -= block.size
        assignments[block] = shard
    return assignments


def _plan_output_files(
    assignments: Mapping[Block, int],
) -> list[tuple[int, int, int, int]]:
    """List each block with its shard and its file's first slot. One task sorts and writes a file."""
    file_plan = []
    row_counts = Counter()
    first_slots = Counter()
    file_sizes = Counter()
    for block, shard in sorted(assignments.items()):
        if file_sizes[shard] + block.size > FILE_BYTES:
            first_slots[shard], file_sizes[shard] = row_counts[shard], 0
        file_plan.append((block.old_shard, block.number, shard, first_slots[shard]))
        row_counts[shard] += block.rows
        file_sizes[shard] += block.size
    return file_plan
