"""Merge and upsert operations for stored tables that rewrite as few files as possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from salesatlas.operators.joins import filter_by_groups
from salesatlas.operators.merge import (
    INSERTED,
    KEPT,
    OUTCOME,
    PREVIOUS,
    UNCHANGED,
    UPDATED,
    merge_upsert,
    find_new_rows,
    require_unique,
)
from salesatlas.operators.packed import HashFilter, KeyFilter
from salesatlas.operators.rows import union_all
from salesatlas.schema import Table
from salesatlas.storage.scratch import observed, stage, stage_with_count
from salesatlas.storage.store import Transaction, Partition

# Up to this many changed keys (8 MB) are broadcast directly; larger sets are packed first. This
# avoids shuffling the unchanged rows in the same files.
BROADCAST_KEYS = 1_000_000


def load_if_empty(txn: Transaction, table: Table, rows: DataFrame) -> bool:
    """Load a table only if it is missing or empty, and return whether it was loaded."""
    is_empty = not txn.has_rows(table)
    if is_empty:
        txn.replace(table, rows)
    return is_empty


def merge_insert(
    txn: Transaction, table: Table, source: DataFrame, on: Sequence[str]
) -> None:
    """Append the rows of `source` that match no existing row on the given SQL expressions.

    Existing rows, their keys and their files are left unchanged.
    """
    unmatched_df = find_new_rows(source, txn.read(table), on)
    txn.append(table, unmatched_df.sortWithinPartitions(*map(expr, on)))


def merge_into(
    txn: Transaction,
    table: Table,
    source: DataFrame,
    on: Sequence[str],
    *,
    among: DataFrame | None = None,
    drop_unmatched: bool = False,
    known_unique: bool = False,
) -> DataFrame:
    """Upsert `source` into a stored table, using `merge_upsert` semantics.

    The diff is computed first. An empty diff writes nothing, an insert-only diff is appended,
    and only files that contain an updated or deleted row are rewritten.

    `among` limits the comparison to the target rows that the source covers, and must include
    every matching row. Unmatched rows in it are retained unless `drop_unmatched` is set.

    Returns the inserted, updated and unmatched target rows, with their merge outcome.
    """
    source = source if known_unique else require_unique(source, on)
    if not txn.has_rows(table):
        return txn.replace(table, source).rows.withColumn(OUTCOME, lit(INSERTED))

    is_upsert = col(OUTCOME).isin(INSERTED, UPDATED)
    is_stale = col(OUTCOME).isin([UPDATED, KEPT] if drop_unmatched else [UPDATED])
    metrics = {
        "coming": count_if(is_upsert),
        "going": count_if(is_stale),
        "lowest": F.min(when(is_stale, col(table.key))),
        "highest": F.max(when(is_stale, col(table.key))),
    }
    if table.partition_by:
        previous_partition = struct(
            *(f"{PREVIOUS}.{column}" for column in table.partition_by)
        )
        metrics["partitions"] = collect_set(when(is_stale, previous_partition))

    target_df = txn.read(table) if among is None else among
    merged_df = merge_upsert(target_df, source, on, known_unique=True)
    diff_df, observation = observed(
        merged_df.filter(col(OUTCOME) != UNCHANGED), **metrics
    )
    diff_df = stage(diff_df.drop(PREVIOUS), compact=bool(table.partition_by))
    stats = observation.get

    upserts_df = diff_df.filter(is_upsert).drop(OUTCOME)
    new_keys = table.key in source.columns
    if stats["going"]:
        stale_keys = KeyFilter(
            diff_df.filter(is_stale).select(table.key), stats["going"], BROADCAST_KEYS
        )
        in_key_range = col(table.key).between(stats["lowest"], stats["highest"])
        stale_files = txn.files_with(
            table,
            lambda df: stale_keys.keep(df.filter(in_key_range), table.key),
            stats.get("partitions"),
        )
        retained_df = stale_keys.drop(txn.read_files(table, stale_files), table.key)
        if stale_keys.in_place:
            txn.replace_files(table, stale_files, upserts_df, retained_df, new_keys)
        else:
            txn.replace_files(
                table,
                stale_files,
                upserts_df.unionByName(retained_df),
                new_keys=new_keys,
            )
    elif stats["coming"]:
        txn.append(table, upserts_df if new_keys else upserts_df.drop(table.key))
    return diff_df


def replace_groups(
    txn: Transaction,
    table: Table,
    rows: DataFrame,
    on: Sequence[str],
    partitions: Sequence[Partition],
) -> None:
    """Replace the groups in `partitions` that match the staged `rows` on the `on` columns.

    Matching is null-safe. Only files that may contain a match are rewritten, and their other
    rows are not shuffled.
    """
    rows = table.conform(rows)
    source_hashes = HashFilter(rows, on, rows.count(), BROADCAST_KEYS)
    stale_files = txn.files_with(table, source_hashes.keep, partitions)
    rewrite_df = txn.read_files(table, stale_files)
    target_df, target_hashes = _stage_with_hash_filter(
        source_hashes.keep(rewrite_df), on
    )
    retained_df = filter_by_groups(target_df, target_hashes.keep(rows), on, "left_anti")
    txn.replace_files(
        table, stale_files, rows.union(retained_df), source_hashes.drop(rewrite_df)
    )


def upsert_totals(
    txn: Transaction,
    table: Table,
    delta_df: DataFrame,
    on: Sequence[str],
    totals: Sequence[str],
    pruning_predicate: Column | str = "true",
    known_unique: bool = False,
) -> list[Partition]:
    """Add the delta's `totals` to matching rows of a partitioned table, and insert unmatched rows.

    Matching on `on` is null-safe, and sums ignore nulls. A matched row keeps its other columns,
    including its key. Only the partitions that `delta_df` touches are searched, and these are
    returned. Every matching target row must satisfy `pruning_predicate`. Only files that may
    contain a match are rewritten, and their other rows are not shuffled. If the delta is
    `known_unique`, only its rows that may match are aggregated.
    """
    new_keys = table.key in delta_df.columns
    partitions_agg = collect_set(struct(*table.partition_by))
    delta_df, observation = observed(
        table.conform(delta_df), count=F.count("*"), partitions=partitions_agg
    )
    delta_df = stage(delta_df, compact=True)
    partitions = observation.get["partitions"]

    stale_files = {}
    target_df = table.empty(txn.spark)
    retained_df = None
    unmatched_dfs = []
    if txn.folders(table, partitions):
        # Hash collisions are harmless: a false positive is aggregated alone and stays unchanged.
        delta_hashes = HashFilter(
            delta_df, on, observation.get["count"], BROADCAST_KEYS
        )
        stale_files = txn.files_with(
            table,
            lambda df: delta_hashes.keep(df.filter(pruning_predicate)),
            partitions,
        )
        rewrite_df = txn.read_files(table, stale_files)
        target_df = delta_hashes.keep(rewrite_df)
        retained_df = delta_hashes.drop(rewrite_df)
    if known_unique:
        target_df, target_hashes = _stage_with_hash_filter(target_df, on)
        delta_df, unmatched_dfs = target_hashes.keep(delta_df), [
            target_hashes.drop(delta_df)
        ]

    group_cols = list(dict.fromkeys([*on, *table.partition_by]))
    other_cols = [name for name in table.columns if name not in (*group_cols, *totals)]
    combined_df = target_df.selectExpr("*", "false AS _new").union(
        delta_df.selectExpr("*", "true")
    )
    aggregated_df = combined_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in totals),
        *(min_by(name, "_new").alias(name) for name in other_cols),
    )
    txn.replace_files(
        table,
        stale_files,
        union_all(aggregated_df, *unmatched_dfs),
        retained_df,
        new_keys,
    )
    return partitions


def _stage_with_hash_filter(
    rows: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, HashFilter]:
    rows, count = stage_with_count(rows, compact=True)
    return rows, HashFilter(rows, on, count, BROADCAST_KEYS)
