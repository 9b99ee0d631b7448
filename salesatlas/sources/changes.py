"""The change data capture (CDC) feed: full row images that may arrive late or be duplicated.

`tabla` names the target table of a change, and a higher `cambioid` is a later version of a row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from salesatlas.operators.packed import KeyFilter
from salesatlas.operators.rows import dedup_last
from salesatlas.schema import CDC_TABLES, CHANGES, Table
from salesatlas.storage.scratch import stage_with_count


def targets_table(table: Table) -> Column:
    """Return a predicate that matches changes to `table`."""
    return col("tabla") == table.name


def changed_key() -> Column:
    """Return an expression for the changed row's primary key, based on its target table."""
    when_clauses = (f"WHEN '{table.name}' THEN {table.key}" for table in CDC_TABLES)
    return expr(f"CASE tabla {' '.join(when_clauses)} END")


def changes_for(changes_df: DataFrame, table: Table) -> DataFrame:
    """Return all changes to `table`, as `cambioid` and the table's columns."""
    return changes_df.filter(targets_table(table)).selectExpr(
        CHANGES.key, *table.columns
    )


def latest_changes(changes_df: DataFrame, table: Table) -> DataFrame:
    """Return the latest change per key for `table`, excluding changes with a null key."""
    keyed_df = changes_for(changes_df, table).filter(col(table.key).isNotNull())
    return dedup_last(keyed_df, [table.key], [CHANGES.key])


def keyless_changes(changes_df: DataFrame, table: Table) -> DataFrame:
    """Return the distinct changes to `table` that have a null key."""
    return changes_for(changes_df, table).filter(col(table.key).isNull()).distinct()


def latest_changes_per_key(changes_df: DataFrame) -> DataFrame:
    """Return the latest change per table and non-null key, preserving the feed's schema."""
    keyed_df = changes_df.withColumn("_key", changed_key()).dropna(subset="_key")
    return dedup_last(keyed_df, ["_key", "tabla"], [CHANGES.key]).drop("_key")


def append_all_versions(
    dfs_by_table: Mapping[Table, DataFrame], changes_df: DataFrame
) -> dict[Table, DataFrame]:
    """Append every change to its target table as an additional row, without deduplicating."""
    return dict(dfs_by_table) | {
        table: df.unionByName(changes_for(changes_df, table).drop(CHANGES.key))
        for table, df in dfs_by_table.items()
        if table in CDC_TABLES
    }


def upsert_rows(
    target_df: DataFrame,
    updates_df: DataFrame,
    table: Table,
    update_count: int | None = None,
) -> DataFrame:
    """Upsert `updates_df`, which must have one row per key, into `target_df`.

    Passing `update_count` lets `KeyFilter` avoid shuffling the target where possible.
    """
    unchanged_df = KeyFilter(updates_df.select(table.key), update_count).drop(
        target_df, table.key
    )
    return unchanged_df.unionByName(updates_df.selectExpr(*table.columns))


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, table: Table
) -> DataFrame:
    """Upsert the latest change per key into `target_df`.

    The latest changes are materialized once, eagerly, and merged without shuffling the target
    where possible.
    """
    updates_df, update_count = stage_with_count(latest_changes(changes_df, table))
    return upsert_rows(target_df, updates_df, table, update_count)
