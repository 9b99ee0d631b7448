"""MERGE (upsert) operations for DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

OUTCOME = "outcome"
PREVIOUS = "previous"

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"


def find_new_rows(source: DataFrame, target: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return `source` rows with no match in `target` on the given columns or SQL expressions."""
    target_keys = target.selectExpr(
        *(f"{expr} AS _known_{index}" for index, expr in enumerate(on))
    )
    join_condition = [
        F.expr(expr) == col(name) for expr, name in zip(on, target_keys.columns)
    ]
    return source.join(target_keys, join_condition, "left_anti")


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with a lazy check that fails on duplicate keys when evaluated."""
    value_aggs = [
        F.expr(f"first({name}) AS {name}") for name in df.columns if name not in keys
    ]
    error_message = (
        f"'merge source repeats the key ' || to_json(struct({', '.join(keys)}))"
    )
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_copies"), *value_aggs)
        .filter(f"if(_copies > 1, raise_error({error_message}), true)")
        .selectExpr(*df.columns)
    )


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    *,
    nulls_match: bool = False,
    known_unique: bool = False,
) -> DataFrame:
    """Return the result of upserting `source` into `target`.

    Matched rows take every non-key column in the source, including nulls, and keep their remaining
    columns. Inserted rows are null in columns missing from the source. Duplicate source keys raise
    an error; `known_unique` skips that check for a source already grouped by the key.

    Two columns are added. `outcome` is 'inserted', 'updated', 'unchanged' (matched with identical
    values) or 'kept' (unmatched target row). `previous` holds the target row before the upsert.
    """
    target_df = target.selectExpr("*", "true AS _found").alias("old")
    source_df = source if known_unique else require_unique(source, on)
    source_df = source_df.selectExpr("*", "true AS _found").alias("new")

    equality_op = "<=>" if nulls_match else "="
    join_condition = " AND ".join(f"old.{name} {equality_op} new.{name}" for name in on)
    is_unchanged = " AND ".join(f"old.{name} <=> new.{name}" for name in source.columns)
    column_exprs = {name: f"old.{name}" for name in target.columns}
    previous = f"if(old._found, struct({', '.join(column_exprs.values())}), NULL)"
    column_exprs |= {
        name: f"if(new._found, new.{name}, old.{name})" for name in source.columns
    }
    outcome = f"""
        CASE WHEN old._found IS NULL THEN '{INSERTED}'
             WHEN new._found IS NULL THEN '{KEPT}'
             WHEN {is_unchanged} THEN '{UNCHANGED}'
             ELSE '{UPDATED}' END"""
    column_exprs |= {OUTCOME: outcome, PREVIOUS: previous}
    joined = target_df.join(source_df, F.expr(join_condition), "full")
    return joined.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
