"""Joins that stay balanced when the join key is skewed.

Spark splits a hot key across tasks only if both sides of the join come directly from a shuffle.
A side that was just grouped or joined on the same key is already partitioned by it and skips its
shuffle, which leaves the other side's hot key in a single task. These joins prevent that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from salesatlas.operators.rows import with_column_once


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup already grouped or joined on the join key."""
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(_hide_partitioning(lookup, join_keys[0]), join_keys, how)


def skew_safe_semi_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` appears in `lookup`. The key may be skewed in this join or the next."""
    return _hide_partitioning(
        skew_safe_join(df, lookup.select(key).distinct(), key, "left_semi"), key
    )


def filter_by_groups(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter `df` with a null-safe semi join (or anti join) against `lookup` on the `on` columns."""
    groups = lookup.select(struct(*on).alias("_group")).distinct()
    return df.join(
        _hide_partitioning(groups, "_group"), struct(*on) == col("_group"), how
    )


def _hide_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Hide the partitioning on `key` by passing the column through a generator.

    The planner treats generator output as a new column. This adds no cost to a broadcast join.
    """
    return with_column_once(df, key, col(key))
