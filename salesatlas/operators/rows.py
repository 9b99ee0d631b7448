"""Union, filtering and deduplication helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from salesatlas.session import INITIAL_PARTITIONS


def union_all(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def union_labelled(label_col: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column with each one's label."""
    labelled = (
        df.select(lit(label).alias(label_col), "*") for label, df in frames.items()
    )
    return union_all(*labelled)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` at full parallelism before a step that multiplies the row count.

    AQE sizes tasks by their input and would otherwise coalesce the rows into very few partitions.
    """
    conf = df.sparkSession.conf
    partition_counts = (
        conf.get("spark.sql.shuffle.partitions"),
        conf.get(INITIAL_PARTITIONS, "1"),
    )
    return df.repartition(max(map(int, partition_counts)), *keys)


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but avoid re-evaluating an expensive expression in downstream filters.

    The optimizer inlines a column's expression into every predicate that references it. It can't
    push those filters below a generator, so a single-row `explode` forces a single evaluation.
    """
    return df.withColumn(name, explode(array(expr)))


def add_column_if_absent(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add a null column unless one with that name already exists (case-insensitive)."""
    if name.lower() in map(str.lower, df.columns):
        return df
    return df.withColumn(name, lit(None).cast(data_type))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given string columns is null or empty."""
    return df.filter(reduce(lambda a, b: a & b, (col(name) != "" for name in columns)))


def dedup_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, plus any `aggregates` over that key's rows.

    This uses an aggregation, so skewed keys are partially aggregated before the shuffle.
    """
    return _dedup_by("min_by", df, keys, order_by, aggregates)


def dedup_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `dedup_first`, but keep the last row per key."""
    return _dedup_by("max_by", df, keys, order_by, aggregates)


def _dedup_by(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        F.expr(
            f"{agg_func}(struct({', '.join(non_key_cols)}), struct({', '.join(order_by)})) AS _row"
        ),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    columns = (name if name in keys else f"_row.{name}" for name in df.columns)
    return deduplicated.selectExpr(*columns, *aggregates)
