"""Row numbers and running totals that avoid moving a whole table or group into a single task.

Rows are range partitioned and then checkpointed, because range boundaries are sampled and would
change on recomputation. Each partition is processed independently and offset by the totals of the
preceding partitions. Only those totals, one row per partition, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from salesatlas.operators.rows import dedup_last
from salesatlas.session import create_local_df
from salesatlas.storage.scratch import observed, checkpoint_reliably

_SLICE = "_slice"


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Sort by `order_by` and add consecutive row numbers. The result stays sorted."""
    return number_in_order(df.orderBy(*order_by), output_col, start)


def number_in_order(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers in the existing row order, without a shuffle."""
    indexed = df.withColumns(
        {_SLICE: spark_partition_id(), output_col: monotonically_increasing_id()}
    )
    indexed, observation = observed(indexed, last_slice=F.max(_SLICE))
    indexed = checkpoint_reliably(indexed)

    # The IDs already start at 0 in the first partition and are consecutive within each partition.
    offsets = np.full((observation.get["last_slice"] or 0) + 1, start, dtype=np.int64)
    if len(offsets) > 1:
        rows_before = 0
        partition_stats = (
            indexed.groupBy(_SLICE).agg(F.min(output_col), count("*")).collect()
        )
        for partition_id, first_id, row_count in sorted(partition_stats):
            offsets[partition_id] += rows_before - first_id
            rows_before += row_count
    return indexed.withColumn(
        output_col, col(output_col) + lit(offsets)[col(_SLICE)]
    ).drop(_SLICE)


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum for each entry in `totals`, restarting for each `within` group.

    The summed values and the `within` columns must be non-null.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )
    partitioned, observation = observed(partitioned, last_slice=F.max(_SLICE))
    partitioned = checkpoint_reliably(partitioned)

    window = Window.partitionBy(_SLICE, *within).orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = partitioned.withColumns(
        {name: F.sum(value).over(window) for name, value in totals.items()}
    )
    if observation.get["last_slice"]:
        offsets = broadcast(_slice_offsets(partitioned, totals, within))
        summed = summed.join(offsets, [_SLICE, *within], "left").withColumns(
            {name: coalesce(col(name) + col(f"_{name}"), name) for name in totals}
        )
    return summed.select(*df.columns, *totals)


def number_within_parent(
    df: DataFrame,
    parent_keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each parent group. Scales to groups of any size."""
    return running_totals(df, order_by, {output_col: lit(1)}, within=parent_keys)


def _slice_offsets(
    partitioned: DataFrame, totals: Mapping[str, Column], within: Sequence[str]
) -> DataFrame:
    """Return the running totals to carry into each partition after the first.

    Only the last group of the preceding partition can span the partition boundary.
    """
    subtotals = partitioned.groupBy(_SLICE, *within).agg(
        *(F.sum(value).alias(f"_{name}") for name, value in totals.items())
    )
    if within:
        subtotals = dedup_last(subtotals, [_SLICE], within)

    offsets, current_group, running_sums = [], None, ()
    for row, next_row in pairwise(sorted(subtotals.collect())):
        group, sums = row[1 : 1 + len(within)], row[1 + len(within) :]
        if group == current_group:
            sums = [acc + subtotal for acc, subtotal in zip(running_sums, sums)]
        current_group, running_sums = group, sums
        offsets.append((next_row[_SLICE], *group, *sums))
    return create_local_df(partitioned.sparkSession, offsets, subtotals.schema)
