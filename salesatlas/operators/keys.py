"""Generate surrogate keys for rows with a null key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from salesatlas.operators.numbering import number_rows


def max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key value, or 0 if there is none."""
    return df.agg(coalesce(F.max(key), lit(0))).first()[0]


def assign_consecutive_keys(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Fill null keys with consecutive values in `order_by` order, starting after the maximum key."""
    with_key = df.filter(col(key).isNotNull())
    without_key = df.filter(col(key).isNull())
    return with_key.unionByName(
        number_rows(without_key, order_by, key, start=max_key(with_key, key) + 1)
    )


def fill_null_keys(df: DataFrame, key: str, above: int) -> DataFrame:
    """Fill null keys with unique, non-consecutive values greater than `above`, without a shuffle.

    Key assignment is nondeterministic across task attempts, so this must be the last step before a
    write, where exactly one attempt of each task is committed.
    """
    return df.withColumn(
        key, coalesce(key, monotonically_increasing_id() + (above + 1))
    )
