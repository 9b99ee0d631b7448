"""Top-N selection, overall or per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    row_number,
    xxhash64,
)

_IS_DEFAULT = "_is_default"


def ranking_order(measure: str, tie_breaker: str) -> list[Column]:
    """Return the standard ranking order: measure descending, then name or key, with nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last(tie_breaker)]


def top_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with `rank_no`. Only each partition's top rows are shuffled."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("rank_no", row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with `rank_no`.

    For `n` up to 1,000, Spark applies the limit in each task before the shuffle, so even a heavily
    skewed group shuffles only `n` rows per task.
    """
    # Sorting is fast on the first column and slow on ties in it, so put the group's hash first.
    window = Window.partitionBy(xxhash64(*group_cols), *group_cols)
    rank = row_number().over(window.orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def top_one_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the top row of each group."""
    return top_per_group(df, group_cols, order_by, 1).drop("rank_no")


def top_one_or_default(
    df: DataFrame, order_by: Sequence[Column], default: Mapping[str, object]
) -> DataFrame:
    """Return the top row with only the columns of `default`, or a default row if `df` is empty."""
    candidates = _with_defaults(df, df.sparkSession.range(1).select(), default)
    return candidates.orderBy(_IS_DEFAULT, *order_by).limit(1).drop(_IS_DEFAULT)


def top_one_per_group_or_default(
    df: DataFrame,
    groups: DataFrame,
    order_by: Sequence[Column],
    default: Mapping[str, object],
) -> DataFrame:
    """Like `top_one_or_default`, for each row of `groups`. `df` must include the group columns."""
    candidates = _with_defaults(df, groups, default)
    top_df = top_one_per_group(
        candidates, groups.columns, [col(_IS_DEFAULT), *order_by]
    )
    return top_df.drop(_IS_DEFAULT)


def _with_defaults(
    df: DataFrame, groups: DataFrame, default: Mapping[str, object]
) -> DataFrame:
    default_df = groups.withColumns(
        {name: lit(value) for name, value in default.items()}
    )
    source_df = df.select(*default_df.columns).withColumn(_IS_DEFAULT, lit(False))
    return source_df.unionByName(default_df.withColumn(_IS_DEFAULT, lit(True)))


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first `n` rows by `order_by`, or arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
