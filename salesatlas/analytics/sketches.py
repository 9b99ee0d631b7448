"""Approximate aggregations using fixed-size sketches that merge across tasks regardless of skew."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
)

from salesatlas.functions.dates import date_partition_columns
from salesatlas.schema import MONTH_COLUMNS
from salesatlas.storage.scratch import observed, stage
from salesatlas.warehouse.sales import AMOUNT_COLUMN

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 5_000
# Amounts below this have at most 15 significant digits, so they round-trip through a double.
_EXACT_DOUBLE_LIMIT = 10**9

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_buyers(orders_with_location: DataFrame) -> DataFrame:
    """Count orders and estimate distinct buyers per province by month, by year and overall.

    Distinct counts aren't additive across months, but HLL sketches merge, so one scan is enough.
    """
    group_columns = ["provincia", *MONTH_COLUMNS]
    grouped_orders = orders_with_location.withColumns(
        date_partition_columns("fecha")
    ).groupBy(*group_columns)
    monthly_sketches = grouped_orders.agg(
        count("*").alias("orders"),
        hll_sketch_agg("clienteid", _REGISTER_BITS).alias("seen"),
    )
    return monthly_sketches.groupingSets(
        [group_columns, group_columns[:2], group_columns[:1]], *group_columns
    ).agg(
        F.sum("orders").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("seen")).alias("buyers"),
    )


def approx_value_quantiles(
    order_totals: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return monthly counts and approximate quantiles of non-null order amounts.

    Each quantile is an actual order amount, not an interpolated value.
    """
    valid_orders = order_totals.filter(col(AMOUNT_COLUMN).isNotNull()).withColumns(
        date_partition_columns("fecha")
    )
    estimates = percentile_approx(
        AMOUNT_COLUMN, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    monthly_stats = valid_orders.groupBy(*MONTH_COLUMNS).agg(
        count("*").alias("order_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )
    max_abs_quantile = F.max(array_max(array(*map(F.abs, quantiles))))
    monthly_stats, observation = observed(monthly_stats, largest=max_abs_quantile)
    monthly_stats = stage(monthly_stats)
    if (observation.get["largest"] or 0) < _EXACT_DOUBLE_LIMIT:
        return monthly_stats

    # The sketch stores doubles, which lose precision on large amounts; look up the exact values.
    closest_amounts = (
        expr(f"min_by({AMOUNT_COLUMN}, abs({AMOUNT_COLUMN} - {name})) AS {name}")
        for name in quantiles
    )
    return (
        valid_orders.join(monthly_stats, list(MONTH_COLUMNS))
        .groupBy(*MONTH_COLUMNS, "order_count")
        .agg(*closest_amounts)
    )


def approx_heavy_products(
    lines: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find heavy hitters: all products that appear on at least `min_share` of order lines.

    False positives are at most `tolerance` below the threshold. Uses a single pass with a
    frequent-items sketch, which avoids shuffling by product key.
    """
    # The sketch's error is less than 3.5 / num_counters, as a fraction of all lines.
    num_counters = math.ceil(2 * 3.5 / tolerance)
    cutoff = min_share - tolerance / 2
    top_products = expr(
        f"approx_top_k(productoid, {math.ceil(1 / (min_share - tolerance))}, {num_counters})"
    )
    return (
        lines.agg(top_products.alias("heaviest"), count("*").alias("total_lines"))
        .select(
            inline("heaviest").alias("productoid", "estimated_lines"), "total_lines"
        )
        .filter(col("estimated_lines") >= col("total_lines") * cutoff)
    )
