"""Detect warehouse drift caused by source changes: stale facts and missed orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, extract, lit, when

from salesatlas.functions.dates import timestamp_ntz_literal
from salesatlas.operators.merge import (
    INSERTED,
    KEPT,
    OUTCOME,
    PREVIOUS,
    UNCHANGED,
    UPDATED,
    merge_upsert,
)
from salesatlas.schema import CHANGES, LINES, ORDERS, Table
from salesatlas.session import run_concurrently
from salesatlas.sources.changes import (
    apply_changes,
    latest_changes,
    latest_changes_per_key,
)
from salesatlas.sources.tables import Sources
from salesatlas.storage.scratch import stage
from salesatlas.warehouse.impact import (
    find_affected_orders,
    get_current_sources_for_orders,
)
from salesatlas.warehouse.sales import build_sales_with_location, sales_measures
from salesatlas.warehouse.star import FACT_VALUE_COLUMNS

_MISSED_REASONS = ["new_order", "changed_order", "changed_lines"]


def find_stale_facts(sources: Sources, changes: DataFrame) -> DataFrame:
    """Return the facts left stale by a reload that never deletes, once `changes` are applied.

    `reason` is 'vanished' if the sale no longer exists, otherwise 'redated', 'moved' or 'both'.
    Only the orders that the changes can affect are recomputed and compared.
    """
    affected, latest = run_concurrently(
        changes.sparkSession,
        lambda: find_affected_orders(sources, changes),
        lambda: stage(latest_changes_per_key(changes)),
    )
    sale_keys = ["pedidoid", "productoid"]
    dimension_keys = ["fecha", "ciudadid"]
    before = build_sales_with_location(sources.for_orders(affected))
    after = build_sales_with_location(
        get_current_sources_for_orders(sources, latest, affected)
    )
    merged = merge_upsert(
        before.groupBy(*sale_keys, *dimension_keys).agg(*sales_measures()),
        after.select(*sale_keys, *dimension_keys).distinct(),
        on=sale_keys,
        known_unique=True,
    )
    same_day, same_city = (
        expr(f"{name} <=> {PREVIOUS}.{name}") for name in dimension_keys
    )
    reason = when(col(OUTCOME) == KEPT, "vanished").when(same_city, "redated")
    return merged.filter(col(OUTCOME).isin(KEPT, UPDATED)).select(
        *(f"{PREVIOUS}.{name}" for name in FACT_VALUE_COLUMNS),
        reason.when(same_day, "moved").otherwise("both").alias("reason"),
    )


def find_missed_orders(
    orders: DataFrame, lines: DataFrame, changes: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return new or updated orders dated at or before the watermark, which incremental loads skip.

    `lookback_days` is the smallest lookback window that would include the order. Without a
    watermark the load reads everything, so the result is empty.
    """
    order_reasons = _effective_changes(orders, changes, ORDERS).select(
        "ordenid", when(col(OUTCOME) == INSERTED, 0).otherwise(1).alias("reason_no")
    )
    # Reassigning a line affects both its previous order and its new one.
    line_reasons = _effective_changes(lines, changes, LINES).select(
        explode(array("ordenid", f"{PREVIOUS}.ordenid")).alias("ordenid"),
        lit(2).alias("reason_no"),
    )
    reasons = (
        order_reasons.unionByName(line_reasons)
        .groupBy("ordenid")
        .agg(lit(_MISSED_REASONS)[F.min("reason_no")].alias("reason"))
    )
    cutoff = (
        lit(None).cast("timestamp_ntz")
        if watermark is None
        else timestamp_ntz_literal(watermark)
    )
    skipped = apply_changes(orders, changes, ORDERS).filter(col("fechaorden") <= cutoff)
    whole_days = extract(lit("DAY"), cutoff - col("fechaorden"))
    return skipped.join(reasons, "ordenid").select(
        "ordenid", "fechaorden", "reason", (whole_days + 1).alias("lookback_days")
    )


def _effective_changes(df: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Return the `merge_upsert` output for inserted and updated rows, excluding no-op changes."""
    latest = latest_changes(changes, table).drop(CHANGES.key)
    affected = df.join(latest, table.key, "left_semi")
    merged = merge_upsert(affected, latest, [table.key], known_unique=True)
    return merged.filter(col(OUTCOME) != UNCHANGED)
