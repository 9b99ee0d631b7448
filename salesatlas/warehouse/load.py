"""Full and incremental loads. Each commits its dimensions and facts atomically."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, localtimestamp, when

from salesatlas.functions.dates import timestamp_ntz_literal
from salesatlas.operators.joins import skew_safe_semi_join
from salesatlas.operators.key_sets import KeySet
from salesatlas.operators.merge import INSERTED, KEPT, OUTCOME, UNCHANGED, UPDATED
from salesatlas.operators.packed import KeyFilter
from salesatlas.schema import CONTROL, DIM_PRODUCT, FACT_SALES, ORDERS, PRODUCTS
from salesatlas.session import run_concurrently, tune_shuffle_partitions
from salesatlas.sources.tables import Sources
from salesatlas.storage.scratch import stage, stage_with_count
from salesatlas.storage.store import Transaction, Store
from salesatlas.warehouse.control import SALES_PROCESS, last_run, set_last_run
from salesatlas.warehouse.dimensions import load_dimensions
from salesatlas.warehouse.facts import Rule, derive_facts, load_fact_sales
from salesatlas.warehouse.star import StarSchema


@dataclass(frozen=True)
class LoadResult:
    """The star schema after a load, and the merge outcome of each stored fact in the load's scope.

    The facts in `audit` have an `outcome` column: 'inserted', 'updated', 'unchanged', or 'kept'
    for a stored fact with no match in the source.
    """

    star: StarSchema
    audited_facts: Callable[[], DataFrame]

    @cached_property
    def audit(self) -> StarSchema:
        return replace(self.star, facts=self.audited_facts())


def load_warehouse(
    store: Store,
    sources: Sources,
    rule: Rule = Rule.ACCUMULATE,
    process: str | None = SALES_PROCESS,
    at: datetime | None = None,
) -> LoadResult:
    """Run an idempotent full load, merging the dimensions and then the facts.

    Unless `process` is None, `update_watermark` sets its watermark for later incremental loads.
    """
    with store.edit() as txn:
        previous_max_key = txn.highest_key(FACT_SALES)
        run_concurrently(
            store.spark,
            lambda: load_dimensions(txn, sources),
            lambda: process and update_watermark(txn, process, sources.orders, at),
        )
        merge_diff = load_fact_sales(txn, sources, rule)
    star = StarSchema.read(txn)
    return LoadResult(
        star, lambda: _with_merge_outcome(star.facts, merge_diff, previous_max_key)
    )


def load_incremental(
    store: Store,
    sources: Sources,
    process: str = SALES_PROCESS,
    lookback: timedelta = timedelta(0),
    rule: Rule = Rule.ACCUMULATE,
    at: datetime | None = None,
) -> LoadResult:
    """Merge only the orders dated after the process's watermark in the control table.

    Without a watermark, all dated orders are merged. `update_watermark` runs in the same
    transaction, so a failed run leaves the watermark unchanged. Backdated orders are missed
    unless they fall within `lookback`; reprocessing an order is safe.

    Lines and facts are read only in the key ranges of these orders, and only products that are
    new or appear in these orders are merged.
    """
    with store.edit() as txn:
        previous_max_key = txn.highest_key(FACT_SALES)
        watermark = last_run(txn.read(CONTROL), process)
        is_recent, partition_filter = col("fechaorden").isNotNull(), lit(True)
        if watermark is not None:
            cutoff = watermark - lookback
            is_recent = col("fechaorden") > timestamp_ntz_literal(cutoff)
            if rule is Rule.ACCUMULATE:
                # The merge key includes the date, so earlier month partitions can be pruned.
                partition_filter = (
                    col("anio") * 12 + col("mes") >= cutoff.year * 12 + cutoff.month
                )
        orders = stage(sources.orders.filter(is_recent))
        order_keys = KeySet(orders, ORDERS.key)

        def filter_to_batch(facts: DataFrame) -> DataFrame:
            return order_keys.pick(facts.filter(partition_filter), "pedidoid")

        (lines, line_count), _ = run_concurrently(
            store.spark,
            lambda: stage_with_count(order_keys.pick(sources.lines, ORDERS.key)),
            lambda: update_watermark(txn, process, orders, at),
        )
        tune_shuffle_partitions(store.spark, rows=line_count)
        products = stage(
            _filter_sold_or_new_products(sources.products, lines, txn.read(DIM_PRODUCT))
        )
        batch_sources = sources.replacing(orders=orders, lines=lines, products=products)
        load_dimensions(txn, batch_sources, partial=True)
        merge_diff = load_fact_sales(
            txn, batch_sources, rule, filter_to_batch(txn.read(FACT_SALES))
        )
    star = StarSchema.read(txn)
    return LoadResult(
        star,
        lambda: _with_merge_outcome(
            filter_to_batch(star.facts), merge_diff, previous_max_key
        ),
    )


def load_scheduled(
    store: Store,
    sources: Sources,
    process: str = SALES_PROCESS,
    lookback: timedelta = timedelta(0),
    rule: Rule = Rule.ACCUMULATE,
    at: datetime | None = None,
) -> LoadResult:
    """Run a scheduled load: full if the process has no watermark, otherwise incremental.

    On success, the watermark is set to the run time (default: now), regardless of order dates.
    """
    at = at or store.spark.range(1).select(localtimestamp()).first()[0]
    snapshot = store.snapshot()
    if snapshot.has(CONTROL) and last_run(snapshot.read(CONTROL), process):
        return load_incremental(store, sources, process, lookback, rule, at)
    return load_warehouse(store, sources, rule, process, at)


def update_watermark(
    txn: Transaction, process: str, orders: DataFrame, at: datetime | None = None
) -> None:
    """Set a process's watermark to `at` if given, otherwise advance it to the latest order date."""
    if at is None:
        at = orders.agg(F.max("fechaorden")).first()[0]
        watermark = last_run(txn.read(CONTROL), process)
        if at is None or (watermark is not None and at <= watermark):
            return
    set_last_run(txn, process, at)


def rewrite_month(store: Store, sources: Sources, year: int, month: int) -> StarSchema:
    """Overwrite one month's fact partition, assigning new surrogate keys. Other months are untouched."""
    start = timestamp_ntz_literal(datetime(year, month, 1))
    end = timestamp_ntz_literal(datetime(year + month // 12, month % 12 + 1, 1))
    orders = sources.orders.filter(
        (col("fechaorden") >= start) & (col("fechaorden") < end)
    )
    orders = stage(orders)
    lines = KeySet(orders, ORDERS.key).pick(sources.lines, ORDERS.key)
    sources = sources.replacing(orders=orders, lines=lines)
    with store.edit() as txn:
        load_dimensions(txn, sources)
        txn.replace(FACT_SALES, derive_facts(sources, txn), partitions=[(year, month)])
    return StarSchema.read(txn)


def _filter_sold_or_new_products(
    products: DataFrame, lines: DataFrame, stored: DataFrame
) -> DataFrame:
    new_keys = products.select(PRODUCTS.key).join(stored, PRODUCTS.key, "left_anti")
    return skew_safe_semi_join(
        products, new_keys.union(lines.select(PRODUCTS.key)), PRODUCTS.key
    )


def _with_merge_outcome(
    facts: DataFrame, merge_diff: DataFrame, previous_max_key: int
) -> DataFrame:
    key = FACT_SALES.key
    existing_diff = merge_diff.filter(col(OUTCOME) != INSERTED)
    outcome_expr = when(col(key) > previous_max_key, INSERTED)
    for outcome, count in existing_diff.groupBy(OUTCOME).count().collect():
        key_filter = KeyFilter(
            existing_diff.filter(col(OUTCOME) == outcome).select(key), count
        )
        facts = key_filter.mark(facts, key, outcome)
        outcome_expr = outcome_expr.when(col(outcome), outcome)
    return facts.withColumn(OUTCOME, outcome_expr.otherwise(UNCHANGED)).drop(
        UPDATED, KEPT
    )
