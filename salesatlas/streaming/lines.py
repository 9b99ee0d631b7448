"""Streaming jobs that count each new order line exactly once.

A line whose order or product hasn't arrived yet stays pending and is retried in every later batch.
These streams add to existing totals, so they reject a store populated by a batch load; use
`stream_source_changes` to keep such a store up to date.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import first, isnull
from pyspark.sql.streaming import StreamingQuery

from salesatlas.operators.key_sets import KeySet
from salesatlas.operators.packed import HashFilter, KeyFilter
from salesatlas.reports.best_sellers import (
    BEST_SELLERS,
    RANKING_KEYS,
    TOTAL_SOLD,
    daily_units,
    repartition_with_salt,
    select_best_sellers,
)
from salesatlas.schema import FACT_SALES, LINES, MONTH_COLUMNS, ORDERS, PRODUCTS, Table
from salesatlas.session import run_concurrently
from salesatlas.sources.tables import Sources
from salesatlas.storage.scratch import stage, stage_with_count
from salesatlas.storage.store import Transaction, Store
from salesatlas.storage.upsert import BROADCAST_KEYS, upsert_totals, replace_groups
from salesatlas.streaming.runner import merge_stream
from salesatlas.warehouse.dimensions import load_dimensions
from salesatlas.warehouse.facts import SALE_KEY, build_fact_rows
from salesatlas.warehouse.sales import (
    AMOUNT_COLUMN,
    UNITS_COLUMN,
    get_dated_orders,
    build_sales_with_location,
    sales_measures,
)

log = logging.getLogger(__name__)

# The other source tables, or a callable that reloads them so a running stream sees new rows.
SourcesProvider = Sources | Callable[[], Sources]

_FACT_DIMENSION_COLUMNS = ("tiempoid", "ubicacionid", "categoriaid", *MONTH_COLUMNS)


class LineStateTables(NamedTuple):
    """A stream's state tables: `seen` holds all received line keys, `waiting` the pending lines."""

    seen: Table
    waiting: Table

    @classmethod
    def of(cls, stream_name: str) -> LineStateTables:
        seen = Table(
            f"lines_in_{stream_name}",
            LINES.fields[:1],
            sort_by=(LINES.key,),
            compact=True,
        )
        return cls(seen, Table(f"lines_waiting_for_{stream_name}", LINES.fields))


FACTS_STATE_TABLES = LineStateTables.of("facts")
BEST_SELLERS_STATE_TABLES = LineStateTables.of("best_sellers")
DAILY_UNITS = Table(
    "daily_units", BEST_SELLERS.fields, partition_by=MONTH_COLUMNS, sort_by=RANKING_KEYS
)


def stream_facts(
    lines: DataFrame, sources: SourcesProvider, store: Store, every: str | None = None
) -> StreamingQuery:
    """Load incoming order lines, and the dimension members they reference, into the star schema.

    Orders of any date are accepted, and an order split across batches is fully aggregated. Each
    fact keeps its original surrogate key.
    """

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        batch_sources, order_keys = _prepare_batch_sources(
            txn, FACTS_STATE_TABLES, batch, sources
        )
        load_dimensions(txn, batch_sources, partial=True)
        # The join with orders already co-located each order's lines, so this needs no shuffle.
        dimension_aggs = (first(name).alias(name) for name in _FACT_DIMENSION_COLUMNS)
        sales_df = (
            build_fact_rows(batch_sources, txn)
            .groupBy(*SALE_KEY)
            .agg(*sales_measures(), *dimension_aggs)
        )
        pruning_predicate = order_keys.may_hold("pedidoid")
        upsert_totals(
            txn,
            FACT_SALES,
            sales_df,
            SALE_KEY,
            [UNITS_COLUMN, AMOUNT_COLUMN],
            pruning_predicate,
            known_unique=True,
        )

    return merge_stream(lines, store, "facts", merge_batch, every, owns=[FACT_SALES])


def stream_best_sellers(
    lines: DataFrame, sources: SourcesProvider, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the best sellers table, with categories upper-cased.

    Product returns can change the top seller, so daily units are stored for every product, not
    just the top-ranked ones. Each batch re-ranks only the groups in which it has sales.
    """

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        batch_sources, _ = _prepare_batch_sources(
            txn, BEST_SELLERS_STATE_TABLES, batch, sources
        )
        dates_df = get_dated_orders(batch_sources.orders).select("fecha")
        units_df = daily_units(
            repartition_with_salt(
                build_sales_with_location(batch_sources),
                RANKING_KEYS,
                "producto",
                dates_df,
            )
        )
        units_df, count = stage_with_count(
            units_df.sortWithinPartitions(*RANKING_KEYS), compact=True
        )
        merge_keys = [*RANKING_KEYS, "producto"]
        months = upsert_totals(
            txn, DAILY_UNITS, units_df, merge_keys, [TOTAL_SOLD], known_unique=True
        )

        # A group matched only by a hash collision is read in full, so its top seller is unchanged.
        group_hashes = HashFilter(units_df, RANKING_KEYS, count, BROADCAST_KEYS)
        affected_units_df = group_hashes.keep(txn.read(DAILY_UNITS, months))
        best_sellers_df = stage(select_best_sellers(affected_units_df), compact=True)
        replace_groups(txn, BEST_SELLERS, best_sellers_df, RANKING_KEYS, months)

    owned_tables = [DAILY_UNITS, BEST_SELLERS]
    return merge_stream(
        lines, store, "best_sellers", merge_batch, every, owns=owned_tables
    )


def _prepare_batch_sources(
    txn: Transaction,
    state_tables: LineStateTables,
    batch: DataFrame,
    provider: SourcesProvider,
) -> tuple[Sources, KeySet]:
    """Return sources limited to the lines to process and the rows they reference, plus order keys.

    The lines to process are the new and previously pending ones. Any whose order or product is
    still missing will drop out of the joins, and are saved as pending for the next batch.
    """
    sources = provider() if callable(provider) else provider
    new_lines_df = _deduplicate_batch(batch, txn.read(state_tables.seen))
    lines_df = new_lines_df.unionByName(txn.read(state_tables.waiting))

    order_keys = KeySet(lines_df, ORDERS.key)
    (orders_df, order_count), (products_df, product_count), _ = run_concurrently(
        txn.spark,
        lambda: stage_with_count(order_keys.pick(sources.orders, ORDERS.key)),
        lambda: stage_with_count(
            KeySet(lines_df, PRODUCTS.key).pick(sources.products, PRODUCTS.key)
        ),
        lambda: txn.append(state_tables.seen, new_lines_df),
    )
    known_orders = KeyFilter(orders_df.select(ORDERS.key), order_count)
    known_products = KeyFilter(products_df.select(PRODUCTS.key), product_count)
    pending_df = known_orders.drop(lines_df, ORDERS.key).union(
        known_orders.keep(known_products.drop(lines_df, PRODUCTS.key), ORDERS.key)
    )
    if pending_count := txn.replace(state_tables.waiting, pending_df).count:
        log.warning(
            "%d lines in %s lack their order or product",
            pending_count,
            state_tables.waiting.name,
        )
    return (
        sources.replacing(lines=lines_df, orders=orders_df, products=products_df),
        order_keys,
    )


def _deduplicate_batch(batch: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Deduplicate by line key and drop keys in `seen_df`. Only duplicates shuffle as full rows."""
    key = LINES.key
    staged_df = stage(batch, compact=True)
    (duplicate_keys, duplicate_count), (seen_keys, seen_count) = run_concurrently(
        batch.sparkSession,
        lambda: stage_with_count(
            staged_df.groupBy(key).count().filter("count > 1").select(key)
        ),
        lambda: stage_with_count(KeySet(staged_df, key).pick(seen_df, key)),
    )
    if not (duplicate_count or seen_count):
        return staged_df
    duplicate_keys = KeyFilter(duplicate_keys, duplicate_count)
    seen_keys = KeyFilter(seen_keys, seen_count)
    unique_df = duplicate_keys.drop(staged_df.dropna(subset=key), key)
    duplicates_df = duplicate_keys.keep(staged_df, key).union(
        staged_df.filter(isnull(key))
    )
    return stage(
        seen_keys.drop(unique_df.union(duplicates_df.dropDuplicates([key])), key),
        compact=True,
    )
