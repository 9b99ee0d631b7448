"""Seed the stored copies of the source tables and apply CDC batches to them."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from salesatlas.operators.merge import INSERTED, OUTCOME, UPDATED
from salesatlas.operators.rows import union_all
from salesatlas.schema import (
    CDC_TABLES,
    CHANGES,
    CUSTOMERS,
    LINES,
    ORDERS,
    PRODUCTS,
    Table,
)
from salesatlas.session import run_concurrently
from salesatlas.sources.changes import keyless_changes, latest_changes
from salesatlas.sources.tables import Sources
from salesatlas.storage.store import Transaction, Store
from salesatlas.storage.upsert import load_if_empty, merge_into

log = logging.getLogger(__name__)

UNKNOWN_PRODUCT_LINES = Table("unknown_product_lines", LINES.fields)


def store_sources(draft: Transaction, sources: Sources) -> None:
    """Overwrite the stored copies of all given source tables."""
    write_jobs = (
        partial(draft.replace, table, df) for table, df in sources.tables().items()
    )
    run_concurrently(draft.spark, *write_jobs)


def apply_catalog_prices(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the lines of known products, repriced at the catalog price even if it is null."""
    prices = products.select("productoid", "preciounit")
    return lines.drop("preciounit").join(prices, "productoid").select(*LINES.columns)


def seed_source_tables(store: Store, seed: Sources) -> None:
    """Create the four transactional tables and seed those that are empty.

    Lines are priced from the stored products. Lines with an unknown product are quarantined in
    the `unknown_product_lines` table instead of being loaded.
    """
    with store.edit() as txn:
        load_if_empty(txn, PRODUCTS, seed.products)
        products = txn.read(PRODUCTS)

        def quarantine_unmatched_lines() -> None:
            unmatched_lines = seed.lines.join(products, "productoid", "left_anti")
            if count := txn.replace(UNKNOWN_PRODUCT_LINES, unmatched_lines).count:
                log.error(
                    "%d seed lines name an unknown product and were set aside", count
                )

        run_concurrently(
            store.spark,
            *([] if txn.has_rows(LINES) else [quarantine_unmatched_lines]),
            lambda: load_if_empty(
                txn, LINES, apply_catalog_prices(seed.lines, products)
            ),
            lambda: load_if_empty(txn, ORDERS, seed.orders),
            lambda: load_if_empty(txn, CUSTOMERS, seed.customers),
        )


def apply_source_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Atomically upsert a batch of changes into the five CDC tables.

    Returns one row per table: how many rows were `inserted`, `updated` and left `unchanged`, how
    many changes were ignored for lacking a key (`keyless`), and the final `row_count`.
    """
    with store.edit() as txn:
        jobs = (
            partial(_apply_table_changes, txn, table, changes) for table in CDC_TABLES
        )
        return union_all(*run_concurrently(store.spark, *jobs))


def _apply_table_changes(
    draft: Transaction, table: Table, changes: DataFrame
) -> DataFrame:
    latest = latest_changes(changes, table).drop(CHANGES.key)
    target_rows = draft.read(table).join(latest, table.key, "left_semi")
    merge_diff = merge_into(
        draft, table, latest, [table.key], among=target_rows, known_unique=True
    )

    metric_rows = union_all(
        merge_diff.select(OUTCOME),
        keyless_changes(changes, table).select(lit("keyless").alias(OUTCOME)),
        draft.read(table).select(lit("row_count").alias(OUTCOME)),
    )
    metrics = (INSERTED, UPDATED, "keyless", "row_count")
    counts = metric_rows.agg(
        *(count_if(col(OUTCOME) == metric).alias(metric) for metric in metrics)
    )
    unchanged_count = col("row_count") - col(INSERTED) - col(UPDATED)
    return counts.select(
        lit(table.name).alias("table_name"),
        INSERTED,
        UPDATED,
        unchanged_count.alias("unchanged"),
        "keyless",
        "row_count",
    )
