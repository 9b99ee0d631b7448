"""CDC streams. Changes may be late, duplicated or arrive before the rows they reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from salesatlas.operators.key_sets import KeySet
from salesatlas.operators.merge import INSERTED, OUTCOME
from salesatlas.schema import (
    CDC_TABLES,
    CHANGES,
    DIM_CATEGORY,
    DIM_PRODUCT,
    FACT_SALES,
    PRODUCTS,
    Table,
    key,
)
from salesatlas.session import run_concurrently
from salesatlas.sources.changes import (
    changed_key,
    changes_for,
    latest_changes,
    latest_changes_per_key,
)
from salesatlas.sources.tables import Sources
from salesatlas.storage.scratch import stage
from salesatlas.storage.store import Transaction, Snapshot, Store
from salesatlas.storage.upsert import merge_into
from salesatlas.streaming.runner import merge_stream
from salesatlas.warehouse.dimensions import (
    get_category_labels,
    load_dim_product,
    load_dimensions,
)
from salesatlas.warehouse.facts import Rule, load_fact_sales
from salesatlas.warehouse.impact import (
    find_affected_orders,
    get_current_sources_for_orders,
)
from salesatlas.warehouse.load import load_warehouse

PRODUCT_VERSIONS = Table(
    "product_versions", (key("productoid"), key("cambioid")), sort_by=("productoid",)
)
LATEST_CHANGES = Table("latest_changes", CHANGES.fields)


def stream_product_changes(
    changes: DataFrame, products: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Apply each product's latest change to the product dimension, seeded from `products`."""
    with store.edit() as txn:
        if not txn.has(DIM_PRODUCT):
            load_dim_product(txn, products)

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        incoming_df = stage(latest_changes(batch, PRODUCTS))
        applied_df = KeySet(incoming_df, "productoid").pick(
            txn.read(PRODUCT_VERSIONS), "productoid"
        )
        joined_df = incoming_df.join(
            applied_df.toDF("productoid", "applied"), "productoid", "left"
        )
        new_changes_df = stage(
            joined_df.filter("applied IS NULL OR cambioid > applied")
        )
        versions_df = PRODUCT_VERSIONS.conform(new_changes_df)
        run_concurrently(
            store.spark,
            lambda: load_dim_product(txn, new_changes_df, partial=True),
            lambda: merge_into(
                txn, PRODUCT_VERSIONS, versions_df, ["productoid"], among=applied_df
            ),
        )

    return merge_stream(changes, store, "product_changes", merge_batch, every)


def read_versioned_products(snapshot: Snapshot) -> DataFrame:
    """Read the product dimension with upper-cased categories and each product's last change ID."""
    return (
        snapshot.read(DIM_PRODUCT)
        .join(get_category_labels(snapshot.read(DIM_CATEGORY)), "categoriaid")
        .join(snapshot.read(PRODUCT_VERSIONS), "productoid", "left")
        .select("productoid", "descripcion", "preciounitario", "categoria", "cambioid")
    )


def stream_source_changes(
    changes: DataFrame, sources: Sources, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep the star schema equivalent to a full reload of `sources` with all changes applied.

    The source tables are never rewritten: the latest change to each row is stored and overlaid on
    them at read time. Each batch recomputes only the facts of potentially affected orders, and
    updates, inserts or deletes those facts.
    """
    if not store.snapshot().has(FACT_SALES):
        load_warehouse(store, sources)

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        previous_changes_df = txn.read(LATEST_CHANGES)
        new_changes_df = _upsert_latest_changes(txn, batch)
        changed_sources = Sources.of(
            {table: changes_for(new_changes_df, table) for table in CDC_TABLES}
        )
        changed_sources = changed_sources.replacing(provinces=sources.provinces)
        affected_orders, _ = run_concurrently(
            store.spark,
            lambda: find_affected_orders(sources, new_changes_df, previous_changes_df),
            lambda: load_dimensions(txn, changed_sources, partial=True),
        )
        existing_facts_df = affected_orders.pick(txn.read(FACT_SALES), "pedidoid")
        current_sources = get_current_sources_for_orders(
            sources, txn.read(LATEST_CHANGES), affected_orders
        )
        load_fact_sales(txn, current_sources, Rule.MIRROR, among=existing_facts_df)

    return merge_stream(changes, store, "source_changes", merge_batch, every)


def _upsert_latest_changes(txn: Transaction, batch: DataFrame) -> DataFrame:
    """Upsert the latest change per source row, and return the newly stored changes."""

    def with_row_key(changes: DataFrame) -> DataFrame:
        return changes.withColumn("_key", changed_key())

    incoming_df = stage(latest_changes_per_key(batch))
    existing_df = with_row_key(txn.read(LATEST_CHANGES)).join(
        with_row_key(incoming_df), ["tabla", "_key"], "left_semi"
    )
    existing_df = stage(LATEST_CHANGES.conform(existing_df))
    diff_df = merge_into(
        txn,
        LATEST_CHANGES,
        latest_changes_per_key(existing_df.unionByName(incoming_df)),
        [CHANGES.key],
        among=existing_df,
        drop_unmatched=True,
        known_unique=True,
    )
    return diff_df.filter(col(OUTCOME) == INSERTED).drop(OUTCOME)
