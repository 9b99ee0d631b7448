"""Warehouse jobs. Each reads a directory of source tables and writes to a new scratch store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from salesatlas.operators.merge import INSERTED, KEPT, OUTCOME, UNCHANGED, UPDATED
from salesatlas.schema import (
    CDC_TABLES,
    CHANGES,
    CITIES,
    CONTROL,
    DIM_CATEGORY,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_TIME,
    FACT_SALES,
    MONTH_COLUMNS,
    ORDERS,
    PRODUCTS,
    PROVINCES,
    Table,
)
from salesatlas.session import run_concurrently
from salesatlas.sources.changes import apply_changes
from salesatlas.sources.tables import (
    LOCATED_SALES_TABLES,
    SALES_TABLES,
    Sources,
    read_table,
    read_tables,
)
from salesatlas.storage.store import Transaction, Store
from salesatlas.warehouse import control
from salesatlas.warehouse.dimensions import (
    get_category_labels,
    load_dim_category,
    load_dim_location,
    load_dim_product,
    load_dim_time,
)
from salesatlas.warehouse.facts import Rule
from salesatlas.warehouse.legacy import build_legacy_star
from salesatlas.warehouse.load import load_incremental, load_warehouse, rewrite_month
from salesatlas.warehouse.sales import AMOUNT_COLUMN, UNITS_COLUMN
from salesatlas.warehouse.source_tables import apply_source_changes, store_sources
from salesatlas.warehouse.star import FACT_VALUE_COLUMNS, denormalize_facts, star_join

NIGHTLY_RUNS = (
    ("carga_ventas", datetime(2025, 2, 1, 2)),
    ("carga_clientes", datetime(2025, 2, 1, 3)),
    ("carga_ventas", datetime(2025, 2, 2, 2)),
)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty warehouse and return its stored facts with their dimension attributes."""
    star = load_warehouse(Store.scratch(spark), Sources.open(spark, data_dir)).star
    key_columns = ("factid", "pedidoid", "productoid")
    location_columns = ("ubicacionid", "ciudadid", "provincia", "ciudad")
    return star_join(
        star,
        *key_columns,
        "fecha",
        "categoria",
        *location_columns,
        UNITS_COLUMN,
        AMOUNT_COLUMN,
    )


def warehouse_reload(
    spark: SparkSession, data_dir: str, rule: Rule = Rule.ACCUMULATE
) -> DataFrame:
    """Load the sources, reload them with the change feed applied, and return the stored facts.

    `loaded_by` indicates which load produced each fact: 'first', 'second' or 'both'.
    """
    store = Store.scratch(spark)
    sources = Sources.open(spark, data_dir)
    updated_sources, _ = run_concurrently(
        spark,
        lambda: sources.after(read_table(spark, data_dir, CHANGES)),
        lambda: load_warehouse(store, sources),
    )
    facts = denormalize_facts(
        load_warehouse(store, updated_sources, rule).audit, OUTCOME
    )
    outcome = col(OUTCOME)
    loaded_by = when(outcome == KEPT, "first").when(outcome == INSERTED, "second")
    return facts.withColumn("loaded_by", loaded_by.otherwise("both")).drop(OUTCOME)


def warehouse_reload_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `warehouse_reload`, updating changed locations and dates in place to avoid double counting."""
    return warehouse_reload(spark, data_dir, Rule.RESTATE)


def warehouse_reload_mirrored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `warehouse_reload`, deleting stale facts so that totals match the sources."""
    return warehouse_reload(spark, data_dir, Rule.MIRROR)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sources, apply the change feed, then merge only orders dated after the watermark.

    Returns the facts that the second run merged, as 'inserted' or, if they matched, 'updated'.
    """
    store = Store.scratch(spark)
    sources = Sources.open(spark, data_dir)

    def load_history() -> None:
        with store.edit() as txn:
            txn.replace(CONTROL, read_table(spark, data_dir, CONTROL))
        load_warehouse(store, sources, process=None)

    updated_sources, _ = run_concurrently(
        spark, lambda: sources.after(read_table(spark, data_dir, CHANGES)), load_history
    )
    audit = load_incremental(store, updated_sources).audit
    merged = star_join(audit, *FACT_VALUE_COLUMNS, OUTCOME).filter(col(OUTCOME) != KEPT)
    return merged.replace(UNCHANGED, UPDATED, subset=[OUTCOME])


def mark_run(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[tuple[str, datetime]] = NIGHTLY_RUNS,
) -> DataFrame:
    """Record the given runs sequentially and return the stored control table."""
    store = Store.scratch(spark)
    with store.edit() as txn:
        txn.replace(CONTROL, read_table(spark, data_dir, CONTROL))
    for process, run_time in runs:
        with store.edit() as txn:
            control.set_last_run(txn, process, run_time)
    return store.snapshot().read(CONTROL)


def legacy_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy star schema and return its stored facts with their dimension attributes."""
    star = build_legacy_star(
        Store.scratch(spark), Sources.open(spark, data_dir, SALES_TABLES)
    )
    return (
        star.facts.join(star.time, "tiempoid")
        .join(star.order, "pedidoid")
        .join(star.product, "productoid", "left")
        .select(*star.facts.columns, "fecha", "clienteid", "descuento", "descripcion")
    )


def fact_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts partitioned by month, overwrite the latest partition, and return monthly totals."""
    store = Store.scratch(spark)
    sources = Sources.open(spark, data_dir, LOCATED_SALES_TABLES)
    star = load_warehouse(store, sources).star
    if months := store.snapshot().partitions(FACT_SALES):
        star = rewrite_month(store, sources, *max(months))
    return (
        star_join(star, *MONTH_COLUMNS, "fecha", UNITS_COLUMN, AMOUNT_COLUMN)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            count("*").alias("fact_rows"),
            F.sum(UNITS_COLUMN).alias("units"),
            F.sum(AMOUNT_COLUMN).alias("amount"),
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
        )
    )


def source_changes_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five CDC tables, upsert the change feed, and return merge counts per table."""
    store = Store.scratch(spark)
    with store.edit() as txn:
        store_sources(txn, Sources.open(spark, data_dir, CDC_TABLES))
    return apply_source_changes(store, read_table(spark, data_dir, CHANGES))


def dim_time_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the orders before and after the change feed, and return the time dimension."""
    return _load_twice(spark, data_dir, ORDERS, load_dim_time, DIM_TIME)


def dim_category_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the products before and after the change feed, and return the category dimension."""
    return _load_twice(spark, data_dir, PRODUCTS, load_dim_category, DIM_CATEGORY)


def dim_location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cities before and after the change feed, and return the location dimension."""
    provinces = read_table(spark, data_dir, PROVINCES)

    def load_locations(txn: Transaction, cities: DataFrame) -> None:
        load_dim_location(txn, cities, provinces)

    foreign_keys = ("ciudadid", "provinciaid", "cantonid", "parroquiaid")
    locations = _load_twice(spark, data_dir, CITIES, load_locations, DIM_LOCATION)
    return locations.select(
        "ubicacionid", *foreign_keys, "provincia", "ciudad", "is_new"
    )


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after the change feed, with each product's merge outcome."""
    store = Store.scratch(spark)
    products, changes = read_tables(spark, data_dir, PRODUCTS, CHANGES)
    with store.edit() as txn:
        load_dim_product(txn, products)
    with store.edit() as txn:
        merge_diff = load_dim_product(txn, apply_changes(products, changes, PRODUCTS))
    return (
        txn.read(DIM_PRODUCT)
        .join(get_category_labels(txn.read(DIM_CATEGORY)), "categoriaid")
        .join(merge_diff.select("productoid", OUTCOME), "productoid", "left")
        .fillna({OUTCOME: UNCHANGED})
        .select(
            "productoid",
            "categoriaid",
            "categoria",
            "descripcion",
            "preciounitario",
            OUTCOME,
        )
    )


def _load_twice(
    spark: SparkSession,
    data_dir: str,
    source: Table,
    load_fn: Callable[[Transaction, DataFrame], None],
    dimension: Table,
) -> DataFrame:
    """Load a dimension before and after the change feed. `is_new` flags the second load's inserts."""
    store = Store.scratch(spark)
    source_df, changes = read_tables(spark, data_dir, source, CHANGES)
    with store.edit() as first_txn:
        load_fn(first_txn, source_df)
    with store.edit() as second_txn:
        load_fn(second_txn, apply_changes(source_df, changes, source))
    is_new = col(dimension.key) > first_txn.highest_key(dimension)
    return store.snapshot().read(dimension).withColumn("is_new", is_new)
