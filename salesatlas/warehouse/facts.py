"""Build the sales fact table at order and product grain, and merge it into the store."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, isnull, xxhash64

from salesatlas.functions.money import gross_amount
from salesatlas.functions.text import category_label
from salesatlas.operators.joins import skew_safe_semi_join
from salesatlas.operators.key_sets import KeySet
from salesatlas.operators.packed import PackedLookup
from salesatlas.schema import (
    DIM_CATEGORY,
    DIM_LOCATION,
    DIM_TIME,
    FACT_SALES,
    MONTH_COLUMNS,
    UNKNOWN_LOCATION_KEY,
)
from salesatlas.session import tune_shuffle_partitions
from salesatlas.sources.tables import Sources
from salesatlas.storage.scratch import stage
from salesatlas.storage.store import Transaction, Snapshot
from salesatlas.storage.upsert import merge_into
from salesatlas.warehouse.dimensions import lookup_category_key
from salesatlas.warehouse.sales import (
    AMOUNT_COLUMN,
    UNITS_COLUMN,
    get_dated_orders,
    select_lines_with_gross,
    sales_measures,
    with_customer_city,
    join_orders,
)

SALE_KEY = ("pedidoid", "productoid")
SALE_TIME_LOCATION_KEY = (*SALE_KEY, "tiempoid", "ubicacionid")


class Rule(Enum):
    """How a load handles stored facts that no longer match the source data."""

    # Merge on order, product, date and location, and never delete. A sale whose location or date
    # has changed is therefore stored a second time.
    ACCUMULATE = "accumulate"
    # Merge on order and product only, so such a sale is updated in place and keeps its key.
    RESTATE = "restate"
    # Merge on the same key as ACCUMULATE and delete unmatched facts. The result equals a full
    # refresh, regardless of what earlier loads wrote.
    MIRROR = "mirror"


def resolve_location(
    orders: DataFrame, sources: Sources, dim_location: DataFrame
) -> DataFrame:
    """Add the customer's `ubicacionid` to each order, or the unknown member's if a lookup fails."""
    current_locations = skew_safe_semi_join(
        dim_location, sources.cities, "ciudadid"
    ).select("ciudadid", "ubicacionid")
    orders_with_location = with_customer_city(
        orders, sources.customers, current_locations
    )
    return orders_with_location.fillna({"ubicacionid": UNKNOWN_LOCATION_KEY})


def build_fact_rows(sources: Sources, dimensions: Snapshot) -> DataFrame:
    """Return one row per sale with its time, location and category keys.

    The dimensions must already be loaded. Time and location are looked up per order, before the
    fan-out to lines. The join with orders is the last shuffle of the lines, and the only one if
    the category lookup can be packed.
    """
    dates = dimensions.read(DIM_TIME).select("fecha", "tiempoid", *MONTH_COLUMNS)
    orders = get_dated_orders(sources.orders).join(dates, "fecha")
    orders = resolve_location(orders, sources, dimensions.read(DIM_LOCATION))
    products = sources.products.select(
        "productoid", category_label("categoria").alias("categoria")
    )
    category_lookup = PackedLookup(
        lookup_category_key(products, dimensions.read(DIM_CATEGORY)), "productoid"
    )
    lines = select_lines_with_gross(sources.lines)
    gross = gross_amount(UNITS_COLUMN)
    if category_lookup.in_place:
        return category_lookup.join(join_orders(lines, orders, gross))
    return join_orders(category_lookup.join(lines), orders, gross)


def derive_facts(sources: Sources, dimensions: Snapshot) -> DataFrame:
    """Aggregate sales into facts, without `factid`, reusing the partitioning of the orders join."""
    attribute_aggs = (
        F.max(name).alias(name) for name in ("categoriaid", *MONTH_COLUMNS)
    )
    return (
        build_fact_rows(sources, dimensions)
        .groupBy(*SALE_TIME_LOCATION_KEY)
        .agg(*sales_measures(), *attribute_aggs)
    )


def load_fact_sales(
    txn: Transaction,
    sources: Sources,
    rule: Rule = Rule.ACCUMULATE,
    among: DataFrame | None = None,
) -> DataFrame:
    """Upsert the sales facts. On a match, measures and category are overwritten, never incremented.

    See `merge_into` for `among` and the returned diff. Without `among`, all facts are first
    compared at order level, and only those of changed orders are merged row by row.
    """
    if among is None:
        tune_shuffle_partitions(txn.spark, rows=sources.lines.count())
    if among is None and txn.has_rows(FACT_SALES):
        stored = txn.read(FACT_SALES)
        changed_orders = _find_changed_orders(stored, derive_facts(sources, txn))
        among = changed_orders.pick(stored, "pedidoid").unionByName(
            stored.filter("pedidoid IS NULL")
        )
        sources = sources.for_orders(changed_orders)
    incoming = derive_facts(sources, txn)
    if rule is Rule.RESTATE and txn.has_rows(FACT_SALES):
        # The merge needs this shuffle anyway. It keeps aggregation and the duplicate check in separate tasks.
        incoming = incoming.repartition(*SALE_KEY)
    return merge_into(
        txn,
        FACT_SALES,
        incoming,
        on=SALE_KEY if rule is Rule.RESTATE else SALE_TIME_LOCATION_KEY,
        among=among,
        drop_unmatched=rule is Rule.MIRROR,
        known_unique=rule is not Rule.RESTATE,
    )


def _find_changed_orders(stored: DataFrame, incoming: DataFrame) -> KeySet:
    """Return the orders whose facts differ in row count or in a 64-bit checksum of their values.

    Orders spanning several dates or locations are always included, as the policies differ on those.
    """
    hash_columns = (
        *SALE_TIME_LOCATION_KEY,
        "categoriaid",
        *MONTH_COLUMNS,
        UNITS_COLUMN,
        AMOUNT_COLUMN,
    )
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = xxhash64(*hash_columns, *map(isnull, hash_columns))
    time_location_hash = xxhash64("tiempoid", "ubicacionid")

    def compute_checksums(facts: DataFrame, prefix: str) -> DataFrame:
        return facts.groupBy("pedidoid").agg(
            count("*").alias(f"{prefix}_count"),
            bit_xor(row_hash).alias(f"{prefix}_digest"),
            (F.min(time_location_hash) == F.max(time_location_hash)).alias(
                f"{prefix}_placed_once"
            ),
        )

    joined = compute_checksums(stored, "old").join(
        compute_checksums(incoming, "new"), "pedidoid", "full"
    )
    is_unchanged = (
        "old_count = new_count AND old_digest = new_digest AND new_placed_once"
    )
    return KeySet(
        stage(joined.filter(f"({is_unchanged}) IS NOT TRUE").select("pedidoid")),
        "pedidoid",
    )
