"""Loaders for the four dimensions. Loads are idempotent and never change existing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper

from salesatlas.functions.dates import calendar_parts
from salesatlas.functions.text import category_label, category_name, clean_text
from salesatlas.geography.hierarchy import Hierarchy
from salesatlas.geography.matching import match_by_name, resolve_city_parishes
from salesatlas.operators.key_sets import KeySet
from salesatlas.schema import (
    DIM_CATEGORY,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_TIME,
    UNKNOWN_LOCATION_KEY,
    UNKNOWN_PLACE,
    Table,
    key,
    text,
)
from salesatlas.session import create_local_df, run_concurrently
from salesatlas.sources.tables import Sources
from salesatlas.storage.scratch import stage
from salesatlas.storage.store import Transaction
from salesatlas.storage.upsert import merge_insert, merge_into
from salesatlas.warehouse.sales import get_dated_orders

CITY_PLACEMENTS = Table(
    "city_placements", (key("ciudadid"), text("placement", required=True))
)


def build_order_dates(orders: DataFrame) -> DataFrame:
    """Return the distinct order dates with their calendar attributes."""
    return (
        get_dated_orders(orders)
        .select("fecha")
        .distinct()
        .withColumns(calendar_parts("fecha"))
    )


def load_dim_time(draft: Transaction, orders: DataFrame) -> None:
    """Insert new order dates into the time dimension. Gaps between dates are not filled."""
    merge_insert(draft, DIM_TIME, build_order_dates(orders), on=["fecha"])


def load_dim_category(draft: Transaction, products: DataFrame) -> None:
    """Insert new categories, matched case-insensitively, using the spelling that sorts first."""
    category_names = products.groupBy(category_label("categoria")).agg(
        F.min(category_name("categoria")).alias("nombre")
    )
    merge_insert(
        draft, DIM_CATEGORY, category_names.select("nombre"), on=["upper(nombre)"]
    )


def lookup_category_key(df: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Replace each row's upper-cased `categoria` with its `categoriaid`."""
    return df.join(get_category_labels(dim_category), "categoria", "left").drop(
        "categoria"
    )


def get_category_labels(dim_category: DataFrame) -> DataFrame:
    """Return each `categoriaid` with its upper-cased name as `categoria`."""
    return dim_category.select("categoriaid", upper("nombre").alias("categoria"))


def build_dim_product_rows(products: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Look up category keys and conform the products to the product dimension's schema."""
    labelled_products = products.withColumn("categoria", category_label("categoria"))
    with_category_key = lookup_category_key(labelled_products, dim_category)
    return DIM_PRODUCT.conform(
        with_category_key.withColumnRenamed("preciounit", "preciounitario")
    )


def load_dim_product(
    draft: Transaction, products: DataFrame, partial: bool = False
) -> DataFrame:
    """Insert new categories, then upsert the products. Other stored products are retained.

    Set `partial` if `products` is a small subset of the dimension, so that only its key ranges
    are scanned. Returns the diff from `merge_into`.
    """
    product_keys, _ = run_concurrently(
        draft.spark,
        lambda: KeySet(products, "productoid") if partial else None,
        lambda: load_dim_category(draft, products),
    )
    dim_rows = build_dim_product_rows(products, draft.read(DIM_CATEGORY))
    target_rows = (
        product_keys.pick(draft.read(DIM_PRODUCT), "productoid") if partial else None
    )
    return merge_into(
        draft, DIM_PRODUCT, dim_rows, on=["productoid"], among=target_rows
    )


def ensure_unknown_member(draft: Transaction) -> None:
    """Insert the unknown location member, used for sales with no city, if its key is missing."""
    existing = draft.read(DIM_LOCATION).filter(
        col(DIM_LOCATION.key) == UNKNOWN_LOCATION_KEY
    )
    if existing.isEmpty():
        unknown_member = [(UNKNOWN_LOCATION_KEY, UNKNOWN_PLACE, UNKNOWN_PLACE)]
        schema = "ubicacionid bigint, provincia string, ciudad string"
        draft.append(DIM_LOCATION, create_local_df(draft.spark, unknown_member, schema))


def load_dim_location(
    draft: Transaction, cities: DataFrame, provinces: DataFrame | None
) -> None:
    """Upsert one location per city, matching its province by name if `provinces` is given."""
    dim_rows = cities.select(
        "ciudadid",
        clean_text("provincia").alias("provincia"),
        col("nombre").alias("ciudad"),
    )
    if provinces is not None:
        dim_rows = match_by_name(dim_rows, provinces)
    merge_into(draft, DIM_LOCATION, dim_rows, on=["ciudadid"])
    ensure_unknown_member(draft)


def fill_location_areas(
    draft: Transaction,
    cities: DataFrame,
    hierarchy: Hierarchy,
    city_parishes: DataFrame | None = None,
) -> None:
    """Populate the canton and parish of each city's location using `resolve_city_parishes`.

    Later loads preserve these values. The `city_placements` table records each city's match method.
    """
    resolved = stage(resolve_city_parishes(cities, hierarchy, city_parishes))
    run_concurrently(
        draft.spark,
        lambda: merge_into(
            draft, DIM_LOCATION, resolved.drop("placement"), on=["ciudadid"]
        ),
        lambda: merge_into(
            draft, CITY_PLACEMENTS, CITY_PLACEMENTS.conform(resolved), ["ciudadid"]
        ),
    )


def load_dimensions(
    draft: Transaction, sources: Sources, partial: bool = False
) -> None:
    """Load all four dimensions. See `load_dim_product` for `partial`."""
    run_concurrently(
        draft.spark,
        lambda: load_dim_product(draft, sources.products, partial),
        lambda: load_dim_time(draft, sources.orders),
        lambda: load_dim_location(draft, sources.cities, sources.provinces),
    )
