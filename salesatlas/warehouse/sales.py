"""Business rules for deriving sales directly from the source tables.

A sale is an order line whose product exists and whose order exists and has a date. It is valued
at the line price, less the order's discount, and is attributed to the customer's city.

Every join here is a lookup on a unique key and has no join hint: Spark broadcasts a side it has
measured to be small, and otherwise splits partitions skewed by a hot product, order or customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from salesatlas.functions.dates import to_day
from salesatlas.functions.money import gross_amount, net_amount
from salesatlas.functions.text import category_label, clean_text
from salesatlas.operators.packed import PackedLookup
from salesatlas.schema import MONEY, UNKNOWN_PLACE
from salesatlas.sources.tables import Sources

UNITS_COLUMN = "cantidadvendida"
AMOUNT_COLUMN = "montototal"


def sales_measures() -> list[Column]:
    """Return sums of units and net amount. Nulls are ignored, and an all-null group sums to null."""
    return [
        F.sum(UNITS_COLUMN).alias(UNITS_COLUMN),
        F.sum(AMOUNT_COLUMN).alias(AMOUNT_COLUMN),
    ]


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that have a date, with the key as `pedidoid` and the date as `fecha`."""
    dated_orders = orders.filter(col("fechaorden").isNotNull())
    return dated_orders.withColumn("fecha", to_day("fechaorden")).withColumnRenamed(
        "ordenid", "pedidoid"
    )


def join_lines_to_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join lines to products, adding `gross`, the description and the upper-cased category."""
    return select_lines_with_gross(lines).join(
        _select_product_attributes(products), "productoid"
    )


def _select_product_attributes(products: DataFrame) -> DataFrame:
    return products.select(
        "productoid",
        col("descripcion").alias("producto"),
        category_label("categoria").alias("categoria"),
    )


def select_lines_with_gross(lines: DataFrame) -> DataFrame:
    """Return order lines with warehouse column names and their `gross` amount."""
    column_mapping = {"ordenid": "pedidoid", "cantidad": UNITS_COLUMN}
    return lines.withColumn("gross", gross_amount()).withColumnsRenamed(column_mapping)


def join_orders(
    lines: DataFrame, orders: DataFrame, gross: Column | None = None
) -> DataFrame:
    """Join rows that have a `gross` amount to their dated orders, and add the net amount.

    If `gross` is passed as an expression, it is evaluated after the join to keep rows narrower.
    """
    gross = col("gross") if gross is None else gross
    return lines.join(orders, "pedidoid").withColumn(AMOUNT_COLUMN, net_amount(gross))


def build_sales_lines(sources: Sources) -> DataFrame:
    """Return one row per sale, with the columns of `join_lines_to_products` and of its order."""
    return join_orders(
        join_lines_to_products(sources.lines, sources.products),
        get_dated_orders(sources.orders),
    )


def compute_order_totals(sources: Sources) -> DataFrame:
    """Return one row per order with a sale: the order's columns, units, `gross` and net amount.

    Aggregating before the join shrinks the largest table and leaves it partitioned by order.
    """
    totals = (
        join_lines_to_products(sources.lines, sources.products)
        .groupBy("pedidoid")
        .agg(F.sum(UNITS_COLUMN).alias(UNITS_COLUMN), F.sum("gross").alias("gross"))
    )
    orders_with_totals = join_orders(totals, get_dated_orders(sources.orders))
    return orders_with_totals.withColumn("gross", col("gross").cast(MONEY))


def with_customer_city(
    df: DataFrame, customers: DataFrame, cities: DataFrame
) -> DataFrame:
    """Add all city columns for each row's customer, or nulls if the customer or city is missing.

    Customers and cities are joined to `df` in sequence. If joined to each other first, their size
    would be estimated as the product of both, forcing a shuffle of `df` even for small tables.
    """
    return _with_city(_with_customer_city_key(df, customers), cities)


def _with_customer_city_key(df: DataFrame, customers: DataFrame) -> DataFrame:
    customer_cities = customers.select("clienteid", col("ciudadid").alias("_home"))
    return PackedLookup(customer_cities, "clienteid").join(df, "left")


def _with_city(df: DataFrame, cities: DataFrame) -> DataFrame:
    if PackedLookup.suits(cities):
        return PackedLookup(cities, "ciudadid").follow(df, "_home").drop("_home")
    return df.join(cities, col("_home") == col("ciudadid"), "left").drop("_home")


def with_customer_location(
    df: DataFrame, customers: DataFrame, cities: DataFrame
) -> DataFrame:
    """Add the `ciudadid`, `provincia` and `ciudad` of each row's customer.

    If the customer or their city isn't found, the key is null and both names are `UNKNOWN_PLACE`.
    """
    return _with_location_names(_with_customer_city_key(df, customers), cities)


def _with_location_names(df: DataFrame, cities: DataFrame) -> DataFrame:
    locations = cities.select(
        "ciudadid",
        clean_text("provincia").alias("provincia"),
        col("nombre").alias("ciudad"),
    )
    name_columns = {
        name: when(col("ciudadid").isNull(), UNKNOWN_PLACE).otherwise(col(name))
        for name in ("provincia", "ciudad")
    }
    return _with_city(df, locations).withColumns(name_columns)


def build_sales_with_location(sources: Sources) -> DataFrame:
    """Return the rows of `build_sales_lines` with the columns of `with_customer_location`.

    The customer is looked up once per order. Names are joined last to keep them out of shuffles.
    """
    orders = _with_customer_city_key(
        get_dated_orders(sources.orders), sources.customers
    )
    lines = join_orders(select_lines_with_gross(sources.lines), orders)
    return _with_location_names(
        lines.join(_select_product_attributes(sources.products), "productoid"),
        sources.cities,
    )


def compute_order_totals_with_location(sources: Sources) -> DataFrame:
    """Return the rows of `compute_order_totals` with the columns of `with_customer_location`."""
    return with_customer_location(
        compute_order_totals(sources), sources.customers, sources.cities
    )
