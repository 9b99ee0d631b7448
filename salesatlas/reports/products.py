"""Product reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, lower, when

from salesatlas.functions.money import money_or_zero
from salesatlas.functions.text import equals_ignore_case
from salesatlas.operators.numbering import number_rows, running_totals
from salesatlas.operators.ranking import (
    top_one_per_group_or_default,
    top_one_per_group,
    ranking_order,
    top_one_or_default,
    top_rows,
)
from salesatlas.operators.runs import group_daily_runs
from salesatlas.reports.best_sellers import TOTAL_SOLD
from salesatlas.session import create_local_df
from salesatlas.sources.tables import Sources
from salesatlas.storage.scratch import observed, checkpoint_reliably
from salesatlas.warehouse.sales import AMOUNT_COLUMN, UNITS_COLUMN

# Default rows returned when there are no sales at all, or none in the requested city.
NO_SALES_ROW = {"productoid": None, "descripcion": "SIN DATOS", TOTAL_SOLD: 0}
NO_CITY_SALES_ROW = {"productoid": None, "descripcion": "NO HAY VENTAS", TOTAL_SOLD: 0}


def units_by_product(
    lines: DataFrame, products: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Sum units for each product with order lines, also grouping by any line columns in `per`.

    Lines are aggregated before the join to avoid skew from frequently ordered products.
    """
    totals = lines.groupBy(*per, "productoid").agg(F.sum("cantidad").alias(TOTAL_SOLD))
    return totals.join(products, "productoid").select(
        *per, "productoid", "descripcion", TOTAL_SOLD
    )


def top_products(lines: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` products, ranked by units sold."""
    ranked = top_rows(
        units_by_product(lines, products),
        ranking_order(TOTAL_SOLD, "productoid"),
        count,
    )
    return ranked.select("rank_no", "productoid", "descripcion", TOTAL_SOLD)


def best_seller_overall(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the product with the most units sold, or a default row if there are no sales."""
    order_by = ranking_order(TOTAL_SOLD, "productoid")
    return top_one_or_default(units_by_product(lines, products), order_by, NO_SALES_ROW)


def best_seller_in_city(sources: Sources, city_names: Sequence[str]) -> DataFrame:
    """Return the best seller or a default row for each requested city name (case-insensitive)."""
    distinct_names = [(name,) for name in dict.fromkeys(city_names)]
    requested = create_local_df(
        sources.cities.sparkSession, distinct_names, "city_asked string"
    )
    cities = sources.cities.join(requested, equals_ignore_case("nombre", "city_asked"))
    units = _units_by_city(sources.replacing(cities=cities), "city_asked")
    return top_one_per_group_or_default(
        units, requested, ranking_order(TOTAL_SOLD, "productoid"), NO_CITY_SALES_ROW
    )


def best_seller_every_city(sources: Sources) -> DataFrame:
    """Return the best seller for each lowercased city name that has sales."""
    cities = sources.cities.withColumn("ciudad", lower("nombre"))
    units = _units_by_city(sources.replacing(cities=cities), "ciudad")
    return top_one_per_group(units, ["ciudad"], ranking_order(TOTAL_SOLD, "productoid"))


def month_ranking(sales: DataFrame, month: int, year: int | None = None) -> DataFrame:
    """Rank product descriptions by units sold in `month`, across all years unless `year` is set."""
    sales = sales.filter(F.month("fecha") == month)
    if year is not None:
        sales = sales.filter(F.year("fecha") == year)
    totals = sales.groupBy("producto").agg(F.sum(UNITS_COLUMN).alias(TOTAL_SOLD))
    return number_rows(totals, ranking_order(TOTAL_SOLD, "producto"), "rank_no")


def abc_classes(
    sales: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all catalog products by net sales and add running totals and ABC classes.

    A product is 'A' if the cumulative amount of higher-ranked products is below `a_percent` of the
    sum of positive amounts, 'B' if it is below `b_percent`, and 'C' otherwise. Products without a
    positive amount are 'N'.
    """
    product_sales = sales.groupBy("productoid").agg(
        F.sum(AMOUNT_COLUMN).alias(AMOUNT_COLUMN)
    )
    amount = col("amount")
    amounts, observation = observed(
        products.join(product_sales, "productoid", "left").select(
            "productoid", money_or_zero(AMOUNT_COLUMN).alias("amount")
        ),
        total=money_or_zero(F.sum(when(amount > 0, amount))),
    )
    sum_exprs = {"rank_no": lit(1), "running_amount": amount}
    ranked = running_totals(
        checkpoint_reliably(amounts), ranking_order("amount", "productoid"), sum_exprs
    )

    total = lit(observation.get["total"])
    preceding_amount_x100 = (col("running_amount") - amount) * 100
    abc_class = (
        when(amount <= 0, "N")
        .when(preceding_amount_x100 < total * a_percent, "A")
        .when(preceding_amount_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn("abc_class", abc_class)


def price_history(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Derive each product's price periods from sales, since the product dimension has no history.

    The daily price is the most frequent price across order lines, with ties broken by the highest
    price. Days without sales do not end a period.
    """
    priced = sales.filter(col("preciounit").isNotNull()).withColumnRenamed(
        "preciounit", "price"
    )
    price_counts = priced.groupBy("productoid", "fecha", "price").count()
    daily_prices = top_one_per_group(
        price_counts, ["productoid", "fecha"], [desc("count"), desc("price")]
    )
    periods = group_daily_runs(
        daily_prices, ["productoid"], "fecha", "price", consecutive=False
    ).agg(
        F.min("fecha").alias("first_day"),
        F.max("fecha").alias("last_day"),
        F.count("*").cast("int").alias("selling_days"),
    )
    is_catalog_price = (
        col("price").eqNullSafe(col("preciounit")).alias("is_catalog_price")
    )
    return periods.join(products, "productoid").select(
        "productoid", "first_day", "last_day", "price", "selling_days", is_catalog_price
    )


def _units_by_city(sources: Sources, city_column: str) -> DataFrame:
    """Sum units by product and `city_column` of the customer's city, including undated orders."""
    customer_cities = sources.customers.join(sources.cities, "ciudadid").select(
        "clienteid", city_column
    )
    orders = sources.orders.join(customer_cities, "clienteid")
    return units_by_product(
        sources.lines.join(orders, "ordenid"), sources.products, [city_column]
    )
