"""Analytics queries that run against a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesatlas.analytics import baskets, sketches, territory
from salesatlas.analytics.duplicates import find_duplicate_groups
from salesatlas.schema import CITIES, CUSTOMERS, GAZETTEER_LINES, LINES, ORDERS
from salesatlas.sources.tables import (
    LOCATED_SALES_TABLES,
    SALES_TABLES,
    Sources,
    read_table,
    read_tables,
)
from salesatlas.warehouse.sales import (
    get_dated_orders,
    compute_order_totals,
    with_customer_location,
)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product."""
    return baskets.find_top_copurchases(read_table(spark, data_dir, LINES))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets that appear in at least 0.1% of orders, with a minimum of ten orders."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, LINES))


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every customer to a duplicate group based on shared emails and phone numbers."""
    return find_duplicate_groups(read_table(spark, data_dir, CUSTOMERS))


def sales_within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = 25
) -> DataFrame:
    """Sum net sales within `radius_km` of each city to compare potential depot locations."""
    sources = Sources.open(spark, data_dir, LOCATED_SALES_TABLES)
    return territory.sum_sales_within_radius(territory.city_sales(sources), radius_km)


def market_areas(spark: SparkSession, data_dir: str, link_km: float = 8) -> DataFrame:
    """Cluster neighbouring cities into market areas and compute each area's net sales."""
    sources = Sources.open(spark, data_dir, LOCATED_SALES_TABLES)
    return territory.assign_market_areas(territory.city_sales(sources), link_km)


def nearest_city_for_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each populated place in the gazetteer to the nearest city in the stored catalog."""
    return territory.find_nearest_cities(
        *read_tables(spark, data_dir, GAZETTEER_LINES, CITIES)
    )


def approx_buyers_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per province by month, by year and overall."""
    orders, customers, cities = read_tables(spark, data_dir, ORDERS, CUSTOMERS, CITIES)
    return sketches.approx_buyers(
        with_customer_location(get_dated_orders(orders), customers, cities)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of net order value for each month."""
    sources = Sources.open(spark, data_dir, SALES_TABLES)
    return sketches.approx_value_quantiles(compute_order_totals(sources))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear on at least 0.5% of order lines, with estimated counts."""
    return sketches.approx_heavy_products(read_table(spark, data_dir, LINES))
