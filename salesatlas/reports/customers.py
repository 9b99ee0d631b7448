"""Customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, months_between, trunc

from salesatlas.functions.text import concat_text
from salesatlas.operators.ranking import ranking_order, top_one_or_default
from salesatlas.warehouse.sales import get_dated_orders

# Default result when no customer has a known city.
DEFAULT_TOP_CITY = {"ciudad": "N/A", "total": 0}


def customers_with_city(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Return customers whose city is in the catalog, along with the city name."""
    city_names = cities.select("ciudadid", col("nombre").alias("ciudad"))
    return customers.join(city_names, "ciudadid").select(
        "clienteid", "nombre", "ciudad"
    )


def customers_without_city(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers with no city and count their orders, which map to the unknown location."""
    counts = orders.groupBy("clienteid").agg(count("*").alias("order_count"))
    full_name = concat_text("nombre", lit(" "), "apellido").alias("full_name")
    without_city = customers.filter(col("ciudadid").isNull()).select(
        "clienteid", full_name
    )
    return without_city.join(counts, "clienteid", "left").fillna({"order_count": 0})


def customers_per_city(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Count customers by city name, combining cities that share a name."""
    counts = customers.groupBy("ciudadid").count().join(cities, "ciudadid")
    return counts.groupBy(col("nombre").alias("ciudad")).agg(
        F.sum("count").alias("total")
    )


def city_with_most_customers(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the city name with the most customers, or a default row if no city has any."""
    counts = customers_per_city(customers, cities)
    return top_one_or_default(
        counts, ranking_order("total", "ciudad"), DEFAULT_TOP_CITY
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order.

    Orders are pre-aggregated by customer and month, so window partitions have at most one row per
    month.
    """
    month = trunc("fecha", "month").alias("month")
    activity = (
        get_dated_orders(orders)
        .groupBy("clienteid", month)
        .count()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("clienteid")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), F.sum("count").alias("order_count"))
    )
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return activity.withColumn("cohort_size", cohort_size).select(
        "cohort",
        months_between("month", "cohort").cast("int").alias("months_after"),
        "cohort_size",
        "active_customers",
        "order_count",
        (col("active_customers") / col("cohort_size")).alias("retention"),
    )
