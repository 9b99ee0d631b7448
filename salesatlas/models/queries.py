"""Queries that train and apply each model on a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesatlas.models.categories import predict_categories
from salesatlas.models.demand import forecast_demand
from salesatlas.models.recommendations import backtest_recommendations
from salesatlas.models.segments import segment_customers
from salesatlas.schema import PRODUCTS
from salesatlas.sources.tables import SALES_TABLES, Sources, read_table
from salesatlas.warehouse.sales import compute_order_totals, build_sales_lines


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 4)
) -> DataFrame:
    """Return four weeks of forecast and actual units per category."""
    return forecast_demand(
        build_sales_lines(Sources.open(spark, data_dir, SALES_TABLES)), start
    )


def product_category_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its description alone."""
    return predict_categories(read_table(spark, data_dir, PRODUCTS))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with orders to one of five segments."""
    return segment_customers(
        compute_order_totals(Sources.open(spark, data_dir, SALES_TABLES))
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Recommend ten new products per customer and flag those they later purchased."""
    sources = Sources.open(spark, data_dir, SALES_TABLES)
    return backtest_recommendations(build_sales_lines(sources), cutoff)
