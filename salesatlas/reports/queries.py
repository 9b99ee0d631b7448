"""Report entry points, each of which runs against a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from salesatlas.geography.hierarchy import hierarchy_from_csv
from salesatlas.reports import best_sellers as view
from salesatlas.reports import customers, products, revenue, stored
from salesatlas.schema import (
    CHANGES,
    CITIES,
    CITY_PARISHES,
    CUSTOMERS,
    HIERARCHY_FILES,
    LINES,
    ORDERS,
    PRODUCTS,
)
from salesatlas.session import run_concurrently
from salesatlas.sources.tables import (
    LOCATED_SALES_TABLES,
    SALES_TABLES,
    Sources,
    read_table,
    read_tables,
)
from salesatlas.storage.store import Store
from salesatlas.warehouse.dimensions import CITY_PLACEMENTS, fill_location_areas
from salesatlas.warehouse.facts import Rule
from salesatlas.warehouse.legacy import build_legacy_star
from salesatlas.warehouse.load import load_warehouse
from salesatlas.warehouse.sales import (
    AMOUNT_COLUMN,
    UNITS_COLUMN,
    compute_order_totals_with_location,
    build_sales_with_location,
    compute_order_totals,
    build_sales_lines,
    sales_measures,
)
from salesatlas.warehouse.star import StarSchema, star_join

DEFAULT_CITY_LOOKUPS = ("puerto almirén", "Ciudad Ausente")
DEFAULT_DAY_LOOKUPS = (
    (datetime(2024, 9, 6, 15, 30), "papelería", "puerto almirén"),
    (date(2023, 9, 8), "Despensa", "desconocida"),
    (date(2024, 5, 1), "papelería", "puerto almirén"),
)


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top product by units sold for each day, category, province and city."""
    star = load_warehouse(
        Store.scratch(spark), _open_located_sales_sources(spark, data_dir), process=None
    ).star
    return view.create_best_sellers_view(star)


def best_sellers_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the best sellers view, refresh it after the change feed, and return the diff."""
    store = Store.scratch(spark)
    sources = _open_located_sales_sources(spark, data_dir)

    def refresh_view(current_sources: Sources) -> DataFrame:
        star = load_warehouse(store, current_sources, Rule.MIRROR, process=None).star
        return view.materialize_view(store, view.best_sellers(star))

    before = refresh_view(sources)
    after = refresh_view(sources.after(read_table(spark, data_dir, CHANGES)))
    return view.diff_best_sellers(before, after)


def best_seller_on_day(
    spark: SparkSession,
    data_dir: str,
    lookups: Sequence[tuple[date, str, str]] = DEFAULT_DAY_LOOKUPS,
) -> DataFrame:
    """Look up each (day, category, city) in the best sellers view."""
    return view.look_up_best_sellers(best_sellers(spark, data_dir), lookups)


def stored_warehouse_reports(
    spark: SparkSession,
    data_dir: str,
    lookups: Sequence[tuple[date, str, str]] = DEFAULT_DAY_LOOKUPS,
) -> DataFrame:
    """Load a warehouse before and after the change feed, then report from stored tables only."""
    store = Store.scratch(spark)
    sources = Sources.open(spark, data_dir)
    load_warehouse(store, sources)
    load_warehouse(store, sources.after(read_table(spark, data_dir, CHANGES)))
    return stored.build_standard_reports(
        stored.open_warehouse(spark, store.root), lookups
    )


def best_seller_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more days with the same best seller for a category and city."""
    sales = build_sales_with_location(_open_located_sales_sources(spark, data_dir))
    return view.find_best_seller_streaks(view.best_sellers_of_sales(sales))


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold for each product that has order lines."""
    return products.units_by_product(*read_tables(spark, data_dir, LINES, PRODUCTS))


def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` products by units sold."""
    return products.top_products(*read_tables(spark, data_dir, LINES, PRODUCTS), count)


def best_seller_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling product nationwide."""
    return products.best_seller_overall(*read_tables(spark, data_dir, LINES, PRODUCTS))


def best_seller_in_city(
    spark: SparkSession, data_dir: str, city_names: Sequence[str] = DEFAULT_CITY_LOOKUPS
) -> DataFrame:
    """Return the best-selling product among customers in each requested city."""
    return products.best_seller_in_city(
        _open_located_sales_sources(spark, data_dir), city_names
    )


def best_seller_every_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling product for each city name."""
    return products.best_seller_every_city(_open_located_sales_sources(spark, data_dir))


def month_ranking(spark: SparkSession, data_dir: str, month: int = 1) -> DataFrame:
    """Rank product descriptions by units sold in `month` across all years in the legacy star."""
    star = build_legacy_star(Store.scratch(spark), _open_sales_sources(spark, data_dir))
    return products.month_ranking(star.sales(), month)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by net sales and assign ABC classes by cumulative share."""
    sources = _open_sales_sources(spark, data_dir)
    return products.abc_classes(build_sales_lines(sources), sources.products)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price periods from its order lines."""
    sources = _open_sales_sources(spark, data_dir)
    return products.price_history(build_sales_lines(sources), sources.products)


def customers_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have a city, along with the city name."""
    return customers.customers_with_city(
        *read_tables(spark, data_dir, CUSTOMERS, CITIES)
    )


def customers_without_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have no city, along with their order counts."""
    return customers.customers_without_city(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )


def customers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by city name."""
    return customers.customers_per_city(
        *read_tables(spark, data_dir, CUSTOMERS, CITIES)
    )


def city_with_most_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city name with the most customers."""
    return customers.city_with_most_customers(
        *read_tables(spark, data_dir, CUSTOMERS, CITIES)
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(read_table(spark, data_dir, ORDERS))


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by descending net sales, including the unknown location."""
    return revenue.sales_by_province(
        compute_order_totals_with_location(_open_located_sales_sources(spark, data_dir))
    )


def sales_by_canton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and net sales per canton, after backfilling the stored location dimension.

    `placement` records how cities were matched to a canton or why they were not. It is 'no_city'
    for sales without a city.
    """
    store = Store.scratch(spark)
    sources = _open_located_sales_sources(spark, data_dir)
    files, city_parishes = read_tables(spark, data_dir, HIERARCHY_FILES, CITY_PARISHES)
    hierarchy, _ = run_concurrently(
        spark, lambda: hierarchy_from_csv(files), lambda: load_warehouse(store, sources)
    )
    with store.edit() as draft:
        fill_location_areas(draft, sources.cities, hierarchy, city_parishes)
    star = StarSchema.read(store.snapshot())
    locations = star.location.join(draft.read(CITY_PLACEMENTS), "ciudadid", "left")
    # Pre-aggregate the facts so that large cities do not skew the join.
    totals = star.facts.groupBy("ubicacionid").agg(*sales_measures())
    star = replace(
        star, facts=totals, location=locations.fillna({"placement": "no_city"})
    )
    sales = star_join(
        star,
        "provincia",
        "cantonid",
        "canton",
        "placement",
        UNITS_COLUMN,
        AMOUNT_COLUMN,
    )
    return revenue.sales_by_canton(sales)


def top_revenue_by_province_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by net sales for each province and quarter."""
    sources = _open_located_sales_sources(spark, data_dir)
    return revenue.top_revenue_by_quarter(
        build_sales_with_location(sources), sources.products
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly orders, units and net sales to city, province and country level."""
    return revenue.geography_rollup(
        compute_order_totals_with_location(_open_located_sales_sources(spark, data_dir))
    )


def calendar_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sales cube over year, quarter, weekday and category."""
    return revenue.calendar_category_cube(
        build_sales_lines(_open_sales_sources(spark, data_dir))
    )


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales and year-over-year growth by category and month."""
    return revenue.monthly_category_growth(
        build_sales_lines(_open_sales_sources(spark, data_dir))
    )


def discount_cost_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of discounts by employee and year."""
    return revenue.discount_cost_by_employee(
        compute_order_totals(_open_sales_sources(spark, data_dir))
    )


def _open_sales_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources.open(spark, data_dir, SALES_TABLES)


def _open_located_sales_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources.open(spark, data_dir, LOCATED_SALES_TABLES)
