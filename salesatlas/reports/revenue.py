"""Net sales reports by location, time, category and employee.

`sales` inputs hold units and net amounts at any grain, from the source tables or the star schema.
`orders` inputs have one such row per order, so orders can be counted without a distinct aggregate.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    grouping,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from salesatlas.functions.dates import calendar_parts, date_partition_columns
from salesatlas.functions.money import money_or_zero
from salesatlas.operators.numbering import number_rows
from salesatlas.operators.ranking import ranking_order, top_per_group
from salesatlas.schema import MONTH_COLUMNS
from salesatlas.storage.scratch import observed, checkpoint_reliably
from salesatlas.warehouse.sales import AMOUNT_COLUMN, UNITS_COLUMN, sales_measures


def province_totals(sales: DataFrame) -> DataFrame:
    """Sum net sales by province name."""
    return sales.groupBy("provincia").agg(F.sum(AMOUNT_COLUMN).alias("total_ventas"))


def sales_by_province(sales: DataFrame) -> DataFrame:
    """Rank `province_totals` by descending net sales."""
    order_by = ranking_order("total_ventas", "provincia")
    ranked = number_rows(province_totals(sales), order_by, "rank_no")
    return ranked.withColumn("rank_no", col("rank_no").cast("int"))


def sales_by_canton(sales: DataFrame) -> DataFrame:
    """Sum units and net sales by province, canton and canton match status (`placement`)."""
    totals = sales.groupBy("provincia", "cantonid", "canton", "placement").agg(
        *sales_measures()
    )
    return totals.withColumnsRenamed({UNITS_COLUMN: "units", AMOUNT_COLUMN: "amount"})


def top_revenue_by_quarter(
    sales: DataFrame, products: DataFrame, count: int = 3
) -> DataFrame:
    """Return the top `count` products by net sales for each province and quarter."""
    group_keys = ["provincia", "anio", "trimestre"]
    totals = (
        sales.withColumns(calendar_parts("fecha"))
        .groupBy(*group_keys, "productoid")
        .agg(F.sum(AMOUNT_COLUMN).alias("amount"))
    )
    ranked = top_per_group(
        totals, group_keys, ranking_order("amount", "productoid"), count
    )
    enriched = ranked.join(products, "productoid")
    return enriched.select(
        *group_keys, "rank_no", "productoid", "descripcion", "amount"
    )


def geography_rollup(orders: DataFrame) -> DataFrame:
    """Roll up yearly orders, units and net sales to the 'city', 'province' and 'country' levels."""
    columns = ["anio", "provincia", "ciudad"]
    per_city = _aggregate_orders(
        orders.withColumns(date_partition_columns("fecha")), columns
    )
    level = (
        when(grouping("provincia") == 1, "country")
        .when(grouping("ciudad") == 1, "province")
        .otherwise("city")
    )
    grouped = per_city.groupingSets([columns, columns[:2], columns[:1]], *columns)
    totals = grouped.agg(level.alias("nivel"), *_rollup_measures())
    return totals.select("nivel", *columns, "order_count", "units", "amount")


def calendar_category_cube(sales: DataFrame) -> DataFrame:
    """Compute a sales cube over year, quarter, weekday and category, where null means all values.

    An order has one date but may span categories, so order counts are additive only over time.
    Orders are counted per day, both by category and overall, and that small result is then rolled
    up over the calendar columns.
    """
    order_keys = ["pedidoid", "fecha"]
    per_order = sales.groupingSets(
        [[*order_keys, "categoria"], order_keys], *order_keys, "categoria"
    )
    per_day = _aggregate_orders(
        per_order.agg(*sales_measures()), ["fecha", "categoria"]
    )
    date_parts = ["anio", "trimestre", "diasemana"]
    grouping_sets = [
        [*subset, "categoria"]
        for size in range(4)
        for subset in combinations(date_parts, size)
    ]
    per_day = per_day.withColumns(calendar_parts("fecha"))
    return per_day.groupingSets(grouping_sets, *date_parts, "categoria").agg(
        *_rollup_measures()
    )


def monthly_category_growth(sales: DataFrame) -> DataFrame:
    """Return net sales and year-over-year growth by category and month.

    Also includes prior-month, prior-year and year-to-date amounts. Each category is zero-filled
    across the full range of sales months, so a lag of N rows is always a lag of N months.
    """
    monthly, observation = observed(
        sales.groupBy("categoria", trunc("fecha", "month").alias("month")).agg(
            *sales_measures()
        ),
        first=F.min("month"),
        last=F.max("month"),
    )
    monthly = checkpoint_reliably(monthly)
    first, last = (
        lit(observation.get[metric]).cast("date") for metric in ("first", "last")
    )
    months = explode(sequence(first, last, expr("INTERVAL 1 MONTH"))).alias("month")
    gap_filled = (
        monthly.groupBy("categoria")
        .agg(
            map_from_entries(collect_list(struct("month", AMOUNT_COLUMN))).alias(
                "amounts"
            )
        )
        .select("categoria", "amounts", months)
        .withColumns(date_partition_columns("month"))
        .select(
            "categoria",
            *MONTH_COLUMNS,
            money_or_zero(expr("amounts[month]")).alias("amount"),
        )
    )
    category_window = Window.partitionBy("categoria").orderBy(*MONTH_COLUMNS)
    ytd_window = Window.partitionBy("categoria", "anio").orderBy("mes")
    amount = col("amount")
    prior_year_amount = col("year_before")
    return gap_filled.withColumns(
        {
            "month_before": lag(amount, 1).over(category_window),
            "year_before": lag(amount, 12).over(category_window),
            "year_to_date": F.sum(amount).over(ytd_window),
        }
    ).withColumn(
        "growth",
        when(
            prior_year_amount > 0,
            (amount - prior_year_amount).cast("double") / prior_year_amount,
        ),
    )


def discount_cost_by_employee(orders: DataFrame) -> DataFrame:
    """Return gross sales, net sales and discount cost by employee and year."""
    return (
        orders.groupBy("empleadoid", year("fecha").alias("anio"))
        .agg(
            F.count("*").alias("order_count"),
            count_if(col("descuento") > 0).alias("discounted_orders"),
            F.sum("gross").alias("gross"),
            F.sum(AMOUNT_COLUMN).alias("net"),
        )
        .withColumn("discount_cost", col("gross") - col("net"))
    )


def _aggregate_orders(orders: DataFrame, group_keys: list[str]) -> DataFrame:
    return orders.groupBy(*group_keys).agg(
        F.count("*").alias("order_count"), *sales_measures()
    )


def _rollup_measures() -> list[Column]:
    return [
        F.sum("order_count").alias("order_count"),
        F.sum(UNITS_COLUMN).alias("units"),
        F.sum(AMOUNT_COLUMN).alias("amount"),
    ]
