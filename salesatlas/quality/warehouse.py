"""Post-load validation and reconciliation of the warehouse against its sources."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from salesatlas.functions.dates import timestamp_ntz_literal
from salesatlas.functions.money import money_or_zero, net_amount
from salesatlas.operators.merge import INSERTED, OUTCOME, UNCHANGED, UPDATED
from salesatlas.operators.packed import KeyFilter
from salesatlas.operators.rows import union_labelled
from salesatlas.schema import CONTROL, FACT_SALES, UNKNOWN_LOCATION_KEY, Table
from salesatlas.storage.store import Snapshot
from salesatlas.warehouse.control import SALES_PROCESS, last_run
from salesatlas.warehouse.load import LoadResult
from salesatlas.warehouse.sales import (
    AMOUNT_COLUMN,
    UNITS_COLUMN,
    get_dated_orders,
    select_lines_with_gross,
)
from salesatlas.warehouse.star import StarSchema


def table_counts(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the `row_count` of each table."""
    counts = {table.name: df.groupBy().count() for table, df in tables.items()}
    return union_labelled("table_name", counts).withColumnRenamed("count", "row_count")


def run_post_load_checks(star: StarSchema, orders: DataFrame) -> DataFrame:
    """Run the post-load checks and return `check_name`, `observed` and `passed` for each.

    There must be exactly one unknown location, the time dimension must cover every order date, and
    the fact table must be non-empty unless there are no orders.
    """

    def check_count(df: DataFrame, condition: Column) -> DataFrame:
        return df.selectExpr("count(*) AS observed").withColumn("passed", condition)

    observed = col("observed")
    unknown_locations = star.location.filter(col("ubicacionid") == UNKNOWN_LOCATION_KEY)
    dates = get_dated_orders(orders).select("fecha").distinct()
    checks = {
        "unknown_location": check_count(unknown_locations, observed == 1),
        "missing_days": check_count(
            dates.join(star.time, "fecha", "left_anti"), observed == 0
        ),
        "facts_present": check_count(
            star.facts, (observed > 0) | lit(orders.isEmpty())
        ),
    }
    return union_labelled("check_name", checks)


def reconcile(lines: DataFrame, orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row comparing the total amount of all order lines with the fact table total.

    `balanced` compares net amounts only. Lines that were never loaded as sales, such as those of
    undated orders, produce a positive gap; double-counted facts produce a negative one.
    """
    per_discount = (
        select_lines_with_gross(lines)
        .groupBy("pedidoid")
        .agg(F.sum("gross").alias("gross"))
        .join(orders.withColumnRenamed("ordenid", "pedidoid"), "pedidoid", "left")
        .groupBy("descuento")
        .agg(F.sum("gross").alias("source_gross"))
    )
    amounts = per_discount.withColumn(
        "source_net", net_amount(col("source_gross"))
    ).unionByName(
        facts.select(col(AMOUNT_COLUMN).alias("warehouse_net")),
        allowMissingColumns=True,
    )
    columns = ("source_gross", "source_net", "warehouse_net")
    gross, net, fact_net = map(col, columns)
    return amounts.agg(
        *(money_or_zero(F.sum(name)).alias(name) for name in columns)
    ).withColumns(
        {
            "gross_gap": gross - fact_net,
            "net_gap": net - fact_net,
            "balanced": net == fact_net,
        }
    )


def check_fact_health(star: StarSchema) -> DataFrame:
    """Return one row with the fact count, totals and number of facts missing a dimension member."""
    dimensions = {
        "tiempoid": star.time,
        "categoriaid": star.category,
        "ubicacionid": star.location,
        "productoid": star.product,
    }
    facts = star.facts
    for key, dimension in dimensions.items():
        facts = KeyFilter(dimension.select(key), dimension.count()).mark(
            facts, key, f"has_{key}"
        )
    is_orphan = reduce(operator.or_, (~col(f"has_{key}") for key in dimensions))
    return facts.agg(*_fact_totals(), count_if(is_orphan).alias("orphan_facts"))


def summarize_run(
    snapshot: Snapshot, load: LoadResult | None, process: str = SALES_PROCESS
) -> DataFrame:
    """Return one row with a run's `inserted` and `updated` counts, watermark and fact totals.

    A matched fact counts as updated even if its values did not change. `load` is None for a failed
    run.
    """
    outcomes = (
        load.audit.facts.select(OUTCOME)
        if load
        else snapshot.spark.range(0).toDF(OUTCOME)
    )
    outcome = col(OUTCOME).cast("string")
    combined = snapshot.read(FACT_SALES).unionByName(outcomes, allowMissingColumns=True)
    watermark = last_run(snapshot.read(CONTROL), process)
    return combined.agg(
        count_if(outcome == INSERTED).alias(INSERTED),
        count_if(outcome.isin(UPDATED, UNCHANGED)).alias(UPDATED),
        (
            timestamp_ntz_literal(watermark)
            if watermark
            else lit(None).cast("timestamp_ntz")
        ).alias("last_run"),
        *_fact_totals(),
    )


def _fact_totals() -> list[Column]:
    return [
        count(FACT_SALES.key).alias("fact_rows"),
        coalesce(F.sum(UNITS_COLUMN), lit(0)).alias("units"),
        money_or_zero(F.sum(AMOUNT_COLUMN)).alias("amount"),
    ]
