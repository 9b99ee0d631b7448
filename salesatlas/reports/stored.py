"""Reports that run against a previously loaded warehouse without reading source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from salesatlas.operators.rows import union_labelled
from salesatlas.reports.best_sellers import (
    MARKET_KEYS,
    TOTAL_SOLD,
    look_up_best_sellers,
    create_best_sellers_view,
)
from salesatlas.reports.revenue import province_totals
from salesatlas.schema import FACT_SALES, MONEY, Field, Table, text
from salesatlas.session import enable_skew_join_optimization, tune_shuffle_partitions
from salesatlas.storage.files import get_total_bytes
from salesatlas.storage.store import Store
from salesatlas.warehouse.sales import AMOUNT_COLUMN
from salesatlas.warehouse.star import StarSchema, star_join

_REPORT_ROWS = Table(
    "reports",
    (
        Field("call_no", "int"),
        Field("fecha", "date"),
        *map(text, (*MARKET_KEYS, "producto")),
        Field(TOTAL_SOLD, "bigint"),
        Field("total_ventas", MONEY),
    ),
)


def open_warehouse(spark: SparkSession, path: str) -> StarSchema:
    """Read the latest published star schema at `path`. Raise an error listing any missing tables."""
    enable_skew_join_optimization(spark)
    snapshot = Store(spark, path).snapshot()
    tune_shuffle_partitions(
        spark, get_total_bytes(spark, *snapshot.folders(FACT_SALES))
    )
    return StarSchema.read(snapshot)


def build_standard_reports(
    star: StarSchema, lookups: Sequence[tuple[date, str, str]]
) -> DataFrame:
    """Union three reports into one DataFrame, with nulls in the columns a report does not use.

    `report` is 'view' for the best sellers (with uppercased categories), 'province' for net sales,
    and 'lookup' for the view's result for each (day, category, city) in `lookups`.
    """
    view = create_best_sellers_view(star)
    reports = {
        "view": view.withColumn("categoria", upper("categoria")),
        "province": province_totals(star_join(star, "provincia", AMOUNT_COLUMN)),
        "lookup": look_up_best_sellers(view, lookups),
    }
    return union_labelled(
        "report", {name: _REPORT_ROWS.conform(reports[name]) for name in reports}
    )
