"""Streaming counts of new orders per province over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, date_sub, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from salesatlas.functions.dates import date_partition_columns
from salesatlas.schema import Field, Table, text
from salesatlas.storage.store import Transaction, Store
from salesatlas.storage.upsert import upsert_totals
from salesatlas.streaming.runner import merge_stream
from salesatlas.warehouse.sales import get_dated_orders, with_customer_location

WINDOW_DAYS = 7

ORDER_WINDOWS = Table(
    "order_windows",
    (
        Field("window_start", "date"),
        text("provincia"),
        Field("order_count", "bigint"),
        Field("discounted_orders", "bigint"),
        Field("anio", "int"),
    ),
    partition_by=("anio",),
)


def stream_order_windows(
    orders: DataFrame,
    customers: DataFrame,
    cities: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Count total and discounted orders per province over seven-day windows that slide daily.

    Orders are pre-aggregated by day, so only daily counts are exploded into their seven windows.
    """

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        window_starts = sequence(date_sub("fecha", WINDOW_DAYS - 1), "fecha")
        counts_df = (
            with_customer_location(get_dated_orders(batch), customers, cities)
            .groupBy("fecha", "provincia")
            .agg(
                count("*").alias("order_count"),
                count_if(col("descuento") > 0).alias("discounted_orders"),
            )
            .withColumn("window_start", explode(window_starts))
            .withColumns(date_partition_columns("window_start"))
        )
        totals = ["order_count", "discounted_orders"]
        upsert_totals(
            txn,
            ORDER_WINDOWS,
            counts_df,
            on=["window_start", "provincia"],
            totals=totals,
        )

    return merge_stream(orders, store, "order_windows", merge_batch, every)
