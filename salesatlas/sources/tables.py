"""Read the source tables from a directory with one `<table>.parquet` per table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesatlas.operators.key_sets import KeySet
from salesatlas.schema import (
    CDC_TABLES,
    CITIES,
    CUSTOMERS,
    LINES,
    ORDERS,
    PRODUCTS,
    PROVINCES,
    Table,
)
from salesatlas.session import (
    enable_skew_join_optimization,
    run_concurrently,
    tune_shuffle_partitions,
)
from salesatlas.sources.changes import changes_for, latest_changes_per_key, upsert_rows
from salesatlas.storage.files import require_paths, get_total_bytes
from salesatlas.storage.scratch import stage

SALES_TABLES = (LINES, ORDERS, PRODUCTS)
LOCATED_SALES_TABLES = (*SALES_TABLES, CUSTOMERS, CITIES)
WAREHOUSE_TABLES = (*LOCATED_SALES_TABLES, PROVINCES)

_SOURCE_ATTRIBUTE_BY_TABLE = {
    LINES: "lines",
    ORDERS: "orders",
    PRODUCTS: "products",
    CUSTOMERS: "customers",
    CITIES: "cities",
    PROVINCES: "provinces",
}


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast a DataFrame to the table's schema, raising if a required column is missing."""
    input_columns = {name.lower() for name in df.columns}
    missing_columns = [
        field.name
        for field in table.fields
        if field.required and field.name not in input_columns
    ]
    if missing_columns:
        raise ValueError(f"{table.name} lacks the columns {', '.join(missing_columns)}")
    return table.conform(df)


def scan_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet table and conform it to its declared schema."""
    return conform_to_schema(spark.read.parquet(path), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from `data_dir`, or raise an error listing all missing paths."""
    paths = [table_path(data_dir, table) for table in tables]
    require_paths(spark, *paths)
    enable_skew_join_optimization(spark)
    tune_shuffle_partitions(spark, get_total_bytes(spark, *paths))
    return run_concurrently(
        spark,
        *(partial(scan_table, spark, *scan_args) for scan_args in zip(paths, tables)),
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


@dataclass(frozen=True)
class Sources:
    """The source tables that sales are derived from. Tables a job doesn't read may be omitted."""

    lines: DataFrame | None = None
    orders: DataFrame | None = None
    products: DataFrame | None = None
    customers: DataFrame | None = None
    cities: DataFrame | None = None
    provinces: DataFrame | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        tables: Sequence[Table] = WAREHOUSE_TABLES,
    ) -> Sources:
        return cls.of(dict(zip(tables, read_tables(spark, data_dir, *tables))))

    @classmethod
    def of(cls, dfs_by_table: dict[Table, DataFrame]) -> Sources:
        return cls(
            **{
                _SOURCE_ATTRIBUTE_BY_TABLE[table]: df
                for table, df in dfs_by_table.items()
            }
        )

    def tables(self) -> dict[Table, DataFrame]:
        """Return the available DataFrames, keyed by table."""
        dfs_by_table = {
            table: getattr(self, attribute)
            for table, attribute in _SOURCE_ATTRIBUTE_BY_TABLE.items()
        }
        return {table: df for table, df in dfs_by_table.items() if df is not None}

    def replacing(self, **overrides: DataFrame) -> Sources:
        return replace(self, **overrides)

    def after(self, changes_df: DataFrame) -> Sources:
        """Return a copy with the change feed applied.

        The latest changes per key are materialized once, eagerly, for all downstream queries.
        """
        return self.overlaid(stage(latest_changes_per_key(changes_df)))

    def overlaid(self, latest_changes_df: DataFrame) -> Sources:
        """Return a copy with the output of `latest_changes_per_key` upserted into the tables."""
        dfs_by_table = self.tables()
        update_counts = dict(latest_changes_df.groupBy("tabla").count().collect())
        for table in dfs_by_table.keys() & set(CDC_TABLES):
            updates_df = changes_for(latest_changes_df, table)
            dfs_by_table[table] = upsert_rows(
                dfs_by_table[table], updates_df, table, update_counts.get(table.name, 0)
            )
        return self.of(dfs_by_table)

    def for_orders(self, order_keys: KeySet) -> Sources:
        """Return a copy with orders and order lines filtered to `order_keys`."""
        return self.replacing(
            orders=order_keys.pick(self.orders, ORDERS.key),
            lines=order_keys.pick(self.lines, ORDERS.key),
        )
