"""Immutable container for the star schema: one fact table and four dimension tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import upper

from salesatlas.operators.packed import PackedLookup
from salesatlas.schema import (
    DIM_CATEGORY,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_TIME,
    FACT_SALES,
    Table,
)
from salesatlas.storage.store import Snapshot
from salesatlas.warehouse.sales import AMOUNT_COLUMN, UNITS_COLUMN

# Business keys and measures of a fact row, excluding surrogate keys.
FACT_VALUE_COLUMNS = (
    "pedidoid",
    "productoid",
    "fecha",
    "ciudadid",
    UNITS_COLUMN,
    AMOUNT_COLUMN,
)

_TABLES = (FACT_SALES, DIM_TIME, DIM_CATEGORY, DIM_PRODUCT, DIM_LOCATION)


@dataclass(frozen=True)
class StarSchema:
    facts: DataFrame
    time: DataFrame
    category: DataFrame
    product: DataFrame
    location: DataFrame

    @classmethod
    def read(cls, snapshot: Snapshot) -> StarSchema:
        snapshot.require(*_TABLES)
        return cls(*map(snapshot.read, _TABLES))

    def tables(self) -> dict[Table, DataFrame]:
        return dict(zip(_TABLES, vars(self).values()))


def star_join(star: StarSchema, *columns: str) -> DataFrame:
    """Select the given fact and dimension columns, joining only the required dimensions.

    The category name is exposed as `categoria` and the product description as `producto`. The
    category is the one stored on the fact row and may differ from the product's current category.
    """
    dimensions = {
        "tiempoid": star.time,
        "categoriaid": star.category.withColumnRenamed("nombre", "categoria"),
        "ubicacionid": star.location,
        "productoid": star.product.withColumnRenamed("descripcion", "producto"),
    }
    joined_df = star.facts
    for join_key, dim_df in dimensions.items():
        dim_columns = set(dim_df.columns) - set(star.facts.columns)
        if requested_columns := [name for name in columns if name in dim_columns]:
            joined_df = _join_dimension(
                joined_df, dim_df.selectExpr(join_key, *requested_columns), join_key
            )
    return joined_df.selectExpr(*columns)


def _join_dimension(fact_df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    """Join a dimension, using a packed lookup for key-to-key mappings to avoid shuffling facts."""
    return (
        PackedLookup(dim_df, key).join(fact_df)
        if PackedLookup.suits(dim_df)
        else fact_df.join(dim_df, key)
    )


def denormalize_facts(star: StarSchema, *columns: str) -> DataFrame:
    """Return each fact's business keys, measures, upper-cased `categoria` and any extra columns."""
    fact_df = star_join(star, *FACT_VALUE_COLUMNS, "categoria", *columns)
    return fact_df.withColumn("categoria", upper("categoria"))
