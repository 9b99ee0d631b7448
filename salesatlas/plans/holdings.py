"""Per-province summary of a built warehouse, used to sanity-check a build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, zeroifnull

from salesatlas.geography.hierarchy import Hierarchy, is_level
from salesatlas.operators.packed import KeyFilter
from salesatlas.operators.rows import union_all
from salesatlas.plans.hierarchy import REPAIRED_NAMES
from salesatlas.schema import CANTONS, MONEY, ORDERS, PARISHES, PROVINCES, Field, Table
from salesatlas.storage.scratch import stage_with_count
from salesatlas.storage.store import Snapshot
from salesatlas.warehouse.sales import AMOUNT_COLUMN
from salesatlas.warehouse.star import StarSchema

_COUNT_COLUMNS = ("cantons", "parishes", "locations", "repaired_names")
_AMOUNT_COLUMNS = ("amount", "given_amount")
_PARTIAL_TOTALS = Table(
    "shares",
    (
        Field(PROVINCES.key, "bigint"),
        *(Field(name, "bigint") for name in _COUNT_COLUMNS),
        *(Field(name, MONEY) for name in _AMOUNT_COLUMNS),
    ),
)


def summarize_provinces(snapshot: Snapshot, imputed_customers: DataFrame) -> DataFrame:
    """Return one row per stored province, plus a null-province row for unlinked locations.

    Each row counts `cantons`, `parishes`, `locations` and `repaired_names`. `amount` is the net
    sales at the province's locations. `given_amount` excludes sales to `imputed_customers`, whose
    city was randomly assigned.
    """
    hierarchy = Hierarchy.read(snapshot)
    star = StarSchema.read(snapshot)
    repaired_names = snapshot.read(REPAIRED_NAMES)

    def with_repair_flag(level: Table, df: DataFrame) -> DataFrame:
        keys = repaired_names.filter(is_level(level)).selectExpr(
            f"area_id AS {level.key}"
        )
        return df.join(keys.withColumn("repaired_names", lit(1)), level.key, "left")

    sales = (
        _with_customer_id(star.facts, snapshot.read(ORDERS), imputed_customers)
        .groupBy("ubicacionid")
        .agg(
            F.sum(AMOUNT_COLUMN).alias("amount"),
            F.sum(when(isnull("clienteid"), col(AMOUNT_COLUMN))).alias("given_amount"),
        )
    )
    partials = (
        with_repair_flag(PROVINCES, hierarchy.provinces),
        with_repair_flag(CANTONS, hierarchy.cantons).withColumn("cantons", lit(1)),
        with_repair_flag(PARISHES, hierarchy.placed_parishes()).withColumn(
            "parishes", lit(1)
        ),
        star.location.join(sales, "ubicacionid", "left").withColumn(
            "locations", lit(1)
        ),
    )
    sums = (
        zeroifnull(F.sum(name)).alias(name)
        for name in (*_COUNT_COLUMNS, *_AMOUNT_COLUMNS)
    )
    totals = (
        union_all(*map(_PARTIAL_TOTALS.conform, partials))
        .groupBy(PROVINCES.key)
        .agg(*sums)
    )
    summary = totals.join(hierarchy.provinces, PROVINCES.key, "left")
    return summary.select(*PROVINCES.columns, *_COUNT_COLUMNS, *_AMOUNT_COLUMNS)


def _with_customer_id(
    facts: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add `clienteid` to the given customers' facts, leaving it null for all other facts.

    The other facts avoid a shuffle when the key filter can be applied in place.
    """
    matches = KeyFilter(*stage_with_count(customers.select("clienteid"))).keep(
        orders, "clienteid"
    )
    matches, count = stage_with_count(
        matches.selectExpr("ordenid AS pedidoid", "clienteid")
    )
    key_filter = KeyFilter(matches.select("pedidoid"), count)
    if not key_filter.in_place:
        return facts.join(matches, "pedidoid", "left")
    matched_facts = key_filter.keep(facts, "pedidoid").join(matches, "pedidoid")
    return matched_facts.unionByName(
        key_filter.drop(facts, "pedidoid"), allowMissingColumns=True
    )
