"""The best sellers view (top product by units per day, category and location) and its queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_last,
    pmod,
    row_number,
    struct,
    upper,
    when,
    xxhash64,
)

from salesatlas.functions.dates import date_partition_columns
from salesatlas.functions.text import equals_ignore_case
from salesatlas.operators.joins import skew_safe_join
from salesatlas.operators.merge import (
    INSERTED,
    KEPT,
    OUTCOME,
    PREVIOUS,
    UNCHANGED,
    merge_upsert,
)
from salesatlas.operators.packed import PackedLookup
from salesatlas.operators.ranking import (
    top_one_per_group_or_default,
    top_one_per_group,
    ranking_order,
)
from salesatlas.operators.runs import group_daily_runs
from salesatlas.schema import MONTH_COLUMNS, MONTH_FIELDS, Field, Table, text
from salesatlas.session import create_local_df
from salesatlas.storage.scratch import checkpoint_reliably
from salesatlas.storage.store import Store
from salesatlas.storage.upsert import BROADCAST_KEYS
from salesatlas.warehouse.sales import UNITS_COLUMN
from salesatlas.warehouse.star import StarSchema, star_join

TOTAL_SOLD = "total_vendido"
MARKET_KEYS = ("categoria", "provincia", "ciudad")
RANKING_KEYS = ("fecha", *MARKET_KEYS)

BEST_SELLERS = Table(
    "vw_mas_vendido",
    (
        Field("fecha", "date"),
        *MONTH_FIELDS,
        *map(text, MARKET_KEYS),
        text("producto"),
        Field(TOTAL_SOLD, "bigint"),
    ),
    partition_by=MONTH_COLUMNS,
)

# Default result for a day, category and city with no sales.
DEFAULT_BEST_SELLER = {"producto": "N/A", TOTAL_SOLD: 0}

# Each day's ranking groups are split into one salt bucket per ROWS_PER_LANE rows of that day.
SALT = "_lane"
ROWS_PER_LANE = 500_000


def repartition_with_salt(
    sales: DataFrame, group_keys: Sequence[str], product_col: str, days: DataFrame
) -> DataFrame:
    """Repartition sales by group and salt, so that aggregation and ranking share one shuffle.

    `days` has the columns that identify a day, with one row per sale or order. Groups on
    high-volume days are salted by product to spread them across tasks.
    """
    bucket_counts = days.groupBy(*days.columns).agg(
        ceil(count("*") / ROWS_PER_LANE).alias(SALT)
    )
    sales = sales.join(broadcast(bucket_counts), days.columns)
    return sales.withColumn(SALT, pmod(xxhash64(product_col), SALT)).repartition(
        *group_keys, SALT
    )


def daily_units(sales: DataFrame) -> DataFrame:
    """Sum the units from `build_sales_with_location` by day, category, location and description.

    Products or locations that share a name are aggregated together.
    """
    salt_cols = [SALT] if SALT in sales.columns else []
    units = sales.groupBy(*RANKING_KEYS, "producto", *salt_cols).agg(
        F.sum(UNITS_COLUMN).alias(TOTAL_SOLD)
    )
    return BEST_SELLERS.conform(units.withColumns(date_partition_columns("fecha")))


def select_best_sellers(
    units: DataFrame, group_keys: Sequence[str] = RANKING_KEYS
) -> DataFrame:
    """Return the row with the most units in each group, breaking ties by ascending description."""
    return top_one_per_group(units, group_keys, ranking_order(TOTAL_SOLD, "producto"))


def best_sellers_of_sales(sales: DataFrame) -> DataFrame:
    """Build the view directly from `build_sales_with_location`, with categories upper-cased."""
    return select_best_sellers(daily_units(sales))


def best_sellers(star: StarSchema) -> DataFrame:
    """Build the view from a star schema. Filtering it by year or month prunes fact partitions.

    Units are aggregated by dimension key, and names are joined only to the top-ranked rows, where
    they break ties. Locations or products that share a name are grouped under their smallest key.
    If locations are too large to broadcast, the shuffle for that join also co-locates tied rows.
    """
    day_keys = ["tiempoid", *MONTH_COLUMNS]
    shuffle_keys = ["ubicacionid", "fecha"]
    group_keys = [*shuffle_keys, *MONTH_COLUMNS, "categoriaid"]
    sales = star_join(star, *group_keys, "tiempoid", "productoid", UNITS_COLUMN)
    sales = _canonicalize_location_ids(sales, star.location)
    sales = PackedLookup(_canonical_product_ids(star.product), "productoid").join(sales)
    units = (
        repartition_with_salt(
            sales, shuffle_keys, "namesake", star.facts.select(*day_keys)
        )
        .groupBy(*group_keys, SALT, col("namesake").alias("productoid"))
        .agg(F.sum(UNITS_COLUMN).alias(TOTAL_SOLD))
    )
    rank = F.rank().over(
        Window.partitionBy(*group_keys, SALT).orderBy(desc_nulls_last(TOTAL_SOLD))
    )
    candidates = units.withColumn("_standing", rank).filter("_standing = 1")
    candidates = star_join(
        replace(star, facts=candidates), *group_keys, TOTAL_SOLD, "producto"
    )
    candidates = star_join(
        replace(star, facts=candidates), *candidates.columns, "provincia", "ciudad"
    )
    # Unlike `select_best_sellers`, this leaves rows clustered by month and location for the write.
    window = Window.partitionBy(*MONTH_COLUMNS, *shuffle_keys, "categoriaid")
    rank = row_number().over(window.orderBy(*ranking_order(TOTAL_SOLD, "producto")))
    top_products = candidates.withColumn("_standing", rank).filter("_standing = 1")
    return star_join(replace(star, facts=top_products), *BEST_SELLERS.columns)


def _canonicalize_location_ids(sales: DataFrame, locations: DataFrame) -> DataFrame:
    """Replace each `ubicacionid` with the smallest ID that has the same province and city.

    Only remapped keys are joined, which keeps the lookup small even for a large catalog.
    """
    min_id = (
        F.min("ubicacionid")
        .over(Window.partitionBy("provincia", "ciudad"))
        .alias("_first")
    )
    id_mapping = checkpoint_reliably(
        locations.select("ubicacionid", min_id).filter("_first < ubicacionid")
    )
    if id_mapping.count() <= BROADCAST_KEYS:
        id_mapping = broadcast(id_mapping)
    joined = sales.join(id_mapping, "ubicacionid", "left")
    return joined.withColumn("ubicacionid", coalesce("_first", "ubicacionid")).drop(
        "_first"
    )


def _canonical_product_ids(products: DataFrame) -> DataFrame:
    """Map each `productoid` to the smallest ID with the same description (null-safe)."""
    descriptions = products.select("productoid", struct("descripcion").alias("_name"))
    canonical_ids = descriptions.groupBy("_name").agg(
        F.min("productoid").alias("namesake")
    )
    return skew_safe_join(descriptions, canonical_ids, "_name").drop("_name")


def create_best_sellers_view(star: StarSchema) -> DataFrame:
    """Build the view from a star schema and register it as the temp view `vw_mas_vendido`."""
    view = best_sellers(star)
    view.createOrReplaceTempView(BEST_SELLERS.name)
    return view


def materialize_view(store: Store, view: DataFrame) -> DataFrame:
    """Atomically publish the view as a table and return the stored rows.

    Rows are widest once the names are joined, so they are written without another shuffle.
    """
    with store.edit() as txn:
        return txn.replace_in_place(BEST_SELLERS, view).rows


def diff_best_sellers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the groups 'added', 'removed' or 'changed' between two versions of the view."""

    def normalize(view: DataFrame) -> DataFrame:
        normalized = view.withColumn("categoria", upper("categoria"))
        return normalized.select(*RANKING_KEYS, "producto", TOTAL_SOLD)

    merged = merge_upsert(
        normalize(before),
        normalize(after),
        RANKING_KEYS,
        nulls_match=True,
        known_unique=True,
    )
    outcome = col(OUTCOME)
    change_type = when(outcome == INSERTED, "added").when(outcome == KEPT, "removed")
    return merged.filter(outcome != UNCHANGED).select(
        *RANKING_KEYS,
        change_type.otherwise("changed").alias(OUTCOME),
        col(f"{PREVIOUS}.producto").alias("old_producto"),
        col(f"{PREVIOUS}.{TOTAL_SOLD}").alias("old_total"),
        when(outcome != KEPT, col("producto")).alias("new_producto"),
        when(outcome != KEPT, col(TOTAL_SOLD)).alias("new_total"),
    )


def look_up_best_sellers(
    view: DataFrame, requests: Sequence[tuple[date, str, str]]
) -> DataFrame:
    """Return the best seller for each (day, category, city) request, with a 1-based `call_no`.

    Matching ignores case and time of day. If several cities share a name, the largest total is
    returned. All requests are resolved in a single pass that reads only the requested days.
    """
    request_rows = [
        (call_no, date(day.year, day.month, day.day), category, city)
        for call_no, (day, category, city) in enumerate(requests, start=1)
    ]
    schema = "call_no int, day date, category string, city string"
    requests_df = create_local_df(view.sparkSession, request_rows, schema)
    days = [day for _, day, _, _ in request_rows]
    date_filter = (
        col("fecha").isin(days)
        & col("anio").isin([day.year for day in days])
        & col("mes").isin([day.month for day in days])
    )
    matches = view.filter(date_filter).join(
        requests_df,
        [
            col("fecha") == col("day"),
            equals_ignore_case("categoria", "category"),
            equals_ignore_case("ciudad", "city"),
        ],
    )
    order = ranking_order(TOTAL_SOLD, "producto")
    return top_one_per_group_or_default(
        matches, requests_df.select("call_no"), order, DEFAULT_BEST_SELLER
    )


def find_best_seller_streaks(view: DataFrame, min_days: int = 2) -> DataFrame:
    """Return streaks of consecutive days with the same best seller for a category and city."""
    runs = group_daily_runs(
        view, MARKET_KEYS, "fecha", "producto", consecutive=True
    ).agg(
        F.min("fecha").alias("first_day"),
        F.max("fecha").alias("last_day"),
        count("*").cast("int").alias("day_count"),
        F.sum(TOTAL_SOLD).alias("units"),
    )
    streaks = runs.filter(col("day_count") >= min_days)
    return streaks.select(
        *MARKET_KEYS, "first_day", "last_day", "day_count", "producto", "units"
    )
