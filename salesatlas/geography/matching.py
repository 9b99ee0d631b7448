"""Match cities, provinces and parishes by name, since they share no join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    struct,
    substr,
    trim,
    upper,
    when,
)

from salesatlas.functions import text
from salesatlas.geography.gazetteer import parse_admin_names, parse_populated_places
from salesatlas.geography.hierarchy import Hierarchy
from salesatlas.operators.joins import skew_safe_join
from salesatlas.schema import CITY_PARISHES


def match_by_name(
    df: DataFrame,
    provinces: DataFrame,
    key_alias: str = "provinciaid",
    fold_accents: bool = False,
) -> DataFrame:
    """Add the key of the province whose name matches `provincia`, or null if none matches.

    Matching is case-insensitive. If several provinces share a name, the smallest key is used, so
    the join never duplicates rows.
    """

    def normalize_name(column: str) -> Column:
        return text.fold_accents(upper(column)) if fold_accents else upper(column)

    province_keys = provinces.groupBy(normalize_name("nombre").alias("_name")).agg(
        F.min("provinciaid").alias(key_alias)
    )
    normalized = df.withColumn("_name", normalize_name("provincia"))
    return skew_safe_join(normalized, province_keys, "_name", "left").drop("_name")


def with_customer_count(cities: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a `customers` column with the customer count for each city."""
    counts = customers.groupBy("ciudadid").agg(count("*").alias("customers"))
    return cities.join(counts, "ciudadid", "left").fillna({"customers": 0})


def audit_province_matches(
    cities: DataFrame, provinces: DataFrame, customers: DataFrame
) -> DataFrame:
    """Match each free-text province to an official province, with and without accent folding."""
    spellings = (
        with_customer_count(cities, customers)
        .groupBy(text.clean_text("provincia").alias("provincia"))
        .agg(count("*").alias("cities"), F.sum("customers").alias("customers"))
    )
    strict_matches = match_by_name(spellings, provinces, "strict_id")
    return match_by_name(strict_matches, provinces, "folded_id", fold_accents=True)


def link_parishes(cities: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Match cities to parishes by name and province, counting the matches in `candidates`.

    A unique match also returns the key, code and name of the parish and its canton. Parishes are
    aggregated by join key first, so common names do not cause join fan-out.
    """
    join_keys = ["_name", "_province"]

    def with_join_keys(df: DataFrame, name_column: str) -> DataFrame:
        key_exprs = (lower(trim(column)) for column in (name_column, "provincia"))
        return df.withColumns(dict(zip(join_keys, key_exprs)))

    area_columns = (
        "cantonid",
        "canton_codigo",
        "canton",
        "parroquiaid",
        "parroquia_codigo",
        "parroquia",
    )
    is_unique = count("*") == 1
    parishes = (
        with_join_keys(hierarchy.placed_parishes(), "parroquia")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("candidates"),
            *(when(is_unique, F.max(column)).alias(column) for column in area_columns),
        )
    )
    linked = skew_safe_join(
        with_join_keys(cities, "nombre"), parishes, join_keys, "left"
    )
    return linked.select("ciudadid", "candidates", *area_columns).fillna(
        {"candidates": 0}
    )


def resolve_city_parishes(
    cities: DataFrame, hierarchy: Hierarchy, city_parishes: DataFrame | None = None
) -> DataFrame:
    """Resolve each city's canton and parish, with their keys and a `placement` match status.

    The status is 'listed' if `city_parishes` maps the city to a parish code or, failing that, a
    canton code. Otherwise the city is matched by name to the parishes of its province: 'named' for
    one match, 'ambiguous' for several and 'unmatched' for none. The last two leave canton and
    parish null.
    """
    overrides = city_parishes or CITY_PARISHES.empty(cities.sparkSession)
    overrides = overrides.select(
        "ciudadid", text.strip("parroquia_codigo").alias("code")
    )
    area = struct("cantonid", "canton", "parroquiaid", "parroquia")
    null_parish_columns = {
        "parroquiaid": lit(None).cast("bigint"),
        "parroquia": lit(None).cast("string"),
    }
    parishes = (
        hierarchy.placed_parishes()
        .select("parroquia_codigo", area)
        .toDF("code", "parish")
    )
    cantons = (
        hierarchy.placed_cantons()
        .withColumns(null_parish_columns)
        .select("canton_codigo", area)
    )
    overrides = (
        overrides.join(parishes, "code", "left")
        .join(cantons.toDF("code", "canton"), "code", "left")
        .selectExpr("ciudadid", "coalesce(parish, canton) AS listed")
    )
    placement = """
        CASE WHEN listed IS NOT NULL THEN 'listed' WHEN candidates = 1 THEN 'named'
             WHEN candidates > 1 THEN 'ambiguous' ELSE 'unmatched' END AS placement"""
    resolved = link_parishes(cities, hierarchy).join(overrides, "ciudadid", "left")
    resolved = resolved.withColumn("area", coalesce("listed", area))
    return resolved.selectExpr("ciudadid", "area.*", placement)


def crosscheck_provinces(
    provinces: DataFrame,
    gazetteer_lines: DataFrame,
    admin_lines: DataFrame,
    country: str,
) -> DataFrame:
    """Compare the hierarchy's provinces with the gazetteer's, ignoring case and accents.

    Return one row per name, with the code from each source, a `status` indicating which sources
    contain it, and its count of gazetteer `places`.
    """

    def normalize_name(column: str) -> Column:
        return upper(text.fold_accents(text.strip(column))).alias("folded_name")

    prefix = f"{country}."
    place_counts = (
        parse_populated_places(gazetteer_lines).groupBy("province_code").count()
    )
    gazetteer_provinces = (
        parse_admin_names(admin_lines)
        .filter(col("admin_code").startswith(prefix))
        .withColumn("province_code", substr("admin_code", lit(len(prefix) + 1)))
        .join(place_counts, "province_code", "left")
        .groupBy(normalize_name("admin_name"))
        .agg(F.min("province_code").alias("admin_code"), F.sum("count").alias("places"))
    )
    hierarchy_provinces = provinces.groupBy(normalize_name("nombre")).agg(
        F.min("codigo").alias("codigo")
    )
    status = (
        when(col("admin_code").isNull(), "hierarchy_only")
        .when(col("codigo").isNull(), "admin_only")
        .otherwise("both")
    )
    return (
        hierarchy_provinces.join(gazetteer_provinces, "folded_name", "full")
        .select("folded_name", "codigo", "admin_code", status.alias("status"), "places")
        .fillna({"places": 0})
    )
