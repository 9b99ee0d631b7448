"""Geospatial analysis of sales and places, using great-circle distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from salesatlas.functions.money import money_or_zero
from salesatlas.geography.gazetteer import parse_populated_places
from salesatlas.operators.components import with_component
from salesatlas.operators.grid import project_to_unit_sphere
from salesatlas.operators.nearest import nearest_neighbor_join
from salesatlas.operators.radius import edges_within_radius, sum_within_radius
from salesatlas.sources.tables import Sources
from salesatlas.storage.scratch import stage
from salesatlas.warehouse.sales import AMOUNT_COLUMN, compute_order_totals_with_location


def city_sales(sources: Sources) -> DataFrame:
    """Return each city's key and coordinates, with its net sales as `amount`."""
    totals = (
        compute_order_totals_with_location(sources)
        .groupBy("ciudadid")
        .agg(F.sum(AMOUNT_COLUMN).alias(AMOUNT_COLUMN))
    )
    cities = sources.cities.join(totals, "ciudadid", "left")
    amount = money_or_zero(AMOUNT_COLUMN).alias("amount")
    return stage(cities.select("ciudadid", "latitud", "longitud", amount))


def sum_sales_within_radius(cities: DataFrame, radius_km: float) -> DataFrame:
    """Count cities and sum sales within `radius_km` of each city, including the city itself.

    Expects the output of `city_sales`. Cities without valid coordinates are excluded.
    """
    city_points = project_to_unit_sphere(cities)
    weights = {"nearby_cities": lit(1), "nearby_amount": col("amount")}
    nearby_totals = sum_within_radius(
        city_points.withColumns(weights), "ciudadid", radius_km, list(weights)
    )
    return nearby_totals.join(city_points, "ciudadid").select(
        "ciudadid", "nearby_cities", col("amount").alias("own_amount"), "nearby_amount"
    )


def assign_market_areas(cities: DataFrame, link_km: float) -> DataFrame:
    """Assign each row of `city_sales` to a market area.

    Areas are the connected components of the graph linking cities at most `link_km` apart.
    """
    edges = edges_within_radius(project_to_unit_sphere(cities), "ciudadid", link_km)
    aggregations = {"area_cities": count("*"), "area_amount": F.sum("amount")}
    return with_component(cities, "ciudadid", edges, "area_id", **aggregations)


def find_nearest_cities(gazetteer_lines: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the nearest city and its distance in metres for each gazetteer place.

    Places and cities without valid coordinates are excluded.
    """
    places = project_to_unit_sphere(parse_populated_places(gazetteer_lines))
    matches = nearest_neighbor_join(
        places, "line_no", project_to_unit_sphere(cities), "ciudadid"
    )
    distance_m = floor(col("distance_km") * 1000 + 0.5)
    return matches.select("line_no", "ciudadid", distance_m.alias("distance_m"))
