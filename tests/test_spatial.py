"""Test connected components, radius and nearest-neighbor searches against brute-force results."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from salesatlas.operators.components import connected_components
from salesatlas.operators.grid import EARTH_RADIUS_KM, project_to_unit_sphere
from salesatlas.operators.nearest import nearest_neighbor_join
from salesatlas.operators.radius import edges_within_radius, sum_within_radius
from salesatlas.session import create_local_df
from tests.support.frames import run_duckdb_query, collect_rows


def generate_points(seed, count):
    """Generate a mix of clustered, coincident, polar, antimeridian and uniformly random points."""
    rng = random.Random(seed)
    samplers = [
        lambda: (rng.gauss(-2, 0.03), rng.gauss(-79, 0.03)),
        lambda: (rng.gauss(-2, 0.2), rng.gauss(-79, 0.2)),
        lambda: (-2.05, -79.05),
        lambda: (min(90, rng.uniform(89.7, 90.1)), rng.uniform(-180, 180)),
        lambda: (rng.gauss(0, 0.3), rng.choice((-1, 1)) * rng.uniform(179.9, 180)),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


def make_points_df(spark, points, key_col):
    rows = [(index, *map(float, point)) for index, point in enumerate(points)]
    return project_to_unit_sphere(
        create_local_df(
            spark, rows, f"{key_col} bigint, latitud double, longitud double"
        )
    )


def haversine_distances(left_points, right_points):
    (lat1, lon1), (lat2, lon2) = (
        np.radians(left_points).T[..., None],
        np.radians(right_points).T,
    )
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.sqrt(np.sin((lat1 - lat2) / 2) ** 2 + lon_term))
    )


def reference_connected_components(edges):
    adjacency, component_by_node = {}, {}
    for a, b in edges:
        if a != b:
            adjacency.setdefault(a, []).append(b)
            adjacency.setdefault(b, []).append(a)
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += adjacency[node]
    return component_by_node


def test_connected_components_handles_chains_stars_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-100, 100), 200)
    edges = list(zip(chain, chain[1:])) + [(999, leaf) for leaf in range(500, 700)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    edges += [(5000, 5000), *edges[:5]]
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    run_duckdb_query(components_df, reference_connected_components(edges).items())


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(create_local_df(spark, [], "a long, b long")).isEmpty()


def test_sum_within_radius_matches_brute_force(spark, scattered):
    points = generate_points(1, 1500)
    weighted_df = make_points_df(spark, points, "id").withColumn(
        "weight", col("id") + 1
    )
    expected = (haversine_distances(points, points) <= 25) @ np.arange(
        1, len(points) + 1
    )
    run_duckdb_query(
        sum_within_radius(weighted_df, "id", 25, ["weight"]),
        enumerate(expected.tolist()),
    )


def test_edges_within_radius_preserves_connectivity_with_fewer_edges(spark):
    points = generate_points(2, 1500)
    pairs_in_radius = np.argwhere(haversine_distances(points, points) <= 8).tolist()
    edges = collect_rows(
        edges_within_radius(make_points_df(spark, points, "id"), "id", 8).distinct()
    )
    assert reference_connected_components(edges) == reference_connected_components(
        pairs_in_radius
    )
    assert len(edges) < len(pairs_in_radius) / 4


def test_nearest_neighbor_join_breaks_ties_by_smallest_key(spark):
    probes = [*generate_points(4, 900), (40, 10)]
    sites = [(40, 10.5), *generate_points(5, 900), (40, 9.5)]
    nearest_df = nearest_neighbor_join(
        make_points_df(spark, probes, "p"), "p", make_points_df(spark, sites, "s"), "s"
    )
    _, site_keys, distances_km = zip(*sorted(collect_rows(nearest_df)))
    distance_matrix = haversine_distances(probes, sites)
    min_distances = distance_matrix.min(axis=1)
    assert (
        list(site_keys)
        == (distance_matrix <= min_distances[:, None] + 1e-9).argmax(axis=1).tolist()
    )
    assert distances_km == pytest.approx(min_distances, abs=1e-6)


def test_nearest_neighbor_join_is_empty_without_sites(spark):
    assert nearest_neighbor_join(
        make_points_df(spark, [(0, 0)], "p"), "p", make_points_df(spark, [], "s"), "s"
    ).isEmpty()
