"""Spatial grid index that lets geographic searches avoid all-pairs comparisons.

Points are projected onto the unit sphere, where chord (straight-line) distance orders pairs the
same way as great-circle distance, and the poles and antimeridian need no special handling. Space is
partitioned into cubic cells, each summarized by the bounding box of its points. Searches accept or
prune whole boxes where possible, regardless of point count, and subdivide only the remaining cells.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, expr, least, lit, radians, sin

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Chord distances within this tolerance (a few micrometers on the ground) are treated as equal.
TOLERANCE = 1e-12
# The cell size is divided by this in each pass. A power of two makes the cells nest exactly.
SUBDIVISION_FACTOR = 8
# Up to this many points, brute-force comparison is cheaper than subdividing the cell.
LEAF_SIZE = 64


class BoundingBox(NamedTuple):
    """Column names for the minimum and maximum corners of a bounding box."""

    low: tuple[str, ...]
    high: tuple[str, ...]


POINT_BOX = BoundingBox(AXES, AXES)
CELL_BOX = BoundingBox(("low_x", "low_y", "low_z"), ("high_x", "high_y", "high_z"))


def project_to_unit_sphere(
    df: DataFrame, latitude: str = "latitud", longitude: str = "longitud"
) -> DataFrame:
    """Add unit-sphere `x`, `y`, `z` columns, dropping rows with null or out-of-range coordinates."""
    valid_df = df.filter(
        col(latitude).between(-90, 90) & col(longitude).between(-180, 180)
    )
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    position = (cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad))
    return valid_df.withColumns(dict(zip(AXES, position)))


def km_to_chord(distance_km: float) -> float:
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_km(chord: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * asin(least(chord / 2, lit(1.0)))


def grid_cell(cell_size: float, moved_by: float = 0.0) -> Column:
    """Return the grid cell of a row's point after shifting it by `moved_by` along every axis."""
    indices = (f"floor(({axis} + {moved_by!r}d) / {cell_size!r}d)" for axis in AXES)
    return expr(f"array({', '.join(indices)})")


def aggregate_subcells(
    points: DataFrame, cell_size: float, subcell_size: float, *aggregates: Column
) -> DataFrame:
    """Return each non-empty subcell (`cell`) with its `parent`, bounding box and `aggregates`."""
    min_corner = (F.min(axis).alias(name) for axis, name in zip(AXES, CELL_BOX.low))
    max_corner = (F.max(axis).alias(name) for axis, name in zip(AXES, CELL_BOX.high))
    cells = points.groupBy(
        grid_cell(cell_size).alias("parent"), grid_cell(subcell_size).alias("cell")
    )
    return cells.agg(*min_corner, *max_corner, *aggregates)


def min_box_distance(left: BoundingBox, right: BoundingBox) -> Column:
    """Return the minimum chord distance between two bounding boxes."""
    return _euclidean_norm("greatest({0} - {3}, {2} - {1}, 0d)", left, right)


def max_box_distance(left: BoundingBox, right: BoundingBox) -> Column:
    """Return the maximum chord distance between two bounding boxes."""
    return _euclidean_norm("greatest({1} - {2}, {3} - {0})", left, right)


def is_one_point() -> Column:
    """Check whether all points in a cell coincide, in which case subdividing it has no benefit."""
    return max_box_distance(CELL_BOX, CELL_BOX) < TOLERANCE


def _euclidean_norm(
    axis_template: str, left: BoundingBox, right: BoundingBox
) -> Column:
    squares = (
        f"pow({axis_template.format(*bounds)}, 2)" for bounds in zip(*left, *right)
    )
    return expr(f"sqrt({' + '.join(squares)})")
