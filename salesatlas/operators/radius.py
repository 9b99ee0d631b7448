"""Exact fixed-radius neighbor sums and graph edges for points from `project_to_unit_sphere`."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when, zip_with

from salesatlas.operators import grid
from salesatlas.operators.grid import AXES, CELL_BOX, POINT_BOX
from salesatlas.operators.rows import repartition_for_fanout, union_all
from salesatlas.storage.scratch import observed, checkpoint_reliably

_NEIGHBOR_CELL_OFFSETS = ", ".join(
    f"array{offset}" for offset in product((0, 1), repeat=len(AXES))
)


def sum_within_radius(
    points: DataFrame, key: str, radius_km: float, value_cols: Sequence[str]
) -> DataFrame:
    """Return each point's key with the sums of `value_cols` over all points within its radius."""
    partial_sums = _sums_per_anchor(points, key, radius_km, value_cols)
    return partial_sums.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def edges_within_radius(points: DataFrame, key: str, radius_km: float) -> DataFrame:
    """Return edges between keys that preserve the connected components of the radius graph.

    Points in a first-pass cell are all within the radius of each other, so one edge to the cell's
    smallest key represents an edge to any of them. Each point therefore has few distinct edges,
    even in dense areas.
    """
    return _sums_per_anchor(points, key, radius_km, ()).select(key, "anchor")


def _sums_per_anchor(
    points: DataFrame, key: str, radius_km: float, value_cols: Sequence[str]
) -> DataFrame:
    """Return partial sums per point key that together cover all points within its radius.

    Each sum is confined to one first-pass cell, whose smallest key is the `anchor`. `points` is
    scanned once per pass.
    """
    chord_radius = grid.km_to_chord(radius_km) + grid.TOLERANCE
    sum_aggs = [F.sum(name).alias(name) for name in value_cols]
    cell_aggs = [F.min(key).alias("smallest"), count("*").alias("size"), *sum_aggs]
    needs_split = (
        grid.max_box_distance(POINT_BOX, CELL_BOX) > chord_radius
    ) & ~grid.is_one_point()

    # With cells as wide as its diameter, the search sphere spans at most two cells per axis.
    cell_size = 2 * chord_radius
    subcell_size = cell_size / grid.SUBDIVISION_FACTOR
    corner_cell = grid.grid_cell(cell_size, moved_by=-chord_radius)
    pending = (
        repartition_for_fanout(points, key)
        .selectExpr(
            key,
            *AXES,
            "NULL AS anchor",
            f"explode(array({_NEIGHBOR_CELL_OFFSETS})) AS step",
        )
        .withColumn(
            "parent",
            zip_with(corner_cell, "step", lambda index, offset: index + offset),
        )
    )
    partial_sums = []
    while True:
        # Cells only partly within the radius become a `parent` in the next pass; others are summed.
        overlaps = (
            pending.join(
                grid.aggregate_subcells(points, cell_size, subcell_size, *cell_aggs),
                "parent",
            )
            .filter(grid.min_box_distance(POINT_BOX, CELL_BOX) <= chord_radius)
            .withColumn("anchor", coalesce("anchor", "smallest"))
            .groupBy(
                key, *AXES, "anchor", when(needs_split, col("cell")).alias("parent")
            )
            .agg(F.max(when(needs_split, col("size"))).alias("open_size"), *sum_aggs)
        )
        overlaps, observation = observed(overlaps, largest_open=F.max("open_size"))
        overlaps = checkpoint_reliably(overlaps)
        partial_sums.append(overlaps.filter("parent IS NULL"))
        max_pending_points = observation.get["largest_open"]
        if max_pending_points is None:
            return union_all(*partial_sums)
        pending = overlaps.filter("parent IS NOT NULL").select(
            key, *AXES, "anchor", "parent"
        )
        cell_size = subcell_size
        subcell_size = (
            cell_size / grid.SUBDIVISION_FACTOR
            if max_pending_points > grid.LEAF_SIZE
            else grid.TOLERANCE / 2
        )
