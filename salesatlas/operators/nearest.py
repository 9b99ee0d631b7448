"""Exact nearest-neighbor join, with no distance limit, for points from `project_to_unit_sphere`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, rint, struct

from salesatlas.operators import grid
from salesatlas.operators.grid import AXES, CELL_BOX, POINT_BOX, TOLERANCE, BoundingBox
from salesatlas.operators.joins import skew_safe_join
from salesatlas.operators.rows import union_all
from salesatlas.storage.scratch import observed, checkpoint_reliably

_SITE_AXES = ("site_x", "site_y", "site_z")
_SITE_BOX = BoundingBox(_SITE_AXES, _SITE_AXES)
# The search starts on a coarse grid in which the whole globe intersects at most 125 cells.
_INITIAL_CELL_SIZE = 0.5


def nearest_neighbor_join(
    probes: DataFrame, probe_key: str, sites: DataFrame, site_key: str
) -> DataFrame:
    """Return each probe's key with the key of its nearest site and the `distance_km` to it.

    Both keys must be bigints. Ties are broken by the smallest site key. The result is empty if
    `sites` is empty.
    """
    probes = probes.select(col(probe_key).alias("probe"), *AXES)
    sites = sites.groupBy(*AXES).agg(F.min(site_key)).toDF(*_SITE_AXES, "site")
    nearest = _search_grid(probes, sites)
    distance = grid.chord_to_km(col("chord"))
    return nearest.select("probe", "site", distance).toDF(
        probe_key, site_key, "distance_km"
    )


def _search_grid(probes: DataFrame, sites: DataFrame) -> DataFrame:
    """Find each probe's nearest site by iteratively refining a grid.

    A cell's candidates are the sites that could be nearest to some point in its bounding box. Cells
    with few candidates become leaves; the rest are split into subcells that inherit the candidates.
    """
    cell_size = _INITIAL_CELL_SIZE
    probes, observation = observed(probes, cells=collect_set(grid.grid_cell(cell_size)))
    probes = checkpoint_reliably(probes)
    initial_cells = lit(observation.get["cells"]).cast("array<array<bigint>>")
    candidates = sites.withColumn("parent", explode(initial_cells))

    candidate_pairs = []
    while True:
        cell_sites = candidates.join(
            grid.aggregate_subcells(
                probes, cell_size, cell_size / grid.SUBDIVISION_FACTOR
            ),
            "parent",
        )
        cell_size /= grid.SUBDIVISION_FACTOR
        bounds = cell_sites.groupBy("cell").agg(
            F.min(grid.max_box_distance(_SITE_BOX, CELL_BOX)).alias("bound")
        )
        viable_sites = checkpoint_reliably(
            skew_safe_join(cell_sites, bounds, "cell")
            .filter(
                grid.min_box_distance(_SITE_BOX, CELL_BOX) <= col("bound") + TOLERANCE
            )
            .select(
                "cell", "site", *_SITE_AXES, grid.is_one_point().alias("is_one_point")
            )
        )
        site_counts = viable_sites.filter("NOT is_one_point").groupBy("cell").count()
        cells_to_split = checkpoint_reliably(
            site_counts.filter(col("count") > grid.LEAF_SIZE)
        )
        leaf_sites = viable_sites.join(cells_to_split, "cell", "left_anti")
        candidate_pairs.append(
            skew_safe_join(
                probes.withColumn("cell", grid.grid_cell(cell_size)), leaf_sites, "cell"
            )
        )
        if cells_to_split.isEmpty():
            break
        candidates = viable_sites.join(cells_to_split, "cell", "left_semi").selectExpr(
            "site", *_SITE_AXES, "cell AS parent"
        )

    chord = grid.min_box_distance(_SITE_BOX, POINT_BOX)
    sort_key = struct(rint(chord / TOLERANCE), "site", chord.alias("chord"))
    nearest = (
        union_all(*candidate_pairs).groupBy("probe").agg(F.min(sort_key).alias("best"))
    )
    return nearest.select("probe", "best.site", "best.chord")
