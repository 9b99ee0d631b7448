"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass merges every node into the minimum of itself and its neighbors under a node ordering,
until no edges remain. A new random ordering removes a constant fraction of the nodes regardless of
graph topology, so a long chain takes O(log n) passes and a high-degree node costs only an
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from salesatlas.operators.joins import skew_safe_join
from salesatlas.storage.scratch import checkpoint_reliably, stage, stage_with_count

# Stars and other low-diameter clusters fully contract within this many passes of a fixed ordering.
_PASSES_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, the smallest node reachable from it.

    `edges` must have two columns of the same sortable type. Edges are treated as undirected.
    """
    edges, mappings = edges.toDF("a", "b"), []
    while True:
        canonical_edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, edge_count = stage_with_count(canonical_edges.distinct())
        if not edge_count:
            break
        mappings.append(
            stage(
                _find_representatives(edges, order=len(mappings) // _PASSES_PER_ORDER)
            )
        )
        for endpoint in ("a", "b"):
            joined = edges.join(
                mappings[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)

    components = (mappings[-1] if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings[:-1]):
        labeled = skew_safe_join(
            mapping, components.toDF("leader", "component"), "leader", "left"
        )
        components = labeled.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return (
        components
        if len(mappings) <= _PASSES_PER_ORDER
        else _relabel_with_min_node(components)
    )


def with_component(
    rows: DataFrame, key: str, edges: DataFrame, name: str, **totals: Column
) -> DataFrame:
    """Return each row's `key`, its component ID as `name`, and per-component aggregates `totals`.

    A row with no edges forms a singleton component.
    """
    components = connected_components(edges).toDF(key, name)
    members = checkpoint_reliably(
        rows.join(components, key, "left").withColumn(name, coalesce(name, key))
    )
    component_totals = members.groupBy(name).agg(
        *(expr.alias(alias) for alias, expr in totals.items())
    )
    return skew_safe_join(members, component_totals, name).select(key, name, *totals)


def _find_representatives(edges: DataFrame, order: int) -> DataFrame:
    """Map each `node` in `edges` to the representative (`leader`) it merges into.

    `order` 0 uses the natural node ordering; any other value seeds a hash-based ordering.
    """
    neighbors = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)").groupBy(
        "node"
    )
    if order == 0:
        return neighbors.agg(F.min(least("node", "other")).alias("leader"))
    candidates = (
        struct(xxhash64(endpoint, lit(order)).alias("hash"), col(endpoint).alias("id"))
        for endpoint in ("node", "other")
    )
    return neighbors.agg(F.min(least(*candidates))["id"].alias("leader"))


def _relabel_with_min_node(components: DataFrame) -> DataFrame:
    """Relabel each component with its smallest node, as random orderings pick an arbitrary one."""
    labeled = stage(components.toDF("node", "label"))
    min_nodes = labeled.groupBy("label").agg(F.min("node").alias("component"))
    return skew_safe_join(labeled, min_nodes, "label").select("node", "component")
