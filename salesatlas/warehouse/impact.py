"""Find the orders a batch of changes can affect, so that only their facts are recomputed.

Large tables are only filtered by changed keys. This avoids shuffling them as long as the keys can
be packed, regardless of the size of the change history. Order lines are read by key range; only a
new or recategorized product triggers a full scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from salesatlas.functions.text import category_label
from salesatlas.operators.key_sets import KeySet
from salesatlas.operators.packed import KeyFilter
from salesatlas.operators.rows import union_all
from salesatlas.schema import CITIES, CUSTOMERS, LINES, ORDERS, PRODUCTS, Table
from salesatlas.sources.changes import changes_for, append_all_versions
from salesatlas.sources.tables import Sources
from salesatlas.storage.scratch import stage, stage_with_count


def find_affected_orders(
    sources: Sources, changes: DataFrame, previous_changes: DataFrame | None = None
) -> KeySet:
    """Return the `ordenid` of every order whose facts may differ once the changes are applied.

    An order is affected if it changes, gains or loses a line, has a new or recategorized product,
    or its customer is new, changes city or is in a newly added city. All previous versions of a
    row are considered, which at worst includes an order that turns out to be unchanged.
    """
    versions = sources.tables()
    if previous_changes is not None:
        versions = append_all_versions(versions, previous_changes)

    product_keys = _find_changed_keys(
        versions[PRODUCTS], changes, PRODUCTS, category_label("categoria")
    )
    city_keys = _find_changed_keys(versions[CITIES], changes, CITIES, lit(True))
    customer_keys = union_all(
        _find_changed_keys(versions[CUSTOMERS], changes, CUSTOMERS, col(CITIES.key)),
        _filter_by_keys(versions[CUSTOMERS], city_keys, CITIES.key).select(
            CUSTOMERS.key
        ),
    )
    affected_dfs = (
        changes_for(changes, ORDERS),
        changes_for(changes, LINES),
        KeySet(changes_for(changes, LINES), LINES.key).pick(versions[LINES], LINES.key),
        _filter_by_keys(versions[LINES], product_keys, PRODUCTS.key),
        _filter_by_keys(versions[ORDERS], customer_keys, CUSTOMERS.key),
    )
    order_keys = union_all(*(df.select(ORDERS.key) for df in affected_dfs))
    return KeySet(stage(order_keys.distinct()), ORDERS.key)


def get_current_sources_for_orders(
    sources: Sources, latest: DataFrame, orders: KeySet
) -> Sources:
    """Return the sources for `orders` with the latest changes applied, pre-filtering by order."""
    return sources.for_orders(orders).overlaid(latest).for_orders(orders)


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key appears in `keys_df`."""
    return KeyFilter(*stage_with_count(keys_df.select(key))).keep(rows, key)


def _find_changed_keys(
    versions: DataFrame, changes: DataFrame, table: Table, tracked_column: Column
) -> DataFrame:
    """Return the keys in `changes` that are new or whose `tracked_column` varies across versions and changes."""
    columns = (table.key, struct(tracked_column.alias("value")).alias("trait"))
    incoming = changes_for(changes, table).select(*columns, lit(False).alias("known"))
    existing = _filter_by_keys(versions, incoming, table.key).select(
        *columns, lit(True)
    )
    is_unchanged = bool_or("known") & (F.min("trait") == F.max("trait"))
    unchanged_keys = (
        incoming.union(existing)
        .groupBy(table.key)
        .agg(is_unchanged.alias("steady"))
        .filter("steady")
    )
    return (
        incoming.select(table.key)
        .distinct()
        .join(unchanged_keys, table.key, "left_anti")
    )
