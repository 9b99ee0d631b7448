"""The legacy star schema: product, time and order dimensions, with facts at order line grain."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from salesatlas.operators.numbering import number_rows
from salesatlas.schema import LEGACY_FACT, LEGACY_ORDER, LEGACY_PRODUCT, LEGACY_TIME
from salesatlas.session import run_concurrently
from salesatlas.sources.tables import Sources
from salesatlas.storage.store import Snapshot, Store
from salesatlas.warehouse.dimensions import build_order_dates
from salesatlas.warehouse.sales import (
    UNITS_COLUMN,
    get_dated_orders,
    select_lines_with_gross,
)


@dataclass(frozen=True)
class LegacyStar:
    facts: DataFrame
    time: DataFrame
    product: DataFrame
    order: DataFrame

    @classmethod
    def read(cls, snapshot: Snapshot) -> LegacyStar:
        return cls(
            *map(
                snapshot.read, (LEGACY_FACT, LEGACY_TIME, LEGACY_PRODUCT, LEGACY_ORDER)
            )
        )

    def sales(self) -> DataFrame:
        """Return the facts of known products, with `fecha` and `producto` added for reporting."""
        products = self.product.withColumnRenamed("descripcion", "producto")
        return self.facts.join(self.time, "tiempoid").join(products, "productoid")


def build_legacy_star(store: Store, sources: Sources) -> LegacyStar:
    """Rebuild the four tables, assigning time keys in date order and fact keys in line key order."""
    products = sources.products.withColumnRenamed("preciounit", "preciounitario")
    orders = sources.orders.withColumnsRenamed(
        {"ordenid": "pedidoid", "fechaorden": "fechapedido"}
    )
    with store.edit() as txn:

        def load_time_and_facts() -> None:
            dim_time = number_rows(
                build_order_dates(sources.orders), ["fecha"], "tiempoid"
            )
            dim_time = txn.replace(LEGACY_TIME, dim_time).rows
            dated_orders = get_dated_orders(sources.orders).join(dim_time, "fecha")
            lines = select_lines_with_gross(sources.lines).join(
                dated_orders, "pedidoid"
            )
            lines = lines.select(
                "detalleid", "productoid", "tiempoid", "pedidoid", UNITS_COLUMN
            )
            txn.replace(LEGACY_FACT, number_rows(lines, ["detalleid"], "ventaid"))

        run_concurrently(
            store.spark,
            load_time_and_facts,
            lambda: txn.replace(LEGACY_PRODUCT, products),
            lambda: txn.replace(LEGACY_ORDER, orders),
        )
    return LegacyStar.read(txn)
