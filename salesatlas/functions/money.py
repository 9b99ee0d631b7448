"""Exact decimal arithmetic for monetary amounts.

The casts keep multiplication results within 38 digits, beyond which Spark would reduce the scale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from salesatlas.schema import MONEY, PERCENT


def gross_amount(quantity: str = "cantidad", price: str = "preciounit") -> Column:
    """Return quantity times unit price, or null if either is null."""
    return col(quantity) * col(price)


def net_amount(gross: Column, discount: Column | str = "descuento") -> Column:
    """Apply a percentage discount, keeping all six decimal places. A null discount counts as zero.

    There is no rounding, so discounting before or after summing order lines gives the same result.
    """
    discount_rate = coalesce(discount, lit(0).cast(PERCENT)) * lit(Decimal("0.01"))
    return gross.cast("decimal(31,2)") * (1 - discount_rate).cast("decimal(6,4)")


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(Decimal(0))).cast(MONEY)
