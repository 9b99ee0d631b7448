"""Value formatting for file exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, replace
from pyspark.sql.types import DoubleType, NumericType, StructField

from salesatlas.functions.numbers import plain_decimal


def as_text(field: StructField) -> Column:
    """Cast a column to string, formatting doubles without scientific notation."""
    value = col(field.name)
    return (
        plain_decimal(value)
        if isinstance(field.dataType, DoubleType)
        else value.cast("string")
    )


def sql_literal(field: StructField) -> Column:
    """Format a column as a SQL literal: NULL, a number, or a string with inner quotes doubled."""
    value = as_text(field)
    if not isinstance(field.dataType, NumericType):
        quote = lit("'")
        value = concat(quote, replace(value, quote, lit("''")), quote)
    return coalesce(value, lit("NULL"))
