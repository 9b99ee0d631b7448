"""Date expressions. Order timestamps are timezone-naive, so the session time zone has no effect."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, lit, month, quarter, rpad, to_date, year


def to_day(timestamp: Column | str) -> Column:
    """Convert a timestamp to a date."""
    return to_date(timestamp)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. `lit` alone would apply a time zone conversion."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def weekday_name(date: Column | str, padded: bool = False) -> Column:
    """Return the full English weekday name, optionally right-padded for fixed-width consumers."""
    name = date_format(date, "EEEE")
    return rpad(name, len("Wednesday"), " ") if padded else name


def date_partition_columns(date: Column | str) -> dict[str, Column]:
    """Return the year and month partition columns used by large tables, for `withColumns`."""
    return {"anio": year(date), "mes": month(date)}


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Return the time dimension attributes of a date, for `withColumns`."""
    return date_partition_columns(date) | {
        "trimestre": quarter(date),
        "diasemana": weekday_name(date),
    }
