"""Forecast daily demand per category as recent level * weekday factor * seasonal factor.

The model is fitted on units per category and day, so the cost after the first aggregation doesn't
grow with the number of sales.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    median,
    posexplode,
    sequence,
    weekday,
    when,
)

from salesatlas.storage.scratch import observed, checkpoint_reliably
from salesatlas.warehouse.sales import UNITS_COLUMN

# Windows span whole weeks so that all weekdays are weighted equally.
LEVEL_DAYS = 56
YEAR_DAYS = 364
BASELINE_DAYS = 28
# A factor estimated from this many units is shrunk halfway toward its prior.
SHRINKAGE_UNITS = 2_000.0


def forecast_demand(sales: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast each category's daily units from `start`, using only earlier sales.

    Returns `forecast_units`, `actual_units` and `baseline_units`. The baseline is the mean of the
    last four weeks, a naive forecast that the model should outperform.
    """
    day_offset = datediff("fecha", lit(start))

    def sum_units_between(first: int, end: int) -> Column:
        return coalesce(
            F.sum(when(day_offset.between(first, end - 1), col("units"))), lit(0)
        )

    season_days = min(days, YEAR_DAYS)
    daily, observation = observed(
        sales.groupBy("categoria", "fecha").agg(
            coalesce(F.sum(UNITS_COLUMN), lit(0)).alias("units")
        ),
        before=sum_units_between(-YEAR_DAYS - LEVEL_DAYS, -YEAR_DAYS) / LEVEL_DAYS,
        after=sum_units_between(-YEAR_DAYS, season_days - YEAR_DAYS) / season_days,
        earliest=F.min(day_offset),
    )
    daily = checkpoint_reliably(daily)
    history = daily.filter(day_offset < 0)

    levels = history.groupBy("categoria").agg(
        (sum_units_between(-BASELINE_DAYS, 0) / BASELINE_DAYS).alias("baseline_units"),
        (sum_units_between(-LEVEL_DAYS, 0) / LEVEL_DAYS).alias("level"),
    )
    factors = _weekday_factors(history.filter(day_offset >= -YEAR_DAYS))
    horizon = sequence(lit(start), lit(start + timedelta(days - 1)))
    forecast = (
        col("level")
        * coalesce("factor", lit(0.0))
        * _seasonal_factor(**observation.get)
    )
    return (
        levels.withColumn("fecha", explode(horizon))
        .withColumn("weekday", weekday("fecha"))
        .join(factors, ["categoria", "weekday"], "left")
        .join(daily, ["categoria", "fecha"], "left")
        .select(
            "categoria",
            "fecha",
            coalesce("units", lit(0)).alias("actual_units"),
            "baseline_units",
            greatest(forecast, lit(0.0)).alias("forecast_units"),
        )
    )


def _seasonal_factor(before: float, after: float, earliest: int | None) -> float:
    """Return the damped ratio of total daily units after and before this time last year.

    Falls back to 1 if the history is too short.
    """
    if earliest is None or earliest > -YEAR_DAYS - LEVEL_DAYS:
        return 1.0
    damping = SHRINKAGE_UNITS / LEVEL_DAYS
    return (max(after, 0.0) + damping) / (max(before, 0.0) + damping)


def _weekday_factors(daily: DataFrame) -> DataFrame:
    """Return each category's demand per `weekday` as a `factor` of its mean.

    Each day with sales contributes its weekday's median, so outliers don't distort the weekly
    pattern. Low-volume categories are shrunk toward the overall pattern.
    """
    weekday_units = (
        daily.filter(col("units") > 0)
        .groupBy("categoria", weekday("fecha").alias("weekday"))
        .agg((median("units") * count("*")).alias("units"))
    )
    weekday_totals = array(
        *(expr(f"sum(if(weekday = {day}, units, 0))") for day in range(7))
    )
    weekday_units, observation = observed(weekday_units, week=weekday_totals)
    weekday_units = checkpoint_reliably(weekday_units)
    overall_units = [units or 0.0 for units in observation.get["week"]]
    prior = lit(
        [
            SHRINKAGE_UNITS * units / (sum(overall_units) or 1.0)
            for units in overall_units
        ]
    )

    category_totals = weekday_units.groupBy("categoria").agg(
        F.sum("units").alias("total")
    )
    share = (coalesce("units", lit(0.0)) + col("prior")) / (
        col("total") + SHRINKAGE_UNITS
    )
    return (
        category_totals.select("*", posexplode(prior).alias("weekday", "prior"))
        .join(weekday_units, ["categoria", "weekday"], "left")
        .select("categoria", "weekday", (7 * share).alias("factor"))
    )
