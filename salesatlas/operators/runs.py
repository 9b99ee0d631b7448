"""Detection of runs of equal values in a sequence (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import col, count_if, datediff, lag


def group_daily_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    value_col: str,
    *,
    consecutive: bool,
) -> GroupedData:
    """Group rows into maximal runs of days with the same value, using null-safe equality.

    With `consecutive`, a missing day also ends a run. Rows must be unique per group and day, so
    window size is bounded by the number of days regardless of a group's sales volume.
    """
    window = Window.partitionBy(*group_cols).orderBy(date_col)
    continues_run = lag(value_col).over(window).eqNullSafe(col(value_col))
    if consecutive:
        continues_run &= datediff(date_col, lag(date_col).over(window)).eqNullSafe(1)
    flagged = df.withColumn("_starts", ~continues_run)
    return flagged.withColumn("_run", count_if("_starts").over(window)).groupBy(
        *group_cols, value_col, "_run"
    )
