"""The ETL control table, which tracks each process's last-run watermark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, localtimestamp

from salesatlas.functions.dates import timestamp_ntz_literal
from salesatlas.operators.merge import merge_upsert
from salesatlas.schema import CONTROL
from salesatlas.storage.store import Transaction

SALES_PROCESS = "carga_ventas"


def last_run(control_df: DataFrame, process: str) -> datetime | None:
    """Return the watermark of the process with this exact name, or None if it has none."""
    row = control_df.filter(col("proceso") == process).select("last_run").first()
    return row and row.last_run


def set_last_run(
    txn: Transaction, process: str, run_at: datetime | None = None
) -> None:
    """Upsert a process's `last_run`, defaulting to the current time and preserving its notes."""
    watermark_df = txn.spark.range(1).select(
        lit(process).alias("proceso"),
        (localtimestamp() if run_at is None else timestamp_ntz_literal(run_at)).alias(
            "last_run"
        ),
    )
    txn.replace(CONTROL, merge_upsert(txn.read(CONTROL), watermark_df, on=["proceso"]))
