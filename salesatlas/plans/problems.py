"""Error tables that record the input a job skipped, stored alongside its output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from salesatlas.schema import Field, Table, text
from salesatlas.storage.store import Transaction

log = logging.getLogger(__name__)

_FIELDS = (
    Field("file_no", "bigint"),
    text("file_name"),
    text("problem"),
    text("detail"),
)

ARCHIVE_PROBLEMS = Table("archive_problems", _FIELDS)
DUMP_PROBLEMS = Table("dump_problems", _FIELDS)
TUPLE_PROBLEMS = Table("tuple_problems", _FIELDS)
CSV_PROBLEMS = Table("csv_problems", _FIELDS)


def report_problems(txn: Transaction, table: Table, problems: DataFrame) -> None:
    """Overwrite `table` with the problems and, if there are any, log an error naming the table."""
    if count := txn.replace(table, problems).count:
        log.error(
            "%d input problems, listed in the table %s of %s",
            count,
            table.name,
            txn.root,
        )
