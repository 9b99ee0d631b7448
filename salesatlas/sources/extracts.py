"""Bulk-load CSV extracts of the transactional tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesatlas.operators.rows import union_all
from salesatlas.schema import Table
from salesatlas.sources.tables import conform_to_schema
from salesatlas.storage.files import require_paths
from salesatlas.storage.store import Store

TIMESTAMP_FORMAT = "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]"


def scan_extract(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files that share a header and conform them to the table's schema.

    Columns missing from the header take their default value, while empty fields are null. The
    read fails on a type mismatch, a record with the wrong number of fields or a file with a
    different header.
    """
    require_paths(spark, path)
    options = {
        "header": True,
        "escape": '"',
        "mode": "FAILFAST",
        "enforceSchema": False,
        "timestampNTZFormat": TIMESTAMP_FORMAT,
    }
    column_types = {field.name: field.type for field in table.fields}
    header = spark.read.options(**options).csv(path).columns
    schema_ddl = ", ".join(
        f"`{name}` {column_types.get(name.lower(), 'string')}" for name in header
    )
    return conform_to_schema(
        spark.read.options(**options).schema(schema_ddl).csv(path), table
    )


def load_extracts(store: Store, table: Table, paths: Sequence[str]) -> DataFrame:
    """Overwrite a stored table with extracts, one path per column layout, and return it."""
    require_paths(store.spark, *paths)
    extract_dfs = [scan_extract(store.spark, path, table) for path in paths]
    with store.edit() as draft:
        return draft.replace(table, union_all(*extract_dfs)).rows
