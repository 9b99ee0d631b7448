"""Helpers for building small test DataFrames and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb

from salesatlas.session import create_local_df

# Reproduce large-table query plans by disabling partition coalescing and automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table(spark, table_def, rows):
    """Create a DataFrame with the table's schema, filling omitted trailing columns with nulls."""
    return create_local_df(spark, pad_rows(table_def, rows), table_def.ddl)


def pad_rows(table_def, rows):
    return [(*row, *[None] * (len(table_def.fields) - len(row))) for row in rows]


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def to_multiset(rows):
    """Count rows for order-insensitive comparison.

    Floats are rounded to 11 significant digits to tolerate floating-point error.
    """

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize_value, row)) for row in rows)


def run_duckdb_query(df, expected):
    assert to_multiset(collect_rows(df)) == to_multiset(expected)


def fetch_duckdb_rows(data_dir, query):
    """Run a DuckDB query over a directory's Parquet tables and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def sql_rows(data_dir, query):
    return fetch_duckdb_rows(data_dir, query)[1]


def assert_matches_sql(df, data_dir, query):
    columns, expected = fetch_duckdb_rows(data_dir, query)
    assert df.columns == columns
    run_duckdb_query(df, expected)


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_exported_text(export_dir):
    """Concatenate an export's part files in file name order."""
    part_files = sorted(Path(export_dir).glob("part-*"))
    return "".join(path.read_bytes().decode() for path in part_files)


def corrupt_parquet_data(path):
    """Corrupt a Parquet file, leaving only the footer and its min/max statistics readable."""
    content = path.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(b"\xff" * (len(content) - footer_size) + content[-footer_size:])
    path.with_name(f".{path.name}.crc").unlink()


def reused_file_ratio(before, after, table_def):
    """Return the fraction of a table's files in one snapshot that a later snapshot reuses."""
    old_files, new_files = (
        set(snapshot.read(table_def).inputFiles()) for snapshot in (before, after)
    )
    assert len(old_files) > 3 and old_files != new_files
    return len(old_files & new_files) / len(old_files)
