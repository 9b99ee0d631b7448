"""Export CSV files and SQL scripts for downstream systems.

An export is a directory of part files written in parallel. Reading them in file name order
preserves row order. The output directory must not already exist.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, explode, lit

from salesatlas.functions.literals import as_text, sql_literal
from salesatlas.operators.rows import union_all

# Keeps part files small enough for consumers that load an entire file at once.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame as UTF-8 CSV with a header and minimal quoting, preserving row order.

    Nulls and empty strings are written as empty fields, and strings are never trimmed.
    """
    df.select(*(as_text(field).alias(field.name) for field in df.schema)).write.options(
        header=True,
        escape='"',
        emptyValue="",
        comment="\0",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(output_dir)


def build_insert_statements(table_name: str, df: DataFrame) -> DataFrame:
    """Build one INSERT statement per row, as `line_text`."""
    insert_prefix = (
        f"INSERT INTO {table_name} ({', '.join(df.columns)}) VALUES (".upper()
    )
    values = concat_ws(", ", *map(sql_literal, df.schema))
    return df.select(concat(lit(insert_prefix), values, lit(");")).alias("line_text"))


def build_reload_script(
    dfs_by_name: Mapping[str, DataFrame], commit_deletes: bool = False
) -> DataFrame:
    """Build the ordered SQL statements for a full reload of the given tables.

    `dfs_by_name` must list parent tables first. Child rows are deleted first and inserted last, so
    foreign key constraints hold throughout. Row order is preserved within each table.
    """
    spark = next(iter(dfs_by_name.values())).sparkSession
    cleanup_statements = [
        f"DELETE FROM {name.upper()};" for name in reversed(list(dfs_by_name))
    ]
    if commit_deletes:
        cleanup_statements.append("COMMIT;")
    return union_all(
        _create_lines_df(spark, cleanup_statements),
        *(build_insert_statements(name, df) for name, df in dfs_by_name.items()),
        _create_lines_df(spark, ["COMMIT;"]),
    )


def write_sql_script(statements_df: DataFrame, output_dir: str) -> None:
    """Write SQL statements as UTF-8 text, preserving their order."""
    statements_df.select("line_text").write.option(
        "maxRecordsPerFile", ROWS_PER_FILE
    ).text(output_dir)


def _create_lines_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    return spark.range(0, 1, numPartitions=1).select(
        explode(lit(lines)).alias("line_text")
    )
