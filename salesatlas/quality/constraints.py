"""Checks that return violations of the constraints declared in `salesatlas.schema`."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from salesatlas.functions.text import empty_to_null
from salesatlas.operators.rows import union_all, union_labelled
from salesatlas.schema import DIM_PRODUCT, LEGACY_PRODUCT, PRODUCTS, Table

NOT_NULL = "not_null"
WIDTH = "width"
DIGITS = "digits"


@dataclass(frozen=True, eq=False)
class ColumnRule:
    """A validation rule for one column; `broken` is true for rows that violate it."""

    column: str
    name: str
    broken: Column


def declared_rules(table: Table) -> list[ColumnRule]:
    """Build not-null, width and precision rules for non-key columns. Empty text counts as null."""
    rules = width_rules(table)
    for field in table.fields[1:]:
        value = col(field.name)
        if field.required:
            normalized = empty_to_null(value) if field.type == "string" else value
            rules.append(ColumnRule(field.name, NOT_NULL, normalized.isNull()))
        if field.digits:
            max_value = 10**field.digits - 1
            rules.append(
                ColumnRule(field.name, DIGITS, ~value.between(-max_value, max_value))
            )
    return rules


def width_rules(table: Table, name: str = WIDTH) -> list[ColumnRule]:
    """Build maximum-length rules for a table's text columns, measured in code points."""
    bounded = (field for field in table.fields if field.width)
    return [
        ColumnRule(field.name, name, length(field.name) > field.width)
        for field in bounded
    ]


def load_rules(table: Table) -> list[ColumnRule]:
    """Return a table's declared rules plus the width rules of its narrower target columns."""
    rules = declared_rules(table)
    if table == PRODUCTS:
        rules += width_rules(DIM_PRODUCT, "warehouse_width")
        rules += width_rules(LEGACY_PRODUCT, "legacy_width")
    return rules


def check_unique(rows: DataFrame, column: str, primary: bool) -> DataFrame:
    """Return duplicate values and their counts. In a primary key, even one null is a violation."""
    counts = rows.groupBy(column).agg(F.count("*").alias("row_count"))
    violated = when(col(column).isNull(), primary).otherwise(col("row_count") > 1)
    value = col(column).cast("string").alias("key_value")
    return counts.filter(violated).select(
        lit(column).alias("column_name"), value, "row_count"
    )


def check_foreign_key(
    children: DataFrame, parents: DataFrame, column: str
) -> DataFrame:
    """Return child rows whose non-null foreign key has no matching parent row."""
    non_null_children = children.filter(col(column).isNotNull())
    return non_null_children.join(parents.select(column), column, "left_anti")


def check_columns(rows: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Count the rows `checked` and the `violations` for each rule in a single pass."""
    results = (
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule_name"),
            F.count("*").alias("checked"),
            count_if(rule.broken).alias("violations"),
        )
        for rule in rules
    )
    return rows.agg(array(*results).alias("results")).select(inline("results"))


def find_duplicate_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Run `check_unique` on the primary key and unique columns of each table."""
    return union_all(
        *(
            _with_table_name(
                table, check_unique(rows, field.name, primary=field.name == table.key)
            )
            for table, rows in tables.items()
            for field in table.fields
            if field.unique or field.name == table.key
        )
    )


def find_foreign_key_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Check every foreign key between the given tables and return one row per violation."""

    def find_orphans(table: Table, column: str, parent: Table) -> DataFrame:
        return check_foreign_key(tables[table], tables[parent], column).select(
            lit(column).alias("column_name"),
            col(table.key).alias("row_key"),
            col(column).alias("missing_key"),
        )

    return union_all(
        *(
            _with_table_name(table, find_orphans(table, field.name, field.parent))
            for table in tables
            for field in table.fields
            if field.parent in tables
        )
    )


def find_rule_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Run `check_columns` on each table with its `load_rules`."""
    checks = {
        table.name: check_columns(rows, load_rules(table))
        for table, rows in tables.items()
    }
    return union_labelled("table_name", checks)


def summarize_constraints(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the violations of each constraint declared on the given tables.

    `violations` counts duplicate values for 'unique' and rows for 'foreign_key'. Child rows are
    pre-aggregated by key before the join, so that no task has to sort all rows of a skewed key.
    """

    def count_violations(
        column: str, rule: str, violations: DataFrame, count: Column
    ) -> DataFrame:
        labels = (lit(column).alias("column_name"), lit(rule).alias("rule_name"))
        return violations.select(*labels, count.alias("violations"))

    def summarize_table(table: Table, rows: DataFrame) -> Iterator[DataFrame]:
        yield check_columns(rows, declared_rules(table)).drop("checked")
        for field in table.fields:
            name, is_key = field.name, field.name == table.key
            if field.unique or is_key:
                duplicates = check_unique(rows, name, primary=is_key)
                yield count_violations(name, "unique", duplicates, F.count("*"))
            if field.parent in tables:
                orphans = check_foreign_key(
                    rows.groupBy(name).count(), tables[field.parent], name
                )
                yield count_violations(
                    name, "foreign_key", orphans, coalesce(F.sum("count"), lit(0))
                )

    summaries = {
        table.name: union_all(*summarize_table(table, rows))
        for table, rows in tables.items()
    }
    return union_labelled("table_name", summaries)


def _with_table_name(table: Table, results: DataFrame) -> DataFrame:
    return results.select(lit(table.name).alias("table_name"), "*")
