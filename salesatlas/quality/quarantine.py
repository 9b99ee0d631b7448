"""Quarantine CDC records that would violate database constraints."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from salesatlas.operators.rows import union_labelled
from salesatlas.quality.constraints import DIGITS, NOT_NULL, WIDTH, declared_rules
from salesatlas.schema import CDC_TABLES, CHANGES, Table, text
from salesatlas.session import run_concurrently
from salesatlas.sources.changes import changed_key, targets_table
from salesatlas.storage.scratch import checkpoint_reliably
from salesatlas.storage.store import Store

ACCEPTED_CHANGES = Table("accepted_changes", CHANGES.fields)
REJECTED_CHANGES = Table("rejected_changes", (*CHANGES.fields, text("reason")))


def validate_changes(
    changes: DataFrame, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Deduplicate changes and add the first matching rejection `reason`, or null if valid.

    The reasons are 'unknown_table', 'null_key' (unless the table generates its own keys),
    'null_required', 'too_wide' and 'missing_parent'.
    """
    needs_key = col("tabla").isin([t.name for t in CDC_TABLES if not t.generates_keys])
    reason = (
        when(~col("tabla").isin([table.name for table in CDC_TABLES]), "unknown_table")
        .when(needs_key & changed_key().isNull(), "null_key")
        .when(_violates_rule({NOT_NULL}), "null_required")
        .when(_violates_rule({WIDTH, DIGITS}), "too_wide")
        .when(col("is_orphan"), "missing_parent")
    )
    orphans = _find_orphan_changes(changes, tables).withColumn("is_orphan", lit(True))
    flagged = changes.dropDuplicates([CHANGES.key]).join(orphans, CHANGES.key, "left")
    return flagged.withColumn("reason", reason).drop("is_orphan")


def quarantine_changes(
    store: Store, changes: DataFrame, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Write a batch to `accepted_changes` and `rejected_changes`, and return the rejected rows."""
    validated = checkpoint_reliably(validate_changes(changes, tables))
    is_valid = col("reason").isNull()
    with store.edit() as txn:
        run_concurrently(
            store.spark,
            lambda: txn.replace(ACCEPTED_CHANGES, validated.filter(is_valid)),
            lambda: txn.replace(REJECTED_CHANGES, validated.filter(~is_valid)),
        )
    return txn.read(REJECTED_CHANGES)


def _violates_rule(rule_names: Collection[str]) -> Column:
    conditions = (
        targets_table(table) & rule.broken
        for table in CDC_TABLES
        for rule in declared_rules(table)
        if rule.name in rule_names
    )
    return reduce(operator.or_, conditions)


def _find_orphan_changes(
    changes: DataFrame, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return IDs of changes that reference a key missing from both `tables` and the batch."""
    fk_fields = [
        (table, field) for table in CDC_TABLES for field in table.fields if field.parent
    ]
    fk_structs = (
        struct(
            lit(field.parent.name).alias("parent"),
            when(targets_table(table), col(field.name)).alias("key"),
        )
        for table, field in fk_fields
    )
    references = changes.select(CHANGES.key, inline(array(*fk_structs))).dropna(
        subset="key"
    )
    parents = [field.parent for _, field in fk_fields]
    keys = {
        parent.name: tables[parent].select(parent.key).toDF("key") for parent in parents
    }
    known_keys = union_labelled("parent", keys).union(
        changes.select("tabla", changed_key()).distinct()
    )
    return (
        references.join(known_keys, ["parent", "key"], "left_anti")
        .select(CHANGES.key)
        .distinct()
    )
