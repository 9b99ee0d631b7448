"""Entry points that run data quality checks on a directory of source tables and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesatlas.operators.rows import union_labelled
from salesatlas.quality import constraints, drift, warehouse
from salesatlas.quality.quarantine import quarantine_changes
from salesatlas.schema import CDC_TABLES, CHANGES, CONTROL, LINES, ORDERS, STAR_TABLES
from salesatlas.sources.changes import apply_changes, append_all_versions
from salesatlas.sources.tables import Sources, read_table, read_tables
from salesatlas.storage.store import Store
from salesatlas.warehouse.control import SALES_PROCESS, last_run
from salesatlas.warehouse.load import load_warehouse


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary and unique key violations from appending the changes as inserts."""
    tables = Sources.open(spark, data_dir).tables()
    changes = read_table(spark, data_dir, CHANGES)
    return constraints.find_duplicate_keys(append_all_versions(tables, changes))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose customer, order, product or city is missing after applying the changes."""
    sources, changes = _open_sources_and_changes(spark, data_dir)
    return constraints.find_foreign_key_violations(sources.after(changes).tables())


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null, width and precision rule after applying the changes."""
    sources, changes = _open_sources_and_changes(spark, data_dir)
    return constraints.find_rule_violations(sources.after(changes).tables())


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and count violations of each constraint on its five tables."""
    store = Store.scratch(spark)
    load_warehouse(store, Sources.open(spark, data_dir))
    snapshot = store.snapshot()
    return constraints.summarize_constraints(
        {table: snapshot.read(table) for table in STAR_TABLES}
    )


def changes_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and invalid changes separately, and return the invalid ones with their reason."""
    sources, changes = _open_sources_and_changes(spark, data_dir)
    rejected = quarantine_changes(Store.scratch(spark), changes, sources.tables())
    return rejected.select("cambioid", "tabla", "reason")


def post_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and check it against original ('stored') and updated ('later') orders."""
    sources = Sources.open(spark, data_dir)
    updated_orders = apply_changes(
        sources.orders, read_table(spark, data_dir, CHANGES), ORDERS
    )
    star = load_warehouse(Store.scratch(spark), sources).star
    results = {
        "stored": warehouse.run_post_load_checks(star, sources.orders),
        "later": warehouse.run_post_load_checks(star, updated_orders),
    }
    return union_labelled("source_state", results)


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and reconcile its sales amounts with the source order lines."""
    sources = Sources.open(spark, data_dir, CDC_TABLES)
    star = load_warehouse(Store.scratch(spark), sources).star
    return warehouse.reconcile(sources.lines, sources.orders, star.facts)


def stale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stale facts that a reload after the changes would retain, overstating totals."""
    return drift.find_stale_facts(*_open_sources_and_changes(spark, data_dir))


def incremental_missed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new or updated orders that the next incremental load would skip."""
    orders, lines, changes, control = read_tables(
        spark, data_dir, ORDERS, LINES, CHANGES, CONTROL
    )
    return drift.find_missed_orders(
        orders, lines, changes, last_run(control, SALES_PROCESS)
    )


def _open_sources_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[Sources, DataFrame]:
    return Sources.open(spark, data_dir, CDC_TABLES), read_table(
        spark, data_dir, CHANGES
    )
