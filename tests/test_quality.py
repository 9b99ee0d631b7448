import pytest

from salesatlas.quality import constraints, quarantine, queries, sql, warehouse
from salesatlas.schema import CHANGES, LINES, PRODUCTS
from salesatlas.sources.tables import Sources, read_table
from salesatlas.warehouse.load import load_warehouse
from salesatlas.warehouse.star import StarSchema
from tests.support.frames import (
    assert_matches_sql,
    run_duckdb_query,
    collect_rows,
    table,
)

REFERENCE_SQL = {
    queries.check_unique_keys: sql.DUPLICATE_KEYS,
    queries.check_foreign_keys: sql.FOREIGN_KEY_VIOLATIONS,
    queries.check_column_rules: sql.RULE_VIOLATIONS,
    queries.changes_quarantine: sql.REJECTED_CHANGES,
    queries.post_load_checks: sql.POST_LOAD_CHECKS,
    queries.reconcile_totals: sql.RECONCILED_TOTALS,
    queries.stale_facts: sql.STALE_FACTS,
    queries.incremental_missed_orders: sql.MISSED_ORDERS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(data_dir, query, result):
    assert_matches_sql(result, data_dir, REFERENCE_SQL[query])


def test_quarantine_splits_changes_without_loss_or_duplicates(
    spark, store, awkward_dir
):
    changes_df = read_table(spark, awkward_dir, CHANGES)
    source_tables = Sources.open(spark, awkward_dir).tables()
    rejected_df = quarantine.quarantine_changes(store, changes_df, source_tables)
    accepted_df = store.snapshot().read(quarantine.ACCEPTED_CHANGES)
    run_duckdb_query(
        accepted_df.union(rejected_df.drop("reason")), set(collect_rows(changes_df))
    )
    assert rejected_df.select("reason").distinct().count() == 5


def test_warehouse_has_only_width_violation_inherited_from_source(spark, awkward_dir):
    summary = collect_rows(queries.check_warehouse_constraints(spark, awkward_dir))
    assert [row for row in summary if row[-1]] == [
        ("dw_dim_producto", "descripcion", "width", 1)
    ]
    assert ("dw_fact_ventas", "ubicacionid", "foreign_key", 0) in summary


def test_constraint_summary_counts_duplicate_keys_and_orphans(spark):
    tables = {
        PRODUCTS: table(spark, PRODUCTS, [(1,), (1,), (None,)]),
        LINES: table(spark, LINES, [(1, 1, 1), (2, 1, 9), (3, None, 9)]),
    }
    run_duckdb_query(
        constraints.summarize_constraints(tables).filter("violations > 0"),
        [
            ("productos", "productoid", "unique", 2),
            ("detalle_ordenes", "productoid", "foreign_key", 2),
            ("detalle_ordenes", "ordenid", "not_null", 1),
        ],
    )


def test_checks_detect_duplicate_and_orphaned_facts(spark, store, awkward_dir):
    sources = Sources.open(spark, awkward_dir)
    sources = sources.replacing(lines=sources.lines.filter("ordenid = 1"))
    star = load_warehouse(store, sources).star

    def reconcile_facts(facts_df):
        return warehouse.reconcile(sources.lines, sources.orders, facts_df).first()

    assert (
        reconcile_facts(star.facts).balanced
        and reconcile_facts(star.facts).gross_gap > 0
    )
    assert reconcile_facts(star.facts.union(star.facts)).net_gap < 0

    assert warehouse.check_fact_health(star).first().orphan_facts == 0
    partial_products_df = star.product.filter("productoid > 2")
    broken_star = StarSchema(
        star.facts, star.time, star.category, partial_products_df, star.location
    )
    assert warehouse.check_fact_health(broken_star).first().orphan_facts == 2
