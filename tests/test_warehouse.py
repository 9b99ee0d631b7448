from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, localtimestamp, raise_error

from salesatlas.quality.warehouse import check_fact_health
from salesatlas.schema import (
    CDC_TABLES,
    CHANGES,
    CONTROL,
    CUSTOMERS,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_SALES,
    LINES,
    ORDERS,
    PRODUCTS,
    STAR_TABLES,
)
from salesatlas.sources.tables import Sources, read_table
from salesatlas.warehouse import queries, source_tables, sql
from salesatlas.warehouse.control import SALES_PROCESS, last_run, set_last_run
from salesatlas.warehouse.dimensions import load_dim_product
from salesatlas.warehouse.facts import Rule
from salesatlas.warehouse.load import (
    load_incremental,
    load_scheduled,
    load_warehouse,
    rewrite_month,
)
from salesatlas.warehouse.star import FACT_VALUE_COLUMNS, star_join
from tests.support.awkward import make_change_row
from tests.support.frames import (
    assert_matches_sql,
    run_duckdb_query,
    collect_rows,
    table,
    reused_file_ratio,
)

REFERENCE_SQL = {
    queries.warehouse_reload: sql.ACCUMULATED_FACTS,
    queries.warehouse_reload_restated: sql.RESTATED_FACTS,
    queries.warehouse_reload_mirrored: sql.MIRRORED_FACTS,
    queries.incremental_load: sql.INCREMENTALLY_MERGED_FACTS,
    queries.mark_run: sql.UPDATED_CONTROL_TABLE,
    queries.legacy_star_load: sql.LEGACY_FACTS,
    queries.fact_partitioned_write: sql.FACTS_PER_MONTH,
    queries.source_changes_apply: sql.CHANGE_COUNTS,
}
DIMENSION_REFERENCE_SQL = {
    queries.dim_time_merge: sql.MERGED_DAYS,
    queries.dim_category_merge: sql.MERGED_CATEGORIES,
    queries.dim_location_upsert: sql.UPSERTED_LOCATIONS,
}


@pytest.fixture(scope="module")
def sources(spark, awkward_dir):
    return Sources.open(spark, awkward_dir)


@pytest.fixture(scope="module")
def changes(spark, awkward_dir):
    return read_table(spark, awkward_dir, CHANGES)


def inject_failure(sources):
    failure = raise_error("the lines broke off").cast("bigint")
    return sources.replacing(lines=sources.lines.withColumn("cantidad", failure))


def assert_one_to_one(pairs):
    assert len(set(pairs)) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(data_dir, query, result):
    assert_matches_sql(result, data_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", DIMENSION_REFERENCE_SQL)
def test_new_dimension_members_get_higher_surrogate_keys(data_dir, query, result):
    key_col = result.columns[0]
    assert_matches_sql(result.drop(key_col), data_dir, DIMENSION_REFERENCE_SQL[query])
    keys, is_new_flags = zip(*sorted(collect_rows(result, key_col, "is_new")))
    assert len(set(keys)) == len(keys) and list(is_new_flags) == sorted(is_new_flags)
    assert keys[0] == 0 if key_col == DIM_LOCATION.key else keys[0] > 0


def test_product_upsert(spark, data_dir):
    products_df = queries.dim_product_upsert(spark, data_dir)
    assert_matches_sql(products_df.drop("categoriaid"), data_dir, sql.UPSERTED_PRODUCTS)
    assert_one_to_one(collect_rows(products_df, "categoriaid", "categoria"))


def test_initial_load(spark, data_dir):
    facts_df = queries.warehouse_load(spark, data_dir)
    assert_matches_sql(
        facts_df.drop("factid", "ubicacionid"), data_dir, sql.LOADED_FACTS
    )
    keys = [key for (key,) in collect_rows(facts_df, "factid")]
    assert len(set(keys)) == len(keys) and min(keys) > 0
    locations = collect_rows(facts_df, "ubicacionid", "ciudadid")
    assert_one_to_one(locations)
    assert (0, None) in locations


def test_reload_of_unchanged_sources_writes_nothing(store, sources):
    load_warehouse(store, sources)
    initial_manifest = store.snapshot().manifest
    for policy in Rule:
        audit = load_warehouse(store, sources, policy).audit
        assert store.snapshot().manifest == initial_manifest
    assert collect_rows(audit.facts.select("outcome").distinct()) == [("unchanged",)]


def test_failed_reload_commits_nothing_and_can_be_retried(
    store, sources, changes, awkward_dir
):
    load_warehouse(store, sources)
    initial_snapshot = store.snapshot()
    updated_sources = sources.after(changes)
    with pytest.raises(PySparkException, match="broke off"):
        load_warehouse(store, inject_failure(updated_sources), Rule.RESTATE)
    assert store.snapshot().manifest == initial_snapshot.manifest

    star = load_warehouse(store, updated_sources, Rule.RESTATE).star
    restated_sql = f"SELECT {sql.FACT_COLUMNS} FROM ({sql.RESTATED_FACTS})"
    assert_matches_sql(star_join(star, *FACT_VALUE_COLUMNS), awkward_dir, restated_sql)
    natural_keys = [
        ["fecha"],
        ["nombre"],
        ["productoid"],
        ["ciudadid"],
        ["pedidoid", "productoid"],
    ]
    for table_def, natural_key in zip(STAR_TABLES, natural_keys):
        before, after = (
            {
                row[1:]: row[0]
                for row in collect_rows(
                    snapshot.read(table_def), table_def.key, *natural_key
                )
            }
            for snapshot in (initial_snapshot, store.snapshot())
        )
        assert all(
            after[member] == before[member] for member in before.keys() & after.keys()
        )
        assert all(
            after[member] > max(before.values())
            for member in after.keys() - before.keys()
        )


def test_restate_load_rejects_duplicate_orders(store, sources):
    next_day_df = sources.orders.withColumn(
        "fechaorden", expr("fechaorden + INTERVAL 1 DAY")
    )
    sources_with_duplicates = sources.replacing(
        orders=sources.orders.union(next_day_df)
    )
    with pytest.raises(PySparkException, match="repeats the key"):
        load_warehouse(store, sources_with_duplicates, Rule.RESTATE)


def test_product_load_retains_missing_products_and_rejects_duplicates(spark, store):
    with store.edit() as txn:
        load_dim_product(txn, table(spark, PRODUCTS, [(1, "a"), (2, "b")]))
        load_dim_product(txn, table(spark, PRODUCTS, [(2, None)]))
        run_duckdb_query(txn.read(DIM_PRODUCT).select("descripcion"), [("a",), (None,)])
        with pytest.raises(PySparkException, match="repeats the key"):
            load_dim_product(txn, table(spark, PRODUCTS, [(3, "c"), (3, "c")]))


def test_rewrite_month_leaves_other_partitions_unchanged(store, sources):
    load_warehouse(store, sources)
    before = store.snapshot()
    rewrite_month(store, sources, 2024, 12)
    changed_dirs = set(before.folders(FACT_SALES)) ^ set(
        store.snapshot().folders(FACT_SALES)
    )
    assert [path.endswith("/anio=2024/mes=12") for path in changed_dirs] == [True, True]


def test_watermark_advances_only_on_success_and_lookback_loads_late_orders(
    spark, store, sources
):
    def make_sources(*days):
        orders_df = table(
            spark, ORDERS, [(day, 1, None, datetime(2024, 1, day)) for day in days]
        )
        lines_df = table(spark, LINES, [(day, day, 1, 1, Decimal(1)) for day in days])
        return sources.replacing(orders=orders_df, lines=lines_df)

    def run_load(*days, **kwargs):
        audit = load_incremental(store, make_sources(*days), **kwargs).audit
        return sorted(collect_rows(audit.facts, "pedidoid", "outcome"))

    def get_watermark():
        return last_run(store.snapshot().read(CONTROL), SALES_PROCESS)

    assert run_load(10) == [(10, "inserted")]
    with pytest.raises(PySparkException, match="broke off"):
        load_incremental(store, inject_failure(make_sources(10, 12)))
    assert get_watermark() == datetime(2024, 1, 10)
    assert run_load(9, 10, 12) == [(12, "inserted")]
    assert run_load(9, 10) == []
    assert run_load(8, 9, 10, lookback=timedelta(4)) == [
        (9, "inserted"),
        (10, "unchanged"),
    ]
    assert get_watermark() == datetime(2024, 1, 12)
    assert store.snapshot().read(FACT_SALES).count() == 3


def test_incremental_load_resumes_from_full_load_watermark(store, sources):
    load_warehouse(
        store, sources.replacing(orders=sources.orders.filter("ordenid <> 9"))
    )
    assert last_run(store.snapshot().read(CONTROL), SALES_PROCESS) == datetime(
        2024, 12, 31
    )
    audit = load_incremental(store, sources).audit
    assert collect_rows(audit.facts, "pedidoid", "outcome") == [(9, "inserted")]


def test_scheduled_load_sets_watermark_to_run_time(spark, store, sources):
    load_scheduled(store, sources, at=datetime(2024, 10, 1))
    assert last_run(store.snapshot().read(CONTROL), SALES_PROCESS) == datetime(
        2024, 10, 1
    )
    audit = load_scheduled(store, sources).audit
    run_duckdb_query(
        audit.facts.select("pedidoid", "outcome"), [(8, "unchanged"), (9, "unchanged")]
    )
    now = spark.range(1).select(localtimestamp()).first()[0]
    age = now - last_run(store.snapshot().read(CONTROL), SALES_PROCESS)
    assert timedelta(0) <= age < timedelta(minutes=5)


def test_load_adds_missing_unknown_member_to_location_dimension(spark, store, sources):
    with store.edit() as txn:
        txn.replace(
            DIM_LOCATION, table(spark, DIM_LOCATION, [(7, None, None, None, 2)])
        )
    star = load_warehouse(store, sources).star
    assert check_fact_health(star).first().orphan_facts == 0
    run_duckdb_query(
        star.location.filter("ubicacionid <= 7").select("ciudadid"), [(None,), (2,)]
    )


def test_single_line_change_reuses_unaffected_files(spark, store):
    lines_df = spark.range(1000, numPartitions=10).selectExpr(
        "id detalleid", "1 ordenid"
    )
    with store.edit() as txn:
        txn.replace(LINES, lines_df)
    source_tables.apply_source_changes(
        store, table(spark, CHANGES, [make_change_row(1, LINES, 512, 2)])
    )
    assert reused_file_ratio(txn, store.snapshot(), LINES) == 0.9
    run_duckdb_query(
        store.snapshot().read(LINES).groupBy("ordenid").count(), [(1, 999), (2, 1)]
    )


def test_set_last_run_defaults_to_current_time(spark, store):
    with store.edit() as txn:
        set_last_run(txn, "new")
    now = spark.range(1).select(localtimestamp()).first()[0]
    assert (
        timedelta(0) <= now - last_run(txn.read(CONTROL), "new") < timedelta(minutes=5)
    )


def test_seeding_populates_only_empty_tables_and_uses_stored_product_prices(
    spark, store, sources
):
    with store.edit() as txn:
        txn.replace(
            PRODUCTS, table(spark, PRODUCTS, [(2, "kept", Decimal(5)), (8, "kept")])
        )
        txn.replace(LINES, LINES.empty(spark))
    source_tables.seed_source_tables(store, sources)
    seeded = store.snapshot()
    run_duckdb_query(
        seeded.read(LINES).select("detalleid", "preciounit"),
        [(3, 5), (18, 5), (9, None)],
    )
    assert (
        seeded.read(source_tables.UNKNOWN_PRODUCT_LINES).count()
        == sources.lines.count() - 3
    )
    assert seeded.folders(PRODUCTS) == txn.folders(PRODUCTS)
    run_duckdb_query(seeded.read(CUSTOMERS), collect_rows(sources.customers))
    run_duckdb_query(seeded.read(ORDERS), collect_rows(sources.orders))

    source_tables.seed_source_tables(store, sources)
    assert store.snapshot().manifest == seeded.manifest


def test_reapplying_source_changes_writes_nothing(store, sources, changes):
    with store.edit() as txn:
        source_tables.store_sources(txn, sources)
    source_tables.apply_source_changes(store, changes)
    snapshot = store.snapshot()
    expected_tables = sources.after(changes).tables()
    for cdc_table in CDC_TABLES:
        run_duckdb_query(
            snapshot.read(cdc_table), collect_rows(expected_tables[cdc_table])
        )
    source_tables.apply_source_changes(store, changes)
    assert store.snapshot().manifest == snapshot.manifest
