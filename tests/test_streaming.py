"""Streaming tests on handcrafted data, using out-of-order micro-batches that split orders."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from salesatlas.geography.sql import CATALOG
from salesatlas.reports.best_sellers import BEST_SELLERS, best_sellers, materialize_view
from salesatlas.reports.sql import best_sellers_sql
from salesatlas.schema import (
    ADMIN_CODE_LINES,
    CHANGES,
    DIM_PRODUCT,
    FACT_SALES,
    GAZETTEER_LINES,
    LINES,
    ORDERS,
    PRODUCTS,
)
from salesatlas.sources.tables import Sources, read_table
from salesatlas.storage import files
from salesatlas.streaming import changes, gazetteer, lines, orders
from salesatlas.streaming.runner import (
    TableOwnershipError,
    read_parquet_stream,
    merge_stream,
)
from salesatlas.warehouse.load import load_warehouse
from salesatlas.warehouse.sql import (
    BEFORE_AND_AFTER_CTES,
    FACT_COLUMNS,
    FACTS_AFTER_CHANGES,
    SALES_CTES,
)
from salesatlas.warehouse.star import (
    FACT_VALUE_COLUMNS,
    StarSchema,
    denormalize_facts,
    star_join,
)
from tests.support.awkward import TABLES, make_change_row, place
from tests.support.frames import (
    assert_matches_sql,
    run_duckdb_query,
    collect_rows,
    settings,
    corrupt_parquet_data,
    sql_rows,
    table,
    reused_file_ratio,
)


@pytest.fixture(scope="module")
def sources(spark, awkward_dir):
    return Sources.open(spark, awkward_dir)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Provide a runner that restarts the stream per batch and returns a snapshot after each."""

    def run_batches(table_def, batches, start_stream, *static_args):
        input_dir, snapshots = str(tmp_path / "inbox"), []
        for batch in batches:
            table(spark, table_def, batch).coalesce(1).write.mode("append").parquet(
                input_dir
            )
            start_stream(
                read_parquet_stream(spark, input_dir, table_def), *static_args, store
            ).awaitTermination()
            snapshots.append(store.snapshot())
        return snapshots

    return run_batches


@pytest.fixture
def small_files(spark):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        yield


def make_interleaved_batches(table_def):
    return [TABLES[table_def][offset::3] for offset in (1, 2, 0)]


def test_streamed_facts_match_batch_load_with_stable_keys(
    deliver, sources, awkward_dir
):
    batches = [*make_interleaved_batches(LINES), TABLES[LINES][:5]]
    first, *_, last = deliver(LINES, batches, lines.stream_facts, sources)
    expected_sql = f"WITH {SALES_CTES} SELECT {FACT_COLUMNS}, categoria FROM facts"
    assert_matches_sql(
        denormalize_facts(StarSchema.read(last)), awkward_dir, expected_sql
    )
    key_cols = ("factid", "pedidoid", "productoid")
    assert set(collect_rows(first.read(FACT_SALES), *key_cols)) < set(
        collect_rows(last.read(FACT_SALES), *key_cols)
    )


def test_streamed_best_sellers_match_view_and_rerank_after_return(
    deliver, sources, awkward_dir
):
    returned_notebook = (99, 1, 3, -1)
    batches = [*make_interleaved_batches(LINES), [returned_notebook] * 2]
    *_, before_return, after_return = deliver(
        LINES, batches, lines.stream_best_sellers, sources
    )
    view_df = before_return.read(BEST_SELLERS).drop("anio", "mes")
    assert_matches_sql(
        view_df, awkward_dir, f"WITH {SALES_CTES} FROM {best_sellers_sql('sales')}"
    )
    before_df = before_return.read(BEST_SELLERS)
    after_df = after_return.read(BEST_SELLERS)
    assert collect_rows(before_df.subtract(after_df), "producto", "total_vendido") == [
        ("Cuaderno", 4)
    ]
    assert collect_rows(after_df.subtract(before_df), "producto", "total_vendido") == [
        ("Lápiz", 4)
    ]


@pytest.mark.parametrize(
    ("stream", "ledger", "stored", "units"),
    [
        (lines.stream_facts, lines.FACTS_STATE_TABLES, FACT_SALES, "cantidadvendida"),
        (
            lines.stream_best_sellers,
            lines.BEST_SELLERS_STATE_TABLES,
            BEST_SELLERS,
            "total_vendido",
        ),
    ],
)
def test_line_with_late_arriving_order_or_product_is_counted_once(
    deliver, sources, stream, ledger, stored, units
):
    without_order = (1, 4, 1, 20)
    without_product = (2, 1, 8, 300)
    partial_sources = sources.replacing(
        orders=sources.orders.filter("ordenid <> 4"),
        products=sources.products.filter("productoid <> 8"),
    )
    (first,) = deliver(
        LINES, [[without_order, without_product, (3, 1, 1, 1)]], stream, partial_sources
    )
    run_duckdb_query(first.read(stored).select(units), [(1,)])
    assert first.read(ledger.waiting).count() == 2

    (last,) = deliver(LINES, [[without_order]], stream, lambda: sources)
    run_duckdb_query(last.read(stored).select(units), [(1,), (20,), (300,)])
    assert not last.has_rows(ledger.waiting)


def test_line_streams_reject_tables_written_by_batch_load(deliver, store, sources):
    deliver(LINES, [TABLES[LINES][:1]], lines.stream_facts, sources)
    materialize_view(store, best_sellers(load_warehouse(store, sources).star))
    batch_manifest = store.snapshot().manifest
    for stream in (lines.stream_facts, lines.stream_best_sellers):
        with pytest.raises(TableOwnershipError, match="another job"):
            deliver(LINES, [TABLES[LINES]], stream, sources)
    assert store.snapshot().manifest == batch_manifest


def test_single_product_change_reuses_most_files(deliver, sources, small_files):
    initial_changes = [make_change_row(n, PRODUCTS, n, "Changed") for n in range(1, 9)]
    batches = [initial_changes, [make_change_row(20, PRODUCTS, 3, "Again")]]
    before, after = deliver(
        CHANGES, batches, changes.stream_product_changes, sources.products
    )
    for table_def in (DIM_PRODUCT, changes.PRODUCT_VERSIONS):
        assert reused_file_ratio(before, after, table_def) == 7 / 8


def test_single_product_change_skips_files_of_other_products(
    deliver, sources, small_files
):
    stream_args = (changes.stream_product_changes, sources.products)
    (before,) = deliver(
        CHANGES,
        [[make_change_row(n, PRODUCTS, n, "Once") for n in range(1, 9)]],
        *stream_args,
    )
    for table_def in (DIM_PRODUCT, changes.PRODUCT_VERSIONS):
        other_files = before.files_with(
            table_def, lambda df: df.filter("productoid <> 3")
        )
        for path in before.read_files(table_def, other_files).inputFiles():
            corrupt_parquet_data(Path(path.removeprefix("file://")))

    (after,) = deliver(
        CHANGES, [[make_change_row(20, PRODUCTS, 3, "Again")]], *stream_args
    )
    changed_df = changes.read_versioned_products(after).filter("productoid = 3")
    assert collect_rows(changed_df, "descripcion", "cambioid") == [("Again", 20)]


def test_single_line_change_reuses_most_files(deliver, sources, small_files):
    batches = [TABLES[CHANGES][-8:], [make_change_row(40, LINES, 9, 8, 8, 3)]]
    before, after = deliver(CHANGES, batches, changes.stream_source_changes, sources)
    for table_def in (FACT_SALES, changes.LATEST_CHANGES):
        assert reused_file_ratio(before, after, table_def) > 0.8


def test_single_duplicate_city_reuses_most_files(spark, deliver, small_files):
    batches = [[(n, place(f"City {n}")) for n in range(8)], [(9, place("CITY 3"))]]
    static_args = (ADMIN_CODE_LINES.empty(spark), "XE")
    before, after = deliver(
        GAZETTEER_LINES, batches, gazetteer.stream_city_catalog, *static_args
    )
    assert reused_file_ratio(before, after, gazetteer.STREAMING_CITY_CATALOG) == 7 / 8


def test_changes_to_all_source_tables_propagate_to_facts(deliver, sources, awkward_dir):
    *_, last = deliver(
        CHANGES,
        make_interleaved_batches(CHANGES),
        changes.stream_source_changes,
        sources,
    )
    star = StarSchema.read(last)
    assert_matches_sql(
        star_join(star, *FACT_VALUE_COLUMNS), awkward_dir, FACTS_AFTER_CHANGES
    )
    expected_sql = (
        f"WITH {BEFORE_AND_AFTER_CTES} SELECT categoria, ciudad FROM later_facts"
    )
    denormalized_df = denormalize_facts(star, "ciudad").select("categoria", "ciudad")
    assert_matches_sql(denormalized_df, awkward_dir, expected_sql)


def test_late_product_version_does_not_overwrite_newer_version(deliver, sources):
    def make_product_change(change_id, product_id, description, category):
        values = {"cambioid": change_id, "tabla": "productos", "productoid": product_id}
        values |= {"descripcion": description, "categoria": category}
        return [values.get(name) for name in CHANGES.columns]

    newer = make_product_change(9, 1, None, "óptica")
    older = make_product_change(4, 1, "Old", "Gone")
    batches = [
        [newer, make_product_change(5, None, "x", "x")],
        [older, make_product_change(6, 50, "New", None)],
        [newer],
    ]
    products_df = sources.products.filter("productoid <= 2")
    *_, last = deliver(CHANGES, batches, changes.stream_product_changes, products_df)
    run_duckdb_query(
        changes.read_versioned_products(last).drop("preciounitario"),
        [
            (1, None, "ÓPTICA", 9),
            (2, "Lápiz", "PAPELERÍA", None),
            (50, "New", "SIN CATEGORIA", 6),
        ],
    )


def test_each_order_is_counted_in_seven_sliding_windows(deliver, sources, awkward_dir):
    static_args = (sources.customers, sources.cities)
    *_, last = deliver(
        ORDERS,
        make_interleaved_batches(ORDERS),
        orders.stream_order_windows,
        *static_args,
    )
    order_counts = Counter()
    discounted_counts = Counter()
    orders_sql = f"WITH {SALES_CTES} SELECT fecha, provincia, coalesce(descuento, 0) FROM placed_orders"
    for order_date, province, discount in sql_rows(awkward_dir, orders_sql):
        for window_start in (order_date - timedelta(days) for days in range(7)):
            order_counts[window_start, province] += 1
            discounted_counts[window_start, province] += discount > 0
    expected = [
        (*window, order_counts[window], discounted_counts[window])
        for window in order_counts
    ]
    run_duckdb_query(last.read(orders.ORDER_WINDOWS).drop("anio"), expected)


def test_city_catalog_deduplicates_by_lowest_line_number_with_stable_keys(
    spark, deliver, awkward_dir
):
    static_args = (read_table(spark, awkward_dir, ADMIN_CODE_LINES), "XE")
    batches = make_interleaved_batches(GAZETTEER_LINES)
    first, _, last = deliver(
        GAZETTEER_LINES, batches, gazetteer.stream_city_catalog, *static_args
    )
    catalog_df = last.read(gazetteer.STREAMING_CITY_CATALOG)
    expected_sql = (
        f"WITH {CATALOG} SELECT line_no, nombre, provincia, line_count FROM entries"
    )
    actual_df = catalog_df.select("first_line_no", "nombre", "provincia", "line_count")
    run_duckdb_query(actual_df, sql_rows(awkward_dir, expected_sql))
    names_by_id = dict(collect_rows(catalog_df, "ciudadid", "nombre"))
    assert len(names_by_id) == catalog_df.count()
    for city_id, name in collect_rows(
        first.read(gazetteer.STREAMING_CITY_CATALOG), "ciudadid", "nombre"
    ):
        assert names_by_id[city_id].lower() == name.lower()


def copy_lines(stream, store):
    return merge_stream(
        stream, store, "copy", lambda draft, batch_df: draft.append(LINES, batch_df)
    )


@pytest.mark.parametrize("published", [False, True])
def test_replayed_batch_is_applied_exactly_once(deliver, monkeypatch, published):
    original_create_file = files.create_small_file

    def simulate_crash(*args):
        if published:
            original_create_file(*args)
        raise OSError("the process died")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="died"
    ):
        patch.setattr(files, "create_small_file", simulate_crash)
        deliver(LINES, [[(1, 1, 1)]], copy_lines)
    (last,) = deliver(LINES, [[(2, 1, 1)]], copy_lines)
    run_duckdb_query(last.read(LINES).select("detalleid"), [(1,), (2,)])


def test_stream_restart_fails_after_checkpoint_loss(deliver, store):
    with store.edit() as draft:
        draft.manifest.progress["copy"] = {"query": "an earlier one", "batch": 0}
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        deliver(LINES, [[(1, 1, 1)]], copy_lines)


def test_files_per_batch_limits_micro_batch_size(spark, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    table(spark, LINES, TABLES[LINES]).repartition(3).write.parquet(input_dir)
    copy_lines(
        read_parquet_stream(spark, input_dir, LINES, files_per_batch=1), store
    ).awaitTermination()
    assert len(list(Path(store.root, "_versions").glob("*.json"))) == 3
    run_duckdb_query(store.snapshot().read(LINES), TABLES[LINES])
