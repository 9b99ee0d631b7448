"""Tests that loads, streams and reports minimize shuffles and rewrites at any key cardinality."""

import random
import re
from collections import Counter
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, upper

from salesatlas import session
from salesatlas.analytics import baskets
from salesatlas.geography.hierarchy import LEVELS
from salesatlas.operators import packed
from salesatlas.operators.key_sets import KeySet
from salesatlas.plans import holdings
from salesatlas.quality import constraints
from salesatlas.quality.warehouse import check_fact_health, reconcile
from salesatlas.reports import best_sellers as view
from salesatlas.reports.queries import sales_by_canton
from salesatlas.reports.sql import best_sellers_sql
from salesatlas.reports.stored import open_warehouse
from salesatlas.schema import (
    CHANGES,
    FACT_SALES,
    LINES,
    ORDERS,
    PRODUCTS,
    STAR_TABLES,
    Field,
    Table,
    key,
)
from salesatlas.sources.changes import apply_changes
from salesatlas.sources.tables import Sources, read_table
from salesatlas.storage import upsert
from salesatlas.storage.files import get_total_bytes
from salesatlas.storage.store import Transaction, Store
from salesatlas.streaming import lines
from salesatlas.streaming.runner import read_parquet_stream
from salesatlas.warehouse import facts, impact, load
from salesatlas.warehouse.dimensions import load_dimensions
from salesatlas.warehouse.load import load_warehouse
from salesatlas.warehouse.sql import SALES_CTES
from salesatlas.warehouse.star import StarSchema, star_join
from tests.support.awkward import TABLES
from tests.support.frames import (
    assert_matches_sql,
    run_duckdb_query,
    get_final_plan,
    settings,
    table,
)

COUNTS = Table(
    "counts",
    (key("id"), Field("n", "bigint"), Field("year", "int")),
    partition_by=("year",),
)


@pytest.fixture(scope="module")
def sources(spark, awkward_dir):
    return Sources.open(spark, awkward_dir)


@pytest.fixture
def many_keys(spark, monkeypatch):
    """Force the query plans used when key sets are too large to broadcast directly."""
    monkeypatch.setattr(packed, "FEW_KEYS", 0)
    monkeypatch.setattr(upsert, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(lines, "BROADCAST_KEYS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


@pytest.fixture
def moved(monkeypatch):
    """Record the number of rows that each file rewrite has to repartition."""
    counts = []
    replace_files = Transaction.replace_files

    def spy_replace_files(txn, table_def, stale, df, *args, **kwargs):
        counts.append(df.count())
        replace_files(txn, table_def, stale, df, *args, **kwargs)

    monkeypatch.setattr(Transaction, "replace_files", spy_replace_files)
    return counts


def make_counts_df(spark, start, end, n):
    return spark.range(start, end).selectExpr("id", f"{n}L AS n", "2024 AS year")


def get_shuffle_keys(df):
    shuffles = re.findall(r"hashpartitioning\((.*)", get_final_plan(df))
    return set(re.findall(r"(\w+)#", " ".join(shuffles)))


@pytest.mark.parametrize("known_unique", [False, True])
def test_large_totals_upsert_avoids_full_shuffle(
    spark, store, many_keys, moved, known_unique
):
    with store.edit() as txn:
        txn.replace(COUNTS, make_counts_df(spark, 0, 2000, 1))
        delta_df = make_counts_df(spark, 1950, 2050, 2)
        upsert.upsert_totals(
            txn, COUNTS, delta_df, ["id"], ["n"], known_unique=known_unique
        )
    run_duckdb_query(
        txn.read(COUNTS).groupBy("n").count(), [(1, 1950), (3, 50), (2, 50)]
    )
    assert moved[0] < 250


def test_large_group_replacement_avoids_full_shuffle(spark, store, many_keys, moved):
    with store.edit() as txn:
        txn.replace(COUNTS, make_counts_df(spark, 0, 2000, 1))
        upsert.replace_groups(
            txn, COUNTS, make_counts_df(spark, 1950, 2050, 2), ["id"], [(2024,)]
        )
    run_duckdb_query(txn.read(COUNTS).groupBy("n").count(), [(1, 1950), (2, 100)])
    assert moved[0] < 250


def test_streamed_best_sellers_are_exact_with_salting_and_hash_collisions(
    spark, store, sources, awkward_dir, tmp_path, many_keys, monkeypatch
):
    monkeypatch.setattr(packed, "_BITS_PER_HASH", 1)
    monkeypatch.setattr(view, "ROWS_PER_LANE", 1)
    input_dir = str(tmp_path / "inbox")
    for batch in (TABLES[LINES][::2], TABLES[LINES][1::2]):
        table(spark, LINES, batch).coalesce(1).write.mode("append").parquet(input_dir)
        stream_df = read_parquet_stream(spark, input_dir, LINES)
        lines.stream_best_sellers(stream_df, sources, store).awaitTermination()
    result_df = store.snapshot().read(view.BEST_SELLERS).drop("anio", "mes")
    assert_matches_sql(
        result_df, awkward_dir, f"WITH {SALES_CTES} FROM {best_sellers_sql('sales')}"
    )


@pytest.fixture
def reload(spark, store, sources, monkeypatch):
    """Provide a function that loads 100 orders, then reloads with six orders differing.

    It returns the order IDs compared by the merge and the audit rows not marked unchanged.
    """

    def make_sources(days, quantities):
        order_rows = [
            (n, 1, None, datetime(2024, 1, days.get(n, 1))) for n in range(101)
        ]
        line_rows = [
            (n, n, 1, quantity, Decimal(1)) for n, quantity in quantities.items()
        ]
        return sources.replacing(
            orders=table(spark, ORDERS, order_rows),
            lines=table(spark, LINES, line_rows),
        )

    def run_reload(policy):
        quantities = dict.fromkeys(range(100), 1) | {2: None, 3: 0}
        compared_ids = set()
        load_warehouse(store, make_sources({}, quantities))

        def spy_merge_into(txn, table_def, source, among, **kwargs):
            for df in (source, txn.read(table_def) if among is None else among):
                compared_ids.update(row.pedidoid for row in df.collect())
            return upsert.merge_into(txn, table_def, source, among=among, **kwargs)

        monkeypatch.setattr(facts, "merge_into", spy_merge_into)
        del quantities[5]
        updated_sources = make_sources(
            {4: 2}, quantities | {1: 7, 2: 0, 3: None, 100: 1}
        )
        audit_df = load_warehouse(store, updated_sources, policy).audit.facts
        assert audit_df.filter("outcome = 'unchanged'").count() == 95
        changed_df = audit_df.filter("outcome <> 'unchanged'")
        return compared_ids, changed_df.select("pedidoid", "cantidadvendida", "outcome")

    return run_reload


EXPECTED_CHANGES = [
    (1, 7, "updated"),
    (2, 0, "updated"),
    (3, None, "updated"),
    (100, 1, "inserted"),
]


def test_accumulate_reload_compares_only_changed_orders(reload):
    compared_ids, audit_df = reload(facts.Rule.ACCUMULATE)
    assert compared_ids == {1, 2, 3, 4, 5, 100}
    run_duckdb_query(
        audit_df,
        [*EXPECTED_CHANGES, (4, 1, "kept"), (4, 1, "inserted"), (5, 1, "kept")],
    )


def test_orphan_check_does_not_shuffle_facts(store, sources, scattered):
    assert not get_shuffle_keys(
        check_fact_health(load_warehouse(store, sources).star)
    ) - {"_member"}


def test_large_merge_avoids_full_shuffle(spark, store, many_keys, moved):
    with store.edit() as txn:
        txn.replace(COUNTS, make_counts_df(spark, 0, 2000, 1))
        upsert.merge_into(txn, COUNTS, make_counts_df(spark, 1950, 2050, 2), ["id"])
    run_duckdb_query(txn.read(COUNTS).groupBy("n").count(), [(1, 1950), (2, 100)])
    assert moved == [100]


def test_changes_and_audit_outcomes_are_applied_without_shuffle(
    spark, store, sources, awkward_dir, many_keys
):
    updated_sources = sources.after(read_table(spark, awkward_dir, CHANGES))
    assert not get_shuffle_keys(updated_sources.lines)
    load_warehouse(store, sources)
    assert not get_shuffle_keys(load_warehouse(store, updated_sources).audit.facts)


def test_restate_reload_compares_only_changed_orders(reload):
    compared_ids, audit_df = reload(facts.Rule.RESTATE)
    assert compared_ids == {1, 2, 3, 4, 5, 100}
    run_duckdb_query(audit_df, [*EXPECTED_CHANGES, (4, 1, "updated"), (5, 1, "kept")])


def test_mirror_reload_compares_only_changed_orders(reload):
    compared_ids, audit_df = reload(facts.Rule.MIRROR)
    assert compared_ids == {1, 2, 3, 4, 5, 100}
    run_duckdb_query(audit_df, [*EXPECTED_CHANGES, (4, 1, "inserted")])


def test_best_sellers_aggregates_by_key_and_is_exact_with_salting(
    store, sources, awkward_dir, many_keys, monkeypatch
):
    monkeypatch.setattr(view, "ROWS_PER_LANE", 1)
    result_df = view.best_sellers(load_warehouse(store, sources).star)
    assert "producto" not in get_shuffle_keys(result_df)
    result_df = result_df.withColumn("categoria", upper("categoria")).drop(
        "anio", "mes"
    )
    assert_matches_sql(
        result_df, awkward_dir, f"WITH {SALES_CTES} FROM {best_sellers_sql('sales')}"
    )


def test_salting_spreads_skewed_group_across_partitions(spark, scattered, monkeypatch):
    monkeypatch.setattr(view, "ROWS_PER_LANE", 100)
    sales_df = spark.range(10_000).selectExpr("id", "1 AS day")
    salted_df = view.repartition_with_salt(
        sales_df, ["day"], "id", sales_df.select("day")
    )
    assert (
        max(row[1] for row in salted_df.groupBy(spark_partition_id()).count().collect())
        < 5000
    )


def test_open_warehouse_applies_partition_size_settings(spark, store, sources):
    load_warehouse(store, sources)
    new_spark = spark.newSession()
    open_warehouse(new_spark, store.root)
    assert {
        name: new_spark.conf.get(name) for name in session.PARTITION_SIZE_SETTINGS
    } == session.PARTITION_SIZE_SETTINGS


def test_large_key_set_filters_without_shuffle(spark, many_keys):
    filtered_df = KeySet(spark.range(0, 9000, 3), "id").pick(spark.range(10_000), "id")
    run_duckdb_query(filtered_df, [(n,) for n in range(0, 9000, 3)])
    assert not get_shuffle_keys(filtered_df)


def test_derive_facts_does_not_shuffle_by_product_or_customer(
    store, sources, many_keys
):
    with store.edit() as txn:
        load_dimensions(txn, sources)
    shuffle_keys = get_shuffle_keys(facts.derive_facts(sources, txn))
    assert "pedidoid" in shuffle_keys and not shuffle_keys & {"productoid", "clienteid"}


def test_small_baskets_are_paired_without_ranking(spark, monkeypatch):
    monkeypatch.setattr(baskets, "running_totals", None)
    lines_df = spark.range(30).selectExpr("id div 3 AS ordenid", "id % 3 AS productoid")
    expected = [(0, 1, 1, 10, 1.0), (1, 1, 0, 10, 1.0), (2, 1, 0, 10, 1.0)]
    run_duckdb_query(baskets.find_top_copurchases(lines_df, count=1), expected)


@pytest.mark.parametrize(("listed", "min_shared"), [(3, 1), (100, 2)])
def test_copurchases_are_exact_for_small_and_large_baskets(
    spark, monkeypatch, listed, min_shared
):
    monkeypatch.setattr(baskets, "_LISTED_PRODUCTS", listed)
    rng = random.Random(11)
    orders = [rng.sample(range(-20, 60), rng.randint(1, 6)) for _ in range(150)]
    orders += [range(120), range(30, 150), rng.sample(range(150), 70), range(10, 300)]
    product_counts = Counter(product for order in orders for product in order)
    pair_counts = Counter(pair for order in orders for pair in permutations(order, 2))
    expected = []
    for product in product_counts:
        ranked = sorted(
            (-n, b)
            for b in product_counts
            if (n := pair_counts[product, b]) >= min_shared
        )
        expected += [
            (product, rank, b, -n) for rank, (n, b) in enumerate(ranked[:5], 1)
        ]
    lines_df = table(
        spark, LINES, [(0, n, p) for n, order in enumerate(orders) for p in order]
    )
    run_duckdb_query(
        baskets.find_top_copurchases(lines_df, 5, min_shared).drop("lift"), expected
    )


def test_batch_deduplication_shuffles_full_rows_only_for_duplicates(
    spark, many_keys, monkeypatch
):
    batch_df = table(
        spark, LINES, [(n, 1, 1) for n in (*range(100), 3, 50, 50, None, None)]
    )
    row_counts = []
    drop_duplicates = type(batch_df).dropDuplicates

    def spy_drop_duplicates(df, subset):
        row_counts.append(df.count())
        return drop_duplicates(df, subset)

    monkeypatch.setattr(type(batch_df), "dropDuplicates", spy_drop_duplicates)
    deduplicated_df = lines._deduplicate_batch(
        batch_df, spark.range(10).toDF(LINES.key)
    )
    run_duckdb_query(
        deduplicated_df.select(LINES.key), [(n,) for n in (*range(10, 100), None)]
    )
    assert row_counts == [7]


def test_partition_size_stays_bounded_as_input_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 16 << 10)

    def get_max_partition_rows(num_rows):
        input_dir = str(tmp_path / str(num_rows))
        new_spark = spark.newSession()
        new_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
        new_spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
        )
        lines_df = LINES.conform(spark.range(num_rows, numPartitions=1).toDF(LINES.key))
        lines_df.write.parquet(f"{input_dir}/{LINES.name}.parquet")
        grouped_df = read_table(new_spark, input_dir, LINES).groupBy(LINES.key).count()
        return max(
            row[1] for row in grouped_df.groupBy(spark_partition_id()).count().collect()
        )

    assert get_max_partition_rows(200_000) < 1.5 * get_max_partition_rows(50_000)


def test_shuffle_tuning_preserves_explicit_session_settings(spark):
    new_spark = spark.newSession()
    overrides = dict.fromkeys(session.PARTITION_SIZE_SETTINGS, "1g") | {
        session.INITIAL_PARTITIONS: "3"
    }
    with settings(new_spark, overrides):
        session.tune_shuffle_partitions(new_spark, 1 << 40)
        assert {name: new_spark.conf.get(name) for name in overrides} == overrides


def test_affected_orders_are_found_without_shuffling_lines_or_orders(
    spark, sources, awkward_dir, many_keys, monkeypatch
):
    shuffle_keys, stage = [], impact.stage

    def spy_stage(df):
        shuffle_keys.append(get_shuffle_keys(df))
        return stage(df)

    monkeypatch.setattr(impact, "stage", spy_stage)
    impact.find_affected_orders(sources, read_table(spark, awkward_dir, CHANGES))
    assert shuffle_keys[-1] == {ORDERS.key}


def test_best_sellers_shuffles_by_day_once_and_writes_without_shuffle(
    store, sources, many_keys
):
    result_df = view.best_sellers(load_warehouse(store, sources).star)
    assert (
        len(re.findall(r"hashpartitioning\(.*fecha#", get_final_plan(result_df))) == 1
    )

    month_df = store.spark.range(30, numPartitions=3).selectExpr(
        "2024 AS anio", "1 AS mes", f"id AS {view.TOTAL_SOLD}"
    )
    stored_df = view.materialize_view(store, month_df)
    assert len(stored_df.inputFiles()) == 3
    run_duckdb_query(
        store.snapshot().read(view.BEST_SELLERS).select(view.TOTAL_SOLD), zip(range(30))
    )


def test_sequential_line_keys_compress_to_under_one_byte_per_row(spark, store):
    with store.edit() as txn:
        txn.replace(LINES, spark.range(100_000, numPartitions=1).toDF(LINES.key))
    assert get_total_bytes(spark, *txn.folders(LINES)) < 100_000


def test_skewed_join_key_is_split_across_partitions(spark):
    new_spark = spark.newSession()
    session.tune_shuffle_partitions(new_spark, 0)
    skewed_df = new_spark.range(4_000_000, numPartitions=8).selectExpr(
        "id div 4000000 id", "xxhash64(id) x"
    )
    joined_df = skewed_df.join(new_spark.range(100).hint("merge"), "id")
    partition_stats = (
        joined_df.groupBy(spark_partition_id()).agg(count("*"), F.max("x")).collect()
    )
    assert sum(row[1] for row in partition_stats) == 4_000_000
    assert max(row[1] for row in partition_stats) <= 2_000_000


@pytest.mark.parametrize("orphans", [0, 300])
def test_foreign_key_violations_are_counted_by_joining_distinct_keys(
    spark, monkeypatch, orphans
):
    row_counts = []
    check_foreign_key = constraints.check_foreign_key

    def spy_check_foreign_key(child_df, *args):
        row_counts.append(child_df.count())
        return check_foreign_key(child_df, *args)

    monkeypatch.setattr(constraints, "check_foreign_key", spy_check_foreign_key)
    line_rows = [
        (n, 1, product)
        for n, product in enumerate([1] * 500 + [2] * orphans + [None] * 9)
    ]
    tables = {
        LINES: table(spark, LINES, line_rows),
        PRODUCTS: table(spark, PRODUCTS, [(1,)]),
    }
    summary_df = constraints.summarize_constraints(tables).filter(
        "rule_name = 'foreign_key'"
    )
    run_duckdb_query(summary_df.select("violations"), [(orphans,)])
    assert max(row_counts) <= 3


def test_rewrite_month_joins_only_lines_in_that_month(
    spark, store, sources, monkeypatch
):
    row_counts = []

    def spy_derive_facts(month_sources, dimensions):
        row_counts.append(month_sources.lines.count())
        return facts.derive_facts(month_sources, dimensions)

    monkeypatch.setattr(load, "derive_facts", spy_derive_facts)
    orders_df = table(
        spark, ORDERS, [(n, 1, None, datetime(2024, n % 12 + 1, 1)) for n in range(36)]
    )
    lines_df = table(spark, LINES, [(n, n // 2, 1, 1) for n in range(72)])
    star = load.rewrite_month(
        store, sources.replacing(orders=orders_df, lines=lines_df), 2024, 3
    )
    run_duckdb_query(
        star.facts.select("pedidoid", "cantidadvendida"), [(2, 2), (14, 2), (26, 2)]
    )
    assert row_counts == [6]


def test_province_summary_does_not_shuffle_by_customer(
    spark, store, sources, many_keys
):
    orders_df = table(
        spark, ORDERS, [(n, n % 4, None, datetime(2024, 1, 1)) for n in range(40)]
    )
    lines_df = table(spark, LINES, [(n, n, 1, 1, Decimal(1)) for n in range(40)])
    load_warehouse(store, sources.replacing(orders=orders_df, lines=lines_df))
    with store.edit() as txn:
        txn.replace(ORDERS, orders_df)
        for level in LEVELS:
            txn.replace(level, level.empty(spark))
    summary_df = holdings.summarize_provinces(txn, spark.range(1).toDF("clienteid"))
    assert "clienteid" not in get_shuffle_keys(summary_df)
    run_duckdb_query(summary_df.agg(F.sum("amount"), F.sum("given_amount")), [(40, 30)])


def test_reconcile_aggregates_lines_before_joining_orders(spark, scattered):
    lines_df = table(
        spark, LINES, [(n, [1, 2, None][n % 3], 1, 1, Decimal(1)) for n in range(300)]
    )
    orders_df = table(spark, ORDERS, [(1, 1, None, None, Decimal(50))])
    totals_df = reconcile(lines_df, orders_df, FACT_SALES.empty(spark))
    assert re.search(
        r"keys=\[pedidoid#\w+\], functions=\[partial_sum", get_final_plan(totals_df)
    )
    run_duckdb_query(totals_df.select("source_gross", "source_net"), [(300, 250)])


def test_stream_reaggregates_only_facts_that_span_batches(
    spark, store, sources, tmp_path, monkeypatch
):
    reaggregated_counts = []
    union_all = upsert.union_all

    def spy_union_all(aggregated_df, *args):
        reaggregated_counts.append(aggregated_df.count())
        return union_all(aggregated_df, *args)

    monkeypatch.setattr(upsert, "union_all", spy_union_all)
    orders_df = table(
        spark, ORDERS, [(n, 1, None, datetime(2024, 1, 1)) for n in range(20)]
    )
    input_dir = str(tmp_path / "inbox")
    for batch in (range(21), range(21, 40)):
        lines_df = table(spark, LINES, [(n, n // 2, 1, 1, Decimal(3)) for n in batch])
        lines_df.coalesce(1).write.mode("append").parquet(input_dir)
        stream_df = read_parquet_stream(spark, input_dir, LINES)
        lines.stream_facts(
            stream_df, sources.replacing(orders=orders_df), store
        ).awaitTermination()
    stored_df = (
        store.snapshot()
        .read(FACT_SALES)
        .select("pedidoid", "cantidadvendida", "montototal")
    )
    run_duckdb_query(stored_df, [(n, 2, 6) for n in range(20)])
    assert reaggregated_counts == [0, 1]


@pytest.mark.parametrize("few", [0, 1000])
def test_star_join_looks_up_city_without_shuffling_facts(
    spark, many_keys, monkeypatch, few
):
    monkeypatch.setattr(packed, "FEW_KEYS", few)
    location_key = "shiftleft(id % 3, 33) + id AS ubicacionid"
    star = replace(
        StarSchema(
            *(table_def.empty(spark) for table_def in (FACT_SALES, *STAR_TABLES[:-1]))
        ),
        facts=spark.range(210).selectExpr("id AS factid", location_key),
        location=spark.range(200).selectExpr(
            location_key, "nullif(id * 7, 0) AS ciudadid"
        ),
    )
    result_df = star_join(star, "factid", "ciudadid")
    run_duckdb_query(result_df, [(n, n * 7 or None) for n in range(200)])
    assert not get_shuffle_keys(result_df)


@pytest.mark.parametrize("few", [0, 1000])
def test_resolve_location_does_not_shuffle_orders(spark, many_keys, monkeypatch, few):
    monkeypatch.setattr(packed, "FEW_KEYS", few)
    # Customer 0 has a null city, 4's city was removed from the source table, 5's city is unknown,
    # and customer 6 does not exist.
    test_sources = Sources(
        customers=spark.range(6).selectExpr(
            "id AS clienteid", "nullif(id, 0) AS ciudadid"
        ),
        cities=spark.range(4).toDF("ciudadid"),
    )
    locations_df = spark.range(5).selectExpr("id AS ciudadid", "id + 10 AS ubicacionid")
    orders_df = spark.range(70).selectExpr("id % 7 AS clienteid")
    result_df = facts.resolve_location(orders_df, test_sources, locations_df)
    expected = [(n, n, n + 10) for n in (1, 2, 3)] + [
        (n, None, 0) for n in (0, 4, 5, 6)
    ]
    run_duckdb_query(result_df, expected * 10)
    assert not get_shuffle_keys(result_df) & {"clienteid", "_home"}


def test_load_bounds_rows_per_partition_regardless_of_input_bytes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 1000, raising=False)
    new_spark, row_counts = spark.newSession(), []
    new_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    new_spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    new_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def fake_merge_into(txn, table_def, df, **kwargs):
        row_counts.extend(
            row[1] for row in df.groupBy(spark_partition_id()).count().collect()
        )

    monkeypatch.setattr(facts, "merge_into", fake_merge_into)
    ids_df = new_spark.range(32_000, numPartitions=2).toDF(ORDERS.key)
    test_sources = Sources.open(new_spark, awkward_dir).replacing(
        lines=LINES.conform(ids_df.selectExpr("*", "1 productoid")),
        orders=ORDERS.conform(
            ids_df.selectExpr("*", "1 clienteid", "'2024-01-01' fechaorden")
        ),
    )
    with Store(new_spark, str(tmp_path / "store")).edit() as txn:
        load_dimensions(txn, test_sources)
        facts.load_fact_sales(txn, test_sources)
    assert sum(row_counts) == 32_000 and max(row_counts) < 1500


def test_apply_changes_does_not_shuffle_unchanged_rows(spark, many_keys):
    orders_df = ORDERS.conform(
        spark.range(100).selectExpr("id AS ordenid", "0 AS clienteid")
    )
    changes_df = spark.range(1, 21).selectExpr(
        "id AS cambioid",
        f"'{ORDERS.name}' AS tabla",
        "95 + id % 10 AS ordenid",
        "id AS clienteid",
    )
    updated_df = apply_changes(orders_df, CHANGES.conform(changes_df), ORDERS).select(
        "ordenid", "clienteid"
    )
    run_duckdb_query(
        updated_df,
        [(n, 0) for n in range(95)] + [(95 + n % 10, n) for n in range(11, 21)],
    )
    assert not get_shuffle_keys(updated_df)


def test_facts_are_aggregated_by_location_before_canton_join(
    spark, awkward_dir, scattered
):
    plan = get_final_plan(sales_by_canton(spark, awkward_dir))
    assert re.search(r"keys=\[ubicacionid#\w+\], functions=\[partial_sum", plan)
