"""Query plan regression tests for large and skewed tables."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from salesatlas.operators.joins import skew_safe_join, skew_safe_semi_join
from salesatlas.operators.key_sets import KeySet
from salesatlas.reports import queries
from salesatlas.schema import LINES, ORDERS, PRODUCTS, STAR_TABLES
from salesatlas.sources.tables import Sources
from salesatlas.warehouse.control import SALES_PROCESS, set_last_run
from salesatlas.warehouse.dimensions import load_dimensions
from salesatlas.warehouse.facts import derive_facts
from salesatlas.warehouse.load import load_incremental
from tests.support.frames import (
    run_duckdb_query,
    get_final_plan,
    settings,
    corrupt_parquet_data,
)

# Lower the AQE thresholds so that a partition of a few thousand rows is split as skewed.
SMALL_DATA_SKEW_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with `key` = 0 in a third of the rows and `other_key` = 0 in another."""
    with settings(spark, SMALL_DATA_SKEW_CONF):
        yield spark.range(90_000, numPartitions=8).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key", "if(id % 3 = 1, 0, id) AS other_key"
        )


def largest_partition_ratio(df):
    tasks_df = df.select(
        spark_partition_id().alias("task"), F.hash("*").alias("content")
    )
    sizes = [
        row[1]
        for row in tasks_df.groupBy("task").agg(count("*"), F.max("content")).collect()
    ]
    return max(sizes) / sum(sizes)


def get_input_tables(df):
    return {Path(path.partition("/write=")[0]).name for path in df.inputFiles()}


def test_skew_safe_join_splits_hot_key_against_aggregated_side(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_partition_ratio(skewed.join(counts_df, "key")) > 0.33
    assert largest_partition_ratio(skew_safe_join(skewed, counts_df, "key")) < 0.1
    assert largest_partition_ratio(skew_safe_semi_join(skewed, skewed, "key")) < 0.1


def test_derive_facts_handles_order_product_and_customer_skew(
    spark, store, awkward_dir, skewed
):
    lines_df = skewed.selectExpr("id cantidad", "key ordenid", "other_key productoid")
    orders_df = skewed.selectExpr(
        "id ordenid", "key clienteid", "'2024-01-01' fechaorden"
    )
    sources = Sources.open(spark, awkward_dir).replacing(
        lines=LINES.conform(lines_df),
        orders=ORDERS.conform(orders_df),
        products=PRODUCTS.conform(skewed.selectExpr("id productoid")),
    )
    with store.edit() as draft:
        load_dimensions(draft, sources)
    facts_df = derive_facts(sources, draft)
    assert largest_partition_ratio(facts_df) < 0.1
    plan = get_final_plan(facts_df.agg(F.sum("cantidadvendida")))
    skew_join_keys = set(re.findall(r"SortMergeJoin\(skew=true\) \[(\w+)#", plan))
    assert {"pedidoid", "productoid", "clienteid"} <= skew_join_keys


def test_best_sellers_prunes_price_columns_and_limits_groups_before_shuffle(
    spark, awkward_dir
):
    view_df = queries.best_sellers(spark, awkward_dir)
    plan = get_final_plan(view_df)
    assert "preciounit" not in plan and "descuento" not in plan
    assert {table_def.name for table_def in STAR_TABLES} == get_input_tables(view_df)
    assert "row_number(), 1, Partial" in plan
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_single_day_query_prunes_fact_partitions_to_one_month(spark, awkward_dir):
    query_params = (date(2024, 9, 6), "papelería", "puerto almirén")
    result_df = queries.best_seller_on_day(spark, awkward_dir, [query_params])
    assert get_input_tables(result_df) == {table_def.name for table_def in STAR_TABLES}
    plan = get_final_plan(result_df)
    assert re.search(r"PartitionFilters: \[[^]]*anio#\d+ = 2024[^]]*mes#\d+ = 9", plan)


def test_month_ranking_reads_legacy_star_schema(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(queries.products, "month_ranking", lambda sales, month: sales)
    input_tables = get_input_tables(queries.month_ranking(spark, awkward_dir))
    assert input_tables == {"fact_ventas", "dim_tiempo", "dim_producto"}


def test_key_set_limits_range_count_and_excludes_largest_gaps(spark):
    id_expr = f"CASE id WHEN 0 THEN {-(2**63)} WHEN 1 THEN {2**63 - 1} WHEN 2 THEN NULL ELSE id END"
    assert KeySet(spark.range(100).selectExpr(f"{id_expr} AS id"), "id").ranges == [
        (-(2**63), -(2**63)),
        (3, 99),
        (2**63 - 1, 2**63 - 1),
    ]
    squares = KeySet(spark.range(300).selectExpr("id * id AS id"), "id")
    assert len(squares.ranges) < 50
    run_duckdb_query(
        squares.pick(spark.range(100_000), "id"), [(n * n,) for n in range(300)]
    )
    assert KeySet(spark.range(0), "id").pick(spark.range(5), "id").isEmpty()


def test_incremental_load_skips_old_line_files_despite_redated_order(
    spark, store, awkward_dir, tmp_path
):
    date_expr = "if(id = 150 OR id >= 990, '2025-01-02', '2024-01-01')"
    orders_df = spark.range(1000).selectExpr(
        "id ordenid", "1 clienteid", f"{date_expr} fechaorden"
    )
    lines_df = spark.range(3000, numPartitions=10).selectExpr(
        "id detalleid", "id div 3 ordenid", "1 productoid", "1 cantidad"
    )
    LINES.conform(lines_df).write.parquet(str(tmp_path / "lines"))
    # Corrupt the files that the load should skip, leaving only their footers readable.
    for index, path in enumerate(sorted((tmp_path / "lines").glob("part-*"))):
        if index not in (1, 9):
            corrupt_parquet_data(path)

    sources = Sources.open(spark, awkward_dir).replacing(
        orders=ORDERS.conform(orders_df),
        lines=spark.read.parquet(str(tmp_path / "lines")),
    )
    with store.edit() as draft:
        set_last_run(draft, SALES_PROCESS, datetime(2025, 1, 1))
    facts_df = load_incremental(store, sources).star.facts
    expected = [(order_id, 3) for order_id in (150, *range(990, 1000))]
    run_duckdb_query(facts_df.select("pedidoid", "cantidadvendida"), expected)
