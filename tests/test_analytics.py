import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations, permutations

import pytest

from salesatlas.analytics import baskets, queries, sketches, sql
from salesatlas.session import create_local_df
from salesatlas.warehouse.sql import SALES_CTES
from tests.support.frames import (
    assert_matches_sql,
    run_duckdb_query,
    collect_rows,
    sql_rows,
)

REFERENCE_SQL = {
    queries.sales_within_radius: sql.SALES_WITHIN_25_KM,
    queries.market_areas: sql.MARKET_AREAS,
    queries.nearest_city_for_places: sql.NEAREST_CITIES,
    queries.customer_duplicate_groups: sql.DUPLICATE_GROUPS,
    queries.products_bought_together: sql.TOP_COPURCHASES,
    queries.frequent_baskets: sql.FREQUENT_ITEMSETS,
}


def make_order_lines(spark, orders):
    rows = [
        (order, product)
        for order, products in enumerate(orders)
        for product in products
    ]
    return create_local_df(spark, rows + rows[::7], "ordenid bigint, productoid bigint")


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(data_dir, query, result):
    assert_matches_sql(result, data_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize(("count", "min_shared"), [(5, 2), (1, 1), (3, 3)])
def test_top_copurchases_are_exact_for_small_and_large_baskets(
    spark, count, min_shared
):
    rng = random.Random(7)
    orders = [rng.sample(range(60), rng.randint(1, 5)) for _ in range(80)]
    orders += [range(120), range(30, 150), rng.sample(range(150), 70), range(10, 300)]
    item_counts = Counter(product for order in orders for product in order)
    pair_counts = Counter(pair for order in orders for pair in permutations(order, 2))
    expected = []
    for product in item_counts:
        ranked = sorted(
            (-n, b) for b in item_counts if (n := pair_counts[product, b]) >= min_shared
        )
        for rank, (neg_count, other) in enumerate(ranked[:count], 1):
            lift = (
                -neg_count * len(orders) / (item_counts[product] * item_counts[other])
            )
            expected.append((product, rank, other, -neg_count, lift))
    run_duckdb_query(
        baskets.find_top_copurchases(
            make_order_lines(spark, orders), count, min_shared
        ),
        expected,
    )


def test_full_catalog_orders_avoid_pair_explosion(spark):
    lines = spark.range(200_000).selectExpr(
        "id % 2 AS ordenid", "id DIV 2 AS productoid"
    )
    top_ranked = baskets.find_top_copurchases(lines).filter("rank_no = 1")
    counts = top_ranked.groupBy("companion_id", "shared_orders").count()
    run_duckdb_query(counts, [(0, 2, 99_999), (1, 2, 1)])


def test_finds_frequent_itemsets_of_every_size(spark, scattered):
    rng = random.Random(8)
    orders = [sorted(rng.sample(range(12), rng.randint(1, 5))) for _ in range(150)]
    orders += [range(3, 10)] * 8
    counts = Counter(
        s for order in orders for n in range(2, 8) for s in combinations(order, n)
    )
    expected = [
        (s, len(s), n, n / len(orders))
        for s, n in counts.items()
        if n * 20 >= len(orders)
    ]
    assert max(size for _, size, *_ in expected) == 7
    run_duckdb_query(
        baskets.find_frequent_itemsets(
            make_order_lines(spark, orders), 0.05, min_orders=2
        ),
        expected,
    )


def test_frequent_itemsets_handle_large_basket_of_frequent_items(spark, scattered):
    orders = [range(2000), *([product] for product in range(2000)), [5, 700, 1999]]
    expected = [
        (s, n, 2, 2 / len(orders)) for n in (2, 3) for s in combinations(orders[-1], n)
    ]
    run_duckdb_query(
        baskets.find_frequent_itemsets(
            make_order_lines(spark, orders), 0.0, min_orders=2
        ),
        expected,
    )


def test_approx_buyers_are_within_tolerance(spark, data_dir):
    reference_sql = f"""
        WITH {SALES_CTES}
        SELECT provincia, year(fecha) AS anio, month(fecha) AS mes, count(*),
               count(DISTINCT clienteid)
        FROM placed_orders GROUP BY provincia, ROLLUP (anio, mes)"""
    expected = {row[:4]: row[4] for row in sql_rows(data_dir, reference_sql)}
    actual = {
        row[:4]: row[4]
        for row in collect_rows(queries.approx_buyers_by_province(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.03, abs=1)


def test_approx_buyers_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    orders = spark.range(600_000).selectExpr(
        "'p' AS provincia",
        "make_date(2024, id DIV 300000 + 1, 1) AS fecha",
        "id % 400000 AS clienteid",
    )
    buyers = dict(
        collect_rows(
            sketches.approx_buyers(orders).filter("anio = 2024"), "mes", "buyers"
        )
    )
    assert buyers == pytest.approx({1: 300_000, 2: 300_000, None: 400_000}, rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    reference_sql = f"""
        WITH {SALES_CTES}
        SELECT year(fecha), month(fecha), list(total ORDER BY total)
        FROM (SELECT fecha, sum(net) AS total FROM sales GROUP BY ordenid, fecha)
        WHERE total IS NOT NULL GROUP BY ALL"""
    order_totals = {
        (year, month): values
        for year, month, values in sql_rows(data_dir, reference_sql)
    }
    actual = collect_rows(queries.approx_order_value_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(order_totals[key]) for key in order_totals
    }
    for year, month, count, *estimates in actual:
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            values, tolerance = order_totals[year, month], 0.002 * count + 1
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    counts = dict(
        sql_rows(
            data_dir, "SELECT productoid, count(*) FROM detalle_ordenes GROUP BY 1"
        )
    )
    total = sum(counts.values())
    actual = collect_rows(queries.approx_heavy_products(spark, data_dir))
    assert {p for p, n in counts.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for product, estimate, line_count in actual:
        assert counts[product] >= 0.004 * total and line_count == total
        assert abs(estimate - counts[product]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    product_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS productoid"
    lines = spark.range(500_000, numPartitions=5).selectExpr(product_expr)
    assert collect_rows(sketches.approx_heavy_products(lines)) == [
        (-1, pytest.approx(2500, abs=500), 500_000)
    ]
