import random
from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, desc, spark_partition_id

from salesatlas.operators import keys, merge, numbering, ranking, rows
from salesatlas.operators.runs import group_daily_runs
from salesatlas.session import create_local_df
from tests.support.frames import run_duckdb_query, collect_rows

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.mark.parametrize("size", [0, 1, 3, 1000])
def test_row_numbers_are_consecutive_and_sorted(spark, size):
    values = random.Random(size).sample(range(10**6), size)
    df = create_local_df(spark, zip(values), "value bigint").repartition(5)
    numbered_df = numbering.number_rows(df, [desc("value")], "n", start=11)
    assert collect_rows(numbered_df, "n", "value") == list(
        enumerate(sorted(values, reverse=True), 11)
    )


def test_running_totals_accumulate_across_partitions(spark):
    amounts = [Decimal(n * 37 % 101 - 50) / 4 for n in range(500)]
    df = create_local_df(
        spark, enumerate(amounts), "id int, amount decimal(38,6)"
    ).repartition(3)
    totals_df = numbering.running_totals(df, ["id"], {"total": col("amount")})
    run_duckdb_query(totals_df.select("id", "total"), enumerate(accumulate(amounts)))


def test_skewed_parent_rows_are_numbered_consecutively_across_partitions(spark):
    parents = ["a"] * 3 + ["hot"] * 900 + ["y"] * 96 + ["z"]
    df = create_local_df(
        spark, enumerate(parents), "place int, parent string"
    ).repartition(3)
    numbered_df = numbering.number_within_parent(df, ["parent"], ["place"], "ordinal")
    expected = [
        (n, parent, n - parents.index(parent) + 1) for n, parent in enumerate(parents)
    ]
    run_duckdb_query(numbered_df, expected)
    hot_key_df = numbered_df.filter("parent = 'hot'").select(
        spark_partition_id(), "ordinal"
    )
    assert len({partition_id for partition_id, _ in collect_rows(hot_key_df)}) > 1


def test_generated_keys_start_after_max_existing_key(spark):
    df = create_local_df(
        spark, [(None, "b"), (7, "z"), (None, "a"), (2, "y")], "id long, n string"
    )
    run_duckdb_query(
        keys.assign_consecutive_keys(df, "id", ["n"]),
        [(2, "y"), (7, "z"), (8, "a"), (9, "b")],
    )
    run_duckdb_query(
        keys.assign_consecutive_keys(df.filter("id IS NULL"), "id", ["n"]),
        [(1, "a"), (2, "b")],
    )


def test_filled_keys_are_unique_across_partitions(spark):
    df = spark.range(100, numPartitions=4).selectExpr("if(id < 5, id, NULL) AS k")
    filled_keys = sorted(
        key for (key,) in collect_rows(keys.fill_null_keys(df, "k", above=50))
    )
    assert filled_keys[:5] == [0, 1, 2, 3, 4]
    assert filled_keys[5] > 50 and len(set(filled_keys)) == 100


def test_dedup_keeps_first_or_last_row_per_key(spark):
    data = [("a", 2, "x"), ("a", 1, None), (None, 5, "y"), (None, 9, "z")]
    df = create_local_df(spark, data, "k string, place int, v string")
    first_df = rows.dedup_first(df, ["k"], ["place"], copies=count("*"))
    run_duckdb_query(first_df, [("a", 1, None, 2), (None, 5, "y", 2)])
    run_duckdb_query(
        rows.dedup_last(df, ["k"], ["place"]), [("a", 2, "x"), (None, 9, "z")]
    )


def test_column_is_added_only_if_absent(spark):
    df = create_local_df(spark, [(1,)], "ID bigint")
    assert collect_rows(rows.add_column_if_absent(df, "id", "bigint")) == [(1,)]
    assert collect_rows(rows.add_column_if_absent(df, "city", "bigint")) == [(1, None)]


def test_incomplete_rows_are_dropped(spark):
    df = create_local_df(
        spark, [("a", "b"), ("", "b"), ("a", None)], "x string, y string"
    )
    run_duckdb_query(rows.drop_incomplete(df, ["x", "y"]), [("a", "b")])


def test_upsert_overwrites_with_nulls_and_preserves_target_only_data(spark):
    target_rows = [
        (1, "a", "note"),
        (2, "b", "note"),
        (3, None, "note"),
        (4, "d", "note"),
    ]
    target = create_local_df(spark, target_rows, "id int, value string, extra string")
    source = create_local_df(
        spark, [(1, None), (2, "b"), (3, None), (5, "e")], "id int, value string"
    )
    merged_df = merge.merge_upsert(target, source, ["id"])
    run_duckdb_query(
        merged_df.select("id", "value", "extra", "outcome", "previous.value"),
        [
            (1, None, "note", "updated", "a"),
            (2, "b", "note", "unchanged", "b"),
            (3, None, "note", "unchanged", None),
            (4, "d", "note", "kept", "d"),
            (5, "e", None, "inserted", None),
        ],
    )


def test_upsert_matches_null_keys_only_when_enabled(spark):
    df = create_local_df(spark, [(None, "a")], "id int, value string")
    default_df = merge.merge_upsert(df, df, ["id"])
    null_safe_df = merge.merge_upsert(df, df, ["id"], nulls_match=True)
    run_duckdb_query(default_df.select("outcome"), [("kept",), ("inserted",)])
    run_duckdb_query(null_safe_df.select("outcome"), [("unchanged",)])


def test_upsert_rejects_duplicate_source_keys(spark):
    source = create_local_df(spark, [(1, "a"), (1, "b")], "id int, value string")
    with pytest.raises(PySparkException, match='repeats the key {"id":1}'):
        merge.merge_upsert(source.limit(0), source, ["id"]).collect()


def test_rankings_sort_null_totals_and_names_last(spark):
    data = [
        ("g", None, 5),
        ("g", "b", 5),
        ("g", "a", None),
        ("g", "c", -1),
        ("h", "z", None),
    ]
    df = create_local_df(spark, data, "grp string, name string, total int")
    order_by = ranking.ranking_order("total", "name")
    run_duckdb_query(
        ranking.top_one_per_group(df, ["grp"], order_by),
        [("g", "b", 5), ("h", "z", None)],
    )
    top_df = ranking.top_rows(df, order_by, 3)
    run_duckdb_query(top_df.select("rank_no", "name"), [(1, "b"), (2, None), (3, "c")])
    assert collect_rows(ranking.preview(df, 1, order_by), "name") == [("b",)]


def test_default_row_is_returned_only_for_empty_input(spark):
    df = create_local_df(spark, [("loss", -3)], "name string, total bigint")
    order_by = ranking.ranking_order("total", "name")
    default = {"name": "none", "total": 0}
    run_duckdb_query(ranking.top_one_or_default(df, order_by, default), [("loss", -3)])
    run_duckdb_query(
        ranking.top_one_or_default(df.limit(0), order_by, default), [("none", 0)]
    )


@pytest.mark.parametrize(
    ("consecutive", "expected"),
    [
        (True, [(None, 2), ("a", 1), ("a", 1), (None, 1)]),
        (False, [(None, 2), ("a", 2), (None, 1)]),
    ],
)
def test_groups_runs_of_equal_values(spark, consecutive, expected):
    values = {1: None, 2: None, 3: "a", 5: "a", 6: None}
    data = [("g", date(2024, 1, day), value) for day, value in values.items()]
    df = create_local_df(spark, data, "grp string, day date, value string")
    runs = group_daily_runs(
        df, ["grp"], "day", "value", consecutive=consecutive
    ).count()
    run_duckdb_query(runs.select("value", "count"), expected)
