"""Test that packed filters and lookups match regular joins without shuffling the input rows."""

import pytest

from salesatlas.operators import packed
from salesatlas.operators.packed import HashFilter, KeyFilter, PackedLookup
from salesatlas.session import create_local_df
from tests.support.frames import run_duckdb_query, get_final_plan, collect_rows

MEMBERS = [-(2**63), -1025, -64, -1, 0, 63, 64, 1023, 1024, 2**40, 2**63 - 1]
NON_MEMBERS = [None, 1 - 2**63, -1024, -2, 1, 31, 62, 65, 1025, 5000, 2**63 - 2]


def keys(spark, values):
    return create_local_df(spark, [(value,) for value in values], "id bigint")


@pytest.mark.parametrize("size", ["few", "many", "too many", "unknown"])
def test_key_filter_is_exact(spark, monkeypatch, scattered, size):
    if size != "few":
        monkeypatch.setattr(packed, "FEW_KEYS", 0)
    if size == "too many":
        monkeypatch.setattr(packed, "MAX_BYTES", 0)
    members = [*MEMBERS, 0, None]
    df = keys(spark, MEMBERS * 2 + NON_MEMBERS)
    key_filter = KeyFilter(
        keys(spark, members), None if size == "unknown" else len(members)
    )
    run_duckdb_query(key_filter.keep(df, "id"), [(key,) for key in MEMBERS * 2])
    run_duckdb_query(key_filter.drop(df, "id"), [(key,) for key in NON_MEMBERS])
    run_duckdb_query(
        key_filter.mark(df, "id", "x"),
        [(key, key in MEMBERS) for (key,) in collect_rows(df)],
    )
    has_shuffle = "hashpartitioning" in get_final_plan(key_filter.keep(df, "id"))
    assert key_filter.in_place == (size in ("few", "many")) != has_shuffle


@pytest.mark.parametrize("few", [0, 1000])
def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark, few):
    df = spark.range(5000).selectExpr("id", "nullif(string(id), '7') AS name")
    hash_filter = HashFilter(df.filter("id < 500"), ["name"], 500, few)
    kept_ids, dropped_ids = (
        collect_rows(fn(df), "id") for fn in (hash_filter.keep, hash_filter.drop)
    )
    assert sorted(kept_ids + dropped_ids) == [(n,) for n in range(5000)]
    assert min(dropped_ids) >= (500,) and len(kept_ids) < 800


@pytest.mark.parametrize("value", [-(2**15), 2**15, 2**31, -(2**63)])
def test_packed_lookup_matches_regular_join(spark, monkeypatch, value):
    monkeypatch.setattr(packed, "FEW_KEYS", 0)
    lookup_df = create_local_df(
        spark, zip(MEMBERS, [value, None, *range(9)]), "id bigint, value bigint"
    )
    lookup = PackedLookup(lookup_df, "id")
    df = keys(spark, MEMBERS * 2 + NON_MEMBERS)
    assert lookup.in_place
    for how in ("inner", "left"):
        run_duckdb_query(
            lookup.join(df, how), collect_rows(df.join(lookup_df, "id", how))
        )


def test_packed_lookup_returns_all_matches_for_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(packed, "FEW_KEYS", 0)
    pairs = [(1, 5), (1, 5), (1, 6), (2, 7)]
    lookup = PackedLookup(
        create_local_df(spark, pairs, "id bigint, value bigint"), "id"
    )
    run_duckdb_query(lookup.join(keys(spark, [1, 2, 3])), pairs)
