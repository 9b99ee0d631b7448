"""Filter a large table by a small set of keys without a full table scan."""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from salesatlas.operators.joins import skew_safe_semi_join
from salesatlas.operators.packed import KeyFilter

# Keys are aggregated into buckets, which are collected to the driver and merged into ranges.
_BUCKETS = 4096
_RANGES = 48


class KeySet:
    """A set of bigint keys from a staged DataFrame, with a few ranges that cover them all.

    Unlike a join, range predicates are pushed down to the Parquet reader, which skips the gaps.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._keys = rows.select(key).dropna()
        self._count, *bounds = self._keys.agg(
            count("*"), F.min(key), F.max(key)
        ).first()
        self.ranges = _covering_ranges(self._keys, key, *bounds) if self._count else []

    def may_hold(self, key: str) -> Column:
        """Return a predicate that is true when column `key` falls in one of the ranges."""
        predicates = (
            f"{key} >= {low} AND {key} <= {high}" for low, high in self.ranges
        )
        return expr(" OR ".join(predicates) or "false")

    def pick(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose `key` is in the set."""
        candidates = rows.filter(self.may_hold(key))
        if self._filter.in_place:
            return self._filter.keep(candidates, key)
        return skew_safe_semi_join(candidates, self._keys.toDF(key), key)

    @cached_property
    def _filter(self) -> KeyFilter:
        return KeyFilter(self._keys, self._count)


def _covering_ranges(
    keys: DataFrame, key: str, min_key: int, max_key: int
) -> list[tuple[int, int]]:
    """Return inclusive ranges that cover all keys and exclude the widest gaps between them."""
    bucket = expr(f"{key} div {(max_key - min_key) // _BUCKETS + 1}")
    bucket_ranges = sorted(
        row[1:] for row in keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    gaps = [(prev[1], curr[0]) for prev, curr in pairwise(bucket_ranges)]
    widest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _RANGES - 1])
    bounds = [min_key, *(bound for gap in widest_gaps for bound in gap), max_key]
    return list(zip(bounds[::2], bounds[1::2]))
