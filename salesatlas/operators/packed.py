"""Filters and lookups on bigint keys that avoid shuffling the large side of the join.

A few million keys are too large to broadcast as rows. Sequential keys are dense, however, so they
can be packed into blocks that use one bit or one array slot per key. Key sets that are too large or
too sparse to pack fall back to a regular join, with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    greatest,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from salesatlas.operators.rows import with_column_once
from salesatlas.storage.scratch import observed, stage

# Up to this many keys, packing isn't worth the extra Spark jobs.
FEW_KEYS = 100_000

# Maximum total size of the packed blocks to broadcast.
MAX_BYTES = 64 << 20

# A bitmap block covers 1,024 keys in 16 words; a lookup block covers 64 keys.
_BITMAP_SHIFT, _BITMAP_WORDS = 10, 16
_LOOKUP_SHIFT, _LOOKUP_SLOTS = 6, 64
_SLOT_TYPES = {2: "smallint", 4: "int", 8: "bigint"}
_BITS_PER_HASH = 32


class KeyFilter:
    """Filters rows by key membership in a single-column DataFrame. Null keys never match.

    `count` is the number of keys or an upper bound; if omitted, Spark chooses the join strategy.
    `in_place` is true when filtering does not shuffle the input rows.
    """

    def __init__(
        self,
        keys: DataFrame,
        count: int | None = None,
        pack_threshold: int | None = None,
    ):
        self._members = keys.toDF("_member").dropna()
        self._packed = self.in_place = False
        if count is None:
            return
        if count <= (FEW_KEYS if pack_threshold is None else pack_threshold):
            self.in_place = True
            return
        block_id = shiftright("_member", _BITMAP_SHIFT)
        block_count = self._members.agg(approx_count_distinct(block_id)).first()[0]
        if block_count * _BITMAP_WORDS * 8 <= MAX_BYTES:
            self._members = stage(_build_bitmap(self._members), compact=True)
            self._packed = self.in_place = True

    def keep(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._join(rows, key, "left_semi")

    def drop(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        return self._join(rows, key, "left_anti")

    def mark(self, rows: DataFrame, key: Column | str, name: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is in the set."""
        joined = self._join(rows, key, "left")
        return joined.select(*rows.columns, col("_member").isNotNull().alias(name))

    def _join(self, rows: DataFrame, key: Column | str, how: str) -> DataFrame:
        key = col(key) if isinstance(key, str) else key
        members = self._members
        if self._packed:
            is_bit_set = col("_words")[_word(key)].bitwiseAND(_bit(key)) != 0
            join_condition = (
                shiftright(key, _BITMAP_SHIFT) == col("_member")
            ) & is_bit_set
        else:
            join_condition = key == col("_member")
            if how == "left" or not self.in_place:
                # As in `skew_safe_join`, AQE must still be able to split skewed keys in `rows`.
                members = with_column_once(
                    members.distinct(), "_member", col("_member")
                )
        return rows.join(
            broadcast(members) if self.in_place else members, join_condition, how
        )


class HashFilter:
    """Hash prefilter that separates possible matches from non-matches without a shuffle.

    There are no false negatives, even for nulls. Expect some false positives when `count`, the
    number of rows in `reference_df`, exceeds `pack_threshold`.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        on: Sequence[str],
        count: int,
        pack_threshold: int,
    ):
        self._hash = xxhash64(*on)
        if count > pack_threshold:
            # Cap at half of MAX_BYTES so that KeyFilter's size estimate stays within the limit.
            num_bits = min(count * _BITS_PER_HASH, MAX_BYTES * 8 // 2)
            self._hash = pmod(self._hash, lit(num_bits))
        self._hashes = KeyFilter(reference_df.select(self._hash), count, pack_threshold)

    def keep(self, rows: DataFrame) -> DataFrame:
        return self._hashes.keep(rows, self._hash)

    def drop(self, rows: DataFrame) -> DataFrame:
        return self._hashes.drop(rows, self._hash)


class PackedLookup:
    """A lookup table of bigint key-value pairs for joining to a large DataFrame.

    `in_place` is true when the table is packed, so the large side is not shuffled. Small tables are
    broadcast unpacked. Spark chooses the join strategy for larger tables that are too big or sparse
    to pack or have duplicate keys, and for all tables when automatic broadcast joins are disabled.
    """

    def __init__(self, lookup_df: DataFrame, key: str):
        self._pairs = lookup_df.dropna(subset=key)
        self._key = key
        (self._value,) = set(lookup_df.columns) - {key}
        self._blocks = self._pack()
        self.in_place = self._blocks is not None

    @staticmethod
    def suits(lookup_df: DataFrame) -> bool:
        return [data_type for _, data_type in lookup_df.dtypes] == ["bigint", "bigint"]

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup value for each row's key, using an 'inner' or 'left' join."""
        if not self.in_place:
            return rows.join(self._pairs, self._key, how)
        key = col(self._key)
        non_key_cols = (name for name in rows.columns if name != self._key)
        return self._unpack(rows, key, how, key, *non_key_cols)

    def follow(self, rows: DataFrame, foreign_key: str) -> DataFrame:
        """Left join on `foreign_key`, adding the lookup key and value (both null if unmatched)."""
        key = col(foreign_key)
        if not self.in_place:
            return rows.join(self._pairs, key == col(self._key), "left")
        matched_key = when(col("_known").isNotNull(), key).alias(self._key)
        return self._unpack(rows, key, "left", *rows.columns, matched_key)

    def _unpack(
        self, rows: DataFrame, key: Column, how: str, *columns: Column | str
    ) -> DataFrame:
        in_block = shiftright(key, _LOOKUP_SHIFT) == col("_block")
        is_bit_set = col("_known").bitwiseAND(_bit(key)) != 0
        return rows.join(broadcast(self._blocks), in_block & is_bit_set, how).select(
            *columns, col("_values")[_slot(key)].cast("bigint").alias(self._value)
        )

    def _pack(self) -> DataFrame | None:
        lookup_df = self._pairs
        key = col(self._key)
        value = col(self._value)
        if lookup_df.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-"):
            return None
        block_id = shiftright(key, _LOOKUP_SHIFT)
        magnitude_agg = F.max(greatest(value, bitwise_not(value), lit(0)))
        stats = lookup_df.agg(
            F.count("*"), approx_count_distinct(block_id), magnitude_agg
        )
        row_count, block_count, max_magnitude = stats.first()
        if row_count <= FEW_KEYS:
            self._pairs = broadcast(lookup_df)
            return None
        slot_bytes = min(
            width for width in _SLOT_TYPES if max_magnitude.bit_length() < 8 * width
        )
        if block_count * _LOOKUP_SLOTS * slot_bytes > MAX_BYTES:
            return None

        entries = lookup_df.select(
            block_id.alias("_block"),
            _slot(key).alias("_slot"),
            _bit(key).alias("_bit"),
            value.cast(_SLOT_TYPES[slot_bytes]).alias("_value"),
        )
        slots_sql = ", ".join(
            f"max(if(_slot = {n}, _value, NULL))" for n in range(_LOOKUP_SLOTS)
        )
        packed = entries.groupBy("_block").agg(
            bit_or("_bit").alias("_known"), expr(f"array({slots_sql}) AS _values")
        )
        packed, observation = observed(packed, keys=F.sum(bit_count("_known")))
        packed = stage(packed)
        return packed if observation.get["keys"] == row_count else None


def _build_bitmap(members: DataFrame) -> DataFrame:
    key = col("_member")
    bits = members.select(
        shiftright(key, _BITMAP_SHIFT).alias("_member"),
        _word(key).alias("_word"),
        _bit(key).alias("_bit"),
    )
    words_sql = ", ".join(
        f"bit_or(if(_word = {word}, _bit, 0))" for word in range(_BITMAP_WORDS)
    )
    return bits.groupBy("_member").agg(expr(f"array({words_sql}) AS _words"))


def _word(key: Column) -> Column:
    return shiftright(key, 6).bitwiseAND(_BITMAP_WORDS - 1).cast("int")


def _slot(key: Column) -> Column:
    return key.bitwiseAND(63).cast("int")


def _bit(key: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), _slot(key))
