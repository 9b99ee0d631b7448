"""Shared helpers for corpus operators: vectorized text processing and row wrapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from salesatlas.operators.numbering import number_within_parent
from salesatlas.session import enable_skew_join_optimization
from salesatlas.storage.scratch import checkpoint_reliably, stage, stage_with_count

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Vectorized code uses tens of bytes per character, so text is processed in slices of this size.
SLICE_BYTES = 1 << 18

# Maximum row count for broadcasting a table with a few fixed-width columns.
BROADCAST_ROWS = 1_000_000

# Maximum number of duplicate rows that may share a `draw` hash, and therefore a block.
MAX_COLOCATED_DUPLICATES = 16


def configure_text_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size and enable skew join optimization, unless already configured."""
    enable_skew_join_optimization(spark)
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def text_digest(text: Column | str) -> Column:
    """Return a 16-byte hash of the text for use as a join or grouping key."""
    return unhex(substring(sha2(sanitize_text(text), 256), 1, 32))


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of `texts` of about `size` bytes each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF over size-bounded slices. It must return one value per text."""

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_slices(texts, slice_bytes)]
        )

    configure_text_session(SparkSession.active())
    return arrow_udf(map_slices, return_type)(sanitize_text(text))


def stage_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and broadcast it if it has at most `BROADCAST_ROWS` rows.

    Broadcasting avoids shuffling the text side of the join. Larger tables use a shuffle join.
    """
    rows, row_count = stage_with_count(rows)
    return broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def wrapped(rows: DataFrame, **helper_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct and add helper columns without name collisions."""
    aliased_columns = (column.alias(name) for name, column in helper_columns.items())
    return rows.select(struct("*").alias("row"), *aliased_columns)


def whole_row_hash() -> Column:
    """Hash the `row` struct from `wrapped`, as a tiebreaker for rows with the same id and text."""
    return xxhash64(col("row").cast("string"))


def salt_duplicates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt skewed `draw` values and return the `wrapped` rows and their staged helper columns.

    `draw` is a hash that assigns rows to blocks, so all duplicates of a row would land in one
    block. Rows in groups larger than `MAX_COLOCATED_DUPLICATES` are salted with their row number.
    """
    helper_df = stage(rows.drop("row"))
    hot_keys = (
        helper_df.groupBy("draw")
        .count()
        .filter(col("count") > MAX_COLOCATED_DUPLICATES)
    )
    hot_keys, hot_key_count = stage_with_count(hot_keys.select("draw"))
    if not hot_key_count:
        return rows, helper_df

    tiebreakers = {
        "content": whole_row_hash(),
        "arrival": monotonically_increasing_id(),
    }
    duplicates = checkpoint_reliably(
        rows.join(hot_keys, "draw", "left_semi").withColumns(tiebreakers)
    )
    duplicates = number_within_parent(duplicates, ["draw"], list(tiebreakers), "repeat")
    duplicates = duplicates.withColumn("draw", xxhash64("draw", "repeat"))

    def replace_skewed_rows(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, "draw", "left_anti").unionByName(
            duplicates.select(df.columns)
        )

    return replace_skewed_rows(rows), replace_skewed_rows(helper_df)


def unwrap_rows(rows: DataFrame, *results: str) -> DataFrame:
    """Unpack the `row` struct and append the `results` columns, replacing any of the same name."""
    result_names = {name.lower() for name in results}
    passthrough_names = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_names
    )
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough_names), *results
    )
