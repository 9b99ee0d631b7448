"""Count hashed features across a corpus in a fixed-size table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# The count table is split into this many stripes; each task shuffles at most one row per stripe.
_NUM_STRIPES = 64
_PACKED_SCHEMA = "stripe int, cells array<int>, counts array<bigint>"

Increments = Iterable[tuple[np.ndarray, np.ndarray | int]]


def count_cells(
    df: DataFrame,
    extract_cells: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Count occurrences of each cell index in [0, `size`) returned by `extract_cells` over `df`.

    Occurrences are never exploded into rows: each task pre-aggregates its counts, and only the
    merged table is collected to the driver.
    """

    def aggregate_counts(increments: Increments) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.int64)
        for cells, counts in increments:
            np.add.at(table, cells, counts)
        cells = np.flatnonzero(table)
        stripes, starts = np.unique(
            cells * _NUM_STRIPES // max(size, 1), return_index=True
        )
        offsets = np.append(starts, len(cells)).astype(np.int32)
        columns = (cells.astype(np.int32), table[cells])
        list_arrays = (pa.ListArray.from_arrays(offsets, values) for values in columns)
        yield pa.record_batch(
            [stripes.astype(np.int32), *list_arrays], ["stripe", "cells", "counts"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return aggregate_counts(
            (cells, 1) for batch in batches for cells in extract_cells(batch)
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return aggregate_counts(_unpack_counts(batches))

    stripes = (
        df.mapInArrow(count_partition, _PACKED_SCHEMA)
        .repartition("stripe")
        .mapInArrow(merge_counts, _PACKED_SCHEMA)
    )
    table = np.zeros(size, np.int64)
    for cells, counts in _unpack_counts(stripes.toArrow().to_batches()):
        table[cells] = counts
    return table


def _unpack_counts(batches: Iterable[pa.RecordBatch]) -> Increments:
    for batch in batches:
        yield batch["cells"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
