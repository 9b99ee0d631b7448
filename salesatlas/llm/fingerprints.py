"""Similarity digests based on statistically improbable features (after Roussev, 2010).

Each byte window is ranked by how rare its entropy is across the corpus. Windows that outrank their
neighbors are selected as features. Features are inserted in text order into a chain of small Bloom
filters, so an edit affects only nearby filters. A fingerprint is about one sixth the size of its
text, and is comparable with fingerprints built from the same `EntropyHistogram`.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from salesatlas.llm.counting import count_cells
from salesatlas.llm.frames import (
    map_texts,
    iter_text_slices,
    configure_text_session,
    sanitize_text,
)
from salesatlas.llm.words import lengths_to_bounds, find_text_indices, mix64

WINDOW_BYTES = 32

# Each run of `RUN_WINDOWS` windows votes for its rarest one. A feature needs `FEATURE_VOTES` votes.
RUN_WINDOWS = 32
FEATURE_VOTES = 8

FILTER_BITS = 2048
FILTER_FEATURES = 128
BITS_PER_FEATURE = 5

# Windows below this entropy (bits per byte) are padding or separators, which are not distinctive.
MIN_ENTROPY = 2.0

# Fraction of a filter's bits, beyond the overlap expected by chance, that is treated as noise.
NOISE_THRESHOLD = 0.15

# Use fixed-point arithmetic for entropy so that a window's rank does not depend on its offset.
_COUNTS = np.arange(WINDOW_BYTES + 1)
_SCALE = 256
_CONCENTRATION_STEP = np.diff(
    np.rint(_SCALE * _COUNTS * np.log2(_COUNTS.clip(1)))
).astype(np.int32)
_CONCENTRATION_LEVELS = int(_CONCENTRATION_STEP.sum()) + 1
_LOW_ENTROPY_CONCENTRATION = int(
    _SCALE * WINDOW_BYTES * (np.log2(WINDOW_BYTES) - MIN_ENTROPY)
)

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"


@dataclass(frozen=True)
class EntropyHistogram:
    """Corpus window counts by `window_concentration`. Reuse it to fingerprint new texts.

    When two entropies are equally frequent, as all are in an empty histogram, the lower one ranks
    as rarer because fewer strings have it.
    """

    windows: Mapping[int, int] = field(default_factory=dict)

    def ranks(self) -> np.ndarray:
        """Rank each concentration level, with rarer levels higher. Low-entropy levels get 1."""
        counts, ranks = np.zeros((2, _CONCENTRATION_LEVELS), np.int64)
        counts[list(self.windows)] = list(self.windows.values())
        ranks[np.argsort(-counts, kind="stable")] = np.arange(_CONCENTRATION_LEVELS) + 2
        ranks[_LOW_ENTROPY_CONCENTRATION:] = 1
        return ranks


def compute_entropy_histogram(documents: DataFrame) -> EntropyHistogram:
    """Compute the histogram of window entropies over the `text` column. Only counts are shuffled.

    Nulls are treated as empty strings, and duplicate rows are counted each time. Empty input
    returns the default histogram.
    """

    def iter_concentrations(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in iter_text_slices(batch["text"]):
            data, _, in_text = _pack_texts(batch["text"][chunk])
            yield window_concentration(data)[in_text]

    configure_text_session(documents.sparkSession)
    counts = count_cells(
        documents.select(sanitize_text("text").alias("text")),
        iter_concentrations,
        _CONCENTRATION_LEVELS,
    )
    return EntropyHistogram(
        {int(level): int(counts[level]) for level in np.flatnonzero(counts)}
    )


def fingerprint(
    text: Column | str, histogram: EntropyHistogram = EntropyHistogram()
) -> Column:
    """Return the text's Base64-encoded Bloom filter chain. Equal texts have equal fingerprints.

    Nulls are treated as empty strings. A text shorter than a window, even if empty, has one feature.
    """
    ranks = histogram.ranks()
    return map_texts(text, lambda texts: _compute_fingerprints(texts, ranks), "string")


def with_fingerprints(
    documents: DataFrame, histogram: EntropyHistogram | None = None
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, replacing any existing column of that name.

    If `histogram` is omitted, it is computed from `documents`. No text is shuffled. All rows are
    preserved, including duplicates, regardless of their other columns.
    """
    histogram = histogram or compute_entropy_histogram(documents)
    return documents.withColumn("fingerprint", fingerprint("text", histogram))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints: 1 if identical, about 0 if unrelated.

    The score is symmetric, and null if either input is null.
    """

    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [_compute_similarity(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return arrow_udf(compare, "double")(left, right)


def window_concentration(data: np.ndarray) -> np.ndarray:
    """Return each window's scaled sum of n log n over its byte counts (higher means lower entropy).

    Sliding the window by one byte changes only the counts of the incoming and outgoing bytes.
    Both are computed for all offsets at once by comparing the array with shifted views of itself.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    deltas = _CONCENTRATION_STEP.take(matches_before)
    deltas[WINDOW_BYTES:] -= _CONCENTRATION_STEP.take(matches_after[:-WINDOW_BYTES])
    return np.cumsum(deltas, dtype=np.int64)[WINDOW_BYTES - 1 :]


def _pack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate texts and return the bytes, the text bounds and a mask of windows inside a text.

    Padding on both sides of each text prevents a run of windows from spanning two texts.
    """
    gap = _PADDING * (WINDOW_BYTES + RUN_WINDOWS)
    padded = [
        text.ljust(WINDOW_BYTES, _PADDING)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    data = np.frombuffer(gap.join([b"", *padded, b""]), np.uint8)
    lengths = np.array([len(text) for text in padded], np.int64)
    bounds = lengths_to_bounds(lengths + len(gap)) + len(gap)

    edges = np.column_stack(
        [bounds[:-1], bounds[:-1] + lengths - WINDOW_BYTES + 1]
    ).ravel()
    segment_lengths = np.diff(edges, prepend=0, append=len(data) - WINDOW_BYTES + 1)
    return (
        data,
        bounds,
        np.repeat(np.arange(len(segment_lengths)) % 2 == 1, segment_lengths),
    )


def _compute_fingerprints(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    data, bounds, in_text = _pack_texts(texts)
    offsets = _select_feature_offsets(ranks.take(window_concentration(data)) * in_text)
    hashes = np.zeros(len(offsets), np.uint64)
    for block in sliding_window_view(data, WINDOW_BYTES)[offsets].view("<u8").T:
        hashes = mix64(hashes + block)
    chains = _build_bloom_filters(
        hashes, find_text_indices(bounds, offsets), len(texts)
    )
    return pa.array([base64.b64encode(chain) for chain in chains], pa.string())


def _select_feature_offsets(ranks: np.ndarray) -> np.ndarray:
    """Return feature start offsets, given each window's rank (0 for windows between texts).

    A text's rarest window gets the vote of every run that contains it.
    """
    rolling_max = ranks << 32 | np.arange(len(ranks))
    for level in range(RUN_WINDOWS.bit_length() - 1):
        rolling_max = np.maximum(
            rolling_max[: -(1 << level)], rolling_max[1 << level :]
        )
    changes = np.flatnonzero(rolling_max[1:] != rolling_max[:-1]) + 1
    offsets = rolling_max[changes[:-1][np.diff(changes) >= FEATURE_VOTES]] & 0xFFFFFFFF
    return offsets[ranks[offsets] > 0]


def _build_bloom_filters(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    """Build a Bloom filter chain for each text, deduplicating features within the text."""
    _, first_indices = np.unique(
        hashes + text_indices.astype(np.uint64), return_index=True
    )
    first_indices.sort()
    hashes = hashes[first_indices]
    text_indices = text_indices[first_indices]

    feature_counts = np.bincount(text_indices, minlength=num_texts)
    chain_bounds = lengths_to_bounds(-(-feature_counts // FILTER_FEATURES))
    ordinals = (
        np.arange(len(text_indices)) - lengths_to_bounds(feature_counts)[text_indices]
    )
    filter_indices = chain_bounds[text_indices] + ordinals // FILTER_FEATURES
    bits = np.zeros((chain_bounds[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit = np.divmod(hashes, FILTER_BITS)
        bits[filter_indices, bit] = True
    return np.split(np.packbits(bits, axis=1), chain_bounds[1:])[:-1]


def _compute_similarity(left: str, right: str) -> float:
    left_filters = _decode_filters(left)
    right_filters = _decode_filters(right)
    matching_bits = _count_matching_bits(
        left_filters, right_filters
    ) + _count_matching_bits(right_filters, left_filters)
    return matching_bits / sum(
        bits.bit_count() for bits in left_filters + right_filters
    )


def _decode_filters(encoded: str) -> list[int]:
    chain = base64.b64decode(encoded)
    size = FILTER_BITS // 8
    return [
        int.from_bytes(chain[offset : offset + size], "big")
        for offset in range(0, len(chain), size)
    ]


def _count_matching_bits(query_filters: list[int], target_filters: list[int]) -> float:
    """Sum the query filters' set bits, weighting each filter by its best overlap above chance.

    An insertion shifts features into the next filter, so each query filter is compared with the
    union of each pair of adjacent target filters.
    """
    merged_filters = [a | b for a, b in pairwise(target_filters)] or target_filters
    noise_floors = [
        NOISE_THRESHOLD + (1 - NOISE_THRESHOLD) * bits.bit_count() / FILTER_BITS
        for bits in merged_filters
    ]
    matching_bits = 0.0
    for bits in query_filters:
        num_set_bits = bits.bit_count()
        overlaps = (
            ((bits & target_bits).bit_count() / num_set_bits - floor) / (1 - floor)
            for target_bits, floor in zip(merged_filters, noise_floors)
        )
        matching_bits += num_set_bits * max(0.0, *overlaps)
    return matching_bits
