"""Verify near duplicates by aligning their shingle sequences.

The similarity of two texts is `lcs / (len(first) + len(second) - lcs)`, where `lcs` is the length
of the longest common subsequence (LCS) of their shingles. This equals the Jaccard similarity of
their shingles unless passages have been reordered.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from salesatlas.llm.order_minhash import hash_occurrences

# Number of alignment matrix rows processed at the same band offset.
_STRIP_SIZE = 64

# Maximum cells in the shingle incidence matrix used to prune a group's candidate pairs.
_INCIDENCE_CELLS = 1 << 22


def min_required_matches(
    total_length: np.ndarray | int, similarity: Fraction
) -> np.ndarray | int:
    """Return the minimum matches for two sequences of this total length to reach `similarity`."""
    numerator, denominator = similarity.as_integer_ratio()
    return -(-total_length * numerator // (numerator + denominator))


def are_similar(first: np.ndarray, second: np.ndarray, similarity: Fraction) -> bool:
    """Check whether two sequences meet the similarity threshold.

    Most duplicates align within a narrow band, so the band is widened only when alignment fails.
    """
    min_matches = min_required_matches(len(first) + len(second), similarity)
    min_length = min(len(first), len(second))
    max_skips = _STRIP_SIZE
    while min_length - max_skips > min_matches:
        if banded_lcs_length(first, second, min_length - max_skips) >= min_matches:
            return True
        max_skips *= 8
    return (
        min_length >= min_matches
        and banded_lcs_length(first, second, min_matches) >= min_matches
    )


def banded_lcs_length(first: np.ndarray, second: np.ndarray, min_matches: int) -> int:
    """Return the LCS length if it is at least `min_matches`, otherwise a value below `min_matches`.

    An alignment that long skips few items of either sequence, so it stays in a diagonal band.
    Each matrix row is a bit vector with a zero bit for each increment (Crochemore et al., 2001).
    """
    row = (1 << len(second)) - 1
    for strip_start in range(0, len(first), _STRIP_SIZE):
        band_start = max(strip_start - (len(first) - min_matches), 0)
        band = second[
            band_start : strip_start + _STRIP_SIZE + len(second) - min_matches
        ]
        match_masks = np.packbits(
            first[strip_start : strip_start + _STRIP_SIZE, None] == band,
            axis=1,
            bitorder="little",
        )
        band_mask = (1 << len(band)) - 1
        initial_bits = bits = row >> band_start & band_mask
        for match_mask in match_masks:
            matched_bits = bits & int.from_bytes(match_mask.tobytes(), "little")
            bits = (bits + matched_bits | bits - matched_bits) & band_mask
        row ^= (initial_bits ^ bits) << band_start
    return len(second) - row.bit_count()


def cluster_sequences(
    sequences: Sequence[np.ndarray], num_preclustered: int, similarity: Fraction
) -> np.ndarray:
    """Label each sequence with the lowest index in its connected component of similar pairs.

    The group must be bounded in size. The first `num_preclustered` sequences are known to share a
    cluster. Already connected pairs are skipped, so duplicates cost one alignment each.
    """
    labels = np.arange(len(sequences))
    labels[:num_preclustered] = 0
    lengths = np.array([len(sequence) for sequence in sequences])
    for i, upper_bounds in enumerate(_shared_shingle_upper_bound(sequences, lengths)):
        is_candidate = upper_bounds >= min_required_matches(
            lengths + lengths[i], similarity
        )
        for j in i + np.flatnonzero((is_candidate & (labels != labels[i]))[i:]):
            min_label, max_label = sorted(labels[[i, j]])
            if min_label != max_label and are_similar(
                sequences[i], sequences[j], similarity
            ):
                labels[labels == max_label] = min_label
    return labels


def _shared_shingle_upper_bound(
    sequences: Sequence[np.ndarray], lengths: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the shingles shared by each pair of sequences, ignoring order.

    Shingles unique to one sequence are excluded. If the rest don't fit in the incidence matrix,
    several map to the same column. These collisions can only raise the bound.
    """
    hashes = np.concatenate([hash_occurrences(sequence) for sequence in sequences])
    _, shingle_ids, frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    num_columns = max(
        min(np.count_nonzero(is_shared), _INCIDENCE_CELLS // len(sequences)), 1
    )
    sequence_ids = np.repeat(np.arange(len(sequences)), lengths)
    shared_mask = is_shared[shingle_ids]

    counts = np.zeros(len(sequences) * num_columns, np.float32)
    flat_indices = (
        sequence_ids[shared_mask] * num_columns
        + is_shared.cumsum()[shingle_ids[shared_mask]] % num_columns
    )
    np.add.at(counts, flat_indices, np.float32(1))
    counts = counts.reshape(len(sequences), num_columns)
    return counts @ np.sign(counts).T
