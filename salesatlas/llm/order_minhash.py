"""Order MinHash sketches of word sequences (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each shingle is labelled with its occurrence index so that repeats count separately. Each hash
function selects the k smallest labelled shingles, which are then hashed together in text order. Two
texts get the same sketch value only if they share those shingles in the same order.
"""

from __future__ import annotations

import numpy as np

from salesatlas.llm.words import HASH_BASE, mix64, window_hashes

SHINGLE_WORDS = 5

# At similarity 0.8, each sketch value matches with probability 0.8**4, so the false negative rate
# across all twenty is 3 in 100,000. At 0.9 it is less than one in a billion.
SAMPLED_SHINGLES = 4
SKETCH_VALUES = 20

_SEEDS = mix64(np.arange(1, SKETCH_VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_POSITION_FACTORS = np.cumprod(np.full(SAMPLED_SHINGLES, HASH_BASE, np.uint64))

# Very long texts use fewer hash functions per batch to keep the hash matrix within this size.
_TABLE_CELLS = 1 << 21


def hash_shingles(words: np.ndarray) -> np.ndarray:
    """Hash each window of `SHINGLE_WORDS` words. Shorter inputs are padded to a single shingle."""
    padded = np.zeros(max(len(words), SHINGLE_WORDS), np.uint64)
    padded[: len(words)] = words.view(np.uint32)
    return window_hashes(padded, range(SHINGLE_WORDS))


def hash_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeats get distinct hashes."""
    sorted_shingles = np.sort(shingles)
    if not (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        return shingles
    occurrence_indices = np.empty(len(shingles), np.uint64)
    run_offsets = np.arange(len(sorted_shingles)) - sorted_shingles.searchsorted(
        sorted_shingles
    )
    occurrence_indices[shingles.argsort(kind="stable")] = run_offsets
    return np.where(
        occurrence_indices == 0, shingles, mix64(shingles + occurrence_indices)
    )


def sketch(words: np.ndarray) -> np.ndarray:
    """Return a text's sketch of `SKETCH_VALUES` hashes, or an empty array if it has no words."""
    if not len(words):
        return np.empty(0, np.int64)
    shingles = hash_shingles(words)
    occurrence_hashes = hash_occurrences(shingles)
    k = min(SAMPLED_SHINGLES, len(shingles))
    batch_size = max(_TABLE_CELLS // len(shingles), 1)
    positions = [
        np.sort(
            np.outer(_SEEDS[i : i + batch_size], occurrence_hashes).argpartition(k - 1)[
                :, :k
            ]
        )
        for i in range(0, SKETCH_VALUES, batch_size)
    ]
    ordered_samples = shingles[np.concatenate(positions)]
    return mix64(ordered_samples @ _POSITION_FACTORS[:k] + _SEEDS).view(np.int64)
