"""Represent a batch of texts as flat arrays of bytes, code points or word hashes.

A word is a case-insensitive run of letters, marks and digits. Each Chinese or Japanese character
is a separate word. The elements of text `i` are in the slice `bounds[i]:bounds[i + 1]`.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

# An odd multiplier for polynomial hashes: 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15

_UNSPACED_SCRIPTS = range(0x3040, 0xA000)

# All letters are in the first four Unicode planes.
_LETTER_BITS = 18

_CASE_FOLD_TABLES: dict[int, np.ndarray] = {}


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(
    values: np.ndarray, offsets: Sequence[int], salt: int = 0
) -> np.ndarray:
    """Hash the values at the given ascending `offsets` in each complete sliding window."""
    num_windows = max(len(values) - offsets[-1], 0)
    hashes = np.full(num_windows, salt, np.uint64)
    for offset in offsets:
        hashes *= np.uint64(HASH_BASE)
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)


def lengths_to_bounds(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_text_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integer values per text, returning 0 for empty segments."""
    return np.diff(lengths_to_bounds(values)[bounds])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class CharacterBatch:
    """A batch of texts as flat `characters` and per-text `bounds`, with a newline after each text.

    `folded` holds the same characters in lowercase, with non-word characters replaced by 0.
    """

    def __init__(self, texts: Sequence[str]):
        self.characters = code_points("\n".join([*texts, ""]))
        self.bounds = lengths_to_bounds([len(text) + 1 for text in texts])
        bits = min(int(self.characters.max(initial=0)).bit_length(), _LETTER_BITS)
        self.folded = _get_case_fold_table(bits).take(self.characters, mode="clip")


class WordBatch:
    """A batch of texts tokenized into 64-bit word `hashes`, with per-text `bounds`.

    `starts` and `lengths` give each word's span in `letters`.
    """

    def __init__(self, texts: Sequence[str]):
        self.letters = CharacterBatch(texts)
        folded = self.letters.folded
        is_word_char = folded != 0
        is_joinable = is_word_char & (
            (folded < _UNSPACED_SCRIPTS.start) | (folded >= _UNSPACED_SCRIPTS.stop)
        )
        continues_word = is_joinable & np.roll(is_joinable, 1)
        self.starts = np.flatnonzero(is_word_char & ~continues_word)
        self.lengths = (
            np.flatnonzero(is_word_char & ~np.roll(continues_word, -1))
            + 1
            - self.starts
        )
        self.bounds = np.searchsorted(self.starts, self.letters.bounds)

        # Compute one polynomial rolling hash over all characters. A word's hash is the difference
        # of two prefix sums, divided by the power of the base at the word's start.
        powers = np.cumprod(np.full(len(folded) + 1, HASH_BASE, np.uint64))
        self._sums = np.zeros(len(folded) + 1, np.uint64)
        np.cumsum(folded * powers[:-1], out=self._sums[1:])
        self._divisors = powers[::-1][self.starts] * np.uint64(
            pow(HASH_BASE, -len(folded), 1 << 64)
        )
        self.hashes = self.stem_hashes(slice(None), self.lengths)

    def stem_hashes(
        self, word_indices: np.ndarray | slice, length: np.ndarray | int
    ) -> np.ndarray:
        """Hash the first `length` characters of each selected word."""
        starts = self.starts[word_indices]
        return mix64(
            (self._sums[starts + length] - self._sums[starts])
            * self._divisors[word_indices]
        )

    def by_text(self) -> list[np.ndarray]:
        """Return an array of 32-bit word hashes for each text."""
        return np.split(self.hashes.astype(np.uint32), self.bounds[1:])[:-1]

    def spellings(self) -> list[str]:
        """Return every word as a lowercase string."""
        folded = self.letters.folded.tobytes().decode("utf-32-le")
        spans = zip(self.starts.tolist(), (self.starts + self.lengths).tolist())
        return [folded[start:end] for start, end in spans]


def _get_case_fold_table(bits: int) -> np.ndarray:
    if bits not in _CASE_FOLD_TABLES:
        characters = map(chr, range(1 << bits))
        _CASE_FOLD_TABLES[bits] = np.array(
            [
                ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
                for c in characters
            ],
            np.uint32,
        )
    return _CASE_FOLD_TABLES[bits]
