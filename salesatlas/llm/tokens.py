"""Count tokens for a SentencePiece BPE model using vectorized merges.

Each batch of texts is split at boundaries that no piece can span, and its distinct pre-tokens are
packed into one ragged array. Each pass merges the lowest-ranked pair in every pre-token and drops
those with no merges left, so a batch takes as many passes as its longest word has merges.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame

from salesatlas.llm.frames import map_texts
from salesatlas.llm.words import (
    lengths_to_bounds,
    code_points,
    segment_sums,
    utf8_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_SPACE = ord(" ")

# Characters use their code point as symbol id. The end sentinel and longer pieces use higher ids.
_END_SENTINEL = 0x110000
_NO_RANK = 1 << 30

# Vectorized merging takes one pass per merge, so it is quadratic in sequence length. Longer
# sequences, such as a page of dashes, use an equivalent heap-based algorithm.
_MAX_VECTORIZED_LENGTH = 512

# Larger batches benefit more from deduplication, since repeated words are merged only once.
_SLICE_BYTES = 1 << 22


class Vocabulary:
    """BPE merge tables built from a model's pieces and their scores."""

    def __init__(self, scores: Mapping[str, float]):
        symbols = {
            piece: ord(piece) if len(piece) == 1 else _END_SENTINEL + 1 + i
            for i, piece in enumerate(scores)
        }
        ranks = {
            score: rank for rank, score in enumerate(sorted(set(scores.values()))[::-1])
        }
        merges = {
            _pair_key(symbols[piece[:split]], symbols[piece[split:]]): piece
            for piece in scores
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        self.merged = np.array([symbols[piece] for piece in merges.values()], np.int64)
        # Looking up an unmergeable pair returns -1, which indexes the trailing _NO_RANK.
        self.ranks = np.array(
            [*(ranks[scores[piece]] for piece in merges.values()), _NO_RANK]
        )
        self.characters = pd.Index([ord(piece) for piece in scores if len(piece) == 1])
        self.neighbours = pd.Index(
            sorted(
                {
                    _pair_key(ord(a), ord(b))
                    for piece in scores
                    for a, b in pairwise(piece)
                }
            )
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pre_tokens, bounds = _pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        counts = self._count_pre_tokens(encoded.dictionary)
        return pa.array(segment_sums(counts[encoded.indices.to_numpy()], bounds))

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        symbols = code_points(utf8_bytes(pre_tokens)[0].tobytes().decode()).astype(
            np.int64
        )
        bounds = lengths_to_bounds(pc.utf8_length(pre_tokens).to_numpy())

        # Split between characters that aren't adjacent in any piece, as they can't share a token.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours.get_indexer(_pair_key(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)

        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        in_short_sequence = np.repeat(is_short, lengths)
        lengths[is_short] = self._merge_in_step(
            symbols[in_short_sequence], lengths[is_short]
        )
        for i in np.flatnonzero(~is_short):
            lengths[i] = self._merge_from_heap(
                symbols[offsets[i] : offsets[i + 1]].tolist()
            )

        # Byte fallback: an out-of-vocabulary character is one symbol but yields one token per byte.
        extra_bytes = np.searchsorted([0x80, 0x800, 0x10000], symbols, side="right")
        extra_bytes[self.characters.get_indexer(symbols) >= 0] = 0
        merged_lengths = segment_sums(lengths, np.searchsorted(offsets, bounds))
        return merged_lengths + segment_sums(extra_bytes, bounds)

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply vectorized merges to a ragged array and return each sequence's final length."""
        merged_lengths = lengths.copy()
        active = np.arange(len(lengths))
        symbols = np.insert(symbols, np.cumsum(lengths), _END_SENTINEL)
        pairs = self.pairs.get_indexer(_pair_key(symbols, np.roll(symbols, -1)))
        while len(active):
            widths = merged_lengths[active] + 1
            sort_keys = self.ranks[pairs] << 32 | np.arange(len(pairs))
            min_keys = np.minimum.reduceat(sort_keys, np.cumsum(widths) - widths)
            can_merge = min_keys >> 32 != _NO_RANK
            pos = min_keys[can_merge] & 0xFFFFFFFF

            symbols[pos] = self.merged[pairs[pos]]
            pairs[pos - 1] = self.pairs.get_indexer(
                _pair_key(symbols[pos - 1], symbols[pos])
            )
            pairs[pos] = self.pairs.get_indexer(
                _pair_key(symbols[pos], symbols[pos + 2])
            )
            keep_mask = np.repeat(can_merge, widths)
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            pairs = pairs[keep_mask]
            active = active[can_merge]
            merged_lengths[active] -= 1
        return merged_lengths

    def _merge_from_heap(self, sequence: list[int]) -> int:
        """Apply merges to one long sequence using a heap and return its final length."""
        symbols = [_END_SENTINEL, *sequence, _END_SENTINEL]
        merged_length = len(sequence)
        heap = []
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def enqueue_pair(pos: int) -> None:
            key = _pair_key(symbols[pos], symbols[next_pos[pos]])
            if key in self.pairs:
                pair = self.pairs.get_loc(key)
                heapq.heappush(
                    heap, (int(self.ranks[pair]), pos, key, int(self.merged[pair]))
                )

        for pos in range(1, len(sequence)):
            enqueue_pair(pos)
        while heap:
            _, pos, key, merged = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if key == _pair_key(symbols[pos], symbols[right_pos]):
                symbols[pos], symbols[right_pos] = merged, _END_SENTINEL
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                merged_length -= 1
                enqueue_pair(prev_pos[pos])
                enqueue_pair(pos)
        return merged_length


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a `.model` file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.

    The file is only needed on the driver. Raises `ValueError` unless it is a BPE model with byte
    fallback, no text normalization and no pieces that span words.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    vocabulary = Vocabulary(scores)
    probe = "  Unnormalized ﬁgures,\tunbelievably   spaced <s> \U00010348\n"
    counts_match = vocabulary.count(pa.array([probe]))[0].as_py() == len(
        model.encode(probe)
    )
    if not counts_match or any(" " in piece.lstrip(" ") for piece in scores):
        raise ValueError(f"{model_file} isn't a plain BPE model with byte fallback")
    return vocabulary


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the token count of the full text, excluding BOS and EOS tokens.

    Null and empty texts count as 0. Special-token strings such as `<s>` are treated as plain text.
    """
    return map_texts(text, vocabulary.count, "bigint", _SLICE_BYTES)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the `token_count` of `text`, replacing any column of that name.

    Requires no shuffle and preserves all rows, including duplicates.
    """
    return documents.withColumn("n_tokens", token_count("text", vocabulary))


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left << 32 | right


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return words with leading spaces, and per-text bounds. Non-empty texts get a space prefix."""
    data, bounds = utf8_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
    non_empty = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][non_empty], _SPACE)
    bounds = bounds + lengths_to_bounds(non_empty)

    is_space = data == _SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    pre_tokens = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    return pre_tokens, np.searchsorted(offsets, bounds)
