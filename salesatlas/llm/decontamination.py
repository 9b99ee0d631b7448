"""Detect benchmark contamination in training documents using spaced seeds.

A document overlaps a benchmark item when a window of `WINDOW_WORDS` consecutive words matches with
at most `MAX_SUBSTITUTIONS` substitutions. A seed is a hash of the words selected by a mask. The
masks are chosen so that, wherever the substitutions occur, at least one selects only matching
words, so joining on seeds has no false negatives. Each seed includes its surrounding words, which
are used to verify candidate matches.

Training seeds are prefiltered with a Bloom filter of the benchmark seeds, so only the few candidate
seeds are shuffled, never the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, length, lit, struct

from salesatlas.llm.frames import (
    iter_text_slices,
    stage_lookup,
    text_digest,
    configure_text_session,
    unwrap_rows,
    sanitize_text,
    wrapped,
)
from salesatlas.llm.words import WordBatch, find_text_indices, window_hashes
from salesatlas.operators.rows import with_column_once
from salesatlas.storage.scratch import stage_with_count

WINDOW_WORDS = 13
MAX_SUBSTITUTIONS = 2
SEED_MASKS = ("11001111", "11101011")

# Items shorter than a seed mask are too short to distinguish contamination from a common phrase.
MIN_ITEM_WORDS = len(SEED_MASKS[0])

# Word offsets, relative to a seed's first word, covered by any window containing the seed.
_CONTEXT_OFFSETS = np.arange(MIN_ITEM_WORDS - WINDOW_WORDS, WINDOW_WORDS)

# The Bloom filter is capped at 2**28 bits (32 MB). False positives rise past four million seeds.
_FILTER_BITS_PER_SEED = 64
_MAX_FILTER_ORDER = 28
_PROBE_SHIFTS = (0, 12, 24, 36)


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the spans of training text that overlap a benchmark item, keyed by `text_digest`.

    The output columns are `digest`, `item_id`, and the zero-based `first_word` and `last_word`.
    If several items contain an identical passage, only the smallest item id is reported.
    """
    configure_text_session(documents.sparkSession)
    items = benchmark.select(col("item_id").cast("bigint"), sanitize_text("text"))
    benchmark_seeds = _extract_seeds(items, beyond_text=1)
    benchmark_seeds = benchmark_seeds.withColumn(
        "needed", least("words", lit(WINDOW_WORDS - MAX_SUBSTITUTIONS))
    )
    benchmark_seeds = benchmark_seeds.groupBy(
        "seed", col("context").alias("expected"), "needed"
    ).agg(F.min(struct("item_id", "word")).alias("place"))
    benchmark_seeds, seed_count = stage_with_count(benchmark_seeds)

    texts = documents.select(text_digest("text").alias("digest"), sanitize_text("text"))
    training_seeds = _extract_seeds(
        texts,
        beyond_text=0,
        select=_build_seed_bloom_filter(benchmark_seeds, seed_count),
    )
    matches = with_column_once(
        training_seeds.join(benchmark_seeds, "seed"), "agreeing", _word_match_mask()
    )
    matches = with_column_once(matches, "verified", _verified_match_mask()).filter(
        "verified <> 0"
    )
    lowest_bit = expr("verified & -verified")
    spans = matches.groupBy(
        "digest", "place.item_id", expr("word - place.word AS diagonal")
    ).agg(
        F.min(_highest_bit_word_index(lowest_bit)).alias("first_word"),
        F.max(_highest_bit_word_index(col("verified"))).alias("last_word"),
    )
    return spans.drop("diagonal")


def flag_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add a `contaminated` flag and each document's longest overlap with `benchmark`.

    The overlap is reported as `item_id`, `first_word` and `last_word`, which are null for clean
    documents. Ties are broken by smallest item id, then earliest span. These four columns replace
    existing columns of the same names.

    Matching ignores case and punctuation. Null or empty documents are clean, and null or empty
    items match nothing. An item too short for a window must match on every word. The flag depends
    only on the text, so all rows are preserved, including duplicates and rows with null ids. If
    the benchmark is empty, all documents are clean.
    """
    sort_key = expr("struct(first_word - last_word, item_id, first_word, last_word)")
    longest = (
        find_overlaps(documents, benchmark)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("top"))
    )
    longest = longest.select("digest", "top.item_id", "top.first_word", "top.last_word")
    rows = wrapped(documents, digest=text_digest("text"))
    rows = rows.join(stage_lookup(longest), "digest", "left")
    rows = rows.withColumn("contaminated", col("first_word").isNotNull())
    return unwrap_rows(rows, "contaminated", "item_id", "first_word", "last_word")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag, keeping only the input columns."""
    contaminated_digests = stage_lookup(
        find_overlaps(documents, benchmark).select("digest").distinct()
    )
    rows = wrapped(documents, digest=text_digest("text"))
    return unwrap_rows(rows.join(contaminated_digests, "digest", "left_anti"))


def _extract_seeds(
    texts: DataFrame,
    beyond_text: int,
    select: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Expand (key, text) rows into one row per `seed`, with its first `word` index and `context`.

    `words` is the text's word count. Context positions outside it are padded with `beyond_text`.
    """
    key_field = texts.schema[0]

    def iter_seed_batches(keys: pa.Array, words: WordBatch) -> Iterator[pa.RecordBatch]:
        for salt, mask in enumerate(SEED_MASKS):
            seeds = window_hashes(
                words.hashes, [i for i, c in enumerate(mask) if c == "1"], salt
            )
            positions = select(seeds) if select else np.arange(len(seeds))
            positions = positions[
                positions + len(mask)
                <= words.bounds[find_text_indices(words.bounds, positions) + 1]
            ]
            text_indices = find_text_indices(words.bounds, positions)
            start = words.bounds[text_indices]
            end = words.bounds[text_indices + 1]

            context_positions = positions[:, None] + _CONTEXT_OFFSETS
            context = words.hashes.take(context_positions, mode="clip").astype(np.int32)
            context[
                (context_positions < start[:, None])
                | (context_positions >= end[:, None])
            ] = beyond_text
            list_offsets = np.arange(len(positions) + 1, dtype=np.int32) * len(
                _CONTEXT_OFFSETS
            )
            yield pa.record_batch(
                {
                    key_field.name: keys.take(text_indices),
                    "seed": seeds[positions].view(np.int64),
                    "word": positions - start,
                    "words": end - start,
                    "context": pa.ListArray.from_arrays(list_offsets, context.ravel()),
                }
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, strings in (batch.columns for batch in batches):
            for chunk in iter_text_slices(strings):
                yield from filter(
                    len,
                    iter_seed_batches(
                        keys[chunk], WordBatch(strings[chunk].to_pylist())
                    ),
                )

    seed_schema = "seed bigint, word bigint, words bigint, context array<int>"
    return texts.mapInArrow(
        process_partition,
        f"{key_field.name} {key_field.dataType.simpleString()}, {seed_schema}",
    )


def _build_seed_bloom_filter(
    benchmark_seeds: DataFrame, count: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter of `count` seeds, as a function returning candidate seed indices."""
    log2_bits = min(
        ((count + 1) * _FILTER_BITS_PER_SEED).bit_length(), _MAX_FILTER_ORDER
    )
    index_mask = (1 << log2_bits) - 1
    probes = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {index_mask}" for shift in _PROBE_SHIFTS
    )
    nonzero_blocks = (
        benchmark_seeds.selectExpr(f"explode(array({probes})) AS bit")
        .groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    blocks = np.zeros(1 << (log2_bits - 6), "<i8")
    blocks[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    bitmap = blocks.view(np.uint8)

    def find_candidates(seeds: np.ndarray) -> np.ndarray:
        indices = np.arange(len(seeds))
        for shift in _PROBE_SHIFTS:
            bit = (seeds >> shift).view(np.int64) & index_mask
            present = np.flatnonzero(bitmap[bit >> 3] >> (bit & 7) & 1)
            indices, seeds = indices[present], seeds[present]
        return indices

    return find_candidates


def _word_match_mask() -> Column:
    """Return a bitmask of the context positions where the document and benchmark words match."""
    bits = (
        f"if(context[{i}] = expected[{i}], {1 << i}, 0)"
        for i in range(len(_CONTEXT_OFFSETS))
    )
    return expr(" + ".join(bits))


def _verified_match_mask() -> Column:
    """Return the `agreeing` bits that fall in a window with at least `needed` matches."""
    masks = (
        ((1 << WINDOW_WORDS) - 1) << shift
        for shift in range(len(_CONTEXT_OFFSETS) - WINDOW_WORDS + 1)
    )
    windows = (
        f"if(bit_count(agreeing & {m}) >= needed, agreeing & {m}, 0)" for m in masks
    )
    return expr(" | ".join(windows))


def _highest_bit_word_index(bits: Column) -> Column:
    """Return the document word index for the highest set bit of a context bitmask."""
    return col("word") + int(_CONTEXT_OFFSETS[0]) + length(F.bin(bits)) - 1
