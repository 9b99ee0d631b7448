"""Exact and near-duplicate clustering using Order MinHash, verified by banded alignment.

Identical texts are deduplicated first. Texts that share a sketch value form a bucket, and buckets
with the same pivot (their best-connected text) form a candidate group. A task aligns the texts in a
group and emits only the edges needed to connect them, so pairs are never materialized as rows.

A group that is too large for one task is split into blocks that each include the pivot, which
connects a large set of near duplicates in linear time. An exact second pass then finds edges across
blocks by prefix filtering: two similar texts must share one of their rarest shingles, so those
become the new buckets. This separates texts that only share a passage. Any groups that are still
oversized and unconnected are compared in pairs of blocks. Candidates are never capped or sampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    desc,
    explode,
    expr,
    min_by,
    struct,
    xxhash64,
)

from salesatlas.llm.alignment import cluster_sequences
from salesatlas.llm.counting import count_cells
from salesatlas.llm.frames import (
    map_texts,
    stage_lookup,
    text_digest,
    unwrap_rows,
    whole_row_hash,
    wrapped,
)
from salesatlas.llm.order_minhash import hash_shingles, sketch
from salesatlas.llm.words import WordBatch
from salesatlas.operators.components import connected_components
from salesatlas.operators.joins import skew_safe_join
from salesatlas.operators.rows import repartition_for_fanout
from salesatlas.storage.scratch import stage, stage_with_count

SIMILARITY_THRESHOLD = 0.8

# Target number of words per block, subject to a range of 8 to 1,024 texts per block.
BLOCK_WORDS = 1 << 18

# Size of the shingle frequency table (16 MB), which is collected and sent to every task.
_FREQUENCY_TABLE_SIZE = 1 << 22


def find_duplicate_clusters(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, cluster id (`class_id`) and cluster row count (`class_size`).

    A cluster is a connected component of pairs whose five-word shingles align with at least the
    given `similarity`. Its id is its smallest `doc_id`, or null if all are null. Case and
    punctuation are ignored. Null text is treated as empty, and a text without words matches only
    identical texts. Repeated rows are duplicates of each other. Other columns are ignored, and
    empty input produces empty output.
    """
    labelled = _label_clusters(documents, similarity, block_words)
    clusters = labelled.groupBy("label").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    return skew_safe_join(labelled, clusters, "label").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from `find_duplicate_clusters`.

    The row with the smallest `doc_id` is kept. Ties are broken by text hash, then by row hash. The
    join key combines the id and text digest, so a large group of duplicates is not a hot key.
    """
    labelled = _label_clusters(documents, similarity, block_words)
    canonical = F.min(expr("struct(doc_id IS NULL, doc_id, digest)"))
    clusters = labelled.groupBy("label").agg(
        canonical.alias("first"), count("*").alias("size")
    )
    duplicates = skew_safe_join(labelled, clusters.filter("size > 1"), "label").groupBy(
        expr("struct(doc_id, digest) AS key"),
        expr("first.doc_id <=> doc_id AND first.digest = digest AS leads"),
    )
    keys_to_drop = stage_lookup(
        duplicates.count().filter("NOT leads OR count > 1").drop("count")
    )

    join_key = struct("doc_id", text_digest("text").alias("digest"))
    keyed = wrapped(documents, key=join_key)
    deduplicated = unwrap_rows(keyed.join(keys_to_drop, "key", "left_anti"))

    # If several rows share a cluster's canonical key, the anti join dropped them all. Restore one.
    tied_keys, num_tied = stage_with_count(keys_to_drop.filter("leads"))
    if not num_tied:
        return deduplicated
    tied_groups = keyed.join(tied_keys, "key", "left_semi").groupBy("key")
    return deduplicated.union(
        unwrap_rows(tied_groups.agg(min_by("row", whole_row_hash()).alias("row")))
    )


def _label_clusters(
    documents: DataFrame, similarity: float, block_words: int
) -> DataFrame:
    """Return each row's `doc_id`, text `digest` and cluster `label`."""
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    texts = documents.select("doc_id", text_digest("text").alias("digest"), "text")
    sketch_col = map_texts(
        "text", _compute_sketches, "struct<length: bigint, buckets: array<bigint>>"
    )
    sketches = stage(texts.select("doc_id", "digest", sketch_col.alias("sketch")))

    unique_sketches = sketches.select("digest", "sketch.*").dropDuplicates(["digest"])
    weight = expr(f"least(greatest(length / {block_words}, 1 / 1024), 1 / 8)")
    entries = unique_sketches.select(
        "digest",
        weight.cast("decimal(8,7)").alias("weight"),
        xxhash64("digest").alias("home"),
        explode("buckets").alias("bucket"),
    )
    candidates = _build_candidate_groups(entries)
    candidate_texts = stage_lookup(candidates.select("digest").distinct())
    candidate_texts = texts.join(candidate_texts, "digest", "left_semi").dropDuplicates(
        ["digest"]
    )
    words = stage(
        candidate_texts.select(
            "digest", map_texts("text", _words, "array<int>").alias("words")
        )
    )

    edges = _find_similarity_edges(
        candidates, words, Fraction(similarity).limit_denominator(10**6)
    )
    labels = connected_components(edges).toDF("digest", "label")
    labelled = sketches.join(labels, "digest", "left")
    return stage(
        labelled.selectExpr("doc_id", "digest", "coalesce(label, digest) AS label")
    )


def _find_similarity_edges(
    candidates: DataFrame, words: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return digest pairs that connect all similar texts within each candidate group."""
    group_sizes = candidates.groupBy("pivot").agg(
        expr("int(ceil(sum(weight))) AS blocks")
    )
    oversized, num_oversized = stage_with_count(group_sizes.filter("blocks > 1"))
    candidates = candidates.join(oversized, "pivot", "left").fillna({"blocks": 1})
    block_ids_sql = (
        "if(settled, sequence(0, blocks - 1), array(pmod(hash(digest), blocks)))"
    )
    edges = _align_candidates(
        candidates.withColumn("tile", explode(expr(block_ids_sql))), words, similarity
    )
    if num_oversized:
        texts = _assign_primary_groups(candidates.filter("blocks > 1"), edges)
        candidates = _build_candidate_groups(
            _select_prefix_shingles(texts.join(words, "digest"), similarity)
        )
        edges = edges.union(
            _align_candidates(_build_block_pairs(candidates), words, similarity)
        )
    return edges.select("digest", "root")


def _build_candidate_groups(entries: DataFrame) -> DataFrame:
    """Return each `pivot` with the `digest` and `weight` of every text in its buckets.

    Texts with the same `home` are already connected, so buckets with a single `home` value are
    skipped. `settled` is true when a text has the same `home` as the pivot.
    """
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("company"), expr("min(home) < max(home) AS mixed")
    )
    texts = stage(
        skew_safe_join(entries, buckets.filter("mixed"), "bucket")
        .groupBy("digest", "weight", "home")
        .agg(F.sum("company").alias("company"), collect_list("bucket").alias("buckets"))
    )
    entries = texts.withColumn("bucket", explode("buckets")).drop("buckets")
    pivots = entries.groupBy("bucket").agg(
        expr("max(struct(company, digest, home)) AS best")
    )
    candidates = skew_safe_join(entries, pivots, "bucket").selectExpr(
        "best.digest AS pivot", "digest", "weight", "home = best.home AS settled"
    )
    return stage(candidates.distinct())


def _assign_primary_groups(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per text, with `home` identifying its primary group.

    The primary group is the largest one whose pivot the text is connected to. If there is none,
    the text forms its own group.
    """
    joined = candidates.join(edges, ["pivot", "digest"], "left")
    primary_pivot_sql = (
        "max(if(settled OR root = pivot, struct(blocks, pivot), NULL)).pivot"
    )
    primary_group = expr(f"xxhash64(coalesce({primary_pivot_sql}, digest)) AS home")
    return joined.groupBy("digest", "weight").agg(primary_group)


def _select_prefix_shingles(texts: DataFrame, similarity: Fraction) -> DataFrame:
    """Emit enough of a text's rarest shingles as `bucket` rows that any similar text shares one.

    Prefix filtering is correct under any global shingle order, so approximate frequencies from a
    hashed count table are sufficient. The table never undercounts, so a shingle with a count of 1
    cannot be shared and is skipped.
    """
    texts = stage(texts)
    counts = count_cells(
        texts.select("words"),
        lambda batch: (
            shingles % _FREQUENCY_TABLE_SIZE
            for shingles in _iter_shingles(batch["words"])
        ),
        _FREQUENCY_TABLE_SIZE,
    ).astype(np.float32)

    def select_rarest(shingles: np.ndarray) -> np.ndarray:
        frequencies = counts[shingles % _FREQUENCY_TABLE_SIZE]
        prefix = np.lexsort((shingles, frequencies))[
            : int(len(shingles) * (1 - similarity)) + 1
        ]
        return np.unique(shingles[prefix[frequencies[prefix] > 1]]).view(np.int64)

    def compute_buckets(words: pa.Array) -> pa.Array:
        return pa.array(
            list(map(select_rarest, _iter_shingles(words))), pa.list_(pa.int64())
        )

    bucketed = texts.withColumn(
        "buckets", arrow_udf(compute_buckets, "array<bigint>")("words")
    )
    return (
        stage(bucketed.drop("words"))
        .withColumn("bucket", explode("buckets"))
        .drop("buckets")
    )


def _build_block_pairs(candidates: DataFrame) -> DataFrame:
    """Assign candidates to one `tile` per block pair in their group, unless both are `settled`."""

    def count_blocks(condition: str) -> Column:
        return expr(f"int(ceil(sum(if({condition}, weight, 0))))")

    group_sizes = candidates.groupBy("pivot").agg(
        count_blocks("NOT settled").alias("open"),
        count_blocks("settled").alias("closed"),
    )
    block_id_sql = (
        "if(settled, open + pmod(hash(digest), closed), pmod(hash(digest), open))"
    )
    return (
        skew_safe_join(candidates, group_sizes, "pivot")
        .withColumn("block", expr(block_id_sql))
        .withColumn(
            "other", expr("explode(sequence(0, open - 1 + if(settled, 0, closed)))")
        )
        .filter("other <> block")
        .withColumn(
            "tile", expr("bigint(greatest(block, other)) * open + least(block, other)")
        )
    )


def _align_candidates(
    candidates: DataFrame, words: DataFrame, similarity: Fraction
) -> DataFrame:
    """Cluster texts per (`pivot`, `tile`) and emit edges from each `digest` to its `root`."""

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        pivots, tiles, connected_flags, digests = (
            column.to_pylist() for column in batch.columns[:4]
        )
        return zip(
            pivots, tiles, connected_flags, digests, _iter_shingles(batch["words"])
        )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        rows = (row for batch in batches for row in iter_rows(batch))
        for (pivot, _), tile_rows in groupby(rows, itemgetter(0, 1)):
            _, _, connected_flags, digests, sequences = zip(*tile_rows)
            roots = cluster_sequences(sequences, sum(connected_flags), similarity)
            for digest, root in zip(digests, roots):
                if digest != digests[root]:
                    edges.append(
                        {"pivot": pivot, "digest": digest, "root": digests[root]}
                    )
            if len(edges) >= 10_000:
                yield pa.RecordBatch.from_pylist(edges)
                edges = []
        if edges:
            yield pa.RecordBatch.from_pylist(edges)

    tiles = candidates.join(words, "digest").select(
        "pivot", "tile", "settled", "digest", "words"
    )
    tiles = repartition_for_fanout(tiles, "pivot", "tile")
    tiles = tiles.sortWithinPartitions("pivot", "tile", desc("settled"), "digest")
    return stage(
        tiles.mapInArrow(align_partition, "pivot binary, digest binary, root binary")
    )


def _compute_sketches(texts: pa.Array) -> pa.Array:
    words = WordBatch(texts.to_pylist())
    buckets = pa.array(
        [sketch(word_hashes) for word_hashes in words.by_text()], pa.list_(pa.int64())
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), buckets], ["length", "buckets"]
    )


def _words(texts: pa.Array) -> pa.Array:
    words = WordBatch(texts.to_pylist())
    return pa.ListArray.from_arrays(
        words.bounds.astype(np.int32), words.hashes.astype(np.int32)
    )


def _iter_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    return (hash_shingles(words.values.to_numpy()) for words in texts)
