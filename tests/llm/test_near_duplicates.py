import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesatlas.llm import alignment, frames, queries
from salesatlas.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from salesatlas.llm.order_minhash import SKETCH_VALUES, hash_shingles, sketch
from salesatlas.llm.words import WordBatch
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    generate_words,
    substitute_words,
    generate_text,
    with_conflicting_columns,
    extract_words,
)
from tests.support.frames import run_duckdb_query, get_final_plan, sql_rows


def reference_lcs_length(first, second):
    row = np.zeros(len(second) + 1, int)
    for item in first:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (second == item))
        )
    return row[-1]


def brute_force_classes(texts):
    """Return (index, cluster ID, cluster size) per text by aligning all pairs sharing a shingle."""
    sequences, docs_by_shingle = [], defaultdict(set)
    for doc_id, text in enumerate(texts):
        words = extract_words(text) or [text or ""]
        shingles = [
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        ]
        sequences.append(np.array(shingles))
        for shingle in shingles:
            docs_by_shingle[shingle].add(doc_id)
    labels = np.arange(len(texts))
    groups = {tuple(sorted(group)) for group in docs_by_shingle.values()}
    for a, b in {pair for group in groups for pair in combinations(group, 2)}:
        first, second = sequences[a], sequences[b]
        threshold = 4 * (len(first) + len(second))
        if (
            9 * np.isin(first, second).sum()
            >= threshold
            <= 9 * reference_lcs_length(first, second)
        ):
            labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    cluster_sizes = Counter(labels.tolist())
    return [
        (doc_id, label, cluster_sizes[label])
        for doc_id, label in enumerate(labels.tolist())
    ]


def sketch_words(words):
    return sketch(WordBatch([" ".join(words)]).by_text()[0])


SEQUENCES = st.lists(st.integers(0, 3), max_size=200).map(
    lambda items: np.array(items, np.uint64)
)


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 10))
def test_banded_lcs_is_exact_when_minimum_length_is_met(first, second, slack):
    lcs_length = int(reference_lcs_length(first, second))
    assert (
        alignment.banded_lcs_length(first, second, max(lcs_length - slack, 0))
        == lcs_length
    )
    assert (
        alignment.banded_lcs_length(first, second, min(len(first), len(second)))
        <= lcs_length
    )


def test_banded_lcs_matches_reference_on_long_edited_sequences():
    rng = np.random.default_rng(1)
    for _ in range(30):
        first = rng.integers(0, 50, 600)
        shortened = np.delete(first, rng.integers(0, 600, 40))
        second = np.insert(shortened, 300, rng.integers(0, 50, 70))
        lcs_length = int(reference_lcs_length(first, second))
        assert alignment.banded_lcs_length(first, second, lcs_length) == lcs_length


@pytest.mark.parametrize(
    ("shift", "similar"), [(300, True), (1000, True), (1001, False)]
)
def test_band_widens_to_maximum_shift_allowed_by_threshold(shift, similar):
    sequence = np.arange(9000)
    assert alignment.are_similar(sequence, sequence + shift, Fraction(4, 5)) == similar


def test_sketch_collision_rate_is_fourth_power_of_similarity():
    def estimate_collision_rate(edit_fn):
        pairs = (
            (words, edit_fn(words))
            for words in (generate_words(seed, 184) for seed in range(300))
        )
        return np.mean([sketch_words(a) == sketch_words(b) for a, b in pairs])

    assert estimate_collision_rate(
        lambda words: substitute_words(words, (20, 60, 100, 140))
    ) == pytest.approx(0.8**4, abs=0.03)
    # Swapping halves or repeating a text leaves the shingle set nearly unchanged, but changes the
    # shingle order or counts.
    assert estimate_collision_rate(lambda words: words[92:] + words[:92]) < 0.15
    assert estimate_collision_rate(lambda words: words * 2) < 0.1


def test_sketch_is_independent_of_table_size(monkeypatch):
    expected = sketch_words(generate_words(1, 500))
    monkeypatch.setattr("salesatlas.llm.order_minhash._TABLE_CELLS", 1500)
    assert (
        len(expected) == SKETCH_VALUES
        and (sketch_words(generate_words(1, 500)) == expected).all()
    )


def test_clusters_match_brute_force_with_small_incidence_matrix(monkeypatch):
    monkeypatch.setattr(alignment, "_INCIDENCE_CELLS", 400)
    rng = random.Random(3)
    texts = [
        " ".join(substitute_words(generate_words(1, 100), rng.sample(range(100), 2)))
        for _ in range(40)
    ]
    sequences = [hash_shingles(words) for words in WordBatch(texts).by_text()]
    labels = alignment.cluster_sequences(sequences, 1, Fraction(4, 5))
    assert labels.tolist() == [label for _, label, _ in brute_force_classes(texts)]


@pytest.fixture(scope="module")
def families():
    """Return texts with varying degrees of duplication.

    Includes tight and loose near-duplicate clusters, a transitive chain, and texts that share
    only a long passage.
    """
    rng, texts = random.Random(5), []
    for seed, size, num_edits in ((1, 40, 1), (2, 60, 3), (3, 30, 2)):
        original = generate_words(seed, 150)
        texts += [
            substitute_words(original, rng.sample(range(150), num_edits))
            for _ in range(size)
        ]
    texts += [
        substitute_words(generate_words(4, 120), range(0, 12 * step, 6))
        for step in range(10)
    ]
    texts += [
        generate_words(5, 100)
        + generate_words(100 + n // 2, 40)
        + generate_words(n, n % 3)
        for n in range(40)
    ]
    texts += [
        generate_words(6, 12) * 10,
        substitute_words(generate_words(6, 12) * 10, [3]),
        generate_words(6, 12) * 20,
    ]
    texts += [
        generate_words(7, 200),
        generate_words(7, 200)[100:] + generate_words(7, 200)[:100],
    ]
    texts += [
        generate_words(8, 184),
        substitute_words(generate_words(8, 184), (20, 60, 100, 140)),
    ]
    texts += [
        generate_words(9, 183),
        substitute_words(generate_words(9, 183), (20, 60, 100, 140)),
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts + texts[:20]]


@pytest.mark.parametrize("block_words", [1 << 18, 1200])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, families, block_words
):
    expected = brute_force_classes(families)
    assert 30 < len({label for _, label, _ in expected}) < 150
    clusters_df = find_duplicate_clusters(
        make_numbered_documents(spark, families), block_words=block_words
    )
    run_duckdb_query(clusters_df, expected)


LONG_DOC_WORDS = generate_words(1, 60_000)
EDGE_CASE_ROWS = [
    (3, None, "first"),
    (1, "", "second"),
    (2, "?!", "wordless"),
    (4, "Two words", "short"),
    (5, "two, WORDS!", "shouted"),
    (6, generate_text(2, 50), "repeated"),
    (6, generate_text(2, 50), "repeated"),
    (6, generate_text(3, 50), "same id"),
    (None, generate_text(3, 50), "no id"),
    (None, generate_text(4, 50), "alone"),
    (9, " ".join(LONG_DOC_WORDS), "long"),
    (8, " ".join(substitute_words(LONG_DOC_WORDS, range(0, 60_000, 100))), "long copy"),
    (
        7,
        " ".join(LONG_DOC_WORDS[:30_000] + generate_words(5, 30_000)),
        "same beginning",
    ),
]


def test_assigns_clusters_to_edge_case_rows(spark, scattered):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "class_id", "label", "sketch"
    )
    cluster_ids = [1, 1, 2, 4, 4, 6, 6, 6, 6, None, 8, 8, 7]
    cluster_sizes = [2, 2, 1, 2, 2, 2, 2, 2, 2, 1, 2, 2, 1]
    run_duckdb_query(
        find_duplicate_clusters(df),
        zip((row[0] for row in EDGE_CASE_ROWS), cluster_ids, cluster_sizes),
    )


def test_keeps_one_complete_row_per_cluster(spark):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "stays")
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    expected_names = (
        "second,wordless,short,repeated,same id,alone,long copy,same beginning".split(
            ","
        )
    )
    run_duckdb_query(
        deduplicated_df.select("lang", "stays"),
        [(name, "own stays") for name in expected_names],
    )


def test_shuffles_texts_once_when_duplicates_exceed_broadcast_limit(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    texts = [generate_text(n, 30) for n in range(20)] + [generate_text(0, 30)] * 500
    deduplicated_df = drop_near_duplicates(make_numbered_documents(spark, texts))
    run_duckdb_query(deduplicated_df.select("doc_id"), [(n,) for n in range(20)])
    plan = get_final_plan(deduplicated_df)
    assert plan.count("Join") == 1 and plan.count("Exchange") == 2


def test_handles_empty_input_and_rejects_invalid_similarity(spark):
    assert find_duplicate_clusters(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="similarity"):
        find_duplicate_clusters(documents(spark, []), similarity=0)


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    ids, texts = zip(
        *sql_rows(data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    expected = [(ids[n], ids[label]) for n, label, _ in brute_force_classes(texts)]
    run_duckdb_query(queries.near_duplicate_classes(spark, data_dir), expected)
