import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesatlas.llm.fingerprints import (
    WINDOW_BYTES,
    EntropyHistogram,
    fingerprint,
    fingerprint_similarity,
    compute_entropy_histogram,
    window_concentration,
    with_fingerprints,
)
from salesatlas.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import get_final_plan, collect_rows


def compute_similarities(spark, pairs):
    df = create_local_df(spark, pairs, "a string, b string")
    histogram = compute_entropy_histogram(df.selectExpr("a AS text"))
    df = df.select(*(fingerprint(name, histogram).alias(name) for name in "ab"))
    scores = collect_rows(
        df, fingerprint_similarity("a", "b"), fingerprint_similarity("b", "a")
    )
    assert all(forward == reverse for forward, reverse in scores)
    return [forward for forward, _ in scores]


def brute_force_order_scores(values):
    windows = (
        values[start : start + WINDOW_BYTES]
        for start in range(len(values) - WINDOW_BYTES + 1)
    )
    return [
        sum(round(256 * n * math.log2(n)) for n in Counter(w).values()) for w in windows
    ]


@given(st.lists(st.integers(0, 9), min_size=WINDOW_BYTES, max_size=150))
def test_rolling_entropy_matches_brute_force(values):
    assert window_concentration(
        np.array(values, np.uint8)
    ).tolist() == brute_force_order_scores(values)


def test_histogram_counts_every_window_of_every_text(spark):
    texts = [*EDGE_CASE_TEXTS, "-" * 99, *(generate_text(n % 7, 90) for n in range(12))]
    padded_texts = (
        (text or "").encode().ljust(WINDOW_BYTES, b"\xff") for text in texts
    )
    expected = Counter(
        score for text in padded_texts for score in brute_force_order_scores(text)
    )
    assert (
        compute_entropy_histogram(
            documents(spark, enumerate(texts)).repartition(3)
        ).windows
        == expected
    )


def test_ranks_rare_entropies_above_common_and_padding_last():
    common = 5000
    rare = 3000
    unseen = 1000
    padding = brute_force_order_scores(b"-" * WINDOW_BYTES)[0]
    ranks = EntropyHistogram({common: 900, rare: 4}).ranks()
    assert ranks[unseen] > ranks[rare] > ranks[common] > ranks[padding]
    ranks = EntropyHistogram().ranks()
    assert ranks[common] > ranks[rare] > ranks[unseen] > ranks[padding]


def test_reusing_histogram_reproduces_fingerprints(spark):
    corpus_df = documents(spark, [(n, generate_text(n, 400)) for n in range(9)])
    subset_df = corpus_df.filter("doc_id = 3")
    expected = collect_rows(with_fingerprints(corpus_df).filter("doc_id = 3"))
    assert (
        collect_rows(with_fingerprints(subset_df, compute_entropy_histogram(corpus_df)))
        == expected
    )
    assert collect_rows(with_fingerprints(subset_df, EntropyHistogram())) != expected


@pytest.mark.parametrize("length", [150, 20_000])
def test_similarity_approximates_overlap_fraction(spark, length):
    text = generate_text(1, length)
    other_text = generate_text(2, length)
    overlap_fractions = [1, 0.9, 0.75, 0.5, 0]
    prefix_lengths = [int(fraction * len(text)) for fraction in overlap_fractions]
    similarities = compute_similarities(
        spark, [(text, text[:n] + other_text[n : len(text)]) for n in prefix_lengths]
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[-1] < 0.02
    assert similarities == pytest.approx(overlap_fractions, abs=0.17)


def test_similarity_is_robust_to_prepended_text(spark):
    text = generate_text(1, 20_000)
    assert (
        compute_similarities(spark, [(text, f"{generate_text(2, 300)} {text}")])[0]
        > 0.95
    )


def test_appending_to_long_text_lowers_similarity(spark):
    text = generate_text(1, 300_000)
    assert (
        0.99
        < compute_similarities(spark, [(text, f"{text} {generate_text(2, 100)}")])[0]
        < 1
    )


def test_identical_texts_have_same_fingerprint_regardless_of_row_position(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "-" * 5000,
        "x" * 31,
        "x" * 32,
        *(generate_text(n, 3 * n) for n in range(1, 60)),
    ]
    rows = [(None, text) for text in texts + texts[::-1]]
    fingerprinted_df = with_fingerprints(
        with_conflicting_columns(documents(spark, rows), "Fingerprint")
    )
    pairs = {
        (text or "", digest)
        for text, digest in collect_rows(fingerprinted_df, "text", "fingerprint")
    }
    assert len(pairs) == len({digest for _, digest in pairs}) == len(texts) - 1
    assert fingerprinted_df.count() == len(rows) and "Exchange" not in get_final_plan(
        fingerprinted_df
    )


def test_similarity_handles_null_empty_and_short_inputs(spark):
    pairs = [(None, ""), ("a", "a"), ("a", "b"), ("", generate_text(1, 99))]
    assert compute_similarities(spark, pairs) == [1, 1, 0, 0]
    null_fingerprint_df = create_local_df(spark, [(None, "AA==")], "a string, b string")
    assert collect_rows(null_fingerprint_df, fingerprint_similarity("a", "b")) == [
        (None,)
    ]


def test_handles_empty_input(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
