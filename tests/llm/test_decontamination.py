import random
from itertools import combinations

import numpy as np

from salesatlas.llm import decontamination, queries
from salesatlas.llm.decontamination import (
    SEED_MASKS,
    MAX_SUBSTITUTIONS,
    WINDOW_WORDS,
    drop_contaminated,
    flag_contaminated,
)
from salesatlas.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_words,
    substitute_words,
    generate_text,
    with_conflicting_columns,
    extract_words,
)
from tests.support.frames import run_duckdb_query, sql_rows


def benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def has_overlap(text, item):
    """Check by brute force whether any pair of word windows from the two texts has enough matches."""
    doc_hashes, item_hashes = (
        np.array([hash(word) for word in extract_words(t)]) for t in (text, item)
    )
    matches = np.pad(doc_hashes[:, None] == item_hashes, WINDOW_WORDS).astype(np.int8)
    match_counts = sum(
        matches[i : i - WINDOW_WORDS, i : i - WINDOW_WORDS] for i in range(WINDOW_WORDS)
    )
    return len(item_hashes) >= 8 and bool(
        match_counts.max() >= min(WINDOW_WORDS - MAX_SUBSTITUTIONS, len(item_hashes))
    )


def test_seed_masks_tolerate_all_allowed_substitutions():
    for positions in combinations(range(WINDOW_WORDS), MAX_SUBSTITUTIONS):
        shifted_masks = (
            ("0" * i + mask).ljust(WINDOW_WORDS, "0")
            for mask in SEED_MASKS
            for i in range(WINDOW_WORDS)
        )
        assert any(
            len(mask) == WINDOW_WORDS and all(mask[p] == "0" for p in positions)
            for mask in shifted_masks
        )


def test_flags_overlap_with_any_two_substitutions_but_not_three(spark):
    item = generate_words(1, 13)
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            generate_words(2, 9)
            + substitute_words(item, positions)
            + generate_words(3, 9)
        )
        for positions in edits
    ]
    benchmark_df = benchmark(spark, [(1, " ".join(item))])
    actual = collect_by_id(
        flag_contaminated(make_numbered_documents(spark, texts), benchmark_df),
        "contaminated",
    )
    assert actual == {
        doc_id: len(positions) == 2 for doc_id, positions in enumerate(edits)
    }


def test_flags_match_brute_force_with_saturated_filter(spark, scattered, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_ORDER", 7)
    rng = random.Random(2)
    items = [
        " ".join(generate_words(seed, rng.randint(5, 30), vocabulary=3))
        for seed in range(12)
    ]
    texts = [
        " ".join(generate_words(100 + n, rng.randint(0, 60), vocabulary=3))
        for n in range(200)
    ]
    expected = {
        n: any(has_overlap(text, item) for item in items)
        for n, text in enumerate(texts)
    }
    assert 20 < sum(expected.values()) < 180
    benchmark_df = benchmark(spark, enumerate(items))
    flagged_df = flag_contaminated(make_numbered_documents(spark, texts), benchmark_df)
    assert collect_by_id(flagged_df, "contaminated") == expected


ITEM = generate_text(1, 40)
SHORT_ITEM = generate_text(2, 9)
BENCHMARK_ITEMS = [
    (7, ITEM),
    (5, ITEM),
    (5, ITEM),
    (None, SHORT_ITEM),
    (1, None),
    (2, ""),
    (3, "one two"),
]
CONTAMINATED_DOCS = [
    (20, f"Intro: {ITEM.upper().replace(' ', ', ')}."),
    (None, " ".join(substitute_words(ITEM.split(), range(5, 38, 7)))),
    (21, f"{generate_text(3, 200_000)} {ITEM}"),
    (22, SHORT_ITEM),
    (22, SHORT_ITEM),
]
CLEAN_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (22, "A leak's id"),
    (23, generate_text(1, 10)),
    (24, generate_text(2, 8)),
]


def test_handles_edge_cases_and_reports_longest_overlap_span(spark):
    df = with_conflicting_columns(
        documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS),
        "item_id",
        "Contaminated",
        "seed",
    )
    flagged_df = flag_contaminated(
        df, with_conflicting_columns(benchmark(spark, BENCHMARK_ITEMS), "word")
    )
    expected = [
        (20, True, 5, 1, 40),
        (None, True, 5, 0, 39),
        (21, True, 5, 200_000, 200_039),
    ]
    expected += [(22, True, None, 0, 8)] * 2 + [
        (n, False, None, None, None) for n, _ in CLEAN_DOCS
    ]
    columns = ("doc_id", "contaminated", "item_id", "first_word", "last_word")
    run_duckdb_query(flagged_df.select(*columns), expected)


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    df = with_conflicting_columns(
        documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS), "item_id"
    )
    clean_df = drop_contaminated(df, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.dtypes == df.dtypes
    run_duckdb_query(clean_df.select("doc_id", "text"), CLEAN_DOCS)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, CONTAMINATED_DOCS[:2]), benchmark(spark, [])
        ).count()
        == 2
    )


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    items = [text for (text,) in sql_rows(data_dir, "SELECT text FROM benchmark")]
    expected = {
        doc_id: any(has_overlap(text, item) for item in items)
        for doc_id, text in sql_rows(data_dir, "SELECT doc_id, text FROM documents")
    }
    assert any(expected.values())
    assert (
        collect_by_id(queries.benchmark_contamination(spark, data_dir), "contaminated")
        == expected
    )
