import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from salesatlas.llm import queries
from salesatlas.llm.tokens import DEFAULT_MODEL, count_tokens, load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import run_duckdb_query, get_final_plan, sql_rows


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def expected(model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    return lambda text: len(model.encode(text or ""))


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


TEXT_FRAGMENTS = st.one_of(
    st.text(max_size=6),
    st.sampled_from(
        [" ", "▁", "\r\n", "the", "ing", "<s>", "</s>", "<0x41>", "-", "=", "ab", "é"]
    ),
)
REPEATED_FRAGMENTS = st.builds(
    lambda fragment, n: fragment * n,
    TEXT_FRAGMENTS,
    st.sampled_from([1, 1, 2, 17, 600]),
)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(REPEATED_FRAGMENTS, max_size=6).map("".join), min_size=1, max_size=4
    )
)
def test_token_counts_match_sentencepiece(vocabulary, expected, texts):
    assert vocabulary.count(pa.array(texts)).to_pylist() == list(map(expected, texts))


def test_count_tokens_handles_edge_cases_duplicates_and_long_texts(
    spark, vocabulary, expected
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), " " * 50_000, "abc" * 20_000]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "N_TOKENS"), vocabulary
    )
    run_duckdb_query(
        counts_df.select("doc_id", "n_tokens"),
        [(n, expected(text)) for n, text in rows],
    )
    assert "a.b" in counts_df.columns and "Exchange" not in get_final_plan(counts_df)


def test_count_tokens_handles_empty_input(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_rejects_model_that_collapses_whitespace(model_file, tmp_path):
    # Patch the model's normalizer so that it no longer preserves consecutive spaces.
    patched_model = model_file.read_bytes().replace(
        b"\x18\x01 \x002\x00", b"\x18\x01 \x012\x00"
    )
    (tmp_path / "other.model").write_bytes(patched_model)
    with pytest.raises(ValueError, match="plain BPE"):
        load_vocabulary(str(tmp_path / "other.model"))


def test_token_counts_query_covers_all_documents(spark, data_root, expected):
    data_dir = str(data_root / "sf0.01")
    rows = [
        (doc_id, len(text.encode()), expected(text), expected(text) > 4096)
        for doc_id, text in sql_rows(data_dir, "SELECT doc_id, text FROM documents")
    ]
    run_duckdb_query(queries.token_counts(spark, data_dir), rows)
