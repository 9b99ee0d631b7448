import subprocess
import sys

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import lit, unhex

from salesatlas.llm import frames
from salesatlas.llm.clauses import ClauseMatcher
from salesatlas.llm.language import LanguageModel
from salesatlas.llm.main_text import article_text
from salesatlas.llm.tokens import Vocabulary
from salesatlas.llm.words import WordBatch, utf8_bytes
from tests.llm.corpus import extract_words
from tests.support.frames import get_final_plan, collect_rows


@given(st.lists(st.text("abAÑñж1 .\n_😀", max_size=30), max_size=6))
def test_words_map_one_to_one_to_hashes(texts):
    words = WordBatch(texts)
    expected = [word for text in texts for word in extract_words(text)]
    assert words.spellings() == expected
    assert [len(text) for text in words.by_text()] == [
        len(extract_words(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_word_hash_is_independent_of_batch_contents():
    single_word_batch = WordBatch(["stem"])
    mixed_batch = WordBatch(["漢字", "other STEMS"])
    assert mixed_batch.spellings() == ["漢", "字", "other", "stems"]
    assert mixed_batch.stem_hashes([3], 4) == single_word_batch.hashes


@given(st.lists(st.text(max_size=40), min_size=1), st.integers(1, 60))
def test_slices_cover_every_text_once(texts, slice_size):
    array = pa.array(texts)
    chunks = [
        array[text_slice] for text_slice in frames.iter_text_slices(array, slice_size)
    ]
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert (
        b"".join(utf8_bytes(chunk)[0].tobytes() for chunk in chunks)
        == "".join(texts).encode()
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("text")
    )
    passthrough_col = frames.map_texts(
        "text", lambda texts: pa.array(texts.to_pylist()), "string"
    )
    assert collect_rows(invalid_df.select(passthrough_col)) == [("a�b",)]


def test_lookup_is_broadcast_only_within_row_threshold(spark, scattered, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    plans = [
        get_final_plan(
            spark.range(100).join(frames.stage_lookup(spark.range(num_rows)), "id")
        )
        for num_rows in (10, 11)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(
        (article_text, ClauseMatcher({}), LanguageModel, Vocabulary)
    )
    script = (
        "import pickle, sys; sys.modules['salesatlas'] = sys.modules['sentencepiece'] = None;"
        "print(pickle.load(sys.stdin.buffer)[0]('<p>Text</p>'))"
    )
    result = subprocess.run(
        [sys.executable, "-c", script], input=pickled, capture_output=True
    )
    assert result.stdout.strip() == b"Text", result.stderr
