"""Helpers for small synthetic corpora, including edge cases that every operator must handle."""

import random
import re

from pyspark.sql.functions import lit

from salesatlas.session import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "!?",
    "a",
    "ñandú 漢字 😀\0",
    "one two three four",
]


def generate_words(seed, length, vocabulary=5000):
    """Generate `length` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def generate_text(seed, length):
    return " ".join(generate_words(seed, length))


def substitute_words(words, positions):
    return [
        f"x{position}{word}" if position in positions else word
        for position, word in enumerate(words)
    ]


def extract_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text, lang, source) rows; lang and source are optional."""
    padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
    return create_local_df(spark, padded_rows, DOCUMENT_SCHEMA)


def make_numbered_documents(spark, texts):
    return documents(spark, enumerate(texts))


def pages(spark, rows):
    return create_local_df(spark, rows, "page_id bigint, url string, html string")


def with_conflicting_columns(df, *names):
    """Add columns whose names are likely to collide or need quoting, plus any in `names`."""
    for name in ("row", "digest", "a.b", "count", *names):
        df = df.withColumn(name, lit(f"own {name}"))
    return df


def collect_by_id(df, column, key="doc_id"):
    return {row[key]: row[column] for row in df.collect()}
