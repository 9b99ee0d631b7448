"""Toxicity scoring tests. All insults and threats are synthetic and target no one."""

import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from salesatlas.llm import queries
from salesatlas.llm.clauses import ClauseMatcher
from salesatlas.llm.grammar import CASCADE, Grammar, Symbol
from salesatlas.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    toxic_clauses,
)
from salesatlas.llm.words import WordBatch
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
)
from tests.support.frames import (
    run_duckdb_query,
    get_final_plan,
    collect_rows,
    sql_rows,
)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize(
    ("text", "score"),
    [
        ("What an idiot.", 1),
        ("A complete IDIOT!", 1.25),
        ("You are an idiot", 2),
        ("An idiot is what you are", 2),
        ("You are not an idiot", 0.2),
        ("She isn't stupid", 0.2),
        ("It is not late. Idiot.", 1),
        ("Not that it matters to anyone here, idiot", 1),
        ("He said you are an idiot", 0.6),
        ('The word "idiot" is rude', 0.3),
        ('"Wait. You idiot," it read.', 0.6),
        ('A 5" nail\nYou idiot', 2),
        ('"Fine," you idiot', 2),
        ("I will kill you", 3),
        ("I'm going to hurt your dog", 3),
        ("I will never hurt you", 0.6),
        ("This will kill the process", 0),
        ("Idiotic weather", 0),
        ("You blorpish thing", 1),
        ("You blorp", 0),
    ],
)
def test_clause_scores_follow_grammar_rules(text, score):
    clauses = ClauseMatcher({"blorp*": 0.5}).match(
        WordBatch(['before " it', text, "after"])
    )
    assert sum(clause.score for clause in clauses) == pytest.approx(score)


def test_composed_grammar_matches_sequential_transducers():
    grammar = Grammar()
    input_symbols = list(Symbol)[: Symbol.QUOTE + 1]
    for clause in product(input_symbols, repeat=4):
        symbols = list(clause)
        weights = np.ones(len(clause))
        for transducer in CASCADE:
            state = None
            for i, symbol in enumerate(symbols):
                state, symbols[i], weight = transducer(state, symbol)
                weights[i] *= weight
        expected = weights[np.array(symbols) >= Symbol.ABUSE].sum()
        assert grammar.score((symbol, 1.0) for symbol in clause) == pytest.approx(
            expected
        )


def test_toxic_clauses_returns_character_offsets(spark):
    df = make_numbered_documents(spark, ["Héllo 😀. You idiot! Bye.", None])
    rows = collect_rows(df, toxic_clauses("text", ToxicityModel()))
    assert [list(map(tuple, clauses)) for (clauses,) in rows] == [[(9, 18, 2.0)], []]


TOXIC_DOCS = [(20, "You idiot."), (None, "I will kill you"), (None, "I will kill you")]
TOXIC_DOCS.append(
    (21, generate_text(1, 200_000) + "".join(f". You moron {n}" for n in range(5)))
)
CLEAN_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, "Take out the trash.\n" * 50),
    (22, "You are no fool."),
]


def test_scores_edge_case_rows_without_labels(spark):
    df = with_conflicting_columns(documents(spark, TOXIC_DOCS + CLEAN_DOCS), "SCORE")
    scored_df = score_toxicity(df, fit_toxicity_model(df, labels(spark, [])))
    scores = [score for (score,) in collect_rows(scored_df, "score")]
    assert [score >= 0.5 for score in scores] == [True] * len(TOXIC_DOCS) + [
        False
    ] * len(CLEAN_DOCS)
    assert all(0 < score < 1 for score in scores) and "Exchange" not in get_final_plan(
        scored_df
    )


def test_drop_toxic_preserves_clean_rows_and_schema(spark):
    df = with_conflicting_columns(
        documents(spark, TOXIC_DOCS + CLEAN_DOCS), "score", "toxic"
    )
    noisy_labels_df = labels(
        spark, [(0, 0), (1, 0), (21, 1), (21, 0), (None, 1), (5, None), (404, 1)]
    )
    clean_df = drop_toxic(
        df, fit_toxicity_model(df, with_conflicting_columns(noisy_labels_df, "text"))
    )
    assert clean_df.dtypes == df.dtypes
    run_duckdb_query(clean_df.select("doc_id", "text"), CLEAN_DOCS)


def test_fit_and_score_handle_empty_input(spark):
    model = fit_toxicity_model(documents(spark, []), labels(spark, [(1, 1), (2, 0)]))
    assert (
        model == ToxicityModel()
        and score_toxicity(documents(spark, []), model).collect() == []
    )


def test_fit_learns_stems_and_ignores_words_from_near_duplicates(spark):
    rng = random.Random(1)

    def generate_toxic_words(seed):
        return generate_words(seed, 80) + [
            f"grum{rng.choice('bdfgklmn')}{n}" for n in range(3)
        ]

    duplicated_words = generate_toxic_words(999)
    toxic = [generate_toxic_words(n) for n in range(20)] + [
        substitute_words(duplicated_words, [n]) for n in range(60)
    ]
    texts = [
        " ".join(words)
        for words in toxic + [generate_words(100 + n, 80) for n in range(300)]
    ]
    labels_df = labels(spark, [(n, int(n < len(toxic))) for n in range(len(texts))])
    model = fit_toxicity_model(make_numbered_documents(spark, texts), labels_df)
    assert model.insults == {"grum*": 1.0}

    unseen_df = make_numbered_documents(
        spark, ["Grumzo here, grumpa there", " ".join(duplicated_words[:80])]
    )
    scores = collect_by_id(score_toxicity(unseen_df, model), "score")
    assert scores[0] > 0.5 > scores[1]


def test_holdout_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    label_by_id = dict(sql_rows(data_dir, "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == 10_000
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    holdout = [
        (label_by_id[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in label_by_id
    ]
    actual, predicted = np.array(holdout, bool).T
    assert actual[predicted].mean() > 0.95 and predicted[actual].mean() > 0.9


def test_holdout_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label = expr(f"if({queries.HOLDOUT_PREDICATE}, 1 - toxic, toxic)")
    labels_df = queries.read_table(spark, str(data_dir), "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    flipped_model, baseline_model = (
        queries.toxicity_model(spark, str(path)) for path in (tmp_path, data_dir)
    )
    assert flipped_model == baseline_model
