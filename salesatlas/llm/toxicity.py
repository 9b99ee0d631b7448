"""Score toxicity from the clauses matched by a weighted finite-state grammar.

Training uses labels in two ways. It extends the grammar's insult lexicon with words and stems, in
any language, that are far more frequent in toxic texts than in clean ones. It also calibrates the
score from clause evidence and text length. Without labels, only the built-in lexicon is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, xxhash64

from salesatlas.llm.clauses import STEM_WILDCARD, ClauseMatcher
from salesatlas.llm.frames import map_texts, stage_lookup, sanitize_text
from salesatlas.llm.order_minhash import hash_shingles
from salesatlas.llm.words import WordBatch
from salesatlas.storage.scratch import observed, stage

THRESHOLD = 0.5

# Maximum number of labelled documents used for training, sampled by id hash.
MAX_EXAMPLES = 20_000

# A learned insult must be at least `MIN_LIFT` times as frequent in toxic texts as in clean ones,
# with a log-likelihood ratio of at least `MIN_SURPRISE`.
MIN_LIFT = 10.0
MIN_SURPRISE = 12.0
STEM_LETTERS = range(2, 11)

# Prior weights for the bias, evidence and length features. With these, two insults or one targeted
# insult make a typical-length text toxic, but a single untargeted insult doesn't.
DEFAULT_CALIBRATION = (-4.0, 5.0, -0.5)
_ORDINARY_WORDS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for learned `insults` (words or stems like `idiot*`) and calibration coefficients."""

    insults: Mapping[str, float] = field(default_factory=dict)
    calibration: tuple[float, float, float] = DEFAULT_CALIBRATION


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. Returns the default
    model unless both classes are present.
    """
    labels_df = labels.select("doc_id", col("toxic").cast("int")).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels_df = labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts_df = documents.select("doc_id", sanitize_text("text").alias("text"))
    examples = texts_df.join(broadcast(sampled_labels_df), "doc_id").groupBy("text")
    examples, observation = observed(
        examples.agg(F.max("toxic").alias("toxic")),
        mixed=F.min("toxic") < F.max("toxic"),
    )
    examples = stage(examples)
    if not observation.get["mixed"]:
        return ToxicityModel()

    model = ToxicityModel(_learn_insults(examples))
    matcher = ClauseMatcher(model.insults)
    features = map_texts(
        "text",
        lambda texts: pa.array(list(_extract_features(matcher, texts))),
        "array<double>",
    )
    training_df = stage(
        examples.select(xxhash64("text").alias("draw"), features.alias("x"), "toxic")
    )
    _, features, targets = zip(*training_df.orderBy("draw").take(max_examples))
    return replace(model, calibration=_calibrate(np.array(features), np.array(targets)))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null text is treated as empty."""
    matcher = ClauseMatcher(model.insults)
    calibration = np.array(model.calibration)
    return map_texts(
        text,
        lambda texts: pa.array(
            _sigmoid(_extract_features(matcher, texts) @ calibration)
        ),
        "double",
    )


def toxic_clauses(text: Column | str, model: ToxicityModel) -> Column:
    """Return the matched clauses in order, with `start` and `end` character offsets and `score`."""
    matcher = ClauseMatcher(model.insults)
    clause_type = pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
    )

    def match_clauses(texts: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        for text_idx, *span in matcher.match(WordBatch(texts.to_pylist())):
            matches[text_idx].append(tuple(span))
        return pa.array(matches, pa.list_(clause_type))

    return map_texts(
        text, match_clauses, "array<struct<start: bigint, end: bigint, score: double>>"
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the `toxicity_score` of `text`, replacing any column of that name.

    Requires no shuffle and preserves all rows, including duplicates.
    """
    return documents.withColumn("score", toxicity_score("text", model))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the documents that score below `THRESHOLD`, leaving the schema unchanged."""
    return documents.filter(toxicity_score("text", model) < THRESHOLD)


def _extract_features(matcher: ClauseMatcher, texts: pa.Array) -> np.ndarray:
    """Return bias, evidence and length features for each text. Duplicate clauses count once."""
    strings = texts.to_pylist()
    words = WordBatch(strings)
    evidence = np.zeros(len(strings))
    clause_scores = {
        (i, strings[i][start:end]): score
        for i, start, end, score in matcher.match(words)
    }
    for (text_idx, _), score in clause_scores.items():
        evidence[text_idx] += score
    relative_length = np.diff(words.bounds) / _ORDINARY_WORDS
    return np.column_stack(
        [np.ones(len(strings)), np.log1p(evidence), np.log1p(relative_length)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(features: np.ndarray, targets: np.ndarray) -> tuple[float, float, float]:
    """Fit logistic regression by damped Newton steps, with a unit Gaussian prior at the defaults."""
    weights = prior_mean = np.array(DEFAULT_CALIBRATION)
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (targets - probs) - (weights - prior_mean)
        neg_hessian = features.T * (probs * (1 - probs)) @ features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(neg_hessian, gradient)
        weights = weights + step / max(np.abs(step).max(), 1.0)
    return tuple(weights.round(6).tolist())


def _learn_insults(examples: DataFrame) -> dict[str, float]:
    """Learn words and stems that indicate toxicity, weighted by their share of toxic occurrences.

    Each word is counted at most once per example.
    """
    tokenized = map_texts(
        "text",
        _extract_words_and_signatures,
        "struct<words: array<string>, marks: array<bigint>>",
    )
    tokenized = stage(
        examples.select(xxhash64("text").alias("id"), "toxic", tokenized.alias("of"))
    )
    word_counts_df = (
        tokenized.join(
            stage_lookup(_deduplicate_examples(tokenized)), "id", "left_semi"
        )
        .select("toxic", explode("of.words").alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
    )
    word_counts_df, observation = observed(
        word_counts_df, toxic=F.sum("toxic"), clean=F.sum("clean")
    )
    word_counts_df = stage(word_counts_df)
    totals = observation.get
    if not (totals["toxic"] and totals["clean"]):
        return {}
    prior_odds = totals["toxic"] / totals["clean"]

    stems = (
        expr(
            f"if(length(word) > {length}, left(word, {length}) || '{STEM_WILDCARD}', NULL)"
        )
        for length in STEM_LETTERS
    )
    cues_df = word_counts_df.withColumn("cue", explode(array("word", *stems))).dropna()
    cues_df = cues_df.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    has_min_lift = col("toxic") >= col("clean") * MIN_LIFT * prior_odds
    has_min_support = col("toxic") >= MIN_SURPRISE / math.log1p(1 / prior_odds)
    return _select_cues(
        cues_df.filter(has_min_lift & has_min_support).collect(), prior_odds
    )


def _extract_words_and_signatures(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words and a bottom-k signature of its shingle hashes."""
    words = WordBatch(texts.to_pylist())
    tokens = words.spellings()
    bounds = words.bounds.tolist()
    distinct_words = [
        list(set(tokens[start:end])) for start, end in zip(bounds, bounds[1:])
    ]
    signatures = [
        np.sort(hash_shingles(text))[:4].view(np.int64) for text in words.by_text()
    ]
    columns = [pa.array(distinct_words, pa.list_(pa.string())), pa.array(signatures)]
    return pa.StructArray.from_arrays(columns, ["words", "marks"])


def _deduplicate_examples(tokenized: DataFrame) -> DataFrame:
    """Return the ids of examples that have the lowest id for every hash in their signature.

    Otherwise, near-duplicates of one toxic text would make all its rare words look like insults.
    """
    hashes_df = tokenized.selectExpr("id", "array_distinct(of.marks) AS marks")
    hashes_df = hashes_df.selectExpr(
        "struct(id, size(marks) AS marks) AS owner", "explode(marks) AS mark"
    )
    min_ids_df = hashes_df.groupBy("mark").agg(F.min("owner").alias("owner"))
    return (
        min_ids_df.groupBy("owner")
        .count()
        .filter("count = owner.marks")
        .select("owner.id")
    )


def _select_cues(
    candidates: Iterable[tuple[str, int, int]], prior_odds: float
) -> dict[str, float]:
    """Greedily select cues by significance. Stems must qualify on occurrences not yet covered."""

    def log_likelihood_ratio(toxic: int, clean: int) -> float:
        expected = (
            (toxic + clean) * share / (1 + prior_odds) for share in (prior_odds, 1)
        )
        return sum(
            n * math.log(n / mean) for n, mean in zip((toxic, clean), expected) if n
        )

    def get_stems(cue: str) -> list[str]:
        term = cue.removesuffix(STEM_WILDCARD)
        return [term[:n] + STEM_WILDCARD for n in STEM_LETTERS if n < len(term)]

    def sort_key(candidate: tuple[str, int, int]) -> tuple:
        cue, toxic, clean = candidate
        return (
            -log_likelihood_ratio(toxic, clean),
            -len(cue.removesuffix(STEM_WILDCARD)),
            cue,
        )

    selected, covered_counts = {}, {}
    for cue, *counts in sorted(candidates, key=sort_key):
        toxic, clean = remaining = np.array(counts) - covered_counts.get(cue, 0)
        is_significant = (
            toxic >= clean * MIN_LIFT * prior_odds
            and log_likelihood_ratio(toxic, clean) >= MIN_SURPRISE
        )
        if is_significant and selected.keys().isdisjoint(get_stems(cue)):
            selected[cue] = round(float(toxic / (toxic + clean)), 3)
            covered_counts |= {
                stem: covered_counts.get(stem, 0) + remaining for stem in get_stems(cue)
            }
    return selected
