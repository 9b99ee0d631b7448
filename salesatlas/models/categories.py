"""Predict product categories from descriptions with leave-one-out naive Bayes.

The model consists only of word counts per category. Subtracting a product's own words therefore
gives exactly the model trained without its label, so all products are scored in a single pass.
A product's candidates are the categories that share a word with it, plus the majority category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    nullif,
    regexp_extract_all,
    struct,
)

from salesatlas.functions.text import category_label, null_to_empty
from salesatlas.schema import NO_CATEGORY
from salesatlas.session import run_concurrently
from salesatlas.storage.scratch import observed, checkpoint_reliably, stage

# Dirichlet smoothing: total pseudo-count per category, distributed by catalog-wide word frequency.
SMOOTHING_WORDS = 200.0
_WORD_PATTERN = r"[\p{L}\p{M}\d]+"


def predict_categories(products: DataFrame) -> DataFrame:
    """Each product's `known_category`, if any, its `predicted_category` and the `confidence`.

    Where the two differ with high confidence, the stored category is doubtful.
    """
    words = regexp_extract_all(
        lower(null_to_empty("descripcion")), lit(_WORD_PATTERN), 0
    )
    tokenized = products.repartition("productoid").select(
        "productoid",
        nullif(category_label("categoria"), lit(NO_CATEGORY)).alias("known_category"),
        array_distinct(words).alias("words"),
    )
    tokenized = tokenized.withColumn("length", F.size("words"))
    tokenized, observation = observed(tokenized, words=F.sum("length"))
    tokenized = checkpoint_reliably(tokenized)

    scores = _score_categories(tokenized, observation.get["words"] or 1)
    product_window = Window.partitionBy("productoid")
    odds = exp(col("score") - F.max("score").over(product_window))
    predictions = (
        scores.withColumn("odds", odds)
        .groupBy("productoid")
        .agg(
            max_by("category", struct("score", "category")).alias("predicted_category"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
    return tokenized.drop("words", "length").join(predictions, "productoid", "left")


def _word_counts(product_words: DataFrame, total_words: int) -> DataFrame:
    """Return the `count` per word and category, with the word's `smoothing` pseudo-count."""
    counts = product_words.groupBy(
        "word", col("known_category").alias("category")
    ).count()
    frequency = F.sum("count").over(Window.partitionBy("word")) / total_words
    return counts.withColumn("smoothing", frequency * SMOOTHING_WORDS).dropna(
        subset="category"
    )


def _category_sizes(tokenized: DataFrame) -> DataFrame:
    """Return each category's product count (`size`) and word count (`total_length`)."""
    by_category = tokenized.groupBy(col("known_category").alias("category"))
    sizes = by_category.agg(
        count("*").alias("size"), F.sum("length").alias("total_length")
    )
    return sizes.dropna(subset="category")


def _leave_one_out_majority_category(sizes: DataFrame) -> Column:
    """Return the largest category excluding a product's own label, always one of the top two."""

    def build_candidate(category: str, size: int) -> Column:
        is_own_label = col("known_category").eqNullSafe(category).cast("int")
        return struct(
            (size - is_own_label).alias("size"), lit(category).alias("category")
        )

    top_two = (
        sizes.orderBy(desc("size"), desc("category")).select("category", "size").take(2)
    )
    if not top_two:
        return lit(None).cast("string")
    return array_max(array(*(build_candidate(*row) for row in top_two)))["category"]


def _score_categories(tokenized: DataFrame, total_words: int) -> DataFrame:
    """Compute the leave-one-out log-likelihood of each product's candidate categories."""
    product_words = tokenized.withColumn("word", explode("words"))
    word_counts, sizes = run_concurrently(
        tokenized.sparkSession,
        lambda: stage(_word_counts(product_words, total_words)),
        lambda: stage(_category_sizes(tokenized)),
    )
    candidate_cols = ("productoid", "known_category", "length", "category")
    is_own_label = col("category").eqNullSafe(col("known_category")).cast("int")
    word_candidates = (
        product_words.join(word_counts, "word")
        .filter(col("count") > is_own_label)
        .select(
            *candidate_cols,
            log1p((col("count") - is_own_label) / col("smoothing")).alias("weight"),
        )
    )
    majority_candidates = tokenized.withColumn(
        "category", _leave_one_out_majority_category(sizes)
    )
    candidates = (
        word_candidates.union(majority_candidates.select(*candidate_cols, lit(0.0)))
        .groupBy(*candidate_cols)
        .agg(F.sum("weight").alias("evidence"))
        .join(sizes, "category")
        .filter(col("size") > is_own_label)
    )
    leave_one_out_length = col("total_length") - is_own_label * col("length")
    length_penalty = col("length") * log1p(leave_one_out_length / SMOOTHING_WORDS)
    # Cast to single precision so that floating-point summation order doesn't break ties.
    score = (log(col("size") - is_own_label) - length_penalty + col("evidence")).cast(
        "float"
    )
    return candidates.select("productoid", "category", score.alias("score"))
