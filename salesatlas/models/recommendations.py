"""Recommend products that each customer is likely to buy for the first time.

A purchase is modeled as two choices: a category, by customer affinity, and a product within it, by
popularity. Affinity (`taste`) is the number of products the customer has bought in a category. For
customers with few purchases, catalog-wide popularity dominates.

Customers are not scored against the whole catalog. Scores follow popularity within each ranking
scope (`shelf`), so the best new products are near the top of the customer's purchased categories or
of the catalog, with one extra candidate for each product already bought. This candidate set gives
exact results and grows linearly with the customer's purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from salesatlas.operators.joins import skew_safe_join
from salesatlas.operators.numbering import number_within_parent
from salesatlas.operators.ranking import ranking_order, top_per_group
from salesatlas.session import run_concurrently
from salesatlas.storage.scratch import checkpoint_reliably, stage

# Weight of the catalog-wide popularity prior, as an equivalent number of customer purchases.
POPULARITY_PRIOR_WEIGHT = 8.0
# Sentinel for the catalog-wide ranking scope. Category names are never empty, so it can't collide.
_ALL_CATEGORIES = ""
# Top ranks per scope: enough for all but the heaviest buyers, yet small enough to broadcast.
_RANKING_HEAD_SIZE = 500


def recommend(
    purchases: DataFrame, top_k: int = 10, front: int = _RANKING_HEAD_SIZE
) -> DataFrame:
    """Rank each customer's `top_k` most likely products among those only others have bought.

    `purchases` has one row per `clienteid` and `productoid`, with the product's `categoria`.
    """
    purchase_count = col("count")
    scope_counts = (
        _explode_ranking_scopes(purchases).groupBy("clienteid", "shelf").count()
    )
    affinities = scope_counts.select(
        "clienteid",
        "shelf",
        when(col("shelf") == _ALL_CATEGORIES, POPULARITY_PRIOR_WEIGHT)
        .otherwise(purchase_count)
        .alias("taste"),
        (purchase_count + top_k).alias("depth"),
    )
    affinities, rankings = run_concurrently(
        purchases.sparkSession,
        lambda: checkpoint_reliably(affinities),
        lambda: stage(_rank_by_popularity(purchases)),
    )
    join_keys = ["clienteid", "productoid"]
    order_by = ranking_order("score", "productoid")
    scores = (
        _generate_candidates(affinities, rankings, front)
        .groupBy(*join_keys)
        .agg(F.max("score").alias("score"))
    )
    top_products = top_per_group(
        scores.join(purchases, join_keys, "left_anti"), ["clienteid"], order_by, top_k
    )
    return top_products.select("clienteid", "rank_no", "productoid")


def backtest_recommendations(
    sales: DataFrame, cutoff: date, top_k: int = 10
) -> DataFrame:
    """Recommend from sales before `cutoff`; `hit` flags products bought on or after that date."""
    purchases = checkpoint_reliably(
        sales.groupBy("clienteid", "productoid", "categoria").agg(
            (F.min("fecha") >= lit(cutoff)).alias("hit")
        )
    )
    join_keys = ["clienteid", "productoid"]
    recommendations = recommend(purchases.filter(~col("hit")).drop("hit"), top_k)
    with_hits = recommendations.join(
        purchases.filter("hit").select(*join_keys, "hit"), join_keys, "left"
    )
    return with_hits.select(
        *recommendations.columns, coalesce("hit", lit(False)).alias("hit")
    )


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", explode(array("categoria", lit(_ALL_CATEGORIES))))


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's rank (`place`) and purchase share, per category and catalog-wide."""
    buyer_counts = checkpoint_reliably(
        _explode_ranking_scopes(purchases.groupBy("productoid", "categoria").count())
    )
    totals = buyer_counts.groupBy("shelf").agg(F.sum("count").alias("total"))
    ranked = number_within_parent(
        buyer_counts, ["shelf"], ranking_order("count", "productoid"), "place"
    )
    return skew_safe_join(ranked, totals, "shelf").selectExpr(
        "shelf", "place", "productoid", "count / total AS popularity"
    )


def _generate_candidates(
    affinities: DataFrame, rankings: DataFrame, front: int
) -> DataFrame:
    """Score the top `depth` products in each of a customer's ranking scopes.

    Each list contains enough new products on its own, so its last score is a lower bound for the
    final recommendations. Candidates below the customer's highest bound (`bar`) are pruned early.
    """
    join_keys = ["shelf", "place"]
    score = col("taste") * col("popularity")
    head_rankings = stage(rankings.filter(col("place") <= front))
    threshold = F.max(coalesce(score, lit(0.0))).over(Window.partitionBy("clienteid"))
    head_candidates = (
        affinities.withColumn("place", col("depth"))
        .join(head_rankings, join_keys, "left")
        .select(*affinities.columns, threshold.alias("bar"))
        .withColumn("place", expr(f"explode(sequence(1, least(depth, {front})))"))
        .join(head_rankings, join_keys)
        .filter(score >= col("bar"))
    )
    # Customers who have bought nearly everything need long sequences, so explode in two steps.
    tail_candidates = (
        affinities.filter(col("depth") > front)
        .withColumn("start", expr(f"explode(sequence({front + 1}, depth, {front}))"))
        .withColumn(
            "place",
            expr(f"explode(sequence(start, least(start + {front - 1}, depth)))"),
        )
        .join(rankings, join_keys)
    )
    columns = ("clienteid", "productoid", score.alias("score"))
    return head_candidates.select(*columns).union(tail_candidates.select(*columns))
