"""Market basket analysis. A basket is the set of distinct products in an order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    desc,
    explode,
    expr,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from salesatlas.operators.joins import skew_safe_join
from salesatlas.operators.numbering import running_totals
from salesatlas.operators.packed import KeyFilter
from salesatlas.operators.ranking import ranking_order, top_per_group
from salesatlas.operators.rows import repartition_for_fanout, union_all
from salesatlas.session import run_concurrently
from salesatlas.storage.scratch import checkpoint_reliably, stage, stage_with_count

# Maximum basket size for which a single task generates all product pairs.
_LISTED_PRODUCTS = 512

# Larger baskets are split into blocks of about this size to parallelize pair generation.
_PRODUCTS_PER_BLOCK = 128

_ITEM_COLUMNS = ["ordenid", "productoid"]
_PAIR_COLUMNS = ("productoid", "companion_id")


def find_top_copurchases(
    lines: DataFrame, count: int = 5, min_shared_orders: int = 2
) -> DataFrame:
    """Return each product's top `count` co-purchased products, with `shared_orders` and `lift`.

    Pairs in small baskets are counted once and emitted in both directions.
    `_add_large_basket_pairs` handles the rest, so counts are exact for any basket size.
    """
    items = stage(lines.select("ordenid", "productoid").distinct(), compact=True)
    product_counts, (basket_sizes, basket_count) = run_concurrently(
        lines.sparkSession,
        lambda: stage(
            items.groupBy("productoid").agg(F.count("*").alias("own_baskets"))
        ),
        lambda: stage_with_count(
            items.groupBy("ordenid").agg(F.count("*").alias("size"))
        ),
    )
    frequent_products = product_counts.filter(
        col("own_baskets") >= min_shared_orders
    ).select("productoid")
    items = KeyFilter(frequent_products, frequent_products.count()).keep(
        items, "productoid"
    )
    small_basket_ids = basket_sizes.filter(
        col("size").between(2, _LISTED_PRODUCTS)
    ).select("ordenid")
    small_basket_items = KeyFilter(small_basket_ids, basket_count).keep(
        items, "ordenid"
    )
    large_basket_sizes = stage(basket_sizes.filter(col("size") > _LISTED_PRODUCTS))
    large_basket_items, large_basket_item_count = stage_with_count(
        items.join(large_basket_sizes, "ordenid")
    )

    pair_counts = _count_product_pairs(small_basket_items)
    if large_basket_item_count:
        pair_counts = _add_large_basket_pairs(
            stage(pair_counts, compact=True), large_basket_items, count
        )
    pair_counts = pair_counts.filter(col("shared_orders") >= min_shared_orders)
    sort_order = ranking_order("shared_orders", "companion_id")
    lift = expr(
        f"double(shared_orders) * {basket_count} / (double(own_baskets) * companion_baskets)"
    )
    return (
        top_per_group(pair_counts, ["productoid"], sort_order, count)
        .join(product_counts, "productoid")
        .join(product_counts.toDF("companion_id", "companion_baskets"), "companion_id")
        .select(
            "productoid", "rank_no", "companion_id", "shared_orders", lift.alias("lift")
        )
    )


def find_frequent_itemsets(
    lines: DataFrame, min_support: float = 0.001, min_orders: int = 10
) -> DataFrame:
    """Return all itemsets of two or more products that meet both `min_support` and `min_orders`.

    Frequent itemsets are extended one product at a time, in key order. Each row tracks a basket,
    an itemset it contains and the remaining candidate extensions. Support is counted with a
    regular aggregation, so no task has to hold every basket of a popular product.
    """
    items, basket_count = run_concurrently(
        lines.sparkSession,
        lambda: checkpoint_reliably(lines.select("ordenid", "productoid").distinct()),
        lines.select("ordenid").distinct().count,
    )
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * basket_count))

    # Pruning infrequent products bounds each basket to `mean size / support` items.
    frequent_products = stage(
        items.groupBy("productoid").count().filter(col("count") >= min_count)
    )
    baskets = (
        items.join(frequent_products, "productoid", "left_semi")
        .groupBy("ordenid")
        .agg(sort_array(collect_list("productoid")).alias("rest"))
        .select("ordenid", array().cast("array<bigint>").alias("products"), "rest")
    )
    prefixes = _extend_itemsets(baskets)
    itemsets_by_level = []
    while True:
        candidate_counts = (
            prefixes.select("products", explode("rest").alias("last"))
            .groupBy("products", "last")
            .agg(F.count("*").alias("order_count"))
        )
        frequent_itemsets, itemset_count = stage_with_count(
            candidate_counts.filter(col("order_count") >= min_count)
        )
        itemsets_by_level.append(
            frequent_itemsets.selectExpr(
                "array_append(products, last) AS products", "order_count"
            )
        )
        # Stop when this level has too few frequent itemsets to be the subsets of a larger one.
        if itemset_count <= len(itemsets_by_level) + 1:
            break
        extensions = frequent_itemsets.groupBy("products").agg(
            collect_list("last").alias("followers")
        )
        extendable_prefixes = skew_safe_join(
            prefixes.filter(size("rest") > 1), extensions, "products"
        )
        prefixes = _extend_itemsets(
            extendable_prefixes.withColumn("rest", array_intersect("rest", "followers"))
        )

    support = col("order_count") / max(basket_count, 1)
    return union_all(*itemsets_by_level).select(
        "products",
        size("products").alias("set_size"),
        "order_count",
        support.alias("support"),
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by each product in `rest`, keeping results that can be extended again.

    Repartitions by basket and itemset so that no single task has to expand a large basket.
    """
    extended = itemsets.select("*", posexplode("rest")).filter(
        col("pos") + 1 < size("rest")
    )
    extended = extended.select(
        "ordenid",
        array_append("products", col("col")).alias("products"),
        F.slice("rest", col("pos") + 2, size("rest")).alias("rest"),
    )
    return checkpoint_reliably(repartition_for_fanout(extended, "ordenid", "products"))


def _count_product_pairs(items: DataFrame) -> DataFrame:
    """Count the baskets containing each product pair, emitting the pair in both directions."""
    baskets = (
        repartition_for_fanout(items, "ordenid")
        .groupBy("ordenid")
        .agg(sort_array(collect_list("productoid")).alias("basket"))
    )
    return (
        baskets.selectExpr("basket", "posexplode(basket) AS (pos, low)")
        .selectExpr("low", "explode(slice(basket, pos + 2, size(basket))) AS high")
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared_orders"))
        .selectExpr(
            f"stack(2, low, high, high, low) AS ({', '.join(_PAIR_COLUMNS)})",
            "shared_orders",
        )
    )


def _add_large_basket_pairs(
    small_basket_pairs: DataFrame, items: DataFrame, count: int
) -> DataFrame:
    """Add co-occurrences from large baskets to the pair counts from small baskets.

    Within each large basket, every product is paired with the candidates from
    `_select_candidate_items`, and pairs are pre-aggregated before the shuffle. Shared baskets in
    which the companion was pruned are then added back to the counts.
    """

    def sum_pair_counts(*pair_dfs: DataFrame) -> DataFrame:
        return (
            union_all(*pair_dfs)
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.sum("shared_orders").alias("shared_orders"))
        )

    product_filter = KeyFilter(items.select("productoid"), items.count())
    matched_pairs = product_filter.keep(small_basket_pairs, "productoid")
    unaffected_pairs = product_filter.drop(small_basket_pairs, "productoid").union(
        product_filter.drop(matched_pairs, "companion_id")
    )

    candidates = stage(_select_candidate_items(items, count))
    partial_counts = stage(
        sum_pair_counts(
            _pairs(items, candidates),
            product_filter.keep(matched_pairs, "companion_id"),
        )
    )
    pruned_items = items.join(candidates, _ITEM_COLUMNS, "left_anti")
    pruned_items = stage(
        pruned_items.selectExpr("ordenid", "productoid AS companion_id")
    )
    uncounted_pairs = partial_counts.join(pruned_items, "companion_id").join(
        items, _ITEM_COLUMNS, "left_semi"
    )
    return union_all(
        unaffected_pairs,
        sum_pair_counts(
            partial_counts,
            uncounted_pairs.selectExpr(*_PAIR_COLUMNS, "1 AS shared_orders"),
        ),
    )


def _select_candidate_items(items: DataFrame, count: int) -> DataFrame:
    """Select the basket items that could rank in another product's top `count` co-purchases.

    Items in a basket are grouped by a signature of the larger baskets that also contain them. In
    the smallest basket a pair shares, any item with the companion's signature co-occurs with the
    product at least as often. Only the lowest keys per signature are therefore candidates, which
    avoids a quadratic number of pairs for very large, similar orders.
    """
    basket_hash = xxhash64("ordenid").cast("decimal(28,0)")
    sort_order = [desc("size"), "ordenid"]
    signatures = running_totals(
        items, sort_order, {"kind": basket_hash}, within=["productoid"]
    )
    # Keep `count + 1` because a product may have the same signature as its companions.
    candidates = top_per_group(
        signatures, ["ordenid", "kind"], [col("productoid")], count + 1
    )
    return candidates.select(*items.columns)


def _pairs(items: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the baskets in which each product co-occurs with each candidate."""
    num_blocks_expr = f"int(ceil(size / {_PRODUCTS_PER_BLOCK}))"
    products = items.selectExpr(
        "ordenid", "productoid", f"pmod(hash(productoid), {num_blocks_expr}) block"
    )
    companions = candidates.selectExpr(
        "ordenid",
        "productoid AS companion_id",
        f"explode(sequence(0, {num_blocks_expr} - 1)) AS block",
    )
    return (
        repartition_for_fanout(products, "ordenid", "block")
        .hint("merge")
        .join(companions, ["ordenid", "block"])
        .filter("productoid <> companion_id")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared_orders"))
    )
