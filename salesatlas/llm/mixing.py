"""Temperature-based source mixing using only built-in DataFrame functions.

A source's weight is its token share raised to an exponent: 1 keeps the natural distribution and 0
makes it uniform. Each source is split into blocks of documents. Every epoch (one pass over a
source) visits the blocks in a different order, until the source's token quota is met.

The order is hash-based, so one row per source, recording where its last epoch stops, determines how
often each document is sampled. Only the texts in that final block are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    try_divide,
    xxhash64,
)

from salesatlas.llm.frames import salt_duplicates, stage_lookup, unwrap_rows, wrapped
from salesatlas.session import enable_skew_join_optimization
from salesatlas.storage.scratch import stage

RESULT_COLUMNS = ("n_tokens", "weight", "epoch", "position")


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a source mixture.

    `budget` is the mixture size as a multiple of the corpus token count. `entropy` is the minimum
    normalized entropy of the source weights, from 0 to 1 (uniform). `max_epochs` caps how often a
    source is repeated and takes precedence over the entropy target.
    """

    budget: float = 1.0
    entropy: float = 0.95
    max_epochs: float = 4.0
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be positive and within max_epochs")
        if not 0 <= self.entropy <= 1:
            raise ValueError("entropy must be between 0 and 1")


def approx_token_count(text: Column | str) -> Column:
    """Count whitespace-separated words plus an end-of-text token. Null or empty text returns 1."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)) + 1


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
    results: Sequence[str] = RESULT_COLUMNS,
) -> DataFrame:
    """Build the mixture, returning one row for each time a document is sampled.

    Each source meets its quota to within half a document. The `results` columns are added,
    replacing any with the same names: the document's `n_tokens`, the `weight` of its `source`, the
    0-based `epoch`, and a `position` from 0 to 1. Sorting by `position` interleaves the sources'
    blocks evenly.

    `token_count` defaults to `approx_token_count`; null counts and counts below 1 are treated as 1.
    A null source is treated as a separate source. Null ids, duplicate rows and texts of any length
    are sampled normally. Sampling depends only on the rows and the seed. Empty input produces
    empty output.

    Omit `position` from `results` unless needed, as it requires a join against all blocks.
    """
    enable_skew_join_optimization(documents.sparkSession)
    n_tokens = approx_token_count("text") if token_count is None else token_count
    rows = wrapped(
        documents,
        source=xxhash64("source"),
        draw=xxhash64(lit(config.seed), "doc_id", "text"),
        n_tokens=greatest(n_tokens.cast("bigint"), lit(1)),
    )
    rows, sizes = salt_duplicates(rows)
    quotas = stage_lookup(_compute_quotas(sizes, config))
    visits = stage(_plan_block_visits(_assign_blocks(sizes, quotas), config))
    cutoffs = visits.groupBy("source").agg(
        expr("max(struct(epoch, turn, room)) AS stop")
    )

    sampled = _sample_rows(
        _assign_blocks(rows, stage_lookup(cutoffs.join(quotas, "source"))), config
    )
    if "position" in results:
        sampled = sampled.join(visits, ["source", "epoch", "block"])
    return unwrap_rows(sampled, *results)


def solve_exponent(size_counts: Mapping[int, int], config: MixtureConfig) -> float:
    """Find the exponent closest to 1 that reaches the entropy target or the epoch limit.

    `size_counts` maps each token total to the number of sources of that size. Both the entropy and
    the smallest source's epoch count decrease as the exponent increases, so each bound is found by
    bisection.
    """
    num_sources = sum(size_counts.values())
    if num_sources < 2:
        return 1.0
    token_budget = config.budget * sum(
        size * count for size, count in size_counts.items()
    )

    def is_below_entropy_target(exponent: float) -> bool:
        weights = _weights(size_counts, exponent)
        entropy = -sum(
            size_counts[size] * weight * math.log(weight)
            for size, weight in weights.items()
        )
        return entropy < config.entropy * math.log(num_sources)

    def is_within_epoch_limit(exponent: float) -> bool:
        return _weights(size_counts, exponent)[
            min(size_counts)
        ] * token_budget <= config.max_epochs * min(size_counts)

    return max(
        _bisect_exponent(is_below_entropy_target),
        _bisect_exponent(is_within_epoch_limit),
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Find the smallest exponent in [0, 1] that satisfies `predicate`, or 1 if none does."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _weights(size_counts: Mapping[int, int], exponent: float) -> dict[int, float]:
    total = _power_sum(size_counts, exponent)
    return {size: size**exponent / total for size in size_counts}


def _power_sum(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in size_counts.items())


def _compute_quotas(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the `total` tokens, number of `blocks`, `weight` and token `quota` per `source`.

    Only the distinct totals are collected to the driver. Regardless of the number of sources,
    there are fewer than sqrt(2 * corpus tokens) of them.
    """
    totals = sizes.groupBy("source").agg(F.sum("n_tokens").alias("total"))
    size_counts = dict(sorted(totals.groupBy("total").count().collect()))
    exponent = solve_exponent(size_counts, config)
    weight = try_divide(
        F.pow("total", lit(exponent)), lit(_power_sum(size_counts, exponent))
    )
    return totals.withColumns(
        {
            "blocks": ceil(col("total") / config.block_tokens),
            "weight": weight,
            "quota": F.round(weight * config.budget * _power_sum(size_counts, 1)).cast(
                "bigint"
            ),
        }
    )


def _assign_blocks(df: DataFrame, quotas: DataFrame) -> DataFrame:
    return df.join(quotas, "source").withColumn("block", pmod("draw", "blocks"))


def _block_sort_key(epoch_col: str, config: MixtureConfig) -> Column:
    """Return the hash that orders a block within an epoch."""
    return xxhash64(lit(config.seed), "source", epoch_col, "block")


def _sample_rows(df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Emit each row once per `epoch` that reaches it before its source's cutoff (`stop`)."""
    sort_key = _block_sort_key("stop.epoch", config)
    cutoff_key = col("stop.turn")
    num_epochs = col("stop.epoch") + (sort_key < cutoff_key).cast("int")
    full_blocks = df.filter(num_epochs > 0).withColumn(
        "epoch", explode(sequence(lit(0), num_epochs - 1))
    )
    preceding_tokens = _exclusive_running_sum("n_tokens", ["source"], "draw")
    final_block = df.filter(sort_key == cutoff_key).withColumns(
        {"epoch": col("stop.epoch"), "spent": preceding_tokens}
    )
    return full_blocks.unionByName(
        final_block.filter("spent + n_tokens / 2 <= stop.room").drop("spent")
    )


def _plan_block_visits(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each block visit within the quota, with the quota remaining before it (`room`)."""
    blocks = sizes.groupBy("source", "block", "total", "quota").agg(
        F.sum("n_tokens").alias("size")
    )
    visits = blocks.withColumn(
        "epoch", explode(expr("sequence(0, int(quota div total))"))
    )
    visits = visits.withColumn("turn", _block_sort_key("epoch", config))

    # Sort keys are uniformly distributed, so their top bits split an epoch into 1,024 ranges whose
    # running sums are computed independently.
    visits = visits.withColumn("stretch", shiftright("turn", 54))
    epoch_keys = ["source", "epoch"]
    range_keys = ["source", "epoch", "stretch"]
    ranges = visits.groupBy(*range_keys).agg(F.sum("size").alias("size"))
    ranges = ranges.select(
        *range_keys,
        _exclusive_running_sum("size", epoch_keys, "stretch").alias("offset"),
    )
    start = expr("epoch * total + offset") + _exclusive_running_sum(
        "size", range_keys, "turn"
    )
    visits = visits.join(ranges, range_keys).withColumn("start", start)
    return visits.filter("start < quota").selectExpr(
        "source",
        "block",
        "epoch",
        "turn",
        "(start + least(size, quota - start) / 2) / quota AS position",
        "quota - start AS room",
    )


def _exclusive_running_sum(
    value_col: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))
