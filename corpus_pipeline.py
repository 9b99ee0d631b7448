"""From raw documents to the shards of a training corpus.

Each stage consumes the full output of the previous one and is materialized to shared cluster
storage before the next starts, so an executor failure only recomputes part of a single stage.

All stages treat null text as empty, allow nulls in any other column, pass extra columns through
regardless of their names, and return empty output for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesatlas.llm.decontamination import drop_contaminated
from salesatlas.llm.mixing import mix_sources
from salesatlas.llm.near_duplicates import drop_near_duplicates
from salesatlas.llm.queries import NUM_SHARDS, TRAINING_MIX, read_table, toxicity_model
from salesatlas.llm.sharding import shard_evenly
from salesatlas.llm.toxicity import drop_toxic
from salesatlas.session import build_session
from salesatlas.storage.scratch import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest ID."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. Documents from small sources may appear twice."""
    return mix_sources(docs, TRAINING_MIX, results=())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to balanced shards, adding or overwriting the `shard` and `slot` columns."""
    return shard_evenly(docs, NUM_SHARDS).rows


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the corpus from the `documents`, `labels` and `benchmark` tables in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="new folder, which gets a subfolder for each shard"
    )
    options = parser.parse_args(argv)
    run(build_session(), options.tables).write.partitionBy("shard").parquet(
        options.output
    )


if __name__ == "__main__":
    main()
