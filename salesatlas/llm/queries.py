"""Queries that run each corpus operator with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, sha2

from salesatlas.llm.decontamination import flag_contaminated
from salesatlas.llm.language import fit_language_model, identify_languages
from salesatlas.llm.main_text import extract_main_text
from salesatlas.llm.mixing import RESULT_COLUMNS, MixtureConfig, mix_sources
from salesatlas.llm.near_duplicates import find_duplicate_clusters
from salesatlas.llm.sharding import shard_evenly, stored_size
from salesatlas.llm.tokens import count_tokens, load_vocabulary
from salesatlas.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from salesatlas.llm.warc_reader import read_index, read_records, resolve_revisits
from salesatlas.llm.warc_writer import write_packages
from salesatlas.storage.scratch import new_scratch_path, stage

CONTEXT_TOKENS = 4096
NUM_SHARDS = 40

# Use 80% of the tokens so that balancing the sources mostly downsamples rather than upsamples.
TRAINING_MIX = MixtureConfig(budget=0.8, entropy=0.95, max_epochs=2)

# Hold out the labels of 20% of the documents from training so they can be used to measure accuracy.
HOLDOUT_PREDICATE = "crc32(binary(string(doc_id))) % 5 <=> 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents that do not match `HOLDOUT_PREDICATE`."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity_model(documents, labels.filter(f"NOT ({HOLDOUT_PREDICATE})"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest `doc_id` in its cluster of exact and near duplicates."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards of near-equal byte size and return each document's location and checksum."""
    plan = shard_evenly(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    sharded = plan.write(new_scratch_path(spark, "shards")).read(spark)
    return sharded.select(
        "doc_id",
        stored_size("text").alias("size"),
        expr("crc32(binary(coalesce(text, ''))) AS text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents according to `TRAINING_MIX`, returning one row per sample."""
    mixture = mix_sources(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return mixture.select("doc_id", "source", *RESULT_COLUMNS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and locate the longest match in each."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contaminated(documents, benchmark)
    return flagged.select(
        "doc_id", "contaminated", "item_id", "first_word", "last_word"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model fitted on all documents."""
    model = fit_language_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it is in the holdout set."""
    model = toxicity_model(spark, data_dir)
    return score_toxicity(read_table(spark, data_dir, "documents"), model).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with duplicates as revisit records, and read back their metadata."""
    pages = read_table(spark, data_dir, "pages")
    records = read_records(
        read_index(write_packages(pages, new_scratch_path(spark, "packages")))
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    metadata = stage(records.withColumns(payload_cols).drop("payload", "url", "date"))
    return resolve_revisits(metadata, *payload_cols).select(
        "page_id", *payload_cols, "record_type", col("original_id").alias("refers_to")
    )
