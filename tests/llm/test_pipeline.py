import pytest

import corpus_pipeline
from salesatlas.llm.main_text import extract_main_text
from salesatlas.llm.near_duplicates import drop_near_duplicates
from salesatlas.llm.sharding import shard_evenly
from salesatlas.llm.warc_reader import find_packages, read_index, read_records
from salesatlas.llm.warc_writer import write_packages
from salesatlas.session import create_local_df
from salesatlas.storage.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    pages,
    generate_words,
    substitute_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import run_duckdb_query, collect_rows

BENCHMARK_ITEM = generate_text(1000, 30)
CLEAN_DOCS = [
    (n, generate_text(n, 100), "en", "hot" if n % 3 else f"s{n % 4}")
    for n in range(120)
]
EDGE_CASE_DOCS = [(200 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
    (None, generate_text(999, 50_000))
]
TOXIC_DOCS = [(300, f"{generate_text(300, 50)}. You idiot, I will hurt you.")]
DUPLICATE_DOCS = [
    (301, generate_text(1, 100)),
    (302, " ".join(substitute_words(generate_words(2, 100), [50]))),
    CLEAN_DOCS[3],
]
CONTAMINATED_DOCS = [
    (303, f"{generate_text(303, 50)} {BENCHMARK_ITEM} {generate_text(304, 50)}")
]


def write_corpus(spark, data_dir, rows):
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, rows), "score", "epoch", "item_id", "slot"
        ),
        "labels": create_local_df(
            spark, [(300, 1), (1, 0), (2, 0)], "doc_id bigint, toxic int"
        ),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    data_dir, docs_df = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCS + EDGE_CASE_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )
    input_dtypes, outputs = docs_df.dtypes, {}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = outputs[name] = stage(apply_stage(spark, docs_df, data_dir))

    # Empty text is treated as a duplicate of null text.
    distinct_docs = CLEAN_DOCS + EDGE_CASE_DOCS[:1] + EDGE_CASE_DOCS[2:]
    expected_by_stage = {
        "toxicity": CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        "near_duplicates": distinct_docs + CONTAMINATED_DOCS,
        "decontamination": distinct_docs,
    }
    for name, rows in expected_by_stage.items():
        run_duckdb_query(
            outputs[name].select("doc_id", "text"), [row[:2] for row in rows]
        )

    mixed_rows = collect_rows(outputs["mixing"], "doc_id", "text")
    assert set(mixed_rows) <= {row[:2] for row in distinct_docs} and len(
        set(mixed_rows)
    ) < len(mixed_rows)
    run_duckdb_query(docs_df.select("doc_id", "text"), mixed_rows)
    assert docs_df.select("shard", "slot").distinct().count() == len(mixed_rows)

    corpus_pipeline.main([data_dir, f"{tmp_path}/corpus"])
    run_duckdb_query(
        spark.read.parquet(f"{tmp_path}/corpus").to(docs_df.schema),
        collect_rows(docs_df),
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_or_all_null_corpus(spark, tmp_path, rows):
    data_dir, _ = write_corpus(spark, tmp_path, rows)
    assert collect_rows(corpus_pipeline.run(spark, data_dir), "doc_id", "text") == rows


def test_extracts_deduplicates_and_shards_crawled_articles(spark, tmp_path):
    crawl_rows = [
        (n, f"https://{n}.test/", f"<nav>{n}</nav><p>{generate_text(n % 3, 40)}")
        for n in range(9)
    ]
    write_packages(pages(spark, crawl_rows), f"{tmp_path}/crawl")

    records_df = read_records(
        read_index(find_packages(spark, f"{tmp_path}/crawl/*.wacz"))
    )
    pages_df = records_df.selectExpr(
        "xxhash64(record_id) AS doc_id",
        "try_parse_url(url, 'HOST') AS source",
        "payload AS html",
    )
    articles_df = stage(extract_main_text(pages_df).drop("html"))
    shards = shard_evenly(stage(drop_near_duplicates(articles_df)), 3).write(
        f"{tmp_path}/shards"
    )
    run_duckdb_query(
        shards.read(spark).select("text"), [(generate_text(n, 40),) for n in range(3)]
    )
    assert sorted(shards.roots) == [0, 1, 2]


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_preserves_nested_columns(
    spark, tmp_path, name, apply_stage
):
    data_dir, docs_df = write_corpus(
        spark, tmp_path, EDGE_CASE_DOCS * 2 + [(None, None)] * 2
    )
    nested_exprs = (
        "map('a', doc_id) AS size",
        "array(text) AS block",
        "struct(lang) AS weight",
    )
    docs_df = docs_df.selectExpr("*", *nested_exprs, "NULL AS label")
    result_df = apply_stage(spark, docs_df, data_dir)
    expected_dtypes = [column for column in docs_df.dtypes if column[0] != "slot"]
    assert [
        column for column in result_df.dtypes if column[0] not in ("shard", "slot")
    ] == expected_dtypes
    rows = collect_rows(result_df, "doc_id", "text", "size", "block")
    assert rows and all(row[2:] == ({"a": row[0]}, [row[1]]) for row in rows)
