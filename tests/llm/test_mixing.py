import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from salesatlas.llm import frames, queries
from salesatlas.llm.mixing import MixtureConfig, mix_sources, solve_exponent
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import (
    run_duckdb_query,
    get_final_plan,
    collect_rows,
    sql_rows,
)

SOURCE_SIZES = {"hot": 3000, "middle": 600, "small": 200, None: 200}


def compute_expected_weights(totals, exponent):
    return [
        total**exponent / sum(other**exponent for other in totals) for total in totals
    ]


def normalized_entropy(weights):
    return -sum(weight * math.log(weight) for weight in weights) / math.log(
        len(weights)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus with ten tokens per document."""
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return documents(
        spark, [(n, "a " * 9, None, source) for n, source in enumerate(sources)]
    )


def test_exponent_meets_target_entropy_subject_to_max_epochs():
    totals = [9000, 500, 500, 10]

    def solve_weights(**config_kwargs):
        return compute_expected_weights(
            totals, solve_exponent(Counter(totals), MixtureConfig(**config_kwargs))
        )

    assert normalized_entropy(
        solve_weights(entropy=0.8, max_epochs=1000)
    ) == pytest.approx(0.8)
    assert solve_weights(entropy=0.8, max_epochs=5)[-1] * sum(
        totals
    ) / 10 == pytest.approx(5)
    assert solve_weights(entropy=0.1) == pytest.approx(
        compute_expected_weights(totals, 1)
    )
    assert solve_weights(entropy=1, max_epochs=1000) == pytest.approx(
        [0.25] * 4, abs=1e-6
    )
    with pytest.raises(ValueError, match="max_epochs"):
        MixtureConfig(budget=3, max_epochs=2)


def test_fills_source_quotas_with_full_epochs_and_one_partial_epoch(corpus, scattered):
    config = MixtureConfig(budget=0.9, entropy=0.9, block_tokens=500)
    mixture_df = mix_sources(corpus, config)
    mixture_pdf = mixture_df.toPandas()
    weights = dict(zip(mixture_pdf.source, mixture_pdf.weight))
    assert normalized_entropy(list(weights.values())) == pytest.approx(0.9)
    assert not mixture_pdf.duplicated(["doc_id", "epoch"]).any()

    for source, size in SOURCE_SIZES.items():
        source_pdf = mixture_pdf[mixture_pdf.source.isin([source])]
        quota = weights[source] * 0.9 * 40_000
        assert abs(source_pdf.n_tokens.sum() - quota) <= 5.5
        epochs = quota / (10 * size)
        assert set(source_pdf.doc_id.value_counts()) <= {
            math.floor(epochs),
            math.ceil(epochs),
        }
        assert (source_pdf.position < 0.5).mean() == pytest.approx(0.5, abs=0.1)
    assert mixture_pdf.epoch.max() >= 2

    run_duckdb_query(
        mix_sources(corpus.repartition(3), config), collect_rows(mixture_df)
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD|SinglePartition", get_final_plan(mixture_df)
    )


def test_sampling_respects_seed_and_custom_token_counts(corpus):
    def sample_doc_ids(seed):
        mixture_df = mix_sources(
            corpus, MixtureConfig(budget=0.1, block_tokens=40, seed=seed), lit(0)
        )
        return set(collect_rows(mixture_df, "doc_id"))

    first_ids = sample_doc_ids(1)
    second_ids = sample_doc_ids(2)
    assert len(first_ids) == len(second_ids) == pytest.approx(400, abs=2)
    assert len(first_ids & second_ids) < 150


def test_does_not_shuffle_texts_when_blocks_exceed_broadcast_limit(
    corpus, scattered, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", len(SOURCE_SIZES))
    config = MixtureConfig(budget=0.9, block_tokens=100)
    mixture_df = mix_sources(corpus, config, results=["epoch"])
    run_duckdb_query(
        mixture_df, collect_rows(mix_sources(corpus, config), *mixture_df.columns)
    )
    plan = get_final_plan(mixture_df)
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_distributes_heavily_duplicated_row_across_blocks(spark, scattered):
    df = documents(spark, [(None, "a " * 9)] * 3000).repartition(3)
    positions = collect_rows(
        mix_sources(df, MixtureConfig(budget=0.5, block_tokens=500)), "position"
    )
    assert len(positions) == 1500 and max(Counter(positions).values()) < 100


def test_samples_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, None),
        (1, ""),
        (9, generate_text(1, 200_000)),
    ]
    df = with_conflicting_columns(documents(spark, rows), "Epoch", "block", "quota")
    mixture_df = mix_sources(df, MixtureConfig(budget=2))
    expected = [(*row, "own quota", epoch) for row in rows for epoch in (0, 1)]
    run_duckdb_query(mixture_df.select("doc_id", "text", "quota", "epoch"), expected)


def test_handles_empty_input(spark):
    df = with_conflicting_columns(documents(spark, []), "epoch")
    mixture_df = mix_sources(df, results=())
    assert mixture_df.collect() == [] and mixture_df.dtypes == df.dtypes


def test_query_meets_token_budget(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    doc_rows = sql_rows(data_dir, "SELECT doc_id, text FROM documents")
    token_counts = {doc_id: len(text.split()) + 1 for doc_id, text in doc_rows}
    sampled_rows = collect_rows(
        queries.source_mixture(spark, data_dir), "doc_id", "n_tokens"
    )
    assert set(sampled_rows) <= set(token_counts.items())
    assert sum(n for _, n in sampled_rows) == pytest.approx(
        0.8 * sum(token_counts.values()), rel=0.02
    )
