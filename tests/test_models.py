"""Evaluate the models on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from salesatlas.models import queries
from salesatlas.models.categories import predict_categories
from salesatlas.models.demand import forecast_demand
from salesatlas.models.recommendations import POPULARITY_PRIOR_WEIGHT, recommend
from salesatlas.schema import PRODUCTS
from salesatlas.session import create_local_df
from salesatlas.sources.tables import read_table
from salesatlas.warehouse.sql import SALES_CTES
from tests.support.frames import run_duckdb_query, collect_rows, sql_rows, table

START = date(2024, 12, 4)


def test_forecast_actuals_and_baselines_match_reference_sql(spark, data_dir):
    reference_sql = f"""
        WITH {SALES_CTES}
        SELECT categoria, day, coalesce(sum(cantidad) FILTER (fecha = day), 0),
               coalesce(sum(cantidad) FILTER (DATE '{START}' - fecha BETWEEN 1 AND 28), 0) / 28
        FROM sales, (SELECT DATE '{START}' + CAST(range AS INT) AS day FROM range(28))
        GROUP BY ALL HAVING min(fecha) < DATE '{START}'"""
    forecast = queries.category_demand_forecast(spark, data_dir)
    run_duckdb_query(forecast.drop("forecast_units"), sql_rows(data_dir, reference_sql))
    assert all(
        0 <= units < float("inf")
        for (units,) in collect_rows(forecast, "forecast_units")
    )


def test_forecast_outperforms_trailing_mean_baseline(spark, data_root):
    forecast = queries.category_demand_forecast(spark, str(data_root / "sf0.1"))
    actual, baseline, predicted = np.array(
        collect_rows(forecast.drop("categoria", "fecha"))
    ).T
    assert np.abs(predicted - actual).sum() <= 0.9 * np.abs(baseline - actual).sum()


def test_forecast_learns_weekly_seasonality_per_category_without_leakage(spark):
    def run_forecast(future_units):
        days = [START + timedelta(offset) for offset in range(-140, 28)]
        sales = [
            (
                category,
                day,
                future_units if day >= START else 900 if day.weekday() == peak else 100,
            )
            for day in days
            for category, peak in (("a", 0), ("b", 5))
        ]
        df = create_local_df(
            spark, sales, "categoria string, fecha date, cantidadvendida bigint"
        )
        rows = collect_rows(
            forecast_demand(df, START), "categoria", "fecha", "forecast_units"
        )
        return {(category, day.weekday()): units for category, day, units in rows}

    predicted = run_forecast(future_units=0)
    assert predicted == run_forecast(future_units=10**6)
    assert (predicted["a", 0], predicted["b", 5], predicted["a", 2]) == pytest.approx(
        (900, 900, 100), rel=0.05
    )


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.7), ("sf0.1", 0.8)])
def test_category_predictions_meet_accuracy_threshold(
    spark, data_root, scale, accuracy
):
    rows = queries.product_category_predict(spark, str(data_root / scale)).collect()
    labelled = sorted(
        (row for row in rows if row.known_category), key=lambda row: row.confidence
    )
    correct = [row.known_category == row.predicted_category for row in labelled]
    assert np.mean(correct) >= accuracy
    assert np.mean(correct[: len(correct) // 5]) < np.mean(correct[len(correct) // 5 :])
    assert {row.predicted_category for row in rows} <= {
        row.known_category for row in labelled
    }
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_category_prediction_has_no_label_leakage(spark, data_root):
    products = read_table(spark, str(data_root / "sf0.001"), PRODUCTS)

    def predict_with_label(label):
        category = when(col("productoid") == 5, label).otherwise(col("categoria"))
        predicted = predict_categories(products.withColumn("categoria", category))
        return collect_rows(
            predicted.filter("productoid = 5"), "predicted_category", "confidence"
        )[0]

    assert predict_with_label("Only here") == pytest.approx(predict_with_label(None))
    assert predict_with_label("Calzado") == pytest.approx(predict_with_label(None))


def test_prediction_scales_by_scoring_only_categories_with_shared_tokens(spark):
    products = spark.range(100_000).selectExpr(
        "id AS productoid",
        "if(id = 0, NULL, 'item' || id || ' of' || id % 5000) AS descripcion",
        "'C' || if(id = 1, 7, id % 5000) AS categoria",
    )
    mismatches = predict_categories(products).filter(
        "NOT known_category <=> predicted_category"
    )
    run_duckdb_query(
        mismatches.select("productoid", "predicted_category"), [(0, "C7"), (1, "C1")]
    )


def test_prediction_is_null_without_other_labelled_products(spark):
    products = table(
        spark, PRODUCTS, [(1, "a", None, " x"), (2, None, None, "sin categoria")]
    )
    run_duckdb_query(
        predict_categories(products), [(1, "X", None, None), (2, None, "X", 1.0)]
    )


def test_segment_rfm_metrics_match_reference_sql(spark, data_dir):
    reference_sql = f"""
        WITH {SALES_CTES}
        SELECT clienteid, (SELECT max(fecha) FROM sales) - max(fecha), count(DISTINCT ordenid),
               coalesce(sum(net), 0)
        FROM sales GROUP BY clienteid"""
    customers = queries.customer_segments(spark, data_dir)
    run_duckdb_query(customers.drop("segment"), sql_rows(data_dir, reference_sql))
    assert all(1 <= segment <= 5 for (segment,) in collect_rows(customers, "segment"))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_converged(spark, data_root, scale):
    customers = queries.customer_segments(spark, str(data_root / scale))
    _, recency, frequency, monetary, segment = np.array(
        collect_rows(customers), dtype=float
    ).T
    features = np.column_stack([recency, np.log(frequency), np.log1p(monetary.clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = segment.astype(int) - 1
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == index].mean(axis=0) for index in range(5)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.95


def split_purchases_at_cutoff(data_dir):
    """Return train and holdout products per customer, and train products ranked by buyer count."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    statement = f"WITH {SALES_CTES} SELECT clienteid, productoid, fecha < DATE '2024-10-01' FROM sales"
    for customer, product, is_before_cutoff in sql_rows(data_dir, statement):
        (train if is_before_cutoff else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    return (
        train,
        holdout,
        sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product)),
    )


def test_recommends_ten_unpurchased_products_per_customer_when_available(
    spark, data_dir
):
    train, holdout, catalog = split_purchases_at_cutoff(data_dir)
    recommendations = defaultdict(dict)
    for customer, rank, product, hit in collect_rows(
        queries.product_recommendations(spark, data_dir)
    ):
        assert product in catalog and product not in train[customer]
        assert hit == (product in holdout[customer])
        recommendations[customer][product] = rank
    for customer, purchased in train.items():
        count = min(10, len(catalog) - len(purchased)) if purchased else 0
        assert sorted(recommendations[customer].values()) == list(range(1, count + 1))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_outperform_popularity_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    train, holdout, catalog = split_purchases_at_cutoff(data_dir)
    baseline_hits = 0
    for customer, purchased in train.items():
        popular = [
            product
            for product in catalog[: len(purchased) + 10]
            if product not in purchased
        ]
        baseline_hits += len(holdout[customer].intersection(popular[:10]))
    hits = queries.product_recommendations(spark, data_dir).filter("hit").count()
    assert hits >= 1.1 * baseline_hits


@pytest.mark.parametrize("front", [4, 500])
def test_recommendations_match_brute_force_scoring(spark, front):
    rng = random.Random(9)
    purchases = {
        customer: set(rng.choices(range(80), range(80), k=6)) for customer in range(60)
    }
    purchases[60] = set(range(76))
    rows = [
        (customer, item, f"c{item % 5}")
        for customer in purchases
        for item in purchases[customer]
    ]
    buyer_counts = Counter(row[1] for row in rows)
    category_counts = Counter(row[1] % 5 for row in rows)

    def score(customer, item):
        affinity = sum(other % 5 == item % 5 for other in purchases[customer])
        return buyer_counts[item] * max(
            affinity / category_counts[item % 5], POPULARITY_PRIOR_WEIGHT / len(rows)
        )

    df = create_local_df(
        spark, rows, "clienteid bigint, productoid bigint, categoria string"
    )
    actual = sorted(collect_rows(recommend(df, front=front)))
    for customer in purchases:
        ranked_scores = sorted(
            (
                score(customer, item)
                for item in buyer_counts.keys() - purchases[customer]
            )
        )[::-1]
        scores = [
            score(customer, item)
            for customer_id, _, item in actual
            if customer_id == customer
        ]
        assert scores == pytest.approx(ranked_scores[:10])
