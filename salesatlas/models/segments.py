"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    unix_date,
)

from salesatlas.functions.money import money_or_zero
from salesatlas.storage.scratch import observed, checkpoint_reliably
from salesatlas.warehouse.sales import AMOUNT_COLUMN


def segment_customers(
    order_totals: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return each buyer's `recency_days`, `order_count`, `amount` and `segment` (1 is best)."""
    customers = order_totals.groupBy("clienteid").agg(
        F.max(unix_date("fecha")).alias("last_day"),
        count("*").alias("order_count"),
        money_or_zero(F.sum(AMOUNT_COLUMN)).alias("amount"),
    )
    features = [
        col("last_day"),
        log("order_count"),
        log1p(greatest(col("amount").cast("double"), lit(0.0))),
    ]
    customers, observation = observed(
        customers,
        latest=F.max("last_day"),
        means=array(*map(F.mean, features)),
        spreads=array(*map(stddev_pop, features)),
    )
    customers = checkpoint_reliably(customers)
    stats = observation.get
    recency = (lit(stats["latest"]).cast("int") - col("last_day")).alias("recency_days")
    columns = ["clienteid", recency, "order_count", "amount"]
    if stats["latest"] is None:
        return customers.select(*columns, lit(1).alias("segment"))

    standardized = (
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(features, stats["means"], stats["spreads"])
    )
    features_df = customers.withColumn(
        "features", array_to_vector(array(*standardized))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)

    # Higher is better for every feature, so rank clusters by the sum of their centroid coordinates.
    ranks = np.argsort(np.argsort(-np.sum(model.clusterCenters(), axis=1))) + 1
    segment = lit(ranks.tolist())[col("prediction")]
    return model.transform(features_df).select(*columns, segment.alias("segment"))
