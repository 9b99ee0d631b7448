"""Streaming ingestion of gazetteer lines into a city catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from salesatlas.geography.cities import deduplicate_cities, cast_coordinates
from salesatlas.geography.gazetteer import CITY_NATURAL_KEY, with_natural_key
from salesatlas.operators.rows import dedup_first
from salesatlas.schema import CITIES, Field, Table
from salesatlas.storage.scratch import stage
from salesatlas.storage.store import Transaction, Store
from salesatlas.storage.upsert import merge_into
from salesatlas.streaming.runner import merge_stream

STREAMING_CITY_CATALOG = Table(
    "city_catalog",
    (*CITIES.fields, Field("first_line_no", "bigint"), Field("line_count", "bigint")),
    generates_keys=True,
)


def stream_city_catalog(
    lines: DataFrame,
    admin_lines: DataFrame,
    country: str,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row per city, taken from its lowest-numbered line regardless of arrival order.

    A city keeps its original surrogate key, and `line_count` counts all lines for that city.
    """

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        cities_df = cast_coordinates(
            deduplicate_cities(batch, admin_lines, lit(country))
        )
        incoming_df = stage(cities_df.withColumnRenamed("line_no", "first_line_no"))
        existing_df = with_natural_key(txn.read(STREAMING_CITY_CATALOG))
        matched_df = stage(
            existing_df.join(incoming_df, list(CITY_NATURAL_KEY), "left_semi")
        )
        merged_df = dedup_first(
            matched_df.unionByName(incoming_df, allowMissingColumns=True),
            CITY_NATURAL_KEY,
            ["first_line_no"],
            given_key=F.max("ciudadid"),
            all_lines=F.sum("line_count"),
        ).withColumns({"ciudadid": col("given_key"), "line_count": col("all_lines")})
        merged_df, matched_df = map(
            STREAMING_CITY_CATALOG.conform, (merged_df, matched_df)
        )
        merge_into(
            txn,
            STREAMING_CITY_CATALOG,
            merged_df,
            ["ciudadid"],
            among=matched_df,
            known_unique=True,
        )

    return merge_stream(lines, store, "city_catalog", merge_batch, every)
