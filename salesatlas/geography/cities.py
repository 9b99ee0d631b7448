"""Build and refresh the city catalog, and assign cities to customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    lit,
    md5,
    struct,
    substring,
    when,
)

from salesatlas.functions.text import null_to_empty
from salesatlas.geography.gazetteer import (
    CITY_NATURAL_KEY,
    has_all_fields,
    lookup_province_name,
    parse_populated_places,
    with_natural_key,
)
from salesatlas.operators.keys import max_key
from salesatlas.operators.merge import INSERTED, KEPT, OUTCOME, find_new_rows
from salesatlas.operators.numbering import number_rows, number_within_parent
from salesatlas.operators.rows import add_column_if_absent, dedup_first
from salesatlas.schema import CITIES, DEGREES
from salesatlas.sources.archives import split_blocks_into_lines
from salesatlas.sources.text_files import split_tsv_line
from salesatlas.storage.scratch import checkpoint_reliably

MATCHED = "matched"

DETAIL_COLUMNS = ("latitud", "longitud", "zona_horaria")
CITY_VALUE_COLUMNS = ("nombre", "provincia", *DETAIL_COLUMNS)


def catalog_order() -> list[Column]:
    return [null_to_empty("provincia"), col("nombre")]


def deduplicate_cities(
    lines: DataFrame, admin_lines: DataFrame, country: Column, per: tuple[str, ...] = ()
) -> DataFrame:
    """Deduplicate cities by natural key, keeping the lowest `line_no` and adding `line_count`.

    The columns in `per` identify separate gazetteers, which are deduplicated independently.
    """
    places = with_natural_key(
        lookup_province_name(parse_populated_places(lines), admin_lines, country)
    )
    places = places.select(*per, *CITY_NATURAL_KEY, *CITY_VALUE_COLUMNS, "line_no")
    return dedup_first(
        places, [*per, *CITY_NATURAL_KEY], ["line_no"], line_count=count("*")
    )


def build_city_catalog(
    lines: DataFrame, admin_lines: DataFrame, country: str
) -> DataFrame:
    """Deduplicate a gazetteer's cities and assign IDs from 1, ordered by province and name."""
    cities = deduplicate_cities(lines, admin_lines, lit(country)).select(
        *CITY_VALUE_COLUMNS
    )
    return number_rows(cities, catalog_order(), "ciudadid").select(*CITIES.columns)


def build_archive_catalogs(blocks: DataFrame, admin_lines: DataFrame) -> DataFrame:
    """Build one catalog per archive from `unzip_blocks`, using the file stem as the country."""
    lines = split_blocks_into_lines(blocks).withColumnRenamed("stem", "country")
    archive_keys = ("archive_no", "country")
    cities = deduplicate_cities(lines, admin_lines, col("country"), per=archive_keys)
    cities = cities.select(*archive_keys, *CITY_VALUE_COLUMNS)
    cities_with_ids = number_within_parent(
        cities, archive_keys, catalog_order(), "ciudadid"
    )
    return cities_with_ids.select(
        "archive_no", "ciudadid", "country", *CITY_VALUE_COLUMNS
    )


def audit_archives(blocks: DataFrame) -> DataFrame:
    """Report status, data member, and total and complete line counts per `unzip_blocks` archive."""
    has_member = col("member_name").isNotNull()
    return (
        split_blocks_into_lines(blocks)
        .groupBy("archive_no", "status", "member_name")
        .agg(
            when(has_member, count("line_no")).alias("line_count"),
            when(
                has_member, count_if(has_all_fields(split_tsv_line("line_text")))
            ).alias("full_lines"),
        )
    )


def cast_coordinates(cities: DataFrame) -> DataFrame:
    """Cast coordinates to the city table's six-decimal type, returning null on overflow."""
    return cities.withColumns(
        {name: col(name).try_cast(DEGREES) for name in DETAIL_COLUMNS[:2]}
    )


def refresh_city_catalog(
    existing_cities: DataFrame, lines: DataFrame, admin_lines: DataFrame, country: str
) -> DataFrame:
    """Upsert a newer gazetteer into the city catalog, preserving existing surrogate keys.

    `outcome` is 'matched' for cities updated with the gazetteer's coordinates and time zone, 'kept'
    for those missing from it, and 'inserted' for new ones, whose keys follow the current maximum.
    """
    incoming_cities = deduplicate_cities(lines, admin_lines, lit(country)).select(
        *CITY_NATURAL_KEY, *CITY_VALUE_COLUMNS
    )
    incoming_cities = checkpoint_reliably(cast_coordinates(incoming_cities))
    existing_cities = with_natural_key(existing_cities)

    is_matched = col("entry").isNotNull()
    refreshed_cities = existing_cities.join(
        incoming_cities.select(
            *CITY_NATURAL_KEY, struct(*DETAIL_COLUMNS).alias("entry")
        ),
        list(CITY_NATURAL_KEY),
        "left",
    ).withColumns(
        {
            name: when(is_matched, col(f"entry.{name}")).otherwise(col(name))
            for name in DETAIL_COLUMNS
        }
        | {OUTCOME: when(is_matched, MATCHED).otherwise(KEPT)}
    )
    new_cities = number_rows(
        find_new_rows(incoming_cities, existing_cities, CITY_NATURAL_KEY).select(
            *CITY_VALUE_COLUMNS
        ),
        catalog_order(),
        "ciudadid",
        start=max_key(existing_cities, "ciudadid") + 1,
    )
    return refreshed_cities.select(*CITIES.columns, OUTCOME).unionByName(
        new_cities.withColumn(OUTCOME, lit(INSERTED))
    )


def assign_cities(customers: DataFrame, cities: DataFrame, seed: int = 42) -> DataFrame:
    """Fill missing customer cities by sampling uniformly from the catalog.

    Sampling hashes the seed and customer key, so it is deterministic and independent of both
    partitioning and the other customers. The previous value is kept in `old_ciudadid`.
    """
    indexed_cities = number_rows(
        cities.select(col("ciudadid").alias("_drawn")), ["_drawn"], "_ticket"
    )
    city_count = indexed_cities.count()
    if not city_count:
        raise ValueError("cannot assign cities from an empty catalog")

    # Use 15 hex digits, the longest prefix guaranteed to fit in a signed 64-bit integer.
    digest = md5(concat_ws(":", lit(seed), "clienteid"))
    hash_value = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
    customers = add_column_if_absent(customers, "ciudadid", "bigint")
    return (
        customers.withColumn("_ticket", hash_value % city_count + 1)
        .join(indexed_cities, "_ticket")
        .withColumn("old_ciudadid", col("ciudadid"))
        .withColumn("ciudadid", coalesce("ciudadid", "_drawn"))
        .select(*customers.columns, "old_ciudadid")
    )
