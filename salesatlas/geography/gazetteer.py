"""Parse populated places and their provinces from a tab-separated gazetteer.

The gazetteer and its province name lookup both have the columns `line_no` and `line_text`, where
`line_no` can be any value that sorts in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    lower,
    size,
    when,
)

from salesatlas.functions.numbers import parse_coordinates
from salesatlas.functions.text import empty_to_null, null_to_empty, strip
from salesatlas.operators.joins import skew_safe_join
from salesatlas.operators.rows import dedup_last, with_column_once
from salesatlas.sources.archives import scan_zipped_text
from salesatlas.sources.text_files import scan_lines, split_tsv_line
from salesatlas.storage.scratch import checkpoint_reliably

# Gazetteer layout: the field count of a complete line and the indices of the fields in use.
FIELD_COUNT = 19
NAME = 1
LATITUDE = 4
LONGITUDE = 5
FEATURE_CLASS = 6
PROVINCE_CODE = 10
TIME_ZONE = 17
POPULATED_PLACE_CLASS = "P"

# Columns added by `with_natural_key`.
CITY_NATURAL_KEY = ("name_key", "province_key")


def scan_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Read gazetteer lines from text files or a single ZIP archive."""
    return (scan_zipped_text if path.endswith((".zip", ".ZIP")) else scan_lines)(
        spark, path
    )


def parse_admin_names(admin_lines: DataFrame) -> DataFrame:
    """Map each `admin_code` (e.g. 'XE.07') to its last `admin_name` in file order."""
    split_lines = with_column_once(admin_lines, "fields", split_tsv_line("line_text"))
    admin_names = split_lines.filter(size("fields") >= 2).selectExpr(
        "fields[0] AS admin_code", "fields[1] AS admin_name", "line_no"
    )
    return dedup_last(admin_names, ["admin_code"], ["line_no"]).drop("line_no")


def has_all_fields(fields: Column | str = "fields") -> Column:
    return size(fields) >= FIELD_COUNT


def parse_populated_places(lines: DataFrame) -> DataFrame:
    """Parse complete lines that describe populated places into the `project_cities` schema."""
    return project_cities(
        _split_fields(lines).filter(has_all_fields() & _is_populated())
    )


def project_cities(split_lines: DataFrame) -> DataFrame:
    """Replace the `fields` array with city columns, leaving the province code unresolved."""
    latitude, longitude = parse_coordinates(_get_field(LATITUDE), _get_field(LONGITUDE))
    city_columns = {
        "nombre": strip(_get_field(NAME)),
        "province_code": strip(_get_field(PROVINCE_CODE)),
        "latitud": latitude,
        "longitud": longitude,
        "zona_horaria": empty_to_null(strip(_get_field(TIME_ZONE))),
    }
    return split_lines.withColumns(city_columns).drop("fields")


def lookup_province_name(
    places: DataFrame, admin_lines: DataFrame, country: Column
) -> DataFrame:
    """Add `provincia` by looking up the country and province code, falling back to the code.

    `province_known` indicates whether the lookup matched.
    """
    keyed_places = places.withColumn(
        "admin_code", concat(country, lit("."), "province_code")
    )
    province_columns = {
        "provincia": coalesce("admin_name", empty_to_null("province_code")),
        "province_known": col("admin_name").isNotNull(),
    }
    joined = skew_safe_join(
        keyed_places, parse_admin_names(admin_lines), "admin_code", "left"
    )
    return joined.withColumns(province_columns).drop(
        "admin_code", "admin_name", "province_code"
    )


def with_natural_key(cities: DataFrame) -> DataFrame:
    """Add the city's natural key columns: the lowercased name and province."""
    key_exprs = (lower("nombre"), lower(null_to_empty("provincia")))
    return cities.withColumns(dict(zip(CITY_NATURAL_KEY, key_exprs)))


def audit_lines(lines: DataFrame, admin_lines: DataFrame, country: str) -> DataFrame:
    """Report whether each line is included in the city catalog.

    `outcome` is 'short', 'not_populated', 'kept' or 'duplicate'. For duplicates, `first_line_no`
    identifies the line that was kept.
    """
    reject_reason = when(~has_all_fields(), "short").when(
        ~_is_populated(), "not_populated"
    )
    classified = _split_fields(lines).withColumns(
        {"field_count": size("fields"), "outcome": reject_reason}
    )
    classified = lookup_province_name(
        project_cities(classified), admin_lines, lit(country)
    )
    base_columns = ("line_no", "field_count", "outcome")
    classified = checkpoint_reliably(
        with_natural_key(classified).select(
            *base_columns, "province_known", *CITY_NATURAL_KEY
        )
    )

    rejected = classified.filter(col("outcome").isNotNull()).select(*base_columns)
    places = classified.filter(col("outcome").isNull())
    key_stats = places.groupBy(*CITY_NATURAL_KEY).agg(
        F.min("line_no").alias("first"), count("*").alias("n")
    )
    first_line_no = coalesce("first", "line_no")
    audited = skew_safe_join(
        places, key_stats.filter(col("n") > 1), CITY_NATURAL_KEY, "left"
    ).select(
        "line_no",
        "field_count",
        when(first_line_no == col("line_no"), "kept")
        .otherwise("duplicate")
        .alias("outcome"),
        first_line_no.alias("first_line_no"),
        "province_known",
    )
    return audited.unionByName(rejected, allowMissingColumns=True)


def _split_fields(lines: DataFrame) -> DataFrame:
    return with_column_once(lines, "fields", split_tsv_line("line_text")).drop(
        "line_text"
    )


def _get_field(index: int) -> Column:
    return get("fields", index)


def _is_populated() -> Column:
    return _get_field(FEATURE_CLASS) == POPULATED_PLACE_CLASS
