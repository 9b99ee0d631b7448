"""Geography jobs and audits. Each reads a directory of raw files stored as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index

from salesatlas.functions.text import repair_mojibake
from salesatlas.geography import cities, hierarchy, matching
from salesatlas.geography.exports import build_city_script, build_hierarchy_script
from salesatlas.geography.gazetteer import audit_lines
from salesatlas.operators.keys import assign_consecutive_keys
from salesatlas.operators.numbering import number_in_order
from salesatlas.operators.rows import union_labelled
from salesatlas.schema import (
    ADMIN_CODE_LINES,
    CHANGES,
    CITIES,
    CUSTOMERS,
    GAZETTEER_ARCHIVES,
    GAZETTEER_LINES,
    HIERARCHY_FILES,
    PROVINCES,
)
from salesatlas.sources.archives import unzip_blocks
from salesatlas.sources.changes import apply_changes, keyless_changes
from salesatlas.sources.headed_csv import validate_csv
from salesatlas.sources.tables import read_table, read_tables
from salesatlas.storage.exports import write_csv, write_sql_script
from salesatlas.storage.scratch import checkpoint_reliably, new_scratch_path
from salesatlas.storage.store import Store

COUNTRY = "XE"


def customer_city_assign(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Assign and save a random city for customers without one, returning old and new city keys."""
    customers, catalog = read_tables(spark, data_dir, CUSTOMERS, CITIES)
    updated_customers = cities.assign_cities(customers, catalog, seed)
    with Store.scratch(spark).edit() as draft:
        draft.replace(CUSTOMERS, updated_customers)
    assigned = col("old_ciudadid").isNull().alias("assigned")
    return updated_customers.select("clienteid", "old_ciudadid", "ciudadid", assigned)


def city_catalog_refresh(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Upsert gazetteer cities into the catalog, save it and return the outcome for each city."""
    tables = read_tables(spark, data_dir, CITIES, GAZETTEER_LINES, ADMIN_CODE_LINES)
    refreshed = cities.refresh_city_catalog(*tables, country)
    with Store.scratch(spark).edit() as draft:
        draft.replace(CITIES, refreshed)
    return refreshed


def city_keys_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the cities and assign missing keys in arrival order."""
    existing_cities, changes = read_tables(spark, data_dir, CITIES, CHANGES)
    merged = apply_changes(existing_cities, changes, CITIES).unionByName(
        keyless_changes(changes, CITIES), allowMissingColumns=True
    )
    merged = merged.select("ciudadid", "nombre", "provincia", "cambioid")
    return assign_consecutive_keys(merged, "ciudadid", ["cambioid"])


def city_parish_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's customer count, plus its canton and parish if the name match is unique."""
    catalog, customers, files = read_tables(
        spark, data_dir, CITIES, CUSTOMERS, HIERARCHY_FILES
    )
    linked = matching.link_parishes(catalog, hierarchy.hierarchy_from_csv(files))
    linked = linked.select(
        "ciudadid", "candidates", "canton_codigo", "canton", "parroquia_codigo"
    )
    return matching.with_customer_count(linked, customers)


def gazetteer_line_audit(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Report whether each gazetteer line is included in the city catalog and, if not, why."""
    return audit_lines(
        *read_tables(spark, data_dir, GAZETTEER_LINES, ADMIN_CODE_LINES), country
    )


def archive_member_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which member of each gazetteer archive would be read, and its line counts."""
    return cities.audit_archives(
        unzip_blocks(read_table(spark, data_dir, GAZETTEER_ARCHIVES))
    )


def hierarchy_csv_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and incomplete rows for each hierarchy CSV file."""
    return validate_csv(
        read_table(spark, data_dir, HIERARCHY_FILES), hierarchy.CSV_COLUMNS
    )


def hierarchy_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name in the hierarchy CSV files before and after mojibake repair."""
    areas = hierarchy.parse_csv_areas(read_table(spark, data_dir, HIERARCHY_FILES))
    names = areas.select(
        "file_no", "row_no", "nombre", repair_mojibake("nombre").alias("repaired")
    )
    return names.withColumn("changed", col("repaired") != col("nombre"))


def hierarchy_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate area codes, checking the SQL dumps and the CSV files separately."""
    files = read_table(spark, data_dir, HIERARCHY_FILES)
    dump_areas = hierarchy.build_hierarchy_codes(
        checkpoint_reliably(hierarchy.parse_dump_tuples(files))
    )
    collisions = {
        "dump": hierarchy.find_code_collisions(dump_areas),
        "csv": hierarchy.find_code_collisions(hierarchy.parse_csv_areas(files)),
    }
    return union_labelled("edition", collisions)


def province_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which free-text provinces match an official one, with city and customer counts."""
    return matching.audit_province_matches(
        *read_tables(spark, data_dir, CITIES, PROVINCES, CUSTOMERS)
    )


def hierarchy_admin_crosscheck(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Compare the hierarchy's provinces with the gazetteer's and count the places in each."""
    files, *lines = read_tables(
        spark, data_dir, HIERARCHY_FILES, GAZETTEER_LINES, ADMIN_CODE_LINES
    )
    provinces = next(
        hierarchy.build_keyed_levels(hierarchy.parse_csv_areas(files)),
        PROVINCES.empty(spark),
    )
    return matching.crosscheck_provinces(provinces, *lines, country)


def city_csv_export(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Export the city catalog as CSV and return its lines, with a single header as line 0."""
    output_dir = new_scratch_path(spark, "cities-csv")
    write_csv(_load_city_catalog(spark, data_dir, country), output_dir)
    lines = spark.read.text(output_dir, lineSep="\n").toDF("line_text")
    key = substring_index("line_text", ",", 1).try_cast("bigint")
    lines = lines.select(coalesce(key, lit(0)).alias("line_no"), "line_text")
    return lines.filter("line_no = 0").distinct().union(lines.filter("line_no > 0"))


def city_insert_script(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Export the city catalog as a reload script and return its numbered statements."""
    return _export_script(
        build_city_script(_load_city_catalog(spark, data_dir, country))
    )


def hierarchy_insert_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the keyed hierarchy as a reload script and return its numbered statements.

    An empty hierarchy produces no statements, rather than a script that only deletes.
    """
    keyed = hierarchy.hierarchy_from_csv(read_table(spark, data_dir, HIERARCHY_FILES))
    return _export_script(
        build_hierarchy_script(keyed).filter(lit(not keyed.provinces.isEmpty()))
    )


def _export_script(statements: DataFrame) -> DataFrame:
    script = number_in_order(statements, "line_no").select("line_no", "line_text")
    write_sql_script(script, new_scratch_path(script.sparkSession, "script"))
    return script


def _load_city_catalog(spark: SparkSession, data_dir: str, country: str) -> DataFrame:
    lines = read_tables(spark, data_dir, GAZETTEER_LINES, ADMIN_CODE_LINES)
    return cities.build_city_catalog(*lines, country)
