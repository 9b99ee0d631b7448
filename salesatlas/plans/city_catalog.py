"""Jobs that build the city table and its exports from gazetteer files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesatlas.geography.cities import (
    build_archive_catalogs,
    build_city_catalog,
    refresh_city_catalog,
    cast_coordinates,
)
from salesatlas.geography.exports import build_city_script
from salesatlas.geography.gazetteer import scan_gazetteer
from salesatlas.plans.problems import ARCHIVE_PROBLEMS, report_problems
from salesatlas.schema import CITIES
from salesatlas.session import run_concurrently
from salesatlas.sources.archives import NO_TEXT, UNREADABLE, scan_archives, unzip_blocks
from salesatlas.sources.text_files import scan_lines
from salesatlas.storage.exports import write_csv, write_sql_script
from salesatlas.storage.files import require_paths
from salesatlas.storage.scratch import checkpoint_reliably
from salesatlas.storage.store import Store

CITIES_CSV = "cities_csv"
CITIES_SCRIPT = "cities_sql"
ARCHIVE_CATALOGS_CSV = "archive_catalogs_csv"


def publish_city_catalog(
    store: Store, gazetteer_path: str, admin_codes_path: str, country: str
) -> DataFrame:
    """Build, export and return a country's city catalog, overwriting the city table.

    Keys are row positions in the catalog, so a newer gazetteer renumbers them. Once customers
    reference these keys, use `publish_refreshed_cities` instead.
    """
    spark = store.spark
    require_paths(spark, gazetteer_path, admin_codes_path)
    lines = scan_gazetteer(spark, gazetteer_path)
    admin_lines = scan_lines(spark, admin_codes_path)
    catalog = build_city_catalog(lines, admin_lines, country)
    with store.edit() as txn:
        run_concurrently(
            spark,
            lambda: txn.replace(CITIES, cast_coordinates(catalog)),
            lambda: write_csv(catalog, txn.new_export(CITIES_CSV)),
            lambda: write_sql_script(
                build_city_script(catalog), txn.new_export(CITIES_SCRIPT)
            ),
        )
    return catalog


def publish_refreshed_cities(
    store: Store, gazetteer_path: str, admin_codes_path: str, country: str
) -> DataFrame:
    """Refresh stored cities from a newer gazetteer, preserving keys, and return their outcomes."""
    spark = store.spark
    require_paths(spark, gazetteer_path, admin_codes_path)
    lines = scan_gazetteer(spark, gazetteer_path)
    admin_lines = scan_lines(spark, admin_codes_path)
    with store.edit() as txn:
        refreshed = refresh_city_catalog(txn.read(CITIES), lines, admin_lines, country)
        txn.replace(CITIES, refreshed)
    return refreshed


def publish_archive_catalogs(
    store: Store, archive_dir: str, admin_codes_path: str
) -> DataFrame:
    """Build, export and return one catalog per `<country>.zip` in a directory.

    Invalid archives produce no rows and are recorded in the `archive_problems` table.
    """
    spark = store.spark
    require_paths(spark, archive_dir, admin_codes_path)
    blocks = checkpoint_reliably(unzip_blocks(scan_archives(spark, archive_dir)))
    invalid_archives = blocks.filter(
        col("status").isin(NO_TEXT, UNREADABLE)
    ).selectExpr(
        "archive_no AS file_no", "stem || '.zip' AS file_name", "status AS problem"
    )
    catalogs = build_archive_catalogs(blocks, scan_lines(spark, admin_codes_path))
    sorted_catalogs = catalogs.orderBy("archive_no", "country", "ciudadid")
    with store.edit() as txn:
        run_concurrently(
            spark,
            lambda: write_csv(sorted_catalogs, txn.new_export(ARCHIVE_CATALOGS_CSV)),
            lambda: report_problems(txn, ARCHIVE_PROBLEMS, invalid_archives),
        )
    return catalogs
