"""Full build: geography, customer cities, star schema, best-sellers view and final row counts."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesatlas.geography.cities import assign_cities
from salesatlas.geography.hierarchy import LEVELS, Hierarchy
from salesatlas.operators.ranking import preview
from salesatlas.plans.city_catalog import publish_city_catalog
from salesatlas.plans.hierarchy import (
    REPAIRED_NAMES,
    publish_hierarchy,
    publish_hierarchy_tables,
)
from salesatlas.quality.warehouse import table_counts
from salesatlas.reports.best_sellers import create_best_sellers_view, materialize_view
from salesatlas.schema import (
    CITIES,
    CITY_PARISHES,
    PROVINCES,
    STAR_TABLES,
    TRANSACTIONAL_TABLES,
)
from salesatlas.session import run_concurrently
from salesatlas.sources.tables import Sources, scan_table, table_path
from salesatlas.storage.files import MissingInputError, find_missing_paths
from salesatlas.storage.store import Store
from salesatlas.storage.upsert import load_if_empty
from salesatlas.warehouse.control import SALES_PROCESS
from salesatlas.warehouse.dimensions import fill_location_areas, load_dimensions
from salesatlas.warehouse.facts import Rule, load_fact_sales
from salesatlas.warehouse.load import update_watermark
from salesatlas.warehouse.source_tables import store_sources
from salesatlas.warehouse.star import StarSchema

log = logging.getLogger(__name__)

BUILT_TABLES = (*TRANSACTIONAL_TABLES, CITIES, *LEVELS, *STAR_TABLES)


@dataclass(frozen=True)
class BuildInputs:
    """Paths to the raw input data. Paths for skipped stages may be omitted.

    Cities are read from an existing Parquet catalog (`cities`) if given, otherwise from `gazetteer`
    and `admin_codes`. The hierarchy is read from coded CSV files if given, otherwise from SQL
    dumps. `city_parishes` is an optional Parquet table mapping each city to its parish.
    """

    tables: str
    gazetteer: str | None = None
    admin_codes: str | None = None
    hierarchy_dumps: str | None = None
    dump_encoding: str = "UTF-8"
    cities: str | None = None
    hierarchy_csv: str | None = None
    city_parishes: str | None = None


@dataclass(frozen=True)
class BuildReport:
    """Row counts for the stored tables, plus sample cities and best sellers."""

    table_counts: DataFrame
    sample_cities: list
    sample_best_sellers: list


def build_warehouse(
    spark: SparkSession,
    inputs: BuildInputs,
    country: str,
    output: str,
    *,
    skip_cities: bool = False,
    skip_hierarchy: bool = False,
    keep_customer_cities: bool = False,
    repair_names: bool = False,
    fill_areas: bool = False,
    seed: int = 42,
) -> BuildReport:
    """Build all thirteen tables and publish the best-sellers view in the store at `output`.

    Nothing is written unless all inputs exist. Geography is built first; skipped stages reuse the
    tables from the store's previous run. Any failure aborts the build. Rerunning completes it and
    produces the same facts as a build from scratch.

    With a new city catalog, all customers are reassigned a city, because their source keys refer to
    a different catalog. With an existing catalog or `keep_customer_cities`, only customers without
    a city are assigned one. `repair_names` fixes mojibake in hierarchy names, and `fill_areas`
    populates each location's canton and parish. The watermark is updated so that incremental loads
    can continue from this run.
    """
    store = Store(spark, output)
    _require_inputs(store, inputs, skip_cities, skip_hierarchy)
    sources = Sources.open(spark, inputs.tables, TRANSACTIONAL_TABLES)
    keep_city_keys = keep_customer_cities or inputs.cities
    customers = (
        sources.customers if keep_city_keys else sources.customers.drop(CITIES.key)
    )

    if not skip_cities:
        _publish_cities(store, inputs, country)
    if not skip_hierarchy and inputs.hierarchy_csv:
        publish_hierarchy_tables(store, inputs.hierarchy_csv, repair_names)
    elif not skip_hierarchy:
        publish_hierarchy(
            store, inputs.hierarchy_dumps, inputs.dump_encoding, repair_names
        )

    with store.edit() as txn:
        for table in (*LEVELS, REPAIRED_NAMES):
            load_if_empty(txn, table, table.empty(spark))
        cities = txn.read(CITIES)
        store_sources(
            txn, sources.replacing(customers=assign_cities(customers, cities, seed))
        )

        stored_sources = Sources.of(
            {table: txn.read(table) for table in TRANSACTIONAL_TABLES}
        )
        stored_sources = stored_sources.replacing(
            cities=cities, provinces=txn.read(PROVINCES)
        )
        load_dimensions(txn, stored_sources)
        if fill_areas:
            city_parishes = inputs.city_parishes and scan_table(
                spark, inputs.city_parishes, CITY_PARISHES
            )
            fill_location_areas(txn, cities, Hierarchy.read(txn), city_parishes)
        run_concurrently(
            spark,
            lambda: load_fact_sales(txn, stored_sources, Rule.MIRROR),
            lambda: update_watermark(txn, SALES_PROCESS, stored_sources.orders),
        )

    view = materialize_view(store, create_best_sellers_view(StarSchema.read(txn)))
    samples = run_concurrently(spark, preview(cities).collect, preview(view).collect)
    report = BuildReport(table_counts({t: txn.read(t) for t in BUILT_TABLES}), *samples)
    log.info("some cities: %s", report.sample_cities)
    log.info("some best sellers: %s", report.sample_best_sellers)
    return report


def _publish_cities(store: Store, inputs: BuildInputs, country: str) -> None:
    if inputs.cities:
        with store.edit() as txn:
            txn.replace(CITIES, scan_table(store.spark, inputs.cities, CITIES))
    else:
        publish_city_catalog(store, inputs.gazetteer, inputs.admin_codes, country)


def _require_inputs(
    store: Store, inputs: BuildInputs, skip_cities: bool, skip_hierarchy: bool
) -> None:
    paths = {
        table.name: table_path(inputs.tables, table) for table in TRANSACTIONAL_TABLES
    }
    reused_tables = []
    if skip_cities:
        reused_tables.append(CITIES)
    elif inputs.cities:
        paths["cities"] = inputs.cities
    else:
        paths |= {"gazetteer": inputs.gazetteer, "admin_codes": inputs.admin_codes}
    if skip_hierarchy:
        reused_tables.extend(LEVELS)
    else:
        paths["hierarchy_csv or hierarchy_dumps"] = (
            inputs.hierarchy_csv or inputs.hierarchy_dumps
        )
    if inputs.city_parishes:
        paths["city_parishes"] = inputs.city_parishes

    snapshot = store.snapshot()
    missing = [f"a path for {name}" for name, path in paths.items() if path is None]
    missing += find_missing_paths(store.spark, filter(None, paths.values()))
    missing += [
        f"table {t.name} of an earlier run"
        for t in reused_tables
        if not snapshot.has(t)
    ]
    if missing:
        raise MissingInputError(missing)
