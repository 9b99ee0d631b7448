"""The command line: build a warehouse, load it again, ask it in SQL, or run one query by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from salesatlas.plans.full_build import BuildInputs, build_warehouse
from salesatlas.quality.warehouse import run_post_load_checks
from salesatlas.reports.best_sellers import create_best_sellers_view
from salesatlas.reports.stored import open_warehouse
from salesatlas.session import build_session
from salesatlas.sources.tables import Sources
from salesatlas.storage.store import Store
from salesatlas.warehouse.facts import Rule
from salesatlas.warehouse.load import load_incremental, load_scheduled, load_warehouse

QUERY_PACKAGES = ("geography", "warehouse", "reports", "quality", "analytics", "models")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"salesatlas.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("salesatlas").setLevel(logging.INFO)
    options.run(build_session(options.master), options)


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = BuildInputs(
        tables=options.tables,
        gazetteer=options.gazetteer,
        admin_codes=options.admin_codes,
        hierarchy_dumps=options.hierarchy_dumps,
        dump_encoding=options.dump_encoding,
        cities=options.cities,
        hierarchy_csv=options.hierarchy_csv,
        city_parishes=options.city_parishes,
    )
    report = build_warehouse(
        spark,
        inputs,
        options.country,
        options.store,
        skip_cities=options.skip_cities,
        skip_hierarchy=options.skip_hierarchy,
        keep_customer_cities=options.keep_customer_cities,
        repair_names=options.repair_names,
        fill_areas=options.fill_areas,
    )
    report.table_counts.show(truncate=False)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    store = Store(spark, options.store)
    sources = Sources.open(spark, options.tables)
    policy = Rule(options.rule)
    if options.incremental or options.scheduled:
        load_fn = load_scheduled if options.scheduled else load_incremental
        load_result = load_fn(
            store, sources, lookback=timedelta(options.lookback), rule=policy
        )
    else:
        load_result = load_warehouse(store, sources, policy)
    checks = run_post_load_checks(load_result.star, sources.orders).collect()
    if failed_checks := [check.check_name for check in checks if not check.passed]:
        raise SystemExit(
            f"the load was published, but fails these checks: {', '.join(failed_checks)}"
        )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(discover_queries()[options.name](spark, options.tables), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    star = open_warehouse(spark, options.store)
    for table, df in star.tables().items():
        df.createOrReplaceTempView(table.name)
    create_best_sellers_view(star)
    _output_result(spark.sql(options.statement), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesatlas", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, summary: str) -> Callable:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if handler is not _sql:
            subparser.add_argument(
                "--tables", required=True, help="folder of <table>.parquet"
            )
        return subparser.add_argument

    add_arg = add_command("build", _build, "build geography and star from raw files")
    add_arg("--store", required=True, help="folder of the warehouse")
    add_arg("--country", required=True, help="country code of the gazetteer")
    add_arg("--gazetteer", help="place file, as text or ZIP")
    add_arg("--admin-codes", help="file of province codes and names")
    add_arg(
        "--hierarchy-dumps",
        help="folder with provincias.sql, cantones.sql and parroquias.sql",
    )
    add_arg("--dump-encoding", default="UTF-8")
    add_arg("--cities", help="existing city catalog in Parquet, instead of a gazetteer")
    add_arg("--hierarchy-csv", help="folder of coded CSV files, instead of dumps")
    add_arg(
        "--repair-names",
        action="store_true",
        help="restore garbled accents in the hierarchy",
    )
    add_arg(
        "--fill-areas",
        action="store_true",
        help="give locations their canton and parish",
    )
    add_arg(
        "--city-parishes",
        help="Parquet table of each city's parish code, for --fill-areas",
    )
    add_arg("--skip-cities", action="store_true", help="reuse the stored city catalog")
    add_arg("--skip-hierarchy", action="store_true", help="reuse the stored hierarchy")
    add_arg(
        "--keep-customer-cities",
        action="store_true",
        help="draw a city only where none is given",
    )

    add_arg = add_command("load", _load, "merge the source tables into a warehouse")
    add_arg("--store", required=True, help="folder of the warehouse")
    add_arg(
        "--rule",
        choices=[policy.value for policy in Rule],
        default=Rule.ACCUMULATE.value,
    )
    add_arg(
        "--incremental",
        action="store_true",
        help="only orders dated after the last run",
    )
    add_arg(
        "--scheduled",
        action="store_true",
        help="in full at first, then from each run's time on",
    )
    add_arg(
        "--lookback", type=int, default=0, help="days before the last run to read again"
    )

    add_arg = add_command(
        "sql", _sql, "ask a stored warehouse's five tables and its view in Spark SQL"
    )
    add_arg("statement")
    add_arg("--store", required=True, help="folder of the warehouse")
    add_arg(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )

    add_arg = add_command(
        "query", _query, "run a report, check or analysis on the source tables"
    )
    add_arg(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_arg(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )
    return parser
