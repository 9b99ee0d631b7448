"""End-to-end job tests using the handwritten edge-case tables and their raw files."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from salesatlas import cli
from salesatlas.geography.sql import CATALOG, CITY_CSV_LINES, CITY_SCRIPT_LINES
from salesatlas.plans import city_catalog, hierarchy, problems
from salesatlas.plans.full_build import BUILT_TABLES, BuildInputs, build_warehouse
from salesatlas.plans.holdings import summarize_provinces
from salesatlas.reports.sql import BEST_SELLERS, TOP_PRODUCTS
from salesatlas.schema import (
    CITIES,
    CONTROL,
    CUSTOMERS,
    DIM_LOCATION,
    FACT_SALES,
    PROVINCES,
)
from salesatlas.storage.files import MissingInputError
from tests.support import awkward, plain
from tests.support.frames import (
    assert_matches_sql,
    run_duckdb_query,
    read_exported_text,
    collect_rows,
    sql_rows,
    table,
)


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw files")
    contents = {
        "XE.txt": "\n".join(awkward.GAZETTEER).encode(),
        "XE.zip": awkward.ARCHIVES[0][1],
        "admin.txt": "\n".join(awkward.ADMIN_CODES).encode(),
    }
    for file_no, name, text in awkward.add_sequence_numbers(awkward.HIERARCHY):
        contents[f"hierarchy/{file_no}_{name}"] = text.encode()
    for file_no, name, content in awkward.add_sequence_numbers(awkward.ARCHIVES):
        contents[f"archives/{file_no}_{name}"] = content
    for name, content in contents.items():
        (raw_dir / name).parent.mkdir(exist_ok=True)
        (raw_dir / name).write_bytes(content)
    return raw_dir


@pytest.fixture
def inputs(raw, awkward_dir):
    return BuildInputs(
        awkward_dir, f"{raw}/XE.txt", f"{raw}/admin.txt", f"{raw}/hierarchy"
    )


@pytest.mark.parametrize("source", ["XE.txt", "XE.zip"])
def test_city_catalog_is_stored_and_exported(store, raw, awkward_dir, source):
    catalog = city_catalog.publish_city_catalog(
        store, f"{raw}/{source}", f"{raw}/admin.txt", "XE"
    )
    assert_matches_sql(catalog, awkward_dir, f"WITH {CATALOG} FROM catalog")
    snapshot = store.snapshot()
    columns = ("ciudadid", "nombre", "provincia")
    run_duckdb_query(
        snapshot.read(CITIES).select(*columns), collect_rows(catalog, *columns)
    )
    exports = {
        city_catalog.CITIES_CSV: CITY_CSV_LINES,
        city_catalog.CITIES_SCRIPT: CITY_SCRIPT_LINES,
    }
    for name, statement in exports.items():
        expected = [line for _, line in sorted(sql_rows(awkward_dir, statement))]
        assert read_exported_text(snapshot.export(name)).splitlines() == expected


def test_refresh_preserves_existing_keys_when_new_city_sorts_first(
    spark, store, raw, tmp_path
):
    with store.edit() as txn:
        txn.replace(CITIES, table(spark, CITIES, [(5, "ZETA", "Tiñarca")]))
    (tmp_path / "XE.txt").write_text(
        f"{awkward.place('Zeta')}\n{awkward.place('Alfa')}\n"
    )
    city_catalog.publish_refreshed_cities(
        store, f"{tmp_path}/XE.txt", f"{raw}/admin.txt", "XE"
    )
    cities_df = store.snapshot().read(CITIES).select("ciudadid", "nombre", "longitud")
    run_duckdb_query(cities_df, [(5, "ZETA", -78), (6, "Alfa", -78)])


def test_publishes_one_catalog_per_archive(store, raw, awkward_dir, scattered):
    catalogs = city_catalog.publish_archive_catalogs(
        store, f"{raw}/archives", f"{raw}/admin.txt"
    )
    first_archive_sql = (
        f"WITH {CATALOG} SELECT 1, ciudadid, 'XE', * EXCLUDE (ciudadid) FROM catalog"
    )
    other_rows = [(4, 1, "XE", "Dos", "Tiñarca"), (4, 2, "XE", "Uno", "Tiñarca")]
    other_rows.append((7, 1, "XA", "Uno", "Otra"))
    expected = sql_rows(awkward_dir, first_archive_sql) + [
        (*row, -1.5, -78.0, "Oceano/Uno") for row in other_rows
    ]
    run_duckdb_query(catalogs, expected)

    snapshot = store.snapshot()
    csv_lines = read_exported_text(
        snapshot.export(city_catalog.ARCHIVE_CATALOGS_CSV)
    ).splitlines()
    keys = [
        (int(row[0]), int(row[1]))
        for row in csv.reader(csv_lines)
        if row[0] != "archive_no"
    ]
    assert keys == sorted(row[:2] for row in expected)
    run_duckdb_query(
        snapshot.read(problems.ARCHIVE_PROBLEMS).drop("detail"),
        [
            (13, "XB.zip", "no_text"),
            (16, "XB.zip", "unreadable"),
            (19, "XC.zip", "unreadable"),
        ],
    )


def test_archives_without_sequence_prefix_get_separate_catalogs(store, raw, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("XE.zip", "XA.ZIP"):
        (tmp_path / "in" / name).write_bytes(
            awkward.make_zip({"a.txt": awkward.place("Uno")})
        )
    catalogs = city_catalog.publish_archive_catalogs(
        store, f"{tmp_path}/in", f"{raw}/admin.txt"
    )
    run_duckdb_query(catalogs.select("country", "ciudadid"), [("XE", 1), ("XA", 1)])


def test_zero_byte_files_are_reported(store, raw, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("7_XF.zip", "1_cantones.sql"):
        (tmp_path / "in" / name).touch()
    catalogs = city_catalog.publish_archive_catalogs(
        store, f"{tmp_path}/in", f"{raw}/admin.txt"
    )
    areas = hierarchy.publish_hierarchy_codes(store, f"{tmp_path}/in")
    assert catalogs.isEmpty() and areas.isEmpty()
    snapshot = store.snapshot()
    run_duckdb_query(
        snapshot.read(problems.ARCHIVE_PROBLEMS), [(7, "XF.zip", "unreadable", None)]
    )
    run_duckdb_query(
        snapshot.read(problems.DUMP_PROBLEMS), [(1, "cantones.sql", "no_values", None)]
    )


def test_duplicate_archive_names_across_folders_are_rejected(store, raw, tmp_path):
    for folder in ("a", "b"):
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "XE.zip").write_bytes(awkward.ARCHIVES[0][1])
    with pytest.raises(
        ValueError, match="a/XE.zip and .*b/XE.zip need different numbers"
    ):
        city_catalog.publish_archive_catalogs(
            store, f"{tmp_path}/in", f"{raw}/admin.txt"
        )


def test_parses_dumps_and_assigns_hierarchy_codes(store, raw, awkward_dir, scattered):
    with store.edit() as txn:
        run_duckdb_query(
            hierarchy.read_dumps(txn, f"{raw}/hierarchy"),
            plain.read_dump_tuples(awkward_dir),
        )
    areas = hierarchy.publish_hierarchy_codes(store, f"{raw}/hierarchy")
    run_duckdb_query(areas, plain.read_coded_areas(awkward_dir))
    snapshot = store.snapshot()
    assert collect_rows(snapshot.read(problems.DUMP_PROBLEMS), "file_no") == [(25,)]
    assert collect_rows(
        snapshot.read(problems.TUPLE_PROBLEMS), "file_no", "problem"
    ) == [(4, "bad_id")]


def test_hierarchy_pipeline_resumes_from_exported_csv(
    store, raw, awkward_dir, scattered
):
    with pytest.raises(MissingInputError, match="earlier run"):
        hierarchy.publish_hierarchy(store)
    expected = plain.paths(plain.assign_area_keys(plain.read_coded_areas(awkward_dir)))
    run_duckdb_query(
        hierarchy.publish_hierarchy(store, f"{raw}/hierarchy").hierarchy.paths(),
        expected,
    )
    run_duckdb_query(hierarchy.publish_hierarchy(store).hierarchy.paths(), expected)


def test_tables_are_replaced_only_if_every_level_has_rows(
    spark, store, raw, awkward_dir, tmp_path
):
    partial_dir = tmp_path / "partial"
    partial_dir.mkdir()
    (partial_dir / "provincias.csv").write_text("CODIGO,NOMBRE\n01,Sola\n")
    assert (
        hierarchy.publish_hierarchy_tables(store, str(partial_dir)).status == "missing"
    )

    full_load = hierarchy.publish_hierarchy_tables(store, f"{raw}/hierarchy")
    expected = plain.assign_area_keys(plain.read_csv_areas(awkward_dir))
    assert (full_load.status, list(full_load.row_counts.values())) == ("ok", [3, 2, 4])
    run_duckdb_query(full_load.hierarchy.stacked(), expected)
    skipped_files = store.snapshot().read(problems.CSV_PROBLEMS)
    assert collect_rows(skipped_files, "file_name", "detail") == [
        ("cantones.csv", "PROVINCIA_CODIGO, NOMBRE")
    ]

    partial_load = hierarchy.publish_hierarchy_tables(store, str(partial_dir))
    assert partial_load.status == "fallback"
    run_duckdb_query(partial_load.hierarchy.stacked(), expected)
    with store.edit() as txn:
        appended = txn.append(
            PROVINCES, table(spark, PROVINCES, [(None, "99", "Nueva")])
        )
    assert appended.rows.first().provinciaid > 3


def test_hierarchy_load_can_repair_mojibake(store, raw):
    load = hierarchy.publish_hierarchy_tables(
        store, f"{raw}/hierarchy", repair_names=True
    )
    assert collect_rows(load.hierarchy.provinces.filter("codigo = '02'"), "nombre") == [
        ("Río",)
    ]


def test_build_reports_all_missing_inputs_before_writing(spark, store, tmp_path):
    inputs = BuildInputs(str(tmp_path), gazetteer=f"{tmp_path}/XE.txt")
    with pytest.raises(MissingInputError) as exc_info:
        build_warehouse(spark, inputs, "XE", store.root, skip_hierarchy=True)
    assert len(exc_info.value.missing) == 4 + 2 + 3
    assert not Path(store.root).exists()


def test_rerun_completes_failed_build(spark, store, inputs, awkward_dir):
    invalid_inputs = replace(inputs, gazetteer=inputs.admin_codes)
    with pytest.raises(ValueError, match="empty catalog"):
        build_warehouse(spark, invalid_inputs, "XE", store.root)
    assert not store.snapshot().has(FACT_SALES)

    report = build_warehouse(spark, inputs, "XE", store.root, skip_hierarchy=True)
    expected = plain.expected_table_counts(awkward_dir)
    run_duckdb_query(report.table_counts, expected)
    assert len(report.sample_cities) == len(report.sample_best_sellers) == 5
    snapshot = store.snapshot()
    assert (
        snapshot.read(CUSTOMERS)
        .join(snapshot.read(CITIES), "ciudadid", "left_anti")
        .isEmpty()
    )

    skip_options = {"skip_cities": True, "skip_hierarchy": True}
    reseeded_report = build_warehouse(
        spark, BuildInputs(awkward_dir), "XE", store.root, seed=7, **skip_options
    )
    run_duckdb_query(reseeded_report.table_counts, expected)


def test_build_from_csv_files_and_existing_catalog(spark, store, raw, awkward_dir):
    inputs = BuildInputs(
        awkward_dir,
        cities=f"{awkward_dir}/ciudad.parquet",
        hierarchy_csv=f"{raw}/hierarchy",
        city_parishes=f"{awkward_dir}/ciudad_parroquia.parquet",
    )

    def run_build():
        build_warehouse(
            spark, inputs, "XE", store.root, repair_names=True, fill_areas=True
        )
        return store.snapshot()

    first_snapshot = run_build()
    customers_without_city = spark.read.parquet(
        f"{awkward_dir}/clientes.parquet"
    ).filter("ciudadid IS NULL")
    province_summary = summarize_provinces(first_snapshot, customers_without_city)
    run_duckdb_query(
        province_summary.drop("amount"), plain.expected_province_contents(awkward_dir)
    )
    linked_locations = (
        first_snapshot.read(DIM_LOCATION)
        .filter("cantonid IS NOT NULL")
        .select("ciudadid", "parroquia")
    )
    name_matches = [(city, "puerto almirén") for city in (2, 3)]
    run_duckdb_query(
        linked_locations, [(0, "POLO"), *name_matches, (8, "D'A 3/4\""), (9, None)]
    )
    assert first_snapshot.has_rows(CONTROL)

    second_snapshot = run_build()
    for built_table in BUILT_TABLES:
        run_duckdb_query(
            second_snapshot.read(built_table),
            collect_rows(first_snapshot.read(built_table)),
        )


def test_cli_builds_loads_and_queries(spark, store, inputs, tmp_path, capsys):
    table_args = ["--tables", inputs.tables]
    file_args = ["--gazetteer", inputs.gazetteer, "--admin-codes", inputs.admin_codes]
    file_args += ["--hierarchy-dumps", inputs.hierarchy_dumps]
    cli.main(
        [
            "build",
            *table_args,
            *file_args,
            "--country",
            "XE",
            "--store",
            f"{tmp_path}/built",
        ]
    )
    assert "dw_fact_ventas" in capsys.readouterr().out

    cli.main(
        [
            "load",
            *table_args,
            "--store",
            store.root,
            "--incremental",
            "--rule",
            "restate",
        ]
    )
    assert store.snapshot().has_rows(FACT_SALES) and store.snapshot().has_rows(CONTROL)

    cli.main(
        [
            "sql",
            "FROM vw_mas_vendido",
            "--store",
            store.root,
            "--output",
            f"{tmp_path}/view",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/view"), inputs.tables, BEST_SELLERS
    )

    cli.main(["query", "top_products", *table_args, "--output", f"{tmp_path}/top"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/top"), inputs.tables, TOP_PRODUCTS
    )
