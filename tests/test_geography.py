import math
from collections import Counter

import pytest

from salesatlas.geography import cities, queries, sql
from salesatlas.schema import ADMIN_CODE_LINES, CITIES, GAZETTEER_LINES
from salesatlas.sources.tables import read_tables
from tests.support import plain
from tests.support.frames import (
    assert_matches_sql,
    run_duckdb_query,
    collect_rows,
    sql_rows,
    table,
)

REFERENCE_SQL = {
    queries.customer_city_assign: sql.ASSIGNED_CITIES,
    queries.city_catalog_refresh: sql.REFRESHED_CITIES,
    queries.city_keys_fill: sql.KEYED_CITIES,
    queries.gazetteer_line_audit: sql.GAZETTEER_LINE_AUDIT,
    queries.province_name_match: sql.PROVINCE_MATCHES,
    queries.city_csv_export: sql.CITY_CSV_LINES,
    queries.city_insert_script: sql.CITY_SCRIPT_LINES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(data_dir, query, result):
    assert_matches_sql(result, data_dir, REFERENCE_SQL[query])


def test_archive_audit(spark, data_dir):
    expected = []
    for archive_no, _, status, member, lines in plain.read_archive_members(data_dir):
        complete_count = sum(
            len(fields) >= 19 for fields in plain.split_lines(lines or [])
        )
        counts = (len(lines), complete_count) if member else (None, None)
        expected.append((archive_no, status, member, *counts))
    run_duckdb_query(queries.archive_member_audit(spark, data_dir), expected)


def test_csv_check(spark, data_dir):
    expected = []
    for file_no, name, missing, records in plain.read_csv_files(data_dir):
        status = "missing_columns" if missing else "ok" if records else "empty"
        counts = (len(records), sum("" in fields for fields in records))
        expected.append((file_no, name, status, ", ".join(missing) or None, *counts))
    run_duckdb_query(queries.hierarchy_csv_check(spark, data_dir), expected)


def test_name_repair(spark, data_dir):
    def repair_mojibake(name):
        try:
            return name.encode("latin-1").decode()
        except UnicodeError:
            return name

    expected = [
        (file_no, row_no, name, repair_mojibake(name), repair_mojibake(name) != name)
        for file_no, _, _, records in plain.read_csv_files(data_dir)
        for row_no, (*_, name) in enumerate(records, 1)
    ]
    run_duckdb_query(queries.hierarchy_name_repair(spark, data_dir), expected)


def test_code_collisions(spark, data_dir):
    expected = plain.find_collisions("dump", plain.read_coded_areas(data_dir))
    expected += plain.find_collisions("csv", plain.read_csv_areas(data_dir))
    run_duckdb_query(queries.hierarchy_code_collisions(spark, data_dir), expected)


def test_hierarchy_script(spark, data_dir):
    key_columns = {
        "provincias": "PROVINCIAID",
        "cantones": "CANTONID, PROVINCIAID",
        "parroquias": "PARROQUIAID, CANTONID",
    }
    script = [f"DELETE FROM {level.upper()};" for level in reversed(plain.LEVELS)] + [
        "COMMIT;"
    ]
    for level, key, parent_key, *text_fields in plain.assign_area_keys(
        plain.read_csv_areas(data_dir)
    ):
        values = [str(area_id) for area_id in (key, parent_key) if area_id]
        values += ["'{}'".format(text.replace("'", "''")) for text in text_fields]
        target = f"{level.upper()} ({key_columns[level]}, CODIGO, NOMBRE)"
        script.append(f"INSERT INTO {target} VALUES ({', '.join(values)});")
    script.append("COMMIT;")
    run_duckdb_query(
        queries.hierarchy_insert_script(spark, data_dir), enumerate(script, 1)
    )


def test_parish_links(spark, data_dir):
    customer_counts = Counter(
        city for (city,) in sql_rows(data_dir, "SELECT ciudadid FROM clientes")
    )
    expected = []
    for city, candidates in plain.find_parish_candidates(data_dir).items():
        links = [
            (canton.code, canton.name, parish.code) for canton, parish in candidates
        ]
        link = links[0] if len(links) == 1 else (None, None, None)
        expected.append((city, len(candidates), *link, customer_counts[city]))
    run_duckdb_query(queries.city_parish_link(spark, data_dir), expected)


def test_province_crosscheck(spark, data_dir):
    lines = plain.split_lines(
        text for _, text in plain.read_sorted_rows(data_dir, "gazetteer_lines")
    )
    place_counts = Counter(
        plain.strip(line[10]) for line in lines if line[18:] and line[6] == "P"
    )
    areas = plain.assign_area_keys(plain.read_csv_areas(data_dir))
    hierarchy_names = {
        area.code: plain.normalize_text(area.name)
        for area in areas
        if area.level == "provincias"
    }
    admin_entries = plain.read_admin_names(data_dir).items()
    admin_names = {
        code[3:]: plain.normalize_text(name)
        for code, name in admin_entries
        if code.startswith("XE.")
    }
    expected = []
    for name in {*hierarchy_names.values(), *admin_names.values()}:
        hierarchy_codes = [
            code for code in hierarchy_names if hierarchy_names[code] == name
        ]
        admin_codes = [code for code in admin_names if admin_names[code] == name]
        status = (
            "both"
            if hierarchy_codes and admin_codes
            else "hierarchy_only" if hierarchy_codes else "admin_only"
        )
        codes = (min(hierarchy_codes, default=None), min(admin_codes, default=None))
        expected.append(
            (name, *codes, status, sum(place_counts[code] for code in admin_codes))
        )
    run_duckdb_query(queries.hierarchy_admin_crosscheck(spark, data_dir), expected)


def test_city_catalog_refresh_is_idempotent(spark, awkward_dir):
    existing_df, *line_dfs = read_tables(
        spark, awkward_dir, CITIES, GAZETTEER_LINES, ADMIN_CODE_LINES
    )
    first_refresh = cities.refresh_city_catalog(existing_df, *line_dfs, "XE").drop(
        "outcome"
    )
    second_refresh = cities.refresh_city_catalog(first_refresh, *line_dfs, "XE").drop(
        "outcome"
    )
    run_duckdb_query(second_refresh, collect_rows(first_refresh))


def test_city_assignment_is_uniform_and_independent_of_other_customers(spark):
    catalog = table(spark, CITIES, [(key, "x") for key in (3, 4, 90, 1000)])
    customers = spark.range(4000).toDF("clienteid")
    assignments = dict(
        collect_rows(cities.assign_cities(customers, catalog), "clienteid", "ciudadid")
    )
    counts = Counter(assignments.values())
    assert set(counts) == {3, 4, 90, 1000}
    assert all(abs(count - 1000) < 4 * math.sqrt(1000) for count in counts.values())

    subset_df = cities.assign_cities(
        customers.filter("clienteid > 3900").repartition(3), catalog
    )
    assert (
        dict(collect_rows(subset_df, "clienteid", "ciudadid")).items()
        < assignments.items()
    )
    rerun_df = cities.assign_cities(subset_df.drop("old_ciudadid"), catalog, seed=1)
    assert rerun_df.filter("ciudadid <> old_ciudadid").isEmpty()


def test_assign_cities_rejects_empty_catalog(spark):
    with pytest.raises(ValueError, match="empty catalog"):
        cities.assign_cities(spark.range(1).toDF("clienteid"), CITIES.empty(spark))
