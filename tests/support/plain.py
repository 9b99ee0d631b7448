"""Single-threaded reference implementations of file-based jobs that SQL cannot express."""

import csv
import io
import re
import unicodedata
import zipfile
from collections import Counter, namedtuple

from salesatlas.functions.text import WHITE_SPACE
from salesatlas.geography.hierarchy import CSV_COLUMNS, DUMP_FIELD_COUNTS
from salesatlas.geography.sql import CATALOG
from salesatlas.warehouse.sql import SALES_CTES
from tests.support.frames import sql_rows

LEVELS = ("provincias", "cantones", "parroquias")

Area = namedtuple("Area", "level code parent name")
Keyed = namedtuple("Keyed", "level key parent_key code name")


def strip(text):
    return text.strip(WHITE_SPACE)


def normalize_text(text):
    decomposed = unicodedata.normalize("NFD", strip(text))
    return "".join(
        char for char in decomposed if not unicodedata.combining(char)
    ).upper()


def read_sorted_rows(data_dir, table_name):
    return sql_rows(data_dir, f"FROM {table_name} ORDER BY 1")


def parse_sql_tuples(text):
    """Tokenize a SQL dump and return the tuples in its VALUES clauses."""
    rows, values, in_values_clause = [], None, False
    for token in re.findall(r"'(?:[^']|'')*'|--.*|\w+|(?s:.)", text):
        if token.startswith("--"):
            continue
        if values is None:
            in_values_clause = token.upper() == "VALUES" or (
                in_values_clause and token != ";"
            )
            values = [""] if in_values_clause and token == "(" else None
        elif token == ",":
            values.append("")
        elif token == ")":
            rows.append([strip(value) for value in values])
            values = None
        else:
            values[-1] += (
                token[1:-1].replace("''", "'") if token.startswith("'") else token
            )
    return rows


def read_dump_tuples(data_dir):
    rows = []
    for file_no, name, text in read_sorted_rows(data_dir, "hierarchy_files"):
        valid_tuples = [
            fields
            for fields in parse_sql_tuples(text)
            if len(fields) == DUMP_FIELD_COUNTS.get(name)
        ]
        rows += [
            (file_no, n, name, *[*fields, None][:3])
            for n, fields in enumerate(valid_tuples, 1)
        ]
    return rows


def read_coded_areas(data_dir):
    def format_code(digits):
        return (
            str(int(digits)).zfill(2) if re.fullmatch("[0-9]+", digits or "") else None
        )

    def read_level(level):
        tuples = (
            row[3:] for row in read_dump_tuples(data_dir) if row[2] == f"{level}.sql"
        )
        return [
            (format_code(area_id), name, format_code(parent))
            for area_id, name, parent in tuples
        ]

    def assign_sequential_codes(level, children):
        parents = [parent for parent, _ in children]
        return [
            Area(
                level,
                parent + format_code(str(parents[: index + 1].count(parent))),
                parent,
                name,
            )
            for index, (parent, name) in enumerate(children)
        ]

    province_names = {code: name for code, name, _ in read_level("provincias") if code}
    valid_cantons = [row for row in read_level("cantones") if row[0] and row[2]]
    cantons = assign_sequential_codes(
        "cantones", [(parent, name) for _, name, parent in valid_cantons]
    )
    canton_codes = {row[0]: canton.code for row, canton in zip(valid_cantons, cantons)}
    parishes = read_level("parroquias")
    matched_parishes = [
        (canton_codes[parent], name)
        for _, name, parent in parishes
        if parent in canton_codes
    ]
    provinces = [
        Area("provincias", code, None, name) for code, name in province_names.items()
    ]
    return provinces + cantons + assign_sequential_codes("parroquias", matched_parishes)


def parse_csv_records(text, required_columns):
    """Return the missing required columns and, if there are none, each record's required values."""
    header, *records = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
    header = [strip(name).upper() for name in header]
    missing = [name for name in required_columns if name not in header]
    rows = [
        dict(zip(header, record + [""] * len(header))) for record in records if record
    ]
    return missing, (
        []
        if missing
        else [[strip(row[name]) for name in required_columns] for row in rows]
    )


def read_csv_files(data_dir):
    for file_no, name, text in read_sorted_rows(data_dir, "hierarchy_files"):
        if name in CSV_COLUMNS:
            missing, records = parse_csv_records(text, CSV_COLUMNS[name])
            yield file_no, name, missing if text else [], records


def read_csv_areas(data_dir):
    return [
        Area(
            name.removesuffix(".csv"),
            fields[0],
            fields[1] if len(fields) == 3 else None,
            fields[-1],
        )
        for _, name, _, records in read_csv_files(data_dir)
        for fields in records
    ]


def assign_area_keys(areas):
    if {area.level for area in areas} != set(LEVELS):
        return []
    result, parent_keys = [], {None: None}
    for level in LEVELS:
        valid_areas = [
            a
            for a in areas
            if a.level == level and a.code and a.name and a.parent in parent_keys
        ]
        deduplicated = sorted(
            {area.code: area for area in reversed(valid_areas)}.values()
        )
        result += [
            Keyed(level, n, parent_keys[a.parent], a.code, a.name)
            for n, a in enumerate(deduplicated, 1)
        ]
        parent_keys = {area.code: area.key for area in result if area.level == level}
    return result


def list_hierarchy_paths(keyed_areas):
    """Return every root-to-leaf path in the area hierarchy, starting from the provinces."""

    def expand_path(path):
        parent_key = path[-1].key if path else None
        level = LEVELS[len(path)] if len(path) < len(LEVELS) else None
        children = [
            area
            for area in keyed_areas
            if (area.level, area.parent_key) == (level, parent_key)
        ]
        return [
            leaf_path for child in children for leaf_path in expand_path([*path, child])
        ] or [path]

    return [path for path in expand_path([]) if path]


def paths(keyed_areas):
    rows = []
    for path in list_hierarchy_paths(keyed_areas):
        padding = [None] * (len(LEVELS) - len(path))
        keys = [area.key for area in path]
        names = [area.name for area in path]
        rows.append((*keys, *padding, path[-1].code, *names, *padding))
    return rows


def find_parish_candidates(data_dir):
    """Map each city ID to the (canton, parish) pairs that match on parish name and province."""

    def names_match(left, right):
        return right is not None and left.strip(" ").lower() == right.strip(" ").lower()

    parish_paths = [
        path
        for path in list_hierarchy_paths(assign_area_keys(read_csv_areas(data_dir)))
        if path[2:]
    ]
    return {
        city_id: [
            p[1:]
            for p in parish_paths
            if names_match(p[2].name, name) and names_match(p[0].name, province)
        ]
        for city_id, name, province, *_ in read_sorted_rows(data_dir, "ciudad")
    }


def expected_city_placements(data_dir):
    """Map each city ID to its match status and canton (None if unresolved)."""
    area_paths = list_hierarchy_paths(assign_area_keys(read_csv_areas(data_dir)))
    canton_by_code = {
        path[level].code: path[1]
        for level in (1, 2)
        for path in area_paths
        if path[level:]
    }
    code_by_city = {
        city_id: strip(code or "")
        for city_id, code in read_sorted_rows(data_dir, "ciudad_parroquia")
    }

    def resolve_canton(city_id, candidates):
        if code_by_city.get(city_id) in canton_by_code:
            return "listed", canton_by_code[code_by_city[city_id]]
        if len(candidates) == 1:
            return "named", candidates[0][0]
        return "ambiguous" if candidates else "unmatched", None

    return {
        city_id: resolve_canton(city_id, matches)
        for city_id, matches in find_parish_candidates(data_dir).items()
    }


def repaired(name):
    try:
        return name.encode("latin-1").decode()
    except UnicodeError:
        return name


def expected_province_contents(data_dir):
    """Return the expected per-province totals for a build from CSV files.

    Excludes sales to customers whose city is imputed.
    """
    areas_by_province = {}
    for path in list_hierarchy_paths(assign_area_keys(read_csv_areas(data_dir))):
        areas_by_province.setdefault(path[0], set()).update(path)
    province_keys = {
        repaired(area.name).upper(): area.key
        for area in sorted(areas_by_province, reverse=True)
    }
    province_by_city = {
        city_id: province_keys.get((province or "").strip(" ").upper())
        for city_id, _, province, *_ in read_sorted_rows(data_dir, "ciudad")
    }
    location_counts = Counter([None, *province_by_city.values()])
    net_sales = Counter()
    sales_query = f"""
        WITH {SALES_CTES} SELECT ciudadid, coalesce(sum(net), 0) FROM sales
        WHERE clienteid NOT IN (SELECT clienteid FROM clientes WHERE ciudadid IS NULL) GROUP BY 1"""
    for city_id, amount in sql_rows(data_dir, sales_query):
        net_sales[province_by_city.get(city_id)] += amount
    rows = [(None, None, None, 0, 0, location_counts[None], 0, net_sales[None])]
    for (_, key, _, code, name), areas in areas_by_province.items():
        level_counts = [
            sum(area.level == level for area in areas) for level in LEVELS[1:]
        ]
        repaired_count = sum(repaired(area.name) != area.name for area in areas)
        rows.append(
            (
                key,
                code,
                repaired(name),
                *level_counts,
                location_counts[key],
                repaired_count,
                net_sales[key],
            )
        )
    return rows


def find_collisions(edition, areas):
    rows = []
    for (level, code), count in Counter(
        area[:2] for area in areas if area.code
    ).items():
        matches = [area for area in areas if area[:2] == (level, code)]
        names = {a.name for a in matches}
        parents = {a.parent for a in matches} - {None}
        if count > 1:
            rows.append((edition, level, code, count, len(names), len(parents)))
    return rows


def read_archive_members(data_dir):
    """Yield (archive number, country, status, member name, lines) for each gazetteer archive."""
    for archive_no, file_name, content in read_sorted_rows(
        data_dir, "gazetteer_archives"
    ):
        country = file_name.removesuffix(".zip")
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            text_files = [
                name for name in archive.namelist() if re.search(r"(?i)\.txt$", name)
            ]
            country_files = [
                name for name in text_files if re.search(rf"(?i){country}\.txt$", name)
            ]
            member = [*country_files, *text_files, None][0]
            lines = member and [
                line.decode() for line in archive.read(member).splitlines()
            ]
            status = (
                "named" if country_files else "fallback" if text_files else "no_text"
            )
            yield archive_no, country, status, member, lines
        except (zipfile.BadZipFile, UnicodeDecodeError):
            yield archive_no, country, "unreadable", None, None


def split_lines(lines):
    return [strip(line).split("\t") for line in lines]


def read_admin_names(data_dir):
    lines = split_lines(
        text for _, text in read_sorted_rows(data_dir, "admin_code_lines")
    )
    return dict(fields[:2] for fields in lines if len(fields) > 1)


def expected_table_counts(data_dir):
    """Return the expected row count of each table after a full build."""
    source_by_table = {
        name: name for name in ("clientes", "productos", "ordenes", "detalle_ordenes")
    } | {
        "ciudad": "catalog",
        "dw_dim_tiempo": "(SELECT DISTINCT fecha FROM placed_orders)",
        "dw_dim_categoria": "(SELECT DISTINCT categoria FROM named_products)",
        "dw_dim_producto": "productos",
        "dw_dim_ubicacion": "(SELECT ciudadid FROM catalog UNION SELECT 0)",
        "dw_fact_ventas": "facts",
    }
    count_queries = (
        f"SELECT '{name}', count(*) FROM {source}"
        for name, source in source_by_table.items()
    )
    level_counts = Counter(
        area.level for area in assign_area_keys(read_coded_areas(data_dir))
    )
    sql_counts = sql_rows(
        data_dir, f"WITH {SALES_CTES}, {CATALOG} {' UNION ALL '.join(count_queries)}"
    )
    return sql_counts + [(level, level_counts[level]) for level in LEVELS]
