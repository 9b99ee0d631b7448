"""A small dataset covering all tables, in which nearly every row is an edge case.

All people, places and corrupt files are synthetic test data.
"""

import io
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesatlas import schema
from salesatlas.schema import CHANGES, CITIES, CUSTOMERS, LINES, ORDERS, PRODUCTS
from salesatlas.sources.tables import table_path
from tests.support.frames import pad_rows


def place(
    name, province="01", latitude="-1.5", longitude="-78", kind="P", zone="Oceano/Uno"
):
    """Build a tab-separated gazetteer line with all 19 fields."""
    fields = [""] * 19
    overrides = {
        0: "1",
        1: name,
        4: latitude,
        5: longitude,
        6: kind,
        10: province,
        17: zone,
        18: "x",
    }
    return "\t".join(overrides.get(index, field) for index, field in enumerate(fields))


def make_zip(members):
    """Build a ZIP archive from a mapping of member names to text or bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_change_row(change_id, table_def, *values):
    """Build a change feed row. Timestamps are out of order to simulate late-arriving changes."""
    row = dict(zip(table_def.columns, values), cambioid=change_id, tabla=table_def.name)
    row["registrado"] = datetime(2025, 1, 1) + timedelta(days=change_id * 11 % 30)
    return tuple(row.get(name) for name in CHANGES.columns)


def add_sequence_numbers(rows):
    """Prepend an increasing, non-consecutive sequence number to each row."""
    return [(3 * index + 1, *row) for index, row in enumerate(rows)]


D = Decimal

GAZETTEER = [
    place("Puerto Almirén", latitude="-1.0000005", longitude="1e1"),
    place("PUERTO ALMIRÉN"),
    place("Puerto Almire\N{COMBINING ACUTE ACCENT}n"),
    place("Puerto Almirén", province="02", latitude="1,5"),
    place('\xa0La "Loma", alta ', province=" 01 ", zone=" "),
    place("D'Arvel", province="", latitude=" +.5 ", longitude="1234.5"),
    place("d'arvel", province="", latitude="NaN"),
    place("", province="77", latitude="91"),
    place("Laguna", kind="H"),
    place("Laguna", kind="P "),
    place("Polo", province="03", latitude="90", longitude="12"),
    place("Borde", province="03", latitude="10", longitude="-179.99"),
    place("En medio", province="03", latitude="0", longitude="0"),
    "  " + place("Veinte") + "\textra ",
    place("Cortada").removesuffix("x"),
    "",
    "\t\t",
]
ADMIN_CODES = [
    "XE.01\tPrimera",
    " XE.01\tTiñarca\tresto ",
    "XE.02\tRío Zumbel \tresto",
    "XE.03\ttiñarca",
    "XE.04",
    "XE.05\tSola",
    "XA.01\tOtra",
    "xe.77\tMinúscula",
    "",
]
ARCHIVES = [
    (
        "XE.zip",
        make_zip({"readme.txt": "notes", "data/xe.TXT": "\r\n".join(GAZETTEER)}),
    ),
    ("XE.zip", make_zip({"other.txt": place("Uno") + "\r" + place("Dos") + "\n\n"})),
    ("XA.zip", make_zip({"XA.txt": place("Uno") + "\n"})),
    ("XA.zip", make_zip({"XA.txt": ""})),
    ("XB.zip", make_zip({"XB.csv": "a,b"})),
    ("XB.zip", make_zip({"XB.txt": place("Uno").encode() + b"\n\xff"})),
    ("XC.zip", make_zip({"XC.txt": place("Uno")})[:40]),
]
MANY_CANTONS = ",".join(f"({100 + n},'C{n}',10)" for n in range(101))
CANTON_HEADER = "CODIGO,PROVINCIA_CODIGO,NOMBRE\n"
HIERARCHY = [
    (
        "provincias.sql",
        "-- it's (a, b)\nINSERT INTO p (id, n) VALUES (1,'Vieja'),\n('02','Río');",
    ),
    (
        "provincias.sql",
        "insert into p Values(001, ' Tiñarca '), (NULL,'x'), (3,''), (9,'Sola');",
    ),
    (
        "provincias.sql",
        "INSERT INTO p VALUES (10, 'Diez'), (101, 'Ciento uno'), (4, 'a', 'b');",
    ),
    (
        "cantones.sql",
        "INSERT INTO c VALUES (1,'A (b), c',1),(2,'O''Neil; values (2)',2),(3,'x');",
    ),
    (
        "cantones.sql",
        "INSERT INTO c VALUES (1,'Último',2), (4,'Huérfano',8), (5,'Bajo nada',3);",
    ),
    ("cantones.sql", f"INSERT INTO c VALUES {MANY_CANTONS},(6,'Z',101);"),
    (
        "parroquias.sql",
        "INSERT INTO r VALUES (NULL,'Uno',1),\r\n(2,'',1),(3,'Dos',01),(4,'x',7);",
    ),
    (
        "parroquias.sql",
        "INSERT INTO r VALUES (5,'Tres',4),(6,'Cuatro',200),(7,'Cinco',6)",
    ),
    ("parroquias.sql", "-- no values here\n"),
    (
        "provincias.csv",
        " nombre ,Codigo\r\nTiñarca,01\r\nOtra,01\r\n\r\nRÃ\xado,02\r\n,03\r\nS,7",
    ),
    ("cantones.csv", CANTON_HEADER + '0101,9,x\n0101,01,"A, ""b""\nc",más\n0301,03,y'),
    ("cantones.csv", CANTON_HEADER + "0102,01,TiÃ±arca €\n0701,07,z\n0103\n \n,01,x"),
    ("cantones.csv", "CODIGO,PROVINCIA\n1,2\n"),
    ("cantones.csv", ""),
    (
        "parroquias.csv",
        "CODIGO,CANTON_CODIGO,NOMBRE\n1,0101,puerto almirén\n2,0301,Cae\n",
    ),
    (
        "parroquias.csv",
        "CODIGO,CANTON_CODIGO,NOMBRE\n3,0101,Polo\n4,0102,POLO\n5,0102,D'A 3/4\"\n",
    ),
    ("parroquias.csv", "CODIGO,CANTON_CODIGO,NOMBRE\n"),
    ("notas.csv", "CODIGO,NOMBRE\n1,x\n"),
]

TABLES = {
    schema.PROVINCES: [
        (7, "01", "Tiñarca"),
        (3, "01", "TIÑARCA"),
        (4, None, "Rio Zumbel"),
    ]
    + [(5, None, "Sola ")],
    CITIES: [
        (0, "Puerto Almirén", " Tiñarca ", D("-1.5"), D("-78"), "Oceano/Uno"),
        (2, "PUERTO ALMIRÉN", "Tiñarca", D("-1.55"), D("-78")),
        (3, "puerto almirén", "tiñarca", D("-1.61"), D("-78")),
        (5, "Puerto Almirén", "Río Zumbel", D("-1.5"), D("-78")),
        (8, "Sin provincia", " ", D("10"), D("179.98")),
        (9, "Otro lado", None, D("10"), D("-179.98")),
        (11, "Polo", "Tiñarca", D("90"), D("-100")),
        (12, "Fuera", "Sola", D("90.5"), D("0")),
        (14, "DESCONOCIDA", "DESCONOCIDA", None, D("1")),
        (16, "Este", "Sola", D("0"), D("1")),
        (17, "Oeste", "Sola", D("0"), D("-1")),
    ],
    schema.CITY_PARISHES: [
        (0, "4"),
        (3, "99"),
        (5, None),
        (8, " 5\t"),
        (9, "0101"),
        (404, "1"),
    ],
    CUSTOMERS: [
        (1, "Ana", "Uno", "ana@example.test", "111", 0),
        (2, None, "Dos", " ANA@example.test", "222", 2),
        (3, "Tres", None, "", " 222 ", 5),
        (4, None, None, " ", "000", None),
        (5, "Cinco", "x" * 101, None, "000", 99),
        (6, "Seis", "Seis", "111", None, 8),
        (7, "Siete", "Siete", None, None, None),
        (8, "Ocho", "Ocho", None, None, 14),
    ],
    PRODUCTS: [
        (1, "Lápiz", D("1.50"), "Papelería"),
        (2, "Lápiz", D("2.00"), " PAPELERÍA "),
        (3, "Cuaderno", None, "papelería"),
        (4, None, D("9.99"), "Papelería"),
        (5, "Arroz", D("19.99"), "Despensa\t"),
        (6, "x" * 101, D("99999999.99"), None),
        (7, "Nunca vendido", D("1.00"), " "),
        (8, "Sal", D("1.00"), "Despensa"),
    ],
    ORDERS: [
        (1, 1, 1, datetime(2024, 9, 6), D("7.50")),
        (2, 2, 1, datetime(2024, 9, 6, 23, 59, 59, 999999), None),
        (3, 3, None, datetime(2024, 9, 7, 8), D("100")),
        (4, 4, 2, datetime(2023, 9, 8), D("0")),
        (5, 5, 2, datetime(2023, 1, 31), D("-12.34")),
        (6, 404, 2, datetime(2024, 1, 1), D("999.99")),
        (7, 6, 3, None, D("5")),
        (8, 6, 3, datetime(2024, 12, 31), D("5")),
        (9, 1, 3, datetime(2024, 12, 31, 0, 0, 1), None),
        (10, 1, 3, datetime(2024, 9, 7), None),
        (11, 8, 4, datetime(2024, 3, 10, 2, 30), None),
    ],
    LINES: [
        (1, 1, 1, 2, D("1.50")),
        (2, 1, 1, 1, D("1.40")),
        (3, 1, 2, 1, D("2.00")),
        (4, 1, 3, 4, None),
        (5, 1, 4, 4, D("9.99")),
        (6, 2, 4, None, D("9.99")),
        (7, 2, 3, -1, D("3.00")),
        (8, 3, 4, None, None),
        (9, 4, 8, 0, D("1.00")),
        (10, 4, 5, 3, D("19.99")),
        (11, 5, 6, 9_999_999_999, D("99999999.99")),
        (12, 6, 1, 1, D("1.40")),
        (13, 7, 1, 7, D("1.50")),
        (14, 404, 1, 1, D("1.50")),
        (15, 8, 404, 1, D("1.00")),
        (16, 8, 5, 1, D("19.99")),
        (17, 9, 1, 5, D("1.40")),
        (18, 10, 2, 5, D("2.00")),
    ],
    CHANGES: [
        make_change_row(1, CUSTOMERS, 1, "Ana", "Uno", None, None, 2),
        make_change_row(2, CUSTOMERS, 1, "Ana", "Uno", None, None, 5),
        make_change_row(2, CUSTOMERS, 1, "Ana", "Uno", None, None, 5),
        make_change_row(3, CUSTOMERS, 404, "Nueva", None, None, "1" * 31, 2),
        make_change_row(4, CUSTOMERS, None, "Sin clave"),
        make_change_row(5, CUSTOMERS, 6, "Seis", "Seis", "111", None, 77),
        make_change_row(6, CITIES, 99, None, "Nueva"),
        make_change_row(7, CITIES, None, "Sin clave", "Tiñarca"),
        make_change_row(7, CITIES, None, "Sin clave", "Tiñarca"),
        make_change_row(8, CITIES, None, "", "Tiñarca"),
        make_change_row(9, CITIES, 2, "Renombrada", "Sola"),
        make_change_row(10, PRODUCTS, 1, "Lápiz", D("1.50"), " papelería"),
        make_change_row(11, PRODUCTS, 5, None, D("19.99"), "Óptica"),
        make_change_row(12, PRODUCTS, 404, "Nuevo", None, "óptica "),
        make_change_row(13, ORDERS, 1, 1, 1, datetime(2023, 12, 30, 12), D("7.50")),
        make_change_row(14, ORDERS, 3, 3, None, None, None),
        make_change_row(15, ORDERS, 7, 6, 3, datetime(2025, 1, 2), D("5")),
        make_change_row(16, ORDERS, 404, None, 3, datetime(2024, 12, 30), None),
        make_change_row(17, ORDERS, 4, 4, 2, datetime(2023, 9, 8), D("0")),
        make_change_row(18, ORDERS, 2, 2, 1, datetime(2024, 10, 1), None),
        make_change_row(19, LINES, 9, 8, 8, 2, D("1.00")),
        make_change_row(20, LINES, 19, 9, 1, -10_000_000_000, D("0.01")),
        make_change_row(21, LINES, 20, None, 1, 1, D("1.00")),
        make_change_row(22, LINES, 21, 505, 505, 1, D("1.00")),
        make_change_row(23, LINES, 18, 10, 3, 5, D("2.00")),
        make_change_row(24, schema.Table("otra", LINES.fields), 1, 1, 1, 1),
        make_change_row(25, CUSTOMERS, 8, "Ocho", "Ocho", None, None, 0),
        make_change_row(27, CUSTOMERS, 8, "Ocho", "Ocho", None, None, 14),
    ],
    schema.CONTROL: [
        ("carga_ventas", datetime(2024, 12, 31), "nocturna"),
        ("CARGA_VENTAS", None, "otra"),
    ],
    schema.GAZETTEER_LINES: add_sequence_numbers(zip(GAZETTEER)),
    schema.ADMIN_CODE_LINES: add_sequence_numbers(zip(ADMIN_CODES)),
    schema.GAZETTEER_ARCHIVES: add_sequence_numbers(ARCHIVES),
    schema.HIERARCHY_FILES: add_sequence_numbers(HIERARCHY),
}


def write_tables(data_dir, tables=TABLES):
    """Write each table to Parquet with its rows reversed, so that code cannot rely on row order."""
    for table_def, rows in tables.items():
        records = [
            dict(zip(table_def.columns, row))
            for row in reversed(pad_rows(table_def, rows))
        ]
        arrow_schema = to_arrow_schema(StructType.fromDDL(table_def.ddl))
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), table_path(data_dir, table_def)
        )
    return str(data_dir)
