"""Table schemas: names, types and the constraints validated by `salesatlas.quality`.

Table and column names match the Spanish-language source system, so that its extracts load
unchanged. The README has a glossary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(38,6)"
PRICE = "decimal(10,2)"
PERCENT = "decimal(5,2)"
DEGREES = "decimal(9,6)"

# Placeholder values for sales with an unknown city and products with an unknown category.
UNKNOWN_PLACE = "DESCONOCIDA"
UNKNOWN_LOCATION_KEY = 0
NO_CATEGORY = "SIN CATEGORIA"

MONTH_COLUMNS = ("anio", "mes")


@dataclass(frozen=True)
class Field:
    """A column definition.

    `parent` is the table referenced by a foreign key. `default` is the SQL expression used when
    the column is missing from the input.
    """

    name: str
    type: str
    required: bool = False
    unique: bool = False
    width: int | None = None
    digits: int | None = None
    parent: Table | None = None
    default: str = "NULL"


@dataclass(frozen=True)
class Table:
    """A table definition whose first column is the primary key.

    If `generates_keys` is set, null keys are replaced with surrogate keys on write. Files are
    sorted by `sort_by` to enable data skipping for filters on those columns. `compact` marks tables
    with about as many rows as the order lines table. Their ascending keys are delta-encoded, as in
    partitioned tables.
    """

    name: str
    fields: tuple[Field, ...]
    generates_keys: bool = False
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    compact: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns and cast them to their declared types.

        Columns missing from `df` get their default value. Nulls in existing columns are preserved.
        """
        input_columns = {name.lower() for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({field.name if field.name in input_columns else field.default} AS {field.type})"
                f" AS {field.name}"
                for field in self.fields
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0).select().limit(0))


def key(name: str) -> Field:
    return Field(name, "bigint", required=True)


def text(name: str, width: int | None = None, **rules: bool) -> Field:
    return Field(name, "string", width=width, **rules)


def foreign_key(parent: Table, required: bool = True) -> Field:
    """Define a foreign key column with the same name as the primary key of `parent`."""
    return Field(parent.key, "bigint", required=required, parent=parent)


MONTH_FIELDS = tuple(Field(name, "int") for name in MONTH_COLUMNS)

# Geography

CITIES = Table(
    "ciudad",
    (
        key("ciudadid"),
        text("nombre", 150, required=True),
        text("provincia", 150),
        Field("latitud", DEGREES),
        Field("longitud", DEGREES),
        text("zona_horaria", 50),
    ),
    generates_keys=True,
)
PROVINCES = Table(
    "provincias",
    (
        key("provinciaid"),
        text("codigo", 10, unique=True),
        text("nombre", 150, required=True),
    ),
    generates_keys=True,
)
CANTONS = Table(
    "cantones",
    (
        key("cantonid"),
        foreign_key(PROVINCES),
        text("codigo", 10, unique=True),
        text("nombre", 150, required=True),
    ),
    generates_keys=True,
)
PARISHES = Table(
    "parroquias",
    (
        key("parroquiaid"),
        foreign_key(CANTONS),
        text("codigo", 15, unique=True),
        text("nombre", 150, required=True),
        text("tipo", 20),
    ),
    generates_keys=True,
)
# Manually maintained city-to-parish mapping. Some rows contain only a canton code.
CITY_PARISHES = Table(
    "ciudad_parroquia", (key("ciudadid"), text("parroquia_codigo", 15))
)

# Transactional sources

CUSTOMERS = Table(
    "clientes",
    (
        key("clienteid"),
        text("nombre", 100),
        text("apellido", 100),
        text("email", 150),
        text("telefono", 30),
        foreign_key(CITIES, required=False),
    ),
)
PRODUCTS = Table(
    "productos",
    (
        key("productoid"),
        text("descripcion", 255),
        Field("preciounit", PRICE),
        text("categoria", 100),
    ),
)
ORDERS = Table(
    "ordenes",
    (
        key("ordenid"),
        foreign_key(CUSTOMERS),
        Field("empleadoid", "bigint"),
        Field("fechaorden", "timestamp_ntz"),
        Field("descuento", PERCENT, default="0"),
    ),
)
LINES = Table(
    "detalle_ordenes",
    (
        key("detalleid"),
        foreign_key(ORDERS),
        foreign_key(PRODUCTS),
        Field("cantidad", "bigint", digits=10),
        Field("preciounit", PRICE),
    ),
    compact=True,
)

TRANSACTIONAL_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, LINES)
CDC_TABLES = (*TRANSACTIONAL_TABLES, CITIES)

# A single change feed holds full row after-images for all CDC tables, so it has all their columns.
CHANGES = Table(
    "cambios",
    (
        key("cambioid"),
        Field("registrado", "timestamp_ntz", required=True),
        text("tabla", required=True),
        *dict.fromkeys(
            Field(field.name, field.type)
            for table in CDC_TABLES
            for field in table.fields
        ),
    ),
)
CONTROL = Table(
    "etl_control",
    (
        text("proceso", 100, required=True),
        Field("last_run", "timestamp_ntz"),
        text("notas", 4000),
    ),
)

# Landing tables for raw geography files, with one line or one whole file per row

GAZETTEER_LINES = Table(
    "gazetteer_lines", (key("line_no"), text("line_text", required=True))
)
ADMIN_CODE_LINES = Table("admin_code_lines", GAZETTEER_LINES.fields)
GAZETTEER_ARCHIVES = Table(
    "gazetteer_archives",
    (
        key("archive_no"),
        text("file_name", required=True),
        Field("zip_bytes", "binary", required=True),
    ),
)
HIERARCHY_FILES = Table(
    "hierarchy_files",
    (
        key("file_no"),
        text("file_name", required=True),
        text("file_text", required=True),
    ),
)

# Star schema

DIM_TIME = Table(
    "dw_dim_tiempo",
    (
        key("tiempoid"),
        Field("fecha", "date", unique=True),
        *MONTH_FIELDS,
        Field("trimestre", "int"),
        text("diasemana", 10),
    ),
    generates_keys=True,
)
DIM_CATEGORY = Table(
    "dw_dim_categoria",
    (key("categoriaid"), text("nombre", 100, required=True, unique=True)),
    generates_keys=True,
)
DIM_PRODUCT = Table(
    "dw_dim_producto",
    (
        key("productoid"),
        foreign_key(DIM_CATEGORY),
        text("descripcion", 100),
        Field("preciounitario", PRICE),
    ),
    sort_by=("productoid",),
)
DIM_LOCATION = Table(
    "dw_dim_ubicacion",
    (
        key("ubicacionid"),
        Field("provinciaid", "bigint"),
        Field("cantonid", "bigint"),
        Field("parroquiaid", "bigint"),
        Field("ciudadid", "bigint", unique=True),
        text("provincia", 150),
        text("canton", 150),
        text("parroquia", 150),
        text("ciudad", 150),
    ),
    generates_keys=True,
)
FACT_SALES = Table(
    "dw_fact_ventas",
    (
        key("factid"),
        foreign_key(DIM_PRODUCT),
        foreign_key(DIM_TIME),
        foreign_key(DIM_LOCATION),
        Field("pedidoid", "bigint"),
        foreign_key(DIM_CATEGORY),
        Field("cantidadvendida", "bigint"),
        Field("montototal", MONEY),
        *MONTH_FIELDS,
    ),
    generates_keys=True,
    partition_by=MONTH_COLUMNS,
    sort_by=("pedidoid",),
)

DIMENSIONS = (DIM_TIME, DIM_CATEGORY, DIM_PRODUCT, DIM_LOCATION)
STAR_TABLES = (*DIMENSIONS, FACT_SALES)

# Legacy star schema, with one fact row per order line and no location dimension

LEGACY_PRODUCT = Table(
    "dim_producto",
    (
        key("productoid"),
        text("descripcion", 50),
        Field("preciounitario", PRICE),
        text("categoria", 50),
    ),
)
LEGACY_TIME = Table("dim_tiempo", DIM_TIME.fields)
LEGACY_ORDER = Table(
    "dim_pedidos",
    (
        key("pedidoid"),
        Field("clienteid", "bigint"),
        Field("empleadoid", "bigint"),
        Field("fechapedido", "timestamp_ntz"),
        Field("descuento", PERCENT),
    ),
)
LEGACY_FACT = Table(
    "fact_ventas",
    (
        key("ventaid"),
        foreign_key(LEGACY_PRODUCT, required=False),
        foreign_key(LEGACY_TIME, required=False),
        foreign_key(LEGACY_ORDER, required=False),
        Field("cantidadvendida", "bigint"),
    ),
)
