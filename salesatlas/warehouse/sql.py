"""Expected results of the warehouse jobs as DuckDB SQL, excluding surrogate keys."""

from salesatlas.schema import CDC_TABLES, Table
from salesatlas.sources.sql import UPDATED_TABLE_CTES


def build_sales_ctes(prefix: str) -> str:
    """Build the named_products, placed_orders, sales and facts CTEs.

    `prefix` applies to both the source table names and the CTE names.
    """
    return f"""
{prefix}named_products AS (
    SELECT productoid, descripcion, preciounit, upper(category) AS categoria,
           min(category) OVER (PARTITION BY upper(category)) AS spelling
    FROM (
        SELECT *, coalesce(nullif(trim(categoria, ' '), ''), 'SIN CATEGORIA') AS category
        FROM {prefix}productos
    )
),
{prefix}placed_orders AS (
    SELECT o.*, CAST(o.fechaorden AS DATE) AS fecha, c.ciudadid,
           if(c.ciudadid IS NULL, 'DESCONOCIDA', nullif(trim(c.provincia, ' '), '')) AS provincia,
           if(c.ciudadid IS NULL, 'DESCONOCIDA', c.nombre) AS ciudad
    FROM {prefix}ordenes o
    LEFT JOIN {prefix}clientes k ON k.clienteid = o.clienteid
    LEFT JOIN {prefix}ciudad c ON c.ciudadid = k.ciudadid
    WHERE o.fechaorden IS NOT NULL
),
{prefix}sales AS (
    SELECT o.*, d.productoid, d.cantidad, d.preciounit, p.descripcion, p.categoria, p.spelling,
           CAST(d.cantidad AS DECIMAL(19, 0)) * d.preciounit AS gross,
           CAST(gross * (1 - coalesce(o.descuento, 0) * 0.01) AS DECIMAL(38, 6)) AS net
    FROM {prefix}detalle_ordenes d
    JOIN {prefix}placed_orders o ON o.ordenid = d.ordenid
    JOIN {prefix}named_products p ON p.productoid = d.productoid
),
{prefix}facts AS (
    SELECT ordenid AS pedidoid, productoid, fechaorden, fecha, ciudadid, provincia, ciudad,
           categoria, spelling,
           CAST(sum(cantidad) AS BIGINT) AS cantidadvendida, sum(net) AS montototal
    FROM {prefix}sales
    GROUP BY ALL
)"""


SALES_CTES = build_sales_ctes("")
# The sales CTEs, plus later_-prefixed versions for the state after the change feed is applied.
BEFORE_AND_AFTER_CTES = (
    f"{SALES_CTES},{UPDATED_TABLE_CTES},{build_sales_ctes('later_')}"
)

FACT_COLUMNS = "pedidoid, productoid, fecha, ciudadid, cantidadvendida, montototal"

_SALE_MATCH_CONDITION = "f.pedidoid = l.pedidoid AND f.productoid = l.productoid"
_FACT_MATCH_CONDITION = f"{_SALE_MATCH_CONDITION} AND f.fecha = l.fecha AND f.ciudadid IS NOT DISTINCT FROM l.ciudadid"

LOADED_FACTS = f"""
WITH {SALES_CTES}
SELECT pedidoid, productoid, fecha, spelling AS categoria, ciudadid, provincia, ciudad,
       cantidadvendida, montototal
FROM facts
"""


def _build_reloaded_facts_sql(match_condition: str) -> str:
    return f"""
WITH {BEFORE_AND_AFTER_CTES}
SELECT {FACT_COLUMNS}, categoria,
       if(EXISTS (FROM facts f WHERE {match_condition}), 'both', 'second') AS loaded_by
FROM later_facts l
UNION ALL
SELECT {FACT_COLUMNS}, categoria, 'first' FROM facts f ANTI JOIN later_facts l ON {match_condition}
"""


ACCUMULATED_FACTS = _build_reloaded_facts_sql(_FACT_MATCH_CONDITION)
RESTATED_FACTS = _build_reloaded_facts_sql(_SALE_MATCH_CONDITION)
MIRRORED_FACTS = f"SELECT * FROM ({ACCUMULATED_FACTS}) WHERE loaded_by <> 'first'"
FACTS_AFTER_CHANGES = (
    f"WITH {BEFORE_AND_AFTER_CTES} SELECT {FACT_COLUMNS} FROM later_facts"
)

INCREMENTALLY_MERGED_FACTS = f"""
WITH {BEFORE_AND_AFTER_CTES}
SELECT {FACT_COLUMNS},
       if(EXISTS (FROM facts f WHERE {_FACT_MATCH_CONDITION}), 'updated', 'inserted') AS outcome
FROM later_facts l
WHERE coalesce(fechaorden > (SELECT last_run FROM etl_control WHERE proceso = 'carga_ventas'), true)
"""

UPDATED_CONTROL_TABLE = """
WITH marks(proceso, marked) AS (
    VALUES ('carga_ventas', TIMESTAMP '2025-02-02 02:00:00'),
           ('carga_clientes', TIMESTAMP '2025-02-01 03:00:00')
)
SELECT proceso, coalesce(marked, last_run) AS last_run, notas
FROM etl_control FULL JOIN marks USING (proceso)
"""

LEGACY_FACTS = """
WITH dated AS (
    SELECT *, CAST(fechaorden AS DATE) AS fecha,
           dense_rank() OVER (ORDER BY CAST(fechaorden AS DATE)) AS tiempoid
    FROM ordenes
    WHERE fechaorden IS NOT NULL
)
SELECT row_number() OVER (ORDER BY detalleid) AS ventaid, productoid, tiempoid,
       ordenid AS pedidoid, cantidad AS cantidadvendida, fecha, clienteid, descuento, descripcion
FROM detalle_ordenes JOIN dated USING (ordenid) LEFT JOIN productos USING (productoid)
"""

FACTS_PER_MONTH = f"""
WITH {SALES_CTES}
SELECT CAST(year(fecha) AS INT) AS anio, CAST(month(fecha) AS INT) AS mes, count(*) AS fact_rows,
       CAST(sum(cantidadvendida) AS BIGINT) AS units, sum(montototal) AS amount,
       min(fecha) AS first_day, max(fecha) AS last_day
FROM facts
GROUP BY ALL
"""


def _build_change_counts_sql(table: Table) -> str:
    name = table.name
    return f"""
SELECT '{name}' AS table_name, later_rows - stored_rows AS inserted,
       stored_rows - unchanged AS updated, unchanged, keyless, later_rows AS row_count
FROM (
    SELECT (SELECT count(*) FROM {name}) AS stored_rows,
           (SELECT count(*) FROM later_{name}) AS later_rows,
           (SELECT count(*) FROM (FROM {name} INTERSECT FROM later_{name})) AS unchanged,
           (SELECT count(DISTINCT cambioid) FROM cambios
            WHERE tabla = '{name}' AND {table.key} IS NULL) AS keyless
)
"""


CHANGE_COUNTS = f"WITH {UPDATED_TABLE_CTES}" + "UNION ALL".join(
    map(_build_change_counts_sql, CDC_TABLES)
)

MERGED_DAYS = f"""
WITH {BEFORE_AND_AFTER_CTES}
SELECT fecha, year(fecha) AS anio, month(fecha) AS mes, quarter(fecha) AS trimestre,
       dayname(fecha) AS diasemana, fecha NOT IN (SELECT fecha FROM placed_orders) AS is_new
FROM (SELECT fecha FROM placed_orders UNION SELECT fecha FROM later_placed_orders)
"""

MERGED_CATEGORIES = f"""
WITH {BEFORE_AND_AFTER_CTES}
SELECT spelling AS nombre, false AS is_new FROM named_products
UNION
SELECT spelling, true FROM later_named_products ANTI JOIN named_products USING (categoria)
"""

UPSERTED_PRODUCTS = f"""
WITH {BEFORE_AND_AFTER_CTES}
SELECT l.productoid, l.categoria, l.descripcion, l.preciounit AS preciounitario,
       CASE WHEN p.productoid IS NULL THEN 'inserted'
            WHEN l.categoria <> p.categoria
              OR l.descripcion IS DISTINCT FROM p.descripcion
              OR l.preciounit IS DISTINCT FROM p.preciounit THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM later_named_products l LEFT JOIN named_products p ON p.productoid = l.productoid
"""

UPSERTED_LOCATIONS = f"""
WITH {UPDATED_TABLE_CTES},
cities AS (SELECT ciudadid, nombre, nullif(trim(provincia, ' '), '') AS provincia FROM later_ciudad)
SELECT ciudadid,
       (SELECT min(provinciaid) FROM provincias p WHERE upper(p.nombre) = upper(c.provincia))
           AS provinciaid,
       NULL AS cantonid, NULL AS parroquiaid, provincia, nombre AS ciudad,
       ciudadid NOT IN (SELECT ciudadid FROM ciudad) AS is_new
FROM cities c
UNION ALL
SELECT NULL, NULL, NULL, NULL, 'DESCONOCIDA', 'DESCONOCIDA', false
"""
