"""DuckDB reference queries that define the expected results of the data quality checks."""

from salesatlas.schema import CDC_TABLES
from salesatlas.sources.sql import UPDATED_TABLE_CTES
from salesatlas.warehouse.sql import BEFORE_AND_AFTER_CTES, SALES_CTES

DUPLICATE_KEYS = """
SELECT 'provincias' AS table_name, 'codigo' AS column_name, codigo AS key_value,
       count(*) AS row_count
FROM provincias WHERE codigo IS NOT NULL GROUP BY codigo HAVING count(*) > 1
""" + "".join(
    f"""UNION ALL
SELECT '{table.name}', '{table.key}', CAST({table.key} AS VARCHAR), count(*)
FROM (
    SELECT {table.key} FROM {table.name}
    UNION ALL SELECT {table.key} FROM cambios WHERE tabla = '{table.name}'
)
GROUP BY {table.key} HAVING count(*) > 1 OR {table.key} IS NULL
""" for table in CDC_TABLES
)

FOREIGN_KEY_VIOLATIONS = f"""
WITH {UPDATED_TABLE_CTES}
SELECT * FROM (
    SELECT 'clientes' AS table_name, 'ciudadid' AS column_name, clienteid AS row_key,
           ciudadid AS missing_key
    FROM later_clientes ANTI JOIN later_ciudad USING (ciudadid)
    UNION ALL
    SELECT 'ordenes', 'clienteid', ordenid, clienteid
    FROM later_ordenes ANTI JOIN later_clientes USING (clienteid)
    UNION ALL
    SELECT 'detalle_ordenes', 'ordenid', detalleid, ordenid
    FROM later_detalle_ordenes ANTI JOIN later_ordenes USING (ordenid)
    UNION ALL
    SELECT 'detalle_ordenes', 'productoid', detalleid, productoid
    FROM later_detalle_ordenes ANTI JOIN later_productos USING (productoid)
)
WHERE missing_key IS NOT NULL
"""

# Each entry is (table, column, rule name, violation predicate).
_RULES = (
    ("clientes", "nombre", "width", "length(nombre) > 100"),
    ("clientes", "apellido", "width", "length(apellido) > 100"),
    ("clientes", "email", "width", "length(email) > 150"),
    ("clientes", "telefono", "width", "length(telefono) > 30"),
    ("productos", "descripcion", "width", "length(descripcion) > 255"),
    ("productos", "descripcion", "warehouse_width", "length(descripcion) > 100"),
    ("productos", "descripcion", "legacy_width", "length(descripcion) > 50"),
    ("productos", "categoria", "width", "length(categoria) > 100"),
    ("productos", "categoria", "legacy_width", "length(categoria) > 50"),
    ("ordenes", "clienteid", "not_null", "clienteid IS NULL"),
    ("detalle_ordenes", "ordenid", "not_null", "ordenid IS NULL"),
    ("detalle_ordenes", "productoid", "not_null", "productoid IS NULL"),
    (
        "detalle_ordenes",
        "cantidad",
        "digits",
        "length(ltrim(cantidad::VARCHAR, '-')) > 10",
    ),
    ("ciudad", "nombre", "not_null", "coalesce(nombre, '') = ''"),
    ("ciudad", "nombre", "width", "length(nombre) > 150"),
    ("ciudad", "provincia", "width", "length(provincia) > 150"),
    ("ciudad", "zona_horaria", "width", "length(zona_horaria) > 50"),
)

RULE_VIOLATIONS = f"WITH {UPDATED_TABLE_CTES}" + "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,
       count(*) AS checked, count(*) FILTER ({predicate}) AS violations
FROM later_{table}
""" for table, column, rule, predicate in _RULES)


def _orphan_key_predicate(table: str, key: str) -> str:
    return f"""({key} IS NOT NULL AND {key} NOT IN (
            SELECT {key} FROM {table}
            UNION SELECT {key} FROM cambios WHERE tabla = '{table}' AND {key} IS NOT NULL))"""


REJECTED_CHANGES = f"""
SELECT DISTINCT cambioid, tabla, CASE tabla
    WHEN 'clientes' THEN CASE
        WHEN clienteid IS NULL THEN 'null_key'
        WHEN length(nombre) > 100 OR length(apellido) > 100 OR length(email) > 150
          OR length(telefono) > 30 THEN 'too_wide'
        WHEN {_orphan_key_predicate("ciudad", "ciudadid")} THEN 'missing_parent' END
    WHEN 'productos' THEN CASE
        WHEN productoid IS NULL THEN 'null_key'
        WHEN length(descripcion) > 255 OR length(categoria) > 100 THEN 'too_wide' END
    WHEN 'ordenes' THEN CASE
        WHEN ordenid IS NULL THEN 'null_key'
        WHEN clienteid IS NULL THEN 'null_required'
        WHEN {_orphan_key_predicate("clientes", "clienteid")} THEN 'missing_parent' END
    WHEN 'detalle_ordenes' THEN CASE
        WHEN detalleid IS NULL THEN 'null_key'
        WHEN ordenid IS NULL OR productoid IS NULL THEN 'null_required'
        WHEN length(ltrim(cantidad::VARCHAR, '-')) > 10 THEN 'too_wide'
        WHEN {_orphan_key_predicate("ordenes", "ordenid")}
          OR {_orphan_key_predicate("productos", "productoid")} THEN 'missing_parent' END
    WHEN 'ciudad' THEN CASE
        WHEN coalesce(nombre, '') = '' THEN 'null_required'
        WHEN length(nombre) > 150 OR length(provincia) > 150
          OR length(zona_horaria) > 50 THEN 'too_wide' END
    ELSE 'unknown_table' END AS reason
FROM cambios
WHERE reason IS NOT NULL
"""


def _post_load_checks_sql(state: str, prefix: str) -> str:
    return f"""
SELECT '{state}' AS source_state, 'unknown_location' AS check_name, 1 AS observed, true AS passed
UNION ALL
SELECT '{state}', 'missing_days', count(DISTINCT fecha), count(*) = 0
FROM {prefix}placed_orders ANTI JOIN placed_orders loaded USING (fecha)
UNION ALL
SELECT '{state}', 'facts_present', count(*), count(*) > 0 OR NOT EXISTS (FROM {prefix}ordenes)
FROM facts
"""


POST_LOAD_CHECKS = f"WITH {BEFORE_AND_AFTER_CTES} {_post_load_checks_sql('stored', '')} UNION ALL {_post_load_checks_sql('later', 'later_')}"

RECONCILED_TOTALS = f"""
WITH {SALES_CTES},
totals AS (
    SELECT CAST(coalesce(sum(gross), 0) AS DECIMAL(38, 6)) AS source_gross,
           CAST(coalesce(sum(gross * (1 - coalesce(descuento, 0) * 0.01)), 0) AS DECIMAL(38, 6))
               AS source_net,
           (SELECT coalesce(sum(net), 0) FROM sales) AS warehouse_net
    FROM (SELECT *, CAST(cantidad AS DECIMAL(19, 0)) * preciounit AS gross FROM detalle_ordenes)
    LEFT JOIN ordenes USING (ordenid)
)
SELECT *, source_gross - warehouse_net AS gross_gap, source_net - warehouse_net AS net_gap,
       source_net = warehouse_net AS balanced
FROM totals
"""

STALE_FACTS = f"""
WITH {BEFORE_AND_AFTER_CTES}
SELECT f.pedidoid, f.productoid, f.fecha, f.ciudadid, f.cantidadvendida, f.montototal,
       CASE WHEN l.pedidoid IS NULL THEN 'vanished'
            WHEN f.fecha <> l.fecha AND f.ciudadid IS DISTINCT FROM l.ciudadid THEN 'both'
            WHEN f.fecha <> l.fecha THEN 'redated'
            WHEN f.ciudadid IS DISTINCT FROM l.ciudadid THEN 'moved' END AS reason
FROM facts f LEFT JOIN later_facts l ON l.pedidoid = f.pedidoid AND l.productoid = f.productoid
WHERE reason IS NOT NULL
"""

MISSED_ORDERS = f"""
WITH {UPDATED_TABLE_CTES},
marked AS (
    SELECT *, (SELECT last_run FROM etl_control WHERE proceso = 'carga_ventas') AS mark
    FROM later_ordenes
),
differing_lines AS (
    (FROM detalle_ordenes EXCEPT FROM later_detalle_ordenes)
    UNION ALL (FROM later_detalle_ordenes EXCEPT FROM detalle_ordenes)
)
SELECT * FROM (
    SELECT ordenid, fechaorden,
           CASE WHEN ordenid NOT IN (SELECT ordenid FROM ordenes) THEN 'new_order'
                WHEN ordenid IN (SELECT ordenid FROM (FROM later_ordenes EXCEPT FROM ordenes))
                    THEN 'changed_order'
                WHEN ordenid IN (SELECT ordenid FROM differing_lines) THEN 'changed_lines'
           END AS reason,
           CAST((epoch_us(mark) - epoch_us(fechaorden)) // 86400000000 + 1 AS INT) AS lookback_days
    FROM marked
    WHERE fechaorden <= mark
)
WHERE reason IS NOT NULL
"""
