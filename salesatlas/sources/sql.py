"""Reusable DuckDB CTEs for the source tables with the change feed applied."""

from salesatlas.schema import CDC_TABLES, Table


def build_changed_table_ctes(prefix: str, condition: str = "true") -> str:
    """Build a prefixed CTE for each CDC table, applying the changes that match `condition`."""
    return ",".join(
        _build_changed_table_cte(table, prefix, condition) for table in CDC_TABLES
    )


def _build_changed_table_cte(table: Table, prefix: str, condition: str) -> str:
    columns = ", ".join(table.columns)
    return f"""
{prefix}{table.name} AS (
    SELECT {columns}
    FROM (
        SELECT {columns}, cambioid FROM cambios
        WHERE tabla = '{table.name}' AND {table.key} IS NOT NULL AND {condition}
        UNION ALL
        SELECT {columns}, NULL FROM {table.name}
    )
    QUALIFY row_number() OVER (PARTITION BY {table.key} ORDER BY cambioid DESC NULLS LAST) = 1
)"""


# Defines later_clientes, later_productos, later_ordenes, later_detalle_ordenes and later_ciudad.
UPDATED_TABLE_CTES = build_changed_table_ctes("later_")
