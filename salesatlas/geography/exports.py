"""Export geography tables as SQL scripts and CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from salesatlas.geography.hierarchy import (
    CSV_COLUMNS,
    LEVELS,
    SOURCE_ORDER,
    Hierarchy,
    is_level,
)
from salesatlas.schema import CITIES, PROVINCES, Table
from salesatlas.session import run_concurrently
from salesatlas.storage.exports import build_reload_script, write_csv


def build_city_script(catalog: DataFrame) -> DataFrame:
    """Build the SQL statements that clear and reload the city table."""
    return build_reload_script({CITIES.name: catalog})


def build_hierarchy_script(hierarchy: Hierarchy) -> DataFrame:
    """Build the SQL statements that clear and reload the three hierarchy tables."""
    tables = {level.name: df for level, df in hierarchy.tables().items()}
    return build_reload_script(tables, commit_deletes=True)


def write_coded_csv(areas: DataFrame, output_dir: str) -> None:
    """Write areas in source order as `provincias.csv`, `cantones.csv` and `parroquias.csv`."""

    def write_level(level: Table) -> None:
        file_name = f"{level.name}.csv"
        parent_columns = [] if level == PROVINCES else ["padre_codigo"]
        ordered = areas.filter(is_level(level)).orderBy(*SOURCE_ORDER)
        output_df = ordered.select("codigo", *parent_columns, "nombre").toDF(
            *CSV_COLUMNS[file_name]
        )
        write_csv(output_df, f"{output_dir}/{file_name}")

    run_concurrently(
        areas.sparkSession, *(partial(write_level, level) for level in LEVELS)
    )
