"""Build the three-level hierarchy: derive codes from SQL dumps and assign surrogate keys.

Intermediate steps hold all levels in a single *areas* DataFrame with the columns `nivel`, `codigo`,
`padre_codigo` and `nombre`, plus `file_no` and `row_no` to track source order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    element_at,
    get,
    lit,
    max_by,
    size,
    struct,
    substring_index,
    when,
)

from salesatlas.functions.numbers import hierarchy_code, two_digit_code
from salesatlas.operators.joins import skew_safe_join
from salesatlas.operators.numbering import number_rows, number_within_parent
from salesatlas.operators.rows import (
    dedup_first,
    dedup_last,
    drop_incomplete,
    union_all,
)
from salesatlas.schema import CANTONS, PARISHES, PROVINCES, Table
from salesatlas.sources.headed_csv import scan_validated_csv
from salesatlas.sources.sql_dumps import scan_sql_dump
from salesatlas.storage.scratch import observed, checkpoint_reliably
from salesatlas.storage.store import Snapshot

LEVELS = (PROVINCES, CANTONS, PARISHES)

# File layouts per level: the field count of each dump's tuples and the columns of each coded CSV.
DUMP_FIELD_COUNTS = {"provincias.sql": 2, "cantones.sql": 3, "parroquias.sql": 3}
CSV_COLUMNS = {
    "provincias.csv": ("CODIGO", "NOMBRE"),
    "cantones.csv": ("CODIGO", "PROVINCIA_CODIGO", "NOMBRE"),
    "parroquias.csv": ("CODIGO", "CANTON_CODIGO", "NOMBRE"),
}

SOURCE_ORDER = ("file_no", "row_no")
AREA_VALUE_COLUMNS = ("nivel", "codigo", "padre_codigo", "nombre")


@dataclass(frozen=True)
class Hierarchy:
    """The province, canton and parish tables with their surrogate keys."""

    provinces: DataFrame
    cantons: DataFrame
    parishes: DataFrame

    @classmethod
    def read(cls, snapshot: Snapshot) -> Hierarchy:
        return cls(*map(snapshot.read, LEVELS))

    def tables(self) -> dict[Table, DataFrame]:
        return dict(zip(LEVELS, (self.provinces, self.cantons, self.parishes)))

    def stacked(self) -> DataFrame:
        """Union all levels into one DataFrame, with their keys as `area_id` and `parent_id`."""
        parent_keys = (lit(None).cast("bigint"), col(PROVINCES.key), col(CANTONS.key))
        level_dfs = (
            df.select(
                lit(level.name).alias("nivel"),
                col(level.key).alias("area_id"),
                parent_key.alias("parent_id"),
                "codigo",
                "nombre",
            )
            for (level, df), parent_key in zip(self.tables().items(), parent_keys)
        )
        return union_all(*level_dfs)

    def placed_cantons(self) -> DataFrame:
        """Join cantons to provinces, returning the key, code and name of both levels."""
        provinces = _rename_level_columns(self.provinces, "provincia")
        return _rename_level_columns(self.cantons, "canton").join(
            provinces, PROVINCES.key
        )

    def placed_parishes(self) -> DataFrame:
        """Join parishes to their ancestors, returning the key, code and name of all three levels."""
        return _rename_level_columns(self.parishes, "parroquia").join(
            self.placed_cantons(), CANTONS.key
        )

    def paths(self) -> DataFrame:
        """Return one row per leaf area, with its code and the keys and names from root to leaf."""

        def filter_leaves(
            parents: DataFrame, children: DataFrame, join_key: str
        ) -> DataFrame:
            return parents.join(
                children.select(join_key).distinct(), join_key, "left_anti"
            )

        leaves = self.placed_parishes()
        for level_leaves in (
            filter_leaves(self.placed_cantons(), self.parishes, CANTONS.key),
            filter_leaves(
                _rename_level_columns(self.provinces, "provincia"),
                self.cantons,
                PROVINCES.key,
            ),
        ):
            leaves = leaves.unionByName(level_leaves, allowMissingColumns=True)
        code = coalesce("parroquia_codigo", "canton_codigo", "provincia_codigo").alias(
            "codigo"
        )
        keys = (level.key for level in LEVELS)
        return leaves.select(*keys, code, "provincia", "canton", "parroquia")


def is_level(level: Table) -> Column:
    return col("nivel") == level.name


def parse_dump_tuples(files: DataFrame) -> DataFrame:
    """Parse hierarchy dump tuples into the string columns `id_text`, `nombre` and `parent_text`."""
    column_names = ("id_text", "nombre", "parent_text")
    columns = (
        get("cells", index).alias(name) for index, name in enumerate(column_names)
    )
    return scan_sql_dump(files, DUMP_FIELD_COUNTS).select(
        "file_no", "tuple_no", "file_name", *columns
    )


def parse_csv_areas(files: DataFrame) -> DataFrame:
    """Parse areas from coded CSV files that have the required columns, keeping incomplete rows."""
    return scan_validated_csv(files, CSV_COLUMNS).select(
        _level_from_file_name().alias("nivel"),
        get("cells", 0).alias("codigo"),
        when(size("cells") > 2, get("cells", 1)).alias("padre_codigo"),
        element_at("cells", -1).alias("nombre"),
        *SOURCE_ORDER,
    )


def has_numeric_ids() -> Column:
    """Check that a tuple's ids contain only digits, ignoring a parish's own id, which is unused."""
    level = _level_from_file_name()
    return (two_digit_code(col("id_text")).isNotNull() | (level == PARISHES.name)) & (
        two_digit_code(col("parent_text")).isNotNull() | (level == PROVINCES.name)
    )


def build_hierarchy_codes(tuples: DataFrame) -> DataFrame:
    """Assign hierarchy codes to the output of `parse_dump_tuples`.

    The input is scanned once per level, so checkpointing it first is recommended.

    A province's code is its id. At lower levels, the code is the parent's code followed by the
    area's position within that parent, e.g. '0703'. Duplicate ids resolve to their last tuple.
    Parishes of unknown cantons are dropped. Codes can collide if a parent has more than 99 children.
    """
    valid_areas = tuples.filter(has_numeric_ids()).select(
        _level_from_file_name().alias("nivel"),
        two_digit_code(col("id_text")).alias("own_id"),
        two_digit_code(col("parent_text")).alias("parent_id"),
        "nombre",
        "file_no",
        col("tuple_no").alias("row_no"),
    )
    source_position = struct(*SOURCE_ORDER)
    provinces = (
        valid_areas.filter(is_level(PROVINCES))
        .groupBy(
            "nivel",
            col("own_id").alias("codigo"),
            col("parent_id").alias("padre_codigo"),
        )
        .agg(
            max_by("nombre", source_position).alias("nombre"),
            F.min(source_position).alias("first"),
        )
        .select(*AREA_VALUE_COLUMNS, "first.*")
    )
    cantons = valid_areas.filter(is_level(CANTONS))
    cantons = _assign_child_codes(
        cantons.withColumnRenamed("parent_id", "padre_codigo")
    )
    parents = dedup_last(cantons, ["own_id"], SOURCE_ORDER).selectExpr(
        "own_id AS parent_id", "codigo AS padre_codigo"
    )
    parishes = _assign_child_codes(
        attach_parent(valid_areas.filter(is_level(PARISHES)), parents, "parent_id")
    )
    level_dfs = (provinces, cantons, parishes)
    return union_all(
        *(df.select(*AREA_VALUE_COLUMNS, *SOURCE_ORDER) for df in level_dfs)
    )


def attach_parent(children: DataFrame, parents: DataFrame, join_key: str) -> DataFrame:
    """Inner join children to their parents, dropping orphans and, in turn, their descendants."""
    return skew_safe_join(children, parents, join_key)


def build_hierarchy_tables(areas: DataFrame) -> Hierarchy | None:
    """Build a `Hierarchy` with `build_keyed_levels`, or return None if any level has no areas."""
    level_dfs = list(build_keyed_levels(areas))
    return Hierarchy(*level_dfs) if level_dfs else None


def hierarchy_from_csv(files: DataFrame) -> Hierarchy:
    """Build the hierarchy from coded CSV files. All tables are empty if any level has no rows."""
    empty_tables = (level.empty(files.sparkSession) for level in LEVELS)
    return build_hierarchy_tables(parse_csv_areas(files)) or Hierarchy(*empty_tables)


def build_keyed_levels(areas: DataFrame) -> Iterator[DataFrame]:
    """Yield provinces, cantons and parishes with surrogate keys, or nothing if a level is missing.

    For each level, drop incomplete rows and orphans, deduplicate by code keeping the first row,
    and assign keys starting at 1 in lexicographic code order.
    """
    areas, observation = observed(areas, levels=collect_set("nivel"))
    areas = checkpoint_reliably(areas)
    if len(observation.get["levels"]) < len(LEVELS):
        return

    parents = None
    for level in LEVELS:
        level_df = drop_incomplete(areas.filter(is_level(level)), ["codigo", "nombre"])
        if parents is not None:
            level_df = attach_parent(level_df, parents, "padre_codigo")
        columns = [name for name in level.columns if name in level_df.columns]
        deduplicated = dedup_first(
            level_df.select(*columns, *SOURCE_ORDER), ["codigo"], SOURCE_ORDER
        )
        keyed = number_rows(deduplicated.select(*columns), ["codigo"], level.key)
        yield keyed.select(level.key, *columns)
        parents = keyed.select(level.key, col("codigo").alias("padre_codigo"))


def find_code_collisions(areas: DataFrame) -> DataFrame:
    """Find duplicate codes within each level and count their distinct names and parents."""
    return (
        drop_incomplete(areas, ["codigo"])
        .groupBy("nivel", "codigo")
        .agg(
            count("*").alias("row_count"),
            count_distinct("nombre").alias("name_count"),
            count_distinct("padre_codigo").alias("parent_count"),
        )
        .filter(col("row_count") > 1)
    )


def _rename_level_columns(df: DataFrame, level_name: str) -> DataFrame:
    return df.withColumnsRenamed(
        {"nombre": level_name, "codigo": f"{level_name}_codigo"}
    )


def _level_from_file_name() -> Column:
    return substring_index("file_name", ".", 1)


def _assign_child_codes(children: DataFrame) -> DataFrame:
    numbered = number_within_parent(children, ["padre_codigo"], SOURCE_ORDER, "ordinal")
    return numbered.withColumn("codigo", hierarchy_code("padre_codigo", "ordinal"))
