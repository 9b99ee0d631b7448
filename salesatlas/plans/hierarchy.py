"""Jobs that convert SQL dumps to coded CSV files and load them into the three hierarchy tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, to_json

from salesatlas.functions.text import repair_mojibake
from salesatlas.geography.exports import build_hierarchy_script, write_coded_csv
from salesatlas.geography.hierarchy import (
    AREA_VALUE_COLUMNS,
    CSV_COLUMNS,
    DUMP_FIELD_COUNTS,
    LEVELS,
    Hierarchy,
    build_hierarchy_codes,
    build_hierarchy_tables,
    parse_csv_areas,
    parse_dump_tuples,
    has_numeric_ids,
)
from salesatlas.plans.problems import (
    CSV_PROBLEMS,
    DUMP_PROBLEMS,
    TUPLE_PROBLEMS,
    report_problems,
)
from salesatlas.schema import Table, key, text
from salesatlas.session import run_concurrently
from salesatlas.sources.headed_csv import find_files_missing_columns
from salesatlas.sources.sql_dumps import find_dumps_without_values
from salesatlas.sources.text_files import scan_text_files
from salesatlas.storage.exports import write_sql_script
from salesatlas.storage.files import MissingInputError
from salesatlas.storage.scratch import observed, checkpoint_reliably
from salesatlas.storage.store import Transaction, Store, WriteResult

log = logging.getLogger(__name__)

HIERARCHY_CSV = "hierarchy_csv"
HIERARCHY_SCRIPT = "hierarchy_sql"

# Audit table holding the original name of each area whose name was repaired during the load.
REPAIRED_NAMES = Table(
    "repaired_names", (key("area_id"), text("nivel"), text("nombre"))
)

STATUS_OK = "ok"
STATUS_FALLBACK = "fallback"
STATUS_MISSING = "missing"


@dataclass(frozen=True)
class HierarchyLoadResult:
    """The stored hierarchy tables after a load, and the number of rows written to each.

    `status` is 'ok' if the tables were replaced. If a level had no input, it is 'fallback' when the
    previous tables remain in use and 'missing' when there are none.
    """

    status: str
    row_counts: dict[str, int]
    hierarchy: Hierarchy


def read_dumps(txn: Transaction, dump_dir: str, encoding: str = "UTF-8") -> DataFrame:
    """Parse a directory's dumps into tuples, recording files without VALUES in `dump_problems`."""
    files = scan_text_files(
        txn.spark, dump_dir, ".sql", list(DUMP_FIELD_COUNTS), encoding
    )
    invalid_dumps = find_dumps_without_values(files).withColumn(
        "problem", lit("no_values")
    )
    tuples, _ = run_concurrently(
        txn.spark,
        lambda: checkpoint_reliably(parse_dump_tuples(files)),
        lambda: report_problems(txn, DUMP_PROBLEMS, invalid_dumps),
    )
    return tuples


def publish_hierarchy_codes(
    store: Store, dump_dir: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Build area codes from a directory's dumps, export one CSV per level and return the areas.

    Tuples with non-numeric IDs are excluded and recorded in the `tuple_problems` table.
    """
    with store.edit() as txn:
        tuples = read_dumps(txn, dump_dir, encoding)
        invalid_tuples = tuples.filter(~has_numeric_ids()).withColumns(
            {
                "problem": lit("bad_id"),
                "detail": to_json(
                    struct("tuple_no", "id_text", "nombre", "parent_text")
                ),
            }
        )
        counts = {level.name: count_if(col("nivel") == level.name) for level in LEVELS}
        areas, observation = observed(build_hierarchy_codes(tuples), **counts)
        areas = checkpoint_reliably(areas)
        run_concurrently(
            store.spark,
            lambda: write_coded_csv(areas, txn.new_export(HIERARCHY_CSV)),
            lambda: report_problems(txn, TUPLE_PROBLEMS, invalid_tuples),
        )
    log.info("coded areas per level: %s", observation.get)
    return areas.select(*AREA_VALUE_COLUMNS)


def publish_hierarchy_tables(
    store: Store, csv_dir: str, repair_names: bool = False
) -> HierarchyLoadResult:
    """Overwrite the three hierarchy tables from coded CSV files and export their reload script.

    Files with missing columns are skipped and recorded in the `csv_problems` table. If any level
    ends up empty, the stored tables are left unchanged. `repair_names` fixes mojibake and records
    the affected names in the `repaired_names` table.
    """
    files = scan_text_files(store.spark, csv_dir, ".csv", list(CSV_COLUMNS))
    skipped_files = find_files_missing_columns(files, CSV_COLUMNS).selectExpr(
        "file_no", "file_name", "'missing_columns' AS problem", "missing AS detail"
    )
    with store.edit() as txn:
        hierarchy, _ = run_concurrently(
            store.spark,
            lambda: build_hierarchy_tables(parse_csv_areas(files)),
            lambda: report_problems(txn, CSV_PROBLEMS, skipped_files),
        )
        if hierarchy is None:
            log.warning(
                "a level has no rows in %s; the stored hierarchy is left alone", csv_dir
            )
            status, write_results = (
                STATUS_FALLBACK if all(map(txn.has, LEVELS)) else STATUS_MISSING
            ), []
        else:
            status, write_results = STATUS_OK, _store_hierarchy(
                txn, hierarchy, repair_names
            )
    row_counts = {
        level.name: result.count for level, result in zip(LEVELS, write_results)
    }
    log.info("hierarchy load: %s %s", status, row_counts)
    return HierarchyLoadResult(status, row_counts, Hierarchy.read(txn))


def publish_hierarchy(
    store: Store,
    dump_dir: str | None = None,
    encoding: str = "UTF-8",
    repair_names: bool = False,
) -> HierarchyLoadResult:
    """Export coded CSV files, then load them. Without `dump_dir`, reuse the previous export."""
    if dump_dir is not None:
        publish_hierarchy_codes(store, dump_dir, encoding)
    csv_dir = store.snapshot().export(HIERARCHY_CSV)
    if csv_dir is None:
        raise MissingInputError([f"coded CSV files of an earlier run in {store.root}"])
    return publish_hierarchy_tables(store, csv_dir, repair_names)


def _store_hierarchy(
    txn: Transaction, hierarchy: Hierarchy, repair_names: bool
) -> list[WriteResult]:
    garbled_areas = REPAIRED_NAMES.empty(txn.spark)
    if repair_names:
        repaired_name = repair_mojibake("nombre")
        garbled_areas = hierarchy.stacked().filter(col("nombre") != repaired_name)
        level_dfs = hierarchy.tables().values()
        hierarchy = Hierarchy(
            *(df.withColumn("nombre", repaired_name) for df in level_dfs)
        )
    _, _, *write_results = run_concurrently(
        txn.spark,
        lambda: write_sql_script(
            build_hierarchy_script(hierarchy), txn.new_export(HIERARCHY_SCRIPT)
        ),
        lambda: txn.replace(REPAIRED_NAMES, garbled_areas),
        *(partial(txn.replace, level, df) for level, df in hierarchy.tables().items()),
    )
    return write_results
