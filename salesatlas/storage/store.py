"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a directory that the same job reads destroys it.
So every write goes to a new directory, and a small manifest, written last, lists the directories
that make up each table:

    <root>/_versions/00000007.json
    <root>/dw_fact_ventas/write=<id>/anio=2024/mes=12/part-...parquet

A merge rewrites only the files that contain a changed row; the manifest then lists the directory's
remaining files individually.

A failed job leaves only unreferenced directories, so it can be rerun without cleanup.
Nothing is ever overwritten or deleted. A store supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from salesatlas.operators.keys import fill_null_keys, max_key
from salesatlas.schema import Table
from salesatlas.storage import files
from salesatlas.storage.scratch import (
    COMPACT_PARQUET_OPTIONS,
    NO_SUCCESS_FILE_OPTIONS,
    observed,
    new_scratch_path,
)

# The values of a table's partition columns, which are non-null integers.
Partition = tuple[int, ...]

# Maps each partition path to its parts: `<write>` for all files of a write, or `<write>/<file>`.
Layout = dict[str, list[str]]

# Once a partition has more than MAX_WRITES writes, its small files are compacted into one write.
# A file written by a full task must not count as small, or it would be compacted repeatedly.
MAX_WRITES = 12
SMALL_FILE_BYTES = 2 << 20

_DATA_FILE_PATTERN = re.compile(r"/write=([^/]+)((?:/\w+=-?\d+)*)/([^/]+)$")


@dataclass
class Manifest:
    """Metadata for one version of a store.

    `tables` holds the layout of each table, and `progress` the last batch that each stream merged.
    """

    version: int = 0
    tables: dict[str, Layout] = field(default_factory=dict)
    highest_keys: dict[str, int] = field(default_factory=dict)
    exports: dict[str, str] = field(default_factory=dict)
    progress: dict[str, dict] = field(default_factory=dict)

    def writes(self) -> set[str]:
        """Return the IDs of all writes referenced by this version's tables and exports."""
        partitions = (
            parts for layout in self.tables.values() for parts in layout.values()
        )
        export_write_ids = {
            folder.rpartition("/")[2] for folder in self.exports.values()
        }
        return export_write_ids.union(*map(_extract_write_ids, partitions))


@dataclass(frozen=True)
class WriteResult:
    """The rows of one write, read back from its files, and their count."""

    rows: DataFrame
    count: int


class Snapshot:
    """An immutable view of one store version, unaffected by later commits."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def has(self, table: Table) -> bool:
        return table.name in self.manifest.tables

    def has_rows(self, table: Table) -> bool:
        return bool(self.manifest.tables.get(table.name))

    def highest_key(self, table: Table) -> int:
        """Return the high-water mark of a table's surrogate key, or 0 if there is none."""
        return self.manifest.highest_keys.get(table.name, 0)

    def export(self, name: str) -> str | None:
        """Return the directory of the named export, or None if it doesn't exist."""
        folder = self.manifest.exports.get(name)
        return folder and f"{self.root}/{folder}"

    def partitions(self, table: Table) -> list[Partition]:
        """List a table's non-empty partitions."""
        paths = self.manifest.tables.get(table.name, {})
        return sorted(tuple(map(int, re.findall(r"=(-?\d+)", path))) for path in paths)

    def folders(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        """List the Parquet directories and individual files of a table or the given partitions."""
        layout = self.manifest.tables.get(table.name, {})
        if partitions is not None:
            selected_paths = {
                _format_partition_path(table, partition) for partition in partitions
            }
            layout = {
                path: parts for path, parts in layout.items() if path in selected_paths
            }
        return self._locations(table, layout)

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        self.require(table)
        return self._scan(table, self.folders(table, partitions))

    def require(self, *tables: Table) -> None:
        """Raise MissingInputError listing any of the given tables that don't exist."""
        if missing := [table.name for table in tables if not self.has(table)]:
            raise files.MissingInputError(
                f"table {name} in {self.root}" for name in missing
            )

    def files_with(
        self,
        table: Table,
        row_filter: Callable[[DataFrame], DataFrame],
        partitions: Collection[Partition] | None = None,
    ) -> Layout:
        """Find the files in a table, or the given partitions, with rows that pass `row_filter`."""
        matched_files = {}
        if folders := self.folders(table, partitions):
            matched_df = row_filter(
                self._scan(table, folders, "_metadata.file_path AS _file")
            )
            for (location,) in sorted(matched_df.select("_file").distinct().collect()):
                write_id, path, name = _DATA_FILE_PATTERN.search(location).groups()
                matched_files.setdefault(path, []).append(f"{write_id}/{name}")
        return matched_files

    def read_files(self, table: Table, layout: Layout) -> DataFrame:
        return self._scan(table, self._locations(table, layout))

    def _locations(self, table: Table, layout: Layout) -> list[str]:
        parts = (
            (path, *part.partition("/")) for path in layout for part in layout[path]
        )
        return [
            f"{self.root}/{table.name}/write={write_id}{path}{sep}{name}"
            for path, write_id, sep, name in parts
        ]

    def _file_sizes(
        self, table: Table, path: str, parts: Collection[str]
    ) -> dict[str, int]:
        """Return the size in bytes of each file in the given parts of a partition."""
        parts, sizes = set(parts), {}
        for write_id in sorted(_extract_write_ids(parts)):
            (folder,) = self._locations(table, {path: [write_id]})
            for name, size in files.get_file_sizes(
                self.spark, f"{folder}/part-*"
            ).items():
                if {write_id, f"{write_id}/{name}"} & parts:
                    sizes[f"{write_id}/{name}"] = size
        return sizes

    def _scan(self, table: Table, folders: list[str], *extra_exprs: str) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        reader = self.spark.read.schema(f"{table.ddl}, write string")
        reader = reader.option("basePath", f"{self.root}/{table.name}")
        return reader.parquet(*folders).selectExpr(*table.columns, *extra_exprs)


class Transaction(Snapshot):
    """The next, uncommitted version of a store, visible only to its writer.

    Different tables may be written from different threads.
    """

    def require(self, *tables: Table) -> None:
        """Skip the existence check: a transaction reads a missing table as empty."""

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> WriteResult:
        """Overwrite a whole table, or only the given partitions, with `rows`."""
        retained = {}
        if partitions is not None:
            replaced_paths = {
                _format_partition_path(table, partition) for partition in partitions
            }
            layout = self.manifest.tables.get(table.name, {})
            retained = {
                path: parts
                for path, parts in layout.items()
                if path not in replaced_paths
            }
        result = self._add(table, retained, self._write(table, rows))
        self._fold_small_files(table)
        return result

    def replace_in_place(self, table: Table, rows: DataFrame) -> WriteResult:
        """Overwrite a whole table without a shuffle. The rows must already have their keys.

        Each task writes a file to every partition that it has rows for, so files are smaller.
        """
        write_output = self._write(
            table, table.empty(self.spark), unmoved=table.conform(rows)
        )
        return self._add(table, {}, write_output)

    def append(self, table: Table, rows: DataFrame) -> WriteResult:
        """Append rows to a table, leaving existing rows unchanged."""
        return self.replace(table, rows, partitions=[])

    def replace_files(
        self,
        table: Table,
        stale_files: Layout,
        rows: DataFrame,
        unmoved: DataFrame | None = None,
        new_keys: bool = True,
    ) -> None:
        """Replace `stale_files` with `rows`.

        `unmoved` holds additional rows, read from those files and not shuffled since. They are
        already partitioned and sorted, so they are written back as is. Set `new_keys` to False if
        every key is null or was read from this table, which skips computing the maximum key.
        """
        self._add(
            table,
            self._without(table, stale_files),
            self._write(table, rows, unmoved, new_keys),
        )
        self._fold_small_files(table)

    def new_export(self, name: str) -> str:
        """Allocate a new directory that replaces the named export on commit."""
        self.manifest.exports[name] = f"exports/{name}/{self._new_write()}"
        return self.export(name)

    def _new_write(self) -> str:
        return f"{self.manifest.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _without(self, table: Table, stale_files: Layout) -> Layout:
        layout = dict(self.manifest.tables.get(table.name, {}))
        for path, removed_parts in stale_files.items():
            writes_to_expand = _extract_write_ids(removed_parts).intersection(
                layout[path]
            )
            parts = set(layout[path]).union(
                self._file_sizes(table, path, writes_to_expand)
            )
            layout[path] = sorted(parts - writes_to_expand - set(removed_parts))
        return {path: parts for path, parts in layout.items() if parts}

    def _fold_small_files(self, table: Table) -> None:
        """Compact small files so repeated merges don't accumulate directories to list and read."""
        small_files = {}
        for path, parts in self.manifest.tables[table.name].items():
            if len(_extract_write_ids(parts)) > MAX_WRITES:
                sizes = self._file_sizes(table, path, parts)
                small_files[path] = [
                    part for part, size in sizes.items() if size < SMALL_FILE_BYTES
                ]
        if small_files := {
            path: parts
            for path, parts in small_files.items()
            if len(parts) > MAX_WRITES
        }:
            rows = self.read_files(table, small_files)
            if not table.partition_by:
                rows = rows.orderBy(table.key)
            self._add(
                table,
                self._without(table, small_files),
                self._write(table, rows, new_keys=False),
            )

    def _add(
        self, table: Table, retained: Layout, write_output: tuple[Layout, int]
    ) -> WriteResult:
        added, count = write_output
        self.manifest.tables[table.name] = {
            path: retained.get(path, []) + added.get(path, [])
            for path in sorted(retained | added)
        }
        return WriteResult(self.read_files(table, added), count)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        unmoved: DataFrame | None = None,
        new_keys: bool = True,
    ) -> tuple[Layout, int]:
        may_have_new_keys = new_keys and table.key in map(str.lower, rows.columns)
        input_df = rows = table.conform(rows)
        metrics = {"count": F.count("*")}
        if table.partition_by:
            # Rebalancing evens out file sizes by splitting large months and coalescing small ones.
            rows = rows.hint("rebalance", *table.partition_by)
        if table.sort_by:
            rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
        if table.generates_keys:
            max_input_key = max_key(input_df, table.key) if may_have_new_keys else 0
            max_used_key = max(self.highest_key(table), max_input_key)
            rows = fill_null_keys(rows, table.key, above=max_used_key)
            metrics["highest_key"] = greatest(F.max(table.key), lit(max_used_key))
        if unmoved is not None:
            rows = rows.unionByName(unmoved)
        rows, observation = observed(rows, **metrics)

        write_id = self._new_write()
        folder = f"{self.root}/{table.name}/write={write_id}"
        encoding = (
            COMPACT_PARQUET_OPTIONS
            if table.compact or table.partition_by
            else {"compression": "zstd"}
        )
        options = NO_SUCCESS_FILE_OPTIONS | encoding
        rows.write.options(**options).parquet(
            folder, partitionBy=list(table.partition_by)
        )

        stats = observation.get
        if table.generates_keys:
            self.manifest.highest_keys[table.name] = stats["highest_key"]
        partition_glob = folder + "/*=*" * len(table.partition_by)
        written_paths = (
            files.list_matching_paths(self.spark, partition_glob)
            if stats["count"]
            else []
        )
        return {
            path.partition(write_id)[2]: [write_id] for path in written_paths
        }, stats["count"]


class Store:
    """The versioned tables and exports under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        latest_path = files.find_last_matching_path(
            self.spark, f"{self.root}/_versions/*.json"
        )
        return Snapshot(
            self.spark,
            self.root,
            self._manifest(latest_path) if latest_path else Manifest(),
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List directories not referenced by the latest versions, for a retention job to delete.

        Excludes the directories of any transaction that may still commit.
        """
        manifests = self._newest(keep_versions)
        referenced_writes = set().union(*(manifest.writes() for manifest in manifests))
        unused = []
        for pattern in ("*/write=*", "exports/*/*"):
            for folder in files.list_matching_paths(
                self.spark, f"{self.root}/{pattern}"
            ):
                match = re.search(r"(\d{8})-\w+$", folder)
                if (
                    match
                    and match[0] not in referenced_writes
                    and int(match[1]) <= manifests[-1].version
                ):
                    unused.append(folder)
        return unused

    def superseded_files(self, table: Table, keep_versions: int = 1) -> list[str]:
        """Like `unused_folders`, but list a table's replaced files in directories still in use."""
        layouts = [
            manifest.tables.get(table.name, {})
            for manifest in self._newest(keep_versions)
        ]
        referenced_parts = {
            (path, part)
            for layout in layouts
            for path in layout
            for part in layout[path]
        }
        superseded = []
        for write_id in sorted(
            _extract_write_ids([part for _, part in referenced_parts])
        ):
            partition_glob = (
                f"{self.root}/{table.name}/write={write_id}"
                + "/*=*" * len(table.partition_by)
            )
            for location in files.list_matching_paths(
                self.spark, f"{partition_glob}/part-*"
            ):
                _, path, name = _DATA_FILE_PATTERN.search(location).groups()
                if referenced_parts.isdisjoint(
                    [(path, write_id), (path, f"{write_id}/{name}")]
                ):
                    superseded.append(location)
        return superseded

    @contextmanager
    def edit(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, unless the block raises or changes nothing.

        Raises FileExistsError if another writer has committed in the meantime.
        """
        base_manifest = self.snapshot().manifest
        txn = Transaction(self.spark, self.root, copy.deepcopy(base_manifest))
        yield txn
        if txn.manifest != base_manifest:
            txn.manifest.version += 1
            location = f"{self.root}/_versions/{txn.manifest.version:08d}.json"
            files.create_small_file(
                self.spark, location, json.dumps(asdict(txn.manifest))
            )

    def _newest(self, count: int) -> list[Manifest]:
        manifest_paths = files.list_matching_paths(
            self.spark, f"{self.root}/_versions/*.json"
        )
        return [self._manifest(path) for path in manifest_paths[-count:]] or [
            Manifest()
        ]

    def _manifest(self, location: str) -> Manifest:
        return Manifest(**json.loads(files.read_small_file(self.spark, location)))


def _extract_write_ids(parts: Collection[str]) -> set[str]:
    return {part.partition("/")[0] for part in parts}


def _format_partition_path(table: Table, partition: Partition) -> str:
    pairs = zip(table.partition_by, partition, strict=True)
    return "".join(f"/{column}={value:d}" for column, value in pairs)
