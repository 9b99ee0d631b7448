import csv
import io
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import desc, raise_error

from salesatlas.operators.numbering import number_rows
from salesatlas.schema import CITIES, Field, Table, key, text
from salesatlas.session import create_local_df
from salesatlas.storage import upsert
from salesatlas.storage.exports import build_reload_script, write_csv, write_sql_script
from salesatlas.storage.files import MissingInputError
from salesatlas.storage.scratch import CHECKPOINT_DIR_KEY, new_scratch_path, stage
from salesatlas.storage.store import MAX_WRITES
from salesatlas.storage.upsert import (
    upsert_totals,
    load_if_empty,
    merge_insert,
    merge_into,
)
from tests.support.frames import (
    run_duckdb_query,
    read_exported_text,
    collect_rows,
    table,
    reused_file_ratio,
)

NOTES = Table(
    "notes",
    (key("id"), text("name"), text("note"), Field("year", "int")),
    generates_keys=True,
    partition_by=("year",),
)


def notes(spark, *rows):
    return create_local_df(spark, rows, "name string, note string, year int")


@pytest.fixture
def filled(spark, store):
    with store.edit() as draft:
        draft.replace(
            NOTES, notes(spark, ("a", "1", 2022), ("b", "1", 2023), ("c", "1", 2024))
        )
    return store.snapshot()


@pytest.fixture(params=["few changes", "many changes"])
def either_plan(request, monkeypatch, scattered):
    if request.param == "many changes":
        monkeypatch.setattr(upsert, "BROADCAST_KEYS", 0)


def test_draft_is_invisible_to_readers_until_committed(spark, store, filled):
    with store.edit() as draft:
        draft.append(NOTES, notes(spark, ("d", "1", 2024)))
        assert draft.read(NOTES).count() == 4
        assert store.snapshot().read(NOTES).count() == 3
    assert store.snapshot().read(NOTES).count() == 4
    assert filled.read(NOTES).count() == 3


def test_failed_edit_commits_nothing(spark, store, filled):
    with pytest.raises(PySparkException), store.edit() as draft:
        draft.replace(NOTES, notes(spark, ("d", "1", 2024)))
        draft.append(
            NOTES, filled.read(NOTES).withColumn("note", raise_error("broken"))
        )
    assert store.snapshot().manifest == filled.manifest


def test_second_concurrent_commit_is_rejected(spark, store, filled):
    with pytest.raises(FileExistsError), store.edit() as slow_writer:
        slow_writer.append(NOTES, notes(spark, ("slow", "1", 2024)))
        with store.edit() as fast_writer:
            fast_writer.replace(NOTES, notes(spark, ("fast", "1", 2024)))
    assert collect_rows(store.snapshot().read(NOTES), "name") == [("fast",)]


def test_unused_folders_excludes_retained_versions_and_open_drafts(
    spark, store, filled
):
    with store.edit() as draft:
        draft.replace(NOTES, notes(spark, ("x", "2", 2023)), partitions=[(2023,)])
    assert store.unused_folders() == []
    with store.edit() as draft:
        draft.replace(
            NOTES, notes(spark, ("y", "2", 2022)), partitions=[(2022,), (2024,)]
        )
        assert store.unused_folders() == []
    (unused_folder,) = store.unused_folders()
    assert unused_folder == f"file:{Path(filled.folders(NOTES)[0]).parent}"
    assert store.unused_folders(keep_versions=2) == []


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(MissingInputError, match="notes"):
        store.snapshot().read(NOTES)


def test_partition_overwrite_preserves_other_partitions(spark, store, filled):
    with store.edit() as draft:
        draft.replace(
            NOTES, notes(spark, ("x", "2", 2023)), partitions=[(2023,), (2024,)]
        )
    assert draft.partitions(NOTES) == [(2022,), (2023,)]
    assert draft.folders(NOTES, [(2022,)]) == filled.folders(NOTES, [(2022,)])
    run_duckdb_query(
        draft.read(NOTES).select("name", "year"), [("a", 2022), ("x", 2023)]
    )
    assert all(
        "year=2023" in path for path in draft.read(NOTES, [(2023,)]).inputFiles()
    )


def test_generated_keys_start_above_high_water_mark(spark, store):
    with store.edit() as draft:
        draft.replace(NOTES, table(spark, NOTES, [(40, "given", None, 2024)]))
    with store.edit() as draft:
        draft.replace(NOTES, notes(spark, ("new", None, 2024)))
    assert collect_rows(draft.read(NOTES), "id") == [(41,)]


def test_generated_keys_do_not_collide_with_explicit_keys_in_same_write(spark, store):
    with store.edit() as draft:
        draft.replace(CITIES, table(spark, CITIES, [(None, "new"), (1, "a"), (2, "b")]))
        merge_into(
            draft, CITIES, table(spark, CITIES, [(None, "newer"), (4, "c")]), ["nombre"]
        )
    assert collect_rows(
        draft.read(CITIES).orderBy("ciudadid"), "ciudadid", "nombre"
    ) == list(enumerate(["a", "b", "new", "c", "newer"], start=1))


def test_merge_rewrites_only_files_with_changed_rows(spark, store, either_plan):
    table_def = Table("plain", (key("id"), text("note")))
    with store.edit() as before:
        before.replace(table_def, spark.range(800, numPartitions=8))
    for changed_id in (5, 705, 6):
        with store.edit() as draft:
            merge_into(
                draft, table_def, table(spark, table_def, [(changed_id, "x")]), ["id"]
            )
    assert reused_file_ratio(before, store.snapshot(), table_def) == 6 / 8
    expected = [(n, "x" if n in (5, 6, 705) else None) for n in range(800)]
    run_duckdb_query(store.snapshot().read(table_def), expected)
    run_duckdb_query(spark.read.parquet(*draft.folders(table_def)), expected)
    superseded = {Path(path).name for path in store.superseded_files(table_def)}
    current = {Path(path).name for path in draft.read(table_def).inputFiles()}
    assert len(superseded) == 3
    assert (
        superseded
        == {path.name for path in Path(store.root).glob("*/*/part-*")} - current
    )


@pytest.mark.parametrize("partition_by", [(), ("year",)])
def test_small_writes_are_compacted(spark, store, partition_by):
    table_def = replace(NOTES, partition_by=partition_by)
    names = range(MAX_WRITES + 3)
    with store.edit() as draft:
        for name in names:
            draft.append(table_def, notes(spark, (str(name), None, 2024)))
            assert len(draft.folders(table_def)) <= MAX_WRITES
    run_duckdb_query(
        draft.read(table_def).select("id", "name"), [(n + 1, str(n)) for n in names]
    )


def test_each_file_follows_table_sort_order(spark, store):
    table_def = replace(NOTES, sort_by=("name",))
    df = spark.range(2000, numPartitions=4).selectExpr(
        "md5(string(id)) name", "id % 3 year"
    )
    with store.edit() as draft:
        draft.replace(table_def, df)
    names_per_file = [
        pq.read_table(path)["name"].to_pylist()
        for path in Path(store.root).rglob("part-*")
    ]
    assert len(names_per_file) == 3 and all(
        names == sorted(names) for names in names_per_file
    )


def test_load_if_empty_skips_populated_table(spark, store):
    with store.edit() as draft:
        assert load_if_empty(draft, NOTES, notes(spark))
        assert load_if_empty(draft, NOTES, notes(spark, ("a", "1", 2024)))
        assert not load_if_empty(draft, NOTES, notes(spark, ("b", "1", 2024)))
    assert collect_rows(store.snapshot().read(NOTES), "name") == [("a",)]


def test_merge_insert_does_not_update_matched_rows(spark, store, filled):
    with store.edit() as draft:
        source_df = notes(spark, ("A", "2", 2022), ("d", "2", 2022))
        merge_insert(draft, NOTES, source_df, ["upper(name)"])
    run_duckdb_query(
        draft.read(NOTES, [(2022,)]).select("name", "note"), [("a", "1"), ("d", "2")]
    )
    assert set(filled.folders(NOTES)) < set(draft.folders(NOTES))


def test_merge_without_changes_commits_nothing(spark, store, filled):
    with store.edit() as draft:
        merge_into(draft, NOTES, notes(spark, ("a", "1", 2022)), ["name"])
    assert store.snapshot().manifest == filled.manifest


def test_merge_preserves_key_when_row_changes_partition(
    spark, store, filled, either_plan
):
    with store.edit() as draft:
        diff_df = merge_into(draft, NOTES, notes(spark, ("b", None, 2025)), ["name"])
    run_duckdb_query(diff_df.filter("name = 'b'").select("outcome"), [("updated",)])
    run_duckdb_query(
        draft.read(NOTES).select("id", "name"),
        collect_rows(filled.read(NOTES), "id", "name"),
    )
    assert draft.partitions(NOTES) == [(2022,), (2024,), (2025,)]
    unchanged_partitions = [(2022,), (2024,)]
    assert draft.folders(NOTES, unchanged_partitions) == filled.folders(
        NOTES, unchanged_partitions
    )


def test_merge_deletes_unmatched_rows_only_within_target_subset(spark, store, filled):
    with store.edit() as draft:
        target_df = draft.read(NOTES).filter("year > 2022")
        source_df = notes(spark, ("b", "1", 2023))
        merge_into(
            draft, NOTES, source_df, ["name"], among=target_df, drop_unmatched=True
        )
    run_duckdb_query(draft.read(NOTES).select("name"), [("a",), ("b",)])


def test_upsert_totals_increments_matched_rows_and_inserts_new_rows(
    spark, store, either_plan
):
    table_def = replace(
        NOTES, fields=(key("id"), text("name"), Field("n", "int"), NOTES.fields[-1])
    )
    existing_rows = [
        (1, "a", 1, 2023),
        (2, None, None, 2023),
        (3, "c", 1, 2023),
        (4, "d", 1, 2024),
    ]
    delta_rows = [(None, "a", 2, 2023), (None, "a", 3, 2023), (None, None, 7, 2023)]
    delta_rows.append((None, "e", None, 2025))
    with store.edit() as draft:
        draft.replace(table_def, table(spark, table_def, existing_rows))
        unchanged_folders = draft.folders(table_def, [(2024,)])
        upsert_totals(
            draft,
            table_def,
            table(spark, table_def, delta_rows),
            on=["name"],
            totals=["n"],
        )
    run_duckdb_query(
        draft.read(table_def).selectExpr("least(id, 5)", "name", "n"),
        [(1, "a", 6), (2, None, 7), (3, "c", 1), (4, "d", 1), (5, "e", None)],
    )
    assert draft.folders(table_def, [(2024,)]) == unchanged_folders


def test_scratch_paths_are_under_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert checkpoint_dir in new_scratch_path(spark, "x")
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "x")


def test_write_csv_uses_minimal_quoting(spark, tmp_path):
    values = [" a ", "", None, 'x"y', "a,b", "a\nb", "#x", "\\n", "O'Neil", "\ta"]
    rows = [(value, value) for value in values]
    write_csv(
        create_local_df(spark, rows, "a string, b string").coalesce(1),
        str(tmp_path / "out"),
    )
    expected = io.StringIO()
    csv.writer(expected, lineterminator="\n").writerows([("a", "b"), *rows])
    assert read_exported_text(tmp_path / "out") == expected.getvalue()


def test_sql_script_preserves_statement_order_across_part_files(
    spark, tmp_path, scattered
):
    parent_df = number_rows(spark.range(200).repartition(3), [desc("id")], "n")
    statements = build_reload_script(
        {"parent": parent_df, "child": spark.range(1)}, commit_deletes=True
    )
    write_sql_script(statements, str(tmp_path / "out"))
    assert len(list(Path(tmp_path / "out").glob("part-*"))) > 4
    assert read_exported_text(tmp_path / "out").splitlines() == [
        "DELETE FROM CHILD;",
        "DELETE FROM PARENT;",
        "COMMIT;",
        *(
            f"INSERT INTO PARENT (ID, N) VALUES ({200 - n}, {n});"
            for n in range(1, 201)
        ),
        "INSERT INTO CHILD (ID) VALUES (0);",
        "COMMIT;",
    ]


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), str(tmp_path))
