from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import Phase, given
from hypothesis import settings as examples
from hypothesis import strategies as st

from salesatlas.schema import GAZETTEER_ARCHIVES, LINES, ORDERS, PRODUCTS
from salesatlas.session import create_local_df
from salesatlas.sources import archives, headed_csv, sql_dumps, text_files
from salesatlas.sources.extracts import load_extracts
from salesatlas.sources.tables import conform_to_schema, read_tables
from salesatlas.storage.files import MissingInputError
from tests.support import plain
from tests.support.awkward import make_zip
from tests.support.frames import run_duckdb_query, collect_rows, settings, table

FILES_SCHEMA = "file_no bigint, file_name string, file_text string"

# Each example runs a Spark job, so use a few examples with many cases each and disable shrinking.
few_large_examples = examples(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


def files(spark, *contents):
    return create_local_df(
        spark,
        [(file_no, "f", text) for file_no, text in enumerate(contents)],
        FILES_SCHEMA,
    )


def test_read_tables_reports_all_missing_tables(spark, tmp_path):
    with pytest.raises(MissingInputError, match="ordenes.parquet.*productos.parquet"):
        read_tables(spark, str(tmp_path), ORDERS, PRODUCTS)


def test_conform_defaults_missing_discount_to_zero_and_preserves_null(spark):
    old_df = create_local_df(spark, [(1, 2)], "ORDENID int, CLIENTEID int")
    new_df = create_local_df(
        spark, [(1, 2, None)], "ordenid int, clienteid int, descuento double"
    )
    assert collect_rows(conform_to_schema(old_df, ORDERS)) == [
        (1, 2, None, None, Decimal(0))
    ]
    assert collect_rows(conform_to_schema(new_df, ORDERS)) == [(1, 2, None, None, None)]
    assert conform_to_schema(old_df, ORDERS).dtypes == [
        (field.name, field.type) for field in ORDERS.fields
    ]


def test_conform_rejects_missing_required_columns(spark):
    with pytest.raises(ValueError, match="detalleid, productoid"):
        conform_to_schema(ORDERS.empty(spark), LINES)


def test_scan_lines_preserves_order_across_files_and_splits(spark, tmp_path, scattered):
    lines = [f"línea {line_no}" for line_no in range(3000)]
    (tmp_path / "a.txt").write_bytes("\r\n".join(lines[:500]).encode())
    (tmp_path / "b.txt").write_bytes("\n".join(lines[500:]).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = text_files.scan_lines(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 10
        assert collect_rows(lines_df.orderBy("line_no"), "line_text") == list(
            zip(lines)
        )


def test_text_files_are_numbered_by_prefix_or_part_number(spark, tmp_path):
    (tmp_path / "b.csv").mkdir()
    for name in (
        "a.csv",
        "007_a.csv",
        "b.csv/part-00002-1f-c003.csv",
        "c.csv",
        "a.txt",
    ):
        (tmp_path / name).write_bytes("ñ".encode("latin-1"))
    file_names = ["a.csv", "b.csv"]
    files_df = text_files.scan_text_files(
        spark, str(tmp_path), ".csv", file_names, "ISO-8859-1"
    )
    run_duckdb_query(
        files_df, [(0, "a.csv", "ñ"), (7, "a.csv", "ñ"), (2_000_003, "b.csv", "ñ")]
    )


def test_sql_dump_parses_tuples_only_from_insert_statements(spark):
    dump = """-- it's a comment: VALUES (0, 'no')
        CREATE TABLE t (id INT, name TEXT DEFAULT 'values (0, 0)');
        INSERT INTO t_values (id, name) VALUES (1, 'A (b), c'), ('02',' O''Neil; -- x '),
        -- (0, 'no'),
        (3), (NULL, ''), (4, 'a', 'b'), (5, upper('a,b'));
        insert into t (id, name) values(6,'two
lines')"""
    parsed_df = sql_dumps.scan_sql_dump(files(spark, dump), {"f": 2})
    assert sorted(collect_rows(parsed_df, "tuple_no", "cells")) == [
        (1, ["1", "A (b), c"]),
        (2, ["02", "O'Neil; -- x"]),
        (3, ["NULL", ""]),
        (4, ["5", "upper('a,b')"]),
        (5, ["6", "two\nlines"]),
    ]


def test_large_sql_dumps_and_long_values_are_not_truncated(spark):
    long_name = "a'b), " * 50_000
    escaped_name = long_name.replace("'", "''")
    dump = "INSERT INTO t VALUES " + "(1,'x')," * 50_000 + f"(2,'{escaped_name}!');"
    parsed_df = sql_dumps.scan_sql_dump(files(spark, dump), {"f": 2})
    assert collect_rows(parsed_df.filter("tuple_no > 50000"), "cells") == [
        (["2", f"{long_name}!"],)
    ]


def test_dumps_without_values_are_reported(spark):
    dumps_df = files(spark, "-- VALUES\nSELECT 'values';", "INSERT INTO t Values (1)")
    assert collect_rows(sql_dumps.find_dumps_without_values(dumps_df)) == [(0, "f")]


@few_large_examples
@given(
    st.lists(st.lists(st.sampled_from([*"a'(),; \n\\", "--", "values"])), min_size=40)
)
def test_arbitrary_names_round_trip_through_sql_dump(spark, token_lists):
    names = ["".join(tokens) for tokens in token_lists]
    values_sql = ", ".join(
        "(1, '{}')".format(name.replace("'", "''")) for name in names
    )
    parsed_df = sql_dumps.scan_sql_dump(
        files(spark, f"INSERT INTO t VALUES {values_sql};"), {"f": 2}
    )
    expected = [
        (tuple_no, ["1", name.strip()]) for tuple_no, name in enumerate(names, 1)
    ]
    run_duckdb_query(parsed_df.select("tuple_no", "cells"), expected)


@few_large_examples
@given(st.lists(st.text('ab ,"\r\n', max_size=30), min_size=40))
def test_csv_parsing_matches_standard_library(spark, bodies):
    contents = [f'b ,x,"A"\n{body}' for body in bodies]
    parsed_df = headed_csv.scan_validated_csv(
        files(spark, *contents), {"f": ["A", "B"]}
    )
    expected = [
        (file_no, "f", row_no, cells)
        for file_no, text in enumerate(contents)
        for row_no, cells in enumerate(plain.parse_csv_records(text, ["A", "B"])[1], 1)
    ]
    run_duckdb_query(parsed_df, expected)


def test_csv_validation_distinguishes_empty_from_incomplete_files(spark):
    contents = ["", "A,B\n\n", "\nA,B\n1,2", "B,C\n1,2", "b,a\n1,2\n\n3\n, 4\n"]
    run_duckdb_query(
        headed_csv.validate_csv(files(spark, *contents), {"f": ["A", "B"]}).drop(
            "file_name"
        ),
        [
            (0, "empty", None, 0, 0),
            (1, "empty", None, 0, 0),
            (2, "missing_columns", "A, B", 0, 0),
            (3, "missing_columns", "A", 0, 0),
            (4, "ok", None, 3, 2),
        ],
    )


def test_unzip_splits_on_line_boundaries_and_rejects_partly_corrupt_member(
    spark, scattered
):
    lines = [f"línea {line_no}" if line_no % 7 else "" for line_no in range(1, 2001)]
    content = "\r\n".join(lines).encode()
    # The second archive's member is deliberately corrupt: its last byte is invalid UTF-8.
    members = [content, content + b"\xff"]
    rows = [
        (index, "XE.zip", make_zip({"XE.txt": text}))
        for index, text in enumerate(members)
    ]
    blocks_df = archives.unzip_blocks(
        table(spark, GAZETTEER_ARCHIVES, rows), block_characters=100
    )
    assert blocks_df.count() > 100
    run_duckdb_query(
        archives.split_blocks_into_lines(blocks_df).select(
            "status", "line_no", "line_text"
        ),
        [
            ("unreadable", None, None),
            *(("named", *line) for line in enumerate(lines, 1)),
        ],
    )


def test_single_archive_without_text_file_raises(spark, tmp_path):
    (tmp_path / "XE.zip").write_bytes(make_zip({"XE.csv": "a"}))
    with pytest.raises(Exception, match="XE.zip: no_text"):
        archives.scan_zipped_text(spark, str(tmp_path / "XE.zip")).collect()


def test_extracts_with_different_schemas_load_into_one_table(store, tmp_path):
    (tmp_path / "old.csv").write_text(
        "CLIENTEID,ORDENID,fechaorden\n7,1,2024-03-10 02:30:00\n"
    )
    (tmp_path / "new.csv").write_text("ordenid,clienteid,descuento\n2,7,\n3,7,7.5\n")
    loaded_df = load_extracts(
        store, ORDERS, [str(tmp_path / "old.csv"), str(tmp_path / "new.csv")]
    )
    run_duckdb_query(
        loaded_df,
        [
            (1, 7, None, datetime(2024, 3, 10, 2, 30), Decimal(0)),
            (2, 7, None, None, None),
            (3, 7, None, None, Decimal("7.5")),
        ],
    )


@pytest.mark.parametrize("record", ["x,7,,", "1,7,2024-02-30,", "1,7,,1000", "1,7"])
def test_malformed_record_aborts_extract_load(store, tmp_path, record):
    (tmp_path / "bad.csv").write_text(
        f"ordenid,clienteid,fechaorden,descuento\n{record}\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_extracts(store, ORDERS, [str(tmp_path / "bad.csv")])
    assert not store.snapshot().has(ORDERS)
