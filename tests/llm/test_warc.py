"""WARC reader and writer tests. All archives are synthetic, and some are intentionally corrupt."""

import gzip
import hashlib
import io
import json
import zipfile
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from salesatlas.llm import queries, sql, warc_reader
from salesatlas.llm.warc_reader import (
    find_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from salesatlas.llm.warc_writer import write_packages
from salesatlas.llm.zip_directory import DamagedArchiveError, list_members
from salesatlas.storage.scratch import stage
from tests.llm.corpus import pages, generate_text, with_conflicting_columns
from tests.support.frames import assert_matches_sql, run_duckdb_query, collect_rows

COPIED, SMALL = "é" * 50, "x" * 99
EDGE_CASE_PAGES = [
    (5, "https://a.test/5", COPIED),
    (3, "https://a.test/ 3\r\nWARC-Type: x", COPIED),
    (3, None, COPIED),
    (None, "https://a.test/ñ", COPIED),
    (6, "https://b.test/", SMALL),
    (7, "https://b.test/", SMALL),
    (8, "", None),
    (9, "https://b.test/9", ""),
    (
        10,
        "https://b.test/10",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06\0",
    ),
    (11, "https://b.test/11", generate_text(1, 600_000)),
]


def make_external_record(record_no):
    body = f"HTTP/1.1 200 OK\r\n\r\nbody {record_no}"
    return (
        f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n https://c.test/{record_no}\r\n"
        f"Content-Type: application/http\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n"
    ).encode()


def make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, (content, compression) in members.items():
            package.writestr(name, content, compression)
    return buffer.getvalue()


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 100, 0])
@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06" + b"\0" * 30])
def test_list_members_supports_zip_and_zip64(monkeypatch, zip64_limit, comment):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {"a/ñ.txt": b"first" * 40, "empty": b"", "b.txt": b"PK\x01\x02 last"}
    data = make_zip(
        {name: (contents[name], zipfile.ZIP_STORED) for name in contents}, comment
    )
    assert (b"PK\x06\x06" in data) == (zip64_limit <= 100)
    members = list_members(pa.BufferReader(data))
    assert {m.name: data[m.offset : m.offset + m.length] for m in members} == contents


@pytest.mark.parametrize("kept", [slice(0, 0), slice(0, -5), slice(10, None)])
def test_list_members_rejects_truncated_file(kept):
    with pytest.raises(DamagedArchiveError):
        list(
            list_members(
                pa.BufferReader(make_zip({"a": (b"text", zipfile.ZIP_STORED)})[kept])
            )
        )


def test_edge_case_pages_round_trip(spark, tmp_path, scattered):
    df = with_conflicting_columns(
        pages(spark, EDGE_CASE_PAGES), "payload", "original_id"
    )
    records_df = stage(
        read_records(read_index(write_packages(df, f"{tmp_path}/with space")))
    )
    revisits_df = records_df.filter("record_type = 'revisit'")
    run_duckdb_query(revisits_df.select("page_id", "payload"), [(5, b""), (None, b"")])
    expected_urls = [("https://a.test/%203%0D%0AWARC-Type:%20x",), ("about:blank",)]
    run_duckdb_query(records_df.filter("page_id = 3").select("url"), expected_urls)

    resolved_df = resolve_revisits(records_df, "payload").select(
        "page_id", "payload", "original_id"
    )
    expected = [
        (n, (html or "").encode(), 3 if n in (5, None) else None)
        for n, _, html in EDGE_CASE_PAGES
    ]
    run_duckdb_query(resolved_df, expected)


def test_packages_are_size_limited_and_readable_by_standard_tools(spark, tmp_path):
    rows = [(n, f"https://a.test/{n}", generate_text(n, 300)) for n in range(40)]
    timestamp = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    packages_df = write_packages(
        pages(spark, rows).coalesce(1), str(tmp_path), timestamp, 10_000
    )
    payload_by_url = {}
    for (path,) in packages_df.collect():
        assert Path(path).stat().st_size < 15_000
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
            archive = package.read("archive/data.warc.gz")
            for line in package.read("indexes/index.cdxj").splitlines():
                entry = json.loads(line.split(b" ", 2)[2])
                record = gzip.decompress(
                    archive[entry["offset"] :][: entry["length"]]
                ).decode()
                assert (
                    record.startswith("WARC/1.1\r\n")
                    and "2024-05-06T07:08:09Z" in record
                )
                payload_by_url[entry["url"]] = record.split("\r\n\r\n")[2]
    assert payload_by_url == {url: page for _, url, page in rows}


def test_reads_external_packages_with_compressed_or_missing_indexes(spark, tmp_path):
    uncompressed = [make_external_record(record_no) for record_no in range(8)]
    compressed = [gzip.compress(record) for record in uncompressed]

    def make_index(file_name, first, second):
        byte_ranges = [("0", len(first)), (len(first), str(len(second)))]
        lines = (
            json.dumps({"filename": file_name, "offset": offset, "length": n})
            for offset, n in byte_ranges
        )
        return (
            "!meta 0 {}\n" + "\n".join(f"test,c)/ 2024 {line}" for line in lines)
        ).encode()

    b_index = make_index("b.warc", *uncompressed[2:4])
    members = {
        "indexes/a.cdxj": (
            make_index("a.warc.gz", *compressed[:2]),
            zipfile.ZIP_DEFLATED,
        ),
        "indexes/b.cdx.gz": (
            gzip.compress(b_index[:50]) + gzip.compress(b_index[50:]),
            0,
        ),
        "archive/a.warc.gz": (b"".join(compressed[:2]), 0),
        "archive/b.warc": (b"".join(uncompressed[2:4]), 0),
        "archive/c.warc.gz": (b"".join(compressed[4:6]), 0),
        "archive/d.warc": (b"".join(uncompressed[6:]), 0),
    }
    (tmp_path / "other.wacz").write_bytes(make_zip(members))
    packages_df = find_packages(spark, f"{tmp_path}/*.wacz")
    records_df = read_records(read_index(packages_df.union(packages_df)))
    expected = [(f"https://c.test/{n}", None, b"body %d" % n) for n in range(8)]
    run_duckdb_query(records_df.select("url", "page_id", "payload"), expected)


def test_splits_package_across_tasks_and_reads_only_requested_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc_reader, "SPLIT_BYTES", 2000)
    rows = [(n, f"https://a.test/{n}", generate_text(n, 300)) for n in range(40)]
    packages_df = write_packages(pages(spark, rows).coalesce(1), str(tmp_path))
    index_df = stage(read_index(packages_df))
    assert (
        len(set(read_records(index_df).selectExpr("spark_partition_id()").collect()))
        > 3
    )

    package_path = Path(packages_df.first().path)
    content = package_path.read_bytes()
    package_path.write_bytes(content[:200] + bytes(20_000) + content[20_200:])
    assert collect_rows(
        read_records(index_df.filter("url LIKE '%/39'")), "page_id"
    ) == [(39,)]
    with pytest.raises(PySparkException, match=package_path.name):
        read_records(index_df).collect()


def test_read_index_rejects_deflated_warc_member(spark, tmp_path):
    members = {"archive/a.warc": (make_external_record(1), zipfile.ZIP_DEFLATED)}
    (tmp_path / "a.wacz").write_bytes(make_zip(members))
    with pytest.raises(PySparkException, match="a.wacz: archive/a.warc isn't stored"):
        read_index(find_packages(spark, str(tmp_path))).collect()


@pytest.mark.parametrize(
    "rows", [[], [page for page in EDGE_CASE_PAGES if page[0]], None]
)
def test_archived_pages_query_matches_reference_sql(spark, data_root, tmp_path, rows):
    data_dir = str(data_root / "sf0.01" if rows is None else tmp_path)
    if rows is not None:
        pq.write_table(pages(spark, rows).toArrow(), f"{data_dir}/pages.parquet")
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), data_dir, sql.ARCHIVED_PAGES
    )
