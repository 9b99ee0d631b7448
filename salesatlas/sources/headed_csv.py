"""Parse and validate CSV files that each have their own header.

Spark's CSV reader applies one schema by position to all files and does not preserve row order.
These files vary in column set and column order, and row order breaks ties between duplicates.
They are therefore parsed here, from one row per file with `file_no`, `file_name` and `file_text`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    transform,
    upper,
    when,
)

from salesatlas.functions.text import null_to_empty, strip
from salesatlas.operators.rows import with_column_once

OK = "ok"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"

# Quoting can only begin at the start of a field. Quoted text may contain commas and line breaks.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\r\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"?', "$1")
        return when(
            field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def _extract_data_records() -> Column:
    body = regexp_replace("file_text", rf"\A{_RECORD}", "")
    return regexp_extract_all(body, lit(rf"(?=[^\r\n]){_RECORD}"), 0)


def _with_header_positions(
    files_df: DataFrame, required_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add `places` (the index of each required column) and `missing` (the names of absent ones)."""
    expected_columns = coalesce(
        *(
            when(col("file_name") == file_name, lit(list(columns)))
            for file_name, columns in required_columns.items()
        )
    )
    header_fields = _fields(regexp_extract("file_text", rf"\A{_RECORD}", 0))
    with_header_df = with_column_once(
        files_df.filter(col("file_name").isin(*required_columns)),
        "header",
        transform(header_fields, lambda name: upper(strip(name))),
    )

    def find_last_index(name: Column) -> Column:
        return (size("header") - array_position(reverse("header"), name)).cast("int")

    return with_header_df.withColumns(
        {
            "places": transform(expected_columns, find_last_index),
            "missing": array_except(expected_columns, "header"),
        }
    )


def _has_missing_columns() -> Column:
    return (col("file_text") != "") & (size("missing") > 0)


def _with_parsed_cells(records_df: DataFrame) -> DataFrame:
    """Parse the required fields of `col` into `cells`, rebalancing first to avoid file-size skew."""
    fields_df = with_column_once(
        records_df.hint("rebalance"), "fields", _fields(col("col"))
    )
    cells = transform(
        "places", lambda index: strip(null_to_empty(get("fields", index)))
    )
    return fields_df.withColumn("cells", cells)


def scan_validated_csv(
    files_df: DataFrame, required_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Parse the data records of valid files into `file_no`, `file_name`, `row_no` and `cells`.

    `required_columns` maps each file name to its uppercase column names, and the `cells` array
    follows that order. Values are trimmed, and short records are padded with empty strings. Files
    missing a required column are skipped.
    """
    valid_df = _with_header_positions(files_df, required_columns).filter(
        size("missing") == 0
    )
    records_df = valid_df.select(
        "file_no", "file_name", "places", posexplode(_extract_data_records())
    )
    row_no = (col("pos") + 1).cast("bigint").alias("row_no")
    return _with_parsed_cells(records_df).select(
        "file_no", "file_name", row_no, "cells"
    )


def find_files_missing_columns(
    files_df: DataFrame, required_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the non-empty files that `scan_validated_csv` skips, with their `missing` columns."""
    invalid_df = _with_header_positions(files_df, required_columns).filter(
        _has_missing_columns()
    )
    return invalid_df.select(
        "file_no", "file_name", array_join("missing", ", ").alias("missing")
    )


def validate_csv(
    files_df: DataFrame, required_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report each file's `status`, `missing` columns, `data_rows` and `incomplete_rows`."""
    records_df = _with_header_positions(files_df, required_columns).select(
        "file_no",
        "file_name",
        "places",
        when(_has_missing_columns(), array_join("missing", ", ")).alias("missing"),
        when(size("missing") == 0, _extract_data_records()).alias("records"),
    )
    records_df = records_df.select("*", posexplode_outer("records")).drop("records")
    is_incomplete = col("pos").isNotNull() & array_contains("cells", "")
    counts_df = (
        _with_parsed_cells(records_df)
        .groupBy("file_no", "file_name", "missing")
        .agg(
            count("pos").alias("data_rows"),
            count_if(is_incomplete).alias("incomplete_rows"),
        )
    )
    status = (
        when(col("missing").isNotNull(), MISSING_COLUMNS)
        .when(col("data_rows") == 0, EMPTY)
        .otherwise(OK)
    )
    return counts_df.select(
        "file_no",
        "file_name",
        status.alias("status"),
        "missing",
        "data_rows",
        "incomplete_rows",
    )
