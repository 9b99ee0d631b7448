"""Parse rows from `INSERT ... VALUES` SQL dumps.

Input is one row per file, with `file_no`, `file_name` and `file_text`. Whether a character is
quoted depends on all preceding text, so a single task extracts each file's tuples, which are then
rebalanced for downstream processing. The patterns use possessive quantifiers to match in linear
time with constant stack depth, regardless of input length.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    transform,
    when,
)

from salesatlas.functions.text import strip

# An escaped quote ('') needs no special case: it matches as two adjacent string literals.
_QUOTED = r"'[^']*+'"
_QUOTED_OR_COMMENT = rf"({_QUOTED})|--[^\r\n]*+"
# A tuple follows VALUES, or a comma directly after the previous tuple. String literals
# elsewhere are matched only to skip them.
_TUPLE = (
    rf"{_QUOTED}|(?:\b(?i:VALUES)|\G(?<=\))\s*+,)\s*+"
    rf"(\((?:{_QUOTED}|[^'()]++|\([^()]*+\))*+)\)"
)
_RAW_VALUE = rf"(?:{_QUOTED}|[^'(),]++|\([^()]*+\))*+"


def _strip_sql_comments() -> Column:
    return regexp_replace("file_text", _QUOTED_OR_COMMENT, "$1")


def _unquote(value: Column) -> Column:
    value = strip(value)
    unquoted = replace(value.substr(lit(2), length(value) - 2), lit("''"), lit("'"))
    return when(value.like("'%'"), strip(unquoted)).otherwise(value)


def scan_sql_dump(files_df: DataFrame, column_counts: Mapping[str, int]) -> DataFrame:
    """Parse all VALUES tuples into `file_no`, `file_name`, `tuple_no` and the `cells` array.

    `column_counts` maps each file name to the expected number of values per tuple; tuples of other
    lengths and unlisted files are skipped. Values are unquoted and trimmed but remain strings, so
    leading zeros are preserved and an unquoted NULL becomes the string 'NULL'.
    """
    valid_tuple_pattern = coalesce(
        *(
            when(
                col("file_name") == file_name,
                rf"\A(?:[(,]{_RAW_VALUE}){{{column_count}}}\z",
            )
            for file_name, column_count in column_counts.items()
        )
    )
    tuples = F.filter(
        regexp_extract_all(_strip_sql_comments(), lit(_TUPLE)),
        lambda tuple_text: regexp_like(tuple_text, valid_tuple_pattern),
    )
    raw_values = regexp_extract_all("col", lit(f"[(,]({_RAW_VALUE})"))
    return (
        files_df.filter(col("file_name").isin(*column_counts))
        .select("file_no", "file_name", posexplode(tuples))
        .hint("rebalance")
        .select(
            "file_no",
            "file_name",
            (col("pos") + 1).cast("bigint").alias("tuple_no"),
            transform(raw_values, _unquote).alias("cells"),
        )
    )


def find_dumps_without_values(files_df: DataFrame) -> DataFrame:
    """Return `file_no` and `file_name` for dumps with no VALUES outside literals and comments."""
    stripped_sql = regexp_replace("file_text", _QUOTED_OR_COMMENT, " ")
    return files_df.filter(~stripped_sql.rlike(r"\b(?i:VALUES)\b")).select(
        "file_no", "file_name"
    )
