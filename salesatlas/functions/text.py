"""String cleaning, comparison and encoding repair."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    encode,
    lit,
    lower,
    nullif,
    regexp_like,
    regexp_replace,
    translate,
    trim,
    try_validate_utf8,
    upper,
    when,
)

from salesatlas.schema import NO_CATEGORY

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# No character beyond the third Unicode plane has a decomposition.
_DECOMPOSABLE_CODE_POINTS = range(0x30000)


def strip(value: Column | str) -> Column:
    """Strip Unicode whitespace from both ends. `trim` would leave tabs and non-breaking spaces."""
    return btrim(value, lit(WHITE_SPACE))


def empty_to_null(value: Column | str) -> Column:
    return nullif(value, lit(""))


def null_to_empty(value: Column | str) -> Column:
    return coalesce(value, lit(""))


def clean_text(value: Column | str) -> Column:
    """Normalize free text for the warehouse: trim spaces and convert empty strings to null."""
    return empty_to_null(trim(value))


def concat_text(*values: Column | str) -> Column:
    """Concatenate values, treating nulls as empty strings."""
    return concat_ws("", *values)


def equals_ignore_case(left: Column | str, right: Column | str) -> Column:
    """Compare strings case-insensitively. Accents and whitespace remain significant."""
    return lower(left) == lower(right)


def category_name(value: Column | str) -> Column:
    """Return the trimmed category name in its original case, or `NO_CATEGORY` if null or blank."""
    return coalesce(clean_text(value), lit(NO_CATEGORY))


def category_label(value: Column | str) -> Column:
    """Return the uppercase category name, so that case variants share one label."""
    return upper(category_name(value))


def fold_accents(value: Column | str) -> Column:
    """Remove diacritics using Unicode canonical decomposition, e.g. ñ becomes n."""
    return regexp_replace(translate(value, *_build_accent_mapping()), r"\p{M}", "")


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Map precomposed characters to their base letters, since Spark has no Unicode normalizer."""
    base_by_char = {}
    for character in filter(
        unicodedata.decomposition, map(chr, _DECOMPOSABLE_CODE_POINTS)
    ):
        base = unicodedata.normalize("NFD", character)[0]
        if base != character:
            base_by_char[character] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def repair_mojibake(value: Column | str) -> Column:
    """Reverse one round of UTF-8 incorrectly decoded as Latin-1, leaving other text unchanged."""
    is_latin1 = ~regexp_like(value, lit(r"[^\x00-\xFF]"))
    decoded = try_validate_utf8(encode(value, "ISO-8859-1").cast("string"))
    return coalesce(when(is_latin1, decoded), value)
