"""Number parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    ltrim,
    overlay,
    regexp_replace,
    repeat,
    substring_index,
    transform,
    when,
)

from salesatlas.functions.text import strip

_DECIMAL_NUMBER = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def parse_coordinates(latitude: Column, longitude: Column) -> tuple[Column, Column]:
    """Parse coordinate strings as doubles. Both are null if either is not a valid decimal."""
    latitude = strip(latitude)
    longitude = strip(longitude)
    is_valid = latitude.rlike(_DECIMAL_NUMBER) & longitude.rlike(_DECIMAL_NUMBER)
    return when(is_valid, latitude.try_cast("double")), when(
        is_valid, longitude.try_cast("double")
    )


def two_digit_code(digits: Column) -> Column:
    """Normalize a digit string of any length to at least two digits; return null for other input.

    Numerically equal inputs produce the same code: '7', '07' and '007' all become '07'.
    """
    unpadded = ltrim(digits, lit("0"))
    padded = lpad(unpadded, greatest(length(unpadded), lit(2)), lit("0"))
    return when(digits.rlike(r"\A[0-9]+\z"), padded)


def hierarchy_code(parent_code: str, ordinal: str) -> Column:
    """Build an area's code by appending its zero-padded ordinal to its parent's code."""
    return concat(parent_code, format_string("%02d", ordinal))


def plain_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, without an exponent.

    The result has at least one decimal place. Infinity and NaN return null.
    """
    default_str = number.cast("string")
    return (
        when(default_str.isin("Infinity", "-Infinity", "NaN"), None)
        .when(~default_str.contains("E") & (length(default_str) <= 16), default_str)
        .otherwise(_expand_scientific(_shortest_scientific(number)))
    )


def _shortest_scientific(number: Column) -> Column:
    """Format a double in scientific notation with the first of 15-17 digits that round-trips.

    If 15 suffice, stripping trailing zeros gives the shortest representation; 17 always suffice.
    """
    candidates = [format_string(f"%.{digits - 1}e", number) for digits in (15, 16, 17)]
    return coalesce(
        *(
            when(candidate.try_cast("double") == number, candidate)
            for candidate in candidates
        )
    )


def _expand_scientific(scientific: Column) -> Column:
    def expand(value: Column) -> Column:
        digits = regexp_replace(value, r"[-.]|0*e.*", "")
        decimal_pos = substring_index(value, "e", -1).cast("int") + 1
        integer_length = greatest(decimal_pos, lit(1))
        padded = concat(
            repeat(lit("0"), 1 - decimal_pos),
            digits,
            repeat(lit("0"), decimal_pos + 1 - length(digits)),
        )
        sign = when(value.startswith("-"), "-").otherwise("")
        return concat(sign, overlay(padded, lit("."), integer_length + 1, 0))

    # Bind the input to a lambda variable so its expression isn't duplicated at each reference.
    return transform(array(scientific), expand)[0]
