import math
import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from salesatlas.functions import dates, money, numbers, text
from salesatlas.functions.literals import sql_literal
from salesatlas.session import create_local_df
from tests.support.frames import collect_rows, settings


def apply_column_function(spark, function, values, data_type="string"):
    df = create_local_df(spark, zip(values), f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(function(col("value"))))]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.strip, {"\t\xa0 a\tb\N{EM SPACE}\n": "a\tb", " ": "", None: None}),
        (text.clean_text, {" a\t ": "a\t", "  ": None, "": None}),
        (
            text.category_name,
            {" Toys ": "Toys", " ": "SIN CATEGORIA", None: "SIN CATEGORIA"},
        ),
        (
            text.category_label,
            {"papelería": "PAPELERÍA", "sin categoria": "SIN CATEGORIA"},
        ),
        (
            text.fold_accents,
            {"Ñandú ǖ": "Nandu u", "e\N{COMBINING ACUTE ACCENT}": "e", "ø": "ø"},
        ),
        # These mojibake names are synthetic test data.
        (
            text.repair_mojibake,
            {
                "CaÃ±ar": "Cañar",
                "Cañar": "Cañar",
                "CaÃ±ar €": "CaÃ±ar €",
                "Ã\x83Â±": "Ã±",
                "": "",
            },
        ),
        (
            numbers.two_digit_code,
            {
                "7": "07",
                "007": "07",
                "0": "00",
                "100": "100",
                "9" * 30: "9" * 30,
                "": None,
            }
            | {"NULL": None, "-1": None, "1\n": None},
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_concat_text_treats_null_as_empty(spark):
    actual = apply_column_function(
        spark, lambda value: text.concat_text(value, lit("!")), ["a", None]
    )
    assert actual == ["a!", "!"]


def test_equals_ignore_case_is_accent_and_whitespace_sensitive(spark):
    def matches(value):
        return text.equals_ignore_case(value, lit("almirén"))

    assert apply_column_function(
        spark, matches, ["ALMIRÉN", "almiren", "almirén "]
    ) == [True, False, False]


def test_parse_coordinates_nulls_both_when_one_is_invalid(spark):
    valid = {" -1.5\xa0": -1.5, "+.5": 0.5, "7.": 7.0, "-3E1": -30.0, "400": 400.0}
    invalid = ["", "1,5", "NaN", "inf", "1d", "0x1p3", "1_0", "e5", "."]
    df = create_local_df(
        spark, [(value, "2") for value in [*valid, *invalid]], "a string, b string"
    )
    parsed = collect_rows(df.select(*numbers.parse_coordinates(col("a"), col("b"))))
    assert parsed == [(value, 2.0) for value in valid.values()] + [(None, None)] * len(
        invalid
    )


def test_plain_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        -37.0,
        1e-5,
        -1.2345e-4,
        1e7,
        123456789.125,
        2e23,
        1e300,
        0.1 + 0.2,
    ]
    values += [
        float(f"{rng.uniform(-9, 9):.{n % 15}f}e{n % 41 - 20}") for n in range(600)
    ]
    values += [rng.uniform(-180, 180) for _ in range(300)]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert (
        apply_column_function(spark, numbers.plain_decimal, values, "double")
        == expected
    )
    assert (
        apply_column_function(
            spark, numbers.plain_decimal, [None, math.inf, math.nan], "double"
        )
        == [None] * 3
    )


def test_hierarchy_code_does_not_truncate_three_digit_positions(spark):
    df = create_local_df(
        spark, [("01", 3), ("01", 100)], "parent string, position bigint"
    )
    codes = df.select(numbers.hierarchy_code("parent", "position"))
    assert collect_rows(codes) == [("0103",), ("01100",)]


def test_sql_literals(spark):
    rows = [("O'Neil \\", 7, -0.00001), ("", None, None), (None, 0, 2.0)]
    df = create_local_df(spark, rows, "a string, b bigint, c double")
    assert collect_rows(df.select(*map(sql_literal, df.schema))) == [
        ("'O''Neil \\'", "7", "-0.00001"),
        ("''", "NULL", "NULL"),
        ("NULL", "0", "2.0"),
    ]


def test_net_amounts_are_exact(spark):
    price = Decimal("19.99")
    max_price = Decimal("99999999.99")
    rows = [(3, price, Decimal("7.5")), (3, price, None), (None, price, None)]
    rows.append((10**18 + 1, max_price, Decimal("0.01")))
    schema = "cantidad bigint, preciounit decimal(10,2), descuento decimal(5,2)"
    amounts = create_local_df(spark, rows, schema).select(
        money.net_amount(money.gross_amount())
    )
    assert amounts.dtypes[0][1] == "decimal(38,6)"
    max_amount = Decimal(f"{(10**18 + 1) * 9999999999 * 9999}E-6")
    assert collect_rows(amounts) == [
        (Decimal("55.47225"),),
        (Decimal("59.97"),),
        (None,),
        (max_amount,),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_calendar_parts_ignore_session_time_zone(spark, zone):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamps = spark.range(1).select(
            dates.timestamp_ntz_literal(dst_gap_time).alias("moment")
        )
        days = timestamps.withColumn("day", dates.to_day("moment"))
        parts = days.withColumns(dates.calendar_parts("day"))
        assert collect_rows(parts) == [
            (dst_gap_time, date(2024, 3, 10), 2024, 3, 1, "Sunday")
        ]


def test_weekday_can_be_padded(spark):
    padded = dates.weekday_name(lit(date(2024, 1, 5)), padded=True)
    assert collect_rows(spark.range(1).select(padded)) == [("Friday   ",)]
