"""Tests for column expressions, using explicit cases and exact Python arithmetic as a reference."""

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerkit import AccountRoles
from ledgerkit.functions.amounts import coerce_amount, parse_amount
from ledgerkit.functions.display import format_money, format_percent, sign_class
from ledgerkit.functions.months import (
    parse_column_month,
    heading_month,
    month_column_name,
    months_ending,
)
from ledgerkit.functions.ratios import Ratio
from ledgerkit.schemas import TEXT, TOTAL, table_schema
from tests.support.tables import arrow_table, day, money
from tests.support.workbook_model import parse_number


def evaluate(spark, func, data_type, rows):
    """Apply the column function `func` to each tuple of `data_type` arguments and collect the results."""
    schema = table_schema(
        **{f"argument_{index}": data_type for index in range(len(rows[0]))}
    )
    # Coalesce stops the optimizer from evaluating the local rows itself, so the test exercises generated code.
    input_df = spark.createDataFrame(arrow_table(schema, rows), schema).coalesce(1)
    return [
        result
        for (result,) in input_df.select(func(*map(F.col, schema.names))).collect()
    ]


def assert_cases(spark, func, data_type, cases):
    convert = money if data_type == TOTAL else lambda text: text
    results = evaluate(
        spark, func, data_type, [tuple(map(convert, case[:-1])) for case in cases]
    )
    assert [
        (*case[:-1], result) for case, result in zip(cases, results, strict=True)
    ] == cases


def test_coerce_amount_returns_zero_for_invalid_text(spark):
    texts = [
        None,
        "",
        " ",
        "n/a",
        "1,234",
        "(5)",
        "$5",
        "12d",
        "NaN",
        "inf",
        "1E+30",
        "１２",
        "12\n",
        "\t1",
        ".",
        "1e",
    ]
    assert_cases(spark, coerce_amount, TEXT, [(text, 0) for text in texts])


def test_parse_amount_is_exact_up_to_the_magnitude_limit(spark):
    cases = [
        ("1e3", 1000),
        (" -7.5 ", Decimal("-7.5")),
        ("0.00005", Decimal("0.0001")),
        ("-0.00005", Decimal("-0.0001")),
        ("0.0000" + "4" + "9" * 60, 0),
        ("0" * 60 + "7", 7),
        ("9999999999999999.99995", 10**16),
        ("10000000000000000", None),
        ("-1e16", None),
        ("0e999", 0),
        ("1e-999999999", 0),
        ("1e99999999999", None),
    ]
    assert_cases(spark, parse_amount, TEXT, cases)


NUMBER_LIKE = st.from_regex(
    r" ?[+-]?[0-9]{0,18}\.?[0-9]{0,24}([eE][+-]?[0-9]{1,2})? ?", fullmatch=True
)


@settings(max_examples=10, deadline=None, database=None)
@given(texts=st.lists(NUMBER_LIKE, min_size=40))
def test_parse_amount_matches_python_decimal(spark, texts):
    assert_cases(
        spark, parse_amount, TEXT, [(text, parse_number(text)) for text in texts]
    )


def test_heading_month_parses_only_the_two_supported_formats(spark):
    cases = [
        ("text", "Jan/68", day("2068-01")),
        ("text", "Jan/69", day("1969-01")),
        ("text", "DEC/99", day("1999-12")),
        ("text", "feb/00", day("2000-02")),
        ("date", "2024-02-29", day("2024-02")),
        *[
            ("date", text, None)
            for text in (
                "2023-02-29",
                "2024-1-31",
                "Jan/24",
                "2024-01-31 ",
                "0000-01-01",
            )
        ],
        *[
            ("text", text, None)
            for text in (
                "Total",
                "Sept/25",
                "Jan/2026",
                "Jan/26 ",
                "Jan/26\n",
                "Foo/24",
            )
        ],
        *[("text", text, None) for text in ("2024-01-31", "Jan/２４", "ſep/24", None)],
    ]
    assert_cases(spark, heading_month, TEXT, cases)


def test_format_money_rounds_half_to_even_and_preserves_sign(spark):
    cases = [
        ("2.5", "$2k"),
        ("3.5", "$4k"),
        ("1234.5", "$1,234k"),
        ("-1800", "$-1,800k"),
        ("-0.3", "$-0k"),
        ("0", "$0k"),
        ("123456789012345678901.5", "$123,456,789,012,345,678,902k"),
        (None, None),
    ]
    assert_cases(spark, format_money, TOTAL, cases)


def signed_percent(numerator, denominator):
    return format_percent(Ratio(numerator, denominator), signed=True)


def test_format_percent_handles_ties_zeros_and_undefined_ratios(spark):
    cases = [
        (1, 16, "+6.2%"),
        (247, 2000, "+12.4%"),
        (249, 2000, "+12.4%"),
        (-1, 100_000, "-0.0%"),
        (0, -5, "+0.0%"),
        (150, -100, "-150.0%"),
        (25, 1, "+2500.0%"),
        (10**15, "0.0001", "+1000000000000000000000.0%"),
        (1, 0, None),
        (1, None, None),
    ]
    assert_cases(spark, signed_percent, TOTAL, cases)


def test_format_percent_matches_python_fractions_near_rounding_ties(spark):
    rng, cases = random.Random(3), []
    for _ in range(500):
        unit = Decimal(rng.randrange(1, 10**16)).scaleb(-4)
        numerator = unit * rng.randrange(1, 4000) + Decimal(
            rng.choice([-1, 0, 1])
        ).scaleb(-4)
        denominator = unit * 2000
        tenths = round(Fraction(numerator) / Fraction(denominator) * 1000)
        cases.append((numerator, denominator, f"+{tenths // 10}.{tenths % 10}%"))
    assert_cases(spark, signed_percent, TOTAL, cases)


def test_sign_class_treats_undefined_ratios_as_negative(spark):
    cases = [
        (0, 5, "pos"),
        (0, -5, "pos"),
        (-1, -5, "pos"),
        ("-0.0001", 10**12, "neg"),
        (1, 0, "neg"),
        (None, 1, "neg"),
    ]
    assert_cases(spark, lambda *operands: sign_class(Ratio(*operands)), TOTAL, cases)


def test_month_column_names_round_trip():
    months = months_ending(dt.date(2000, 2, 29), 4)
    assert list(map(month_column_name, months)) == [
        "nov_99",
        "dec_99",
        "jan_00",
        "feb_00",
    ]
    assert [parse_column_month(month_column_name(month)) for month in months] == months
    assert parse_column_month("Jan/24") == day("2024-01")
    with pytest.raises(ValueError, match="does not name a month"):
        parse_column_month("total")


def test_account_roles_reject_duplicate_accounts_and_bare_strings():
    with pytest.raises(ValueError, match="only once"):
        AccountRoles(cogs=("G&A",))
    with pytest.raises(TypeError, match="tuple"):
        AccountRoles(revenue="Sales")
