"""Tests for rounding, exact sums, string normalization and parsing."""

import math
import random
import sys
from datetime import date
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from tallymart.functions import dates, numbers, parsing, text
from tests.builders import create_dataframe


def evaluate_expression(spark, data_type, values, expression):
    return [
        row[0]
        for row in create_dataframe(
            spark, f"x {data_type}", [(value,) for value in values]
        )
        .select(expression)
        .collect()
    ]


def assert_expression_results(spark, data_type, expression, expected: dict):
    assert (
        dict(zip(expected, evaluate_expression(spark, data_type, expected, expression)))
        == expected
    )


def test_rounding_matches_numpy_for_three_decimal_values(spark):
    values = np.arange(-20_000, 20_000) / 1000
    assert evaluate_expression(
        spark, "double", values, numbers.round_to("x", 2)
    ) == list(values.round(2))


def test_rounding_normalizes_negative_zero(spark):
    assert (
        math.copysign(
            1,
            evaluate_expression(spark, "double", [-0.001], numbers.round_to("x", 2))[0],
        )
        == 1
    )


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    values = [math.nan, math.inf, -math.inf, None, 1.5]
    assert evaluate_expression(
        spark, "double", values, numbers.finite_or_null("x")
    ) == [None, None, None, None, 1.5]


def test_exact_sum_is_zero_for_offsetting_values_and_empty_input(spark):
    assert evaluate_expression(
        spark, "double", [0.1, 0.2, None, -0.3], numbers.exact_sum("x")
    ) == [0]
    assert evaluate_expression(
        spark, "double", [1.0], numbers.exact_sum("x", where="x < 0")
    ) == [0]


def test_exact_sum_matches_decimal_arithmetic_beyond_long_range(spark):
    rng = random.Random(1)
    amounts = [
        Decimal(rng.randint(-(10**9), 10**9)).scaleb(-4) for _ in range(5000)
    ] + [Decimal(2**51)] * 100
    assert evaluate_expression(
        spark, "double", map(float, amounts), numbers.exact_sum("x")
    ) == [sum(amounts)]


def test_undefined_ratios_are_null_or_zero(spark):
    assert_expression_results(
        spark,
        "double",
        numbers.safe_divide(F.lit(1), "x"),
        {0.0: None, None: None, -4.0: -0.25},
    )
    assert_expression_results(
        spark,
        "double",
        numbers.divide_or_zero(F.lit(1), "x"),
        {0.0: 0.0, None: 0.0, -4.0: -0.25},
    )
    assert_expression_results(
        spark,
        "double",
        numbers.share_of_total(F.lit(1), "x"),
        {0.0: None, -4.0: None, 4.0: 0.25},
    )


def test_clip_at_zero_preserves_null(spark):
    assert_expression_results(
        spark, "double", numbers.clip_at_zero("x"), {-2.0: 0.0, None: None, 3.0: 3.0}
    )


def test_trim_removes_all_unicode_whitespace_and_preserves_other_characters(spark):
    separators = "\x1c\x1d\x1e\x1f"  # Python treats these control characters as whitespace; Unicode does not.
    whitespace = [
        char
        for char in map(chr, range(sys.maxunicode))
        if char.isspace() and char not in separators
    ]
    expected = {
        padded: "a b" for char in whitespace for padded in (f"{char}a b", f"a b{char}")
    }
    unchanged = ["à", "~x~", "風", "\N{ZERO WIDTH SPACE}x", "x\x1f"]
    assert_expression_results(
        spark,
        "string",
        text.trim_to_null("x"),
        expected
        | dict(zip(unchanged, unchanged))
        | {"".join(whitespace): None, "": None},
    )


def test_decimal_zero_suffix_is_stripped_only_from_numeric_ids(spark):
    unchanged = ["W17.0", "1.00", ".0", "1.0.0", "١٢.0"]
    expected = {"17850.0": "17850", "007.0": "007", " 5.0\t": "5"} | dict(
        zip(unchanged, unchanged)
    )
    assert_expression_results(
        spark, "string", text.normalize_customer_id("x"), expected
    )


def test_numbers_are_parsed_strictly(spark):
    valid_cases = {" 7 ": 7.0, "+3": 3.0, ".5": 0.5, "5.": 5.0, "-1.2e1": -12.0}
    invalid_inputs = [
        "1,250",
        "12 pcs",
        "inf",
        "NaN",
        "1e999",
        "1d",
        "0x1p3",
        "-",
        "1.2.3",
        "\t1",
        "1\n",
        "",
    ]
    assert_expression_results(
        spark,
        "string",
        parsing.parse_number("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_dates_are_parsed_strictly(spark):
    supported_formats = [
        "2023-05-08",
        "2023-05-08 23:59:59",
        "5/8/2023 9:05",
        "05/08/2023 19:05",
    ]
    valid_cases = dict.fromkeys(supported_formats, date(2023, 5, 8))
    invalid_dates = [
        "2023-02-29",
        "2023-05-08 24:00:00",
        "13/1/2023 1:00",
        "0000-01-01",
    ]
    unsupported_formats = [
        "2023",
        "2023-5-8",
        "5/8/2023",
        "08.05.2023",
        "45064",
        " 2023-05-08",
        "2023-05-08T10:00:00",
    ]
    assert_expression_results(
        spark,
        "string",
        parsing.parse_date("x"),
        valid_cases | dict.fromkeys(invalid_dates + unsupported_formats),
    )


def test_month_start_parses_year_month_and_full_date_strings(spark):
    expected = {
        "2023-02": date(2023, 2, 1),
        "2023-02-17": date(2023, 2, 1),
        "2023-13": None,
        "NaT": None,
    }
    assert_expression_results(spark, "string", dates.month_start("x"), expected)
