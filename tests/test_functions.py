"""Tests for column expressions."""

import sys
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, from_json

from kitchenwatch.functions.numeric import inverse_decay, deterministic_uniform
from kitchenwatch.functions.parsing import parse_number, parse_timestamp
from kitchenwatch.functions.text import WHITE_SPACE, array_mode, strip
from kitchenwatch.runtime import create_small_df


def evaluate(spark, column_fn, values, data_type="string"):
    input_df = create_small_df(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(input_df.select("value", column_fn(col("value"))).collect())


def test_whitespace_matches_python_except_information_separators():
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    assert set(WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    expected = {
        f"{WHITE_SPACE}a \t b{WHITE_SPACE}": "a \t b",
        "à": "à",
        " ": "",
        None: None,
    }
    assert evaluate(spark, lambda _: strip("value"), expected) == expected


def test_strip_matches_python_for_any_leading_or_trailing_character(spark):
    characters = [chr(code) for code in range(ord(max(WHITE_SPACE)) + 2)] + ["", "🍜"]
    texts = [
        text
        for char in characters
        for text in (char, f"{char}a", f"a{char}", f"~{char}")
    ]
    expected = {text: text.strip(WHITE_SPACE) for text in texts}
    assert evaluate(spark, lambda _: strip("value"), texts) == expected


def test_array_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    expected = {
        '["b", "a", "b"]': "b",
        '["b", "B", null, null]': "B",
        "[null]": None,
        "[]": None,
    }

    def compute_mode(json_col):
        return array_mode(from_json(json_col, "array<string>"))

    assert evaluate(spark, compute_mode, expected) == expected


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"012": 12.0, " -1.5 ": -1.5, "+.5": 0.5, "2.": 2.0, "1E2": 100.0}
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "1_0",
        "12 pts",
        "١٢",
    ]
    assert evaluate(spark, parse_number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_number_normalizes_negative_zero(spark):
    assert str(evaluate(spark, parse_number, ["-0"])["-0"]) == "0.0"


def test_parse_timestamp_accepts_only_valid_times_in_expected_format(spark):
    valid = {
        "1900-01-01T00:00:00.000": datetime(1900, 1, 1),
        f"{WHITE_SPACE}2024-02-29T02:30:00.000{WHITE_SPACE}": datetime(
            2024, 2, 29, 2, 30
        ),
        "2024-03-10T02:30:00.120": datetime(2024, 3, 10, 2, 30, 0, 120_000),
    }
    invalid = [
        None,
        "",
        "2023-02-29T00:00:00.000",
        "2023-2-3T00:00:00.000",
        "2023-02-03",
        "now",
    ]
    assert evaluate(
        spark, parse_timestamp, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_inverse_decay_peaks_at_one_occurrence(spark):
    expected = {0: 0.0, 1: 0.367879, 2: 0.303265, 100: 0.0099}
    assert evaluate(spark, inverse_decay, expected, "bigint") == pytest.approx(
        expected, abs=1e-6
    )


def test_deterministic_samples_are_uniform_and_independent_across_salts(spark):
    first = deterministic_uniform("id", 1, "first")
    second = deterministic_uniform("id", 1, "second")
    minimum, maximum, mean, variance, correlation = (
        spark.range(100_000)
        .agg(
            F.min(first),
            F.max(first),
            avg(first),
            F.variance(first),
            corr(first, second),
        )
        .first()
    )
    assert 0 <= minimum < maximum < 1
    assert (mean, variance, correlation) == pytest.approx((1 / 2, 1 / 12, 0), abs=0.01)
