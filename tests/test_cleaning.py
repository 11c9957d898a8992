"""Tests for data cleaning and its scalar functions, using synthetic dirty text."""

import csv
import io
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from seedsift.functions.labels import WHITE_SPACE, repaired_label
from seedsift.functions.numbers import NUMBER, first_number, percent_text
from seedsift.functions.sql import double, text
from seedsift.operators.features import DERIVED_FEATURES, add_derived_features
from seedsift.runtime import local_frame
from seedsift.sources.tables import read_table


def _apply(spark, build_expr, values, data_type="string") -> list:
    df = local_frame(spark, ([value] for value in values), f"value {data_type}")
    return [row[0] for row in df.selectExpr(build_expr("value")).collect()]


def test_extracts_first_number_from_string(spark):
    expected = {
        "?": None,
        "0.7600 cm": 0.76,
        "1,234": 1,
        "-.5e-3": -0.0005,
        "5.": 5,
        "1e999": None,
    }
    expected |= {"": None, None: None, "NaN": None, "about 3 or 4": 3, "2e": 2}
    assert _apply(spark, first_number, expected) == list(expected.values())


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-.eE ,x", max_size=8), min_size=40, max_size=40))
def test_number_parsing_matches_python_float(spark, raw_values):
    numbers = (
        float(match[0]) if (match := re.search(NUMBER, value)) else math.nan
        for value in raw_values
    )
    assert _apply(spark, first_number, raw_values) == [
        x if math.isfinite(x) else None for x in numbers
    ]


def test_sql_literals_preserve_exact_values(spark):
    numbers = [0.1 + 0.2, -5e-324, 1.7976931348623157e308, -math.inf, None]
    texts = ["it's", "back\\slash", "two\nlines", "%_"]
    row = spark.range(1).selectExpr(*map(double, numbers), *map(text, texts)).first()
    assert list(row) == numbers + texts


def test_labels_are_repaired(spark):
    labels = [
        "dermason",
        "DERMASON ",
        "D3RMAS0N",
        "H0R0Z",
        f"{WHITE_SPACE}S3K3R{WHITE_SPACE}",
    ]
    assert _apply(spark, repaired_label, labels) == ["DERMASON"] * 3 + [
        "HOROZ",
        "SEKER",
    ]
    assert _apply(spark, repaired_label, ["si ra", None]) == ["SI RA", None]


def test_percentages_round_half_to_even(spark):
    formatted = _apply(
        spark, percent_text, [0.913, 0.90625, 0.09375, 12.0, None], "double"
    )
    assert formatted == ["91.30%", "90.62%", "9.38%", "1200.00%", None]


def test_derived_features_are_null_for_missing_values_zero_divisors_and_overflow(spark):
    columns = "area convex_area major_axis_length minor_axis_length perimeter equiv_diameter".split()
    rows = [
        (80, 100, 12, 8, 40, 10),
        (80, 0, None, 8, 40, 0),
        (-1e308, 1e308, 1, 3, 1e308, 1e-9),
    ]
    measurements_df = local_frame(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    )
    derived_rows = (
        add_derived_features(measurements_df).select(*DERIVED_FEATURES).collect()
    )
    assert derived_rows == [
        (20, 4, 0.8, 4),
        (-80, None, None, None),
        (None, -2, -1, None),
    ]
