"""Boundary cases of the column functions and small operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from txnguard.functions.categories import (
    amount_bucket, group_category, is_night_hour, replace_category_substrings, rule_flag,
)
from txnguard.functions.geo import geo_risk_score, haversine_km
from txnguard.functions.numbers import as_truncated_long, label_from_text, parse_decimal
from txnguard.functions.text import strip_ws
from txnguard.functions.time import card_timestamp, iso_local_timestamp, strict_date, utc_instant


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_night_window(spark):
    assert one_col(spark, [21, 22, 5, 6], "int", is_night_hour) == [False, True, True, False]


def test_amount_bucket_bounds(spark):
    got = one_col(spark, [99.99, 100.0, 500.0, 2000.0, None], "double", amount_bucket)
    assert got == ["Low", "Medium", "High", "Very High", None]


def test_geo_risk_bounds(spark):
    got = one_col(spark, [40.0, 40.01, -60.0, -60.01, None], "double", geo_risk_score)
    assert got == [0.5, 1.0, 1.0, 2.0, 0.5]


def test_rule_flag(spark):
    df = spark.createDataFrame([(3000.0, "food"), (3000.01, "food"), (1.0, "travel"), (None, "Travel"),
                                (None, None), (5.0, "electronics")], "a double, c string")
    got = [r[0] for r in df.select(rule_flag(F.col("a"), F.col("c"))).collect()]
    assert got == [False, True, True, False, False, True]


def test_haversine(spark):
    df = spark.createDataFrame([(10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 1.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(111.1949, abs=1e-4)
    assert got[2] is None


def test_integer_coercion(spark):
    got = one_col(spark, ["3.7", "", "x", " 12 ", "-2.9", None], "string",
                  lambda c: as_truncated_long(c, None, default=0))
    assert got == [3, 0, 0, 12, -2, 0]


def test_decimal_parsing(spark):
    got = one_col(spark, ["12.5", " 7 ", "1e3", "12,50", "$5", "N/A", "NaN", "1.5d", ".5", None], "string",
                  parse_decimal)
    assert got == [12.5, 7.0, 1000.0, None, None, None, None, None, 0.5, None]


def test_label_text(spark):
    got = one_col(spark, [" YES ", "y", "1.0", "true", "1", "0", None], "string", label_from_text)
    assert got == [1, 0, 0, 1, 1, 0, 0]


def test_category_grouping(spark):
    got = one_col(spark, ["home", " Grocery_POS ", "electronics", None, "\tTRAVEL"], "string", group_category)
    assert got == ["retail", "food", "electronics", None, "travel"]
    got = one_col(spark, ["home", "Shopping_Net_Intl", "GAS_TRANSPORT", None], "string", replace_category_substrings)
    assert got == ["home", "retail_intl", "travel", None]


def test_strip_removes_tabs_and_returns(spark):
    assert one_col(spark, ["\t a b \r\n", "x"], "string", strip_ws) == ["a b", "x"]


def test_card_time_is_strict(spark):
    got = one_col(spark, ["2023-01-01 09:44:09", "2023-01-01T09:44:09", "2023-01-01 09:44:09.5",
                          "2023-02-30 10:00:00", "", None], "string", card_timestamp)
    assert [g is not None for g in got] == [True, False, False, False, False, False]


def test_dates_are_strict(spark):
    got = one_col(spark, ["1987-02-03", "1987/02/30", "0000-00-00", "unknown", "1987-02-30"], "string", strict_date)
    assert [g is not None for g in got] == [True, False, False, False, False]


def test_iso_time_keeps_written_hour(spark):
    got = one_col(spark, ["2024-01-01T23:02:00+05:30", "2024-01-01 07:00:00Z", "2024-01-01T01:02:03.123456789",
                          "not-a-time", "N/A"], "string", iso_local_timestamp)
    assert [g.hour if g else None for g in got] == [23, 7, 1, None, None]


def test_capture_instant(spark):
    got = one_col(spark, ["2025-01-06T08:00:01.123456789Z", "2025-01-06T08:00:01Z", "2025-01-06T08:00:01"],
                  "string", utc_instant)
    assert got[0].microsecond == 123456 and got[1] is not None and got[2] is None


def test_log1p_domain(spark):
    df = spark.createDataFrame([(-1.0,), (-2.0,), (0.0,)], "amt double")
    got = [r[0] for r in df.select(F.log1p("amt")).collect()]
    assert got[0] is None and got[1] is None and got[2] == 0.0
    assert not any(isinstance(g, float) and math.isnan(g) for g in got)
