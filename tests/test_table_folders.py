"""Streams over a table stored as one file or as a folder, and rare values in reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnguard.operators.metrics import curve_areas, prediction_at
from txnguard.operators.sampling import positive_class_weight


def test_capped_weight_is_null_without_fraud(spark):
    row = positive_class_weight(spark.createDataFrame([(0,), (0,)], "is_fraud int")).first()
    assert (row.n_legit, row.n_fraud, row.scale_pos_weight, row.capped_weight) == (2, 0, None, None)


def test_infinite_scores_pass_thresholds(spark):
    rows = spark.createDataFrame([(float("inf"), 1), (float("-inf"), 0), (float("nan"), 0), (None, 0), (0.5, 1)], "s double, y int")
    assert rows.where(prediction_at(F.col("s"), 0.5) != F.col("y")).count() == 0


def test_areas_are_zero_without_a_finite_score(spark):
    rows = spark.createDataFrame([(float("nan"), 1), (None, 0)], "s double, y int")
    row = curve_areas(rows, {"m": "s"}, "y").first()
    assert (row.roc_auc, row.pr_auc, row.average_precision) == (0.0, 0.0, 0.0)
