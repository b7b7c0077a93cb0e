"""Curve areas, thresholds and rates against brute-force computations on made-up scores."""

from __future__ import annotations

import random

import pytest

from txnguard.operators.metrics import (
    THRESHOLD_GRID, best_thresholds, binned_curve_areas, confusion_counts, curve_areas, rates,
    sweep_rates, threshold_grid_counts,
)


def brute_areas(scores, labels):
    pairs = [(s, y) for s, y in zip(scores, labels)]
    P = sum(y for _, y in pairs)
    N = len(pairs) - P
    if P == 0 or N == 0:
        return 0.0, 0.0, 0.0
    roc = pr = ap = 0.0
    tp0 = fp0 = 0
    for s in sorted({s for s, _ in pairs}, reverse=True):
        tp = sum(1 for x, y in pairs if x >= s and y == 1)
        fp = sum(1 for x, y in pairs if x >= s and y == 0)
        p = tp / (tp + fp)
        p0 = tp0 / (tp0 + fp0) if tp0 + fp0 else p
        roc += (fp - fp0) / N * (tp + tp0) / (2 * P)
        pr += (tp - tp0) / P * (p + p0) / 2
        ap += (tp - tp0) / P * p
        tp0, fp0 = tp, fp
    return roc, pr, ap


def made_up_scores(n, seed, distinct=None):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rng.random() < 0.1 else 0
        s = rng.random() * 0.7 + 0.3 * y
        if distinct:
            s = round(s * distinct) / distinct
        rows.append((s, y))
    return rows


@pytest.mark.parametrize("distinct", [None, 20])
def test_exact_areas_match_brute_force(spark, distinct):
    rows = made_up_scores(3000, 1, distinct)
    df = spark.createDataFrame(rows + [(float("nan"), 1), (None, 0)], "s double, y int")
    got = curve_areas(df, {"m": "s"}, "y", buckets=16).first()
    roc, pr, ap = brute_areas([s for s, _ in rows], [y for _, y in rows])
    assert got.roc_auc == pytest.approx(roc, abs=1e-12)
    assert got.pr_auc == pytest.approx(pr, abs=1e-12)
    assert got.average_precision == pytest.approx(ap, abs=1e-12)


def test_binned_areas_close_and_exact_when_few_scores(spark):
    rows = made_up_scores(4000, 2)
    df = spark.createDataFrame(rows, "s double, y int")
    exact = curve_areas(df, {"m": "s"}, "y").first()
    approx = binned_curve_areas(df, {"m": "s"}, "y", bins=100).first()
    assert abs(approx.roc_auc - exact.roc_auc) <= 0.02
    assert abs(approx.pr_auc - exact.pr_auc) <= 0.02
    few = spark.createDataFrame(made_up_scores(4000, 3, distinct=50), "s double, y int")
    a = curve_areas(few, {"m": "s"}, "y").first()
    b = binned_curve_areas(few, {"m": "s"}, "y", bins=1000).first()
    assert b.roc_auc == pytest.approx(a.roc_auc, abs=1e-12) and b.pr_auc == pytest.approx(a.pr_auc, abs=1e-12)


def test_missing_class_gives_zero(spark):
    df = spark.createDataFrame([(0.3, 0), (0.5, 0)], "s double, y int")
    got = curve_areas(df, {"m": "s"}, "y").first()
    assert (got.roc_auc, got.pr_auc, got.average_precision) == (0.0, 0.0, 0.0)


def test_threshold_grid_matches_direct_counts(spark):
    rows = made_up_scores(2000, 4) + [(float("nan"), 1), (0.6, 1), (0.05, 0)]
    df = spark.createDataFrame(rows, "s double, y int")
    got = {r.threshold: r for r in threshold_grid_counts(df, {"m": "s"}, "y").collect()}
    assert sorted(got) == THRESHOLD_GRID
    for t in THRESHOLD_GRID:
        tp = sum(1 for s, y in rows if s == s and s >= t and y == 1)
        fp = sum(1 for s, y in rows if s == s and s >= t and y == 0)
        assert (got[t].tp, got[t].fp) == (tp, fp)
        assert got[t].tp + got[t].fn == sum(y for _, y in rows)


def test_threshold_fallback_without_fraud(spark):
    df = spark.createDataFrame([(0.7, 0), (0.2, 0)], "s double, y int")
    best = best_thresholds(sweep_rates(threshold_grid_counts(df, {"m": "s"}, "y"))).first()
    assert best.best_threshold == 0.5 and best.best_f1 == 0.0


GOLDEN = [
    # model, tp, fp, tn, fn, accuracy, precision, recall, f1, fpr, fnr (published confusion matrices)
    ("linear", 750, 1373, 552201, 1395, 0.9950, 0.3533, 0.3497, 0.3515, 0.0025, 0.6503),
    ("forest", 1977, 12385, 541189, 168, 0.9774, 0.1377, 0.9217, 0.2395, 0.0224, 0.0783),
    ("boosted", 1897, 2446, 551128, 248, 0.9952, 0.4368, 0.8844, 0.5848, 0.0044, 0.1156),
    ("compact", 168, 494, 49307, 31, 0.9895, 0.2538, 0.8442, 0.3902, 0.0099, 0.1558),
]


def test_golden_confusion_matrices(spark):
    counts = spark.createDataFrame([g[:5] for g in GOLDEN], "model string, tp long, fp long, tn long, fn long")
    got = {r.model: r for r in rates(counts).collect()}
    for model, *_, acc, prec, rec, f1, fpr, fnr in GOLDEN:
        r = got[model]
        assert (r.accuracy, r.precision, r.recall, r.f1, r.fpr, r.fnr) == (acc, prec, rec, f1, fpr, fnr)


def test_confusion_counts_by_group(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 0, 1), ("b", 0, 0), ("b", 1, 0)], "g string, y int, p int")
    got = {r.g: (r.tp, r.fp, r.tn, r.fn) for r in confusion_counts(df, {"m": "p"}, "y", ["g"]).collect()}
    assert got == {"a": (1, 1, 0, 0), "b": (0, 0, 1, 1)}


def test_score_drift_laws(spark):
    from txnguard.operators.metrics import score_drift
    rng = random.Random(5)
    # Made-up scores: the recent rows of model "b" are shifted upward, those of "a" are not.
    rows = [(rng.random(), rng.random(), False) for _ in range(4000)]
    rows += [(rng.random(), min(1.0, rng.random() + 0.4), True) for _ in range(2000)]
    df = spark.createDataFrame(rows, "a double, b double, recent boolean")
    out = score_drift(df, {"a": "a", "b": "b"}, "recent").collect()
    psi = {r.model: r.psi for r in out}
    assert psi["a"] < 0.05 < 0.5 < psi["b"]
    for m in ("a", "b"):
        assert abs(sum(r.baseline_share for r in out if r.model == m) - 1) < 1e-9
        assert abs(sum(r.recent_share for r in out if r.model == m) - 1) < 1e-9
    assert all(r.psi_part >= 0 for r in out)


def test_model_score_drift_runs_on_the_log(spark, sf001):
    from txnguard.plans.prediction_reports import model_score_drift
    out = model_score_drift(spark, sf001).collect()
    assert {r.model for r in out} == {"lr", "rf", "xgb"}
