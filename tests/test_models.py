"""Model invariants: exact ridge solution, ranking quality, early stopping, bundle round trip."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F


def test_compact_vector_width_and_unseen_values(spark, sf001):
    from pyspark.ml.functions import vector_to_array
    from txnguard.operators.compact_features import event_compact_features
    from txnguard.operators.encoding import fit_compact_preprocessor
    from txnguard.plans import compact_models
    from txnguard.plans.compact_data import read_events
    events = event_compact_features(read_events(spark, sf001))
    k = events.select("merchant_category").distinct().count() + events.select("amount_bucket").distinct().count()
    widths = {len(r.features) for r in compact_models.compact_preprocess_vectors(spark, sf001).collect()}
    assert widths == {6 + k}
    model = fit_compact_preprocessor(events)
    unseen = events.limit(1).withColumn("merchant_category", F.lit("never seen")).withColumn("amount_bucket", F.lit("?"))
    slots = model.transform(unseen).select(vector_to_array("features")).first()[0]
    assert slots[6:] == [0.0] * k


def test_ledger_preparation_audit_laws(spark, sf001):
    from txnguard.plans.ledger_jobs import ledger_preparation_audit
    rows = ledger_preparation_audit(spark, sf001).collect()
    kept = spark.read.parquet(f"{sf001}/ledger_transfers.parquet").filter("type IN ('TRANSFER', 'CASH_OUT')").count()
    splits = {r.item: r for r in rows if r.section == "split"}
    assert set(splits) == {"train", "test"} and sum(r.rows for r in splits.values()) == kept
    assert sum(r.rows for r in rows if r.section == "weight") == kept
    assert all(abs(r.value) < 1e-9 for r in rows if r.section == "scaled_mean")


def test_scored_log_lines(spark):
    from txnguard.streaming.alerts import scored_log_lines
    # A made-up scored event.
    df = spark.createDataFrame([("t1", 12.345, "food", 0.91234, True)],
                               "transaction_id string, amount double, merchant_category string, "
                               "fraud_probability double, flagged_fraud boolean")
    assert scored_log_lines(df).first().line == "[compact_boosted] [FRAUD] t1 — $12.35 [food] Prob: 0.9123"


def plain_boosting(x, y, rounds, depth, step):
    """Newton boosting with exact splits, one feature value after the other; the log odds of every row."""
    def grow(rows, target, weight, level):
        value = np.average(target[rows], weights=weight[rows])
        best, error = None, ((target[rows] - value) ** 2 * weight[rows]).sum() - 1e-9
        for k in range(x.shape[1]) if level else ():
            for cut in np.unique(x[rows, k])[:-1]:
                left, right = rows[x[rows, k] <= cut], rows[x[rows, k] > cut]
                now = sum(((target[r] - np.average(target[r], weights=weight[r])) ** 2 * weight[r]).sum() for r in (left, right))
                if now < error:
                    best, error = (left, right), now
        if best is None:
            return {tuple(rows): value}
        return grow(best[0], target, weight, level - 1) | grow(best[1], target, weight, level - 1)

    odds = np.zeros(len(y))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-odds))
        target = np.clip(np.where(y == 1, 1 / p, -1 / (1 - p)), -4, 4)
        for rows, value in grow(np.arange(len(y)), target, p * (1 - p), depth).items():
            odds[list(rows)] += step * value
    return odds


def test_compact_boosting_deals_rows_anew(spark, sf0001, monkeypatch):
    """The tasks of a fit, and so what they report for every tree, don't follow from the files of the input."""
    from txnguard.plans import compact_models
    seen = []
    fit = compact_models.GBTClassifier.fit
    monkeypatch.setattr(compact_models.GBTClassifier, "fit", lambda self, df: seen.append(df.rdd.getNumPartitions()) or fit(self, df))
    events = compact_models._labelled_events(spark, sf0001).withColumn("weight", F.lit(1.0)).repartition(40)
    compact_models._boosted_pipeline(events, {"maxIter": 1, "maxDepth": 2}, "weight")
    assert seen == [1]


def test_compact_forest_leaves_out_incomplete_events(spark, odd):
    from txnguard.plans.compact_models import train_compact_forest
    row = train_compact_forest(spark, odd).first()
    complete = spark.read.parquet(f"{odd}/compact_events.parquet").dropna(subset=["is_fraud", "amount"]).filter(
        "location.lat is not null and location.lon is not null").count()
    assert row.train_rows + row.test_rows == complete
    assert 0.5 < row.roc_auc <= 1 and 0 < row.pr_auc <= 1 and 0 <= row.weighted_f1 <= 1 and 0 < row.accuracy <= 1
