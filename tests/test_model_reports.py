"""Laws of the model reports: counts that add up, rates that follow from them, areas from the scores themselves."""

from __future__ import annotations

import pytest
from txnguard.plans import compact_models
from txnguard.plans.compact_data import resolve_foreign_columns
from txnguard.sources.tables import read_table


def check_counts(r, rows, fraud):
    """Confusion counts cover all rows; the percentages follow from them."""
    assert (r.tp + r.fp + r.tn + r.fn, r.tp + r.fn) == (rows, fraud)
    assert r.catch_rate_pct == pytest.approx(100 * r.tp / max(r.tp + r.fn, 1), abs=0.0051)
    assert r.false_alarm_pct == pytest.approx(100 * r.fp / max(r.fp + r.tn, 1), abs=0.0051)
    assert 0 <= r.roc_auc <= 1 and 0 <= r.average_precision <= 1


def test_boosted_events_report(spark, sf0001):
    r = compact_models.train_compact_boosted_events(spark, sf0001).first()
    labels = {x.is_fraud: x["count"] for x in read_table(spark, sf0001, "compact_events").dropna(subset=["is_fraud"])
              .groupBy("is_fraud").count().collect()}
    check_counts(r, r.tp + r.fp + r.tn + r.fn, r.tp + r.fn)
    assert abs(r.tp + r.fn - 0.2 * labels[True]) <= 1 and abs(r.fp + r.tn - 0.2 * labels[False]) <= 1
    assert len(set(r.top_features)) == 5


def test_undersampled_model_reports(spark, sf0001):
    r = compact_models.train_compact_boosted_undersampled(spark, sf0001, test_rows=100).first()
    cards = read_table(spark, sf0001, "card_transactions")
    assert (r.sample_fraud, r.sample_legit) == (cards.where("is_fraud = 1").count(), cards.where("is_fraud = 0").count())
    assert r.test_rows == min(100, read_table(spark, sf0001, "card_holdout").count())
    check_counts(r, r.test_rows, r.tp + r.fn)

    ranked = compact_models.feature_importance(spark, sf0001).orderBy("rank").collect()
    assert [x["rank"] for x in ranked] == list(range(1, len(ranked) + 1))
    assert sum(x.importance for x in ranked) == pytest.approx(1) and all(x.importance >= 0 for x in ranked)
    assert [(-x.importance, x.feature) for x in ranked] == sorted((-x.importance, x.feature) for x in ranked)
    assert {"amount", "lat", "amount_bucket_Low"} <= {x.feature for x in ranked}

    scored = compact_models.score_external_dataset(spark, sf0001)
    source = resolve_foreign_columns(spark, sf0001)
    assert sorted(scored.select(*source.columns).collect(), key=str) == sorted(source.collect(), key=str)
    assert scored.where("prediction != int(fraud_probability > 0.5)").count() == 0


def test_first_flagged_rows_are_logged(spark, sf0001, caplog):
    with caplog.at_level("INFO", "txnguard"):
        scored = compact_models.score_external_dataset(spark, sf0001)
    flagged = scored.where("prediction = 1").count()
    line = next(m for m in caplog.messages if "first flagged" in m)
    assert line.count("(") == min(flagged, 5)
    assert any(f"scored={scored.count()} flagged={flagged}" in m for m in caplog.messages)
