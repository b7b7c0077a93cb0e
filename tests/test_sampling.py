"""Laws of the seeded splits and samples: complete, disjoint, exact sizes, partition-free."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from txnguard.operators import sampling
from txnguard.plans import card_reports


def _cards(spark, folder, name="card_transactions"):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_random_split_share_and_completeness(spark, sf001):
    out = card_reports.random_split(spark, sf001)
    n = _cards(spark, sf001).count()
    assert out.count() == n
    test = out.filter("split = 'test'").count()
    assert abs(test / n - 0.2) <= 4 * math.sqrt(0.16 / n)
    assert _multiset(out, ["row_index", "trans_num", "is_fraud"]) == \
        _multiset(_cards(spark, sf001), ["row_index", "trans_num", "is_fraud"])


def test_stratified_split_exact_per_label(spark, odd):
    out = card_reports.stratified_split(spark, odd)
    per = {(r.is_fraud, r.split): r["count"] for r in out.groupBy("is_fraud", "split").count().collect()}
    for label in (0, 1):
        c = per.get((label, "train"), 0) + per.get((label, "test"), 0)
        assert abs(per.get((label, "test"), 0) - 0.2 * c) <= 1
    assert out.count() == _cards(spark, odd).count()


def test_split_does_not_depend_on_partitioning(spark, sf001):
    df = _cards(spark, sf001)
    a = sampling.stratified_split(df.repartition(3)).select("row_index", "trans_num", "split")
    b = sampling.stratified_split(df.repartition(11, "merchant")).select("row_index", "trans_num", "split")
    assert _multiset(a, a.columns) == _multiset(b, b.columns)


def test_undersample_keeps_all_fraud_and_caps_legit(spark, odd):
    df = _cards(spark, odd)
    legit = df.filter("is_fraud = 0").count()
    fraud = df.filter("is_fraud = 1").count()
    for cap in (100, legit + 5):
        out = sampling.undersample_majority(df, cap=cap)
        assert out.filter("is_fraud = 1").count() == fraud
        assert out.filter("is_fraud = 0").count() == min(cap, legit)
        picked = _multiset(out.filter("is_fraud = 0"), df.columns)
        source = _multiset(df.filter("is_fraud = 0"), df.columns)
        assert all(source[k] >= v for k, v in picked.items())


def test_sample_rows_exact_size(spark, odd):
    df = _cards(spark, odd, "card_holdout")
    n = df.count()
    assert sampling.sample_rows(df, n=50).count() == 50
    assert sampling.sample_rows(df, n=n + 10).count() == n


def test_shuffle_positions_are_a_permutation(spark, odd):
    df = sampling.undersample_majority(_cards(spark, odd), cap=500)
    out = sampling.shuffle_rows(df)
    positions = sorted(r.position for r in out.select("position").collect())
    assert positions == list(range(1, len(positions) + 1))
    again = sampling.shuffle_rows(df.repartition(5))
    assert _multiset(out, ["position", "row_index", "trans_num"]) == \
        _multiset(again, ["position", "row_index", "trans_num"])
    fraud_positions = [r.position for r in out.filter("is_fraud = 1").collect()]
    assert max(fraud_positions) > len(positions) // 2


def test_balanced_weights_equalise_classes(spark, sf001):
    rows = card_reports.class_weights(spark, sf001).collect()
    n = sum(r.rows for r in rows)
    assert all(abs(r.total_weight - n / 2) < 1e-6 for r in rows)


def test_positive_weight_preset(spark):
    # Made-up class counts, as published for the card training file.
    df = spark.range(0).select(F.lit(0).alias("is_fraud"))
    counts = spark.createDataFrame([(0,)] * 3 + [(1,)], "is_fraud int")
    row = sampling.positive_class_weight(counts).first()
    assert row.scale_pos_weight == 3.0 and row.capped_weight == 3.0
    assert sampling.positive_class_weight(df).first().scale_pos_weight is None
    assert round(1289169 / 7506, 4) == 171.7518


def test_hot_copies_are_counted_exactly(spark):
    # Made-up table where one row is repeated across a third of all rows.
    hot = [(0, "hot", 1.0, 0)] * 3000
    rest = [(i, f"t{i}", float(i), 1 if i % 50 == 0 else 0) for i in range(1, 6001)]
    df = spark.createDataFrame(hot + rest, "row_index long, trans_num string, amt double, is_fraud int")
    legit = sum(1 for r in hot + rest if r[3] == 0)
    out = sampling.undersample_majority(df, cap=4000)
    assert out.filter("is_fraud = 0").count() == 4000
    assert out.filter("is_fraud = 1").count() == len(hot + rest) - legit
    picked_hot = out.filter("trans_num = 'hot'").count()
    assert 0 <= picked_hot <= 3000
    positions = [r.position for r in sampling.shuffle_rows(df).select("position").collect()]
    assert sorted(positions) == list(range(1, len(hot + rest) + 1))
    split = sampling.stratified_split(df)
    tests = split.filter("split = 'test' AND is_fraud = 0").count()
    assert abs(tests - 0.2 * legit) <= 1


def test_copies_have_their_own_draws(spark):
    # Made-up table where one row is repeated across a third of all rows.
    rows = [(0, "hot")] * 3000 + [(i, f"t{i}") for i in range(1, 6001)]
    df = spark.createDataFrame(rows, "row_index long, trans_num string")
    split = sampling.random_split(df)
    assert split.count() == 9000
    assert abs(split.filter("split = 'test'").count() / 9000 - 0.2) <= 4 * math.sqrt(0.16 / 9000)
    again = sampling.random_split(df.repartition(7))
    assert _multiset(split, split.columns) == _multiset(again, split.columns)
    hot = [r.position for r in sampling.shuffle_rows(df).filter("row_index = 0").collect()]
    assert len(set(hot)) == 3000 and min(hot) < 200 and max(hot) > 8800


def test_copies_are_made_in_pieces(spark):
    df = spark.createDataFrame([("a", 250_001), ("b", 1), ("c", 0)], "name string, times long")
    found = sampling._repeat(df, "times", "n").groupBy("name").agg(
        F.count("*").alias("rows"), F.count_distinct("n").alias("numbers"), F.max("n").alias("last")).collect()
    assert {tuple(r) for r in found} == {("a", 250_001, 250_001, 250_000), ("b", 1, 1, 0)}


def test_ledger_split_survives_repartitioning(spark, sf001):
    from txnguard.plans.ledger_jobs import prepare_ledger
    df = spark.read.parquet(f"{sf001}/ledger_transfers.parquet")
    stored = ["split", "step", "type", "error_orig", "error_dest", "isFraud"]
    assert _multiset(prepare_ledger(df), stored) == _multiset(prepare_ledger(df.repartition(9, "amount")), stored)
