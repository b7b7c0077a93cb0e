"""Ingestion rules and readers, checked against brute force on the odd tables."""

from __future__ import annotations

import os
from txnguard.schemas import CARD_TRANSACTION, PREDICTION_LOG
from txnguard.sources.tables import csv_scan, load_dataset, newest_files, read_parquet_skipping_bad


def test_unreadable_files_are_skipped(spark, sf0001, tmp_path):
    folder = tmp_path / "log"
    spark.read.parquet(f"{sf0001}/prediction_log.parquet").write.parquet(str(folder))
    (folder / "part-broken.parquet").write_bytes(b"made-up bytes that are not Parquet")
    df = read_parquet_skipping_bad(spark, [str(folder)], PREDICTION_LOG)
    assert df.count() == spark.read.parquet(f"{sf0001}/prediction_log.parquet").count()
    assert len(newest_files(spark, str(folder), 1)) == 1


def test_csv_by_header_and_file_type(spark, tmp_path):
    path = tmp_path / "cards.csv"
    # Made-up rows with columns out of order and a leading-zero zip.
    path.write_text("zip,amt,trans_num,is_fraud\n01234,12.5,a1,1\n99999,x,a2,0\n")
    df = csv_scan(spark, str(path), CARD_TRANSACTION)
    rows = df.select("zip", "amt", "trans_num", "is_fraud").collect()
    assert [tuple(r) for r in rows] == [("01234", 12.5, "a1", 1), ("99999", None, "a2", 0)]
    assert load_dataset(spark, str(path), CARD_TRANSACTION).count() == 2
    try:
        load_dataset(spark, str(tmp_path / "cards.json"))
    except ValueError:
        pass
    else:
        raise AssertionError("a .json path must be refused")


def test_fraud_caught_and_live_predictions_order(spark, tmp_path):
    from txnguard.plans.prediction_reports import fraud_caught, live_predictions
    # A made-up prediction log: 12 batches, every third row flagged by the forest.
    rows = []
    for batch in range(1, 13):
        for j in range(3):
            flagged = 1 if (batch + j) % 3 == 0 else 0
            rows.append((f"t{batch:02d}{j}", "2025-01-06 08:00:00", 10.0, "m", "food", "c", "CA", 0,
                         0.01, 0, 0.9 if flagged else 0.1, flagged, 0.0, 0, "2025-01-06 08:00:05", batch))
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, PREDICTION_LOG).write.parquet(str(folder / "prediction_log.parquet"))
    caught = fraud_caught(spark, str(folder)).collect()
    assert len(caught) == 10 and {r.total for r in caught} == {10}
    keys = [(r.batch_id, r.transaction_id) for r in caught]
    assert keys == sorted(keys, reverse=True) and min(k[0] for k in keys) == 3
    live = live_predictions(spark, str(folder)).collect()
    assert len(live) == 15 and {r.total for r in live} == {15}
    assert {r.agreement for r in live} == {"all_legit", "one_fraud"}
