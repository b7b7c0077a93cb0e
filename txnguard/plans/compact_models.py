"""Compact models: the forest and boosted models over the eight compact features.

Three trainers mirror the three ways the compact model is built: a forest pipeline on
stored nested events, a boosted model on nested events, and a boosted model on an
undersampled card file. Fitted pipelines are saved whole (preprocessing and model).
"""

from __future__ import annotations

import logging
import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators import sampling
from txnguard.operators.compact_features import (
    COMPACT_FEATURES, COMPACT_NUMERIC_FEATURES, card_compact_features, event_compact_features,
    foreign_compact_features,
)
from txnguard.operators.encoding import (
    FEATURES, all_finite, as_arrays, compact_feature_names, fit_compact_preprocessor, one_hot_stages,
)
from txnguard.operators.metrics import confusion_counts, curve_areas, rates
from txnguard.operators.training import fraud_probability, spread, without_summary
from txnguard.plans.compact_data import read_events
from txnguard.schemas import CARD_TRANSACTION
from txnguard.session import cut_lineage, find_artifact, new_artifact_dir, run_dir
from txnguard.sources.bundles import input_fingerprint, mark_complete, write_metadata
from txnguard.sources.tables import load_dataset, read_table, table_path

log = logging.getLogger("txnguard")

LABEL = "label"
COMPACT_MODEL_VERSION = 3
# Boosted presets: nested events, and the undersampled card file.
EVENTS_BOOSTED = {"maxIter": 100, "maxDepth": 6, "stepSize": 0.1, "subsamplingRate": 0.8,
                  "featureSubsetStrategy": "0.8", "seed": 42}
UNDERSAMPLED_BOOSTED = {"maxIter": 150, "maxDepth": 6, "stepSize": 0.08, "subsamplingRate": 0.85,
                        "featureSubsetStrategy": "0.85", "seed": 42}
FOREST_PRESET = {"numTrees": 100, "maxDepth": 10, "seed": 42}
POSITIVE_WEIGHT_CAP = 25.0
CARD_COMPACT_SOURCE = ["amt", "trans_date_trans_time", "category", "lat", "long", "is_fraud"]


def _labelled_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = event_compact_features(read_events(spark, tables_dir))
    return feats.filter(F.col(LABEL).isNotNull()).select("transaction_id", *COMPACT_FEATURES, LABEL)


def _require_fraud(df: DataFrame, what: str) -> dict:
    """Class counts with percentages; an error when there is no fraud row."""
    row = df.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(LABEL) == 1).alias("fraud")).first()
    total, fraud = int(row.total), int(row.fraud)
    legit = total - fraud
    pct = (lambda n: 100.0 * n / total if total else 0.0)
    log.info("%s: total=%d fraud=%d (%.2f%%) legit=%d (%.2f%%)", what, total, fraud, pct(fraud), legit, pct(legit))
    if fraud == 0:
        raise ValueError(f"{what}: no fraud rows; cannot train")
    return {"total": total, "fraud": fraud, "legit": legit}


def compact_preprocess_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised compact numerics and one-hot categories of every stored event, fitted on all rows."""
    feats = event_compact_features(read_events(spark, tables_dir))
    model = fit_compact_preprocessor(feats)
    return as_arrays(model.transform(feats).select("transaction_id", FEATURES), [FEATURES])


# ---------------------------------------------------------------- forest on nested events

def compact_forest_pipeline() -> Pipeline:
    """A weighted forest on scaled numerics, the amount bucket's rank and one-hot merchant categories."""
    merchants, hot = one_hot_stages(["merchant_category"], "frequencyDesc", unseen_slot=False)
    bucket = StringIndexer(inputCol="amount_bucket", outputCol="bucket_rank", stringOrderType="alphabetAsc", handleInvalid="keep")
    vector = VectorAssembler(inputCols=[*COMPACT_NUMERIC_FEATURES, "bucket_rank", *hot], outputCol="unscaled")
    scaler = StandardScaler(inputCol=vector.getOutputCol(), outputCol=FEATURES)
    forest = RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, weightCol="weight", **FOREST_PRESET)
    return Pipeline(stages=[*merchants, bucket, vector, scaler, forest])


def complete_events(events: DataFrame) -> DataFrame:
    """Labelled events that have an amount and both coordinates, with their compact features."""
    stored = all_finite(["amount", "location.lat", "location.lon"])
    return event_compact_features(events.where(stored & F.col("is_fraud").isNotNull())).select(*COMPACT_FEATURES, LABEL)


def train_compact_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the compact forest pipeline; held-out ROC/PR area, weighted F1, accuracy.

    Events without an amount or a coordinate are left out instead of getting a default.
    """
    events = complete_events(read_events(spark, tables_dir))
    _require_fraud(events, "train_compact_forest")
    weighted = sampling.with_balanced_weight(events, LABEL).withColumn(LABEL, F.col(LABEL).cast("double"))
    split = cut_lineage(sampling.random_split(weighted))
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    fitted = compact_forest_pipeline().fit(train)
    model = PipelineModel(stages=[*fitted.stages[:-1], without_summary(fitted.stages[-1])])
    path = run_dir(spark, "compact_forest")
    model.write().save(path)
    scored = cut_lineage(model.transform(test).select(LABEL, fraud_probability("probability").alias("score"),
                                                      F.col("prediction").cast("int").alias("pred")))
    counts = rates(confusion_counts(scored, {"forest": "pred"}, LABEL), digits=None)
    areas = curve_areas(scored, {"forest": "score"}, LABEL)
    sizes = split.groupBy().agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                F.count_if(F.col("split") == "test").alias("test_rows"))
    return (areas.join(counts, "model").crossJoin(sizes)
            .select("roc_auc", "pr_auc", "weighted_f1", "accuracy", "train_rows", "test_rows"))


# ---------------------------------------------------------------- boosted compact models

def _boosted_pipeline(train: DataFrame, params: dict, weight: str) -> PipelineModel:
    pre = fit_compact_preprocessor(train)
    gbt = GBTClassifier(featuresCol=FEATURES, labelCol=LABEL, weightCol=weight, **params)
    model = gbt.fit(spread(pre.transform(train).select(FEATURES, F.col(LABEL).cast("double").alias(LABEL), weight)))
    return PipelineModel(stages=[*pre.stages, model])


def _test_report(model: PipelineModel, test: DataFrame) -> DataFrame:
    scored = cut_lineage(model.transform(test).select(LABEL, fraud_probability("probability").alias("score"),
                                                      F.col("prediction").cast("int").alias("pred")))
    counts = rates(confusion_counts(scored, {"boosted": "pred"}, LABEL), digits=None)
    areas = curve_areas(scored, {"boosted": "score"}, LABEL)
    return counts.join(areas, "model").select(
        "tp", "fp", "tn", "fn",
        F.round(F.col("recall") * 100.0, 2).alias("catch_rate_pct"),
        F.round(F.col("fpr") * 100.0, 2).alias("false_alarm_pct"),
        "roc_auc", "average_precision")


def ranked_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature name, importance) sorted by importance, ties by name; an error if unavailable."""
    names = compact_feature_names(model)
    importances = model.stages[-1].featureImportances.toArray()
    if len(importances) != len(names):
        raise ValueError(f"{len(importances)} importances for {len(names)} feature names")
    return sorted(zip(names, map(float, importances)), key=lambda p: (-p[1], p[0]))


def _write_summary(spark: SparkSession, path: str, params: dict, report: dict, model: PipelineModel) -> None:
    summary = {"params": params, "metrics": report, "top_features": [n for n, _ in ranked_importances(model)[:5]]}
    write_metadata(spark, summary, f"{path}/summary")


def fit_events_boosted(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame, str]:
    """Fit the boosted model on nested events; returns (model, test rows, saved path)."""
    events = _labelled_events(spark, tables_dir)
    _require_fraud(events, "train_compact_boosted_events")
    split = cut_lineage(sampling.stratified_split(events, label=LABEL))
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    weighted = _scaled_positive_weight(train, cap=None)
    model = _boosted_pipeline(weighted, EVENTS_BOOSTED, "weight")
    return model, test, "events"


def _scaled_positive_weight(df: DataFrame, cap: float | None) -> DataFrame:
    counts = df.agg(F.count_if(F.col(LABEL) == 0).alias("_neg"), F.count_if(F.col(LABEL) == 1).alias("_pos"))
    ratio = F.col("_neg") / F.greatest(F.col("_pos"), F.lit(1))
    if cap is not None:
        ratio = F.least(F.round(ratio, 2), F.lit(cap))
    return (df.crossJoin(F.broadcast(counts))
            .withColumn("weight", F.when(F.col(LABEL) == 1, ratio).otherwise(1.0).cast("double"))
            .drop("_neg", "_pos"))


def events_boosted_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved boosted model of nested events, fitted when not yet saved for these inputs."""
    key = input_fingerprint(spark, [table_path(tables_dir, "compact_events")], {"v": COMPACT_MODEL_VERSION})
    path = find_artifact(spark, "compact_boosted_events", key)
    if path is None:
        path = new_artifact_dir(spark, "compact_boosted_events", key)
        model, test, _ = fit_events_boosted(spark, tables_dir)
        model.write().save(f"{path}/model")
        report = _test_report(model, test).first().asDict()
        _write_summary(spark, path, EVENTS_BOOSTED, report, model)
        mark_complete(spark, path)
    return PipelineModel.load(f"{path}/model")


def train_compact_boosted_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the boosted nested-event model; test counts, rates, areas, top features.

    The model is saved where the model-alert stream looks for it.
    """
    model, test, _ = fit_events_boosted(spark, tables_dir)
    key = input_fingerprint(spark, [table_path(tables_dir, "compact_events")], {"v": COMPACT_MODEL_VERSION})
    path = new_artifact_dir(spark, "compact_boosted_events", key)
    model.write().save(f"{path}/model")
    report = _test_report(model, test)
    top = [n for n, _ in ranked_importances(model)[:5]]
    stored = report.first().asDict()
    _write_summary(spark, path, EVENTS_BOOSTED, stored, model)
    mark_complete(spark, path)
    return spark.createDataFrame([stored], report.schema).withColumn("top_features", F.array(*[F.lit(n) for n in top]))


def _card_compact(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    cols = read_table(spark, tables_dir, name, schema=CARD_TRANSACTION, columns=CARD_COMPACT_SOURCE)
    return card_compact_features(cols)


def fit_undersampled_boosted(spark: SparkSession, tables_dir: str):
    """Fit the boosted model on all fraud plus a capped legit sample of the card file."""
    feats = _card_compact(spark, tables_dir, "card_transactions")
    sample = cut_lineage(sampling.undersample_majority(feats, cap=120000, label=LABEL))
    counts = _require_fraud(sample, "train_compact_boosted_undersampled")
    split = sampling.stratified_split(sample, label=LABEL)
    train = split.filter("split = 'train'")
    model = _boosted_pipeline(_scaled_positive_weight(train, POSITIVE_WEIGHT_CAP), UNDERSAMPLED_BOOSTED, "weight")
    return model, counts


def undersampled_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, str]:
    """The saved undersampled boosted model, fitted when not yet saved for these inputs."""
    key = input_fingerprint(spark, [table_path(tables_dir, "card_transactions")], {"v": COMPACT_MODEL_VERSION})
    path = find_artifact(spark, "compact_boosted_undersampled", key)
    if path is None:
        path = new_artifact_dir(spark, "compact_boosted_undersampled", key)
        _save_undersampled(spark, tables_dir, path)
    return PipelineModel.load(f"{path}/model"), path


def _save_undersampled(spark: SparkSession, tables_dir: str, path: str, test_rows: int = 50000) -> DataFrame:
    t0 = time.time()
    model, counts = fit_undersampled_boosted(spark, tables_dir)
    train_seconds = time.time() - t0
    model.write().save(f"{path}/model")
    test = sampling.sample_rows(_card_compact(spark, tables_dir, "card_holdout"), n=test_rows)
    report = _test_report(model, test).withColumn("test_rows", F.lit(0))
    sizes = test.agg(F.count(F.lit(1)).alias("test_rows"))
    out = (report.drop("test_rows").crossJoin(sizes)
           .select(F.lit(counts["fraud"]).cast("long").alias("sample_fraud"),
                   F.lit(counts["legit"]).cast("long").alias("sample_legit"),
                   "test_rows", "tp", "fp", "tn", "fn", "roc_auc", "average_precision",
                   "catch_rate_pct", "false_alarm_pct"))
    stored = out.first().asDict()
    _write_summary(spark, path, {**UNDERSAMPLED_BOOSTED, "train_seconds": train_seconds}, stored, model)
    mark_complete(spark, path)
    return spark.createDataFrame([stored], out.schema)


def train_compact_boosted_undersampled(spark: SparkSession, tables_dir: str, test_rows: int = 50000) -> DataFrame:
    """Fit the undersampled boosted model, test it on ``test_rows`` holdout rows drawn by a seed, summarise."""
    key = input_fingerprint(spark, [table_path(tables_dir, "card_transactions")], {"v": COMPACT_MODEL_VERSION})
    return _save_undersampled(spark, tables_dir, new_artifact_dir(spark, "compact_boosted_undersampled", key), test_rows)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance and rank of every slot of the undersampled boosted model."""
    model, path = undersampled_model(spark, tables_dir)
    ranked = ranked_importances(model)
    rows = [(name, value, rank) for rank, (name, value) in enumerate(ranked, start=1)]
    log.info("feature_importance: top 8 %s", rows[:8])
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def score_external_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score an outside table with the undersampled model after resolving its columns."""
    model, _ = undersampled_model(spark, tables_dir)
    source = table_path(tables_dir, "foreign_transactions")
    raw = load_dataset(spark, source)
    feats = foreign_compact_features(raw, key="TxnRef").withColumn("_pos", F.monotonically_increasing_id())
    t0 = time.time()
    scored = model.transform(feats).select(
        "TxnRef", *COMPACT_FEATURES, LABEL, fraud_probability("probability").alias("fraud_probability"),
        F.col("prediction").cast("int").alias("prediction"), "_pos")
    path = run_dir(spark, "external_scores")
    scored.write.parquet(path)
    seconds = time.time() - t0
    stored = spark.read.parquet(path)
    stats = stored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == 1).alias("flagged"),
                       F.count_distinct(LABEL).alias("labels")).first()
    log.info("score_external_dataset: scored=%d flagged=%d inference ms/row=%.4f",
             stats.rows, stats.flagged, 1000.0 * seconds / max(stats.rows, 1))
    if stats.labels > 1:
        report = _evaluation(stored)
        log.info("score_external_dataset: evaluation %s", report)
    first = stored.filter("prediction = 1").orderBy("_pos").limit(5).select("TxnRef", "fraud_probability").collect()
    log.info("score_external_dataset: first flagged %s", [tuple(r) for r in first])
    return stored.drop("_pos")


def _evaluation(scored: DataFrame) -> dict:
    labelled = scored.filter(F.col(LABEL).isNotNull())
    counts = rates(confusion_counts(labelled, {"boosted": "prediction"}, LABEL), digits=None).first().asDict()
    areas = curve_areas(labelled, {"boosted": "fraud_probability"}, LABEL).first().asDict()
    return {**counts, **areas}


__all__ = ["compact_preprocess_vectors", "train_compact_forest", "train_compact_boosted_events",
           "train_compact_boosted_undersampled", "feature_importance", "score_external_dataset",
           "events_boosted_model"]
