"""Reports over the prediction log the ensemble scoring stream appends to.

Model columns sit side by side in the log (lr_, rf_, xgb_), so every report makes one
pass over the rows for all three models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnguard.operators.metrics import (
    THRESHOLD_GRID, best_thresholds, binned_curve_areas, confusion_counts, curve_areas,
    prediction_at, rates, score_drift, sweep_rates, threshold_grid_counts,
)
from txnguard.operators.monitoring import (
    MODELS, PREDICTIONS, SCORES, agreement_counts, agreement_label, any_flagged, batch_flags,
    newest_batches, votes,
)
from txnguard.schemas import PREDICTION_LOG
from txnguard.sources.tables import read_table, table_path, read_parquet_skipping_bad

LOG_TABLE = "prediction_log"
LABEL = "actual_is_fraud"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_TABLE, schema=PREDICTION_LOG)


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log(spark, tables_dir).filter(F.col(LABEL).isNotNull())


# ---------------------------------------------------------------- thresholds

def tune_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best F1 threshold on the 0.05..0.60 grid for the linear and boosted scores."""
    scores = {"lr": "lr_score", "xgb": "xgb_score"}
    counts = threshold_grid_counts(_labelled(spark, tables_dir), scores, LABEL)
    return best_thresholds(sweep_rates(counts))


_DUCK_GRID = "(VALUES " + ", ".join(f"({t})" for t in THRESHOLD_GRID) + ") AS g(threshold)"

_DUCK_SWEEP = f"""
WITH l AS (SELECT * FROM prediction_log WHERE actual_is_fraud IS NOT NULL),
s AS (SELECT 'lr' AS model, lr_score AS score, actual_is_fraud AS y FROM l
      UNION ALL SELECT 'rf', rf_score, actual_is_fraud FROM l
      UNION ALL SELECT 'xgb', xgb_score, actual_is_fraud FROM l),
c AS (SELECT model, threshold::DOUBLE AS threshold,
        count(*) FILTER (WHERE coalesce(NOT isnan(score), false) AND score >= threshold AND y = 1) AS tp,
        count(*) FILTER (WHERE coalesce(NOT isnan(score), false) AND score >= threshold AND y = 0) AS fp,
        count(*) FILTER (WHERE NOT (coalesce(NOT isnan(score), false) AND score >= threshold) AND y = 0) AS tn,
        count(*) FILTER (WHERE NOT (coalesce(NOT isnan(score), false) AND score >= threshold) AND y = 1) AS fn
      FROM s CROSS JOIN {_DUCK_GRID} GROUP BY model, threshold)
SELECT model, threshold, tp, fp, tn, fn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

THRESHOLD_SWEEP_CURVE_SQL = _DUCK_SWEEP

TUNE_THRESHOLD_SQL = f"""
WITH w AS ({_DUCK_SWEEP}),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold ASC) AS rn FROM w WHERE model IN ('lr', 'xgb'))
SELECT model, CASE WHEN f1 > 0 THEN threshold ELSE 0.5 END AS best_threshold,
       CASE WHEN f1 > 0 THEN f1 ELSE 0.0 END AS best_f1
FROM r WHERE rn = 1
"""


def threshold_sweep_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of each model at every grid threshold."""
    counts = threshold_grid_counts(_labelled(spark, tables_dir), SCORES, LABEL)
    return sweep_rates(counts)


def threshold_predictions(spark: SparkSession, tables_dir: str,
                          thresholds: dict[str, float] | None = None) -> DataFrame:
    """Predictions recomputed from logged scores at given thresholds, with correctness."""
    thresholds = thresholds or {"lr": 0.10, "rf": 0.5, "xgb": 0.60}
    df = _log(spark, tables_dir)
    cols = {}
    for m in MODELS:
        pred = prediction_at(F.col(SCORES[m]), float(thresholds[m]))
        cols[f"{m}_prediction"] = pred
    out = df.select("transaction_id", "batch_id", LABEL, *[v.alias(k) for k, v in cols.items()])
    correct = {f"{m}_correct": F.when(F.col(f"{m}_prediction") == F.col(LABEL), 1).otherwise(0) for m in MODELS}
    return out.withColumns(correct).drop(LABEL)


THRESHOLD_PREDICTIONS_SQL = """
WITH p AS (SELECT transaction_id, batch_id, actual_is_fraud,
    CASE WHEN coalesce(NOT isnan(lr_score), false) AND lr_score >= 0.10 THEN 1 ELSE 0 END AS lr_prediction,
    CASE WHEN coalesce(NOT isnan(rf_score), false) AND rf_score >= 0.5 THEN 1 ELSE 0 END AS rf_prediction,
    CASE WHEN coalesce(NOT isnan(xgb_score), false) AND xgb_score >= 0.60 THEN 1 ELSE 0 END AS xgb_prediction
  FROM prediction_log)
SELECT transaction_id, batch_id, lr_prediction, rf_prediction, xgb_prediction,
  CASE WHEN lr_prediction = actual_is_fraud THEN 1 ELSE 0 END AS lr_correct,
  CASE WHEN rf_prediction = actual_is_fraud THEN 1 ELSE 0 END AS rf_correct,
  CASE WHEN xgb_prediction = actual_is_fraud THEN 1 ELSE 0 END AS xgb_correct
FROM p
"""

# ---------------------------------------------------------------- metrics and areas

METRIC_COLUMNS = ["model", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1", "fpr", "fnr",
                  "detection_rate", "weighted_f1"]


def logged_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and rates (4 places) of each model's logged predictions."""
    counts = confusion_counts(_labelled(spark, tables_dir), PREDICTIONS, LABEL)
    return rates(counts).select(*METRIC_COLUMNS)


_DUCK_COUNTS = """
WITH l AS (SELECT * FROM prediction_log WHERE actual_is_fraud IS NOT NULL),
s AS (SELECT 'lr' AS model, lr_prediction AS p, actual_is_fraud AS y FROM l
      UNION ALL SELECT 'rf', rf_prediction, actual_is_fraud FROM l
      UNION ALL SELECT 'xgb', xgb_prediction, actual_is_fraud FROM l),
c AS (SELECT model, count(*) FILTER (WHERE p = 1 AND y = 1) AS tp, count(*) FILTER (WHERE p = 1 AND y = 0) AS fp,
             count(*) FILTER (WHERE p <> 1 AND y = 0) AS tn, count(*) FILTER (WHERE p <> 1 AND y = 1) AS fn
      FROM s GROUP BY model),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS pr,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rc,
                CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS npr,
                CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS nrc FROM c),
f AS (SELECT *, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1v,
                CASE WHEN npr + nrc = 0 THEN 0.0 ELSE 2 * npr * nrc / (npr + nrc) END AS nf1 FROM r)
SELECT model, tp, fp, tn, fn,
  round(CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END, 4) AS accuracy,
  round(pr, 4) AS precision, round(rc, 4) AS recall, round(f1v, 4) AS f1,
  round(CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END, 4) AS fpr,
  round(CASE WHEN fn + tp = 0 THEN 0.0 ELSE fn / (fn + tp) END, 4) AS fnr,
  round(rc, 4) AS detection_rate,
  round(CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (f1v * (tp + fn) + nf1 * (tn + fp)) / (tp + fp + tn + fn) END, 4) AS weighted_f1
FROM f
"""

LOGGED_MODEL_METRICS_SQL = _DUCK_COUNTS


def logged_model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area, trapezoid PR area and average precision of each model's scores."""
    return curve_areas(_labelled(spark, tables_dir), SCORES, LABEL)


_DUCK_AREAS = """
WITH l AS (SELECT * FROM prediction_log WHERE actual_is_fraud IS NOT NULL),
s AS (SELECT 'lr' AS model, lr_score AS score, actual_is_fraud AS y FROM l
      UNION ALL SELECT 'rf', rf_score, actual_is_fraud FROM l
      UNION ALL SELECT 'xgb', xgb_score, actual_is_fraud FROM l),
f AS (SELECT * FROM s WHERE score IS NOT NULL AND isfinite(score)),
pts AS (SELECT model, score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM f GROUP BY model, score),
cum AS (SELECT model, score, pos, neg,
          sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
          sum(neg) OVER (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
        FROM pts),
tot AS (SELECT model, sum(pos) AS P, sum(neg) AS N FROM pts GROUP BY model),
c AS (SELECT cum.*, tot.P, tot.N, tp - pos AS tp0, fp - neg AS fp0 FROM cum JOIN tot USING (model)),
parts AS (SELECT model, P, N,
    (fp - fp0) / N * (tp + tp0) / (2.0 * P) AS roc,
    (tp / P - tp0 / P) * (tp / (tp + fp) + CASE WHEN tp0 + fp0 > 0 THEN tp0 / (tp0 + fp0) ELSE tp / (tp + fp) END) / 2.0 AS pr,
    (tp / P - tp0 / P) * tp / (tp + fp) AS ap
  FROM c),
m AS (SELECT * FROM (VALUES ('lr'), ('rf'), ('xgb')) AS v(model)),
a AS (SELECT model, max(P) AS P, max(N) AS N,
        CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(roc) ELSE 0.0 END AS roc_auc,
        CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pr) ELSE 0.0 END AS pr_auc,
        CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(ap) ELSE 0.0 END AS average_precision
      FROM parts GROUP BY model)
SELECT m.model, coalesce(P, 0)::BIGINT AS positives, coalesce(N, 0)::BIGINT AS negatives,
       coalesce(roc_auc, 0.0) AS roc_auc, coalesce(pr_auc, 0.0) AS pr_auc, coalesce(average_precision, 0.0) AS average_precision
FROM m LEFT JOIN a USING (model)
"""

LOGGED_MODEL_AUC_SQL = _DUCK_AREAS


def binned_roc_auc(spark: SparkSession, tables_dir: str, bins: int = 1000) -> DataFrame:
    """ROC and PR areas from at most ``bins`` equal-count score bins per model."""
    return binned_curve_areas(_labelled(spark, tables_dir), SCORES, LABEL, bins=bins)


def model_metrics_legacy_view(spark: SparkSession, tables_dir: str, model: str = "xgb") -> DataFrame:
    """One model's metrics under the older dashboard names; unknown names give no row."""
    metrics = logged_model_metrics(spark, tables_dir).filter(F.col("model") == model)
    areas = logged_model_auc(spark, tables_dir).filter(F.col("model") == model)
    return metrics.join(areas, "model").select(
        "model",
        F.round(F.col("recall") * 100.0, 2).alias("catch_rate"),
        F.col("fpr").alias("false_alarm_rate"),
        "precision", "f1", "accuracy",
        F.round("roc_auc", 4).alias("roc_auc"),
        F.round("average_precision", 4).alias("average_precision"),
    )


MODEL_METRICS_LEGACY_VIEW_SQL = f"""
WITH mm AS ({_DUCK_COUNTS}), aa AS ({_DUCK_AREAS})
SELECT mm.model, round(recall * 100.0, 2) AS catch_rate, fpr AS false_alarm_rate, precision, f1, accuracy,
       round(roc_auc, 4) AS roc_auc, round(average_precision, 4) AS average_precision
FROM mm JOIN aa USING (model) WHERE mm.model = 'xgb'
"""


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the models on recall, precision, F1 and PR area; ties share a rank."""
    metrics = logged_model_metrics(spark, tables_dir).select("model", "recall", "precision", "f1")
    areas = logged_model_auc(spark, tables_dir).select("model", "pr_auc")
    wide = metrics.join(areas, "model")
    long = wide.select("model", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ["recall", "precision", "f1", "pr_auc"]])).alias("_v")).select("_v.metric", "model", "_v.value")
    w = Window.partitionBy("metric").orderBy(F.col("value").desc())
    ranked = long.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.withColumn("best", F.col("rank") == 1)


MODEL_LEADERBOARD_SQL = f"""
WITH mm AS ({_DUCK_COUNTS}), aa AS ({_DUCK_AREAS}),
w AS (SELECT mm.model, recall, precision, f1, pr_auc FROM mm JOIN aa USING (model)),
l AS (SELECT 'recall' AS metric, model, recall::DOUBLE AS value FROM w
      UNION ALL SELECT 'precision', model, precision FROM w
      UNION ALL SELECT 'f1', model, f1 FROM w
      UNION ALL SELECT 'pr_auc', model, pr_auc FROM w)
SELECT metric, model, value, CAST(rank() OVER (PARTITION BY metric ORDER BY value DESC) AS INTEGER) AS rank,
       rank() OVER (PARTITION BY metric ORDER BY value DESC) = 1 AS best
FROM l
"""


def model_metrics_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (trimmed lower-case category, model): confusion counts, precision and recall."""
    df = _labelled(spark, tables_dir).withColumn(
        "category", F.lower(F.regexp_replace("category", r"(?U)^\s+|\s+$", "")))
    counts = confusion_counts(df, PREDICTIONS, LABEL, group=["category"])
    return rates(counts).select("category", "model", "tp", "fp", "tn", "fn", "precision", "recall")


MODEL_METRICS_BY_CATEGORY_SQL = """
WITH l AS (SELECT *, lower(trim(category, ' \t\n\r')) AS cat FROM prediction_log WHERE actual_is_fraud IS NOT NULL),
s AS (SELECT cat, 'lr' AS model, lr_prediction AS p, actual_is_fraud AS y FROM l
      UNION ALL SELECT cat, 'rf', rf_prediction, actual_is_fraud FROM l
      UNION ALL SELECT cat, 'xgb', xgb_prediction, actual_is_fraud FROM l),
c AS (SELECT cat AS category, model, count(*) FILTER (WHERE p = 1 AND y = 1) AS tp, count(*) FILTER (WHERE p = 1 AND y = 0) AS fp,
             count(*) FILTER (WHERE p <> 1 AND y = 0) AS tn, count(*) FILTER (WHERE p <> 1 AND y = 1) AS fn
      FROM s GROUP BY cat, model)
SELECT category, model, tp, fp, tn, fn,
  round(CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END, 4) AS precision,
  round(CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END, 4) AS recall
FROM c
"""

# ---------------------------------------------------------------- flags and agreement


def flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model (and ``any``): rows scored, flagged, flagged share, labelled rows."""
    df = _log(spark, tables_dir)
    flags = {**{m: F.col(c) == 1 for m, c in PREDICTIONS.items()}, "any": any_flagged()}
    agg = df.agg(F.count(F.lit(1)).alias("scored"),
                 F.count(LABEL).alias("labelled"),
                 F.count_if(F.col(LABEL) == 1).alias("labelled_fraud"),
                 *[F.count_if(v).alias(f"_f_{m}") for m, v in flags.items()])
    long = agg.select("scored", "labelled", "labelled_fraud", F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(f"_f_{m}").alias("flagged")) for m in flags])).alias("_v"))
    return long.select(
        "_v.model", "scored", "_v.flagged",
        F.coalesce(F.try_divide(100.0 * F.col("_v.flagged"), F.col("scored")), F.lit(0.0)).alias("flagged_pct"),
        "labelled", "labelled_fraud")


FLAG_SUMMARY_SQL = """
WITH s AS (SELECT 'lr' AS model, lr_prediction = 1 AS f, actual_is_fraud AS y FROM prediction_log
           UNION ALL SELECT 'rf', rf_prediction = 1, actual_is_fraud FROM prediction_log
           UNION ALL SELECT 'xgb', xgb_prediction = 1, actual_is_fraud FROM prediction_log
           UNION ALL SELECT 'any', lr_prediction = 1 OR rf_prediction = 1 OR xgb_prediction = 1, actual_is_fraud FROM prediction_log)
SELECT model, count(*) AS scored, count(*) FILTER (WHERE f) AS flagged,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE f) / count(*) END AS flagged_pct,
       count(y) AS labelled, count(*) FILTER (WHERE y = 1) AS labelled_fraud
FROM s GROUP BY model
"""


def model_agreement_counts(spark: SparkSession, tables_dir: str, batches: int = 5) -> DataFrame:
    """Agreement tallies of the three models over the newest ``batches`` batches."""
    return agreement_counts(newest_batches(_log(spark, tables_dir), batches))


_DUCK_TOP5 = "(SELECT DISTINCT batch_id FROM prediction_log ORDER BY batch_id DESC LIMIT 5)"

MODEL_AGREEMENT_COUNTS_SQL = f"""
WITH r AS (SELECT lr_prediction + rf_prediction + xgb_prediction AS v FROM prediction_log WHERE batch_id IN {_DUCK_TOP5})
SELECT count(*) FILTER (WHERE v = 3) AS all_agree_fraud, count(*) FILTER (WHERE v = 0) AS all_agree_legit,
       count(*) FILTER (WHERE v = 1) AS one_model_fraud, count(*) FILTER (WHERE v = 2) AS two_model_fraud,
       count(*) FILTER (WHERE v IN (1, 2)) AS disagreement, count(*) AS rows
FROM r
"""


def agreement_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and agreement label of every logged prediction."""
    df = _log(spark, tables_dir)
    return df.select("transaction_id", "batch_id", votes(df).alias("votes")).withColumn(
        "agreement", agreement_label(F.col("votes")))


AGREEMENT_LABELS_SQL = """
SELECT transaction_id, batch_id, (lr_prediction + rf_prediction + xgb_prediction)::INTEGER AS votes,
  CASE lr_prediction + rf_prediction + xgb_prediction WHEN 0 THEN 'all_legit' WHEN 1 THEN 'one_fraud'
       WHEN 2 THEN 'two_fraud' WHEN 3 THEN 'all_fraud' END AS agreement
FROM prediction_log
"""


def batch_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows and rows flagged by each model and by any model."""
    return batch_flags(_log(spark, tables_dir)).select(
        "batch_id", "prediction_timestamp", "rows", "lr_flagged", "rf_flagged", "xgb_flagged", "any_flagged")


BATCH_FLAG_SUMMARY_SQL = """
SELECT batch_id, max(prediction_timestamp) AS prediction_timestamp, count(*) AS rows,
  count(*) FILTER (WHERE lr_prediction = 1) AS lr_flagged, count(*) FILTER (WHERE rf_prediction = 1) AS rf_flagged,
  count(*) FILTER (WHERE xgb_prediction = 1) AS xgb_flagged,
  count(*) FILTER (WHERE lr_prediction = 1 OR rf_prediction = 1 OR xgb_prediction = 1) AS any_flagged
FROM prediction_log GROUP BY batch_id
"""

# ---------------------------------------------------------------- recent views


def live_predictions(spark: SparkSession, tables_dir: str, batches: int = 5, top: int = 100) -> DataFrame:
    """The newest ``top`` predictions of the newest ``batches`` batches, with the total behind them."""
    cand = newest_batches(_log(spark, tables_dir), batches)
    total = cand.agg(F.count(F.lit(1)).alias("total"))
    head = cand.orderBy(F.col("batch_id").desc(), F.col("transaction_id").desc()).limit(top)
    out = head.select(
        "transaction_id", "batch_id", "trans_date_trans_time", "amt", "category", LABEL,
        *[F.round(F.col(c), 4).alias(c) for c in SCORES.values()],
        *PREDICTIONS.values(), agreement_label(votes(head)).alias("agreement"))
    return out.crossJoin(F.broadcast(total))


def fraud_caught(spark: SparkSession, tables_dir: str, batches: int = 10, top: int = 50) -> DataFrame:
    """The newest ``top`` rows any model flagged in the newest ``batches`` batches, labels ignored."""
    cand = newest_batches(_log(spark, tables_dir), batches).filter(any_flagged())
    total = cand.agg(F.count(F.lit(1)).alias("total"))
    head = cand.orderBy(F.col("batch_id").desc(), F.col("transaction_id").desc()).limit(top)
    out = head.select("transaction_id", "batch_id", "amt", "category", LABEL, *SCORES.values(),
                      *PREDICTIONS.values())
    return out.crossJoin(F.broadcast(total))


def recent_prediction_batches(spark: SparkSession, tables_dir: str, batches: int = 5) -> DataFrame:
    """All rows of the newest ``batches`` batches; unreadable files are skipped."""
    df = read_parquet_skipping_bad(spark, [table_path(tables_dir, LOG_TABLE)], PREDICTION_LOG)
    return newest_batches(df, batches).select(*PREDICTION_LOG.fieldNames())


RECENT_PREDICTION_BATCHES_SQL = f"SELECT * FROM prediction_log WHERE batch_id IN {_DUCK_TOP5}"


LIVE_PREDICTIONS_SQL = f"""
WITH c AS (SELECT * FROM prediction_log WHERE batch_id IN {_DUCK_TOP5}),
h AS (SELECT * FROM c ORDER BY batch_id DESC, transaction_id DESC LIMIT 100)
SELECT transaction_id, batch_id, trans_date_trans_time, amt, category, actual_is_fraud,
  round(lr_score, 4) AS lr_score, round(rf_score, 4) AS rf_score, round(xgb_score, 4) AS xgb_score,
  lr_prediction, rf_prediction, xgb_prediction,
  CASE lr_prediction + rf_prediction + xgb_prediction WHEN 0 THEN 'all_legit' WHEN 1 THEN 'one_fraud'
       WHEN 2 THEN 'two_fraud' WHEN 3 THEN 'all_fraud' END AS agreement,
  (SELECT count(*) FROM c) AS total
FROM h
"""

FRAUD_CAUGHT_SQL = """
WITH c AS (SELECT * FROM prediction_log
           WHERE batch_id IN (SELECT DISTINCT batch_id FROM prediction_log ORDER BY batch_id DESC LIMIT 10)
             AND (lr_prediction = 1 OR rf_prediction = 1 OR xgb_prediction = 1)),
h AS (SELECT * FROM c ORDER BY batch_id DESC, transaction_id DESC LIMIT 50)
SELECT transaction_id, batch_id, amt, category, actual_is_fraud, lr_score, rf_score, xgb_score,
  lr_prediction, rf_prediction, xgb_prediction, (SELECT count(*) FROM c) AS total
FROM h
"""


def model_score_drift(spark: SparkSession, tables_dir: str, batches: int = 5, bins: int = 10) -> DataFrame:
    """Score drift of each model: the newest ``batches`` batches against all earlier ones.

    A population stability index over the earlier batches' score deciles; labels are not
    needed, so drift shows before outcomes arrive.
    """
    df = _log(spark, tables_dir)
    top = df.select("batch_id").distinct().orderBy(F.col("batch_id").desc()).limit(batches)
    marked = df.join(F.broadcast(top.withColumn("_recent", F.lit(True))), "batch_id", "left") \
        .withColumn("_recent", F.coalesce(F.col("_recent"), F.lit(False)))
    return score_drift(marked, SCORES, "_recent", bins=bins)
