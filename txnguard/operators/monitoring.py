"""Monitoring of the scoring stream: log parsing, agreement, flags and recent views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.functions.logs import (
    PRODUCER_CONTAINER, is_kept_line, sent_fields, split_capture_time, strip_line,
)
from txnguard.functions.time import utc_instant

MODELS = ["lr", "rf", "xgb"]
PREDICTIONS = {m: f"{m}_prediction" for m in MODELS}
SCORES = {m: f"{m}_score" for m in MODELS}

# Names of the vote counts 0..3.
AGREEMENT_LABELS = ["all_legit", "one_fraud", "two_fraud", "all_fraud"]


def parse_log_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse captured log lines; blank and daemon-error lines give no row.

    Adds log_time (capture instant, when the first token ends in Z), message, kind
    (transaction or log), label, tid and amount.
    """
    stripped = strip_line(F.col(line))
    kept = df.withColumn("_s", stripped).filter(is_kept_line(F.col("_s")))
    token, message = split_capture_time(F.col("_s"))
    staged = kept.withColumns({"_tok": token, "message": message})
    matched, label, tid, amount = sent_fields(F.col("message"))
    return staged.withColumns({
        "log_time": utc_instant(F.col("_tok")),
        "kind": F.when(matched, "transaction").otherwise("log"),
        "label": label, "tid": tid, "amount": amount,
    }).drop("_s", "_tok")


def sent_transactions(df: DataFrame) -> DataFrame:
    """Producer-container lines that announce a sent transaction."""
    parsed = parse_log_lines(df.filter(F.col("container") == PRODUCER_CONTAINER))
    return parsed.filter(F.col("kind") == "transaction")


def traffic_counts(sent: DataFrame) -> DataFrame:
    """seen, fraud, legit and fraud_rate (percent, 2 places, 0 when nothing was seen)."""
    agg = sent.agg(F.count(F.lit(1)).alias("seen"), F.count_if(F.col("label") == "FRAUD").alias("fraud"))
    return agg.select(
        "seen", "fraud", (F.col("seen") - F.col("fraud")).alias("legit"),
        F.round(F.coalesce(F.try_divide(100.0 * F.col("fraud"), F.col("seen")), F.lit(0.0)), 2).alias("fraud_rate"),
    )


def votes(df: DataFrame) -> "F.Column":
    """Number of models that predicted fraud."""
    return (F.col("lr_prediction") + F.col("rf_prediction") + F.col("xgb_prediction")).cast("int")


def agreement_label(v) -> "F.Column":
    """all_legit, one_fraud, two_fraud or all_fraud for 0-3 votes."""
    expr = None
    for n, name in enumerate(AGREEMENT_LABELS):
        expr = F.when(v == n, name) if expr is None else expr.when(v == n, name)
    return expr


def any_flagged(df: DataFrame | None = None) -> "F.Column":
    """True when at least one model predicted fraud."""
    return (F.col("lr_prediction") == 1) | (F.col("rf_prediction") == 1) | (F.col("xgb_prediction") == 1)


def newest_batches(df: DataFrame, n: int, batch: str = "batch_id") -> DataFrame:
    """Rows of the ``n`` largest batch ids (all rows when fewer batches).

    The distinct batch ids are aggregated first, and only the top ``n`` are broadcast
    into a semi join, so no row-level data is sorted.
    """
    top = df.select(batch).distinct().orderBy(F.col(batch).desc()).limit(n)
    return df.join(F.broadcast(top), batch, "left_semi")


def agreement_counts(df: DataFrame) -> DataFrame:
    """One row of vote-count tallies: unanimous fraud/legit, one, two, disagreement, rows."""
    v = votes(df)
    return df.agg(
        F.count_if(v == 3).alias("all_agree_fraud"),
        F.count_if(v == 0).alias("all_agree_legit"),
        F.count_if(v == 1).alias("one_model_fraud"),
        F.count_if(v == 2).alias("two_model_fraud"),
        F.count_if(v.isin(1, 2)).alias("disagreement"),
        F.count(F.lit(1)).alias("rows"),
    )


def batch_flags(df: DataFrame) -> DataFrame:
    """Per batch: rows, rows flagged by each model and by any model, batch time."""
    return df.groupBy("batch_id").agg(
        F.max("prediction_timestamp").alias("prediction_timestamp"),
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c) == 1).alias(f"{m}_flagged") for m, c in PREDICTIONS.items()],
        F.count_if(any_flagged()).alias("any_flagged"),
    )
