"""Alert streams over nested events: the amount-or-category rule and the compact model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.functions.categories import amount_bucket, is_night_hour, rule_flag
from txnguard.functions.geo import geo_risk_score
from txnguard.functions.time import hour_or_default, iso_local_timestamp
from txnguard.operators.compact_features import COMPACT_FEATURES, compact_feature_columns
from txnguard.operators.training import fraud_probability
from txnguard.plans.topic_jobs import decode_nested

RULE_ALERT_COLUMNS = [
    "transaction_id", "timestamp", "user_id", "card_number", "merchant", "merchant_category", "amount",
    "currency", "city", "country", "lat", "lon", "is_fraud", "event_time", "hour_of_day",
    "is_night_transaction", "amount_bucket", "geo_risk_score", "flagged_fraud",
]
MODEL_ALERT_COLUMNS = [
    "transaction_id", "timestamp", "merchant", "card_number", *COMPACT_FEATURES, "fraud_probability",
    "flagged_fraud", "scored_by",
]
SCORED_BY = "compact_boosted"
# Log line of one scored event: scorer, status, id, amount (2 places), category, probability (4 places).
SCORED_LINE_TEMPLATE = "[%s] %s %s — $%.2f [%s] Prob: %.4f"


def enrich_events(events: DataFrame) -> DataFrame:
    """Nested events with location flattened and the rule's time, bucket and risk fields."""
    event_time = iso_local_timestamp(F.col("timestamp"))
    flat = events.select(
        "transaction_id", "timestamp", "user_id", "card_number", "merchant", "merchant_category", "amount",
        "currency", F.col("location.city").alias("city"), F.col("location.country").alias("country"),
        F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon"), "is_fraud",
        event_time.alias("event_time"))
    hour = hour_or_default(F.col("event_time"))
    return flat.withColumns({
        "hour_of_day": hour,
        "is_night_transaction": is_night_hour(hour),
        "amount_bucket": amount_bucket(F.coalesce(F.col("amount"), F.lit(0.0))),
        "geo_risk_score": geo_risk_score(F.col("lat")),
        "flagged_fraud": rule_flag(F.col("amount"), F.col("merchant_category")),
    })


def rule_alerts(records: DataFrame) -> DataFrame:
    """Topic records to the events the amount-or-category rule flags (batch or stream)."""
    enriched = enrich_events(decode_nested(records))
    return enriched.filter("flagged_fraud").select(*RULE_ALERT_COLUMNS)


def model_alerts(records: DataFrame, model: PipelineModel, scored_by: str = SCORED_BY) -> DataFrame:
    """Topic records to the events the compact model flags, with features and probability.

    Undecodable messages give all-null fields and are scored on the feature defaults.
    """
    events = decode_nested(records)
    feats = events.select("transaction_id", "timestamp", "merchant", "card_number", *[
        v.alias(k) for k, v in compact_feature_columns(
            F.col("amount"), F.col("timestamp"), F.col("location.lat"), F.col("location.lon"),
            F.col("merchant_category")).items()])
    scored = model.transform(feats)
    return (scored.filter(F.col("prediction") == 1.0)
            .withColumn("fraud_probability", fraud_probability("probability"))
            .withColumn("flagged_fraud", F.lit(True))
            .withColumn("scored_by", F.lit(scored_by))
            .select(*MODEL_ALERT_COLUMNS))


def scored_log_lines(scored: DataFrame, scorer: str = SCORED_BY) -> DataFrame:
    """One log line per scored event, ``[FRAUD]`` or ``[LEGIT]`` by its flag."""
    status = F.when(F.col("flagged_fraud"), "[FRAUD]").otherwise("[LEGIT]")
    return scored.select(F.format_string(
        SCORED_LINE_TEMPLATE, F.lit(scorer), status, F.col("transaction_id"), F.col("amount"),
        F.col("merchant_category"), F.col("fraud_probability")).alias("line"))
