"""Compact feature jobs: stored nested events and outside datasets found by alias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnguard.operators.compact_features import (
    COMPACT_FEATURES, event_compact_features, foreign_compact_features,
)
from txnguard.schemas import NESTED_EVENT
from txnguard.sources.tables import read_table

EVENTS_TABLE = "compact_events"
FOREIGN_TABLE = "foreign_transactions"


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored nested events with their declared schema."""
    return read_table(spark, tables_dir, EVENTS_TABLE, schema=NESTED_EVENT)


def compact_event_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight compact features and the label of every stored nested event."""
    df = event_compact_features(read_events(spark, tables_dir))
    return df.select("transaction_id", *COMPACT_FEATURES, "label")


COMPACT_EVENT_FEATURES_SQL = r"""
WITH p AS (SELECT *, regexp_extract("timestamp",
    '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$', 0) AS m,
    regexp_extract("timestamp",
    '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 0) AS dt FROM compact_events),
h AS (SELECT *, CASE WHEN m <> '' THEN hour(try_strptime(replace(dt, 'T', ' '), '%Y-%m-%d %H:%M:%S')) END AS hr FROM p),
f AS (SELECT transaction_id, coalesce(amount, 0.0) AS amount, coalesce(hr, 12)::INTEGER AS hour_of_day,
        coalesce(location.lat, 0.0) AS lat, coalesce(location.lon, 0.0) AS lon,
        coalesce(merchant_category, 'retail') AS merchant_category, is_fraud::INTEGER AS label FROM h)
SELECT transaction_id, amount, hour_of_day,
  CASE WHEN hour_of_day >= 22 OR hour_of_day <= 5 THEN 1 ELSE 0 END AS is_night_int,
  CASE WHEN abs(lat) > 60 THEN 2.0 WHEN abs(lat) > 40 THEN 1.0 ELSE 0.5 END AS geo_risk_score, lat, lon,
  merchant_category,
  CASE WHEN amount < 100 THEN 'Low' WHEN amount < 500 THEN 'Medium' WHEN amount < 2000 THEN 'High' ELSE 'Very High' END AS amount_bucket,
  label
FROM f
"""


def resolve_foreign_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the outside table's columns by alias and derive the eight compact features."""
    df = read_table(spark, tables_dir, FOREIGN_TABLE)
    return foreign_compact_features(df, key="TxnRef")


RESOLVE_FOREIGN_COLUMNS_SQL = r"""
WITH p AS (SELECT *, trim(regexp_replace("Transaction_Amount", '^\s+|\s+$', '', 'g')) AS a,
    regexp_extract("Timestamp",
    '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$', 0) AS m,
    regexp_extract("Timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 0) AS dt,
    trim(regexp_replace("Class", '^\s+|\s+$', '', 'g')) AS c FROM foreign_transactions),
f AS (SELECT "TxnRef",
    coalesce(CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(a AS DOUBLE) END, 0.0) AS amount,
    coalesce(CASE WHEN m <> '' THEN hour(try_strptime(replace(dt, 'T', ' '), '%Y-%m-%d %H:%M:%S')) END, 12)::INTEGER AS hour_of_day,
    coalesce("Latitude", 0.0) AS lat, coalesce("LONGITUDE", 0.0) AS lon,
    replace(replace(replace(replace(replace(replace(replace(lower("Merchant_Category"),
      'misc_pos', 'retail'), 'misc_net', 'retail'), 'shopping_pos', 'retail'), 'shopping_net', 'retail'),
      'gas_transport', 'travel'), 'grocery_pos', 'food'), 'grocery_net', 'food') AS merchant_category,
    coalesce(CASE WHEN regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(TRY_CAST(c AS DOUBLE)) END, 0)::INTEGER AS label
  FROM p)
SELECT "TxnRef", amount, hour_of_day, CASE WHEN hour_of_day >= 22 OR hour_of_day <= 5 THEN 1 ELSE 0 END AS is_night_int,
  CASE WHEN abs(lat) > 60 THEN 2.0 WHEN abs(lat) > 40 THEN 1.0 ELSE 0.5 END AS geo_risk_score, lat, lon, merchant_category,
  CASE WHEN amount < 100 THEN 'Low' WHEN amount < 500 THEN 'Medium' WHEN amount < 2000 THEN 'High' ELSE 'Very High' END AS amount_bucket,
  label
FROM f
"""
