"""The eight compact features of the nested-event models, and the outside-data resolver.

amount, hour_of_day, is_night_int, geo_risk_score, lat, lon, merchant_category and
amount_bucket: all from the event's own fields, in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.functions.categories import (
    amount_bucket, group_category, is_night_hour, replace_category_substrings,
)
from txnguard.functions.geo import geo_risk_score
from txnguard.functions.numbers import as_double, as_truncated_long
from txnguard.functions.time import hour_or_default, iso_local_timestamp

COMPACT_NUMERIC_FEATURES = ["amount", "hour_of_day", "is_night_int", "geo_risk_score", "lat", "lon"]
COMPACT_CATEGORICAL_FEATURES = ["merchant_category", "amount_bucket"]
COMPACT_FEATURES = COMPACT_NUMERIC_FEATURES + COMPACT_CATEGORICAL_FEATURES

DEFAULT_HOUR = 12
DEFAULT_CATEGORY = "retail"


def compact_feature_columns(amount, timestamp_text, lat, lon, category) -> dict:
    """Expressions of the eight features from already-resolved source columns."""
    amount = F.coalesce(amount.cast("double"), F.lit(0.0))
    hour = hour_or_default(iso_local_timestamp(timestamp_text), DEFAULT_HOUR)
    lat = F.coalesce(lat.cast("double"), F.lit(0.0))
    lon = F.coalesce(lon.cast("double"), F.lit(0.0))
    return {
        "amount": amount,
        "hour_of_day": hour,
        "is_night_int": F.when(is_night_hour(hour), 1).otherwise(0),
        "geo_risk_score": geo_risk_score(lat),
        "lat": lat,
        "lon": lon,
        "merchant_category": F.coalesce(category, F.lit(DEFAULT_CATEGORY)),
        "amount_bucket": amount_bucket(amount),
    }


def event_compact_features(df: DataFrame) -> DataFrame:
    """Compact features of nested events (``location`` struct, ``is_fraud`` boolean).

    The category is taken as stored; the label is is_fraud as 1/0 with null kept.
    """
    cols = compact_feature_columns(F.col("amount"), F.col("timestamp"), F.col("location.lat"),
                                   F.col("location.lon"), F.col("merchant_category"))
    cols["label"] = F.col("is_fraud").cast("int")
    return df.withColumns(cols)


def card_compact_features(df: DataFrame) -> DataFrame:
    """Compact features from the six card columns amt, time, category, lat, long, is_fraud.

    Amount junk is 0, the category is trimmed, lower-cased and grouped, the label junk 0.
    """
    amt = as_double(F.col("amt"), _spark_type(df, "amt"), default=0.0)
    cols = compact_feature_columns(amt, F.col("trans_date_trans_time"), F.col("lat"), F.col("long"),
                                   group_category(F.col("category")))
    label_type = _spark_type(df, "is_fraud")
    cols["label"] = as_truncated_long(F.col("is_fraud"), label_type, default=0).try_cast("int")
    return df.withColumns(cols)


def _spark_type(df: DataFrame, name: str):
    return df.schema[name].dataType


# Column aliases of an outside dataset, first match wins, case ignored.
FOREIGN_ALIASES = {
    "amount": ["amt", "amount", "transaction_amount"],
    "time": ["trans_date_trans_time", "timestamp", "time", "date"],
    "lat": ["lat", "merch_lat", "latitude"],
    "lon": ["long", "lon", "merch_long", "longitude"],
    "category": ["category", "merchant_category"],
    "label": ["is_fraud", "isfraud", "class", "label", "fraud"],
}


def resolve_aliases(columns: list[str], aliases: dict = FOREIGN_ALIASES) -> dict:
    """Map each role to the first matching column name (aliases in order, case ignored)."""
    found = {}
    for role, names in aliases.items():
        found[role] = None
        for alias in names:
            match = [c for c in columns if c.lower() == alias]
            if match:
                found[role] = match[0]
                break
    return found


def foreign_compact_features(df: DataFrame, key: str | None = None) -> DataFrame:
    """Resolve an outside table's columns by alias and derive the eight compact features.

    A missing amount column is an error; a missing time gives hour 12, missing
    coordinates 0.0, a missing category ``retail`` and a missing label null. The category
    is lower-cased with the ordered substring replacements. The label is the number
    truncated to an integer, junk or null 0.
    """
    roles = resolve_aliases(df.columns)
    if roles["amount"] is None:
        raise ValueError(f"no amount column among {df.columns}")

    def col(role):
        return F.col(f"`{roles[role]}`")

    def typ(role):
        return df.schema[roles[role]].dataType

    amount = as_double(col("amount"), typ("amount"), default=0.0)
    time_text = col("time").cast("string") if roles["time"] else F.lit(None).cast("string")
    lat = as_double(col("lat"), typ("lat")) if roles["lat"] else F.lit(None).cast("double")
    lon = as_double(col("lon"), typ("lon")) if roles["lon"] else F.lit(None).cast("double")
    category = (replace_category_substrings(col("category").cast("string")) if roles["category"]
                else F.lit(DEFAULT_CATEGORY))
    cols = compact_feature_columns(amount, time_text, lat, lon, F.lit(None).cast("string"))
    cols["merchant_category"] = category
    cols["label"] = (F.coalesce(as_truncated_long(col("label"), typ("label"), default=0).try_cast("int"), F.lit(0))
                     if roles["label"] else F.lit(None).cast("int"))
    keep = [key] if key else []
    return df.select(*keep, *[v.alias(k) for k, v in cols.items()])
