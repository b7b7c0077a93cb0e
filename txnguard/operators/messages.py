"""Card rows to topic messages (flat and nested JSON) and audit lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.functions.categories import group_category
from txnguard.functions.numbers import as_double, as_truncated_long, label_from_text
from txnguard.functions.text import text_or_empty
from txnguard.functions.time import utc_now_text

# The audit line of one sent message; the dash is U+2014.
AUDIT_TEMPLATE = "[Producer] Sent [%s] transaction %s — $%.2f"
NESTED_CURRENCY = "USD"
NESTED_COUNTRY = "US"


def _dbl(df: DataFrame, name: str) -> Column:
    return as_double(F.col(name), df.schema[name].dataType, default=0.0)


def _int(df: DataFrame, name: str) -> Column:
    return as_truncated_long(F.col(name), df.schema[name].dataType, default=0)


def flat_message_fields(df: DataFrame) -> dict:
    """The 21 message fields of each card row, cleaned as the producer sends them."""
    t = {c: text_or_empty(F.col(c)) for c in
         ["trans_num", "cc_num", "merchant", "first", "last", "dob", "city", "zip",
          "trans_date_trans_time", "category", "gender", "state"]}
    txn_id = F.when(t["trans_num"] != "", t["trans_num"]).otherwise(F.col("row_index").cast("string"))
    when = F.when(t["trans_date_trans_time"] != "", t["trans_date_trans_time"]).otherwise(utc_now_text())
    return {
        "transaction_id": txn_id,
        "cc_num": t["cc_num"], "trans_num": t["trans_num"], "trans_date_trans_time": when,
        "unix_time": _int(df, "unix_time"), "merchant": t["merchant"],
        "category": F.lower(t["category"]), "amt": _dbl(df, "amt"),
        "first": t["first"], "last": t["last"], "gender": F.upper(t["gender"]), "dob": t["dob"],
        "city": t["city"], "state": F.upper(t["state"]), "zip": t["zip"],
        "city_pop": _int(df, "city_pop"), "lat": _dbl(df, "lat"), "long": _dbl(df, "long"),
        "merch_lat": _dbl(df, "merch_lat"), "merch_long": _dbl(df, "merch_long"),
        "actual_is_fraud": label_from_text(F.col("is_fraud")),
    }


def to_flat_messages(df: DataFrame) -> DataFrame:
    """(transaction_id, value, audit_line) per card row; value is the JSON message."""
    fields = flat_message_fields(df)
    msg = F.struct(*[v.alias(k) for k, v in fields.items()])
    staged = df.select(msg.alias("_m"))
    label = F.when(F.col("_m.actual_is_fraud") == 1, "FRAUD").otherwise("legit")
    return staged.select(
        F.col("_m.transaction_id").alias("transaction_id"),
        F.to_json("_m").alias("value"),
        F.format_string(AUDIT_TEMPLATE, label, F.col("_m.transaction_id"), F.col("_m.amt")).alias("audit_line"),
    )


def to_nested_messages(df: DataFrame) -> DataFrame:
    """(transaction_id, value) per card row; value is the nested JSON event."""
    t = {c: text_or_empty(F.col(c)) for c in
         ["trans_num", "trans_date_trans_time", "cc_num", "first", "last", "merchant", "category", "city"]}
    when = F.when(t["trans_date_trans_time"] != "", F.replace(t["trans_date_trans_time"], F.lit(" "), F.lit("T")))
    when = when.otherwise(utc_now_text("yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    user = F.when(t["cc_num"] != "", F.concat(F.lit("user_"), t["cc_num"])).otherwise(
        F.concat(t["first"], F.lit("_"), t["last"]))
    event = F.struct(
        F.col("trans_num").alias("transaction_id"),
        when.alias("timestamp"),
        user.alias("user_id"),
        t["cc_num"].alias("card_number"),
        t["merchant"].alias("merchant"),
        group_category(t["category"]).alias("merchant_category"),
        F.round(_dbl(df, "amt"), 2).alias("amount"),
        F.lit(NESTED_CURRENCY).alias("currency"),
        F.struct(t["city"].alias("city"), F.lit(NESTED_COUNTRY).alias("country"),
                 _dbl(df, "lat").alias("lat"), _dbl(df, "long").alias("lon")).alias("location"),
        (label_from_text(F.col("is_fraud")) == 1).alias("is_fraud"),
    )
    return df.select(F.col("trans_num").alias("transaction_id"), F.to_json(event).alias("value"))
