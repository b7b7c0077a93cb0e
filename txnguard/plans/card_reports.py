"""Reports over the card transaction files: class mix, categories, hours, days, cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnguard.functions.categories import (
    CARD_CATEGORICAL_DEFAULTS, amount_bucket, group_category, is_night_hour, rule_flag,
)
from txnguard.functions.geo import geo_risk_score, haversine_km
from txnguard.functions.time import card_timestamp
from txnguard.operators import sampling
from txnguard.operators.card_features import CARD_NUMERIC_FEATURES, add_card_features
from txnguard.operators.metrics import confusion_counts, rates
from txnguard.sources.tables import read_table
from txnguard.schemas import CARD_TRANSACTION

TRAINING_FILE = "card_transactions"
HOLDOUT_FILE = "card_holdout"


def _cards(spark: SparkSession, tables_dir: str, name: str = TRAINING_FILE) -> DataFrame:
    return read_table(spark, tables_dir, name, schema=CARD_TRANSACTION)


# ---------------------------------------------------------------- class mix

def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, fraud and legit rows with shares and legit per fraud, as trainers report."""
    return sampling.class_balance(_cards(spark, tables_dir).select("is_fraud"))


CLASS_BALANCE_SQL = """
WITH c AS (SELECT count(*) AS total, count(*) FILTER (WHERE is_fraud = 1) AS fraud FROM card_transactions)
SELECT total, fraud, total - fraud AS legit,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * fraud / total END AS fraud_pct,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * (total - fraud) / total END AS legit_pct,
       CASE WHEN fraud = 0 THEN NULL ELSE (total - fraud) / fraud END AS legit_per_fraud
FROM c
"""


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced weight N/(2·class rows) per class, and each class's total weight."""
    return sampling.balanced_class_weights(_cards(spark, tables_dir).select("is_fraud"))


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT is_fraud, count(*) AS rows FROM card_transactions GROUP BY is_fraud),
w AS (SELECT is_fraud, rows, (SELECT sum(rows) FROM c) / (2.0 * greatest(rows, 1)) AS weight FROM c)
SELECT is_fraud, rows, weight, rows * weight AS total_weight FROM w
"""


def positive_class_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-training fraud weight n_legit/n_fraud, and its preset rounded and capped at 25."""
    return sampling.positive_class_weight(_cards(spark, tables_dir).select("is_fraud"))


POSITIVE_CLASS_WEIGHT_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE is_fraud = 0) AS n_legit,
                  count(*) FILTER (WHERE is_fraud = 1) AS n_fraud FROM card_transactions)
SELECT n_legit, n_fraud,
       CASE WHEN n_fraud = 0 THEN NULL ELSE n_legit / n_fraud END AS scale_pos_weight,
       CASE WHEN n_fraud = 0 THEN NULL ELSE least(round(n_legit / n_fraud, 2), 25.0) END AS capped_weight
FROM c
"""

# ---------------------------------------------------------------- splits and samples

SPLIT_COLUMNS = ["row_index", "trans_num", "is_fraud"]


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 80/20 train/test by a draw seeded with 42 on each row's content."""
    return sampling.random_split(_cards(spark, tables_dir).select(*SPLIT_COLUMNS))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly 20% (within one row) of each label's rows to test, seeded with 42."""
    return sampling.stratified_split(_cards(spark, tables_dir).select(*SPLIT_COLUMNS))


UNDERSAMPLE_COLUMNS = ["row_index", "trans_num", "amt", "is_fraud"]


def undersample_majority(spark: SparkSession, tables_dir: str, cap: int = 120000) -> DataFrame:
    """Every fraud row plus min(cap, legit rows) legit rows drawn over the whole table."""
    return sampling.undersample_majority(_cards(spark, tables_dir).select(*UNDERSAMPLE_COLUMNS), cap=cap)


SAMPLE_COLUMNS = ["row_index", "trans_date_trans_time", "amt", "category", "lat", "long",
                  "is_fraud", "trans_num"]


def sample_test_rows(spark: SparkSession, tables_dir: str, n: int = 50000) -> DataFrame:
    """A seeded sample of exactly min(n, rows) holdout rows without replacement."""
    return sampling.sample_rows(_cards(spark, tables_dir, HOLDOUT_FILE).select(*SAMPLE_COLUMNS), n=n)


def shuffle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The undersampled training rows with positions 1..n of a seeded permutation."""
    sample = undersample_majority(spark, tables_dir)
    return sampling.shuffle_rows(sample).select("position", *UNDERSAMPLE_COLUMNS)


# ---------------------------------------------------------------- encodings and features

def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency order of category, gender and state values (0 = most frequent).

    Equal counts are ordered by value; this is the order the card preprocessing's
    indexers assign. The ranking window runs over distinct values only.
    """
    df = _cards(spark, tables_dir).select(
        *[F.coalesce(F.col(c), F.lit(d)).alias(c) for c, d in CARD_CATEGORICAL_DEFAULTS.items()])
    parts = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CARD_CATEGORICAL_DEFAULTS]
    counts = (df.select(F.explode(F.array(*parts)).alias("_p")).select("_p.*")
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


CATEGORY_INDEX_SQL = """
WITH f AS (SELECT coalesce(category, 'misc_net') AS category, coalesce(gender, 'M') AS gender,
                  coalesce(state, 'XX') AS state FROM card_transactions),
u AS (SELECT 'category' AS "column", category AS value FROM f
      UNION ALL SELECT 'gender', gender FROM f UNION ALL SELECT 'state', state FROM f),
c AS (SELECT "column", value, count(*) AS rows FROM u GROUP BY "column", value)
SELECT "column", value, rows,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS "index"
FROM c
"""


def card_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 numeric card features and the defaulted categoricals of every row."""
    df = add_card_features(_cards(spark, tables_dir))
    return df.select("row_index", "trans_num", *CARD_NUMERIC_FEATURES, "category", "gender", "state", "is_fraud")


_DUCK_CARD_TIME = ("CASE WHEN regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
                   "THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END")
_DUCK_DOB = "CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dob, '%Y-%m-%d')::DATE END"
_DUCK_A = ("(pow(sin(radians(merch_lat - lat) / 2), 2)"
           " + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2))")
_DUCK_CAPPED_A = f"(CASE WHEN {_DUCK_A} > 1 THEN 1.0 ELSE {_DUCK_A} END)"
_DUCK_DIST = f"2 * 6371.0 * atan2(sqrt({_DUCK_CAPPED_A}), sqrt(1 - {_DUCK_CAPPED_A}))"

CARD_FEATURES_SQL = f"""
WITH b AS (SELECT *, {_DUCK_CARD_TIME} AS t, {_DUCK_DOB} AS d FROM card_transactions)
SELECT row_index, trans_num,
  amt::DOUBLE AS transaction_amount,
  CASE WHEN amt > -1 THEN ln(1 + amt) END AS log_transaction_amount,
  hour(t)::DOUBLE AS transaction_hour, day(t)::DOUBLE AS transaction_day, month(t)::DOUBLE AS transaction_month,
  (dayofweek(t) + 1)::DOUBLE AS transaction_day_of_week,
  CASE WHEN hour(t) >= 22 OR hour(t) <= 5 THEN 1.0 ELSE 0.0 END AS is_night_transaction,
  CASE WHEN dayofweek(t) IN (0, 6) THEN 1.0 ELSE 0.0 END AS is_weekend,
  lat AS cardholder_latitude, long AS cardholder_longitude,
  merch_lat AS merchant_latitude, merch_long AS merchant_longitude,
  {_DUCK_DIST} AS home_to_merchant_distance,
  coalesce(datediff('day', d, t::DATE) / 365.25, 35.0) AS customer_age,
  CASE WHEN city_pop > -1 THEN ln(1 + city_pop) END AS log_city_pop,
  coalesce(category, 'misc_net') AS category, coalesce(gender, 'M') AS gender, coalesce(state, 'XX') AS state,
  is_fraud
FROM b
"""

# ---------------------------------------------------------------- category and rule reports

_DUCK_GROUP = """CASE lower(trim(category, ' \t\n\r'))
  WHEN 'food_dining' THEN 'food' WHEN 'grocery_pos' THEN 'food' WHEN 'grocery_net' THEN 'food'
  WHEN 'travel' THEN 'travel' WHEN 'gas_transport' THEN 'travel'
  WHEN 'shopping_pos' THEN 'retail' WHEN 'shopping_net' THEN 'retail' WHEN 'misc_pos' THEN 'retail'
  WHEN 'misc_net' THEN 'retail' WHEN 'home' THEN 'retail' WHEN 'kids_pets' THEN 'retail'
  WHEN 'personal_care' THEN 'healthcare' WHEN 'health_fitness' THEN 'healthcare'
  WHEN 'entertainment' THEN 'entertainment' ELSE lower(trim(category, ' \t\n\r')) END"""


def category_mix_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, fraud rows, fraud rate and spend per grouped merchant category."""
    df = _cards(spark, tables_dir).select("category", "amt", "is_fraud")
    return (df.withColumn("group", group_category(F.col("category"))).groupBy("group").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"),
        F.sum("amt").alias("total_amt"))
        .select("group", "rows", "fraud_rows", (F.col("fraud_rows") / F.col("rows")).alias("fraud_rate"), "total_amt"))


CATEGORY_MIX_NORMALIZED_SQL = f"""
SELECT {_DUCK_GROUP} AS "group", count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate, sum(amt) AS total_amt
FROM card_transactions GROUP BY 1
"""


def rule_quality_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and rates of the amount-or-category rule per grouped category."""
    df = _cards(spark, tables_dir).select("category", "amt", "is_fraud")
    grouped = df.withColumn("group", group_category(F.col("category")))
    flagged = grouped.withColumn("rule", rule_flag(F.col("amt"), F.col("group")).cast("int"))
    counts = confusion_counts(flagged, {"rule": "rule"}, "is_fraud", group=["group"])
    return rates(counts).select("group", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1")


RULE_QUALITY_BY_CATEGORY_SQL = f"""
WITH g AS (SELECT {_DUCK_GROUP} AS "group", amt, is_fraud FROM card_transactions),
f AS (SELECT "group", is_fraud, (coalesce(amt > 3000, false) OR coalesce("group" IN ('electronics', 'travel'), false)) AS flagged FROM g),
c AS (SELECT "group",
        count(*) FILTER (WHERE flagged AND is_fraud = 1) AS tp, count(*) FILTER (WHERE flagged AND is_fraud = 0) AS fp,
        count(*) FILTER (WHERE NOT flagged AND is_fraud = 0) AS tn, count(*) FILTER (WHERE NOT flagged AND is_fraud = 1) AS fn
      FROM f GROUP BY "group"),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rc FROM c)
SELECT "group", tp, fp, tn, fn,
       round(CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END, 4) AS accuracy,
       round(p, 4) AS precision, round(rc, 4) AS recall,
       round(CASE WHEN p + rc = 0 THEN 0.0 ELSE 2 * p * rc / (p + rc) END, 4) AS f1
FROM r
"""

# ---------------------------------------------------------------- time, amount and distance profiles


def fraud_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, fraud rows, fraud rate, mean amount and night flag per hour of day."""
    df = _cards(spark, tables_dir).select("trans_date_trans_time", "amt", "is_fraud")
    hour = F.hour(card_timestamp(F.col("trans_date_trans_time"))).cast("int")
    return (df.withColumn("hour", hour).groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"),
        F.avg("amt").alias("avg_amt"))
        .select("hour", "rows", "fraud_rows", (F.col("fraud_rows") / F.col("rows")).alias("fraud_rate"),
                "avg_amt", F.coalesce(is_night_hour(F.col("hour")), F.lit(False)).alias("is_night")))


FRAUD_RATE_BY_HOUR_SQL = f"""
WITH h AS (SELECT hour({_DUCK_CARD_TIME})::INTEGER AS hour, amt, is_fraud FROM card_transactions)
SELECT hour, count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate, avg(amt) AS avg_amt,
       coalesce(hour >= 22 OR hour <= 5, false) AS is_night
FROM h GROUP BY hour
"""


def fraud_rate_by_amount_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and fraud rate per (amount bucket, geographic risk band) cell."""
    df = _cards(spark, tables_dir).select("amt", "lat", "is_fraud")
    cells = df.withColumns({"amount_bucket": amount_bucket(F.col("amt")),
                            "geo_risk_score": geo_risk_score(F.col("lat"))})
    return (cells.groupBy("amount_bucket", "geo_risk_score").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"))
        .withColumn("fraud_rate", F.col("fraud_rows") / F.col("rows")))


FRAUD_RATE_BY_AMOUNT_BAND_SQL = """
WITH c AS (SELECT CASE WHEN amt < 100 THEN 'Low' WHEN amt < 500 THEN 'Medium' WHEN amt < 2000 THEN 'High'
                       WHEN amt IS NOT NULL THEN 'Very High' END AS amount_bucket,
                  CASE WHEN abs(coalesce(lat, 0)) > 60 THEN 2.0 WHEN abs(coalesce(lat, 0)) > 40 THEN 1.0 ELSE 0.5 END AS geo_risk_score,
                  is_fraud FROM card_transactions)
SELECT amount_bucket, geo_risk_score, count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM c GROUP BY amount_bucket, geo_risk_score
"""


def distance_profile_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-to-merchant distance profile (count, mean, min, max, share over 100 km) per label."""
    df = _cards(spark, tables_dir).select("lat", "long", "merch_lat", "merch_long", "is_fraud")
    d = haversine_km(F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long"))
    return (df.withColumn("_d", d).groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("rows"), F.count("_d").alias("with_distance"),
        F.avg("_d").alias("avg_km"), F.min("_d").alias("min_km"), F.max("_d").alias("max_km"),
        F.count_if(F.col("_d") > 100).alias("_far"))
        .withColumn("share_over_100km", F.try_divide(F.col("_far").cast("double"), F.col("with_distance")))
        .drop("_far"))


DISTANCE_PROFILE_BY_LABEL_SQL = f"""
WITH d AS (SELECT is_fraud, {_DUCK_DIST} AS km FROM card_transactions)
SELECT is_fraud, count(*) AS rows, count(km) AS with_distance, avg(km) AS avg_km, min(km) AS min_km, max(km) AS max_km,
       CASE WHEN count(km) = 0 THEN NULL ELSE count(*) FILTER (WHERE km > 100) / count(km) END AS share_over_100km
FROM d GROUP BY is_fraud
"""


def daily_fraud_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows, fraud rows, fraud rate and spend."""
    df = _cards(spark, tables_dir).select("trans_date_trans_time", "amt", "is_fraud")
    day = F.to_date(card_timestamp(F.col("trans_date_trans_time")))
    return (df.withColumn("day", day).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"),
        F.sum("amt").alias("total_amt"))
        .select("day", "rows", "fraud_rows", (F.col("fraud_rows") / F.col("rows")).alias("fraud_rate"), "total_amt"))


DAILY_FRAUD_TREND_SQL = f"""
WITH d AS (SELECT ({_DUCK_CARD_TIME})::DATE AS day, amt, is_fraud FROM card_transactions)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate, sum(amt) AS total_amt
FROM d GROUP BY day
"""


def merchant_fraud_rate(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` merchants by fraud rows (then rows, then name), with volume and rate."""
    df = _cards(spark, tables_dir).select("merchant", "is_fraud")
    per = (df.groupBy("merchant").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"))
           .filter(F.col("fraud_rows") > 0))
    order = [F.col("fraud_rows").desc(), F.col("rows").desc(), F.col("merchant").asc()]
    best = per.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "merchant", "rows", "fraud_rows",
                       (F.col("fraud_rows") / F.col("rows")).alias("fraud_rate"))


MERCHANT_FRAUD_RATE_SQL = """
WITH m AS (SELECT merchant, count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows
           FROM card_transactions GROUP BY merchant HAVING count(*) FILTER (WHERE is_fraud = 1) > 0),
r AS (SELECT CAST(row_number() OVER (ORDER BY fraud_rows DESC, rows DESC, merchant ASC) AS INTEGER) AS rank, * FROM m)
SELECT rank, merchant, rows, fraud_rows, fraud_rows / rows AS fraud_rate FROM r WHERE rank <= 20
"""


def card_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: rows, fraud rows, spend, distinct merchants, first and last time.

    Counts, sums and extremes combine partially before the shuffle, so a card holding
    a large share of all rows costs no more than a small one; distinct merchants are
    counted over (card, merchant) pairs first.
    """
    df = _cards(spark, tables_dir).select("cc_num", "merchant", "amt", "is_fraud", "trans_date_trans_time")
    pairs = (df.withColumn("_t", card_timestamp(F.col("trans_date_trans_time")))
             .groupBy("cc_num", "merchant").agg(
                 F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("is_fraud") == 1).alias("_fraud"),
                 F.sum("amt").alias("_amt"), F.min("_t").alias("_first"), F.max("_t").alias("_last")))
    return pairs.groupBy("cc_num").agg(
        F.sum("_rows").alias("rows"), F.sum("_fraud").alias("fraud_rows"), F.sum("_amt").alias("total_amt"),
        F.count("merchant").alias("distinct_merchants"),
        F.min("_first").alias("first_time"), F.max("_last").alias("last_time"))


CARD_ACTIVITY_SUMMARY_SQL = f"""
WITH c AS (SELECT cc_num, merchant, amt, is_fraud, ({_DUCK_CARD_TIME}) AS t FROM card_transactions)
SELECT cc_num, count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows, sum(amt) AS total_amt,
       count(DISTINCT merchant) AS distinct_merchants, min(t) AS first_time, max(t) AS last_time
FROM c GROUP BY cc_num
"""
