"""Patterns of stolen and cloned cards in the card file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.functions.time import card_timestamp, wall_clock_seconds
from txnguard.operators.card_history import DAY, VELOCITY_FEATURES, add_velocity, fast_travel
from txnguard.schemas import CARD_TRANSACTION
from txnguard.sources.tables import read_table

EXPOSURE_DAYS = 30


def _timed_cards(spark: SparkSession, tables_dir: str, *columns: str | Column) -> DataFrame:
    """Columns of the card file with ``seconds``, null for a time that doesn't parse."""
    cards = read_table(spark, tables_dir, "card_transactions", schema=CARD_TRANSACTION)
    return cards.select(*columns, wall_clock_seconds(card_timestamp(F.col("trans_date_trans_time"))).alias("seconds"))


_TIMED_SQL = """t AS (SELECT *, CASE WHEN regexp_matches(trans_date_trans_time, '^\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d$')
    THEN epoch(TRY_CAST(trans_date_trans_time AS TIMESTAMP))::BIGINT END AS seconds FROM card_transactions)"""


def card_velocity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its card's transaction count and spend in the hour and the day before."""
    rows = _timed_cards(spark, tables_dir, "row_index", "trans_num", "cc_num", "amt")
    return add_velocity(rows).select("row_index", "trans_num", *VELOCITY_FEATURES)


CARD_VELOCITY_FEATURES_SQL = f"""
WITH {_TIMED_SQL}
SELECT row_index, trans_num,
       CASE WHEN seconds IS NOT NULL THEN count(*) OVER hour END AS txn_count_1h,
       CASE WHEN seconds IS NOT NULL THEN coalesce(sum(amt) OVER hour, 0) END AS spend_1h,
       CASE WHEN seconds IS NOT NULL THEN count(*) OVER day END AS txn_count_24h,
       CASE WHEN seconds IS NOT NULL THEN coalesce(sum(amt) OVER day, 0) END AS spend_24h
FROM t
WINDOW hour AS (PARTITION BY cc_num ORDER BY seconds RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING),
       day AS (PARTITION BY cc_num ORDER BY seconds RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
"""


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive purchases of one card that lie further apart than 1000 km/h allows."""
    rows = _timed_cards(spark, tables_dir, "row_index", "cc_num", F.col("merch_lat").alias("lat"), F.col("merch_long").alias("long"))
    finite = F.lit(True)
    for place in ("lat", "long"):
        finite = finite & (F.abs(place) < float("inf"))  # false for NaN, which is above infinity
    return fast_travel(rows.where(F.col("seconds").isNotNull() & finite))


IMPOSSIBLE_TRAVEL_SQL = f"""
WITH {_TIMED_SQL},
u AS (SELECT DISTINCT row_index, cc_num, seconds, merch_lat AS lat, merch_long AS long FROM t
      WHERE seconds IS NOT NULL AND isfinite(merch_lat) AND isfinite(merch_long)),
p AS (SELECT row_index, lag(row_index) OVER w AS previous_row_index, cc_num, seconds - lag(seconds) OVER w AS seconds,
             radians(lat) AS a, radians(lag(lat) OVER w) AS b, radians(long - lag(long) OVER w) AS turn
      FROM u WINDOW w AS (PARTITION BY cc_num ORDER BY seconds, row_index)),
d AS (SELECT *, 2 * 6371.0 * asin(sqrt(least(1, sin((a - b) / 2) ** 2 + cos(a) * cos(b) * sin(turn / 2) ** 2))) AS km FROM p)
SELECT row_index, previous_row_index, cc_num, km, seconds FROM d WHERE km > 1000.0 * seconds / 3600
"""


def common_purchase_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants where cards bought in the 30 days before their first fraud, with all their cards.

    A fraud without a merchant still dates the card's first fraud. Cards are counted over
    distinct (merchant, card) pairs, so a busy merchant or card costs no more than others.
    """
    rows = _timed_cards(spark, tables_dir, "cc_num", "merchant", "is_fraud").where("seconds is not null")
    first_fraud = rows.where("is_fraud = 1").groupBy("cc_num").agg(F.min("seconds").alias("first_fraud"))
    lead = F.col("first_fraud") - F.col("seconds")
    exposed = F.coalesce((lead > 0) & (lead <= EXPOSURE_DAYS * DAY), F.lit(False))
    pairs = (rows.where("is_fraud = 0 and merchant is not null").join(first_fraud, "cc_num", "left")
             .groupBy("merchant", "cc_num").agg(F.max(exposed).alias("exposed")))
    return (pairs.groupBy("merchant").agg(F.count_if("exposed").alias("exposed_cards"), F.count(F.lit(1)).alias("cards"))
            .where("exposed_cards > 0").withColumn("exposed_share", F.col("exposed_cards") / F.col("cards")))


COMMON_PURCHASE_POINTS_SQL = f"""
WITH {_TIMED_SQL},
f AS (SELECT cc_num, min(seconds) AS first_fraud FROM t WHERE is_fraud = 1 GROUP BY cc_num),
m AS (SELECT merchant, count(DISTINCT cc_num) FILTER (
             WHERE seconds < first_fraud AND seconds >= first_fraud - {EXPOSURE_DAYS} * 86400) AS exposed_cards,
             count(DISTINCT cc_num) AS cards
      FROM t LEFT JOIN f USING (cc_num) WHERE is_fraud = 0 AND seconds IS NOT NULL AND merchant IS NOT NULL GROUP BY merchant)
SELECT merchant, exposed_cards, cards, exposed_cards / cards AS exposed_share FROM m WHERE exposed_cards > 0
"""
