"""What a card did shortly before: spending velocity, and travel between purchases.

A busy card is never one task's work: its history is cut into days or hours, and each piece
gets what it needs of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnguard.functions.geo import haversine_km

HOUR, DAY = 3600, 86400
VELOCITY_FEATURES = ["txn_count_1h", "spend_1h", "txn_count_24h", "spend_24h"]


def add_velocity(rows: DataFrame, card: str = "cc_num", seconds: str = "seconds", amount: str = "amt") -> DataFrame:
    """Add count and total amount of the card's rows in the hour and the day before each row.

    ``seconds`` is the row's time as a whole number. Rows of the same second, the row itself
    included, are not history. All four features are null where the time is null; a null
    amount counts as a row without spend. Rows are first summed by card and second, so a task
    holds at most the seconds of two days of one card.
    """
    summed = (rows.where(F.col(seconds).isNotNull()).groupBy(card, seconds)
              .agg(F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_spend")))
    day = F.floor(F.col(seconds) / DAY)
    dealt = summed.withColumn("_day", F.explode(F.array(day, day + 1)))
    ordered = Window.partitionBy(card, "_day").orderBy(seconds)

    def before(length: int, name: str):
        history = ordered.rangeBetween(-length, -1)
        return (F.coalesce(F.sum("_n").over(history), F.lit(0)).alias(f"txn_count_{name}"),
                F.coalesce(F.sum("_spend").over(history), F.lit(0.0)).alias(f"spend_{name}"))

    features = (dealt.select(card, seconds, "_day", *before(HOUR, "1h"), *before(DAY, "24h"))
                .where(F.col("_day") == day).drop("_day"))
    return rows.join(features, [card, seconds], "left")


def fast_travel(rows: DataFrame, max_kmh: float = 1000.0) -> DataFrame:
    """Consecutive purchases of a card that are too far apart for the time between them.

    ``rows`` has ``row_index, cc_num, seconds, lat, long`` without nulls; rows with the same
    ``row_index`` are copies and count once. Purchases are ordered by time, then ``row_index``.
    Returns ``row_index, previous_row_index, cc_num, km, seconds``. Pairs within an hour of a
    card are found in that hour's rows; the first purchase of an hour is compared with the last
    one of the card's previous busy hour.
    """
    purchase = F.struct("seconds", "row_index", "lat", "long")
    hours = rows.distinct().select("cc_num", F.floor(F.col("seconds") / HOUR).alias("hour"), purchase.alias("now"))
    within = hours.withColumn("before", F.lag("now").over(Window.partitionBy("cc_num", "hour").orderBy("now")))
    ends = hours.groupBy("cc_num", "hour").agg(F.min("now").alias("now"), F.max("now").alias("last"))
    across = ends.withColumn("before", F.lag("last").over(Window.partitionBy("cc_num").orderBy("hour"))).drop("last")
    pairs = within.unionByName(across).where("before is not null").select(
        F.col("now.row_index").alias("row_index"), F.col("before.row_index").alias("previous_row_index"), "cc_num",
        haversine_km(F.col("before.lat"), F.col("before.long"), F.col("now.lat"), F.col("now.long")).alias("km"),
        (F.col("now.seconds") - F.col("before.seconds")).alias("seconds"))
    return pairs.where(F.col("km") > max_kmh * F.col("seconds") / HOUR)
