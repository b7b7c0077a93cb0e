"""Reports over captured container logs: parsed lines, recent feed and send rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators.monitoring import parse_log_lines, sent_transactions
from txnguard.schemas import PRODUCER_LOG
from txnguard.sources.tables import read_table

LOG_TABLE = "producer_logs"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_TABLE, schema=PRODUCER_LOG)


def parse_producer_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept log line as capture time, kind, label, transaction id, amount and message."""
    parsed = parse_log_lines(_lines(spark, tables_dir))
    return parsed.select("log_id", "container", "log_time", "kind", "label", "tid", "amount", "message")


_DUCK_SENT = r"\[Producer\] Sent \[(FRAUD|legit)\] transaction ([A-Za-z0-9-]+) — \$([0-9.]+)"
_DUCK_STRIP = r"regexp_replace(line, '^\s+|\s+$', '', 'g')"

PARSE_PRODUCER_LOG_SQL = rf"""
WITH s AS (SELECT log_id, container, {_DUCK_STRIP} AS t FROM producer_logs),
k AS (SELECT * FROM s WHERE t <> '' AND NOT contains(t, 'No such container') AND NOT contains(t, 'Error response')),
p AS (SELECT *, regexp_extract(t, '^(\S+)', 1) AS tok FROM k),
m AS (SELECT *, CASE WHEN ends_with(tok, 'Z') THEN regexp_replace(t, '^\S+\s?', '') ELSE t END AS message,
             CASE WHEN ends_with(tok, 'Z') AND regexp_full_match(tok, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?Z')
                  THEN try_strptime(regexp_extract(tok, '^([0-9-]+T[0-9:]+(\.[0-9]{{1,6}})?)', 1) || 'Z',
                                    ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])::TIMESTAMP END AS log_time FROM p)
SELECT log_id, container, log_time,
  CASE WHEN regexp_matches(message, '{_DUCK_SENT}') THEN 'transaction' ELSE 'log' END AS kind,
  CASE WHEN regexp_matches(message, '{_DUCK_SENT}') THEN regexp_extract(message, '{_DUCK_SENT}', 1) END AS label,
  CASE WHEN regexp_matches(message, '{_DUCK_SENT}') THEN regexp_extract(message, '{_DUCK_SENT}', 2) END AS tid,
  CASE WHEN regexp_matches(message, '{_DUCK_SENT}') THEN TRY_CAST(regexp_extract(message, '{_DUCK_SENT}', 3) AS DOUBLE) END AS amount,
  message
FROM m
"""


def recent_feed(spark: SparkSession, tables_dir: str, top: int = 50) -> DataFrame:
    """The ``top`` most recent announced transactions (largest log_id), newest first."""
    sent = sent_transactions(_lines(spark, tables_dir))
    return sent.orderBy(F.col("log_id").desc()).limit(top).select("log_id", "label", "tid", "amount")


RECENT_FEED_SQL = rf"""
WITH s AS (SELECT log_id, {_DUCK_STRIP} AS t FROM producer_logs WHERE container = 'txn-producer'),
k AS (SELECT * FROM s WHERE t <> '' AND NOT contains(t, 'No such container') AND NOT contains(t, 'Error response')
        AND regexp_matches(t, '{_DUCK_SENT}'))
SELECT log_id, regexp_extract(t, '{_DUCK_SENT}', 1) AS label, regexp_extract(t, '{_DUCK_SENT}', 2) AS tid,
       TRY_CAST(regexp_extract(t, '{_DUCK_SENT}', 3) AS DOUBLE) AS amount
FROM k ORDER BY log_id DESC LIMIT 50
"""


def producer_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions sent, fraud share, time span and send rate per second."""
    sent = sent_transactions(_lines(spark, tables_dir))
    agg = sent.agg(F.count(F.lit(1)).alias("sent"), F.count_if(F.col("label") == "FRAUD").alias("fraud"),
                   F.min("log_time").alias("first_time"), F.max("log_time").alias("last_time"))
    span = (F.unix_micros(F.col("last_time")) - F.unix_micros(F.col("first_time"))) / 1e6
    return agg.select(
        "sent", "fraud",
        F.coalesce(F.try_divide(100.0 * F.col("fraud"), F.col("sent")), F.lit(0.0)).alias("fraud_pct"),
        "first_time", "last_time", span.alias("span_seconds"),
        F.when(span > 0, F.col("sent") / span).alias("events_per_second"))


PRODUCER_THROUGHPUT_SQL = f"""
WITH p AS ({PARSE_PRODUCER_LOG_SQL}),
s AS (SELECT * FROM p WHERE kind = 'transaction' AND container = 'txn-producer'),
a AS (SELECT count(*) AS sent, count(*) FILTER (WHERE label = 'FRAUD') AS fraud, min(log_time) AS first_time,
             max(log_time) AS last_time FROM s)
SELECT sent, fraud, CASE WHEN sent = 0 THEN 0.0 ELSE 100.0 * fraud / sent END AS fraud_pct, first_time, last_time,
       (epoch_us(last_time) - epoch_us(first_time)) / 1e6 AS span_seconds,
       CASE WHEN (epoch_us(last_time) - epoch_us(first_time)) > 0
            THEN sent / ((epoch_us(last_time) - epoch_us(first_time)) / 1e6) END AS events_per_second
FROM a
"""
