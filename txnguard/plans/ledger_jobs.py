"""Ledger jobs: balance features, discrepancy profile and model preparation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators import sampling
from txnguard.operators.ledger import balance_features, keep_modelled_types, type_code
from txnguard.schemas import LEDGER_TRANSFER
from txnguard.session import cut_lineage, run_dir
from txnguard.sources.tables import read_table

log = logging.getLogger("txnguard")

LEDGER_TABLE = "ledger_transfers"
# Columns standardised before modelling; step and the error columns stay raw.
LEDGER_SCALED = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
                 "balance_diff_orig", "balance_diff_dest"]
LEDGER_OUTPUT = ["split", "step", "type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
                 "newbalanceDest", "balance_diff_orig", "balance_diff_dest", "error_orig", "error_dest",
                 "classWeight", "isFraud"]


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEDGER_TABLE, schema=LEDGER_TRANSFER)


def ledger_balance_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row with balance changes, their errors against the amount and the type code."""
    df = balance_features(_ledger(spark, tables_dir))
    return df.withColumn("type_code", type_code(F.col("type")))


LEDGER_BALANCE_FEATURES_SQL = """
SELECT *, oldbalanceOrg - newbalanceOrig AS balance_diff_orig, newbalanceDest - oldbalanceDest AS balance_diff_dest,
  amount - (oldbalanceOrg - newbalanceOrig) AS error_orig, amount - (newbalanceDest - oldbalanceDest) AS error_dest,
  CASE type WHEN 'TRANSFER' THEN 1 WHEN 'CASH_OUT' THEN 2 END::INTEGER AS type_code
FROM ledger_transfers
"""


def ledger_error_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (type, label): balance discrepancies, emptied senders, source flags, mean amount."""
    df = balance_features(_ledger(spark, tables_dir))

    def nonzero(c):
        return F.col(c).isNotNull() & (F.col(c) != 0)

    return df.groupBy("type", "isFraud").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(nonzero("error_orig")).alias("orig_error_rows"),
        F.count_if(nonzero("error_dest")).alias("dest_error_rows"),
        F.count_if((F.col("oldbalanceOrg") > 0) & (F.col("newbalanceOrig") == 0)).alias("emptied_sender"),
        F.count_if(F.col("isFlaggedFraud") == 1).alias("source_flagged"),
        F.avg("amount").alias("avg_amount"))


LEDGER_ERROR_PROFILE_SQL = """
WITH e AS (SELECT *, amount - (oldbalanceOrg - newbalanceOrig) AS eo, amount - (newbalanceDest - oldbalanceDest) AS ed
           FROM ledger_transfers)
SELECT type, isFraud, count(*) AS rows, count(*) FILTER (WHERE eo IS NOT NULL AND eo <> 0) AS orig_error_rows,
  count(*) FILTER (WHERE ed IS NOT NULL AND ed <> 0) AS dest_error_rows,
  count(*) FILTER (WHERE oldbalanceOrg > 0 AND newbalanceOrig = 0) AS emptied_sender,
  count(*) FILTER (WHERE isFlaggedFraud = 1) AS source_flagged, avg(amount) AS avg_amount
FROM e GROUP BY type, isFraud
"""


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Centre each column and divide by its population deviation (1 when zero); nulls kept.

    The moments are one aggregate row, broadcast back onto the rows.
    """
    moments = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                     *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(moments))
    scaled = {}
    for c in cols:
        sd = F.col(f"_s_{c}")
        scaled[c] = (F.col(c) - F.col(f"_m_{c}")) / F.when((sd == 0) | sd.isNull(), 1.0).otherwise(sd)
    return joined.withColumns(scaled).drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def prepare_ledger(df: DataFrame, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Modelled types only, split, balance features, type code, standardised balances, weights.

    The split is drawn from the stored values: the last digits of standardised ones depend on
    the order of summing, and the draw would follow them.
    """
    split = sampling.stratified_split(keep_modelled_types(df), label="isFraud", seed=seed)
    feats = balance_features(split).withColumn("type", type_code(F.col("type")))
    scaled = standardize(feats, LEDGER_SCALED)
    return sampling.with_minority_weight(scaled, label="isFraud", out="classWeight").select(*LEDGER_OUTPUT)


def ledger_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare ledger transfers for modelling and write the train and test parts as Parquet.

    Logs the rows whose type maps to no code, rows and fraud rate per split, rows per
    weight and the means after scaling. classWeight is a fitting weight, never a feature.
    """
    raw = _ledger(spark, tables_dir)
    prepared = prepare_ledger(raw)
    out = run_dir(spark, "ledger_prepare")
    prepared.write.partitionBy("split").parquet(out)
    result = spark.read.parquet(out)
    unmapped = raw.filter(type_code(F.col("type")).isNull()).count()
    log.info("ledger_prepare: %d rows left out, as their type maps to no code", unmapped)
    for r in result.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg("isFraud").alias("fraud_rate")).collect():
        log.info("ledger_prepare: split %s rows=%d fraud_rate=%.6f", r.split, r.rows, r.fraud_rate or 0.0)
    for r in result.groupBy("classWeight").count().collect():
        log.info("ledger_prepare: weight %.6f rows=%d", r.classWeight, r["count"])
    means = result.agg(*[F.avg(c).alias(c) for c in LEDGER_SCALED]).first().asDict()
    log.info("ledger_prepare: means after scaling %s", means)
    return result.select(*LEDGER_OUTPUT)


def preparation_audit(prepared: DataFrame) -> DataFrame:
    """(section, item, rows, value) checks of a prepared ledger, from one pass.

    split: rows and fraud percentage per part (stratification keeps them equal);
    weight: rows per class weight; scaled_mean: the mean of each standardised column,
    which is about 0 over both parts together.
    """
    splits = prepared.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                           (100.0 * F.avg("isFraud")).alias("value"))
    weights = prepared.groupBy("classWeight").agg(F.count(F.lit(1)).alias("rows"))
    means = prepared.agg(F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(c) for c in LEDGER_SCALED])
    mean_rows = means.select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in LEDGER_SCALED])).alias("_m"))
    return (splits.select(F.lit("split").alias("section"), F.col("split").alias("item"), "rows", "value")
            .unionByName(weights.select(F.lit("weight").alias("section"),
                                        F.format_number("classWeight", 6).alias("item"), "rows",
                                        F.col("classWeight").alias("value")))
            .unionByName(mean_rows.select(F.lit("scaled_mean").alias("section"), "_m.item", "rows",
                                          "_m.value")))


def ledger_preparation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and fraud share per split, rows per class weight and means after scaling."""
    prepared = cut_lineage(prepare_ledger(_ledger(spark, tables_dir)))
    return preparation_audit(prepared)


_DUCK_SCALED = ", ".join(
    f"(k.{c} - (SELECT avg({c}) FROM kept)) / coalesce(nullif((SELECT stddev_pop({c}) FROM kept), 0), 1) AS {c}"
    for c in ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"])

LEDGER_PREPARATION_AUDIT_SQL = f"""
WITH kept AS (SELECT *, oldbalanceOrg - newbalanceOrig AS balance_diff_orig,
                        newbalanceDest - oldbalanceDest AS balance_diff_dest
              FROM ledger_transfers WHERE type IN ('TRANSFER', 'CASH_OUT')),
scaled AS (SELECT k.isFraud, {_DUCK_SCALED},
             (k.balance_diff_orig - (SELECT avg(balance_diff_orig) FROM kept))
               / coalesce(nullif((SELECT stddev_pop(balance_diff_orig) FROM kept), 0), 1) AS balance_diff_orig,
             (k.balance_diff_dest - (SELECT avg(balance_diff_dest) FROM kept))
               / coalesce(nullif((SELECT stddev_pop(balance_diff_dest) FROM kept), 0), 1) AS balance_diff_dest
           FROM kept k),
labels AS (SELECT isFraud, count(*) AS c, round(count(*) * 0.2) AS t FROM kept GROUP BY isFraud),
parts AS (SELECT 'test' AS item, sum(t) AS rows, sum(t * isFraud) AS fraud FROM labels
          UNION ALL SELECT 'train', sum(c - t), sum((c - t) * isFraud) FROM labels),
weights AS (SELECT CASE WHEN isFraud = 1 THEN (SELECT count(*) FROM kept) / (2.0 * greatest(
                      (SELECT count(*) FROM kept WHERE isFraud = 1), 1)) ELSE 1.0 END AS w FROM kept)
SELECT 'split' AS section, item, rows::BIGINT AS rows, 100.0 * fraud / rows AS value FROM parts
UNION ALL SELECT 'weight', format('{{:,.6f}}', w), count(*), w FROM weights GROUP BY w
UNION ALL SELECT 'scaled_mean', m.item, (SELECT count(*) FROM kept), m.value FROM (
  SELECT unnest(['amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest', 'newbalanceDest',
                 'balance_diff_orig', 'balance_diff_dest']) AS item,
         unnest([avg(amount), avg(oldbalanceOrg), avg(newbalanceOrig), avg(oldbalanceDest), avg(newbalanceDest),
                 avg(balance_diff_orig), avg(balance_diff_dest)]) AS value FROM scaled) m
"""
