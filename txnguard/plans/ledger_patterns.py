"""Patterns of stolen money in the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnguard.plans.ledger_jobs import LEDGER_TABLE
from txnguard.schemas import LEDGER_TRANSFER
from txnguard.sources.tables import read_table

QUICK_STEPS = 24  # hours


def ledger_mule_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that cash out within a day of receiving a transfer, with both sides' totals.

    Rows are first summed by account and hour, so an account that receives a large share of all
    transfers has no more rows than the ledger has hours when its latest receipt is looked up.
    """
    ledger = read_table(spark, tables_dir, LEDGER_TABLE, schema=LEDGER_TRANSFER)
    received, paid_out = F.col("type") == "TRANSFER", F.col("type") == "CASH_OUT"
    account = F.when(received, F.col("nameDest")).when(paid_out, F.col("nameOrig")).alias("account")
    fraud = F.col("isFraud") == 1
    hours = (ledger.select(account, "step", "type", "amount", "isFraud").where("account is not null")
             .groupBy("account", "step").agg(
                 F.count_if(received).alias("received"), F.sum(F.when(received, F.col("amount"))).alias("received_amount"),
                 F.count_if(received & fraud).alias("received_fraud"),
                 F.count_if(paid_out).alias("paid_out"), F.sum(F.when(paid_out, F.col("amount"))).alias("paid_out_amount"),
                 F.count_if(paid_out & fraud).alias("paid_out_fraud")))
    so_far = Window.partitionBy("account").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last(F.when(F.col("received") > 0, F.col("step")), ignorenulls=True).over(so_far)
    quick = F.col("step") - F.col("latest") <= QUICK_STEPS
    return (hours.withColumn("latest", latest).groupBy("account").agg(
        F.sum("received").alias("transfers_in"), F.sum("received_amount").alias("amount_in"),
        F.sum(F.when(quick, F.col("paid_out")).otherwise(0)).alias("quick_cash_outs"),
        F.sum(F.when(quick, F.col("paid_out_amount"))).alias("quick_amount"),
        F.sum(F.col("received_fraud") + F.when(quick, F.col("paid_out_fraud")).otherwise(0)).alias("fraud_rows"))
        .where("quick_cash_outs > 0"))


LEDGER_MULE_ACCOUNTS_SQL = f"""
WITH i AS (SELECT nameDest AS account, step, amount, isFraud FROM ledger_transfers WHERE type = 'TRANSFER'),
o AS (SELECT nameOrig AS account, amount, isFraud FROM ledger_transfers c WHERE type = 'CASH_OUT'
      AND EXISTS (SELECT 1 FROM i WHERE i.account = c.nameOrig AND i.step BETWEEN c.step - {QUICK_STEPS} AND c.step)),
ins AS (SELECT account, count(*) AS n, sum(amount) AS total, count(*) FILTER (WHERE isFraud = 1) AS fraud FROM i GROUP BY account),
outs AS (SELECT account, count(*) AS n, sum(amount) AS total, count(*) FILTER (WHERE isFraud = 1) AS fraud FROM o GROUP BY account)
SELECT account, ins.n AS transfers_in, ins.total AS amount_in, outs.n AS quick_cash_outs, outs.total AS quick_amount,
       ins.fraud + outs.fraud AS fraud_rows
FROM ins JOIN outs USING (account)
"""
