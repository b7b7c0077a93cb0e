"""Running traffic counts over the producer log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnguard.operators.monitoring import sent_transactions, traffic_counts


def traffic_kpis(lines: DataFrame) -> DataFrame:
    """seen, fraud, legit and fraud rate over all producer lines so far (one global group)."""
    return traffic_counts(sent_transactions(lines))
