"""Physical plans: no Python evaluation, pruned scans, no window over all rows."""

from __future__ import annotations

import re

import pytest

from txnguard.plans import card_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(card_reports.rule_quality_by_category(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(set(s.split(",")) == {"category:string", "amt:double", "is_fraud:int"} for s in schemas)


def test_no_window_over_all_rows(spark, sf0001):
    text = card_reports.card_activity_summary(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in text
    split = plan_text(card_reports.stratified_split(spark, sf0001))
    assert "SinglePartition" not in split.split("BroadcastExchange")[0]
