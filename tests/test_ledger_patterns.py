"""Ledger patterns on a small ledger and against reference SQL."""

from __future__ import annotations

import pytest

from duck import assert_same_rows
from txnguard.plans.ledger_patterns import LEDGER_MULE_ACCOUNTS_SQL, ledger_mule_accounts
from txnguard.schemas import LEDGER_TRANSFER


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_mule_accounts_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(ledger_mule_accounts(spark, folder), folder, LEDGER_MULE_ACCOUNTS_SQL)


def test_mule_accounts_within_a_day(spark, tmp_path):
    # Made-up transfers: M cashes out 24 and 25 hours after its last receipt, N before receiving.
    moves = [(1, "TRANSFER", 5.0, "A", "M", 1), (3, "TRANSFER", 7.0, "B", "M", 0), (27, "CASH_OUT", 4.0, "M", "X", 1),
             (27, "CASH_OUT", 4.0, "M", "X", 1), (28, "CASH_OUT", 9.0, "M", "X", 1), (2, "CASH_OUT", 1.0, "N", "X", 0),
             (3, "TRANSFER", 1.0, "A", "N", 0), (4, "cash_out ", 1.0, "N", "X", 0)]
    names = ("step", "type", "amount", "nameOrig", "nameDest", "isFraud")
    rows = [tuple(dict(zip(names, move)).get(field) for field in LEDGER_TRANSFER.fieldNames()) for move in moves]
    spark.createDataFrame(rows, LEDGER_TRANSFER).write.parquet(f"{tmp_path}/ledger_transfers.parquet")
    assert [tuple(r) for r in ledger_mule_accounts(spark, str(tmp_path)).collect()] == [("M", 2, 12.0, 2, 8.0, 3)]
