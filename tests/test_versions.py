"""Changes between stored versions of the loans, on a few made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loanbook.plans.servicing import HISTORY, LOANS
from loanbook.plans.versions import loans_after, record_loan_changes
from loanbook.session import run_folder
from loanbook.sources import schemas as S
from loanbook.sources.storage import TableStore

DAY = dt.date(2024, 5, 1)


def loan(loan_id: int, loan_type: str | None = "auto", status: str | None = "active", rate: str = "7.50") -> tuple:
    return loan_id, 9, loan_type, Decimal("100.00"), Decimal(rate), DAY, DAY, status


def test_changes_turn_one_version_into_the_next(spark):
    old = [loan(1), loan(2), loan(3, "closed", None), loan(4), loan(5, status="Active "), loan(6, status=None), loan(7)]
    new = [loan(1), loan(3, None, "closed"), loan(4, rate="7.05"), loan(5, status="active"), loan(6, status="closed"),
           loan(7, status="closed"), loan(8, None, None)]
    store = TableStore(spark, run_folder(spark, "versions"))
    for version, rows in (("old", old), ("new", new)):
        store.write_snapshot(LOANS, spark.createDataFrame(rows, S.LOAN_ACCOUNTS), version)
    for _ in range(2):
        changes = record_loan_changes(store, "old", "new", "run")
    assert sorted(map(tuple, changes.collect()), key=str) == sorted([
        (2, "deleted", None, None, None, False), (8, "inserted", None, None, None, False),
        (3, "updated", "loan_type", "closed", None, False), (3, "updated", "status", None, "closed", False),
        (4, "updated", "interest_rate", "7.50", "7.05", False), (5, "updated", "status", "Active ", "active", False),
        (6, "updated", "status", None, "closed", False), (7, "updated", "status", "active", "closed", True)], key=str)
    assert sorted(map(tuple, loans_after(store, "old", "run").collect())) == sorted(new)
    history = store.read(HISTORY, S.STATUS_HISTORY).select("history_id", "loan_id", "old_status", "new_status")
    assert [tuple(r) for r in history.collect()] == [(1, 7, "active", "closed")]


def test_equal_versions_have_no_changes(spark):
    store = TableStore(spark, run_folder(spark, "versions"))
    for version in ("old", "new"):
        store.write_snapshot(LOANS, spark.createDataFrame([loan(1), loan(2, None)], S.LOAN_ACCOUNTS), version)
    assert record_loan_changes(store, "old", "new", "run").where(F.lit(True)).count() == 0
    assert loans_after(store, "old", "run").count() == 2
