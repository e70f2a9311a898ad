"""Reports as known on a past month end, against the plain reports on the rows that had landed by then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanbook.operators import known, reports
from loanbook.operators.timelines import status_timeline
from loanbook.sources.book import LoanBook

DAY = dt.date(2024, 10, 31)


@pytest.fixture(scope="module")
def book(spark, odd_dir) -> LoanBook:
    return LoanBook.read(spark, odd_dir)


def evening(book: LoanBook) -> LoanBook:
    """The rows of ``book`` that are dated up to that day and had landed, with the statuses of that evening."""
    def up_to(rows, *columns: str):
        for column in columns:
            rows = rows.where(F.to_date(column) <= F.lit(DAY))
        return rows

    latest, landed = None, set()
    for row in book.status_updates.orderBy("update_id", F.desc("updated_at")).collect():
        latest = row["updated_at"] if latest is None else max(latest, row["updated_at"])
        if latest.date() <= DAY:
            landed.add(row["update_id"])
    updates = up_to(book.status_updates, "updated_at").where(F.col("update_id").isin(landed))
    loans = up_to(book.loans, "start_date")
    status = status_timeline(book.replace(loans=loans, status_updates=updates)).where("valid_to is null")
    return book.replace(
        loans=loans.drop("status").join(status.select("loan_id", "status"), "loan_id"),
        repayments=up_to(book.repayments, "repayment_date", "recorded_at"),
        repayments_archive=up_to(book.repayments_archive, "repayment_date", "recorded_at"),
        ledger=up_to(book.ledger, "transaction_date", "recorded_at"))


def test_known_values_equal_the_reports_of_that_evening(book):
    found = {r["report"]: r["known_value"] for r in known.reports_as_known(book, DAY, DAY).collect()}
    then, as_of = evening(book), dt.datetime.combine(DAY, dt.time())
    assert found == {
        "overdue_ratio": pytest.approx(reports.overdue_ratio(then, as_of).first()[0]),
        "penalties_trailing": float(reports.penalties_trailing(then, as_of).first()[0]),
        "pct_loans_ever_late": float(reports.pct_loans_ever_late(then).first()[0])}


def test_rows_that_land_later_change_only_restated_values(book):
    later = dt.datetime(2025, 2, 1)
    late = book.replace(
        repayments=book.repayments.unionByName(book.repayments.withColumn("recorded_at", F.lit(later).cast("timestamp_ntz"))
                                               .withColumn("is_late", F.lit(True))),
        ledger=book.ledger.unionByName(book.ledger.withColumn("recorded_at", F.lit(later).cast("timestamp_ntz"))))
    before, after = ({r["report"]: r for r in known.reports_as_known(b, DAY, DAY).collect()} for b in (book, late))
    for report in ("penalties_trailing", "pct_loans_ever_late"):
        assert before[report]["known_value"] == after[report]["known_value"]
        assert before[report]["restated_value"] < after[report]["restated_value"]
