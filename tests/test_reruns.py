"""Jobs that run again, after more rows have landed or on the same store."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanbook.operators import reports, views
from loanbook.plans import refresh, servicing
from loanbook.session import build_session, run_folder
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook
from loanbook.sources.storage import TableStore


AGGREGATES = {"penalties": (refresh.PENALTY_ANALYSIS, views.penalty_analysis),
              "ledger_entries": (refresh.DAILY_BALANCE, views.daily_balance)}


@pytest.mark.parametrize("table", sorted(AGGREGATES))
def test_refreshes_equal_a_recompute_though_loans_change(spark, sf_small, monkeypatch, table):
    """Half of the loans land late, and the others had another type and customer before."""
    spec, view = AGGREGATES[table]
    monkeypatch.setattr(refresh, "MERGE_AFTER", 3)
    book = LoanBook.read(spark, sf_small)
    store = refresh.AggregateStore(spark, run_folder(spark, "test_refresh"), spec)
    changes = refresh.landed(book.table(table))
    early = book.loans.where("loan_id % 2 = 0").withColumn("loan_type", F.lit("Old ")).withColumn("customer_id", F.lit(1).cast("long"))
    middle = dt.date(2025, 7, 17)
    for rows, loans, through in ((changes.where(F.col("landing_day") <= middle), early, None), (changes, book.loans, dt.date.max)):
        stored = refresh.refresh(store, rows, loans, refresh.yearly_step_ends(rows, through))
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, view(book).collect()))


def test_rows_that_land_later_on_the_last_day_are_folded(spark):
    def fees(*hours: int):
        rows = [(h, 1, None, Decimal(h), "late", dt.date(2024, 3, 1), dt.datetime(2024, 3, 2, h)) for h in hours]
        rows.append((99, 1, None, Decimal(1), "late", dt.date(2024, 3, 1), dt.datetime(2024, 3, 1)))
        return refresh.landed(spark.createDataFrame(rows, S.PENALTIES))

    loans = spark.createDataFrame([(1, 1, "auto")], "loan_id long, customer_id long, loan_type string")
    store = refresh.AggregateStore(spark, run_folder(spark, "test_refresh"), refresh.PENALTY_ANALYSIS)
    first = refresh.refresh(store, fees(8), loans, refresh.yearly_step_ends(fees(8)))
    assert [r["cnt"] for r in first.collect()] == [1]
    both = fees(8, 15)
    last = refresh.refresh(store, both, loans, refresh.yearly_step_ends(both, dt.date(2024, 3, 2)))
    assert [(r["total_penalty"], r["cnt"]) for r in last.collect()] == [(24, 3)]


def test_a_rerun_without_rows_clears_the_run(spark):
    store = TableStore(spark, run_folder(spark, "test_rerun"))
    store.append("alerts", spark.range(3), "a/1")
    store.append("alerts", spark.range(2), "b")
    assert store.append("alerts", spark.range(0), "a/1").count() == 0
    assert store.read("alerts").count() == 2


def test_closing_then_appending_leaves_one_loan_table(spark, sf_small):
    book = LoanBook.read(spark, sf_small)
    store = TableStore(spark, run_folder(spark, "test_loans"))
    _, closed = servicing.close_paid_loans_run(book, store, "close")
    batch = book.loans.where("loan_id <= 5")
    servicing.append_loans(closed.loans, batch.drop("loan_id"), store, "append", ["start_date", "loan_amount"])
    now = servicing.current_book(book, store)
    assert now.loans.count() == book.loans.count() + batch.count()
    before, after = (reports.total_outstanding(b).first()[0] for b in (book, now))
    assert before != after


def test_session_keeps_the_number_of_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    build_session("local[4]")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
