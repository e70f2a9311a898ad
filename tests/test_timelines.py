"""Histories of the book and loading jobs: equal to reference SQL, and to values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanbook.operators import persons, timelines
from loanbook.plans import loading, lookups, profiles, servicing
from loanbook.plans import timelines as P
from loanbook.session import run_folder
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook
from loanbook.sources.storage import TableStore
from tests.sqlcheck import  rows_of

JOBS = {
    "daily_balance_running": P.daily_balance_running,
    "loan_status_timeline": P.loan_status_timeline,
    "instalment_arrears": P.instalment_arrears,
    "cohort_vintage_curves": P.cohort_vintage_curves,
    "monthly_statement_chain": P.monthly_statement_chain,
    "single_borrower_exposure": P.single_borrower_exposure,
    "reports_as_known": P.reports_as_known,
    "arrears_roll_rates": P.arrears_roll_rates,
    "dashboard_cube": profiles.dashboard_cube,
    "restate_monthly_statements": servicing.restate_monthly_statements_job,
    "servicing_cycle": servicing.servicing_cycle_job,
    "load_checked_book": loading.load_checked_book_job,
}


def _book(spark, **tables) -> LoanBook:
    """A book of made-up rows: each table is a list of dictionaries, absent columns are NULL."""
    frames = {}
    for name, rows in tables.items():
        schema = S.RAW_TABLES[name]
        frames[name] = spark.createDataFrame([[row.get(f.name) for f in schema] for row in rows], schema)
    return LoanBook.from_frames(spark, **frames)


def test_status_periods_across_months_and_repeats(spark):
    day = [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 9), dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1)]
    updates = [(1, "Overdue ", day[0]), (2, "overdue", day[1]), (3, None, day[2]), (5, "closed", day[3]),
               (4, "active", day[3]), (5, "closed", day[3])]
    book = _book(
        spark, loan_accounts=[{"loan_id": 1, "status": "active"}, {"loan_id": 2}],
        loan_status_updates=[{"update_id": u, "loan_id": 1, "status": s, "updated_at": t} for u, s, t in updates]
        + [{"update_id": 9, "loan_id": 77, "status": "closed", "updated_at": day[0]}])
    assert {tuple(r) for r in timelines.status_timeline(book).collect()} == {
        (1, "active", None, day[0]), (1, "overdue", day[0], day[3]), (1, "closed", day[3], None), (2, None, None, None)}


def test_payments_cover_the_oldest_instalments_first(spark):
    due = [dt.date(2025, 1, 1), dt.date(2025, 9, 14), dt.date(2025, 12, 1)]
    book = _book(
        spark, loan_schedule=[{"schedule_id": i, "loan_id": 1, "installment_no": i, "due_date": d,
                               "expected_amount": Decimal(100)} for i, d in enumerate(due)],
        repayments=[{"repayment_id": 1, "loan_id": 1, "schedule_id": 2, "repayment_amount": Decimal(130)}])
    found = {r["schedule_id"]: (r["paid_amount"], r["unpaid_amount"], r["days_past_due"])
             for r in timelines.instalment_arrears(book).collect()}
    assert found == {0: (100, 0, 0), 1: (30, 70, 1), 2: (0, 100, 0)}


def test_one_person_over_a_chain_of_matches(spark):
    born = dt.date(1980, 5, 1)
    people = [(7, "Lê  Văn\tAn ", "a1"), (5, "LÊ VĂN AN", "B2 "), (9, "someone else", "b2"),
              (3, "Le Van An", None), (4, " ", " "), (6, " ", " ")]
    book = _book(
        spark, borrowers=[{"customer_id": i, "full_name": n, "id_card": c, "dob": born} for i, n, c in people],
        loan_accounts=[{"loan_id": i, "customer_id": i, "loan_amount": Decimal(i), "status": s}
                       for i, s in ((7, "active"), (9, "Prepaid"), (5, "closed "), (3, None))])
    found = {r[0]: tuple(r[1:]) for r in persons.single_borrower_exposure(book).collect()}
    assert found == {7: (5, 3, 16), 5: (5, 3, 16), 9: (5, 3, 16), 3: (3, 1, 0), 4: (4, 1, 0), 6: (6, 1, 0)}


def test_reports_on_clustered_tables_equal_those_on_the_extracts(spark, odd_dir):
    book = LoanBook.read(spark, odd_dir)
    blank = book.loans.withColumn("status", F.when(F.col("loan_id") % 7 == 0, " ").otherwise(F.col("status")))
    folder = run_folder(spark, "test_lookups")
    lookups.write_clustered_tables(book.replace(loans=blank), folder)
    clustered = lookups.read_clustered_book(spark, odd_dir, folder)
    plain = rows_of(lookups.report_figures(book.replace(loans=blank)))
    assert sorted(map(str, rows_of(lookups.report_figures(clustered)))) == sorted(map(str, plain))


def test_rejected_rows_are_kept_in_full(spark, odd_dir):
    folder = run_folder(spark, "test_checked")
    book = LoanBook.read(spark, odd_dir)
    loading.load_checked_book(book, folder)
    for table in ("borrowers", "penalties"):
        stored = spark.read.parquet(f"{folder}/{table}").select(*book.table(table).columns)
        assert stored.exceptAll(book.table(table)).isEmpty() and stored.count() == book.table(table).count()


def test_absent_columns_load_with_their_defaults(spark):
    folder = run_folder(spark, "test_defaults")
    full = _book(spark, penalties=[{"penalty_id": 1}, {"penalty_id": 2, "applied_date": dt.date(2024, 1, 1)}]).penalties
    full.write.parquet(f"{folder}/full")
    full.drop("applied_date").write.parquet(f"{folder}/partial")
    found = loading.load_files(spark, {"penalties": [f"{folder}/full", f"{folder}/partial"]}, f"{folder}/loaded")
    assert [tuple(r) for r in found.collect()] == [("penalties", "applied_date", 4, 2, 1)]


def test_the_last_servicing_job_can_run_again(spark, sf_small):
    book, store = LoanBook.read(spark, sf_small), TableStore(spark, run_folder(spark, "test_cycle"))
    servicing.servicing_cycle(book, book.repayments.limit(0), store)
    before = store.read(servicing.FEES, S.PENALTIES).count()
    servicing.prepayment_fee_run(servicing.stored_book(store, "prepayment-fees"), store, "prepayment-fees")
    assert store.read(servicing.FEES, S.PENALTIES).count() == before > book.penalties.count()
