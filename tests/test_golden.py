"""Worked results on a small hand-built loan book (made up for the test)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from loanbook.operators import dashboards, metrics, quality, reports, rules, views
from loanbook.operators.lateness import LINKED
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook

d = dt.date
TS = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def book(spark):
    borrowers = [(1, "An", d(1995, 12, 31), "A1", None, None, TS),
                 (2, "Bình", d(1970, 6, 1), "A2", None, None, TS),
                 (3, "Chi", None, "A3", None, None, TS),
                 (4, "Dung", d(2000, 1, 1), "A4", None, None, TS)]
    loans = [(1, 1, "personal", D("1000.00"), D("12.00"), d(2024, 1, 1), d(2024, 4, 1), "active"),
             (2, 2, "mortgage", D("5000.00"), D("8.00"), d(2024, 1, 1), d(2025, 6, 30), "overdue"),
             (3, 2, "personal", D("2000.25"), D("10.00"), d(2025, 1, 1), d(2026, 1, 1), "prepaid"),
             (4, 3, "business", D("3000.00"), D("15.00"), d(2025, 10, 1), d(2026, 10, 1), "active"),
             (5, 1, "mortgage", D("4000.00"), D("7.00"), d(2023, 1, 1), d(2024, 1, 1), "closed")]
    schedule = [(1, 1, 1, d(2024, 2, 1), D("550.00")), (2, 1, 2, d(2024, 3, 1), D("550.00")),
                (3, 2, 1, d(2025, 6, 30), D("5400.00")), (4, 3, 1, d(2026, 1, 1), D("2200.00")),
                (5, 5, 1, d(2024, 1, 1), D("4280.00"))]
    repayments = [(1, 1, d(2024, 2, 1), D("550.00"), False, False, 1, TS),
                  (2, 1, d(2024, 3, 6), D("550.00"), True, False, 2, TS),
                  (3, 2, d(2025, 7, 30), D("1000.00"), True, False, 3, TS),
                  (4, 3, d(2025, 9, 10), D("1900.00"), False, False, None, TS),
                  (5, 5, d(2024, 1, 1), D("4280.00"), False, False, 5, TS)]
    penalties = [(1, 1, 2, D("100.00"), "late_fee", d(2024, 3, 6), TS),
                 (2, 1, 2, D("20.00"), "late_fee", d(2024, 4, 2), TS),
                 (3, 2, 3, D("500.01"), "late_fee", d(2025, 7, 30), TS)]
    ledger = [(1, 1, "disbursement", D("1000.00"), d(2024, 1, 1), TS),
              (2, 1, "interest", D("10.00"), d(2024, 3, 1), TS),
              (3, 1, "interest", D("30.00"), d(2024, 3, 6), TS),
              (4, 1, "repayment", D("550.00"), d(2024, 3, 6), TS),
              (5, 1, "penalty", D("100.00"), d(2024, 3, 6), TS),
              (6, 2, "interest", D("400.00"), d(2025, 7, 30), TS),
              (7, 2, "penalty", D("500.01"), d(2025, 7, 30), TS),
              (8, 3, "interest", D("50.00"), d(2025, 9, 10), TS)]
    frames = dict(borrowers=(borrowers, S.BORROWERS), loans=(loans, S.LOAN_ACCOUNTS),
                  schedule=(schedule, S.LOAN_SCHEDULE), repayments=(repayments, S.REPAYMENTS),
                  penalties=(penalties, S.PENALTIES), ledger=(ledger, S.LEDGER_ENTRIES))
    return LoanBook.from_frames(spark, **{k: spark.createDataFrame(v, s)
                                          for k, (v, s) in frames.items()})


def rows(df):
    return [tuple(float(x) if isinstance(x, D) else x for x in r) for r in df.collect()]


def one(df):
    return rows(df)[0][0]


def test_borrower_reports(book):
    assert one(reports.active_borrowers(book)) == 3
    assert sorted(rows(reports.avg_borrower_age(book))) == [("mortgage", 55), ("personal", 42)]
    assert rows(reports.top_borrower_by_loan_count(book)) == [(2, "Bình", 2, 7000.25)]
    assert one(reports.total_outstanding(book)) == 11000.25
    assert sorted(rows(reports.outstanding_by_type(book))) == [
        ("business", 3000.0), ("mortgage", 5000.0), ("personal", 3000.25)]
    assert [r[0] for r in rows(reports.top_customers_by_outstanding(book))] == [2, 3, 1]


def test_interest_and_punctuality(book):
    assert one(reports.interest_in_year(book, 2024)) == 40.0
    assert rows(reports.highest_rate_loan(book)) == [(4, 15.0)]
    assert one(reports.avg_monthly_interest(book)) == 35.0
    assert one(reports.pct_loans_on_time(book)) == 50.0
    assert one(reports.pct_loans_ever_late(book)) == 50.0
    assert rows(reports.most_late_customer(book))[0][::2] == (1, 2)
    assert rows(reports.most_late_customer(book))[0][3] == 120.0
    assert rows(reports.most_late_customer(book, fanout=False))[0][::2] == (2, 1)
    assert one(reports.avg_days_late(book)) == 23
    assert one(reports.avg_days_late(book, LINKED)) == 17


def test_fees_and_overdue(book):
    assert one(reports.penalties_trailing(book)) == 500.01
    assert math.isclose(one(reports.prepaid_pct_repaid(book)), 1900 / 2000.25 * 100)
    assert math.isclose(one(reports.overdue_ratio(book)), 5000 * 100 / 9000)
    assert sorted(rows(reports.overdue_by_age_group(book))) == [
        ("30-50", 0.0, 5000.0, 0.0), (">50", 5000.0, 10000.25, 50.0)]
    assert rows(reports.overdue_by_loan_type(book))[0] == ("mortgage", 5000.0, 9000.0, 55.56)


def test_profitability(book):
    assert rows(reports.monthly_net_interest(book)) == [
        (2024, 3, -60.0), (2025, 7, -100.01), (2025, 9, 50.0)]
    assert sorted(rows(reports.interest_margin_by_type(book))) == [
        ("mortgage", 400.0, 9000.0, 4.44), ("personal", 90.0, 3000.25, 3.0)]
    assert rows(reports.top_profitable_customers(book)) == [(2, "Bình", -50.01), (1, "An", -80.0)]
    assert rows(reports.rate_cut_impact(book)) == [(400.0, 90.0, 22.5)]


def test_views(book):
    summary = {r[0]: r[2:] for r in rows(views.customer_loan_summary(book))}
    assert summary == {1: (2000.0, 240.0, 120.0), 2: (7000.25, 600.025, 500.01),
                       3: (3000.0, 450.0, 0.0), 4: (0.0, 0.0, 0.0)}
    assert {r[0]: r[2:] for r in rows(views.customer_loan_summary(book, fanout=False))}[1] == \
        (1000.0, 120.0, 120.0)
    assert sorted((r[0], r[-1]) for r in rows(views.overdue_loans(book))) == [(1, 532), (2, 77)]
    assert sorted(rows(views.daily_balance(book))) == [
        (1, 1, d(2024, 1, 1), 1000.0, 1), (1, 1, d(2024, 3, 1), 0.0, 1),
        (1, 1, d(2024, 3, 6), -550.0, 3), (2, 2, d(2025, 7, 30), 0.0, 2),
        (3, 2, d(2025, 9, 10), 0.0, 1)]


def test_metrics(book):
    assert {r[0]: r[1] for r in rows(metrics.total_interest_paid(book, 2024))} == \
        {1: 40.0, 2: 0.0, 3: 0.0, 4: 0.0}
    late = {(r[0], r[1]): r[2] for r in rows(metrics.total_penalty_by_type(book, 2024))}
    assert late[(1, "late_fee")] == 120.0 and late[(4, "late_fee")] == 0.0
    assert dict(rows(metrics.avg_interest_rate_by_loan_type(book)))["mortgage"] == 7.5
    assert {r[0]: r[1] for r in rows(metrics.avg_days_late_customer(book))}[1] == 19.5
    ratio = {r[0]: r[1] for r in rows(metrics.repayment_on_time_ratio(book))}
    assert ratio[1] == 66.67 and ratio[4] == 0.0
    assert rows(metrics.top_late_customers(book, 10, 2024)) == [(1, "An", 1)]
    kpis = rows(dashboards.portfolio_kpis(book))[0]
    assert kpis[:4] == (3, 11000.25, 50.0, 50.0) and kpis[5] == 500.01


def test_rules(book):
    flagged, next_loans, history = rules.repayment_rules(book, book.repayments)
    assert [r[0] for r in flagged.filter("is_partial").collect()] == [3]
    assert [(r[0], r[1], r[2]) for r in history.collect()] == [(1, "active", "overdue")]
    _, _, linked = rules.repayment_rules(book, book.repayments, match=LINKED)
    assert linked.count() == 0
    assert [r[1] for r in rules.high_penalty_alerts(book.penalties, book.loans).collect()] == [3]
    message = rules.high_penalty_alerts(book.penalties, book.loans).collect()[0][2]
    assert message == ("Penalty exceeds 10% of loan principal. Penalty: 500.01 / "
                       "Loan principal: 5000.00")


def test_quality_on_clean_book(book):
    assert quality.check_foreign_keys(book).count() == 0
    assert quality.check_unique_keys(book).count() == 0


def test_status_change_log_between_snapshots(book):
    _, next_loans, history = rules.repayment_rules(book, book.repayments)
    logged = rules.status_changes(book.loans, next_loans)
    assert [(r[0], r[1], r[2]) for r in logged.collect()] == \
        [(r[0], r[1], r[2]) for r in history.collect()]
    # A change to or from NULL is not logged.
    nulled = book.loans.withColumn("status", F.when(F.col("loan_id") == 1, None)
                                   .otherwise(F.col("status")))
    assert rules.status_changes(book.loans, nulled).count() == 0


def test_row_level_joins_read_each_table_once(spark, odd_dir):
    book = LoanBook.read(spark, odd_dir)
    for rows in (rules.high_penalty_alerts(book.penalties, book.loans), views.overdue_loans(book)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation ") == 2 and plan.count("Join") == 1


def test_absent_columns_take_defaults_and_nulls_stay(spark):
    from loanbook.sources.defaults import with_defaults

    # Made-up rows for the test: one batch lacks the flags, one has an explicit NULL flag.
    lacking = spark.createDataFrame([(7, 1, d(2025, 9, 1), D("5.00"))],
                                    "repayment_id long, loan_id long, repayment_date date, "
                                    "repayment_amount decimal(18,2)")
    row = with_defaults(lacking, "repayments").collect()[0]
    assert (row.is_late, row.is_partial, row.schedule_id) == (False, False, None)
    explicit = lacking.withColumn("is_late", F.lit(None).cast("boolean"))
    assert with_defaults(explicit, "repayments").collect()[0].is_late is None
    fee = spark.createDataFrame([(9, 1, D("1.00"))], "penalty_id long, loan_id long, "
                                "penalty_amount decimal(18,2)")
    assert with_defaults(fee, "penalties").collect()[0].applied_date == d(2025, 9, 15)
    loan = spark.createDataFrame([(1, D("10.00"))], "customer_id long, loan_amount decimal(18,2)")
    assert with_defaults(loan, "loan_accounts").collect()[0].status == "active"
