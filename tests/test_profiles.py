"""Views, per-customer metrics and dashboards equal their reference SQL."""

from __future__ import annotations

import pytest

from loanbook.functions.sql import register_functions
from loanbook.plans import profiles as P
from loanbook.sources.book import LoanBook
from tests.sqlcheck import  rows_of

PROFILES = [
    "customer_loan_summary", "customer_loan_summary_unfanned", "overdue_loans", "daily_balance",
    "penalty_analysis",
    "total_interest_paid", "total_penalty_by_type", "avg_interest_rate_by_loan_type",
    "avg_days_late_customer", "avg_days_late_customer_linked", "repayment_on_time_ratio",
    "top_late_customers", "customer_360", "interest_by_customer_year",
    "penalty_by_customer_type_year", "portfolio_kpis", "loan_type_scorecard",
]


def test_sql_functions_agree_with_grouped_jobs(spark, odd_dir):
    book = LoanBook.read(spark, odd_dir)
    register_functions(book)
    per_customer = {r[0]: r[1] for r in rows_of(P.total_interest_paid(spark, odd_dir))}
    some = sorted(per_customer)[:5]
    for cid in some:
        got = spark.sql(f"SELECT total_interest_paid({cid}, 2024)").collect()[0][0]
        assert round(float(got), 6) == per_customer[cid]
    zero = spark.sql("SELECT total_interest_paid(-42, 2024), total_penalty_by_type(-42, 'late_fee', 2024),"
                     " avg_interest_rate_by_loan_type('no such type'), avg_days_late_customer(-42),"
                     " avg_days_late_customer_linked(-42), repayment_on_time_ratio(-42)").collect()[0]
    assert all(float(v) == 0.0 for v in zero)
    rates = {r[0]: r[1] for r in rows_of(P.avg_interest_rate_by_loan_type(spark, odd_dir))}
    for t, v in rates.items():
        got = spark.sql(f"SELECT avg_interest_rate_by_loan_type('{t.upper()} ')").collect()[0][0]
        assert round(float(got), 6) == v
    ratio = {r[0]: r[1] for r in rows_of(P.repayment_on_time_ratio(spark, odd_dir))}
    late = {r[0]: r[1] for r in rows_of(P.avg_days_late_customer(spark, odd_dir))}
    for cid in some:
        assert float(spark.sql(f"SELECT repayment_on_time_ratio({cid})").collect()[0][0]) == ratio[cid]
        assert float(spark.sql(f"SELECT avg_days_late_customer({cid})").collect()[0][0]) == late[cid]
    table = spark.sql("SELECT * FROM top_late_customers(10, 2024)")
    assert rows_of(table) == rows_of(P.top_late_customers(spark, odd_dir))
    # Called with a column argument, the lookup runs as one join, not per row.
    by_column = spark.sql("SELECT customer_id, total_interest_paid(customer_id, 2024) AS t "
                          "FROM loanbook_borrowers")
    assert {r[0]: r[1] for r in rows_of(by_column)} == per_customer
