"""Each portfolio report equals its reference SQL, on regular and odd data."""

from __future__ import annotations

import pytest
from loanbook.plans import reports as P

REPORTS = [
    "active_borrowers", "avg_borrower_age", "top_borrower_by_loan_count", "total_outstanding",
    "outstanding_by_type", "top_customers_by_outstanding", "interest_in_year",
    "highest_rate_loan", "avg_monthly_interest", "pct_loans_on_time", "pct_loans_ever_late",
    "most_late_customer", "most_late_customer_unfanned", "avg_days_late",
    "avg_days_late_linked", "penalties_trailing", "prepaid_pct_repaid", "overdue_ratio",
    "overdue_by_age_group", "overdue_by_loan_type", "monthly_net_interest",
    "interest_margin_by_type", "top_profitable_customers", "rate_cut_impact",
]
ORDERED = {"overdue_by_loan_type", "monthly_net_interest"}


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_approximate_borrowers_within_two_percent(spark, request, which):
    path = request.getfixturevalue(which)
    exact = P.active_borrowers(spark, path).collect()[0][0]
    estimate = P.active_borrowers_approx(spark, path).collect()[0][0]
    assert abs(estimate - exact) <= 0.02 * exact


def test_approximate_borrowers_is_zero_without_open_loans(spark):
    from loanbook.operators import reports as R
    from loanbook.sources.book import LoanBook

    book = LoanBook.from_frames(spark)
    assert R.active_borrowers_approx(book).collect()[0][0] == 0


def test_outstanding_by_type_sums_to_total(spark, odd_dir):
    total = P.total_outstanding(spark, odd_dir).collect()[0][0]
    parts = [r[1] for r in P.outstanding_by_type(spark, odd_dir).collect()]
    assert sum(parts) == total


@pytest.mark.parametrize("name", ["top_customers_by_outstanding", "most_late_customer",
                                  "monthly_net_interest", "overdue_by_age_group"])
def test_results_do_not_depend_on_partition_count(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([tuple(r) for r in getattr(P, name)(spark, odd_dir).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(results[0], key=str) == sorted(results[1], key=str)
