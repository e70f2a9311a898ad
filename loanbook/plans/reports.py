"""Runnable portfolio reports over the extracts under ``path``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import reports as R
from loanbook.operators.lateness import LINKED
from loanbook.sources.book import LoanBook


def active_borrowers(spark: SparkSession, path: str) -> DataFrame:
    """Distinct customers with an open loan."""
    return R.active_borrowers(LoanBook.read(spark, path))


def active_borrowers_approx(spark: SparkSession, path: str) -> DataFrame:
    """Sketch-based estimate of the number of customers with an open loan."""
    return R.active_borrowers_approx(LoanBook.read(spark, path))


def avg_borrower_age(spark: SparkSession, path: str) -> DataFrame:
    """Mean borrower age over open personal and mortgage loans."""
    return R.avg_borrower_age(LoanBook.read(spark, path))


def top_borrower_by_loan_count(spark: SparkSession, path: str) -> DataFrame:
    """The borrower with the most open loans."""
    return R.top_borrower_by_loan_count(LoanBook.read(spark, path))


def total_outstanding(spark: SparkSession, path: str) -> DataFrame:
    """Original principal of all open loans."""
    return R.total_outstanding(LoanBook.read(spark, path))


def outstanding_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Original principal of open loans per loan type."""
    return R.outstanding_by_type(LoanBook.read(spark, path))


def top_customers_by_outstanding(spark: SparkSession, path: str) -> DataFrame:
    """Ten borrowers with the most open principal."""
    return R.top_customers_by_outstanding(LoanBook.read(spark, path))


def interest_in_year(spark: SparkSession, path: str) -> DataFrame:
    """Ledger interest of 2024."""
    return R.interest_in_year(LoanBook.read(spark, path), 2024)


def highest_rate_loan(spark: SparkSession, path: str) -> DataFrame:
    """The loan with the highest rate."""
    return R.highest_rate_loan(LoanBook.read(spark, path))


def avg_monthly_interest(spark: SparkSession, path: str) -> DataFrame:
    """Mean monthly interest of personal-loan borrowers."""
    return R.avg_monthly_interest(LoanBook.read(spark, path), "personal")


def pct_loans_on_time(spark: SparkSession, path: str) -> DataFrame:
    """Share of loans never paid late."""
    return R.pct_loans_on_time(LoanBook.read(spark, path))


def pct_loans_ever_late(spark: SparkSession, path: str) -> DataFrame:
    """Share of loans paid late at least once."""
    return R.pct_loans_ever_late(LoanBook.read(spark, path))


def most_late_customer(spark: SparkSession, path: str) -> DataFrame:
    """Borrower with the most late repayments, counted once per linked fee."""
    return R.most_late_customer(LoanBook.read(spark, path), fanout=True)


def most_late_customer_unfanned(spark: SparkSession, path: str) -> DataFrame:
    """Borrower with the most late repayments, each counted once."""
    return R.most_late_customer(LoanBook.read(spark, path), fanout=False)


def avg_days_late(spark: SparkSession, path: str) -> DataFrame:
    """Mean days late against every instalment already due."""
    return R.avg_days_late(LoanBook.read(spark, path))


def avg_days_late_linked(spark: SparkSession, path: str) -> DataFrame:
    """Mean days late against the instalment each repayment names."""
    return R.avg_days_late(LoanBook.read(spark, path), LINKED)


def penalties_trailing(spark: SparkSession, path: str) -> DataFrame:
    """Ledger fees of the last twelve months."""
    return R.penalties_trailing(LoanBook.read(spark, path))


def prepaid_pct_repaid(spark: SparkSession, path: str) -> DataFrame:
    """Mean repaid share of principal over prepaid loans."""
    return R.prepaid_pct_repaid(LoanBook.read(spark, path))


def overdue_ratio(spark: SparkSession, path: str) -> DataFrame:
    """Share of principal overdue more than 30 days."""
    return R.overdue_ratio(LoanBook.read(spark, path))


def overdue_by_age_group(spark: SparkSession, path: str) -> DataFrame:
    """Overdue share per borrower age band."""
    return R.overdue_by_age_group(LoanBook.read(spark, path))


def overdue_by_loan_type(spark: SparkSession, path: str) -> DataFrame:
    """Overdue share per loan type."""
    return R.overdue_by_loan_type(LoanBook.read(spark, path))


def monthly_net_interest(spark: SparkSession, path: str) -> DataFrame:
    """Interest minus fees per month."""
    return R.monthly_net_interest(LoanBook.read(spark, path))


def interest_margin_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Interest as a share of principal per loan type."""
    return R.interest_margin_by_type(LoanBook.read(spark, path))


def top_profitable_customers(spark: SparkSession, path: str) -> DataFrame:
    """Five borrowers with the highest interest minus fees."""
    return R.top_profitable_customers(LoanBook.read(spark, path))


def rate_cut_impact(spark: SparkSession, path: str) -> DataFrame:
    """Interest lost to a one-point mortgage rate cut."""
    return R.rate_cut_impact(LoanBook.read(spark, path))
