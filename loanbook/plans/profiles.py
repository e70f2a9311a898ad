"""Runnable views, per-customer metrics and dashboards over the extracts under ``path``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import dashboards as D
from loanbook.operators import metrics as M
from loanbook.operators import views as V
from loanbook.operators.lateness import LINKED
from loanbook.sources.book import LoanBook


def customer_loan_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per borrower principal, nominal interest and fees, loans repeated per fee."""
    return V.customer_loan_summary(LoanBook.read(spark, path), fanout=True)


def customer_loan_summary_unfanned(spark: SparkSession, path: str) -> DataFrame:
    """Per borrower principal, nominal interest and fees, each loan once."""
    return V.customer_loan_summary(LoanBook.read(spark, path), fanout=False)


def overdue_loans(spark: SparkSession, path: str) -> DataFrame:
    """Loans overdue or past due, with days since the due date."""
    return V.overdue_loans(LoanBook.read(spark, path))


def daily_balance(spark: SparkSession, path: str) -> DataFrame:
    """Per loan and day: disbursements minus repayments in the ledger."""
    return V.daily_balance(LoanBook.read(spark, path))


def penalty_analysis(spark: SparkSession, path: str) -> DataFrame:
    """Fee totals per loan type and month."""
    return V.penalty_analysis(LoanBook.read(spark, path))


def total_interest_paid(spark: SparkSession, path: str) -> DataFrame:
    """Ledger interest of 2024 per borrower."""
    return M.total_interest_paid(LoanBook.read(spark, path), 2024)


def total_penalty_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Late and prepayment fees of 2024 per borrower."""
    return M.total_penalty_by_type(LoanBook.read(spark, path), 2024)


def avg_interest_rate_by_loan_type(spark: SparkSession, path: str) -> DataFrame:
    """Mean rate per loan type."""
    return M.avg_interest_rate_by_loan_type(LoanBook.read(spark, path))


def avg_days_late_customer(spark: SparkSession, path: str) -> DataFrame:
    """Mean days late per borrower against every due instalment."""
    return M.avg_days_late_customer(LoanBook.read(spark, path))


def avg_days_late_customer_linked(spark: SparkSession, path: str) -> DataFrame:
    """Mean days late per borrower against the named instalment."""
    return M.avg_days_late_customer(LoanBook.read(spark, path), LINKED)


def repayment_on_time_ratio(spark: SparkSession, path: str) -> DataFrame:
    """Percent of each borrower's repayments on time."""
    return M.repayment_on_time_ratio(LoanBook.read(spark, path))


def top_late_customers(spark: SparkSession, path: str) -> DataFrame:
    """Ten borrowers with the most late repayments in 2024."""
    return M.top_late_customers(LoanBook.read(spark, path), 10, 2024)


def customer_360(spark: SparkSession, path: str) -> DataFrame:
    """One profile row per borrower."""
    return M.customer_360(LoanBook.read(spark, path), 2024)


def interest_by_customer_year(spark: SparkSession, path: str) -> DataFrame:
    """Ledger interest per customer and year."""
    return M.interest_by_customer_year(LoanBook.read(spark, path))


def penalty_by_customer_type_year(spark: SparkSession, path: str) -> DataFrame:
    """Fees per customer, fee type and year."""
    return M.penalty_by_customer_type_year(LoanBook.read(spark, path))


def portfolio_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Headline portfolio figures in one row."""
    return D.portfolio_kpis(LoanBook.read(spark, path))


def loan_type_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """Per loan type figures side by side."""
    return D.loan_type_scorecard(LoanBook.read(spark, path))



def dashboard_cube(spark: SparkSession, path: str) -> DataFrame:
    """Monthly sums by month, loan type and age group, with all subtotals."""
    return D.dashboard_cube(LoanBook.read(spark, path))
