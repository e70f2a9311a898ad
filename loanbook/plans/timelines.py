"""Runnable histories of the book over the extracts under ``path``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import interest, known, persons, statements, timelines
from loanbook.sources.book import LoanBook


def daily_balance_running(spark: SparkSession, path: str) -> DataFrame:
    """Outstanding balance of each loan after each day with ledger entries."""
    return timelines.running_balance(LoanBook.read(spark, path))


def loan_status_timeline(spark: SparkSession, path: str) -> DataFrame:
    """Periods of unchanged status of each loan."""
    return timelines.status_timeline(LoanBook.read(spark, path))


def instalment_arrears(spark: SparkSession, path: str) -> DataFrame:
    """What each instalment still owes, payments covering the oldest first."""
    return timelines.instalment_arrears(LoanBook.read(spark, path))


def cohort_vintage_curves(spark: SparkSession, path: str) -> DataFrame:
    """Repaid money and late payers of each month's new loans, month by month."""
    return timelines.cohort_vintages(LoanBook.read(spark, path))


def monthly_statement_chain(spark: SparkSession, path: str) -> DataFrame:
    """Statements for January 2024 to September 2025 that carry the full balance forward."""
    return statements.statement_chain(LoanBook.read(spark, path))


def single_borrower_exposure(spark: SparkSession, path: str) -> DataFrame:
    """Open principal of each person under all their customer numbers."""
    return persons.single_borrower_exposure(LoanBook.read(spark, path))


def reports_as_known(spark: SparkSession, path: str) -> DataFrame:
    """Risk reports for the month ends of January 2024 to August 2025, as known then and as known now."""
    return known.reports_as_known(LoanBook.read(spark, path))


def reducing_balance_interest(spark: SparkSession, path: str) -> DataFrame:
    """Interest of each loan on what it still owed, and what it owes now."""
    return interest.reducing_balance_interest(LoanBook.read(spark, path))


def arrears_roll_rates(spark: SparkSession, path: str) -> DataFrame:
    """Loans that moved between the stages of arrears in each month from January 2024 to August 2025."""
    return timelines.arrears_roll_rates(LoanBook.read(spark, path))
