"""Runnable data-quality checks and ledger reconciliations over the extracts under ``path``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import matching
from loanbook.operators import quality as Q
from loanbook.sources.book import LoanBook


def check_columns(spark: SparkSession, path: str) -> DataFrame:
    """Rows breaking NOT NULL or length limits."""
    return Q.check_columns(LoanBook.read(spark, path))


def check_unique_keys(spark: SparkSession, path: str) -> DataFrame:
    """Repeated identity keys and id-card numbers."""
    return Q.check_unique_keys(LoanBook.read(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    """References without a parent row."""
    return Q.check_foreign_keys(LoanBook.read(spark, path))


def check_code_values(spark: SparkSession, path: str) -> DataFrame:
    """Code values outside the documented lists."""
    return Q.check_code_values(LoanBook.read(spark, path))


def reconcile_penalty_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Loans whose fees differ from their ledger fee entries."""
    return Q.reconcile_penalty_ledger(LoanBook.read(spark, path))


def reconcile_repayment_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Loans whose repayments differ from their ledger repayment entries."""
    return Q.reconcile_repayment_ledger(LoanBook.read(spark, path))


def match_ledger_entries(spark: SparkSession, path: str) -> DataFrame:
    """Payments and fees paired with their ledger entries, and what either side lacks."""
    return matching.match_ledger_entries(LoanBook.read(spark, path))
