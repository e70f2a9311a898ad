"""Per-loan pre-aggregates of the fact tables.

The fact tables (ledger, repayments, fees) are one to two orders of magnitude
larger than the loan table, and a few loans are hot (one revolving line holds
about a tenth of all ledger entries). Every report therefore aggregates the
facts by ``loan_id`` first: the partial aggregate runs before the shuffle, so
a hot loan leaves each map task as a single row, and only the small per-loan
result is joined to loans and borrowers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.codes import code_in, code_is, is_open
from loanbook.sources.book import LoanBook


def open_loans(book: LoanBook) -> DataFrame:
    """Loans whose status is not 'closed'; NULL is not open.

    The clustered layout keeps closed loans in a folder of their own
    (``status_code``), which is skipped. Its folder for NULL also holds empty
    statuses, so that one is read.
    """
    loans = book.loans.filter(is_open("status"))
    if "status_code" in loans.columns:
        loans = loans.filter(F.col("status_code").isNull() | (F.col("status_code") != "closed"))
    return loans


def loans_in_status(book: LoanBook, *statuses: str) -> DataFrame:
    """Loans in one of ``statuses``; on the clustered layout only their folders are read."""
    loans = book.loans.filter(code_in("status", statuses))
    return loans.filter(F.col("status_code").isin(*statuses)) if "status_code" in loans.columns else loans


def ledger_of_type(book: LoanBook, kind: str) -> DataFrame:
    """Ledger rows whose ``transaction_type`` is ``kind`` (case and trailing spaces ignored).

    A ledger read from the clustered layout carries the normalised type as
    its folder column ``type_code``; filtering on it prunes the other types'
    folders.
    """
    if "type_code" in book.ledger.columns:
        return book.ledger.filter(F.col("type_code") == kind.rstrip(" ").lower())
    return book.ledger.filter(code_is("transaction_type", kind))


def ledger_dated(rows: DataFrame, first: dt.date, end: dt.date | None = None) -> DataFrame:
    """Ledger rows dated from ``first`` and before ``end``, if given; on the
    clustered layout the year folders outside the range are pruned as well."""
    by_year = "transaction_year" in rows.columns
    rows = rows.filter(F.col("transaction_date") >= F.lit(first))
    if by_year:
        rows = rows.filter(F.col("transaction_year") >= first.year)
    if end is not None:
        rows = rows.filter(F.col("transaction_date") < F.lit(end))
        if by_year:
            rows = rows.filter(F.col("transaction_year") <= (end - dt.timedelta(days=1)).year)
    return rows


def interest_by_loan(book: LoanBook, year: int | None = None) -> DataFrame:
    """``loan_id, interest, interest_rows`` over ledger interest entries, all
    dates or those of calendar ``year``."""
    rows = ledger_of_type(book, "interest")
    if year is not None:
        rows = ledger_dated(rows, dt.date(year, 1, 1), dt.date(year + 1, 1, 1))
    return rows.groupBy("loan_id").agg(
        F.sum("amount").alias("interest"), F.count(F.lit(1)).alias("interest_rows"))


def fees_by_loan(book: LoanBook) -> DataFrame:
    """``loan_id, fees, fee_rows`` over every row of the fee table, any type."""
    return book.penalties.groupBy("loan_id").agg(
        F.sum("penalty_amount").alias("fees"), F.count(F.lit(1)).alias("fee_rows"))


def paid_by_loan(book: LoanBook) -> DataFrame:
    """``loan_id, total_paid, payments`` over both repayment tables, repeats included."""
    return book.all_repayments().groupBy("loan_id").agg(
        F.sum("repayment_amount").alias("total_paid"), F.count(F.lit(1)).alias("payments"))
