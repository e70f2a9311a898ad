"""Views: per-borrower loan summary, overdue loans, daily ledger change and fee analysis.

The two aggregates (:func:`daily_balance`, :func:`penalty_analysis`) are also
kept as stored tables that fold in change sets; see
:mod:`loanbook.plans.refresh` and :mod:`loanbook.streaming.aggregates`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.codes import code, code_is, is_open, open_flag
from loanbook.functions.dates import AS_OF, as_timestamp
from loanbook.operators import facts
from loanbook.sources.book import LoanBook

MONEY38 = "decimal(38,2)"
INTEREST38 = "decimal(38,6)"


def nominal_interest(amount: str = "loan_amount", rate: str = "interest_rate") -> F.Column:
    """One year of nominal interest, ``amount * rate / 100``, exact to 6 places."""
    return F.col(amount) * F.col(rate) * F.lit("0.01").cast("decimal(3,2)")


def customer_loan_summary(book: LoanBook, fanout: bool = True) -> DataFrame:
    """Per borrower: open principal, a year of nominal interest on open loans, all fees.

    With ``fanout`` each loan is paired with each of its fees (or once with
    none), so a loan with k fees counts k times in principal and interest,
    as a join of loans to fees before summing does. Without it each loan
    counts once. Borrowers without loans get zeros.
    """
    fees = facts.fees_by_loan(book)
    mult = F.greatest(F.coalesce(F.col("fee_rows"), F.lit(0)), F.lit(1)) if fanout else F.lit(1)
    opened = open_flag("status")
    per_loan = book.loans.join(fees, "loan_id", "left").select(
        "customer_id",
        F.when(opened, F.col("loan_amount") * mult).otherwise(0).alias("principal"),
        F.when(opened, nominal_interest() * mult).otherwise(0).alias("interest"),
        F.coalesce(F.col("fees"), F.lit(0)).alias("fees"))
    per_customer = per_loan.groupBy("customer_id").agg(
        F.sum("principal").alias("principal"), F.sum("interest").alias("interest"),
        F.sum("fees").alias("fees"))
    return book.borrowers.select("customer_id", "full_name") \
        .join(per_customer, "customer_id", "left").select(
            "customer_id", "full_name",
            F.coalesce(F.col("principal"), F.lit(0)).cast(MONEY38).alias("total_principal"),
            F.coalesce(F.col("interest"), F.lit(0)).cast(INTEREST38).alias("total_interest"),
            F.coalesce(F.col("fees"), F.lit(0)).cast(MONEY38).alias("total_penalty"))


def overdue_loans(book: LoanBook, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Loans that are overdue, or open with a due date (midnight) before ``as_of``.

    The loans of a customer with very many are split over tasks by adaptive
    execution.
    """
    as_of = as_timestamp(as_of)
    due_before = F.col("due_date").cast("timestamp_ntz") < F.lit(as_of.isoformat(sep=" ")) \
        .cast("timestamp_ntz")
    listed = book.loans.filter(code_is("status", "overdue") | (is_open("status") & due_before))
    names = book.borrowers.select("customer_id", "full_name")
    return listed.join(names, "customer_id").select(
        "loan_id", "customer_id", "full_name", "loan_type", "loan_amount", "start_date",
        "due_date", "status",
        F.datediff(F.lit(as_of.date()), F.col("due_date")).cast("int").alias("days_overdue"))


def daily_balance_terms(ledger: DataFrame) -> DataFrame:
    """Signed per-entry terms of the daily balance: ``loan_id, balance_date, change, n``.

    Disbursements add, repayments subtract, every other (or NULL) type adds
    0 but still counts.
    """
    kind = code("transaction_type")
    return ledger.select(
        "loan_id", F.col("transaction_date").alias("balance_date"),
        F.when(kind == "disbursement", F.col("amount"))
        .when(kind == "repayment", -F.col("amount")).otherwise(F.lit(0)).alias("change"),
        F.lit(1).cast("long").alias("n"))


def daily_balance(book: LoanBook) -> DataFrame:
    """Per loan and ledger day: disbursements minus repayments, and the entry count.

    A daily change, not a running balance. Entries of unknown loans drop.
    """
    per_day = daily_balance_terms(book.ledger).groupBy("loan_id", "balance_date").agg(
        F.sum("change").alias("net_change"), F.sum("n").alias("cnt"))
    return per_day.join(book.loans.select("loan_id", "customer_id"), "loan_id").select(
        "loan_id", "customer_id", "balance_date",
        F.col("net_change").cast(MONEY38).alias("net_change"), F.col("cnt").cast("long"))


def penalty_analysis_terms(penalties: DataFrame, loans: DataFrame) -> DataFrame:
    """Fee totals per loan and calendar month, with the loan's normalised type.

    Fees are summed per (loan, year, month) before they meet the loan table,
    so a hot loan contributes one row per month instead of one per fee.
    """
    per_loan = penalties.groupBy(
        "loan_id", F.year("applied_date").alias("penalty_year"),
        F.month("applied_date").alias("penalty_month")).agg(
        F.sum("penalty_amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    return per_loan.join(loans.select("loan_id", code("loan_type").alias("loan_type")), "loan_id") \
        .select("loan_type", "penalty_year", "penalty_month", "amount", "n")


def penalty_analysis(book: LoanBook) -> DataFrame:
    """Fee total and count per loan type and calendar month; NULL keys form groups."""
    return penalty_analysis_terms(book.penalties, book.loans) \
        .groupBy("loan_type", "penalty_year", "penalty_month").agg(
            F.sum("amount").cast(MONEY38).alias("total_penalty"),
            F.sum("n").cast("long").alias("cnt"))
