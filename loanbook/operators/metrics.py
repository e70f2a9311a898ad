"""Per-customer and per-type metrics.

Each metric is one grouped job over *all* keys, joined to the borrower list
(or any list of requested keys) so that a key without rows, even an unknown
one, gets the zero value instead of NULL. The same results back the Spark SQL
functions registered by :mod:`loanbook.functions.sql`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.codes import PENALTY_TYPES, code, code_in
from loanbook.functions.dates import in_year
from loanbook.functions.numeric import mean_rounded, pct
from loanbook.operators import facts
from loanbook.operators.lateness import ALL_DUE, days_late_by_loan
from loanbook.operators.reports import top_named
from loanbook.sources.book import LoanBook

MONEY18 = "decimal(18,2)"
MONEY38 = "decimal(38,2)"


def _per_customer(per_loan: DataFrame, book: LoanBook, *sums: str) -> DataFrame:
    """Roll per-loan partial sums up to customers through the loan table."""
    return per_loan.join(book.loans.select("loan_id", "customer_id"), "loan_id") \
        .groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in sums])


def _for_borrowers(per_customer: DataFrame, book: LoanBook) -> DataFrame:
    return book.borrowers.select("customer_id").join(per_customer, "customer_id", "left")


# --- all keys at once ----------------------------------------------------------

def interest_by_customer_year(book: LoanBook) -> DataFrame:
    """Ledger interest per customer and calendar year (NULL date -> NULL year)."""
    per_loan_year = facts.ledger_of_type(book, "interest").groupBy(
        "loan_id", F.year("transaction_date").alias("year")).agg(
        F.sum("amount").alias("total_interest"), F.count(F.lit(1)).alias("entries"))
    return per_loan_year.join(book.loans.select("loan_id", "customer_id"), "loan_id") \
        .groupBy("customer_id", "year").agg(
            F.sum("total_interest").cast(MONEY38).alias("total_interest"),
            F.sum("entries").cast("long").alias("entries")) \
        .select("customer_id", F.col("year").cast("int"), "total_interest", "entries")


def penalty_by_customer_type_year(book: LoanBook) -> DataFrame:
    """Fees per customer, normalised fee type and calendar year of ``applied_date``."""
    per_loan = book.penalties.groupBy(
        "loan_id", code("penalty_type").alias("penalty_type"),
        F.year("applied_date").alias("year")).agg(
        F.sum("penalty_amount").alias("total_penalty"), F.count(F.lit(1)).alias("fees"))
    return per_loan.join(book.loans.select("loan_id", "customer_id"), "loan_id") \
        .groupBy("customer_id", "penalty_type", "year").agg(
            F.sum("total_penalty").cast(MONEY38).alias("total_penalty"),
            F.sum("fees").cast("long").alias("fees")) \
        .select("customer_id", "penalty_type", F.col("year").cast("int"), "total_penalty", "fees")


# --- per borrower ------------------------------------------------------------

def total_interest_paid(book: LoanBook, year: int = 2024) -> DataFrame:
    """Ledger interest of calendar ``year`` per borrower; 0.00 when none."""
    per_loan = facts.interest_by_loan(book, year)
    per_customer = _per_customer(per_loan, book, "interest")
    return _for_borrowers(per_customer, book).select(
        "customer_id",
        F.coalesce(F.col("interest"), F.lit(0)).cast(MONEY18).alias("total_interest"))


def total_penalty_by_type(book: LoanBook, year: int = 2024,
                          penalty_types=PENALTY_TYPES) -> DataFrame:
    """Fees of calendar ``year`` per borrower and fee type; 0.00 when none."""
    types = [t.rstrip(" ").lower() for t in penalty_types]
    per_loan = book.penalties.filter(code_in("penalty_type", types)
                                     & in_year("applied_date", year)) \
        .groupBy("loan_id", code("penalty_type").alias("penalty_type")) \
        .agg(F.sum("penalty_amount").alias("fees"))
    per_key = per_loan.join(book.loans.select("loan_id", "customer_id"), "loan_id") \
        .groupBy("customer_id", "penalty_type").agg(F.sum("fees").alias("fees"))
    keys = book.borrowers.select(
        "customer_id", F.explode(F.array(*[F.lit(t) for t in types])).alias("penalty_type"))
    return keys.join(per_key, ["customer_id", "penalty_type"], "left").select(
        "customer_id", "penalty_type",
        F.coalesce(F.col("fees"), F.lit(0)).cast(MONEY18).alias("total_penalty"))


def avg_interest_rate_by_loan_type(book: LoanBook) -> DataFrame:
    """Unweighted mean rate per non-NULL normalised loan type, any status."""
    return book.loans.withColumn("loan_type", code("loan_type")) \
        .filter(F.col("loan_type").isNotNull()) \
        .groupBy("loan_type").agg(F.sum("interest_rate").alias("s"), F.count(F.lit(1)).alias("n")) \
        .select("loan_type", mean_rounded(F.col("s"), F.col("n"), 2, 2, "decimal(5,2)")
                .alias("avg_rate"))


def days_late_by_customer(book: LoanBook, match: str = ALL_DUE) -> DataFrame:
    """``customer_id, pairs, days`` over the customer's loans."""
    return _per_customer(days_late_by_loan(book, match), book, "pairs", "days")


def avg_days_late_customer(book: LoanBook, match: str = ALL_DUE) -> DataFrame:
    """Mean days late per borrower, rounded to 2 places; 0.00 without pairs."""
    per_customer = days_late_by_customer(book, match)
    return _for_borrowers(per_customer, book).select(
        "customer_id",
        F.coalesce(mean_rounded(F.col("days"), F.col("pairs"), 0, 2, "decimal(10,2)"),
                   F.lit(0).cast("decimal(10,2)")).alias("avg_days_late"))


def on_time_by_customer(book: LoanBook) -> DataFrame:
    """``customer_id, on_time, payments`` over both repayment tables."""
    per_loan = book.all_repayments().groupBy("loan_id").agg(
        F.count_if(~F.col("is_late")).alias("on_time"), F.count(F.lit(1)).alias("payments"))
    return _per_customer(per_loan, book, "on_time", "payments")


def repayment_on_time_ratio(book: LoanBook) -> DataFrame:
    """Percent of a borrower's repayment rows flagged on time; 0.00 without rows."""
    per_customer = on_time_by_customer(book)
    return _for_borrowers(per_customer, book).select(
        "customer_id",
        F.coalesce(pct(F.col("on_time"), F.col("payments"), 0, 0),
                   F.lit(0).cast("decimal(5,2)")).alias("on_time_ratio"))


def late_count_by_customer_year(book: LoanBook) -> DataFrame:
    """``customer_id, year, late_count`` over late repayment rows."""
    per_loan = book.all_repayments().filter(F.col("is_late")).groupBy(
        "loan_id", F.year("repayment_date").alias("year")).agg(
        F.count(F.lit(1)).alias("late_count"))
    return per_loan.join(book.loans.select("loan_id", "customer_id"), "loan_id") \
        .groupBy("customer_id", "year").agg(F.sum("late_count").cast("long").alias("late_count"))


def top_late_customers(book: LoanBook, limit_n: int = 10, year: int = 2024) -> DataFrame:
    """The ``limit_n`` borrowers with the most late repayments in ``year``."""
    per_loan = book.all_repayments().filter(F.col("is_late") & in_year("repayment_date", year)) \
        .groupBy("loan_id").agg(F.count(F.lit(1)).alias("late_count"))
    per_customer = _per_customer(per_loan, book, "late_count") \
        .withColumn("late_count", F.col("late_count").cast("long"))
    return top_named(per_customer, book, [F.desc("late_count"), F.asc("customer_id")], limit_n,
                     ["customer_id", "full_name", "late_count"])


def customer_360(book: LoanBook, year: int = 2024) -> DataFrame:
    """One profile row per borrower: loan summary, interest of ``year``,
    mean days late and on-time ratio."""
    from loanbook.operators.views import customer_loan_summary

    summary = customer_loan_summary(book, fanout=True)
    interest = total_interest_paid(book, year).withColumnRenamed(
        "total_interest", f"interest_paid_{year}")
    return summary.join(interest, "customer_id", "left") \
        .join(avg_days_late_customer(book), "customer_id", "left") \
        .join(repayment_on_time_ratio(book), "customer_id", "left")
