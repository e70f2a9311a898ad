"""Dashboard rows that put several report figures side by side.

Each dashboard scans every table it needs once: the figures that come from
the same table are computed by one conditional aggregate instead of one
query per figure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.codes import code, code_is, open_flag
from loanbook.functions.dates import AS_OF, add_months, age_group, as_timestamp
from loanbook.functions.numeric import mean_rounded, pct
from loanbook.operators import facts
from loanbook.sources.book import LoanBook

MONEY38 = "decimal(38,2)"


def portfolio_kpis(book: LoanBook, as_of: dt.datetime = AS_OF, days: int = 30,
                   months: int = 12) -> DataFrame:
    """One row: active borrowers, open principal, punctuality shares, overdue
    share and trailing ledger fees."""
    as_of = as_timestamp(as_of)
    cutoff = as_of.date() - dt.timedelta(days=days)
    status = code("status")
    opened = open_flag("status")
    loans = book.loans.agg(
        F.count_distinct(F.when(opened, F.col("customer_id"))).cast("long")
        .alias("active_borrowers"),
        F.sum(F.when(opened, F.col("loan_amount"))).cast(MONEY38)
        .alias("total_outstanding_principal"),
        F.sum(F.when((status == "overdue") & (F.col("due_date") < F.lit(cutoff)),
                     F.col("loan_amount"))).alias("o"),
        F.sum(F.when(status.isin("active", "overdue"), F.col("loan_amount"))).alias("t"))
    flags = book.all_repayments().groupBy("loan_id").agg(
        F.max(F.col("is_late").cast("int")).alias("has_late")).agg(
        pct(F.count_if(F.col("has_late") == 0), F.count(F.lit(1)), 0, 0).alias("pct_on_time_loans"),
        pct(F.count_if(F.col("has_late") == 1), F.count(F.lit(1)), 0, 0)
        .alias("pct_loans_with_late"))
    start = add_months(as_of.date(), -months)
    fees = facts.ledger_of_type(book, "penalty").filter(F.col("transaction_date") >= F.lit(start)) \
        .agg(F.sum("amount").cast(MONEY38).alias(f"total_penalty_last_{months}_months"))
    return loans.crossJoin(flags).crossJoin(fees).select(
        "active_borrowers", "total_outstanding_principal", "pct_on_time_loans",
        "pct_loans_with_late",
        F.when(F.col("t") != 0, (F.col("o") * 100).cast("double") / F.col("t").cast("double"))
        .alias(f"pct_overdue_{days}d"),
        f"total_penalty_last_{months}_months")


def loan_type_scorecard(book: LoanBook) -> DataFrame:
    """One row per non-NULL loan type: open principal, mean rate, overdue share
    and interest margin."""
    typed = book.loans.withColumn("loan_type", code("loan_type")) \
        .filter(F.col("loan_type").isNotNull())
    per_type = typed.groupBy("loan_type").agg(
        F.sum(F.when(open_flag("status"), F.col("loan_amount"))).cast(MONEY38)
        .alias("total_outstanding_principal"),
        F.sum("interest_rate").alias("rate_sum"), F.count(F.lit(1)).alias("loans"),
        F.sum(F.when(code("status") == "overdue", F.col("loan_amount")).otherwise(0))
        .cast(MONEY38).alias("overdue_amount"),
        F.sum("loan_amount").cast(MONEY38).alias("total_amount"))
    interest = facts.interest_by_loan(book).join(typed.select("loan_id", "loan_type"), "loan_id") \
        .groupBy("loan_type").agg(F.sum("interest").cast(MONEY38).alias("total_interest"))
    return per_type.join(interest, "loan_type", "left").select(
        "loan_type", "total_outstanding_principal",
        mean_rounded(F.col("rate_sum"), F.col("loans"), 2, 2, "decimal(5,2)").alias("avg_rate"),
        "overdue_amount", "total_amount",
        pct(F.col("overdue_amount"), F.col("total_amount")).alias("pct_overdue"),
        "total_interest",
        pct(F.col("total_interest"), F.col("total_amount")).alias("profit_margin_pct"))


CUBE_COLUMNS = ("month", "loan_type", "age_group")


def dashboard_cube(book: LoanBook, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Monthly sums for every combination of month, loan type and age group, and all subtotals.

    ``level`` names the columns that a row is broken down by; the others are NULL. Facts are first summed per loan and
    month, and meet loans and borrowers as such rows. Facts of unknown loans or borrowers drop.
    """
    money = F.lit(0).cast(MONEY38)

    def terms(rows: DataFrame, date: str, **sums: F.Column) -> DataFrame:
        values = {"interest": money, "penalties": money, "repaid": money, "late_payments": F.lit(0)} | sums
        return rows.groupBy("loan_id", F.date_format(date, "yyyy-MM").alias("month")) \
            .agg(*(F.sum(v).alias(name) for name, v in values.items()))

    found = terms(book.ledger.where(code_is("transaction_type", "interest")), "transaction_date", interest=F.col("amount")) \
        .unionByName(terms(book.penalties, "applied_date", penalties=F.col("penalty_amount"))) \
        .unionByName(terms(book.all_repayments(), "repayment_date", repaid=F.col("repayment_amount"),
                           late_payments=F.coalesce("is_late", F.lit(False)).cast("int")))
    rows = found.join(book.loans.select("loan_id", "customer_id", code("loan_type").alias("loan_type")), "loan_id") \
        .join(book.borrowers.select("customer_id", age_group("dob", as_timestamp(as_of)).alias("age_group")), "customer_id")
    level = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in CUBE_COLUMNS))
    return rows.cube(*CUBE_COLUMNS).agg(
        level.alias("level"), *(F.sum(c).cast(MONEY38).alias(c) for c in ("interest", "penalties", "repaid")),
        F.sum("late_payments").cast("long").alias("late_payments"), F.count_distinct("customer_id").alias("customers")) \
        .select("level", *CUBE_COLUMNS, "interest", "penalties", "repaid", "late_payments", "customers")
