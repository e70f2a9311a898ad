"""Portfolio reports: borrowers, outstanding principal, interest, punctuality,
fees, overdue shares and profitability.

Every report is a function of a :class:`LoanBook` returning a DataFrame. Code
columns compare ignoring case and trailing spaces. "Open" means a status other
than 'closed' (prepaid and unknown codes are open, NULL is not). "Outstanding"
is the original ``loan_amount``, never reduced by repayments. Every top-k
breaks ties on the id, ascending.

Fact tables are aggregated per loan before they meet loans and borrowers (see
:mod:`loanbook.operators.facts`), and reports that need borrower names join
them last, on one row per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.codes import code, code_in, code_is
from loanbook.functions.dates import AS_OF, add_months, age, age_group, as_timestamp
from loanbook.functions.numeric import int_mean, pct, trunc_ratio
from loanbook.operators import facts
from loanbook.operators.lateness import ALL_DUE, days_late_by_loan
from loanbook.sources.book import LoanBook

MONEY38 = "decimal(38,2)"


def top_named(per_customer: DataFrame, book: LoanBook, order: list, n: int,
              columns: list[str]) -> DataFrame:
    """The first ``n`` known borrowers of ``per_customer`` along ``order``, with names.

    Customers absent from borrowers drop (a semi-join on ids only). The top
    ``n`` is taken per partition and merged (no global sort), and only those
    ``n`` rows, a bound fixed by the caller, are broadcast to pick up the
    stored ``full_name``.
    """
    known = per_customer.join(book.borrowers.select("customer_id"), "customer_id", "left_semi")
    top = known.orderBy(*order).limit(n)
    names = book.borrowers.select("customer_id", "full_name")
    return names.join(F.broadcast(top), "customer_id").orderBy(*order).select(*columns)


# --- borrowers and outstanding principal -----------------------------------

def active_borrowers(book: LoanBook) -> DataFrame:
    """Distinct customers holding at least one open loan."""
    return facts.open_loans(book).agg(
        F.count_distinct("customer_id").cast("long").alias("active_borrowers"))


def active_borrowers_approx(book: LoanBook, lg_config_k: int = 16) -> DataFrame:
    """HLL sketch estimate of :func:`active_borrowers`.

    Each task builds a fixed-size sketch (``2**lg_config_k`` one-byte
    registers, 64 KiB at the default) and only the sketches are merged, so
    the cost does not grow with the number of distinct customers and no
    customer id is shuffled. The relative standard error is about
    ``1.04 / sqrt(2**lg_config_k)``, 0.4% at the default.
    """
    return facts.open_loans(book).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double")
        .alias("active_borrowers_estimate"))


def avg_borrower_age(book: LoanBook, as_of: dt.datetime = AS_OF,
                     loan_types=("personal", "mortgage")) -> DataFrame:
    """Mean borrower age per loan type over open loans, weighted per loan,
    truncated toward zero; NULL ``dob`` is skipped."""
    as_of = as_timestamp(as_of)
    per_customer = facts.open_loans(book).filter(code_in("loan_type", loan_types)) \
        .groupBy("customer_id", code("loan_type").alias("loan_type")) \
        .agg(F.count(F.lit(1)).alias("loans"))
    aged = per_customer.join(book.borrowers.select("customer_id", "dob"), "customer_id") \
        .withColumn("age", age("dob", as_of))
    return aged.groupBy("loan_type").agg(
        F.sum(F.col("age") * F.col("loans")).alias("age_sum"),
        F.sum(F.when(F.col("age").isNotNull(), F.col("loans"))).alias("aged_loans")) \
        .select("loan_type", int_mean(F.col("age_sum"), F.col("aged_loans")).alias("avg_age"))


def top_borrower_by_loan_count(book: LoanBook, n: int = 1) -> DataFrame:
    """The borrower with the most open loans (then the larger principal)."""
    per_customer = facts.open_loans(book).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("loan_amount").cast(MONEY38).alias("total_outstanding"))
    return top_named(per_customer, book,
                     [F.desc("loan_count"), F.desc("total_outstanding"), F.asc("customer_id")], n,
                     ["customer_id", "full_name", "loan_count", "total_outstanding"])


def total_outstanding(book: LoanBook) -> DataFrame:
    """Summed original principal of open loans."""
    return facts.open_loans(book).agg(
        F.sum("loan_amount").cast(MONEY38).alias("total_outstanding_principal"))


def outstanding_by_type(book: LoanBook) -> DataFrame:
    """:func:`total_outstanding` per normalised loan type (NULL its own row)."""
    return facts.open_loans(book).groupBy(code("loan_type").alias("loan_type")).agg(
        F.sum("loan_amount").cast(MONEY38).alias("total_outstanding_principal"))


def top_customers_by_outstanding(book: LoanBook, n: int = 10) -> DataFrame:
    """The ``n`` borrowers with the largest open principal."""
    per_customer = facts.open_loans(book).groupBy("customer_id").agg(
        F.sum("loan_amount").cast(MONEY38).alias("total_outstanding_principal"))
    return top_named(per_customer, book,
                     [F.desc("total_outstanding_principal"), F.asc("customer_id")], n,
                     ["customer_id", "full_name", "total_outstanding_principal"])


# --- interest ----------------------------------------------------------------

def interest_in_year(book: LoanBook, year: int = 2024) -> DataFrame:
    """Ledger interest dated in calendar ``year``."""
    rows = facts.ledger_dated(facts.ledger_of_type(book, "interest"),
                              dt.date(year, 1, 1), dt.date(year + 1, 1, 1))
    return rows.agg(F.sum("amount").cast(MONEY38).alias(f"total_interest_{year}"))


def highest_rate_loan(book: LoanBook, n: int = 1) -> DataFrame:
    """The loan with the highest interest rate, any status."""
    return book.loans.orderBy(F.desc("interest_rate"), F.asc("loan_id")).limit(n) \
        .select("loan_id", "interest_rate")


def avg_monthly_interest(book: LoanBook, loan_type: str = "personal") -> DataFrame:
    """Mean over (customer, year, month) of the mean interest entry of that month."""
    per_loan_month = facts.ledger_of_type(book, "interest") \
        .groupBy("loan_id", F.year("transaction_date").alias("y"),
                 F.month("transaction_date").alias("m")) \
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("rows"))
    loans = book.loans.filter(code_is("loan_type", loan_type)).select("loan_id", "customer_id")
    known = book.borrowers.select("customer_id")
    groups = per_loan_month.join(loans, "loan_id").join(known, "customer_id", "left_semi") \
        .groupBy("customer_id", "y", "m") \
        .agg((F.sum("amount").cast("double") / F.sum("rows")).alias("monthly_interest"))
    return groups.agg(F.avg("monthly_interest").cast("double")
                      .alias(f"avg_monthly_interest_{loan_type.strip().lower()}"))


# --- punctuality -------------------------------------------------------------

def _late_flags_by_loan(book: LoanBook) -> DataFrame:
    return book.all_repayments().groupBy("loan_id").agg(
        F.max(F.col("is_late").cast("int")).alias("has_late"))


def pct_loans_on_time(book: LoanBook) -> DataFrame:
    """Percent of loans with repayments whose non-NULL flags are all on time."""
    return _late_flags_by_loan(book).agg(
        pct(F.count_if(F.col("has_late") == 0), F.count(F.lit(1)), 0, 0)
        .alias("pct_on_time_loans"))


def pct_loans_ever_late(book: LoanBook) -> DataFrame:
    """Percent of loans with repayments that were paid late at least once."""
    return _late_flags_by_loan(book).agg(
        pct(F.count_if(F.col("has_late") == 1), F.count(F.lit(1)), 0, 0)
        .alias("pct_loans_with_late"))


def most_late_customer(book: LoanBook, n: int = 1, fanout: bool = True) -> DataFrame:
    """The borrower with the most late repayments, with the fees linked to them.

    With ``fanout`` a late repayment carrying k fees counts k times (it is
    paired with each fee, or once with none); without it, once.
    """
    fees = book.penalties.filter(F.col("repayment_id").isNotNull()) \
        .groupBy("repayment_id").agg(F.count(F.lit(1)).alias("fee_rows"),
                                     F.sum("penalty_amount").alias("fee_amount"))
    late = book.all_repayments().filter(F.col("is_late")).select("repayment_id", "loan_id")
    weight = F.coalesce(F.col("fee_rows"), F.lit(1)) if fanout else F.lit(1)
    per_loan = late.join(fees, "repayment_id", "left").groupBy("loan_id").agg(
        F.sum(weight).alias("late_count"),
        F.sum(F.coalesce(F.col("fee_amount"), F.lit(0))).alias("total_penalty_paid"))
    per_customer = per_loan.join(book.loans.select("loan_id", "customer_id"), "loan_id") \
        .groupBy("customer_id").agg(
            F.sum("late_count").cast("long").alias("late_count"),
            F.sum("total_penalty_paid").cast(MONEY38).alias("total_penalty_paid"))
    return top_named(per_customer, book,
                     [F.desc("late_count"), F.desc("total_penalty_paid"), F.asc("customer_id")], n,
                     ["customer_id", "full_name", "late_count", "total_penalty_paid"])


def avg_days_late(book: LoanBook, match: str = ALL_DUE) -> DataFrame:
    """Truncated mean days late over (late repayment, instalment) pairs."""
    return days_late_by_loan(book, match).agg(
        trunc_ratio(F.sum("days"), F.sum("pairs")).cast("int").alias("avg_days_late"))


# --- fees and settlement -----------------------------------------------------

def penalties_trailing(book: LoanBook, as_of: dt.datetime = AS_OF, months: int = 12) -> DataFrame:
    """Ledger fees dated on or after ``as_of``'s date minus ``months``; no upper bound."""
    start = add_months(as_timestamp(as_of).date(), -months)
    return facts.ledger_dated(facts.ledger_of_type(book, "penalty"), start) \
        .agg(F.sum("amount").cast(MONEY38).alias(f"total_penalty_last_{months}_months"))


def prepaid_pct_repaid(book: LoanBook) -> DataFrame:
    """Mean over prepaid loans with repayments of repaid amount as percent of principal."""
    prepaid = facts.loans_in_status(book, "prepaid").select("loan_id", "loan_amount")
    per_loan = facts.paid_by_loan(book).join(prepaid, "loan_id") \
        .select(F.try_divide(F.col("total_paid").cast("double") * 100,
                             F.col("loan_amount").cast("double")).alias("pct"))
    return per_loan.agg(F.avg("pct").cast("double").alias("avg_pct_principal_repaid"))


# --- overdue shares ----------------------------------------------------------

def overdue_ratio(book: LoanBook, as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """Principal of overdue loans more than ``days`` past their due date, as a
    percent of active plus overdue principal (unrounded double)."""
    cutoff = as_timestamp(as_of).date() - dt.timedelta(days=days)
    status = code("status")
    overdue = F.sum(F.when((status == "overdue") & (F.col("due_date") < F.lit(cutoff)),
                           F.col("loan_amount")))
    return facts.loans_in_status(book, "active", "overdue").agg(overdue.alias("o"), F.sum("loan_amount").alias("t")).select(
        F.when(F.col("t") != 0, (F.col("o") * 100).cast("double") / F.col("t").cast("double"))
        .alias(f"pct_overdue_{days}d"))


def _overdue_shares(grouped) -> DataFrame:
    return grouped.agg(
        F.sum(F.col("overdue_amount")).cast(MONEY38).alias("overdue_amount"),
        F.sum(F.col("total_amount")).cast(MONEY38).alias("total_amount"))


def overdue_by_age_group(book: LoanBook, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Overdue against total principal per borrower age band, all statuses."""
    as_of = as_timestamp(as_of)
    per_customer = book.loans.groupBy("customer_id").agg(
        F.sum(F.when(code("status") == "overdue", F.col("loan_amount")).otherwise(0))
        .alias("overdue_amount"),
        F.sum("loan_amount").alias("total_amount"))
    banded = per_customer.join(book.borrowers.select("customer_id", "dob"), "customer_id") \
        .withColumn("age_group", age_group("dob", as_of))
    out = _overdue_shares(banded.groupBy("age_group"))
    return out.withColumn("pct_overdue", pct(F.col("overdue_amount"), F.col("total_amount")))


def overdue_by_loan_type(book: LoanBook) -> DataFrame:
    """Overdue share of all principal per normalised loan type, highest first."""
    rows = book.loans.select(
        code("loan_type").alias("loan_type"),
        F.when(code("status") == "overdue", F.col("loan_amount")).otherwise(0)
        .alias("overdue_amount"),
        F.col("loan_amount").alias("total_amount"))
    out = _overdue_shares(rows.groupBy("loan_type"))
    return out.withColumn("pct_overdue", pct(F.col("overdue_amount"), F.col("total_amount"))) \
        .orderBy(F.desc_nulls_last("pct_overdue"), F.asc_nulls_first("loan_type"))


# --- profitability -------------------------------------------------------------

def monthly_net_interest(book: LoanBook) -> DataFrame:
    """Ledger interest minus fees charged, per calendar month that has interest."""
    interest = facts.ledger_of_type(book, "interest").groupBy(
        F.year("transaction_date").alias("year"), F.month("transaction_date").alias("tran_date")) \
        .agg(F.sum("amount").alias("interest"))
    fees = book.penalties.groupBy(
        F.year("applied_date").alias("year"), F.month("applied_date").alias("tran_date")) \
        .agg(F.sum("penalty_amount").alias("fees"))
    joined = interest.join(
        fees, (interest.year == fees.year) & (interest.tran_date == fees.tran_date), "left")
    return joined.select(
        interest.year.cast("int").alias("year"), interest.tran_date.cast("int").alias("tran_date"),
        (F.col("interest") - F.coalesce(F.col("fees"), F.lit(0))).cast(MONEY38)
        .alias("net_interest_income")) \
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("tran_date"))


def interest_margin_by_type(book: LoanBook) -> DataFrame:
    """All-time ledger interest as a percent of all principal, per loan type."""
    typed = book.loans.select("loan_id", code("loan_type").alias("loan_type"), "loan_amount")
    interest = facts.interest_by_loan(book).join(typed, "loan_id") \
        .groupBy("loan_type").agg(F.sum("interest").cast(MONEY38).alias("total_interest"))
    principal = typed.groupBy("loan_type").agg(
        F.sum("loan_amount").cast(MONEY38).alias("total_principal"))
    return interest.join(principal, "loan_type").select(
        "loan_type", "total_interest", "total_principal",
        pct(F.col("total_interest"), F.col("total_principal")).alias("profit_margin_pct"))


def top_profitable_customers(book: LoanBook, n: int = 5) -> DataFrame:
    """Borrowers with the highest interest minus fees, among those with interest."""
    interest = facts.ledger_of_type(book, "interest").select(
        "loan_id", F.col("amount").alias("interest"), F.lit(1).alias("interest_rows"),
        F.lit(0).cast("decimal(18,2)").alias("fees"))
    fees = book.penalties.select(
        "loan_id", F.lit(0).cast("decimal(18,2)").alias("interest"),
        F.lit(0).alias("interest_rows"), F.col("penalty_amount").alias("fees"))
    per_loan = interest.unionByName(fees).groupBy("loan_id").agg(
        F.sum("interest").alias("interest"), F.sum("interest_rows").alias("interest_rows"),
        F.sum("fees").alias("fees"))
    per_customer = per_loan.join(book.loans.select("loan_id", "customer_id"), "loan_id") \
        .groupBy("customer_id").agg(
            F.sum("interest").alias("interest"), F.sum("interest_rows").alias("interest_rows"),
            F.sum("fees").alias("fees")) \
        .filter(F.col("interest_rows") > 0) \
        .select("customer_id", (F.col("interest") - F.col("fees")).cast(MONEY38).alias("net_profit"))
    return top_named(per_customer, book, [F.desc("net_profit"), F.asc("customer_id")], n,
                     ["customer_id", "full_name", "net_profit"])


def rate_cut_impact(book: LoanBook, loan_type: str = "mortgage", cut: str = "0.01") -> DataFrame:
    """Principal of ``loan_type`` loans times ``cut``, against all-time interest."""
    loans = book.loans.filter(code_is("loan_type", loan_type))
    interest = facts.interest_by_loan(book).join(loans.select("loan_id"), "loan_id") \
        .agg(F.sum("interest").cast(MONEY38).alias("total_interest"))
    places = len(cut.split(".")[1]) if "." in cut else 0
    cut_lit = F.lit(cut).cast(f"decimal({places + 1},{places})")
    loss = loans.agg((F.sum("loan_amount") * cut_lit).cast(f"decimal(38,{2 + places})")
                     .alias("estimated_interest_loss"))
    return interest.crossJoin(loss).select(
        "total_interest", "estimated_interest_loss",
        pct(F.col("estimated_interest_loss"), F.col("total_interest"), 2 + places, 2)
        .alias("pct_loss"))
