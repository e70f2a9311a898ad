"""Insert rules for repayment and fee batches.

Applied to a batch (the rows being inserted) against the current loan book:

* :func:`flag_partial_repayments` marks a payment partial when it pays less
  than the instalment its ``schedule_id`` names.
* :func:`mark_overdue` turns a loan 'overdue' when the batch holds a late
  payment more than ``days`` after a due date of the loan, and
  :func:`status_changes` logs each resulting status change.
* :func:`high_penalty_alerts` raises an alert for each fee above a tenth of
  its loan's principal.

All are set-based joins; a loan's lateness test is reduced to one comparison
per loan (latest late payment against the earliest instalment) before it
meets the loan table, so a hot loan adds one row, not one per payment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.codes import code
from loanbook.functions.dates import AS_OF, as_of_lit
from loanbook.operators.lateness import ALL_DUE, LINKED
from loanbook.sources.book import LoanBook

ALERT_TEXT = "Penalty exceeds 10% of loan principal. Penalty: "
ALERT_JOIN = " / Loan principal: "


def with_instalments(batch: DataFrame, schedule: DataFrame) -> DataFrame:
    """The batch beside the instalment that each ``schedule_id`` names.

    Adds its ``_due_loan``, ``_due`` date and ``_expected`` amount, NULL where there is none.
    """
    named = schedule.select("schedule_id", F.col("loan_id").alias("_due_loan"), F.col("due_date").alias("_due"),
                            F.col("expected_amount").alias("_expected"))
    return batch.join(named, "schedule_id", "left").select(*batch.columns, "_due_loan", "_due", "_expected")


def flag_partial_repayments(batch: DataFrame, schedule: DataFrame) -> DataFrame:
    """The batch with ``is_partial`` set where the payment is below its instalment.

    A true flag is never cleared; rows whose ``schedule_id`` is NULL or names
    no instalment keep their delivered flag. The instalment's loan is not
    compared with the payment's.
    """
    return flag_short_payments(with_instalments(batch, schedule))


def flag_short_payments(named: DataFrame) -> DataFrame:
    """:func:`flag_partial_repayments` for a batch that has its instalments beside it."""
    short = F.col("_expected").isNotNull() & (F.col("repayment_amount") < F.col("_expected"))
    return named.withColumn("is_partial", F.when(short, F.lit(True)).otherwise(F.col("is_partial"))) \
        .drop("_due_loan", "_due", "_expected")


def late_for_instalment(named: DataFrame, days: int = 30) -> DataFrame:
    """``loan_id`` of loans with a late payment more than ``days`` after the instalment of the loan that it names.

    ``named`` is a batch that has its instalments beside it (:func:`with_instalments`).
    """
    late = F.col("is_late") & (F.col("loan_id") == F.col("_due_loan")) & (F.datediff("repayment_date", "_due") > days)
    return named.filter(late).select("loan_id").distinct()


def overdue_candidates(batch: DataFrame, schedule: DataFrame, days: int = 30,
                       match: str = ALL_DUE) -> DataFrame:
    """``loan_id`` of loans with a late batch payment more than ``days`` after
    a due date: any instalment of the loan (``all_due``) or the named one
    (``linked``)."""
    late = batch.filter(F.col("is_late"))
    if match == LINKED:
        return late_for_instalment(with_instalments(late, schedule), days)
    if match != ALL_DUE:
        raise ValueError(f"unknown match mode {match!r}")
    latest = late.groupBy("loan_id").agg(F.max("repayment_date").alias("latest"))
    first_due = schedule.groupBy("loan_id").agg(F.min("due_date").alias("first_due"))
    return latest.join(first_due, "loan_id") \
        .filter(F.datediff("latest", "first_due") > days).select("loan_id")


def mark_overdue(loans: DataFrame, candidates: DataFrame) -> DataFrame:
    """The next loan snapshot: candidates whose status is neither 'overdue' nor
    NULL become 'overdue' (closed and prepaid loans included).

    Adds ``_old_status`` (normalised) and ``_changed`` for the audit step.
    """
    hit = candidates.select("loan_id", F.lit(True).alias("_hit"))
    status = code("status")
    changed = F.coalesce(F.col("_hit"), F.lit(False)) & status.isNotNull() & (status != "overdue")
    return loans.join(hit, "loan_id", "left") \
        .withColumn("_changed", changed) \
        .withColumn("_old_status", status) \
        .withColumn("status", F.when(F.col("_changed"), F.lit("overdue")).otherwise(F.col("status"))) \
        .drop("_hit")


def status_changes(before: DataFrame, after: DataFrame, as_of: dt.datetime = AS_OF,
                   changed_by: str | None = None) -> DataFrame:
    """History rows for loans whose status differs between two snapshots.

    Changes to or from NULL are not logged (the comparison is not
    NULL-safe); codes compare in normal form.
    """
    old = before.select("loan_id", code("status").alias("old_status"))
    new = after.select("loan_id", code("status").alias("new_status"))
    return old.join(new, "loan_id").filter(F.col("old_status") != F.col("new_status")).select(
        "loan_id", "old_status", "new_status", as_of_lit(as_of).alias("changed_at"),
        F.lit(changed_by).cast("string").alias("changed_by"))


def overdue_history(marked: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """History rows of :func:`mark_overdue` (only the loans it changed)."""
    return marked.filter(F.col("_changed")).select(
        "loan_id", F.col("_old_status").alias("old_status"), F.lit("overdue").alias("new_status"),
        as_of_lit(as_of).alias("changed_at"), F.lit(None).cast("string").alias("changed_by"))


def repayment_rules(book: LoanBook, batch: DataFrame, as_of: dt.datetime = AS_OF,
                    days: int = 30, match: str = ALL_DUE) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the repayment insert rules: ``(flagged batch, next loans, history rows)``."""
    flagged = flag_partial_repayments(batch, book.schedule)
    marked = mark_overdue(book.loans, overdue_candidates(batch, book.schedule, days, match))
    history = overdue_history(marked, as_of)
    next_loans = marked.drop("_changed", "_old_status")
    return flagged, next_loans, history


def high_penalty_alerts(batch: DataFrame, loans: DataFrame, as_of: dt.datetime = AS_OF,
                        threshold: str = "0.1") -> DataFrame:
    """One alert per batch fee strictly above ``threshold`` times its loan's principal.

    The fees of a hot loan are split over tasks by adaptive execution.
    """
    principal = loans.select("loan_id", "loan_amount")
    limit = F.col("loan_amount") * F.lit(threshold).cast("decimal(4,3)")
    joined = batch.join(principal, "loan_id")
    return joined.filter(F.col("penalty_amount") > limit).select(
        "loan_id", "penalty_id",
        F.concat(F.lit(ALERT_TEXT), F.col("penalty_amount").cast("decimal(18,2)").cast("string"),
                 F.lit(ALERT_JOIN), F.col("loan_amount").cast("decimal(18,2)").cast("string"))
        .alias("alert_message"),
        as_of_lit(as_of).alias("created_at"))
