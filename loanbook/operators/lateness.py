"""Days late of late repayments, measured against instalments.

Two ways to measure:

* ``all_due``: each late repayment pairs with *every* instalment of its loan
  due on or before the payment date, and each pair gives
  ``repayment_date - due_date`` days.
* ``linked``: each late repayment of the current format pairs only with the
  instalment its ``schedule_id`` names, when that instalment belongs to the
  same loan and fell due on or before the payment.

The ``all_due`` sum is computed without materialising the pairs. A loan with
many instalments and many payments (a revolving line) would otherwise blow
up quadratically inside one task. For a payment on day ``r`` in year ``Y``:

    pairs = N(<Y) + N(Y, <= r)
    days  = N(<Y) * r - D(<Y) + sum over same-year instalments of (r - due)

where ``N`` and ``D`` count instalments and sum their due dates (as day
numbers). Summed over the payments of one loan and year, the ``<Y`` part
needs only the payments' count and day-number sum, and ``N(<Y)``, ``D(<Y)``
come from a range window over the loan's instalment and payment years (a few
dozen rows per loan, bounded by the calendar, not by the data). The
same-year part joins on ``(loan_id, year)``, so a payment meets at most the
instalment dates of one year; repeated payments of the same loan and day are
folded into a multiplicity first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.partitions import spread
from loanbook.sources.book import LoanBook

ALL_DUE = "all_due"
LINKED = "linked"
#: An instalment counts as unpaid once it is more than so many days past its due date.
GRACE_DAYS = 30


def _day_number(col: str) -> F.Column:
    return F.datediff(F.col(col), F.lit("1970-01-01").cast("date")).cast("long")


def late_rows(book: LoanBook, include_archive: bool = True) -> DataFrame:
    """Repayment rows flagged late (NULL is not late), repeats included."""
    rows = book.all_repayments() if include_archive else book.repayments
    return rows.filter(F.col("is_late"))


def days_late_by_loan(book: LoanBook, match: str = ALL_DUE) -> DataFrame:
    """``loan_id, pairs, days`` for every loan with at least one pair."""
    if match == LINKED:
        return _linked_by_loan(book)
    if match != ALL_DUE:
        raise ValueError(f"unknown match mode {match!r}")

    late = late_rows(book).withColumn("r", _day_number("repayment_date")) \
        .withColumn("y", F.year("repayment_date"))
    per_day = book.schedule.groupBy("loan_id", "due_date").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("d", _day_number("due_date")) \
        .withColumn("y", F.year("due_date"))

    # Earlier years: per (loan, year), instalment counts and due-day sums of all
    # earlier years, from a range window over the loan's instalment and payment
    # years (a few dozen rows per loan, bounded by the calendar).
    zero = F.lit(0).cast("long")
    instalment_years = per_day.groupBy("loan_id", "y").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("d")).alias("dsum")) \
        .select("loan_id", "y", "n", "dsum", zero.alias("m"), zero.alias("rsum"))
    payment_years = late.groupBy("loan_id", "y").agg(
        F.count(F.lit(1)).alias("m"), F.sum("r").alias("rsum")) \
        .select("loan_id", "y", zero.alias("n"), zero.alias("dsum"), "m", "rsum")
    earlier_years = Window.partitionBy("loan_id").orderBy("y") \
        .rangeBetween(Window.unboundedPreceding, -1)
    earlier = instalment_years.unionByName(payment_years) \
        .groupBy("loan_id", "y").agg(F.sum("n").alias("n"), F.sum("dsum").alias("dsum"),
                                     F.sum("m").alias("m"), F.sum("rsum").alias("rsum")) \
        .withColumn("n_before", F.coalesce(F.sum("n").over(earlier_years), zero)) \
        .withColumn("d_before", F.coalesce(F.sum("dsum").over(earlier_years), zero)) \
        .filter(F.col("m") > 0) \
        .select("loan_id",
                (F.col("n_before") * F.col("m")).alias("pairs"),
                (F.col("n_before") * F.col("rsum") - F.col("d_before") * F.col("m")).alias("days"))

    # The payment's own year: instalments of that year due on or before it.
    late_days = late.groupBy("loan_id", "repayment_date", "r", "y") \
        .agg(F.count(F.lit(1)).alias("mult"))
    same_year = late_days.alias("p").join(
        per_day.alias("s"),
        (F.col("p.loan_id") == F.col("s.loan_id")) & (F.col("p.y") == F.col("s.y"))
        & (F.col("s.due_date") <= F.col("p.repayment_date"))) \
        .select(F.col("p.loan_id").alias("loan_id"),
                (F.col("p.mult") * F.col("s.n")).alias("pairs"),
                (F.col("p.mult") * F.col("s.n") * (F.col("p.r") - F.col("s.d"))).alias("days"))

    return earlier.unionByName(same_year).groupBy("loan_id") \
        .agg(F.sum("pairs").alias("pairs"), F.sum("days").alias("days")) \
        .filter(F.col("pairs") > 0)


def _linked_by_loan(book: LoanBook) -> DataFrame:
    late = late_rows(book, include_archive=False).filter(F.col("schedule_id").isNotNull())
    s = book.schedule.select("schedule_id", "loan_id", "due_date")
    return late.join(s, ["schedule_id", "loan_id"]) \
        .filter(F.col("due_date") <= F.col("repayment_date")) \
        .groupBy("loan_id") \
        .agg(F.count(F.lit(1)).alias("pairs"),
             F.sum(F.datediff("repayment_date", "due_date").cast("long")).alias("days"))


def first_days_short(landed: DataFrame, schedule: DataFrame, last_day: dt.date, grace_days: int = GRACE_DAYS) -> DataFrame:
    """``loan_id, day``: the first day, up to ``last_day``, on which less had landed than was due by then.

    ``landed`` has the payments that landed on each ``day`` as ``value``. Due are the instalments more than
    ``grace_days`` past their due date. Both change on a few days only, and the sums run over those days.
    One shuffle brings the rows of a loan together for the sums of its days and for the running sum.
    """
    owed = schedule.select("loan_id", F.date_add("due_date", grace_days + 1).alias("day"), (-F.col("expected_amount")).alias("value"))
    changes = owed.unionByName(landed.select("loan_id", "day", "value")).where(F.col("day") <= F.lit(last_day))
    days = spread(changes, schedule.count() + landed.count(), "loan_id") \
        .groupBy("loan_id", "day").agg(F.sum("value").alias("value"))
    so_far = Window.partitionBy("loan_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("ahead", F.sum("value").over(so_far)).where("ahead < 0") \
        .groupBy("loan_id").agg(F.min("day").alias("day"))
