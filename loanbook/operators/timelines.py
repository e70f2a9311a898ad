"""The book over time: running balances, status periods, arrears and loan cohorts.

Windows run over a loan's days, months or instalments, which the calendar and
the loan's term bound, never over all entries of a busy loan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.codes import code
from loanbook.functions.dates import AS_OF, as_date, month_bounds
from loanbook.operators import facts
from loanbook.operators.views import daily_balance
from loanbook.sources.book import LoanBook

MONEY38 = "decimal(38,2)"


def running_balance(book: LoanBook) -> DataFrame:
    """Per loan and day with entries: the day's net change and the balance after it.

    The balance is all dated disbursements so far minus all repayments, by
    booking date. Entries without a date change no balance.
    """
    so_far = Window.partitionBy("loan_id").orderBy("balance_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily_balance(book).where(F.col("balance_date").isNotNull()).select(
        "loan_id", "customer_id", "balance_date", "net_change",
        F.sum("net_change").over(so_far).cast(MONEY38).alias("balance"))


def _neighbour(rows: DataFrame, value: str, before: bool) -> DataFrame:
    """``rows`` with ``near``: ``value`` in the loan's row before (or after) by time ``at``.

    The rows of one ``month`` are compared among themselves; only one row per
    month is compared over all months, so a loan with very many rows is split.
    """
    order = F.col("at") if before else F.desc("at")
    inside = Window.partitionBy("loan_id", "month").orderBy(order)
    edge = (F.max_by if before else F.min_by)(value, "at")
    months = Window.partitionBy("loan_id").orderBy(F.col("month") if before else F.desc("month"))
    outside = rows.groupBy("loan_id", "month").agg(edge.alias("edge")) \
        .select("loan_id", "month", F.lag("edge").over(months).alias("outside"))
    return rows.withColumn("inside", F.lag(value).over(inside)).join(outside, ["loan_id", "month"]) \
        .withColumn("near", F.coalesce("inside", "outside")).drop("inside", "outside")


def status_timeline(book: LoanBook) -> DataFrame:
    """Each loan's periods of unchanged status: ``loan_id, status, valid_from, valid_to``.

    The first period has the stored status and no start, the last one no end.
    Of updates at one instant the highest ``update_id`` counts, then the last
    status in code-point order. Updates without a status are left out.
    """
    stored = book.loans.select("loan_id", code("status").alias("stored"))
    updates = book.status_updates.where(F.col("status").isNotNull()) \
        .groupBy("loan_id", F.col("updated_at").alias("at")) \
        .agg(F.max(F.struct("update_id", code("status").alias("status"))).alias("last")) \
        .select("loan_id", "at", F.trunc("at", "month").alias("month"), F.col("last.status").alias("status"))
    known = _neighbour(updates, "status", before=True).join(stored, "loan_id")
    changes = known.where(~F.coalesce("near", "stored").eqNullSafe(F.col("status"))) \
        .select("loan_id", "at", "month", "status")
    later = _neighbour(changes, "at", before=False).select(
        "loan_id", "status", F.col("at").alias("valid_from"), F.col("near").alias("valid_to"))
    first = stored.join(changes.groupBy("loan_id").agg(F.min("at").alias("valid_to")), "loan_id", "left").select(
        "loan_id", F.col("stored").alias("status"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to")
    return first.unionByName(later)


def instalment_arrears(book: LoanBook, as_of: dt.datetime = AS_OF) -> DataFrame:
    """What each instalment still owes when a loan's payments cover the oldest instalments first.

    All payments of a loan count, whichever instalment they name. Money beyond
    the last instalment is not shown.
    """
    today = F.lit(as_date(as_of))
    earlier = Window.partitionBy("loan_id").orderBy("due_date", "installment_no", "schedule_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(MONEY38)
    rest = F.coalesce("total_paid", zero) - F.coalesce(F.sum("expected_amount").over(earlier), zero)
    rows = book.schedule.join(facts.paid_by_loan(book), "loan_id", "left") \
        .withColumn("paid_amount", F.least("expected_amount", F.greatest(rest, zero)).cast(MONEY38)) \
        .withColumn("unpaid_amount", (F.col("expected_amount") - F.col("paid_amount")).cast(MONEY38))
    late = (F.col("unpaid_amount") > 0) & (F.col("due_date") < today)
    return rows.select(
        "schedule_id", "loan_id", "due_date", "expected_amount", "paid_amount", "unpaid_amount",
        F.when(late, F.datediff(today, "due_date")).otherwise(0).alias("days_past_due"))


def cohort_vintages(book: LoanBook, last_month: dt.date | str = "2025-09-01") -> DataFrame:
    """Per month in which loans started and month since: money repaid and loans that ever paid late.

    Payments before a loan's start count in its first month. Months without
    payments have rows too.
    """
    last, end = month_bounds(last_month)
    loans = book.loans.select("loan_id", "loan_amount", F.trunc("start_date", "month").alias("cohort")) \
        .where(F.col("cohort") <= F.lit(last))
    paid = book.all_repayments().where(F.col("repayment_date") < F.lit(end)) \
        .groupBy("loan_id", F.trunc("repayment_date", "month").alias("month")) \
        .agg(F.sum("repayment_amount").alias("repaid"), F.max(F.coalesce("is_late", F.lit(False))).alias("late"))
    placed = paid.join(loans, "loan_id").withColumn("month", F.greatest("month", "cohort"))
    first_late = placed.where("late").groupBy("cohort", "loan_id").agg(F.min("month").alias("month"))
    terms = placed.select("cohort", "month", "repaid", F.lit(0).alias("late_loans")).unionByName(
        first_late.select("cohort", "month", F.lit(0).cast(MONEY38).alias("repaid"), F.lit(1).alias("late_loans")))
    sums = terms.groupBy("cohort", "month").agg(F.sum("repaid").alias("repaid"), F.sum("late_loans").alias("late_loans"))
    grid = loans.groupBy("cohort").agg(F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("principal")) \
        .withColumn("month", F.explode(F.sequence("cohort", F.lit(last), F.expr("interval 1 month"))))
    so_far = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(sums, ["cohort", "month"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"),
        F.months_between("month", "cohort").cast("int").alias("months_on_book"),
        "loans", F.col("principal").cast(MONEY38).alias("principal"),
        F.coalesce(F.sum("repaid").over(so_far), F.lit(0)).cast(MONEY38).alias("repaid"),
        F.coalesce(F.sum("late_loans").over(so_far), F.lit(0)).alias("late_loans"))


def arrears_roll_rates(book: LoanBook, first_month: dt.date | str = "2024-01-01",
                       last_month: dt.date | str = "2025-08-01") -> DataFrame:
    """How many loans, and how much principal, moved between the stages of arrears in each month.

    Payments cover the oldest instalments first, so a loan is as late as its oldest instalment that the money up to
    the month's end does not cover. A loan that started in the month comes from no stage. Each loan is read once, with lists of
    its instalments and of its payments per month.
    """
    first, last = month_bounds(first_month)[0], month_bounds(last_month)[0]
    ends = F.transform(F.sequence(F.add_months(F.lit(first), -1), F.lit(last), F.expr("interval 1 month")), F.last_day)
    so_far = Window.partitionBy("loan_id").orderBy("due_date").rangeBetween(Window.unboundedPreceding, 0)
    owed = book.schedule.groupBy("loan_id", "due_date").agg(F.sum("expected_amount").alias("expected")) \
        .withColumn("owed", F.sum("expected").over(so_far).cast(MONEY38)) \
        .groupBy("loan_id").agg(F.collect_list(F.struct("due_date", "owed")).alias("instalments"))
    paid = book.all_repayments().groupBy("loan_id", F.last_day("repayment_date").alias("month")) \
        .agg(F.sum("repayment_amount").cast(MONEY38).alias("paid")) \
        .groupBy("loan_id").agg(F.collect_list(F.struct("month", "paid")).alias("payments"))

    def money(end: F.Column) -> F.Column:
        up_to = F.aggregate(F.filter("payments", lambda p: p.month <= end), F.lit(0).cast(MONEY38),
                            lambda total, p: (total + p.paid).cast(MONEY38))
        return F.struct(end.alias("end"), F.coalesce(up_to, F.lit(0)).alias("money"))

    def stage(at: F.Column) -> F.Column:
        open_ = F.filter("instalments", lambda i: (i.due_date < at.end) & (i.owed > at.money))
        days = F.coalesce(F.datediff(at.end, F.array_min(F.transform(open_, lambda i: i.due_date))), F.lit(0))
        return F.when(days == 0, "current").when(days <= 30, "1-30").when(days <= 60, "31-60") \
            .when(days <= 90, "61-90").otherwise("over 90")

    stages = book.loans.join(owed, "loan_id", "left").join(paid, "loan_id", "left") \
        .select("loan_amount", "start_date", F.transform(
            F.transform(ends, money), lambda at: F.struct(at.end.alias("end"), stage(at).alias("stage"))).alias("stages"))
    moves = F.transform(F.sequence(F.lit(1), F.size("stages") - 1), lambda i: F.struct(
        F.get("stages", i).end.alias("end"), F.get("stages", i - 1).stage.alias("before"), F.get("stages", i).stage.alias("to_stage")))
    return stages.select("loan_amount", "start_date", F.inline(moves)).where(F.col("start_date") <= F.col("end")).groupBy(
        F.date_format("end", "yyyy-MM").alias("month"),
        F.when(F.trunc("start_date", "month") < F.trunc("end", "month"), F.col("before")).alias("from_stage"), "to_stage") \
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").cast(MONEY38).alias("principal"))
