"""Risk reports for past month ends: as the book was known that evening, and as it is known today.

A row counts from the day that it is dated. That evening it was known only if it had also landed.
So every row has two months from which it counts: the one of its date, and the later one of its
date and its landing. Rows are reduced to sums per month before they are spread over the month ends that they count for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.codes import code
from loanbook.functions.dates import month_bounds
from loanbook.functions.numeric import pct
from loanbook.operators import facts
from loanbook.sources.book import LoanBook

MONEY38 = "decimal(38,2)"
#: Updates whose landing is worked out together.
LANDING_BLOCK = 100_000


def month_ends(first: dt.date | str, last: dt.date | str) -> Column:
    """All month ends from the month of ``first`` to that of ``last``."""
    begin, end = month_bounds(first)[0], month_bounds(last)[0]
    return F.transform(F.sequence(F.lit(begin), F.lit(end), F.expr("interval 1 month")), F.last_day)


def counting_from(dated: Column, landed: Column) -> Column:
    """The month end from which a row counts, for each ``view``: known that evening, and restated."""
    return F.array(F.struct(F.lit("known").alias("view"), F.last_day(F.greatest(dated, landed)).alias("since")),
                   F.struct(F.lit("restated").alias("view"), F.last_day(dated).alias("since")))


def landed_updates(updates: DataFrame) -> DataFrame:
    """``updates`` with ``landed``: the latest instant that any row with the same or a lower ``update_id`` names.

    Updates come in the order of their ids. Blocks of ids are scanned apart, and only the blocks in one piece.
    """
    ids = updates.groupBy("update_id").agg(F.max("updated_at").alias("latest")) \
        .withColumn("block", F.floor(F.col("update_id") / LANDING_BLOCK))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = ids.groupBy("block").agg(F.max("latest").alias("latest")).select("block", F.max("latest").over(before).alias("earlier"))
    inside = Window.partitionBy("block").orderBy("update_id").rowsBetween(Window.unboundedPreceding, 0)
    landed = ids.withColumn("inside", F.max("latest").over(inside)).join(blocks, "block") \
        .select("update_id", F.greatest("inside", "earlier").alias("landed"))
    return updates.join(landed, "update_id")


def overdue_ratios(book: LoanBook, ends: Column, days: int = 30) -> DataFrame:
    """``month_end, view, value``: the overdue ratio with the loans' statuses at the end of that day."""
    updates = landed_updates(book.status_updates).where(F.col("status").isNotNull())
    last = F.max(F.struct("updated_at", "update_id", code("status").alias("status"))).alias("last")
    history = updates.withColumn("from", F.explode(counting_from(F.to_date("updated_at"), F.to_date("landed")))) \
        .groupBy("loan_id", "from.view", "from.since").agg(last) \
        .groupBy("loan_id").agg(F.collect_list(F.struct("last", "view", "since")).alias("history"))
    views = F.explode(F.array(F.lit("known"), F.lit("restated"))).alias("view")
    at = book.loans.join(history, "loan_id", "left").select("*", F.explode(ends).alias("month_end")) \
        .where(F.col("start_date") <= F.col("month_end")).select("*", views)
    counted = F.filter("history", lambda h: (h.view == F.col("view")) & (h.since <= F.col("month_end")))
    status = F.coalesce(F.array_max(F.transform(counted, lambda h: h["last"])).status, code("status"))
    late = (F.col("now") == "overdue") & (F.datediff("month_end", "due_date") > days)
    sums = at.select("month_end", "view", "due_date", "loan_amount", status.alias("now")) \
        .where(F.col("now").isin("active", "overdue")).groupBy("month_end", "view").agg(
            F.sum(F.when(late, F.col("loan_amount"))).alias("overdue"), F.sum("loan_amount").alias("total"))
    ratio = (F.col("overdue") * 100).cast("double") / F.col("total").cast("double")
    return sums.select("month_end", "view", F.when(F.col("total") != 0, ratio).alias("value"))


def trailing_fees(book: LoanBook, ends: Column, months: int = 12) -> DataFrame:
    """``month_end, view, value``: ledger fees dated in the ``months`` up to that day."""
    dated = F.col("transaction_date")
    sums = facts.ledger_of_type(book, "penalty").where(dated.isNotNull()) \
        .select(dated.alias("day"), "amount", F.inline(counting_from(dated, F.to_date("recorded_at")))) \
        .groupBy("day", "view", "since").agg(F.sum("amount").alias("amount"))
    counts = F.filter(ends, lambda m: (m >= F.col("since")) & (F.add_months(m, -months) <= F.col("day")))
    return sums.select("view", "amount", F.explode(counts).alias("month_end")).groupBy("month_end", "view") \
        .agg(F.sum("amount").cast("double").alias("value"))


def ever_late_shares(book: LoanBook, ends: Column) -> DataFrame:
    """``month_end, view, value``: percent of the loans with repayments that had paid late by that day."""
    first = book.all_repayments().select(
        "loan_id", "is_late", F.inline(counting_from(F.col("repayment_date"), F.to_date("recorded_at")))) \
        .groupBy("loan_id", "view").agg(F.min("since").alias("paid"), F.min(F.when(F.col("is_late"), F.col("since"))).alias("late"))
    steps = F.array(F.struct(F.col("paid").alias("since"), F.lit(1).alias("loans"), F.lit(0).alias("late_loans")),
                    F.struct(F.col("late").alias("since"), F.lit(0).alias("loans"), F.lit(1).alias("late_loans")))
    counts = first.select("view", F.inline(steps)).groupBy("view", "since").agg(
        F.sum("loans").alias("loans"), F.sum("late_loans").alias("late_loans"))
    return counts.select("*", F.explode(F.filter(ends, lambda m: m >= F.col("since"))).alias("month_end")) \
        .groupBy("month_end", "view").agg(pct(F.sum("late_loans"), F.sum("loans"), 0, 0).cast("double").alias("value"))


REPORTS = {"overdue_ratio": overdue_ratios, "penalties_trailing": trailing_fees, "pct_loans_ever_late": ever_late_shares}


def reports_as_known(book: LoanBook, first: dt.date | str = "2024-01-01", last: dt.date | str = "2025-08-01") -> DataFrame:
    """The risk reports for each month end: ``month_end, report, known_value, restated_value``.

    Both use only rows dated up to that day. The known value also leaves out what landed
    later: repayments and ledger entries land when they are recorded, status updates in the order of their ids. A value is NULL where its report gives
    NULL; every month end has a row for each report.
    """
    ends = month_ends(first, last)
    grid = book.spark.range(1).select(F.explode(ends).alias("month_end")).select(
        "month_end", F.explode(F.array(*map(F.lit, REPORTS))).alias("report"))
    values = None
    for name, report in REPORTS.items():
        rows = report(book, ends).withColumn("report", F.lit(name))
        values = rows if values is None else values.unionByName(rows)
    views = values.groupBy("month_end", "report").agg(*(
        F.max(F.when(F.col("view") == v, F.col("value"))).alias(f"{v}_value") for v in ("known", "restated")))
    return grid.join(views, ["month_end", "report"], "left")
