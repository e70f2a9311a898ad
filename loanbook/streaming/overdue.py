"""Loans that fall overdue because time passes, from a stream of payments.

Payments arrive as Parquet files, and Spark's streaming aggregation keeps the sum of each loan and landing day
in the query's checkpoint. Closing a day compares what had landed by each day with what was
due by then, so a loan without any payment is found as well. What a day's end decides
depends only on what had landed by then, however the files came in batches. A day is closed once all its
payments have landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.codes import code
from loanbook.functions.dates import as_date
from loanbook.operators.lateness import GRACE_DAYS, first_days_short
from loanbook.plans.refresh import AggregateSpec
from loanbook.plans.servicing import HISTORY, LOANS, append_numbered
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook
from loanbook.sources.storage import RUN_COLUMN, TableStore
from loanbook.streaming.aggregates import current_groups, run_aggregate_stream

OVERDUE = "overdue_by_time"
OVERDUE_LOANS = T.StructType([T.StructField("loan_id", T.LongType()), T.StructField("old_status", T.StringType()),
                              T.StructField("overdue_on", T.DateType())])


def _landed_sums(payments: DataFrame) -> DataFrame:
    return payments.groupBy("loan_id", F.to_date("recorded_at").alias("day")).agg(
        F.sum("repayment_amount").alias("value"), F.count(F.lit(1)).alias("n"))


_SUMS = T.StructType([T.StructField("loan_id", T.LongType()), T.StructField("day", T.DateType()),
                      T.StructField("value", T.DecimalType(38, 2)), T.StructField("n", T.LongType())])
LANDED_PAYMENTS = AggregateSpec(_landed_sums, _SUMS, ("loan_id", "day"), _SUMS)


def close_days(book: LoanBook, store: TableStore, landed: DataFrame, today: dt.date | str,
               grace_days: int = GRACE_DAYS) -> DataFrame:
    """Mark the loans that fell short up to ``today`` and are neither overdue, closed nor without a status.

    Writes the next loan snapshot and a history row for each loan; running the same day again
    replaces both. Returns the loans that this run changed.
    """
    run_id = as_date(today).isoformat()
    loans = store.current(LOANS, S.LOAN_ACCOUNTS, before=run_id)
    loans = book.loans if loans is None else loans
    status = code("status")
    short = loans.where(status.isNotNull() & ~status.isin("overdue", "closed")).join(
        first_days_short(landed, book.schedule, as_date(today), grace_days), "loan_id")
    marked = store.append(OVERDUE, short.select("loan_id", status.alias("old_status"), F.col("day").alias("overdue_on")), run_id)
    history = marked.select("loan_id", "old_status", F.lit("overdue").alias("new_status"),
                            F.col("overdue_on").cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("string").alias("changed_by"))
    append_numbered(store, HISTORY, history, "history_id", ["overdue_on", "loan_id"], run_id)
    hit = marked.select("loan_id", F.lit("overdue").alias("now"))
    store.write_snapshot(LOANS, loans.join(hit, "loan_id", "left").withColumn("status", F.coalesce("now", "status"))
                         .select(*S.LOAN_ACCOUNTS.fieldNames()), run_id)
    return marked


def stream_overdue_by_time(book: LoanBook, landing: str, root: str, today: dt.date | str, max_files: int = 1) -> DataFrame:
    """Read the payments now in ``landing``, in either format, close all days up to ``today`` and stop.

    Returns every loan marked so far: ``loan_id, old_status, overdue_on``. Calling it again with the same
    ``root`` resumes; a loan is marked once, and later payments don't undo it.
    """
    store = run_aggregate_stream(book.spark, landing, S.REPAYMENTS, LANDED_PAYMENTS, root, max_files)
    close_days(book, store, current_groups(store, LANDED_PAYMENTS.sums), today)
    return store.read(OVERDUE, OVERDUE_LOANS).drop(RUN_COLUMN)
