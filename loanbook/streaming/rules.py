"""Repayment and fee insert rules applied to streams.

Repayments and fees arrive as Parquet files in two landing folders and are
read with ``readStream`` (oldest files first). Each micro-batch is handled
by ``foreachBatch``:

* repayments: flag partial payments, mark loans overdue against the loan
  snapshot left by the *previous* batches, append the flagged batch, the
  status-history rows and this batch's snapshot changes (the loans whose
  status it changed; the snapshot is the base table plus these changes).
  Each batch is joined with the instalments once, for both rules.
  The first due date of each loan is stored at the start, so that batches
  need not look for it among the instalments, and the changes of earlier
  batches are merged from time to time;
* fees: raise alerts for fees above a tenth of principal and append the
  batch and the alerts.

Every write of batch ``k`` goes to a partition or version named ``k``, and
batch ``k`` reads only versions before ``k``, so a replayed batch (the
sink is at-least-once) rewrites the same rows instead of adding to them,
and a stop and restart on the same checkpoints loses and repeats nothing.
No watermark is used: the rules work on business dates and keep no state
besides the loan snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.partitions import spread, task_count
from loanbook.operators import rules
from loanbook.operators.lateness import ALL_DUE, LINKED
from loanbook.plans.servicing import ALERTS, FEES, HISTORY, REPAYMENTS, append_numbered
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook
from loanbook.sources.storage import TableStore

LOAN_CHANGES = "loan_status_changes"
MERGED_CHANGES = "merged_loan_status_changes"
FIRST_DUE = "first_due_dates"
#: After so many micro-batches their loan changes are merged, one row for each loan.
MERGE_AFTER = 16


def _tag(batch_id: int) -> str:
    return f"{batch_id:010d}"


def changed_loans(store: TableStore, batch_id: int | None = None) -> DataFrame:
    """The loans changed before ``batch_id`` (by all batches when None), as the last of them left each.

    Reads the last merged version and the few batches after it.
    """
    columns = S.LOAN_ACCOUNTS.fieldNames()
    changes = store.read(LOAN_CHANGES, S.LOAN_ACCOUNTS)
    if batch_id is None:
        merged = store.current_version(MERGED_CHANGES)
    else:
        changes = changes.filter(F.col("run_id") < _tag(batch_id))
        last = (batch_id - 1) // MERGE_AFTER * MERGE_AFTER
        merged = _tag(last) if last > 0 else None
    if merged is not None:
        changes = changes.filter(F.col("run_id") >= merged).unionByName(
            store.snapshot(MERGED_CHANGES, merged, S.LOAN_ACCOUNTS).withColumn("run_id", F.lit("")))
    return changes.groupBy("loan_id").agg(F.max_by(F.struct(*columns), "run_id").alias("last")) \
        .select(*[F.col(f"last.{c}").alias(c) for c in columns])


def loans_as_of_batch(store: TableStore, loans: DataFrame, batch_id: int | None = None) -> DataFrame:
    """The loan snapshot after every batch before ``batch_id`` (all batches when None).

    The snapshot is the base loan table with, per loan, the status written by
    the latest batch that changed it. Batches write only the loans they
    change, so a micro-batch costs the size of its changes, not of the table.
    """
    latest = changed_loans(store, batch_id).select("loan_id", F.col("status").alias("_new_status"))
    return loans.join(latest, "loan_id", "left") \
        .withColumn("status", F.when(F.col("_new_status").isNotNull(), F.col("_new_status"))
                    .otherwise(F.col("status"))) \
        .select(*S.LOAN_ACCOUNTS.fieldNames())


def repayment_batch_handler(book: LoanBook, store: TableStore, as_of, match: str):
    due = book.schedule
    if match == ALL_DUE:
        due = store.append(FIRST_DUE, due.groupBy("loan_id").agg(F.min("due_date").alias("due_date")), "start")
    instalments, loan_tasks = book.schedule.count(), task_count(store.spark, book.loans.count())

    def handle(batch: DataFrame, batch_id: int) -> None:
        size = instalments + batch.count()
        named = rules.with_instalments(*[spread(rows, size, "schedule_id") for rows in (batch, book.schedule)]).persist()
        store.append(REPAYMENTS, rules.flag_short_payments(named), _tag(batch_id))
        candidates = rules.late_for_instalment(named) if match == LINKED else rules.overdue_candidates(named, due, match=match)
        current = loans_as_of_batch(store, book.loans, batch_id)
        marked = rules.mark_overdue(current, candidates).filter(F.col("_changed")) \
            .repartition(loan_tasks, "loan_id").persist()
        append_numbered(store, HISTORY, rules.overdue_history(marked, as_of), "history_id", ["loan_id"], _tag(batch_id),
                        partitions=loan_tasks)
        store.append(LOAN_CHANGES, marked.select(*S.LOAN_ACCOUNTS.fieldNames()), _tag(batch_id))
        if batch_id > 0 and batch_id % MERGE_AFTER == 0:
            store.write_snapshot(MERGED_CHANGES, changed_loans(store, batch_id), _tag(batch_id))
        marked.unpersist()
        named.unpersist()
    return handle


def penalty_batch_handler(book: LoanBook, store: TableStore, as_of):
    def handle(batch: DataFrame, batch_id: int) -> None:
        alerts = rules.high_penalty_alerts(batch, book.loans, as_of)
        store.append(FEES, batch, _tag(batch_id))
        append_numbered(store, ALERTS, alerts, "alert_id", ["penalty_id", "loan_id", "alert_message"], _tag(batch_id),
                        partitions=task_count(store.spark, batch.count()))
    return handle


def run_rule_streams(book: LoanBook, repayments_landing: str, penalties_landing: str,
                     root: str, as_of, match: str = "all_due", max_files: int = 1,
                     timeout: float | None = None) -> None:
    """Process every file now in both landing folders (``availableNow``) and stop.

    Calling it again with the same ``root`` resumes from the checkpoints.
    """
    spark = book.spark
    store = TableStore(spark, f"{root}/store")
    streams = [
        (repayments_landing, S.REPAYMENTS, "repayments",
         repayment_batch_handler(book, store, as_of, match)),
        (penalties_landing, S.PENALTIES, "penalties", penalty_batch_handler(book, store, as_of)),
    ]
    for landing, schema, name, handler in streams:
        query = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files) \
            .parquet(landing).writeStream \
            .option("checkpointLocation", f"{root}/checkpoint/{name}") \
            .foreachBatch(handler).trigger(availableNow=True).start()
        query.awaitTermination(timeout)
        if query.exception() is not None:
            raise query.exception()


def rule_results(spark: SparkSession, root: str) -> DataFrame:
    """Status changes and alerts written so far: ``kind, loan_id, penalty_id, new_status``."""
    store = TableStore(spark, f"{root}/store")
    changes = store.read(HISTORY, S.STATUS_HISTORY).select(
        F.lit("status_change").alias("kind"), "loan_id",
        F.lit(None).cast("long").alias("penalty_id"), "new_status")
    alerts = store.read(ALERTS, S.ALERTS).select(
        F.lit("alert").alias("kind"), "loan_id", "penalty_id",
        F.lit(None).cast("string").alias("new_status"))
    return changes.unionByName(alerts)
