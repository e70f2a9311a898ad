"""Runnable servicing runs and insert-rule batches that write their results.

Each job computes its outcome rows with :mod:`loanbook.operators`, then
writes, in this order: appended rows (history, alerts, fees, statements,
inserted batches) into run-scoped partitions, and the next loan snapshot into
a new version folder. Appended rows get identity ids above the largest id
already stored. Re-running a job with the same ``run_id`` on the same store
replaces that run's rows, so it adds nothing.

The ``(spark, path)`` functions at the bottom run each job over the extracts
under ``path`` into a fresh store under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.dates import AS_OF, as_of_lit
from loanbook.operators import rules, servicing, statements
from loanbook.operators.lateness import ALL_DUE, LINKED
from loanbook.session import run_folder
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook
from loanbook.sources.defaults import with_defaults
from loanbook.sources.storage import RUN_COLUMN, TableStore, number_rows

HISTORY = "loan_status_history"
ALERTS = "alerts"
FEES = "penalties"
REPAYMENTS = "repayments"
STATEMENTS = "loan_monthly_summary"
LOANS = "loan_accounts"
SCHEDULE = "loan_schedule"
STATUS_REPORTS = "status_reports"
NEW_LOANS = "new_loan_accounts"
REJECTED = "rejected_status_updates"


def _stored_max(store: TableStore, name: str, id_col: str, run_id: str) -> DataFrame:
    """One-row frame: the largest stored ``id_col`` outside run ``run_id`` (0 if none)."""
    schema = T.StructType([T.StructField(id_col, T.LongType())])
    stored = store.read(name, schema).filter(F.col(RUN_COLUMN) != run_id)
    return stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("m"))


def append_numbered(store: TableStore, name: str, rows: DataFrame, id_col: str,
                    order: list[str], run_id: str, floor: DataFrame | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Append ``rows`` with fresh ids ``id_col`` above the stored maximum (and
    above ``floor``, a one-row frame of an outside maximum), numbered in so many ``partitions``."""
    top = _stored_max(store, name, id_col, run_id)
    if floor is not None:
        top = top.crossJoin(floor.select(F.col(floor.columns[0]).alias("f"))) \
            .select(F.greatest("m", F.coalesce("f", F.lit(0))).alias("m"))
    numbered = number_rows(rows, [F.col(c) for c in order], top, id_col, partitions)
    return store.append(name, numbered.select(id_col, *rows.columns), run_id)


def _history_rows(rows: DataFrame) -> DataFrame:
    return rows.select("loan_id", "old_status", "new_status", "changed_at", "changed_by")


# --- insert-rule batches ---------------------------------------------------------

def post_repayment_batch(book: LoanBook, batch: DataFrame, store: TableStore, run_id: str,
                         as_of: dt.datetime = AS_OF, match: str = ALL_DUE) -> DataFrame:
    """Flag partial payments, mark loans overdue, log the changes, append the batch.

    Returns the status-history rows appended for this batch. Columns absent
    from the batch take their declared defaults.
    """
    batch = with_defaults(batch, "repayments", as_of)
    flagged, next_loans, history = rules.repayment_rules(book, batch, as_of, match=match)
    store.append(REPAYMENTS, flagged, run_id)
    written = append_numbered(store, HISTORY, history, "history_id", ["loan_id"], run_id)
    store.write_snapshot(LOANS, next_loans, run_id)
    return _history_rows(written)


def post_penalty_batch(book: LoanBook, batch: DataFrame, store: TableStore, run_id: str,
                       as_of: dt.datetime = AS_OF) -> DataFrame:
    """Raise alerts for fees above a tenth of principal, append batch and alerts.

    Returns the alerts appended for this batch. Columns absent from the batch
    take their declared defaults.
    """
    batch = with_defaults(batch, "penalties", as_of)
    alerts = rules.high_penalty_alerts(batch, book.loans, as_of)
    store.append(FEES, batch, run_id)
    written = append_numbered(store, ALERTS, alerts, "alert_id", ["penalty_id", "loan_id",
                                                                    "alert_message"], run_id)
    return written.select("loan_id", "penalty_id", "alert_message", "created_at")


# --- servicing runs --------------------------------------------------------------

def close_paid_loans_run(book: LoanBook, store: TableStore, run_id: str,
                         as_of: dt.datetime = AS_OF, loan_ids=None) -> tuple[DataFrame, LoanBook]:
    """Close loans whose repayments cover their schedule; write the snapshot and
    history. Returns the outcome rows and the book with the next loan snapshot."""
    outcomes = servicing.close_paid_loans(book, loan_ids)
    outcomes = store.append("close_outcomes", outcomes, run_id)
    history = servicing.closing_history(outcomes, as_of)
    append_numbered(store, HISTORY, history, "history_id", ["loan_id"], run_id)
    next_loans = store.write_snapshot(LOANS, servicing.apply_outcomes(book.loans, outcomes),
                                      run_id)
    return outcomes, book.replace(loans=next_loans)


def prepayment_fee_run(book: LoanBook, store: TableStore, run_id: str,
                       as_of: dt.datetime = AS_OF, rate: str = "0.02",
                       loan_ids=None) -> DataFrame:
    """Charge prepayment fees, append them with new ids and alert on high fees.

    Returns the outcome rows.
    """
    outcomes = store.append("fee_outcomes",
                            servicing.prepayment_fees(book, as_of, rate, loan_ids), run_id)
    fees = servicing.fee_rows(outcomes, as_of)
    floor = book.penalties.agg(F.max("penalty_id"))
    written = append_numbered(store, FEES, fees, "penalty_id", ["loan_id"], run_id, floor)
    alerts = rules.high_penalty_alerts(written, book.loans, as_of)
    append_numbered(store, ALERTS, alerts, "alert_id", ["penalty_id"], run_id)
    return outcomes


def monthly_summary_run(book: LoanBook, store: TableStore, run_id: str,
                        month: dt.date | str = "2025-09-01",
                        as_of: dt.datetime = AS_OF) -> DataFrame:
    """Append one statement row per loan for ``month`` with new ids and
    ``created_at``. Returns the appended statements (without ids)."""
    return _append_statements(store, servicing.monthly_statement(book, month), run_id, as_of)


def _append_statements(store: TableStore, rows: DataFrame, run_id: str, as_of: dt.datetime) -> DataFrame:
    dated = rows.withColumn("created_at", as_of_lit(as_of))
    written = append_numbered(store, STATEMENTS, dated, "summary_id", ["loan_id", "report_month"], run_id)
    return written.drop("summary_id", "created_at")


def month_end_close(book: LoanBook, store: TableStore, run_id: str,
                    as_of: dt.datetime = AS_OF, month: dt.date | str = "2025-09-01") -> DataFrame:
    """Close paid-off loans, charge prepayment fees on the resulting snapshot,
    then write the month's statements. One summary row per loan."""
    closed, after_close = close_paid_loans_run(book, store, f"{run_id}-close", as_of)
    fees = prepayment_fee_run(after_close, store, f"{run_id}-fees", as_of)
    statements = monthly_summary_run(after_close, store, f"{run_id}-statements", month, as_of)
    return closed.select("loan_id", F.col("outcome").alias("close_outcome"), "new_status") \
        .join(fees.select("loan_id", F.col("outcome").alias("fee_outcome"), "penalty_amount"),
              "loan_id") \
        .join(statements.select("loan_id", "closing_balance"), "loan_id") \
        .select("loan_id", "close_outcome", "new_status", "fee_outcome", "penalty_amount",
                "closing_balance")


def apply_status_updates_run(book: LoanBook, store: TableStore, run_id: str,
                             as_of: dt.datetime = AS_OF) -> DataFrame:
    """Merge manual status updates into the next loan snapshot, log the changes
    and set aside updates of unknown loans. Returns one outcome row per loan."""
    outcomes, next_loans, unknown = servicing.apply_status_updates(book)
    outcomes = store.append("status_update_outcomes", outcomes, run_id)
    store.append(REJECTED, unknown, run_id)
    append_numbered(store, HISTORY, servicing.update_history(outcomes, as_of), "history_id",
                    ["loan_id"], run_id)
    store.write_snapshot(LOANS, next_loans, run_id)
    return outcomes


def append_loans(existing: DataFrame, batch: DataFrame, store: TableStore, run_id: str,
                 order: list[str]) -> DataFrame:
    """Number a batch of new loans above the existing maximum; the next loan
    snapshot holds the existing loans and the batch. Returns the batch."""
    numbered = store.append(NEW_LOANS, servicing.number_new_loans(existing, batch, order), run_id)
    store.write_snapshot(LOANS, existing.unionByName(numbered, allowMissingColumns=True), run_id)
    return numbered


def current_book(book: LoanBook, store: TableStore) -> LoanBook:
    """``book`` with the loans as the jobs on ``store`` left them."""
    loans = store.current(LOANS, S.LOAN_ACCOUNTS)
    return book if loans is None else book.replace(loans=loans)


def start_book(book: LoanBook, store: TableStore) -> None:
    """Store the loans, instalments, repayments and fees of ``book`` as the start of a stored book."""
    store.write_snapshot(LOANS, book.loans, "start")
    store.write_snapshot(SCHEDULE, book.schedule, "start")
    store.append(REPAYMENTS, book.all_repayments(), "start")
    store.append(FEES, book.penalties, "start")


def stored_book(store: TableStore, run_id: str | None = None) -> LoanBook:
    """The stored book as the jobs so far left it.

    With ``run_id`` it is the book that this run works on, without the run's
    own rows, so that the last job can run again with the same outcome.
    """
    def appended(name: str, schema: T.StructType) -> DataFrame:
        rows = store.read(name, schema)
        return (rows if run_id is None else rows.where(F.col(RUN_COLUMN) != run_id)).drop(RUN_COLUMN)

    return LoanBook.from_frames(
        store.spark, loans=store.current(LOANS, S.LOAN_ACCOUNTS, run_id), schedule=store.current(SCHEDULE, S.LOAN_SCHEDULE),
        repayments=appended(REPAYMENTS, S.REPAYMENTS), penalties=appended(FEES, S.PENALTIES))


def servicing_cycle(book: LoanBook, batch: DataFrame, store: TableStore, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Run the servicing jobs in order on one stored book and report it after each.

    The jobs merge the status updates, post ``batch`` of repayments, close paid
    loans and charge prepayment fees. Each opens the book that the one before
    stored. One row per stage (0 is the start) and status.
    """
    stages = [
        ("status-updates", lambda now, run: apply_status_updates_run(
            now.replace(status_updates=book.status_updates), store, run, as_of)),
        ("repayments", lambda now, run: post_repayment_batch(now, batch, store, run, as_of)),
        ("close-paid", lambda now, run: close_paid_loans_run(now, store, run, as_of)),
        ("prepayment-fees", lambda now, run: prepayment_fee_run(now, store, run, as_of)),
    ]
    def report(stage: int, run_id: str) -> None:
        # Stored at once: in one plan, Spark would take the later reads of a growing folder for the first.
        summary = servicing.status_summary(stored_book(store))
        store.append(STATUS_REPORTS, summary.select(F.lit(stage).alias("stage"), "*"), run_id)

    start_book(book, store)
    report(0, "start")
    for stage, (run_id, job) in enumerate(stages, 1):
        job(stored_book(store, run_id), run_id)
        report(stage, run_id)
    return store.read(STATUS_REPORTS).drop(RUN_COLUMN)


def issue_statements(pairs: DataFrame, store: TableStore, as_of: dt.datetime = AS_OF) -> None:
    """Append the statements of ``pairs`` in the form in which each month end issued them."""
    _append_statements(store, pairs.select("loan_id", "report_month", "issued.*"), "issued", as_of)


def restate_statements(pairs: DataFrame, store: TableStore, run_id: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Append a corrected statement for each one that later rows changed; issued ones stay.

    ``pairs`` comes from :func:`loanbook.operators.statements.issued_and_restated`.
    Returns the old and new balances of the corrected statements.
    """
    changed = store.append("restated_statements", pairs.where("differs").drop("differs"), run_id)
    _append_statements(store, changed.drop("issued"), run_id, as_of)
    return changed.select("loan_id", "report_month", *[
        F.col(source).cast("decimal(38,2)").alias(name) for name, source in (
            ("issued_opening", "issued.opening_balance"), ("restated_opening", "opening_balance"),
            ("issued_closing", "issued.closing_balance"), ("restated_closing", "closing_balance"))])


# --- runnable over extracts ------------------------------------------------------

def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, run_folder(spark, job))


def post_repayment_batch_job(spark: SparkSession, path: str) -> DataFrame:
    """The repayment rules over every row of ``repayments`` as one batch."""
    book = LoanBook.read(spark, path)
    return post_repayment_batch(book, book.repayments, _store(spark, "post_repayment_batch"),
                                "batch-1")


def post_repayment_batch_linked_job(spark: SparkSession, path: str) -> DataFrame:
    """The repayment rules, lateness against the named instalment."""
    book = LoanBook.read(spark, path)
    return post_repayment_batch(book, book.repayments,
                                _store(spark, "post_repayment_batch_linked"), "batch-1",
                                match=LINKED)


def flag_partial_repayments_job(spark: SparkSession, path: str) -> DataFrame:
    """Every delivered repayment with its partial flag evaluated."""
    book = LoanBook.read(spark, path)
    return rules.flag_partial_repayments(book.repayments, book.schedule).select(
        "repayment_id", "recorded_at", "schedule_id", "repayment_amount", "is_partial")


def post_penalty_batch_job(spark: SparkSession, path: str) -> DataFrame:
    """Alerts for every row of ``penalties`` taken as one batch."""
    book = LoanBook.read(spark, path)
    return post_penalty_batch(book, book.penalties, _store(spark, "post_penalty_batch"), "batch-1")


def close_paid_loans_job(spark: SparkSession, path: str) -> DataFrame:
    """Close every fully paid loan."""
    book = LoanBook.read(spark, path)
    outcomes, _ = close_paid_loans_run(book, _store(spark, "close_paid_loans"), "2025-09-15")
    return outcomes


def prepayment_fee_job(spark: SparkSession, path: str) -> DataFrame:
    """Charge the prepayment fees as of 2025-09-15 12:00."""
    book = LoanBook.read(spark, path)
    return prepayment_fee_run(book, _store(spark, "prepayment_fee"), "2025-09-15")


def monthly_summary_job(spark: SparkSession, path: str) -> DataFrame:
    """Statements of September 2025."""
    book = LoanBook.read(spark, path)
    return monthly_summary_run(book, _store(spark, "monthly_summary"), "2025-09")


def month_end_close_job(spark: SparkSession, path: str) -> DataFrame:
    """Month-end servicing for September 2025."""
    book = LoanBook.read(spark, path)
    return month_end_close(book, _store(spark, "month_end_close"), "2025-09")


def monthly_statement_history_job(spark: SparkSession, path: str) -> DataFrame:
    """Statements of every loan for January 2024 to September 2025."""
    return servicing.statement_history(LoanBook.read(spark, path), "2024-01-01", "2025-09-01")


def apply_status_updates_job(spark: SparkSession, path: str) -> DataFrame:
    """Merge the manual status updates."""
    book = LoanBook.read(spark, path)
    return apply_status_updates_run(book, _store(spark, "apply_status_updates"), "2025-09-15")


def servicing_cycle_job(spark: SparkSession, path: str) -> DataFrame:
    """All servicing jobs on one stored book that starts with the archived repayments."""
    book = LoanBook.read(spark, path)
    start = book.replace(repayments=book.repayments.limit(0))
    return servicing_cycle(start, book.repayments, _store(spark, "servicing_cycle"))


def restate_monthly_statements_job(spark: SparkSession, path: str) -> DataFrame:
    """Correct the statements of January 2024 to August 2025."""
    store = _store(spark, "restate_statements")
    pairs = store.append("statement_pairs", statements.issued_and_restated(LoanBook.read(spark, path)), "2025-08")
    issue_statements(pairs, store)
    return restate_statements(pairs, store, "restated")
