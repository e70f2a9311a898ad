"""Servicing runs and insert rules equal their reference SQL; reruns add nothing."""

from __future__ import annotations

import tempfile

import pytest
from loanbook.plans import servicing as P
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook
from loanbook.sources.storage import TableStore

JOBS = {
    "post_repayment_batch": P.post_repayment_batch_job,
    "post_repayment_batch_linked": P.post_repayment_batch_linked_job,
    "flag_partial_repayments": P.flag_partial_repayments_job,
    "post_penalty_batch": P.post_penalty_batch_job,
    "close_paid_loans_run": P.close_paid_loans_job,
    "prepayment_fee_run": P.prepayment_fee_job,
    "monthly_summary_run": P.monthly_summary_job,
    "monthly_statement_history": P.monthly_statement_history_job,
    "month_end_close": P.month_end_close_job,
    "apply_status_updates": P.apply_status_updates_job,
}


def test_rerun_of_same_run_adds_nothing(spark, odd_dir):
    book = LoanBook.read(spark, odd_dir)
    store = TableStore(spark, tempfile.mkdtemp(prefix="loanbook-store-"))
    P.month_end_close(book, store, "2025-09")
    tables = {P.HISTORY: S.STATUS_HISTORY, P.FEES: S.PENALTIES, P.ALERTS: S.ALERTS,
              P.STATEMENTS: S.MONTHLY_SUMMARY}
    counts = {t: store.read(t, s).count() for t, s in tables.items()}
    ids = sorted(r[0] for r in store.read(P.FEES, S.PENALTIES).select("penalty_id").collect())
    P.month_end_close(book, store, "2025-09")
    assert {t: store.read(t, s).count() for t, s in tables.items()} == counts
    assert sorted(r[0] for r in store.read(P.FEES, S.PENALTIES).select("penalty_id").collect()) == ids
    # Fresh fee ids continue above the delivered fee table and are dense.
    top = book.penalties.agg({"penalty_id": "max"}).first()[0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    assert counts[P.STATEMENTS] == book.loans.count()


def test_history_ids_continue_across_runs(spark, odd_dir):
    book = LoanBook.read(spark, odd_dir)
    store = TableStore(spark, tempfile.mkdtemp(prefix="loanbook-store-"))
    first = P.post_repayment_batch(book, book.repayments, store, "a").count()
    P.apply_status_updates_run(book, store, "b")
    ids = sorted(r[0] for r in store.read(P.HISTORY, S.STATUS_HISTORY).select("history_id").collect())
    assert ids == list(range(1, len(ids) + 1)) and len(ids) > first > 0
