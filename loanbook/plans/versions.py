"""Jobs over stored versions of the loan table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.codes import code
from loanbook.functions.dates import AS_OF, as_of_lit
from loanbook.operators.changes import INSERTED, apply_changes, table_changes
from loanbook.plans.servicing import HISTORY, LOANS, append_numbered
from loanbook.sources import schemas as S
from loanbook.sources.storage import TableStore

CHANGES = "loan_changes"
INSERTED_LOANS = "inserted_loans"


def record_loan_changes(store: TableStore, earlier: str, later: str, run_id: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Compare two stored versions of the loans; store what changed and the status history that follows.

    Returns the changes of :func:`loanbook.operators.changes.table_changes` with ``logged``: whether the row is a
    change between two known statuses that differ even when case and trailing spaces are ignored. Each of these is
    a history row. Inserted loans are stored in full beside the changes.
    """
    old, new = (store.snapshot(LOANS, version, S.LOAN_ACCOUNTS) for version in (earlier, later))
    logged = (F.col("column") == "status") & (code("old_value") != code("new_value"))
    changes = store.append(CHANGES, table_changes(old, new, "loan_id").withColumn(
        "logged", F.coalesce(logged, F.lit(False))), run_id)
    fresh = changes.where(F.col("change") == INSERTED).select("loan_id")
    store.append(INSERTED_LOANS, new.join(fresh, "loan_id", "left_semi"), run_id)
    history = changes.where("logged").select(
        "loan_id", code("old_value").alias("old_status"), code("new_value").alias("new_status"),
        as_of_lit(as_of).alias("changed_at"), F.lit(None).cast("string").alias("changed_by"))
    append_numbered(store, HISTORY, history, "history_id", ["loan_id"], run_id)
    return changes


def loans_after(store: TableStore, earlier: str, run_id: str) -> DataFrame:
    """The loans of version ``earlier`` after the stored changes of run ``run_id``."""
    return apply_changes(store.snapshot(LOANS, earlier, S.LOAN_ACCOUNTS), store.read_run(CHANGES, run_id),
                         store.read_run(INSERTED_LOANS, run_id), "loan_id")
