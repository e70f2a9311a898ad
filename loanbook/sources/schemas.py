"""Declared schemas of the loan book.

Raw extracts are read with these schemas, never inferred. Ids are ``long``,
money ``decimal(18,2)``, rates ``decimal(5,2)``, dates ``date`` and instants
``timestamp_ntz`` (no zone).
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 2)
TEXT = T.StringType()
DATE = T.DateType()
INSTANT = T.TimestampNTZType()
FLAG = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BORROWERS = _schema(
    ("customer_id", ID), ("full_name", TEXT), ("dob", DATE), ("id_card", TEXT),
    ("phone", TEXT), ("email", TEXT), ("created_at", INSTANT))

LOAN_ACCOUNTS = _schema(
    ("loan_id", ID), ("customer_id", ID), ("loan_type", TEXT), ("loan_amount", MONEY),
    ("interest_rate", RATE), ("start_date", DATE), ("due_date", DATE), ("status", TEXT))

LOAN_SCHEDULE = _schema(
    ("schedule_id", ID), ("loan_id", ID), ("installment_no", T.IntegerType()),
    ("due_date", DATE), ("expected_amount", MONEY))

REPAYMENTS = _schema(
    ("repayment_id", ID), ("loan_id", ID), ("repayment_date", DATE),
    ("repayment_amount", MONEY), ("is_late", FLAG), ("is_partial", FLAG),
    ("schedule_id", ID), ("recorded_at", INSTANT))

REPAYMENTS_ARCHIVE = _schema(
    ("repayment_id", ID), ("loan_id", ID), ("repayment_date", DATE),
    ("repayment_amount", MONEY), ("is_late", FLAG), ("recorded_at", INSTANT))

PENALTIES = _schema(
    ("penalty_id", ID), ("loan_id", ID), ("repayment_id", ID), ("penalty_amount", MONEY),
    ("penalty_type", TEXT), ("applied_date", DATE), ("recorded_at", INSTANT))

LEDGER_ENTRIES = _schema(
    ("transaction_id", ID), ("loan_id", ID), ("transaction_type", TEXT), ("amount", MONEY),
    ("transaction_date", DATE), ("recorded_at", INSTANT))

LOAN_STATUS_UPDATES = _schema(
    ("update_id", ID), ("loan_id", ID), ("status", TEXT), ("updated_at", INSTANT),
    ("updated_by", TEXT))

# Tables the jobs produce.
STATUS_HISTORY = _schema(
    ("history_id", ID), ("loan_id", ID), ("old_status", TEXT), ("new_status", TEXT),
    ("changed_at", INSTANT), ("changed_by", TEXT))

ALERTS = _schema(
    ("alert_id", ID), ("loan_id", ID), ("penalty_id", ID), ("alert_message", TEXT),
    ("created_at", INSTANT))

MONTHLY_SUMMARY = _schema(
    ("summary_id", ID), ("loan_id", ID), ("report_month", TEXT), ("opening_balance", MONEY),
    ("repayment", MONEY), ("interest", MONEY), ("penalty", MONEY), ("closing_balance", MONEY),
    ("created_at", INSTANT))

# Raw extract name -> declared schema.
RAW_TABLES: dict[str, T.StructType] = {
    "borrowers": BORROWERS,
    "loan_accounts": LOAN_ACCOUNTS,
    "loan_schedule": LOAN_SCHEDULE,
    "repayments": REPAYMENTS,
    "repayments_archive": REPAYMENTS_ARCHIVE,
    "penalties": PENALTIES,
    "ledger_entries": LEDGER_ENTRIES,
    "loan_status_updates": LOAN_STATUS_UPDATES,
}

# Identity column of each table (its first column).
IDENTITY = {name: schema.fields[0].name for name, schema in RAW_TABLES.items()}
IDENTITY.update({"loan_status_history": "history_id", "alerts": "alert_id",
                 "loan_monthly_summary": "summary_id"})

# Code columns: free text compared ignoring case and trailing spaces.
CODE_COLUMNS = {
    "loan_accounts": ["loan_type", "status"],
    "penalties": ["penalty_type"],
    "ledger_entries": ["transaction_type"],
    "loan_status_updates": ["status"],
}

# Defaults a column takes when it is absent from a delivered row set or file (SQL literals).
DEFAULT_STATUS = "active"
ABSENT = {
    "loan_accounts": {"status": f"'{DEFAULT_STATUS}'"},
    "repayments": {"is_late": "false", "is_partial": "false"},
}


def scan_schema(name: str) -> T.StructType:
    """The declared schema of an extract, by which files that lack a column read as its default."""
    absent = ABSENT.get(name, {})
    return T.StructType([
        T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": absent[f.name]} if f.name in absent else None)
        for f in RAW_TABLES[name].fields])
