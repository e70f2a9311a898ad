"""Data-quality checks of the loan book and reconciliations against the ledger.

The extracts carry no enforced constraints, so the declared ones are checked
here as jobs: NOT NULL and length limits (:func:`check_columns`), identity
and id-card uniqueness (:func:`check_unique_keys`), links between tables
(:func:`check_foreign_keys`) and documented code lists
(:func:`check_code_values`). Each check reads a table once; violations come
out as rows, never by collecting data to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.codes import (LOAN_STATUSES, LOAN_TYPES, PENALTY_TYPES,
                                      TRANSACTION_TYPES, code, code_is)
from loanbook.functions.partitions import spread
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook

MONEY38 = "decimal(38,2)"

# Declared NOT NULL columns (besides each table's identity column).
NOT_NULL = {
    "borrowers": ["full_name"],
    "loan_accounts": ["customer_id", "loan_amount", "interest_rate", "start_date", "due_date"],
    "loan_schedule": ["loan_id", "installment_no", "due_date", "expected_amount"],
    "repayments": ["loan_id", "repayment_date", "repayment_amount"],
    "repayments_archive": ["loan_id", "repayment_date", "repayment_amount"],
    "penalties": ["loan_id", "penalty_amount"],
    "ledger_entries": ["loan_id", "amount"],
}

# Declared maximum lengths of text columns, in characters.
MAX_LENGTH = {
    "borrowers": {"full_name": 200, "id_card": 20, "phone": 20, "email": 100},
    "loan_accounts": {"loan_type": 50, "status": 20},
    "penalties": {"penalty_type": 50},
    "ledger_entries": {"transaction_type": 50},
}

# Links child.column -> parent table and key.
FOREIGN_KEYS = [
    ("loan_accounts", "customer_id", "borrowers", "customer_id"),
    ("loan_schedule", "loan_id", "loan_accounts", "loan_id"),
    ("repayments", "loan_id", "loan_accounts", "loan_id"),
    ("repayments_archive", "loan_id", "loan_accounts", "loan_id"),
    ("penalties", "loan_id", "loan_accounts", "loan_id"),
    ("ledger_entries", "loan_id", "loan_accounts", "loan_id"),
    ("loan_status_updates", "loan_id", "loan_accounts", "loan_id"),
    ("repayments", "schedule_id", "loan_schedule", "schedule_id"),
    ("penalties", "repayment_id", "repayments", "repayment_id"),
]

# Code columns and their documented values.
CODE_LISTS = [
    ("loan_accounts", "loan_type", LOAN_TYPES),
    ("loan_accounts", "status", LOAN_STATUSES),
    ("penalties", "penalty_type", PENALTY_TYPES),
    ("ledger_entries", "transaction_type", TRANSACTION_TYPES),
    ("loan_status_updates", "status", LOAN_STATUSES),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_columns(book: LoanBook) -> DataFrame:
    """One row per (row, column) breaking NOT NULL or a length limit:
    ``table, key, column, rule``."""
    frames = []
    for table in NOT_NULL:
        key = S.IDENTITY[table]
        tests = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column"),
                                                     F.lit("not_null").alias("rule")))
                 for c in [key] + NOT_NULL[table]]
        tests += [F.when(F.length(c) > limit, F.struct(F.lit(c).alias("column"),
                                                        F.lit("max_length").alias("rule")))
                  for c, limit in MAX_LENGTH.get(table, {}).items()]
        broken = book.table(table).select(
            F.col(key).alias("key"),
            F.explode(F.filter(F.array(*tests), lambda x: x.isNotNull())).alias("v"))
        frames.append(broken.select(F.lit(table).alias("table"), "key",
                                    F.col("v.column").alias("column"), F.col("v.rule").alias("rule")))
    return _union(frames)


def check_unique_keys(book: LoanBook) -> DataFrame:
    """Identity keys and id-card numbers held by two or more rows:
    ``table, column, value, n``."""
    sources = [
        ("borrowers", book.borrowers), ("loan_accounts", book.loans),
        ("loan_schedule", book.schedule), ("repayments", book.all_repayments()),
        ("penalties", book.penalties), ("ledger_entries", book.ledger),
        ("loan_status_updates", book.status_updates),
    ]
    frames = []
    for table, df in sources:
        key = S.IDENTITY[table]
        frames.append(df.groupBy(F.col(key).alias("v")).count().filter(F.col("count") > 1)
                      .select(F.lit(table).alias("table"), F.lit(key).alias("column"),
                              F.col("v").cast("string").alias("value"), F.col("count").alias("n")))
    frames.append(book.borrowers.groupBy(code("id_card").alias("value")).count()
                  .filter(F.col("count") > 1)
                  .select(F.lit("borrowers").alias("table"), F.lit("id_card").alias("column"),
                          "value", F.col("count").alias("n")))
    return _union(frames)


def check_foreign_keys(book: LoanBook) -> DataFrame:
    """Child rows whose non-NULL reference has no parent:
    ``constraint, key, missing_parent``.

    References and parent keys are grouped by value, so a value that comes often
    takes no more memory than another. Only the child rows of the
    missing references are then fetched with a semi-join, which adaptive
    execution turns into a broadcast when the missing set is small.
    """
    frames = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if parent == "repayments":
            parents = book.all_repayments().select(F.col("repayment_id").alias("ref"))
        else:
            parents = book.table(parent).select(F.col(parent_key).alias("ref"))
        rows = book.table(child).filter(F.col(column).isNotNull()).select(
            F.col(S.IDENTITY[child]).alias("key"), F.col(column).alias("ref"))
        values = rows.select("ref", F.lit(False).alias("known")).union(parents.select("ref", F.lit(True)))
        missing = spread(values, rows.count() + parents.count(), "ref") \
            .groupBy("ref").agg(F.max("known").alias("known")).where(~F.col("known")).select("ref")
        orphans = rows.join(missing, "ref", "left_semi")
        frames.append(orphans.select(F.lit(f"{child}.{column}").alias("constraint"), "key",
                                     F.col("ref").alias("missing_parent")))
    return _union(frames)


def check_code_values(book: LoanBook) -> DataFrame:
    """Normalised code values outside the documented lists (NULL included), with
    the number of rows carrying each: ``table, column, value, n``."""
    frames = []
    for table, column, allowed in CODE_LISTS:
        value = code(column)
        undocumented = book.table(table).select(value.alias("value")) \
            .filter(F.col("value").isNull() | ~F.col("value").isin(list(allowed)))
        frames.append(undocumented.groupBy("value").count().select(
            F.lit(table).alias("table"), F.lit(column).alias("column"), "value",
            F.col("count").alias("n")))
    return _union(frames)


def _reconcile(own: DataFrame, ledger: DataFrame, own_name: str) -> DataFrame:
    """Per loan totals of two sources, listing loans where they differ."""
    zero = F.lit(0).cast("decimal(18,2)")
    both = own.select("loan_id", F.col("amount").alias("a"), zero.alias("b")) \
        .unionByName(ledger.select("loan_id", zero.alias("a"), F.col("amount").alias("b")))
    totals = both.groupBy("loan_id").agg(F.sum("a").cast(MONEY38).alias(own_name),
                                         F.sum("b").cast(MONEY38).alias("ledger_total"))
    return totals.filter(F.col(own_name) != F.col("ledger_total")).select(
        "loan_id", own_name, "ledger_total",
        (F.col(own_name) - F.col("ledger_total")).cast(MONEY38).alias("difference"))


def reconcile_penalty_ledger(book: LoanBook) -> DataFrame:
    """Loans whose fee-table total differs from their ledger fee entries."""
    return _reconcile(book.penalties.select("loan_id", F.col("penalty_amount").alias("amount")),
                      book.ledger.filter(code_is("transaction_type", "penalty")), "fee_total")


def reconcile_repayment_ledger(book: LoanBook) -> DataFrame:
    """Loans whose repayment-table total differs from their ledger repayment entries."""
    return _reconcile(
        book.all_repayments().select("loan_id", F.col("repayment_amount").alias("amount")),
        book.ledger.filter(code_is("transaction_type", "repayment")), "paid_total")
