"""Stored aggregates kept current by folding in change sets.

Two aggregates are stored: the per-loan daily net change of the ledger
(:func:`loanbook.operators.views.daily_balance`) and fee totals per loan type
and month (:func:`loanbook.operators.views.penalty_analysis`). A change set is
a batch of inserted (``sign = 1``) or deleted (``sign = -1``) fact rows that
landed on one day.

What is stored are signed sums per loan and day or month. The loan table joins them only when the
aggregate is read. So facts that land before their loan count once it is there, and a loan that
changes its type or customer takes its sums along. Sums commute, so several landed days can be folded in one
step, and the aggregate always equals a full recompute over the rows folded so far.

A fold step writes only the sums of its own changes, and then a manifest row with the last landing day that it
covers (publish last). A stopped job resumes after that day, and a step that runs again writes the same
sums. After some steps their sums are merged into one table of groups, where groups without rows drop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.codes import code
from loanbook.session import run_folder
from loanbook.sources.book import LoanBook
from loanbook.sources.storage import RUN_COLUMN, TableStore, literal_rows

MANIFEST = T.StructType([T.StructField("step", T.LongType()), T.StructField("through_day", T.DateType())])
SUMS = "sums"
GROUPS = "groups"
#: Steps whose sums are read one by one before they are merged.
MERGE_AFTER = 16


def ledger_sums(changes: DataFrame) -> DataFrame:
    """Signed sums of ledger change rows per loan and day: disbursements add,
    repayments subtract, other types add 0."""
    kind = code("transaction_type")
    sign = F.col("sign")
    change = F.when(kind == "disbursement", F.col("amount")) \
        .when(kind == "repayment", -F.col("amount")).otherwise(F.lit(0))
    terms = changes.select("loan_id", F.col("transaction_date").alias("balance_date"),
                           (change * sign).alias("value"), sign.cast("long").alias("n"))
    return terms.groupBy("loan_id", "balance_date").agg(F.sum("value").alias("value"), F.sum("n").alias("n"))


def fee_sums(changes: DataFrame) -> DataFrame:
    """Signed sums of fee change rows per loan and month."""
    sign = F.col("sign")
    terms = changes.select("loan_id", F.year("applied_date").alias("penalty_year"),
                           F.month("applied_date").alias("penalty_month"),
                           (F.col("penalty_amount") * sign).alias("value"),
                           sign.cast("long").alias("n"))
    return terms.groupBy("loan_id", "penalty_year", "penalty_month").agg(
        F.sum("value").alias("value"), F.sum("n").alias("n"))


@dataclass(frozen=True)
class AggregateSpec:
    """How change rows become sums per loan, and how these become the aggregate.

    ``sums`` is the schema of the stored sums: group columns, ``value`` and ``n``.
    ``schema`` is that of the aggregate: its keys, other columns of the loan, the sum and the count.
    """

    sums_of: Callable[[DataFrame], DataFrame]
    sums: T.StructType
    keys: tuple[str, ...]
    schema: T.StructType

    @property
    def groups(self) -> list[str]:
        return self.sums.fieldNames()[:-2]


_VALUE = [T.StructField("value", T.DecimalType(38, 2)), T.StructField("n", T.LongType())]
_LOAN_DAY = [T.StructField("loan_id", T.LongType()), T.StructField("balance_date", T.DateType())]
_MONTH = [T.StructField("penalty_year", T.IntegerType()), T.StructField("penalty_month", T.IntegerType())]

DAILY_BALANCE = AggregateSpec(
    ledger_sums, T.StructType([*_LOAN_DAY, *_VALUE]), ("loan_id", "balance_date"),
    T.StructType([_LOAN_DAY[0], T.StructField("customer_id", T.LongType()), _LOAN_DAY[1],
                  T.StructField("net_change", T.DecimalType(38, 2)), T.StructField("cnt", T.LongType())]))

PENALTY_ANALYSIS = AggregateSpec(
    fee_sums, T.StructType([_LOAN_DAY[0], *_MONTH, *_VALUE]), ("loan_type", "penalty_year", "penalty_month"),
    T.StructType([T.StructField("loan_type", T.StringType()), *_MONTH,
                  T.StructField("total_penalty", T.DecimalType(38, 2)), T.StructField("cnt", T.LongType())]))


def aggregate_of(sums: DataFrame, loans: DataFrame, spec: AggregateSpec) -> DataFrame:
    """The aggregate of ``spec`` from sums per loan and the loans of today.

    Sums of unknown loans wait for their loan. A NULL date or type is a group like any other.
    """
    about = loans.select("loan_id", "customer_id", code("loan_type").alias("loan_type"))
    value, count = spec.schema.fieldNames()[-2:]
    others = [f for f in spec.schema.fieldNames()[:-2] if f not in spec.keys]
    return sums.join(about, "loan_id").groupBy(*spec.keys).agg(
        *(F.max(c).alias(c) for c in others), F.sum("value").alias(value), F.sum("n").alias(count)) \
        .where(F.col(count) > 0).select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])


class AggregateStore:
    """The stored sums of one aggregate, with a manifest of the steps that wrote them."""

    def __init__(self, spark: SparkSession, root: str, spec: AggregateSpec):
        self.spark, self.spec = spark, spec
        self.tables = TableStore(spark, root)

    def latest(self) -> tuple[int, dt.date | None]:
        """The last published step and the landing day up to which it folded."""
        row = self.tables.read("_manifest", MANIFEST).orderBy(F.desc("step")).select("step", "through_day").first()
        return (0, None) if row is None else (int(row[0]), row[1])

    def sums(self) -> DataFrame:
        """Signed sums per loan and day or month over all published steps."""
        step, _ = self.latest()
        rows, merged = self.tables.read(SUMS, self.spec.sums), self.tables.current(GROUPS, self.spec.sums)
        rows = rows.where(F.col(RUN_COLUMN) <= _tag(step))
        if merged is not None:
            since = self.tables.current_version(GROUPS)
            rows = rows.where(F.col(RUN_COLUMN) > since).drop(RUN_COLUMN).unionByName(merged)
        return rows.groupBy(*self.spec.groups).agg(F.sum("value").alias("value"), F.sum("n").alias("n")).where("n != 0 or value != 0") \
            .select(*[F.col(f.name).cast(f.dataType) for f in self.spec.sums.fields])

    def rows(self, loans: DataFrame) -> DataFrame:
        """The aggregate over all rows folded so far and the loans of today."""
        return aggregate_of(self.sums(), loans, self.spec)

    def fold_step(self, changes: DataFrame, through_day: dt.date) -> int:
        """Store the sums of ``changes`` and publish them as the next step."""
        step = self.latest()[0] + 1
        self.tables.append(SUMS, self.spec.sums_of(changes), _tag(step))
        self.tables.append("_manifest", literal_rows(self.spark, [(step, through_day)], MANIFEST), _tag(step))
        if step % MERGE_AFTER == 0:
            self.tables.write_snapshot(GROUPS, self.sums(), _tag(step))
        return step


def _tag(step: int) -> str:
    return f"{step:08d}"


def refresh(store: AggregateStore, changes: DataFrame, loans: DataFrame, step_ends: list[dt.date]) -> DataFrame:
    """Fold the change sets (``landing_day`` column) after the last day stored, one step
    per end day in ``step_ends``; returns the aggregate."""
    _, through = store.latest()
    for end in step_ends:
        if through is not None and end <= through:
            continue
        window = F.col("landing_day") <= F.lit(end)
        if through is not None:
            window = window & (F.col("landing_day") > F.lit(through))
        store.fold_step(changes.filter(window), end)
        through = end
    return store.rows(loans)


def yearly_step_ends(changes: DataFrame, complete_through: dt.date | None = None) -> list[dt.date]:
    """Ends of the fold steps, one a calendar year.

    A day is folded once and as a whole. Rows may still land on the last landing day, so it is
    left for a later refresh, unless ``complete_through`` says up to which day all rows have landed.
    """
    lo, hi = changes.agg(F.min("landing_day"), F.max("landing_day")).first()
    if lo is None:
        return []
    last = hi - dt.timedelta(days=1) if complete_through is None else min(hi, complete_through)
    return [min(dt.date(y, 12, 31), last) for y in range(lo.year, last.year + 1)]


def landed(df: DataFrame) -> DataFrame:
    """Fact rows as inserted change sets keyed by the calendar day they landed."""
    return df.withColumn("landing_day", F.to_date("recorded_at")).withColumn("sign", F.lit(1))


# --- runnable over extracts ------------------------------------------------------

def _refresh_all(book: LoanBook, facts: DataFrame, spec: AggregateSpec, job: str) -> DataFrame:
    store, changes = AggregateStore(book.spark, run_folder(book.spark, job), spec), landed(facts)
    return refresh(store, changes, book.loans, yearly_step_ends(changes, complete_through=dt.date.max))


def refresh_daily_balance_job(spark: SparkSession, path: str) -> DataFrame:
    """Fold the ledger, split by landing day, into a fresh stored daily balance."""
    book = LoanBook.read(spark, path)
    return _refresh_all(book, book.ledger, DAILY_BALANCE, "daily_balance")


def refresh_penalty_analysis_job(spark: SparkSession, path: str) -> DataFrame:
    """Fold the fee table, split by landing day, into fresh stored fee totals."""
    book = LoanBook.read(spark, path)
    return _refresh_all(book, book.penalties, PENALTY_ANALYSIS, "penalty_analysis")
