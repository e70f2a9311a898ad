"""Interest on the balance that each loan still owes, day by day.

Each day's interest depends on what the payments before it left open, so a loan's days are folded in
order. Its entries are first reduced to one row a day, which the calendar bounds, and the fold runs over that list inside Spark's
own expressions. Amounts are whole cents and rates hundredths of a percent, so every step is exact and rounds once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.codes import code
from loanbook.functions.dates import AS_OF, as_date
from loanbook.functions.numeric import WHOLE, round_ratio, scaled
from loanbook.sources.book import LoanBook

MONEY38 = "decimal(38,2)"
#: Cents times hundredths of a percent times days, for one cent of interest.
YEAR = 100 * 100 * 365


def _grown(state: Column, day: Column, rate: Column) -> Column:
    """The interest of ``state``'s principal since its day."""
    days = F.greatest(F.datediff(day, state.day), F.lit(0))
    base = F.greatest(state.principal, F.lit(0).cast(WHOLE))
    return F.coalesce(round_ratio((base * rate).cast(WHOLE) * days, F.lit(YEAR)), F.lit(0)).cast(WHOLE)


def _state(day: Column, principal: Column, due: Column, accrued: Column) -> Column:
    return F.struct(day.cast("date").alias("day"), principal.cast(WHOLE).alias("principal"),
                    due.cast(WHOLE).alias("due"), accrued.cast(WHOLE).alias("accrued"))


def reducing_balance_interest(book: LoanBook, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per loan the interest accrued up to ``as_of``, and the interest and principal still owed.

    Payments of a day cover the interest due first and then the principal, which becomes negative if too much is paid;
    a negative principal bears no interest. Entries without a date, or after ``as_of``, don't count. A loan without a rate
    bears no interest.
    """
    today, kind = F.lit(as_date(as_of)), code("transaction_type")
    cents = scaled(F.col("amount"), 2)
    entries = book.ledger.where(kind.isin("disbursement", "repayment") & (F.col("transaction_date") <= today)) \
        .groupBy("loan_id", F.col("transaction_date").alias("day")).agg(
            F.sum(F.when(kind == "disbursement", cents).otherwise(0)).cast(WHOLE).alias("lent"),
            F.sum(F.when(kind == "repayment", cents).otherwise(0)).cast(WHOLE).alias("paid")) \
        .groupBy("loan_id").agg(F.sort_array(F.collect_list(F.struct("day", "lent", "paid"))).alias("days"))
    rate = scaled(F.coalesce("interest_rate", F.lit(0)), 2)

    def fold(state: Column, entry: Column) -> Column:
        grown = _grown(state, entry.day, rate)
        due = state.due + grown
        covered = F.least(due, entry.paid)
        return _state(entry.day, state.principal + entry.lent - entry.paid + covered, due - covered, state.accrued + grown)

    zero = F.lit(0)
    rows = book.loans.join(entries, "loan_id", "left").withColumn("end", F.aggregate(
        F.coalesce("days", F.expr("cast(array() as array<struct<day: date, lent: decimal(38,0), paid: decimal(38,0)>>)")),
        _state(F.coalesce(F.get("days", F.lit(0)).day, today), zero, zero, zero), fold))
    last = _grown(F.col("end"), today, rate)
    return rows.select("loan_id", *((amount / 100).cast(MONEY38).alias(name) for name, amount in (
        ("interest_accrued", F.col("end.accrued") + last), ("interest_due", F.col("end.due") + last),
        ("principal", F.col("end.principal")))))
