"""Code values and the predicates built on them.

Code columns are free text: the usual codes also arrive in other cases and
with trailing spaces. Every comparison uses the normal form, lower case with
trailing spaces removed; NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Documented code lists of the loan-book schema.
LOAN_TYPES = ("personal", "mortgage", "business")
LOAN_STATUSES = ("active", "closed", "overdue", "prepaid")
PENALTY_TYPES = ("late_fee", "prepayment_fee")
TRANSACTION_TYPES = ("disbursement", "repayment", "penalty", "interest", "adjustment")


def code(col: str | Column) -> Column:
    """Normal form of a code: lower-cased, trailing spaces removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def code_is(col: str | Column, value: str) -> Column:
    """True when the code equals ``value`` ignoring case and trailing spaces."""
    return code(col) == F.lit(value.rstrip(" ").lower())


def code_in(col: str | Column, values) -> Column:
    return code(col).isin([v.rstrip(" ").lower() for v in values])


def is_open(status: str | Column = "status") -> Column:
    """A loan is open when its status is not 'closed'; NULL status is not open."""
    return code(status) != F.lit("closed")


def open_flag(status: str | Column = "status") -> Column:
    """``is_open`` with NULL read as false, for conditional sums."""
    return F.coalesce(is_open(status), F.lit(False))
