"""Date helpers: the clock parameter, calendar ranges and ages.

The clock is always a parameter (``as_of``), never the wall clock. Year and
month filters are written as half-open date ranges so that they reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default clock of the loan-book extracts.
AS_OF = dt.datetime(2025, 9, 15, 12, 0, 0)


def as_timestamp(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def in_year(col: str | Column, year: int) -> Column:
    """``year(col) = year`` as a pushable half-open range."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def month_bounds(month: dt.date | str) -> tuple[dt.date, dt.date]:
    """First day of the month holding ``month`` and first day of the next."""
    d = as_date(month)
    first = d.replace(day=1)
    nxt = (first.replace(year=first.year + 1, month=1) if first.month == 12
           else first.replace(month=first.month + 1))
    return first, nxt


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps to the month's last day."""
    m = d.month - 1 + months
    y, m = d.year + m // 12, m % 12 + 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


def age(dob: str | Column, as_of: dt.datetime) -> Column:
    """Year boundaries crossed from ``dob`` to ``as_of`` (``year - year``)."""
    c = F.col(dob) if isinstance(dob, str) else dob
    return F.lit(as_of.year) - F.year(c)


def age_group(dob: str | Column, as_of: dt.datetime) -> Column:
    """The age band of a borrower; '>50' also takes those without a date of birth."""
    years = age(dob, as_of)
    return F.when(years < 30, "<30").when(years.between(30, 50), "30-50").otherwise(">50")


def as_of_lit(as_of: dt.datetime) -> Column:
    """``as_of`` as a ``timestamp_ntz`` literal."""
    text = as_timestamp(as_of).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")
