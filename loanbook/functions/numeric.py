"""Exact decimal arithmetic for ratios, percentages and integer means.

Spark rounds a wide decimal quotient to six places before any later cast, so
``cast(a * 100 / b as decimal(5,2))`` can round twice (12.3449999 becomes
12.345000 and then 12.35). These helpers divide integer-valued decimals
exactly and round once, half away from zero, as money rounding expects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def _whole(c: Column) -> Column:
    return c.cast(WHOLE)


def _floor_div(x: Column, y: Column) -> Column:
    """floor(x / y) for integer-valued, non-negative x and positive y, exact."""
    return _whole((x - x % y) / y)


def round_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number.

    Both inputs must hold whole numbers. NULL when either is NULL or ``den``
    is 0.
    """
    n, d = _whole(num), _whole(den)
    q = _floor_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, q * sign)


def trunc_ratio(num: Column, den: Column) -> Column:
    """``num / den`` truncated toward zero, for whole numbers; NULL when den is 0."""
    n, d = _whole(num), _whole(den)
    q = _floor_div(F.abs(n), F.abs(d))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, q * sign)


def scaled(c: Column, scale: int) -> Column:
    """A decimal of ``scale`` places as a whole number of its smallest unit."""
    return _whole(c * F.lit(10 ** scale))


def pct(a: Column, b: Column, a_scale: int = 2, b_scale: int = 2,
        limit: int = 1000) -> Column:
    """``a * 100 / b`` rounded half away from zero to ``decimal(5,2)``.

    ``a`` and ``b`` are decimals of ``a_scale`` and ``b_scale`` places. NULL
    when ``b`` is 0 or NULL, or when the result does not fit (1000 or more).
    """
    shift = 4 + b_scale - a_scale
    num = scaled(a, a_scale)
    den = scaled(b, b_scale)
    if shift >= 0:
        num = num * F.lit(10 ** shift)
    else:
        den = den * F.lit(10 ** (-shift))
    hundredths = round_ratio(num, den)
    return F.when(F.abs(hundredths) < F.lit(limit * 100),
                  (hundredths / F.lit(100)).cast("decimal(5,2)"))


def mean_rounded(total: Column, count: Column, total_scale: int, places: int,
                 out_type: str) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals."""
    num = scaled(total, total_scale)
    shift = places - total_scale
    den = _whole(count)
    if shift >= 0:
        num = num * F.lit(10 ** shift)
    else:
        den = den * F.lit(10 ** (-shift))
    units = round_ratio(num, den)
    return (units / F.lit(10 ** places)).cast(out_type)


def int_mean(total: Column, count: Column) -> Column:
    """Integer mean truncated toward zero, as an ``int``; NULL on no rows."""
    return trunc_ratio(total, count).cast("int")
