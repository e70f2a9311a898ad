"""The pair-free days-late measure equals a brute-force pairing on built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F
from loanbook.operators.lateness import ALL_DUE, LINKED, days_late_by_loan
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook


def _book(spark, schedule, repayments, archive=()):
    return LoanBook.from_frames(
        spark,
        schedule=spark.createDataFrame(schedule, S.LOAN_SCHEDULE),
        repayments=spark.createDataFrame(repayments, S.REPAYMENTS),
        repayments_archive=spark.createDataFrame(list(archive), S.REPAYMENTS_ARCHIVE))


def _brute(schedule, repayments, archive, match):
    out = {}
    rows = [(r[0], r[1], r[2], r[4], r[6]) for r in repayments]
    if match == ALL_DUE:
        rows += [(a[0], a[1], a[2], a[4], None) for a in archive]
    for _, loan, paid, late, sid in rows:
        if late is not True:
            continue
        for s in schedule:
            if s[1] != loan or s[3] > paid:
                continue
            if match == LINKED and s[0] != sid:
                continue
            pairs, days = out.get(loan, (0, 0))
            out[loan] = (pairs + 1, days + (paid - s[3]).days)
    return out


def _random_case(seed):
    rnd = random.Random(seed)
    schedule, repayments, archive = [], [], []
    sid = rid = 1
    start = dt.date(2018, 1, 1)
    for loan in range(1, 8):
        n = 120 if loan == 1 else rnd.randint(0, 14)  # loan 1 is hot
        due = start + dt.timedelta(days=rnd.randint(0, 900))
        for k in range(1, n + 1):
            schedule.append((sid, loan, k, due, Decimal("10.00")))
            if rnd.random() < 0.2:  # two instalments due the same day
                sid += 1
                schedule.append((sid, loan, k, due, Decimal("5.00")))
            due += dt.timedelta(days=rnd.choice([28, 30, 31, 365]))
            sid += 1
        for _ in range(400 if loan == 1 else rnd.randint(0, 20)):
            paid = start + dt.timedelta(days=rnd.randint(-100, 4000))
            late = rnd.choice([True, True, False, None])
            named = rnd.choice([None, rnd.randint(1, sid + 3)])
            row = (rid, loan, paid, Decimal("9.00"), late, False, named, dt.datetime(2024, 1, 1))
            repayments.append(row)
            if rnd.random() < 0.1:
                repayments.append(row)  # repeated row
            if rnd.random() < 0.2:
                archive.append((rid, loan, paid, Decimal("9.00"), late, dt.datetime(2019, 1, 1)))
            rid += 1
    return schedule, repayments, archive


def test_all_due_equals_brute_force(spark):
    for seed in (1, 2, 3):
        schedule, repayments, archive = _random_case(seed)
        book = _book(spark, schedule, repayments, archive)
        got = {r[0]: (r[1], r[2]) for r in days_late_by_loan(book, ALL_DUE).collect()}
        assert got == _brute(schedule, repayments, archive, ALL_DUE)


def test_linked_equals_brute_force(spark):
    schedule, repayments, archive = _random_case(7)
    book = _book(spark, schedule, repayments, archive)
    got = {r[0]: (r[1], r[2]) for r in days_late_by_loan(book, LINKED).collect()}
    assert got == _brute(schedule, repayments, archive, LINKED)


def test_boundaries(spark):
    d = dt.date
    schedule = [(1, 1, 1, d(2023, 12, 31), Decimal("1.00")), (2, 1, 2, d(2024, 1, 1), Decimal("1.00")),
                (3, 1, 3, d(2026, 6, 1), Decimal("1.00"))]
    ts = dt.datetime(2024, 1, 1)
    repayments = [
        (1, 1, d(2023, 12, 30), Decimal("1"), True, False, 1, ts),   # before every instalment
        (2, 1, d(2024, 1, 1), Decimal("1"), True, False, 2, ts),     # same day as one, day after another
        (3, 1, d(2030, 1, 1), Decimal("1"), True, False, None, ts),  # after the last instalment
        (4, 2, d(2024, 1, 1), Decimal("1"), True, False, None, ts),  # loan without instalments
    ]
    book = _book(spark, schedule, repayments)
    got = {r[0]: (r[1], r[2]) for r in days_late_by_loan(book).collect()}
    assert got == _brute(schedule, repayments, [], ALL_DUE) == {1: (5, 1 + 0 + 2193 + 2192 + 1310)}


def test_result_does_not_depend_on_partitioning(spark):
    schedule, repayments, archive = _random_case(11)
    book = _book(spark, schedule, repayments, archive)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted(days_late_by_loan(book).select(
            "loan_id", "pairs", F.col("days").cast("long")).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
