"""Interest on the reducing balance, worked out by hand and by a plain loop."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from loanbook.operators.interest import reducing_balance_interest
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook

TODAY = dt.date(2025, 9, 15)


def plain(days: dict, rate: Decimal) -> tuple[Decimal, Decimal, Decimal]:
    accrued = due = principal = Decimal(0)
    before = None
    for day in [*sorted(days), TODAY] if days else []:
        if before is not None:
            grown = max(principal, Decimal(0)) * rate * (day - before).days / 36500
            grown = grown.quantize(Decimal("0.01"), ROUND_HALF_UP)
            accrued, due = accrued + grown, due + grown
        lent, paid = days.get(day, (0, 0)) if day != before else (0, 0)
        covered = min(due, paid)
        principal, due, before = principal + lent - paid + covered, due - covered, day
    return accrued, due, principal


def test_every_loan_equals_a_plain_loop(spark, odd_dir):
    book = LoanBook.read(spark, odd_dir)
    days: dict = defaultdict(lambda: defaultdict(lambda: (0, 0)))
    for row in book.ledger.collect():
        kind, day = (row["transaction_type"] or "").rstrip(" ").lower(), row["transaction_date"]
        if kind in ("disbursement", "repayment") and day and day <= TODAY:
            lent, paid = days[row["loan_id"]][day]
            days[row["loan_id"]][day] = (lent + row["amount"], paid) if kind == "disbursement" else (lent, paid + row["amount"])
    found = {r[0]: tuple(r)[1:] for r in reducing_balance_interest(book).collect()}
    assert found == {r["loan_id"]: plain(days[r["loan_id"]], r["interest_rate"]) for r in book.loans.collect()}


def test_payments_cover_interest_first(spark):
    loans = spark.createDataFrame([(1, Decimal("10.00")), (2, None)], "loan_id long, interest_rate decimal(5,2)")
    start = dt.date(2024, 9, 15)
    rows = [(n, loan, kind, Decimal(amount), day, None) for n, (loan, kind, amount, day) in enumerate([
        (1, "disbursement", "1000", start), (1, "Repayment ", "60", dt.date(2025, 9, 15)), (1, "fee", "7", start),
        (1, "repayment", "9", dt.date(2025, 9, 16)), (1, "repayment", "9", None)])]
    book = LoanBook.from_frames(spark, loans=loans, ledger=spark.createDataFrame(rows, S.LEDGER_ENTRIES))
    found = {r[0]: tuple(map(float, r[1:])) for r in reducing_balance_interest(book).collect()}
    assert found == {1: (100, 40, 1000), 2: (0, 0, 0)}
