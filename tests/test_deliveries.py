"""Deliveries checked against what is stored, on a few made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from loanbook.plans.deliveries import accepted_rows, late_rows, load_delivery
from loanbook.plans.loading import LOAD_ORDER, load_checked_book
from loanbook.session import run_folder
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook
from loanbook.sources.storage import TableStore

DAY, ONE = dt.date(2024, 1, 1), Decimal(1)


def tables(spark, **rows: list[tuple]) -> dict:
    return {name: spark.createDataFrame(own, S.RAW_TABLES[name]) for name, own in rows.items()}


def borrower(key: int, card: str | None) -> tuple:
    return key, "A", None, card, None, None, dt.datetime(2024, 1, 1)


def loan(key: int, customer: int) -> tuple:
    return key, customer, "auto", ONE, ONE, DAY, DAY, "active"


def test_late_parents_bring_in_what_waits_for_them(spark):
    landed = dt.datetime(2024, 1, 1)
    store = TableStore(spark, run_folder(spark, "deliveries"))
    first = tables(
        spark, borrowers=[borrower(1, "x"), borrower(3, None)], loan_accounts=[loan(10, 1), loan(11, 2), loan(12, 9)],
        loan_schedule=[(20, 11, 1, DAY, ONE)], repayments=[(30, 11, DAY, ONE, False, False, 20, landed)],
        penalties=[(40, 11, 30, ONE, "late", DAY, landed), (41, 10, None, ONE, "late", DAY, landed)])
    second = tables(spark, borrowers=[borrower(2, "y"), borrower(4, "X "), borrower(5, None)], loan_accounts=[loan(10, 2)],
                    penalties=[(41, 10, None, ONE, "late", DAY, landed)])
    load_delivery(store, 1, first)
    for _ in range(2):
        load_delivery(store, 2, second)
    assert sorted(map(tuple, late_rows(store).collect()), key=str) == sorted([
        ("loan_accounts", 11, 1, "foreign_key", 2), ("loan_accounts", 12, 1, "foreign_key", None),
        ("loan_schedule", 20, 1, "foreign_key", 2), ("repayments", 30, 1, "foreign_key", 2), ("penalties", 40, 1, "foreign_key", 2),
        ("borrowers", 4, 2, "unique", None), ("borrowers", 5, 2, "unique", None), ("loan_accounts", 10, 2, "unique", None),
        ("penalties", 41, 2, "unique", None)], key=str)
    assert sorted(r["loan_id"] for r in accepted_rows(store, "loan_accounts").collect()) == [10, 11]


def test_one_delivery_equals_a_checked_load(spark, sf_small):
    book, store = LoanBook.read(spark, sf_small), TableStore(spark, run_folder(spark, "deliveries"))
    load_delivery(store, 1, {t: book.all_repayments() if t == "repayments" else book.table(t) for t in LOAD_ORDER})
    rejected = load_checked_book(book, run_folder(spark, "checked"))
    found = late_rows(store).select("table", "key", "rule")
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, rejected.collect()))
