"""Payments and fees matched with ledger entries, against taking the best pair again and again."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from loanbook.operators.matching import match_ledger_entries, match_nearest
from loanbook.sources.book import LoanBook

LAST = dt.date.max


def best_pairs(records: list[tuple], entries: list[tuple]) -> Counter:
    """``(key, id, date)`` rows: the nearest free pair of each turn, then what is left."""
    def order(record: tuple, entry: tuple) -> tuple:
        apart = abs(record[2] - entry[2]).days if record[2] and entry[2] else 10**6
        return apart, record[2] or LAST, record[1] is None, record[1] or 0, entry[2] or LAST, entry[1] is None, entry[1] or 0

    out = Counter()
    for key in {r[0] for r in records + entries}:
        own, other = [r for r in records if r[0] == key], [e for e in entries if e[0] == key]
        while own and other and key is not None:
            record, entry = min(((r, e) for r in own for e in other), key=lambda pair: order(*pair))
            own.remove(record)
            other.remove(entry)
            apart = abs(record[2] - entry[2]).days if record[2] and entry[2] else None
            out[key, record[1], entry[1], apart] += 1
        out.update((key, r[1], None, None) for r in own)
        out.update((key, None, e[1], None) for e in other)
    return out


def test_pairs_equal_a_greedy_search(spark):
    draw = random.Random(3)

    def rows(count: int) -> list[tuple]:
        return [(draw.choice([1, 2, 3, 4, 5, 6, 7, 8, None]), draw.choice([None, *range(9)]),
                 draw.choice([None, *(dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in range(0, 24, 2))]))
                for _ in range(count)]

    records, entries = rows(110), rows(120)
    schema = "loan_id long, id long, date date"
    found = match_nearest(spark.createDataFrame(records, schema), spark.createDataFrame(entries, schema), ["loan_id"])
    assert Counter(map(tuple, found.collect())) == best_pairs(records, entries)


def test_every_row_of_the_book_appears_once(spark, odd_dir):
    book = LoanBook.read(spark, odd_dir)
    found = match_ledger_entries(book).collect()
    assert found[0].asDict().keys() == {"kind", "loan_id", "amount", "record_id", "transaction_id", "days_apart"}
    records = [((("repayment", r[0], r[1])), r[2], r[3]) for r in book.all_repayments().select(
        "loan_id", "repayment_amount", "repayment_id", "repayment_date").collect()]
    records += [(("penalty", r[0], r[1]), r[2], r[3]) for r in book.penalties.select(
        "loan_id", "penalty_amount", "penalty_id", "applied_date").collect()]
    entries = [((r[0].rstrip(" ").lower(), r[1], r[2]), r[3], r[4]) for r in book.ledger.where("transaction_type is not null").select(
        "transaction_type", "loan_id", "amount", "transaction_id", "transaction_date").collect()]
    entries = [e for e in entries if e[0][0] in ("repayment", "penalty")]
    wanted = Counter()
    by_key: dict = {}
    for side, rows in enumerate((records, entries)):
        for row in rows:
            by_key.setdefault(row[0], ([], []))[side].append(row)
    for own, other in by_key.values():
        wanted += best_pairs(own, other)
    assert Counter(((r[0], r[1], r[2]), r[3], r[4], r[5]) for r in found) == wanted
