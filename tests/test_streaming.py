"""Stored aggregates of a fact stream, with a restart; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from loanbook.plans.refresh import DAILY_BALANCE
from loanbook.plans.servicing import HISTORY, LOANS
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook
from loanbook.sources.storage import TableStore
from loanbook.streaming import aggregates, overdue, rules

DAY = dt.date(2025, 3, 1)


def land(spark, folder, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def entry(loan, kind, amount, day=DAY):
    return (1, loan, kind, Decimal(amount), day, dt.datetime(2025, 3, 2))


def fee(loan, amount, day=DAY):
    return (1, loan, None, Decimal(amount), "late", day, dt.datetime(2025, 3, 2))


def small_book(spark):
    loans = spark.createDataFrame([(1, 10, "Home "), (2, 20, "home"), (3, 20, None)],
                                  "loan_id long, customer_id long, loan_type string")
    return LoanBook.from_frames(spark, loans=loans)


def test_daily_balance_over_a_restart(spark, tmp_path):
    book, landing, root = small_book(spark), tmp_path / "landing", str(tmp_path / "job")
    land(spark, landing, S.LEDGER_ENTRIES, [entry(1, "disbursement", "100"), entry(1, "REPAYMENT ", "30"),
                                            entry(2, "fee", "5", None), entry(9, "repayment", "1")])
    first = aggregates.stream_daily_balance(book, str(landing), root)
    assert {tuple(r) for r in first.collect()} == {(1, 10, DAY, Decimal(70), 2), (2, 20, None, Decimal(0), 1)}
    land(spark, landing, S.LEDGER_ENTRIES, [entry(1, "repayment", "20")])
    expected = {(1, 10, DAY, Decimal(50), 3), (2, 20, None, Decimal(0), 1)}
    for _ in range(2):
        again = aggregates.stream_daily_balance(book, str(landing), root)
        assert {tuple(r) for r in again.collect()} == expected
    store = TableStore(spark, f"{root}/store")
    assert store.current(aggregates.GROUPS, DAILY_BALANCE.sums).count() == 3


def test_fees_of_loans_of_one_type_add_up(spark, tmp_path):
    book, landing, root = small_book(spark), tmp_path / "landing", str(tmp_path / "job")
    land(spark, landing, S.PENALTIES, [fee(1, "1.50"), fee(2, "2"), fee(3, "4"), fee(9, "8")])
    aggregates.stream_penalty_analysis(book, str(landing), root)
    land(spark, landing, S.PENALTIES, [fee(2, "16"), fee(1, "32", dt.date(2025, 4, 1))])
    found = aggregates.stream_penalty_analysis(book, str(landing), root)
    assert {tuple(r) for r in found.collect()} == {
        ("home", 2025, 3, Decimal("19.50"), 3), (None, 2025, 3, Decimal(4), 1), ("home", 2025, 4, Decimal(32), 1)}


def test_loans_fall_overdue_as_days_pass(spark, tmp_path):
    """Loan 1 never pays, loan 2 pays the first instalment on the last day, loan 3 a day later; loan 4 is closed."""
    loans = spark.createDataFrame([(1, "Active "), (2, "active"), (3, "prepaid"), (4, "closed"), (5, None), (6, "active")],
                                  "loan_id long, status string")
    due = [dt.date(2025, 1, 10), dt.date(2025, 3, 10)]
    schedule = spark.createDataFrame([(10 * n + k, n, k, day, Decimal(50)) for n in range(1, 6) for k, day in enumerate(due)], S.LOAN_SCHEDULE)
    book = LoanBook.from_frames(spark, loans=loans, schedule=schedule)
    landing, root = tmp_path / "landing", str(tmp_path / "job")

    def pay(loan: int, amount: int, landed: dt.datetime) -> tuple:
        return 1, loan, dt.date(2025, 1, 1), Decimal(amount), False, None, None, landed

    land(spark, landing, S.REPAYMENTS, [pay(2, 30, dt.datetime(2025, 1, 20)), pay(2, 20, dt.datetime(2025, 2, 10, 23)),
                                        pay(3, 50, dt.datetime(2025, 2, 11))])
    found = overdue.stream_overdue_by_time(book, str(landing), root, dt.date(2025, 2, 28))
    assert {tuple(r) for r in found.collect()} == {(1, "active", dt.date(2025, 2, 10)), (3, "prepaid", dt.date(2025, 2, 10))}
    land(spark, landing, S.REPAYMENTS, [pay(1, 500, dt.datetime(2025, 3, 1)), pay(3, 49, dt.datetime(2025, 4, 9))])
    for _ in range(2):
        found = overdue.stream_overdue_by_time(book, str(landing), root, dt.date(2025, 6, 1))
        assert sorted(map(tuple, found.collect())) == [
            (1, "active", dt.date(2025, 2, 10)), (2, "active", dt.date(2025, 4, 10)), (3, "prepaid", dt.date(2025, 2, 10))]
    store = TableStore(spark, f"{root}/store")
    assert store.read(HISTORY).count() == 3
    status = {r["loan_id"]: r["status"] for r in store.current(LOANS, S.LOAN_ACCOUNTS).collect()}
    assert status == {1: "overdue", 2: "overdue", 3: "overdue", 4: "closed", 5: None, 6: "active"}


def test_rules_over_merged_loan_changes(spark, tmp_path, monkeypatch):
    """One loan falls overdue with each file; every second batch merges the changes so far."""
    monkeypatch.setattr(rules, "MERGE_AFTER", 2)
    loans = spark.createDataFrame([(n, "active") for n in range(8)], "loan_id long, status string")
    schedule = spark.createDataFrame([(n, n, 1, DAY, Decimal(5)) for n in range(8)], S.LOAN_SCHEDULE)
    book, root = LoanBook.from_frames(spark, loans=loans, schedule=schedule), str(tmp_path / "job")
    land(spark, tmp_path / "fees", S.PENALTIES, [fee(1, "1")])
    late = dt.date(2025, 6, 1)
    for n in range(7):
        paid = [(n, loan, late, Decimal(9), True, None, None, dt.datetime(2025, 6, 1)) for loan in {0, n}]
        land(spark, tmp_path / "paid", S.REPAYMENTS, paid)
    rules.run_rule_streams(book, str(tmp_path / "paid"), str(tmp_path / "fees"), root, dt.datetime(2025, 9, 15))
    changes = rules.rule_results(spark, root).where("kind = 'status_change'").collect()
    assert sorted(r["loan_id"] for r in changes) == list(range(7))
    store = TableStore(spark, f"{root}/store")
    assert store.current_version(rules.MERGED_CHANGES) == "0000000006"
    now = {r["loan_id"]: r["status"] for r in rules.loans_as_of_batch(store, book.loans).collect()}
    assert now == {n: "overdue" for n in range(7)} | {7: "active"}


def test_each_loan_keeps_its_first_due_date_for_all_batches(spark, tmp_path):
    """Loan 1 pays 31 days after its first instalment, which the payment does not name; loan 2 pays a day earlier."""
    loans = spark.createDataFrame([(1, "active"), (2, "active")], "loan_id long, status string")
    later = DAY + dt.timedelta(days=60)
    schedule = spark.createDataFrame([(10 * n + k, n, k, day, Decimal(5)) for n in (1, 2) for k, day in enumerate((DAY, later))], S.LOAN_SCHEDULE)
    book, root = LoanBook.from_frames(spark, loans=loans, schedule=schedule), str(tmp_path / "job")
    paid = [(n, n, DAY + dt.timedelta(days=32 - n), Decimal(4), True, None, 10 * n + 1, dt.datetime(2025, 6, 1)) for n in (1, 2)]
    land(spark, tmp_path / "paid", S.REPAYMENTS, paid)
    land(spark, tmp_path / "fees", S.PENALTIES, [fee(1, "0")])
    rules.run_rule_streams(book, str(tmp_path / "paid"), str(tmp_path / "fees"), root, dt.datetime(2025, 9, 15))
    store = TableStore(spark, f"{root}/store")
    assert {(r["loan_id"], r["due_date"]) for r in store.read(rules.FIRST_DUE).collect()} == {(1, DAY), (2, DAY)}
    assert [r["loan_id"] for r in rules.rule_results(spark, root).where("kind = 'status_change'").collect()] == [1]
    assert {r["is_partial"] for r in store.read(rules.REPAYMENTS).collect()} == {True}


def test_a_batch_takes_tasks_by_its_rows(spark, tmp_path):
    """Late payments of loans 0 to 59 name their own instalment, the next ten another loan's, and the last ten none."""
    loans = spark.createDataFrame([(n, "active") for n in range(80)], "loan_id long, status string")
    schedule = spark.createDataFrame([(n, n, 1, DAY, Decimal(5)) for n in range(80)], S.LOAN_SCHEDULE)
    book, root = LoanBook.from_frames(spark, loans=loans, schedule=schedule), str(tmp_path / "job")
    named = {n: n if n < 60 else n - 60 if n < 70 else None for n in range(80)}
    land(spark, tmp_path / "paid", S.REPAYMENTS, [
        (n, n, dt.date(2025, 6, 1), Decimal(4), True, None, k, dt.datetime(2025, 6, 1)) for n, k in named.items()])
    land(spark, tmp_path / "fees", S.PENALTIES, [fee(1, "0")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        rules.run_rule_streams(book, str(tmp_path / "paid"), str(tmp_path / "fees"), root, dt.datetime(2025, 9, 15), match="linked")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    changes = rules.rule_results(spark, root).where("kind = 'status_change'").collect()
    assert sorted(r["loan_id"] for r in changes) == list(range(60))
    paid = TableStore(spark, f"{root}/store").read(rules.REPAYMENTS).collect()
    assert {r["loan_id"]: r["is_partial"] for r in paid} == {n: None if k is None else True for n, k in named.items()}
    files = list((tmp_path / "job/store" / HISTORY).glob("*/*.parquet"))
    assert len(files) <= spark.sparkContext.defaultParallelism
