"""Ingest, clustered layout and stored aggregates."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanbook.operators import views as V
from loanbook.plans import refresh as R
from loanbook.plans import tables as P
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook, conform, read_table
from tests.sqlcheck import  rows_of

JOBS = {
    "ingest_loan_book": P.ingest_loan_book_job,
    "write_clustered_tables": P.write_clustered_tables_job,
    "refresh_daily_balance": R.refresh_daily_balance_job,
    "refresh_penalty_analysis": R.refresh_penalty_analysis_job,
}


def _multiset(df):
    return sorted(rows_of(df), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_clustered_round_trip_keeps_every_row(spark, odd_dir):
    book = LoanBook.read(spark, odd_dir)
    target = tempfile.mkdtemp(prefix="loanbook-layout-")
    P.write_clustered_tables(book, target)
    for table, (df, split, _) in P.clustered_frames(book).items():
        back = P.read_clustered(spark, f"{target}/{table}", df.schema).drop(*split)
        original = df.drop(*split)
        assert _multiset(back.select(*original.columns)) == _multiset(original)


def test_ingest_keeps_text_and_drops_only_exact_repeats(spark, odd_dir):
    book = LoanBook.read(spark, odd_dir)
    target = tempfile.mkdtemp(prefix="loanbook-ingest-")
    P.ingest_loan_book(book, target)
    names = spark.read.parquet(f"{target}/borrowers").select("full_name")
    assert _multiset(names.distinct()) == _multiset(book.borrowers.select("full_name").distinct())
    loans = spark.read.parquet(f"{target}/loan_accounts")
    assert loans.filter("status <> lower(rtrim(status))").count() == 0


def test_fold_equals_recompute_and_handles_deletes(spark, odd_dir):
    book = LoanBook.read(spark, odd_dir)
    store = R.AggregateStore(spark, tempfile.mkdtemp(prefix="loanbook-agg-"), R.DAILY_BALANCE)
    changes = R.landed(book.ledger)
    ends = R.yearly_step_ends(changes, dt.date.max)
    # Stop after two steps, then resume with a new store object on the same folder.
    R.refresh(store, changes, book.loans, ends[:2])
    resumed = R.AggregateStore(spark, store.tables.root, R.DAILY_BALANCE)
    out = R.refresh(resumed, changes, book.loans, ends)
    assert _multiset(out) == _multiset(V.daily_balance(book))
    # Deleting every entry of one loan-day removes that group.
    day = book.ledger.filter("loan_id = 1 AND transaction_date IS NOT NULL") \
        .select("transaction_date").first()[0]
    gone = book.ledger.filter(f"loan_id = 1 AND transaction_date = DATE'{day}'") \
        .withColumn("landing_day", F.lit(dt.date(2030, 1, 1))).withColumn("sign", F.lit(-1))
    after = R.refresh(resumed, gone, book.loans, [dt.date(2030, 1, 1)])
    assert after.filter(f"loan_id = 1 AND balance_date = DATE'{day}'").count() == 0
    assert after.count() == out.count() - 1


def test_penalty_fold_with_null_keys(spark):
    loans = spark.createDataFrame([
        (1, 1, "Personal ", Decimal("10.00"), Decimal("1.00"), dt.date(2024, 1, 1),
         dt.date(2025, 1, 1), "active"),
        (2, 1, None, Decimal("10.00"), Decimal("1.00"), dt.date(2024, 1, 1),
         dt.date(2025, 1, 1), "active")], S.LOAN_ACCOUNTS)
    fees = spark.createDataFrame([
        (1, 1, None, Decimal("2.00"), "late_fee", None, dt.datetime(2024, 1, 2)),
        (2, 2, None, Decimal("3.00"), "late_fee", dt.date(2024, 2, 1), dt.datetime(2024, 2, 3)),
        (3, 2, None, Decimal("3.00"), "late_fee", dt.date(2024, 2, 1), dt.datetime(2024, 2, 3)),
        (4, 9, None, Decimal("5.00"), "late_fee", dt.date(2024, 2, 1), dt.datetime(2024, 2, 3)),
    ], S.PENALTIES)
    book = LoanBook.from_frames(spark, loans=loans, penalties=fees)
    store = R.AggregateStore(spark, tempfile.mkdtemp(prefix="loanbook-agg-"), R.PENALTY_ANALYSIS)
    changes = R.landed(book.penalties)
    out = R.refresh(store, changes, book.loans,
                    [dt.date(2024, 1, 31), dt.date(2024, 12, 31)])
    assert _multiset(out) == _multiset(V.penalty_analysis(book))
    assert {tuple(r) for r in rows_of(out)} == {("personal", None, None, 2.0, 1),
                                                (None, 2024, 2, 6.0, 2)}


def test_reports_on_clustered_layout_equal_raw_and_prune(spark, odd_dir):
    from loanbook.operators import dashboards, metrics, reports, views

    raw = LoanBook.read(spark, odd_dir)
    target = tempfile.mkdtemp(prefix="loanbook-layout-")
    P.write_clustered_tables(raw, target)
    clustered = P.read_clustered_book(spark, odd_dir, target)
    for fn in (reports.interest_in_year, reports.avg_monthly_interest, reports.penalties_trailing,
               reports.interest_margin_by_type, reports.top_profitable_customers,
               reports.rate_cut_impact, reports.pct_loans_on_time, reports.avg_days_late,
               reports.most_late_customer, reports.total_outstanding, views.daily_balance,
               metrics.total_interest_paid, metrics.interest_by_customer_year,
               dashboards.portfolio_kpis, dashboards.loan_type_scorecard):
        assert _multiset(fn(clustered)) == _multiset(fn(raw)), fn.__name__
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = reports.interest_in_year(clustered)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [isnotnull(type_code" in plan and "transaction_year" in plan, plan


def test_clustered_files_are_sorted(spark, odd_dir, tmp_path):
    book = LoanBook.read(spark, odd_dir)
    P.write_clustered_tables(book, str(tmp_path), partitions=3)
    for table, (_, _, order) in P.clustered_frames(book).items():
        files = list((tmp_path / table).rglob("*.parquet"))
        assert files
        for file in files:
            rows = pq.ParquetFile(file).read(columns=order).to_pylist()
            keys = [[(r[c] is not None, r[c] or 0) for c in order] for r in rows]
            assert keys == sorted(keys), f"{table}: {file.name}"


def test_columns_that_a_file_lacks_read_as_their_defaults(spark, sf_small, tmp_path):
    raw = spark.read.parquet(f"{sf_small}/loan_accounts.parquet").limit(3)
    raw.drop("status").write.parquet(f"{tmp_path}/loan_accounts.parquet")
    raw.withColumn("status", F.lit(None).cast("string")).write.mode("append").parquet(
        f"{tmp_path}/loan_accounts.parquet")
    loans = read_table(spark, str(tmp_path), "loan_accounts")
    assert sorted(str(r.status) for r in loans.collect()) == ["None"] * 3 + ["active"] * 3
    assert loans.filter("status = 'active'").count() == 3
    assert conform(raw.drop("status"), "loan_accounts").filter("status = 'active'").count() == 3
