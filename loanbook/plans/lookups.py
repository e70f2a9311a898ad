"""Portfolio reports on the clustered tables, side by side as one table of figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import reports as R
from loanbook.plans.tables import read_clustered_book, write_clustered_tables
from loanbook.session import run_folder
from loanbook.sources.book import LoanBook

#: Reports that need only loans, repayments and the ledger.
LOOKUPS = (
    R.active_borrowers, R.total_outstanding, R.outstanding_by_type, R.interest_in_year, R.highest_rate_loan,
    R.pct_loans_on_time, R.pct_loans_ever_late, R.penalties_trailing, R.prepaid_pct_repaid, R.overdue_ratio,
    R.overdue_by_loan_type, R.interest_margin_by_type, R.rate_cut_impact)


def report_figures(book: LoanBook) -> DataFrame:
    """One row per report, loan type and measure, with its value as a number."""
    rows = []
    for report in LOOKUPS:
        found = report(book)
        kind = F.col("loan_type") if "loan_type" in found.columns else F.lit(None).cast("string")
        values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                           for c in found.columns if c != "loan_type"])
        rows.append(found.select(F.lit(report.__name__).alias("report"), kind.alias("loan_type"), F.inline(values)))
    return reduce(DataFrame.unionByName, rows)


def clustered_lookup_reports(spark: SparkSession, path: str) -> DataFrame:
    """Write the clustered tables to a fresh folder and run the reports on them."""
    folder = run_folder(spark, "clustered_reports")
    write_clustered_tables(LoanBook.read(spark, path), folder)
    return report_figures(read_clustered_book(spark, path, folder))
