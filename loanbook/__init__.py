"""Loan-book analytics on Apache Spark.

Reports, views, per-customer metrics, servicing runs, data-quality checks and
insert rules over a loan book (borrowers, loans, instalment schedules,
repayments, fees and a money ledger), written with the DataFrame, Spark SQL and
Structured Streaming APIs.

Entry points:

* :class:`loanbook.sources.book.LoanBook` reads the raw extracts with declared
  schemas.
* ``loanbook.operators`` holds the DataFrame operators (functions of a book).
* ``loanbook.plans`` holds runnable jobs taking ``(spark, path)``.
* ``loanbook.streaming`` holds the Structured Streaming jobs.
"""

from loanbook.sources.book import LoanBook

__all__ = ["LoanBook"]
