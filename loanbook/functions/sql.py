"""Spark SQL functions over a loan book.

Each per-key metric is computed once as a grouped job over all keys and
registered as a temporary view; the SQL function looks a key up in it, so a
key without rows, even an unknown one, returns the zero value. Called with a
column argument over a large table, Spark decorrelates the lookup into one
left join with the grouped view, not one query per row.

Registered functions::

    total_interest_paid(customer_id BIGINT, year INT) -> DECIMAL(18,2)
    total_penalty_by_type(customer_id BIGINT, penalty_type STRING, year INT) -> DECIMAL(18,2)
    avg_interest_rate_by_loan_type(loan_type STRING) -> DECIMAL(5,2)
    avg_days_late_customer(customer_id BIGINT) -> DECIMAL(10,2)
    avg_days_late_customer_linked(customer_id BIGINT) -> DECIMAL(10,2)
    repayment_on_time_ratio(customer_id BIGINT) -> DECIMAL(5,2)
    top_late_customers(limit_n INT, year INT) -> TABLE(customer_id, full_name, late_count)
"""

from __future__ import annotations

from pyspark.sql import functions as F

from loanbook.operators import metrics as M
from loanbook.operators.lateness import LINKED
from loanbook.sources.book import LoanBook

PREFIX = "loanbook_"


def register_views(book: LoanBook) -> dict[str, str]:
    """Register the grouped metric views; returns logical name -> view name."""
    views = {
        "interest_by_customer_year": M.interest_by_customer_year(book),
        "penalty_by_customer_type_year": M.penalty_by_customer_type_year(book),
        "rate_by_loan_type": book.loans.groupBy(
            F.lower(F.rtrim("loan_type")).alias("loan_type")).agg(
            F.sum("interest_rate").alias("rate_sum"), F.count(F.lit(1)).alias("loans")),
        "days_late_by_customer": M.days_late_by_customer(book),
        "days_late_linked_by_customer": M.days_late_by_customer(book, LINKED),
        "on_time_by_customer": M.on_time_by_customer(book),
        "late_by_customer_year": M.late_count_by_customer_year(book),
        "borrowers": book.borrowers.select("customer_id", "full_name"),
    }
    names = {}
    for name, df in views.items():
        view = PREFIX + name
        df.createOrReplaceTempView(view)
        names[name] = view
    return names


def _mean_2(hundredths: str, count: str) -> str:
    """SQL text: ``hundredths / count`` rounded half away from zero, in units of 0.01.

    ``hundredths`` must evaluate to a whole number (the numerator times 100).
    """
    n, d = f"CAST({hundredths} AS DECIMAL(38,0))", f"CAST({count} AS DECIMAL(38,0))"
    return (f"CAST((CAST((2 * abs({n}) + {d}) DIV (2 * {d}) AS DECIMAL(38,0)) * sign({n})) "
            f"/ 100 AS DECIMAL(38,2))")


def register_functions(book: LoanBook) -> list[str]:
    """Register the views and the SQL functions; returns the function names."""
    spark = book.spark
    v = register_views(book)
    statements = {
        "total_interest_paid": f"""
            CREATE OR REPLACE TEMPORARY FUNCTION total_interest_paid(cid BIGINT, yr INT)
            RETURNS DECIMAL(18,2)
            RETURN SELECT CAST(coalesce(sum(total_interest), 0) AS DECIMAL(18,2))
                   FROM {v['interest_by_customer_year']} WHERE customer_id = cid AND year = yr""",
        "total_penalty_by_type": f"""
            CREATE OR REPLACE TEMPORARY FUNCTION total_penalty_by_type(
                cid BIGINT, ptype STRING, yr INT)
            RETURNS DECIMAL(18,2)
            RETURN SELECT CAST(coalesce(sum(total_penalty), 0) AS DECIMAL(18,2))
                   FROM {v['penalty_by_customer_type_year']}
                   WHERE customer_id = cid AND penalty_type = lower(rtrim(ptype)) AND year = yr""",
        "avg_interest_rate_by_loan_type": f"""
            CREATE OR REPLACE TEMPORARY FUNCTION avg_interest_rate_by_loan_type(ltype STRING)
            RETURNS DECIMAL(5,2)
            RETURN SELECT CAST(coalesce(max({_mean_2('rate_sum * 100', 'loans')}), 0)
                               AS DECIMAL(5,2))
                   FROM {v['rate_by_loan_type']} WHERE loan_type = lower(rtrim(ltype))""",
        "avg_days_late_customer": f"""
            CREATE OR REPLACE TEMPORARY FUNCTION avg_days_late_customer(cid BIGINT)
            RETURNS DECIMAL(10,2)
            RETURN SELECT CAST(coalesce(max({_mean_2('days * 100', 'pairs')}), 0) AS DECIMAL(10,2))
                   FROM {v['days_late_by_customer']} WHERE customer_id = cid""",
        "avg_days_late_customer_linked": f"""
            CREATE OR REPLACE TEMPORARY FUNCTION avg_days_late_customer_linked(cid BIGINT)
            RETURNS DECIMAL(10,2)
            RETURN SELECT CAST(coalesce(max({_mean_2('days * 100', 'pairs')}), 0) AS DECIMAL(10,2))
                   FROM {v['days_late_linked_by_customer']} WHERE customer_id = cid""",
        "repayment_on_time_ratio": f"""
            CREATE OR REPLACE TEMPORARY FUNCTION repayment_on_time_ratio(cid BIGINT)
            RETURNS DECIMAL(5,2)
            RETURN SELECT CAST(coalesce(max({_mean_2('on_time * 10000', 'payments')}), 0)
                               AS DECIMAL(5,2))
                   FROM {v['on_time_by_customer']} WHERE customer_id = cid""",
        "top_late_customers": f"""
            CREATE OR REPLACE TEMPORARY FUNCTION top_late_customers(limit_n INT, yr INT)
            RETURNS TABLE (customer_id BIGINT, full_name STRING, late_count BIGINT)
            RETURN SELECT customer_id, full_name, late_count FROM (
                SELECT l.customer_id, b.full_name, l.late_count,
                       row_number() OVER (ORDER BY l.late_count DESC, l.customer_id) AS rn
                FROM {v['late_by_customer_year']} l
                JOIN {v['borrowers']} b ON b.customer_id = l.customer_id
                WHERE l.year = yr)
            WHERE rn <= limit_n""",
    }
    for stmt in statements.values():
        spark.sql(stmt)
    return list(statements)
