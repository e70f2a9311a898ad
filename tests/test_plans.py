"""Plan checks: JVM-only expressions, no cartesian products, pushed date filters."""

from __future__ import annotations

import inspect

import pytest

from loanbook.plans import checks, profiles, reports

JOBS = [(m.__name__.split(".")[-1], name, fn) for m in (reports, profiles, checks)
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if fn.__module__ == m.__name__]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,fn", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_is_jvm_only_without_cartesian_products(spark, sf_small, module, name, fn):
    plan = _plan(fn(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan, plan


@pytest.mark.parametrize("fn,column", [
    (reports.interest_in_year, "transaction_date"),
    (reports.penalties_trailing, "transaction_date"),
    (profiles.total_interest_paid, "transaction_date"),
    (profiles.top_late_customers, "repayment_date"),
])
def test_date_filters_reach_the_scan(spark, sf_small, fn, column):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(fn(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert f"GreaterThanOrEqual({column}," in plan, plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(reports.total_outstanding(spark, sf_small))
    assert "ReadSchema: struct<loan_amount:decimal(18,2),status:string>" in plan, plan
