"""Compare a Spark result with the reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re
from pathlib import Path

import duckdb

TABLES = ("borrowers", "loan_accounts", "loan_schedule", "repayments", "repayments_archive",
          "penalties", "ledger_entries", "loan_status_updates")


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        f = Path(path) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(spark_df, con, sql: str, ordered: bool = False, rel_tol: float = 1e-9):
    cols, expected = sql_rows(con, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = rows_of(spark_df)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)


def given_partitions(df) -> set[int]:
    """The numbers of partitions that a plan names for its shuffles, which adaptive execution leaves alone."""
    return {int(n) for n in re.findall(r"hashpartitioning\([^\n]*?, (\d+)\), REPARTITION_BY_NUM", df._jdf.queryExecution().toString())}
