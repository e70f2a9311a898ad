"""Declared column defaults for inserted rows.

A column absent from a delivered batch takes its default; a column that is
present keeps its values, explicit NULLs included. Defaults that depend on
the clock use the ``as_of`` parameter, never the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import AS_OF, as_of_lit, as_timestamp
from loanbook.sources import schemas as S


def declared_defaults(as_of: dt.datetime = AS_OF) -> dict[str, dict[str, Column]]:
    """Table name to the default of each column that has one."""
    as_of = as_timestamp(as_of)
    now, today = as_of_lit(as_of), F.lit(as_of.date())
    fixed = {table: {c: F.expr(value) for c, value in columns.items()} for table, columns in S.ABSENT.items()}
    return fixed | {
        "borrowers": {"created_at": now},
        "penalties": {"applied_date": today},
        "ledger_entries": {"transaction_date": today},
    }


def with_defaults(batch: DataFrame, table: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """``batch`` on the declared schema of ``table``, absent columns defaulted.

    Columns without a default that are absent read as NULL; extra columns
    are kept after the declared ones.
    """
    schema = S.RAW_TABLES[table]
    defaults = declared_defaults(as_of).get(table, {})
    present = set(batch.columns)
    declared = [
        (F.col(f.name) if f.name in present else defaults.get(f.name, F.lit(None)))
        .cast(f.dataType).alias(f.name)
        for f in schema.fields]
    extra = [c for c in batch.columns if c not in schema.fieldNames()]
    return batch.select(*declared, *extra)
