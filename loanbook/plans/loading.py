"""Load extracts into stored tables: with the declared checks, or with defaults for absent columns."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.codes import code
from loanbook.functions.dates import AS_OF
from loanbook.operators.quality import FOREIGN_KEYS, MAX_LENGTH, NOT_NULL
from loanbook.session import run_folder
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook
from loanbook.sources.defaults import declared_defaults, with_defaults

#: Parents come before the tables that refer to them.
LOAD_ORDER = ("borrowers", "loan_accounts", "loan_schedule", "repayments", "penalties", "ledger_entries")
ACCEPTED = "accepted"


def _any(tests: list) -> F.Column:
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def judge_rows(rows: DataFrame, table: str, accepted: dict[str, DataFrame], stored: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``outcome``: the first declared rule that a row breaks, or 'accepted'.

    ``accepted`` holds the loaded tables that this one may refer to. Of rows
    with the same key the one recorded first is accepted, of borrowers with the
    same id card (or without one) the lowest customer number. The ``stored`` rows
    of this table, if given, keep their keys and cards.
    """
    key, columns = S.IDENTITY[table], rows.columns
    empty = _any([F.col(c).isNull() for c in [key, *NOT_NULL[table]]])
    long = _any([F.coalesce(F.length(c) > most, F.lit(False)) for c, most in MAX_LENGTH.get(table, {}).items()])
    orphan = F.lit(False)
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child == table:
            known = accepted[parent].select(F.col(parent_key).alias(column), F.lit(True).alias(f"known_{column}"))
            rows = rows.join(known, column, "left")
            orphan = orphan | (F.col(column).isNotNull() & F.col(f"known_{column}").isNull())
    rows = rows.select(*columns, F.when(empty, "not_null").when(long, "max_length")
                       .when(orphan, "foreign_key").otherwise(ACCEPTED).alias("outcome"))
    if stored is not None:
        rows = _keep_holders(rows, stored, F.col(key), F.col(key) == F.col("held_value"))
        if table == "borrowers":
            rows = _keep_holders(rows, stored, code("id_card"), code("id_card").eqNullSafe(F.col("held_value")))
    first = Window.partitionBy(key, "outcome").orderBy(*[c for c in ("recorded_at",) if c in columns], *columns)
    repeated = (F.col("outcome") == ACCEPTED) & (F.col("place") > 1)
    rows = rows.withColumn("place", F.row_number().over(first)) \
        .withColumn("outcome", F.when(repeated, "unique").otherwise(F.col("outcome"))).drop("place")
    if table == "borrowers":
        holders = rows.where(F.col("outcome") == ACCEPTED).groupBy(code("id_card").alias("card")) \
            .agg(F.min(key).alias(key)).select(key, F.lit(True).alias("holder"))
        second = (F.col("outcome") == ACCEPTED) & F.col("holder").isNull()
        rows = rows.join(holders, key, "left") \
            .withColumn("outcome", F.when(second, "unique").otherwise(F.col("outcome")))
    return rows.select(*columns, "outcome")


def _keep_holders(rows: DataFrame, stored: DataFrame, value: F.Column, same: F.Column) -> DataFrame:
    """Reject accepted ``rows`` with a ``value`` that is the ``same`` as the ``held_value`` of a stored row.

    Plain equality suits keys, as rows without one are never accepted; it leaves the rows dealt by key for the next step.
    """
    held = stored.select(value.alias("held_value"), F.lit(True).alias("held")).distinct()
    taken = (F.col("outcome") == ACCEPTED) & F.col("held").isNotNull()
    return rows.join(held, same, "left") \
        .withColumn("outcome", F.when(taken, "unique").otherwise(F.col("outcome"))).drop("held_value", "held")


def load_checked_book(book: LoanBook, target: str) -> DataFrame:
    """Write each table under ``target``, rejected rows apart, and list the rejected rows.

    Each table has one folder per outcome: ``outcome=accepted`` holds the loaded
    rows, the others the rejected rows in full by the rule that they break.
    """
    accepted, rejected = {}, []
    for table in LOAD_ORDER:
        rows = book.all_repayments() if table == "repayments" else book.table(table)
        location = f"{target}/{table}"
        judge_rows(rows, table, accepted).write.partitionBy("outcome").parquet(location)
        schema = T.StructType(rows.schema.fields + [T.StructField("outcome", T.StringType())])
        stored = book.spark.read.schema(schema).parquet(location)
        accepted[table] = stored.where(F.col("outcome") == ACCEPTED).drop("outcome")
        rejected.append(stored.where(F.col("outcome") != ACCEPTED).select(
            F.lit(table).alias("table"), F.col(S.IDENTITY[table]).alias("key"), F.col("outcome").alias("rule")))
    return reduce(DataFrame.unionByName, rejected)


def load_files(spark: SparkSession, files: dict[str, list[str]], target: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Load files that may lack columns into tables under ``target``; report the columns with defaults.

    ``files`` maps an extract's name to its files or folders, each read with the
    columns it has. A column absent from a file takes its default in the rows
    of that file; a delivered NULL stays. Archived repayments join the
    repayments and keep NULL in the columns that their format never had.
    """
    loaded: dict[str, DataFrame] = {}
    for name, paths in files.items():
        table = "repayments" if name == "repayments_archive" else name
        for path in paths:
            rows = with_defaults(spark.read.parquet(path), name, as_of).select(*S.RAW_TABLES[name].fieldNames())
            loaded[table] = rows if table not in loaded else loaded[table].unionByName(rows, allowMissingColumns=True)
    reports = []
    for table, rows in loaded.items():
        rows.write.parquet(f"{target}/{table}")
        stored = spark.read.schema(rows.schema).parquet(f"{target}/{table}")
        figures = [F.struct(
            F.lit(c).alias("column"), F.count(F.lit(1)).alias("rows"),
            F.count_if((code(c) if isinstance(rows.schema[c].dataType, T.StringType) else F.col(c)) == value)
            .alias("at_default"), F.count_if(F.col(c).isNull()).alias("nulls"))
            for c, value in declared_defaults(as_of).get(table, {}).items()]
        if figures:
            reports.append(stored.agg(F.array(*figures).alias("figures"))
                           .select(F.lit(table).alias("table"), F.inline("figures")))
    return reduce(DataFrame.unionByName, reports)


def load_checked_book_job(spark: SparkSession, path: str) -> DataFrame:
    """Load the extracts under ``path`` into a fresh folder; list the rejected rows."""
    return load_checked_book(LoanBook.read(spark, path), run_folder(spark, "checked_book"))
