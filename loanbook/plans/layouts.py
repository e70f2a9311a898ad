"""Files laid out for lookups by either of two columns.

Sorting by one column lets a search for the other open every file. Here both columns are cut into
equally filled ranges, and the bits of the two range numbers take turns in one sort key. Each file then covers a small
range of both columns, and the statistics in Parquet's footers rule out most files for a value of either.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import run_folder
from loanbook.sources.book import LoanBook
from loanbook.sources.storage import number_rows

#: Rows in a file of a large table; a table of MANY_ROWS has FEWEST_FILES at least.
FILE_ROWS = 2_000_000
MANY_ROWS = 100_000
FEWEST_FILES = 36
#: Each column is cut into 2 to this many ranges.
RANGE_BITS = 6


def interleaved(columns: tuple[str, str], bounds: dict[str, list]) -> Column:
    """A sort key of the two ``columns``; ``bounds`` has the values that cut each into ranges."""
    key = F.lit(0)
    for shift, column in enumerate(columns):
        cuts = F.array(*map(F.lit, bounds[column])) if bounds[column] else F.array()
        place = F.coalesce(F.size(F.filter(cuts, lambda cut: cut < F.col(column))), F.lit(0))
        for bit in range(RANGE_BITS):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(place, bit).bitwiseAND(F.lit(1)), 2 * bit + shift))
    return key


def write_interleaved(rows: DataFrame, columns: tuple[str, str], location: str) -> None:
    """Write all ``rows``, unchanged, so that a lookup by either of ``columns`` opens few files."""
    days = {c: F.unix_date(c) if rows.schema[c].dataType.typeName() == "date" else F.col(c) for c in columns}
    parts = [F.lit(k / 2**RANGE_BITS) for k in range(1, 2**RANGE_BITS)]
    found = rows.agg(F.count(F.lit(1)), *(F.percentile_approx(days[c], F.array(*parts), F.lit(10_000)) for c in columns)).first()
    files = max(ceil(found[0] / FILE_ROWS), FEWEST_FILES if found[0] >= MANY_ROWS else 1)
    bounds = {f"range_{c}": own or [] for c, own in zip(columns, found[1:])}
    keyed = rows.select("*", *(days[c].alias(f"range_{c}") for c in columns))
    keyed.withColumn("key", interleaved(tuple(bounds), bounds)).repartitionByRange(files, "key") \
        .select(*rows.columns).write.mode("overwrite").parquet(location)


def lookup_cost(stored: DataFrame, column: str) -> DataFrame:
    """One row: how many files a search for one value of ``column`` opens on average.

    A file is opened if the value lies between its lowest and highest. Those of a file enclose as many values as
    their places among all values differ, so values and files are never compared one by one.
    """
    values = number_rows(stored.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct(),
                         [F.col("value")], 0, "place")
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(column).alias("low"), F.max(column).alias("high"), F.count(column).alias("rows"))
    low, high = (values.select(F.col("value").alias(c), F.col("place").alias(f"{c}_place")) for c in ("low", "high"))
    return files.join(low, "low", "left").join(high, "high", "left").agg(
        F.coalesce(F.max("high_place"), F.lit(0)).alias("values"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("files"), F.sum(F.col("high_place") - F.col("low_place") + 1).alias("opened")) \
        .select(F.lit(column).alias("column"), "values", "rows", "files",
                F.try_divide("opened", F.col("values")).alias("files_opened"))


def write_multi_lookup_tables(book: LoanBook, target: str) -> DataFrame:
    """Write loans, repayments and the ledger under ``target``; report the cost of a lookup by each of their columns."""
    tables = {
        "loans": (book.loans, ("customer_id", "due_date")),
        "repayments": (book.all_repayments(), ("loan_id", "repayment_date")),
        "ledger": (book.ledger, ("loan_id", "transaction_date")),
    }
    costs = []
    for table, (rows, columns) in tables.items():
        write_interleaved(rows, columns, f"{target}/{table}")
        stored = book.spark.read.schema(rows.schema).parquet(f"{target}/{table}")
        costs += [lookup_cost(stored, c).select(F.lit(table).alias("table"), "*") for c in columns]
    return reduce(DataFrame.unionByName, costs)


def write_multi_lookup_tables_job(spark: SparkSession, path: str) -> DataFrame:
    """Lay out the extracts under ``path`` in a fresh folder for lookups by two columns each."""
    return write_multi_lookup_tables(LoanBook.read(spark, path), run_folder(spark, "multi_lookup"))
