"""Table jobs: typed ingest of the raw extracts and the clustered file layout.

* :func:`ingest_loan_book` reads every extract with its declared schema,
  merges both repayment formats, normalises the code columns, drops rows
  repeated in every column and writes the seven typed tables.
* :func:`write_clustered_tables` rewrites loans, repayments and the ledger
  laid out for lookups: split into folders by a low-cardinality key (status,
  year, transaction type) and sorted inside each file by the lookup keys, so
  that folder pruning and Parquet min/max statistics skip most data. Every
  row is kept; the split keys are extra columns derived from the data, and
  the original columns keep their values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.codes import code
from loanbook.session import run_folder
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook
from loanbook.sources.storage import literal_rows

TYPED_TABLES = ("borrowers", "loan_accounts", "loan_schedule", "repayments", "penalties",
                "ledger_entries", "loan_status_updates")


def normalise_codes(df: DataFrame, table: str) -> DataFrame:
    """Lower-case and right-trim the code columns of ``table``; nothing else changes."""
    for column in S.CODE_COLUMNS.get(table, []):
        df = df.withColumn(column, code(column))
    return df


def typed_tables(book: LoanBook) -> dict[str, tuple[DataFrame, list[DataFrame]]]:
    """Per output table: the cleaned frame and the raw inputs it came from."""
    out = {}
    for table in TYPED_TABLES:
        if table == "repayments":
            inputs = [book.repayments, book.repayments_archive]
            raw = book.all_repayments()
        else:
            raw = book.table(table)
            inputs = [raw]
        out[table] = (normalise_codes(raw, table).distinct(), inputs)
    return out


def ingest_loan_book(book: LoanBook, target: str) -> DataFrame:
    """Write the typed tables under ``target``; one row per table with the
    rows read (repeats included) and the distinct rows written."""
    spark = book.spark
    counts = []
    for table, (clean, inputs) in typed_tables(book).items():
        location = f"{target.rstrip('/')}/{table}"
        clean.write.mode("overwrite").parquet(location)
        written = spark.read.schema(clean.schema).parquet(location).count()
        read = sum(df.count() for df in inputs)
        counts.append((table, read, written))
    return literal_rows(spark, counts, T.StructType([
        T.StructField("table", T.StringType()), T.StructField("rows_read", T.LongType()),
        T.StructField("rows_written", T.LongType())]))


def _clustered(df: DataFrame, split: list[str], order: list[str], partitions: int) -> DataFrame:
    keys = [F.col(c) for c in split + order]
    return df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)


def clustered_frames(book: LoanBook) -> dict[str, tuple[DataFrame, list[str], list[str]]]:
    """Per layout table: rows with their split columns, split keys and sort keys."""
    loans = book.loans.withColumn("status_code", code("status"))
    repayments = book.repayments.withColumn("source_table", F.lit("repayments")).unionByName(
        book.repayments_archive.withColumn("source_table", F.lit("repayments_archive")),
        allowMissingColumns=True).select(*S.REPAYMENTS.fieldNames(), "source_table") \
        .withColumn("repayment_year", F.year("repayment_date"))
    ledger = book.ledger.withColumn("type_code", code("transaction_type")) \
        .withColumn("transaction_year", F.year("transaction_date"))
    return {
        "loans": (loans, ["status_code"], ["customer_id", "due_date"]),
        "repayments": (repayments, ["repayment_year", "source_table"],
                       ["loan_id", "repayment_date"]),
        "ledger": (ledger, ["type_code", "transaction_year"], ["loan_id", "transaction_date"]),
    }


def write_clustered_tables(book: LoanBook, target: str, partitions: int | None = None) -> DataFrame:
    """Write the three clustered tables under ``target``; one row per table with
    the number of rows written (read back from the files)."""
    spark = book.spark
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = []
    for table, (df, split, order) in clustered_frames(book).items():
        location = f"{target.rstrip('/')}/{table}"
        _clustered(df, split, order, n).write.mode("overwrite").partitionBy(*split) \
            .parquet(location)
        counts.append((table, read_clustered(spark, location, df.schema).count()))
    return literal_rows(spark, counts, T.StructType([
        T.StructField("table", T.StringType()), T.StructField("rows", T.LongType())]))


def read_clustered(spark: SparkSession, location: str, schema) -> DataFrame:
    """Read a clustered table back with its schema (split columns as written)."""
    return spark.read.schema(schema).parquet(location)


def read_clustered_book(spark: SparkSession, raw_path: str, clustered_path: str) -> LoanBook:
    """A loan book whose loans, repayments and ledger come from the clustered layout.

    The split columns stay on the frames (``status_code``, ``repayment_year``,
    ``type_code``, ``transaction_year``); operators that find them filter on
    them, so Spark prunes whole folders instead of scanning every file.
    """
    raw = LoanBook.read(spark, raw_path)
    base = clustered_path.rstrip("/")
    text, year = T.StringType(), T.IntegerType()
    loans = read_clustered(spark, f"{base}/loans", T.StructType(
        S.LOAN_ACCOUNTS.fields + [T.StructField("status_code", text)]))
    repayments = read_clustered(spark, f"{base}/repayments", T.StructType(
        S.REPAYMENTS.fields + [T.StructField("repayment_year", year),
                               T.StructField("source_table", text)]))
    ledger = read_clustered(spark, f"{base}/ledger", T.StructType(
        S.LEDGER_ENTRIES.fields + [T.StructField("type_code", text),
                                   T.StructField("transaction_year", year)]))
    current = repayments.filter(F.col("source_table") == "repayments") \
        .select(*S.REPAYMENTS.fieldNames())
    archive = repayments.filter(F.col("source_table") == "repayments_archive") \
        .select(*S.REPAYMENTS_ARCHIVE.fieldNames())
    return raw.replace(loans=loans, repayments=current, repayments_archive=archive, ledger=ledger)


# --- runnable over extracts ------------------------------------------------------

def ingest_loan_book_job(spark: SparkSession, path: str) -> DataFrame:
    """Typed ingest of the extracts under ``path`` into a fresh folder."""
    return ingest_loan_book(LoanBook.read(spark, path), run_folder(spark, "ingest"))


def write_clustered_tables_job(spark: SparkSession, path: str) -> DataFrame:
    """Clustered layout of the extracts under ``path`` into a fresh folder."""
    return write_clustered_tables(LoanBook.read(spark, path), run_folder(spark, "clustered"))
