"""The loan book: the raw extracts as typed DataFrames.

Every table is read with its declared schema (no inference). A folder holds
one Parquet dataset per table, named ``<table>.parquet``. A loan status or
repayment flag absent from a file reads as its default, other absent columns as
NULL: a default that is the day of the insert is only known to the insert jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.sources import schemas as S

TABLE_ATTRS = {
    "borrowers": "borrowers",
    "loan_accounts": "loans",
    "loan_schedule": "schedule",
    "repayments": "repayments",
    "repayments_archive": "repayments_archive",
    "penalties": "penalties",
    "ledger_entries": "ledger",
    "loan_status_updates": "status_updates",
}


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract with its declared schema."""
    schema = S.scan_schema(name)
    location = f"{path.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{path.rstrip('/')}/{name}"
    return spark.read.schema(schema).format(fmt).load(location)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty extract with its declared schema."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                   for f in S.RAW_TABLES[name].fields])


@dataclass
class LoanBook:
    """The eight extracts of a loan book as DataFrames."""

    spark: SparkSession
    borrowers: DataFrame
    loans: DataFrame
    schedule: DataFrame
    repayments: DataFrame
    repayments_archive: DataFrame
    penalties: DataFrame
    ledger: DataFrame
    status_updates: DataFrame
    path: str | None = field(default=None)

    @classmethod
    def read(cls, spark: SparkSession, path: str, fmt: str = "parquet") -> "LoanBook":
        frames = {attr: read_table(spark, path, name, fmt) for name, attr in TABLE_ATTRS.items()}
        return cls(spark=spark, path=path, **frames)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "LoanBook":
        """Build a book from DataFrames keyed by attribute or table name.

        Missing tables are empty. Each frame is projected onto its declared
        schema, so extra columns drop and absent ones read as in :meth:`read`.
        """
        by_attr = {}
        for name, attr in TABLE_ATTRS.items():
            df = frames.get(attr, frames.get(name))
            by_attr[attr] = conform(df, name) if df is not None else empty_table(spark, name)
        return cls(spark=spark, **by_attr)

    def table(self, name: str) -> DataFrame:
        return getattr(self, TABLE_ATTRS[name])

    def all_repayments(self) -> DataFrame:
        """Rows of both repayment formats; archive rows get NULL ``is_partial`` and
        ``schedule_id``. Repeats are kept."""
        return self.repayments.unionByName(self.repayments_archive, allowMissingColumns=True) \
            .select(*S.REPAYMENTS.fieldNames())

    def replace(self, **frames: DataFrame) -> "LoanBook":
        """A copy of the book with some tables swapped (e.g. a new loan snapshot)."""
        values = {attr: getattr(self, attr) for attr in TABLE_ATTRS.values()}
        values.update(frames)
        return LoanBook(spark=self.spark, path=self.path, **values)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of ``name``."""
    schema = S.RAW_TABLES[name]
    cols, absent = set(df.columns), S.ABSENT.get(name, {})
    return df.select(*[
        (F.col(f.name) if f.name in cols else F.expr(absent.get(f.name, "NULL"))).cast(f.dataType).alias(f.name)
        for f in schema.fields])
