"""Stored aggregates maintained from a fact stream.

The fact table arrives as Parquet files in a landing folder and is read with
``readStream`` (oldest files first). Spark's stateful streaming aggregation
sums the facts per loan and day or month in ``update`` mode, partly before the
shuffle, so a hot loan adds few rows. The loan table only meets these sums, when
the aggregate is read. No watermark is set: entries that land months after
their business date still update their group, and nothing is dropped for
lateness. Progress and the aggregation state live in the query's checkpoint, so
a restart resumes without loss or double counting.

Each micro-batch writes the groups it updated, with their new absolute
values, as a run of its own in an updates table (a replayed batch rewrites the
same run), so it costs the size of its updates, not of the whole aggregate.
When a stream stops, the latest row of every group goes into the next version
of the groups; readers take that version and the updates after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.plans.refresh import DAILY_BALANCE, PENALTY_ANALYSIS, AggregateSpec, aggregate_of
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook
from loanbook.sources.storage import RUN_COLUMN, TableStore

UPDATES = "updates"
GROUPS = "groups"


def run_aggregate_stream(spark: SparkSession, landing: str, schema: T.StructType, spec: AggregateSpec, root: str,
                         max_files: int = 1, timeout: float | None = None) -> TableStore:
    """Process every file now in ``landing`` (``availableNow``), stop and return the store.

    Calling it again with the same ``root`` resumes where it stopped.
    """
    store = TableStore(spark, f"{root}/store")
    facts = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files) \
        .parquet(landing).withColumn("sign", F.lit(1))
    sums = spec.sums_of(facts).select(*[F.col(f.name).cast(f.dataType) for f in spec.sums.fields])

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        store.append(UPDATES, batch, f"{batch_id:010d}")

    query = sums.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint") \
        .foreachBatch(write_updates).trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    if timeout is None or finished:
        compact(store, spec.sums)
    return store


def current_groups(store: TableStore, groups: T.StructType) -> DataFrame:
    """Per group, the sums written by the latest micro-batch that touched it."""
    updates, base = store.read(UPDATES, groups), store.current_version(GROUPS)
    if base is not None:
        updates = updates.filter(F.col(RUN_COLUMN) > base).unionByName(
            store.current(GROUPS, groups).withColumn(RUN_COLUMN, F.lit(base)))
    keys = [name for name in groups.fieldNames() if name not in ("value", "n")]
    return updates.groupBy(*keys).agg(F.max_by(F.struct("value", "n"), RUN_COLUMN).alias("last")) \
        .select(*keys, "last.value", "last.n")


def compact(store: TableStore, groups: T.StructType) -> None:
    """Write the current groups as the next version, named after the last micro-batch in it."""
    last = store.read(UPDATES, groups).agg(F.max(RUN_COLUMN)).first()[0]
    base = store.current_version(GROUPS)
    if last is not None and (base is None or last > base):
        store.write_snapshot(GROUPS, current_groups(store, groups), last)


def stream_daily_balance(book: LoanBook, landing: str, root: str, max_files: int = 1) -> DataFrame:
    """Run the daily-balance stream over ledger files in ``landing``; returns the aggregate."""
    store = run_aggregate_stream(book.spark, landing, S.LEDGER_ENTRIES, DAILY_BALANCE, root, max_files)
    return aggregate_of(current_groups(store, DAILY_BALANCE.sums), book.loans, DAILY_BALANCE)


def stream_penalty_analysis(book: LoanBook, landing: str, root: str,
                            max_files: int = 1) -> DataFrame:
    """Run the fee-analysis stream over fee files in ``landing``; returns the aggregate."""
    store = run_aggregate_stream(book.spark, landing, S.PENALTIES, PENALTY_ANALYSIS, root, max_files)
    return aggregate_of(current_groups(store, PENALTY_ANALYSIS.sums), book.loans, PENALTY_ANALYSIS)
