"""Load deliveries one after another, each checked against the tables stored so far.

A row whose parent is missing waits, and every later delivery checks it again. Tables load parents first, so a
late borrower brings in everything that waits only for it in one delivery. Each delivery writes a
folder of its own per table, split by outcome. The next one reads what waits from there, and of the rows stored
earlier only the keys between the lowest and the highest that it needs: Parquet's statistics skip the
files of other keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.operators.quality import FOREIGN_KEYS
from loanbook.plans.loading import ACCEPTED, LOAD_ORDER, judge_rows
from loanbook.sources import schemas as S
from loanbook.sources.storage import RUN_COLUMN, TableStore, literal_rows

DELIVERY = T.StructField("delivery", T.IntegerType())
DELIVERIES = T.StructType([DELIVERY])
WAITING = "foreign_key"


def _judged(store: TableStore, table: str) -> DataFrame:
    """All rows of ``table`` that deliveries have judged, with ``delivery``, ``outcome`` and the run that judged them."""
    return store.read(table, T.StructType([*S.RAW_TABLES[table].fields, DELIVERY, T.StructField("outcome", T.StringType())]))


def accepted_rows(store: TableStore, table: str, before: int | None = None) -> DataFrame:
    """The accepted rows of ``table``, all or those of deliveries before ``before``."""
    rows = _judged(store, table).where(F.col("outcome") == ACCEPTED)
    rows = rows if before is None else rows.where(F.col(RUN_COLUMN) < _tag(before))
    return rows.select(*S.RAW_TABLES[table].fieldNames())


def _tag(delivery: int) -> str:
    return f"{delivery:08d}"


def _key_ranges(tables: dict[str, DataFrame]) -> dict[str, dict[str, tuple]]:
    """The lowest and highest value of each table's own key and of its links; nothing for a table without rows."""
    columns = {table: [S.IDENTITY[table], *(column for child, column, _, _ in FOREIGN_KEYS if child == table)] for table in tables}
    ends = reduce(DataFrame.union, (rows.agg(F.lit(table), F.count(F.lit(1)), F.array(*[
        F.struct(F.min(c), F.max(c)) for c in columns[table]])) for table, rows in tables.items()))
    return {table: dict(zip(columns[table], map(tuple, found))) if rows else {} for table, rows, found in ends.collect()}


def load_delivery(store: TableStore, delivery: int, tables: dict[str, DataFrame]) -> None:
    """Check and store the rows of ``tables`` as delivery number ``delivery``, with the rows that wait from before.

    Deliveries are numbered in their order. Loading one again replaces what it wrote. ``tables`` may lack tables;
    both repayment formats come together as ``repayments``.
    """
    earlier = store.read("deliveries", DELIVERIES).where(F.col("delivery") < delivery).agg(F.max("delivery")).first()[0]
    arrived = {}
    for table in LOAD_ORDER:
        columns = S.RAW_TABLES[table].fieldNames()
        rows = tables[table].select(*columns, F.lit(delivery).alias("delivery")) if table in tables else None
        if earlier is not None:
            waiting = _judged(store, table).where((F.col(RUN_COLUMN) == _tag(earlier)) & (F.col("outcome") == WAITING)) \
                .select(*columns, "delivery")
            rows = waiting if rows is None else rows.unionByName(waiting)
        if rows is not None:
            arrived[table] = rows
    ranges = _key_ranges(arrived)
    for table, rows in arrived.items():
        key, own = S.IDENTITY[table], ranges[table]

        def needed(stored: DataFrame, column: str, stored_key: str) -> DataFrame:
            return stored.where(F.col(stored_key).between(*own[column]))

        if own:
            parents = {parent: needed(accepted_rows(store, parent), column, parent_key)
                       for child, column, parent, parent_key in FOREIGN_KEYS if child == table}
            # Borrowers also hold their id cards, whatever their key.
            stored = accepted_rows(store, table, delivery)
            rows = judge_rows(rows, table, parents, stored if table == "borrowers" else needed(stored, key, key))
        else:
            rows = rows.limit(0).withColumn("outcome", F.lit(ACCEPTED))
        rows.write.mode("overwrite").partitionBy("outcome").parquet(f"{store.path(table)}/{RUN_COLUMN}={_tag(delivery)}")
    store.append("deliveries", literal_rows(store.spark, [(delivery,)], DELIVERIES), _tag(delivery))


def late_rows(store: TableStore) -> DataFrame:
    """Every row that its own delivery did not accept: ``table, key, delivery, rule, accepted_in``.

    ``rule`` is the last one that it broke; ``accepted_in`` is the delivery that let it in, or NULL.
    """
    last = store.read("deliveries", DELIVERIES).agg(F.max("delivery")).first()[0]
    found = []
    for table in LOAD_ORDER:
        rows = _judged(store, table).withColumn("judged_in", F.col(RUN_COLUMN).cast("int"))
        let_in = F.col("outcome") == ACCEPTED
        final = F.when(let_in, F.col("judged_in") > F.col("delivery")) \
            .when(F.col("outcome") == WAITING, F.col("judged_in") == F.lit(last)).otherwise(True)
        found.append(rows.where(final).select(
            F.lit(table).alias("table"), F.col(S.IDENTITY[table]).alias("key"), "delivery",
            F.when(let_in, WAITING).otherwise(F.col("outcome")).alias("rule"), F.when(let_in, F.col("judged_in")).alias("accepted_in")))
    return reduce(DataFrame.unionByName, found)
