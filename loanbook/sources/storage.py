"""Where jobs write: loan snapshots, append-only tables and stored aggregates.

Parquet has no in-place UPDATE, identity column or transaction, so writes
follow three rules:

* **Snapshots** (the next loan table) go to a new folder per version and are
  never written over a path that is being read.
* **Appends** (history rows, alerts, fees, statements, repayments) land in a
  ``run_id=<run>`` folder of their own that a rerun replaces as a whole, so it
  adds nothing and leaves nothing behind, even if it has no rows.
* **Identity ids** are numbered without a single-task global sort: rows are
  range-partitioned on the ordering keys, numbered within each partition,
  and shifted by the sizes of the earlier partitions (one small row per
  partition).
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.session import checkpoint_root

RUN_COLUMN = "run_id"
VERSIONS = T.StructType([T.StructField("turn", T.LongType()), T.StructField("version", T.StringType())])


@dataclass
class TableStore:
    """A folder of tables written by the jobs of one loan book."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def append(self, name: str, df: DataFrame, run_id: str) -> DataFrame:
        """Write ``df`` as run ``run_id`` of table ``name``; a rerun replaces it."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{RUN_COLUMN}={quote(run_id, safe='')}")
        return self.read_run(name, run_id, df.schema)

    def read(self, name: str, schema=None) -> DataFrame:
        """Read table ``name`` (all runs, with the ``run_id`` column).

        With a ``schema``, a table that has no rows yet reads as empty.
        """
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        full = T.StructType([f for f in schema.fields if f.name != RUN_COLUMN]
                            + [T.StructField(RUN_COLUMN, T.StringType())])
        try:
            return self.spark.read.schema(full).parquet(self.path(name))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return empty_frame(self.spark, full)
            raise

    def read_run(self, name: str, run_id: str, schema=None) -> DataFrame:
        return self.read(name, schema).filter(F.col(RUN_COLUMN) == run_id).drop(RUN_COLUMN)

    def write_snapshot(self, name: str, df: DataFrame, version: str) -> DataFrame:
        """Write version ``version`` of table ``name`` to its own folder and read it back.

        A new version is then listed as the current one, which :meth:`current`
        reads; a version written again keeps its place in the list.
        """
        target = f"{self.path(name)}/version={version}"
        df.write.mode("overwrite").parquet(target)
        listed = f"{name}_versions"
        own = F.max(F.when(F.col("version") == version, F.col("turn")))
        turn = self.read(listed, VERSIONS).agg(F.coalesce(own, F.max("turn") + 1, F.lit(1))).first()[0]
        self.append(listed, literal_rows(self.spark, [(turn, version)], VERSIONS), version)
        return self.spark.read.schema(df.schema).parquet(target)

    def current_version(self, name: str, before: str | None = None) -> str | None:
        """The last version of table ``name``, or the one that came before version ``before``.

        None if there is none.
        """
        versions = self.read(f"{name}_versions", VERSIONS)
        if before is not None:
            turn = versions.where(F.col("version") == before).agg(F.max("turn")).first()[0]
            versions = versions if turn is None else versions.where(F.col("turn") < turn)
        last = versions.orderBy(F.desc("turn")).first()
        return None if last is None else last["version"]

    def current(self, name: str, schema: T.StructType, before: str | None = None) -> DataFrame | None:
        """The snapshot that :meth:`current_version` names, or None if there is none."""
        last = self.current_version(name, before)
        return None if last is None else self.snapshot(name, last, schema)

    def snapshot(self, name: str, version: str, schema: T.StructType) -> DataFrame:
        """Version ``version`` of table ``name``."""
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/version={version}")


def number_rows(df: DataFrame, order: list, start: int | DataFrame, id_col: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``id_col = start + k`` where ``k = 1, 2, ...`` follows ``order``.

    ``order`` must be a total order of the rows. The rows are range-partitioned
    on it and numbered inside each partition; the offset of each partition is
    the count of rows in the partitions before it, computed from one row per
    partition. The numbered rows are checkpointed so that the ids stay fixed
    if a later stage is recomputed after an executor loss.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .withColumn("_part", F.spark_partition_id()) \
        .withColumn("_seq", F.monotonically_increasing_id()) \
        .checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"),
                                        F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    base = F.lit(start) if isinstance(start, int) else F.col("_start")
    numbered = ranged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    if not isinstance(start, int):
        numbered = numbered.crossJoin(F.broadcast(start.select(F.col(start.columns[0])
                                                               .alias("_start"))))
    numbered = numbered.withColumn(
        id_col, (base + F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("long"))
    return numbered.drop("_part", "_seq", "_size", "_offset", "_first", "_start")


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small DataFrame of literal rows, built in the JVM (no Python workers)."""
    if not rows:
        return empty_frame(spark, schema)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, schema.fields)])
               for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of ``schema``, built in the JVM."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                   for f in schema.fields])
