"""Spark session settings and the shared work area for jobs that write.

Jobs that write snapshots, history rows or stored aggregates put them under
the folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system on a real cluster), one fresh sub-folder per run. Only a local session
with no such setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job of the library. Adaptive execution re-plans
# joins and coalesces shuffle partitions at run time and splits skewed join
# partitions (the loan book has hot loans and hot customers).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "loanbook",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    Without ``shuffle_partitions`` the cluster's own setting holds. With
    ``master=None`` the master comes from the environment (``spark-submit``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and written tables.

    Reads ``spark.checkpoint.dir`` (or the folder set on the context). When it
    is unset, only a local session may fall back to a private folder, which
    is then also registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its tables")
    root = tempfile.mkdtemp(prefix="loanbook-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/loanbook/{job}-{uuid.uuid4().hex[:12]}"
