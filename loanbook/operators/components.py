"""Connected components of a graph that is given as links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) can reach, as ``node`` and ``label``.

    In each turn a node takes the smallest label among its neighbours, and then
    that label's own label, until none changes. Labels are checkpointed.
    """
    checkpoint_root(links.sparkSession)
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("other"))).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")).checkpoint()
    while True:
        around = both.join(labels.select(F.col("node").alias("other"), F.col("label").alias("near")), "other") \
            .groupBy("node").agg(F.min("near").alias("near"))
        nearer = labels.join(around, "node").select("node", F.least("label", "near").alias("next"), "label")
        jumped = labels.select(F.col("node").alias("next"), F.col("label").alias("jump"))
        moved = nearer.join(jumped, "next").select(
            "node", F.least("next", "jump").alias("next"), "label").checkpoint()
        labels = moved.select("node", F.col("next").alias("label"))
        if moved.where(F.col("next") != F.col("label")).isEmpty():
            return labels
