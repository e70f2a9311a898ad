"""Sharding by jump consistent hashing: a stable key and the shard count give the shard.

There is no ring or table to keep. When a shard is appended, a row either stays
where it was or moves to the new shard, and only the necessary fraction moves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.session import checkpoint_root

_GROWTH = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each unsigned 64-bit key.

    A key jumps forward through the shard counts at which it would move, and
    rests at the last one below ``shards``.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * _GROWTH + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(float)
        following = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        lands = following < shards
        moving = moving[lands]
        shard[moving] = following[lands]
    return shard


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into a shard and number each shard's rows.

    The key is ``doc_id``; rows without one share the null key's shard. ``slot``
    counts from 0 without gaps within a shard, in the order in which the table
    is read. ``grown_shard`` is the shard if there were one more. ``size`` is
    the text's UTF-8 bytes plus 1, and a null text counts as empty. Equal rows
    go to one shard under slots of their own; other columns are ignored.

    Each task numbers its own rows; one small count for each task and shard then
    shifts them, so nothing is shuffled by shard. The numbered rows are
    checkpointed, so that a lost executor cannot renumber them.
    """
    checkpoint_root(docs.sparkSession)

    def place(batches):
        seen = np.zeros(shards, dtype=np.int64)
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False).view(np.uint64)
            shard = jump_hash(keys, shards)
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            turn = np.empty(len(shard), dtype=np.int64)
            turn[order] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts, counts)
            turn += seen[shard]
            seen += counts
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "size", "text_crc32", "part")), pa.array(shard, pa.int32()),
                 pa.array(turn), pa.array(jump_hash(keys, shards + 1), pa.int32())],
                names=["doc_id", "size", "text_crc32", "part", "shard", "turn", "grown_shard"])

    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.spark_partition_id().alias("part"),
        F.xxhash64(F.col("doc_id").cast("long")).alias("key"),
    ).mapInArrow(place, "doc_id long, size long, text_crc32 long, part int, shard int, turn long, grown_shard int")
    placed = placed.checkpoint()
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return placed.join(before, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("before") + F.col("turn")).alias("slot"), "grown_shard")

