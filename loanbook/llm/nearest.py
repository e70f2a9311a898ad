"""Approximate nearest neighbours with forests of random-projection trees.

The vectors are dealt into shards that fit into a task. Each shard gets a
forest: a tree splits its vectors again and again at the median of a random
direction. A query waits in one queue for the leaves of all trees of a shard,
nearest to its own side of the splits first, and only the vectors in the first
leaves are ranked by their exact inner product. Queries that wait for the same leaf
are served together. The best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 8
LEAF_ROWS = 256
#: A query takes leaves from the queue until they hold ``SEARCHED * n ** 0.8`` of
#: ``n`` vectors, so that the share it looks at falls as a shard grows. Over vectors
#: without any clusters this finds 93 of 100 true neighbours in one shard.
SEARCHED = 6.5
#: Memory for the vectors of one shard, and the places of one batch's queues.
SHARD_BYTES = 128 << 20
QUEUE_PLACES = 1 << 22


class Forest:
    """Trees over the rows of ``vectors``; all trees have ``2 ** depth`` leaves of equal size."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 5):
        random = np.random.default_rng(seed)
        self.vectors = vectors
        self.depth = max(0, int(np.log2(max(1, len(vectors) / leaf_rows))))
        self.splits: list[list[tuple[np.ndarray, np.ndarray]]] = []
        self.members: list[np.ndarray] = []
        for _ in range(trees if self.depth else 1):
            leaf, splits = np.zeros(len(vectors), dtype=np.int64), []
            for level in range(self.depth):
                ends = random.integers(0, len(vectors), (2, 1 << level))
                ways = vectors[ends[0]] - vectors[ends[1]] + 1e-6 * random.standard_normal((1 << level, vectors.shape[1]))
                along = np.einsum("ij,ij->i", vectors, ways[leaf])
                order = np.lexsort((along, leaf))
                counts = np.bincount(leaf, minlength=1 << level)
                middle = np.cumsum(counts) - (counts + 1) // 2
                cuts = along[order[middle]]
                splits.append((ways / np.linalg.norm(ways, axis=1, keepdims=True),
                               cuts / np.linalg.norm(ways, axis=1)))
                leaf[order] = 2 * leaf[order] + (np.arange(len(order)) >= middle[leaf[order]])
            self.splits.append(splits)
            ends = np.cumsum(np.bincount(leaf, minlength=1 << self.depth))[:-1]
            self.members += np.split(np.argsort(leaf, kind="stable"), ends)

    def queue(self, queries: np.ndarray) -> np.ndarray:
        """The place of each leaf of all trees in the queue of each query; larger values come first.

        A leaf's place is set by the split on its path that the query is furthest
        on the wrong side of.
        """
        places = []
        for splits in self.splits:
            margin = np.full((len(queries), 1), np.inf)
            for ways, cuts in splits:
                side = queries @ ways.T - cuts
                margin = np.stack([np.minimum(margin, -side), np.minimum(margin, side)], axis=2)
                margin = margin.reshape(len(queries), -1)
            places.append(margin)
        return np.concatenate(places, axis=1)

    def leaves_taken(self, searched: float = SEARCHED) -> int:
        """How many leaves each query takes from its queue."""
        wanted = searched * len(self.vectors) ** 0.8 / len(self.vectors) * (1 << self.depth)
        return min(len(self.members), max(1, int(np.ceil(wanted))))

    def search(self, queries: np.ndarray, barred, k: int, searched: float = SEARCHED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best vectors in the leaves that each query takes, and all that tie with the last of them.

        ``barred(asking, members)`` tells which vectors are no candidates for which queries.
        Returns positions of queries and vectors, and their inner products.
        """
        queue, take = self.queue(queries), self.leaves_taken(searched)
        least = np.full(len(queries), -np.inf)
        n_leaves = 1 << self.depth
        for first in range(0, len(self.members), n_leaves):
            own = first + queue[:, first:first + n_leaves].argmax(axis=1)
            for leaf, asking in grouped(own, np.arange(len(queries))):
                members = self.members[leaf]
                if len(members) >= k:
                    scores = np.where(barred(asking, members), -np.inf, queries[asking] @ self.vectors[members].T)
                    kth = np.partition(scores, len(members) - k, axis=1)[:, len(members) - k]
                    least[asking] = np.maximum(least[asking], kth)
        # The last digits of a matrix product may differ between equal vectors.
        least -= 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        taken = np.argpartition(-queue, take - 1, axis=1)[:, :take]
        pairs = [np.empty(0, dtype=np.int64)]
        for leaf, asking in grouped(taken.ravel(), np.repeat(np.arange(len(queries)), take)):
            members = self.members[leaf]
            row, column = np.nonzero(queries[asking] @ self.vectors[members].T >= least[asking, None])
            pairs.append(asking[row] * len(self.vectors) + members[column])
        asking, found = np.divmod(np.unique(np.concatenate(pairs)), len(self.vectors))
        allowed = ~barred(asking, found, paired=True)
        asking, found = asking[allowed], found[allowed]
        scores = np.concatenate([np.empty(0)] + [
            (self.vectors[found[at:at + 65536]] * queries[asking[at:at + 65536]]).sum(axis=1)
            for at in range(0, len(found), 65536)])
        order = np.lexsort((-scores, asking))
        asking, found, scores = asking[order], found[order], scores[order]
        begins = np.searchsorted(asking, asking)
        last = np.minimum(begins + k, np.searchsorted(asking, asking, side="right")) - 1
        kept = scores >= scores[last]
        return asking[kept], found[kept], scores[kept]


def grouped(leaves: np.ndarray, asking: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the queries that ask for it."""
    order = np.argsort(leaves, kind="stable")
    found, begins = np.unique(leaves[order], return_index=True)
    yield from zip(found.tolist(), np.split(asking[order], begins[1:]))


class Shard:
    """Vectors with their ids. Equal vectors stand in the forest once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        rows = np.ascontiguousarray(vectors + 0.0).view(f"V{vectors.dtype.itemsize * vectors.shape[1]}").ravel()
        _, first, group = np.unique(rows, return_index=True, return_inverse=True)
        order = np.lexsort((ids, group))
        self.ids = ids[order]
        self.ends = np.cumsum(np.bincount(group))
        self.begins = self.ends - np.bincount(group)
        self.forest = Forest(vectors[first], leaf_rows=max(LEAF_ROWS, 2 * k))

    def nearest(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, ids of at least the ``k`` nearest rows found in this shard, and inner products."""
        least, most = self.ids[self.begins], self.ids[self.ends - 1]

        def barred(asking, members, paired=False):
            who = own[asking] if paired else own[asking, None]
            return (least[members] == who) & (most[members] == who)

        asking, found, scores = self.forest.search(queries, barred, k)
        single = self.ends[found] - self.begins[found] == 1
        out = [(own[asking[single]], least[found[single]], scores[single])]
        for query, group, score in zip(own[asking[~single]], found[~single], scores[~single]):
            ids = self.ids[self.begins[group]:self.ends[group]]
            ids = np.concatenate([ids[:np.searchsorted(ids, query)][:k], ids[np.searchsorted(ids, query, side="right"):][:k]])[:k]
            out.append((np.full(len(ids), query), ids, np.full(len(ids), score)))
        return tuple(np.concatenate(column) for column in zip(*out))


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 20, shard_rows: int | None = None,
                    batch_rows: int = 2048) -> DataFrame:
    """The ``k`` nearest other rows of each query in ``rows`` (``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; of equal scores the smaller ``vec_id`` comes
    first. A query finds fewer if there are no more. Rows with the query's own
    ``vec_id`` are no candidates for it. Rows without a ``vec_id`` and vectors
    that are null, zero or hold a null or non-finite component take no part,
    and only vectors of one length are compared. A repeated query counts once,
    repeated candidates each. Other columns are ignored.

    A shard's vectors are held in memory while all queries pass through it in
    batches. Its size grows with the square root of the table, so that neither
    the shards nor the number of times that queries are sent grow as fast, up to ``SHARD_BYTES``.
    """
    value = F.col("vector")
    valid = rows.select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("is_query"),
                        F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists(value, lambda x: x != 0)).withColumn("length", F.size(value))
    count, longest = valid.agg(F.count("*"), F.max("length")).first()
    if shard_rows is None:
        shard_rows = max(1, min(SHARD_BYTES // (8 * (longest or 1)), max(4096, int(64 * count**0.5))))
    shards = max(1, -(-count // shard_rows))
    index = valid.select(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int").alias("shard"), "length",
                         F.lit(False).alias("asks"), "vec_id", "vector")
    queries = valid.where("is_query").dropDuplicates(["vec_id"]).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "length",
        F.lit(True).alias("asks"), "vec_id", "vector")

    def search(batches):
        key, ids, parts, shard = None, [], [], None
        for whole in batches:
            for at in range(0, whole.num_rows, batch_rows):
                batch = whole.slice(at, batch_rows)
                keys = list(zip(*(batch.column(c).to_pylist() for c in ("shard", "length", "asks"))))
                cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
                for a, b in zip(cuts, cuts[1:]):
                    (number, length, asks), part = keys[a], batch.slice(a, b - a)
                    own = part.column("vec_id").to_numpy()
                    vectors = part.column("vector").flatten().to_numpy().reshape(len(own), length)
                    if key != (number, length):
                        key, ids, parts, shard = (number, length), [], [], None
                    if not asks:
                        ids.append(own)
                        parts.append(vectors)
                        continue
                    if shard is None and parts:
                        shard = Shard(np.concatenate(ids), np.concatenate(parts), k)
                        ids, parts = [], []
                    if shard is None:
                        continue
                    step = max(1, QUEUE_PLACES // len(shard.forest.members))
                    for i in range(0, len(own), step):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c) for c in shard.nearest(own[i:i + step], vectors[i:i + step], k)],
                            names=["query_id", "vec_id", "score"])

    found = index.unionByName(queries).repartition(shards, "shard", "length") \
        .sortWithinPartitions("shard", "length", "asks") \
        .mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
