"""Near copies by SimHash: fingerprints that differ in a few bits, found with vantage-point trees.

A tree splits fingerprints by their Hamming distance to a vantage point. By the
triangle inequality, a fingerprint within ``reach`` bits of another lies on the
same side of a boundary, unless the boundary is that near. Over all 64 bits
nearly everything lies near a boundary, so there is one tree for each third of
the bits: of four bits that differ, at most one is in some third. The top of each tree
deals the fingerprints to shards, and a fingerprint also asks every shard that
it is near to. Below that, each shard is split further, and what is left is compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.words import join_words, split_words, text_slices
from loanbook.operators.components import connected_components
from loanbook.session import checkpoint_root

SHINGLE_WORDS = 4
HASH_SEED = 42
#: Two texts are near copies if their fingerprints differ in no more bits.
NEAR_BITS = 4
PARTS = np.array([(1 << 21) - 1, ((1 << 21) - 1) << 21, ((1 << 22) - 1) << 42], dtype=np.uint64)
#: Fingerprints in a shard, and those compared without a further split.
SHARD_PRINTS = 1 << 16
LEAF_PRINTS = 64
#: Fingerprints from which the top of the trees is built, for each shard and in all.
SAMPLE_PRINTS = 64
MOST_SAMPLED = 1 << 18
_COMPARED = 1 << 20


def fingerprints(texts: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of each text: a bit is set if more than half of the shingles' hashes have it."""
    words = split_words(texts)
    data, offsets = join_words(words, np.ones(len(words.hashes), dtype=bool))
    data = np.where((data >= 65) & (data <= 90), data | 0x20, data).astype(np.uint8)
    counts, lengths = np.diff(words.first), words.ends - words.starts
    text = np.repeat(np.arange(len(counts)), counts)
    begins = np.cumsum(lengths + 1) - lengths - 1 - np.cumsum(counts > 0)[text] + 1
    place = np.arange(len(text)) - words.first[:-1][text]
    first = np.flatnonzero((place == 0) | (place + size <= counts[text]))
    last = np.minimum(first + size, words.first[1:][text[first]]) - 1
    raw, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], HASH_SEED) for a, b in zip(
        begins[first].tolist(), (begins[last] + lengths[last]).tolist())), np.uint64, len(first))
    full = np.flatnonzero(counts)
    prints = np.zeros(len(counts), dtype=np.uint64)
    if len(full):
        starts = np.searchsorted(text[first], full)
        half = np.diff(starts, append=len(first)).astype(np.uint64)
        for bit in range(64):
            one = np.uint64(bit)
            often = 2 * np.add.reduceat(hashes >> one & np.uint64(1), starts) > half
            prints[full] |= often.astype(np.uint64) << one
    return prints


def _sign(batches):
    for batch in text_slices(batches):
        prints = fingerprints(batch.column("text")).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], names=["doc_id", "print"])


def _apart(a: np.ndarray, b: np.ndarray, part: np.uint64) -> np.ndarray:
    return np.bitwise_count((a ^ b) & part).astype(np.int64)


def _radius(distance: np.ndarray) -> int:
    """The distance that halves the rest best and leaves something on both sides, if that is possible."""
    sides = np.bincount(distance).cumsum()
    return int(np.abs(2 * sides[:-1] - sides[-1]).argmin()) if len(sides) > 1 else int(distance[0])


@dataclass
class Tree:
    """The top of a vantage-point tree; the children of node ``k`` are ``2k + 1`` and ``2k + 2``."""

    part: np.uint64
    vantage: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, sample: np.ndarray, part: np.uint64, depth: int) -> Tree:
        vantage, radius = np.zeros(2**depth - 1, np.uint64), np.full(2**depth - 1, 64)
        groups = [sample]
        for node in range(2**depth - 1):
            own = groups[node]
            if len(own):
                vantage[node] = own[0]
                distance = _apart(own, own[0], part)
                radius[node] = _radius(distance)
                groups += [own[distance <= radius[node]], own[distance > radius[node]]]
            else:
                groups += [own, own]
            groups[node] = None
        return cls(part, vantage, radius)

    def leaves(self, prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Every leaf that may hold something within ``reach`` of a print, as pairs of print number and leaf."""
        which, node = np.arange(len(prints)), np.zeros(len(prints), dtype=np.int64)
        for _ in range(int(log2(len(self.vantage) + 1))):
            distance = _apart(prints[which], self.vantage[node], self.part)
            inner, outer = distance - reach <= self.radius[node], distance + reach > self.radius[node]
            which = np.concatenate([which[inner], which[outer]])
            node = np.concatenate([2 * node[inner] + 1, 2 * node[outer] + 2])
        return which, node


def _deal(trees: list[Tree], reach: int):
    """Each print goes to its own shard of each tree, and as a question to those nearby."""

    def run(batches):
        for batch in batches:
            prints = batch.column("print").to_numpy().view(np.uint64)
            for number, tree in enumerate(trees):
                own, at = tree.leaves(prints, 0)
                home = at[np.argsort(own)]
                which, leaf = tree.leaves(prints, reach)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(which), number, np.int32)), pa.array(leaf.astype(np.int32)),
                     pa.array(prints[which].view(np.int64)), pa.array(home[which] == leaf)],
                    names=["tree", "shard", "print", "home"])

    return run


class _Groups:
    """Joins prints to groups; each group is known by its first member."""

    def __init__(self, size: int):
        self.above = list(range(size))

    def top(self, k: int) -> int:
        while self.above[k] != k:
            self.above[k] = self.above[self.above[k]]
            k = self.above[k]
        return k

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        for x, y in zip(a.tolist(), b.tolist()):
            x, y = self.top(x), self.top(y)
            self.above[max(x, y)] = min(x, y)


def _compare(prints: np.ndarray, members: np.ndarray, asking: np.ndarray, bits: int, groups: _Groups) -> None:
    """Compare every asking print with every member, some rows at a time."""
    rows = max(1, _COMPARED // len(members))
    for at in range(0, len(asking), rows):
        own = asking[at:at + rows]
        near = np.bitwise_count(prints[own, None] ^ prints[None, members]) <= bits
        row, column = np.nonzero(near)
        # Who has the same nearest member needs no further link between them.
        first = near.argmax(axis=1)[row]
        links = np.unique(first * len(members) + column)
        groups.join(own[row[column == first]], members[first[column == first]])
        groups.join(members[links // len(members)], members[links % len(members)])


def link_prints(prints: np.ndarray, home: np.ndarray, part: np.uint64, bits: int, reach: int) -> np.ndarray:
    """For each print the first one of its group: those linked through members, which are at ``home``."""
    groups = _Groups(len(prints))
    open_ = [(np.flatnonzero(home), np.arange(len(prints)))]
    while open_:
        members, asking = open_.pop()
        if not len(members) or not len(asking):
            continue
        distance = _apart(prints[members], prints[members[0]], part)
        if len(members) <= LEAF_PRINTS or not distance.any():
            _compare(prints, members, asking, bits, groups)
            continue
        radius, away = _radius(distance), _apart(prints[asking], prints[members[0]], part)
        open_.append((members[distance <= radius], asking[away - reach <= radius]))
        open_.append((members[distance > radius], asking[away + reach > radius]))
    return np.array([groups.top(k) for k in range(len(prints))], dtype=np.int64)


def _search(parts: np.ndarray, bits: int, reach: int):
    def run(rows: pa.Table) -> pa.Table:
        prints = rows.column("print").to_numpy()
        top = link_prints(prints.view(np.uint64), rows.column("home").to_numpy(), parts[rows.column("tree")[0].as_py()], bits, reach)
        linked = top != np.arange(len(top))
        return pa.table({"a": prints[linked], "b": prints[top[linked]]})

    return run


def link_near_prints(prints: DataFrame, bits: int = NEAR_BITS, shard_prints: int = SHARD_PRINTS) -> DataFrame:
    """Links ``a``, ``b`` that join all of ``prints`` (distinct, ``print``) that differ in ``bits`` bits or fewer.

    Every near pair is joined directly or through others; there are no more links than prints in
    all shards. The top of the trees is built from a sample of fixed size for each shard.
    """
    shards = max(1, prints.count() / shard_prints)
    depth = ceil(log2(shards))
    sample = prints.orderBy(F.xxhash64("print")).limit(min(MOST_SAMPLED, SAMPLE_PRINTS << depth)).toPandas() if depth else None
    drawn = np.zeros(0, np.uint64) if sample is None else sample["print"].to_numpy().view(np.uint64)
    reach = bits // len(PARTS)
    trees = [Tree.build(drawn, part, depth) for part in PARTS]
    return prints.mapInArrow(_deal(trees, reach), "tree int, shard int, print long, home boolean") \
        .groupBy("tree", "shard").applyInArrow(_search(PARTS, bits, reach), "a long, b long")


def group_near_texts(docs: DataFrame, bits: int = NEAR_BITS, shard_prints: int = SHARD_PRINTS) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id``, ``text``) by their fingerprints: one row for each row.

    Returns ``doc_id``, ``print`` (the fingerprint's 64 bits) and ``component_id``, the smallest
    ``doc_id`` that is reached over fingerprints at most ``bits`` apart. Letters A to Z count as small ones. A text of
    fewer than four words is one shingle. Null texts and texts without words have the fingerprint 0 and are linked like any
    other. Equal texts, and equal rows, have equal results. A row without ``doc_id`` gives no
    name; where no row of a group has one, ``component_id`` is null. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    signed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(_sign, "doc_id long, print long").checkpoint()
    prints = signed.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    labels = connected_components(link_near_prints(prints.select("print"), bits, shard_prints)) \
        .withColumnRenamed("node", "print")
    named = prints.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print"))
    first = named.groupBy("label").agg(F.min("first").alias("component_id"))
    return signed.join(named.join(first, "label").select("print", "component_id"), "print") \
        .select("doc_id", "print", "component_id")
