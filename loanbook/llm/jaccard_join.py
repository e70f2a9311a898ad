"""Similarity join of texts by chosen paths.

Two texts are linked if their sets of five-word shingles have a Jaccard
similarity of at least 0.8. A run samples one shingle of every text, and texts
with the same sample share a bucket. A bucket that is too large is split by
the next sample. Texts that share a small bucket, or all samples of a path,
are compared exactly. Similar texts part ways in one run with a known
probability, so enough runs reach the target recall.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.words import mix, split_words, text_slices
from loanbook.operators.components import connected_components
from loanbook.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Samples on a path, at most, and the texts that a bucket may hold before it is split.
DEPTH = 3
BUCKET_ROWS = 200
#: Texts compared in one task; larger buckets are compared in pairs of such blocks.
BLOCK_ROWS = 4000


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs until two texts of just this ``similarity`` have met with probability ``recall``."""
    return ceil(log(1 - recall) / log(1 - similarity**depth))


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of all texts in a row, and where each text's begin.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    words = split_words(texts)
    counts = np.diff(words.first)
    begins = words.inside(size)
    keep = np.zeros(len(words.hashes), dtype=bool)
    keep[:len(begins)] = begins
    short = np.flatnonzero((counts > 0) & (counts < size))
    keep[words.first[short]] = True
    out = np.zeros(len(words.hashes), dtype=np.uint64)
    out[:len(begins)] = words.windows(size)
    for text in short:
        a, b = words.first[text], words.first[text + 1]
        out[a] = mix(np.bitwise_xor.reduce(mix(words.hashes[a:b] + np.arange(1, b - a + 1, dtype=np.uint64)))[None])[0]
    return out[keep], np.concatenate([[0], np.cumsum(keep)])[words.first]


def _sign(seeds: np.ndarray):
    """For every text with words: a key of its word sequence and the samples of all runs."""

    def run(batches):
        for batch in text_slices(batches):
            sets, first = shingles(batch.column("text"))
            full = np.flatnonzero(np.diff(first))
            starts = first[full]
            if not len(full):
                continue
            place = np.arange(len(sets), dtype=np.uint64) - np.repeat(starts, np.diff(first)[full]).astype(np.uint64)
            whole = [np.add.reduceat(mix(sets + place * step), starts) for step in seeds[:2]]
            samples = np.stack([np.minimum.reduceat(sets * seed, starts) for seed in seeds], axis=1)
            keys = np.stack(whole, axis=1).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(full)), batch.column("version").take(pa.array(full)),
                 pa.array([keys[k:k + 16] for k in range(0, len(keys), 16)], pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, samples.size + 1, len(seeds), dtype=np.int32),
                                          samples.ravel().view(np.int64))],
                names=["doc_id", "version", "node", "samples"])

    return run


def _buckets(nodes: DataFrame, runs: int, depth: int, bucket_rows: int) -> DataFrame:
    """The final ``bucket`` of each node in each run where it shares one, as ``run``, ``size``."""
    open_ = nodes.select("node", "samples", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    done = []
    for level in range(1, depth + 1):
        path = F.slice("samples", F.col("run") * depth + 1, F.lit(level))
        keyed = open_.select("node", "samples", "run", F.xxhash64("run", path).alias("bucket"))
        sizes = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        shared = keyed.join(sizes, "bucket").checkpoint()
        last = F.lit(level == depth)
        done.append(shared.where(last | (F.col("size") <= bucket_rows)).select("node", "run", "bucket", "size"))
        open_ = shared.where(~last & (F.col("size") > bucket_rows)).select("node", "samples", "run")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Deal each bucket's members into blocks, and each block to every pair of blocks that it is in."""
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    return members.withColumn("side", own).withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .withColumn("low", F.least("side", "with")).withColumn("high", F.greatest("side", "with")).drop("with", "size")


class _Block:
    """The members of one pair of blocks, and which of them this bucket is the first to bring together."""

    def __init__(self, rows: pa.Table):
        self.run = rows.column("run")[0].as_py()
        self.low, self.high = (rows.column(c)[0].as_py() for c in ("low", "high"))
        self.side = rows.column("side").to_numpy()
        self.buckets = np.stack(rows.column("buckets").to_numpy())
        self.samples = np.stack(rows.column("samples").to_numpy())

    def partners(self, row: int, similarity: float) -> np.ndarray:
        """Later members that meet ``row`` here first and whose samples don't rule out ``similarity``."""
        others = np.arange(row + 1, len(self.side))
        if self.low != self.high:
            others = others[self.side[others] != self.side[row]]
        earlier = self.buckets[others, :self.run]
        others = others[~((earlier == self.buckets[row, :self.run]) & (earlier != 0)).any(axis=1)]
        agree = (self.samples[others] == self.samples[row]).mean(axis=1)
        spread = (similarity * (1 - similarity) / self.samples.shape[1]) ** 0.5
        return others[agree >= similarity - 5 * spread]


def _likely(similarity: float):
    """The members that have a likely partner, so that only their texts have to be fetched."""

    def run(rows: pa.Table) -> pa.Table:
        block, likely = _Block(rows), np.zeros(rows.num_rows, dtype=bool)
        for row in range(rows.num_rows):
            found = block.partners(row, similarity)
            likely[found] = True
            likely[row] |= len(found) > 0
        nullable = pa.schema([(f.name, pa.list_(pa.int64()) if pa.types.is_list(f.type) else f.type) for f in rows.schema])
        return rows.filter(pa.array(likely)).cast(nullable)

    return run


def _compare(similarity: float):
    """Exact comparison: for each member its links, counting copies, and one link towards its group."""

    def run(rows: pa.Table) -> pa.Table:
        block, copies = _Block(rows), rows.column("copies").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        links, root = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))

        def top(k: int) -> int:
            while root[k] != k:
                root[k] = root[root[k]]
                k = root[k]
            return k

        held = np.zeros(len(known), dtype=bool)
        for row in range(len(sets)):
            others = block.partners(row, similarity)
            if not len(others):
                continue
            mine = numbers[starts[row]:starts[row] + sizes[row]]
            held[mine] = True
            ends = np.cumsum(sizes[others])
            at = np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes[others], sizes[others])
            common = np.add.reduceat(held[numbers[at]], ends - sizes[others], dtype=np.int64)
            held[mine] = False
            linked = others[common >= similarity * (sizes[row] + sizes[others] - common) - 1e-9]
            links[row] += copies[linked].sum()
            links[linked] += copies[row]
            for other in linked:
                root[top(other)] = top(row)
        tops = np.array([top(k) for k in range(len(sets))])
        node = rows.column("node").combine_chunks()
        return pa.table({"node": node, "links": links, "towards": node.take(pa.array(tops))}).filter(pa.array(links > 0))

    return run


def _fetch(batches):
    """The distinct shingles of each text, packed."""
    for batch in text_slices(batches):
        sets, first = shingles(batch.column("text"))
        packed = [np.unique(sets[a:b]).tobytes() for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(packed, pa.binary())],
                                         names=["node", "shingles"])


def _document() -> Column:
    """What tells documents apart, in their order: by id, those without one last, then by a hash of the text."""
    return F.struct(F.col("doc_id").isNull().alias("unnumbered"), F.col("doc_id").cast("long").alias("doc_id"), "version")


def _link(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, depth: int = DEPTH,
          bucket_rows: int = BUCKET_ROWS, block_rows: int = BLOCK_ROWS, seed: int = 11) -> DataFrame:
    """For each row ``doc_id``, ``first`` (the first document of its class) and ``n_links``."""
    checkpoint_root(docs.sparkSession)
    runs = runs_needed(similarity, recall, depth)
    seeds = np.random.default_rng(seed).integers(1, 2**62, runs * depth).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    signed = texts.mapInArrow(_sign(seeds), "doc_id long, version long, node binary, samples array<long>").checkpoint()
    nodes = signed.groupBy("node").agg(
        F.min(_document()).alias("of"), F.count(F.lit(1)).alias("copies"), F.first("samples").alias("samples")).checkpoint()

    members = _buckets(nodes, runs, depth, bucket_rows)
    by_run = F.map_from_entries(F.collect_list(F.struct("run", "bucket")))
    places = members.groupBy("node").agg(by_run.alias("places")).select("node", F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.col("places")[r], F.lit(0))).alias("buckets"))
    members = _blocks(members, block_rows).join(places, "node").join(nodes.select("node", "copies", "samples"), "node")
    kept = "node binary, run int, bucket long, side int, low int, high int, buckets array<long>, copies long, samples array<long>"
    columns = [field.split()[0] for field in kept.split(", ")]
    likely = members.select(columns).groupBy("bucket", "low", "high").applyInArrow(_likely(similarity), kept).checkpoint()

    wanted = likely.select("node").distinct().join(nodes, "node").select(
        "node", F.col("of.doc_id").alias("doc_id"), F.col("of.version").alias("version"))
    sets = texts.alias("t").join(wanted.alias("w"), F.col("t.doc_id").eqNullSafe(F.col("w.doc_id"))
                                 & (F.col("t.version") == F.col("w.version"))) \
        .select("w.node", "t.text").mapInArrow(_fetch, "node binary, shingles binary") \
        .groupBy("node").agg(F.first("shingles").alias("shingles"))
    found = likely.join(sets, "node").groupBy("bucket", "low", "high").applyInArrow(
        _compare(similarity), "node binary, links long, towards binary").checkpoint()

    labels = connected_components(found.select(F.col("node").alias("a"), F.col("towards").alias("b")))
    named = labels.join(nodes.select("node", "of"), "node")
    classes = named.groupBy("label").agg(F.min("of").alias("first"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = named.join(classes, "label").join(links, "node").select("node", "first", "links")
    about = nodes.join(linked, "node", "left").select(
        "node", F.coalesce("first", "of").alias("first"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    wordless = texts.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))).select(
        "doc_id", _document().alias("first"), F.lit(0).cast("long").alias("n_links"))
    return signed.select("doc_id", "node").join(about, "node").select("doc_id", "first", "n_links").unionByName(wordless)


def link_documents(docs: DataFrame, **settings) -> DataFrame:
    """Link every two similar texts of ``docs`` (``doc_id``, ``text``).

    Returns one row for each row: ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` that is linked to it directly or through others) and ``n_links``,
    the number of other rows that are similar to it. Copies, texts with the same words in
    the same order, count as linked, and are represented by one of them
    throughout. Texts that are null or have no word are linked to nothing.
    Other columns are ignored. ``settings`` are those of ``_link``.
    """
    return _link(docs, **settings).select("doc_id", F.col("first.doc_id").alias("class_id"), "n_links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with all their columns, but of each class of linked documents only the first.

    That is the one with the smallest id; documents without an id come last. Rows with
    equal ``doc_id`` and text are one document, of which one row stays.
    """
    key = ["unnumbered", "id", "version"]
    kept = _link(docs).select("first.unnumbered", F.coalesce("first.doc_id", F.lit(0)).alias("id"), "first.version").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").isNull().alias("unnumbered"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("version"))
    return rows.join(kept, key, "left_semi").groupBy(key).agg(F.first("row").alias("row")).select("row.*")
