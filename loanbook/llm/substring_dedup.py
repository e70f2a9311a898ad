"""Removal of passages that already occur earlier in the corpus, by seed and extend.

Every stretch of 20 words contains an anchor, a run of 8 words picked by its
hash alone (winnowing), so two equal stretches share their anchor. Only texts
that share an anchor with another text, or hold it twice, are looked at again:
their matches are extended from the anchors to all stretches of 20 words, and
of equal stretches the first one stays. Stretches that overlap or touch add up
to the maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.words import Words, split_words, text_slices
from loanbook.session import checkpoint_root

#: Words of the shortest passage that counts as repeated, and of an anchor.
PASSAGE_WORDS = 20
ANCHOR_WORDS = 8


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``size`` neighbours, in a few doubling steps."""
    count, width = max(0, len(values) - size + 1), 1
    while width * 2 <= size:
        values, width = pick(values[:-width], values[width:]) if len(values) > width else values[:0], width * 2
    return pick(values[:count], values[size - width:size - width + count])


def anchors(words: Words, passage: int = PASSAGE_WORDS, anchor: int = ANCHOR_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the passage that starts at each word, and whether the passage lies in one text."""
    return _sliding(words.windows(anchor), passage - anchor + 1, np.minimum), words.inside(passage)


def _seed(batches):
    """Each text's anchors with the text's key; a further occurrence in the same text gets another key."""
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        chosen, inside = anchors(words)
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        runs = words.windows(ANCHOR_WORDS)
        picked = np.zeros(len(runs), dtype=bool)
        for k in range(PASSAGE_WORDS - ANCHOR_WORDS + 1):
            picked[k:k + len(chosen)] |= inside & (runs[k:k + len(chosen)] == chosen)
        at = np.flatnonzero(picked)
        order = at[np.lexsort((runs[at], text[at]))]
        again = np.zeros(len(order), dtype=np.int64)
        again[1:] = (runs[order[1:]] == runs[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
        version = batch.column("version").to_numpy()[text[order]]
        yield pa.RecordBatch.from_arrays([pa.array(runs[order].view(np.int64)), pa.array(version ^ again)],
                                         names=["anchor", "version"])


def _extend(batches):
    """The passages around a text's shared anchors, as hashes with their starts."""
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        found, start, row = _shared(words, batch)
        hashes = words.windows(PASSAGE_WORDS)[found].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes), pa.array(anchors(words)[0][found].view(np.int64)),
             batch.column("doc_id").take(pa.array(row)), batch.column("version").take(pa.array(row)),
             pa.array(start.astype(np.int32))], names=["passage", "anchor", "doc_id", "version", "start"])


def _shared(words: Words, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages whose anchor is in their text's list: place in the batch, start in the text, and text."""
    chosen, inside = anchors(words)
    found = []
    for row, seeds in enumerate(batch.column("anchors")):
        if seeds.is_valid:
            a, b = words.first[row], min(words.first[row + 1], len(chosen))
            listed = np.isin(chosen[a:b].view(np.int64), seeds.values.to_numpy(zero_copy_only=False))
            found.append(a + np.flatnonzero(listed & inside[a:b]))
    found = np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)
    row = np.searchsorted(words.first, found, "right") - 1
    return found, found - words.first[row], row


def _cut(batches):
    """Each text without its repeated words, and how many it had and lost."""
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        counts = np.diff(words.first)
        lost = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        found, start, row = _shared(words, batch)
        if len(found):
            firsts = batch.column("firsts")
            sizes = firsts.value_lengths().fill_null(0).to_numpy()
            stay = np.repeat(words.first[:-1], sizes) + firsts.flatten().to_numpy()
            found = np.setdiff1d(found, stay)
            np.add.at(lost, found, 1)
            np.add.at(lost, found + PASSAGE_WORDS, -1)
        lost = np.cumsum(lost)[:-1] > 0
        copy = batch.column("copy").fill_null(False).to_numpy(zero_copy_only=False)
        lost |= np.repeat(copy & (counts >= PASSAGE_WORDS), counts)
        n_lost = np.diff(np.concatenate([[0], np.cumsum(lost)])[words.first])
        texts = batch.column("text").to_pylist()
        for row in np.flatnonzero(n_lost):
            a, b = words.first[row], words.first[row + 1]
            raw = texts[row].encode()
            begins = np.concatenate([words.starts[a:b] - words.starts[a] + len(raw) - len(raw.lstrip()), [len(raw)]])
            edges = np.flatnonzero(np.diff(lost[a:b].astype(np.int8), prepend=0, append=0))
            pieces, at = [], 0
            for first, after in zip(edges[::2], edges[1::2]):
                pieces.append(raw[at:begins[first]])
                at = begins[after]
            texts[row] = b"".join([*pieces, raw[at:]]).decode()
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(counts), pa.array(n_lost)],
                                         names=["row", "text", "n_words", "n_removed"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Cut every word of ``docs`` (``doc_id``, ``text``) that lies in a passage of 20 words seen earlier.

    Earlier means in a document with a smaller ``doc_id`` (null first), or further
    ahead in the same text; passages are judged as given, not as cut. Returns for
    each row ``row`` (a struct of all its columns but the text), ``text`` with
    the white space around the kept words as it was, ``n_words`` and
    ``n_removed``. A null text stays null. Rows with equal ``doc_id`` and text are
    one document; different texts under one ``doc_id`` come in the order of a
    hash.

    A copy of a whole text is told by the text's hash and gets no passages of
    its own, so large groups of copies cost one row each.
    """
    checkpoint_root(docs.sparkSession)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "text"]
    rows = docs.select(F.struct(*others).alias("row"), key.alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    ids = docs.select(key.alias("doc_id"), F.xxhash64("text").alias("version"), F.unhex(F.md5("text")).alias("digest"))
    first = ids.groupBy("digest", "version").agg(F.min("doc_id").alias("first"))
    copies = ids.join(first, ["digest", "version"]).where(F.col("doc_id") > F.col("first")) \
        .select("doc_id", "version").distinct()

    seeds = rows.select("version", "text").mapInArrow(_seed, "anchor long, version long")
    shared = seeds.groupBy("anchor").agg(F.min("version").alias("a"), F.max("version").alias("b")) \
        .where("a != b").select(F.bitwise_not("anchor").alias("key"))
    # By another key than the groups have, the join gets a shuffle of its own, in which Spark can split a hot anchor.
    listed = seeds.select(F.bitwise_not("anchor").alias("key"), "version").join(shared, "key") \
        .groupBy("version").agg(F.collect_set(F.bitwise_not("key")).alias("anchors")) \
        .join(first, "version").select(F.col("first").alias("doc_id"), "version", "anchors").checkpoint()

    # Whole rows go in, although only texts are looked at: so both joins share one shuffle of the documents.
    passages = rows.join(listed, ["doc_id", "version"]).mapInArrow(
        _extend, "passage long, anchor long, doc_id long, version long, start int")
    firsts = passages.groupBy("passage", "anchor").agg(F.min(F.struct("doc_id", "version", "start")).alias("at")) \
        .groupBy("at.doc_id", "at.version").agg(F.collect_list("at.start").alias("firsts"))
    changes = listed.join(firsts, ["doc_id", "version"], "left").withColumn("copy", F.lit(False)).unionByName(
        copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)

    kind = rows.schema["row"].dataType.simpleString()
    return rows.join(changes, ["doc_id", "version"], "left").select("row", "text", "anchors", "firsts", "copy").mapInArrow(_cut, f"row {kind}, text string, n_words long, n_removed long")
