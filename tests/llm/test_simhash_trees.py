"""SimHash groups of made-up texts and fingerprints, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from loanbook.llm.simhash_trees import group_near_texts, link_near_prints


def plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: np.ndarray, bits: int) -> np.ndarray:
    """For each print the first one that a chain of near ones leads to."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= bits
    label = np.arange(len(prints))
    while True:
        lower = np.where(near, label[None, :], len(label)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def test_texts_are_grouped_like_all_pairs(spark):
    draw = random.Random(4)
    base = ["".join(draw.choices("abcdeé", k=4)) for _ in range(400)]
    texts = [None, "", " \n ", "A b", "a  B", "Éa b c d e", " ".join(base), " ".join(base).upper(), "\t".join(base)]
    texts += [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 400, 9)]
    texts += [" ".join(draw.choices(base, k=draw.randint(1, 30))) for _ in range(100)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, texts[3], "x", "y"), (None, texts[6], "x", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, print string, component_id string").repartition(3)
    found = group_near_texts(table, shard_prints=20).collect()
    prints = np.array([plain_print(t) for t in texts], dtype=np.uint64)
    wanted = dict(enumerate(zip(prints.view(np.int64).tolist(), components(prints, 4).tolist())))
    assert len(found) == len(rows) and len({c for _, c in wanted.values()}) < len(texts) - 20
    assert all((r["print"], r["component_id"]) == wanted[6 if r["doc_id"] is None else r["doc_id"]] for r in found)


def test_trees_miss_no_near_pair(spark):
    draw = np.random.default_rng(2)
    prints = draw.integers(0, 2**63, 900).astype(np.uint64)
    for _ in range(4):
        near = prints[draw.integers(0, len(prints), 300)] ^ (np.uint64(1) << draw.integers(0, 64, 300).astype(np.uint64))
        prints = np.unique(np.concatenate([prints, near]))
    table = spark.createDataFrame([(p,) for p in prints.view(np.int64).tolist()], "print long")
    place = {p: i for i, p in enumerate(prints.view(np.int64).tolist())}
    label = np.arange(len(prints))
    links = [(place[r["a"]], place[r["b"]]) for r in link_near_prints(table, shard_prints=100).collect()]
    for _ in range(len(prints)):
        before = label.copy()
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if (before == label).all():
            break
    assert (label == components(prints, 4)).all()


def test_documents_without_rows_or_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert group_near_texts(empty).count() == 0
    nameless = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert [r["component_id"] for r in group_near_texts(nameless).collect()] == [None, None]
