"""Corpus operators on small made-up texts, against plain versions of the same rules."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from loanbook.llm import compression_bands, jaccard_join, language_id, mixing, sharding, substring_dedup
from loanbook.llm import token_files, url_filters, word_bpe
from loanbook.llm.nearest import Forest, Shard, nearest_vectors
from loanbook.llm.words import split_words

SCHEMA = "doc_id long, text string, lang string, source string, class_id string, node string"


def words(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeéñ", k=draw.randint(1, 6))) for _ in range(count)]


def odd_texts() -> list[str | None]:
    """Made up: nulls, blanks, copies, near copies, a shared passage, a long text, markup."""
    base, passage = words(120, 1), words(30, 2)
    near = base[:60] + ["changed"] + base[61:]
    return [None, "", " \n\t ", "one", "one", " ".join(base), " ".join(base), "\n".join(base), " ".join(near),
            " ".join(words(40, 3) + passage + words(9, 4)), " ".join(passage + words(50, 5)),
            " ".join(passage + passage), " ".join(words(30000, 6)), "it's <|endoftext|>  two  spaces \u00a0x\x00y",
            "a\x1cb \u3000 c", " ".join(["spam"] * 80), "###", "line one\nline one\n\nline one"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def test_words_equal_the_pattern():
    found = split_words(pa.array(odd_texts()))
    assert np.diff(found.first).tolist() == [len(split(t)) for t in odd_texts()]
    flat = [w for t in odd_texts() for w in split(t)]
    assert len(set(flat)) == len(set(found.hashes.tolist()))


def test_links(docs, empty):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in map(split, odd_texts())]
    alike = [[b for b, t in enumerate(sets) if a != b and s and t and len(s & t) >= 0.8 * len(s | t)]
             for a, s in enumerate(sets)]
    found = by_id(jaccard_join.link_documents(docs, bucket_rows=1, block_rows=2))
    assert [found[i]["n_links"] for i in range(len(sets))] == [len(a) for a in alike]
    assert [found[i]["class_id"] for i in range(len(sets))] == [min([i, *a]) for i, a in enumerate(alike)]
    assert jaccard_join.link_documents(empty).count() == 0


def test_one_of_each_class_stays_whatever_the_ids(spark):
    one, two, three, four = (" ".join(words(60, seed)) for seed in range(20, 24))
    rows = [(None, one), (None, one), (None, one + " more"), (None, two), (5, two), (7, three), (7, three),
            (7, three + " more"), (7, four), (8, four), (None, "alone")]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    found = sorted((r["doc_id"] or 0, r["text"].removesuffix(" more")) for r in kept)
    assert found == sorted([(0, one), (5, two), (7, three), (7, four), (0, "alone")])


def test_repeated_passages(docs, empty):
    seen, expected = {}, []
    for doc, text in enumerate(odd_texts()):
        own = split(text)
        lost = [False] * len(own)
        for i in range(len(own) - 19):
            if seen.setdefault(tuple(own[i:i + 20]), (doc, i)) != (doc, i):
                lost[i:i + 20] = [True] * 20
        expected.append([w for w, gone in zip(own, lost) if not gone])
    found = {r["row"]["doc_id"]: r for r in substring_dedup.cut_repeats(docs).collect()}
    assert [split(found[i]["text"]) for i in range(len(expected))] == expected
    assert found[0]["text"] is None and found[2]["text"] == " \n\t "
    assert substring_dedup.cut_repeats(empty).count() == 0


@pytest.mark.parametrize("most_bytes", [url_filters.MAX_BYTES, 100])
def test_url_rules(spark, monkeypatch, most_bytes):
    monkeypatch.setattr(url_filters, "MAX_BYTES", most_bytes)
    rules = {f"h{i}.net/": "block" for i in range(300)} | {"h1.net/a/": "allow", "net/z/b/": "allow", "org/": "block"}
    urls = [f"http://X.h{i}.Net/{p}?q" for i in range(0, 600, 7) for p in ("", "a/1", "z/b/", "z/b")]
    urls += [None, "", "h1.net/", "http://h1.net", "ftp://org/", "x://a.org:80/", "http://h1.net/a/b#/", urls[0]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def judge(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [r for r in rules if ("." + host.lower()).endswith("." + r.split("/")[0])
                and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        return rule, rules.get(rule, "allow")

    found = url_filters.judge_urls(pages, url_filters.rules_frame(pages, rules)).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in found} == {i: judge(u) for i, u in enumerate(urls)}
    assert url_filters.judge_urls(pages.limit(0), url_filters.rules_frame(pages, rules)).count() == 0


def test_languages(spark, sf_small, docs, empty):
    table = spark.read.parquet(f"{sf_small}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 1
    model = language_id.learn_languages(table.where(~held_out))
    judged = language_id.identify_languages(table.where(held_out), model).join(table.select("doc_id", "lang"), "doc_id")
    right, total = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 30 and right > 0.95
    found = by_id(language_id.identify_languages(docs, model))
    assert [found[i]["lang_pred"] == "und" for i in (0, 1, 2, 3, 16)] == [True, True, True, False, True]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    unknown = language_id.learn_languages(empty)
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, unknown).collect()} == {"und"}


def test_shards(docs, empty):
    rows = sharding.shard_documents(docs.unionByName(docs.where("doc_id = 3")), 4).collect()
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows) and len(rows) == len(odd_texts()) + 1
    assert all(r["text_crc32"] == zlib.crc32((odd_texts()[r["doc_id"]] or "").encode()) for r in rows)
    keys = np.arange(100000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    moved = sharding.jump_hash(keys, 16) != sharding.jump_hash(keys, 17)
    assert abs(moved.mean() - 1 / 17) < 0.005
    assert sharding.shard_documents(empty).count() == 0


def test_token_files(docs, empty):
    from tokenizers import Tokenizer

    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(name)
    plain.encode_special_tokens = True
    found, start = by_id(token_files.token_file_round_trip(docs, name)), 0
    for doc, text in enumerate(odd_texts()):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[doc][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_file_round_trip(empty, name).count() == 0


def test_a_damaged_frame_is_found_and_any_tool_unpacks_the_file():
    out = io.BytesIO()
    writer = token_files.TokenWriter(out)
    for doc in range(3):
        writer.add(doc, np.full(50, doc, "<u4").tobytes())
    writer.finish()
    reader = token_files.TokenReader(pa.BufferReader(out.getvalue()))
    assert reader.document(2).tolist() == [2] * 50 and reader.doc_ids.tolist() == [0, 1, 2]
    whole = zstandard.ZstdDecompressor().stream_reader(out.getvalue(), read_across_frames=True).read(600)
    assert np.frombuffer(whole, "<u4").tolist() == [0] * 50 + [1] * 50 + [2] * 50
    damaged = bytearray(out.getvalue())
    damaged[int(reader.starts[1]) + 9] ^= 255
    with pytest.raises((ValueError, zstandard.ZstdError)):
        token_files.TokenReader(pa.BufferReader(bytes(damaged))).document(1)


def test_compression(docs, empty):
    found = by_id(compression_bands.compression_bands(docs))
    for doc, text in enumerate(odd_texts()):
        own = split(text)
        triples = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        twice = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)} if len(own) < 500 else set()
        assert found[doc]["n_words"] == len(own) and found[doc]["word_chars"] == sum(map(len, own))
        assert len(own) >= 500 or found[doc]["n_repeat_words"] == len(twice)
    assert found[17]["n_dup_lines"] == 2 and found[16]["n_symbols"] == 3 and found[15]["base_failed"]
    packer = zstandard.ZstdCompressor()
    prose = " ".join(words(900, 9)).encode()
    noise = base64.b64encode(random.Random(1).randbytes(6000))
    judged = [compression_bands.judge_compression(raw, packer)[2] for raw in (prose, prose[:300] * 20, noise)]
    assert judged == [True, False, False]
    assert compression_bands.compression_bands(empty).count() == 0


def test_prose_does_not_hide_encoded_data(spark):
    """The base64 lines are random bytes, made up for the test."""
    draw = random.Random(9)
    prose = " ".join("".join(draw.choices("abcdefghijkl", k=draw.randint(1, 8))) for _ in range(4000)).encode()
    lines = base64.encodebytes(random.Random(1).randbytes(15000))
    texts = [prose[:15000], lines[:4000], prose[:12000] + lines[:18000], prose[:15000] + lines[:15000],
             lines[:15000] + prose[:15000], prose[:7500] + lines[:15000] + prose[7500:15000]]
    table = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string")
    found = by_id(compression_bands.compression_bands(table))
    assert not any(r["base_failed"] for r in found.values())
    assert [found[i]["kept"] for i in range(len(texts))] == [True] + [False] * 5


def test_neighbours(spark):
    draw = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.standard_normal((700, 16)))]
    rows[10:40] = [(i, rows[10][1]) for i in range(10, 40)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, rows[0][1]), (904, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, 20, shard_rows=300).collect()
    vectors, hits = np.array([v for _, v in rows]), 0
    for query in range(0, 700, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        wanted = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:20]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r for r, _, _ in own] == list(range(1, 21)) and all(s == scores[i] for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(wanted))
    assert hits / (35 * 20) >= 0.9 and len(found) == 35 * 20
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_larger_forests_search_a_smaller_share():
    draw, shares = np.random.default_rng(7), []
    for size in (2000, 20000):
        vectors = draw.standard_normal((size, 32))
        shard, asking = Shard(np.arange(size), vectors, 10), np.arange(0, size, 100)
        query, found, _ = shard.nearest(asking, vectors[asking], 10)
        products = vectors[asking] @ vectors.T
        products[np.arange(len(asking)), asking] = -np.inf
        true = np.argsort(-products, axis=1)[:, :10]
        assert np.isin(asking.repeat(10) * size + true.ravel(), query * size + found).mean() >= 0.9
        shares.append(shard.forest.leaves_taken() / 2**shard.forest.depth)
    assert shares[1] < 1 and shares[1] < 0.75 * shares[0]


def test_leaves_are_equal_when_vectors_tie():
    vectors = np.eye(64)[np.arange(4000) % 64] * (1 + np.arange(4000)[:, None] // 64)
    assert {len(m) for m in Forest(vectors, leaf_rows=100).members} == {125}


def test_word_bpe(docs, empty):
    import tiktoken

    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=word_bpe.PATTERN, mergeable_ranks=word_bpe.load_ranks(name), special_tokens={})
    found = by_id(word_bpe.decode_documents(word_bpe.encode_documents(docs, name), name))
    for doc, text in enumerate(odd_texts()):
        assert found[doc]["ids"] == plain.encode_ordinary(text or "")
        assert hashlib.sha256(found[doc]["decoded"]).digest() == hashlib.sha256((text or "").encode()).digest()
    assert word_bpe.encode_documents(empty, name).count() == 0


def test_mix(docs, empty):
    rows = mixing.mix_counts(docs).collect()
    sizes = {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    order = sorted(s for s in sizes if s is not None) + [None]
    weights, full = dict(zip(order, (5, 2, 1, 5))), set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        targets = {s: left * weights[s] / sum(weights[o] for o in order if o not in full) for s in order if s not in full}
        over = {s for s, t in targets.items() if t > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for r in rows:
        assert r["target"] == pytest.approx(targets.get(r["source"], 2 * sizes[r["source"]]))
        assert r["taken"] in (0, r["size"], 2 * r["size"]) and r["repeats"] <= 2
    for source in order:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["repeats"] for r in rows)
    assert mixing.mix_counts(empty).count() == 0
