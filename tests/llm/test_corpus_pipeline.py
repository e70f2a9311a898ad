"""Stages of the corpus pipeline on rows with missing or repeated ids."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from loanbook.llm.word_bpe import decode_documents

SCHEMA = "doc_id long, text string, lang string"


def test_only_rows_without_letters_are_dropped(spark):
    rows = [(None, "a text without an id", "en"), (None, None, None), (None, "ein Text ohne Nummer", "de"),
            (1, "the first of two", "en"), (1, "123 ...", "en"), (2, "noch ein Text", "de")]
    kept = corpus_pipeline.known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r["text"] for r in kept.collect()) == sorted(rows[k][1] for k in (0, 2, 3, 5))
    assert kept.columns == ["doc_id", "text", "lang"]


def test_texts_stay_where_no_language_is_given(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, "ein Text", None), (3, "123", None), (4, None, None)], SCHEMA)
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_languages(spark, docs, "").collect()) == [1, 2]


def test_missing_languages_are_predicted(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    hidden = F.col("doc_id") % 3 == 1
    found = corpus_pipeline.known_languages(spark, docs.withColumn("lang", F.when(~hidden, F.col("lang"))), "")
    assert found.columns == docs.columns
    both = found.join(docs.select("doc_id", F.col("lang").alias("true_lang")), "doc_id")
    right = F.avg((F.coalesce("lang", F.lit("")) == F.col("true_lang")).cast("int"))
    assert both.where(hidden).agg(right).first()[0] > 0.95 and both.where(~hidden).agg(right).first()[0] == 1


TABLE = "doc_id long, text string, lang string, source string, n_chars int"


def made_up(count: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(count))


def test_passages_seen_before_are_cut(spark):
    passage, one, two = made_up(30, 1), made_up(25, 2), made_up(40, 3)
    rows = [(1, f"{one} {passage}", "en", "a", 0), (2, f"{passage} {two}", "en", "a", 0), (3, passage, "en", "b", 0),
            (4, "short", None, None, None), (5, None, "en", "a", None)]
    docs = spark.createDataFrame(rows, TABLE)
    found = corpus_pipeline.new_passages(spark, docs, "")
    assert found.schema.simpleString() == docs.schema.simpleString()
    assert {r["doc_id"]: (r["text"] or "").strip() for r in found.collect()} == {1: f"{one} {passage}", 2: two, 4: "short", 5: ""}
    assert all(r["n_chars"] == len(r["text"]) for r in found.collect() if r["text"] is not None)


def test_sources_are_mixed_by_weight(spark):
    rows = [(i, made_up(10, i), "en", "abc"[i % 3], 0) for i in range(300)]
    mixed = corpus_pipeline.weighted_sources(spark, spark.createDataFrame(rows, TABLE), "")
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    # 4500 words by 5, 2 and 1: the first source stops at twice its 1000 words, the others share the rest by 2 and 1,
    # of which the second may take 1667.
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["a"] == 200 and abs(counts["b"] - 166.7) <= 1 and abs(counts["c"] - 83.3) <= 1


def test_the_settled_language_decides_the_mix(spark, sf_small):
    """One source in two languages; the labels of some documents are removed or made wrong for the test."""
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("lang in ('en', 'de')").withColumn("source", F.lit("one"))
    wrong = F.when(F.col("doc_id") % 20 == 0, F.lit("en")).when(F.col("doc_id") % 20 != 1, F.col("lang"))
    labelled = docs.withColumn("lang", wrong)
    settled = corpus_pipeline.known_languages(spark, labelled, "")
    true = docs.select("doc_id", F.col("lang").alias("true_lang"))
    assert settled.join(true, "doc_id").where("lang <=> true_lang").count() > 0.95 * docs.count()
    assert settled.join(true, "doc_id").where("doc_id % 20 = 0 and true_lang = 'de' and lang = 'de'").count() > 0

    def mixed(rows):
        return sorted(r["doc_id"] for r in corpus_pipeline.weighted_sources(spark, rows, "").select("doc_id").collect())

    assert mixed(settled) != mixed(labelled)
    assert corpus_pipeline.weighted_sources(spark, settled, "").where("source != 'one'").count() == 0


def test_the_whole_pipeline(spark, tmp_path):
    """One text has a copy, one a near copy, one no letter."""
    base = made_up(200, 5)
    texts = [base, base, base.replace(base.split()[100], "changed", 1), made_up(50, 6), "123 456", None, made_up(60, 7)]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], TABLE) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    ranks = corpus_pipeline.vocabulary("byte_bpe_multi_50k.tiktoken")
    decoded = decode_documents(corpus_pipeline.run(spark, str(tmp_path)), ranks).collect()
    assert {(r["doc_id"], bytes(r["decoded"]).decode()) for r in decoded} == {(i, texts[i]) for i in (0, 3, 6)}


def test_the_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], TABLE).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
