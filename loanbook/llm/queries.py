"""Runs each corpus operator with its production settings over a folder of tables.

Every function takes ``(spark, path)``, reads ``<path>/<table>.parquet`` and
returns one row for each row of that table (vector search: for each neighbour).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import compression_bands as bands
from loanbook.llm import (
    jaccard_join,
    language_id,
    mixing,
    nearest,
    sharding,
    simhash_trees,
    substring_dedup,
    token_files,
    url_filters,
    word_bpe,
)

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{table}.parquet")


def vocabulary(name: str) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out third."""
    docs = read(spark, path, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.learn_languages(docs.where(~F.coalesce(held_out, F.lit(True))))
    return language_id.identify_languages(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document's shard of 16, its slot there, and its shard of 17."""
    return sharding.shard_documents(read(spark, path, "documents"), 16)


def document_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document as read back from the token files that the corpus was written to."""
    return token_files.token_file_round_trip(read(spark, path, "documents"), vocabulary("byte_bpe_50k.json"))


def document_compression(spark: SparkSession, path: str) -> DataFrame:
    """Counts of every document and whether its compression lets it stay."""
    return bands.compression_bands(read(spark, path, "documents"))


def document_bpe(spark: SparkSession, path: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = word_bpe.encode_documents(read(spark, path, "documents"), ranks)
    return word_bpe.decode_documents(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mixing.mix_counts(read(spark, path, "documents"))


def page_rules(spark: SparkSession, path: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = read(spark, path, "pages")
    return url_filters.judge_urls(pages, url_filters.rules_frame(pages, URL_RULES))


def embedding_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest_vectors(read(spark, path, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_links(spark: SparkSession, path: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return jaccard_join.link_documents(read(spark, path, "documents"))


def document_repeats(spark: SparkSession, path: str) -> DataFrame:
    """Every document's words, those cut as repeated, and a digest of those kept."""
    cut = substring_dedup.cut_repeats(read(spark, path, "documents"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, path: str) -> DataFrame:
    """Every document's SimHash and the first document that a chain of near copies leads to."""
    return simhash_trees.group_near_texts(read(spark, path, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
