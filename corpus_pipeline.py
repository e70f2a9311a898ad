"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes ``(spark, docs, path)`` and works on all that the one before
it kept. All but the last return the columns of ``documents``; ``path`` is the
folder of tables, which a stage may read for labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.jaccard_join import keep_one_of_each
from loanbook.llm.language_id import learn_languages, settled_language
from loanbook.llm.mixing import mix_documents
from loanbook.llm.queries import read, vocabulary
from loanbook.llm.substring_dedup import cut_repeats
from loanbook.llm.word_bpe import encode_documents
from loanbook.session import run_folder


def known_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that are null or have no letter, and settle the ``lang`` of the others, by which they are mixed.

    It is predicted where it is null or the text clearly shows another. The languages are learned from the
    documents that name theirs. Where none does, ``lang`` stays null.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    return lettered.withColumn("lang", settled_language(docs, learn_languages(docs)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return keep_one_of_each(docs)


def new_passages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    cut = cut_repeats(docs).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    anew = {"text": F.col("text"), "n_chars": F.length("text")}
    return cut.select([(anew[f.name] if f.name in anew else F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def weighted_sources(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of its language.

    The documents that a source has in one language are mixed as a source of their own, in the order of languages.
    """
    pools = docs.withColumn("own_source", F.col("source")).withColumn("source", F.to_json(F.struct("lang", "source")))
    return mix_documents(pools).withColumn("source", F.col("own_source")).drop("own_source")


def token_ids(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """The token ids of each document."""
    return encode_documents(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("known_languages", known_languages),
    ("one_of_each_group", one_of_each_group),
    ("new_passages", new_passages),
    ("weighted_sources", weighted_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared work area and read again."""
    folder = run_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
