"""Language identification with string kernels.

Two texts are alike by the byte n-grams that both hold (a presence kernel,
blended over several lengths of n-gram and scaled by the texts' own norms). A
kernel ridge regression for each language against the rest is solved in the
space of a few landmark texts (Nyström). Because the kernel is an inner product
of presence vectors, landmarks and coefficients fold into one matrix of
n-grams by languages, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
LENGTHS = (2, 3, 4)
#: N-grams are counted in so many hashed columns.
COLUMNS = 1 << 16
#: Texts learned from, at most, for each language; so many of them are landmarks.
SAMPLE_ROWS = 300
LANDMARKS = 60
RIDGE = 0.1
#: How steeply scores turn into shares.
STEEPNESS = 6.0
#: From this score on, a text's own language counts more than its label.
SURE = 0.99

SCHEMA = "doc_id long, lang_pred string, score double"
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """The learned languages and the weight of each n-gram column for each of them."""

    languages: list[str]
    weights: np.ndarray
    columns: int = COLUMNS

    def scores(self, texts: list[str]) -> np.ndarray:
        """The regression value of each text for each language."""
        held = presence(texts, self.columns)
        norms = np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1.0))
        return (held @ self.weights) / norms

    def best(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text and its share, or ``und`` and 0."""
        names = np.array([*self.languages, UNDETERMINED], dtype=object)
        texts = [t or "" for t in texts]
        lettered = np.array([_LETTER.search(t) is not None for t in texts], dtype=bool)
        best = np.full(len(texts), len(names) - 1)
        score = np.zeros(len(texts))
        if self.languages and lettered.any():
            odds = np.exp(STEEPNESS * np.clip(self.scores(texts)[lettered], -2, 2).astype(float))
            best[lettered] = odds.argmax(axis=1)
            score[lettered] = odds.max(axis=1) / odds.sum(axis=1)
        return names[best], score


def presence(texts: list[str], columns: int = COLUMNS) -> np.ndarray:
    """One row a text: 1 in the column of each n-gram that the lower-cased text holds."""
    out = np.zeros((len(texts), columns), dtype=np.float32)
    shift = np.uint32(32 - int(columns).bit_length() + 1)
    for row, text in zip(out, texts):
        data = np.frombuffer(f" {text} ".lower().encode("utf-8", "replace"), np.uint8)
        gram = data.astype(np.uint32)
        for size in range(2, max(LENGTHS) + 1):
            gram = gram[:-1] << np.uint32(8) | data[size - 1:]
            if size in LENGTHS:
                row[(gram + np.uint32(size)) * np.uint32(0x9E3779B1) >> shift] = 1.0
    return out


def fit(texts: list[str], languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE,
        columns: int = COLUMNS) -> LanguageModel:
    """Solve the one-versus-rest regressions; the first texts of each language are the landmarks."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages], dtype=int)

    def scaled(part: list[str]) -> np.ndarray:
        held = presence(part, columns)
        return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1.0))

    chosen = np.concatenate([np.flatnonzero(label == k)[:landmarks] for k in range(len(names))])
    marks = np.concatenate([scaled([texts[k]]) for k in chosen])
    likeness = np.concatenate([scaled(texts[at:at + 32]) @ marks.T for at in range(0, len(texts), 32)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    usable = values > 1e-6 * values.max()
    root = vectors[:, usable] / np.sqrt(values[usable])
    mapped = likeness @ root
    wanted = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    share = len(label) / (len(names) * np.bincount(label))[label][:, None]
    inner = mapped.T @ (mapped * share) + ridge * np.eye(mapped.shape[1])
    solved = np.linalg.solve(inner, mapped.T @ (wanted * share))
    return LanguageModel(names, (marks.T @ (root @ solved)).astype(np.float32), columns)


def learn_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> LanguageModel:
    """Fit on a bounded sample of ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``sample_rows`` texts of each language are read, picked by a hash of
    the row, and no more than that are used. Rows without a language, a text or
    a letter teach nothing. Without any usable row the model knows no language.
    """
    usable = labelled.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((COLUMNS, 0), np.float32))
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items()
                          for x in (lang, min(1.0, 1.3 * sample_rows / n))])
    rows = usable.withColumn("place", place).where(F.col("place") < rate[F.col("lang")]).toPandas()
    rows = rows.sort_values(["lang", "place", "doc_id"]).groupby("lang").head(sample_rows)
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel, batch_rows: int = 64) -> DataFrame:
    """The language of every text of ``docs`` (``doc_id``, ``text``): one row for each row.

    ``lang_pred`` is a learned language, or ``und`` with score 0 where the text
    is null or has no letter, or where the model knows no language. ``score``
    is the share of the chosen language, from 0 to 1; of equal ones the first by
    name wins. Repeated rows get equal results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, batch_rows):
                batch = whole.slice(at, batch_rows)
                names, score = shared.value.best(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, SCHEMA)


def settled_language(docs: DataFrame, model: LanguageModel, sure: float = SURE, batch_rows: int = 64) -> Column:
    """The language of each row of ``docs`` (``text``, ``lang``), as a column of it.

    It is the given ``lang``, or the predicted one where that is null or the text shows another with a
    score of ``sure`` or more. Where nothing can be predicted, ``lang`` stays as it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def settle(texts: pa.Array, given: pa.Array) -> pa.Array:
        settled = []
        for at in range(0, len(texts), batch_rows):
            names, scores = shared.value.best(texts.slice(at, batch_rows).to_pylist())
            settled += [lang if name == UNDETERMINED or (lang is not None and score < sure) else name
                        for name, score, lang in zip(names, scores, given.slice(at, batch_rows).to_pylist())]
        return pa.array(settled, pa.string())

    return settle("text", "lang")
