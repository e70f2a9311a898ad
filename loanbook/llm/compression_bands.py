"""Quality rules from compression: text that packs too well or not at all is rejected.

Prose compresses within a narrow band that depends on its length. Repeated
boilerplate packs far better, and encoded or random data hardly at all. The
ratio is taken over the whole text and over each fixed chunk of it, so that a
long clean text does not hide a large bad part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from loanbook.llm.words import IS_WORD, split_words, text_slices

#: Up to so many bytes: the least and the greatest ratio of raw to packed size.
#: Base64 packs at 1.25 to 1.33, and a chunk that is half prose and half base64 at about 1.5.
BANDS = (
    (256, 0.0, 2.2),
    (1024, 1.1, 2.2),
    (4096, 1.55, 2.35),
    (16384, 1.6, 2.6),
    (65536, 1.6, 2.75),
    (float("inf"), 1.6, 3.2),
)
CHUNK_BYTES = 4096
#: A text fails on its chunks when more than this share of them is out of band.
BAD_CHUNKS = 0.2
LEVEL = 3
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, ratio double, bad_chunks double")

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def in_band(size: int, packed: int, bands=BANDS) -> bool:
    """Whether ``size`` bytes that pack into ``packed`` lie within the limits for their length."""
    low, high = next((low, high) for most, low, high in bands if size <= most)
    return low <= size / packed <= high


def judge_compression(raw: bytes, packer: zstandard.ZstdCompressor, bands=BANDS,
                      chunk_bytes: int = CHUNK_BYTES) -> tuple[float, float, bool]:
    """The whole text's ratio, the share of chunks out of band, and whether both are acceptable.

    A last chunk of less than half the size counts with the one before it.
    """
    if not raw:
        return 0.0, 0.0, True
    packed = len(packer.compress(raw))
    good = in_band(len(raw), packed, bands)
    n_chunks = max(1, (len(raw) + chunk_bytes // 2) // chunk_bytes)
    if n_chunks == 1:
        return len(raw) / packed, float(not good), good
    cuts = [k * chunk_bytes for k in range(n_chunks)] + [len(raw)]
    bad = sum(not in_band(b - a, len(packer.compress(raw[a:b])), bands)
              for a, b in zip(cuts, cuts[1:])) / n_chunks
    return len(raw) / packed, bad, good and bad <= BAD_CHUNKS


def _sums(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How many of ``flags`` hold between each two cuts."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[cuts])


def repeated_words(words) -> np.ndarray:
    """For each text the words inside three-word windows that it holds twice or more."""
    at = np.flatnonzero(words.inside(3))
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    keys = words.windows(3)[at] ^ (text[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words.hashes), dtype=bool)
    for k in range(3):
        covered[at[twice] + k] = True
    return _sums(covered, words.first)


def _judge(batches):
    packer = zstandard.ZstdCompressor(level=LEVEL)
    for batch in text_slices(batches):
        texts = batch.column("text").cast(pa.binary()).fill_null(b"")
        words = split_words(texts)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts.to_pylist()])])
        n_words, repeated = np.diff(words.first), repeated_words(words)
        letters = IS_WORD[words.data] & ((words.data & 0xC0) != 0x80)
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        doubled, judged = [], []
        for raw in texts.to_pylist():
            lines = [line for line in raw.split(b"\n") if line.strip()]
            doubled.append(len(lines) - len(set(lines)))
            judged.append(judge_compression(raw, packer))
        ratio, bad, good = (np.array(x) for x in zip(*judged))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *map(pa.array, (
                n_words, _sums(letters, offsets), _sums(_IS_SYMBOL[words.data], offsets),
                np.array(doubled, np.int64), repeated, failed, ~failed & good.astype(bool),
                ratio.astype(float), bad.astype(float)))],
            names=[field.split()[0] for field in SCHEMA.split(", ")])


def compression_bands(docs: DataFrame) -> DataFrame:
    """Judge every text of ``docs`` (``doc_id``, ``text``); one row for each row, no shuffle.

    ``base_failed`` marks texts that are short or mostly repeat themselves.
    ``kept`` is true for the others whose compression is within the limits.
    Null and empty texts have zero counts and fail as short. Repeated rows get
    equal results; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_judge, SCHEMA)
