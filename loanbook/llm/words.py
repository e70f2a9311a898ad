"""Words of whole Arrow batches as numbers, without a Python object per word.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``.
Every word gets a 64-bit hash, so that windows of words can be compared by
arithmetic on arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SEGMENT = 1 << 16
_STEP = np.uint64(0x9E3779B97F4A7C15)

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[list(WHITE_SPACE)] = 0
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[list(WHITE_SPACE)] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; equal stays equal, distinct stays distinct."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset of each text in them; a null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have one
    entry a word; the words of text ``i`` are ``first[i]`` to ``first[i + 1]``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def windows(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each position on; the last positions have none."""
        count = max(0, len(self.hashes) - size + 1)
        out = self.hashes[:count].copy()
        for k in range(1, size):
            out *= _STEP
            out += self.hashes[k:k + count]
        return mix(out)

    def inside(self, size: int) -> np.ndarray:
        """Whether the window of ``size`` words from each position on lies in one text."""
        count = max(0, len(self.hashes) - size + 1)
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        return text[:count] == text[size - 1:size - 1 + count]


def split_words(texts: pa.Array) -> Words:
    """Find and hash the words of all ``texts``; work memory does not depend on a text's length."""
    data, offsets = utf8(texts)
    starts, ends, hashes = [], [], []
    cuts = np.zeros(len(data) + 1, dtype=bool)
    cuts[offsets] = True
    at = 0
    while at < len(data):
        stop = min(at + _SEGMENT, len(data))
        while stop < len(data) and IS_WORD[data[stop]] and not cuts[stop]:
            stop += 1
        part = data[at:stop]
        word = IS_WORD[part]
        begins = word.copy()
        begins[1:] &= ~word[:-1] | cuts[at + 1:stop]
        begin = np.flatnonzero(begins)
        if len(begin):
            length = np.add.reduceat(word, begin, dtype=np.int64)
            place = np.arange(begin[0], len(part)) - np.repeat(begin, np.diff(begin, append=len(part)))
            powers = np.full(int(place.max()) + 1, _STEP | np.uint64(1))
            powers[0] = 1
            values = _BYTE_VALUES[part[begin[0]:]] * np.multiply.accumulate(powers)[place]
            hashes.append(mix(np.add.reduceat(values, begin - begin[0]) + length.astype(np.uint64)))
            starts.append(begin + at)
            ends.append(begin + at + length)
        at = stop
    starts = np.concatenate([*starts, np.zeros(0, np.int64)])
    return Words(data, np.concatenate([*hashes, np.zeros(0, np.uint64)]), starts,
                 np.concatenate([*ends, np.zeros(0, np.int64)]), np.searchsorted(starts, offsets))


def text_slices(batches, column: str = "text", limit: int = 1 << 22):
    """Cut record batches so that one holds about ``limit`` bytes of text, or a single longer text."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def join_words(words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each text's ``kept`` words, joined by one space, and the offset of each text in them."""
    texts = len(words.first) - 1
    text = np.repeat(np.arange(texts), np.diff(words.first))[kept]
    starts, ends = words.starts[kept], words.ends[kept]
    spaced = np.concatenate([text[1:] == text[:-1], np.zeros(min(1, len(text)), dtype=bool)])
    data = words.data.copy()
    data[ends[spaced]] = 0x20
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts] += 1
    edges[ends + spaced] -= 1
    sizes = np.concatenate([[0], np.cumsum(ends - starts + spaced)])
    return data[np.cumsum(edges[:-1], dtype=np.int8) > 0], sizes[np.searchsorted(text, np.arange(texts + 1))]


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts from their bytes in a row and their offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
