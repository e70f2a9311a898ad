"""Periodic runs of words: stretches that repeat one passage over and over.

The suffixes of a text are sorted, and neighbours in that order are compared.
Where suffixes part after ``d`` equal words, the texts on the smaller side ask
whether the suffix ``d`` words before or after them lies on the other side: then
the two are a square, the same ``d`` words twice, and the word after it breaks
the pattern. Moving such a square back word by word for as long as it stays one
gives the whole run. Positions in the order answer all of this, so no tree is
built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.words import Words, join_words, mix, split_words, text_array, text_slices

#: The shortest run, in words, and how often it must at least hold its period.
RUN_WORDS = 24
REPEATS = 3
#: Suffixes looked up at a time.
_LOOKUPS = 1 << 20


def sort_suffixes(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of all suffixes, and groups of equal beginnings.

    Two texts share no symbol; ``ends`` has for each position the end of its text.
    Entry ``k`` of the groups gives positions the same number if the ``2**k``
    symbols from there on are equal. In the last one all numbers differ, and they
    are the places in the order. Only groups that are still open are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    groups, slots, keys, width = [], np.arange(n), symbols[order], 1
    rank = np.full(n + 1, -1, dtype=np.int64)
    while True:
        first = np.concatenate([np.ones(min(1, len(keys)), dtype=bool), keys[1:] != keys[:-1]])
        sizes = np.diff(np.flatnonzero(first), append=len(slots))
        rank = rank.copy()
        rank[order[slots]] = np.repeat(slots[first], sizes)
        groups.append(rank.astype(np.int32))
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots):
            return order, groups
        at = order[slots]
        after = at + width
        keys = rank[at] * (n + 1) + np.where(after < ends[at], rank[np.minimum(after, n)] + 1, 0)
        by = np.argsort(keys, kind="stable")
        keys, order[slots] = keys[by], at[by]
        width *= 2


def _common(groups: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols are equal from the positions ``a`` and ``b`` on."""
    same = np.zeros(len(a), dtype=np.int64)
    for k in range(len(groups) - 2, -1, -1):
        same[groups[k][a + same] == groups[k][b + same]] += 1 << k
    return same


def _common_before(groups: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols are equal right before the positions ``a`` and ``b``, where ``a`` comes first."""
    same = np.zeros(len(a), dtype=np.int64)
    for k in range(len(groups) - 2, -1, -1):
        left = a - same - (1 << k)
        same[(left >= 0) & (groups[k][left] == groups[k][left + b - a])] += 1 << k
    return same


def _intervals(depths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary in the order: how far its own interval reaches to the left and to the right.

    An interval with several children is taken apart at one boundary after another.
    """
    left, right, open_ = [0] * len(depths), [len(depths)] * len(depths), []
    for at, depth in enumerate(depths):
        while open_ and depths[open_[-1]] > depth:
            right[open_.pop()] = at
        left[at] = open_[-1] if open_ else 0
        open_.append(at)
    return np.array(left), np.array(right)


def _squares(order: np.ndarray, groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All squares that the next word breaks: where they start, and their period."""
    place = groups[-1]
    depth = np.concatenate([[-1], _common(groups, order[:-1], order[1:])])
    left, right = _intervals(depth.tolist())
    cut = np.flatnonzero(depth > 0)
    left, right, depth = left[cut], right[cut], depth[cut]
    lower = cut - left <= right - cut
    begin, size = np.where(lower, left, cut), np.where(lower, cut - left, right - cut)
    low, high = np.where(lower, cut, left), np.where(lower, right, cut)
    starts, periods, total, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.cumsum(size), 0
    while at < len(cut):
        stop = max(at + 1, int(np.searchsorted(total, total[at] - size[at] + _LOOKUPS, "right")))
        which = np.repeat(np.arange(at, stop), size[at:stop])
        inner = np.arange(len(which)) - np.repeat(total[at:stop] - size[at:stop] - total[at] + size[at], size[at:stop])
        suffix = order[begin[which] + inner]
        for other in (suffix + depth[which], suffix - depth[which]):
            found = place[np.clip(other, -1, len(order))]
            hit = (found >= low[which]) & (found < high[which])
            starts.append(np.minimum(suffix, other)[hit])
            periods.append(depth[which][hit])
        at = stop
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(symbols: np.ndarray, ends: np.ndarray, run_words: int = RUN_WORDS,
              repeats: int = REPEATS) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in the order of their start, then period."""
    order, groups = sort_suffixes(symbols, ends)
    last, period = _squares(order, groups)
    start = last - _common_before(groups, last, last + period)
    length = last + 2 * period - start
    runs = np.stack([start, length, period], axis=1)[length >= np.maximum(run_words, repeats * period)]
    # A run also shows with multiples of its period; the smallest one comes first.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.concatenate([np.zeros(min(1, len(runs)), dtype=bool), (runs[1:, :2] == runs[:-1, :2]).all(axis=1)])
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _may_repeat(words: Words, text: np.ndarray, size: int) -> np.ndarray:
    """The texts that hold some ``size`` words twice: no other text can have a run."""
    inside = np.flatnonzero(words.inside(size))
    keys = words.windows(size)[inside] ^ mix(text[inside].astype(np.uint64))
    order = np.argsort(keys)
    twice = keys[order[1:]] == keys[order[:-1]]
    return np.unique(text[inside[order[1:][twice]]])


def word_runs(words: Words, run_words: int = RUN_WORDS, repeats: int = REPEATS) -> np.ndarray:
    """The runs of all texts, as rows ``start, length, period``; ``start`` counts the words of all texts."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    # Of a run of n words, n less one period come twice.
    some = _may_repeat(words, text, max(1, run_words * (repeats - 1) // repeats))
    at = np.flatnonzero(np.isin(text, some))
    if not len(at):
        return np.zeros((0, 3), dtype=np.int64)
    own = text[at]
    runs = find_runs(mix(words.hashes[at] ^ mix(own.astype(np.uint64))), np.searchsorted(own, own, "right"),
                     run_words, repeats)
    runs[:, 0] = at[runs[:, 0]]
    return runs


def _collapse(run_words: int, repeats: int):
    def run(batches):
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            runs = word_runs(words, run_words, repeats)
            start, length, period = runs.T
            edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            cuts = np.searchsorted(start, words.first)
            inner = start - words.first[np.searchsorted(words.first, start, "right") - 1]
            found = pa.StructArray.from_arrays([pa.array(c) for c in (inner, length, period)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), found),
                 text_array(*join_words(words, np.cumsum(edges[:-1]) == 0))], names=["doc_id", "runs", "collapsed"])

    return run


def collapse_runs(docs: DataFrame, run_words: int = RUN_WORDS, repeats: int = REPEATS) -> DataFrame:
    """Find the periodic runs in every text of ``docs`` (``doc_id``, ``text``): one row for each row.

    A run is a stretch of at least ``run_words`` words that repeats its smallest
    period ``repeats`` times or more and that no neighbouring word continues.
    ``runs`` lists each as ``start`` (a word number from 0), ``length`` and
    ``period``. ``collapsed`` has the words of the text joined by one space, of
    each run only the first period. Null and empty texts have no runs and are
    empty. Repeated rows get equal results; other columns are ignored. A task
    needs about 150 bytes for each word of its longest text.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _collapse(run_words, repeats),
        "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
