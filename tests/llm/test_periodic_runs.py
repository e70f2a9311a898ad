"""Runs of words on small made-up texts, against a search that tries every period."""

from __future__ import annotations

import random

import pytest

from loanbook.llm.periodic_runs import collapse_runs


def plain_runs(words: list[str], shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(shortest, repeats * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    texts = [None, "", " \n", "one", "spam " * 5000, " ".join(["a b c"] * 8), "x " + "a b " * 12 + "c " + "a b " * 11]
    for _ in range(400):
        words = draw.choices(["a", "b", "ç"][:draw.randint(1, 3)], k=draw.randint(1, 70))
        start, period = draw.randrange(len(words)), draw.randint(1, 7)
        texts.append("  ".join(words[:start] + (words[start:start + period] * len(words))[:len(words) - start]))
    return texts


@pytest.mark.parametrize(("shortest", "repeats"), [(24, 3), (5, 2)])
def test_runs_equal_a_search_of_all_periods(spark, shortest, repeats):
    texts = made_up_texts()
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, texts[5], "x", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string").repartition(3)
    found = {r["doc_id"]: r for r in collapse_runs(table, shortest, repeats).collect()}
    assert len(found) == len(texts) + 1 and found[None][1:] == found[5][1:]
    for doc, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words, shortest, repeats)
        assert [tuple(r) for r in found[doc]["runs"]] == runs
        lost = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[doc]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in lost)


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
