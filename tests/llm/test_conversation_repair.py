"""Repair of made-up conversations, against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re

from loanbook.llm.conversation_repair import conversation_reports, repair_conversations


def faults(turns: list[tuple]) -> list[str | None]:
    seen, out = set(), []
    for _, role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        out.append("blank" if not visible else "duplicate" if (role, text) in seen
                   else None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def best_edits(turns: list[tuple]) -> tuple[int, str]:
    """The cost and the edits of the best repair, among all with at most two new turns in a row."""
    def fitting(ways: list) -> list:
        return [w for w in ways if re.fullmatch("(s?(ua)*u?)?", w[2])]

    def with_new_turns(ways: list) -> list:
        once = fitting([(c + 2, e + "I", r + new) for c, e, r in ways for new in "ua"])
        return ways + once + fitting([(c + 2, e + "I", r + new) for c, e, r in once for new in "ua"])

    ways = [(0, "", "")]
    for (_, role, _), fault in zip(turns, faults(turns)):
        cut, after = int(fault == "truncated"), []
        for cost, edits, roles in with_new_turns(ways):
            after.append((cost + 3, edits + "D", roles))
            if fault in (None, "truncated"):
                after += [(cost + cut, edits + "K", roles + (role or "?")[0])]
                after += [(cost + 2 + cut, edits + "R", roles + new) for new in "ua"]
        ways = fitting(after)
    return min((c, e) for c, e, r in with_new_turns(ways) if re.fullmatch("(s?(ua)+)?", r))


def made_up() -> dict:
    draw = random.Random(8)
    texts = ["Yes.", "No?", "and then", "", " \n", "Ok! ", "well"]
    talks = {i: [(k, draw.choice(["user", "assistant", "system", "tool", None]), draw.choice(texts))
                 for k in range(draw.randint(1, 4))] for i in range(150)}
    talks[None] = [(None, "user", "Hello."), (5, "assistant", "Hi."), (7, "user", None)]
    return talks


def test_repairs_cost_the_least_whatever_the_blocks(spark):
    talks = made_up()
    rows = [(c, *turn, "x") for c, turns in talks.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(3)
    for block in (3, 10000):
        found = {r["conv_id"]: r for r in conversation_reports(repair_conversations(table, block)).collect()}
        assert len(found) == len(talks)
        for conv_id, turns in talks.items():
            own, named = found[conv_id], faults(turns)
            assert (own["cost"], own["audit"]) == best_edits(turns)
            assert [own[f] for f in ("blank", "duplicate", "truncated")] == [
                named.count(f) for f in ("blank", "duplicate", "truncated")]
            pairs = [(a or "?")[0] + (b or "?")[0] for (_, a, _), (_, b, _) in zip(turns, turns[1:])]
            assert own["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        assert found[None]["gaps"] == 1


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Why"), (1, 2, "user", "Why"),
            (1, 4, "user", ""), (2, 9, "assistant", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired = repair_conversations(table)
    turns = [(t["role"], t["text"]) for r in repaired.orderBy("place").collect() for t in r["turns"]]
    assert turns == [("system", "Be kind."), ("user", ""), ("assistant", "Hello.")]
    first, second = conversation_reports(repaired).orderBy("conv_id").collect()
    assert tuple(first)[1:8] == (1, 1, 1, 1, 3, 11, "KIKDDD") and second["audit"] == "D"
    assert first["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:\nassistant:Hello.").hexdigest()
    assert second["repaired_sha256"] == hashlib.sha256(b"").hexdigest()


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_reports(repair_conversations(empty)).count() == 0
