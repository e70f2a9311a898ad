"""Repair of the turn structure of conversations with the fewest changes.

A repaired conversation is empty, or has an optional system turn and then pairs
of a user's and an assistant's turn. While it is read, four states tell what came
last: nothing, the system, the user or the assistant. What a turn can do is a
table of costs from state to state. The cheapest way through is found by
divide and conquer: the costs from the front and from the back meet in the
middle, the best state there is fixed, and both halves are solved alike. So only
four costs are kept at a time, not a row for every turn.

The same rule joins blocks of turns: each block becomes one such table, the
tables of a conversation fix the states between its blocks, and the blocks are then
repaired apart. So a conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.session import checkpoint_root
from loanbook.sources.storage import number_rows

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
STATES = {role[0]: state for state, role in ROLES.items()}
#: Which states a new turn of the user or the assistant may follow.
FOLLOWS = {USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns that one task repairs at a time.
BLOCK_TURNS = 1 << 14

#: From state, to state, cost, and what decides between equal costs: the lesser comes first.
Step = tuple[int, int, int, object]


def _inserts(state: int) -> list[tuple[int, str]]:
    """The states that new turns lead to, with the fewest of them."""
    found = {state: ""}
    while True:
        last = next(reversed(found))
        after = next(s for s, before in FOLLOWS.items() if last in before)
        if after in found:
            return list(found.items())
        found[after] = found[last] + "I"


@lru_cache(maxsize=None)
def turn_steps(initial: str, lost: bool, truncated: bool) -> tuple[Step, ...]:
    """What can be done with a turn: new turns before it, then keep, rerole or delete it."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    own = STATES.get(initial)
    for start in range(4):
        for state, new in _inserts(start):
            moves = [(state, DELETE, "D")]
            if not lost:
                moves += [(s, REROLE + truncated * TRUNCATED, "R") for s, before in FOLLOWS.items() if state in before]
                if own == SYSTEM and state == NOTHING or state in FOLLOWS.get(own, ()):
                    moves.append((own, truncated * TRUNCATED, "K"))
            for end, cost, edit in moves:
                found = (len(new) * INSERT + cost, new + edit)
                best[start, end] = min(found, best.get((start, end), found))
    return tuple((start, end, *found) for (start, end), found in best.items())


#: New turns that complete a conversation after its last turn.
ENDINGS = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}


def front_costs(steps: Sequence[Sequence[Step]], enter: int) -> dict[int, tuple[int, int]]:
    """For each state after ``steps`` the least cost, and its place among the states by the edits.

    No edits for some steps begin those of another state, as all end with a turn
    of the conversation. So the order of two states holds whatever follows.
    """
    front = {enter: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for start, end, cost, order in step:
            if start in front:
                before, place = front[start]
                found = (before + cost, place, order)
                if end not in best or found < best[end]:
                    best[end] = found
        places = {edits: i for i, edits in enumerate(sorted({b[1:] for b in best.values()}))}
        front = {end: (b[0], places[b[1:]]) for end, b in best.items()}
    return front


def back_costs(steps: Sequence[Sequence[Step]], leave: int) -> dict[int, int]:
    """For each state before ``steps`` the least cost to reach the state ``leave``."""
    back = {leave: 0}
    for step in reversed(steps):
        before: dict[int, int] = {}
        for start, end, cost, _ in step:
            if end in back:
                before[start] = min(cost + back[end], before.get(start, cost + back[end]))
        back = before
    return back


def last_state(steps: Sequence[Sequence[Step]]) -> int:
    """The state after the last turn of the cheapest repair."""
    front = front_costs(steps, NOTHING)
    return min(front, key=lambda s: (front[s][0] + len(ENDINGS[s]) * INSERT, front[s][1]))


def crossings(steps: Sequence[Sequence[Step]], enter: int, leave: int) -> list[int]:
    """The states after each of ``steps`` on the cheapest way; of equal ones, the way with the least edits."""
    if len(steps) < 2:
        return [leave] * len(steps)
    half = len(steps) // 2
    front, back = front_costs(steps[:half], enter), back_costs(steps[half:], leave)
    meet = min(front.keys() & back.keys(), key=lambda s: (front[s][0] + back[s], front[s][1]))
    return crossings(steps[:half], enter, meet) + crossings(steps[half:], meet, leave)


def edits_between(steps: Sequence[Sequence[Step]], enter: int, leave: int) -> list[str]:
    """The edits at each turn: K, R or D, with an I before it for each new turn."""
    states = [enter, *crossings(steps, enter, leave)]
    return [next(edit for start, end, _, edit in step if (start, end) == way)
            for step, way in zip(steps, zip(states, states[1:]))]


def _segments(rows: pa.Table) -> tuple[pa.Table, list[tuple[int, int]]]:
    """A block's turns in order, and where each conversation begins and ends in it."""
    rows = rows.sort_by("place")
    owner = rows.column("conv_id").to_pylist()
    starts = [i for i in range(len(owner)) if i == 0 or owner[i] != owner[i - 1]]
    return rows, list(zip(starts, [*starts[1:], len(owner)]))


def _steps(rows: pa.Table) -> list[tuple[Step, ...]]:
    return [turn_steps(initial, fault in ("blank", "duplicate"), fault == "truncated")
            for initial, fault in zip(rows.column("initial").to_pylist(), rows.column("fault").to_pylist())]


def _summarise(rows: pa.Table) -> pa.Table:
    """One table of costs for each conversation's part of a block."""
    rows, segments = _segments(rows)
    steps, costs = _steps(rows), []
    for a, b in segments:
        table = [(start, end, *found) for start in range(4) for end, found in front_costs(steps[a:b], start).items()]
        costs.append([number for step in table for number in step])
    first = rows.select(["conv_id", "block", "place"]).take(pa.array([a for a, _ in segments]))
    return first.append_column("costs", pa.array(costs, pa.list_(pa.int64())))


def _join_blocks(batches):
    """The states between the blocks of each conversation."""
    for batch in batches:
        out = []
        for parts in batch.column("parts").to_pylist():
            steps = [list(zip(*[iter(part["costs"])] * 4)) for part in parts]
            states = [NOTHING, *crossings(steps, NOTHING, last_state(steps))]
            out += [(part["block"], part["place"], *way, part is parts[-1]) for part, way in zip(parts, zip(states, states[1:]))]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["block", "place", "enter", "leave", "ends"])


def _repair(rows: pa.Table, bounds: pa.Table) -> pa.Table:
    """The edits of each turn in a block, and whose turns come out of it."""
    rows, segments = _segments(rows)
    steps, edits, made = _steps(rows), [], []
    for (a, b), bound in zip(segments, bounds.sort_by("place").to_pylist()):
        own, state = edits_between(steps[a:b], bound["enter"], bound["leave"]), bound["enter"]
        own[-1] += ENDINGS[bound["leave"]] if bound["ends"] else ""
        for row, edit in zip(range(a, b), own):
            out = []
            for letter in edit.replace("D", ""):
                if letter == "K":
                    state = STATES[rows.column("initial")[row].as_py()]
                else:
                    state = next(s for s, before in FOLLOWS.items() if state in before)
                out.append({"role": None if letter == "K" else ROLES[state], "filled": letter != "I"})
            made.append(out)
        edits += own
    kind = pa.list_(pa.struct([("role", pa.string()), ("filled", pa.bool_())]))
    return pa.table({"place": rows.column("place"), "edits": pa.array(edits, pa.string()), "made": pa.array(made, kind)})


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Find the faults of all ``turns`` and the cheapest repair: one row for each row.

    The turns of a ``conv_id`` are taken in the order of ``turn`` (null first), equal ones by role
    and text. Returns ``conv_id``, ``turn``, ``role``, ``text`` and

    * ``place``: the number of the row in the order of all conversations;
    * ``fault``: ``blank`` (no visible character), ``duplicate`` (role and text were seen earlier in the conversation),
      ``truncated`` (the last visible character ends no sentence) or null;
    * ``misplaced``: whether the role may not follow that of the turn before;
    * ``edits``: one letter for each change at this turn: I adds an empty turn, K keeps this one, R gives it the role
      that fits, D deletes it;
    * ``turns``: the turns (``role``, ``text``) that come out, in order.

    Blank and duplicate turns are deleted. Roles are told by their first letter; a turn of none of the three roles cannot be
    kept as it is. Of repairs that cost the same, the one whose edits come first in the alphabet is taken. Null roles
    and texts count as empty, and rows without ``conv_id`` as one conversation. No turns give no rows. Other columns are ignored.
    """
    checkpoint_root(turns.sparkSession)
    owner = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    rows = number_rows(rows, [F.col(c).asc_nulls_first() for c in rows.columns], 0, "place")

    # From here on texts stay where they are: what decides about a turn is small.
    about = rows.select(
        "conv_id", "place", F.floor(F.col("place") / block_turns).cast("long").alias("block"),
        F.substring("role", 1, 1).alias("initial"), F.unhex(F.sha2(F.concat_ws("\0", owner, "role", "text").cast("binary"), 256)).alias("same"),
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").alias("fault"))
    again = about.groupBy("same").agg(F.min("place").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeated = (F.col("place") > F.col("original")) & ~F.col("fault").eqNullSafe("blank")
    before = about.select((F.col("place") + 1).alias("place"), F.struct("conv_id", "initial").alias("before"))
    fits = F.concat("before.initial", "initial").isin("su", "ua", "au") | ~F.col("before.conv_id").eqNullSafe(F.col("conv_id"))
    judged = about.join(again, "same", "left").withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault"))) \
        .join(before, "place", "left").select(
            "conv_id", "place", "block", "initial", "fault", (F.col("before").isNotNull() & ~fits).alias("misplaced")).checkpoint()

    parts = judged.groupBy("block").applyInArrow(_summarise, "conv_id long, block long, place long, costs array<long>")
    bounds = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "place", "costs"))).alias("parts")) \
        .select("parts").mapInArrow(_join_blocks, "block long, place long, enter long, leave long, ends boolean")
    found = judged.groupBy("block").cogroup(bounds.groupBy("block")).applyInArrow(
        _repair, "place long, edits string, made array<struct<role: string, filled: boolean>>").checkpoint()
    turn = F.transform("made", lambda m: F.struct(
        F.coalesce(m.role, F.col("role")).alias("role"), F.when(m.filled, F.col("text")).otherwise("").alias("text")))
    return rows.join(judged.select("place", "fault", "misplaced").join(found, "place"), "place").select(
        "conv_id", "turn", "role", "text", "place", "fault", "misplaced", "edits", turn.alias("turns"))


def _digest(batches):
    """The edits and a digest of the turns of each conversation, whose rows come one after the other."""
    owner, edits, digest, begun = None, [], None, False
    for batch in batches:
        out = []
        for conv_id, edit, lines in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edits", "lines"))):
            if digest is None or conv_id != owner:
                if digest is not None:
                    out.append((owner, "".join(edits), digest.hexdigest()))
                owner, edits, digest, begun = conv_id, [], hashlib.sha256(), False
            edits.append(edit)
            if lines is not None:
                digest.update(b"\n" * begun + lines.encode())
                begun = True
        if out:
            yield _digests(out)
    if digest is not None:
        yield _digests([(owner, "".join(edits), digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))],
                                      names=["conv_id", "audit", "repaired_sha256"])


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`: its faults, the cost of its repair and a digest.

    ``gaps`` counts the numbers between the first and the last turn that no turn has. ``repaired_sha256`` is taken
    over the lines ``role:text`` of the repaired conversation. A task reads the turns of a
    conversation one after the other and holds only their edits.
    """
    edits = F.col("edits")
    cost = INSERT * F.length(F.translate(edits, "DKR", "")) + REROLE * F.length(F.translate(edits, "DIK", "")) \
        + F.when(edits.contains("D"), DELETE).otherwise(F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0))
    faults = ("blank", "duplicate", "truncated")
    counts = repaired.groupBy("conv_id", "turn").agg(
        *(F.count_if(F.col("fault") == f).alias(f) for f in faults),
        F.count_if("misplaced").alias("illegal"), F.sum(cost).alias("cost")) \
        .groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
            *(F.sum(c).cast("long").alias(c) for c in (*faults, "illegal", "cost")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    digests = repaired.select("conv_id", "place", "edits", F.when(F.size("turns") > 0, lines).alias("lines")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "place") \
        .mapInArrow(_digest, "conv_id long, audit string, repaired_sha256 string").withColumnRenamed("conv_id", "owner")
    return counts.join(digests, F.col("conv_id").eqNullSafe(F.col("owner"))).drop("owner")
