"""Mixing sources to target weights, with no source repeated beyond a limit.

Water-filling: every source gets words in proportion to its weight. A source
that would be repeated too often is clamped at its limit, and the excess goes
to the others by weight, until none is above its limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.words import WORD_PATTERN
from loanbook.session import checkpoint_root

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
#: Documents of a source are dealt into so many ranges of their random place.
RANGES = 4096
#: Rows of one source meet its plan in so many groups, as one source may hold most rows.
GROUPS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: adds ``target`` to ``sizes`` (``source``, ``source_size``).

    Sources take ``weights`` in turn, by code point with null last. Sorted by
    how soon they reach their limit, the clamped ones come first; a source is
    clamped if its limit is below its part of what the ones before it leave.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1).cast("int"))
    soonest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    everything = soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    onwards = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    levels = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_epochs)) \
        .withColumn("left", F.sum("source_size").over(everything) * float(share)
                    - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        .withColumn("level", F.col("left") / F.sum("weight").over(onwards)) \
        .withColumn("free", F.col("most") > F.col("level") * F.col("weight"))
    first_free = F.first(F.when(F.col("free"), F.col("level")), ignorenulls=True).over(everything)
    return levels.withColumn("water", first_free).select(
        "source", "source_size",
        F.when(F.col("water").isNull(), F.col("most"))
        .otherwise(F.least("most", F.col("water") * F.col("weight"))).alias("target"))


def _place(seed: int):
    """A document's place in its source's random order."""
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text")


def _range(place):
    return F.pmod(place, F.lit(RANGES))


def measure_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The ``source``, ``size`` in words and random ``place`` of each row, stored for reuse."""
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size"),
                       _place(seed).alias("place")).checkpoint()


def plan_mix(measured: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row for each source: its target, the whole repetitions and where the last part ends.

    A source whose target is 1.3 times its size is taken once as a whole, and
    0.3 of its words once more: the documents up to a cut in random order. The
    cut is found in two steps, by sums over ranges of places and then by a
    running sum within the one range of each source that it falls into. It
    misses the target by half a document at most, apart from equal rows, which
    share a place and are taken alike.
    """
    rows = measured.withColumn("range", _range(F.col("place")))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(epochs).cast("int")).withColumn(
        "part", F.col("target") - F.col("whole") * F.col("source_size"))

    so_far = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cuts = ranges.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0))).alias("r") \
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))) \
        .where((F.col("part") > 0) & (F.col("before") <= F.col("part")) & (F.col("part") < F.col("before") + F.col("words"))) \
        .select(F.col("r.source").alias("source"), F.col("range").alias("cut"), "before", "part")
    inside = rows.alias("d").join(
        cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("range") == F.col("cut"))) \
        .groupBy("c.source", "cut", "before", "part", "place").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("words").over(running) - F.col("words") / 2
    last = inside.withColumn("middle", middle).groupBy("source", "cut").agg(
        F.max(F.when(F.col("middle") <= F.col("part"), F.col("place"))).alias("last"))
    return targets.alias("t").join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left") \
        .select("t.source", "source_size", "target", "whole", "cut", "last")


def _join_plan(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows ``d`` (``source``, ``place``) with their source's plan ``p``, spread over groups."""
    spread = plan.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
    grouped = placed.withColumn("group", F.pmod(F.shiftright("place", 20), F.lit(GROUPS)))
    return grouped.alias("d").join(
        spread.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.group") == F.col("p.group")))


def _repeats(place):
    """How often the plan ``p`` takes a row at ``place``."""
    again = (_range(place) < F.col("p.cut")) | ((_range(place) == F.col("p.cut")) & (place <= F.col("p.last")))
    return F.col("p.whole") + F.coalesce(again, F.lit(False)).cast("int")


def mix_counts(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
               max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``), in ``repeats``.

    ``size`` is the words of one copy (0 for a null text) and ``taken`` those of
    all copies in the mix; ``source_size`` and ``target`` are those of the
    row's source. A null source is a source. Other columns are ignored.
    """
    measured = measure_documents(docs, seed)
    plan = plan_mix(measured, weights, share, max_epochs)
    return _join_plan(measured, plan).select(
        "d.doc_id", "d.size", "p.source_size", "p.target", _repeats(F.col("d.place")).alias("repeats"), "d.source") \
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
                "source", "repeats")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                  max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """The mix itself: every row of ``docs`` with all its columns, as often as the mix takes it."""
    plan = plan_mix(measure_documents(docs, seed), weights, share, max_epochs)
    placed = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), _place(seed).alias("place"))
    return _join_plan(placed, plan) \
        .select("d.row", F.explode(F.array_repeat(F.lit(0), _repeats(F.col("d.place"))))).select("row.*")
