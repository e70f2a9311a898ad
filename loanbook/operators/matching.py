"""One-to-one matching of payments and fees with their ledger entries.

Rows of the same loan and amount can pair, nearest dates first. All rows of one day are
equally far from any other day, so pairs are first decided between days, from the number of rows on each: a busy
loan costs one small row for each of its days. The rows of a day are then taken by their ids.
"""

from __future__ import annotations

from bisect import bisect_left
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.codes import code
from loanbook.functions.partitions import spread
from loanbook.sources.book import LoanBook

#: The day of rows without a date: after all others, and no distance away from any.
NO_DAY = 2**31 - 1


def pair_days(days: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Pair the records and entries of one loan and amount, given as ``day, records, entries`` in order.

    Always takes the two nearest days that have free rows; of equally near ones the earlier record, then the
    earlier entry. Rows without a date pair last. Returns ``record_day, record, entry_day, entry, rows``: so many
    rows from those numbers on, counted from 0 on each day.
    """
    records = {day: count for day, count, _ in days if count}
    entries = {day: count for day, _, count in days if count}
    free = [day for day in entries if day != NO_DAY]
    taken_records, taken_entries, pairs = dict.fromkeys(records, 0), dict.fromkeys(entries, 0), []

    def nearest(day: int) -> tuple[int, int, int]:
        at = bisect_left(free, day)
        return min((abs(other - day), day, other) for other in free[max(0, at - 1):at + 1])

    def take(record_day: int, entry_day: int) -> None:
        first, second = taken_records[record_day], taken_entries[entry_day]
        count = min(records[record_day] - first, entries[entry_day] - second)
        pairs.append((record_day, first, entry_day, second, count))
        taken_records[record_day] += count
        taken_entries[entry_day] += count

    queue = [nearest(day) for day in records if day != NO_DAY] if free else []
    heapify(queue)
    while queue and free:
        _, record_day, entry_day = heappop(queue)
        if taken_entries[entry_day] < entries[entry_day]:
            take(record_day, entry_day)
            if taken_entries[entry_day] == entries[entry_day]:
                free.pop(bisect_left(free, entry_day))
        if free and taken_records[record_day] < records[record_day]:
            heappush(queue, nearest(record_day))
    # On one side only rows without a date are left, so no pair has two dates.
    left = [day for day in records if taken_records[day] < records[day]]
    right = [day for day in entries if taken_entries[day] < entries[day]]
    while left and right:
        take(left[0], right[0])
        if taken_records[left[0]] == records[left[0]]:
            left.pop(0)
        if right and taken_entries[right[0]] == entries[right[0]]:
            right.pop(0)
    return pairs


def _pair_groups(keys: list[str]):
    def run(batches):
        for batch in batches:
            found, group = [], []
            for row, days in enumerate(batch.column("days").to_pylist()):
                pairs = pair_days([(d["day"], d["records"], d["entries"]) for d in days])
                found += pairs
                group += [row] * len(pairs)
            if found:
                numbers = [pa.array(c, pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).take(pa.array(group)) for k in keys), *numbers],
                    names=[*keys, "record_day", "record", "entry_day", "entry", "pairs"])

    return run


def _day() -> F.Column:
    return F.coalesce(F.unix_date("date"), F.lit(NO_DAY)).cast("long")


def _numbered(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``rows`` with their day and their number on it, by id; both are named after ``name``."""
    order = Window.partitionBy(*keys, f"{name}_day").orderBy(F.asc_nulls_last("id"))
    return rows.withColumn(f"{name}_day", _day()).withColumn(name, F.row_number().over(order).cast("long") - 1)


def match_nearest(records: DataFrame, entries: DataFrame, keys: list[str]) -> DataFrame:
    """Pair rows of ``records`` and ``entries`` (``id``, ``date`` and ``keys``) one to one, nearest dates first.

    Returns ``keys``, ``record_id``, ``entry_id`` and ``days_apart``: one row for each pair, and for each row that
    found none. Rows with a null key stay alone. Ties go to the earlier record date, the lower record id, the earlier entry date and
    the lower entry id, nulls last; repeated rows pair one by one.
    """
    own, other = _numbered(records, keys, "record"), _numbered(entries, keys, "entry")
    both = records.select(*keys, _day().alias("day"), F.lit(1).alias("records"), F.lit(0).alias("entries")).unionByName(
        entries.select(*keys, _day().alias("day"), F.lit(0).alias("records"), F.lit(1).alias("entries")))
    days = spread(both, records.count() + entries.count(), *keys) \
        .groupBy(*keys, "day").agg(F.sum("records").alias("records"), F.sum("entries").alias("entries")) \
        .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("day", "records", "entries"))).alias("days"),
                            F.sum("records").alias("records"), F.sum("entries").alias("entries")) \
        .where("records > 0 and entries > 0").select(*keys, "days")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in days.schema if f.name != "days")
    pairs = days.mapInArrow(
        _pair_groups(keys), f"{types}, record_day long, record long, entry_day long, entry long, pairs long") \
        .withColumnsRenamed({"record": "first_record", "entry": "first_entry"})

    place = F.col("record") - F.col("first_record")
    met = own.alias("r").join(pairs.alias("p"), [F.col(f"r.{c}") == F.col(f"p.{c}") for c in (*keys, "record_day")] + [
        place >= 0, place < F.col("pairs")], "left").select(
            *(F.col(f"r.{k}").alias(k) for k in keys), F.col("id").alias("record_id"), "r.record_day",
            "entry_day", (F.col("first_entry") + place).alias("entry"))
    same = [F.col(f"m.{c}") == F.col(f"e.{c}") for c in (*keys, "entry_day", "entry")]
    dated = (F.col("m.record_day") != NO_DAY) & (F.col("e.entry_day") != NO_DAY)
    return met.alias("m").join(other.alias("e"), same, "full").select(
        *(F.coalesce(f"m.{k}", f"e.{k}").alias(k) for k in keys), "record_id", F.col("e.id").alias("entry_id"),
        F.when(dated, F.abs(F.col("m.record_day") - F.col("e.entry_day"))).cast("int").alias("days_apart"))


def match_ledger_entries(book: LoanBook) -> DataFrame:
    """Every payment and fee with its own entry of that kind in the ledger, and what either side lacks."""
    payments = book.all_repayments().select(
        F.lit("repayment").alias("kind"), "loan_id", F.col("repayment_amount").alias("amount"),
        F.col("repayment_id").alias("id"), F.col("repayment_date").alias("date"))
    fees = book.penalties.select(
        F.lit("penalty").alias("kind"), "loan_id", F.col("penalty_amount").alias("amount"),
        F.col("penalty_id").alias("id"), F.col("applied_date").alias("date"))
    entries = book.ledger.select(
        code("transaction_type").alias("kind"), "loan_id", "amount", F.col("transaction_id").alias("id"),
        F.col("transaction_date").alias("date")).where(F.col("kind").isin("repayment", "penalty"))
    return match_nearest(payments.unionByName(fees), entries, ["kind", "loan_id", "amount"]) \
        .withColumnRenamed("entry_id", "transaction_id")
