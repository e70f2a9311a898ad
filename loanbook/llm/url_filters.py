"""URL rules answered by Bloom filter cascades instead of joins.

A first Bloom filter encodes the listed keys. The corpus's other keys that it
wrongly accepts are encoded in a second one, the listed keys that this one
wrongly accepts in a third, and so on until none is left. Every key of the
corpus then gets the exact answer from a few small filters that each task
holds, so that no URL is shuffled to look it up. Only keys that the first filter
accepts are compared with the list. A list too long for filters of a fixed size is joined instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.session import checkpoint_root

ALLOW, BLOCK = "allow", "block"
#: Bits set for each key, at least and at most.
PROBES = range(4, 33)
#: All filters of a cascade together take no more bytes in each task.
MAX_BYTES = 16 << 20
#: Bytes of a filter that are put together in one row.
CHUNK_BYTES = 1 << 16
#: Bits in a byte of a filter: seven, so that it is also a character.
_BITS = 7


@dataclass
class Level:
    """One Bloom filter; ``bits`` holds seven bits a byte."""

    number: int
    probes: int
    bits: bytes

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.number * PROBES.stop + k)), F.lit(len(self.bits) * _BITS))
                for k in range(self.probes)]

    def accepts(self, key: Column) -> Column:
        """Whether ``key`` may be in the filter."""
        bits, found = F.lit(self.bits), F.lit(True)
        for at in self.positions(key):
            byte = F.ascii(F.substring(bits, F.floor(at / _BITS).cast("int") + 1, F.lit(1)).cast("string"))
            found = found & (F.call_function("shiftright", byte, (at % _BITS).cast("int")).bitwiseAND(F.lit(1)) == 1)
        return found


@dataclass
class Cascade:
    """Exact membership for every key of the universe that it was built over."""

    levels: list[Level]

    def contains(self, key: Column) -> Column:
        """A key is listed if the first level to refuse it is an even one."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            listed = F.when(level.accepts(key), listed).otherwise(F.lit(level.number % 2 == 1))
        return listed


def build_level(keys: DataFrame, number: int, size: int, others: int) -> Level:
    """Encode ``size`` rows of ``keys`` (``key``), so that of ``others`` about as many are wrongly accepted at most."""
    probes = min(max(PROBES.start, ceil(log2(max(1, others / size)))), PROBES.stop - 1)
    level = Level(number, probes, bytes(max(16, ceil(size * probes * 2 / _BITS))))
    if len(level.bits) > MAX_BYTES:
        return level
    at = F.explode(F.array(*level.positions(F.col("key"))))
    filled = keys.select(at.alias("at")).select(F.floor(F.col("at") / _BITS).alias("byte"),
                                                F.call_function("shiftleft", F.lit(1), (F.col("at") % _BITS).cast("int")).alias("bits"))
    every = keys.sparkSession.range(len(level.bits)).select(F.col("id").alias("byte"), F.lit(0).alias("bits"))
    chunks = filled.unionByName(every).groupBy("byte").agg(F.bit_or("bits").alias("bits")) \
        .groupBy(F.floor(F.col("byte") / CHUNK_BYTES).alias("chunk")).agg(F.sort_array(F.collect_list(F.struct("byte", "bits"))).alias("bytes"))
    text = F.unhex(F.array_join(F.transform("bytes", lambda b: F.lpad(F.hex(b.bits), 2, "0")), ""))
    return Level(number, probes, b"".join(bytes(row[0]) for row in chunks.orderBy("chunk").select(text).collect()))


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade | None:
    """A cascade that tells the ``listed`` keys from all others of the ``universe`` (both distinct ``key``).

    The wrongly accepted keys become fewer with each level. With nothing listed the
    cascade has no level and contains no key. None if the filters would take more than MAX_BYTES.
    """
    levels: list[Level] = []
    inside, outside, size, others = listed, universe, listed.count(), universe.count()
    while size:
        levels.append(build_level(inside, len(levels), size, others))
        if sum(len(level.bits) for level in levels) > MAX_BYTES:
            return None
        accepted = outside.where(levels[-1].accepts(F.col("key")))
        if len(levels) == 1:
            accepted = accepted.join(listed, "key", "left_anti")
        inside, outside, others = accepted.checkpoint(), inside, size
        size = inside.count()
    return Cascade(levels)


def url_parts(url: Column) -> tuple[Column, Column]:
    """The host, with A to Z in lower case, and the path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """The keys of all rules that could fit, longest first.

    They are the last 1 to ``labels`` labels of the host, each with the path's
    first 1 to ``folders`` parts that end in a slash.
    """
    names, parts = F.split(host, r"\."), F.split(path, "/", folders + 1)
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
                        lambda n: F.concat_ws(".", F.slice(names, -n, n)))
    last = F.least(F.size(parts) - 1, F.lit(folders))
    paths = F.transform(F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>")),
                        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    sized = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("size"), k.alias("key"))))
    return F.transform(sized, lambda s: s["key"])


def rules_frame(docs: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """A short list of rules as a table (``rule``, ``verdict``)."""
    pairs = F.map_from_arrays(F.array(*map(F.lit, rules)), F.array(*map(F.lit, rules.values())))
    return docs.sparkSession.range(1).select(F.explode(pairs).alias("rule", "verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge every ``url`` of ``pages`` (``page_id``, ``url``) by ``rules`` (``rule``, ``verdict``).

    A rule such as ``example.net/en/`` fits the host and its subdomains where
    the path begins with ``/en/``; it must end with a slash. The longest that
    fits decides (of equal ones the first by name), and a url that none fits is
    allowed. If a rule is listed twice with different verdicts, it blocks. A
    null url, or one without ``://``, has an empty host and path and fits none.
    Repeated rows get equal results; other columns are ignored.

    One cascade tells which keys are listed, another which of those allow.
    """
    checkpoint_root(pages.sparkSession)
    rules = rules.groupBy("rule").agg(F.min(F.col("verdict") == ALLOW).alias("allows"))
    shape = rules.agg(F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))),
                      F.max(F.size(F.split("rule", "/")) - 1), F.min(F.col("rule").endswith("/"))).first()
    if shape[2] is False:
        raise ValueError("a rule must end with a slash")
    host, path = url_parts(F.col("url"))
    keys = rule_keys(F.col("host"), F.col("path"), shape[0] or 1, shape[1] or 1)
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    places = parts.select("host", "path").distinct()
    universe = places.select(F.explode(keys).alias("key")).distinct().checkpoint()
    named = rules.select(F.col("rule").alias("key"), "allows").checkpoint()
    listed = build_cascade(named.select("key"), universe)
    allowing = build_cascade(named.where("allows").select("key"), named.select("key")) if listed else None
    if allowing is None:
        return _judge_by_join(parts, places, keys, named)
    fitting = F.get(F.filter(keys, listed.contains), F.lit(0))
    return parts.withColumn("rule", fitting).select(
        "page_id", "host", "path", "rule",
        F.when(F.col("rule").isNull() | allowing.contains(F.col("rule")), ALLOW).otherwise(BLOCK).alias("verdict"))


def _judge_by_join(parts: DataFrame, places: DataFrame, keys: Column, named: DataFrame) -> DataFrame:
    """The same answer for a list of any length: each distinct host and path looks its keys up."""
    found = places.select("host", "path", F.posexplode(keys).alias("turn", "key")).join(named, "key") \
        .groupBy("host", "path").agg(F.min(F.struct("turn", "key", "allows")).alias("first"))
    return parts.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("first.key").alias("rule"),
        F.when(F.coalesce("first.allows", F.lit(True)), ALLOW).otherwise(BLOCK).alias("verdict"))
