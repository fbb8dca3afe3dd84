"""URL rules judged by Bloom filter cascades.

A cascade answers "is this key listed?" without a join and, for the keys it was built
over, without error.  Its first level is a Bloom filter of the listed keys; the next holds the
other keys that the first lets through by mistake; the next the listed keys that this one
catches by mistake, and so on until a level makes no mistake.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint
from .common import ascii_lower


@dataclass
class BloomLevel:
    """Bits of one Bloom filter, and the number of bits set for each key."""

    words: np.ndarray
    size: int
    hashes: int
    number: int

    def positions(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Bit positions of keys, given two 64-bit hashes of each: one row per key."""
        steps = np.arange(self.hashes, dtype=np.uint64) + np.uint64(64 * self.number + 1)
        mixed = one.view(np.uint64)[:, None] + steps * (two.view(np.uint64)[:, None] | np.uint64(1))
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed ^ (mixed >> np.uint64(29))) % np.uint64(self.size)

    def holds(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        at = self.positions(one, two)
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=1)


def in_cascade(levels: list[BloomLevel], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the number of levels that hold it, one after the other, is odd."""
    passed, held = np.zeros(len(one), dtype=np.int64), np.arange(len(one))
    for level in levels:
        held = held[level.holds(one[held], two[held])]
        passed[held] += 1
    return passed % 2 == 1


def _holds(level: BloomLevel) -> Column:
    @F.pandas_udf("boolean")
    def holds(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series(level.holds(one.to_numpy(), two.to_numpy()))

    return holds("one", "two")


def _level(keys: DataFrame, n: int, others: int, number: int) -> BloomLevel:
    """A filter of ``n`` keys that few of ``others`` pass by mistake; bits are set on the executors."""
    rate = min(0.5, n / max(others, 1) / math.sqrt(2)) if number == 0 else 0.5
    hashes = max(1, round(-math.log2(rate)))
    level = BloomLevel(np.zeros(0, np.uint64), max(64, math.ceil(n * hashes / math.log(2))), hashes, number)

    @F.pandas_udf("array<long>")
    def positions(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series(list(level.positions(one.to_numpy(), two.to_numpy()).astype(np.int64)))

    at = F.col("at")
    bits = (keys.select(F.explode(positions("one", "two")).alias("at"))
            .groupBy(F.shiftright(at, 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toPandas())
    level.words = np.zeros(level.size // 64 + 1, np.uint64)
    level.words[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return level


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """A cascade that is exact for every key of ``universe``.

    Both tables have one column, ``key``.  All levels together take about
    1.5 * log2(universe / listed) + 5 bits for each listed key that occurs in the
    universe, so what is sent to the executors is bounded by the list, not by the corpus.
    """
    hashed = universe.distinct().join(listed.select("key", F.lit(True).alias("listed")).distinct(), "key", "left")
    hashed = checkpoint(hashed.select(F.xxhash64("key").alias("one"), F.xxhash64(F.lit(1), "key").alias("two"),
                                      F.coalesce("listed", F.lit(False)).alias("listed")))
    inside, outside = hashed.where("listed"), hashed.where("not listed")
    n, others, levels = inside.count(), outside.count(), []
    while n:
        level = _level(inside, n, others, len(levels))
        levels.append(level)
        inside, outside = outside.where(_holds(level)), inside
        n, others = inside.count(), n
    return levels


def url_host(url: Column) -> Column:
    """Lower-cased host after the first ``://``; empty where there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path without query and fragment; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every page.

    ``rules`` has ``rule``, a host and the start of a path such as ``example.com/en/``,
    and ``verdict``.  A rule fits its host and all subdomains, for paths that begin with
    its path.  The longest rule wins, of equally long ones that with the longer host.
    Pages that no rule fits get a null rule and the ``default`` verdict.

    The keys that a url could be listed under (its host's endings with its path's
    beginnings, in the lengths that rules have) make up the universe; each verdict has a cascade
    over it.  Null and malformed urls have empty host and path and fit no rule.
    Columns named host, path, rule or verdict are replaced; repeated rows stay.
    """
    host, path = F.substring_index("rule", "/", 1), F.expr("substr(rule, instr(rule, '/'))")
    shapes = rules.select(F.size(F.split(host, r"\.")).alias("labels"), F.length(path).alias("chars")).distinct().collect()

    def key(labels: int, chars: int) -> Column:
        end = F.substring_index("host", ".", -labels)
        fits = (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= chars)
        return F.when(fits, F.struct((-F.length(end) - chars).alias("order"), F.lit(chars).alias("chars"),
                                     F.concat(end, F.substring("path", 1, chars)).alias("key")))

    keys = F.array_sort(F.array_compact(F.array(*[key(s["labels"], s["chars"]) for s in shapes])))
    judged = (pages.withColumn("host", url_host(F.col(url_col))).withColumn("path", url_path(F.col(url_col)))
              .withColumn("_keys", F.transform(keys, lambda k: k["key"]) if shapes else F.array().cast("array<string>")))
    universe = checkpoint(judged.select(F.explode("_keys").alias("key")).distinct())
    found = []
    for verdict in [row[0] for row in rules.select("verdict").distinct().orderBy("verdict").collect()]:
        cascade = build_cascade(rules.where(F.col("verdict") == verdict).select(F.col("rule").alias("key")), universe)
        found.append(F.struct(_first_listed(pages, cascade).alias("at"), F.lit(verdict).alias("verdict")))
    best = F.array_min(F.filter(F.array(*found), lambda f: f["at"].isNotNull())) if found else F.lit(None)
    if not found:
        return judged.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default)).drop("_keys")
    return (judged.withColumn("_best", best)
            .withColumn("rule", F.get("_keys", F.col("_best.at")))
            .withColumn("verdict", F.coalesce("_best.verdict", F.lit(default))).drop("_keys", "_best"))


def _first_listed(pages: DataFrame, cascade: list[BloomLevel]) -> Column:
    """Place of the first listed key in ``_keys``, or null."""
    shared = pages.sparkSession.sparkContext.broadcast(cascade)

    @F.pandas_udf("int")
    def first(ones: pd.Series, twos: pd.Series) -> pd.Series:
        lengths = ones.map(len).to_numpy()
        row = np.repeat(np.arange(len(ones)), lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        flat = [np.concatenate([np.empty(0, np.int64), *column]).astype(np.int64) for column in (ones, twos)]
        listed = in_cascade(shared.value, *flat)
        out = pd.Series(place[listed], index=row[listed]).groupby(level=0).min()
        return out.reindex(range(len(ones))).astype("Int32")

    return first(F.transform("_keys", lambda k: F.xxhash64(k)), F.transform("_keys", lambda k: F.xxhash64(F.lit(1), k)))
