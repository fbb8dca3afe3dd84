"""Column functions for editorial tags and weighted tag lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import HAN_RANGE

# Phrases deleted from tags: a decade ("1990年代") and an award ("第3届...奖").
DECADE_PATTERN = "[0-9]{4}年代"
AWARD_PATTERN = "第[0-9]+届.*?奖"
# Separators of compound tags: ASCII and full-width comma and semicolon.
TAG_SEPARATORS = "[,，;；]"
# Genre suffixes dropped after two Han characters.
GENRE_SUFFIXES = "片剧"
# Weighted tags removed by the curation job (block list by suffix).
BLOCKED_SUFFIX = "年代"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, "^\\s+|\\s+$", "")


def strip_genre_suffix(tag) -> Column:
    """A tag of exactly two Han characters plus 片 or 剧 loses the suffix."""
    return F.regexp_replace(_col(tag), f"^([{HAN_RANGE}]{{2}})[{GENRE_SUFFIXES}]$", "$1")


def clean_tags(tags) -> Column:
    """Delete decade and award phrases, split compound tags, trim, drop blanks,
    then strip genre suffixes.  Null lists give an empty list."""
    def parts(tag):
        stripped = F.regexp_replace(F.regexp_replace(tag, DECADE_PATTERN, ""), AWARD_PATTERN, "")
        return F.filter(F.transform(F.split(stripped, TAG_SEPARATORS), _trim_ws),
                        lambda p: p != "")

    flat = F.flatten(F.transform(F.coalesce(_col(tags), F.array().cast("array<string>")), parts))
    return F.transform(flat, strip_genre_suffix)


def parse_update_tags(text) -> Column:
    """'#'-separated editor tags: split on '#', trim, drop empty parts, keep order and repeats."""
    return F.filter(F.transform(F.split(_col(text), "#"), _trim_ws), lambda p: p != "")


def tags_update_body(tags) -> Column:
    """JSON update body ``{"doc":{"taga":[...]}}`` for the search index."""
    return F.to_json(F.struct(F.struct(_col(tags).alias("taga")).alias("doc")))


def multiset_intersection(left, right) -> Column:
    """Elements of ``left`` in order, each kept while an unused equal element of ``right`` remains."""
    lcol, rcol = _col(left), _col(right)
    indexed = F.transform(lcol, lambda x, i: F.struct(x.alias("v"), i.alias("i")))
    kept = F.filter(
        indexed,
        lambda s: F.size(F.filter(F.slice(lcol, 1, s["i"] + 1), lambda y: y == s["v"]))
        <= F.size(F.filter(rcol, lambda y: y == s["v"])),
    )
    return F.transform(kept, lambda s: s["v"])


def summed_weights(tag_score) -> Column:
    """array<struct<name, value>> with repeated names summed, as array<struct<name, weight>>."""
    ts = _col(tag_score)
    names = F.array_distinct(F.transform(ts, lambda x: x["name"]))
    return F.transform(
        names,
        lambda n: F.struct(
            n.alias("name"),
            F.aggregate(F.filter(ts, lambda x: x["name"] == n), F.lit(0.0),
                        lambda acc, x: acc + F.coalesce(x["value"], F.lit(0.0))).alias("weight"),
        ),
    )
