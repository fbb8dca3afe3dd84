"""Learning-to-rank text lines: ``LABEL qid:Q [rank:R] i:v ... [# comment]``.

Reading keeps one typed row per usable line and routes lines whose label or
query id does not parse to a rejects table; writing produces the same format
(optionally without rank) from feature columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import file_block, file_order_index
from ..session import read_table, stored

_HEAD = r"^\S+ +\S+( +rank:\S*)? +"
_PLAIN_LINE = _HEAD + r"[1-9]\d{0,2}:-?\d{1,15}(\.\d{1,15})?( +[1-9]\d{0,2}:-?\d{1,15}(\.\d{1,15})?)*$"


def _cut(text: Column) -> tuple[Column, Column]:
    """The first word of a text without leading spaces, and the rest; much cheaper than a split by a pattern."""
    word = F.substring_index(text, " ", 1)
    return word, F.ltrim(F.substr(text, F.length(word) + 1))


def line_heads(lines: DataFrame) -> DataFrame:
    """Usable lines with their ``label``, ``qid``, text before a comment (``body``) and comment (``doc_ref``).

    Blank lines and lines starting with '#' are skipped; a later ' #' starts a comment.  Label and qid are null where
    they do not parse.  Other columns stay.
    """
    text = F.trim("line")
    comment = F.instr(text, " #")
    body = F.trim(F.when(comment > 0, F.substring_index(text, " #", 1)).otherwise(text))
    doc_ref = F.when(comment > 0, F.trim(F.substr(text, comment + 2)))
    heads = lines.where((text != "") & ~text.startswith("#")).select("*", body.alias("body"), doc_ref.alias("doc_ref"))
    label, rest = _cut(F.col("body"))
    query, _ = _cut(rest)
    return heads.select("*", label.try_cast("int").alias("label"),
                        F.when(query.startswith("qid:"), F.substr(query, F.lit(5)).try_cast("bigint")).alias("qid"))


def plain_features(body: str) -> Column:
    """Dense features of lines with nothing but plain decimal pairs of up to 999 features, a batch at once; null for others."""
    @F.arrow_udf("array<double>")
    def parsed(lines: pa.Array) -> pa.Array:
        plain = pc.fill_null(pc.match_substring_regex(lines, _PLAIN_LINE), False)
        pairs = pc.replace_substring_regex(lines.filter(plain), _HEAD, "")
        line = np.repeat(np.flatnonzero(plain), pc.count_substring(pairs, ":").to_numpy())
        words = pc.ascii_split_whitespace(pc.replace_substring(pairs, ":", " ")).flatten()
        numbers = words.cast(pa.float64()).to_numpy().reshape(-1, 2)
        index, widest = numbers[:, 0].astype(np.int64), np.zeros(len(lines), np.int64)
        np.maximum.at(widest, line, index)
        ends = np.r_[0, np.cumsum(widest)]
        values = np.zeros(ends[-1])
        values[(ends[line] + index - 1)[::-1]] = numbers[::-1, 1]  # of a repeated index, the first value is written last
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values), mask=pc.invert(plain))

    return parsed(body)


def parse_pairs(heads: DataFrame) -> DataFrame:
    """Lines with ``rank``, ``features`` and ``bad_pairs`` in place of their text.

    After label and qid come an optional ``rank:R`` and ``i:v`` pairs.  A pair that does not parse is skipped and counted
    in ``bad_pairs``; the first valid pair of a repeated index wins.  ``features`` is dense up to the line's
    largest index (absent = 0).  Only lines that aren't plain (see ``plain_features``) are taken apart pair by pair.
    """
    third, _ = _cut(_cut(_cut(F.col("body"))[1])[1])
    tokens = heads.select("*", plain_features("body").alias("_plain"), third.alias("_third"))
    tokens = tokens.withColumn("_t", F.when(F.col("_plain").isNull(), F.split("body", " +"))).drop("line", "body")
    ranked = F.coalesce(F.col("_third").startswith("rank:"), F.lit(False))
    rank = F.when(ranked, F.substr("_third", F.lit(6)).try_cast("int"))
    pairs = F.slice("_t", F.when(ranked, 4).otherwise(3), F.size("_t"))
    split = tokens.select("*", rank.alias("rank"), (ranked & rank.isNull()).cast("int").alias("_bad_rank"), F.transform(
        pairs, lambda x: F.when(F.instr(x, ":") > 0, F.struct(
            F.substring_index(x, ":", 1).try_cast("int").alias("i"), F.substr(x, F.instr(x, ":") + 1).try_cast("double").alias("v")))).alias("_p"))
    valid = split.withColumn("_ok", F.filter("_p", lambda x: (x["i"] >= 1) & x["v"].isNotNull()))
    valid = valid.withColumn("_index", F.col("_ok.i"))
    widest = F.coalesce(F.array_max("_index"), F.lit(0))
    features = F.when(widest > 0, F.transform(F.sequence(F.lit(1), F.greatest(widest, F.lit(1))), lambda k: F.coalesce(
        F.get("_ok", F.array_position("_index", k).cast("int") - 1)["v"], F.lit(0.0)))).otherwise(F.array().cast("array<double>"))
    bad = F.when(F.col("_plain").isNull(), F.size("_p") - F.size("_ok")).otherwise(0) + F.col("_bad_rank")
    return valid.select("*", F.coalesce("_plain", features).alias("features"), bad.cast("int").alias("bad_pairs")).drop(
        "_plain", "_third", "_t", "_p", "_ok", "_index", "_bad_rank")


def ranking_samples(spark: SparkSession, data_dir: str, width: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of ``ranking_lines`` and the lines whose label or qid does not parse.

    Rows have ``j``, their 0-based number in file line order (skipped and rejected lines take none), qid, rank, label,
    features, bad_pairs and doc_ref.  They have ``width`` features: 20, or as many as the largest index in the lines.

    Every line is parsed once, by all cores, and kept as a table in the shared folder; width and numbers come from that.
    """
    heads = line_heads(read_table(spark, data_dir, "ranking_lines").select("line", file_block().alias("_at")))
    parses = F.col("label").isNotNull() & F.col("qid").isNotNull()
    good = heads.where(parses).withColumn("_row", F.monotonically_increasing_id())
    parallelism = spark.sparkContext.defaultParallelism
    if good.rdd.getNumPartitions() < parallelism:
        good = good.repartition(parallelism)
    parsed = stored(parse_pairs(good), "ranking_samples")
    if width is None:
        width = max(20, parsed.agg(F.max(F.size("features"))).first()[0] or 0)
    padded = F.slice(F.concat("features", F.array_repeat(F.lit(0.0), width)), 1, width)
    rows = file_order_index(parsed.withColumn("features", padded), "_at", "_row", "j")
    return rows.select("j", "qid", "rank", "label", "features", "bad_pairs", "doc_ref"), heads.where(~parses).select("line")


def format_ranking_line(label, qid, features: list, rank=None) -> "F.Column":
    """``LABEL qid:Q [rank:R] 1:v1 2:v2 ...`` with every feature written, nulls as 0.

    Doubles are printed by Spark's shortest round-trip representation, so reading
    a line back gives the same doubles.
    """
    parts = [F.col(label).cast("string") if isinstance(label, str) else label.cast("string"),
             F.concat(F.lit("qid:"), (F.col(qid) if isinstance(qid, str) else qid).cast("string"))]
    if rank is not None:
        parts.append(F.concat(F.lit("rank:"), rank.cast("string")))
    for i, c in enumerate(features, start=1):
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.concat(F.lit(f"{i}:"), F.coalesce(col.cast("double").cast("string"), F.lit("0"))))
    return F.concat_ws(" ", *parts)
