"""Search over a catalog table: a table of queries joined to the catalog.

Instead of one request per query to a search server, every operator here takes
a DataFrame of queries (or search keys) and joins it to the catalog, so a whole
query log is answered by one distributed plan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_utc, utc_year, year_weight
from ..functions.text import normalize_key
from .relational import top_k

# Providers whose titles get a +2 boost on result pages.
BOOSTED_PROVIDERS = ["prov_00", "prov_01"]


def search_keys(samples: DataFrame, col: str = "srcsearchkey") -> DataFrame:
    """Distinct normalised search keys (trimmed, upper-cased), empty keys dropped."""
    k = normalize_key(F.col(col))
    return samples.select(k.alias("key")).where(F.col("key").isNotNull() & (F.col("key") != "")).distinct()


def _substrings(text: Column, prefixes_only: bool) -> Column:
    n = F.length(text)
    if prefixes_only:
        return F.transform(F.sequence(F.lit(1), n), lambda ln: F.substring(text, 1, ln))
    return F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), n),
        lambda s: F.transform(F.sequence(F.lit(1), n - s + 1), lambda ln: F.substring(text, s, ln)))))


def match_titles(keys: DataFrame, titles: DataFrame, field: str = "initials",
                 prefixes_only: bool = False) -> DataFrame:
    """Join keys to titles whose ``field`` contains (or starts with) the key.

    Each title contributes its distinct substrings (or prefixes) as join keys,
    turning a containment test into an equi-join that Spark can hash-partition;
    the catalog is a bounded dimension, so the expansion is bounded per title.
    """
    t = titles.where(F.length(F.col(field)) > 0)
    grams = t.select("*", F.explode(_substrings(F.col(field), prefixes_only)).alias("key"))
    return keys.join(grams, "key")


def match_features(matches: DataFrame, field: str = "initials") -> DataFrame:
    """First match offset (0-based), key/field length ratio and prefix flag."""
    off = (F.instr(F.col(field), F.col("key")) - 1).cast("int")
    return matches.select(
        "key", "objid", off.alias("startoffset"),
        (F.length("key").cast("double") / F.length(F.col(field))).alias("ratio"),
        (off == 0).alias("is_prefix"),
    )


def highlight(matches: DataFrame, field: str = "initials", open_tag: str = "<em>",
              close_tag: str = "</em>") -> DataFrame:
    """Mark the first occurrence of the key with <start>/<end>, then rewrite markers to display tags."""
    pos = F.instr(F.col(field), F.col("key"))
    marked = F.concat(
        F.substring(F.col(field), 1, pos - 1), F.lit("<start>"), F.col("key"), F.lit("<end>"),
        F.expr(f"substr({field}, instr({field}, key) + length(key))"),
    )
    return matches.select("key", "objid", marked.alias("marked")).withColumn(
        "display", F.replace(F.replace(F.col("marked"), F.lit("<start>"), F.lit(open_tag)),
                             F.lit("<end>"), F.lit(close_tag)))


def blend_score(df: DataFrame, max_hot: float) -> Column:
    """0.6 * recency + 0.4 * popularity, plus 2 for boosted providers.

    recency is the year weight of ``pubdate`` (0 when missing or invalid) and
    popularity = ln(1 + hot) / ln(1 + max_hot).
    """
    ts = parse_utc(F.col("pubdate"))
    recency = F.coalesce(year_weight(utc_year(ts)), F.lit(0.0))
    denom = math.log1p(max_hot) if max_hot and max_hot > 0 else None
    popularity = F.log1p(F.col("obj_hot_score")) / F.lit(denom) if denom else F.lit(0.0)
    boost = F.when(F.col("provider").isin(BOOSTED_PROVIDERS), F.lit(2.0)).otherwise(F.lit(0.0))
    return F.lit(0.6) * recency + F.lit(0.4) * popularity + boost


def result_pages(keys: DataFrame, catalog: DataFrame, offset: int = 0, size: int = 10) -> DataFrame:
    """Sorted, paged hits per key: playable titles whose initials start with the key."""
    max_hot = catalog.agg(F.max("obj_hot_score")).first()[0] or 0.0
    playable = catalog.where((F.col("available") == 1) & (F.col("deleted") == 0) & (F.col("is_trailer") == 0))
    scored = playable.select("objid", "objname", "initials", blend_score(playable, max_hot).alias("score"),)
    hits = match_titles(keys, scored, prefixes_only=True)
    paged = top_k(hits, "key", [F.col("score").desc(), F.col("objid")], offset + size, "page_rank")
    return paged.where(F.col("page_rank") > offset).select(
        "key", (F.col("page_rank") - offset).cast("int").alias("page_rank"), "objid",
        F.trim(F.col("objname")).alias("objname"), "score")


def rank_by_tag(catalog: DataFrame, k: int = 10) -> DataFrame:
    """Titles carrying each weighted tag, best ``k`` by the tag's weight (then popularity, then id)."""
    tags = catalog.select("objid", "obj_hot_score", F.explode("tag_score").alias("t"))
    per_title = tags.groupBy(F.col("t.name").alias("tag"), "objid", "obj_hot_score").agg(
        F.max("t.value").alias("weight"))
    ranked = top_k(per_title, "tag", [F.col("weight").desc_nulls_last(), F.col("obj_hot_score").desc_nulls_last(),
                                      F.col("objid")], k, "tag_rank")
    return ranked.select("tag", "tag_rank", "objid", "weight")


def facets(hits: DataFrame, field: str, names: DataFrame | None, n: int = 100) -> DataFrame:
    """Top ``n`` values of ``field`` by hit count, ties by the smaller value."""
    counts = hits.groupBy(field).agg(F.count(F.lit(1)).alias("hits"))
    if names is not None:
        counts = counts.join(names, field, "left")
    ranked = counts.orderBy(F.col("hits").desc(), F.col(field).asc_nulls_last()).limit(n)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("hits").desc(), F.col(field).asc_nulls_last())
    return ranked.withColumn("facet_rank", F.row_number().over(w).cast("int"))


def rescore(hits: DataFrame, model_score: Column, window: int = 1000) -> DataFrame:
    """Re-rank the first ``window`` hits of each response by text score + model score.

    Hits past the window keep their order after it (new_score null).
    """
    from pyspark.sql import Window
    in_win = F.col("pos") < window
    scored = hits.withColumn("new_score", F.when(in_win, F.col("objname_bm25") + model_score))
    w = Window.partitionBy("log_id", F.col("pos") < window).orderBy(F.col("new_score").desc(), "pos")
    ranked = scored.withColumn("_r", F.row_number().over(w) - 1)
    return ranked.select("log_id", "pos", "objid", "new_score",
                         F.when(in_win, F.col("_r")).otherwise(F.col("pos")).cast("int").alias("new_pos"))
