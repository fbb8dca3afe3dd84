"""Search that scores only what can reach the top: BM25 over texts, cosine over sparse vectors.

An index lists, for every term, what it adds to each document's score (its part).  The best documents of each term
are kept as champions; the others are filed by the size of their part.  A query first scores its terms'
champions.  The score of the k-th of them is a bar that every further hit has to clear, so
of the other documents only those in files are read whose largest part, with all that commoner
terms can add, reaches the bar.  A term that stands in every document then costs a query its champions, not the collection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .relational import top_k

_FILES = 16  # files per unit of score
_LEADING = 2  # heaviest terms of a query whose champions set the bar
_SLACK = 1e-5  # above what rounding and the order of additions can change


@dataclass
class PartIndex:
    """``parts``: doc, term, part, file; ``champions``: doc, term; ``files``: term, file, largest;
    ``terms``: term, largest, holders.  With ``unit``, the squares of a document's parts add up to 1."""
    parts: DataFrame
    champions: DataFrame
    files: DataFrame
    terms: DataFrame
    top: int
    decimals: int
    unit: bool


def index_parts(parts: DataFrame, top: int, decimals: int = 9, unit: bool = False) -> PartIndex:
    """Index positive parts (``doc``, ``term``, ``part``) for searches of up to ``top`` hits.

    Scores that agree in ``decimals`` places tie; the last digits of a sum depend on the order of its terms.
    """
    filed = checkpoint(parts.select("doc", "term", "part", F.floor(F.col("part") * _FILES).alias("file")))
    champions = top_k(filed, "term", [F.round("part", decimals).desc(), F.col("doc")], top, "place").select("doc", "term")
    return PartIndex(filed, champions, filed.groupBy("term", "file").agg(F.max("part").alias("largest")),
                     filed.groupBy("term").agg(F.max("part").alias("largest"), F.count(F.lit(1)).alias("holders")), top, decimals, unit)


def build_index(docs: DataFrame, top: int, decimals: int = 9, k1: float = 1.2, b: float = 0.75) -> PartIndex:
    """Index documents (``doc``, ``tokens``) by BM25; null tokens are none, repeats count."""
    sized = docs.select("doc", F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens")).withColumn("length", F.size("tokens"))
    size, mean = sized.agg(F.count(F.lit(1)), F.avg("length")).first()
    counts = (sized.select("doc", "length", F.explode("tokens").alias("term")).groupBy("doc", "length", "term")
              .agg(F.count(F.lit(1)).alias("tf")))
    found_in = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1.0 + (float(size) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = k1 * (1.0 - b + b * F.col("length") / F.lit(mean or 1.0))
    part = rarity * F.col("tf") * (k1 + 1.0) / (F.col("tf") + norm)
    return index_parts(counts.join(found_in, "term").select("doc", "term", part.alias("part")), top, decimals)


def _scores(pairs: DataFrame, terms: DataFrame, index: PartIndex) -> DataFrame:
    """Whole scores of (query, doc) pairs; unit vectors may be long on both sides, so the shorter looks its terms up in the other."""
    asked, held, score = terms.select("query", "term", "weight"), index.parts.select("doc", "term", "part"), F.sum(F.col("weight") * F.col("part"))
    if not index.unit:
        return pairs.join(asked, "query").join(held, ["doc", "term"]).groupBy("query", "doc").agg(score.alias("score"))
    sized = (pairs.join(asked.groupBy("query").agg(F.count(F.lit(1)).alias("asked")), "query")
             .join(held.groupBy("doc").agg(F.count(F.lit(1)).alias("held")), "doc"))
    from_query = sized.where("asked <= held").select("query", "doc").join(asked, "query").join(held, ["doc", "term"])
    from_doc = sized.where("asked > held").select("query", "doc").join(held, "doc").join(asked, ["query", "term"])
    return from_query.unionByName(from_doc).groupBy("query", "doc").agg(score.alias("score"))


def search_weighted(queries: DataFrame, index: PartIndex) -> DataFrame:
    """The best ``index.top`` documents of each query: ``query``, ``hit_rank``, ``doc``, ``score``.

    ``queries`` has a row for each ``query`` and ``term`` with a positive ``weight``.  Ties go to the smaller document.
    Documents without any of the terms are no hits.
    """
    def ranked(scores: DataFrame) -> DataFrame:
        return top_k(scores, "query", [F.round("score", index.decimals).desc(), F.col("doc")], index.top, "hit_rank")

    # A document is looked up under the rarest of the query's terms that it holds; the commoner ones can add ``below``.
    commoner = Window.partitionBy("query").orderBy(F.desc("holders"), "term").rowsBetween(Window.unboundedPreceding, -1)
    room = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(commoner)) if index.unit else F.sum(F.col("weight") * F.col("largest")).over(commoner)
    heaviest = Window.partitionBy("query").orderBy(F.desc(F.col("weight") * F.col("largest")), "term")
    terms = queries.join(index.terms, "term").select("query", "term", "weight", "largest", F.coalesce(room, F.lit(0.0)).alias("below"),
                                                     F.row_number().over(heaviest).alias("place")).persist()
    leading = terms.where((F.col("place") <= _LEADING) | (F.col("below") == 0))
    first = _scores(leading.join(index.champions, "term").select("query", "doc").distinct(), terms, index).persist()
    bars = ranked(first).where(F.col("hit_rank") == index.top).select("query", (F.col("score") - _SLACK).alias("bar"))
    reached = (F.col("weight") * F.col("largest") + F.col("below") >= F.coalesce("bar", F.lit(0.0))) & (F.col("below") > 0)
    opened = terms.drop("largest").join(bars, "query", "left").join(index.files, "term").where(reached).select("query", "term", "file")
    more = opened.join(index.parts.select("doc", "term", "file"), ["term", "file"]).select("query", "doc").distinct()
    return ranked(first.unionByName(_scores(more.join(first, ["query", "doc"], "left_anti"), terms, index)))


def search(queries: DataFrame, index: PartIndex) -> DataFrame:
    """``search_weighted`` for queries with an array of distinct ``terms`` that count alike."""
    return search_weighted(queries.select("query", F.explode("terms").alias("term"), F.lit(1.0).alias("weight")), index)


def search_fields(queries: DataFrame, indexes: dict[str, PartIndex]) -> DataFrame:
    """Each query's best documents by their best field: ``query``, ``hit_rank``, ``doc``, ``best_field``, ``best_score``.

    A document among the best overall is among the best of its best field, so the fields' own hits are enough.  On
    ties the field named first counts.
    """
    hits = None
    for place, (field, index) in enumerate(indexes.items()):
        found = search(queries, index).select("query", "doc", F.round("score", index.decimals).alias("score"), F.lit(-place).alias("order"), F.lit(field).alias("field"))
        hits = found if hits is None else hits.unionByName(found)
    best = hits.groupBy("query", "doc").agg(F.max(F.struct("score", "order", "field")).alias("best")).select(
        "query", "doc", F.col("best.field").alias("best_field"), F.col("best.score").alias("best_score"))
    top = min(index.top for index in indexes.values())
    return top_k(best, "query", [F.col("best_score").desc(), F.col("doc")], top, "hit_rank")
