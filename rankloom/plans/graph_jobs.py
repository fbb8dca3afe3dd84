"""Graph jobs: the title co-view graph built from consecutive ratings, degrees and PageRank."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint, read_table, run_dir

# PageRank settings: reset probability and convergence tolerance.
RESET_PROBABILITY = 0.15
TOLERANCE = 0.001


def coview_edges(ratings: DataFrame) -> DataFrame:
    """Edges a -> b between consecutive ratings of a user (by rated_at, then item_id), a != b.

    ``lag`` over a per-user window is a sort per user; repeated edges are kept.
    """
    w = Window.partitionBy("user_id").orderBy("rated_at", "item_id")
    e = ratings.select("user_id", F.lag("item_id").over(w).alias("src"), F.col("item_id").alias("dst"))
    return e.where(F.col("src").isNotNull() & (F.col("src") != F.col("dst"))).select("src", "dst")


def property_graph(edges: DataFrame, catalog: DataFrame, default_name: str = "unknown") -> DataFrame:
    """Vertices of all edge endpoints with catalog names; missing titles get a default name."""
    ids = edges.select(F.col("src").alias("objid")).union(edges.select(F.col("dst").alias("objid"))).distinct()
    names = catalog.select("objid", F.trim("objname").alias("name"))
    return ids.join(names, "objid", "left").select("objid", F.coalesce("name", F.lit(default_name)).alias("name"))


def filter_graph(vertices: DataFrame, edges: DataFrame, vertex_rule: Column | None = None,
                 edge_rule: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The part of a graph that two rules keep: vertices (``objid``) and the edges (``src``, ``dst``) between them.

    An edge needs both of its ends, so those that lead to a dropped or unknown vertex go too.
    """
    kept = vertices if vertex_rule is None else vertices.where(vertex_rule)
    ids = kept.select("objid").distinct()
    inner = edges if edge_rule is None else edges.where(edge_rule)
    for end in ("src", "dst"):
        inner = inner.join(ids.withColumnRenamed("objid", end), end, "left_semi")
    return kept, inner.select(edges.columns)


def coview_backward_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps from a title of the catalog back to one with a smaller id, and how often they were made."""
    edges = coview_edges(read_table(spark, data_dir, "ratings"))
    titles = property_graph(edges, read_table(spark, data_dir, "catalog"))
    _, steps = filter_graph(titles, edges, F.col("name") != "unknown", F.col("src") > F.col("dst"))
    return steps.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_views"))


COVIEW_BACKWARD_STEPS_SQL = """
WITH steps AS (SELECT lag(item_id) OVER (PARTITION BY user_id ORDER BY rated_at, item_id) AS src, item_id AS dst FROM ratings),
named AS (SELECT objid FROM catalog WHERE objname IS NOT NULL AND trim(objname) <> 'unknown')
SELECT src, dst, count(*) AS n_views FROM steps
WHERE src > dst AND src IN (SELECT objid FROM named) AND dst IN (SELECT objid FROM named) GROUP BY ALL
"""


def coview_graph_degrees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """In- and out-degrees of the co-view graph, down-edges, and the most co-viewed title."""
    edges = coview_edges(read_table(spark, data_dir, "ratings"))
    target = out_dir or run_dir(spark, "coview_graph")
    edges.write.mode("overwrite").parquet(f"{target}/edges")
    edges = spark.read.parquet(f"{target}/edges")
    verts = property_graph(edges, read_table(spark, data_dir, "catalog"))
    verts.write.mode("overwrite").parquet(f"{target}/vertices")
    outd = edges.groupBy(F.col("src").alias("objid")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum(F.when(F.col("src") > F.col("dst"), 1).otherwise(0)).alias("down"))
    ind = edges.groupBy(F.col("dst").alias("objid")).agg(F.count(F.lit(1)).alias("in_degree"))
    deg = spark.read.parquet(f"{target}/vertices").join(ind, "objid", "left").join(outd, "objid", "left").select(
        "objid", "name", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"), F.coalesce("down", F.lit(0)).cast("long").alias("down_edges"))
    top = deg.agg(F.max(F.struct("in_degree", (-F.col("objid")).alias("neg")))).first()[0]
    top_id = -top["neg"] if top else None
    return deg.withColumn("is_top", F.col("objid") == F.lit(top_id))


def pagerank(edges: DataFrame, reset: float = RESET_PROBABILITY, tol: float = TOLERANCE,
             checkpoint_every: int = 5) -> DataFrame:
    """PageRank (un-normalised, every vertex starts at 1.0) iterated until no rank moves by more than ``tol``.

    rank(v) = reset + (1 - reset) * sum over u -> v of rank(u) / outdeg(u); vertices
    without out-edges pass nothing on.  Each round is a join and an aggregate
    on the edge table; ranks are checkpointed every few rounds to cut lineage.
    """
    e = edges.select("src", "dst").distinct()
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    links = checkpoint(e.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")))
    verts = checkpoint(e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id"))).distinct())
    ranks = verts.select("id", F.lit(1.0).alias("rank"))
    for i in count():
        contrib = links.join(ranks.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("rank") * F.col("w")).alias("c"))
        new = verts.join(contrib, "id", "left").select(
            "id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("c", F.lit(0.0))).alias("rank"))
        new = checkpoint(new) if (i + 1) % checkpoint_every == 0 else new.cache()
        delta = new.join(ranks.withColumnRenamed("rank", "old"), "id").agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks.unpersist()
        ranks = new
        if delta is None or delta <= tol:
            break
    return ranks


def coview_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of titles over the distinct co-view edges, to tolerance 0.001."""
    edges = coview_edges(read_table(spark, data_dir, "ratings"))
    return pagerank(edges).select(F.col("id").alias("objid"), "rank")


# ------------------------------------------------------------------ result SQL (DuckDB), compared with the jobs by the tests

COVIEW_EDGES_SQL = """
WITH e AS (SELECT lag(item_id) OVER (PARTITION BY user_id ORDER BY rated_at, item_id) AS src, item_id AS dst FROM ratings),
edges AS (SELECT src, dst FROM e WHERE src IS NOT NULL AND src <> dst)
"""

COVIEW_GRAPH_DEGREES_SQL = COVIEW_EDGES_SQL + """,
v AS (SELECT src AS objid FROM edges UNION SELECT dst FROM edges),
d AS (SELECT v.objid, coalesce(trim(c.objname), 'unknown') AS name,
             (SELECT count(*) FROM edges WHERE dst = v.objid) AS in_degree,
             (SELECT count(*) FROM edges WHERE src = v.objid) AS out_degree,
             (SELECT count(*) FROM edges WHERE src = v.objid AND src > dst) AS down_edges
      FROM v LEFT JOIN catalog c ON c.objid = v.objid)
SELECT *, objid = (SELECT objid FROM d ORDER BY in_degree DESC, objid LIMIT 1) AS is_top FROM d
"""
