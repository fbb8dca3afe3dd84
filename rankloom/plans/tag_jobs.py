"""Tag curation jobs: cleaning, editor updates, weighted-tag curation and tag statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import tags as T
from ..operators.relational import top_k
from ..session import read_table, run_dir


def tag_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tags without decade and award phrases, split, trimmed and without genre suffixes."""
    cat = read_table(spark, data_dir, "catalog")
    return cat.select("objid", T.clean_tags(F.col("taga")).alias("tags"))


def latest_updates(updates: DataFrame) -> DataFrame:
    """The winning update per objid: largest updated_at, then largest update_id (null tags ignored)."""
    live = updates.where(F.col("tags").isNotNull())
    best = live.groupBy("objid").agg(F.max(F.struct("updated_at", "update_id", "tags")).alias("w"))
    return best.select("objid", F.col("w.update_id").alias("update_id"),
                       F.col("w.updated_at").alias("tags_updated_at"),
                       T.parse_update_tags(F.col("w.tags")).alias("new_taga"))


def apply_tag_updates(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """New catalog snapshot: each title's tag list replaced by its latest update; other fields kept.

    Updates for unknown titles are ignored.  The snapshot carries update_id and
    tags_updated_at so the merge can be re-run on its own output.
    """
    win = latest_updates(updates)
    base = catalog.drop("update_id", "tags_updated_at")
    merged = base.join(win, "objid", "left")
    cols = [F.coalesce(F.col("new_taga"), F.col("taga")).alias("taga") if c == "taga" else F.col(c)
            for c in base.columns]
    return merged.select(*cols, "update_id", "tags_updated_at")


def tag_update_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the latest editor tag update of each title and write a new catalog snapshot."""
    snap = apply_tag_updates(read_table(spark, data_dir, "catalog"), read_table(spark, data_dir, "tag_updates"))
    target = out_dir or run_dir(spark, "tag_update_merge")
    snap.write.mode("overwrite").parquet(f"{target}/catalog")
    return spark.read.parquet(f"{target}/catalog").select("objid", "taga", "update_id", "tags_updated_at")


def tag_update_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON update body the search index expects, per tag update."""
    up = read_table(spark, data_dir, "tag_updates").where(F.col("tags").isNotNull())
    return up.select("update_id", "objid", T.tags_update_body(T.parse_update_tags(F.col("tags"))).alias("body"))


def tag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiset intersection of each update's tags with the title's current catalog tags."""
    up = read_table(spark, data_dir, "tag_updates")
    cat = read_table(spark, data_dir, "catalog").select("objid", "taga")
    j = up.join(cat, "objid", "left")
    new = F.coalesce(T.parse_update_tags(F.col("tags")), F.array().cast("array<string>"))
    cur = F.coalesce(F.col("taga"), F.array().cast("array<string>"))
    common = T.multiset_intersection(new, cur)
    return j.select("update_id", "objid", common.alias("common")).withColumn(
        "n_common", F.size("common").cast("int"))


def curate_weights(tag_score, blocked_suffix: str = T.BLOCKED_SUFFIX, demote_factor: float = 0.5):
    """Merge repeats, remove blocked tags, demote genre tags, keep the heavier half.

    Returns (kept entries sorted heaviest first, mid-range weight of the kept entries).
    """
    summed = T.summed_weights(tag_score)
    allowed = F.filter(summed, lambda x: ~x["name"].endswith(blocked_suffix))
    demoted = F.transform(allowed, lambda x: F.struct(
        x["name"].alias("name"),
        F.when(x["name"].rlike(f"[{T.GENRE_SUFFIXES}]$"), x["weight"] * demote_factor)
        .otherwise(x["weight"]).alias("weight")))
    ordered = F.array_sort(demoted, lambda a, b: F.when(a["weight"] > b["weight"], -1)
                           .when(a["weight"] < b["weight"], 1)
                           .when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1).otherwise(0))
    kept = F.slice(ordered, 1, F.greatest(F.ceil(F.size(ordered) / 2.0).cast("int"), F.lit(1)))
    kept = F.when(F.size(ordered) > 0, kept).otherwise(ordered)
    mid = F.when(F.size(kept) > 0, (F.get(kept, 0)["weight"] + F.element_at(kept, -1)["weight"]) / 2.0)
    return kept, mid


def tag_weight_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's curated weighted tags and their mid-range weight."""
    cat = read_table(spark, data_dir, "catalog").where(F.col("tag_score").isNotNull())
    kept, mid = curate_weights(F.col("tag_score"))
    return cat.select(
        "objid", F.map_from_entries(kept).alias("tags"), F.size(kept).cast("int").alias("n_kept"),
        mid.alias("mid_weight"))


def tag_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total weight and title count per weighted tag across the catalog."""
    cat = read_table(spark, data_dir, "catalog")
    ex = cat.select("objid", F.explode("tag_score").alias("t"))
    per_title = ex.groupBy(F.col("t.name").alias("tag"), "objid").agg(F.sum("t.value").alias("w"))
    return per_title.groupBy("tag").agg(F.sum("w").alias("total_weight"), F.count(F.lit(1)).alias("n_titles"))


def tag_profile_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Within each category, the k titles nearest each title over shared weighted tags.

    Profiles are joined on (category, tag name); the catalog is a bounded
    dimension, so the pairs per (category, tag) are bounded by it, and each
    pair is reduced to one distance before the top-k.
    """
    cat = read_table(spark, data_dir, "catalog").where(F.col("tag_score").isNotNull())
    prof = cat.select("objid", "category_id", F.explode(T.summed_weights(F.col("tag_score"))).alias("t")).select(
        "objid", "category_id", F.col("t.name").alias("name"), F.col("t.weight").alias("w"))
    a = prof.alias("a")
    b = prof.select(F.col("objid").alias("other_id"), "category_id", "name", F.col("w").alias("w2"))
    pairs = a.join(b, ["category_id", "name"]).where(F.col("objid") != F.col("other_id"))
    dist = pairs.groupBy("objid", "other_id").agg(F.sum(F.pow(F.col("w") - F.col("w2"), 2)).alias("distance"))
    ranked = top_k(dist, "objid", [F.col("distance"), F.col("other_id")], k, "nb_rank")
    return ranked.select("objid", "nb_rank", "other_id", "distance")


# ------------------------------------------------------------------ result SQL (DuckDB), compared with the jobs by the tests

TAG_UPDATE_BODIES_SQL = """
WITH u AS (SELECT update_id, objid,
                  list_filter(list_transform(string_split(tags, '#'), lambda x: trim(x)), lambda x: x <> '') AS t
           FROM tag_updates WHERE tags IS NOT NULL)
SELECT update_id, objid, '{"doc":{"taga":' || to_json(t)::VARCHAR || '}}' AS body FROM u
"""

TAG_UPDATE_MERGE_SQL = """
WITH u AS (
  SELECT objid, update_id, updated_at,
         list_filter(list_transform(string_split(tags, '#'), lambda x: trim(x)), lambda x: x <> '') AS t,
         row_number() OVER (PARTITION BY objid ORDER BY updated_at DESC, update_id DESC) AS rn
  FROM tag_updates WHERE tags IS NOT NULL)
SELECT c.objid, coalesce(u.t, c.taga) AS taga, u.update_id, u.updated_at AS tags_updated_at
FROM catalog c LEFT JOIN u ON u.objid = c.objid AND u.rn = 1
"""

TAG_OVERLAP_SQL = """
WITH u AS (
  SELECT update_id, objid,
         coalesce(list_filter(list_transform(string_split(tags, '#'), lambda x: trim(x)), lambda x: x <> ''), []) AS t
  FROM tag_updates),
j AS (SELECT u.update_id, u.objid, u.t, coalesce(c.taga, []) AS c FROM u LEFT JOIN catalog c ON c.objid = u.objid),
e AS (SELECT update_id, objid, c, unnest(t) AS v, unnest(range(len(t))) AS i, t FROM j),
k AS (SELECT update_id, objid, i, v FROM e
      WHERE len(list_filter(t[1:i + 1], lambda y: y = v)) <= len(list_filter(c, lambda y: y = v)))
SELECT j.update_id, j.objid, coalesce((SELECT list(v ORDER BY i) FROM k WHERE k.update_id = j.update_id), []) AS common,
       CAST(len(coalesce((SELECT list(v) FROM k WHERE k.update_id = j.update_id), [])) AS INT) AS n_common
FROM j
"""

TAG_WEIGHT_TOTALS_SQL = """
WITH t AS (SELECT objid, unnest(tag_score) AS ts FROM catalog)
SELECT ts.name AS tag, sum(ts.value) AS total_weight, count(DISTINCT objid) AS n_titles FROM t GROUP BY ts.name
"""

TAG_PROFILE_NEIGHBOURS_SQL = """
WITH t AS (SELECT objid, category_id, unnest(tag_score) AS ts FROM catalog WHERE tag_score IS NOT NULL),
p AS (SELECT objid, category_id, ts.name AS name, sum(coalesce(ts.value, 0)) AS w FROM t GROUP BY ALL),
d AS (SELECT a.objid, b.objid AS other_id, sum((a.w - b.w) * (a.w - b.w)) AS distance
      FROM p a JOIN p b ON a.category_id = b.category_id AND a.name = b.name AND a.objid <> b.objid GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY objid ORDER BY distance, other_id) AS nb_rank FROM d)
SELECT objid, CAST(nb_rank AS INT) AS nb_rank, other_id, distance FROM r WHERE nb_rank <= 5
"""

TAG_WEIGHT_CURATION_SQL = """
WITH t AS (SELECT objid, unnest(tag_score) AS ts FROM catalog WHERE tag_score IS NOT NULL),
s AS (SELECT objid, ts.name AS name, sum(coalesce(ts.value, 0)) AS w FROM t GROUP BY ALL),
f AS (SELECT objid, name, CASE WHEN regexp_matches(name, '[片剧]$') THEN w * 0.5 ELSE w END AS w
      FROM s WHERE NOT ends_with(name, '年代')),
n AS (SELECT objid, count(*) AS n FROM f GROUP BY objid),
r AS (SELECT f.*, n.n, row_number() OVER (PARTITION BY f.objid ORDER BY w DESC, name) AS rk FROM f JOIN n USING (objid)),
k AS (SELECT * FROM r WHERE rk <= ceil(n / 2.0)),
agg AS (SELECT objid, map_from_entries(list({'k': name, 'v': w})) AS tags, CAST(count(*) AS INT) AS n_kept,
               (max(w) + min(w)) / 2 AS mid_weight FROM k GROUP BY objid)
SELECT c.objid, coalesce(agg.tags, MAP {}) AS tags, coalesce(agg.n_kept, 0) AS n_kept, agg.mid_weight
FROM catalog c LEFT JOIN agg USING (objid) WHERE c.tag_score IS NOT NULL
"""
