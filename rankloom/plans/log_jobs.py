"""Jobs over search logs and saved filters: synonyms, click models, daily quality, logged features, tags as of the search, shelves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_utc, utc_year
from ..functions.grades import click_grade
from ..functions.tags import parse_update_tags
from ..functions.text import normalize_key
from ..operators.components import component_ids
from ..operators.ranking import FEATURES, reduce_click_samples
from ..operators.relational import top_k
from ..session import checkpoint, read_table, run_dir
from ..sources.edge_lists import read_edges, write_edges
from ..sources.impressions import RESPONSE_SCHEMA
from .search_jobs import IMPRESSION_HITS_SQL, impression_click_labels

_SALTS = 16  # tasks that share the hits of one title


def query_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users follow one search key with another within 30 minutes: synonym candidates."""
    key = F.upper(F.regexp_replace("srcsearchkey", r"^\s+|\s+$", ""))
    searches = (read_table(spark, data_dir, "query_events").dropDuplicates(["search_id"])
                .select("user_id", "event_ts", "search_id", key.alias("from_key")).where("from_key <> ''"))
    order = Window.partitionBy("user_id").orderBy("event_ts", "search_id")
    followed = (searches.withColumn("to_key", F.lead("from_key").over(order)).withColumn("to_ts", F.lead("event_ts").over(order))
                .where((F.col("to_key") != F.col("from_key")) & (F.col("to_ts") <= F.col("event_ts") + F.expr("INTERVAL 30 MINUTES"))))
    return followed.groupBy("from_key", "to_key").agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("user_id").alias("users"))


def synonym_groups(spark: SparkSession, data_dir: str, users: int = 2) -> DataFrame:
    """Search keys that at least ``users`` people swap for one another in either direction, directly or through other keys."""
    swaps = checkpoint(query_reformulations(spark, data_dir).where(F.col("users") >= users).select("from_key", "to_key"))
    back = swaps.select(F.col("to_key").alias("from_key"), F.col("from_key").alias("to_key"))
    links = swaps.join(back, ["from_key", "to_key"], "left_semi").where("from_key < to_key")
    path = run_dir(spark, "synonym_links")
    write_edges(links, path)
    groups = checkpoint(component_ids(read_edges(spark, path)).select(F.col("id").alias("key"), F.col("component").alias("group_key")))
    return groups.join(groups.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size")), "group_key").select(
        "key", "group_key", "group_size")


def fit_click_model(hits: DataFrame, rounds: int = 20) -> tuple[DataFrame, list[float]]:
    """How relevant each title is to each key, if people click only what they look at and find relevant.

    ``hits`` has key, objid, pos (from 0) and label (1 = clicked).  Expectation maximisation starts at 0.5.
    Hits that agree in key, title and position are counted once, at the start; after that a
    round moves only one pair of sums per position, of which there are as many as a result list is long.
    Returns (key, objid, impressions, clicks, relevance), and the chance that each position is looked at.
    """
    cells = hits.groupBy("key", "objid", "pos").agg(F.count(F.lit(1)).alias("shown"), F.sum("label").alias("clicked"))
    pairs = checkpoint(cells.groupBy("key", "objid").agg(
        F.sum("shown").alias("impressions"), F.sum("clicked").alias("clicks"),
        F.collect_list(F.struct("pos", "shown", "clicked")).alias("cells")).withColumn("relevance", F.lit(0.5)))
    looked = [0.5] * ((hits.agg(F.max("pos")).first()[0] or 0) + 1)
    for _ in range(rounds):
        at, rel = F.lit(looked), F.col("relevance")

        def expected(cell, own, other):
            missed = (cell["shown"] - cell["clicked"]) * F.try_divide(own * (1 - other), 1 - own * other)
            return cell["clicked"] + F.coalesce(missed, F.lit(0.0))  # where all are clicked, none is missed

        by_pos = (pairs.select(F.explode(F.transform("cells", lambda c: F.struct(
            c["pos"].alias("pos"), c["shown"].alias("shown"), expected(c, F.get(at, c["pos"]), rel).alias("seen")))).alias("c"))
            .groupBy("c.pos").agg((F.sum("c.seen") / F.sum("c.shown")).alias("looked")).collect())
        found = F.aggregate("cells", F.lit(0.0), lambda total, c: total + expected(c, rel, F.get(at, c["pos"])))
        pairs = checkpoint(pairs.withColumn("relevance", found / F.col("impressions")))
        for row in by_pos:
            looked[row["pos"]] = row["looked"]
    return pairs.drop("cells"), looked


def click_model_relevance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Relevance of titles to search keys, from clicks corrected for display position, as labels from 0 to 4.

    The chance that each position is looked at is written to the table ``positions``.
    """
    hits = impression_click_labels(spark, data_dir).where("objid is not null").select(
        normalize_key("srcsearchkey").alias("key"), "objid", "pos", "label")
    found, looked = fit_click_model(hits)
    target = out_dir or run_dir(spark, "click_model")
    spark.createDataFrame(list(enumerate(looked)), "pos int, looked_at double").write.parquet(f"{target}/positions")
    return found.withColumn("grade", F.least(F.floor(5 * F.col("relevance")), F.lit(4)).cast("int"))


def logged_value(log: Column, name: str) -> Column:
    """A feature's value in a logged list ``[{"name": ..., "value": ...}]``, wherever it stands; 0 where it is missing."""
    entries = F.from_json(log, "array<struct<name string, value double>>")
    return F.coalesce(F.get(F.filter(entries, lambda e: e["name"] == name), F.lit(0))["value"], F.lit(0.0))


def with_logged_features(samples: DataFrame, logs: DataFrame, names: tuple[str, ...] = ("startoffset", "ratio")) -> DataFrame:
    """Graded click samples with the text features that the search logged for their key and title.

    ``logs`` has one row (key, mediaid, log) for each key and title.
    """
    values = logs.select("key", "mediaid", *[logged_value(F.col("log"), n).alias(n) for n in names])
    rows = reduce_click_samples(samples).withColumn("key", normalize_key("srcsearchkey"))
    return rows.join(values, ["key", "mediaid"], "left").select(
        F.col("keyid").alias("qid"), F.col("mediaid").alias("doc_id"), "key", click_grade("clicks").alias("grade"), *FEATURES,
        *[F.coalesce(n, F.lit(0.0)).alias(n) for n in names])


def search_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches, unreadable logs, empty results, clicks and mean reciprocal rank of clicks per day."""
    logs = read_table(spark, data_dir, "impression_logs").dropDuplicates(["log_id"])
    readable = F.try_parse_json("response").isNotNull()
    shown = F.when(readable, F.coalesce(F.from_json("response", RESPONSE_SCHEMA)["result_ids"]["objid"], F.array().cast("array<long>")))
    place = F.coalesce(F.array_position("shown", F.col("clicked_objid")), F.lit(0))  # from 1; 0 without a click
    day = F.to_date(F.to_utc_timestamp("event_ts", F.current_timezone()))
    return (logs.withColumn("shown", shown).withColumn("place", place).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(F.col("shown").isNull()).alias("unreadable"),
        F.count_if(F.size("shown") == 0).alias("empty"), F.count_if(F.col("place") > 0).alias("clicked"),
        F.avg(F.when(F.size("shown") > 0, F.when(F.col("place") > 0, 1 / F.col("place")).otherwise(0.0))).alias("mrr"),
        F.count_if(F.col("received_at") > F.col("event_ts") + F.expr("INTERVAL 1 HOUR")).alias("late")))


def impression_tags_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The editor tags that each shown title had when it was shown, so that nothing comes from the future.

    Hits and updates of a title run through one ordered pass.  Hits are dealt to several
    such passes, each with all of the title's updates, so a title that is shown very often is shared out.
    """
    hits = impression_click_labels(spark, data_dir).select(
        "objid", F.col("event_ts").alias("at"), F.pmod(F.xxhash64("log_id", "pos"), F.lit(_SALTS)).cast("int").alias("salt"),
        F.struct("log_id", "pos", "label").alias("hit"))
    updates = read_table(spark, data_dir, "tag_updates").where("tags is not null").select(
        "objid", F.col("updated_at").alias("at"), F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"),
        F.struct("update_id", "updated_at", "tags").alias("update"))
    # An update comes before the hits of the same moment.
    order = Window.partitionBy("objid", "salt").orderBy("at", F.col("hit").isNotNull(), "update.update_id")
    return (hits.unionByName(updates, allowMissingColumns=True)
            .withColumn("latest", F.last("update", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .where("hit is not null")
            .select("hit.log_id", "hit.pos", "objid", "hit.label", "latest.update_id", parse_update_tags("latest.tags").alias("tags"),
                    F.floor((F.unix_micros("at") - F.unix_micros("latest.updated_at")) / 1_000_000).alias("age_seconds")))


def shelf_filters(catalog: DataFrame) -> DataFrame:
    """A saved filter for each category: its three most common tags are wanted, the fourth is barred."""
    tags = catalog.select("category_name", F.explode(F.array_distinct("taga")).alias("tag")).where("tag is not null")
    common = top_k(tags.groupBy("category_name", "tag").count(), "category_name", [F.col("count").desc(), F.col("tag")], 4)
    return common.groupBy("category_name").agg(F.collect_list(F.when(F.col("rank") <= 3, F.col("tag"))).alias("wanted"),
                                               F.max(F.when(F.col("rank") == 4, F.col("tag"))).alias("barred"))


def browse_shelves(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """The first titles of each category that pass its saved filter: rated ids, years, wanted tags and a barred tag."""
    catalog = read_table(spark, data_dir, "catalog")
    rated = read_table(spark, data_dir, "ratings").select(F.col("item_id").alias("objid")).distinct()
    titles = (catalog.where("deleted = 0 and available = 1").where(utc_year(parse_utc("pubdate")).between(1990, 2019))
              .join(rated, "objid", "left_semi").join(shelf_filters(catalog), "category_name")
              .where(F.arrays_overlap("taga", "wanted") & ~F.coalesce(F.array_contains("taga", F.col("barred")), F.lit(False))))
    order = [F.col("is_trailer"), F.col("obj_hot_score").desc(), F.col("objid")]
    return top_k(titles, "category_name", order, size, "shelf_rank").select("category_name", "shelf_rank", "objid", "objname")


# ------------------------------------------------------------------ result SQL (DuckDB), compared with the jobs by the tests

QUERY_REFORMULATIONS_SQL = """
WITH s AS (SELECT DISTINCT search_id, user_id, event_ts, upper(trim(srcsearchkey)) AS k FROM query_events WHERE trim(srcsearchkey) <> ''),
n AS (SELECT *, lead(k) OVER w AS k2, lead(event_ts) OVER w AS t2 FROM s WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, search_id))
SELECT k AS from_key, k2 AS to_key, count(*) AS pairs, count(DISTINCT user_id) AS users
FROM n WHERE k2 <> k AND t2 <= event_ts + INTERVAL 30 MINUTE GROUP BY ALL
"""

SEARCH_QUALITY_DAILY_SQL = IMPRESSION_HITS_SQL + """,
a AS (SELECT DISTINCT * FROM impression_logs),
f AS (SELECT log_id, min(pos) FILTER (WHERE objid = clicked_objid) AS p FROM hits GROUP BY log_id),
r AS (SELECT a.*, coalesce(response IS NULL OR NOT json_valid(response), true) AS bad, f.log_id IS NOT NULL AS has, p
      FROM a LEFT JOIN f USING (log_id))
SELECT CAST(event_ts AS DATE) AS day, count(*) AS searches, count(*) FILTER (WHERE bad) AS unreadable,
       count(*) FILTER (WHERE NOT bad AND NOT has) AS empty, count(p) AS clicked,
       avg(coalesce(1.0 / (p + 1), 0)) FILTER (WHERE has) AS mrr,
       count(*) FILTER (WHERE received_at > event_ts + INTERVAL 1 HOUR) AS late
FROM r GROUP BY ALL
"""

IMPRESSION_TAGS_AS_OF_SQL = IMPRESSION_HITS_SQL + """,
u AS (SELECT log_id, pos, arg_max(t, (t.updated_at, t.update_id)) AS t
      FROM hits JOIN tag_updates t ON t.objid = hits.objid AND t.tags IS NOT NULL AND t.updated_at <= hits.event_ts GROUP BY ALL)
SELECT h.log_id, h.pos, h.objid, CASE WHEN h.objid = h.clicked_objid THEN 1 ELSE 0 END AS label, t.update_id,
       list_filter(list_transform(string_split(t.tags, '#'), lambda x: trim(x)), lambda x: x <> '') AS tags,
       CAST(floor((epoch_us(h.event_ts) - epoch_us(t.updated_at)) / 1000000) AS BIGINT) AS age_seconds
FROM hits h LEFT JOIN u USING (log_id, pos)
"""

BROWSE_SHELVES_SQL = """
WITH e AS (SELECT category_name, unnest(list_distinct(taga)) AS tag FROM catalog),
g AS (SELECT category_name, tag, count(*) AS titles FROM e WHERE tag IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY titles DESC, tag) AS n FROM g),
t AS (SELECT c.* FROM catalog c WHERE deleted = 0 AND available = 1 AND objid IN (SELECT item_id FROM ratings)
      AND year(try_strptime(pubdate, '%Y-%m-%d %H:%M:%S')) BETWEEN 1990 AND 2019
      AND EXISTS (SELECT 1 FROM r WHERE r.category_name = c.category_name AND n <= 3 AND list_contains(c.taga, r.tag))
      AND NOT EXISTS (SELECT 1 FROM r WHERE r.category_name = c.category_name AND n = 4 AND list_contains(c.taga, r.tag))),
s AS (SELECT category_name, row_number() OVER (PARTITION BY category_name ORDER BY is_trailer, obj_hot_score DESC, objid) AS shelf_rank,
             objid, objname FROM t)
SELECT * FROM s WHERE shelf_rank <= 100
"""
