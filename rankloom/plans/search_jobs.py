"""Search jobs: catalog matching, BM25, result pages, logged responses and candidate sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_key, tokenize, whitespace_terms
from ..operators import ranking as R
from ..operators import search as S
from ..operators.relational import dense_index
from ..operators.text_search import build_index, search, search_fields
from ..session import read_table, run_dir
from ..sources.candidates import format_candidates, read_row_dump
from ..sources.impressions import logged_queries, parse_hits


def _keys(spark, data_dir):
    return S.search_keys(read_table(spark, data_dir, "search_samples"))


def _live_titles(spark, data_dir):
    return read_table(spark, data_dir, "catalog").where(F.col("deleted") == 0).select("objid", "initials")


def title_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search keys matched against title abbreviations: first match offset and length ratio."""
    return S.match_features(S.match_titles(_keys(spark, data_dir), _live_titles(spark, data_dir)))


def highlight_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched part of each title abbreviation wrapped in markers, and the display form."""
    return S.highlight(S.match_titles(_keys(spark, data_dir), _live_titles(spark, data_dir)))


def search_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """First result page (10 hits) per search key, blending freshness, popularity and provider boost."""
    return S.result_pages(_keys(spark, data_dir), read_table(spark, data_dir, "catalog"))


def catalog_bm25(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top 20 catalog titles per logged query text by Okapi BM25 on the romanised title."""
    queries = logged_queries(read_table(spark, data_dir, "impression_logs")).select("query", whitespace_terms("query").alias("terms"))
    words = F.filter(F.split(F.lower("objname_py"), "\\s+"), lambda t: t != "")
    docs = read_table(spark, data_dir, "catalog").select(F.col("objid").alias("doc"), words.alias("tokens"))
    return search(queries, build_index(docs, k)).select("query", "hit_rank", F.col("doc").alias("objid"), F.col("score").alias("bm25"))


def multi_field_search(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 best titles for every tag as a query, each by its best-matching field: title, tags or description."""
    catalog = read_table(spark, data_dir, "catalog")
    texts = {"objname": F.col("objname"), "taga": F.array_join("taga", " "), "description": F.col("description")}
    indexes = {field: build_index(catalog.select(F.col("objid").alias("doc"), tokenize(text).alias("tokens")), k, decimals=6)
               for field, text in texts.items()}
    tags = catalog.select(F.explode("taga").alias("query")).where("query is not null").distinct()
    hits = search_fields(tags.select("query", F.array_distinct(tokenize("query")).alias("terms")), indexes)
    return hits.select("query", "hit_rank", F.col("doc").alias("objid"), "best_field", "best_score")


def tag_ranked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each weighted tag, the 10 live titles with the largest weight for it."""
    catalog = read_table(spark, data_dir, "catalog").where(F.col("deleted") == 0)
    return S.rank_by_tag(catalog, 10)


def impression_hits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per shown hit of the logged responses; unreadable logs go to a rejects table."""
    hits, rejects = parse_hits(read_table(spark, data_dir, "impression_logs"))
    target = out_dir or run_dir(spark, "impression_hits")
    rejects.write.mode("overwrite").parquet(f"{target}/rejects")
    return hits


def impression_click_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pointwise click labels for every shown hit (1 when it is the clicked id)."""
    hits, _ = parse_hits(read_table(spark, data_dir, "impression_logs"),
                         keep=["user_id", "srcsearchkey", "event_ts", "clicked_objid"])
    label = F.when(F.col("objid") == F.col("clicked_objid"), 1).otherwise(0)
    return hits.select("log_id", "pos", "user_id", "srcsearchkey", "event_ts", "objid", "objname_bm25",
                       label.alias("label"))


def hit_category_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 categories by shown hits across all logged responses."""
    hits, _ = parse_hits(read_table(spark, data_dir, "impression_logs"))
    names = read_table(spark, data_dir, "catalog").groupBy("category_id").agg(
        F.min("category_name").alias("category_name"))
    out = S.facets(hits, "category_id", names, 100)
    return out.select("category_id", "category_name", "hits", "facet_rank")


def rescored_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1000 window of each response re-ranked by text score + ln(1 + popularity)."""
    hits, _ = parse_hits(read_table(spark, data_dir, "impression_logs"))
    pop = read_table(spark, data_dir, "catalog").select("objid", F.log1p("obj_hot_score").alias("_model"))
    joined = hits.join(pop, "objid", "left")
    return S.rescore(joined, F.coalesce(F.col("_model"), F.lit(0.0)), 1000)


def candidate_dump_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed candidate sets from raw row dumps; malformed lines go to a rejects table."""
    good, bad = read_row_dump(read_table(spark, data_dir, "candidate_dumps"))
    target = out_dir or run_dir(spark, "candidate_dump_ingest")
    bad.write.mode("overwrite").parquet(f"{target}/rejects")
    good.write.mode("overwrite").parquet(f"{target}/candidates")
    return spark.read.parquet(f"{target}/candidates")


def candidate_export(spark: SparkSession, data_dir: str, keys: list[str] | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Distinct shown titles per search key, exported as one text line per key.

    Rows are first counted per (key, mediaid), so a hot key reaches its final
    group as at most one row per distinct title.
    """
    samples = read_table(spark, data_dir, "search_samples")
    k = normalize_key(F.col("srcsearchkey"))
    rows = samples.select(k.alias("key"), "mediaid").where(F.col("key") != "")
    if keys is not None:
        rows = rows.where(F.col("key").isin([x.strip().upper() for x in keys]))
    per_item = rows.groupBy("key", "mediaid").agg(F.count(F.lit(1)).alias("_n"))
    sets = per_item.groupBy("key").agg(
        F.array_sort(F.collect_list(F.col("mediaid"))).alias("media_ids"),
        F.sum("_n").alias("n_rows"),
    ).select("key", F.filter("media_ids", lambda x: x.isNotNull()).alias("media_ids"), "n_rows")
    out = sets.select("key", "media_ids", F.size("media_ids").cast("int").alias("n_items"), "n_rows")
    target = out_dir or run_dir(spark, "candidate_export")
    out.select(format_candidates(F.col("key"), F.col("media_ids")).alias("value")).write.mode(
        "overwrite").text(f"{target}/candidates")
    return out


def dense_query_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based ids for the distinct normalised search keys, in code-point order."""
    return dense_index(_keys(spark, data_dir), ["key"], "id").select("key", "id")


def search_key_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct queries per normalised search key, ranked by frequency."""
    samples = read_table(spark, data_dir, "search_samples")
    k = normalize_key(F.col("srcsearchkey"))
    per_q = samples.select(k.alias("key"), "keyid").where(F.col("key") != "").groupBy("key", "keyid").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_q.groupBy("key").agg(F.sum("_n").alias("n_rows"), F.count("keyid").alias("n_queries"))
    ranked = per_key.repartitionByRange(F.col("n_rows").desc(), F.col("key")).sortWithinPartitions(
        F.col("n_rows").desc(), F.col("key"))
    from ..operators.relational import _with_offsets
    from ..session import checkpoint
    out = _with_offsets(checkpoint(ranked), "_i")
    return out.select("key", "n_rows", "n_queries", (F.col("_i") + 1).cast("int").alias("freq_rank"))


def title_edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levenshtein distance between each sample's key and the shown title's abbreviation."""
    rows = R.reduce_click_samples(read_table(spark, data_dir, "search_samples"))
    cat = read_table(spark, data_dir, "catalog").select(F.col("objid").alias("mediaid"), "initials")
    j = rows.select("keyid", "mediaid", normalize_key(F.col("srcsearchkey")).alias("a")).join(cat, "mediaid", "left")
    dist = F.levenshtein(F.col("a"), F.col("initials"))
    return j.select("keyid", "mediaid", dist.cast("int").alias("distance"),
                    (dist * F.abs(F.length("a") - F.length("initials"))).cast("int").alias("weighted"))


def alias_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other titles sharing each title's search abbreviation, as alias candidates."""
    cat = read_table(spark, data_dir, "catalog").select("objid", "initials", F.trim("objname").alias("name"))
    groups = cat.groupBy("initials").agg(F.array_sort(F.collect_set("name")).alias("names"))
    return cat.join(groups, "initials", "left").select(
        "objid", "initials", F.array_remove(F.coalesce("names", F.array().cast("array<string>")),
                                            F.coalesce(F.col("name"), F.lit(""))).alias("others"))


def position_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate per display position over all logged responses (the position-bias table).

    Hits are counted per 0-based position and clicked when the hit is the
    logged clicked title; a partial aggregate per position runs before the
    shuffle, so the shuffle carries one row per position per task.
    """
    hits, _ = parse_hits(read_table(spark, data_dir, "impression_logs"), keep=["clicked_objid"])
    clicked = (F.col("objid") == F.col("clicked_objid")).cast("int")
    per = hits.groupBy("pos").agg(F.count(F.lit(1)).alias("impressions"),
                                  F.sum(F.coalesce(clicked, F.lit(0))).cast("long").alias("clicks"))
    return per.select("pos", "impressions", "clicks", (F.col("clicks") / F.col("impressions")).alias("ctr"))


# ------------------------------------------------------------------ result SQL (DuckDB), compared with the jobs by the tests

# Normalised search keys and live title abbreviations.
SEARCH_KEYS_SQL = """
WITH keys AS (SELECT DISTINCT upper(trim(srcsearchkey)) AS key FROM search_samples
              WHERE srcsearchkey IS NOT NULL AND upper(trim(srcsearchkey)) <> ''),
titles AS (SELECT objid, initials FROM catalog WHERE deleted = 0 AND length(initials) > 0)
"""

TITLE_MATCH_FEATURES_SQL = SEARCH_KEYS_SQL + """
SELECT key, objid, CAST(instr(initials, key) - 1 AS INT) AS startoffset,
       length(key) / length(initials) AS ratio, instr(initials, key) = 1 AS is_prefix
FROM keys JOIN titles ON contains(initials, key)
"""

HIGHLIGHT_MARKUP_SQL = SEARCH_KEYS_SQL + """,
m AS (SELECT key, objid, initials, instr(initials, key) AS p FROM keys JOIN titles ON contains(initials, key))
SELECT key, objid,
       substr(initials, 1, p - 1) || '<start>' || key || '<end>' || substr(initials, p + length(key)) AS marked,
       substr(initials, 1, p - 1) || '<em>' || key || '</em>' || substr(initials, p + length(key)) AS display
FROM m
"""

SEARCH_RESULT_PAGES_SQL = """
WITH keys AS (SELECT DISTINCT upper(trim(srcsearchkey)) AS key FROM search_samples
              WHERE upper(trim(srcsearchkey)) <> ''),
mx AS (SELECT max(obj_hot_score) AS m FROM catalog),
c AS (
  SELECT objid, objname, initials,
         0.6 * coalesce(1 / (1 + exp(5 - 10 * (year(try_strptime(pubdate, '%Y-%m-%d %H:%M:%S')) - 1950) / 68)), 0)
         + 0.4 * ln(1 + obj_hot_score) / ln(1 + (SELECT m FROM mx))
         + CASE WHEN provider IN ('prov_00', 'prov_01') THEN 2 ELSE 0 END AS score
  FROM catalog WHERE available = 1 AND deleted = 0 AND is_trailer = 0 AND length(initials) > 0),
h AS (SELECT key, objid, trim(objname) AS objname, score,
             row_number() OVER (PARTITION BY key ORDER BY score DESC, objid) AS page_rank
      FROM keys JOIN c ON starts_with(initials, key))
SELECT key, CAST(page_rank AS INT) AS page_rank, objid, objname, score FROM h WHERE page_rank <= 10
"""

CATALOG_BM25_SQL = """
WITH q AS (SELECT DISTINCT json_extract_string(response, '$.query') AS query FROM impression_logs
           WHERE response IS NOT NULL AND json_valid(response) AND json_extract_string(response, '$.query') IS NOT NULL),
qt AS (SELECT DISTINCT query, unnest(list_filter(string_split_regex(lower(query), '\\s+'), lambda t: t <> '')) AS term FROM q),
d AS (SELECT objid, list_filter(string_split_regex(lower(coalesce(objname_py, '')), '\\s+'), lambda t: t <> '') AS tok FROM catalog),
st AS (SELECT count(*) AS n, avg(len(tok)) AS avglen FROM d),
p AS (SELECT objid, term, len(tok) AS ln, count(*) AS tf FROM (SELECT objid, tok, unnest(tok) AS term FROM d) GROUP BY objid, term, len(tok)),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term),
s AS (
  SELECT qt.query, p.objid,
         sum(ln(1 + ((SELECT n FROM st) - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2
             / (p.tf + 1.2 * (0.25 + 0.75 * p.ln / (SELECT avglen FROM st)))) AS bm25
  FROM qt JOIN p ON qt.term = p.term JOIN df ON df.term = p.term GROUP BY qt.query, p.objid),
r AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY bm25 DESC, objid) AS hit_rank FROM s WHERE bm25 > 0)
SELECT query, CAST(hit_rank AS INT) AS hit_rank, objid, bm25 FROM r WHERE hit_rank <= 20
"""

TAG_RANKED_TITLES_SQL = """
WITH t AS (SELECT objid, obj_hot_score, unnest(tag_score) AS ts FROM catalog WHERE deleted = 0),
m AS (SELECT ts.name AS tag, objid, obj_hot_score, max(ts.value) AS weight FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY weight DESC NULLS LAST,
                                   obj_hot_score DESC NULLS LAST, objid) AS tag_rank FROM m)
SELECT tag, CAST(tag_rank AS INT) AS tag_rank, objid, weight FROM r WHERE tag_rank <= 10
"""

# Hits of readable, de-duplicated logged responses.
IMPRESSION_HITS_SQL = """
WITH l AS (SELECT DISTINCT * FROM impression_logs WHERE response IS NOT NULL AND json_valid(response)),
h AS (
  SELECT log_id, user_id, srcsearchkey, event_ts, clicked_objid,
         json_extract_string(response, '$.query') AS query,
         unnest(range(CAST(json_array_length(response, '$.result_ids') AS BIGINT))) AS pos, response
  FROM l),
hits AS (
  SELECT log_id, CAST(pos AS INT) AS pos,
         CAST(json_extract(response, '$.result_ids[' || pos || '].objid') AS BIGINT) AS objid,
         CAST(json_extract(response, '$.result_ids[' || pos || '].category_id') AS INT) AS category_id,
         CAST(json_extract(response, '$.result_ids[' || pos || '].objtype') AS INT) AS objtype,
         CAST(json_extract(response, '$.result_ids[' || pos || '].obj_child_type') AS INT) AS obj_child_type,
         coalesce(CAST(json_extract(response, '$.result_ids[' || pos || '].ltr_logs.objname_bm25') AS DOUBLE), 0) AS objname_bm25,
         CAST(json_extract(response, '$.result_ids[' || pos || '].ltr_logs.objname_bm25') AS DOUBLE) IS NOT NULL AS has_ltr_logs,
         query, user_id, srcsearchkey, event_ts, clicked_objid
  FROM h)
"""

IMPRESSION_HITS_OUT_SQL = IMPRESSION_HITS_SQL + """
SELECT log_id, pos, objid, category_id, objtype, obj_child_type, objname_bm25, has_ltr_logs, query FROM hits
"""

IMPRESSION_CLICK_LABELS_SQL = IMPRESSION_HITS_SQL + """
SELECT log_id, pos, user_id, srcsearchkey, event_ts, objid, objname_bm25,
       CASE WHEN objid = clicked_objid THEN 1 ELSE 0 END AS label FROM hits
"""

HIT_CATEGORY_FACETS_SQL = IMPRESSION_HITS_SQL + """,
c AS (SELECT category_id, count(*) AS hits FROM hits GROUP BY category_id),
n AS (SELECT category_id, min(category_name) AS category_name FROM catalog GROUP BY category_id),
r AS (SELECT c.category_id, n.category_name, c.hits,
             row_number() OVER (ORDER BY c.hits DESC, c.category_id NULLS LAST) AS facet_rank
      FROM c LEFT JOIN n USING (category_id))
SELECT category_id, category_name, hits, CAST(facet_rank AS INT) AS facet_rank FROM r WHERE facet_rank <= 100
"""

RESCORED_HITS_SQL = IMPRESSION_HITS_SQL + """,
s AS (SELECT hits.log_id, hits.pos, hits.objid,
             CASE WHEN hits.pos < 1000 THEN hits.objname_bm25 + coalesce(ln(1 + c.obj_hot_score), 0) END AS new_score
      FROM hits LEFT JOIN catalog c ON c.objid = hits.objid)
SELECT log_id, pos, objid, new_score,
       CAST(CASE WHEN pos < 1000 THEN row_number() OVER (PARTITION BY log_id, pos < 1000 ORDER BY new_score DESC, pos) - 1
            ELSE pos END AS INT) AS new_pos
FROM s
"""

CANDIDATE_EXPORT_SQL = """
WITH r AS (SELECT upper(trim(srcsearchkey)) AS key, mediaid FROM search_samples WHERE upper(trim(srcsearchkey)) <> '')
SELECT key, list_sort(list_distinct(list(mediaid))) AS media_ids,
       CAST(count(DISTINCT mediaid) AS INT) AS n_items, count(*) AS n_rows
FROM r GROUP BY key
"""

DENSE_QUERY_IDS_SQL = """
WITH k AS (SELECT DISTINCT upper(trim(srcsearchkey)) AS key FROM search_samples WHERE upper(trim(srcsearchkey)) <> '')
SELECT key, row_number() OVER (ORDER BY key) - 1 AS id FROM k
"""

SEARCH_KEY_FREQUENCIES_SQL = """
WITH k AS (SELECT upper(trim(srcsearchkey)) AS key, count(*) AS n_rows, count(DISTINCT keyid) AS n_queries
           FROM search_samples WHERE upper(trim(srcsearchkey)) <> '' GROUP BY 1)
SELECT key, n_rows, n_queries, CAST(row_number() OVER (ORDER BY n_rows DESC, key) AS INT) AS freq_rank FROM k
"""

ALIAS_EXPANSION_SQL = """
WITH g AS (SELECT initials, list_sort(list_distinct(list(trim(objname)))) AS names FROM catalog GROUP BY initials)
SELECT c.objid, c.initials, list_filter(g.names, lambda x: x <> trim(c.objname)) AS others
FROM catalog c JOIN g ON g.initials = c.initials
"""

POSITION_CLICK_RATES_SQL = IMPRESSION_HITS_SQL + """
SELECT pos, count(*) AS impressions, CAST(sum(CASE WHEN objid = clicked_objid THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       sum(CASE WHEN objid = clicked_objid THEN 1 ELSE 0 END) / count(*) AS ctr
FROM hits GROUP BY pos
"""

#: Tokens as ``tokenize`` cuts them, then BM25 of every tag and title in each of three fields.
MULTI_FIELD_SEARCH_SQL = """
WITH texts AS (
  SELECT 'q' AS field, query AS id, query AS text FROM (SELECT DISTINCT unnest(taga) AS query FROM catalog) WHERE query IS NOT NULL
  UNION ALL SELECT 'objname', objid::VARCHAR, objname FROM catalog
  UNION ALL SELECT 'taga', objid::VARCHAR, array_to_string(taga, ' ') FROM catalog
  UNION ALL SELECT 'description', objid::VARCHAR, description FROM catalog),
runs AS (SELECT field, id, regexp_extract_all(lower(regexp_replace(coalesce(text, ''), '[^A-Za-z0-9_\\s+\\-一-龥]', '', 'g')), '[a-z0-9]+|[一-龥]+') AS runs FROM texts),
pieces AS (
  SELECT field, id, flatten(list_transform(runs, lambda x: CASE WHEN regexp_matches(x, '^[一-龥]') AND length(x) >= 2
    THEN list_transform(range(1, length(x)), lambda i: substr(x, i, 2)) ELSE [x] END)) AS p FROM runs),
toks AS (SELECT field, id, list_filter(p, lambda x: length(x) > 1 AND NOT regexp_matches(x, '^[0-9]+$')) AS tok FROM pieces),
d AS (SELECT field, id::BIGINT AS objid, tok, len(tok) AS ln FROM toks WHERE field <> 'q'),
st AS (SELECT field, count(*) AS n, avg(ln) AS avglen FROM d GROUP BY field),
p AS (SELECT field, objid, term, ln, count(*) AS tf FROM (SELECT field, objid, ln, unnest(tok) AS term FROM d) GROUP BY ALL),
df AS (SELECT field, term, count(*) AS df FROM p GROUP BY ALL),
parts AS (
  SELECT field, objid, term, ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * ln / avglen)) AS part
  FROM p JOIN df USING (field, term) JOIN st USING (field)),
qt AS (SELECT DISTINCT id AS query, unnest(tok) AS term FROM toks WHERE field = 'q'),
s AS (SELECT query, objid, field, round(sum(part), 6) AS score FROM qt JOIN parts USING (term) GROUP BY ALL),
best AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY query, objid ORDER BY score DESC, list_position(['objname', 'taga', 'description'], field)) = 1)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, objid)::INT AS hit_rank, objid, field AS best_field, score AS best_score
FROM best QUALIFY hit_rank <= 20
"""
