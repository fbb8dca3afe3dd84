"""Text jobs over catalog descriptions and titles: tokens, vocabulary, TF-IDF, n-grams.

Per-document work stays in column expressions; corpus statistics are grouped
aggregates whose results are bounded by the vocabulary, never by the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates as D
from ..functions import text as X
from ..operators.relational import top_k
from ..session import read_table, run_dir

# Vocabulary size of the keyword and topic jobs.
VOCAB_SIZE = 4000
# Reference time of the freshness feature: 2026-04-01 00:00:00 UTC in epoch milliseconds.
FRESHNESS_AS_OF_MS = 1775001600000


def description_token_rows(spark: SparkSession, data_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    cat = read_table(spark, data_dir, "catalog").where(F.col("description").isNotNull())
    return cat.select("objid", X.tokenize(F.col("description"), stop_words).alias("tokens"))


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned description tokens per title (Latin words and overlapping Han bigrams)."""
    toks = description_token_rows(spark, data_dir)
    return toks.select("objid", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def han_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Han-only text of each description and the Latin word runs embedded in it."""
    cat = read_table(spark, data_dir, "catalog")
    han = X.keep_han(F.col("description"))
    return cat.select("objid", han.alias("han_only"), X.latin_words(F.col("description")).alias("latin_words"),
                      F.length(han).cast("int").alias("n_han"))


def title_tokens_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title tokens each repeated three times, to weigh titles up against descriptions."""
    cat = read_table(spark, data_dir, "catalog")
    toks = F.coalesce(X.tokenize(F.col("objname")), F.array().cast("array<string>"))
    return cat.select("objid", X.repeat_tokens(toks, 3).alias("tokens"))


def term_counts(token_rows: DataFrame, doc: str = "objid") -> DataFrame:
    """(doc, term, tf) from token arrays."""
    return (token_rows.select(doc, F.explode("tokens").alias("term"))
            .groupBy(doc, "term").agg(F.count(F.lit(1)).cast("int").alias("tf")))


def vocabulary(token_rows: DataFrame, size: int = VOCAB_SIZE, doc: str = "objid") -> DataFrame:
    """The ``size`` most frequent terms with total counts and document frequencies.

    ``orderBy().limit()`` is a distributed top-k (per-partition, then merged),
    and the numbering runs on at most ``size`` rows.
    """
    from pyspark.sql import Window
    tf = term_counts(token_rows, doc)
    stats = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("doc_freq"))
    top = stats.orderBy(F.col("total").desc(), F.col("term")).limit(size)
    w = Window.orderBy(F.col("total").desc(), F.col("term"))
    return top.select((F.row_number().over(w) - 1).cast("int").alias("term_index"), "term", "total", "doc_freq")


def vocabulary_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The corpus vocabulary (4000 terms) with counts; saved for later scoring jobs."""
    vocab = vocabulary(description_token_rows(spark, data_dir))
    target = out_dir or run_dir(spark, "vocabulary_counts")
    vocab.write.mode("overwrite").parquet(f"{target}/vocabulary")
    return spark.read.parquet(f"{target}/vocabulary")


def idf_table(token_rows: DataFrame, vocab: DataFrame, doc: str = "objid", min_df: int = 0) -> DataFrame:
    """IDF per vocabulary term: ln((m + 1) / (df + 1)), or 0 below ``min_df``."""
    m = token_rows.count()
    idf = F.log(F.lit(float(m + 1)) / (F.col("doc_freq") + 1.0))
    return vocab.select("term", "doc_freq", F.when(F.col("doc_freq") >= min_df, idf).otherwise(0.0).alias("idf"))


def tfidf_keywords(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Each description's 5 keywords by TF-IDF over the vocabulary; the IDF table is saved.

    The vocabulary is at most 4000 rows, a proven bound, so it is broadcast.
    """
    rows = description_token_rows(spark, data_dir)
    vocab = vocabulary(rows)
    idf = idf_table(rows, vocab)
    target = out_dir or run_dir(spark, "tfidf_keywords")
    idf.write.mode("overwrite").parquet(f"{target}/idf")
    idf = spark.read.parquet(f"{target}/idf")
    tf = term_counts(rows).join(F.broadcast(idf), "term")
    scored = tf.select("objid", "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf"))
    ranked = top_k(scored, "objid", [F.col("tfidf").desc(), F.col("term")], k, "kw_rank")
    return ranked.select("objid", "kw_rank", "term", "tf", "tfidf")


def word_ngrams(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Word bigram counts and document frequencies across all descriptions."""
    rows = description_token_rows(spark, data_dir)
    grams = rows.select("objid", F.explode(X.ngrams(F.col("tokens"), n)).alias("ngram"))
    per_doc = grams.groupBy("ngram", "objid").agg(F.count(F.lit(1)).alias("c"))
    return per_doc.groupBy("ngram").agg(F.sum("c").alias("count"), F.count(F.lit(1)).alias("doc_freq"))


def hashed_term_frequencies(spark: SparkSession, data_dir: str, num_features: int = 1 << 12) -> DataFrame:
    """Sparse hashed term frequencies of description tokens (input to TF-IDF weighting).

    A term's bucket is pmod(hash(term), num_features) with Spark SQL's Murmur3
    ``hash``, so hashing stays a JVM expression; counts are aggregated per
    (document, bucket) and returned as sorted index/count arrays (a sparse vector).
    """
    rows = description_token_rows(spark, data_dir)
    terms = rows.select("objid", F.explode("tokens").alias("term"))
    buckets = terms.select("objid", F.pmod(F.hash("term"), F.lit(num_features)).alias("b"))
    counts = buckets.groupBy("objid", "b").agg(F.count(F.lit(1)).cast("double").alias("c"))
    per_doc = counts.groupBy("objid").agg(F.array_sort(F.collect_list(F.struct("b", "c"))).alias("e"))
    out = rows.select("objid").join(per_doc, "objid", "left")
    e = F.coalesce(F.col("e"), F.array().cast("array<struct<b:int,c:double>>"))
    return out.select("objid", F.lit(num_features).alias("num_features"),
                      F.transform(e, lambda x: x["b"]).alias("indices"),
                      F.transform(e, lambda x: x["c"]).alias("counts"))


def freshness_weights(spark: SparkSession, data_dir: str, as_of_ms: int = FRESHNESS_AS_OF_MS) -> DataFrame:
    """Date and popularity features per title: epoch time, freshness, year weight, smoothed popularity."""
    cat = read_table(spark, data_dir, "catalog")
    mm = cat.agg(F.min("obj_hot_score").alias("lo"), F.max("obj_hot_score").alias("hi")).first()
    lo, hi = mm["lo"], mm["hi"]
    ts = D.parse_utc(F.col("pubdate"))
    year = D.utc_year(ts)
    pub_ms = D.epoch_millis(ts)
    hot = (F.lit(10.0) * (F.col("obj_hot_score") - F.lit(lo) + 1.0) / F.lit((hi - lo + 1.0))
           if lo is not None else F.lit(None).cast("double"))
    return cat.select(
        "objid", pub_ms.alias("pub_ms"), (pub_ms / F.lit(1e8)).alias("epoch_feature"),
        D.freshness(ts, year, as_of_ms).alias("freshness"), D.year_weight(year).alias("year_weight"),
        hot.alias("hot_scaled"))


def label_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category names indexed by frequency (0.0 = most frequent) and decoded back.

    Uses the ML ``StringIndexer`` (frequency order, ties alphabetical) and
    ``IndexToString`` with the fitted labels.
    """
    from pyspark.ml.feature import IndexToString, StringIndexer
    cat = read_table(spark, data_dir, "catalog").select("objid", "category_name")
    model = StringIndexer(inputCol="category_name", outputCol="label_index",
                          stringOrderType="frequencyDesc", handleInvalid="keep").fit(cat)
    indexed = model.transform(cat)
    decoded = IndexToString(inputCol="label_index", outputCol="decoded", labels=model.labels).transform(indexed)
    return decoded.select("objid", "category_name", "label_index", "decoded")


# ------------------------------------------------------------------ result SQL (DuckDB), compared with the jobs by the tests

HAN_TEXT_EXTRACTION_SQL = """
SELECT objid, regexp_replace(description, '[^一-龥]', '', 'g') AS han_only,
       regexp_extract_all(description, '[A-Za-z0-9]+') AS latin_words,
       CAST(length(regexp_replace(description, '[^一-龥]', '', 'g')) AS INT) AS n_han
FROM catalog
"""

# Description tokens: Latin/digit runs and overlapping Han bigrams of the cleaned, lower-cased text.
DESCRIPTION_TOKENS_SQL = """
WITH c AS (SELECT objid, lower(regexp_replace(description, '[^A-Za-z0-9_\\s+\\-一-龥]', '', 'g')) AS t
           FROM catalog WHERE description IS NOT NULL),
r AS (SELECT objid, regexp_extract_all(t, '[a-z0-9]+|[一-龥]+') AS runs FROM c),
p AS (SELECT objid, flatten(list_transform(runs, lambda x: CASE WHEN regexp_matches(x, '^[一-龥]') AND length(x) >= 2
        THEN list_transform(range(1, length(x)), lambda i: substr(x, i, 2)) ELSE [x] END)) AS tk FROM r),
toks AS (SELECT objid, list_filter(tk, lambda x: length(x) > 1 AND NOT regexp_matches(x, '^[0-9]+$')) AS tokens FROM p)
"""

DESCRIPTION_TOKENS_OUT_SQL = DESCRIPTION_TOKENS_SQL + """
SELECT objid, tokens, CAST(len(tokens) AS INT) AS n_tokens FROM toks
"""

VOCABULARY_COUNTS_SQL = DESCRIPTION_TOKENS_SQL + """,
e AS (SELECT objid, unnest(tokens) AS term FROM toks),
s AS (SELECT term, count(*) AS total, count(DISTINCT objid) AS doc_freq FROM e GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY total DESC, term) - 1 AS INT) AS term_index, term, total, doc_freq
FROM s ORDER BY total DESC, term LIMIT 4000
"""

TFIDF_KEYWORDS_SQL = DESCRIPTION_TOKENS_SQL + """,
e AS (SELECT objid, unnest(tokens) AS term FROM toks),
s AS (SELECT term, count(*) AS total, count(DISTINCT objid) AS doc_freq FROM e GROUP BY term),
v AS (SELECT * FROM s ORDER BY total DESC, term LIMIT 4000),
m AS (SELECT count(*) AS m FROM toks),
tf AS (SELECT objid, term, count(*) AS tf FROM e WHERE term IN (SELECT term FROM v) GROUP BY ALL),
sc AS (SELECT tf.objid, tf.term, CAST(tf.tf AS INT) AS tf, tf.tf * ln(((SELECT m FROM m) + 1.0) / (v.doc_freq + 1.0)) AS tfidf
       FROM tf JOIN v USING (term)),
rk AS (SELECT *, row_number() OVER (PARTITION BY objid ORDER BY tfidf DESC, term) AS kw_rank FROM sc)
SELECT objid, CAST(kw_rank AS INT) AS kw_rank, term, tf, tfidf FROM rk WHERE kw_rank <= 5
"""

WORD_NGRAMS_SQL = DESCRIPTION_TOKENS_SQL + """,
g AS (SELECT objid, unnest(list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])) AS ngram
      FROM toks WHERE len(tokens) >= 2)
SELECT ngram, count(*) AS count, count(DISTINCT objid) AS doc_freq FROM g GROUP BY ngram
"""

FRESHNESS_WEIGHTS_SQL = """
WITH p AS (SELECT objid, obj_hot_score, try_strptime(pubdate, '%Y-%m-%d %H:%M:%S') AS ts FROM catalog),
mm AS (SELECT min(obj_hot_score) AS lo, max(obj_hot_score) AS hi FROM catalog)
SELECT objid, epoch_ms(ts) AS pub_ms, epoch_ms(ts) / 1e8 AS epoch_feature,
       year(ts) / (floor((floor((epoch_ms(TIMESTAMP '2026-04-01 00:00:00') - epoch_ms(ts)) / 86400000.0) + 1) / 10) + 150) AS freshness,
       1 / (1 + exp(5 - 10 * (year(ts) - 1950) / 68)) AS year_weight,
       10 * (obj_hot_score - (SELECT lo FROM mm) + 1) / ((SELECT hi FROM mm) - (SELECT lo FROM mm) + 1) AS hot_scaled
FROM p
"""

LABEL_INDEXING_SQL = """
WITH f AS (SELECT category_name, count(*) AS n FROM catalog GROUP BY category_name),
i AS (SELECT category_name, CAST(row_number() OVER (ORDER BY n DESC, category_name) - 1 AS DOUBLE) AS label_index FROM f)
SELECT c.objid, c.category_name, i.label_index, c.category_name AS decoded FROM catalog c JOIN i USING (category_name)
"""

TITLE_TOKENS_REPEATED_SQL = """
WITH c AS (SELECT objid, lower(regexp_replace(coalesce(objname, ''), '[^A-Za-z0-9_\\s+\\-一-龥]', '', 'g')) AS t FROM catalog),
r AS (SELECT objid, regexp_extract_all(t, '[a-z0-9]+|[一-龥]+') AS runs FROM c),
p AS (SELECT objid, flatten(list_transform(runs, lambda x: CASE WHEN regexp_matches(x, '^[一-龥]') AND length(x) >= 2
        THEN list_transform(range(1, length(x)), lambda i: substr(x, i, 2)) ELSE [x] END)) AS tk FROM r),
toks AS (SELECT objid, list_filter(tk, lambda x: length(x) > 1 AND NOT regexp_matches(x, '^[0-9]+$')) AS tokens FROM p)
SELECT objid, flatten(list_transform(tokens, lambda x: [x, x, x])) AS tokens FROM toks
"""
