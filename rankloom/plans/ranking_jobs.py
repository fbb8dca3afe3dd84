"""Ranking jobs over click samples and learning-to-rank text lines.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns its result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ranking as R
from ..session import read_table, run_dir, stored
from ..sources.ranking_text import format_ranking_line, ranking_samples


def ltr_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Graded, positioned query groups with one-pass lambda targets (the click-to-model training table).

    The table is also written as Parquet under ``out_dir`` (a fresh run folder by default).
    """
    samples = read_table(spark, data_dir, "search_samples")
    out = R.ltr_training_set(samples)
    target = out_dir or run_dir(spark, "ltr_training_set")
    out.write.mode("overwrite").parquet(f"{target}/training_set")
    return spark.read.parquet(f"{target}/training_set")


def ltr_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table without writing it (for jobs that consume it directly)."""
    return R.ltr_training_set(read_table(spark, data_dir, "search_samples"))


def query_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary NDCG@10, precision@10 and average precision of the shown order per query."""
    rows = R.position_groups(R.reduce_click_samples(read_table(spark, data_dir, "search_samples")))
    return R.binary_ranking_metrics(rows, "keyid", "pos", F.col("clicks") > 0, k=10)


def ranking_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shown, click and play-count orders of each query side by side by position."""
    from pyspark.sql import Window
    samples = R.reduce_click_samples(read_table(spark, data_dir, "search_samples"), last="logplaytimes")
    # A task sorts its rows three times and merges the lists, so small partitions aren't joined into larger ones to save tasks.
    rows = R.position_groups(samples.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "keyid"))
    w_click = Window.partitionBy("keyid").orderBy(F.col("clicks").desc(), "pos")
    w_play = Window.partitionBy("keyid").orderBy(F.col("logplaytimes").desc(), "pos")
    lists = rows.select("keyid", "mediaid", "pos", (F.row_number().over(w_click) - 1).alias("_cpos"),
                        (F.row_number().over(w_play) - 1).alias("_ppos"))
    # A row gives its title to a position of each list.  Exploding leaves it in its keyid's partition, so nothing moves again.
    places = lists.select("keyid", "mediaid", F.posexplode(F.array("pos", "_cpos", "_ppos")).alias("k", "position"))
    out = places.groupBy("keyid", "position").agg(
        *[F.max(F.when(F.col("k") == i, F.col("mediaid"))).alias(n)
          for i, n in enumerate(["shown_id", "click_id", "play_id"])])
    return out.select("keyid", F.col("position").cast("int"), "shown_id", "click_id", "play_id")


def ranking_text_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ranking samples from text lines; unreadable lines are written to a rejects table."""
    rows, rejects = ranking_samples(spark, data_dir)
    target = out_dir or run_dir(spark, "ranking_text_ingest")
    rejects.write.mode("overwrite").parquet(f"{target}/rejects")
    return rows.drop("j")


def graded_ndcg_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-list graded NDCG per query, scoring by feature 1, and its error 1 - NDCG."""
    rows, _ = ranking_samples(spark, data_dir)
    scored = rows.withColumn("score", F.col("features")[0])
    return R.graded_ndcg(scored, "qid", "label", "score", "rank")


def _gradient_input(spark, data_dir):
    rows, _ = ranking_samples(spark, data_dir)
    # The gradients read these few columns several times over.
    return stored(rows.select("j", "qid", "rank", "label", F.col("features")[0].alias("score"), F.col("features")[1].alias("f2")), "gradient_input")


def lambda_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line LambdaMART gradients and weights for scores = feature 1.

    Queries up to 2000 lines are computed per query in one grouped task each;
    larger ones go through the distributed pair join.
    """
    rows = _gradient_input(spark, data_dir)
    sizes = rows.groupBy("qid").agg(F.count(F.lit(1)).alias("n"))
    grads = R.lambda_gradients_by_query(rows, sizes)
    return rows.join(grads, "j").select("qid", "rank", "label", "score", "lambda", "weight")


def risk_gradients(spark: SparkSession, data_dir: str, alpha: float = 0.5) -> DataFrame:
    """Risk-aware gradients: pairs that may push a query below its baseline DCG get extra weight.

    The baseline is the DCG of the logged rank order (D(i) = 1/ln(i + 2), gain 2^l - 1);
    the current scores are feature 1.
    """
    from pyspark.sql import Window
    from ..functions.grades import exp_gain, ln_discount
    base = _gradient_input(spark, data_dir)
    w = Window.partitionBy("qid").orderBy("rank", "j")
    w_all = Window.partitionBy("qid")
    base = base.withColumn("baseline_dcg", F.sum(exp_gain(F.col("label")) * ln_discount(F.row_number().over(w) - 1)).over(w_all))
    out = R.lambda_gradients(base, baseline_dcg=F.col("baseline_dcg"), risk_alpha=alpha)
    return out.select("qid", "rank", "label", "score", "baseline_dcg", "lambda", "weight")


def secondary_gradients(spark: SparkSession, data_dir: str, share: float = 0.3,
                        exclusive: bool = False) -> DataFrame:
    """Gradients mixing the label with a second relevance signal (feature 2 bucketed to 0..4)."""
    base = _gradient_input(spark, data_dir).withColumn(
        "label2", F.least(F.floor(F.col("f2") * 5), F.lit(4)).cast("int"))
    out = R.lambda_gradients(base, secondary_label="label2", secondary_share=share,
                             secondary_exclusive=exclusive)
    return out.select("qid", "rank", "label", "label2", "score", "lambda", "weight")


def ranking_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The graded training set as ranking-library text lines (with and without rank)."""
    # The rows are derived once, and ordered as numbers: their text is several times longer.
    rows = stored(ltr_training_rows(spark, data_dir).select("qid", "doc_id", "pos", "grade", *R.FEATURES), "ranking_text_rows")
    line = format_ranking_line("grade", "qid", R.FEATURES)
    with_rank = format_ranking_line("grade", "qid", R.FEATURES, rank=F.col("pos") + 1)
    target = out_dir or run_dir(spark, "ranking_text_export")
    ordered = rows.repartitionByRange("qid", "pos").sortWithinPartitions("qid", "pos")
    ordered.select(line.alias("line")).write.mode("overwrite").text(f"{target}/ranklib")
    ordered.select(with_rank.alias("line")).write.mode("overwrite").text(f"{target}/ranklib_with_rank")
    return rows.select("qid", "doc_id", line.alias("line"), with_rank.alias("line_with_rank"))


# ------------------------------------------------------------------ result SQL (DuckDB), compared with the jobs by the tests

# Click samples reduced to one row per (keyid, mediaid) and positioned by rank, then mediaid.
REDUCED_CLICK_SAMPLES_SQL = """
WITH s AS (SELECT DISTINCT * FROM search_samples),
r AS (
  SELECT *, coalesce(score, 0) AS clicks,
         row_number() OVER (PARTITION BY keyid, mediaid ORDER BY coalesce(score, 0) DESC, rank ASC,
           lengthweight DESC NULLS LAST, logplaytimes DESC NULLS LAST, logsearchtimes DESC NULLS LAST,
           new DESC NULLS LAST, fee DESC NULLS LAST, categoryweight DESC NULLS LAST,
           srcsearchkey DESC NULLS LAST, title DESC NULLS LAST, log_date DESC NULLS LAST) AS rn
  FROM s),
reduced AS (
  SELECT *, row_number() OVER (PARTITION BY keyid ORDER BY rank, mediaid) - 1 AS pos
  FROM r WHERE rn = 1)
"""

# One-pass lambda targets by brute force over all pairs of each query.
LTR_TRAINING_SET_SQL = REDUCED_CLICK_SAMPLES_SQL + """,
g AS (SELECT keyid AS qid, mediaid AS doc_id, pos, clicks, CAST(floor(ln(clicks + 1.7183)) AS INT) AS grade,
             lengthweight, logplaytimes, logsearchtimes, new, fee, categoryweight FROM reduced),
z AS (SELECT qid, sum(grade) AS s FROM g GROUP BY qid),
zz AS (SELECT qid, s, (SELECT coalesce(sum(1 / log2(k + 2)), 0) FROM range(CAST(z.s AS BIGINT)) t(k)) AS zval FROM z),
t AS (
  SELECT a.qid, a.doc_id,
         sum(CASE WHEN zz.s > 0 THEN 0.5 * (a.grade - b.grade)
                  * abs(1 / log2(a.pos + 2) - 1 / log2(b.pos + 2)) / zz.zval ELSE 0 END) AS target
  FROM g a JOIN g b ON a.qid = b.qid JOIN zz ON zz.qid = a.qid
  GROUP BY a.qid, a.doc_id)
SELECT g.qid, g.doc_id, CAST(g.pos AS INT) AS pos, g.clicks, g.grade, t.target, g.lengthweight, g.logplaytimes,
       g.logsearchtimes, g.new, g.fee, g.categoryweight
FROM g JOIN t USING (qid, doc_id)
"""

QUERY_RANKING_METRICS_SQL = REDUCED_CLICK_SAMPLES_SQL + """,
m AS (
  SELECT keyid, pos, CASE WHEN clicks > 0 THEN 1 ELSE 0 END AS rel,
         sum(CASE WHEN clicks > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY keyid ORDER BY pos) AS cum
  FROM reduced),
a AS (
  SELECT keyid, count(*) AS n_docs, sum(rel) AS n_relevant,
         sum(CASE WHEN pos < 10 AND rel = 1 THEN 1 / log2(pos + 2) ELSE 0 END) AS dcg,
         sum(CASE WHEN pos < 10 THEN rel ELSE 0 END) AS hits,
         sum(CASE WHEN rel = 1 THEN cum / (pos + 1) ELSE 0 END) AS apsum
  FROM m GROUP BY keyid)
SELECT keyid, CAST(n_docs AS INT) AS n_docs, CAST(n_relevant AS INT) AS n_relevant,
       CASE WHEN n_relevant > 0 THEN dcg / (SELECT sum(1 / log2(k + 2)) FROM range(CAST(least(n_relevant, 10) AS BIGINT)) t(k))
            ELSE 0 END AS ndcg10,
       hits / 10.0 AS p10,
       CASE WHEN n_relevant > 0 THEN apsum / n_relevant ELSE 0 END AS ap
FROM a
"""

RANKING_SIDE_BY_SIDE_SQL = REDUCED_CLICK_SAMPLES_SQL + """,
l AS (
  SELECT keyid, pos, mediaid,
         row_number() OVER (PARTITION BY keyid ORDER BY clicks DESC, pos) - 1 AS cpos,
         row_number() OVER (PARTITION BY keyid ORDER BY logplaytimes DESC, pos) - 1 AS ppos
  FROM reduced)
SELECT a.keyid, CAST(a.pos AS INT) AS position, a.mediaid AS shown_id, b.mediaid AS click_id, c.mediaid AS play_id
FROM l a JOIN l b ON a.keyid = b.keyid AND a.pos = b.cpos JOIN l c ON a.keyid = c.keyid AND a.pos = c.ppos
"""

# Ranking text lines parsed into (j, qid, rank, label, features[20]); j is the file line number.
RANKING_LINES_SQL = """
WITH l AS (SELECT row_number() OVER () - 1 AS j, line FROM ranking_lines),
t AS (SELECT j, trim(line) AS tl FROM l WHERE trim(line) <> '' AND NOT starts_with(trim(line), '#')),
b AS (SELECT j, CASE WHEN position(' #' IN tl) > 0 THEN tl[1:position(' #' IN tl) - 1] ELSE tl END AS body FROM t),
tok AS (SELECT j, string_split_regex(trim(body), ' +') AS tk FROM b),
p AS (
  SELECT j, TRY_CAST(tk[1] AS INT) AS label,
         CASE WHEN starts_with(tk[2], 'qid:') THEN TRY_CAST(tk[2][5:] AS BIGINT) END AS qid,
         CASE WHEN starts_with(tk[3], 'rank:') THEN TRY_CAST(tk[3][6:] AS INT) END AS rank,
         list_transform(CASE WHEN starts_with(tk[3], 'rank:') THEN tk[4:] ELSE tk[3:] END,
           lambda x: {'i': TRY_CAST(split_part(x, ':', 1) AS INT),
                      'v': CASE WHEN position(':' IN x) > 0 THEN TRY_CAST(x[position(':' IN x) + 1:] AS DOUBLE) END}) AS pr
  FROM tok),
samples AS (
  SELECT j, qid, rank, label,
         list_transform(range(1, 21), lambda k: coalesce(
           list_filter(pr, lambda x: x.i = k AND x.i >= 1 AND x.v IS NOT NULL)[1].v, 0.0)) AS features
  FROM p WHERE label IS NOT NULL AND qid IS NOT NULL)
"""

GRADED_NDCG_ERROR_SQL = RANKING_LINES_SQL + """,
o AS (
  SELECT qid, label,
         row_number() OVER (PARTITION BY qid ORDER BY features[1] DESC, rank DESC, j) - 1 AS spos,
         row_number() OVER (PARTITION BY qid ORDER BY label DESC) - 1 AS ipos
  FROM samples),
a AS (SELECT qid, count(*) AS n, sum((pow(2, label) - 1) / ln(spos + 2)) AS dcg,
             sum((pow(2, label) - 1) / ln(ipos + 2)) AS idcg FROM o GROUP BY qid)
SELECT qid, CAST(n AS INT) AS n_docs, CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END AS ndcg,
       1 - CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END AS error
FROM a
"""

LAMBDA_GRADIENTS_SQL = RANKING_LINES_SQL + """,
o AS (
  SELECT j, qid, rank, label, features[1] AS score, pow(2, label) - 1 AS gain,
         row_number() OVER (PARTITION BY qid ORDER BY features[1] DESC, rank DESC, j) - 1 AS pos,
         row_number() OVER (PARTITION BY qid ORDER BY label DESC) - 1 AS ipos
  FROM samples),
q AS (SELECT qid, sum(gain / ln(ipos + 2)) AS idcg FROM o GROUP BY qid),
pr AS (
  SELECT h.qid, h.j AS hj, l.j AS lj,
         2 / (1 + exp(least(greatest(2 * (h.score - l.score), -50), 50))) AS p,
         (h.gain - l.gain) * abs(1 / ln(h.pos + 2) - 1 / ln(l.pos + 2))
           * CASE WHEN q.idcg > 0 THEN 1 / q.idcg ELSE 0 END AS delta
  FROM o h JOIN o l ON h.qid = l.qid AND h.label > l.label JOIN q ON q.qid = h.qid),
per AS (
  SELECT qid, j, sum(pl) AS lam, sum(pw) AS wt FROM (
    SELECT qid, hj AS j, p * delta AS pl, p * (2 - p) * delta AS pw FROM pr
    UNION ALL SELECT qid, lj AS j, -p * delta, p * (2 - p) * delta FROM pr) GROUP BY qid, j),
tt AS (SELECT qid, sum(2 * p * delta) AS t FROM pr GROUP BY qid)
SELECT o.qid, o.rank, o.label, o.score,
       coalesce(per.lam, 0) * CASE WHEN tt.t > 0 THEN 10 * ln(1 + tt.t) / tt.t ELSE 1 END AS lambda,
       coalesce(per.wt, 0) * CASE WHEN tt.t > 0 THEN 10 * ln(1 + tt.t) / tt.t ELSE 1 END AS weight
FROM o LEFT JOIN per ON per.j = o.j LEFT JOIN tt ON tt.qid = o.qid
"""
