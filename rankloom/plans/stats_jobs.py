"""Statistics jobs over click samples, ad requests, ratings and ranking vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_utc, utc_year
from ..functions.sql import register_functions
from ..operators import stats as ST
from ..operators.relational import dense_index
from ..session import read_table
from ..sources.ranking_text import ranking_samples

SAMPLE_NUMERIC = ["score", "lengthweight", "logplaytimes", "logsearchtimes", "new", "fee", "categoryweight"]
AD_CATEGORIES = [f"cat_{i}" for i in range(9)]
AD_NUMERICS = [f"num_{i}" for i in range(8)]
# Split of the click-prediction jobs: seed and test share (80/20).
SPLIT_SEED = 37
TEST_SHARE = 0.2
# Support above which a categorical value counts as frequent.
FREQUENT_SUPPORT = 0.3


#: Titles, mean description length and mean year weight per category, over the view ``titles``.
CATEGORY_REPORT = """
SELECT category_name, count(*) AS titles, avg(text_length(description)) AS mean_length, avg(year_weight(published)) AS mean_year_weight
FROM titles GROUP BY category_name
"""


def sql_function_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A report in SQL text that calls the library's own functions."""
    register_functions(spark)
    titles = read_table(spark, data_dir, "catalog")
    titles.withColumn("published", utc_year(parse_utc(F.col("pubdate")))).createOrReplaceTempView("titles")
    return spark.sql(CATEGORY_REPORT)


def sample_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distinct values, mean, stddev, extremes and arg-max title of the click-sample numerics."""
    return ST.profile(read_table(spark, data_dir, "search_samples"), SAMPLE_NUMERIC, "mediaid")


def _with_category(spark, data_dir):
    s = read_table(spark, data_dir, "search_samples")
    names = read_table(spark, data_dir, "catalog").select(F.col("objid").alias("mediaid"), "category_name")
    return s.join(names, "mediaid", "left")


def category_position_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency counts of shown titles' category against display position."""
    return _with_category(spark, data_dir).groupBy("category_name", "rank").agg(F.count(F.lit(1)).alias("n"))


def clicks_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per category at positions 1..10 (and all others) as a wide table, empty cells 0."""
    df = _with_category(spark, data_dir)
    slot = F.when(F.col("rank").between(1, 10), F.concat(F.lit("p"), F.col("rank").cast("string"))).otherwise("p_other")
    cols = [f"p{i}" for i in range(1, 11)] + ["p_other"]
    wide = (df.select("category_name", slot.alias("slot"), F.coalesce("score", F.lit(0.0)).alias("clicks"))
            .groupBy("category_name").pivot("slot", cols).agg(F.sum("clicks")))
    return wide.na.fill(0.0, cols).select("category_name", *[F.col(c).cast("double") for c in cols])


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad categorical values held by more than 30% of requests (exact counts)."""
    return ST.frequent_values(read_table(spark, data_dir, "ad_requests"), AD_CATEGORIES, FREQUENT_SUPPORT)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson, Spearman and covariance between every pair of click-sample features."""
    return ST.correlation_table(read_table(spark, data_dir, "search_samples"), SAMPLE_NUMERIC)


def ranking_vector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dimension mean, variance, L1 and L2 norms, non-zeros and extremes of ranking vectors."""
    rows, _ = ranking_samples(spark, data_dir)
    long = rows.select(F.posexplode("features").alias("d", "x"))
    return long.groupBy((F.col("d") + 1).cast("int").alias("dim")).agg(
        F.avg("x").alias("mean"), F.var_samp("x").alias("variance"), F.sum(F.abs("x")).alias("l1"),
        F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("l2"),
        F.count(F.when(F.col("x") != 0, 1)).alias("nonzeros"), F.min("x").alias("min"), F.max("x").alias("max"))


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goodness of fit of ad positions against uniform, and independence of click and position."""
    ads = read_table(spark, data_dir, "ad_requests")
    counts = ads.groupBy("banner_pos").agg(F.count(F.lit(1)).alias("o"))
    fit = counts.agg(F.sum("o").alias("n"), F.count(F.lit(1)).alias("k"),
                     F.sum(F.col("o") * F.col("o")).alias("sq")).first()
    n, k = fit["n"], fit["k"]
    e = n / k
    fit_stat = float(fit["sq"] / e - n)
    ind = ST.chi_square_independence(ads, ["banner_pos"], "label").first()
    rows = [("fit", fit_stat, int(k - 1), ST.chi2_sf(fit_stat, k - 1)),
            ("independence", float(ind["statistic"]), int(ind["dof"]), ST.chi2_sf(ind["statistic"], ind["dof"]))]
    return spark.createDataFrame(rows, "test string, statistic double, dof int, p_value double")


def chi_square_feature_selection(spark: SparkSession, data_dir: str, n_select: int = 5) -> DataFrame:
    """Chi-square dependence of each categorical ad feature on the click label; the top 5 are selected."""
    ads = read_table(spark, data_dir, "ad_requests")
    feats = ["slot", "banner_pos", "conn_type"] + AD_CATEGORIES
    scored = ST.with_p_values(ST.chi_square_independence(ads, feats, "label"))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("p_value").asc_nulls_last(), F.col("statistic").desc(), F.col("feature"))
    return scored.withColumn("selected", F.row_number().over(w) <= n_select).select(
        "feature", "statistic", "dof", "p_value", "selected")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, error rate, precision and recall of the rule 'num_2 > 20 means click'."""
    ads = read_table(spark, data_dir, "ad_requests")
    pred = F.when(F.col("num_2") > 20, 1).otherwise(0)
    a = ads.select(pred.alias("p"), "label").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("p") == F.col("label"), 1).otherwise(0)).alias("ok"),
        F.sum(F.when((F.col("p") == 1) & (F.col("label") == 1), 1).otherwise(0)).alias("tp"),
        F.sum("p").alias("pp"), F.sum("label").alias("ap"))
    acc = F.col("ok") / F.col("n")
    return a.select("n", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("error_rate"),
                    F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).alias("precision"),
                    F.when(F.col("ap") > 0, F.col("tp") / F.col("ap")).alias("recall"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE and R-squared of predicting each rating by its item's mean rating."""
    r = read_table(spark, data_dir, "ratings").select("item_id", F.col("rating").cast("double").alias("y"))
    means = r.groupBy("item_id").agg(F.avg("y").alias("p"))
    j = r.join(means, "item_id")
    mean_y = r.agg(F.avg("y")).first()[0]
    a = j.agg(F.count(F.lit(1)).alias("n"), F.sum(F.pow(F.col("y") - F.col("p"), 2)).alias("sse"),
              F.sum(F.pow(F.col("y") - F.lit(mean_y), 2)).alias("sst"))
    mse = F.col("sse") / F.col("n")
    return a.select("n", mse.alias("mse"), F.sqrt(mse).alias("rmse"),
                    (F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points, AUC and F1-best threshold of the raw score num_2 for ad clicks."""
    ads = read_table(spark, data_dir, "ad_requests")
    return ST.roc_points(ads, "num_2", F.col("label") == 1)


def split_sides(df: DataFrame, key: str, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Repeatable train/test sides: rows ordered by a seeded hash of the key, the first
    round(test_share * n) go to test.  Depends only on key values, not on partitioning."""
    n = df.select(key).distinct().count()
    n_test = int(test_share * n + 0.5)
    h = df.select(key).distinct().withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = dense_index(h, ["_h", key], "_i")
    return ranked.select(key, F.when(F.col("_i") < n_test, "test").otherwise("train").alias("side"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 split of ad requests (seed 37)."""
    return split_sides(read_table(spark, data_dir, "ad_requests"), "req_id")


def category_day_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every pair of categories' daily rating counts (March 2026, UTC)."""
    r = read_table(spark, data_dir, "ratings")
    cat = read_table(spark, data_dir, "catalog").select(F.col("objid").alias("item_id"), "category_id")
    day = F.floor(F.col("rated_at") / 86400).cast("int") - F.lit(20513)  # 20513 = days to 2026-03-01
    counts = (r.join(cat, "item_id").select("category_id", day.alias("d")).where(F.col("d").between(0, 30))
              .groupBy("category_id", "d").agg(F.count(F.lit(1)).cast("double").alias("c")))
    # 31 day rows per category, generated by explode; bounded by the catalog's category count.
    days = cat.select("category_id").distinct().select("category_id", F.explode(F.sequence(F.lit(0), F.lit(30))).alias("d"))
    grid = days.join(counts, ["category_id", "d"], "left")
    vec = grid.select("category_id", "d", F.coalesce("c", F.lit(0.0)).alias("c"))
    a = vec.select(F.col("category_id").alias("cat_a"), "d", F.col("c").alias("x"))
    b = vec.select(F.col("category_id").alias("cat_b"), "d", F.col("c").alias("y"))
    pairs = a.join(b, "d").where(F.col("cat_a") > F.col("cat_b"))
    return pairs.groupBy("cat_a", "cat_b").agg(F.corr("x", "y").alias("pearson")).select(
        "cat_a", "cat_b", F.when(~F.isnan("pearson"), F.col("pearson")).alias("pearson"))


# ------------------------------------------------------------------ result SQL (DuckDB), compared with the jobs by the tests

CATEGORY_POSITION_CROSSTAB_SQL = """
SELECT c.category_name, s.rank, count(*) AS n FROM search_samples s LEFT JOIN catalog c ON c.objid = s.mediaid
GROUP BY c.category_name, s.rank
"""

CLICKS_PIVOT_SQL = """
SELECT c.category_name,
  """ + ",\n  ".join(f"coalesce(sum(CASE WHEN s.rank = {i} THEN coalesce(s.score, 0) END), 0) AS p{i}" for i in range(1, 11)) + """,
  coalesce(sum(CASE WHEN s.rank IS NULL OR s.rank NOT BETWEEN 1 AND 10 THEN coalesce(s.score, 0) END), 0) AS p_other
FROM search_samples s LEFT JOIN catalog c ON c.objid = s.mediaid GROUP BY c.category_name
"""

FREQUENT_VALUES_SQL = """
WITH u AS (UNPIVOT (SELECT """ + ", ".join(AD_CATEGORIES) + """ FROM ad_requests) ON """ + ", ".join(AD_CATEGORIES) + """
           INTO NAME "column" VALUE value),
c AS (SELECT "column", value, count(*) AS count FROM u GROUP BY ALL)
SELECT "column", value, count, count / (SELECT count(*) FROM ad_requests) AS share FROM c
WHERE count / (SELECT count(*) FROM ad_requests) > 0.3
"""

RANKING_VECTOR_SUMMARY_SQL_TAIL = """,
e AS (SELECT unnest(range(1, 21)) AS dim, unnest(features) AS x FROM samples)
SELECT CAST(dim AS INT) AS dim, avg(x) AS mean, var_samp(x) AS variance, sum(abs(x)) AS l1, sqrt(sum(x * x)) AS l2,
       count(*) FILTER (WHERE x <> 0) AS nonzeros, min(x) AS min, max(x) AS max
FROM e GROUP BY dim
"""

CLASSIFICATION_METRICS_SQL = """
WITH p AS (SELECT label, CASE WHEN num_2 > 20 THEN 1 ELSE 0 END AS p FROM ad_requests)
SELECT count(*) AS n, avg(CASE WHEN p = label THEN 1.0 ELSE 0 END) AS accuracy,
       1 - avg(CASE WHEN p = label THEN 1.0 ELSE 0 END) AS error_rate,
       sum(CASE WHEN p = 1 AND label = 1 THEN 1 ELSE 0 END) / nullif(sum(p), 0) AS precision,
       sum(CASE WHEN p = 1 AND label = 1 THEN 1 ELSE 0 END) / nullif(sum(label), 0) AS recall
FROM p
"""

REGRESSION_METRICS_SQL = """
WITH m AS (SELECT item_id, avg(rating) AS p FROM ratings GROUP BY item_id),
j AS (SELECT CAST(r.rating AS DOUBLE) AS y, m.p FROM ratings r JOIN m USING (item_id))
SELECT count(*) AS n, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse,
       1 - sum((y - p) * (y - p)) / sum((y - (SELECT avg(y) FROM j)) * (y - (SELECT avg(y) FROM j))) AS r2
FROM j
"""

ROC_CURVE_SQL = """
WITH g AS (SELECT CAST(num_2 AS DOUBLE) AS t, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS tp,
                  sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS fp FROM ad_requests GROUP BY 1),
tot AS (SELECT sum(tp) AS p, sum(fp) AS n FROM g),
c AS (SELECT t, tp, fp, sum(tp) OVER (ORDER BY t DESC) AS ctp, sum(fp) OVER (ORDER BY t DESC) AS cfp FROM g),
pts AS (SELECT t, ctp / (SELECT p FROM tot) AS tpr, cfp / (SELECT n FROM tot) AS fpr,
               CASE WHEN ctp > 0 THEN 2 * (ctp / (ctp + cfp)) * (ctp / (SELECT p FROM tot))
                    / ((ctp / (ctp + cfp)) + (ctp / (SELECT p FROM tot))) ELSE 0 END AS f1,
               (fp / (SELECT n FROM tot)) * (ctp - tp / 2.0) / (SELECT p FROM tot) AS a FROM c),
best AS (SELECT t FROM pts ORDER BY f1 DESC, t DESC LIMIT 1)
SELECT t AS threshold, tpr, fpr, f1, (SELECT sum(a) FROM pts) AS auc, t = (SELECT t FROM best) AS is_best FROM pts
UNION ALL SELECT NULL, 0, 0, 0, (SELECT sum(a) FROM pts), false
"""

SAMPLE_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column, count(*) AS n_rows, count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values,
       avg({c}) AS mean, stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max,
       (SELECT min(mediaid) FROM search_samples WHERE {c} = (SELECT max({c}) FROM search_samples)) AS arg_max
FROM search_samples""" for c in SAMPLE_NUMERIC)

CATEGORY_DAY_CORRELATIONS_SQL = """
WITH c AS (SELECT DISTINCT category_id FROM catalog),
d AS (SELECT unnest(range(31)) AS d),
n AS (SELECT k.category_id, CAST(floor(r.rated_at / 86400) AS INT) - 20513 AS d, count(*) AS c
      FROM ratings r JOIN catalog k ON k.objid = r.item_id GROUP BY ALL),
v AS (SELECT c.category_id, d.d, CAST(coalesce(n.c, 0) AS DOUBLE) AS c FROM c CROSS JOIN d
      LEFT JOIN n ON n.category_id = c.category_id AND n.d = d.d)
SELECT a.category_id AS cat_a, b.category_id AS cat_b,
       CASE WHEN stddev_pop(a.c) > 0 AND stddev_pop(b.c) > 0 THEN corr(a.c, b.c) END AS pearson
FROM v a JOIN v b ON a.d = b.d AND a.category_id > b.category_id GROUP BY ALL
"""

SQL_FUNCTION_REPORT_SQL = """
SELECT category_name, count(*) AS titles, avg(length(description)) AS mean_length,
       avg(1 / (1 + exp(5 - 10 * (year(try_strptime(pubdate, '%Y-%m-%d %H:%M:%S')) - 1950) / 68.0))) AS mean_year_weight
FROM catalog GROUP BY category_name
"""
