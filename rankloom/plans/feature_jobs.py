"""Feature jobs: scaling, bucketing, expansion, indexing, encoding, binning and sampling.

Per-dimension statistics are aggregates over the data whose size is the
vector width (20), so they are collected to the driver and applied back as
literal arrays inside column expressions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ranking as R
from ..operators import stats as ST
from ..operators.relational import dense_index
from ..session import read_table, run_dir
from ..sources.ranking_text import ranking_samples
from ..sources.text_files import read_numbered_text, write_ordered_text
from .stats_jobs import AD_CATEGORIES, AD_NUMERICS

# Training cut of the category encoder: requests before 2026-03-25 00h ('yyMMddHH').
ENCODER_TRAIN_BEFORE = "26032500"
# Fixed splits of the play-count buckets.
PLAY_SPLITS = [-math.inf, 2.0, 4.0, 6.0, 8.0, math.inf]
# Quantile accuracy: relative rank error 1/2000, well inside the 0.01 bin-size tolerance.
QUANTILE_ACCURACY = 2000


def _arr(values, cast="double"):
    return F.array(*[F.lit(None).cast(cast) if v is None else F.lit(float(v)) for v in values])


def _dim_stats(rows: DataFrame, width: int):
    long = rows.select(F.posexplode("features").alias("d", "x"))
    st = long.groupBy("d").agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.stddev_samp("x").alias("sd"))
    got = {r["d"]: r for r in st.collect()}
    return ([got[i]["lo"] for i in range(width)], [got[i]["hi"] for i in range(width)],
            [got[i]["sd"] for i in range(width)])


def feature_scaling(spark: SparkSession, data_dir: str, width: int = 20) -> DataFrame:
    """Min-max to [0, 1], unit standard deviation (no centring), unit L1 and L-infinity norms."""
    rows, _ = ranking_samples(spark, data_dir, width)
    lo, hi, sd = _dim_stats(rows, width)
    x = F.col("features")
    lo_a, hi_a, sd_a = _arr(lo), _arr(hi), _arr([s or 0.0 for s in sd])
    minmax = F.transform(x, lambda v, i: F.when(F.get(hi_a, i) == F.get(lo_a, i), F.lit(0.5))
                         .otherwise((v - F.get(lo_a, i)) / (F.get(hi_a, i) - F.get(lo_a, i))))
    scaled = F.transform(x, lambda v, i: F.when(F.get(sd_a, i) == 0, F.lit(0.0)).otherwise(v / F.get(sd_a, i)))
    l1n = F.aggregate(x, F.lit(0.0), lambda a, v: a + F.abs(v))
    linf = F.aggregate(x, F.lit(0.0), lambda a, v: F.greatest(a, F.abs(v)))
    return rows.select(
        "qid", "rank", minmax.alias("minmax"), scaled.alias("scaled"),
        F.transform(x, lambda v: F.when(l1n > 0, v / l1n).otherwise(F.lit(0.0))).alias("l1"),
        F.transform(x, lambda v: F.when(linf > 0, v / linf).otherwise(F.lit(0.0))).alias("linf"))


def feature_expansion(spark: SparkSession, data_dir: str, width: int = 20) -> DataFrame:
    """Binarised features, degree-2 products of the first three, orthonormal DCT-II and position weights."""
    rows, _ = ranking_samples(spark, data_dir, width)
    x = F.col("features")
    x1, x2, x3 = F.get(x, 0), F.get(x, 1), F.get(x, 2)
    poly = F.array(x1, x1 * x1, x2, x1 * x2, x2 * x2, x3, x1 * x3, x2 * x3, x3 * x3)
    n = width

    def dct_k(k):
        s = F.when(k == 0, F.lit(math.sqrt(1.0 / n))).otherwise(F.lit(math.sqrt(2.0 / n)))
        total = F.aggregate(F.sequence(F.lit(0), F.lit(n - 1)), F.lit(0.0),
                            lambda acc, i: acc + F.get(x, i) * F.cos(F.lit(math.pi) * (i + 0.5) * k / n))
        return s * total

    dct = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), dct_k)
    return rows.select(
        "qid", "rank", F.transform(x, lambda v: F.when(v > 0.5, 1.0).otherwise(0.0)).alias("binary"),
        poly.alias("poly"), dct.alias("dct"),
        F.transform(x, lambda v, i: v * (i + 1) / float(n)).alias("weighted"))


def vector_indexing(spark: SparkSession, data_dir: str, width: int = 20, max_categories: int = 4) -> DataFrame:
    """Dimensions with at most 4 distinct values become categorical: values replaced by their index."""
    rows, _ = ranking_samples(spark, data_dir, width)
    pairs = rows.select(F.posexplode("features").alias("d", "x")).distinct()
    small = pairs.groupBy("d").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= max_categories)
    values = pairs.join(small, "d", "left_semi").groupBy("d").agg(F.array_sort(F.collect_list("x")).alias("v"))
    cats = {r["d"]: r["v"] for r in values.collect()}
    table = F.array(*[_arr(cats.get(i, [])) for i in range(width)])
    is_cat = [i in cats for i in range(width)]
    flags = F.array(*[F.lit(b) for b in is_cat])
    indexed = F.transform("features", lambda v, i: F.when(
        F.get(flags, i), (F.array_position(F.get(table, i), v) - 1).cast("double")).otherwise(v))
    dims = F.array(*[F.lit(i + 1) for i in range(width) if is_cat[i]]).cast("array<int>")
    return rows.select("qid", "rank", indexed.alias("indexed"), dims.alias("categorical_dims"))


def principal_components(rows: DataFrame, width: int, k: int) -> np.ndarray:
    """Top-k eigenvectors of the sample covariance, each signed so its largest-magnitude loading is positive.

    The width x width sums of products are one aggregate; the eigen-decomposition
    runs on that small matrix on the driver.
    """
    x = F.col("features")
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(F.get(x, i)).alias(f"s{i}") for i in range(width)]
    aggs += [F.sum(F.get(x, i) * F.get(x, j)).alias(f"p{i}_{j}") for i in range(width) for j in range(i, width)]
    a = rows.agg(*aggs).first()
    n = a["n"]
    mean = np.array([a[f"s{i}"] / n for i in range(width)])
    cov = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            cov[i, j] = cov[j, i] = (a[f"p{i}_{j}"] - n * mean[i] * mean[j]) / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order].T
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    return comps


def pca_projection(spark: SparkSession, data_dir: str, width: int = 20, k: int = 3) -> DataFrame:
    """Uncentred ranking vectors projected onto their first three principal components."""
    rows, _ = ranking_samples(spark, data_dir, width)
    comps = principal_components(rows, width, k)
    def dot(comp):
        weights = _arr(comp)
        return F.aggregate(F.sequence(F.lit(0), F.lit(width - 1)), F.lit(0.0),
                           lambda acc, i: acc + F.get("features", i) * F.get(weights, i))

    pcs = F.array(*[dot(c) for c in comps])
    return rows.select("qid", "rank", pcs.alias("pc"))


def feature_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts at fixed splits and search counts in four equal-frequency buckets."""
    from pyspark.ml.feature import Bucketizer, QuantileDiscretizer
    rows = R.reduce_click_samples(read_table(spark, data_dir, "search_samples"))
    b = Bucketizer(splits=PLAY_SPLITS, inputCol="logplaytimes", outputCol="pb").transform(rows)
    q = QuantileDiscretizer(numBuckets=4, inputCol="logsearchtimes", outputCol="sb", relativeError=1e-4).fit(b)
    out = q.transform(b)
    return out.select("keyid", "mediaid", F.col("pb").cast("int").alias("play_bucket"),
                      F.col("sb").cast("int").alias("search_bucket"))


def encode_categories(train: DataFrame, df: DataFrame, cols: list[str], out_path: str | None = None):
    """Ordinal codes per (column position, value) learned on ``train``; unseen values get 0.

    Codes are dense ids over the distinct training pairs sorted by position then
    value, starting at 1.  Returns (codes table, per-row code arrays keyed by req_id).
    """
    pairs = unpivot_positions(train, cols).select("p", "value").distinct()
    codes = dense_index(pairs, ["p", "value"], "_i").select("p", "value", (F.col("_i") + 1).alias("code"))
    if out_path:
        codes.write.mode("overwrite").parquet(out_path)
        codes = df.sparkSession.read.parquet(out_path)
    long = unpivot_positions(df.select("req_id", *cols), cols, keep=["req_id"])
    coded = long.join(codes, ["p", "value"], "left").select("req_id", "p", F.coalesce("code", F.lit(0)).alias("code"))
    arrays = coded.groupBy("req_id").agg(F.array_sort(F.collect_list(F.struct("p", "code"))).alias("_c"))
    # Arrays of numbers take far more memory than their compressed file, by which a join would send them to every executor.
    return codes, arrays.select("req_id", F.transform("_c", lambda s: s["code"]).alias("cat_ids")).hint("merge")


def unpivot_positions(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    exprs = F.array(*[F.struct(F.lit(i).alias("p"), F.col(c).alias("value")) for i, c in enumerate(cols)])
    return df.select(*keep, F.inline(exprs))


def clipped_numerics(cols: list[str]):
    return F.array(*[F.greatest(F.col(c).cast("double"), F.lit(0.0)) for c in cols])


def category_encoding(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ad categories as ordinal codes learned on the training period (unseen = 0), clipped numerics."""
    ads = read_table(spark, data_dir, "ad_requests")
    target = out_dir or run_dir(spark, "category_encoding")
    _, arrays = encode_categories(ads.where(F.col("hour") < ENCODER_TRAIN_BEFORE), ads, AD_CATEGORIES,
                                  f"{target}/codes")
    return ads.select("req_id", "label", clipped_numerics(AD_NUMERICS).alias("nums")).join(
        arrays, "req_id").select("req_id", "label", "cat_ids", "nums")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input stage: R formula assembly, a vector slice and a SQL-derived column."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import RFormula, SQLTransformer, VectorSlicer
    from pyspark.ml.functions import vector_to_array
    ads = read_table(spark, data_dir, "ad_requests")
    pipe = Pipeline(stages=[
        RFormula(formula="label ~ num_0 + num_1 + num_2 + banner_pos + conn_type",
                 featuresCol="features", labelCol="flabel"),
        VectorSlicer(inputCol="features", outputCol="sliced", indices=[0, 2]),
        SQLTransformer(statement="SELECT *, CAST(num_0 AS BIGINT) + CAST(num_1 AS BIGINT) AS sum01 FROM __THIS__"),
    ])
    out = pipe.fit(ads).transform(ads)
    return out.select("req_id", F.col("flabel").cast("double").alias("label"),
                      vector_to_array("features").alias("features"), vector_to_array("sliced").alias("sliced"),
                      "sum01")


AD_COLUMNS = ["req_id", "label", "hour", "slot", "banner_pos"] + AD_CATEGORIES + ["conn_type"] + AD_NUMERICS + ["tail"]
AD_SCHEMA = ("req_id bigint, label int, hour string, slot int, banner_pos int, "
             + ", ".join(f"{c} string" for c in AD_CATEGORIES)
             + ", conn_type int, " + ", ".join(f"{c} int" for c in AD_NUMERICS) + ", tail int")


def read_ad_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Headerless ad-request CSV under the declared schema; lines with another field count are rejected."""
    lines = spark.read.text(path)
    n_fields = F.size(F.split(F.col("value"), ","))
    good = lines.where(n_fields == len(AD_COLUMNS)).select(F.from_csv("value", AD_SCHEMA).alias("r")).select("r.*")
    bad = lines.where(n_fields != len(AD_COLUMNS)).select(F.col("value").alias("line"))
    return good, bad


def ad_request_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export ad requests as headerless CSV in the click-prediction layout and read them back."""
    ads = read_table(spark, data_dir, "ad_requests").select(*AD_COLUMNS)
    target = out_dir or run_dir(spark, "ad_request_csv_roundtrip")
    ads.write.mode("overwrite").option("header", "false").csv(f"{target}/csv")
    good, bad = read_ad_csv(spark, f"{target}/csv")
    bad.write.mode("overwrite").parquet(f"{target}/rejects")
    return good


def feature_bins(spark: SparkSession, data_dir: str, width: int = 20, n_bins: int = 64,
                 out_dir: str | None = None) -> DataFrame:
    """Per-feature quantile thresholds (at most 63) and every sample's features as small bin numbers.

    Thresholds are distinct values of ``percentile_approx`` at k/64; a value's
    bin is the number of thresholds strictly below it, so bin <= t means
    value <= threshold t.  The threshold table is width x 63 at most.
    """
    rows, _ = ranking_samples(spark, data_dir, width)
    long = rows.select(F.posexplode("features").alias("d", "x"))
    qs = [k / n_bins for k in range(1, n_bins)]
    th = long.groupBy("d").agg(F.percentile_approx("x", qs, QUANTILE_ACCURACY).alias("t"))
    got = {r["d"]: sorted(set(r["t"])) for r in th.collect()}
    target = out_dir or run_dir(spark, "feature_bins")
    spark.createDataFrame([(d + 1, i, float(v)) for d, ts in got.items() for i, v in enumerate(ts)],
                          "feature int, bin int, threshold double").write.mode("overwrite").parquet(f"{target}/thresholds")
    table = F.array(*[_arr(got.get(i, [])) for i in range(width)])
    bins = F.transform("features", lambda v, i: F.size(F.filter(F.get(table, i), lambda t: t < v)).cast("smallint"))
    return rows.select("qid", "rank", bins.alias("bins"))


def best_root_splits(spark: SparkSession, data_dir: str, width: int = 20, min_rows: int = 50) -> DataFrame:
    """Best split threshold per feature of one node (all rows), by gradient-sum gain.

    Per (feature, value) counts and gradient sums are running-summed in value
    order with ``sorted_running_sums`` (range partitions, no single-partition
    window), giving left/right sums for every candidate threshold.
    """
    rows, _ = ranking_samples(spark, data_dir, width)
    mean_label = rows.agg(F.avg("label")).first()[0]
    g = rows.select(F.posexplode("features").alias("d", "x"), (F.col("label") - F.lit(mean_label)).alias("g"))
    per = g.groupBy((F.col("d") + 1).alias("feature"), F.col("x").alias("threshold")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("g").alias("s"))
    cum = sorted_running_in_groups(per, "feature", "threshold", ["n", "s"])
    tot = per.groupBy("feature").agg(F.sum("n").alias("tot_n"), F.sum("s").alias("tot_s"))
    j = cum.join(tot, "feature")
    nl, sl = F.col("cum_n"), F.col("cum_s")
    nr, sr = F.col("tot_n") - nl, F.col("tot_s") - sl
    gain = (F.try_divide(sl * sl, nl) + F.try_divide(sr * sr, nr)
            - F.try_divide(F.col("tot_s") * F.col("tot_s"), F.col("tot_n")))
    cand = j.where((nl >= min_rows) & (nr >= min_rows)).select(
        "feature", "threshold", gain.alias("gain"), nl.cast("long").alias("n_left"), nr.cast("long").alias("n_right"),
        F.try_divide(sl, nl).alias("left_value"), F.try_divide(sr, nr).alias("right_value"))
    best = cand.groupBy("feature").agg(F.max(F.struct(F.col("gain"), (-F.col("threshold")).alias("nt"))).alias("b"))
    return cand.join(best, "feature").where(
        (F.col("gain") == F.col("b.gain")) & (F.col("threshold") == -F.col("b.nt"))).select(
        F.col("feature").cast("int"), "threshold", "gain", "n_left", "n_right", "left_value", "right_value")


def sorted_running_in_groups(df: DataFrame, group: str, order: str, cols: list[str]) -> DataFrame:
    """Running sums of ``cols`` within each ``group`` in ``order``, via one global ordered running sum."""
    glob = ST.sorted_running_sums(df, [F.col(group), F.col(order)], cols, prefix="_g_")
    ends = glob.groupBy(group).agg(
        *[F.max(F.struct(F.col(f"_g_{cols[0]}").alias("k"), F.col(f"_g_{c}").alias("v"))).alias(f"_e_{c}")
          for c in cols], *[F.sum(c).alias(f"_t_{c}") for c in cols])
    out = glob.join(ends, group)
    # The last row of a group has the largest running value of the first (positive) column.
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_g_{c}") - (F.col(f"_e_{c}")["v"] - F.col(f"_t_{c}")))
    return out.select(*df.columns, *[f"cum_{c}" for c in cols])


def query_sampling(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = 7) -> DataFrame:
    """Exactly floor(fraction * n) whole query groups, chosen by a seeded hash order (partition-independent)."""
    rows, _ = ranking_samples(spark, data_dir)
    qids = rows.select("qid").distinct().withColumn("_h", F.xxhash64(F.lit(seed), F.col("qid")))
    n = qids.count()
    keep = dense_index(qids, ["_h", "qid"], "_i").where(F.col("_i") < int(math.floor(fraction * n)))
    return rows.join(keep.select("qid"), "qid", "left_semi").select("qid", "rank", "label")


def row_resampling(spark: SparkSession, data_dir: str, ratio: float = 2.5) -> DataFrame:
    """floor(ratio * n) rows where output row k copies input row k mod n (a prefix when ratio < 1)."""
    rows, _ = ranking_samples(spark, data_dir)
    n = rows.count()
    total = int(math.floor(ratio * n))
    if total == 0:
        return rows.select(F.lit(0).cast("long").alias("k"), "qid", "rank", "label",
                           F.lit(0.0).alias("init_score")).limit(0)
    ks = F.when(F.col("j") < total, F.sequence(F.col("j").cast("bigint"), F.lit(total - 1).cast("bigint"),
                                               F.lit(n).cast("bigint"))).otherwise(
        F.array().cast("array<bigint>"))
    return rows.select(F.explode(ks).alias("k"), "qid", "rank", "label", F.lit(0.0).alias("init_score"))


def feature_sampling(spark: SparkSession, data_dir: str, trees: int = 100, fraction: float = 0.5,
                     seed: int = 11) -> DataFrame:
    """Per tree, each feature kept independently with probability ``fraction`` (seeded hash draw)."""
    rows, _ = ranking_samples(spark, data_dir, width=None)
    width = rows.select(F.size("features")).first()[0] or 0
    grid = spark.range(1, trees + 1).select(F.col("id").cast("int").alias("tree"),
                                            F.explode(F.sequence(F.lit(1), F.lit(width))).alias("feature"))
    u = F.pmod(F.xxhash64(F.lit(seed), "tree", "feature"), F.lit(1 << 30)) / float(1 << 30)
    return grid.where(u < fraction).select("tree", "feature")


def libsvm_lines(rows: DataFrame) -> DataFrame:
    nz = F.filter(F.transform("features", lambda v, i: F.struct((i + 1).alias("i"), v.alias("v"))),
                  lambda s: s["v"] != 0)
    pairs = F.transform(nz, lambda s: F.concat(s["i"].cast("string"), F.lit(":"), s["v"].cast("string")))
    lab = F.col("label").cast("double").cast("string")
    return rows.select("j", F.concat_ws(" ", lab, F.array_join(pairs, " ")).alias("libsvm"),
                       F.concat(lab, F.lit(","), F.array_join(F.transform("features", lambda v: v.cast("string")), " "))
                       .alias("labelled"))


def parse_libsvm(lines: DataFrame, width: int) -> DataFrame:
    toks = F.split(F.trim(F.col("value")), " +")
    pairs = F.transform(F.slice(toks, F.lit(2), F.size(toks)), lambda p: F.struct(
        F.substring_index(p, ":", 1).cast("int").alias("i"), F.substring_index(p, ":", -1).cast("double").alias("v")))
    dense = F.transform(F.sequence(F.lit(1), F.lit(width)),
                        lambda k: F.coalesce(F.get(F.filter(pairs, lambda s: s["i"] == k), 0)["v"], F.lit(0.0)))
    return lines.select("j", F.get(toks, 0).cast("double").alias("label"), dense.alias("features"))


def parse_labelled(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), ",", 2)
    return lines.select("j", F.get(parts, 0).cast("double").alias("label"),
                        F.transform(F.split(F.get(parts, 1), " "), lambda v: v.cast("double")).alias("features"))


def libsvm_roundtrip(spark: SparkSession, data_dir: str, width: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Write ranking samples as LIBSVM and as 'label,f1 f2 ...' text, then read both back by line."""
    rows, _ = ranking_samples(spark, data_dir, width)
    width = width or rows.agg(F.max(F.size("features"))).first()[0] or 1
    lines = libsvm_lines(rows)
    target = out_dir or run_dir(spark, "libsvm_roundtrip")
    write_ordered_text(lines, "j", "libsvm", f"{target}/libsvm")
    write_ordered_text(lines, "j", "labelled", f"{target}/labelled")
    sparse = parse_libsvm(read_numbered_text(spark, f"{target}/libsvm"), width)
    dense = parse_labelled(read_numbered_text(spark, f"{target}/labelled"))
    return sparse.select("j", "label", F.col("features").alias("sparse_features")).join(
        dense.select("j", F.col("features").alias("dense_features")), "j")
