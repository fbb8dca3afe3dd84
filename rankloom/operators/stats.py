"""Statistics operators: profiles, contingency tables, correlations, tests and curves.

Results are aggregates; any per-row work is a grouped aggregate or a running
sum over a range-partitioned sort, never a single-partition window over data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint


# ---------------------------------------------------------------- distributions

def chi2_sf(stat: float, dof: int) -> float | None:
    """Upper tail P(X >= stat) of the chi-square distribution with ``dof`` degrees of freedom.

    For whole degrees of freedom the tail is a finite sum of Poisson-like terms; odd
    ones start from the tail of a squared normal value.
    """
    if stat is None or dof is None or dof <= 0:
        return None
    if stat <= 0:
        return 1.0
    half, odd = stat / 2, dof % 2
    steps = (k + odd / 2 for k in range(dof // 2))
    terms = [math.exp(s * math.log(half) - half - math.lgamma(s + 1)) for s in steps]
    return min(1.0, math.fsum([*terms, math.erfc(math.sqrt(half)) if odd else 0.0]))


# ---------------------------------------------------------------- ordered running sums

def sorted_running_sums(df: DataFrame, order: list[Column], cols: list[str], prefix: str = "cum_") -> DataFrame:
    """Running sums of ``cols`` over a global order, computed without a single-partition window.

    Rows are range-partitioned and sorted, checkpointed, summed per partition
    (one small row per partition reaches the driver), and each partition adds
    the totals of the partitions before it to its own running sums.
    """
    parted = checkpoint(df.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("_pid", F.spark_partition_id()))
    totals = parted.groupBy("_pid").agg(*[F.sum(c).alias(c) for c in cols]).collect()
    before, bases = [0.0] * len(cols), []
    for row in sorted(totals, key=lambda r: r["_pid"]):
        bases.append((row["_pid"], *before))
        before = [base + (row[c] or 0) for base, c in zip(before, cols)]
    schema = ", ".join(["_pid int", *(f"_base_{i} double" for i in range(len(cols)))])
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = [(F.col(f"_base_{i}") + F.sum(c).over(w)).alias(prefix + c) for i, c in enumerate(cols)]
    return parted.join(F.broadcast(df.sparkSession.createDataFrame(bases, schema)), "_pid").select(*df.columns, *sums)


# ---------------------------------------------------------------- profiles

def profile(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """Per column: rows, non-null count, exact distinct count, mean, sample stddev, min, max
    and the smallest ``id_col`` holding the max.

    One scan for the distinct values, one for everything else.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__nn"), F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd"),
                 F.min(c).alias(f"{c}__min"),
                 F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("v"), (-F.col(id_col)).alias("i"))))
                 .alias(f"{c}__mx")]
    rows = F.array(*[F.struct(
        F.lit(c).alias("column"), "n_rows", F.col(f"{c}__nn").alias("non_null"),
        F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").cast("double").alias("min"),
        F.col(f"{c}__mx.v").cast("double").alias("max"), (-F.col(f"{c}__mx.i")).alias("arg_max")) for c in cols])
    distinct = (unpivot(df, [], cols, cast="double").distinct().groupBy("column").agg(F.count("value").alias("distinct_values")))
    return (df.agg(*aggs).select(F.explode(rows).alias("row")).select("row.*").join(distinct, "column", "left")
            .select("column", "n_rows", "non_null", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
                    "mean", "stddev", "min", "max", "arg_max"))


def unpivot(df: DataFrame, ids: list[str], cols: list[str], name: str = "column", value: str = "value",
            cast: str | None = None) -> DataFrame:
    vals = [(F.col(c).cast(cast) if cast else F.col(c)).alias(c) for c in cols]
    return df.select(*ids, *vals).unpivot(ids, cols, name, value)


def frequent_values(df: DataFrame, cols: list[str], support: float) -> DataFrame:
    """Values of each column whose exact share of all rows exceeds ``support``."""
    n = df.count()
    long = unpivot(df, [], cols, "column", "value", "string")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("column", "value", "count", (F.col("count") / F.lit(float(n))).alias("share")).where(
        F.col("share") > support)


# ---------------------------------------------------------------- correlations

def with_ranks(df: DataFrame, cols: list[str], prefix: str = "rank_") -> DataFrame:
    """Add the average rank of each column's value, up to a constant that is the same for all rows.

    Ranks are worked out over the distinct values and joined back.  Values that more than one row in a thousand has are
    few, so they are broadcast, and their rows are spread over all tasks.
    """
    counts = unpivot(df, [], cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranks = checkpoint(sorted_running_sums(counts, [F.col("column"), F.col("value")], ["n"]))
    common = F.col("n") * F.lit(1000 * len(cols)) > F.lit(ranks.agg(F.sum("n")).first()[0] or 0)
    df = df.withColumn("_row", F.monotonically_increasing_id() + 1)
    for c in cols:
        own = ranks.where(F.col("column") == c).select(F.col("value").alias(c), (F.col("cum_n") - F.col("n") / 2).alias("_rank"), "n")
        often = own.where(common).select(c, F.col("_rank").alias("_often"))
        # Rows with a common value get a key of their own, which no rare value has: n is never below 1, so theirs is 0.
        rare = own.where(~common).select(c, F.col("_rank").alias("_rare"), F.least("n", F.lit(0)).cast("long").alias("_key"))
        df = df.join(F.broadcast(often), c, "left").withColumn("_key", F.when(F.col("_often").isNull(), 0).otherwise(F.col("_row")))
        df = df.join(rare, [c, "_key"], "left").withColumn(prefix + c, F.coalesce("_often", "_rare")).drop("_often", "_rare", "_key")
    return df.drop("_row")


def correlation_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson, Spearman (average ranks for ties) and sample covariance of every ordered column pair.

    Rows with a null in any column are dropped.  Both kinds of correlation come from one product of
    the values and their ranks.  Constant columns give null correlations.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation
    clean = df.select(*[F.col(c).cast("double") for c in cols]).dropna()
    ranked = with_ranks(clean, cols).persist()
    spread = ranked.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first()
    both = VectorAssembler(inputCols=[*cols, *(f"rank_{c}" for c in cols)], outputCol="v").transform(ranked).select("v")
    found = Correlation.corr(both, "v").first()[0].toArray() if spread[0] is not None else None
    ranked.unpersist()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            varied = bool(spread[a] and spread[b])
            pearson = float(found[i, j]) if varied else None
            rows.append((a, b, pearson, float(found[i + len(cols), j + len(cols)]) if varied else None,
                         pearson * spread[a] * spread[b] if varied else None if found is None else 0.0))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, pearson double, spearman double, covariance double")


# ---------------------------------------------------------------- chi-square

def chi_square_independence(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Pearson chi-square statistic and dof of each feature x label contingency table.

    statistic = n * sum(o^2 / (row_total * col_total)) - n over observed cells,
    which equals sum((o - e)^2 / e) over all cells including empty ones.
    """
    long = unpivot(df, [label], features, "feature", "value", "string")
    cells = long.groupBy("feature", "value", label).agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("feature", "value").agg(F.sum("o").alias("r"))
    colt = cells.groupBy("feature", label).agg(F.sum("o").alias("c"))
    tot = cells.groupBy("feature").agg(F.sum("o").alias("n"), F.count_distinct("value").alias("nv"),
                                       F.count_distinct(label).alias("nl"))
    j = cells.join(rows, ["feature", "value"]).join(colt, ["feature", label]).join(tot, "feature")
    stat = j.groupBy("feature", "n", "nv", "nl").agg(
        F.sum(F.col("o") * F.col("o") / (F.col("r") * F.col("c"))).alias("s"))
    return stat.select("feature", (F.col("n") * F.col("s") - F.col("n")).alias("statistic"),
                       ((F.col("nv") - 1) * (F.col("nl") - 1)).cast("int").alias("dof"))


def with_p_values(stats: DataFrame) -> DataFrame:
    """Attach chi-square upper-tail p-values to a small (statistic, dof) result table."""
    rows = [r.asDict() for r in stats.collect()]
    for r in rows:
        r["p_value"] = chi2_sf(r["statistic"], r["dof"])
    schema = stats.schema.add("p_value", "double")
    return stats.sparkSession.createDataFrame(rows, schema)


# ---------------------------------------------------------------- ROC

def roc_points(df: DataFrame, score: str, positive: Column) -> DataFrame:
    """ROC points per distinct score (descending), AUC, F1 and the F1-best threshold.

    Counts per distinct score are accumulated with ``sorted_running_sums``; the
    trapezoid area is a sum of per-score terms (fp_g/N) * (TP_before + tp_g/2)/P.
    """
    per = df.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.sum(F.when(positive, 1.0).otherwise(0.0)).alias("tp"),
        F.sum(F.when(positive, 0.0).otherwise(1.0)).alias("fp"))
    tot = per.agg(F.sum("tp").alias("P"), F.sum("fp").alias("N")).first()
    big_p, big_n = tot["P"] or 0.0, tot["N"] or 0.0
    cum = sorted_running_sums(per, [F.col("threshold").desc()], ["tp", "fp"])
    tpr = F.col("cum_tp") / F.lit(big_p) if big_p else F.lit(0.0)
    fpr = F.col("cum_fp") / F.lit(big_n) if big_n else F.lit(0.0)
    prec = F.col("cum_tp") / (F.col("cum_tp") + F.col("cum_fp"))
    f1 = F.when((prec + tpr) > 0, F.lit(2.0) * prec * tpr / (prec + tpr)).otherwise(F.lit(0.0))
    area = ((F.col("fp") / F.lit(big_n)) * (F.col("cum_tp") - F.col("tp") / 2.0) / F.lit(big_p)
            if big_p and big_n else F.lit(0.0))
    pts = cum.select("threshold", tpr.alias("tpr"), fpr.alias("fpr"), f1.alias("f1"), area.alias("_a"))
    summary = pts.agg(F.sum("_a").alias("auc"),
                      F.max(F.struct("f1", "threshold")).alias("best")).first()
    auc, best_t = summary["auc"] or 0.0, summary["best"]["threshold"] if summary["best"] else None
    first = df.sparkSession.createDataFrame([(None, 0.0, 0.0, 0.0)], "threshold double, tpr double, fpr double, f1 double")
    allp = first.unionByName(pts.drop("_a"))
    return allp.select("threshold", "tpr", "fpr", "f1", F.lit(auc).alias("auc"),
                       F.coalesce(F.col("threshold") == F.lit(best_t), F.lit(False)).alias("is_best"))


def auc(df: DataFrame, score: str, positive: Column) -> float:
    """Area under the ROC curve of a score (ties handled as in ``roc_points``)."""
    return roc_points(df, score, positive).select("auc").first()[0]
