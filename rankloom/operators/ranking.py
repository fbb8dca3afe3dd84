"""Ranking labels, training targets and ranking metrics on grouped result lists.

A query group is a set of rows sharing a query id; positions are 0-based.
Everything here is expressed with window functions and aggregates over the
group key, so Spark shuffles once on the key and the per-group work streams
through a sort instead of materialising pairs.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.grades import click_grade, exp_gain, ln_discount, log2_discount, log2_discount_sum
from .slices import slices

_PAIRS = 1 << 21  # pairs of rows that are compared at once

FEATURES = ["lengthweight", "logplaytimes", "logsearchtimes", "new", "fee", "categoryweight"]


def reduce_click_samples(samples: DataFrame, last: str = "log_date") -> DataFrame:
    """One row per (keyid, mediaid): exact repeats count once; among differing rows
    the largest score (null as 0) wins, then the smallest rank, then the largest
    features and texts.

    ``max`` over a struct is a declarative aggregate, so Spark combines it
    map-side before the shuffle on (keyid, mediaid).  Spark can't prune the struct:
    a caller that needs no column after ``last`` names it, and the later ones, which
    only decide between rows equal up to there, are neither read nor shuffled.
    """
    ties = [*FEATURES, "srcsearchkey", "title", "log_date"]
    ties = ties[:ties.index(last) + 1]
    clicks = F.coalesce(F.col("score"), F.lit(0.0))
    order = F.struct(
        clicks.alias("clicks"), (-F.col("rank")).alias("neg_rank"),
        *[F.col(c) for c in ties], F.col("rank"),
    )
    best = samples.groupBy("keyid", "mediaid").agg(F.max(order).alias("b"))
    return best.select(
        "keyid", "mediaid",
        F.col("b.rank").alias("rank"), F.col("b.clicks").alias("clicks"),
        *[F.col(f"b.{c}").alias(c) for c in ties],
    )


def position_groups(reduced: DataFrame) -> DataFrame:
    """Add 0-based ``pos`` per keyid by rank ascending, then mediaid."""
    w = Window.partitionBy("keyid").orderBy("rank", "mediaid")
    return reduced.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def one_pass_targets(df: DataFrame, qid: str = "qid", pos: str = "pos", grade: str = "grade") -> DataFrame:
    """One-pass pairwise lambda targets per query group.

    For every pair with grade_i > grade_j, lam = 0.5 * |(g_i - g_j) * (d_i - d_j)| / Z
    is added to i's target and subtracted from j's, with d = 1/log2(pos + 2) and
    Z = d(0) + ... + d(S - 1), S the group's grade sum.  Summed over partners the
    target of row i is 0.5/Z * sum_j (g_i - g_j) * |d_i - d_j|; since d falls with
    the position, |d_i - d_j| is (d_i - d_j) for later rows and (d_j - d_i) for
    earlier ones, so the sum expands into running sums of 1, d, g and g*d along
    the position order.  That is exact, linear per group, and needs no self-join.
    """
    d = log2_discount(F.col(pos))
    g = F.col(grade).cast("double")
    base = df.withColumn("_d", d).withColumn("_g", g).withColumn("_gd", F.col("_g") * F.col("_d"))
    grp = Window.partitionBy(qid)
    before = grp.orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)

    def below(c):
        return F.coalesce(F.sum(c).over(before), F.lit(0.0))

    # What comes after a row is the group's total without the running sum, so no frame is summed anew for each row.
    parts = {"n": F.lit(1.0), "d": F.col("_d"), "g": F.col("_g"), "gd": F.col("_gd")}
    with_sums = base.select(
        "*", *[below(c).alias(f"_{name}b") for name, c in parts.items()],
        *[(F.sum(c).over(grp) - below(c) - c).alias(f"_{name}a") for name, c in parts.items()],
        F.sum(F.col(grade)).over(grp).alias("_S"),
    )
    a = (F.col("_g") * F.col("_d") * F.col("_na") - F.col("_g") * F.col("_da")
         - F.col("_d") * F.col("_ga") + F.col("_gda"))
    b = (F.col("_g") * F.col("_db") - F.col("_g") * F.col("_d") * F.col("_nb")
         - F.col("_gdb") + F.col("_d") * F.col("_gb"))
    z = log2_discount_sum(F.col("_S"))
    target = F.when(F.col("_S") > 0, F.lit(0.5) * (a + b) / z).otherwise(F.lit(0.0))
    return with_sums.withColumn("target", target).drop(
        "_d", "_g", "_gd", "_na", "_da", "_ga", "_gda", "_nb", "_db", "_gb", "_gdb", "_S")


def ltr_training_set(samples: DataFrame) -> DataFrame:
    """Click samples to graded, positioned query groups with one-pass lambda targets."""
    grouped = position_groups(reduce_click_samples(samples))
    graded = grouped.select(
        F.col("keyid").alias("qid"), F.col("mediaid").alias("doc_id"), "pos", "clicks",
        click_grade(F.col("clicks")).alias("grade"), *FEATURES,
    )
    out = one_pass_targets(graded)
    return out.select("qid", "doc_id", "pos", "clicks", "grade", "target", *FEATURES)


# ---------------------------------------------------------------- metrics

def graded_ndcg(df: DataFrame, qid: str = "qid", label: str = "label", score: str = "score",
                tie: str = "rank") -> DataFrame:
    """Whole-list graded NDCG per query with gain 2^l - 1 and discount 1/ln(i + 2).

    The list is ordered by score descending with ties putting the larger ``tie``
    value first; the ideal list sorts labels descending.  A query whose ideal DCG
    is 0 gets NDCG 0 (error 1).
    """
    by_score = Window.partitionBy(qid).orderBy(F.col(score).desc(), F.col(tie).desc())
    by_label = Window.partitionBy(qid).orderBy(F.col(label).desc())
    gain = exp_gain(F.col(label))
    pos = df.select(
        qid, label,
        (gain * ln_discount(F.row_number().over(by_score) - 1)).alias("_dcg"),
        (gain * ln_discount(F.row_number().over(by_label) - 1)).alias("_idcg"),
    )
    agg = pos.groupBy(qid).agg(
        F.count(F.lit(1)).cast("int").alias("n_docs"),
        F.sum("_dcg").alias("dcg"), F.sum("_idcg").alias("idcg"),
    )
    ndcg = F.when(F.col("idcg") > 0, F.col("dcg") / F.col("idcg")).otherwise(F.lit(0.0))
    return agg.select(qid, "n_docs", ndcg.alias("ndcg"), (F.lit(1.0) - ndcg).alias("error"))


def binary_ranking_metrics(df: DataFrame, group: str, pos: str, relevant: Column, k: int = 10) -> DataFrame:
    """Per group: n_docs, n_relevant, NDCG@k with binary gains, precision@k and average precision.

    NDCG uses discount 1/log2(pos + 2) over the first k positions with the ideal
    list putting all relevant rows first; AP averages, over relevant rows, the
    relevant count up to the row divided by (pos + 1).
    """
    w = Window.partitionBy(group).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    rel = F.when(relevant, 1).otherwise(0)
    rows = df.select(group, pos, rel.alias("_rel")).withColumn("_cum", F.sum("_rel").over(w))
    top = F.col(pos) < k
    agg = rows.groupBy(group).agg(
        F.count(F.lit(1)).cast("int").alias("n_docs"),
        F.sum("_rel").cast("int").alias("n_relevant"),
        F.sum(F.when(top & (F.col("_rel") == 1), log2_discount(F.col(pos))).otherwise(0.0)).alias("_dcg"),
        F.sum(F.when(top, F.col("_rel")).otherwise(0)).alias("_hits"),
        F.sum(F.when(F.col("_rel") == 1, F.col("_cum") / (F.col(pos) + 1.0)).otherwise(0.0)).alias("_ap"),
    )
    idcg = log2_discount_sum(F.least(F.col("n_relevant"), F.lit(k)))
    return agg.select(
        group, "n_docs", "n_relevant",
        F.when(F.col("n_relevant") > 0, F.col("_dcg") / idcg).otherwise(0.0).alias(f"ndcg{k}"),
        (F.col("_hits") / float(k)).alias(f"p{k}"),
        F.when(F.col("n_relevant") > 0, F.col("_ap") / F.col("n_relevant")).otherwise(0.0).alias("ap"),
    )


# ---------------------------------------------------------------- LambdaMART gradients

def score_positions(df: DataFrame, qid: str = "qid", score: str = "score", tie: str = "rank",
                    row_id: str | None = None) -> DataFrame:
    """0-based position per query by score descending; ties put the larger ``tie`` first
    (then the smaller ``row_id``, so the order is total and repeatable)."""
    keys = [F.col(score).desc(), F.col(tie).desc()] + ([F.col(row_id)] if row_id else [])
    w = Window.partitionBy(qid).orderBy(*keys)
    return df.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def _pair_chunks(docs: DataFrame, qid: str, chunk: int) -> tuple[DataFrame, DataFrame]:
    """Split each query's pair work into slices of at most ``chunk`` left rows.

    A query of n rows gets ceil(n / chunk) salts: the left side carries
    ``pos % salts`` and the right side is repeated once per salt, so a very
    large query spreads its pairs over many tasks instead of one.
    """
    sizes = docs.groupBy(qid).agg(F.count(F.lit(1)).alias("_n"))
    salts = F.greatest(F.ceil(F.col("_n") / F.lit(chunk)), F.lit(1)).cast("int")
    with_n = docs.join(sizes, qid).withColumn("_salts", salts)
    left = with_n.withColumn("_salt", F.pmod(F.col("pos"), F.col("_salts")))
    right = with_n.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
    return left, right


def lambda_gradients(df: DataFrame, gains: dict[int, float] | None = None, sigma: float = 1.0,
                     qid: str = "qid", label: str = "label", score: str = "score", tie: str = "rank",
                     row_id: str = "j", distance_weight: bool = False, baseline_dcg: Column | None = None,
                     risk_alpha: float = 0.0, secondary_label: str | None = None,
                     secondary_share: float = 0.0, secondary_exclusive: bool = False,
                     chunk: int = 4096) -> DataFrame:
    """Per-row LambdaMART gradient (``lambda``) and weight, normalised per query.

    Rows need ``qid``, ``label``, ``score``, ``tie`` and a unique ``row_id``.  Positions follow score
    descending (ties: larger ``tie`` first), D(i) = 1/ln(i + 2), gains default to
    2^l - 1 and ``inv = 1/maxDCG`` (0 when maxDCG is 0).  For each admitted pair
    (h, l): p = 2/(1 + exp(2*sigma*ds)) with the exponent clamped to [-50, 50],
    delta = gap * |D(pos_h) - D(pos_l)| * inv * (1 - share); lambda_h += p*delta,
    lambda_l -= p*delta, both weights += p*(2-p)*delta.  T = sum of 2*p*delta;
    when T > 0 the query's lambdas and weights are scaled by 10*ln(1+T)/T.

    Optional variants: ``distance_weight`` divides delta by 0.01 + |ds| (unless all
    scores of the query are equal); ``baseline_dcg`` (a column on the rows) with
    ``risk_alpha`` adds alpha * risk to the gap of pairs that risk dropping the
    query below its baseline DCG; ``secondary_label`` with ``secondary_share``
    mixes a second relevance signal in and also admits equal-label pairs.

    Pairs are formed by a self-join on the query id, sliced by ``_pair_chunks``
    so no task holds more than ``chunk`` left rows of one query; each slice's
    pair rows feed straight into a partial aggregate per row.
    """
    def gain(c):
        if gains is None:
            return exp_gain(c)
        expr = None
        for lab, val in sorted(gains.items()):
            expr = (F.when(c == lab, F.lit(float(val))) if expr is None
                    else expr.when(c == lab, F.lit(float(val))))
        return expr.otherwise(F.lit(0.0))

    base = score_positions(df, qid, score, tie, row_id).withColumn("_row", F.col(row_id))
    ideal = Window.partitionBy(qid).orderBy(F.col("_lab").desc())
    per_query = Window.partitionBy(qid)
    cols = [qid, "pos", "_row", F.col(label).alias("_lab"), F.col(score).alias("_score"),
            gain(F.col(label)).alias("_gain"), ln_discount(F.col("pos")).alias("_D")]
    if secondary_label:
        cols += [gain(F.col(secondary_label)).alias("_gain2"), F.col(secondary_label).alias("_lab2")]
    docs = base.select(*cols, *([baseline_dcg.alias("_base")] if baseline_dcg is not None else []))
    docs = docs.withColumn("_idcg", F.sum(F.col("_gain") * ln_discount(F.row_number().over(ideal) - 1)).over(per_query))
    docs = docs.withColumn("_dcg", F.sum(F.col("_gain") * F.col("_D")).over(per_query))
    docs = docs.withColumn("_flat", F.min("_score").over(per_query) == F.max("_score").over(per_query))
    if secondary_label:
        ideal2 = Window.partitionBy(qid).orderBy(F.col("_lab2").desc())
        docs = docs.withColumn(
            "_idcg2", F.sum(F.col("_gain2") * ln_discount(F.row_number().over(ideal2) - 1)).over(per_query))

    left, right = _pair_chunks(docs, qid, chunk)
    h = left.select([F.col(c).alias("h" + c) for c in left.columns])
    lo = right.select([F.col(c).alias("l" + c) for c in right.columns])
    pair_cond = (F.col("h" + qid) == F.col("l" + qid)) & (F.col("h_salt") == F.col("l_salt"))
    if secondary_label and secondary_share > 0:
        admit = (F.col("h_lab") > F.col("l_lab")) | (
            (F.col("h_lab") == F.col("l_lab")) & (F.col("h_gain2") > F.col("l_gain2")))
    else:
        admit = F.col("h_lab") > F.col("l_lab")
    pairs = h.join(lo, pair_cond & admit)

    ds = F.col("h_score") - F.col("l_score")
    gap = F.col("h_gain") - F.col("l_gain")
    pd_ = F.abs(F.col("h_D") - F.col("l_D"))
    inv = F.when(F.col("h_idcg") > 0, F.lit(1.0) / F.col("h_idcg")).otherwise(F.lit(0.0))
    if baseline_dcg is not None and risk_alpha:
        big_b = F.col("h_base") - F.col("h_dcg")
        small_b = F.when(pd_ > 0, big_b / pd_).otherwise(F.lit(0.0))
        risk = (F.when(big_b > 0, F.when((ds <= 0) & (gap > small_b), small_b).otherwise(gap))
                .when(ds > 0, small_b + gap).otherwise(F.lit(0.0)))
        gap = F.when(risk > 0, gap + F.lit(risk_alpha) * risk).otherwise(gap)
    c = inv * F.lit(1.0 - secondary_share)
    delta = gap * pd_ * c
    if secondary_label and secondary_share > 0:
        g2 = F.col("h_gain2") - F.col("l_gain2")
        inv2 = F.when(F.col("h_idcg2") > 0, F.lit(1.0) / F.col("h_idcg2")).otherwise(F.lit(0.0))
        c2 = inv2 * F.lit(secondary_share)
        only2 = (F.col("h_lab") == F.col("l_lab")) | (c == 0)
        mixed = F.lit(not secondary_exclusive) & (g2 > 0)
        delta = (F.when(only2, F.when(g2 > 0, g2 * pd_ * c2))
                 .when(mixed, (gap * c + g2 * c2) * pd_).otherwise(delta))
    if distance_weight:
        delta = F.when(~F.col("h_flat"), delta / (F.lit(0.01) + F.abs(ds))).otherwise(delta)
    expo = F.least(F.greatest(F.lit(2.0 * sigma) * ds, F.lit(-50.0)), F.lit(50.0))
    p = F.lit(2.0) / (F.lit(1.0) + F.exp(expo))
    terms = pairs.select(
        F.col("h" + qid).alias(qid), F.col("h_row"), F.col("l_row"),
        (p * delta).alias("_pl"), (p * (F.lit(2.0) - p) * delta).alias("_pw"),
    ).where(F.col("_pl").isNotNull())
    per_row = terms.select(qid, F.col("h_row").alias("_row"), F.col("_pl"), F.col("_pw")).unionByName(
        terms.select(qid, F.col("l_row").alias("_row"), (-F.col("_pl")).alias("_pl"), F.col("_pw")))
    sums = per_row.groupBy(qid, "_row").agg(F.sum("_pl").alias("_lam"), F.sum("_pw").alias("_wt"))
    totals = terms.groupBy(qid).agg((F.sum(F.lit(2.0) * F.col("_pl"))).alias("_T"))
    scale = F.when(F.col("_T") > 0, F.lit(10.0) * F.log1p(F.col("_T")) / F.col("_T")).otherwise(F.lit(1.0))
    out = (base.join(sums, [qid, "_row"], "left").join(totals, qid, "left")
           .withColumn("lambda", F.coalesce(F.col("_lam"), F.lit(0.0)) * F.coalesce(scale, F.lit(1.0)))
           .withColumn("weight", F.coalesce(F.col("_wt"), F.lit(0.0)) * F.coalesce(scale, F.lit(1.0))))
    return out.drop("_lam", "_wt", "_T", "_row")


def _lambdas_of_lists(lists: pd.DataFrame, sigma: float, qid: str) -> pd.DataFrame:
    """LambdaMART gradients of whole queries, whose rows stand together, all computed at once."""
    ids, label, score = lists[qid].to_numpy(), lists["label"].to_numpy(dtype=float), lists["score"].to_numpy(dtype=float)
    query = np.cumsum(np.r_[False, ids[1:] != ids[:-1]])
    size = np.bincount(query)
    first = np.cumsum(size) - size
    place = np.arange(len(lists)) - first[query]
    pos = np.empty(len(lists), dtype=int)
    pos[np.lexsort((lists["j"].to_numpy(), -lists["rank"].fillna(-1).to_numpy(), -score, query))] = place
    gain, discount = 2.0 ** label - 1.0, 1.0 / np.log(pos + 2.0)
    ideal = np.bincount(query, gain[np.lexsort((-gain, query))] / np.log(place + 2.0))
    inverse = np.divide(1.0, ideal, out=np.zeros(len(ideal)), where=ideal > 0)
    gradient, weight = np.zeros(len(lists)), np.zeros(len(lists))
    for start, stop in slices(size * size, _PAIRS):
        rows = slice(first[start], first[stop - 1] + size[stop - 1])
        n, others = rows.stop - rows.start, size[query[rows]]
        high = np.repeat(np.arange(rows.start, rows.stop), others)
        low = np.arange(len(high)) - np.repeat(np.cumsum(others) - others - first[query[rows]], others)
        better = label[high] > label[low]
        high, low = high[better], low[better]
        p = 2.0 / (1.0 + np.exp(np.clip(2.0 * sigma * (score[high] - score[low]), -50.0, 50.0)))
        pull = p * (gain[high] - gain[low]) * np.abs(discount[high] - discount[low]) * inverse[query[high]]
        total = 2.0 * np.bincount(query[high] - start, pull, stop - start)
        scale = np.divide(10.0 * np.log1p(total), total, out=np.ones(len(total)), where=total > 0)[query[rows] - start]
        high, low, firmness = high - rows.start, low - rows.start, pull * (2.0 - p)
        gradient[rows] = scale * (np.bincount(high, pull, n) - np.bincount(low, pull, n))
        weight[rows] = scale * (np.bincount(high, firmness, n) + np.bincount(low, firmness, n))
    return pd.DataFrame({"j": lists["j"].to_numpy(), "lambda": gradient, "weight": weight})


def _batched_lambdas(sigma: float, qid: str):
    """Per-partition runner: rows arrive grouped by query (sorted), many queries per Arrow batch;
    a query cut by a batch boundary is carried into the next batch."""
    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if len(pdf) == 0:
                continue
            last = pdf[qid].iloc[-1]
            done, carry = pdf[pdf[qid] != last], pdf[pdf[qid] == last]
            if len(done):
                yield _lambdas_of_lists(done, sigma, qid)
        if carry is not None and len(carry):
            yield _lambdas_of_lists(carry, sigma, qid)
    return run


def _appended_lambdas(sigma: float, qid: str):
    """Adds columns g and h to rows that arrive sorted by query; a query cut by a batch boundary waits for the next batch."""
    def run(batches):
        waiting = None
        for batch in chain(batches, [None]):
            if batch is None:
                rows, cut = waiting, 0 if waiting is None else waiting.num_rows
            else:
                rows = pa.Table.from_batches([batch])
                rows = rows if waiting is None else pa.concat_tables([waiting, rows])
                ids = rows[qid].to_numpy()
                cut = int(np.argmax(ids == ids[-1])) if len(ids) else 0
            if cut:
                done = rows.slice(0, cut)
                found = _lambdas_of_lists(done.select([qid, "j", "rank", "label", "score"]).to_pandas(), sigma, qid)
                done = done.append_column("g", pa.array(found["lambda"])).append_column("h", pa.array(found["weight"]))
                yield from done.combine_chunks().to_batches()
            waiting = None if rows is None else rows.slice(cut)
    return run


def with_query_lambdas(rows: DataFrame, sigma: float = 1.0, qid: str = "qid") -> DataFrame:
    """Rows with their LambdaMART gradient ``g`` and weight ``h`` (default gains and discount), without a shuffle.

    Each query's rows must stand together in one partition, as after ``repartition(qid).sortWithinPartitions(qid, "j")``.
    """
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    return rows.mapInArrow(_appended_lambdas(sigma, qid), f"{columns}, g double, h double")


def lambda_gradients_by_query(df: DataFrame, sizes: DataFrame, max_group: int = 2000, sigma: float = 1.0,
                              qid: str = "qid") -> DataFrame:
    """LambdaMART gradients (default gains and discount) returning (j, lambda, weight).

    Queries of at most ``max_group`` rows are hash-partitioned by query and
    sorted, then computed with NumPy many queries per Arrow batch (one
    shuffle); larger queries take the exact distributed pair join of
    ``lambda_gradients``, so no oversized query is held by a single task.
    ``sizes`` is (qid, n) per query, computed once.
    """
    small = df.join(sizes.where(F.col("n") <= max_group).select(qid), qid, "left_semi")
    big = df.join(sizes.where(F.col("n") > max_group).select(qid), qid, "left_semi")
    per_q = (small.select(qid, "j", "rank", "label", "score").repartition(qid).sortWithinPartitions(qid, "j")
             .mapInPandas(_batched_lambdas(sigma, qid), "j long, lambda double, weight double"))
    exact = lambda_gradients(big, sigma=sigma, qid=qid).select("j", "lambda", "weight")
    return per_q.unionByName(exact)
