"""Boosting in phases: LambdaMART on ranked lists and pointwise MART, stoppable and resumable.

What a row needs from one tree to the next (its score, and what the step rule remembers) is a column.  It is
written to the shared folder after each tree or every few, so that neither a lost executor nor a long plan
costs more than those.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint
from . import ranking as R
from .boosting import (NODE_SCHEMA, Growth, Tree, ensemble_output, fit_tree, histogram_shape, packed_bins, tree_output,
                       trees_from_rows, trees_to_frame)


@dataclass(frozen=True)
class Phase:
    """A run of trees that grow alike and count with the same rate."""
    trees: int = 30
    rate: float = 0.15
    growth: Growth = Growth()


def phase_of(phases: Sequence[Phase], tree: int) -> tuple[Phase, int]:
    """The phase in which a tree (from 0) grows, and the number of trees up to that phase's end."""
    end = 0
    for phase in phases:
        end += phase.trees
        if tree < end:
            return phase, end
    raise IndexError(f"the phases have {end} trees")


def sampled_share(share: float, tree: int, phase_end: int) -> float:
    """The share of queries that a tree sees: it starts at ``share`` and grows to 1 in steps."""
    return min(1.0, share + (1 - share) / 10 * math.floor(11 * tree / phase_end))


def apply_step_rule(gradient: Column, memory: Column, rule: str, rho: float) -> tuple[Column, Column]:
    """The gradient that a tree fits, and what to remember of it for the next tree.

    ``plain`` keeps the gradient; ``momentum`` adds ``rho`` of the one before; ``adagrad`` and ``adadelta`` divide by
    the root of 1 plus the sum, or the running mean, of its squares.
    """
    if rule == "plain":
        return gradient, memory
    if rule == "momentum":
        moved = rho * memory + gradient
        return moved, moved
    squares = {"adagrad": memory + gradient * gradient, "adadelta": rho * memory + (1 - rho) * gradient * gradient}[rule]
    return gradient / F.sqrt(squares + 1.0), squares


def allowed_features(count: int, share: float, seed: int, tree: int) -> np.ndarray | None:
    """Features that a tree may use: each with a chance of ``share``, the same in every run."""
    return None if share >= 1 else np.random.default_rng([seed, tree]).random(count) < share


def ranking_error(scored: DataFrame) -> float:
    """Mean of 1 - NDCG over queries (gain 2^l - 1, discount 1/ln(i + 2), ties by larger rank)."""
    return R.graded_ndcg(scored, "qid", "label", "score", "rank").agg(F.avg("error")).first()[0]


_STATE = f"nodes array<struct<{NODE_SCHEMA.replace(' ', ':').replace(',:', ',')}>>, history array<struct<n_trees:int,error:double>>"


def saved_training(spark: SparkSession, out_dir: str) -> tuple[list[Tree], list[tuple], DataFrame] | None:
    """Trees, validation history and row states of the last save in ``out_dir``, on any file system."""
    try:
        saves = spark.read.schema(f"{_STATE}, after int").parquet(f"{out_dir}/training")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = saves.orderBy(F.desc("after")).first()
    if last is None:
        return None
    rows = spark.read.parquet(f"{out_dir}/row_states/after={last['after']}")
    return trees_from_rows(last["nodes"]), [tuple(entry) for entry in last["history"]], rows


def save_training(rows: DataFrame, trees: list[Tree], history: list[tuple], out_dir: str) -> None:
    """Save all that the next tree needs; the small file that names the save comes last, in one piece."""
    spark, after = rows.sparkSession, f"after={len(trees)}"
    rows.select("j", "score", "memory").write.mode("overwrite").parquet(f"{out_dir}/row_states/{after}")
    nodes = [row for i, tree in enumerate(trees) for row in tree.rows(i)]
    spark.createDataFrame([(nodes, history)], _STATE).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/training/{after}")


def fit_lambdamart(spark: SparkSession, train: DataFrame, thresholds: list[list[float]], phases: Sequence[Phase] = (Phase(),),
                   sigma: float = 1.0, valid: DataFrame | None = None, eval_every: int = 10, save_every: int = 100,
                   out_dir: str | None = None, query_share: float = 1.0, feature_share: float = 1.0,
                   momentum: float = 0.0, seed: int = 37, longest_list: int = 2000, checkpoint_every: int = 5) -> tuple[list[Tree], list[tuple]]:
    """Boost LambdaMART trees phase by phase; returns the trees and the validation history.

    Rows have ``j`` (unique), ``qid``, ``rank``, ``label`` and ``bins``.  Each tree sees a sample of whole queries that starts
    at ``query_share`` and grows to all of them within a phase.  Validation error (mean 1 - NDCG) is computed
    every ``eval_every`` trees; training stops at the first that isn't the best so far, and the trees of
    the best are returned.  Queries of more than ``longest_list`` rows have their pairs spread over many tasks.

    With ``out_dir``, all that the next tree needs is saved there every ``save_every`` trees and at the end, and a
    run with the same arguments goes on from the last save, to the ensemble that an unbroken run gives.
    """
    columns = ["j", "qid", "rank", "label", "bins"]
    shape = histogram_shape(thresholds)
    train = packed_bins(train, shape)
    saved = saved_training(spark, out_dir) if out_dir else None
    trees, history, states = saved or ([], [], None)
    if states is None:
        scored = train.select(*columns, F.lit(0.0).alias("score"), F.lit(0.0).alias("memory"))
    else:
        scored = train.select(*columns).join(states, "j")
    sizes = checkpoint(scored.groupBy("qid").agg(F.count(F.lit(1)).alias("n")))
    long_lists = sizes.where(F.col("n") > longest_list).select("qid", F.lit(True).alias("long"))
    any_long = not long_lists.isEmpty()
    scored = scored.join(long_lists, "qid", "left").withColumn("long", F.col("long").isNotNull()) if any_long else scored
    # A query's rows stay together from tree to tree, so its gradients need no shuffle.
    scored = checkpoint(scored.repartition("qid").sortWithinPartitions("qid", "j"))
    kept = [*columns, "long"] if any_long else columns
    checked, checked_trees = None if valid is None else valid.select(*columns, F.lit(0.0).alias("score")), 0

    def improves() -> bool:
        return len(history) < 2 or history[-1][1] < min(error for _, error in history[:-1]) - 1e-12

    total, before = sum(phase.trees for phase in phases), None
    while len(trees) < total and improves():
        phase, phase_end = phase_of(phases, len(trees))
        rule = "momentum" if momentum else "plain"
        gradient, memory = apply_step_rule(F.col("g"), F.col("memory"), rule, momentum)
        graded = R.with_query_lambdas(scored.where(~F.col("long")) if any_long else scored, sigma)
        if any_long:
            rest = scored.where("long")
            pulls = R.lambda_gradients(rest.select("j", "qid", "rank", "label", "score"), sigma=sigma)
            graded = graded.unionByName(rest.join(pulls.select("j", F.col("lambda").alias("g"), F.col("weight").alias("h")), "j"))
        data = graded.select(*kept, "score", gradient.alias("g"), "h", memory.alias("memory")).cache()
        share = sampled_share(query_share, len(trees), phase_end)
        drawn = F.pmod(F.xxhash64(F.lit(seed), F.lit(len(trees)), "qid"), F.lit(1 << 20)) < int(share * (1 << 20))
        tree = fit_tree(data if share >= 1 else data.where(drawn), thresholds, phase.growth,
                        allowed=allowed_features(len(thresholds), feature_share, seed, len(trees)))
        tree.weight = phase.rate
        trees.append(tree)
        before = _replace_cached(before, data)
        scored = data.select(*kept, (F.col("score") + phase.rate * tree_output(tree, packed=shape[1])).alias("score"), "memory")
        if len(trees) % checkpoint_every == 0 and len(trees) < total:
            scored = checkpoint(scored)
        if checked is not None and len(trees) % eval_every == 0:
            checked = checkpoint(checked.withColumn("score", F.col("score") + ensemble_output(trees[checked_trees:])))
            checked_trees = len(trees)
            history.append((len(trees), ranking_error(checked)))
        if out_dir and len(trees) % save_every == 0:
            save_training(scored, trees, history, out_dir)
    if out_dir:
        save_training(scored, trees, history, out_dir)
    _replace_cached(before, None)
    if history:
        trees = trees[:min(history, key=lambda entry: (entry[1], entry[0]))[0]]
    if out_dir:
        trees_to_frame(spark, trees).write.mode("overwrite").parquet(f"{out_dir}/ensemble")
        spark.createDataFrame(history, "n_trees int, error double").write.mode("overwrite").parquet(f"{out_dir}/validation_history")
    return trees, history


def _replace_cached(before: DataFrame | None, after: DataFrame | None) -> DataFrame | None:
    """Free one tree's rows once the next tree's, which are computed from them, are in memory."""
    if before is not None:
        before.unpersist()
    return after


def fit_mart(train: DataFrame, thresholds: list[list[float]], loss: str = "squared", phases: Sequence[Phase] = (Phase(40, 0.1),),
             rule: str = "plain", rho: float = 0.9, checkpoint_every: int = 5) -> list[Tree]:
    """Pointwise boosting on target ``y``: squared loss, or log loss on -1 and 1.

    Each tree fits the loss's gradient after the step ``rule`` (see ``apply_step_rule``), with mean leaves.  The first
    tree is the best constant.  Rows have ``j``, ``y`` and ``bins``.
    """
    if loss == "squared":
        start = float(train.agg(F.avg("y")).first()[0])
        gradient = 2 * (F.col("y") - F.col("score"))
    else:
        positive = train.agg(F.avg((F.col("y") > 0).cast("double"))).first()[0]
        start = 0.5 * math.log(positive / (1 - positive)) if 0 < positive < 1 else 0.0
        gradient = 2 * F.col("y") / (1 + F.exp(2 * F.col("y") * F.col("score")))
    trees, shape = [Tree(leaves={0: start})], histogram_shape(thresholds)
    scored = checkpoint(packed_bins(train, shape).select("j", "y", "bins", F.lit(start).alias("score"), F.lit(0.0).alias("memory")))
    before = None
    total = sum(phase.trees for phase in phases)
    for number in range(total):
        phase, _ = phase_of(phases, number)
        step, memory = apply_step_rule(gradient, F.col("memory"), rule, rho)
        data = scored.select("j", "y", "bins", "score", step.alias("g"), F.lit(0.0).alias("h"), memory.alias("memory")).cache()
        tree = fit_tree(data, thresholds, phase.growth, "mean")
        tree.weight = phase.rate
        trees.append(tree)
        before = _replace_cached(before, data)
        scored = data.select("j", "y", "bins", (F.col("score") + phase.rate * tree_output(tree, packed=shape[1])).alias("score"), "memory")
        if (number + 1) % checkpoint_every == 0 and number + 1 < total:
            scored = checkpoint(scored)
    _replace_cached(before, None)
    return trees
