"""Trees and boosting against plain loops over the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankloom.operators import boosted_training as training
from rankloom.operators.boosting import Growth, Tree, ensemble_output, fit_tree, node_histograms, packed_bins, staged_outputs, tree_output

THRESHOLDS = [[float(b) for b in range(7)] for _ in range(4)]


def _rows(n=600, seed=5):
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, 8, (n, 4))
    g = (bins[:, 0] > 3) * 2.0 + (bins[:, 1] > 5) * (bins[:, 0] <= 3) * 3.0 + rng.normal(0, 1, n)
    return bins, g, rng.random(n) + 0.1


def _frame(spark, bins, g, h):
    return spark.createDataFrame([(i, b.tolist(), float(x), float(w)) for i, (b, x, w) in enumerate(zip(bins, g, h))],
                                 "j long, bins array<int>, g double, h double").repartition(4).cache()


def _plain_tree(bins, g, h, growth, leaf):
    """Best-first growth by trying every split of every open leaf on the rows themselves."""
    rows, splits, uses = {0: np.arange(len(g))}, {}, np.zeros(bins.shape[1])
    waiting = [0]
    while waiting and (not growth.leaves or len(splits) + 1 < growth.leaves):
        node = min(waiting, key=lambda n: (-g[rows[n]].var(), n))
        waiting.remove(node)
        at, best = rows[node], (0.0,)
        for f in range(bins.shape[1]):
            penalty = growth.first_use if uses[f] == 0 else growth.reuse * math.log(uses[f] + 1)
            for b in range(7):
                left, right = at[bins[at, f] <= b], at[bins[at, f] > b]
                if min(len(left), len(right)) >= growth.min_rows:
                    gain = g[left].sum() ** 2 / len(left) + g[right].sum() ** 2 / len(right) - g[at].sum() ** 2 / len(at) - penalty
                    if gain > best[0] + 1e-9:
                        best = (gain, f, b, left, right)
        if len(best) > 1:
            splits[node] = best[:3]
            uses[best[1]] += 1
            for child, part in ((2 * node + 1, best[3]), (2 * node + 2, best[4])):
                rows[child] = part
                deep = math.floor(math.log2(child + 1)) >= growth.depth and not growth.leaves
                if len(part) >= 2 * growth.min_rows and g[part].var() > growth.min_variance and not deep:
                    waiting.append(child)
    while growth.prune_to and len(splits) + 1 > growth.prune_to:
        ends = [n for n in splits if 2 * n + 1 not in splits and 2 * n + 2 not in splits]
        del splits[min(ends, key=lambda n: splits[n][0])]
    leaves = {c for n in splits for c in (2 * n + 1, 2 * n + 2) if c not in splits} or {0}
    value = {n: g[rows[n]].mean() if leaf == "mean" else g[rows[n]].mean() / (2 * h[rows[n]].mean()) for n in leaves}
    return splits, value, rows


@pytest.mark.parametrize("growth", [Growth(depth=3), Growth(leaves=9, splits_at_once=1), Growth(leaves=12, prune_to=5, splits_at_once=1, min_rows=30),
                                    Growth(leaves=8, splits_at_once=1, first_use=40.0, reuse=5.0)])
def test_tree_equals_a_plain_one(spark, growth):
    bins, g, h = _rows()
    tree = fit_tree(_frame(spark, bins, g, h), THRESHOLDS, growth)
    splits, value, _ = _plain_tree(bins, g, h, growth, "newton")
    assert {n: (f, b) for n, (f, b, _, _) in tree.splits.items()} == {n: (f, b) for n, (_, f, b) in splits.items()}
    assert all(tree.splits[n][3] == pytest.approx(splits[n][0]) for n in splits)
    assert tree.leaves == pytest.approx(value)
    assert growth.leaves == 0 or growth.first_use or len(tree.leaves) == (growth.prune_to or growth.leaves)
    assert tree.p_values[0] < 1e-6


def test_penalties_change_the_feature(spark):
    """Feature 1 is slightly worse than feature 0 below the root; a fee on using 0 again makes it the better one."""
    rows = [(i, [b0, b1, 0, 0], 10.0 * (b0 > 3) + 1.0 * (b0 > 5), 1.0)
            for i, (b0, b1) in enumerate([(b, b if i % 10 else 0) for i in range(80) for b in range(8)])]
    frame = spark.createDataFrame(rows, "j long, bins array<int>, g double, h double").cache()
    free = fit_tree(frame, THRESHOLDS, Growth(depth=2))
    paying = fit_tree(frame, THRESHOLDS, Growth(depth=2, reuse=30.0))
    assert (free.splits[0][0], free.splits[2][0]) == (0, 0) and (paying.splits[0][0], paying.splits[2][0]) == (0, 1)
    assert fit_tree(frame, THRESHOLDS, Growth(depth=2, first_use=1e9)).splits == {}


def test_many_trees_score_like_single_ones(spark):
    rng = np.random.default_rng(6)
    trees = []
    for _ in range(500):
        splits = {n: (int(rng.integers(4)), int(b), float(b), 1.0) for n, b in enumerate(rng.integers(0, 7, 63)) if n < 31 or rng.random() < 0.5}
        leaves = {c: float(rng.normal()) for n in splits for c in (2 * n + 1, 2 * n + 2) if c not in splits}
        trees.append(Tree(splits, leaves, weight=0.1))
    bins, g, h = _rows(50)
    frame = _frame(spark, bins, g, h)
    some = trees[::50]
    row = frame.select("j", ensemble_output(trees).alias("all"), ensemble_output(some).alias("some"), ensemble_output(trees, values="bins").alias("raw"),
                       staged_outputs(trees, [1, 500]).alias("staged"), tree_output(trees[0]).alias("first"),
                       sum((t.weight * tree_output(t) for t in some), F.lit(0.0)).alias("expected")).collect()
    for r in row:
        assert r.some == pytest.approx(r.expected) and r.all == pytest.approx(r.raw) and r.staged == pytest.approx([0.1 * r.first, r.all])
    assert spark.createDataFrame([(None,)], "bins array<int>").select(ensemble_output(trees)).first()[0] is not None


@pytest.mark.parametrize("rule", ["plain", "momentum", "adagrad", "adadelta"])
@pytest.mark.parametrize("loss", ["squared", "log"])
def test_step_rules_equal_a_plain_loop(spark, rule, loss):
    bins, y, _ = _rows(400, seed=8)
    y = y if loss == "squared" else np.where(y > 1, 1.0, -1.0)
    phases = [training.Phase(2, 0.3, Growth(depth=2)), training.Phase(1, 0.1, Growth(depth=1, min_rows=150))]
    frame = _frame(spark, bins, y, y).withColumnRenamed("g", "y")
    trees = training.fit_mart(frame, THRESHOLDS, loss, phases, rule, rho=0.8, checkpoint_every=2)
    share = (y > 0).mean()
    score, memory = np.full(len(y), y.mean() if loss == "squared" else 0.5 * math.log(share / (1 - share))), np.zeros(len(y))
    for phase in (phases[0], phases[0], phases[1]):
        g = 2 * (y - score) if loss == "squared" else 2 * y / (1 + np.exp(2 * y * score))
        if rule == "momentum":
            g = memory = 0.8 * memory + g
        elif rule != "plain":
            memory = memory + g * g if rule == "adagrad" else 0.8 * memory + 0.2 * g * g
            g = g / np.sqrt(memory + 1)
        _, value, rows = _plain_tree(bins, g, g, phase.growth, "mean")
        for leaf, v in value.items():
            score[rows[leaf]] += phase.rate * v
    got = {r.j: r.s for r in frame.select("j", ensemble_output(trees).alias("s")).collect()}
    assert [got[i] for i in range(len(y))] == pytest.approx(score.tolist())


def test_stopped_training_goes_on_to_the_same_ensemble(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(9)
    bins = rng.integers(0, 8, (900, 4))
    labels = np.clip(bins[:, 0] // 2 + rng.integers(-1, 2, 900), 0, 3)
    rows = spark.createDataFrame([(i, i // 15, i % 15 + 1, int(label), b.tolist()) for i, (b, label) in enumerate(zip(bins, labels))],
                                 "j long, qid long, rank int, label int, bins array<int>").cache()
    settings = dict(phases=[training.Phase(3, 0.2, Growth(depth=2)), training.Phase(4, 0.1, Growth(leaves=5))], valid=rows.where("qid >= 50"),
                    eval_every=2, save_every=2, query_share=0.5, momentum=0.4, feature_share=0.8)
    train = rows.where("qid < 50")
    whole, history = training.fit_lambdamart(spark, train, THRESHOLDS, out_dir=str(tmp_path / "whole"), **settings)

    grown, real = [], training.fit_tree

    def stops_at_the_sixth(*args, **kwargs):
        grown.append(1)
        if len(grown) == 6:
            raise KeyboardInterrupt
        return real(*args, **kwargs)

    monkeypatch.setattr(training, "fit_tree", stops_at_the_sixth)
    with pytest.raises(KeyboardInterrupt):
        training.fit_lambdamart(spark, train, THRESHOLDS, out_dir=str(tmp_path / "broken"), **settings)
    resumed, later = training.fit_lambdamart(spark, train, THRESHOLDS, out_dir=str(tmp_path / "broken"), **settings)
    assert len(grown) <= 6 + 3 and [n for n, _ in later] == [n for n, _ in history]
    assert [e for _, e in later] == pytest.approx([e for _, e in history])
    assert [{n: s[:2] for n, s in t.splits.items()} for t in resumed] == [{n: s[:2] for n, s in t.splits.items()} for t in whole]
    for one, two in zip(resumed, whole):
        assert one.leaves == pytest.approx(two.leaves) and one.weight == two.weight
    assert history[-1][0] <= 7 and training.sampled_share(0.5, 0, 3) == 0.5 and training.sampled_share(0.5, 2, 3) == pytest.approx(0.85)


def test_histograms_count_each_node_feature_and_bin(spark):
    rng = np.random.default_rng(3)
    bins, g, h = rng.integers(0, 4, (200, 3)), rng.normal(size=200), rng.random(200)
    rows = spark.createDataFrame([(b.tolist(), float(x), float(y)) for b, x, y in zip(bins, g, h)], "bins array<int>, g double, h double").repartition(3)
    got = node_histograms(rows, {0: (1, 1, 0.0, 0.0)}, [2, 1], (3, 4))
    for node, own in ((1, bins[:, 1] <= 1), (2, bins[:, 1] > 1)):
        for f in range(3):
            expected = [np.bincount(bins[own, f], w[own], 4) for w in (np.ones(200), g, g * g, h)]
            assert np.allclose(got[node][f], np.transpose(expected))


def test_boosting_passes_over_few_partitions(spark):
    rows = [(j, j // 10, j % 10 + 1, j % 3, [j % 3, j % 5]) for j in range(400)]
    train = spark.createDataFrame(rows, "j long, qid long, rank int, label int, bins array<int>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    spark.sparkContext.setJobGroup("few-partitions", "one tree")
    try:
        training.fit_lambdamart(spark, train, [[0.5, 1.5], [0.5, 1.5, 2.5, 3.5]], [training.Phase(1)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("few-partitions") for s in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage and stage.numCompletedTasks) < 61


def test_long_lists_train_the_same_trees(spark):
    rows = [(j, j // 20 if j < 300 else 99, j % 20 + 1, j * 7 % 4, [j * 7 % 3, j % 5]) for j in range(400)]
    train = spark.createDataFrame(rows, "j long, qid long, rank int, label int, bins array<int>")
    thresholds = [[0.5, 1.5], [0.5, 1.5, 2.5, 3.5]]
    plain, spread = (training.fit_lambdamart(spark, train, thresholds, [training.Phase(2)], longest_list=n)[0] for n in (2000, 50))
    for a, b in zip(plain, spread, strict=True):
        assert {n: s[:2] for n, s in a.splits.items()} == {n: s[:2] for n, s in b.splits.items()}
        assert a.leaves == pytest.approx(b.leaves)


@pytest.mark.parametrize("n_bins", [8, 300])
def test_packed_bins_lead_to_the_same_leaves(spark, n_bins):
    tree = Tree({0: (1, n_bins // 2, 0.0, 0.0), 2: (0, 2, 0.0, 0.0)}, {1: 1.0, 5: 2.0, 6: 3.0})
    rows = [([a, b],) for a in (0, 2, 3) for b in (0, n_bins // 2, n_bins // 2 + 1, n_bins - 1)] + [([1],), ([7, None],), (None,)]
    frame = spark.createDataFrame(rows, "bins array<int>").select(tree_output(tree).alias("expected"), "bins")
    packed = packed_bins(frame, (2, n_bins))
    got = packed.select("expected", tree_output(tree, packed=n_bins).alias("got"), F.octet_length("bins").alias("size")).collect()
    assert [r.got for r in got] == [r.expected for r in got]
    assert {r.size for r in got} == {2 if n_bins < 256 else 4}
