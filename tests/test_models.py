"""Model jobs: held-out quality criteria, OLS against NumPy, tree scoring against a direct walk."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rankloom.operators.boosting import Tree, ensemble_output


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _ndcg(labels_in_order, log2=True):
    gains = [2 ** g - 1 for g in labels_in_order]
    disc = [1 / (math.log2(i + 2) if log2 else math.log(i + 2)) for i in range(len(gains))]
    dcg = sum(g * d for g, d in zip(gains, disc))
    ideal = sum(g * d for g, d in zip(sorted(gains, reverse=True), disc))
    return dcg / ideal if ideal > 0 else 0.0


def test_tree_expression_matches_walk(spark):
    tree = Tree(splits={0: (1, 2, 0.5, 1.0), 1: (0, 0, 0.1, 1.0)}, leaves={2: 3.0, 3: -1.0, 4: 2.0}, weight=0.5)
    rows = [([0, 1], [0.0, 0.4]), ([1, 1], [0.2, 0.3]), ([0, 3], [0.0, 0.9])]
    df = spark.createDataFrame(rows, "bins array<int>, features array<double>")
    got = [(r.a, r.b) for r in df.select(ensemble_output([tree]).alias("a"),
                                          ensemble_output([tree], values="features").alias("b")).collect()]
    assert got == [(-0.5, -0.5), (1.0, 1.0), (1.5, 1.5)]
