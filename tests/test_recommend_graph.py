"""Recommendation, similarity, pattern and graph jobs against SQL and brute force."""

from __future__ import annotations

import glob
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from rankloom.plans import graph_jobs as G

from .oracle import duck


def test_pagerank_fixed_point(spark, sf):
    got = {r.objid: r.rank for r in G.coview_pagerank(spark, sf).collect()}
    edges = duck(sf).execute(G.COVIEW_EDGES_SQL + " SELECT DISTINCT src, dst FROM edges").fetchall()
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    out = defaultdict(int)
    for s, _ in edges:
        out[s] += 1
    r = np.ones(len(nodes))
    for _ in range(500):
        c = np.zeros(len(nodes))
        for s, d in edges:
            c[idx[d]] += r[idx[s]] / out[s]
        r = 0.15 + 0.85 * c
    for n in nodes:
        assert math.isclose(got[n], r[idx[n]], rel_tol=0.01)


def test_dropped_vertices_take_their_edges_along(spark):
    vertices = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, None)], "objid long, name string")
    edges = spark.createDataFrame([(1, 3, 5), (3, 1, 1), (1, 2, 5), (2, 3, 5), (1, 9, 5), (9, 9, 5), (3, 3, 5), (None, 1, 5), (4, 1, 5)],
                                  "src long, dst long, weight int")
    kept, inner = G.filter_graph(vertices, edges, F.col("name") == "a", F.col("weight") > 2)
    assert sorted(r.objid for r in kept.collect()) == [1, 3]
    assert sorted(tuple(r) for r in inner.collect()) == [(1, 3, 5), (3, 3, 5)]
    _, whole = G.filter_graph(vertices, edges)
    assert sorted((r.src, r.dst) for r in whole.collect()) == [(1, 2), (1, 3), (2, 3), (3, 1), (3, 3), (4, 1)]
