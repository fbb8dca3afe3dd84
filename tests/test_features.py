"""Feature jobs checked against brute-force NumPy / Python over the parsed rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from rankloom.plans import feature_jobs as J
from rankloom.sources.ranking_text import ranking_samples

from .oracle import assert_matches_sql


@pytest.fixture(scope="module")
def parsed(spark, sf):
    rows, _ = ranking_samples(spark, sf)
    data = rows.orderBy("j").collect()
    return data, np.array([r.features for r in data])


def _by_key(df, col):
    return {(r.qid, r.rank): r[col] for r in df.collect()}


def test_feature_scaling(spark, sf, parsed):
    data, x = parsed
    got = J.feature_scaling(spark, sf).collect()
    lo, hi, sd = x.min(0), x.max(0), x.std(0, ddof=1)
    by = {(r.qid, r.rank): r for r in got}
    for row, v in list(zip(data, x))[:200]:
        g = by[(row.qid, row.rank)]
        mm = np.where(hi == lo, 0.5, (v - lo) / np.where(hi == lo, 1, hi - lo))
        assert np.allclose(g.minmax, mm)
        assert np.allclose(g.scaled, np.where(sd == 0, 0, v / np.where(sd == 0, 1, sd)))
        s1, si = np.abs(v).sum(), np.abs(v).max()
        assert np.allclose(g.l1, v / s1 if s1 else v * 0)
        assert np.allclose(g.linf, v / si if si else v * 0)


def test_feature_expansion_dct(spark, sf, parsed):
    data, x = parsed
    n = x.shape[1]
    k = np.arange(n)[:, None]
    basis = np.cos(np.pi * (np.arange(n)[None, :] + 0.5) * k / n) * np.where(k == 0, math.sqrt(1 / n), math.sqrt(2 / n))
    by = {(r.qid, r.rank): r for r in J.feature_expansion(spark, sf).collect()}
    for row, v in list(zip(data, x))[:100]:
        g = by[(row.qid, row.rank)]
        assert np.allclose(g.dct, basis @ v)
        x1, x2, x3 = v[:3]
        assert np.allclose(g.poly, [x1, x1 * x1, x2, x1 * x2, x2 * x2, x3, x1 * x3, x2 * x3, x3 * x3])
        assert np.allclose(g.weighted, v * np.arange(1, n + 1) / n)


def test_vector_indexing(spark, sf, parsed):
    data, x = parsed
    cats = [i for i in range(x.shape[1]) if len(set(x[:, i])) <= 4]
    got = J.vector_indexing(spark, sf).collect()
    assert got[0].categorical_dims == [i + 1 for i in cats]


def test_pca_matches_numpy(spark, sf, parsed):
    data, x = parsed
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    comps = vecs[:, np.argsort(vals)[::-1][:3]].T
    comps = np.array([c if c[np.argmax(np.abs(c))] > 0 else -c for c in comps])
    by = _by_key(J.pca_projection(spark, sf), "pc")
    for row, v in list(zip(data, x))[:100]:
        assert np.allclose(by[(row.qid, row.rank)], comps @ v, atol=1e-6)


def test_feature_bins_laws(spark, sf, parsed):
    data, x = parsed
    by = _by_key(J.feature_bins(spark, sf), "bins")
    bins = np.array([by[(r.qid, r.rank)] for r in data])
    n = len(data)
    for f in range(x.shape[1]):
        order = np.argsort(x[:, f], kind="stable")
        assert np.all(np.diff(bins[order, f]) >= 0)
        for b, c in Counter(bins[:, f]).items():
            vals = set(x[bins[:, f] == b, f])
            if len(vals) > 1:
                assert c / n <= 1 / 64 + 0.01


def test_best_root_splits_brute_force(spark, sf, parsed):
    data, x = parsed
    y = np.array([r.label for r in data], dtype=float)
    g = y - y.mean()
    got = {r.feature: r for r in J.best_root_splits(spark, sf).collect()}
    for f in range(x.shape[1]):
        best = None
        for t in sorted(set(x[:, f])):
            left = x[:, f] <= t
            nl, nr = left.sum(), (~left).sum()
            if nl < 50 or nr < 50:
                continue
            sl, sr = g[left].sum(), g[~left].sum()
            gain = sl * sl / nl + sr * sr / nr - g.sum() ** 2 / len(g)
            if best is None or gain > best[0] + 1e-12:
                best = (gain, t, nl)
        if best is None:
            assert f + 1 not in got
        else:
            assert math.isclose(got[f + 1].threshold, best[1]) and got[f + 1].n_left == best[2]


def test_query_sampling(spark, sf, parsed):
    data, _ = parsed
    qids = {r.qid for r in data}
    got = J.query_sampling(spark, sf).collect()
    kept = {r.qid for r in got}
    assert len(kept) == math.floor(0.3 * len(qids))
    assert len(got) == sum(1 for r in data if r.qid in kept)
    assert kept == {r.qid for r in J.query_sampling(spark, sf).collect()}


def test_row_resampling(spark, sf, parsed):
    data, _ = parsed
    got = sorted(J.row_resampling(spark, sf).collect(), key=lambda r: r.k)
    n = len(data)
    assert len(got) == math.floor(2.5 * n)
    for r in got[:: max(1, len(got) // 500)]:
        src = data[r.k % n]
        assert (r.qid, r.rank, r.label, r.init_score) == (src.qid, src.rank, src.label, 0.0)


def test_feature_sampling_rates(spark, sf):
    rows = J.feature_sampling(spark, sf).collect()
    assert abs(len(rows) / 2000 - 0.5) <= 0.05
    per = Counter(r.feature for r in rows)
    assert all(abs(per[f] / 100 - 0.5) <= 0.15 for f in range(1, 21))


def test_libsvm_roundtrip(spark, sf, parsed):
    data, x = parsed
    got = {r.j: r for r in J.libsvm_roundtrip(spark, sf).collect()}
    assert len(got) == len(data)
    for r, v in zip(data, x):
        g = got[r.j]
        assert g.label == r.label and list(g.sparse_features) == list(v) and list(g.dense_features) == list(v)


def test_ad_csv_roundtrip(spark, sf):
    from rankloom.session import read_table
    back = J.ad_request_csv_roundtrip(spark, sf)
    orig = read_table(spark, sf, "ad_requests").select(*J.AD_COLUMNS)
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


CATEGORY_ENCODING_SQL = """
WITH u AS (UNPIVOT (SELECT req_id, hour, """ + ", ".join(f"cat_{i} AS c{i}" for i in range(9)) + """ FROM ad_requests)
           ON """ + ", ".join(f"c{i}" for i in range(9)) + """ INTO NAME p VALUE value),
t AS (SELECT DISTINCT CAST(p[2:] AS INT) AS p, value FROM u WHERE hour < '26032500'),
codes AS (SELECT p, value, row_number() OVER (ORDER BY p, value) AS code FROM t),
r AS (SELECT u.req_id, CAST(u.p[2:] AS INT) AS p, coalesce(codes.code, 0) AS code FROM u
      LEFT JOIN codes ON codes.p = CAST(u.p[2:] AS INT) AND codes.value = u.value)
SELECT a.req_id, a.label, (SELECT list(code ORDER BY p) FROM r WHERE r.req_id = a.req_id) AS cat_ids,
       [""" + ", ".join(f"greatest(CAST(num_{i} AS DOUBLE), 0)" for i in range(8)) + """] AS nums
FROM ad_requests a
"""

DESIGN_MATRIX_SQL = """
SELECT req_id, CAST(label AS DOUBLE) AS label,
       [CAST(num_0 AS DOUBLE), num_1, num_2, banner_pos, conn_type] AS features,
       [CAST(num_0 AS DOUBLE), num_2] AS sliced, CAST(num_0 AS BIGINT) + num_1 AS sum01
FROM ad_requests
"""


def test_category_encoding_sql(spark, sf):
    assert_matches_sql(J.category_encoding(spark, sf), CATEGORY_ENCODING_SQL, sf)


def test_design_matrix_sql(spark, sf):
    assert_matches_sql(J.design_matrix(spark, sf), DESIGN_MATRIX_SQL, sf)


def test_feature_buckets(spark, sf):
    rows = J.feature_buckets(spark, sf).collect()
    per = Counter(r.search_bucket for r in rows)
    assert set(per) <= {0, 1, 2, 3}
    assert all(abs(c / len(rows) - 0.25) <= 0.02 for c in per.values())


def test_encoded_requests_are_joined_by_sorting(spark, sf):
    """A file of requests is small beside its rows in memory, so its size mustn't get the rows broadcast."""
    plan = J.category_encoding(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [req_id" in plan
