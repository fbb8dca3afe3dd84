"""Statistics jobs against DuckDB SQL and known distribution values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rankloom.operators import stats as ST
from rankloom.plans import ranking_jobs, stats_jobs as J

from .oracle import assert_matches_sql, assert_same, duck, rows_of_spark

CASES = [
    ("category_position_crosstab", J.CATEGORY_POSITION_CROSSTAB_SQL),
    ("clicks_pivot", J.CLICKS_PIVOT_SQL),
    ("frequent_values", J.FREQUENT_VALUES_SQL),
    ("classification_metrics", J.CLASSIFICATION_METRICS_SQL),
    ("regression_metrics", J.REGRESSION_METRICS_SQL),
    ("roc_curve", J.ROC_CURVE_SQL),
    ("sample_profile", J.SAMPLE_PROFILE_SQL),
    ("sql_function_report", J.SQL_FUNCTION_REPORT_SQL),
    ("category_day_correlations", J.CATEGORY_DAY_CORRELATIONS_SQL),
    ("ranking_vector_summary", ranking_jobs.RANKING_LINES_SQL + J.RANKING_VECTOR_SUMMARY_SQL_TAIL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stats_job_matches_sql(spark, sf, name, sql):
    assert_matches_sql(getattr(J, name)(spark, sf), sql, sf)


def test_chi2_sf_known_values():
    assert math.isclose(ST.chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(ST.chi2_sf(18.307038053275146, 10), 0.05, rel_tol=1e-9)
    assert math.isclose(ST.chi2_sf(2.0, 2), math.exp(-1.0), rel_tol=1e-12)


def test_chi_square_tests_against_sql(spark, sf):
    got = {r.test: r for r in J.chi_square_tests(spark, sf).collect()}
    con = duck(sf)
    k, n, sq = con.execute("SELECT count(*), sum(o), sum(o*o) FROM (SELECT count(*) o FROM ad_requests GROUP BY banner_pos)").fetchone()
    assert math.isclose(got["fit"].statistic, sq / (n / k) - n, rel_tol=1e-9)
    assert got["fit"].dof == k - 1
    stat = con.execute("""
      WITH c AS (SELECT label, banner_pos, count(*) o FROM ad_requests GROUP BY ALL),
      r AS (SELECT label, sum(o) r FROM c GROUP BY label), k AS (SELECT banner_pos, sum(o) k FROM c GROUP BY banner_pos),
      n AS (SELECT sum(o) n FROM c)
      SELECT sum(pow(coalesce(c.o, 0) - r.r * k.k / n.n, 2) / (r.r * k.k / n.n))
      FROM r CROSS JOIN k CROSS JOIN n LEFT JOIN c ON c.label = r.label AND c.banner_pos = k.banner_pos""").fetchone()[0]
    assert math.isclose(got["independence"].statistic, stat, rel_tol=1e-9)


def test_feature_selection_picks_five(spark, sf):
    rows = J.chi_square_feature_selection(spark, sf).collect()
    assert len(rows) == 12 and sum(r.selected for r in rows) == 5


def test_feature_correlations_against_sql(spark, sf):
    cols = J.SAMPLE_NUMERIC
    nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    ranks = ", ".join(f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS r_{c}" for c in cols)
    pairs = "\nUNION ALL\n".join(
        f"SELECT '{a}', '{b}', corr({a}, {b}), corr(r_{a}, r_{b}), covar_samp({a}, {b}) FROM r"
        for a in cols for b in cols)
    sql = f"WITH b AS (SELECT * FROM search_samples WHERE {nn}), r AS (SELECT *, {ranks} FROM b)\n{pairs}"
    exp = [tuple(x if not (isinstance(x, float) and math.isnan(x)) else None for x in row)
           for row in duck(sf).execute(sql).fetchall()]
    assert_same(rows_of_spark(J.feature_correlations(spark, sf)), exp, tol=1e-6)


def test_correlations_read_their_rows_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(1.0, 8.0, 5.0), (2.0, 6.0, 5.0), (2.0, 6.0, 5.0), (4.0, 1.0, 5.0), (None, 3.0, 5.0), (3.0, float("nan"), 5.0)]
    data = spark.createDataFrame(rows, "a double, b double, same double")
    found = {(r.col_a, r.col_b): r[2:] for r in ST.correlation_table(data.mapInPandas(counted, data.schema), ["a", "b", "same"]).collect()}
    assert read.value == 2 * len(rows)
    assert found["a", "same"] == found["same", "same"] == (None, None, 0.0)
    assert found["a", "b"] == found["b", "a"] == pytest.approx((-0.998031, -1.0, -3.75), abs=1e-6)
    for few in (data.limit(0), data.limit(1)):
        assert {r[2:] for r in ST.correlation_table(few, ["a", "b"]).collect()} == {(None, None, None)}


def test_split_is_repeatable_and_exact(spark, sf):
    a = J.train_test_split(spark, sf)
    rows = {r.req_id: r.side for r in a.collect()}
    again = {r.req_id: r.side for r in J.train_test_split(spark, sf).collect()}
    assert rows == again
    share = sum(1 for s in rows.values() if s == "test") / len(rows)
    assert abs(share - 0.2) < 0.01


def test_rows_with_a_common_value_are_ranked_by_many_tasks(spark):
    rows = [(1.0 if i % 4 else 2.0 + i,) for i in range(4000)]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        ranked = ST.with_ranks(spark.createDataFrame(rows, "x double"), ["x"])
        parts = ranked.groupBy(F.spark_partition_id()).count().collect()
        ranks = dict(ranked.distinct().collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(part["count"] for part in parts) == 4000 and max(part["count"] for part in parts) < 1500
    assert ranks[2.0] - ranks[1.0] == 1500.5 and ranks[6.0] - ranks[2.0] == 1
