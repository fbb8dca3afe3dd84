"""Ranking jobs against brute-force DuckDB SQL and hand-worked examples."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rankloom.operators import ranking as R
from rankloom.plans import ranking_jobs as J

from .oracle import assert_matches_sql


def test_ltr_training_set_matches_pairwise_sql(spark, sf):
    assert_matches_sql(J.ltr_training_rows(spark, sf), J.LTR_TRAINING_SET_SQL, sf)


def test_worked_example_targets(spark):
    df = spark.createDataFrame([(1, 0, 0), (1, 1, 2), (1, 2, 1), (2, 0, 0)], "qid long, pos int, grade int")
    got = {(r.qid, r.pos): r.target for r in R.one_pass_targets(df).collect()}
    assert math.isclose(got[(1, 0)], -0.290516, abs_tol=1e-6)
    assert math.isclose(got[(1, 1)], 0.203918, abs_tol=1e-6)
    assert math.isclose(got[(1, 2)], 0.086598, abs_tol=1e-6)
    assert got[(2, 0)] == 0.0


def test_query_ranking_metrics(spark, sf):
    assert_matches_sql(J.query_ranking_metrics(spark, sf), J.QUERY_RANKING_METRICS_SQL, sf)


def test_side_by_side(spark, sf):
    assert_matches_sql(J.ranking_side_by_side(spark, sf), J.RANKING_SIDE_BY_SIDE_SQL, sf)


def test_side_by_side_lists_share_their_shuffles(spark, tmp_path):
    rows = [(1, 1, 10, None, 2.0), (1, 2, 11, 3.0, None), (1, 3, 12, 1.0, 9.0), (1, 3, 12, 1.0, 9.0), (1, 5, 12, 0.5, 99.0),
            (1, 4, None, 3.0, 1.0), (None, 1, 20, 0.0, 1.0), (None, 2, 21, 0.0, 5.0)]
    samples = spark.createDataFrame(rows, "keyid long, rank int, mediaid long, score double, logplaytimes double")
    others = {c: F.lit(1.0) for c in R.FEATURES if c != "logplaytimes"} | {c: F.lit("x") for c in ("srcsearchkey", "title", "log_date")}
    samples.withColumns(others).write.parquet(f"{tmp_path}/search_samples.parquet")
    found = J.ranking_side_by_side(spark, str(tmp_path))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert {tuple(row) for row in found.collect()} == {
        (1, 0, 10, 11, 12), (1, 1, 11, None, 10), (1, 2, 12, 12, None), (1, 3, None, 10, 11), (None, 0, 20, 20, 21), (None, 1, 21, 21, 20)}


def test_reduced_samples_are_the_same_with_fewer_columns(spark):
    rows = [(k, "key", rank, 7, title, score, 0.5, plays, new, None, 1.0, 2.0, day) for k in (1, None) for rank in (2, 1)
            for score, plays, new, title, day in [(None, 3.0, 1.0, "a", "20200101"), (0.0, 3.0, 2.0, None, "20200102"), (0.0, None, 9.0, "b", None)]]
    schema = ("keyid long, srcsearchkey string, rank int, mediaid long, title string, score double, lengthweight double, logplaytimes double, "
              "logsearchtimes double, new double, fee double, categoryweight double, log_date string")
    samples = spark.createDataFrame(rows, schema)
    few = R.reduce_click_samples(samples, last="logplaytimes")
    assert few.columns == ["keyid", "mediaid", "rank", "clicks", "lengthweight", "logplaytimes"]
    assert {tuple(r) for r in few.collect()} == {tuple(r) for r in R.reduce_click_samples(samples).select(few.columns).collect()} == {
        (k, 7, 1, 0.0, 0.5, 3.0) for k in (1, None)}


def test_graded_ndcg(spark, sf):
    assert_matches_sql(J.graded_ndcg_error(spark, sf), J.GRADED_NDCG_ERROR_SQL, sf)


def test_lambda_gradients_sql(spark, sf):
    assert_matches_sql(J.lambda_gradients(spark, sf), J.LAMBDA_GRADIENTS_SQL, sf)


def test_lambda_worked_example(spark):
    df = spark.createDataFrame([(0, 1, 1, 0, 0.0), (1, 1, 2, 2, 0.0), (2, 1, 3, 1, 0.0)],
                               "j long, qid long, rank int, label int, score double")
    got = {r.rank: (r["lambda"], r.weight) for r in R.lambda_gradients(df).collect()}
    assert math.isclose(got[1][0], -1.754418, abs_tol=1e-6)
    assert math.isclose(got[2][0], 2.222387, abs_tol=1e-6)
    assert math.isclose(got[3][0], -0.467969, abs_tol=1e-6)
    assert math.isclose(got[3][1], 2.433066, abs_tol=1e-6)


def test_lambda_chunking_is_exact(spark, sf):
    rows = J._gradient_input(spark, sf)
    a = {(r.qid, r.rank, r.label): round(r["lambda"], 9) for r in R.lambda_gradients(rows).collect()}
    b = {(r.qid, r.rank, r.label): round(r["lambda"], 9) for r in R.lambda_gradients(rows, chunk=3).collect()}
    assert a == b


def test_graded_ndcg_example(spark):
    df = spark.createDataFrame([(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 1, 0.0)],
                               "qid long, rank int, label int, score double")
    row = R.graded_ndcg(df).first()
    assert math.isclose(row.ndcg, 0.796708, abs_tol=1e-6)


def test_binary_metrics_example(spark):
    df = spark.createDataFrame([(1, 0, 0.0), (1, 1, 5.0), (1, 2, 1.0)], "k long, pos int, clicks double")
    row = R.binary_ranking_metrics(df, "k", "pos", F.col("clicks") > 0).first()
    assert math.isclose(row.ndcg10, 0.693426, abs_tol=1e-6)


def test_grouped_lambdas_equal_pair_join(spark, sf):
    from pyspark.sql import functions as F2
    rows = J._gradient_input(spark, sf)
    sizes = rows.groupBy("qid").agg(F2.count(F2.lit(1)).alias("n"))
    a = {r.j: (round(r["lambda"], 9), round(r.weight, 9)) for r in R.lambda_gradients(rows).collect()}
    b = {r.j: (round(r["lambda"], 9), round(r.weight, 9)) for r in R.lambda_gradients_by_query(rows, sizes).collect()}
    c = {r.j: (round(r["lambda"], 9), round(r.weight, 9))
         for r in R.lambda_gradients_by_query(rows, sizes, max_group=10).collect()}
    assert a == b == c


def test_lists_computed_together_equal_lists_alone(monkeypatch):
    rng = np.random.default_rng(3)
    sizes = [1, 7, 2, 40, 1, 13]
    lists = pd.DataFrame({"qid": np.repeat([9, 4, 5, 6, 8, 7], sizes), "j": np.arange(sum(sizes)), "rank": rng.integers(1, 5, sum(sizes)),
                          "label": rng.integers(0, 4, sum(sizes)), "score": rng.integers(0, 6, sum(sizes)) / 4})
    alone = pd.concat([R._lambdas_of_lists(part, 1.0, "qid") for _, part in lists.groupby("qid", sort=False)])
    monkeypatch.setattr(R, "_PAIRS", 60)
    together = R._lambdas_of_lists(lists, 1.0, "qid")
    assert np.allclose(together, alone, rtol=0, atol=1e-12) and (together["weight"] > 0).any()


def test_lambdas_of_rows_that_stand_together_need_no_shuffle(spark):
    rows = spark.createDataFrame([(j, j * 7 % 23, j + 1, j % 4, float(j % 5), [j % 3]) for j in range(400)],
                                 "j long, qid long, rank int, label int, score double, bins array<int>")
    sizes = rows.groupBy("qid").agg(F.count(F.lit(1)).alias("n"))
    want = {r.j: (round(r["lambda"], 9), round(r.weight, 9)) for r in R.lambda_gradients_by_query(rows, sizes).collect()}
    together = rows.repartition(3, "qid").sortWithinPartitions("qid", "j").localCheckpoint()
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        graded = R.with_query_lambdas(together)
        found = graded.collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert "Exchange" not in graded._jdf.queryExecution().executedPlan().toString()
    assert {r.j: (round(r.g, 9), round(r.h, 9)) for r in found} == want and all(r.bins == [r.j % 3] for r in found)


def test_text_export_derives_its_rows_once(spark, tmp_path):
    rows = [(q, "key", rank, 10 * q + rank, "title", float(rank % 2), 0.5, None, 1.5, 0.0, 1.0, 2.0, "20200101") for q in (2, 1) for rank in (1, 2, 3)]
    schema = ("keyid long, srcsearchkey string, rank int, mediaid long, title string, score double, lengthweight double, logplaytimes double, "
              "logsearchtimes double, new double, fee double, categoryweight double, log_date string")
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/search_samples.parquet")
    lines = J.ranking_text_export(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
    got = {(r.qid, r.doc_id): r.line_with_rank for r in lines.collect()}
    files = sorted((tmp_path / "out" / "ranklib_with_rank").glob("part-*"))
    assert [line for file in files for line in file.read_text().splitlines()] == [got[key] for key in sorted(got)]
    assert len(got) == 6 and got[1, 12].split(" ", 1)[1] == "qid:1 rank:2 1:0.5 2:0 3:1.5 4:0.0 5:1.0 6:2.0"
