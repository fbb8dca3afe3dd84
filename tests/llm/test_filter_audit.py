"""Filter interactions against SQL, on the data set and on odd rows made for the test."""

from __future__ import annotations

import os

from rankloom.llm import filter_audit, jobs
from tests.oracle import assert_matches_sql

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "good_lost", "toxic_lost", "unique_fails", "shapley"]


def test_report_equals_sql(spark, sf):
    found = jobs.filter_interactions(spark, sf)
    assert_matches_sql(found.select(COLUMNS), jobs.FILTER_INTERACTIONS_SQL, sf)


def test_odd_rows(spark, tmp_path):
    long_text = " ".join(f"w{i}" for i in range(250))
    docs = [(1, None, "a"), (2, "", "a"), (3, long_text, "a"), (3, long_text, "a"), (4, long_text, None), (5, long_text + " A" * 60, ""),
            (6, "ÀÉ x y \U0001F600 B", "b"), (None, long_text, "b"), (7, long_text + "\x0b$", "b"), (7, "other", "b"),
            (8, "word " * 300_000, "b"), (9, "word\t" * 300_000, "b"), (8, "word " * 300_000, "b")]
    labels = [(3, 1, 0), (3, 0, 1), (4, 1, None), (None, 1, 1), (8, None, 1), (77, 1, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    found = jobs.filter_interactions(spark, str(tmp_path))
    rows = found.select(COLUMNS).collect()
    assert len(rows) == 3 * 600
    sql = jobs.FILTER_INTERACTIONS_SQL.replace("FROM documents", f"FROM '{tmp_path}/documents.parquet/*.parquet'").replace(
        "FROM labels", f"FROM '{tmp_path}/labels.parquet/*.parquet'")
    assert_matches_sql(found.select(COLUMNS), sql, str(tmp_path / "none"))


def test_no_documents_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "x", "s", "clash", 5)], "doc_id long, text string, source string, digest string, mask int")
    assert filter_audit.count_interactions(filter_audit.judge_documents(docs.where("false"))).count() == 0
    assert filter_audit.count_interactions(filter_audit.judge_documents(docs)).count() == 600


def test_fields_do_not_run_into_each_other(spark, monkeypatch):
    """Many parts, handed on in pieces and merged over many tasks."""
    monkeypatch.setattr(filter_audit, "_PARTS_HELD", 2)
    monkeypatch.setattr(filter_audit, "_MERGED", 3)
    judged = spark.range(7000).selectExpr("cast(id % 7 as string) AS part", "cast(id % 4 as int) AS mask", "id % 3 = 0 AS flag").repartition(10)
    found = filter_audit.count_interactions(judged, ["flag"], "AB").where("part = '0' and filter_order = 'AB'").orderBy("step").collect()
    rows = [(i % 4, i % 3 == 0) for i in range(7000) if i % 7 == 0]
    assert [(r.kept, r.removed, r.redundant) for r in found] == [
        (sum(not m & 1 for m, _ in rows), sum(m & 1 for m, _ in rows), 0),
        (sum(m == 0 for m, _ in rows), sum(m == 2 for m, _ in rows), sum(m == 3 for m, _ in rows))]
    assert found[0].flag_lost == sum(f and m & 1 for m, f in rows)
