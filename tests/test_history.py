"""History jobs against DuckDB SQL; partition loads are idempotent and pruned."""

from __future__ import annotations

from rankloom.plans import history_jobs as J
from rankloom.session import read_table

from .oracle import assert_matches_sql


def test_history_merge(spark, sf):
    assert_matches_sql(J.history_merge(spark, sf), J.HISTORY_MERGE_SQL, sf)


def test_partition_load(spark, sf):
    assert_matches_sql(J.history_partition_load(spark, sf), J.HISTORY_PARTITION_LOAD_SQL, sf)


def test_partition_load_is_idempotent_and_pruned(spark, sf, tmp_path):
    path = str(tmp_path / "t")
    h = read_table(spark, sf, "search_history")
    J.load_partitions(h, path)
    J.load_partitions(h, path)
    assert spark.read.parquet(path).count() == h.count()
    plan = J.scan_partition(spark, path, "20260315")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "20260315" in plan
