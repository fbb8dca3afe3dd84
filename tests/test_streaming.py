"""Streaming jobs: stream results equal batch SQL, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankloom.plans import stream_jobs as J
from rankloom.streaming import messages as M

from .oracle import assert_matches_sql

CASES = [
    ("message_decode", J.MESSAGE_DECODE_SQL),
    ("site_window_counts", J.SITE_WINDOW_COUNTS_SQL),
    ("site_sliding_counts", J.SITE_SLIDING_COUNTS_SQL),
    ("ip_running_counts", J.IP_RUNNING_COUNTS_SQL),
    ("message_encode", J.MESSAGE_ENCODE_SQL),
    ("visitor_sessions", J.VISITOR_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch_sql(spark, sf, name, sql):
    assert_matches_sql(getattr(J, name)(spark, sf), sql, sf)


def test_decode_restart_does_not_repeat(spark, sf, tmp_path):
    out = str(tmp_path / "run")
    J.decoded_messages(spark, sf, out)
    first = spark.read.schema(M.DECODED_SCHEMA).parquet(f"{out}/decoded").count()
    J.decoded_messages(spark, sf, out)
    again = spark.read.schema(M.DECODED_SCHEMA).parquet(f"{out}/decoded")
    assert again.count() == first
    assert again.select("kpartition", "koffset").distinct().count() == first


def test_decode_rules(spark):
    # Messages made up for the test: a good one, a NaN time, a padded upper-case site, three fields, a null value.
    rows = [("t", 0, 1, "ip", "1000,1,Site.A,1.1.1.1", None), ("t", 0, 2, "ip", "NaN,2,b,1.1.1.1", None),
            ("t", 0, 3, "ip", "3000,3,  SITE.C ,2.2.2.2", None), ("t", 0, 4, "ip", "1,2,3", None),
            ("t", 0, 5, "ip", None, None)]
    df = spark.createDataFrame(rows, M.MESSAGE_SCHEMA)
    ok, bad = M.decode_messages(df)
    got = sorted((r.koffset, r.event_ms, r.site, r.event_ts is None) for r in ok.collect())
    assert got == [(1, 1000, "site.a", False), (2, -1000, "b", True), (3, 3000, "site.c", False)]
    assert sorted(r.koffset for r in bad.collect()) == [4, 5]


def test_no_message_is_lost_whatever_the_order_of_files(spark, sf, tmp_path):
    table = spark.read.parquet(f"{sf}/site_messages.parquet")
    parts = table.withColumn("part", F.ntile(5).over(Window.orderBy(F.col("arrival_ts").desc())))
    for part in range(1, 6):  # the latest messages arrive in the first file
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(str(tmp_path / f"in/file={part}"))
    out = str(tmp_path / "out")
    M.run_decode(spark, str(tmp_path / "in"), out, f"{out}/_checkpoints", max_files=2)
    assert_matches_sql(M.decoded_table(spark, out), J.MESSAGE_DECODE_SQL, sf)
    M.run_window_counts(spark, f"{out}/decoded", out, f"{out}/_checkpoints/w", "1 minute")
    assert_matches_sql(M.window_counts(spark, out, "1 minute"), J.SITE_WINDOW_COUNTS_SQL, sf)


def test_restarted_windows_and_sessions_count_every_message(spark, sf, tmp_path):
    """Three parts in order of arrival, with a restart before each; windows and sessions reach over the cuts."""
    table = spark.read.parquet(f"{sf}/site_messages.parquet")
    parts = table.withColumn("part", F.ntile(3).over(Window.orderBy("arrival_ts", "kpartition", "koffset"))).persist()
    out, written = str(tmp_path / "out"), []
    for part in (1, 2, 3):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(str(tmp_path / f"in/file={part}"))
        M.run_decode(spark, str(tmp_path / "in"), out, f"{out}/_checkpoints")
        M.run_window_counts(spark, f"{out}/decoded", out, f"{out}/_checkpoints/w", "1 minute")
        M.run_sessions(spark, f"{out}/decoded", out, f"{out}/_checkpoints/s")
        timed = M.decoded_table(spark, out).where("event_ts is not null").count()
        assert M.window_counts(spark, out, "1 minute").agg(F.sum("n")).first()[0] == timed
        assert M.sessions(spark, out).agg(F.sum("visits")).first()[0] == timed
        written.append(spark.read.parquet(f"{out}/counts").count())
    assert 0 < written[0] < written[1] < written[2]  # the stream itself writes what is final, more with every part
    assert_matches_sql(M.window_counts(spark, out, "1 minute"), J.SITE_WINDOW_COUNTS_SQL, sf)
    assert_matches_sql(M.sessions(spark, out), J.VISITOR_SESSIONS_SQL, sf)


def test_sessions_end_with_a_whole_pause(spark, tmp_path):
    # Visits made up for the test: the third comes exactly 30 minutes after the second, the last a moment less after the third.
    times = [0, 60_000, 1_860_000, 3_659_999]
    rows = [("t", 0, i, "ip", f"{ms},1,site{i % 2},1.1.1.1", None) for i, ms in enumerate(times)]
    spark.createDataFrame(rows, M.MESSAGE_SCHEMA).write.parquet(str(tmp_path / "site_messages.parquet"))
    found = J.visitor_sessions(spark, str(tmp_path)).orderBy("session_start").collect()
    assert [(r.visits, r.sites) for r in found] == [(2, 2), (2, 2)]
