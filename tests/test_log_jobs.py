"""Search-log and shelf jobs against SQL over the same tables."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from rankloom.plans import log_jobs as J
from rankloom.sources.edge_lists import read_edges, write_edges
from rankloom.sources.ratings_text import read_ratings

from .oracle import assert_matches_sql

CASES = {"query_reformulations": J.QUERY_REFORMULATIONS_SQL, "search_quality_daily": J.SEARCH_QUALITY_DAILY_SQL,
         "impression_tags_as_of": J.IMPRESSION_TAGS_AS_OF_SQL, "browse_shelves": J.BROWSE_SHELVES_SQL}


@pytest.mark.parametrize("name", CASES)
def test_job_equals_sql(spark, sf, name):
    found = getattr(J, name)(spark, sf)
    assert not found.isEmpty()
    assert_matches_sql(found, CASES[name], sf)


def test_click_model_equals_a_plain_loop(spark):
    draw = random.Random(1)  # hits made up for the test; the last title is always clicked
    hits = [(draw.choice("ab"), draw.randrange(4), draw.randrange(5), int(draw.random() < 0.3)) for _ in range(500)] + [("a", 9, 7, 1)] * 3
    looked, relevant = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    for _ in range(20):
        seen, good = defaultdict(list), defaultdict(list)
        for key, title, pos, clicked in hits:
            e, r = looked[pos], relevant[key, title]
            seen[pos].append(1 if clicked else e * (1 - r) / (1 - e * r))
            good[key, title].append(1 if clicked else r * (1 - e) / (1 - e * r))
        looked.update({k: sum(v) / len(v) for k, v in seen.items()})
        relevant.update({k: sum(v) / len(v) for k, v in good.items()})
    found, positions = J.fit_click_model(spark.createDataFrame(hits, "key string, objid long, pos int, label int"))
    assert {(r.key, r.objid): r.relevance for r in found.collect()} == pytest.approx(dict(relevant))
    assert positions == pytest.approx([looked[p] for p in range(8)])


def test_click_model_grades_every_shown_title(spark, sf):
    found = J.click_model_relevance(spark, sf).collect()
    assert found and all(0 <= r.grade <= 4 and r.clicks <= r.impressions for r in found)
    assert all(r.relevance == 1 for r in found if r.clicks == r.impressions)


def test_synonyms_follow_links_both_ways(spark, tmp_path):
    # Searches made up for the test: A <-> B and B <-> "C  D" by two users each, A -> E one way only.
    rows = []
    for user in (1, 2):
        for day, keys in enumerate([("a", " B"), ("B", "A"), ("B", "c  d"), ("C  D", "B"), ("A", "E")]):
            rows += [(len(rows) + i, user, f"2026-03-0{day + 1} 10:0{i}:00", key) for i, key in enumerate(keys)]
    events = spark.createDataFrame(rows, "search_id long, user_id long, ts string, srcsearchkey string")
    events.selectExpr("search_id", "user_id", "timestamp(ts) AS event_ts", "srcsearchkey").write.parquet(str(tmp_path / "query_events.parquet"))
    assert {tuple(r) for r in J.synonym_groups(spark, str(tmp_path)).collect()} == {("A", "A", 3), ("B", "A", 3), ("C  D", "A", 3)}


def test_edge_lists_keep_any_name(spark, tmp_path):
    links = [("a b", "#c\t\n"), ("中+%", "d\u3000")]
    write_edges(spark.createDataFrame(links, "a string, b string"), str(tmp_path / "e"))
    assert sorted(map(tuple, read_edges(spark, str(tmp_path / "e")).collect())) == sorted(links)


def test_ratings_text_rejects_unreadable_lines(spark, tmp_path):
    for separator, lines, good in [("::", ["1::2::3.5::4", "1::2::3.5", "x::2::3::4"], [(1, 2, 3.5, 4)]),
                                   (",", ["1,2,3", "1,2", "1,2,bad", "1,2,3,4", ""], [(1, 2, 3.0, None)]), (" ", ["5 6 1", "5 6"], [(5, 6, 1.0, None)])]:
        path = tmp_path / f"ratings{len(separator)}{len(lines)}"
        path.write_text("\n".join(lines) + "\n")
        ratings, rejects = read_ratings(spark, str(path), separator)
        assert [tuple(r) for r in ratings.collect()] == good and rejects.count() == len(lines) - 1


def test_logged_values_are_found_by_name(spark):
    log = '[{"name":"ratio","value":0.5},{"name":"startoffset"}]'
    samples = [(1, 2, " k", 3, 5.0), (1, 3, "K", 1, None)]
    table = spark.createDataFrame(samples, "keyid long, mediaid long, srcsearchkey string, rank int, score double").selectExpr(
        "*", "'t' AS title", "'2026-03-01' AS log_date", *[f"1.0D AS {name}" for name in J.FEATURES])
    logs = spark.createDataFrame([("K", 2, log)], "key string, mediaid long, log string")
    found = J.with_logged_features(table, logs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.grade, r.startoffset, r.ratio) for r in found] == [(2, 1, 0.0, 0.5), (3, 0, 0.0, 0.0)]
