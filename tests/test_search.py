"""Search jobs against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from rankloom.plans import search_jobs as J

from .oracle import assert_matches_sql

CASES = [
    ("title_match_features", J.TITLE_MATCH_FEATURES_SQL),
    ("highlight_markup", J.HIGHLIGHT_MARKUP_SQL),
    ("search_result_pages", J.SEARCH_RESULT_PAGES_SQL),
    ("catalog_bm25", J.CATALOG_BM25_SQL),
    ("multi_field_search", J.MULTI_FIELD_SEARCH_SQL),
    ("tag_ranked_titles", J.TAG_RANKED_TITLES_SQL),
    ("impression_hits", J.IMPRESSION_HITS_OUT_SQL),
    ("impression_click_labels", J.IMPRESSION_CLICK_LABELS_SQL),
    ("hit_category_facets", J.HIT_CATEGORY_FACETS_SQL),
    ("rescored_hits", J.RESCORED_HITS_SQL),
    ("candidate_export", J.CANDIDATE_EXPORT_SQL),
    ("dense_query_ids", J.DENSE_QUERY_IDS_SQL),
    ("search_key_frequencies", J.SEARCH_KEY_FREQUENCIES_SQL),
    ("alias_expansion", J.ALIAS_EXPANSION_SQL),
    ("position_click_rates", J.POSITION_CLICK_RATES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_search_job_matches_sql(spark, sf, name, sql):
    assert_matches_sql(getattr(J, name)(spark, sf), sql, sf)


@pytest.mark.parametrize("name,sql", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_search_job_on_odd_rows(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(getattr(J, name)(spark, odd), sql, odd)


def test_candidate_dump_rejects(spark, tmp_path):
    # Lines made up for the test: valid, header, blank, two fields, four fields, a non-integer id.
    rows = [(1, "[AB,WrappedArray(1, 2, 2),x]"), (2, "[srcsearchkey,mediaArray,searchlabel]"), (3, "  "),
            (4, "[AB,WrappedArray(1)]"), (5, "[AB,WrappedArray(1),x,y]"), (6, "[AB,WrappedArray(1, z),x]"),
            (7, " [CD,WrappedArray(5),] ")]
    from rankloom.sources.candidates import read_row_dump
    good, bad = read_row_dump(spark.createDataFrame(rows, "line_no long, line string"))
    assert sorted((r.line_no, r.media_ids, r.searchlabel) for r in good.collect()) == [
        (1, [1, 2, 2], "x"), (7, [5], "")]
    assert sorted(r.line_no for r in bad.collect()) == [4, 5, 6]


def test_title_edit_distance(spark, sf):
    rows = J.title_edit_distance(spark, sf).where("distance is not null").limit(50).collect()
    for r in rows:
        assert r.distance >= 0 and r.weighted >= 0
