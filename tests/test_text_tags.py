"""Tag and text jobs against DuckDB SQL, plus hand-built rows for the cleaning rules."""

from __future__ import annotations

import math

import pytest

from rankloom.functions import dates as D
from rankloom.functions import tags as T
from rankloom.functions import text as X
from rankloom.plans import tag_jobs, text_jobs

from .oracle import assert_matches_sql

CASES = [
    (tag_jobs, "tag_update_bodies", tag_jobs.TAG_UPDATE_BODIES_SQL),
    (tag_jobs, "tag_update_merge", tag_jobs.TAG_UPDATE_MERGE_SQL),
    (tag_jobs, "tag_overlap", tag_jobs.TAG_OVERLAP_SQL),
    (tag_jobs, "tag_weight_totals", tag_jobs.TAG_WEIGHT_TOTALS_SQL),
    (tag_jobs, "tag_profile_neighbours", tag_jobs.TAG_PROFILE_NEIGHBOURS_SQL),
    (tag_jobs, "tag_weight_curation", tag_jobs.TAG_WEIGHT_CURATION_SQL),
    (text_jobs, "han_text_extraction", text_jobs.HAN_TEXT_EXTRACTION_SQL),
    (text_jobs, "description_tokens", text_jobs.DESCRIPTION_TOKENS_OUT_SQL),
    (text_jobs, "vocabulary_counts", text_jobs.VOCABULARY_COUNTS_SQL),
    (text_jobs, "tfidf_keywords", text_jobs.TFIDF_KEYWORDS_SQL),
    (text_jobs, "word_ngrams", text_jobs.WORD_NGRAMS_SQL),
    (text_jobs, "freshness_weights", text_jobs.FRESHNESS_WEIGHTS_SQL),
    (text_jobs, "label_indexing", text_jobs.LABEL_INDEXING_SQL),
    (text_jobs, "title_tokens_repeated", text_jobs.TITLE_TOKENS_REPEATED_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, sf, mod, name, sql):
    assert_matches_sql(getattr(mod, name)(spark, sf), sql, sf)


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_job_on_odd_rows(spark, data_root, mod, name, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(getattr(mod, name)(spark, odd), sql, odd)


def test_clean_tags_rules(spark):
    rows = [(["1990年代", "第3届金马奖,动作片", " 喜剧片 ；爱情", "科幻剧", "abc片"],), (None,)]
    df = spark.createDataFrame(rows, "taga array<string>")
    got = [r.t for r in df.select(T.clean_tags("taga").alias("t")).collect()]
    assert got == [["动作", "喜剧", "爱情", "科幻", "abc片"], []]


def test_tokenize_rules(spark):
    df = spark.createDataFrame([("Hello，世界和平。A 12 ab3 中",)], "t string")
    got = df.select(X.tokenize("t").alias("x")).first().x
    # '，' and '。' are deleted, so 'hello' and the Han run stay apart only by script.
    assert got == ["hello", "世界", "界和", "和平", "ab3"]


def test_multiset_intersection(spark):
    df = spark.createDataFrame([(["a", "b", "a", "a"], ["a", "a", "c"])], "l array<string>, r array<string>")
    assert df.select(T.multiset_intersection("l", "r").alias("x")).first().x == ["a", "a"]


def test_year_weight_example():
    assert math.isclose(D.year_weight_value(2010), 0.978617, abs_tol=1e-6)


def test_hashed_tf_is_a_sparse_count_vector(spark, sf):
    toks = {r.objid: len(r.tokens) for r in text_jobs.description_token_rows(spark, sf).collect()}
    for r in text_jobs.hashed_term_frequencies(spark, sf, 64).collect():
        assert sum(r.counts) == toks[r.objid]
        assert r.indices == sorted(set(r.indices)) and all(0 <= i < 64 for i in r.indices)
