"""Phrases against SQL and plain counts, on the data set and on odd texts made for the test."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rankloom.llm import jobs, phrases
from tests.oracle import assert_matches_sql


def test_phrases_equal_sql(spark, sf):
    assert_matches_sql(jobs.phrase_collocations(spark, sf), jobs.PHRASE_COLLOCATIONS_SQL, sf)


def test_odd_texts_in_small_shards(spark, tmp_path):
    rng = np.random.default_rng(3)
    words = ["the", "The", "é", "x\x00", "\U0001F600", "a\x1cb", "New", "York", "of"]
    texts = [" ".join(words[i] + ["", ".", "\t", "\x0b"][int(j)] for i, j in zip(rng.integers(0, 9, 60), rng.choice(4, 60, p=[.7, .1, .1, .1]))) for _ in range(80)]
    rows = [(text, [None, "en", "fr", "en"][i % 4]) for i, text in enumerate(texts)]
    rows += [(None, "en"), ("", None), ("...", "en"), ("w " * 100_000, "fr"), (texts[1], "en"), (texts[1], "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("clash"))
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    sql = jobs.PHRASE_COLLOCATIONS_SQL.replace("FROM documents", f"FROM '{tmp_path}/documents.parquet/*.parquet'")
    assert_matches_sql(phrases.collocations(docs.repartition(5), shard_words=700), sql, str(tmp_path / "none"))
    assert phrases.collocations(docs.where("false")).count() == 0


def test_intervals_grow_to_both_sides():
    rng = np.random.default_rng(4)
    words = np.append(rng.integers(0, 5, 3000), 0)
    index = phrases.ShardIndex.build(words, depth=4)
    found = index.single_words()
    for length, side in enumerate(("left", "right", "right", "left"), 2):
        found = index.extend(found, side)
        plain = Counter(tuple(words[i:i + length].tolist()) for i in range(len(words) - length + 1) if all(words[i:i + length]))
        assert dict(zip(map(tuple, found.words.tolist()), found.counts.tolist())) == plain
