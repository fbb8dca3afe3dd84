"""Bounded search against scoring every document, with words that most documents hold."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from rankloom.operators.text_search import build_index, search


def _plain_search(docs, terms, top):
    mean = sum(map(len, docs.values())) / len(docs)
    found_in = Counter(t for tokens in docs.values() for t in set(tokens))
    scores = {}
    for doc, tokens in docs.items():
        counts = Counter(tokens)
        parts = [math.log(1 + (len(docs) - found_in[t] + 0.5) / (found_in[t] + 0.5)) * counts[t] * 2.2
                 / (counts[t] + 1.2 * (0.25 + 0.75 * len(tokens) / mean)) for t in terms if counts[t]]
        if parts:
            scores[doc] = math.fsum(parts)
    return sorted(scores.items(), key=lambda s: (-round(s[1], 9), s[0]))[:top]


def test_hits_equal_scoring_everything(spark):
    rng = np.random.default_rng(11)
    words = [f"w{i}" for i in range(60)]
    chance = 1 / np.arange(1, 61) ** 1.1
    docs = {i: ["the", *rng.choice(words, int(rng.integers(0, 12)), p=chance / chance.sum())] for i in range(3000)}
    docs |= {3000: [], 3001: ["the"] * 9, 3002: ["w59"]}
    queries = {f"q{i}": sorted({str(w) for w in rng.choice(["the", *words], int(rng.integers(1, 5)))}) for i in range(150)}
    queries |= {"none": [], "unknown": ["absent"], "common": ["the"], "rare": ["w59", "the"]}
    rows = spark.createDataFrame([(i, [str(t) for t in tokens]) for i, tokens in docs.items()] + [(4000, None)], "doc long, tokens array<string>")
    index = build_index(rows, top=7)
    found = {}
    for r in search(spark.createDataFrame(list(queries.items()), "query string, terms array<string>"), index).orderBy("query", "hit_rank").collect():
        found.setdefault(r.query, []).append((r.doc, r.score))
    docs[4000] = []
    for query, terms in queries.items():
        expected = _plain_search(docs, terms, 7)
        got = found.get(query, [])
        assert [doc for doc, _ in got] == [doc for doc, _ in expected], query
        assert [score for _, score in got] == pytest.approx([score for _, score in expected])


def test_a_common_word_does_not_open_its_files(spark):
    """Every document holds ``the``; a query for it reads the champions only, and one with a rare word no more than those."""
    rows = spark.range(5000).selectExpr("id AS doc", "array('the', concat('x', id % 1000)) AS tokens")
    index = build_index(rows, top=5)
    index.files = index.files.where("term <> 'the'")  # nothing but champions is left of the common word
    hits = search(spark.createDataFrame([("a", ["the"]), ("b", ["the", "x7"])], "query string, terms array<string>"), index)
    assert {(r.query, r.hit_rank): r.doc for r in hits.collect()} == {
        **{("a", i + 1): i for i in range(5)}, **{("b", i + 1): 7 + 1000 * i for i in range(5)}}
