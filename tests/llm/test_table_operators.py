"""URL filter, vector search, source mix, decontamination, chat formatting and the pipeline on small tables made for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rankloom.llm import chat, decontamination, mixing, url_filter, vector_search

RULES = [("com/", "allow"), ("bad.com/", "block"), ("ok.bad.com/x", "allow"), ("org/a/", "block")]


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = {"http://BAD.com/": ("bad.com/", "block"), "http://a.bad.com/x?y": ("bad.com/", "block"),
            "https://ok.bad.com/xyz": ("ok.bad.com/x", "allow"), "http://notbad.com/": ("com/", "allow"), "http://com": (None, "none"),
            "no scheme": (None, "none"), None: (None, "none"), "http://x.org/a": (None, "none"), "ftp://x.org/a/b#c": ("org/a/", "block")}
    many = [f"http://site{i}.com/page" for i in range(3000)]  # keys that a Bloom filter may mistake
    pages = spark.createDataFrame([(u,) for u in [*urls, *urls, *many]], "url string").withColumn("host", F.lit(1))
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    found = url_filter.judge_urls(pages, rules, default="none").collect()
    assert len(found) == 2 * len(urls) + len(many)
    assert all((r.rule, r.verdict) == urls.get(r.url, ("com/", "allow")) for r in found)
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.where("false")).collect()} == {"allow"}


def test_nearest_vectors_and_odd_ones(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).round(3)
    vectors[100:400] = vectors[7]  # ties go to the smaller id
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0]), (9005, [float("inf")] * 16), (9006, [1.0] * 17)]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, table.where("vec_id % 50 = 0"), k=5, vector_block=500, query_block=20)
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    lengths, hits = np.sqrt((vectors ** 2).sum(axis=1)), 0
    for query, got in by_query.items():
        cosines = (vectors * vectors[query]).sum(axis=1) / lengths / lengths[query]
        cosines[query] = -2
        hits += len(set(np.lexsort((np.arange(3000), -cosines.round(12)))[:5]) & set(got))
    assert len(by_query) == 60 and hits >= 0.99 * 300
    assert by_query[100] == [7, 101, 102, 103, 104]
    assert vector_search.nearest(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2
    assert vector_search.nearest(table.where("false"), table).count() == 0


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(i, ["a", "b", "c", None][min(3, i % 7)], int(n)) for i, n in enumerate(rng.integers(0, 200, 4000))] + [(9999, "a", None)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = sized.join(mixing.mix_sources(sized), "doc_id").collect()
    assert len(found) == len(rows) and max(r.copies for r in found) <= 3
    total = sum(r.size or 0 for r in found)
    targets = {}
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        targets[source] = own[0].target
        assert abs(sum(r.copies * (r.size or 0) for r in own) - own[0].target) <= 100
        assert own[0].target <= 3 * own[0].source_size * 1.0000001
    assert sum(targets.values()) == pytest.approx(total)
    assert targets["b"] == pytest.approx(2 * targets["a"])
    again = {r.doc_id: r.copies for r in mixing.mix_sources(sized.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in found}
    assert mixing.mix_sources(sized.where("false")).count() == 0


def test_benchmark_passages(spark):
    item = "One two three, four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "")], "item_id long, text string")
    texts = {"x ONE two three four five six seven eight nine ten y": (10, ["1"], ["1"]), item: (11, ["1"], ["1"]),
             "one two three four five very six seven eight nine ten": (0, [], ["1"]), "a short, item": (2, ["2"], ["2"]),
             "short": (0, [], []), "item short": (0, [], []), "": (0, [], []), None: (0, [], []),
             "one two three four five six seven eight nine nine ten": (0, [], ["1"])}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *texts])], "doc_id long, text string").withColumn("items", F.lit(0))
    found = decontamination.contamination(docs, items).orderBy("doc_id").collect()
    assert [(r.n_hit, r["items"], r.near_items) for r in found] == [*texts.values(), *texts.values()]
    assert decontamination.contamination(docs.where("false"), items).count() == 0
    assert {r.n_hit for r in decontamination.contamination(docs, items.where("false")).collect()} == {0}


@pytest.mark.parametrize("rarest", range(10))
def test_swapped_words_are_near_whichever_is_rarest(spark, rarest):
    words = "one two three four five six seven eight nine ten".split()
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    others = " ".join(w for w in reversed(words) if w != words[rarest])
    docs = spark.createDataFrame([(0, "one two three four five seven six eight nine ten"), (1, f"{others} {others}")], "doc_id long, text string")
    found = decontamination.contamination(docs.coalesce(1), items).orderBy("doc_id").collect()
    assert [(r.n_hit, r["items"], r.near_items) for r in found] == [(0, [], ["1"]), (0, [], [])]


def test_chat_events_fold_and_texts_come_back(spark):
    tricky = "<|end|> \\ </s>[INST] a\\\\b <|start|>assistant<|text|>\n"
    events = [(1, 1, 1, "create", "user", tricky), (1, 2, 2, "create", "assistant", "wro"), (1, 2, 3, "delta", None, "ng"),
              (1, 2, 4, "regenerate", "assistant", "ri"), (1, 2, 6, "delta", None, tricky), (1, 2, 5, "delta", None, "ght"),
              (1, 3, 7, "create", "user", "first"), (1, 3, 8, "edit", "user", None), (2, 1, 1, "delta", None, "only a delta")]
    log = spark.createDataFrame(events, "conv_id long, message int, seq long, kind string, role string, text string")
    out = chat.render(chat.fold_events(log))
    found = {r.conv_id: r for r in out.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(
        F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", tricky), ("assistant", "right" + tricky), ("user", "")]
    assert found[1].loss == "right" + tricky and found[2].loss == ""
    assert [tuple(t) for t in found[2].turns] == [("", "only a delta")]
    assert chat.render(chat.fold_events(log.where("false"))).count() == 0


def test_pipeline_keeps_the_columns_and_drops_what_it_should(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder).cache()
        assert 0.8 * docs.count() < kept.count() < 1.3 * docs.count(), name
        assert kept.columns[:len(docs.columns)] == docs.columns
        docs = kept
    assert docs.select("doc_id").distinct().count() < n
