"""Lexicon jobs: n-gram similarity laws, learned initials, segmentation and normalisation rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from rankloom.plans import lexicon_jobs as J


def test_ngram_similarity_laws():
    assert J.ngram_similarity_value("ABCD", "ABCD") == 1.0
    assert J.ngram_similarity_value("AB", "XY") == 0.0
    assert J.ngram_similarity_value("", "") == 1.0
    v = J.ngram_similarity_value("ABCD", "ABXD")
    assert 0.0 < v < 1.0
    assert J.ngram_similarity_value("A", "AB") == 0.5


def test_ngram_job_in_range(spark, sf):
    rows = J.ngram_title_similarity(spark, sf).where(F.col("similarity").isNotNull()).collect()
    assert rows and all(0.0 <= r.similarity <= 1.0 for r in rows)
    for r in rows[:200]:
        assert r.similarity == J.ngram_similarity_value(r.key, r.initials)


def test_initials_reproduce_index(spark, sf):
    rows = J.pinyin_initials(spark, sf).collect()
    assert sum(r.matches_index for r in rows) / len(rows) >= 0.9


# Texts, words and syllables made up for the tests.
LEXICON = [("中国", 0, "n"), ("中国人", 0, "n"), ("人民", 0, "n"), ("民好", 1, "d"), ("民好人中", 0, None)]


def test_segmentation_keeps_all_han_characters(spark):
    lexicon = spark.createDataFrame(LEXICON, "word string, is_user int, pos string")
    docs = spark.createDataFrame([(1, "中国人民，ABC 好"), (2, None), (3, "民好人中")], "objid long, description string")
    found = docs.select("objid", J.segmented(F.col("description"), lexicon).alias("s")).select("objid", "s.*")
    assert {r.objid: (r.words, r.pos) for r in found.collect()} == {
        1: (["中国人", "民", "abc", "好"], ["n", None, None, None]), 2: ([], []), 3: (["民好", "人", "中"], ["d", None, None])}


def test_words_of_excluded_kinds_are_dropped(spark, sf):
    every = {r.objid: r.words for r in J.word_segmentation(spark, sf).collect()}
    kinds = {r.word: r.pos for r in spark.read.parquet(f"{sf}/lexicon.parquet").collect()}
    kept = J.pos_filter(spark, sf, excluded=("v",)).collect()
    assert sum(r.n_dropped for r in kept) > 0
    assert all(r.words == [w for w in every[r.objid] if kinds.get(w) != "v"] for r in kept)


def test_title_matches_raise_the_grade(spark, tmp_path):
    rows = [(1, 1, " zg\t", "中国 A中国", None), (1, 2, "ZG", "中国人", 10.0), (1, 3, "ZG", None, -3.0), (1, 4, "ZG", "abc", float("nan"))]
    spark.createDataFrame(rows, "keyid long, mediaid long, srcsearchkey string, title string, score double").write.parquet(
        str(tmp_path / "search_samples.parquet"))
    spark.createDataFrame(LEXICON, "word string, is_user int, pos string").write.parquet(str(tmp_path / "lexicon.parquet"))
    spark.createDataFrame([("中", "zhong"), ("国", "guo"), ("人", "ren")], "ch string, syllable string").write.parquet(
        str(tmp_path / "han_syllables.parquet"))
    found = J.blended_grade_samples(spark, str(tmp_path)).orderBy("mediaid").collect()
    assert [(r.key, r.clicks, r.title_score, r.grade) for r in found] == [
        ("ZG", 0.0, 20, 9), ("ZG", 10.0, 0, 7), ("ZG", 0.0, 0, 1), ("ZG", 0.0, 0, 1)]


def test_token_normalization_rules(spark):
    df = spark.createDataFrame([(["réalisations", "châteaux", "chevaux", "tv", "渑坛"],)], "t array<string>")
    got = df.select(F.transform("t", lambda x: J.stem(J.strip_accents(x))).alias("n")).first().n
    assert got == ["realis", "chateau", "cheval", "tv", "渑坛"]


def _plain_similarity(a, b):
    """The distance written as a table of all prefixes."""
    if min(len(a), len(b)) < 2:
        return sum(x == y for x, y in zip(a, b)) / max(len(a), len(b))
    cost = {(i, 0): i for i in range(len(a) + 1)} | {(0, j): j for j in range(len(b) + 1)}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            before = a[i - 2] != b[j - 2] if i > 1 and j > 1 else (a[0] != b[0] if i == j == 1 else True)
            cost[i, j] = min(cost[i - 1, j] + 1, cost[i, j - 1] + 1, cost[i - 1, j - 1] + ((a[i - 1] != b[j - 1]) + before) / 2)
    return 1 - cost[len(a), len(b)] / max(len(a), len(b))


def test_title_match_scores_equal_a_plain_loop(spark, tmp_path):
    titles = ["中国人民", "A中国 中国", "民好人中国人", "人", "中好", "abc", "", None, "国国国国国国国国国", "中国人 人民"]
    keys = ["ZG", " zgr", "Z", "", "ZGRM", "RM", "M"]
    samples = [(key, title) for key in keys for title in titles] * 2
    syllables = {"中": "zhong", "国": "guo", "人": "ren", "民": "min"}
    spark.createDataFrame(samples, "srcsearchkey string, title string").write.parquet(str(tmp_path / "search_samples.parquet"))
    spark.createDataFrame(LEXICON, "word string, is_user int, pos string").write.parquet(str(tmp_path / "lexicon.parquet"))
    spark.createDataFrame(list(syllables.items()), "ch string, syllable string").write.parquet(str(tmp_path / "han_syllables.parquet"))
    found = {(r.key, r.title): (r.similarity, r.score, r.score_han) for r in J.title_match_scores(spark, str(tmp_path)).collect()}
    words = {w: (user, pos) for w, user, pos in LEXICON}

    def short(text):
        return "".join(syllables[c][0].upper() if c in syllables else c for c in text)

    assert len(found) == len(keys) * (len(titles) - 1)
    for (key, title), got in found.items():
        han = "".join(c for c in title if c >= "一")
        if not han:
            assert got == (0.0, 0, 0)
            continue
        similarity = _plain_similarity(key, short(han))
        named = sum(short(w) == key for w in J.cut_words(han, words, 4))
        halves = round(similarity * 2 * max(len(key), len(han)))
        tenfold = (10 * halves, 2 * max(len(key), len(han)))
        assert got == (similarity, tenfold[0] // tenfold[1] + named * (20 // len(title)), -(-tenfold[0] // tenfold[1]) + named * (20 // len(han)))


def test_accented_words_stay_whole(spark):
    texts = spark.createDataFrame([("Réalisations du château; des Châteaux, 中国人",)], "text string")
    assert texts.select(J.normalized_tokens(F.col("text"))).first()[0] == ["realis", "du", "chateau", "des", "chateau", "中国", "国人"]
