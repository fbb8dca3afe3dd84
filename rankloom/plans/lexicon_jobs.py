"""Lexicon-driven text jobs: n-gram similarity, initials, segmentation, title-match grades, token normalisation."""

from __future__ import annotations

import re
import sys
import unicodedata
from itertools import pairwise
from operator import eq, ne

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.grades import blended_grade
from ..functions.text import HAN_RANGE, keep_han, normalize_key, tokenize
from ..operators import ranking as R
from ..session import read_table

# Python workers need not have this package installed: its functions travel with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- n-gram similarity

def _marked_ngrams(word: str, n: int) -> list[tuple[str, ...]]:
    """The n-gram ending at each letter; before the word stand copies of its first letter, marked as such."""
    letters = [f"^{word[:1]}"] * (n - 1) + list(word)
    return [tuple(letters[i:i + n]) for i in range(len(word))]


def ngram_similarity_value(source: str | None, target: str | None, n: int = 2) -> float | None:
    """Kondrak's n-gram similarity in [0, 1]: one minus the n-gram edit distance over the longer length.

    Replacing an n-gram costs the share of its letters that differ.  Where a text has no whole n-gram, the
    places with equal letters count instead.  A null gives null.
    """
    if source is None or target is None:
        return None
    if not source and not target:
        return 1.0
    if min(len(source), len(target)) < n:
        return sum(map(eq, source, target)) / max(len(source), len(target))
    across = _marked_ngrams(target, n)
    distances = list(range(len(across) + 1))
    for gram in _marked_ngrams(source, n):
        row = [distances[0] + 1]
        for other, (corner, above) in zip(across, pairwise(distances)):
            differing = sum(map(ne, gram, other)) / n
            row.append(min(corner + differing, above + 1, row[-1] + 1))
        distances = row
    return 1.0 - distances[-1] / max(len(source), len(target))


def ngram_similarity(a: Column, b: Column, n: int = 2) -> Column:
    """Arrow-batched n-gram similarity of two string columns."""
    @F.pandas_udf("double")
    def sim(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([ngram_similarity_value(p, q, n) for p, q in zip(x, y)], dtype="float64")
    return sim(a, b)


def ngram_title_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """N-gram similarity between each sample's search key and the shown title's abbreviation.

    The similarity is computed once per distinct (key, abbreviation) pair and
    joined back, so repeated pairs cost nothing extra.
    """
    rows = R.reduce_click_samples(read_table(spark, data_dir, "search_samples"))
    cat = read_table(spark, data_dir, "catalog").select(F.col("objid").alias("mediaid"), "initials")
    pairs = rows.select("keyid", "mediaid", normalize_key(F.col("srcsearchkey")).alias("key")).join(cat, "mediaid", "left")
    distinct = pairs.select("key", "initials").distinct().withColumn(
        "similarity", ngram_similarity(F.col("key"), F.col("initials")))
    return pairs.join(distinct, ["key", "initials"], "left").select("keyid", "mediaid", "key", "initials", "similarity")


# ---------------------------------------------------------------- initials

def initials(text: Column, syllables: DataFrame) -> Column:
    """The text with each known character replaced by the upper-case first letter of its syllable.

    Other characters stay as they are.  The table has one row per written character, so its size is bounded by
    the script.
    """
    known = syllables.where("length(ch) = 1 AND syllable <> ''").groupBy("ch").agg(F.min("syllable").alias("s")).collect()
    return F.translate(text, "".join(r["ch"] for r in known), "".join(r["s"][0].upper() for r in known))


def pinyin_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's initials, and whether those of its Han characters equal the search index's field."""
    syllables = read_table(spark, data_dir, "han_syllables")
    titles = read_table(spark, data_dir, "catalog")
    return titles.select("objid", "objname", initials(F.col("objname"), syllables).alias("derived_initials"),
                         (initials(keep_han("objname"), syllables) == F.col("initials")).alias("matches_index"))


# ---------------------------------------------------------------- dictionary segmentation

_RUNS = re.compile(f"[{HAN_RANGE}]+|[A-Za-z0-9]+")


def cut_words(text: str | None, lexicon: dict[str, tuple[int, str | None]], longest: int) -> list[str]:
    """Words of a text from left to right; Latin runs are words, in lower case.

    Where several words of the lexicon begin, user words go before others and longer ones before
    shorter; where none does, the character stands alone.
    """
    words = []
    for run in _RUNS.findall(text or ""):
        if run.isascii():
            words.append(run.lower())
            continue
        at = 0
        while at < len(run):
            here = [run[at:at + n] for n in range(1, longest + 1)]
            words.append(max((w for w in here if w in lexicon), key=lambda w: (lexicon[w][0], len(w)), default=here[0]))
            at += len(words[-1])
    return words


def segmented(text: Column, lexicon: DataFrame) -> Column:
    """Words of a text and their parts of speech: a struct of two arrays, ``words`` and ``pos``.

    ``lexicon`` has word, is_user and pos.  It holds a language's words, whatever the number of texts, and
    goes to every executor.  Words outside it have no part of speech.
    """
    entries = {r["word"]: (r["is_user"] or 0, r["pos"]) for r in lexicon.where("word <> ''").collect()}
    shared = lexicon.sparkSession.sparkContext.broadcast((entries, max(map(len, entries), default=1)))

    @F.pandas_udf("words array<string>, pos array<string>")
    def cut(texts: pd.Series) -> pd.DataFrame:
        known, longest = shared.value
        once = {t: cut_words(t, known, longest) for t in texts.unique()}
        words = [once[t] for t in texts]
        return pd.DataFrame({"words": words, "pos": [[known.get(w, (0, None))[1] for w in ws] for ws in words]})

    return cut(text)


def _segmented_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    titles = read_table(spark, data_dir, "catalog").where("description is not null")
    cut = segmented(F.col("description"), read_table(spark, data_dir, "lexicon"))
    return titles.select("objid", cut.alias("cut")).select("objid", "cut.*")


def word_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions cut into words by the lexicon, user words first."""
    return _segmented_descriptions(spark, data_dir).select("objid", "words", F.size("words").alias("n_words"))


#: Parts of speech that say little about a title: adverbs, particles, conjunctions, prepositions and pronouns.
FUNCTION_WORDS = ("d", "u", "c", "p", "r")


def pos_filter(spark: SparkSession, data_dir: str, excluded: tuple[str, ...] = FUNCTION_WORDS) -> DataFrame:
    """Description words without those whose part of speech is excluded; words of unknown kind stay."""
    kept = F.filter(F.arrays_zip("words", "pos"), lambda w: ~F.coalesce(w["pos"].isin(*excluded), F.lit(False)))
    return _segmented_descriptions(spark, data_dir).select(
        "objid", F.transform(kept, lambda w: w["words"]).alias("words"), (F.size("words") - F.size(kept)).alias("n_dropped"))


def blended_grade_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click samples graded by clicks and title match, so that titles which the search key names rank high with few clicks.

    Every word of the title whose initials are the key adds 10 to the clicks.
    """
    syllables = read_table(spark, data_dir, "han_syllables")
    words = segmented(keep_han("title"), read_table(spark, data_dir, "lexicon"))["words"]
    clicks = F.when((F.col("score") > 0) & ~F.isnan("score"), F.col("score")).otherwise(0.0)
    samples = read_table(spark, data_dir, "search_samples").select(
        "keyid", "mediaid", normalize_key(F.col("srcsearchkey")).alias("key"), "title", clicks.alias("clicks"), words.alias("words"))
    named = F.size(F.filter("words", lambda w: initials(w, syllables) == F.col("key")))
    return (samples.withColumn("title_score", named * 10)
            .select("keyid", "mediaid", "key", "title", "clicks", "title_score", blended_grade("clicks", "title_score").alias("grade")))


def title_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each search key fits each title shown for it, in two variants for grading click samples.

    Ten times the n-gram similarity of key and initials, plus, for every word whose initials are the key, 20 over the
    title's length.  ``score`` rounds down and takes the whole title's length, ``score_han`` rounds up and
    takes that of its Han characters.  Titles without any score 0.
    """
    syllables = read_table(spark, data_dir, "han_syllables")
    pairs = (read_table(spark, data_dir, "search_samples").where("title is not null")
             .select(normalize_key(F.col("srcsearchkey")).alias("key"), "title").distinct())
    words = segmented(keep_han("title"), read_table(spark, data_dir, "lexicon"))["words"]
    known = pairs.select("key", "title", F.length("title").alias("whole"), keep_han("title").alias("han"), words.alias("words"))
    known = known.withColumn("han_length", F.length("han")).withColumn("short", initials(F.col("han"), syllables)).withColumn(
        "similarity", F.when(F.col("han") != "", ngram_similarity(F.coalesce("key", F.lit("")), F.col("short"))).otherwise(0.0))
    # The distance is a number of halves, so the similarity is a fraction that can be rounded exactly.
    longer = 2 * F.greatest(F.length(F.coalesce("key", F.lit(""))), F.length("short"))
    tenfold = 10 * (longer - F.round((1 - F.col("similarity")) * longer).cast("int"))
    named = F.size(F.filter("words", lambda w: initials(w, syllables) == F.col("key")))

    def graded(similar: Column, length: str) -> Column:
        return F.when(F.col("han") != "", similar + named * F.floor(F.lit(20) / F.col(length))).otherwise(0).cast("int")

    return known.select("key", "title", "similarity", graded(F.floor(tenfold / longer), "whole").alias("score"),
                        graded(F.ceil(tenfold / longer), "han_length").alias("score_han"))


# ---------------------------------------------------------------- token normalisation

# Suffix rules (suffix, replacement) without accents, tried longest first; applied to tokens of at least 5 characters.
SUFFIX_RULES = [("issements", ""), ("issement", ""), ("atrices", ""), ("atrice", ""), ("ations", ""),
                ("ation", ""), ("ements", ""), ("ement", ""), ("euses", ""), ("euse", ""), ("ances", ""),
                ("ance", ""), ("ences", ""), ("ence", ""), ("ites", ""), ("ite", ""), ("ives", ""), ("ive", ""),
                ("eaux", "eau"), ("aux", "al"), ("ing", ""), ("ies", "y"), ("es", ""), ("s", "")]


def strip_accents(token: Column) -> Column:
    """Accented Latin letters to their base letter (via a translate table built from Unicode decomposition)."""
    src = "".join(chr(c) for c in range(0xC0, 0x250)
                  if unicodedata.normalize("NFD", chr(c))[0].isascii() and unicodedata.normalize("NFD", chr(c)) != chr(c))
    dst = "".join(unicodedata.normalize("NFD", ch)[0] for ch in src)
    return F.translate(token, src, dst)


def stem(token: Column, rules=SUFFIX_RULES, min_len: int = 5) -> Column:
    """Replace the longest matching suffix of a token of at least ``min_len`` characters (stem >= 3)."""
    expr = None
    for suffix, repl in sorted(rules, key=lambda r: -len(r[0])):
        cond = token.endswith(suffix) & (F.length(token) >= min_len) & (F.length(token) - len(suffix) >= 3)
        value = F.concat(F.left(token, F.length(token) - len(suffix)), F.lit(repl))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(token)


def normalized_tokens(text: Column) -> Column:
    """Tokens of a text without accents and suffixes; accents go first, because a token ends at any letter outside a-z."""
    return F.transform(tokenize(strip_accents(text)), lambda token: stem(token))


def token_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description tokens with accents removed and suffixes stemmed (Han tokens pass through unchanged)."""
    described = read_table(spark, data_dir, "catalog").where("description is not null")
    return described.select("objid", tokenize("description").alias("tokens"), normalized_tokens(F.col("description")).alias("normalized"))
