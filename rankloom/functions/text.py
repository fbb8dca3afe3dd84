"""Column functions for text: cleaning, script filters, tokens and n-grams.

All functions build JVM-side expressions (regexes and higher-order array
functions), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Han block the jobs treat as Chinese text: U+4E00 to U+9FA5.
HAN_RANGE = "一-龥"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text) -> Column:
    """Delete every character that is not a letter, digit, '_', white space, '-', '+' or Han."""
    return F.regexp_replace(_col(text), f"[^\\p{{L}}\\p{{Nd}}_\\s+\\-{HAN_RANGE}]", "")


def keep_han(text) -> Column:
    """Keep only the Han characters (U+4E00 to U+9FA5) of a string."""
    return F.regexp_replace(_col(text), f"[^{HAN_RANGE}]", "")


def latin_words(text) -> Column:
    """Maximal runs of ASCII letters and digits, in order, as written."""
    return F.regexp_extract_all(_col(text), F.lit("[A-Za-z0-9]+"), 0)


def tokenize(text, stop_words: list[str] | None = None) -> Column:
    """Tokens of a text in text order.

    The text is cleaned (``clean_text``) and lower-cased.  Each maximal run of
    Latin letters and digits is a token; each maximal Han run is cut into
    overlapping two-character pieces, a dictionary-free stand-in for word
    segmentation.  Single characters, all-digit tokens and stop words are
    dropped; repeats are kept.
    """
    cleaned = F.lower(clean_text(text))
    runs = F.regexp_extract_all(cleaned, F.lit(f"[a-z0-9]+|[{HAN_RANGE}]+"), 0)

    def pieces(run):
        is_han = run.rlike(f"^[{HAN_RANGE}]")
        n = F.length(run)
        bigrams = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                              lambda i: F.substring(run, i, 2))
        return F.when(is_han & (n >= 2), bigrams).otherwise(F.array(run))

    tokens = F.flatten(F.transform(runs, pieces))
    stop = F.array(*[F.lit(w) for w in (stop_words or [])]) if stop_words else None

    def keep(t):
        ok = (F.length(t) > 1) & ~t.rlike("^[0-9]+$")
        if stop is not None:
            ok = ok & ~F.array_contains(stop, t)
        return ok

    return F.filter(tokens, keep)


def repeat_tokens(tokens, times: int = 3) -> Column:
    """Repeat every token ``times`` times in place: a, a, a, b, b, b, ..."""
    return F.flatten(F.transform(_col(tokens), lambda t: F.array_repeat(t, times)))


def ngrams(tokens, n: int = 2) -> Column:
    """Word n-grams of a token array, joined by one space; empty when too short."""
    toks = _col(tokens)
    return F.when(
        F.size(toks) >= n,
        F.transform(
            F.sequence(F.lit(1), F.size(toks) - n + 1),
            lambda i: F.array_join(F.slice(toks, i, n), " "),
        ),
    ).otherwise(F.array().cast("array<string>"))


def normalize_key(text) -> Column:
    """Search-key normal form: trimmed and upper-cased (case and padding do not matter)."""
    return F.upper(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))


def whitespace_terms(text) -> Column:
    """Distinct lower-cased terms split on white space; null text gives no terms."""
    parts = F.split(F.lower(F.coalesce(_col(text), F.lit(""))), "\\s+")
    return F.array_distinct(F.filter(parts, lambda t: t != ""))
