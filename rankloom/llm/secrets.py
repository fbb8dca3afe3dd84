"""Secrets in texts: known forms, and strings that pass for random.

A string of unknown form is taken for a key if tests of randomness find nothing against
it, and if ordinary text would hardly ever look so much like it.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint

KINDS = ("assign", "access", "hex", "random")
#: Known forms: pattern, group whose length counts, and least length.
FORMS = (
    (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    (re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
_SHORTEST = 20
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{_SHORTEST},}}")
#: What stands between slashes, between the other marks, and between any.
_PARTS = (re.compile(r"[^/]+"), re.compile(r"[^_-]+"), re.compile(r"[^+/_-]+"))
_DIP = 10  # bits that a part of a key may look like text by chance
_BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
#: Encodings from the narrowest to the widest, by their symbols in order of value.
ENCODINGS = (string.digits + "abcdef", string.digits + "ABCDEF", string.ascii_uppercase + "234567",
             string.digits + string.ascii_uppercase + string.ascii_lowercase,
             _BASE64, _BASE64[:-2] + "-_")
_VALUES = [{c: i for i, c in enumerate(symbols)} for symbols in ENCODINGS]
#: Percentages of the letters a to z in ordinary text, about the mean of European languages.
_LETTERS = (8, 1.5, 3.2, 4.4, 14, 1.4, 1.6, 3, 7.2, .3, .6, 4.8, 2.6, 7.4, 6, 2.4, .5, 6.6, 6.7, 7, 4, 1.3, 1.2, .3, .9, .5)
#: How often a small letter, capital, digit or mark follows each of these in words, names, numbers and paths.
_FOLLOWS = ((.88, .03, .02, .07), (.42, .48, .03, .07), (.06, .04, .8, .1), (.65, .15, .15, .05))
_MARKS = "+/_-"
_CLASSES = 10  # of lengths, by powers of two; the last holds all longer strings
_MOST_BITS = 255  # stronger evidence counts as this much


def _text_costs() -> tuple[np.ndarray, np.ndarray]:
    """The sort of each ASCII character, and the bits that ordinary text spends on it after each sort."""
    sorts, costs = np.full(128, 3), np.zeros((4, 128))
    shares = [percent / sum(_LETTERS) for percent in _LETTERS]
    for sort, (symbols, within) in enumerate(((string.ascii_lowercase, shares), (string.ascii_uppercase, shares),
                                              (string.digits, [.1] * 10), (_MARKS, [.25] * 4))):
        for symbol, share in zip(symbols, within):
            sorts[ord(symbol)] = sort
            costs[:, ord(symbol)] = [-math.log2(follows[sort] * share) for follows in _FOLLOWS]
    return sorts, costs


_SORTS, _COSTS = _text_costs()


def _tail(z: float) -> float:
    """Chance that a standard normal value exceeds ``z``."""
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(values: np.ndarray, symbols: int) -> float:
    """Combined p-value that ``values`` are independent and uniform over 0 .. symbols - 1.

    Chi-squared test of uniformity, test of runs above and below the middle, and
    test of serial correlation, combined by Fisher's method.
    """
    n = len(values)
    squares = (np.bincount(values, minlength=symbols) ** 2).sum()
    uneven = (symbols * squares / n - n - (symbols - 1)) / math.sqrt(2 * (symbols - 1) * (n - 1) / n)
    high = values >= symbols / 2
    ups = int(high.sum())
    if not 0 < ups < n:
        return 0.0
    runs = 1 + int((high[1:] != high[:-1]).sum())
    expected = 1 + 2 * ups * (n - ups) / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    centred = values - values.mean()
    serial = (centred[1:] * centred[:-1]).sum() / max((centred * centred).sum(), 1e-9)
    chances = (_tail(uneven), 2 * _tail(abs(runs - expected) / spread), 2 * _tail(abs(serial * n + 1) / math.sqrt(n)))
    half = -sum(math.log(max(p, 1e-300)) for p in chances)
    return math.exp(-half) * (1 + half + half * half / 2)


def evidence(found: str, symbols: int) -> float:
    """Bits by which ``found`` is likelier as random symbols than as ordinary text.

    Ordinary text reaches b bits with a chance of 2 ** -b at most, whatever its length and symbols
    (Markov's inequality), also after the choice among the encodings, which is taken off.
    """
    codes = np.frombuffer(found.encode("ascii"), np.uint8)
    before = np.concatenate([[3], _SORTS[codes[:-1]]])
    return float(_COSTS[before, codes].sum()) - len(codes) * math.log2(symbols) - math.log2(len(ENCODINGS))


def key_bits(found: str, level: float) -> int:
    """Whole bits of evidence that ``found`` is a key; 0 if it fits no encoding or isn't random at ``level``."""
    own = set(found)
    encoding = next((i for i, values in enumerate(_VALUES) if own <= values.keys()), None)
    if encoding is None:
        return 0
    symbols = len(ENCODINGS[encoding])
    bits = evidence(found, symbols)
    if bits < 1 or randomness(np.array([_VALUES[encoding][c] for c in found]), symbols) < level:
        return 0
    return min(int(bits), _MOST_BITS)


def _stretches(found: str) -> list[tuple[int, int]]:
    """Parts between marks, joined while they look like one key: words before and after it are cut off."""
    joined, begin, end, total, top = [], 0, 0, 0.0, 0.0
    for part in _PARTS[-1].finditer(found):
        own = set(part[0])
        symbols = next(len(values) for values in _VALUES if own <= values.keys())
        total += evidence(part[0], symbols) + math.log2(len(ENCODINGS))
        if total > top:
            end, top = part.end(), total
        elif total < max(0.0, top - _DIP):
            joined.append((begin, end))
            begin, end, total, top = part.end() + 1, part.end() + 1, 0.0, 0.0
    return [*joined, (begin, end)]


def keys_within(found: str, level: float) -> list[tuple[int, int, int]]:
    """Keys in a long string as (start, end, bits of evidence); the whole string with 0 bits if there are none.

    A key may hold marks, and marks may join it to words or other keys.  So the string is tested
    whole and in parts, and the division with the most evidence counts.
    """
    marks = sum(map(found.count, _MARKS))
    best = [(0, len(found), key_bits(found, level))]
    if not marks:
        return best
    most = best[0][2] and best[0][2] + _DIP  # the ends of a key aren't cut off for looking like text by chance
    chosen = math.ceil(2 * math.log2(marks + 1))  # so many stretches between marks could have been taken
    for parts in (_stretches(found), *([m.span() for m in pattern.finditer(found)] for pattern in _PARTS)):
        tested = [(start, end, key_bits(found[start:end], level)) for start, end in parts if end - start >= _SHORTEST]
        total = sum(bits for *_, bits in tested)
        if total > most:
            best, most = tested, total
    return [(start, end, bits - chosen) for start, end, bits in best if bits > chosen] or [(0, len(found), 0)]


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, end, kind) of known forms, leftmost first and not overlapping within a kind."""
    return sorted((m.start(), m.end(), kind) for kind, (pattern, group, least) in enumerate(FORMS)
                  for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)


def candidates(text: str, taken: list[tuple[int, int, int]], level: float = 0.01) -> Iterator[tuple[int, int, int, int]]:
    """Keys in long strings that overlap none of ``taken``, which is sorted: (start, end, length class, bits of evidence).

    A string without keys is listed whole, with 0 bits; the class is always that of the whole string.
    """
    starts, ends = [start for start, _, _ in taken], list(accumulate((end for _, end, _ in taken), max))
    for m in _CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())
        if before and ends[before - 1] > m.start():
            continue
        length = min(len(m[0]).bit_length(), _CLASSES) - 1
        for start, end, bits in keys_within(m[0], level):
            yield m.start() + start, m.start() + end, length, bits


def scan(text: Column, level: float) -> Column:
    """Known secrets and other candidates of a text."""

    @F.pandas_udf("known array<struct<start:int,end:int,kind:int>>, "
                  "others array<struct<start:int,end:int,length:int,bits:int>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        known = [known_forms(t or "") for t in texts]
        return pd.DataFrame({"known": known, "others": [list(candidates(t or "", k, level)) for t, k in zip(texts, known)]})

    return of(text)


def least_bits(scanned: DataFrame, false_share: float) -> list[int]:
    """Evidence that a string of each length class needs, so that at most ``false_share`` of those reported are ordinary text.

    Of n strings of ordinary text, n / 2 ** b are expected to reach b bits (Benjamini and Hochberg's procedure,
    on whole bits).
    """
    counts = np.zeros((_CLASSES, _MOST_BITS + 1))
    for length, bits, n in scanned.select(F.explode("others").alias("o")).groupBy("o.length", "o.bits").count().collect():
        counts[length, bits] = n
    reach = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    safe = (reach > 0) & (reach[:, :1] * 0.5 ** np.arange(_MOST_BITS + 1) <= false_share * reach)
    return [next((int(bits) for bits in np.flatnonzero(row) if bits), _MOST_BITS + 1) for row in safe]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", level: float = 0.01,
                 false_share: float = 0.05) -> DataFrame:
    """Secrets of every whole text: (id, spans), one row per row of ``docs``.

    spans holds (start, kind, end) in characters, end exclusive, in that order; kind is a
    number into KINDS.
    Known forms are always reported.  Other strings are reported if the tests of randomness don't reject them
    at ``level``, and if the evidence against ordinary text is strong enough: among strings of about that length in
    all texts, ordinary text is expected to make up at most ``false_share`` of what is reported.

    Null and empty texts have no spans.
    """
    found = checkpoint(docs.select(id_col, scan(F.col(text_col), level).alias("s")).select(id_col, "s.*"))
    least = F.array(*map(F.lit, least_bits(found, false_share)))

    def span(s: Column, kind: Column) -> Column:
        return F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"))

    spans = F.concat(F.transform("known", lambda s: span(s, s["kind"])),
                     F.transform(F.filter("others", lambda o: o["bits"] >= F.get(least, o["length"])), lambda s: span(s, F.lit(KINDS.index("random")))))
    return found.select(id_col, F.array_sort(spans).alias("spans"))


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]", level: float = 0.01,
                 false_share: float = 0.05) -> DataFrame:
    """Put ``mask`` in the place of every secret that ``find_secrets`` reports; all else stays.

    Texts are scanned twice, first to learn how much evidence is needed, so that no text is moved.
    """
    least = least_bits(docs.select(scan(F.col(text_col), level).alias("s")).select("s.others"), false_share)

    def masked(text: str) -> str:
        spans = known_forms(text)
        spans += [(start, end, 0) for start, end, length, bits in candidates(text, spans, level)
                  if bits >= least[length]]
        out, at = [], 0
        for start, end, _ in sorted(spans):
            if start >= at:
                out += [text[at:start], mask]
            at = max(at, end)
        return "".join(out) + text[at:]

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    return docs.withColumn(text_col, clean(F.col(text_col)))
