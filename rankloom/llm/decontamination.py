"""Find benchmark passages in training documents with a positional inverted index.

The index is a table of segments, one for each batch of documents.  A segment lists, for
every benchmark term, the places where it occurs.  A phrase is found by taking the places of its
rarest term, shifting them back to where the phrase would begin, and keeping those that the
next rarest terms confirm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Letters and digits; in UTF-8 every other letter consists of bytes above 127.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased: runs of ASCII letters, digits and non-ASCII characters."""
    return _WORD.findall((text or "").encode().lower())


@dataclass
class Phrases:
    """Benchmark items as term numbers, and the number of each term."""

    items: list[tuple[str, np.ndarray]]
    terms: dict[bytes, int]
    window: int

    @property
    def shortest(self) -> int:
        return min((min(len(terms), self.window) for _, terms in self.items), default=self.window)


def read_phrases(items: DataFrame, window: int, id_col: str, text_col: str) -> Phrases:
    """Benchmark items on the driver: 4 bytes for each of their words, and each distinct word once.

    A benchmark is written by people; its size does not depend on the corpus.
    """
    terms: dict[bytes, int] = {}
    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_col).collect()
    numbered = [(item, np.array([terms.setdefault(w, len(terms)) for w in words_of(text)], np.int32)) for item, text in rows]
    return Phrases([(item, found) for item, found in numbered if len(found)], terms, window)


def build_index(docs: DataFrame, phrases: Phrases, id_col: str, text_col: str, slack: int) -> DataFrame:
    """Store the places of all benchmark terms: one row per batch of documents.

    Documents of a batch lie one after the other, with gaps that no match can cross.  Places
    are kept where enough benchmark terms stand together for the shortest phrase.
    """
    shared = docs.sparkSession.sparkContext.broadcast((phrases.terms, phrases.shortest, phrases.window + 2 * slack + 1))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"ids array<{kind}>, begins array<int>, n_words array<int>, terms array<int>, ends array<int>, places array<int>"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, shortest, gap = shared.value
        number = terms.get
        for batch in batches:
            if not batch.num_rows:
                continue
            found, lengths = [np.full(gap, -1, np.int32)], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                lengths.append(len(words))
                found += [np.fromiter((number(w, -1) for w in words), np.int32, len(words)), found[0]]
            all_terms, lengths = np.concatenate(found), np.array(lengths)
            begins = gap + np.cumsum(lengths + gap) - lengths - gap
            known = all_terms >= 0
            reach = shortest + 2 * slack
            so_far = np.concatenate([[0], np.cumsum(known)])
            full = np.flatnonzero(so_far[reach:] - so_far[:-reach] >= shortest)
            cover = np.zeros(len(known) + 1, np.int32)
            cover[full] += 1
            cover[full + reach] -= 1
            places = np.flatnonzero(known & (np.cumsum(cover)[:-1] > 0))
            places = places[np.argsort(all_terms[places], kind="stable")]
            listed, counts = np.unique(all_terms[places], return_counts=True)
            columns = [batch.column(0), *(pa.array(x.astype(np.int32)) for x in (begins, lengths, listed, np.cumsum(counts), places))]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
                names=["ids", "begins", "n_words", "terms", "ends", "places"])

    return stored(docs.select(id_col, text_col).mapInArrow(index, schema), "benchmark_index")


def phrase_starts(terms: np.ndarray, places: dict[int, np.ndarray], slack: int = 0) -> np.ndarray:
    """Where a phrase begins, from the places of each of its terms.

    With ``slack``, at least one term stands at its own place, and each other, the rarest too, may stand that many
    words before or after its own.
    """
    order = sorted(range(len(terms)), key=lambda i: len(places[terms[i]]))
    starts = places[terms[order[0]]] - order[0]
    if slack:
        starts = np.unique(starts[:, None] + np.arange(-slack, slack + 1))
    for i in order[1:]:
        if not len(starts):
            break
        there = places[terms[i]]
        at = np.searchsorted(there, starts + i - slack)
        follows = there[np.minimum(at, len(there) - 1)]
        starts = starts[(at < len(there)) & (follows <= starts + i + slack)]
    if slack and len(starts):
        exact = np.zeros(len(starts), bool)
        for i, term in enumerate(terms):
            there = places[term]
            exact |= there[np.minimum(np.searchsorted(there, starts + i), len(there) - 1)] == starts + i
        starts = starts[exact]
    return starts


def find_phrases(index: DataFrame, phrases: Phrases, id_col: str, slack: int) -> DataFrame:
    """Matches of every document in the index; see ``contamination``."""
    shared = index.sparkSession.sparkContext.broadcast(phrases)
    kind = index.schema["ids"].dataType.elementType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("ids")[row].values
                begins, n_words, terms, ends, places = (
                    batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("begins", "n_words", "terms", "ends", "places"))
                lists = dict(zip(terms.tolist(), np.split(places, ends[:-1]))) if len(terms) else {}
                present = np.zeros(len(known.terms) + 1, bool)
                present[terms] = True
                cover = np.zeros(int(begins[-1] + n_words[-1]) + 2 + known.window, np.int64)
                exact, near = [set() for _ in begins], [set() for _ in begins]
                for item, words in known.items:
                    length = min(known.window, len(words))
                    windows = np.lib.stride_tricks.sliding_window_view(words, length)
                    for window in windows[present[windows].all(axis=1)]:
                        starts = phrase_starts(window, lists)
                        np.add.at(cover, starts, 1)
                        np.add.at(cover, starts + length, -1)
                        for doc in np.unique(np.searchsorted(begins, starts, side="right") - 1):
                            exact[doc].add(item)
                        if slack:
                            starts = phrase_starts(window, lists, slack)
                            for doc in np.unique(np.searchsorted(begins, starts + slack, side="right") - 1):
                                near[max(doc, 0)].add(item)
                hit = np.concatenate([[0], np.cumsum(np.cumsum(cover) > 0)])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n_words, pa.int64()), pa.array(hit[begins + n_words] - hit[begins], pa.int64()),
                     pa.array([sorted(x) for x in exact], pa.list_(pa.string())),
                     pa.array([sorted(x) for x in near], pa.list_(pa.string()))],
                    names=[id_col, "n_words", "n_hit", "items", "near_items"])

    return index.mapInArrow(search, f"{id_col} {kind}, n_words long, n_hit long, items array<string>, near_items array<string>")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 1, id_col: str = "doc_id",
                  item_id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Benchmark passages in every document: one row per row of ``docs``.

    n_words counts the document's words and n_hit those inside a passage of ``window``
    consecutive words of an item; an item of fewer words must occur whole.  items lists the
    items with such passages.  near_items lists those of which a passage's words all
    occur within ``slack`` words of their places, and one of them in its place, so that an inserted word doesn't hide it.

    Null and empty texts have no words and no hits, and neither have items without words.  Items that share an id
    count as one; null ids read as an empty string.
    """
    phrases = read_phrases(items, window, item_id_col, text_col)
    return find_phrases(build_index(docs, phrases, id_col, text_col, slack), phrases, id_col, slack)
