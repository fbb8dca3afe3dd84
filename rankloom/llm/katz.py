"""A Katz backoff language model, learned from and applied to a table of texts.

Texts are numbered once into batches that stay where they are.  What a batch needs to know
about the whole corpus, it asks for: it sends its distinct n-grams with their own counts, dealt
out by hash, and gets back the totals.  So each task holds the n-grams of its
batch or of its hash range, never the whole model, and a frequent n-gram is sent once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint
from .common import stored

_START = np.uint64(0x9E3779B97F4A7C15)  # stands for what comes before a text
_RARE = 5  # counts up to this get Good-Turing estimates of their own
_TOTALS = "seg long, bucket int, totals binary"


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, first bytes of all values first: small numbers take little room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(planes).to_bytes(8, "little") + (pa.compress(planes, codec="zstd", asbytes=True) if planes else b"")


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b""
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _mix(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    mixed = (one ^ (two + _START + (one << np.uint64(6)) + (one >> np.uint64(2)))) * np.uint64(0xFF51AFD7ED558CCD)
    return mixed ^ (mixed >> np.uint64(32))


class Numbers(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Batch:
    """Numbered texts of one batch; each ends with the end token."""

    def __init__(self, row: pd.Series):
        self.ids, self.lengths = row["ids"], np.asarray(row["lengths"])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.learn = np.repeat(np.asarray(row["learn"], bool), self.lengths)
        self.tokens = unpack(row["words"], np.uint64)[unpack(row["tokens"], np.uint32)]

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """The context of each token, of order - 1 tokens before it, and the n-gram it completes."""
        context = np.full(len(self.tokens), _START)
        for back in range(order - 1, 0, -1):
            before = np.roll(self.tokens, back)
            for i in range(back):
                before[(self.starts + i)[i < self.lengths]] = _START
            context = _mix(context, before)
        return context, _mix(context, self.tokens)


def number_texts(docs: DataFrame, learn: Column, id_col: str, text_col: str, most_tokens: int) -> DataFrame:
    """Batches of about ``most_tokens`` tokens, each with its own numbering of words."""
    rows = docs.select(F.col(id_col).cast("string"), F.coalesce(learn, F.lit(False)), text_col)
    schema = "seg long, ids array<string>, learn array<boolean>, lengths array<int>, words binary, tokens binary"

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seg = TaskContext.get().partitionId() << 32

        def batch():
            words = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
            return pd.DataFrame({"seg": [seg], "ids": [ids], "learn": [learns], "lengths": [lengths], "words": [pack(words)],
                                 "tokens": [pack(np.concatenate(tokens))]})

        for frame in batches:
            numbers, ids, learns, lengths, tokens, size = Numbers({b"": 0}), [], [], [], [], 0
            for id_, learned, text in frame.itertuples(index=False, name=None):
                words = (text or "").encode().lower().split()
                words.append(b"")
                ids.append(id_)
                learns.append(learned)
                lengths.append(len(words))
                tokens.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                size += len(words)
                if size >= most_tokens:
                    yield batch()
                    seg += 1
                    numbers, ids, learns, lengths, tokens, size = Numbers({b"": 0}), [], [], [], [], 0
            if ids:
                yield batch()
                seg += 1

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Later steps bring totals to the batches; kept in this partitioning, the batches never move again.
    return checkpoint(rows.mapInPandas(number, schema).repartition(parts, "seg"))


def _requests(seg: int, keys: np.ndarray, values: np.ndarray, buckets: int) -> pd.DataFrame:
    """One row for each hash range: sorted distinct keys, and a row of values for each measure."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    parts = [(b, slice(i, j)) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
    return pd.DataFrame({"seg": seg, "bucket": [b for b, _ in parts],
                         "keys": [pack(np.diff(keys[part], prepend=np.uint64(0))) for _, part in parts],
                         "values": [pack(values[:, part].ravel()) for _, part in parts]})


_REQUEST = "seg long, bucket int, keys binary, values binary"


def total(requests: DataFrame, measures: int) -> DataFrame:
    """Add up the values of equal keys and answer each batch, in the order of its keys.

    A last measure is 1 in just one of the answers about a key.
    """

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in rows["keys"]]
        values = np.hstack([unpack(v, np.float64).reshape(measures, -1) for v in rows["values"]])
        _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        chosen = np.zeros(len(place))
        chosen[first] = 1
        answers = np.vstack([*(np.bincount(place, v)[place] for v in values), chosen])
        parts = np.split(answers, np.cumsum([len(k) for k in keys])[:-1], axis=1)
        return pd.DataFrame({"seg": rows["seg"], "bucket": rows["bucket"], "totals": [pack(p.ravel()) for p in parts]})

    return requests.groupBy("bucket").applyInPandas(add, _TOTALS)


@dataclass
class Discount:
    """Good-Turing discounts of one order: ``rare`` holds the discounted counts 0 .. _RARE."""

    rare: np.ndarray
    tokens: float
    distinct: float
    lost: float

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        """Discounted counts; frequent ones lose as much as the last rare one."""
        step = _RARE - self.rare[_RARE]
        return np.where(counts > _RARE, counts - step, self.rare[np.minimum(counts, _RARE).astype(int)])


def good_turing(having: np.ndarray, tokens: float, distinct: float) -> Discount:
    """Discounts from the number of n-grams that have each count from 0 to _RARE + 1.

    Where a count's estimate isn't between the count before it and itself, as happens in small or
    much repeated texts, half an occurrence is taken off instead.
    """
    rare = np.arange(_RARE + 1.0)
    for r in range(1, _RARE + 1):
        estimate = (r + 1) * having[r + 1] / having[r] if having[r] else r
        rare[r] = estimate if r - 1 < estimate < r else r - 0.5
    lost = (having[1:-1] * (np.arange(1, _RARE + 1) - rare[1:])).sum()
    lost += (distinct - having[1:-1].sum()) * (_RARE - rare[_RARE])
    return Discount(rare, tokens, distinct, float(lost))


def _answers(rows: pd.DataFrame, part: str, measures: int) -> np.ndarray:
    """The totals that a batch got for its distinct keys, a row for each measure."""
    own = rows[rows["part"] == part].sort_values("bucket")["totals"]
    return np.hstack([unpack(t, np.float64).reshape(measures + 1, -1) for t in own])


def _backed_off(batch: Batch, rows: pd.DataFrame, discounts: list[Discount]) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each token under the orders learned so far, and its count by itself."""
    _, place = np.unique(batch.grams(1)[1], return_inverse=True)
    known = _answers(rows, "count1", 1)[0][place]
    one = discounts[0]
    chance = np.where(known > 0, one(known) / max(one.tokens, 1), one.lost / one.tokens if one.tokens else 1.0)
    for order, discount in enumerate(discounts[1:], 2):
        contexts, grams = batch.grams(order)
        _, place = np.unique(grams, return_inverse=True)
        counts = _answers(rows, f"count{order}", 1)[0][place]
        _, place = np.unique(contexts, return_inverse=True)
        seen, lost, covered, _ = _answers(rows, f"context{order}", 3)
        weight = np.where(seen > 0, lost / np.maximum(seen, 1) / np.maximum(1 - covered, 1e-12), 1.0)
        chance = np.where(counts > 0, discount(counts) / np.maximum(seen[place], 1), weight[place] * chance)
    return chance, known


def score_texts(docs: DataFrame, learn: Column, order: int = 3, id_col: str = "doc_id", text_col: str = "text",
                batch_tokens: int = 2_200_000, bucket_tokens: int = 4_000_000) -> DataFrame:
    """Log10 probability of every whole text under a backoff model of the texts where ``learn`` holds.

    Tokens are words in lower case (A-Z), then one end.  An n-gram that was seen has its Good-Turing discounted
    count over that of its context; any other has the probability in the shorter context times the weight that makes all
    probabilities of a context add up to 1.  All words never learned from count as one word.

    Returns one row per row of ``docs``: id, learned, n_tokens, n_known (tokens that were learned from), train_tokens,
    vocabulary (distinct tokens learned from), base_score (of single tokens, one added to each count) and score.
    Null and empty texts consist of the end alone.  Null conditions count as false.
    """
    kind = docs.schema[id_col].dataType
    batches = number_texts(docs, learn, id_col, text_col, batch_tokens)
    tokens = batches.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    buckets = int(tokens // bucket_tokens) + 1
    tables: list[DataFrame] = []
    discounts: list[Discount] = []

    def count(order: int) -> DataFrame:
        def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for _, row in frame.iterrows():
                    batch = Batch(row)
                    keys, place = np.unique(batch.grams(order)[1], return_inverse=True)
                    yield _requests(row["seg"], keys, np.bincount(place, batch.learn)[None], buckets)

        return total(batches.mapInPandas(ask, _REQUEST), 1)

    def histogram(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for data in frame["totals"]:
                counts, chosen = unpack(data, np.float64).reshape(2, -1)
                counts = counts[chosen > 0]
                rare = np.bincount(np.minimum(counts, _RARE + 2).astype(int), minlength=_RARE + 3)
                yield pd.DataFrame({"r": range(_RARE + 3), "n": rare, "tokens": [counts.sum(), *[0.0] * (_RARE + 2)]})

    def with_tables(work, schema: str) -> DataFrame:
        return batches.groupBy("seg").cogroup(reduce(DataFrame.unionByName, tables).groupBy("seg")).applyInPandas(work, schema)

    for n in range(1, order + 1):
        counted = stored(count(n).withColumn("part", F.lit(f"count{n}")), "ngram_counts")
        rows = counted.mapInPandas(histogram, "r int, n long, tokens double").groupBy("r").agg(F.sum("n"), F.sum("tokens")).collect()
        having = np.zeros(_RARE + 3)
        for r, found, _ in rows:
            having[r] = found
        discount = good_turing(having[:-1], sum(row[2] for row in rows), having[1:].sum())
        tables.append(counted)
        if n > 1:
            def contexts(batch_row: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
                batch = Batch(batch_row.iloc[0])
                shorter, _ = _backed_off(batch, answers, discounts)
                context, grams = batch.grams(n)
                _, first = np.unique(grams, return_index=True)
                counts, chosen = _answers(answers, f"count{n}", 1)
                keys, place = np.unique(context, return_inverse=True)
                own = (counts > 0) & (chosen > 0)
                counts, at = counts[own], first[own]
                sums = [np.bincount(place[at], v, len(keys)) for v in (counts, counts - discount(counts), shorter[at])]
                return _requests(batch_row["seg"].iloc[0], keys, np.stack(sums), buckets)

            tables.append(stored(total(with_tables(contexts, _REQUEST), 3).withColumn("part", F.lit(f"context{n}")), "ngram_contexts"))
        discounts.append(discount)

    def score(batch_row: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        batch = Batch(batch_row.iloc[0])
        chance, known = _backed_off(batch, answers, discounts)
        one = discounts[0]
        base = np.log10((known + 1) / (one.tokens + one.distinct + 1))
        return pd.DataFrame({
            "id": batch.ids, "learned": batch.learn[batch.starts], "n_tokens": batch.lengths,
            "n_known": np.add.reduceat((known > 0).astype(np.int64), batch.starts),
            "train_tokens": int(one.tokens), "vocabulary": int(one.distinct),
            "base_score": np.add.reduceat(base, batch.starts), "score": np.add.reduceat(np.log10(chance), batch.starts)})

    scored = with_tables(score, "id string, learned boolean, n_tokens long, n_known long, train_tokens long, vocabulary long, "
                                "base_score double, score double")
    return scored.select(F.col("id").cast(kind).alias(id_col), *scored.columns[1:])
