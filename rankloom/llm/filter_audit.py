"""How text filters interact: what each removes, alone and after others, in every order.

A document fails some of the filters, which makes a bit mask.  Every mask stands for one wide integer
whose 64-bit fields hold the document's outcome at each step of each order, so that adding the integers of
many documents counts all outcomes at once.  A field overflows only beyond 2^64 documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = re.compile(rb"[#$%&*|]")
#: Names of the filters, in the order of their bits in a mask.
FILTERS = "ABCDE"
_REPEATED = FILTERS.index("E")
_COUNTS = ("kept", "removed", "redundant")
_PARTS_HELD = 500  # parts whose sums a task holds before it hands them on
_MERGED = 256  # tasks whose sums are added up in one go
_SUMS = "part string, task int, total binary"


def failed_text_filters(text: bytes) -> int:
    """Mask of the filters that a text fails by itself.

    A: under 200 words; B: under half of the words are distinct; C: over 2% of the
    characters are capitals; D: holds one of ``#$%&*|``.
    """
    words = text.split()
    length = len(text.decode("utf-8", "replace"))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * length,
              MARKS.search(text) is not None)
    return sum(fails << bit for bit, fails in enumerate(failed))


def judge_documents(docs: DataFrame) -> DataFrame:
    """The filters that each document fails: ``doc_id``, ``part`` (its source) and ``mask``.

    Filter E fails a text that a smaller ``doc_id`` has as well, wherever it stands.  A null text is empty and
    a null source is the empty part; a null ``doc_id`` is neither smaller nor larger than others.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            yield pa.record_batch([batch["doc_id"], batch["part"], pa.array(map(failed_text_filters, texts), pa.int32()),
                                   pa.array([blake2b(text, digest_size=16).digest() for text in texts], pa.binary())],
                                  ["doc_id", "part", "mask", "digest"])

    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = stored(texts.mapInArrow(judged, f"doc_id {id_type}, part string, mask int, digest binary"), "filter_masks")
    # Joined by document, not by text: one text may fill a third of the table.
    first = found.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (found.join(first, ["doc_id", "digest"], "left")
            .select("doc_id", "part", F.col("mask").bitwiseOR(F.when(repeated, 1 << _REPEATED).otherwise(0)).alias("mask")))


@cache
def outcome_fields(mask: int, flags: tuple[bool, ...], filters: int) -> int:
    """One document's outcomes as a wide integer: per order and step, a field for each count.

    The counts are kept, removed, redundant (fails, but removed before), and removed once more
    for each flag that the document has.
    """
    steps = []
    for order in permutations(range(filters)):
        gone = False
        for step in order:
            fails = bool(mask >> step & 1)
            removed = fails and not gone
            gone = gone or fails
            steps.append([not gone, removed, fails and not removed, *(removed and flag for flag in flags)])
    return int.from_bytes(np.array(steps, "<u8").tobytes(), "little")


def count_interactions(judged: DataFrame, flags: Sequence[str] = (), names: str = FILTERS) -> DataFrame:
    """Outcomes of every step of every order of the filters, per ``part``.

    ``judged`` has ``part``, ``mask`` and a boolean column for each of ``flags`` (null: false).  Returns
    ``part``, ``filter_order``, ``step`` (from 1) and, for the filter of that step: ``kept`` after it, ``removed`` by it,
    ``redundant`` (fails it, removed before), ``unique_fails`` (fails no other), ``<flag>_lost`` (removed by it and
    flagged) and ``shapley`` (removed by it over all orders, at any step).  A table without rows has no parts.
    """
    filters = len(names)
    orders = ["".join(order) for order in permutations(names)]
    width = len(_COUNTS) + len(flags)
    size = len(orders) * filters * width * 8

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        totals: dict[str, int] = defaultdict(int)

        def hand_on() -> pa.RecordBatch:
            sums = [total.to_bytes(size, "little") for total in totals.values()]
            out = pa.record_batch([pa.array(list(totals), pa.string()), pa.array([task] * len(totals), pa.int32()),
                                   pa.array(sums, pa.binary())], ["part", "task", "total"])
            totals.clear()
            return out

        for batch in batches:
            for part, mask, *flagged in zip(*(column.to_pylist() for column in batch.columns)):
                totals[part] += outcome_fields(mask, tuple(flagged), filters)
                if len(totals) > _PARTS_HELD:
                    yield hand_on()
        if totals:
            yield hand_on()

    def merged(sums: pd.DataFrame) -> pd.DataFrame:
        total = sum(int.from_bytes(one, "little") for one in sums["total"])
        return pd.DataFrame({"part": sums["part"].iloc[:1], "task": sums["task"].iloc[:1] // _MERGED,
                             "total": [total.to_bytes(size, "little")]})

    def unpacked(sums: pd.DataFrame) -> pd.DataFrame:
        total = merged(sums)["total"].iloc[0]
        counts = np.frombuffer(total, "<u8").astype(np.int64).reshape(-1, width)
        out = pd.DataFrame(counts, columns=[*_COUNTS, *(f"{flag}_lost" for flag in flags)])
        out.insert(0, "part", sums["part"].iloc[0])
        out.insert(1, "filter_order", np.repeat(orders, filters))
        out.insert(2, "step", np.tile(np.arange(1, filters + 1), len(orders)))
        by_filter = out.assign(name=list("".join(orders)))
        # What the last filter of an order still removes fails no other filter.
        alone = by_filter[by_filter["step"] == filters].groupby("name")["removed"].first()
        out["unique_fails"] = by_filter["name"].map(alone)
        out["shapley"] = by_filter.groupby("name")["removed"].transform("sum")
        return out

    rows = judged.select(F.coalesce("part", F.lit("")).alias("part"), "mask",
                         *(F.coalesce(flag, F.lit(False)).alias(flag) for flag in flags))
    by_task = rows.mapInArrow(summed, _SUMS).groupBy("part", F.floor(F.col("task") / _MERGED)).applyInPandas(merged, _SUMS)
    lost = "".join(f"{flag}_lost long, " for flag in flags)
    return by_task.groupBy("part").applyInPandas(unpacked, "part string, filter_order string, step int, kept long, removed long, "
                                                 f"redundant long, {lost}unique_fails long, shapley long")
