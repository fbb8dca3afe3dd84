"""Near-duplicate texts by SimHash fingerprints, compared with bit-sliced counters."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import component_ids
from ..session import checkpoint

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    A-Z count as a-z, words end at ASCII white space, and a text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends + 1).tolist()]
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):  # 64 bytes a shingle: a long text is counted in parts
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Values stored vertically: row i holds bit i of all values, 64 values to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def near(values: np.ndarray, radius: int) -> np.ndarray:
    """Which values differ in at most ``radius`` bits: a packed row of bits for each value.

    The differing bits of 64 pairs at a time are added up with carry-save counters, one
    word for each binary digit.  Counters start so that they overflow just beyond the radius; rows whose
    every pair has overflowed are left out of the remaining planes.
    """
    planes, n = bit_planes(values), len(values)
    digits = max(1, radius.bit_length())
    start = (1 << digits) - 1 - radius
    rows = np.arange(n)
    beyond = np.zeros((n, planes.shape[1]), np.uint64)
    beyond[:, -1] = (_ALL << np.uint64(n % 64)) if n % 64 else 0
    counters = [np.full_like(beyond, _ALL if start >> d & 1 else 0) for d in range(digits)]
    out = np.full_like(beyond, _ALL)
    for bit in range(64):
        own = np.where(values[rows] >> np.uint64(bit) & np.uint64(1), _ALL, np.uint64(0))
        carry = planes[bit][None, :] ^ own[:, None]
        for d in range(digits):
            counters[d], carry = counters[d] ^ carry, counters[d] & carry
        beyond |= carry
        if bit % 8 == 7:
            live = (beyond != _ALL).any(axis=1)
            if not live.all():
                rows, beyond, counters = rows[live], beyond[live], [c[live] for c in counters]
    out[rows] = beyond
    return ~out


def groups_of(adjacent: np.ndarray) -> np.ndarray:
    """For each value, the first one that it is connected to, given packed rows of links."""
    n = len(adjacent)
    first = np.full(n, -1)
    linked = np.bitwise_count(adjacent).sum(axis=1) > 1
    first[~linked] = np.flatnonzero(~linked)
    for i in np.flatnonzero(linked):
        if first[i] >= 0:
            continue
        seen, fresh = np.zeros(adjacent.shape[1], np.uint64), np.array([i])
        while len(fresh):
            first[fresh] = i
            reached = np.bitwise_or.reduce(adjacent[fresh], axis=0)
            fresh = np.flatnonzero(np.unpackbits((reached & ~seen).view(np.uint8), bitorder="little")[:n])
            seen |= reached
            fresh = fresh[first[fresh] < 0]
    return first


def near_links(prints: DataFrame, radius: int = 3, pieces: int = 5, tile: int = 2048) -> DataFrame:
    """Links (a, b) that connect all ids whose fingerprints differ in at most ``radius`` bits.

    ``prints`` has one row per distinct ``fingerprint``, with its ``id``.  Fingerprints are cut into
    ``pieces``; two within the radius agree in at least pieces - radius of them, so rows meet
    under every such choice of pieces.  Rows that share a choice with more than ``tile``
    others are dealt into tiles, and every two tiles meet in a task of their own.  A task returns one link for each
    connected id, not all pairs.
    """
    if not radius < pieces <= 16:
        raise ValueError("pieces must exceed the radius, and be 16 at most")
    edges = [64 * i // pieces for i in range(pieces + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept) for kept in combinations(range(pieces), pieces - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                     for i, m in enumerate(signed)])
    rows = prints.select("id", "fingerprint", F.explode(keys).alias("k")).select("id", "fingerprint", "k.*")
    busy = rows.groupBy("choice", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / tile).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    met = (rows.join(busy, ["choice", "shared"]).withColumn("tiles", tiles).withColumn("own", own).withColumn("other", other)
           .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    group = ["choice", "shared", "low", "high"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = []
        for batch in batches:
            key = batch[group].to_numpy()
            new = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1  # groups must not be cut
            waiting.append(batch[["id", "fingerprint"]])
            if len(new):
                rows_ = pd.concat(waiting)
                whole = len(rows_) - len(batch) + new[-1]
                starts = len(rows_) - len(batch) + new
                yield from _link_groups(rows_.iloc[:whole], starts)
                waiting = [rows_.iloc[whole:]]
        if waiting:
            yield from _link_groups(pd.concat(waiting), np.array([], dtype=int))

    def _link_groups(rows_: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        """Small groups are compared together, about 256 rows at a time: every link found is a true one."""
        begin = 0
        for end in [*(s for s in starts if s < len(rows_)), len(rows_)]:
            if end - begin < 256 and end < len(rows_):
                continue
            part = rows_.iloc[begin:end].drop_duplicates("fingerprint")
            first = groups_of(near(part["fingerprint"].to_numpy(np.int64).view(np.uint64), radius))
            ids, moved = part["id"].to_numpy(), first != np.arange(len(first))
            begin = end
            if moved.any():
                yield pd.DataFrame({"a": ids[moved], "b": ids[first[moved]]})

    kind = prints.schema["id"].dataType.simpleString()
    return (met.select("id", "fingerprint", *group).repartition(*group).sortWithinPartitions(*group)
            .mapInPandas(link, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    radius: int = 3) -> DataFrame:
    """Fingerprint and group of every document: (id, fingerprint, component_id), one row per row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; the
    component is the smallest id that can be reached over links.  Null and empty texts have fingerprint 0,
    which is linked like any other.  Equal texts, and rows that share an id, are compared once.
    """
    prints = checkpoint(docs.select(id_col, fingerprints(F.col(text_col), shingle_words).alias("fingerprint")))
    first = checkpoint(prints.groupBy("fingerprint").agg(F.min(id_col).alias("id")))
    found = component_ids(near_links(first, radius))
    groups = first.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")
