"""Nearest neighbours by cosine over randomly rotated one-bit codes.

A vector is scaled to length 1, padded, turned by a random rotation and kept as the signs of
its coordinates, with one number that corrects for what the signs lose.  From these a
query's inner product with the vector is estimated, with a bound on the error.  Only vectors
whose bound lets them reach the nearest are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.relational import top_k

#: Errors beyond this many standard deviations are left to chance (about 6 in 100,000).
_DEVIATIONS = 4.0


def rotation(dim: int, bits: int, seed: int = 7) -> np.ndarray:
    """The first ``dim`` columns of a random rotation of ``bits`` dimensions, transposed."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0][:, :dim].T.copy()


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the turned vectors, and the inner product of each with its signs."""
    turned = unit(vectors) @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(turn.shape[1])


def estimate(codes: np.ndarray, kept: np.ndarray, queries: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines (vectors x queries) and the bound on each vector's error."""
    bits = turn.shape[1]
    turned = (unit(queries) @ turn).astype(np.float32)
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    found = signs @ turned.T / np.float32(math.sqrt(bits)) / kept[:, None].astype(np.float32)
    return found, _DEVIATIONS * np.sqrt(np.maximum(1 - kept ** 2, 0)) / kept / math.sqrt(bits - 1)


def usable(vector: Column, dim: int) -> Column:
    """Whether a vector has ``dim`` finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(vector) == dim) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            bits_per_dim: int = 4, vector_block: int = 8192, query_block: int = 1024) -> DataFrame:
    """The ``k`` vectors nearest to each query by cosine: (query_id, rank, id, score).

    Every query meets every vector but those with its own id.  Both tables are dealt into blocks of
    about the given sizes, and each pair of blocks is one task's work, which returns k rows per query;
    the bounds are those of the block, so that no other task is waited for.  Scores are
    cosines of the original vectors in double precision; ties go to the smaller id, and fewer than
    k candidates are all returned.

    Vectors that are null, zero, of another length than most (the longer, if two lengths are equally common), or hold
    null or non-finite components take no part.  Of rows that share an id one takes part.
    """
    lengths = vectors.groupBy(F.size(vector_col).alias("dim")).count().where("dim > 0").orderBy(F.desc("count"), F.desc("dim"))
    common = lengths.first()
    dim = common["dim"] if common else 1
    bits = math.ceil(bits_per_dim * dim / 64) * 64
    turn = rotation(dim, bits)
    kind = vectors.schema[id_col].dataType.simpleString()

    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & usable(F.col("vector"), dim))
                .groupBy("id").agg(F.min("vector").alias("vector")))

    def add_codes(batches):
        for batch in batches:
            if len(batch):
                codes, kept = encode(np.stack(batch["vector"]), turn)
                yield batch.assign(code=[row.tobytes() for row in codes], kept=kept)

    rows, asked = clean(vectors), clean(queries)
    row_blocks = max(1, math.ceil(rows.count() / vector_block))
    query_blocks = max(1, math.ceil(asked.count() / query_block))
    coded = (rows.mapInPandas(add_codes, f"id {kind}, vector array<double>, code binary, kept double")
             .withColumn("v", F.pmod(F.xxhash64("id"), F.lit(row_blocks)))
             .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    asked = (asked.withColumn("q", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
             .withColumn("v", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long")))))

    def search(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(wanted):
            ids, own = found["id"].to_numpy(), np.stack(found["vector"])
            codes = np.frombuffer(b"".join(found["code"]), np.uint8).reshape(len(ids), -1)
            asked_vectors = np.stack(wanted["vector"])
            cosines, error = estimate(codes, found["kept"].to_numpy(), asked_vectors, turn)
            lengths = np.sqrt((own * own).sum(axis=1))
            for j, (query_id, vector) in enumerate(zip(wanted["id"], asked_vectors)):
                others = ids != query_id
                least = np.where(others, cosines[:, j] - error, -np.inf)
                bar = np.partition(least, -k)[-k] if len(ids) > k else -np.inf
                near = np.flatnonzero(others & (cosines[:, j] + error >= bar))
                score = (own[near] * vector).sum(axis=1) / (lengths[near] * np.sqrt((vector * vector).sum()))
                best = np.lexsort((ids[near], -score))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "id": ids[near][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    pairs = coded.groupBy("v", "q").cogroup(asked.groupBy("v", "q")).applyInPandas(
        search, f"query_id {kind}, id {kind}, score double")
    return (top_k(pairs, "query_id", [F.col("score").desc(), F.col("id")], k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
