"""Regression trees on binned features, grown best leaf first, and ensembles of them.

Rows carry ``bins`` (small ints per feature, ``bin <= b`` meaning ``value <= threshold[b]``), a gradient ``g`` and a
weight ``h``.  Open leaves wait in a queue, the most varied first.  To split some, a histogram per leaf is
enough: one grouped aggregate counts the smaller child of each split, and the larger one's histogram is the parent's minus
that.  Each partition adds up its own rows first.  Histograms are the only thing collected; their size
depends on leaves, features and bins, not on rows.

Trainers pass over the same rows many times, so they pack each row's bins into bytes first (see ``packed_bins``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

LEAF_EPS = 1.4e-45
LEAF_CLAMP = 100.0
_DEEPEST = 32


@dataclass
class Tree:
    """A binary tree in heap order: node n has children 2n+1 and 2n+2."""
    splits: dict = field(default_factory=dict)    # node -> (feature, bin, threshold, gain)
    leaves: dict = field(default_factory=dict)    # node -> output value
    weight: float = 1.0
    p_values: dict = field(default_factory=dict)  # node -> chance of such a gain without any dependence

    def rows(self, tree_id: int) -> list[tuple]:
        out = [(tree_id, n, f, b, t, g, None, self.weight, self.p_values.get(n)) for n, (f, b, t, g) in self.splits.items()]
        out += [(tree_id, n, None, None, None, None, v, self.weight, None) for n, v in self.leaves.items()]
        return sorted(out, key=lambda r: r[1])


@dataclass(frozen=True)
class Growth:
    """How far a tree grows.

    A budget of ``leaves`` takes the place of ``depth``; ``prune_to`` then merges the splits of least gain.  Both sides
    of a split keep ``min_rows``, and leaves with less variance than ``min_variance`` stay closed.  A split pays
    ``first_use`` for a feature that is new to the tree and ``reuse`` times ln(uses + 1) for others.  Up
    to ``splits_at_once`` leaves are split between two passes over the rows.
    """
    depth: int = 3
    leaves: int = 0
    prune_to: int = 0
    min_rows: int = 20
    min_variance: float = 0.01
    entropy: float = 0.0
    first_use: float = 0.0
    reuse: float = 0.0
    splits_at_once: int = 16


NODE_SCHEMA = ("tree int, node long, feature int, bin int, threshold double, gain double, "
               "value double, weight double, p_value double")


def trees_to_frame(spark, trees: list[Tree]) -> DataFrame:
    rows = [r for i, t in enumerate(trees) for r in t.rows(i)]
    return spark.createDataFrame(rows, NODE_SCHEMA)


def trees_from_rows(rows) -> list[Tree]:
    """Trees in their order, from the rows of a node table."""
    by_tree: dict[int, Tree] = {}
    for r in rows:
        t = by_tree.setdefault(r["tree"], Tree(weight=r["weight"]))
        if r["feature"] is not None:
            t.splits[r["node"]] = (r["feature"], r["bin"], r["threshold"], r["gain"])
            t.p_values[r["node"]] = r["p_value"]
        else:
            t.leaves[r["node"]] = r["value"]
    return [by_tree[k] for k in sorted(by_tree)]


def trees_from_frame(nodes: DataFrame) -> list[Tree]:
    return trees_from_rows(nodes.collect())


def _bin_bytes(n_bins: int) -> int:
    """How many bytes a packed bin takes; their largest number stands for a missing bin."""
    return next(size for size in (1, 2, 4) if n_bins < 256 ** size)


def packed_bins(rows: DataFrame, shape: tuple[int, int], bins: str = "bins") -> DataFrame:
    """Rows with the array ``bins`` packed into bytes of one length, for ``shape`` features and bins.

    Packed bins compare like numbers, and a missing one is above all others.  Packed rows stay as they are.
    """
    if rows.schema[bins].dataType == BinaryType():
        return rows
    size = _bin_bytes(shape[1])
    missing = 256 ** size - 1

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(lengths)), lengths)
        feature = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        table, used = np.full((len(lengths), shape[0]), missing, f">u{size}"), feature < shape[0]
        table[row[used], feature[used]] = column.flatten().cast(pa.int64()).fill_null(missing).to_numpy()[used]
        ends = np.arange(len(lengths) + 1, dtype=np.int32) * np.int32(shape[0] * size)
        return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(table.tobytes())])

    return rows.withColumn(bins, packed(bins))


def _case(splits: dict, at_leaf, bins: str | None, values: str | None = None, node: int = 0, size: int = 0) -> Column:
    """A nested CASE expression that follows ``splits`` and gives ``at_leaf`` of the node reached.

    Packed bins have a ``size`` in bytes.
    """
    if node not in splits:
        return F.lit(at_leaf(node))
    f, b, t, _ = splits[node]
    if values is not None:
        test = F.get(F.col(values), f) <= t
    elif size:
        test = F.substring(bins, f * size + 1, size) <= F.lit(b.to_bytes(size, "big"))
    else:
        test = F.get(F.col(bins), f) <= b
    left, right = (_case(splits, at_leaf, bins, values, 2 * node + side, size) for side in (1, 2))
    return F.when(test, left).otherwise(right)


def tree_output(tree: Tree, bins: str | None = "bins", values: str | None = None, packed: int = 0) -> Column:
    """One tree's output for each row as an expression (on bins, on raw values, or on bins ``packed`` for that many)."""
    return _case(tree.splits, lambda node: float(tree.leaves[node]), bins, values, size=_bin_bytes(packed) if packed else 0)


class FlatTrees:
    """An ensemble as flat arrays, in which all rows of a batch walk down a tree together."""

    def __init__(self, trees: Sequence[Tree], on_bins: bool):
        self.feature, self.limit, self.left, self.right, self.value = [], [], [], [], []
        self.roots, self.depth = [], 0
        for tree in trees:
            nodes = sorted([*tree.splits, *tree.leaves])
            place = {node: len(self.feature) + i for i, node in enumerate(nodes)}
            self.roots.append(place[0])
            self.depth = max(self.depth, (nodes[-1] + 1).bit_length() - 1)
            for node in nodes:
                f, b, t, _ = tree.splits.get(node, (-1, 0, 0.0, 0.0))
                self.feature.append(f)
                self.limit.append(b if on_bins else t)
                self.left.append(place.get(2 * node + 1, place[node]) if f >= 0 else place[node])
                self.right.append(place.get(2 * node + 2, place[node]) if f >= 0 else place[node])
                self.value.append(0.0 if f >= 0 else tree.leaves[node] * tree.weight)
        self.feature, self.left, self.right = (np.array(a, np.int64) for a in (self.feature, self.left, self.right))
        self.limit, self.value = np.array(self.limit, np.float64), np.array(self.value, np.float64)

    def outputs(self, rows: np.ndarray) -> np.ndarray:
        """Weighted output of every tree, a column each."""
        out, every = np.zeros((len(rows), len(self.roots))), np.arange(len(rows))
        for tree, root in enumerate(self.roots):
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = np.where(rows[every, self.feature[node]] <= self.limit[node], self.left[node], self.right[node])
            out[:, tree] = self.value[node]
        return out


def _matrix(series: pd.Series, width: int) -> np.ndarray:
    rows = np.full((len(series), width + 1), np.nan)  # the last column is what leaves look at
    for i, row in enumerate(series):
        if row is not None:
            rows[i, :min(len(row), width)] = row[:width]
    return rows


def _walk(trees: Sequence[Tree], column: str, on_bins: bool, result_type: str, of_outputs) -> Column:
    flat = FlatTrees(trees, on_bins)
    width = int(flat.feature.max(initial=-1)) + 1

    @F.pandas_udf(result_type)
    def walked(series: pd.Series) -> pd.Series:
        return pd.Series(of_outputs(flat.outputs(_matrix(series, width))))

    return walked(F.col(column))


def ensemble_output(trees: Sequence[Tree], bins: str = "bins", values: str | None = None) -> Column:
    """Weighted sum of the outputs of any number of trees; a missing value goes right."""
    if not trees:
        return F.lit(0.0)
    return _walk(trees, values or bins, values is None, "double", lambda outputs: outputs.sum(axis=1))


def staged_outputs(trees: Sequence[Tree], stages: Sequence[int], bins: str = "bins") -> Column:
    """The ensemble's output after each of the tree counts in ``stages``, as an array."""
    last = [stage - 1 for stage in stages]
    return _walk(trees, bins, True, "array<double>", lambda outputs: list(outputs.cumsum(axis=1)[:, last]))


class Totals(NamedTuple):
    """Sums over the rows of a node: rows, gradients, squared gradients, weights."""
    n: float
    g: float
    squares: float
    h: float

    @property
    def variance(self) -> float:
        return (self.squares - self.g * self.g / self.n) / self.n if self.n else 0.0


class Split(NamedTuple):
    feature: int
    bin: int
    gain: float
    p_value: float
    left: Totals
    right: Totals


def _partial_histograms(nodes: Sequence[int], shape: tuple[int, int]):
    """Adds up a partition's rows (node, packed bins, g, h) into one row per node, feature and bin that occur."""
    ordered = np.sort(np.array(nodes, np.int64))
    features, n_bins = shape
    kind, cells = f">u{_bin_bytes(n_bins)}", len(ordered) * (n_bins + 1)  # missing bins are counted last, and dropped

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, features, cells))
        for batch in batches:
            node, bins, g, h = batch.columns
            table = np.frombuffer(b"".join(bins.to_numpy(zero_copy_only=False)), kind).reshape(len(bins), features)
            place = np.searchsorted(ordered, node.to_numpy()) * (n_bins + 1)
            g, h = (column.fill_null(0.0).to_numpy(zero_copy_only=False) for column in (g, h))
            for feature, cell in enumerate(np.minimum(table.T, n_bins) + place):
                for total, weights in zip(sums, (None, g, g * g, h)):
                    total[feature] += np.bincount(cell, weights, cells)
        sums = sums.reshape(4, features, len(ordered), n_bins + 1)[..., :n_bins]
        feature, place, at = found = np.nonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(ordered[place]), pa.array(feature.astype(np.int32)), pa.array(at.astype(np.int32)),
                                          *(pa.array(total[found]) for total in sums)], names=["node", "f", "b", "n", "g", "s", "h"])
    return add


def node_histograms(rows: DataFrame, splits: dict, nodes: Sequence[int], shape: tuple[int, int], bins: str = "bins") -> dict[int, np.ndarray]:
    """``Totals`` per feature and bin for the rows that ``splits`` lead to each of ``nodes``."""
    at = _case(splits, int, bins, size=_bin_bytes(shape[1])).cast("long")
    at_node = packed_bins(rows, shape, bins).select(at.alias("node"), bins, "g", "h").where(F.col("node").isin(*nodes))
    parts = at_node.mapInArrow(_partial_histograms(nodes, shape), "node long, f int, b int, n double, g double, s double, h double")
    found = parts.groupBy("node", "f", "b").agg(*[F.sum(c).alias(c) for c in ("n", "g", "s", "h")])
    out = {node: np.zeros((*shape, 4)) for node in nodes}
    for r in found.collect():
        out[r["node"]][r["f"], r["b"]] = r["n"], r["g"], r["s"], r["h"]
    return out


def best_split(histogram: np.ndarray, growth: Growth, uses: np.ndarray, allowed: np.ndarray | None = None) -> Split | None:
    """The split of most gain, or None; the lowest feature and bin win a tie."""
    up_to = np.cumsum(histogram, axis=1)[:, :-1]
    total = histogram[0].sum(axis=0)
    n, g = total[0], total[1]
    n_left, g_left = up_to[..., 0], up_to[..., 1]
    n_right, g_right = n - n_left, g - g_left
    possible = (n_left >= max(growth.min_rows, 1)) & (n_right >= max(growth.min_rows, 1))
    if allowed is not None:
        possible &= allowed[:, None]
    if not possible.any():
        return None
    left, right = np.where(possible, n_left, 1), np.where(possible, n_right, 1)
    gain = g_left ** 2 / left + g_right ** 2 / right - g * g / n
    if growth.entropy:
        gain += 1e-6 * growth.entropy * (n * math.log(n) - left * np.log(left) - right * np.log(right))
    gain = np.where(possible, gain, -np.inf)
    penalty = np.where(uses == 0, growth.first_use, growth.reuse * np.log(uses + 1))
    feature = int(np.argmax(gain.max(axis=1) - penalty))
    at = int(np.argmax(gain[feature]))
    raw, paid = float(gain[feature, at]), float(gain[feature, at] - penalty[feature])
    if paid <= 0:
        return None
    spread = (total[2] - g * g / n) / (n - 1)
    p_value = math.erfc(math.sqrt(max(raw, 0.0) * (n - 1) / (2 * spread * n))) if spread > 0 else 1.0
    below = up_to[feature, at]
    return Split(feature, at, paid, p_value, Totals(*below.tolist()), Totals(*(total - below).tolist()))


def leaf_value(totals: Totals, leaf: str) -> float:
    """``newton``: (mean g + e) / (2 mean h + e) within [-100, 100], 0 where both are 0; ``mean``: mean g."""
    if not totals.n or (leaf == "newton" and totals.g == 0 and totals.h == 0):
        return 0.0
    if leaf == "mean":
        return totals.g / totals.n
    value = (totals.g / totals.n + LEAF_EPS) / (2.0 * totals.h / totals.n + LEAF_EPS)
    return max(-LEAF_CLAMP, min(LEAF_CLAMP, value))


def prune(tree: Tree, values: dict[int, float], leaves: int) -> None:
    """Merge the children of the split of least gain, of those above two leaves, until ``leaves`` are left."""
    while len(tree.leaves) > max(leaves, 1):
        above = [n for n in tree.splits if 2 * n + 1 in tree.leaves and 2 * n + 2 in tree.leaves]
        weakest = min(above, key=lambda n: (tree.splits[n][3], n))
        del tree.splits[weakest], tree.leaves[2 * weakest + 1], tree.leaves[2 * weakest + 2]
        tree.p_values.pop(weakest, None)
        tree.leaves[weakest] = values[weakest]


def histogram_shape(thresholds: list[list[float]]) -> tuple[int, int]:
    """The number of features and the largest number of bins that one has."""
    return len(thresholds), max((len(t) for t in thresholds), default=0) + 1


def fit_tree(rows: DataFrame, thresholds: list[list[float]], growth: Growth = Growth(), leaf: str = "newton",
             bins: str = "bins", allowed: np.ndarray | None = None) -> Tree:
    """Grow one tree on gradient ``g`` and weight ``h``; ``allowed`` marks the features that it may use.

    Every pass over ``rows`` is one grouped aggregate, so they should be cached or stored.
    """
    shape = histogram_shape(thresholds)
    tree, uses = Tree(), np.zeros(shape[0])
    histograms = node_histograms(rows, {}, [0], shape, bins)
    totals = {0: Totals(*histograms[0][0].sum(axis=0).tolist())}
    waiting = [0]
    deepest = _DEEPEST if growth.leaves else growth.depth

    def stays_open(node: int) -> bool:
        return ((node + 1).bit_length() <= deepest and totals[node].n >= 2 * growth.min_rows
                and totals[node].variance > growth.min_variance)

    while waiting:
        room = growth.leaves - len(tree.splits) - 1 if growth.leaves else len(waiting)
        if room <= 0:
            break
        waiting.sort(key=lambda node: (-totals[node].variance, node))
        taken = waiting[:min(room, growth.splits_at_once)]
        waiting = waiting[len(taken):]
        parents = {}
        for node in taken:
            histogram = histograms.pop(node)
            split = best_split(histogram, growth, uses, allowed)
            if split is None:
                continue
            uses[split.feature] += 1
            tree.splits[node] = (split.feature, split.bin, thresholds[split.feature][split.bin], split.gain)
            tree.p_values[node] = split.p_value
            totals[2 * node + 1], totals[2 * node + 2] = split.left, split.right
            if stays_open(2 * node + 1) or stays_open(2 * node + 2):
                parents[node] = histogram
        smaller = {2 * node + 1 if totals[2 * node + 1].n <= totals[2 * node + 2].n else 2 * node + 2: node for node in parents}
        if smaller:
            for node, histogram in node_histograms(rows, tree.splits, list(smaller), shape, bins).items():
                other = node + 1 if node % 2 else node - 1
                for child, counted in ((node, histogram), (other, parents[smaller[node]] - histogram)):
                    if stays_open(child):
                        histograms[child] = counted
                        waiting.append(child)
    values = {node: leaf_value(total, leaf) for node, total in totals.items()}
    tree.leaves = {node: value for node, value in values.items() if node not in tree.splits}
    if growth.prune_to:
        prune(tree, values, growth.prune_to)
    return tree


def feature_gains(trees: list[Tree]) -> dict[int, float]:
    """Total split gain per 0-based feature over an ensemble."""
    out: dict[int, float] = {}
    for t in trees:
        for f, _, _, g in t.splits.values():
            out[f] = out.get(f, 0.0) + g
    return out
