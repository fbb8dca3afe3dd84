"""Text quality learned from trusted good texts and unlabelled ones.

Nobody has to label bad text.  The classifier lowers the risk that positives and unlabelled
texts imply for a given share of good text, and never lets the part that stands for bad text fall
below zero, which would be learning the sample by heart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import uniform

_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:'\"-()", "!?")


def _byte_classes() -> np.ndarray:
    """A row for each class of bytes: the listed ones, other ASCII characters, and non-ASCII letters."""
    rows = np.zeros((len(_CLASSES) + 2, 256))
    for row, chars in zip(rows, _CLASSES):
        row[list(chars.encode())] = 1
    rows[-2, :128] = 1 - rows[:-2, :128].sum(axis=0)
    rows[-1, 128:] = 1
    return rows


_BYTE_CLASSES = _byte_classes()
N_FEATURES = len(_BYTE_CLASSES) + 5


def text_features(text: str | None) -> np.ndarray:
    """Form of a whole text: length, shares of character classes, and how much it repeats itself."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    counts = _BYTE_CLASSES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = np.sqrt(counts / max(1, len(data)))
    # The number of distinct words grows with about the 0.8th power of the length.
    return np.concatenate([shares, [np.log1p(len(words)), len(set(words)) / n ** 0.8, len(set(lines)) / len(lines),
                                    len(data) / n / 10, sum(a == b for a, b in zip(words, words[1:])) / n]])


def features(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    return of(text)


@dataclass
class QualityModel:
    """A logistic model on standardised features and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(rows, self.mean, self.scale) @ self.weights, -30, 30)))


def _inputs(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    x = np.clip((rows - mean) / scale, -6, 6)
    return np.hstack([x, x * x, np.ones((len(x), 1))])


def _descend(gradient, size: int, steps: int, rate: float) -> np.ndarray:
    """Minimise by Adam steps."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, steps: int, rate: float, penalty: float) -> float:
    """Share of good texts among the unlabelled.

    A model that tells the two samples apart gives the density of good texts against all
    texts.  Where only good texts occur, this is one over their share; the median over good texts lies there.
    """
    x = np.vstack([positive, unlabelled])
    target = np.repeat([1.0, 0.0], [len(positive), len(unlabelled)])
    weight = np.repeat([0.5 / len(positive), 0.5 / len(unlabelled)], [len(positive), len(unlabelled)])
    w = _descend(lambda w: x.T @ (weight * (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - target)) + penalty * w, x.shape[1], steps, rate)
    return float(np.clip(1 / np.exp(np.median(positive @ w)), 0.05, 0.98))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, steps: int = 600, rate: float = 0.05,
        penalty: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk of positives and unlabelled rows under logistic loss."""
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    good, mixed = _inputs(positive, mean, scale), _inputs(unlabelled, mean, scale)
    prior = prior or estimate_prior(good, mixed, steps, rate, penalty)

    def gradient(w: np.ndarray) -> np.ndarray:
        p, u = (np.clip(x @ w, -30, 30) for x in (good, mixed))
        bad_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        bad = mixed.T @ (1 / (1 + np.exp(-u))) / len(u) - prior * (good.T @ (1 / (1 + np.exp(-p)))) / len(p)
        if bad_risk < 0:  # too good to be true: step back
            return -bad
        return -prior * (good.T @ (1 / (1 + np.exp(p)))) / len(p) + bad + penalty * w

    return QualityModel(mean, scale, _descend(gradient, good.shape[1], steps, rate), prior)


def fit_quality(docs: DataFrame, trusted: DataFrame, learn_from: Column | str = "true", id_col: str = "doc_id",
                text_col: str = "text", sample: int = 20_000, prior: float | None = None) -> QualityModel | None:
    """Learn from texts whose ids are in ``trusted`` and from all texts, good or bad.

    ``learn_from``, a condition on the id, says which rows may be learned from.  Of each kind about
    ``sample`` rows are picked by a hash of their id, so reruns agree; their features are all that
    reaches the driver.  Without any trusted text there is no model.
    """

    def pick(rows: DataFrame, seed: int) -> DataFrame:
        share = sample / max(rows.count(), 1)
        return rows.where(uniform(F.col(id_col), F.lit(seed)) < share)

    learn_from = F.expr(learn_from) if isinstance(learn_from, str) else learn_from
    ids = F.broadcast(pick(trusted.where(learn_from).select(id_col).distinct(), 5))  # about ``sample`` ids
    pool = docs.where(learn_from).select(id_col, text_col)
    picked = [rows.select(features(F.col(text_col)).alias("f")).toPandas()["f"]
              for rows in (pool.join(ids, id_col, "left_semi"), pick(pool, 6))]
    return fit(*map(np.stack, picked), prior=prior) if all(map(len, picked)) else None


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Score whole texts from 0 (bad) to 1 (good).

    Null texts are scored as empty ones.  Without a model every score is 0.5.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(model.score(np.stack([text_features(t) for t in texts])))

    return score(text)
