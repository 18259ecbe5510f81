"""A quality classifier learned from trusted good texts and unlabelled ones.

Bad texts need no labels: the unlabelled sample is a mixture of both classes, so
the risk on bad texts follows from the risk on all unlabelled texts less the good
texts' share of it.  That difference is kept from falling below zero, where a
flexible model would otherwise overfit (non-negative unbiased risk).  The good
texts' share, the class prior, is estimated from how the two samples' scores differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classes of bytes whose pairs describe how a text is written.
CLASSES = [b" ", b"\n", b"\t\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",;:",
           b"!?", b"'\"()[]{}", b"|", b"#*$%&", b"<>/\\=_~^`@", b"-+", bytes(range(128, 256))]
N = len(CLASSES) + 1
BYTE_CLASS = np.full(256, N - 1, np.uint8)
for _i, _letters in enumerate(CLASSES):
    BYTE_CLASS[[*_letters]] = _i


def text_features(text: str | None) -> np.ndarray:
    """Shares of byte-class pairs, lengths and repetition of a whole text; zeros mean an empty one."""
    data = BYTE_CLASS[np.frombuffer((text or "").encode(), np.uint8)]
    pairs = np.bincount(data[:-1].astype(np.int32) * N + data[1:], minlength=N * N) / max(1, len(data))
    words = (text or "").split()
    lines = (text or "").split("\n")
    following = sum(a == b for a, b in zip(words, words[1:]))
    shape = [np.log1p(len(words)), len(set(words)) / (len(words) + 1) ** 0.8, following / (len(words) + 1),
             len(data) / (len(words) + 1) / 10, len(set(lines)) / len(lines), np.log1p(len(words) / len(lines))]
    return np.concatenate([np.sqrt(pairs), shape]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last is the constant
    prior: float
    top: float  # score of clearly good texts, which the final score counts as 1

    def margin(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights[:-1] + self.weights[-1]

    def score(self, features: np.ndarray) -> np.ndarray:
        return np.minimum(1.0, sigmoid(self.margin(features).astype(np.float64)) / self.top)


def estimated_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts that the unlabelled scores allow.

    Above any score, and below it, the unlabelled sample holds at least the good
    texts' part of it; the tightest such bound is the share.  Sampling error is
    taken off it, as too high a share would hide bad texts.
    """
    bounds = np.quantile(good, np.linspace(0.02, 0.9, 45))
    of_good = np.array([(good <= b).mean() for b in bounds]), np.array([(good >= b).mean() for b in bounds])
    of_all = np.array([(unlabelled <= b).mean() for b in bounds]), np.array([(unlabelled >= b).mean() for b in bounds])
    error = np.sqrt(1 / len(good) + 1 / len(unlabelled))
    shares = [(a - error) / (g + error) for g, a in zip(of_good, of_all)]
    usable = np.concatenate([s[g > 0.5] for s, g in zip(shares, of_good)])
    return float(np.clip(usable.min(initial=1.0), 0.05, 0.95))


def _fit(good: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int, decay: float = 1e-3) -> np.ndarray:
    """Weights by Adam; without a prior, a plain classifier of the one sample against the other."""
    good, mixed = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (good, mixed))
    w, m, v = (np.zeros(good.shape[1]) for _ in range(3))

    def slope(x: np.ndarray, sign: int) -> np.ndarray:  # of the mean logistic loss for label ``sign``
        return x.T @ (-sign * sigmoid(-sign * (x @ w))) / len(x)

    for step in range(1, steps + 1):
        if prior is None:
            g = slope(good, 1) + slope(mixed, -1)
        else:
            bad_risk = np.logaddexp(0, mixed @ w).mean() - prior * np.logaddexp(0, good @ w).mean()
            bad = slope(mixed, -1) - prior * slope(good, -1)
            g = prior * slope(good, 1) + bad if bad_risk >= 0 else -bad
        g = g + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def learn(good: np.ndarray, unlabelled: np.ndarray, steps: int = 150) -> QualityModel:
    """Fit on feature rows; with an empty sample every score is 0.5."""
    if not len(good) or not len(unlabelled):
        width = len(text_features(""))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.5, 1.0)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    good, mixed = (np.clip((x - mean) / scale, -8, 8).astype(np.float32) for x in (good, unlabelled))
    apart = _fit(good, mixed, None, steps)
    prior = estimated_prior(good @ apart[:-1], mixed @ apart[:-1])
    weights = _fit(good, mixed, prior, steps)
    return QualityModel(mean, scale, weights, prior, float(np.quantile(sigmoid(good @ weights[:-1] + weights[-1]), 0.9)))


def _features_of(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Feature rows of the documents in ``ids``, a bounded sample."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["features"])

    chosen = docs.join(F.broadcast(ids), id_col, "left_semi").select(text_col)
    rows = [np.frombuffer(r.features, np.float32) for r in chosen.mapInArrow(compute, "features binary").collect()]
    return np.array(rows, np.float32).reshape(len(rows), len(text_features("")))


def learn_quality(
    docs: DataFrame, good_ids: DataFrame, unlabelled_ids: DataFrame, sample: int = 4_000, id_col: str = "doc_id", text_col: str = "text"
) -> QualityModel:
    """Learn from at most ``sample`` good and twice as many unlabelled documents, picked by a hash of their ids."""

    def picked(ids: DataFrame, n: int) -> DataFrame:
        return ids.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(n)

    good = _features_of(docs, picked(good_ids, sample), id_col, text_col)
    unlabelled = _features_of(docs, picked(unlabelled_ids, 2 * sample), id_col, text_col)
    return learn(good, unlabelled)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1 of whole texts, higher for better ones; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(model.score(np.array([text_features(t) for t in texts])), dtype=float)

    return score(F.coalesce(text, F.lit("")))
