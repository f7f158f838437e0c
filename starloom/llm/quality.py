"""Text quality learned from trusted good texts and unlabelled ones.

There is no collection of bad texts to learn from that is like the web. So the
model sees texts known to be good and a mixture of everything, and an estimate
of the share of good texts in that mixture. From these the risk on bad texts
follows: what the mixture costs as "bad" less what its good share costs. As that
difference can't be negative, a model that drives it below zero is fitting
noise, and is led back.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts that the model is fitted on, drawn by a hash of their key: good ones and any.
GOOD_TEXTS, ANY_TEXTS = 4_000, 16_000
STEPS, RATE, DECAY = 400, 0.05, 1e-4


def text_features(text: str) -> np.ndarray:
    """Shares of ASCII characters and of repeated words, lines and word beginnings, by whole text."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    chars = np.bincount(raw, minlength=256) / max(len(raw), 1)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    shape = [sum(map(eq, words, words[1:])) / n, len(set(words)) / n, 1 - len(set(lines)) / len(lines),
             min(len(text) / n, 50) / 50, np.log1p(n) / 15, chars[65:91].sum(), chars[128:].sum()]
    return np.concatenate([np.sqrt(chars[:128]), shape]).astype(np.float32)


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Estimated probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip((features - self.mean) * self.scale @ self.weights + self.bias, -30, 30)))


def fit_model(good: np.ndarray, mixed: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss by full-batch Adam steps."""
    mean = mixed.mean(0)
    scale = 1 / np.maximum(mixed.std(0), 1e-3)
    ones = lambda x: np.hstack([np.clip((x - mean) * scale, -10, 10), np.ones((len(x), 1), x.dtype)])
    p, u = ones(good), ones(mixed)
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        at_p, at_u = p @ w, u @ w
        # Loss of calling a text good is log(1 + exp(-z)), of calling it bad log(1 + exp(z)).
        bad_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        sigmoid_p, sigmoid_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        bad_slope = u.T @ sigmoid_u / len(u) - prior * (p.T @ sigmoid_p) / len(p)
        if bad_risk >= 0:
            slope = prior * (p.T @ (sigmoid_p - 1)) / len(p) + bad_slope
        else:
            slope = -bad_slope
        slope += DECAY * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def _features(text: str | Column) -> Column:
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(text.as_py() or "") for text in texts], pa.list_(pa.float32()))

    return F.arrow_udf(features, "array<float>")(text)


def _drawn(docs: DataFrame, key: str, text: str, most: int) -> np.ndarray:
    """Features of about ``most`` rows (all, if fewer), drawn by a hash of the key."""
    share = min(1.0, most / max(docs.count(), 1))
    keep = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) < int(share * 1_000_000)
    rows = docs.filter(keep).select(_features(text).alias("features")).collect()
    return np.array([row.features for row in rows], np.float32).reshape(len(rows), -1)


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality") -> QualityModel | None:
    """A model of ``label`` = 1 from the documents that ``labels`` (key, label) covers, and any others.

    The share of good texts is estimated from the labels; bad texts are not
    learned from. Without any good text there is no model.
    """
    known = labels.filter(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    total, positive = known.agg(F.count(F.lit(1)), F.sum(F.col("_label"))).first()
    if not positive:
        return None
    good = docs.join(known.filter("_label = 1").select(key), key, "left_semi")
    p, u = _drawn(good, key, text, GOOD_TEXTS), _drawn(docs, key, text, ANY_TEXTS)
    if not len(p) or not len(u):
        return None
    return fit_model(p, u, min(positive / total, 0.99))


def quality_score(docs: DataFrame, model: QualityModel | None, text: str = "text", to: str = "score") -> DataFrame:
    """``docs`` with the estimated probability that each text is good; 0.5 without a model.

    NULL counts as empty, and empty texts are scored like any other.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        if sent.value is None or not len(texts):
            return pa.array([0.5] * len(texts), pa.float64())
        features = np.array([text_features(text.as_py() or "") for text in texts])
        return pa.array(sent.value.scores(features).astype(np.float64))

    return docs.withColumn(to, F.arrow_udf(score, "double")(text))
