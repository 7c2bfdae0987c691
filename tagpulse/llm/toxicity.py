"""Toxicity of texts by logistic regression over hashed word n-grams and skip-grams.

Weights are learned by FTRL-proximal: each feature has its own learning rate, which falls
as the feature is seen, and an L1 penalty keeps the weights of uninformative features at
exactly zero. What is left is a short list of numbers that every task can hold. Features
are computed in the tasks; the fit itself takes a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Features are hashed to so many bits.
BITS = 20
WORD = re.compile(r"\w+")


def features(text: str | None) -> np.ndarray:
    """Places of the distinct words, pairs of neighbours and pairs one word apart of a whole text."""
    words = WORD.findall((text or "").lower())
    h = np.fromiter((crc32(w.encode("utf-8", "replace")) for w in words), np.uint64, len(words))
    pair = lambda a, b, kind: (a * np.uint64(0x9E3779B97F4A7C15) ^ b) * np.uint64(0xC2B2AE3D27D4EB4F + 2 * kind)
    grams = np.concatenate([h * np.uint64(0x9E3779B97F4A7C15), pair(h[:-1], h[1:], 1), pair(h[:-2], h[2:], 2)])
    return np.unique(grams >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Learner:
    """The state of FTRL-proximal: per feature its adjusted gradient sum ``z`` and the sum
    ``n`` of its squared gradients. The last place is the bias, which is not penalised."""

    rate: float = 1.0
    l1: float = 10.0
    l2: float = 0.1
    z: np.ndarray = field(default_factory=lambda: np.zeros((1 << BITS) + 1))
    n: np.ndarray = field(default_factory=lambda: np.zeros((1 << BITS) + 1))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The weights at places that end with the bias."""
        z, n = self.z[at], self.n[at]
        l1 = np.full(len(z), self.l1)
        l1[-1] = 0
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / self.rate + self.l2))

    def see(self, at: np.ndarray, label: int) -> None:
        """Learn from one text with the given features."""
        at = np.append(at, len(self.z) - 1)
        w = self.weights(at)
        slope = _chance(w.sum()) - label
        grown = self.n[at] + slope * slope
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.rate * w
        self.n[at] = grown


def _chance(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Model:
    """The features with a weight other than zero, and the bias."""

    places: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> np.ndarray:
        dense = np.zeros(1 << BITS)
        dense[self.places] = self.weights
        return _chance(np.array([dense[features(t)].sum() for t in texts], float) + self.bias)


def fit(places: list[np.ndarray], toxic: np.ndarray, rounds: int = 6, **penalties) -> Model:
    """Learn from texts, given by their features, and labels of 0 or 1, in a new order each round."""
    learner, order = Learner(**penalties), np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(places)):
            learner.see(places[i], toxic[i])
    weights = learner.weights()
    kept = np.flatnonzero(weights[:-1])
    return Model(kept, weights[kept], float(weights[-1]))


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20_000, **fitting) -> Model | None:
    """Fit a model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    A document with several labels is toxic if any says so. ``sample`` bounds the labelled
    texts that the fit takes, drawn by a hash of their id; below it, all are taken.
    Returns None unless there are texts of both kinds.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max((F.col("toxic") != 0).cast("int")).alias("toxic"))
    part = int(1_000_000 * min(1.0, sample / max(1, marks.count())))
    marks = marks.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) < part)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).join(marks, "doc_id")

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"], "places": [features(t).astype(np.int32) for t in frame["text"]]})

    seen = texts.mapInPandas(rows, "doc_id bigint, toxic int, places array<int>").toArrow().combine_chunks().sort_by("doc_id")
    toxic = seen["toxic"].to_numpy()
    if len(np.unique(toxic)) < 2:
        return None
    return fit([p.values.to_numpy() for p in seen["places"]], toxic, **fitting)


def scorer(model: Model | None):
    """A column function from text to the probability that it is toxic.

    Without a model nothing speaks against any text, and every score is 0.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(0.0 if model is None else model.score(texts), index=texts.index)
    return score


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, **fitting) -> DataFrame:
    """Every document with its toxicity, learned without the held-out labels.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from the threshold
    on), one row per input row. Null and empty texts have no features and get the score
    that the bias gives; repeated rows are each scored; other columns are left out.
    """
    model = learn(docs, labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id"))), **fitting)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scorer(model)(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
