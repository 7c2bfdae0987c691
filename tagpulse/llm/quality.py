"""Text quality learned from good examples and unlabelled web text.

A logistic model on measures of a text's form is fitted by positive-unlabelled
learning. With ``p`` the share of good texts in the corpus (the class prior), the
risk of calling bad texts good is estimated from unlabelled texts minus ``p`` times
the good ones. That difference cannot really be negative, so a step that has driven
it below zero is taken back (the non-negative risk estimator).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "capitals", "digits", "symbols", "full_stops", "spaces", "length", "word_length", "distinct_words",
    "distinct_pairs", "top_word", "doubled_words", "marked_words", "bare_marks", "words_per_line", "distinct_lines")

_UPPER, _DIGIT, _SPACE = slice(65, 91), slice(48, 58), [9, 10, 11, 12, 13, 32]
_STOPS = [ord(c) for c in ".,;:'-"]


def measure(text: str | None) -> list[float]:
    """The form of one whole text as the numbers named in ``FEATURES``."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    size, n = len(raw), len(words)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = counts[_UPPER].sum() + counts[97:123].sum() + counts[128:].sum()
    digits, spaces, stops = counts[_DIGIT].sum(), counts[_SPACE].sum(), counts[_STOPS].sum()
    seen = Counter(words)
    marks = sum(c for w, c in seen.items() if not w[-1:].isalnum() and w[-1] < 128 and w[-1] not in _STOPS)
    bare = sum(c for w, c in seen.items() if len(w) == 1 and not w.isalnum())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        counts[_UPPER].sum() / (letters + 1), digits / size, (size - letters - digits - spaces - stops) / size,
        stops / size, spaces / size, np.log(size), size / n / 10,
        # Vocabulary grows more slowly than the text, so the shares are taken on a log scale.
        np.log(len(seen)) / np.log(n + 1), np.log(len(set(zip(words, words[1:], strict=False))) + 1) / np.log(n + 1),
        max(seen.values()) / n, sum(map(eq, words, words[1:])) / n, marks / n, bare / n,
        np.log(n / len(lines)), len(set(lines)) / len(lines)]


@dataclass(frozen=True)
class Model:
    """Knots of the piecewise linear terms, their scaling, and the fitted weights."""

    knots: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @staticmethod
    def expand(x: np.ndarray, knots: np.ndarray) -> np.ndarray:
        return np.hstack([x, *(np.maximum(x - k, 0) for k in knots)])

    def score(self, x: np.ndarray) -> np.ndarray:
        z = (self.expand(x, self.knots) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(z @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05,
        ridge: float = 1e-4) -> Model:
    """Minimise the non-negative positive-unlabelled risk of a logistic model."""
    knots = np.quantile(unlabelled, [0.02, 0.1, 0.5, 0.9, 0.98], axis=0)
    p, u = Model.expand(positive, knots), Model.expand(unlabelled, knots)
    mean, scale = u.mean(0), u.std(0) + 1e-6
    p, u = (np.hstack([(x - mean) / scale, np.ones((len(x), 1))]) for x in (p, u))
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        good_p, good_u = sigmoid(p @ w), sigmoid(u @ w)
        bad_risk = -np.log1p(-good_u + 1e-12).mean() + prior * np.log1p(-good_p + 1e-12).mean()
        bad_slope = u.T @ good_u / len(u) - prior * (p.T @ good_p) / len(p)
        if bad_risk < 0:
            slope = -bad_slope
        else:
            slope = bad_slope + prior * (p.T @ (good_p - 1)) / len(p)
        slope[:-1] += ridge * w[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(knots, mean, scale, w)


def _measures(texts: DataFrame) -> np.ndarray:
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"m": [measure(t) for t in frame["text"]]})
    got = texts.select("text").mapInPandas(rows, "m array<double>").toPandas()["m"]
    return np.array(got.tolist(), float).reshape(-1, len(FEATURES))


def _share(rows: DataFrame, most: int) -> Column:
    """Selects about ``most`` rows, or all if there are fewer, by a hash of their id."""
    part = min(1.0, most / max(1, rows.count()))
    return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(part * 1_000_000)


def learn(docs: DataFrame, labels: DataFrame, prior: float | None = None, sample: int = 20_000) -> Model | None:
    """Fit a model on ``docs`` with the ``labels`` (doc_id, quality) that may be used.

    A document is a trusted positive if all its labels are 1. The class prior is
    the positives' share among all labelled documents unless it is given. ``sample``
    bounds both the positives and the unlabelled texts that the fit takes; below it,
    all are taken. Returns None when there is no positive or no document.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")) \
        .agg(F.min("quality").alias("quality"))
    if prior is None:
        prior = marks.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    trusted = marks.where("quality = 1")
    trusted = trusted.where(_share(trusted, sample)).select("doc_id")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    positive = _measures(docs.join(trusted, "doc_id", "left_semi"))
    unlabelled = _measures(docs.where(_share(docs, sample)))
    if not len(positive) or not len(unlabelled):
        return None
    return fit(positive, unlabelled, prior)


def scorer(model: Model | None):
    """A column function from text to the probability that it is good.

    Without a model nothing speaks against any text, and every score is 1.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(1.0, index=texts.index)
        return pd.Series(model.score(np.array([measure(t) for t in texts]).reshape(-1, len(FEATURES))), index=texts.index)
    return score


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, **fitting) -> DataFrame:
    """Every document with its quality score, learned without the held-out labels.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from the
    threshold on), one row per input row. Null and empty texts are scored like any
    other; repeated rows are each scored; other columns are left out.
    """
    labels = labels.select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    model = learn(docs.where(~held_out(F.col("doc_id"))), labels, **fitting)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, **fitting) -> DataFrame:
    """The documents scored at or above ``threshold``, all columns kept."""
    labels = labels.select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    model = learn(docs.where(~held_out(F.col("doc_id"))), labels, **fitting)
    return docs.where(scorer(model)(F.col("text").cast("string")) >= threshold)
