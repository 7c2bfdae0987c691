"""How often to use each document so that domains reach their target weights.

A naive Bayes table, counted from documents of known domain, gives every document
its probabilities of belonging to each domain. A document's tokens count towards all
domains by these probabilities. Non-negative rates are then fitted to the documents
by projected gradient descent, so that the domains' expected tokens match the targets
in the least-squares sense.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import settle, small

#: Words are hashed to this many rows of the naive Bayes table, which bounds its size.
TABLE_ROWS = 1 << 14
#: Words of a text are far from independent: longer texts count as so many words.
EVIDENCE = 20.0


def _words(docs: DataFrame, *keep: Column | str) -> DataFrame:
    """One row per word, or a single one without a row number for a text of none.

    ``explode_outer``, unlike ``explode``, makes the optimizer add no filter on the size of
    the array, for which every text would be split twice.
    """
    split = docs.select(*keep, F.explode_outer(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+")).alias("word"))
    return split.withColumn("row", F.when(F.col("word") != "", F.pmod(F.hash("word"), F.lit(TABLE_ROWS)))).drop("word")


def word_table(labelled: DataFrame, domain: str, names: list[str], sample: int) -> tuple[DataFrame, list[float]]:
    """``row`` and ``w0, w1 ...``: the log-probability of a word in each named domain, and
    the domains' log-priors. At most about ``sample`` labelled documents are counted."""
    labelled = labelled.where(F.col(domain).isin(names))
    count = labelled.count()
    part = int(1_000_000 * min(1.0, sample / max(1, count)))
    labelled = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < part)
    per = [F.count(F.when(F.col(domain) == name, 1)).alias(f"n{k}") for k, name in enumerate(names)]
    sizes = np.array(labelled.agg(*per).first(), float)
    counts = settle(_words(labelled, domain).where("row is not null").groupBy("row").agg(*per))
    totals = [float(t or 0) for t in counts.agg(*(F.sum(f"n{k}") for k in range(len(names)))).first()]
    # Every row of the table is there, so that a word new to the sample says nothing.
    rows = labelled.sparkSession.range(TABLE_ROWS).select(F.col("id").cast("int").alias("row"))
    weights = [F.log((F.coalesce(f"n{k}", F.lit(0)) + 0.1) / (total + 0.1 * TABLE_ROWS)).alias(f"w{k}")
               for k, total in enumerate(totals)]
    return settle(rows.join(counts, "row", "left").select("row", *weights)), np.log((sizes + 1) / (sizes + 1).sum()).tolist()


def memberships(docs: DataFrame, table: DataFrame, priors: list[float]) -> DataFrame:
    """``doc_id``, ``mark`` (a hash of the text), ``tokens`` and the probabilities
    ``p0, p1 ...`` of each document."""
    names = range(len(priors))
    # The table has TABLE_ROWS rows at any corpus size.
    words = _words(docs, "doc_id", F.xxhash64("text").alias("mark")).join(F.broadcast(table), "row", "left")
    sums = words.groupBy("doc_id", "mark").agg(F.count("row").alias("tokens"), *(F.sum(f"w{k}").alias(f"s{k}") for k in names))
    weight = F.least(F.lit(1.0), EVIDENCE / F.greatest("tokens", F.lit(1)))
    scores = sums.select("doc_id", "mark", "tokens", *(
        (F.coalesce(f"s{k}", F.lit(0.0)) * weight + prior).alias(f"s{k}") for k, prior in enumerate(priors)))
    top = F.greatest(*(f"s{k}" for k in names)) if len(priors) > 1 else F.col("s0")
    powers = scores.select("doc_id", "mark", "tokens", *(F.exp(F.col(f"s{k}") - top).alias(f"e{k}") for k in names))
    total = reduce(add, (F.col(f"e{k}") for k in names))
    return powers.select("doc_id", "mark", "tokens", *((F.col(f"e{k}") / total).alias(f"p{k}") for k in names))


def fit_rates(members: DataFrame, targets: list[float], steps: int = 60, tolerance: float = 1e-3) -> DataFrame:
    """``members`` with a ``rate`` that brings each domain's expected tokens to its target.

    Every rate starts at 1. A step needs only the domains' totals, which one aggregate
    gives; the rates themselves are an expression over the stored probabilities. It ends
    when no total is off by more than ``tolerance`` of all targets, or after ``steps``.
    """
    names = range(len(targets))
    p = [F.col(f"p{k}") for k in names]
    pairs = [(i, j) for i in names for j in names if i <= j]
    spread = members.agg(*(F.sum(F.col("tokens") * p[i] * p[j]) for i, j in pairs)).first()
    overlap = np.zeros((len(targets), len(targets)))
    for (i, j), value in zip(pairs, spread, strict=True):
        overlap[i, j] = overlap[j, i] = value or 0.0
    scale = 1 / np.sqrt(np.diag(overlap) + 1e-9)
    stride = 1 / max(np.linalg.eigvalsh(overlap * np.outer(scale, scale)).max(), 1e-9)
    state, rate = members.withColumn("rate", F.lit(1.0)), F.col("rate")
    for step in range(1, steps + 1):
        totals = np.array([t or 0.0 for t in state.agg(*(F.sum(F.col("tokens") * rate * x) for x in p)).first()])
        miss = totals - targets
        if np.abs(miss).max() <= tolerance * max(sum(targets), 1e-9):
            break
        move = (stride * scale**2 * miss).tolist()
        rate = F.greatest(F.lit(0.0), rate - reduce(add, (m * x for m, x in zip(move, p, strict=True))))
        if step % 10 == 0:  # keeps the expression short
            state, rate = settle(state.withColumn("rate", rate)), F.col("rate")
    return state.withColumn("rate", rate)


def _rated(docs: DataFrame, targets: dict[str, float], domain: str, tokens: float | None, sample: int) -> DataFrame:
    """The fitted documents with ``mark``, the probabilities, ``rate`` and ``copies``."""
    names = sorted(targets)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col(domain).cast("string").alias("domain"))
    table, priors = word_table(docs, "domain", names, sample)
    members = settle(memberships(docs, table, priors))
    size = tokens if tokens is not None else float(members.agg(F.sum("tokens")).first()[0] or 0)
    share = sum(targets.values())
    rated = fit_rates(members, [size * targets[name] / share for name in names])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix(docs: DataFrame, targets: dict[str, float], domain: str = "lang", tokens: float | None = None,
        sample: int = 20_000) -> DataFrame:
    """A rate for every document, so that the mixture has the ``targets`` shares.

    ``docs`` has ``doc_id``, ``text`` and a column ``domain``, which is known for some
    documents and is used only to count the naive Bayes table, from about ``sample`` of
    them. ``tokens`` is the size of the mixture, by default that of the corpus. Returns
    ``doc_id``, ``tokens``, ``membership`` (a probability for each target), ``rate`` and
    ``copies``, a whole number of uses whose mean over documents is the rate. Texts
    without words keep the rate 1 or share that of the domains' priors; rows that repeat
    id and text are one document; a null id is kept.
    """
    names = sorted(targets)
    membership = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*(f"p{k}" for k in range(len(names)))))
    return _rated(docs, targets, domain, tokens, sample).select(
        "doc_id", "tokens", membership.alias("membership"), "rate", "copies")


def apply_mixture(docs: DataFrame, targets: dict[str, float], domain: str = "lang", tokens: float | None = None,
                  sample: int = 20_000) -> DataFrame:
    """The documents that the mixture of ``mix`` uses at least once, all columns kept, with
    their ``rate`` and ``copies`` (replaced if there are such columns)."""
    own = [c for c in docs.columns if c not in ("rate", "copies")]
    rated = _rated(docs, targets, domain, tokens, sample).select(
        F.col("doc_id").alias("__id"), F.col("mark").alias("__m"), "rate", "copies").where("copies > 0")
    joined = docs.select(*own, F.xxhash64(F.col("text").cast("string")).alias("__mark")).join(
        small(settle(rated)), F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__mark") == F.col("__m")))
    return joined.select(*own, "rate", "copies")
