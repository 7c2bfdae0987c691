"""Mixture rates on invented texts of three domains."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tagpulse.llm import mixing

WORDS = {"a": [f"a{i}" for i in range(50)], "b": [f"b{i}" for i in range(50)], "c": [f"c{i}" for i in range(50)]}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        kind = rng.choices("abc", (8, 1, 1))[0]
        other = rng.choice("abc")
        text = " ".join(rng.choices(WORDS[kind], k=rng.randrange(5, 80)) + rng.choices(WORDS[other], k=rng.randrange(5)))
        rows.append((i, text, kind if rng.random() < 0.7 else None))
    return spark.createDataFrame(rows, "doc_id bigint, text string, topic string")


def test_expected_tokens_match_the_targets(docs):
    targets = {"a": 1, "b": 2, "c": 1}
    rows = mixing.mix(docs, targets, "topic").collect()
    total = sum(r.tokens for r in rows)
    assert len(rows) == 900 and min(r.rate for r in rows) >= 0
    for name, target in targets.items():
        assert sum(r.rate * r.tokens * r.membership[name] for r in rows) == pytest.approx(total * target / 4, rel=0.01)
        assert sum(r.copies * r.tokens * r.membership[name] for r in rows) == pytest.approx(total * target / 4, rel=0.15)


def test_posteriors_find_unlabelled_domains(docs):
    rows = mixing.mix(docs, {"a": 1, "b": 1, "c": 1}, "topic").join(docs.where("topic is null"), "doc_id").collect()
    right = [max("abc", key=lambda k: r.membership[k]) == max("abc", key=r.text.count) for r in rows]
    assert len(right) > 100 and sum(right) / len(right) > 0.95


def test_odd_inputs(docs):
    odd = docs.limit(3).union(docs.limit(1)).union(docs.sparkSession.createDataFrame(
        [(None, "a1 a2", "a"), (7, None, None), (8, "", "b"), (9, "c1 " * 20_000, "x")], docs.schema)).withColumn("rate", F.lit("x"))
    rows = mixing.mix(odd, {"a": 1.0, "b": 1.0}, "topic").collect()
    assert len(rows) == 7 and all(r.rate >= 0 and r.copies >= 0 for r in rows)
    assert mixing.mix(docs.limit(0), {"a": 1.0, "b": 1.0}, "topic").count() == 0
    assert {r.membership["a"] for r in mixing.mix(odd, {"a": 1.0}, "topic").collect()} == {1.0}
