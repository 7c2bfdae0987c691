"""Quality scores: held-out accuracy on stored texts, and odd inputs."""

from __future__ import annotations

from zlib import crc32

import numpy as np

from tagpulse.llm import jobs, quality


def test_held_out_accuracy(spark, sf001):
    scores = jobs.quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scores.join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    good = [r.predicted == r.quality for r in rows]
    assert len(good) > 50 and np.mean(good) > 0.95
    bad = [r.predicted == 0 for r in rows if r.quality == 0]
    assert np.mean(bad) > 0.8
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in scores.limit(200).collect())


def test_learns_without_negatives():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(1, 0.5, (3000, 2)), rng.normal(-1, 0.5, (3000, 2))
    model = quality.fit(good[:1000], np.vstack([good[1000:], bad[:1000]]), prior=2 / 3)
    assert (model.score(good) > 0.5).mean() > 0.95 and (model.score(bad[1000:]) < 0.5).mean() > 0.95


def test_odd_inputs(spark, make_docs):
    labels = spark.createDataFrame([(0, 1), (1, 1), (1, 0), (None, 1), (3, None)], "doc_id bigint, quality int")
    docs = make_docs([None, "", "Plain words make a text.", "### $$$ &&&", "word " * 30_000]).withColumnRenamed("lang", "score")
    docs = docs.union(docs.limit(1)).union(docs.selectExpr("null", "text", "score", "source", "n_chars").limit(1))
    rows = quality.score_documents(docs, labels).collect()
    assert len(rows) == 7 and all(0 <= r.score <= 1 for r in rows)
    assert quality.score_documents(docs.limit(0), labels).count() == 0
    unlearned = quality.score_documents(docs, labels.limit(0)).collect()
    assert {r.score for r in unlearned} == {1.0}
    assert quality.keep_good(docs, labels.limit(0)).columns == docs.columns
