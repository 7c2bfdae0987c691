"""Toxicity scores: held-out accuracy on stored texts, and odd inputs."""

from __future__ import annotations

import numpy as np

from tagpulse.llm import jobs, toxicity


def test_held_out_accuracy(spark, data_root):
    scores = jobs.toxicity_scores(spark, f"{data_root}/sf0.1")
    rows = scores.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").where("held_out").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == t] for t in (1, 0))
    assert len(toxic) > 50 and np.mean(toxic) > 0.75 and np.mean(clean) < 0.02


def test_learns_words_and_pairs_and_forgets_the_rest():
    draw = np.random.default_rng(0)
    texts = [" ".join(draw.choice(list("abcdefgh"), 30)) for _ in range(2000)]
    marked = [t + (" foul" if i % 4 == 0 else " not so" if i % 4 == 1 else " so not") for i, t in enumerate(texts)]
    model = toxicity.fit([toxicity.features(t) for t in marked], np.array([i % 4 < 2 for i in range(2000)], int))
    scores = model.score(["a b foul", "a b not so", "a b so not", "a b c"])
    assert scores[0] > 0.5 and scores[1] > 0.5 and scores[2] < 0.3 and len(model.places) < 400


def test_odd_inputs(spark, make_docs):
    # Invented words stand for toxic ones.
    labels = spark.createDataFrame([(i, int(i % 2), 1) for i in range(100)] + [(None, 1, 1), (3, None, 1), (3, 1, 0)], "doc_id bigint, toxic int, score int")
    docs = make_docs([("grobble " if i % 2 else "fine ") * 3 for i in range(100)] + [None, "", "grobble", "fine " * 50_000])
    docs = docs.withColumnRenamed("lang", "score").union(docs.limit(1)).union(docs.selectExpr("null", "text", "lang", "source", "n_chars").limit(1))
    rows = toxicity.score_documents(docs, labels).collect()
    assert len(rows) == 106 and all(0 <= r.score <= 1 for r in rows)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[102].predicted == 1 and by_id[103].score < by_id[102].score and by_id[100].score == by_id[101].score
    assert toxicity.score_documents(docs.limit(0), labels).count() == 0
    assert {r.score for r in toxicity.score_documents(docs, labels.limit(0)).collect()} == {0.0}
