"""Linked vectors against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tagpulse.llm import vectors


def plain(rows, cosine):
    """n_links and component_id of every row by comparing all pairs."""
    good = {i: np.array(v, float) for i, v in rows
            if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = sorted(good)
    x = np.zeros((len(ids), 2 * 16))
    for at, i in enumerate(ids):      # lengths 16 and 2 use columns of their own
        start = 0 if len(good[i]) == 16 else 16
        x[at, start:start + len(good[i])] = good[i] / np.linalg.norm(good[i])
    linked = x @ x.T >= cosine
    np.fill_diagonal(linked, False)
    root = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, b in zip(*np.nonzero(linked), strict=True):
            low = min(root[ids[a]], root[ids[b]])
            if root[ids[a]] != low or root[ids[b]] != low:
                root[ids[a]] = root[ids[b]] = low
                changed = True
    links = {i: 0 for i, _ in rows} | dict(zip(ids, linked.sum(1).tolist(), strict=True))
    return {i: (links[i], root[i], root[i] == i) for i, _ in rows}


@pytest.mark.parametrize("spread,block", [(0.05, 4096), (0.12, 60), (1.0, 60)])
def test_equals_brute_force(spark, spread, block):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(6, 16))
    x = centres[rng.integers(0, 6, 500)] + spread * rng.normal(size=(500, 16))
    x[100:140] = x[100]
    x[140:150] = 3 * x[100]
    rows = [(int(i), v.tolist()) for i, v in enumerate(np.float32(x))]
    rows += [(800, [1.0, 2.0]), (801, [2.0, 4.0]), (802, [2.0, -1.0])]      # another length
    rows += [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] + [1.0] * 15), (904, [None] + [1.0] * 15),
             (905, [float("inf")] + [1.0] * 15)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "1 as links")
    got = vectors.link_vectors(frame, 0.95, block=block).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == plain(rows, 0.95)
    assert len(got) == len(rows)


def test_trees_skip_and_include_whole_balls():
    rng = np.random.default_rng(2)
    x = vectors.units(np.repeat(rng.normal(size=(5, 8)), 400, 0) + 0.01 * rng.normal(size=(2000, 8)))
    tree = vectors.nest(x, np.arange(2000))
    assert len(tree.inside) > 1
    links = vectors.Links(np.ones(2000, np.int64))
    vectors.walk(x, links, tree, tree, 0.95)
    links.settle()
    assert (links.counts == 399).all() and set(links.parent.tolist()) == {0, 400, 800, 1200, 1600}


def test_vectors_that_meet_many_blocks_are_sent_in_parts():
    x = np.random.default_rng(3).normal(size=(300, 4))
    batch = pa.RecordBatch.from_pydict({"vec_id": np.arange(300), "copies": np.ones(300, int), "embedding": list(x)})
    one_ball = lambda units: (np.zeros(len(units), int), np.zeros((len(units), 1), bool))
    sent = list(vectors.deal([batch], one_ball, np.array([400]), np.array([1])))
    assert sum(map(len, sent)) == 300 * 401 and max(map(len, sent)) <= vectors.PART
    assert np.array_equal(vectors._unpack(sent[0].column("packed").to_pylist()[:1], 4)[0], x[0])


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vectors.link_vectors(empty).count() == 0
    rows = [(1, [0.0, 0.0]), (2, None), (None, [1.0, 0.0]), (3, [1.0]), (4, [1.0, 0.0]), (5, [2.0, 0.0]), (5, [2.0, 0.0])]
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in got) == [
        (0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 2, 4), (5, 2, 4), (5, 2, 4)]
