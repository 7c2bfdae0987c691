"""Vector codes against plain k-means, odd rows included."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tagpulse.llm import codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def plain(rows, entries, rounds=4, parts=4):
    """The same result by comparing every part with every entry."""
    rows = [r for r in rows if r[1] is not None and all(v is not None and np.isfinite(v) for v in r[1])]
    x = np.floor(np.array([np.float32(r[1]) for r in rows], float) * 1024).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    chosen, books = [], []
    error = np.zeros(len(rows), np.int64)
    for part in np.split(x, parts, axis=1):
        book = part[order[:entries]].copy()
        for turn in range(rounds + 1):
            own = ((part[:, None] - book[None]) ** 2).sum(2).argmin(1)
            if turn < rounds:
                for e in set(own.tolist()):
                    mine = part[own == e]
                    book[e] = mine.sum(0) // len(mine)
        error += ((part - book[own]) ** 2).sum(1)
        chosen.append(own)
        books.append(book)
    sha = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    by_label = {}
    for r, e in zip(rows, error.tolist(), strict=True):
        by_label[r[2]] = by_label.get(r[2], 0) + e
    return sorted((r[0], "".join(f"{c[i]:02x}" for c in chosen), int(error[i]), by_label[r[2]], sha) for i, r in enumerate(rows))


def made(n, size=8, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (12, size))
    x = centres[rng.integers(0, 12, n)] + rng.normal(0, 0.05, (n, size))
    x[: n // 3] = x[0]  # a large group of copies
    return [(i * 3, v.tolist(), int(i % 5) if i % 7 else None, "x") for i, v in enumerate(x)]


@pytest.mark.parametrize("scale", [1, 1000])
def test_equals_plain_comparison(spark, scale):
    rows = [(i, [v * scale for v in vec], *rest) for i, vec, *rest in made(1200)]
    rows += [(5001, None, 1, "x"), (5002, [1.0, None] * 4, 1, "x"), (5003, [float("nan")] * 8, 1, "x"), (5004, [float("inf")] * 8, 1, "x")]
    got = codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=32)
    assert sorted(map(tuple, got.collect())) == plain(rows, 32)


def test_tree_keeps_every_point_and_its_sums():
    points = np.random.default_rng(1).integers(-500, 500, (3000, 4))
    balls = codes.grow(points)
    assert sorted(balls.order) == list(range(3000)) and len(balls.start) > 20
    for i in range(len(balls.start)):
        inside = points[balls.order[balls.start[i]:balls.end[i]]]
        assert (inside.sum(0) == balls.sums[i]).all()
        assert np.sqrt(((inside - balls.centre[i]) ** 2).sum(1)).max() <= balls.reach[i] + 1e-9
    owned = [ball for ball, _, _ in codes.owners(balls, points, np.array([[-400] * 4, [400] * 4])) if ball is not None]
    assert owned


def test_other_lengths_few_rows_and_none(spark):
    rows = [(1, [0.5] * 8, 1, "x"), (2, [0.25] * 8, 1, "x"), (2, [0.25] * 8, 1, "x"), (3, [1.0, 2.0, 3.0], None, "x"), (4, [], None, "x"), (None, [1e30] * 8, None, "x")]
    got = {r.vec_id: r for r in codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 5 and all(r.error == 0 for r in got.values()) and got[1].code == "00000000" and got[2].code == "01010101"
    assert codes.compress(spark.createDataFrame([], SCHEMA)).count() == 0
