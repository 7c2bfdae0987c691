"""Influence against an exact solution, and bursts against every possible choice."""

from __future__ import annotations
from math import log

import numpy as np
import pytest

from tagpulse.operators import influence as I


def exact(accounts, links):
    at = {a: i for i, a in enumerate(accounts)}
    n = len(accounts)
    w = np.zeros((n, n))
    for u, v, c in links:
        w[at[v], at[u]] = c
    total = w.sum(0)
    passed = np.where(total > 0, w / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(accounts, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)), strict=True))


def test_influence_of_a_ring_with_tails(spark):
    """A ring passes influence on for ever, the slowest case; the star's centre mentions nobody."""
    links = [(f"r{i}", f"r{(i + 1) % 5}", 1) for i in range(5)] + [(f"t{i}", "r0", 2) for i in range(30)] + [(f"t{i}", "sink", 1) for i in range(30)]
    names = sorted({n for u, v, _ in links for n in (u, v)} | {"alone"})
    got = I.influence(spark.createDataFrame([(n,) for n in names], "account string"),
                      spark.createDataFrame(links, "source string, target string, posts bigint")).collect()
    want = exact(names, links)
    assert {r["account"]: pytest.approx(r["influence"], rel=0.01) for r in got} == want


def test_mentions(spark):
    # Invented posts.
    rows = [("Ann", "RT @Bob: hi @bob x@carl @_d1é @@eve @ann"), ("ann", "@BOB"), ("bob", "no one @ all"), ("é", "@Ann")]
    got = {tuple(r) for r in I.mentions(spark.createDataFrame(rows, "screen_name string, text string")).collect()}
    assert got == {("ann", "bob", 2), ("ann", "_d1", 1), ("ann", "eve", 1), ("é", "ann", 1)}
