"""Approximate jobs stay within their stated error bounds against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagpulse.plans import approx, trends, windows
from tagpulse.operators import lines as L
from tagpulse.plans import common


def test_distinct_hashtags_per_window(spark, sf001):
    est = {r["window_start"]: r["distinct_hashtags"] for r in approx.approx_distinct_hashtags(spark, sf001).collect()}
    tags = L.hashtag_extract(L.line_split(common.posts(spark, sf001, ("arrived_at", "text")),
                                          ("feed_offset", "arrived_at")), ("arrived_at",))
    # Brute force: every occurrence copied into each of its 12 windows.
    exact_rows = (tags.groupBy(F.window("arrived_at", "60 seconds", "5 seconds").start.alias("w"))
                  .agg(F.count_distinct("hashtag").alias("n")).collect())
    exact = {r["w"]: r["n"] for r in exact_rows}
    assert set(est) == set(exact)
    errors = [abs(est[w] - exact[w]) / exact[w] for w in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_hashtag_reach_estimates(spark, sf001):
    est = {r["hashtag"]: (r["occurrences"], r["est_authors"]) for r in approx.approx_hashtag_reach(spark, sf001).collect()}
    exact = {r["hashtag"]: (r["occurrences"], r["authors"]) for r in trends.hashtag_reach(spark, sf001).collect()}
    assert set(est) == set(exact)
    errors = []
    for tag, (occ, authors) in exact.items():
        assert est[tag][0] == occ
        assert abs(est[tag][1] - authors) <= 0.15 * authors + 1
        errors.append(abs(est[tag][1] - authors) / max(authors, 1))
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_hitters_bounds(spark, sf001):
    share, error = 0.001, 0.0001
    exact = {r["hashtag"]: r["hashtag_count"] for r in trends.hashtag_count(spark, sf001).collect()}
    n = sum(exact.values())
    got = {r["hashtag"]: r["est_count"] for r in approx.approx_heavy_hitters(spark, sf001, share, error).collect()}
    for tag, count in exact.items():
        if count >= share * n:
            assert tag in got
    for tag, est in got.items():
        assert exact[tag] >= (share - error) * n
        assert abs(est - exact[tag]) <= error * n


def test_heavy_hitters_with_few_counters(spark, sf001):
    # A coarse error makes the sketches drop counters; the bounds still hold.
    share, error = 0.01, 0.005
    exact = {r["hashtag"]: r["hashtag_count"] for r in trends.hashtag_count(spark, sf001).collect()}
    n = sum(exact.values())
    got = {r["hashtag"]: r["est_count"] for r in approx.approx_heavy_hitters(spark, sf001, share, error).collect()}
    assert {t for t, c in exact.items() if c >= share * n} <= set(got)
    for tag, est in got.items():
        assert exact[tag] >= (share - error) * n and abs(est - exact[tag]) <= error * n


def test_windowed_top_bounds(spark, sf001):
    e = 0.001
    got = approx.approx_windowed_top(spark, sf001, error=e).collect()
    stats = windows.sliding_window(spark, sf001).collect()
    exact, totals = {}, {}
    for r in stats:
        exact[(r["window_start"], r["hashtag"])] = (r["hashtag_count"], r["hashtag_sentiment_score"])
        totals[r["window_start"]] = totals.get(r["window_start"], 0) + r["hashtag_count"]
    tenth = {}
    for w in totals:
        counts = sorted((c for (ws, _), (c, _) in exact.items() if ws == w), reverse=True)
        tenth[w] = counts[9] if len(counts) >= 10 else 0
    listed = {}
    for r in got:
        w, tag = r["window_start"], r["hashtag"]
        listed.setdefault(w, set()).add(tag)
        c, s = exact[(w, tag)]
        assert c >= tenth[w] - e * totals[w]
        assert abs(r["est_count"] - c) <= e * totals[w]
        assert abs(r["est_score"] - s) <= 5 * e * totals[w]
    for (w, tag), (c, _) in exact.items():
        if c > tenth[w] + e * totals[w]:
            assert tag in listed[w]
