"""Window jobs against brute-force recomputation over the same posts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from tagpulse.operators import lines as L
from tagpulse.plans import common, windows


def _occurrences(spark, data_dir):
    src = common.posts(spark, data_dir, ("arrived_at", "text"))
    rows = L.hashtag_extract(L.line_split(src, ("feed_offset", "arrived_at")), ("arrived_at",)).collect()
    return [(r["arrived_at"], r["hashtag"]) for r in rows]


def _window_counts(occ):
    counts = defaultdict(Counter)
    for ts, tag in occ:
        pane = dt.datetime.fromtimestamp(int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) // 5 * 5,
                                         dt.timezone.utc).replace(tzinfo=None)
        for j in range(12):
            counts[pane - dt.timedelta(seconds=5 * j)][tag] += 1
    return counts


def test_velocity_matches_brute_force(spark, sf0001):
    counts = _window_counts(_occurrences(spark, sf0001))
    expected = {}
    for w, c in counts.items():
        prev = counts.get(w - dt.timedelta(seconds=5), Counter())
        rising = sorted(((c[t] - prev[t], t) for t in c if c[t] - prev[t] > 0), key=lambda x: (-x[0], x[1]))[:10]
        for rank, (g, t) in enumerate(rising, 1):
            expected[(w, t)] = (rank, c[t], prev[t], g)
    got = {(r["window_start"], r["hashtag"]): (r["rank"], r["hashtag_count"], r["previous_count"], r["growth"])
           for r in windows.hashtag_velocity(spark, sf0001).collect()}
    assert got == expected


def test_every_occurrence_is_in_twelve_windows(spark, sf0001):
    occ = _occurrences(spark, sf0001)
    stats = windows.sliding_window(spark, sf0001).collect()
    assert sum(r["hashtag_count"] for r in stats) == 12 * len(occ)


def test_watermark_drops_match_brute_force(spark, sf001):
    posts = common.posts(spark, sf001, ("tweet_id", "created_at", "arrived_at")).collect()
    posts = [p for p in posts if p["created_at"] is not None]

    def micros(ts):
        return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)

    latest = {}
    for p in posts:
        b = micros(p["arrived_at"]) // 5_000_000
        latest[b] = max(latest.get(b, p["created_at"]), p["created_at"])
    expected = set()
    for p in posts:
        b = micros(p["arrived_at"]) // 5_000_000
        # Late rows meet the watermark that held before the previous batch.
        earlier = [latest[k] for k in sorted(k for k in latest if k < b)[:-1]]
        if earlier and micros(p["created_at"]) <= micros(max(earlier)) - 10_000_000:
            expected.add(p["feed_offset"])
    got = {r["feed_offset"] for r in windows.watermark_dropped_posts(spark, sf001).collect()}
    assert got == expected and expected
