"""Posting sessions against a plain statement of the rule. The posts written here are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

from tagpulse.operators import windows as W
from tagpulse.plans import common
from tagpulse.streaming import jobs

T0 = dt.datetime(2026, 1, 1)
GAP = dt.timedelta(minutes=10)


def plain(rows):
    """``rows`` of (user_id, created_at)."""
    found = []
    for user, created in sorted(r for r in rows if None not in r):
        if found and found[-1][0] == user and created - found[-1][2] <= GAP:
            found[-1][2], found[-1][3] = created, found[-1][3] + 1
        else:
            found.append([user, created, created, 1])
    return sorted(map(tuple, found))


def test_the_gap_itself_still_joins(spark):
    draw = random.Random(0)
    rows = [(draw.choice("abc"), T0 + dt.timedelta(minutes=draw.randrange(2000))) for _ in range(400)]
    rows += [("edge", T0), ("edge", T0 + GAP), ("edge", T0 + 2 * GAP + dt.timedelta(microseconds=1)), (None, T0), ("edge", None)]
    got = W.sessions(spark.createDataFrame(rows, "user_id string, created_at timestamp")).collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_a_late_post_joins_two_sessions_and_replays_count_once(spark, tmp_path):
    folder = str(tmp_path / "data")
    def write(*posts):
        rows = [(offset, T0 + dt.timedelta(hours=offset), json.dumps({
            "id": i, "text": "x", "created_at": (T0 + dt.timedelta(minutes=m)).strftime("%a %b %d %H:%M:%S +0000 %Y"), "user": {"id": 5}})) for offset, i, m in posts]
        spark.createDataFrame(rows, "feed_offset bigint, arrived_at timestamp, value string").write.mode("append").parquet(f"{folder}/feed_messages.parquet")
    write((1, 1, 0), (2, 2, 18))
    assert [r["posts"] for r in jobs.posting_sessions(spark, folder).collect()] == [1, 1]
    write((3, 3, 9), (4, 1, 0))
    got = jobs.posting_sessions(spark, folder).collect()
    assert [tuple(r) for r in got] == [("5", T0, T0 + dt.timedelta(minutes=18), 3)]


def test_stored_feed(spark, sf0001):
    kept = jobs._earliest(common.posts(spark, sf0001, ("tweet_id", "arrived_at", "user_id", "created_at")))
    assert sorted(map(tuple, jobs.posting_sessions(spark, sf0001).collect())) == plain([(r["user_id"], r["created_at"]) for r in kept.collect()])
