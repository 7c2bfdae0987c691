"""Replay removal and the stored post archive. Posts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
from tagpulse.operators.archive import Archive

T0 = dt.datetime(2026, 1, 1)
SCHEMA = ("feed_offset bigint, arrived_at timestamp, tweet_id bigint, created_at timestamp, user_id string, "
          "screen_name string, lang string, lon double, lat double, text string")


def _post(offset, seconds, tweet_id, text="t"):
    return (offset, T0 + dt.timedelta(seconds=seconds), tweet_id, T0, "u", "n", "en", None, None, text)


def test_archive_merge_is_idempotent_and_order_free(spark, tmp_path):
    rows = [_post(10, 5, 1, "late"), _post(11, 3, 1, "early"), _post(12, 4, 2), _post(13, 4, None)]
    everything = spark.createDataFrame(rows, SCHEMA)
    whole = str(tmp_path / "whole")
    once = sorted(tuple(r) for r in Archive(spark, whole).merge(everything).collect())
    twice = sorted(tuple(r) for r in Archive(spark, whole).merge(everything).collect())
    assert once == twice
    split = str(tmp_path / "split")
    Archive(spark, split).merge(spark.createDataFrame(rows[:3], SCHEMA))
    overlapped = Archive(spark, split).merge(spark.createDataFrame(rows[1:], SCHEMA))
    assert sorted(tuple(r) for r in overlapped.collect()) == once
    by_id = {r["tweet_id"]: r for r in overlapped.collect()}
    assert by_id[1]["text"] == "early" and by_id[1]["deliveries"] == 2
    assert by_id[2]["deliveries"] == 1
    assert set(by_id) == {1, 2}


def test_withdrawn_posts_go_and_stay_away(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "purged"))
    posts = spark.createDataFrame([_post(i, i, i, f"text of {i}") for i in range(60)], SCHEMA)
    archive.merge(posts)
    before = archive._folders()
    ids = spark.createDataFrame([(7,), (7,), (1000,)], "tweet_id bigint")
    assert {r["tweet_id"] for r in archive.merge(posts.limit(0), ids).collect()} == set(range(60)) - {7}
    after = archive._folders()
    replaced = {before[key] for key in before if after[key] != before[key]}
    assert replaced and len({key[1] for key in before if after[key] != before[key]}) <= 2       # only touched buckets
    assert set(archive.superseded()) == replaced
    stored = archive._table("posts", after)                                                     # what is in use holds no such text
    assert stored.where("text = 'text of 7'").count() == 0 and stored.where("text = 'text of 8'").count() == 1
    late = spark.createDataFrame([_post(90, 1, 7, "text of 7"), _post(91, 1, 1000, "never"), _post(92, 99, 8, "replay")], SCHEMA)
    again = {r["tweet_id"]: r for r in archive.merge(late).collect()}
    assert set(again) == set(range(60)) - {7} and again[8]["deliveries"] == 2 and again[8]["text"] == "text of 8"


def test_a_merge_reads_the_stored_posts_once(spark, tmp_path, monkeypatch):
    archive = Archive(spark, str(tmp_path / "once"))
    bare = [(offset, None, tweet_id, *[None] * 6, "t") for offset, tweet_id in ((5, 4), (6, 5))]
    posts = spark.createDataFrame([_post(1, 1, 1), _post(2, 2, 2), _post(3, 3, 3), *bare], SCHEMA)
    archive.merge(posts, spark.createDataFrame([(2,), (4,), (None,)], "tweet_id bigint"))
    writer, plans = type(posts.write), []
    write = writer.parquet

    def parquet(self, *args, **options):
        plans.append(self._df._jdf.queryExecution().optimizedPlan().toString())
        return write(self, *args, **options)

    monkeypatch.setattr(writer, "parquet", parquet)
    again = archive.merge(posts, spark.createDataFrame([(3,)], "tweet_id bigint"))
    assert sorted((r["tweet_id"], r["deliveries"]) for r in again.collect()) == [(1, 1), (5, 1)]
    assert sum(len(re.findall(r"\bRelation \[", plan)) for plan in plans) == 1
    left = archive._table("posts", archive._folders()).where("withdrawn").drop("tweet_id", "withdrawn").distinct().collect()
    assert [set(r) for r in left] == [{None}]                   # withdrawn posts keep only their id
