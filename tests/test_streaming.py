"""Streaming jobs: equal to their batch forms, resumable, and exactly once.

The feeds, lines and lexicon written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest

from helpers import bag, spark_bag
from tagpulse.functions import scoring
from tagpulse.plans import windows as batch
from tagpulse.session import job_dir
from tagpulse.streaming import jobs, state

T0 = dt.datetime(2024, 1, 1)
LEXICON = {"good": 3, "bad": -3, "win": 4, "fine": 2, "okay": 1, "vile": -5}
FEED_SCHEMA = "feed_offset bigint, arrived_at timestamp, value string"


def _msg(i, created, text, lang="en"):
    return json.dumps({"id": 1000 + i, "created_at": created.strftime("%a %b %d %H:%M:%S +0000 %Y"),
                       "text": text, "lang": lang, "user": {"id": 7, "screen_name": "ann"}})


def _write_feed(spark, folder, rows, mode="errorifexists"):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode(mode).parquet(f"{folder}/feed_messages.parquet")


def _write_lexicon(spark, folder):
    spark.createDataFrame([("base.json", json.dumps(LEXICON))], "file_name string, body string") \
        .write.parquet(f"{folder}/lexicon_files.parquet")


def _rows(spec, start=0):
    out = []
    for n, (t, text) in enumerate(spec):
        ts = T0 + dt.timedelta(seconds=t)
        out.append((start + n, ts, _msg(start + n, ts, text)))
    return out


FIRST = [(0, "good #a"), (4, "bad #b"), (5, "win #a"), (59, "fine #a"), (60, "okay #b")]
SECOND = [(200, "tick #c"), (201, "good\n#c #C")]


@pytest.fixture()
def feed_dir(spark, tmp_path):
    folder = str(tmp_path / "data")
    _write_lexicon(spark, folder)
    rows = _rows(FIRST)
    rows.append(rows[0])          # a re-delivered copy of a row
    rows.append((99, T0, "{\"text\": 12}"))  # a bad message
    _write_feed(spark, folder, rows)
    return folder


def test_windowed_stream_matches_batch_and_resumes(spark, feed_dir):
    first = spark_bag(jobs.windowed_top_hashtags(spark, feed_dir))
    assert first == spark_bag(batch.windowed_top_hashtags(spark, feed_dir))
    cells = {(r[0], r[3]): (r[4], r[5]) for r in jobs.windowed_top_hashtags(spark, feed_dir).collect()}
    assert cells[(T0 - dt.timedelta(seconds=55), "#a")] == (1, 3)
    assert cells[(T0, "#a")] == (3, 9)
    assert len({k[0] for k in cells}) == 24
    # Rerunning resumes from the checkpoint and repeats nothing.
    assert spark_bag(jobs.windowed_top_hashtags(spark, feed_dir)) == first
    # New input is picked up on the next run, with no window lost or doubled.
    _write_feed(spark, feed_dir, _rows(SECOND, start=50), mode="append")
    resumed = spark_bag(jobs.windowed_top_hashtags(spark, feed_dir))
    assert resumed == spark_bag(batch.windowed_top_hashtags(spark, feed_dir))
    assert sum(resumed.values()) > sum(first.values())


def test_sliding_window_counts_each_occurrence_twelve_times(spark, feed_dir):
    stats = jobs.sliding_window(spark, feed_dir).collect()
    assert sum(r["hashtag_count"] for r in stats) == 12 * 5


def test_quarantine_stream_keeps_bad_rows(spark, feed_dir):
    jobs.windowed_top_hashtags(spark, feed_dir)
    root = job_dir(spark, "windowed_top_hashtags", feed_dir, "base.json", 10, ())
    bad = jobs.read_quarantine(spark, f"{root}/quarantine").collect()
    assert [(r["feed_offset"], r["reason"]) for r in bad] == [(99, "non_string_text")]


def test_report_and_panes(spark, feed_dir):
    report = jobs.leaderboard_report(spark, feed_dir).collect()
    assert all(r["header"] == "------------------ " + r["window_end"].strftime("%d/%m/%Y %H:%M:%S")
               + " ------------------" for r in report)
    panes = spark_bag(jobs.micro_batch(spark, feed_dir))
    assert panes == spark_bag(batch.micro_batch(spark, feed_dir))


def test_late_post_corrects_an_event_time_window(spark, tmp_path):
    folder = str(tmp_path / "late")
    _write_lexicon(spark, folder)
    _write_feed(spark, folder, _rows([(0, "good #a"), (100, "bad #b")]))
    jobs.event_time_trends(spark, folder)
    # A post created at the start arrives in a later batch, long after its window was written.
    late = [(500, T0 + dt.timedelta(seconds=300), _msg(500, T0 + dt.timedelta(seconds=1), "vile #late"))]
    _write_feed(spark, folder, late, mode="append")
    result = spark_bag(jobs.event_time_trends(spark, folder))
    assert result == spark_bag(batch.event_time_trends(spark, folder))
    told = jobs.emitted_windows(spark, job_dir(spark, "event_time_trends", folder, "base.json", 10, ())).collect()
    assert {r["hashtag"] for r in told if r["window_start"] == T0} == {"#a", "#late"}


@pytest.fixture()
def one_file_a_batch(spark):
    spark.conf.set("spark.tagpulse.maxFilesPerTrigger", "1")
    yield
    spark.conf.unset("spark.tagpulse.maxFilesPerTrigger")


def test_no_row_is_too_late(spark, tmp_path, one_file_a_batch):
    """Files out of arrival order, one per micro-batch, and a late file after a first run."""
    folder = str(tmp_path / "unordered")
    _write_lexicon(spark, folder)
    copies = _rows([(9000, "good #now"), (9001, "win #now")], start=50)
    _write_feed(spark, folder, copies)
    _write_feed(spark, folder, copies[:1] + _rows([(10, "bad #old")], start=10) + [(11, T0, "not a message")], mode="append")
    names = ("windowed_top_hashtags", "sliding_window", "micro_batch", "leaderboard_report", "event_time_trends",
             "stream_dedup_trends")
    for late in (False, True):
        if late:
            _write_feed(spark, folder, _rows([(2, "vile #late")], start=2) + [(3, T0, "{}")], mode="append")
        for name in names:
            assert spark_bag(getattr(jobs, name)(spark, folder)) == spark_bag(getattr(batch, name)(spark, folder)), name
        lines = sorted(r["line"] for r in jobs.keyword_relay(spark, folder, ("old", "late", "now")).collect())
        assert lines == sorted(["good #now", "win #now", "bad #old"] + ["vile #late"] * late)
        root = job_dir(spark, "windowed_top_hashtags", folder, "base.json", 10, ())
        bad = [r["feed_offset"] for r in jobs.read_quarantine(spark, f"{root}/quarantine").collect()]
        assert sorted(bad) == [3] * late + [11]


def test_replay_in_a_later_batch_counts_once(spark, tmp_path, one_file_a_batch):
    folder = str(tmp_path / "replayed")
    _write_lexicon(spark, folder)
    first = _msg(1, T0, "good #a")
    _write_feed(spark, folder, [(5, T0 + dt.timedelta(days=3), first)])
    _write_feed(spark, folder, [(9, T0 + dt.timedelta(seconds=3), first)], mode="append")
    got = jobs.stream_dedup_trends(spark, folder).collect()
    assert len(got) == 12 and {r["hashtag_count"] for r in got} == {1}
    assert max(r["window_start"] for r in got) == T0


def test_large_lexicons_give_the_same_rows(spark, feed_dir, monkeypatch):
    folder = feed_dir
    rows = [(i, T0 + dt.timedelta(seconds=i), line) for i, line in enumerate(["good #a bad", "#b", "", "win #a"])]
    spark.createDataFrame(rows, "line_seq bigint, received_at timestamp, line string").write.parquet(f"{folder}/text_lines.parquet")
    names = ("windowed_top_hashtags", "line_stream_trends")
    expected = {name: spark_bag(getattr(batch, name)(spark, folder)) for name in names}
    monkeypatch.setattr(scoring, "INLINE_LIMIT", 2)
    for name in names:
        assert sum(expected[name].values()) > 0
        assert spark_bag(getattr(batch, name)(spark, folder)) == expected[name]
        assert spark_bag(getattr(jobs, name)(spark, folder)) == expected[name]


def test_listed_posts_are_those_a_watermark_stream_drops(spark, tmp_path):
    """One file per batch through Spark's own watermark, against the computed list."""
    folder = str(tmp_path / "watermark")
    created = [[0, 5], [100, 3], [4, 99], [200, 101, 80], [150, 95, 60, 201], [300, 185, 195]]
    schema = "feed_offset bigint, created_at timestamp"
    posts, offset = [], 0
    for number, seconds in enumerate(created):
        rows = []
        for s in seconds:
            rows.append((offset, T0 + dt.timedelta(seconds=s)))
            offset += 1
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)                       # files are taken in the order of their times
        posts += [(number, *row) for row in rows]
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
              .withWatermark("created_at", "10 seconds").dropDuplicates(["feed_offset", "created_at"]))
    kept = str(tmp_path / "kept")
    stream.writeStream.format("parquet").option("path", kept).option("checkpointLocation", str(tmp_path / "c")) \
        .trigger(availableNow=True).start().awaitTermination()
    missing = set(range(offset)) - {r["feed_offset"] for r in spark.read.parquet(kept).collect()}
    frame = spark.createDataFrame([(b, o, o, c, c) for b, o, c in posts],
                                  "_batch bigint, feed_offset bigint, tweet_id bigint, created_at timestamp, arrived_at timestamp")
    assert {r["feed_offset"] for r in batch.late_posts(frame, 10).collect()} == missing != set()


def test_relays_write_lines_once(spark, feed_dir):
    lines = sorted(r["line"] for r in jobs.location_relay(spark, feed_dir, boxes=[(-180, -90, 180, 90)],
                                                          combine="any").collect())
    assert lines == sorted(["good #a", "bad #b", "win #a", "fine #a", "okay #b"])
    again = sorted(r["line"] for r in jobs.location_relay(spark, feed_dir, boxes=[(-180, -90, 180, 90)],
                                                          combine="any").collect())
    assert again == lines


def test_line_source_and_line_trends(spark, tmp_path):
    folder = str(tmp_path / "lines")
    _write_lexicon(spark, folder)
    rows = [(i, T0 + dt.timedelta(seconds=s), line)
            for i, (s, line) in enumerate([(0, "good #a"), (1, ""), (2, "bad #a\r"), (70, "#b")])]
    spark.createDataFrame(rows, "line_seq bigint, received_at timestamp, line string") \
        .write.parquet(f"{folder}/text_lines.parquet")
    assert sorted(tuple(r) for r in jobs.line_stream_source(spark, folder).collect()) == sorted(rows)
    got = spark_bag(jobs.line_stream_trends(spark, folder))
    assert got == spark_bag(batch.line_stream_trends(spark, folder))
    assert bag([(T0, T0 + dt.timedelta(seconds=60), 1, "#a", 2, 0)]) <= got


def test_stream_dedup_keeps_the_earliest_delivery(spark, tmp_path):
    folder = str(tmp_path / "replays")
    _write_lexicon(spark, folder)
    created = T0
    replayed = _msg(1, created, "good #a")
    rows = [(5, T0 + dt.timedelta(seconds=70), replayed),   # the later delivery comes first in the file
            (9, T0 + dt.timedelta(seconds=3), replayed),
            (7, T0 + dt.timedelta(seconds=4), json.dumps({"text": "bad #b"}))]   # no id: always kept
    _write_feed(spark, folder, rows)
    got = spark_bag(jobs.stream_dedup_trends(spark, folder))
    assert got == spark_bag(batch.stream_dedup_trends(spark, folder))
    starts = {r[0] for r in jobs.stream_dedup_trends(spark, folder).collect() if r[3] == "#a"}
    assert min(starts) == T0 - dt.timedelta(seconds=55) and max(starts) == T0


def test_a_stream_carries_only_the_columns_it_stores(spark, tmp_path):
    folder, root, seen = str(tmp_path / "narrow"), str(tmp_path / "job"), []
    _write_feed(spark, folder, [(1, T0, _msg(1, T0, "#a")), (1, T0, _msg(1, T0, "#a")), (2, T0, "broken")])   # made up for the test

    def store(posts, batch_id):
        seen.append((posts.collect(), posts._jdf.queryExecution().analyzed().toString()))

    state.run_to_end(jobs.feed_writer(jobs.feed_source(spark, folder), root, store, ("tweet_id", "text")))
    assert [tuple(r) for rows, _ in seen for r in rows] == [(1001, "#a")]
    assert all("screen_name" not in plan for _, plan in seen)
    assert [tuple(r) for r in jobs.read_quarantine(spark, f"{root}/quarantine").collect()] == [(2, T0, "broken", "invalid_json")]


def test_follower_stream_matches_batch_where_followers_exist(spark, data_root):
    import os
    data_dir = os.path.join(data_root, "sf0.1")
    got = spark_bag(jobs.follower_trends(spark, data_dir))
    assert got == spark_bag(batch.follower_trends(spark, data_dir))
    assert sum(got.values()) > 0


def test_streams_match_batch_on_odd_rows(spark, odd):
    from tagpulse.plans import ingest
    assert spark_bag(jobs.windowed_top_hashtags(spark, odd)) == spark_bag(batch.windowed_top_hashtags(spark, odd))
    assert spark_bag(jobs.location_trends(spark, odd)) == spark_bag(batch.location_trends(spark, odd))
    assert spark_bag(jobs.event_time_trends(spark, odd)) == spark_bag(batch.event_time_trends(spark, odd))
    root = job_dir(spark, "windowed_top_hashtags", odd, "base.json", 10, ())
    streamed = spark_bag(jobs.read_quarantine(spark, f"{root}/quarantine"))
    assert streamed == spark_bag(ingest.bad_record_quarantine(spark, odd))


def test_relay_lines_are_the_split_texts(spark, odd):
    from tagpulse.operators import selection as S
    from tagpulse.plans import common
    from tagpulse.operators import lines as Lines
    expected = Lines.line_split(S.feed_filter(common.posts(spark, odd)), ("feed_offset",)).select("line")
    assert spark_bag(jobs.location_relay(spark, odd)) == spark_bag(expected)


FOLLOWERS = "page_id bigint, account string, page_no int, fetched_at timestamp, next_cursor bigint, ids array<bigint>"


@pytest.mark.parametrize("follow,select", [
    (jobs.follow_windowed_top_hashtags, {}),
    (jobs.follow_keyword_trends, {"terms": ("good", "okay")}),
    (jobs.follow_location_trends, {"boxes": ((-180, -90, 180, 90),), "combine": "any"}),
    (jobs.follow_follower_trends, {"account": "ann"})])
def test_long_running_streams_start_resume_and_stop(spark, feed_dir, tmp_path, follow, select):
    spark.createDataFrame([(1, "ann", 0, T0, 0, [7])], FOLLOWERS).write.parquet(f"{feed_dir}/follower_pages.parquet")
    root = str(tmp_path / "live")
    source = jobs.feed_source(spark, feed_dir)
    for more in ([], _rows(SECOND, start=50)):
        if more:
            _write_feed(spark, feed_dir, more, mode="append")
        query = follow(spark, feed_dir, root, source=source, trigger="1 second", **select)
        query.processAllAvailable()
        query.stop()
    told = jobs.emitted_windows(spark, root)
    if follow is jobs.follow_keyword_trends:
        final = batch.keyword_trends(spark, feed_dir, ("good", "okay"))
    else:
        final = batch.windowed_top_hashtags(spark, feed_dir)
    told, final = spark_bag(told), spark_bag(final)
    assert told and told <= final
    last = max(r[1] for r in told.elements())
    assert all(r[1] > last for r in (final - told).elements())     # only windows still open are missing


def test_backlog_in_bounded_micro_batches(spark, tmp_path):
    folder = str(tmp_path / "backlog")
    _write_lexicon(spark, folder)
    for part in range(3):
        _write_feed(spark, folder, _rows([(10 * part, f"good #t{part}")], start=10 * part), mode="append")
    spark.conf.set("spark.tagpulse.maxFilesPerTrigger", "1")
    try:
        got = spark_bag(jobs.windowed_top_hashtags(spark, folder))
    finally:
        spark.conf.unset("spark.tagpulse.maxFilesPerTrigger")
    assert got == spark_bag(batch.windowed_top_hashtags(spark, folder))
