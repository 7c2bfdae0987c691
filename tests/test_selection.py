"""Selections: tracked terms, boxes, languages, follower pages and the follower semi join.

All posts, accounts and ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagpulse.operators import selection as S

T0 = dt.datetime(2026, 1, 1)


def _texts(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "feed_offset bigint, text string")


def test_track_terms_use_word_boundaries(spark):
    texts = ["Spark!", "#spark", "@spark", "sparkle", "spark_x", None, "big SPARK day"]
    kept = {r["text"] for r in S.track_filter(_texts(spark, texts), ["spark"]).collect()}
    assert kept == {"Spark!", "#spark", "@spark", "big SPARK day"}


def test_term_without_letters_is_a_substring_test(spark):
    kept = {r["text"] for r in S.track_filter(_texts(spark, ["a#b", "ab", "#"]), ["#"]).collect()}
    assert kept == {"a#b", "#"}


def test_boxes_include_edges_and_need_a_point(spark):
    pts = [(0.0, 0.0), (-130.0, -20.0), (100.0, 50.0), (100.1, 0.0), (0.0, 51.0), (None, None), (None, 1.0)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "feed_offset bigint, lon double, lat double")
    kept = sorted(r["feed_offset"] for r in S.bbox_filter(df).collect())
    assert kept == [0, 1, 2]


def test_language_is_exact_and_null_never_matches(spark):
    df = spark.createDataFrame([(1, "en"), (2, "EN"), (3, None), (4, "und")], "feed_offset bigint, lang string")
    assert [r[0] for r in S.language_filter(df, ["en"]).collect()] == [1]
    assert sorted(r[0] for r in S.language_filter(df, ["en", "und"]).collect()) == [1, 4]


def test_feed_filter_all_and_any(spark):
    rows = [(1, "en", 0.0, 0.0, "#a"), (2, "en", None, None, "#a"), (3, "en", 0.0, 0.0, "a"),
            (4, "fr", 0.0, 0.0, "#a"), (5, "en", None, None, "a")]
    df = spark.createDataFrame(rows, "feed_offset bigint, lang string, lon double, lat double, text string")
    assert sorted(r[0] for r in S.feed_filter(df).collect()) == [1]
    assert sorted(r[0] for r in S.feed_filter(df, combine="any").collect()) == [1, 2, 3]


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, account string, page_no int, fetched_at timestamp, "
                                       "next_cursor bigint, ids array<bigint>")


def test_follower_cap_is_tested_after_whole_pages(spark):
    pages = _pages(spark, [(1, "acct", 0, T0, 1, [1, 2, 3]), (2, "acct", 1, T0, 2, [4, 5, 6]),
                           (3, "acct", 2, T0, 0, [7, 8, 9])])
    def ids(cap):
        return [int(r["follower_id"]) for r in S.follower_ids(pages, "acct", cap).orderBy("page_no", "position").collect()]
    assert ids(4) == [1, 2, 3, 4, 5, 6]
    assert ids(3) == [1, 2, 3]
    assert ids(0) == [1, 2, 3]
    assert ids(100) == list(range(1, 10))
    assert S.follower_ids(pages, "nobody", 10).count() == 0


def test_latest_fetch_of_a_page_wins(spark):
    later = T0 + dt.timedelta(minutes=1)
    pages = _pages(spark, [(1, "acct", 0, T0, 1, [1, 2]), (5, "acct", 0, later, 1, [3, 3]),
                           (2, "acct", 1, T0, 0, [])])
    got = [(r["page_no"], r["follower_id"]) for r in S.follower_ids(pages, "acct", 10).orderBy("page_no", "position").collect()]
    assert got == [(0, "3"), (0, "3")]
    counts = S.account_follower_counts(pages).collect()
    assert [tuple(r) for r in counts] == [("acct", 2, 2, 1)]


def test_empty_account_counts(spark):
    pages = _pages(spark, [(1, "lonely", 0, T0, 0, [])])
    assert [tuple(r) for r in S.account_follower_counts(pages).collect()] == [("lonely", 1, 0, 0)]


def test_follower_filter_is_a_semi_join(spark):
    posts = spark.createDataFrame([(1, "1"), (2, "2"), (3, "3"), (4, None)], "feed_offset bigint, user_id string")
    ids = spark.createDataFrame([("1",), ("1",), ("2",)], "follower_id string")
    assert sorted(r[0] for r in S.follower_filter(posts, ids).collect()) == [1, 2]


def test_selection_jobs_on_tables(spark, sf001):
    from tagpulse.plans import selection as P
    posts = P.feed_filter(spark, sf001)
    assert posts.where(~F.col("lang").isin("en")).count() == 0
    assert posts.where(F.col("lon").isNull()).count() == 0
    anyp = P.feed_filter(spark, sf001, combine="any")
    assert anyp.count() >= posts.count()


def test_boundaries_hold_for_terms_of_other_alphabets(spark):
    kept = {r["text"] for r in S.track_filter(_texts(spark, ["мир", "#Мир!", "мирx", "_мир"]), ["мир"]).collect()}
    assert kept == {"мир", "#Мир!"}
