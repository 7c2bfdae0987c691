"""Each job with a DuckDB reference definition returns exactly the same bag of rows."""

from __future__ import annotations

import pytest

from helpers import bag, duckdb_rows, spark_bag
from tagpulse.plans import ingest, oracle, selection, text, trends, windows
from tagpulse.streaming import jobs as streams

JOBS = {
    "tweet_json_ingest": ingest.tweet_json_ingest,
    "reject_counts": ingest.reject_counts,
    "language_counts": ingest.language_counts,
    "tokenize": text.tokenize,
    "line_polarity": text.line_polarity,
    "lexicon_match": text.lexicon_match,
    "hashtag_count": trends.hashtag_count,
    "hashtag_sentiment": trends.hashtag_sentiment,
    "hashtag_outer_join": trends.hashtag_outer_join,
    "top_hashtags": trends.top_hashtags,
    "hashtag_sql_view": trends.hashtag_sql_view,
    "language_top_hashtags": trends.language_top_hashtags,
    "hashtag_reach": trends.hashtag_reach,
    "hashtag_cooccurrence": trends.hashtag_cooccurrence,
    "hashtag_sentiment_drivers": trends.hashtag_sentiment_drivers,
    "hashtag_sentiment_shift": windows.hashtag_sentiment_shift,
    "trending_episodes": windows.trending_episodes,
    "windowed_top_hashtags": windows.windowed_top_hashtags,
    "location_trends": windows.location_trends,
    "event_time_trends": windows.event_time_trends,
    "stream_dedup_trends": windows.stream_dedup_trends,
    "leaderboard_report": windows.leaderboard_report,
    "line_stream_trends": windows.line_stream_trends,
    "lexicon_load": text.lexicon_load,
    "tweet_archive_upsert": ingest.tweet_archive_upsert,
    "withdrawn_post_purge": ingest.withdrawn_post_purge,
    "text_line_sink": ingest.text_line_sink,
    "track_filter": selection.track_filter,
    "keyword_trends": windows.keyword_trends,
    "hashtag_velocity": windows.hashtag_velocity,
    "author_concentration": trends.author_concentration,
    "watermark_dropped_posts": windows.watermark_dropped_posts,
    "follower_trends": windows.follower_trends,
    "location_relay": streams.location_relay,
    "keyword_relay": streams.keyword_relay,
    "follower_relay": streams.follower_relay,
    "line_stream_source": streams.line_stream_source,
    "micro_batch": windows.micro_batch,
    "sliding_window": windows.sliding_window,
    "window_sentiment": windows.window_sentiment,
    "bad_record_quarantine": ingest.bad_record_quarantine,
    "text_projection": ingest.text_projection,
    "late_arrivals": ingest.late_arrivals,
    "display_line": ingest.display_line,
    "feed_dedup": ingest.feed_dedup,
    "line_split": text.line_split,
    "hashtag_extract": text.hashtag_extract,
    "round_polarity": text.round_polarity,
    "hashtag_polarity_pairs": text.hashtag_polarity_pairs,
    "tweet_polarity": text.tweet_polarity,
    "unreachable_lexicon_keys": text.unreachable_lexicon_keys,
    "lexicon_word_hits": text.lexicon_word_hits,
    "lexicon_gaps": text.lexicon_gaps,
    "lexicon_coverage": text.lexicon_coverage,
    "language_filter": selection.language_filter,
    "bbox_filter": selection.bbox_filter,
    "feed_filter": selection.feed_filter,
    "account_follower_counts": selection.account_follower_counts,
    "whole_tweet_trends": trends.whole_tweet_trends,
    "area_top_hashtags": trends.area_top_hashtags,
    "account_top_hashtags": trends.account_top_hashtags,
    "follower_ids": selection.follower_ids,
    "follower_filter": selection.follower_filter,
}

# Follower pages list ids only from sf0.1 on; these jobs are also checked there.
FOLLOWER_JOBS = ["account_top_hashtags", "follower_ids", "follower_filter", "account_follower_counts",
                 "follower_trends", "follower_relay"]


def test_every_reference_has_a_job():
    assert set(oracle.reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_matches_reference(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = spark_bag(JOBS[name](spark, data_dir))
    want = bag(duckdb_rows(data_dir, oracle.reference_sql()[name]))
    assert got == want


@pytest.mark.parametrize("name", FOLLOWER_JOBS)
def test_follower_jobs_match_reference_where_followers_exist(spark, data_root, name):
    import os
    data_dir = os.path.join(data_root, "sf0.1")
    got = spark_bag(JOBS[name](spark, data_dir))
    want = bag(duckdb_rows(data_dir, oracle.reference_sql()[name]))
    assert got == want
    assert sum(got.values()) > 0
