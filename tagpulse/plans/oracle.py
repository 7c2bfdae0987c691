"""The DuckDB reference definitions of the jobs, by job name."""

from __future__ import annotations

from tagpulse.plans import ingest, selection, text, trends, windows


def reference_sql() -> dict[str, str]:
    return {
        "tweet_json_ingest": ingest.POSTS_SQL,
        "reject_counts": ingest.REJECT_COUNTS_SQL,
        "language_counts": ingest.LANGUAGE_COUNTS_SQL,
        "tokenize": text.TOKENS_SQL,
        "line_polarity": text.LINE_POLARITY_SQL,
        "lexicon_match": text.LEXICON_MATCH_SQL,
        "hashtag_count": trends.HASHTAG_COUNT_SQL,
        "hashtag_sentiment": trends.HASHTAG_SENTIMENT_SQL,
        "hashtag_outer_join": trends.HASHTAG_STATS_SQL,
        "top_hashtags": trends.TOP_HASHTAGS_SQL,
        "hashtag_sql_view": trends.TOP_HASHTAGS_SQL,
        "language_top_hashtags": trends.LANGUAGE_TOP_HASHTAGS_SQL,
        "hashtag_reach": trends.HASHTAG_REACH_SQL,
        "hashtag_cooccurrence": trends.HASHTAG_COOCCURRENCE_SQL,
        "hashtag_sentiment_drivers": trends.HASHTAG_SENTIMENT_DRIVERS_SQL,
        "hashtag_sentiment_shift": windows.HASHTAG_SENTIMENT_SHIFT_SQL,
        "trending_episodes": windows.TRENDING_EPISODES_SQL,
        "windowed_top_hashtags": windows.WINDOWED_TOP_HASHTAGS_SQL,
        "location_trends": windows.LOCATION_TRENDS_SQL,
        "event_time_trends": windows.EVENT_TIME_TRENDS_SQL,
        "stream_dedup_trends": windows.STREAM_DEDUP_TRENDS_SQL,
        "leaderboard_report": windows.LEADERBOARD_REPORT_SQL,
        "line_stream_trends": windows.LINE_STREAM_TRENDS_SQL,
        "lexicon_load": text.LEXICON_LOAD_SQL,
        "tweet_archive_upsert": ingest.TWEET_ARCHIVE_UPSERT_SQL,
        "text_line_sink": ingest.TEXT_LINE_SINK_SQL,
        "track_filter": selection.TRACK_FILTER_SQL,
        "keyword_trends": windows.KEYWORD_TRENDS_SQL,
        "hashtag_velocity": windows.HASHTAG_VELOCITY_SQL,
        "author_concentration": trends.AUTHOR_CONCENTRATION_SQL,
        "watermark_dropped_posts": windows.WATERMARK_DROPPED_POSTS_SQL,
        "follower_trends": windows.FOLLOWER_TRENDS_SQL,
        "location_relay": selection.LOCATION_RELAY_SQL,
        "keyword_relay": selection.KEYWORD_RELAY_SQL,
        "follower_relay": selection.FOLLOWER_RELAY_SQL,
        "line_stream_source": selection.LINE_STREAM_SOURCE_SQL,
        "micro_batch": windows.MICRO_BATCH_SQL,
        "sliding_window": windows.SLIDING_WINDOW_SQL,
        "window_sentiment": windows.WINDOW_SENTIMENT_SQL,
        "bad_record_quarantine": ingest.BAD_RECORD_QUARANTINE_SQL,
        "text_projection": ingest.TEXT_PROJECTION_SQL,
        "late_arrivals": ingest.LATE_ARRIVALS_SQL,
        "display_line": ingest.DISPLAY_LINE_SQL,
        "withdrawn_post_purge": ingest.WITHDRAWN_POST_PURGE_SQL,
        "feed_dedup": ingest.FEED_DEDUP_SQL,
        "line_split": text.LINE_SPLIT_SQL,
        "hashtag_extract": text.HASHTAG_EXTRACT_SQL,
        "round_polarity": text.ROUND_POLARITY_SQL,
        "hashtag_polarity_pairs": text.HASHTAG_POLARITY_PAIRS_SQL,
        "tweet_polarity": text.TWEET_POLARITY_SQL,
        "unreachable_lexicon_keys": text.UNREACHABLE_LEXICON_KEYS_SQL,
        "lexicon_word_hits": text.LEXICON_WORD_HITS_SQL,
        "lexicon_gaps": text.LEXICON_GAPS_SQL,
        "lexicon_coverage": text.LEXICON_COVERAGE_SQL,
        "language_filter": selection.LANGUAGE_FILTER_SQL,
        "bbox_filter": selection.BBOX_FILTER_SQL,
        "feed_filter": selection.FEED_FILTER_SQL,
        "account_follower_counts": selection.ACCOUNT_FOLLOWER_COUNTS_SQL,
        "whole_tweet_trends": trends.WHOLE_TWEET_TRENDS_SQL,
        "area_top_hashtags": trends.AREA_TOP_HASHTAGS_SQL,
        "account_top_hashtags": trends.ACCOUNT_TOP_HASHTAGS_SQL,
        "follower_ids": selection.FOLLOWER_IDS_SQL,
        "follower_filter": selection.FOLLOWER_FILTER_SQL,
    }
