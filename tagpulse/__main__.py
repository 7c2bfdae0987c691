"""Command line: run one job over a data folder and show or store its result.

    python -m tagpulse top_hashtags /data/tables
    python -m tagpulse windowed_top_hashtags /data/tables --stream --out /data/out/leaders
    python -m tagpulse --list
"""

from __future__ import annotations

import argparse
import sys

from tagpulse.plans import approx, ingest, network, selection, text, trends, windows
from tagpulse.session import build_session
from tagpulse.streaming import jobs as streams


BATCH_JOBS = {
    ingest: ["tweet_json_ingest", "bad_record_quarantine", "reject_counts", "text_projection", "language_counts",
             "late_arrivals", "display_line", "feed_dedup", "tweet_archive_upsert", "withdrawn_post_purge", "text_line_sink"],
    network: ["influential_accounts", "hashtag_bursts"],
    text: ["line_split", "tokenize", "hashtag_extract", "lexicon_load", "lexicon_match", "line_polarity",
           "round_polarity", "hashtag_polarity_pairs", "tweet_polarity", "unreachable_lexicon_keys",
           "lexicon_word_hits", "lexicon_gaps", "lexicon_coverage"],
    selection: ["track_filter", "language_filter", "bbox_filter", "feed_filter", "follower_ids", "follower_filter",
                "account_follower_counts"],
    trends: ["hashtag_count", "hashtag_sentiment", "hashtag_outer_join", "top_hashtags", "hashtag_sql_view",
             "whole_tweet_trends", "language_top_hashtags", "area_top_hashtags", "account_top_hashtags",
             "hashtag_reach", "hashtag_cooccurrence", "author_concentration",
             "hashtag_sentiment_drivers"],
    windows: ["micro_batch", "sliding_window", "windowed_top_hashtags", "leaderboard_report", "keyword_trends",
              "location_trends", "follower_trends", "event_time_trends", "stream_dedup_trends",
              "line_stream_trends", "window_sentiment", "watermark_dropped_posts", "hashtag_velocity",
              "hashtag_sentiment_shift", "trending_episodes"],
    approx: ["approx_distinct_hashtags", "approx_hashtag_reach", "approx_heavy_hitters", "approx_windowed_top"],
}
STREAM_JOBS = ["windowed_top_hashtags", "leaderboard_report", "sliding_window", "micro_batch", "keyword_trends",
               "location_trends", "follower_trends", "event_time_trends", "line_stream_trends",
               "stream_dedup_trends", "saved_search_trends", "posting_sessions", "keyword_relay", "location_relay", "follower_relay", "line_stream_source"]


def batch_jobs() -> dict:
    return {name: getattr(module, name) for module, names in BATCH_JOBS.items() for name in names}


def stream_jobs() -> dict:
    return {name: getattr(streams, name) for name in STREAM_JOBS}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tagpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--stream", action="store_true", help="run the streaming form of the job")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    batch, stream = batch_jobs(), stream_jobs()
    if args.list or not args.job:
        print("batch jobs:  ", " ".join(sorted(batch)))
        print("stream jobs: ", " ".join(sorted(stream)))
        return 0
    table = stream if args.stream else batch
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    spark = build_session(args.master)
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
