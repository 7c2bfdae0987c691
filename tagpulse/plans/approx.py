"""Approximate trend jobs with bounded memory per window, hashtag or task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import lines as L
from tagpulse.operators import sketches
from tagpulse.plans import common
from tagpulse.plans.windows import arrival_occurrences
from tagpulse.sources.lexicon import DEFAULT_LEXICON


def _arrival_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = L.line_split(common.posts(spark, data_dir, ("arrived_at", "text")), ("feed_offset", "arrived_at"))
    return L.hashtag_extract(lines, ("arrived_at",)).withColumnRenamed("arrived_at", "ts")


def approx_distinct_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hashtags in every 60 s window sliding by 5 s."""
    return sketches.approx_distinct_per_window(_arrival_tags(spark, data_dir), "ts")


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact occurrences and estimated distinct authors per hashtag."""
    lines = L.line_split(common.posts(spark, data_dir, ("user_id", "text")), ("feed_offset", "user_id"))
    return sketches.approx_reach(L.hashtag_extract(lines, ("user_id",)))


def approx_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.001,
                         error: float = 0.0001) -> DataFrame:
    """Hashtags with at least ``share`` of all occurrences, with estimated counts."""
    tags = L.hashtag_extract(common.lines(spark, data_dir, ()), ())
    return sketches.heavy_hitters(tags, share, error)


def approx_windowed_top(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON,
                        k: int = 10, error: float = 0.001) -> DataFrame:
    """Approximate per-window top-k leaderboard with estimated counts and scores."""
    return sketches.approx_windowed_top(arrival_occurrences(spark, data_dir, lexicon), "ts", k, error)
