"""Per-hashtag aggregates and rankings.

Every aggregate is a hash aggregate with a map-side partial step, so a hot
hashtag is combined inside each task before the shuffle. Rankings use
``row_number`` filtered to ``k``; Spark plans that as a partial
``WindowGroupLimit`` before the shuffle, so no group ever sends more than
``k`` rows per task to the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Leaderboard order: count descending, then hashtag ascending by code point
# (Spark compares strings as UTF-8 bytes, which is code-point order).
STATS_COLUMNS = ["hashtag", "hashtag_count", "hashtag_sentiment_score"]


def hashtag_count(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("hashtag").agg(F.count(F.lit(1)).alias("hashtag_count"))


def hashtag_sentiment(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("hashtag").agg(
        F.sum("rounded").cast("bigint").alias("hashtag_sentiment_score"))


def hashtag_stats(occurrences: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Counts and sentiment sums in one aggregate ."""
    return occurrences.groupBy(*group, "hashtag").agg(
        F.count(F.lit(1)).alias("hashtag_count"),
        F.sum("rounded").cast("bigint").alias("hashtag_sentiment_score"))


def leaderboard_order():
    return [F.col("hashtag_count").desc(), F.col("hashtag").asc()]


def top_hashtags(stats: DataFrame, k: int = 10) -> DataFrame:
    """The first k hashtags by count, then hashtag. Planned as a top-k sort."""
    return stats.orderBy(*leaderboard_order()).limit(k).select(*STATS_COLUMNS)


def ranked(stats: DataFrame, group: list[str], k: int = 10) -> DataFrame:
    """Ranks 1..k of hashtags within each group, by count then hashtag."""
    w = Window.partitionBy(*group).orderBy(*leaderboard_order())
    return (stats.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*group, "rank", *STATS_COLUMNS))


def hashtag_reach(occurrences: DataFrame) -> DataFrame:
    """Occurrences, distinct posts and distinct authors per hashtag."""
    return occurrences.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("tweet_id").alias("posts"),
        F.count_distinct("user_id").alias("authors"))


def hashtag_cooccurrence(tag_lines: DataFrame) -> DataFrame:
    """Lines carrying each unordered pair of different hashtags.

    ``tag_lines`` holds one row per line with its array of hashtags. Lines are
    first counted per distinct sorted tag set -- repeated lines (bots, copies,
    replays) collapse before anything is expanded -- and each set is then
    paired with itself by two explodes, one tag at a time, so that a line with
    thousands of tags never has all its pairs in memory.
    """
    tags = F.array_sort(F.array_distinct(F.col("tags")))
    sets = (tag_lines.select(tags.alias("tags")).where(F.size("tags") >= 2)
            .groupBy("tags").agg(F.count(F.lit(1)).alias("n")))
    firsts = sets.select("n", "tags", F.posexplode("tags").alias("i", "tag_a"))
    later = F.slice("tags", F.col("i") + 2, F.size("tags"))
    return (firsts.select("n", "tag_a", F.explode(later).alias("tag_b"))
            .groupBy("tag_a", "tag_b").agg(F.sum("n").cast("bigint").alias("lines")))


def author_concentration(occurrences: DataFrame) -> DataFrame:
    """Per hashtag: how much of it comes from its single most active author.

    Occurrences are counted per (hashtag, author) first -- a prolific author's
    rows collapse map-side -- then each hashtag keeps its total, its number of
    authors and the author with the most occurrences (ties to the smallest id).
    Occurrences without an author count in the total only.
    """
    per_author = (occurrences.groupBy("hashtag", "user_id").agg(F.count(F.lit(1)).alias("n")))
    top = F.max(F.when(F.col("user_id").isNotNull(),
                       F.struct(F.col("n"), F.negative(F.col("user_id").cast("decimal(38,0)")).alias("_tie"),
                                F.col("user_id"))))
    return (per_author.groupBy("hashtag")
            .agg(F.sum("n").alias("occurrences"), F.count("user_id").alias("authors"), top.alias("_top"))
            .select("hashtag", F.col("occurrences").cast("bigint"), F.col("authors").cast("bigint"),
                    F.col("_top.user_id").alias("top_author"),
                    F.coalesce(F.col("_top.n"), F.lit(0)).cast("bigint").alias("top_author_occurrences"),
                    (F.coalesce(F.col("_top.n"), F.lit(0)) / F.col("occurrences")).alias("top_author_share")))


def sentiment_drivers(matched: DataFrame) -> DataFrame:
    """How much each scored word adds to the sentiment of the hashtags in its lines.

    ``matched`` has a line's ``tags`` and ``words``. A word's share in its line's mean is
    its score over the number of scored tokens; every occurrence of a tag meets it.
    """
    met = matched.select("words", F.explode("tags").alias("hashtag"))
    met = met.select("hashtag", F.size("words").alias("n"), F.explode("words").alias("w"))
    return met.groupBy("hashtag", F.col("w.word").alias("word"), F.col("w.score").alias("score")).agg(
        F.count(F.lit(1)).alias("meetings"), F.sum(F.col("w.score") / F.col("n")).alias("contribution"))
