"""Hashtag trend jobs over the whole feed: counts, sentiment, leaderboards, reach.

The leaderboard plan is: scan -> parse, split lines, tokenize and score in one
narrow stage -> drop copies (shuffle 1, offsets and scored tags only) ->
explode tags -> partial aggregate -> shuffle 2 by hashtag -> final aggregate ->
top-k. Per-group leaderboards add a partial ``WindowGroupLimit`` before the
ranking shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import aggregates as A
from tagpulse.operators import lines as L
from tagpulse.operators import selection as S
from tagpulse.plans import selection
from tagpulse.plans import common
from tagpulse.sources.lexicon import DEFAULT_LEXICON
from tagpulse.sources.tables import read_table

# The analyzer's ranking statement, run against the registered view.
LEADERBOARD_SQL = ("select hashtag, hashtag_count, hashtag_sentiment_score from hashtags_table "
                   "order by hashtag_count desc, hashtag asc limit {k}")
HASHTAGS_VIEW = "hashtags_table"


def hashtag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per hashtag (bare '#' included) over all lines of all posts."""
    occ = L.hashtag_extract(common.lines(spark, data_dir, ()))
    return A.hashtag_count(occ)


def hashtag_sentiment(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """Sum per hashtag of the rounded polarity of the lines it occurs in."""
    return A.hashtag_sentiment(common.occurrences(spark, data_dir, lexicon))


def hashtag_outer_join(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """Counts and sentiment sums on one merged hashtag key: both come from one aggregate."""
    return hashtag_stats(spark, data_dir, lexicon)


def hashtag_stats(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON,
                  by_line: bool = True) -> DataFrame:
    return A.hashtag_stats(common.occurrences(spark, data_dir, lexicon, by_line=by_line))


def top_hashtags(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """The k most frequent hashtags with their summed sentiment."""
    return A.top_hashtags(hashtag_stats(spark, data_dir, lexicon), k)


def hashtag_sql_view(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """Register all per-hashtag statistics as ``hashtags_table`` and rank them in SQL."""
    hashtag_outer_join(spark, data_dir, lexicon).createOrReplaceTempView(HASHTAGS_VIEW)
    return spark.sql(LEADERBOARD_SQL.format(k=int(k)))


def whole_tweet_trends(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """The leaderboard when each post is scored as a whole instead of line by line."""
    return A.top_hashtags(hashtag_stats(spark, data_dir, lexicon, by_line=False), k)


def language_top_hashtags(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON,
                          k: int = 10) -> DataFrame:
    """Top k hashtags for each language of the feed (posts without a language left out)."""
    src = common.deliveries(spark, data_dir, ("lang", "text")).where(F.col("lang").isNotNull())
    occ = common.occurrences(spark, data_dir, lexicon, keep=("lang",), delivered=src)
    return A.ranked(A.hashtag_stats(occ, ("lang",)), ["lang"], k)


DEFAULT_AREAS = (("default",) + S.DEFAULT_BOX,)


def area_top_hashtags(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON,
                      areas: Sequence[Sequence] = DEFAULT_AREAS, k: int = 10) -> DataFrame:
    """Top k hashtags for each named (name, west, south, east, north) area.

    A post inside several areas counts for each: it is tagged with the array of
    its areas, computed in the row, and exploded after scoring.
    """
    names = F.array(*[F.when(S.box_condition(F.col("lon"), F.col("lat"), [a[1:5]]), F.lit(a[0]))
                      for a in areas])
    src = (common.deliveries(spark, data_dir, ("lon", "lat", "text"))
           .withColumn("_areas", F.filter(names, lambda n: n.isNotNull()))
           .where(F.size("_areas") > 0))
    occ = (common.occurrences(spark, data_dir, lexicon, keep=("_areas",), delivered=src)
           .select(F.explode("_areas").alias("area"), "hashtag", "rounded"))
    return A.ranked(A.hashtag_stats(occ, ("area",)), ["area"], k)


def account_top_hashtags(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON,
                         cap: int = S.DEFAULT_CAP, k: int = 10) -> DataFrame:
    """For every followed account, the top k hashtags among posts by its followers.

    Occurrences are first summed per (author, hashtag) -- a prolific author's
    repeated tags collapse before any join -- then joined to the distinct
    (account, follower) pairs, so a post counts once for every account its
    author follows, and summed again per (account, hashtag).
    """
    ids = S.follower_ids(read_table(spark, data_dir, "follower_pages"), None, cap)
    follows = ids.select("account", F.col("follower_id").alias("user_id")).dropDuplicates()
    occ = common.occurrences(spark, data_dir, lexicon, keep=("user_id",))
    per_author = (occ.where(F.col("user_id").isNotNull()).groupBy("user_id", "hashtag")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("rounded").alias("s")))
    stats = (per_author.join(follows, "user_id", "inner").groupBy("account", "hashtag")
             .agg(F.sum("n").cast("bigint").alias("hashtag_count"),
                  F.sum("s").cast("bigint").alias("hashtag_sentiment_score")))
    return A.ranked(stats, ["account"], k)


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences, distinct posts and distinct authors per hashtag."""
    occ = L.hashtag_extract(L.line_split(common.posts(spark, data_dir, ("tweet_id", "user_id", "text")),
                                         ("feed_offset", "tweet_id", "user_id")),
                            ("tweet_id", "user_id"))
    return A.hashtag_reach(occ)


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag: occurrences, distinct authors, and the share written by its most active
    author -- a trend carried by one automated account shows a share near 1."""
    occ = L.hashtag_extract(L.line_split(common.posts(spark, data_dir, ("user_id", "text")),
                                         ("feed_offset", "user_id")), ("user_id",))
    return A.author_concentration(occ)


def hashtag_sentiment_drivers(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """Per hashtag and scored word that share lines: how much the word adds to the tag's sentiment."""
    return A.sentiment_drivers(L.matched_words(common.lines(spark, data_dir, ()), common.lexicon(spark, data_dir, lexicon)))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different hashtags sharing a line, with the number of such lines."""
    from tagpulse.functions import text as T
    tag_lines = common.lines(spark, data_dir, ()).select(T.hashtags(T.tokens(F.col("line"))).alias("tags"))
    return A.hashtag_cooccurrence(tag_lines)


# DuckDB reference definitions of the jobs above (see ``common.REFERENCE_CTES``).
HASHTAG_COUNT_SQL = common.reference("SELECT hashtag, hashtag_count FROM stats")
HASHTAG_SENTIMENT_SQL = common.reference("SELECT hashtag, hashtag_sentiment_score FROM stats")
HASHTAG_STATS_SQL = common.reference("SELECT hashtag, hashtag_count, hashtag_sentiment_score FROM stats")
TOP_HASHTAGS_SQL = common.reference(
    "SELECT * FROM stats ORDER BY hashtag_count DESC, hashtag ASC LIMIT 10")
LANGUAGE_TOP_HASHTAGS_SQL = common.reference("""
SELECT lang, rank, hashtag, hashtag_count, hashtag_sentiment_score FROM (
  SELECT lang, hashtag, count(*) AS hashtag_count, CAST(sum(rounded) AS BIGINT) AS hashtag_sentiment_score,
         CAST(row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, hashtag) AS INTEGER) AS rank
  FROM occ WHERE lang IS NOT NULL GROUP BY lang, hashtag) WHERE rank <= 10""")
HASHTAG_REACH_SQL = common.reference("""
SELECT hashtag, count(*) AS occurrences, count(DISTINCT tweet_id) AS posts, count(DISTINCT user_id) AS authors
FROM occ GROUP BY hashtag""")
HASHTAG_COOCCURRENCE_SQL = common.reference("""
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS lines FROM
  (SELECT DISTINCT feed_offset, line_no, hashtag FROM occ) a
  JOIN (SELECT DISTINCT feed_offset, line_no, hashtag FROM occ) b
    ON a.feed_offset = b.feed_offset AND a.line_no = b.line_no AND a.hashtag < b.hashtag
GROUP BY 1, 2""")
HASHTAG_SENTIMENT_DRIVERS_SQL = common.reference("""
SELECT o.hashtag, m.word, m.score, count(*) AS meetings, sum(CAST(m.score AS DOUBLE) / s.matched) AS contribution
FROM occ o JOIN matches m ON o.feed_offset = m.feed_offset AND o.line_no = m.line_no
JOIN line_scores s ON o.feed_offset = s.feed_offset AND o.line_no = s.line_no
GROUP BY o.hashtag, m.word, m.score""")
WHOLE_TWEET_TRENDS_SQL = common.reference("""
SELECT t.hashtag, count(*) AS hashtag_count, CAST(sum(p.rounded) AS BIGINT) AS hashtag_sentiment_score
FROM (SELECT feed_offset, lower(unnest(regexp_extract_all(text, '[#a-zA-Z][a-zA-Z0-9]*'))) AS hashtag FROM posts) t
JOIN (SELECT p.feed_offset,
             CAST(round_even(CASE WHEN count(x.score) > 0 THEN CAST(sum(x.score) AS DOUBLE) / count(x.score)
                                  ELSE 0.0 END, 0) AS BIGINT) AS rounded
      FROM posts p
      LEFT JOIN (SELECT feed_offset, lower(unnest(regexp_extract_all(text, '[#a-zA-Z][a-zA-Z0-9]*'))) AS token
                 FROM posts) k ON p.feed_offset = k.feed_offset
      LEFT JOIN lexicon x ON k.token = x.word GROUP BY p.feed_offset) p ON t.feed_offset = p.feed_offset
WHERE starts_with(t.hashtag, '#')
GROUP BY t.hashtag ORDER BY hashtag_count DESC, t.hashtag ASC LIMIT 10""")
AREA_TOP_HASHTAGS_SQL = common.reference("""
SELECT 'default' AS area, rank, hashtag, hashtag_count, hashtag_sentiment_score FROM (
  SELECT o.hashtag, count(*) AS hashtag_count, CAST(sum(o.rounded) AS BIGINT) AS hashtag_sentiment_score,
         CAST(row_number() OVER (ORDER BY count(*) DESC, o.hashtag) AS INTEGER) AS rank
  FROM occ o JOIN posts p ON o.feed_offset = p.feed_offset
  WHERE p.lon BETWEEN -130 AND 100 AND p.lat BETWEEN -20 AND 50 GROUP BY o.hashtag) WHERE rank <= 10""")
ACCOUNT_TOP_HASHTAGS_SQL = common.reference("""
SELECT account, rank, hashtag, hashtag_count, hashtag_sentiment_score FROM (
  SELECT f.account, o.hashtag, count(*) AS hashtag_count, CAST(sum(o.rounded) AS BIGINT) AS hashtag_sentiment_score,
         CAST(row_number() OVER (PARTITION BY f.account ORDER BY count(*) DESC, o.hashtag) AS INTEGER) AS rank
  FROM occ o JOIN (SELECT DISTINCT account, CAST(unnest(ids) AS VARCHAR) AS user_id FROM """
                                         + selection._TAKEN_PAGES_SQL + """) f ON o.user_id = f.user_id
  GROUP BY f.account, o.hashtag) WHERE rank <= 10""")
AUTHOR_CONCENTRATION_SQL = common.reference("""
SELECT hashtag, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(user_id) AS BIGINT) AS authors,
       arg_max(user_id, (n, -CAST(user_id AS DECIMAL(38, 0)))) FILTER (WHERE user_id IS NOT NULL) AS top_author,
       CAST(coalesce(max(n) FILTER (WHERE user_id IS NOT NULL), 0) AS BIGINT) AS top_author_occurrences,
       coalesce(max(n) FILTER (WHERE user_id IS NOT NULL), 0) / sum(n) AS top_author_share
FROM (SELECT hashtag, user_id, count(*) AS n FROM occ GROUP BY hashtag, user_id)
GROUP BY hashtag""")
