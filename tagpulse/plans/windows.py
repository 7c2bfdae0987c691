"""Windowed trend jobs in batch form: panes, sliding windows, per-window leaderboards.

These compute, over a whole stored table, exactly what the streaming jobs in
``tagpulse.streaming`` emit window by window; they are also the fallback
form for reprocessing history.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import text as T
from tagpulse.operators import dedup
from tagpulse.operators import lines as L
from tagpulse.operators import selection as S
from tagpulse.operators import windows as W
from tagpulse.operators.prefix import exclusive_prefix
from tagpulse.plans import common, selection
from tagpulse.plans.selection import DEFAULT_TRACK_TERMS, follower_ids
from tagpulse.session import work_root
from tagpulse.sources.lexicon import DEFAULT_LEXICON, load_lexicon
from tagpulse.sources.tables import read_table


def arrival_occurrences(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON,
                        delivered: DataFrame | None = None) -> DataFrame:
    """Hashtag occurrences carrying their post's arrival time as ``ts``."""
    occ = common.occurrences(spark, data_dir, lexicon, keep=("arrived_at",), delivered=delivered)
    return occ.withColumnRenamed("arrived_at", "ts")


def micro_batch(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON,
                interval: str = W.PANE) -> DataFrame:
    """Per 5-second arrival pane and hashtag: count and sentiment sum."""
    return W.pane_stats(arrival_occurrences(spark, data_dir, lexicon), "ts", interval)


def sliding_window(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON,
                   length: str = W.WINDOW_LENGTH, slide: str = W.WINDOW_SLIDE) -> DataFrame:
    """Per 60 s window sliding by 5 s and hashtag: count and sentiment sum."""
    return W.sliding_stats(arrival_occurrences(spark, data_dir, lexicon), "ts", length, slide)


def windowed_top_hashtags(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON,
                          k: int = 10, delivered: DataFrame | None = None) -> DataFrame:
    """The top-k leaderboard of every sliding window, by arrival time."""
    occ = arrival_occurrences(spark, data_dir, lexicon, delivered)
    return W.windowed_top(W.sliding_stats(occ, "ts"), k)


def hashtag_velocity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per sliding window, the k hashtags rising fastest since the window one slide earlier."""
    src = common.posts(spark, data_dir, ("arrived_at", "text"))
    tags = L.hashtag_extract(L.line_split(src, ("feed_offset", "arrived_at")), ("arrived_at",))
    return W.rising_hashtags(tags.withColumn("rounded", F.lit(0)).withColumnRenamed("arrived_at", "ts"), "ts", k)


def hashtag_sentiment_shift(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """Per window and hashtag, the change of its mean polarity since the window one slide earlier."""
    shift = W.sentiment_shift(sliding_window(spark, data_dir, lexicon))
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(W.seconds(W.WINDOW_LENGTH)))
    return shift.select("window_start", end.alias("window_end"), "hashtag", "hashtag_count", "previous_mean", "current_mean", "change")


def trending_episodes(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """When each hashtag entered and left the windowed top k, its best rank and its peak."""
    return W.episodes(windowed_top_hashtags(spark, data_dir, lexicon, k))


def leaderboard_report(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """Windowed leaderboards with a day-first header of the window end."""
    top = windowed_top_hashtags(spark, data_dir, lexicon, k)
    return top.select("window_start", "window_end", T.report_header(F.col("window_end")).alias("header"),
                      "rank", "hashtag", "hashtag_count", "hashtag_sentiment_score")


def keyword_trends(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TRACK_TERMS,
                   lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """Per-window leaderboard of the posts that mention a tracked keyword."""
    src = S.track_filter(common.deliveries(spark, data_dir, ("arrived_at", "text")), terms)
    return windowed_top_hashtags(spark, data_dir, lexicon, k, src)


def location_trends(spark: SparkSession, data_dir: str, langs: Sequence[str] = S.DEFAULT_LANGS,
                    boxes: Sequence[Sequence[float]] = (S.DEFAULT_BOX,), terms: Sequence[str] = S.DEFAULT_TERMS,
                    combine: str = "all", lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """Per-window leaderboard of the posts in a language and an area (and with a track term)."""
    src = S.feed_filter(common.deliveries(spark, data_dir, ("arrived_at", "lang", "lon", "lat", "text")),
                        langs, boxes, terms, combine)
    return windowed_top_hashtags(spark, data_dir, lexicon, k, src)


def follower_trends(spark: SparkSession, data_dir: str, account: str | None = None, cap: int = S.DEFAULT_CAP,
                    lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """Per-window leaderboard of the posts written by an account's followers."""
    ids = follower_ids(spark, data_dir, account, cap)
    src = S.follower_filter(common.deliveries(spark, data_dir, ("arrived_at", "user_id", "text")), ids)
    return windowed_top_hashtags(spark, data_dir, lexicon, k, src)


def event_time_trends(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """The windowed leaderboard keyed on creation time; posts without one left out."""
    src = common.deliveries(spark, data_dir, ("created_at", "text")).where(F.col("created_at").isNotNull())
    occ = common.occurrences(spark, data_dir, lexicon, keep=("created_at",), delivered=src)
    return W.windowed_top(W.sliding_stats(occ.withColumnRenamed("created_at", "ts"), "ts"), k)


def stream_dedup_trends(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """The windowed leaderboard over posts with replays removed (earliest arrival kept)."""
    kept = dedup.feed_dedup(common.posts(spark, data_dir, ("tweet_id", "arrived_at", "text")))
    return windowed_top_hashtags(spark, data_dir, lexicon, k, kept.select("feed_offset", "arrived_at", "text"))


def line_stream_trends(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """The windowed leaderboard over captured text lines, by receive time."""
    lx = load_lexicon(spark, data_dir, lexicon)
    lines = read_table(spark, data_dir, "text_lines").select(
        F.col("line_seq").alias("feed_offset"), F.col("received_at").alias("arrived_at"), F.col("line").alias("text"))
    occ = L.tag_occurrences(lines, lx, keep=("arrived_at",), by_line=False)
    return W.windowed_top(W.sliding_stats(occ.withColumnRenamed("arrived_at", "ts"), "ts"), k)


def window_sentiment(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """Per sliding window: lines, lines with a hashtag, and their mean polarity."""
    lx = load_lexicon(spark, data_dir, lexicon)
    scored = L.line_polarity(common.lines(spark, data_dir, ("arrived_at",)), lx)
    scored = scored.withColumn("tagged", F.exists(T.tokens(F.col("line")), T.is_hashtag))
    return W.window_sentiment(scored, "arrived_at")


# DuckDB reference definition of the per-window leaderboard (see ``common.REFERENCE_CTES``).
WINDOWED_TOP_HASHTAGS_SQL = common.reference("""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, rank, hashtag, hashtag_count,
       hashtag_sentiment_score FROM (
  SELECT window_start, hashtag, count(*) AS hashtag_count, CAST(sum(rounded) AS BIGINT) AS hashtag_sentiment_score,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, hashtag) AS INTEGER) AS rank
  FROM (SELECT make_timestamp((epoch_us(arrived_at) // 5000000 - j) * 5000000) AS window_start, hashtag, rounded
        FROM occ, range(12) r(j))
  GROUP BY window_start, hashtag) WHERE rank <= 10""")


def watermark_dropped_posts(spark: SparkSession, data_dir: str, delay_seconds: int = 10,
                            trigger_seconds: int = 5) -> DataFrame:
    """Posts a creation-time stream would drop as too late.

    The stream runs on a ``trigger_seconds`` trigger over posts in arrival order. Spark
    sets a watermark after each trigger's batch, the latest creation time so far minus
    ``delay_seconds``, and drops late rows by the one before it. So a post is dropped when
    its creation time is not after the watermark of the batches before the previous one.
    Running maxima are taken over per-interval maxima, never over the posts themselves.
    """
    work_root(spark)
    posts = (common.deliveries(spark, data_dir, ("tweet_id", "created_at", "arrived_at")).distinct()
             .where(F.col("created_at").isNotNull())
             .withColumn("_batch", F.floor(F.unix_micros("arrived_at") / F.lit(trigger_seconds * 1_000_000)))
             .checkpoint())                     # parsed once for the maxima and the comparison
    return late_posts(posts, delay_seconds)


def late_posts(posts: DataFrame, delay_seconds: int) -> DataFrame:
    """The ``posts`` (with their batch number ``_batch``) that a watermark stream drops."""
    per_batch = posts.groupBy("_batch").agg(F.max("created_at").alias("_latest"))
    before = exclusive_prefix(per_batch, [], "_batch", "_latest", "_before", "max").select("_batch", "_before")
    marks = (exclusive_prefix(before, [], "_batch", "_before", "_seen", "max")
             .select("_batch", (F.col("_seen") - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("watermark")))
    dropped = posts.join(marks, "_batch", "inner").where(F.col("created_at") <= F.col("watermark"))
    behind = (F.unix_micros("watermark") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return dropped.select("feed_offset", "tweet_id", "created_at", "arrived_at", "watermark",
                          behind.cast("double").alias("behind_seconds"))
MICRO_BATCH_SQL = common.reference("""
SELECT make_timestamp(epoch_us(arrived_at) // 5000000 * 5000000) AS pane_start,
       make_timestamp(epoch_us(arrived_at) // 5000000 * 5000000 + 5000000) AS pane_end,
       hashtag, count(*) AS hashtag_count, CAST(sum(rounded) AS BIGINT) AS hashtag_sentiment_score
FROM occ GROUP BY ALL""")
SLIDING_WINDOW_SQL = common.reference("""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, hashtag, count(*) AS hashtag_count,
       CAST(sum(rounded) AS BIGINT) AS hashtag_sentiment_score
FROM (SELECT make_timestamp((epoch_us(arrived_at) // 5000000 - j) * 5000000) AS window_start, hashtag, rounded
      FROM occ, range(12) r(j))
GROUP BY window_start, hashtag""")
HASHTAG_SENTIMENT_SHIFT_SQL = common.reference("""
SELECT w.window_start, w.window_end, w.hashtag, w.hashtag_count, p.mean AS previous_mean, w.mean AS current_mean,
       w.mean - p.mean AS change
FROM w JOIN w p ON p.hashtag = w.hashtag AND p.window_start = w.window_start - INTERVAL 5 SECOND""", ctes="""
w AS (SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, hashtag, count(*) AS hashtag_count,
             avg(rounded) AS mean
      FROM (SELECT make_timestamp((epoch_us(arrived_at) // 5000000 - j) * 5000000) AS window_start, hashtag, rounded
            FROM occ, range(12) r(j))
      GROUP BY window_start, hashtag)""")
TRENDING_EPISODES_SQL = f"""
WITH top AS ({WINDOWED_TOP_HASHTAGS_SQL}),
stays AS (SELECT *, epoch_us(window_start) // 5000000 - row_number() OVER (PARTITION BY hashtag ORDER BY window_start) AS stay
          FROM top)
SELECT hashtag, min(window_end) AS entered_at, max(window_end) AS last_seen_at, count(*) AS windows, min(rank) AS best_rank,
       max(hashtag_count) AS peak_count,
       first(hashtag_sentiment_score ORDER BY hashtag_count DESC, window_start) AS peak_sentiment
FROM stays GROUP BY hashtag, stay"""
WINDOW_SENTIMENT_SQL = common.reference("""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS lines,
       count(*) FILTER (WHERE tagged) AS tagged_lines, avg(polarity) AS mean_polarity
FROM (SELECT make_timestamp((epoch_us(s.arrived_at) // 5000000 - j) * 5000000) AS window_start, s.polarity,
             EXISTS (SELECT 1 FROM tokens t WHERE t.feed_offset = s.feed_offset AND t.line_no = s.line_no
                     AND starts_with(t.token, '#')) AS tagged
      FROM line_scores s, range(12) r(j))
GROUP BY window_start""")


def _windowed_top_sql(occurrences: str, ts: str) -> str:
    """Top-10 per 60 s window sliding by 5 s over ``occurrences`` (hashtag, rounded, ``ts``)."""
    return f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, rank, hashtag, hashtag_count,
       hashtag_sentiment_score FROM (
  SELECT window_start, hashtag, count(*) AS hashtag_count, CAST(sum(rounded) AS BIGINT) AS hashtag_sentiment_score,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, hashtag) AS INTEGER) AS rank
  FROM (SELECT make_timestamp((epoch_us({ts}) // 5000000 - j) * 5000000) AS window_start, hashtag, rounded
        FROM ({occurrences}) o, range(12) r(j))
  GROUP BY window_start, hashtag) WHERE rank <= 10"""


LOCATION_TRENDS_SQL = common.reference(_windowed_top_sql(
    "SELECT o.* FROM occ o JOIN posts p ON o.feed_offset = p.feed_offset WHERE p.lang = 'en' "
    "AND p.lon BETWEEN -130 AND 100 AND p.lat BETWEEN -20 AND 50 AND contains(lower(p.text), '#')", "arrived_at"))
EVENT_TIME_TRENDS_SQL = common.reference(_windowed_top_sql(
    "SELECT o.*, p.created_at FROM occ o JOIN posts p ON o.feed_offset = p.feed_offset "
    "WHERE p.created_at IS NOT NULL", "created_at"))
STREAM_DEDUP_TRENDS_SQL = common.reference(_windowed_top_sql(
    "SELECT o.* FROM occ o JOIN (SELECT feed_offset FROM (SELECT feed_offset, tweet_id, row_number() OVER "
    "(PARTITION BY tweet_id ORDER BY arrived_at, feed_offset) AS rn FROM posts) WHERE tweet_id IS NULL OR rn = 1) k "
    "ON o.feed_offset = k.feed_offset", "arrived_at"))
LEADERBOARD_REPORT_SQL = common.reference(f"""
SELECT window_start, window_end,
       repeat('-', 18) || ' ' || strftime(window_end, '%d/%m/%Y %H:%M:%S') || ' ' || repeat('-', 18) AS header,
       rank, hashtag, hashtag_count, hashtag_sentiment_score
FROM ({_windowed_top_sql("SELECT * FROM occ", "arrived_at")})""")
LINE_STREAM_TRENDS_SQL = common.reference(_windowed_top_sql("""
SELECT t.hashtag, timezone('UTC', t.received_at) AS received_at, s.rounded
FROM (SELECT line_seq, received_at, lower(unnest(regexp_extract_all(line, '[#a-zA-Z][a-zA-Z0-9]*'))) AS hashtag
      FROM text_lines) t
JOIN (SELECT l.line_seq,
             CAST(round_even(CASE WHEN count(x.score) > 0 THEN CAST(sum(x.score) AS DOUBLE) / count(x.score)
                                  ELSE 0.0 END, 0) AS BIGINT) AS rounded
      FROM text_lines l
      LEFT JOIN (SELECT line_seq, lower(unnest(regexp_extract_all(line, '[#a-zA-Z][a-zA-Z0-9]*'))) AS token
                 FROM text_lines) k ON l.line_seq = k.line_seq
      LEFT JOIN lexicon x ON k.token = x.word
      GROUP BY l.line_seq) s ON t.line_seq = s.line_seq
WHERE starts_with(t.hashtag, '#')""", "received_at"))
KEYWORD_TRENDS_SQL = common.reference(_windowed_top_sql(
    "SELECT o.* FROM occ o JOIN posts p ON o.feed_offset = p.feed_offset "
    "WHERE regexp_matches(lower(p.text), '(^|[^a-z0-9_])trump($|[^a-z0-9_])')", "arrived_at"))
HASHTAG_VELOCITY_SQL = common.reference(ctes="""
w AS (
  SELECT make_timestamp((epoch_us(arrived_at) // 5000000 - j) * 5000000) AS window_start, hashtag, count(*) AS c
  FROM occ, range(12) r(j) GROUP BY ALL)""", select="""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, rank, hashtag, hashtag_count,
       previous_count, growth FROM (
  SELECT cur.window_start, cur.hashtag, cur.c AS hashtag_count, coalesce(prev.c, 0) AS previous_count,
         cur.c - coalesce(prev.c, 0) AS growth,
         CAST(row_number() OVER (PARTITION BY cur.window_start
                                 ORDER BY cur.c - coalesce(prev.c, 0) DESC, cur.hashtag) AS INTEGER) AS rank
  FROM w cur LEFT JOIN w prev
    ON prev.hashtag = cur.hashtag AND prev.window_start = cur.window_start - INTERVAL 5 SECOND
  WHERE cur.c - coalesce(prev.c, 0) > 0)
WHERE rank <= 10""")
WATERMARK_DROPPED_POSTS_SQL = common.reference(ctes="""
b AS (SELECT *, epoch_us(arrived_at) // 5000000 AS batch FROM posts WHERE created_at IS NOT NULL),
marks AS (SELECT batch, max(latest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
                        - INTERVAL 10 SECOND AS watermark
          FROM (SELECT batch, max(created_at) AS latest FROM b GROUP BY batch))""", select="""
SELECT b.feed_offset, b.tweet_id, b.created_at, b.arrived_at, m.watermark,
       (epoch_us(m.watermark) - epoch_us(b.created_at)) / 1000000.0 AS behind_seconds
FROM b JOIN marks m ON b.batch = m.batch WHERE b.created_at <= m.watermark""")
FOLLOWER_TRENDS_SQL = common.reference(_windowed_top_sql(
    "SELECT o.* FROM occ o JOIN posts p ON o.feed_offset = p.feed_offset WHERE p."
    + selection._FOLLOWER_WHERE, "arrived_at"))
