"""The analyzer and the feed relays as checkpointed Structured Streaming jobs.

Every job reads its input as a stream, keeps its checkpoint and outputs in a folder
derived from ``spark.checkpoint.dir`` and its parameters, and returns the final result
read back from those outputs. Running a job again resumes from its checkpoint: no window
or line is lost or written twice.

Messages are parsed once. Copies of a feed row are dropped by their offset, which Spark's
state store remembers without a watermark, as a copy may come at any time and every row
counts however late it is. Bad rows go to the quarantine, posts to the job's own outputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import text as T
from tagpulse.operators import dedup
from tagpulse.operators import lines as L
from tagpulse.operators import selection as S
from tagpulse.operators import windows as W
from tagpulse.plans.selection import follower_ids, most_followed_account
from tagpulse.session import job_dir
from tagpulse.sources import feed as feed_mod
from tagpulse.sources import fs, sinks
from tagpulse.sources.lexicon import DEFAULT_LEXICON, Lexicon, load_lexicon
from tagpulse.sources.sinks import read_text_lines
from tagpulse.sources.tables import read_table, read_table_stream
from tagpulse.streaming import searches as search_index
from tagpulse.streaming import state
from tagpulse.streaming.leaderboards import Leaderboards
from tagpulse.streaming.searches import Search, default_searches

QUARANTINE_SCHEMA = "feed_offset BIGINT, arrived_at TIMESTAMP, value STRING, reason STRING"

#: Stores what a job makes of a micro-batch's new posts.
Store = Callable[[DataFrame, int], None]
Select = Callable[[DataFrame], DataFrame]


# ---------------------------------------------------------------- the feed as a stream

def feed_writer(source: DataFrame, root: str, store: Store, columns: Sequence[str] = tuple(feed_mod.POST_COLUMNS)):
    """A stream writer that quarantines bad rows under ``root`` and hands posts to ``store``.

    ``source`` is any streaming DataFrame with ``feed_offset``, ``arrived_at`` and ``value``.
    Only the post ``columns`` that ``store`` uses are read from the messages and shuffled.
    """
    rows = feed_mod.classify(source).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    rows = rows.select(*dict.fromkeys(("feed_offset", "arrived_at", "value", "reason", *columns)))

    def take(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bad = batch.where(F.col("reason").isNotNull()).select("feed_offset", "arrived_at", "value", "reason")
            state.write_batch_once(bad, f"{root}/quarantine", batch_id)
            store(batch.where(F.col("reason").isNull()).select(*columns), batch_id)
        finally:
            batch.unpersist()

    return rows.dropDuplicates(["feed_offset"]).writeStream.foreachBatch(take).option("checkpointLocation", f"{root}/checkpoint")


def feed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feed table as a stream."""
    return read_table_stream(spark, data_dir, "feed_messages")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The bad rows that a feed stream has set aside in its ``quarantine`` folder."""
    return state.read_batches(spark, root, QUARANTINE_SCHEMA)


# ---------------------------------------------------------------- windowed leaderboards

def _occurrences(posts: DataFrame, lexicon: Lexicon, ts: str) -> DataFrame:
    return L.tag_occurrences(posts.where(F.col(ts).isNotNull()), lexicon, keep=(ts,)).withColumnRenamed(ts, "ts")


def _window_writer(source: DataFrame, boards: Leaderboards, lexicon: Lexicon, select: Select, ts: str = "arrived_at", pane: str = W.PANE):
    return feed_writer(source, boards.root, lambda posts, batch_id: boards.add(_occurrences(select(posts), lexicon, ts), batch_id, pane))


def _run_boards(spark: SparkSession, writer, boards: Leaderboards) -> DataFrame:
    state.run_to_end(writer)
    state.run_to_end(boards.announcer(spark))
    return boards.final(spark)


def _feed_window_job(spark: SparkSession, data_dir: str, name: str, select: Select, lexicon: str, k: int | None,
                     params: tuple, ts: str = "arrived_at", header: bool = False) -> DataFrame:
    boards = Leaderboards(job_dir(spark, name, data_dir, lexicon, k, params), k, header=header)
    lx = load_lexicon(spark, data_dir, lexicon)           # loaded and validated once
    return _run_boards(spark, _window_writer(feed_source(spark, data_dir), boards, lx, select, ts), boards)


def emitted_windows(spark: SparkSession, root: str, k: int | None = 10, header: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """The leaderboards that a running (or stopped) stream under ``root`` has announced."""
    return Leaderboards(root, k, by, header).announced(spark)


def _follow(spark: SparkSession, data_dir: str, root: str, select: Select, source: DataFrame | None, trigger: str,
            lexicon: str, k: int) -> state.Running:
    lx, boards = load_lexicon(spark, data_dir, lexicon), Leaderboards(root, k)
    source = feed_source(spark, data_dir) if source is None else source
    return state.Running(state.start(_window_writer(source, boards, lx, select), trigger), state.start(boards.announcer(spark), trigger))


def follow_windowed_top_hashtags(spark: SparkSession, data_dir: str, root: str, source: DataFrame | None = None,
                                 trigger: str = W.WINDOW_SLIDE, lexicon: str = DEFAULT_LEXICON, k: int = 10):
    """Start the analyzer as a stream that runs until stopped: every ``trigger`` it writes
    the leaderboards of the windows that closed.

    ``source`` is any streaming DataFrame with ``feed_offset``, ``arrived_at`` and
    ``value``, such as one read from Kafka; by default it is the stored feed table.
    Returns the running query; read its output with ``emitted_windows(spark, root)``.
    Starting again with the same ``root`` resumes where the stream stopped.
    """
    return _follow(spark, data_dir, root, lambda p: p, source, trigger, lexicon, k)


def follow_keyword_trends(spark: SparkSession, data_dir: str, root: str, terms: Sequence[str] = S.DEFAULT_TRACK_TERMS,
                          source: DataFrame | None = None, trigger: str = W.WINDOW_SLIDE,
                          lexicon: str = DEFAULT_LEXICON, k: int = 10):
    """As ``follow_windowed_top_hashtags``, for posts that mention a tracked keyword."""
    terms = tuple(terms)
    return _follow(spark, data_dir, root, lambda p: S.track_filter(p, terms), source, trigger, lexicon, k)


def follow_location_trends(spark: SparkSession, data_dir: str, root: str, langs: Sequence[str] = S.DEFAULT_LANGS,
                           boxes: Sequence[Sequence[float]] = (S.DEFAULT_BOX,), terms: Sequence[str] = S.DEFAULT_TERMS,
                           combine: str = "all", source: DataFrame | None = None, trigger: str = W.WINDOW_SLIDE,
                           lexicon: str = DEFAULT_LEXICON, k: int = 10):
    """As ``follow_windowed_top_hashtags``, for posts in a language and an area."""
    return _follow(spark, data_dir, root, lambda p: S.feed_filter(p, langs, boxes, terms, combine), source, trigger, lexicon, k)


def follow_follower_trends(spark: SparkSession, data_dir: str, root: str, account: str | None = None,
                           cap: int = S.DEFAULT_CAP, source: DataFrame | None = None, trigger: str = W.WINDOW_SLIDE,
                           lexicon: str = DEFAULT_LEXICON, k: int = 10):
    """As ``follow_windowed_top_hashtags``, for posts written by an account's followers."""
    ids = resolve_followers(spark, data_dir, account, cap, root)
    return _follow(spark, data_dir, root, lambda p: S.follower_filter(p, ids), source, trigger, lexicon, k)


def windowed_top_hashtags(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON,
                          k: int = 10) -> DataFrame:
    """The analyzer: each closed 60 s window's top k hashtags, every 5 s, by arrival time."""
    return _feed_window_job(spark, data_dir, "windowed_top_hashtags", lambda p: p, lexicon, k, ())


def leaderboard_report(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON,
                       k: int = 10) -> DataFrame:
    """Each closed window's leaderboard with a day-first header, appended once per window."""
    return _feed_window_job(spark, data_dir, "leaderboard_report", lambda p: p, lexicon, k, (), header=True)


def sliding_window(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """Per (window, hashtag) counts and sentiment sums, each window emitted once when closed."""
    return _feed_window_job(spark, data_dir, "sliding_window", lambda p: p, lexicon, None, ())


def keyword_trends(spark: SparkSession, data_dir: str, terms: Sequence[str] = S.DEFAULT_TRACK_TERMS,
                   lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """Windowed leaderboard of the posts that mention a tracked keyword."""
    terms = tuple(terms)
    return _feed_window_job(spark, data_dir, "keyword_trends", lambda p: S.track_filter(p, terms),
                            lexicon, k, terms)


def location_trends(spark: SparkSession, data_dir: str, langs: Sequence[str] = S.DEFAULT_LANGS,
                    boxes: Sequence[Sequence[float]] = (S.DEFAULT_BOX,), terms: Sequence[str] = S.DEFAULT_TERMS,
                    combine: str = "all", lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """Windowed leaderboard of the posts in a language and an area (and with a track term)."""
    params = (tuple(langs), tuple(tuple(b) for b in boxes), tuple(terms), combine)
    return _feed_window_job(spark, data_dir, "location_trends",
                            lambda p: S.feed_filter(p, langs, boxes, terms, combine), lexicon, k, params)


def resolve_followers(spark: SparkSession, data_dir: str, account: str | None, cap: int, root: str) -> DataFrame:
    """Resolve an account's follower ids once and store them, before a stream starts."""
    stored = sinks.latest_run(spark, f"{root}/followers")
    if stored is not None:
        return spark.read.parquet(stored)
    account = account if account is not None else most_followed_account(spark, data_dir)
    ids = follower_ids(spark, data_dir, account, cap).select("follower_id").distinct()
    return sinks.write_table(ids, f"{root}/followers")


def follower_trends(spark: SparkSession, data_dir: str, account: str | None = None, cap: int = S.DEFAULT_CAP,
                    lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """Windowed leaderboard of the posts written by an account's followers."""
    account = account if account is not None else most_followed_account(spark, data_dir)
    root = job_dir(spark, "follower_trends", data_dir, lexicon, k, (account, cap))
    ids = resolve_followers(spark, data_dir, account, cap, root)
    return _feed_window_job(spark, data_dir, "follower_trends", lambda p: S.follower_filter(p, ids),
                            lexicon, k, (account, cap))


def _search_writer(spark: SparkSession, data_dir: str, boards: Leaderboards, searches: Sequence[Search] | None, cap: int,
                   source: DataFrame, lexicon: str):
    pages, lx = read_table(spark, data_dir, "follower_pages"), load_lexicon(spark, data_dir, lexicon)
    searches = default_searches(pages) if searches is None else searches
    if len({s.name for s in searches}) < len(searches):
        raise ValueError("two searches have the same name")
    rules, stored = search_index.rules(spark, searches), sinks.latest_run(spark, f"{boards.root}/followers")
    ids = spark.read.parquet(stored) if stored else sinks.write_table(search_index.followers(pages, searches, cap), f"{boards.root}/followers")

    def store(posts: DataFrame, batch_id: int) -> None:
        asked = ("feed_offset", "arrived_at", "user_id", "lang", "lon", "lat", "text")
        tagged = L.tagged_posts(posts.where("arrived_at is not null"), lx, asked)
        found = search_index.match(tagged, rules, ids, ("feed_offset", "arrived_at", "tags"))
        boards.add(found.select("search", F.col("arrived_at").alias("ts"), F.inline("tags")), batch_id)

    return feed_writer(source, boards.root, store)


def saved_search_trends(spark: SparkSession, data_dir: str, searches: Sequence[Search] | None = None, cap: int = S.DEFAULT_CAP,
                        lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """Windowed leaderboards of many saved searches, all served from one stream."""
    params = None if searches is None else tuple(searches)
    boards = Leaderboards(job_dir(spark, "saved_search_trends", data_dir, lexicon, k, cap, params), k, ("search",))
    return _run_boards(spark, _search_writer(spark, data_dir, boards, searches, cap, feed_source(spark, data_dir), lexicon), boards)


def follow_saved_searches(spark: SparkSession, data_dir: str, root: str, searches: Sequence[Search] | None = None, cap: int = S.DEFAULT_CAP,
                          source: DataFrame | None = None, trigger: str = W.WINDOW_SLIDE, lexicon: str = DEFAULT_LEXICON,
                          k: int = 10) -> state.Running:
    """As ``follow_windowed_top_hashtags``, for many saved searches at once. Read the output
    with ``emitted_windows(spark, root, by=("search",))``."""
    boards = Leaderboards(root, k, ("search",))
    source = feed_source(spark, data_dir) if source is None else source
    writer = _search_writer(spark, data_dir, boards, searches, cap, source, lexicon)
    return state.Running(state.start(writer, trigger), state.start(boards.announcer(spark), trigger))


def micro_batch(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON,
                interval: str = W.PANE) -> DataFrame:
    """Per 5-second arrival pane and hashtag: counts and sentiment, on a 5-second trigger."""
    boards = Leaderboards(job_dir(spark, "micro_batch", data_dir, lexicon, interval))
    lx = load_lexicon(spark, data_dir, lexicon)
    state.run_to_end(_window_writer(feed_source(spark, data_dir), boards, lx, lambda p: p, pane=interval), interval)
    return boards.panes(spark)


def event_time_trends(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """Windowed leaderboard keyed on creation time; late posts correct windows already written."""
    final = _feed_window_job(spark, data_dir, "event_time_trends", lambda p: p, lexicon, k, (), ts="created_at")
    boards = Leaderboards(job_dir(spark, "event_time_trends", data_dir, lexicon, k, ()), k)
    boards.correct(spark, len(fs.children(spark, f"{boards.root}/corrections")))
    return final


def line_stream_trends(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """The analyzer alone: windowed leaderboard over a stream of plain text lines."""
    boards = Leaderboards(job_dir(spark, "line_stream_trends", data_dir, lexicon, k), k)
    lx = load_lexicon(spark, data_dir, lexicon)

    def take(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(F.col("line_seq").alias("feed_offset"), F.col("received_at").alias("ts"), F.col("line").alias("text"))
        boards.add(L.tag_occurrences(lines, lx, keep=("ts",), by_line=False), batch_id)

    writer = read_table_stream(spark, data_dir, "text_lines").writeStream.foreachBatch(take)
    return _run_boards(spark, writer.option("checkpointLocation", f"{boards.root}/checkpoint"), boards)


def _earliest(deliveries: DataFrame) -> DataFrame:
    """The earliest delivery of each post id, and every post without one."""
    others = [c for c in deliveries.columns if c not in ("tweet_id", "arrived_at", "feed_offset")]
    return dedup.feed_dedup(deliveries, tuple(others)).select(deliveries.columns)


def stream_dedup_trends(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON, k: int = 10) -> DataFrame:
    """Windowed leaderboard after dropping replays: each post id counts once, at its earliest arrival.

    Every batch stores its earliest delivery of each id with the tags it counts, so a
    replay in any later batch meets the deliveries stored before.
    """
    root = job_dir(spark, "stream_dedup_trends", data_dir, lexicon, k)
    lx = load_lexicon(spark, data_dir, lexicon)
    schema = "feed_offset BIGINT, tweet_id BIGINT, arrived_at TIMESTAMP, tags ARRAY<STRUCT<hashtag: STRING, rounded: BIGINT>>"

    def store(posts: DataFrame, batch_id: int) -> None:
        tagged = L.tagged_posts(posts, lx, ("feed_offset", "tweet_id", "arrived_at"))
        state.write_batch_once(_earliest(tagged), f"{root}/deliveries", batch_id)

    columns = ("feed_offset", "tweet_id", "arrived_at", "text")
    state.run_to_end(feed_writer(feed_source(spark, data_dir), root, store, columns))
    kept = _earliest(state.read_batches(spark, f"{root}/deliveries", schema))
    return W.windowed_top(W.sliding_stats(kept.select(F.col("arrived_at").alias("ts"), F.inline("tags")), "ts"), k)


def posting_sessions(spark: SparkSession, data_dir: str, gap: str = "10 minutes") -> DataFrame:
    """Each author's posts in sessions of unbroken activity, by creation time.

    Every batch stores when its posts were created. Sessions are formed over all of them, so
    a post that comes late extends a session or joins two, wherever the stream was cut.
    """
    root = job_dir(spark, "posting_sessions", data_dir)
    columns = ("feed_offset", "tweet_id", "arrived_at", "user_id", "created_at")
    schema = "feed_offset BIGINT, tweet_id BIGINT, arrived_at TIMESTAMP, user_id STRING, created_at TIMESTAMP"
    state.run_to_end(feed_writer(feed_source(spark, data_dir), root, lambda posts, batch_id: state.write_batch_once(
        _earliest(posts.select(*columns)), f"{root}/deliveries", batch_id)))
    return W.sessions(_earliest(state.read_batches(spark, f"{root}/deliveries", schema)), gap)


# ---------------------------------------------------------------- relays and sources

def _relay(spark: SparkSession, data_dir: str, root: str, select: Select, log: bool = False) -> DataFrame:
    """Write the selected posts' texts as lines, with ``log`` also their display lines."""
    def store(posts: DataFrame, batch_id: int) -> None:
        kept = select(posts)
        state.write_batch_once(kept.select("text"), f"{root}/lines", batch_id, "text")
        if log:
            shown = T.display_line(F.col("created_at"), F.col("screen_name"), F.col("text")).alias("display")
            state.write_batch_once(kept.select("feed_offset", shown), f"{root}/display", batch_id)

    state.run_to_end(feed_writer(feed_source(spark, data_dir), root, store))
    if not state.any_batch(spark, f"{root}/lines"):
        return spark.createDataFrame([], "line STRING")
    return read_text_lines(spark, state.batches(f"{root}/lines"))


def keyword_relay(spark: SparkSession, data_dir: str, terms: Sequence[str] = S.DEFAULT_TRACK_TERMS) -> DataFrame:
    """Forward the texts of posts that mention a keyword as newline-framed lines."""
    terms = tuple(terms)
    return _relay(spark, data_dir, job_dir(spark, "keyword_relay", data_dir, terms), lambda p: S.track_filter(p, terms))


def location_relay(spark: SparkSession, data_dir: str, langs: Sequence[str] = S.DEFAULT_LANGS,
                   boxes: Sequence[Sequence[float]] = (S.DEFAULT_BOX,), terms: Sequence[str] = S.DEFAULT_TERMS,
                   combine: str = "all") -> DataFrame:
    """Forward the texts of posts selected by language, area and term as lines."""
    params = (tuple(langs), tuple(tuple(b) for b in boxes), tuple(terms), combine)
    return _relay(spark, data_dir, job_dir(spark, "location_relay", data_dir, params),
                  lambda p: S.feed_filter(p, langs, boxes, terms, combine))


def follower_relay(spark: SparkSession, data_dir: str, account: str | None = None,
                   cap: int = S.DEFAULT_CAP) -> DataFrame:
    """Forward texts of posts by an account's followers as lines, logging a display line for each."""
    account = account if account is not None else most_followed_account(spark, data_dir)
    root = job_dir(spark, "follower_relay", data_dir, (account, cap))
    ids = resolve_followers(spark, data_dir, account, cap, root)
    return _relay(spark, data_dir, root, lambda p: S.follower_filter(p, ids), log=True)


def line_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured text lines read as a stream into a table, each line exactly once."""
    root = job_dir(spark, "line_stream_source", data_dir)
    lines = read_table_stream(spark, data_dir, "text_lines")
    state.run_to_end(lines.writeStream.format("parquet").outputMode("append")
                     .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/table"))
    return spark.read.parquet(f"{root}/table").select("line_seq", "received_at", "line")
