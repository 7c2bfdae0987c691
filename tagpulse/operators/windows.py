"""Time panes and sliding windows.

Sliding windows are built from tumbling panes: occurrences are first
aggregated per (pane, hashtag) -- one shuffle with map-side combining -- and
those pane rows are then summed into the windows that contain them, block by
block (``slide_panes``). Windows are half-open and aligned to the epoch, as ``window()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.aggregates import ranked

WINDOW_LENGTH = "60 seconds"
WINDOW_SLIDE = "5 seconds"
PANE = "5 seconds"


def seconds(interval: str) -> int:
    """Whole seconds of a 'N seconds|minutes|hours' interval string."""
    amount, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600}[unit.rstrip("s")]
    return int(amount) * scale


def pane_stats(occurrences: DataFrame, ts: str, interval: str = PANE,
               measures: dict[str, Column] | None = None, keys: tuple[str, ...] = ("hashtag",)) -> DataFrame:
    """Aggregate rows into tumbling panes: pane_start, pane_end, keys, measures."""
    measures = measures or {"hashtag_count": F.count(F.lit(1)),
                            "hashtag_sentiment_score": F.sum("rounded").cast("bigint")}
    pane = F.window(F.col(ts), interval)
    return (occurrences.groupBy(pane.alias("pane"), *keys)
            .agg(*[expr.alias(name) for name, expr in measures.items()])
            .select(F.col("pane.start").alias("pane_start"), F.col("pane.end").alias("pane_end"),
                    *keys, *measures.keys()))


def slide_panes(panes: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE,
                sums: tuple[str, ...] = ("hashtag_count", "hashtag_sentiment_score"),
                keys: tuple[str, ...] = ("hashtag",)) -> DataFrame:
    """Sum pane rows (panes of ``slide`` width) into the sliding windows that hold them.

    The windows that start within one block of ``length`` need only the panes of that
    block and the next. So each pane row is sent to two blocks, not to every window,
    and one aggregate per block and key sums all windows of the block side by side.
    """
    step, n = seconds(slide), seconds(length) // seconds(slide)
    if n * step != seconds(length):
        raise ValueError("window length must be a whole number of slides")
    pane = F.floor(F.unix_seconds("pane_start") / step)
    sent = panes.select(*keys, *sums, pane.alias("_pane"), F.explode(F.array(F.lit(0), F.lit(1))).alias("_back")) \
        .withColumn("_block", F.floor(F.col("_pane") / n) - F.col("_back"))
    place = F.col("_pane") - F.col("_block") * n          # 0 .. 2n - 1, counted from the block's start
    held = [(place >= j) & (place < j + n) for j in range(n)]
    wide = sent.groupBy("_block", *keys).agg(
        *(F.count(F.when(held[j], 1)).alias(f"_rows{j}") for j in range(n)),
        *(F.sum(F.when(held[j], F.col(c))).alias(f"_{c}{j}") for c in sums for j in range(n)))
    start = lambda j: F.timestamp_seconds((F.col("_block") * n + j) * step)
    windows = F.array(*(F.struct(start(j).alias("window_start"), F.col(f"_rows{j}").alias("_rows"),
                                 *(F.col(f"_{c}{j}").alias(c) for c in sums)) for j in range(n)))
    return (wide.select(*keys, F.inline(windows)).where("_rows > 0")
            .select("window_start", (F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds(length)))).alias("window_end"),
                    *keys, *(F.col(c).cast("double" if c.endswith("_sum") else "bigint").alias(c) for c in sums)))


def sliding_stats(occurrences: DataFrame, ts: str, length: str = WINDOW_LENGTH,
                  slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per (window, hashtag) counts and sentiment sums."""
    return slide_panes(pane_stats(occurrences, ts, slide), length, slide)


def windowed_top(window_stats: DataFrame, k: int = 10) -> DataFrame:
    """Ranks 1..k per window by count, then hashtag."""
    top = ranked(window_stats, ["window_start", "window_end"], k)
    return top.select("window_start", "window_end", "rank", "hashtag", "hashtag_count",
                      "hashtag_sentiment_score")


def window_sentiment(scored_lines: DataFrame, ts: str, length: str = WINDOW_LENGTH,
                     slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per window: lines, lines with a hashtag, and mean polarity over all lines."""
    panes = pane_stats(scored_lines, ts, slide, keys=(), measures={
        "lines": F.count(F.lit(1)),
        "tagged_lines": F.count(F.when(F.col("tagged"), 1)),
        "polarity_sum": F.sum("polarity"),
    })
    windows = slide_panes(panes, length, slide, ("lines", "tagged_lines", "polarity_sum"), keys=())
    return windows.select("window_start", "window_end", "lines", "tagged_lines",
                          (F.col("polarity_sum") / F.col("lines")).alias("mean_polarity"))


def sessions(posts: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Per ``user_id``, stretches of posts in which each was created at most ``gap`` after the one before.

    Posts created at the same time are counted first. A session window ends ``gap`` after
    its last post and takes in a post that is created just then.
    """
    counts = posts.where("user_id is not null and created_at is not null").groupBy("user_id", "created_at").agg(F.count(F.lit(1)).alias("posts"))
    found = counts.groupBy("user_id", F.session_window("created_at", gap)).agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"), F.sum("posts").alias("posts"))
    return found.select("user_id", "session_start", "session_end", "posts")


def rising_hashtags(occurrences: DataFrame, ts: str, k: int = 10, length: str = WINDOW_LENGTH,
                    slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per window, the k hashtags whose count grew most since the window one slide earlier.

    A window's growth is the count of its newest pane minus the count of the
    pane that just left it. Each pane row is therefore copied into the n
    windows that hold it (adding to their counts; to the growth of the one it
    is newest in) and into the window that starts at its end (subtracting
    from its growth), and everything is summed in one aggregate: no self-join
    of windows. Only tags present in the window with positive growth rank.
    """
    panes = pane_stats(occurrences, ts, slide)
    n = seconds(length) // seconds(slide)
    if n * seconds(slide) != seconds(length):
        raise ValueError("window length must be a whole number of slides")
    j = F.col("_j")
    start = F.col("pane_start") - F.make_dt_interval(secs=j * seconds(slide))
    counted = F.when(j >= 0, F.col("hashtag_count")).otherwise(F.lit(0))
    growth = (F.when(j == n - 1, F.col("hashtag_count"))
              .when(j == -1, -F.col("hashtag_count")).otherwise(F.lit(0)))
    windows = (panes.select("hashtag", "hashtag_count", "pane_start",
                            F.explode(F.sequence(F.lit(-1), F.lit(n - 1))).alias("_j"))
               .groupBy(start.alias("window_start"), "hashtag")
               .agg(F.sum(counted).alias("hashtag_count"), F.sum(growth).alias("growth"))
               .where((F.col("hashtag_count") > 0) & (F.col("growth") > 0)))
    w = Window.partitionBy("window_start").orderBy(F.col("growth").desc(), F.col("hashtag").asc())
    return (windows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("window_start",
                    (F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds(length)))).alias("window_end"),
                    "rank", "hashtag", F.col("hashtag_count").cast("bigint"),
                    (F.col("hashtag_count") - F.col("growth")).cast("bigint").alias("previous_count"),
                    F.col("growth").cast("bigint").alias("growth")))


def sentiment_shift(window_stats: DataFrame, slide: str = WINDOW_SLIDE) -> DataFrame:
    """The change of each hashtag's mean polarity since the window one slide earlier.

    Each row is sent once as its own window and once as the next one's predecessor, so
    one aggregate brings both together without a join.
    """
    mean = F.col("hashtag_sentiment_score") / F.col("hashtag_count")
    own = window_stats.select("window_start", "hashtag", "hashtag_count", mean.alias("current_mean"), F.lit(None).cast("double").alias("previous_mean"))
    step = F.make_dt_interval(secs=F.lit(seconds(slide)))
    before = window_stats.select((F.col("window_start") + step).alias("window_start"), "hashtag", F.lit(None).cast("bigint").alias("hashtag_count"),
                                 F.lit(None).cast("double").alias("current_mean"), mean.alias("previous_mean"))
    both = own.union(before).groupBy("window_start", "hashtag").agg(
        *(F.max(c).alias(c) for c in ("hashtag_count", "previous_mean", "current_mean")))
    return both.where("previous_mean is not null and current_mean is not null").withColumn(
        "change", F.col("current_mean") - F.col("previous_mean"))


def episodes(leaderboards: DataFrame, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Unbroken stays of each hashtag on the windows' leaderboards.

    Within a stay, a window's number minus its position among the hashtag's windows is
    constant; a missed window raises it.
    """
    number = F.floor(F.unix_seconds("window_start") / seconds(slide))
    position = F.row_number().over(Window.partitionBy("hashtag").orderBy("window_start"))
    peak = F.max(F.struct("hashtag_count", F.negative(F.unix_seconds("window_start")), "hashtag_sentiment_score"))
    stays = leaderboards.withColumn("_stay", number - position).groupBy("hashtag", "_stay").agg(
        F.min("window_end").alias("entered_at"), F.max("window_end").alias("last_seen_at"), F.count(F.lit(1)).alias("windows"),
        F.min("rank").alias("best_rank"), peak.alias("_peak"))
    return stays.select("hashtag", "entered_at", "last_seen_at", "windows", "best_rank", F.col("_peak.hashtag_count").alias("peak_count"),
                        F.col("_peak.hashtag_sentiment_score").alias("peak_sentiment"))
