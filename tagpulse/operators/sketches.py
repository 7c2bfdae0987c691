"""Bounded-memory summaries: HLL distinct counts and frequent-item sketches.

All are built-in DataSketches aggregates. A sketch per 5-second pane is combined into
each window that holds the pane, so no window ever holds its raw values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.windows import WINDOW_LENGTH, WINDOW_SLIDE, seconds

# A frequent-items sketch of m counters is off by at most 3.5 / m of all items.
SKETCH_ERROR = 3.5
MOST_COUNTERS = 1_000_000   # Spark's own limit
HLL_LG_K = 12   # 4096 buckets: about 1.6% relative standard error, exact for small sets


def _expand_to_windows(panes: DataFrame, length: str, slide: str) -> DataFrame:
    n = seconds(length) // seconds(slide)
    start = F.col("pane_start") - F.make_dt_interval(secs=F.col("_j") * seconds(slide))
    return (panes.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_j"))
            .withColumn("window_start", start).drop("_j"))


def approx_distinct_per_window(occ: DataFrame, ts: str, length: str = WINDOW_LENGTH,
                               slide: str = WINDOW_SLIDE) -> DataFrame:
    """Estimated distinct hashtags per sliding window, from unioned pane sketches."""
    panes = (occ.groupBy(F.window(ts, slide).start.alias("pane_start"))
             .agg(F.hll_sketch_agg("hashtag", HLL_LG_K).alias("sketch")))
    windows = (_expand_to_windows(panes, length, slide).groupBy("window_start")
               .agg(F.hll_union_agg("sketch").alias("sketch")))
    return windows.select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds(length)))).alias("window_end"),
        F.hll_sketch_estimate("sketch").cast("bigint").alias("distinct_hashtags"))


def approx_reach(occ: DataFrame) -> DataFrame:
    """Exact occurrences and estimated distinct authors per hashtag."""
    return occ.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)), F.lit(0))
         .cast("bigint").alias("est_authors"))


def _counters(error: float) -> int:
    return min(MOST_COUNTERS, math.ceil(SKETCH_ERROR / error))


def heavy_hitters(occ: DataFrame, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Hashtags making up at least ``share`` of all occurrences, with counts within error*N.

    One pass: every task keeps a sketch of bounded size, and the sketches are merged. The
    sketch is twice as exact as asked, so a cut half an error below ``share`` lists every
    hashtag at or above share * N and none below (share - error) * N.
    """
    counters, most = _counters(error / 2), math.ceil(1 / (share - error)) + 1
    summary = occ.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(hashtag, {min(most, counters)}, {counters})").alias("top"))
    return (summary.select("n", F.inline("top")).where(F.col("count") >= F.lit(share - error / 2) * F.col("n"))
            .select(F.col("item").alias("hashtag"), F.col("count").alias("est_count")))


def approx_windowed_top(occ: DataFrame, ts: str, k: int = 10, error: float = 0.001,
                        length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Approximate top-k per sliding window, with counts within error * W and scores
    within 5 * error * W of a window's W occurrences.

    The sketches count each hashtag together with its line's rounded polarity, of which
    there are eleven, so that they give the summed score as well.
    """
    counters = _counters(error / 11)
    items = occ.select(ts, F.concat_ws(" ", "hashtag", "rounded").alias("item"))
    panes = (items.groupBy(F.window(ts, slide).start.alias("pane_start"))
             .agg(F.expr(f"approx_top_k_accumulate(item, {counters})").alias("sketch")))
    windows = (_expand_to_windows(panes, length, slide).groupBy("window_start")
               .agg(F.expr(f"approx_top_k_combine(sketch, {counters})").alias("sketch")))
    counted = windows.select("window_start", F.expr(f"inline(approx_top_k_estimate(sketch, {counters}))"))
    tags = (counted.groupBy("window_start", F.substring_index("item", " ", 1).alias("hashtag"))
            .agg(F.sum("count").alias("est_count"),
                 F.sum(F.col("count") * F.substring_index("item", " ", -1).cast("bigint")).alias("est_score")))
    rank = Window.partitionBy("window_start").orderBy(F.col("est_count").desc(), F.col("hashtag").asc())
    return (tags.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= k)
            .select("window_start",
                    (F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds(length)))).alias("window_end"),
                    "hashtag", F.col("est_count").cast("bigint"), F.col("est_score").cast("bigint")))
