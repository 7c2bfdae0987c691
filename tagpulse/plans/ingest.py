"""Feed-level jobs: parsing, quarantine, projections, replays and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import text as T
from tagpulse.operators import dedup
from tagpulse.operators.archive import Archive
from tagpulse.plans import common
from tagpulse.session import job_dir
from tagpulse.sources import feed as feed_mod
from tagpulse.sources import sinks
from tagpulse.sources.tables import read_feed


def quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the feed's rejected rows, with their reason, to a quarantine table.

    Bad messages never fail the job: they are classified, not raised.
    """
    root = root or job_dir(spark, "quarantine", data_dir)
    return sinks.write_table(feed_mod.rejects(read_feed(spark, data_dir)), root)


def tweet_json_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One flat row per delivered post; rejected rows, with their reason, are set aside.

    Each message is parsed once and stored: posts under ``rejected=false`` of the newest
    run folder in ``root``, the quarantine under ``rejected=true``.
    """
    rows = feed_mod.classify(read_feed(spark, data_dir))
    rejected = F.col("reason").isNotNull()
    rows = rows.withColumns({"value": F.when(rejected, F.col("value")), "rejected": rejected}).distinct()
    stored = sinks.write_table(rows, root or job_dir(spark, "ingest", data_dir), partition_by=("rejected",))
    return stored.where(~F.col("rejected")).select(*feed_mod.POST_COLUMNS)


def bad_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that are not posts, one per distinct offset, with the reason."""
    return quarantine(spark, data_dir).select("feed_offset", "arrived_at", "value", "reason")


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per reason."""
    return feed_mod.reject_counts(feed_mod.rejects(read_feed(spark, data_dir)))


def text_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-level text of each post (never the extended full text)."""
    return common.posts(spark, data_dir, ("text",))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per language code; posts without one form their own group."""
    return (common.posts(spark, data_dir, ("lang",)).groupBy("lang")
            .agg(F.count(F.lit(1)).alias("posts")))


def late_arrivals(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Posts that arrived more than ``threshold`` seconds after they were created."""
    p = common.posts(spark, data_dir, ("tweet_id", "created_at", "arrived_at"))
    delay = (F.unix_micros("arrived_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return (p.where(F.col("created_at").isNotNull())
            .withColumn("delay_seconds", delay.cast("double"))
            .where(F.col("delay_seconds") > F.lit(float(threshold)))
            .select("feed_offset", "tweet_id", "created_at", "arrived_at", "delay_seconds"))


def display_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-line console rendering of each post."""
    p = common.posts(spark, data_dir, ("created_at", "screen_name", "text"))
    return p.select("feed_offset", T.display_line(F.col("created_at"), F.col("screen_name"),
                                                  F.col("text")).alias("display"))


def feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with replays removed: the earliest delivery of each post id."""
    return dedup.feed_dedup(common.posts(spark, data_dir, ("tweet_id", "arrived_at", "text")))


def tweet_archive_upsert(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    """Merge the feed's posts into the stored archive and return the archive."""
    root = archive_root or job_dir(spark, "tweet_archive", data_dir)
    return Archive(spark, root).merge(common.posts(spark, data_dir))


def withdrawn_post_purge(spark: SparkSession, data_dir: str, archive_root: str | None = None) -> DataFrame:
    """Merge the feed's posts and delete notices into the stored archive; withdrawn posts go and stay away."""
    root = archive_root or job_dir(spark, "purged_archive", data_dir)
    return Archive(spark, root).merge(common.posts(spark, data_dir), feed_mod.withdrawn_ids(read_feed(spark, data_dir)))


def text_line_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every post's text as newline-terminated UTF-8, then read the folder back as lines."""
    root = out_dir or job_dir(spark, "text_lines_out", data_dir)
    sinks.write_text_lines(common.posts(spark, data_dir, ("text",)), root)
    return sinks.read_text_lines(spark, root)


# DuckDB reference definitions of the jobs above (see ``common.REFERENCE_CTES``).
POSTS_SQL = common.reference(
    "SELECT feed_offset, arrived_at, tweet_id, created_at, user_id, screen_name, lang, lon, lat, text FROM posts")
REJECT_COUNTS_SQL = common.reference(
    "SELECT reason, count(*) AS rejects FROM classified WHERE reason IS NOT NULL GROUP BY reason")
LANGUAGE_COUNTS_SQL = common.reference("SELECT lang, count(*) AS posts FROM posts GROUP BY lang")
BAD_RECORD_QUARANTINE_SQL = common.reference(
    "SELECT feed_offset, arrived_at, value, reason FROM classified WHERE reason IS NOT NULL")
TEXT_PROJECTION_SQL = common.reference("SELECT feed_offset, text FROM posts")
LATE_ARRIVALS_SQL = common.reference("""
SELECT feed_offset, tweet_id, created_at, arrived_at,
       (epoch_us(arrived_at) - epoch_us(created_at)) / 1000000.0 AS delay_seconds
FROM posts WHERE created_at IS NOT NULL AND (epoch_us(arrived_at) - epoch_us(created_at)) / 1000000.0 > 10""")
DISPLAY_LINE_SQL = common.reference("""
SELECT feed_offset, coalesce(strftime(created_at, '%m/%d/%Y, %H:%M:%S') || ' ' || screen_name || ' ' || text,
                             repeat('*', 24) || ' bad or no tweet!' || repeat('*', 24)) AS display
FROM posts""")
FEED_DEDUP_SQL = common.reference("""
SELECT feed_offset, tweet_id, arrived_at, text FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY arrived_at, feed_offset) AS rn FROM posts)
WHERE tweet_id IS NULL OR rn = 1""")
TWEET_ARCHIVE_UPSERT_SQL = common.reference("""
SELECT p.tweet_id, p.created_at, p.user_id, p.screen_name, p.lang, p.lon, p.lat, p.text,
       p.arrived_at AS first_arrived_at, d.deliveries
FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY arrived_at, feed_offset) AS rn
      FROM posts WHERE tweet_id IS NOT NULL) p
JOIN (SELECT tweet_id, count(DISTINCT feed_offset) AS deliveries FROM posts WHERE tweet_id IS NOT NULL
      GROUP BY tweet_id) d ON p.tweet_id = d.tweet_id
WHERE p.rn = 1""")
WITHDRAWN_POST_PURGE_SQL = f"""
SELECT * FROM ({TWEET_ARCHIVE_UPSERT_SQL}) a WHERE tweet_id NOT IN (
  SELECT CAST(json_extract_string(value, '$.delete.status.id') AS BIGINT) FROM feed_messages
  WHERE json_valid(value) AND json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
    AND json_type(value, '$.text') IS DISTINCT FROM 'VARCHAR')"""
TEXT_LINE_SINK_SQL = common.reference("SELECT unnest(string_split_regex(text, '\\r\\n|\\r|\\n')) AS line FROM posts")
