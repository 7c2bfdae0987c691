"""Selection jobs: which posts a keyword, language, area or follower feed delivers."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import selection as S
from tagpulse.plans import common
from tagpulse.sources.feed import POST_COLUMNS
from tagpulse.sources.tables import read_table

DEFAULT_TRACK_TERMS = S.DEFAULT_TRACK_TERMS


def track_filter(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TRACK_TERMS) -> DataFrame:
    """Posts whose text mentions any tracked keyword."""
    return S.track_filter(common.posts(spark, data_dir), terms).select(*POST_COLUMNS)


def language_filter(spark: SparkSession, data_dir: str, langs: Sequence[str] = S.DEFAULT_LANGS) -> DataFrame:
    """Posts in one of the given languages."""
    return S.language_filter(common.posts(spark, data_dir), langs).select(*POST_COLUMNS)


def bbox_filter(spark: SparkSession, data_dir: str,
                boxes: Sequence[Sequence[float]] = (S.DEFAULT_BOX,)) -> DataFrame:
    """Posts whose point lies inside any of the boxes."""
    return S.bbox_filter(common.posts(spark, data_dir), boxes).select(*POST_COLUMNS)


def feed_filter(spark: SparkSession, data_dir: str, langs: Sequence[str] = S.DEFAULT_LANGS,
                boxes: Sequence[Sequence[float]] = (S.DEFAULT_BOX,), terms: Sequence[str] = S.DEFAULT_TERMS,
                combine: str = "all") -> DataFrame:
    """Posts selected by language, area and keyword together, as the location feed does."""
    return S.feed_filter(common.posts(spark, data_dir), langs, boxes, terms, combine).select(*POST_COLUMNS)


def most_followed_account(spark: SparkSession, data_dir: str) -> str | None:
    """The account with the most listed follower ids (ties by name): the default account."""
    counts = S.account_follower_counts(read_table(spark, data_dir, "follower_pages"))
    row = counts.orderBy(F.col("ids_listed").desc(), F.col("account").asc()).select("account").first()
    return None if row is None else row["account"]


def follower_ids(spark: SparkSession, data_dir: str, account: str | None = None,
                 cap: int = S.DEFAULT_CAP) -> DataFrame:
    """An account's follower ids, page by page until the cap, as text."""
    account = account if account is not None else most_followed_account(spark, data_dir)
    pages = read_table(spark, data_dir, "follower_pages")
    if account is None:
        return S.follower_ids(pages.limit(0), None, cap)
    return S.follower_ids(pages, account, cap)


def follower_filter(spark: SparkSession, data_dir: str, account: str | None = None,
                    cap: int = S.DEFAULT_CAP) -> DataFrame:
    """Posts written by any of an account's followers."""
    ids = follower_ids(spark, data_dir, account, cap)
    return S.follower_filter(common.posts(spark, data_dir), ids).select(*POST_COLUMNS)


def account_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: pages, ids listed and distinct followers (latest fetch of each page)."""
    return S.account_follower_counts(read_table(spark, data_dir, "follower_pages"))


# DuckDB reference definitions of the jobs above (see ``common.REFERENCE_CTES``).
_POST_COLUMNS_SQL = "feed_offset, arrived_at, tweet_id, created_at, user_id, screen_name, lang, lon, lat, text"
LANGUAGE_FILTER_SQL = common.reference(f"SELECT {_POST_COLUMNS_SQL} FROM posts WHERE lang = 'en'")
BBOX_FILTER_SQL = common.reference(
    f"SELECT {_POST_COLUMNS_SQL} FROM posts WHERE lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50")
FEED_FILTER_SQL = common.reference(f"""
SELECT {_POST_COLUMNS_SQL} FROM posts
WHERE lang = 'en' AND lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50 AND contains(lower(text), '#')""")
_LATEST_PAGES_SQL = ("(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account, page_no "
                     "ORDER BY fetched_at DESC, page_id DESC) AS rn FROM follower_pages) WHERE rn = 1)")
ACCOUNT_FOLLOWER_COUNTS_SQL = common.reference(f"""
SELECT a.account, a.pages, a.ids_listed, coalesce(b.followers, 0) AS followers FROM
  (SELECT account, count(DISTINCT page_no) AS pages, CAST(sum(len(ids)) AS BIGINT) AS ids_listed
   FROM {_LATEST_PAGES_SQL} GROUP BY account) a
  LEFT JOIN (SELECT account, count(DISTINCT i) AS followers
             FROM (SELECT account, unnest(ids) AS i FROM {_LATEST_PAGES_SQL}) GROUP BY account) b
  ON a.account = b.account""")
_TAKEN_PAGES_SQL = f"""(SELECT * FROM (
  SELECT *, sum(len(ids)) OVER (PARTITION BY account ORDER BY page_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM {_LATEST_PAGES_SQL}) WHERE before IS NULL OR before < 5000)"""
_MOST_FOLLOWED_SQL = f"""(SELECT account FROM {_LATEST_PAGES_SQL} GROUP BY account
  ORDER BY sum(len(ids)) DESC, account ASC LIMIT 1)"""
FOLLOWER_IDS_SQL = common.reference(f"""
SELECT account, page_no, CAST(i - 1 AS INTEGER) AS position, CAST(ids[i] AS VARCHAR) AS follower_id
FROM (SELECT *, unnest(generate_series(1, len(ids))) AS i FROM {_TAKEN_PAGES_SQL})
WHERE account = {_MOST_FOLLOWED_SQL}""")
FOLLOWER_FILTER_SQL = common.reference(f"""
SELECT {_POST_COLUMNS_SQL} FROM posts WHERE user_id IN (
  SELECT CAST(unnest(ids) AS VARCHAR) FROM {_TAKEN_PAGES_SQL} WHERE account = {_MOST_FOLLOWED_SQL})""")
TRACK_FILTER_SQL = common.reference(f"""
SELECT {_POST_COLUMNS_SQL} FROM posts WHERE regexp_matches(lower(text), '(^|[^a-z0-9_])trump($|[^a-z0-9_])')""")
_FEED_FILTER_WHERE = ("lang = 'en' AND lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50 "
                      "AND contains(lower(text), '#')")
_TRACK_WHERE = "regexp_matches(lower(text), '(^|[^a-z0-9_])trump($|[^a-z0-9_])')"
_FOLLOWER_WHERE = (f"user_id IN (SELECT CAST(unnest(ids) AS VARCHAR) FROM {_TAKEN_PAGES_SQL} "
                   f"WHERE account = {_MOST_FOLLOWED_SQL})")
# The relays' output read back as lines.
LOCATION_RELAY_SQL = common.reference(
    f"SELECT unnest(string_split_regex(text, '\\r\\n|\\r|\\n')) AS line FROM posts WHERE {_FEED_FILTER_WHERE}")
KEYWORD_RELAY_SQL = common.reference(
    f"SELECT unnest(string_split_regex(text, '\\r\\n|\\r|\\n')) AS line FROM posts WHERE {_TRACK_WHERE}")
FOLLOWER_RELAY_SQL = common.reference(
    f"SELECT unnest(string_split_regex(text, '\\r\\n|\\r|\\n')) AS line FROM posts WHERE {_FOLLOWER_WHERE}")
LINE_STREAM_SOURCE_SQL = common.reference(
    "SELECT line_seq, timezone('UTC', received_at) AS received_at, line FROM text_lines")
