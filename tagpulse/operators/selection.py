"""Post selection: tracked keywords, languages, bounding boxes, followers.

These are the selections a filtered streaming endpoint applies before posts
are delivered; here they run as Spark filters and semi joins so they work on
stored tables and streams alike. Language and box tests are simple
comparisons that Catalyst can push to the Parquet reader once posts are
stored flat.
"""

from __future__ import annotations

import re
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.prefix import exclusive_prefix

DEFAULT_LANGS = ("en",)
# (west, south, east, north) in degrees; the default area of the location feed.
DEFAULT_BOX = (-130.0, -20.0, 100.0, 50.0)
DEFAULT_TERMS = ("#",)
# The keyword the keyword feed tracks by default.
DEFAULT_TRACK_TERMS = ("trump",)
DEFAULT_CAP = 5000
_WORD_CHAR = "[a-z0-9_]"


def track_condition(text: Column, terms: Iterable[str]) -> Column:
    """True when the lower-cased text mentions any lower-cased term.

    A term with a letter or digit must not touch a word character
    ([a-z0-9_]) on either side; a term without one is a plain substring test.
    """
    lowered = F.lower(text)
    cond = F.lit(False)
    for term in terms:
        t = term.lower()
        if any(c.isalnum() for c in t):
            pattern = f"(?<!{_WORD_CHAR}){re.escape(t)}(?!{_WORD_CHAR})"
            test = lowered.rlike(pattern)
        else:
            test = F.instr(lowered, t) > 0
        cond = cond | test
    return F.coalesce(cond, F.lit(False))


def track_filter(posts: DataFrame, terms: Sequence[str]) -> DataFrame:
    return posts.where(track_condition(F.col("text"), terms))


def language_condition(lang: Column, langs: Iterable[str]) -> Column:
    return F.coalesce(lang.isin(list(langs)), F.lit(False))


def language_filter(posts: DataFrame, langs: Sequence[str] = DEFAULT_LANGS) -> DataFrame:
    return posts.where(language_condition(F.col("lang"), langs))


def box_condition(lon: Column, lat: Column, boxes: Iterable[Sequence[float]]) -> Column:
    """Inside any (west, south, east, north) box, edges included; no point never matches."""
    cond = F.lit(False)
    for west, south, east, north in boxes:
        cond = cond | (lon.between(float(west), float(east)) & lat.between(float(south), float(north)))
    return F.coalesce(cond, F.lit(False))


def bbox_filter(posts: DataFrame, boxes: Sequence[Sequence[float]] = (DEFAULT_BOX,)) -> DataFrame:
    return posts.where(box_condition(F.col("lon"), F.col("lat"), boxes))


def feed_condition(langs: Sequence[str] = DEFAULT_LANGS, boxes: Sequence[Sequence[float]] = (DEFAULT_BOX,),
                   terms: Sequence[str] = DEFAULT_TERMS, combine: str = "all") -> Column:
    """Language always; then box and term both ('all') or either ('any')."""
    box = box_condition(F.col("lon"), F.col("lat"), boxes)
    term = track_condition(F.col("text"), terms)
    if combine == "all":
        rest = box & term
    elif combine == "any":
        rest = box | term
    else:
        raise ValueError("combine must be 'all' or 'any'")
    return language_condition(F.col("lang"), langs) & rest


def feed_filter(posts: DataFrame, langs: Sequence[str] = DEFAULT_LANGS,
                boxes: Sequence[Sequence[float]] = (DEFAULT_BOX,), terms: Sequence[str] = DEFAULT_TERMS,
                combine: str = "all") -> DataFrame:
    return posts.where(feed_condition(langs, boxes, terms, combine))


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per (account, page_no): the latest fetch, then the largest page_id.

    Picked by a hash aggregate over the small page columns (a page fetched
    many times is combined inside each task), then joined back for the id
    arrays, so the choice never moves id lists.
    """
    latest = (pages.groupBy("account", "page_no")
              .agg(F.max(F.struct("fetched_at", "page_id")).alias("_latest"))
              .select(F.col("_latest.page_id").alias("page_id")))
    return pages.join(latest, "page_id", "left_semi")


def taken_pages(pages: DataFrame, cap: int = DEFAULT_CAP, accounts: Sequence[str] | None = None) -> DataFrame:
    """Pages taken for each account: the first page always, then each page while the
    ids on all earlier pages number fewer than ``cap``. Nothing is cut or deduplicated."""
    if accounts is not None:
        pages = pages.where(F.col("account").isin(list(accounts)))
    latest = latest_pages(pages)
    sizes = latest.select("page_id", "account", "page_no", F.size("ids").alias("n"))
    taken = (exclusive_prefix(sizes, ["account"], "page_no", "n", "_before", "sum")
             .where(F.col("_before").isNull() | (F.col("_before") < cap))
             .select("page_id"))
    return latest.join(taken, "page_id", "left_semi")


def follower_ids(pages: DataFrame, account: str | None, cap: int = DEFAULT_CAP) -> DataFrame:
    """One row per id on a taken page: account, page_no, position, follower_id (text)."""
    taken = taken_pages(pages, cap, None if account is None else [account])
    return taken.select("account", "page_no",
                        F.posexplode("ids").alias("position", "_id")).select(
        "account", "page_no", "position", F.col("_id").cast("string").alias("follower_id"))


def follower_filter(posts: DataFrame, ids: DataFrame) -> DataFrame:
    """Posts whose author is among ``ids.follower_id``; each post at most once.

    A semi join: adaptive execution broadcasts the id side when its measured
    size is small and splits a hot author's partition otherwise.
    """
    followers = ids.select(F.col("follower_id").alias("user_id")).where(F.col("user_id").isNotNull())
    return posts.join(followers, "user_id", "left_semi").select(*posts.columns)


def account_follower_counts(pages: DataFrame) -> DataFrame:
    """Per account: distinct pages, ids listed (repeats counted), distinct followers."""
    latest = latest_pages(pages)
    return (latest.select("account", "page_no", F.explode_outer("ids").alias("id"))
            .groupBy("account")
            .agg(F.count_distinct("page_no").alias("pages"),
                 F.count("id").alias("ids_listed"),
                 F.count_distinct("id").alias("followers")))
