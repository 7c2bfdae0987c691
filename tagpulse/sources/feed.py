"""Parsing of the raw message feed into flat post rows, and the quarantine of
rows that are not usable posts.

A message is parsed once into a VARIANT; every field is then read with a strict
type test, so that a wrongly typed field becomes null instead of being coerced
(a numeric ``text`` must be rejected, never turned into a string).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.json import with_document

# Reject reasons, in the order they are tested.
INVALID_JSON = "invalid_json"
MISSING_TEXT = "missing_text"
NON_STRING_TEXT = "non_string_text"
REASONS = (INVALID_JSON, MISSING_TEXT, NON_STRING_TEXT)

# The flat post row every post-level job starts from.
POST_COLUMNS = ["feed_offset", "arrived_at", "tweet_id", "created_at", "user_id",
                "screen_name", "lang", "lon", "lat", "text"]
POST_SCHEMA = ("feed_offset BIGINT, arrived_at TIMESTAMP, tweet_id BIGINT, created_at TIMESTAMP, "
               "user_id STRING, screen_name STRING, lang STRING, lon DOUBLE, lat DOUBLE, text STRING")

# The explicit message schema: post column -> (JSON path, expected kind). A value
# of another kind, or a missing one, reads as null; only ``text`` decides
# whether a message is a post at all.
MESSAGE_SCHEMA = {
    "tweet_id": ("$.id", "int64"),
    "created_at": ("$.created_at", "string"),
    "user_id": ("$.user.id", "whole"),
    "screen_name": ("$.user.screen_name", "string"),
    "lang": ("$.lang", "string"),
    "lon": ("$.coordinates.coordinates[0]", "number"),
    "lat": ("$.coordinates.coordinates[1]", "number"),
    "text": ("$.text", "string"),
}

# Creation time format of the feed, e.g. 'Mon May 04 14:03:07 +0000 2026'; the
# leading English day name is checked, then the rest is parsed.
_CREATED_AT_DAY = "^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
_CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# Kind tests on ``schema_of_variant`` of a value.
_KINDS = {
    "string": lambda t: t == F.lit("STRING"),
    "int64": lambda t: t == F.lit("BIGINT"),
    "whole": lambda t: (t == F.lit("BIGINT")) | t.rlike(r"^DECIMAL\(\d+,0\)$"),
    "number": lambda t: t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
}


def _value(m: Column, name: str) -> tuple[Column, Column]:
    """The variant at a schema field's path, and whether it has the expected kind."""
    path, kind = MESSAGE_SCHEMA[name]
    v = F.variant_get(m, path, "variant")
    return v, _KINDS[kind](F.schema_of_variant(v))


def _read(v: Column, sql_type: str) -> Column:
    return F.variant_get(v, "$", sql_type)


def classify(feed: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a post) and the typed post fields to feed rows.

    Narrow: one parse per row (see ``functions.json``), no shuffle; the
    fields are then read in one projection.
    """
    parsed = with_document(feed, "value", "_m")
    m = F.col("_m")
    text, text_ok = _value(m, "text")
    reason = (F.when(m.isNull(), F.lit(INVALID_JSON))
              .when(text.isNull(), F.lit(MISSING_TEXT))
              .when(~text_ok, F.lit(NON_STRING_TEXT)))
    tweet_id, id_ok = _value(m, "tweet_id")
    created, created_ok = _value(m, "created_at")
    created_text = F.when(created_ok, _read(created, "string"))
    user_id, user_ok = _value(m, "user_id")
    lon, lon_ok = _value(m, "lon")
    lat, lat_ok = _value(m, "lat")
    has_point = lon_ok & lat_ok

    def string_field(name: str) -> Column:
        v, ok = _value(m, name)
        return F.when(ok, _read(v, "string")).alias(name)

    return parsed.select(
        *feed.columns,
        reason.alias("reason"),
        F.when(id_ok, _read(tweet_id, "bigint")).alias("tweet_id"),
        F.when(created_text.rlike(_CREATED_AT_DAY),
               F.try_to_timestamp(F.substring(created_text, 5, 1 << 16), F.lit(_CREATED_AT_FORMAT)))
         .alias("created_at"),
        F.when(user_ok, _read(user_id, "decimal(38,0)").cast("string")).alias("user_id"),
        string_field("screen_name"),
        string_field("lang"),
        F.when(has_point, _read(lon, "double")).alias("lon"),
        F.when(has_point, _read(lat, "double")).alias("lat"),
        F.when(text_ok, _read(text, "string")).alias("text"))


def parse_posts(feed: DataFrame) -> DataFrame:
    """Feed rows that are posts, as flat rows; copies of a row are not yet merged."""
    return classify(feed).where(F.col("reason").isNull()).select(*POST_COLUMNS)


def posts(feed: DataFrame, columns: list[str] | tuple[str, ...] = tuple(POST_COLUMNS)) -> DataFrame:
    """One flat row per delivered post (distinct ``feed_offset``), with the given columns.

    Rows sharing a ``feed_offset`` are identical copies, so their parsed
    projections are identical too: a ``distinct`` over the projection (which
    always holds ``feed_offset``) keeps one row per delivery. Dropping copies
    after parsing and projecting means the shuffle carries only the columns a
    job uses, never the raw message; the distinct is a hash aggregate whose
    map-side step absorbs a hot group of copies.
    """
    cols = list(dict.fromkeys(["feed_offset", *columns]))
    return parse_posts(feed).select(*cols).distinct()


def rejects(feed: DataFrame) -> DataFrame:
    """One row per distinct ``feed_offset`` that is not a post, with its reason."""
    return (classify(feed).where(F.col("reason").isNotNull())
            .select("feed_offset", "arrived_at", "value", "reason")
            .distinct())


def withdrawn_ids(feed: DataFrame) -> DataFrame:
    """``tweet_id`` of every delete notice: a message that is no post and has a 64-bit
    integer at ``delete.status.id``.

    Only messages that can hold the key ``delete`` are parsed: it stands there as it is, or
    with letters written as escapes, which all begin with ``\\u006`` or ``\\u007``.
    """
    value = F.col("value")
    candidates = feed.where(value.contains('"delete"') | value.contains("\\u006") | value.contains("\\u007"))
    parsed = with_document(candidates, "value", "_m")
    m = F.col("_m")
    _, is_post = _value(m, "text")
    named = F.variant_get(m, "$.delete.status.id", "variant")
    is_id = _KINDS["int64"](F.schema_of_variant(named)) & ~F.coalesce(is_post, F.lit(False))
    return parsed.where(is_id).select(_read(named, "bigint").alias("tweet_id")).distinct()


def reject_counts(rejected: DataFrame) -> DataFrame:
    """Quarantined rows per reason."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rejects"))
