"""Inputs shared by the jobs: posts, lines and hashtag occurrences of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import lines as L
from tagpulse.sources import feed as feed_mod
from tagpulse.sources.lexicon import DEFAULT_LEXICON, Lexicon, load_lexicon
from tagpulse.sources.tables import read_feed


def posts(spark: SparkSession, data_dir: str,
          columns: tuple[str, ...] = tuple(feed_mod.POST_COLUMNS)) -> DataFrame:
    """One flat row per delivered post of the feed, with the given columns."""
    return feed_mod.posts(read_feed(spark, data_dir), columns)


def deliveries(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Posts as delivered, copies of a feed row included: ``feed_offset`` and the given columns."""
    return feed_mod.parse_posts(read_feed(spark, data_dir)).select(*dict.fromkeys(("feed_offset", *columns)))


def lexicon(spark: SparkSession, data_dir: str, file_name: str = DEFAULT_LEXICON) -> Lexicon:
    return load_lexicon(spark, data_dir, file_name)


def lines(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("tweet_id", "arrived_at")) -> DataFrame:
    """One row per line of every post: feed_offset, the kept post columns, line_no, line.

    Keep only the post columns a job needs: they are carried through the
    shuffle that drops re-delivered copies.
    """
    cols = tuple(dict.fromkeys(("feed_offset",) + tuple(keep)))
    return L.line_split(posts(spark, data_dir, cols[1:] + ("text",)), cols)


def occurrences(spark: SparkSession, data_dir: str, file_name: str = DEFAULT_LEXICON,
                keep: tuple[str, ...] = (), by_line: bool = True, delivered: DataFrame | None = None) -> DataFrame:
    """Hashtag occurrences (kept columns, hashtag, rounded) of the feed's posts, or of the
    ``delivered`` ones given. Copies of a feed row count once."""
    src = deliveries(spark, data_dir, tuple(keep) + ("text",)) if delivered is None else delivered
    return L.tag_occurrences(src, lexicon(spark, data_dir, file_name), keep, by_line, merge_copies=True)


# Reference definitions in DuckDB SQL over the input tables (registered as views
# under their own names), used by the tests to check the Spark jobs. They state
# the same rules in a second engine: one post per distinct feed_offset whose
# value is a JSON object with a string text; lines cut at CRLF, CR or LF;
# lower-cased ASCII tokens; the last duplicate lexicon key wins; a line's
# polarity is the mean score of its matched tokens, rounded half to even.
# Times are plain UTC timestamps.
REFERENCE_CTES = r"""
feed AS (SELECT DISTINCT feed_offset, timezone('UTC', arrived_at) AS arrived_at, value FROM feed_messages),
msg AS (SELECT feed_offset, arrived_at, value, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM feed),
classified AS (
  SELECT *, CASE WHEN j IS NULL THEN 'invalid_json'
                 WHEN json_type(j, '$.text') IS NULL THEN 'missing_text'
                 WHEN json_type(j, '$.text') <> 'VARCHAR' THEN 'non_string_text' END AS reason
  FROM msg),
posts AS (
  SELECT feed_offset, arrived_at,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS tweet_id,
    CASE WHEN json_type(j, '$.created_at') = 'VARCHAR'
         THEN timezone('UTC', try_strptime(json_extract_string(j, '$.created_at'), '%a %b %d %H:%M:%S %z %Y'))
         END AS created_at,
    CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.user.id') END AS user_id,
    CASE WHEN json_type(j, '$.user.screen_name') = 'VARCHAR' THEN json_extract_string(j, '$.user.screen_name') END AS screen_name,
    CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN json_extract_string(j, '$.lang') END AS lang,
    CASE WHEN json_type(j, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND json_type(j, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.coordinates.coordinates[0]') AS DOUBLE) END AS lon,
    CASE WHEN json_type(j, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND json_type(j, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.coordinates.coordinates[1]') AS DOUBLE) END AS lat,
    json_extract_string(j, '$.text') AS text
  FROM classified WHERE reason IS NULL),
lexicon AS (
  SELECT word, score FROM (
    SELECT e.key AS word, CAST(e.value AS INTEGER) AS score,
           row_number() OVER (PARTITION BY e.key ORDER BY e.id DESC) AS rn
    FROM lexicon_files f, json_each(f.body) e WHERE f.file_name = 'base.json') WHERE rn = 1),
split AS (SELECT *, string_split_regex(text, '\r\n|\r|\n') AS parts FROM posts),
lines AS (SELECT feed_offset, tweet_id, arrived_at, user_id, lang, i - 1 AS line_no, parts[i] AS line
          FROM (SELECT *, unnest(generate_series(1, len(parts))) AS i FROM split)),
tok AS (SELECT feed_offset, line_no, regexp_extract_all(line, '[#a-zA-Z][a-zA-Z0-9]*') AS toks FROM lines),
tokens AS (SELECT feed_offset, line_no, i - 1 AS token_no, lower(toks[i]) AS token
           FROM (SELECT *, unnest(generate_series(1, len(toks))) AS i FROM tok)),
matches AS (SELECT t.feed_offset, t.line_no, t.token_no, x.word, x.score
            FROM tokens t JOIN lexicon x ON t.token = x.word),
line_scores AS (
  SELECT l.feed_offset, l.line_no, l.arrived_at, l.tweet_id, l.user_id, l.lang, count(m.score) AS matched,
         CASE WHEN count(m.score) > 0 THEN CAST(sum(m.score) AS DOUBLE) / count(m.score) ELSE 0.0 END AS polarity
  FROM lines l LEFT JOIN matches m ON l.feed_offset = m.feed_offset AND l.line_no = m.line_no
  GROUP BY ALL),
occ AS (
  SELECT t.feed_offset, t.line_no, t.token_no, t.token AS hashtag, s.arrived_at, s.tweet_id, s.user_id, s.lang,
         s.polarity, CAST(round_even(s.polarity, 0) AS BIGINT) AS rounded
  FROM tokens t JOIN line_scores s ON t.feed_offset = s.feed_offset AND t.line_no = s.line_no
  WHERE starts_with(t.token, '#')),
stats AS (SELECT hashtag, count(*) AS hashtag_count, CAST(sum(rounded) AS BIGINT) AS hashtag_sentiment_score
          FROM occ GROUP BY hashtag)
"""


def reference(select: str, ctes: str = "") -> str:
    """A reference query: the shared definitions, any further ``ctes``, then ``select``."""
    more = (",\n" + ctes.strip()) if ctes.strip() else ""
    return "WITH " + REFERENCE_CTES.strip() + more + "\n" + select.strip()
