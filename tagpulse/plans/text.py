"""Line, token and lexicon jobs: the steps of scoring, each as its own table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import text as T
from tagpulse.operators import lines as L
from tagpulse.plans import common
from tagpulse.sources.lexicon import DEFAULT_LEXICON

# What a token can be: '#' or an ASCII lower-case letter, then letters and digits.
TOKEN_SHAPE = r"^[#a-z][a-z0-9]*\z"


def line_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's text cut into lines at CRLF, CR or LF, empty lines kept."""
    return common.lines(spark, data_dir).select("feed_offset", "tweet_id", "arrived_at", "line_no", "line")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lower-cased ASCII word and tag tokens of every line."""
    return L.tokenize(common.lines(spark, data_dir, ()))


def hashtag_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token that starts with '#', repeats included."""
    return L.hashtag_extract(common.lines(spark, data_dir, ()))


def lexicon_load(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """The validated (word, score) rows of one lexicon file."""
    return common.lexicon(spark, data_dir, lexicon).words


def lexicon_match(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """Tokens that equal a lexicon word, with the word's score."""
    return L.lexicon_match(L.tokenize(common.lines(spark, data_dir, ())), common.lexicon(spark, data_dir, lexicon))


def line_polarity(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """Each line's matched-token count and mean score (0.0 when none match)."""
    scored = L.line_polarity(common.lines(spark, data_dir, ()), common.lexicon(spark, data_dir, lexicon))
    return scored.select("feed_offset", "line_no", F.col("matched").cast("int"), "polarity")


def round_polarity(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """Each line's polarity rounded half to even."""
    scored = L.round_polarity(L.line_polarity(common.lines(spark, data_dir, ()),
                                              common.lexicon(spark, data_dir, lexicon)))
    return scored.select("feed_offset", "line_no", "polarity", "rounded")


def hashtag_polarity_pairs(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """Each hashtag occurrence with its line's polarity and rounded value."""
    pairs = L.hashtag_polarity_pairs(common.lines(spark, data_dir, ()), common.lexicon(spark, data_dir, lexicon))
    return pairs.select("feed_offset", "line_no", "token_no", "hashtag", "polarity", "rounded")


def tweet_polarity(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """Each whole post scored, line breaks acting as separators."""
    scored = L.post_polarity(common.posts(spark, data_dir, ("text",)), common.lexicon(spark, data_dir, lexicon))
    return scored.select("feed_offset", F.col("matched").cast("int"), "polarity", "rounded")


def unreachable_lexicon_keys(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """Lexicon keys no token can equal (capitals, spaces, symbols, accents, leading digits)."""
    words = common.lexicon(spark, data_dir, lexicon).words
    return words.where(~F.col("word").rlike(TOKEN_SHAPE)).select("word", "score")


def lexicon_word_hits(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """Per matched lexicon word: token hits and distinct lines holding it."""
    m = lexicon_match(spark, data_dir, lexicon)
    return m.groupBy("word", "score").agg(F.count(F.lit(1)).alias("hits"),
                                          F.count_distinct("feed_offset", "line_no").alias("lines"))


def lexicon_gaps(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON, k: int = 100) -> DataFrame:
    """The k most frequent plain (non-tag) tokens the lexicon does not score."""
    lx = common.lexicon(spark, data_dir, lexicon)
    words = lx.words.select(F.col("word").alias("token"))
    if lx.size <= L.BROADCAST_LIMIT:
        words = F.broadcast(words)
    toks = (common.lines(spark, data_dir, ())
            .select(F.explode(T.tokens(F.col("line"))).alias("token"))
            .where(~T.is_hashtag(F.col("token"))))
    counts = (toks.join(words, "token", "left_anti").groupBy("token")
              .agg(F.count(F.lit(1)).alias("occurrences")))
    return counts.orderBy(F.col("occurrences").desc(), F.col("token").asc()).limit(k)


def lexicon_coverage(spark: SparkSession, data_dir: str, lexicon: str = DEFAULT_LEXICON) -> DataFrame:
    """One row: lines, scored lines, plain tokens, matched plain tokens and their share."""
    lx = common.lexicon(spark, data_dir, lexicon)
    plain = L.lines_with_plain_counts(common.lines(spark, data_dir, ()), lx)
    agg = plain.agg(F.count(F.lit(1)).alias("lines"),
                    F.count(F.when(F.col("matched") > 0, 1)).alias("scored_lines"),
                    F.sum("plain_tokens").cast("bigint").alias("tokens"),
                    F.sum("plain_matched").cast("bigint").alias("matched_tokens"))
    return agg.select("lines", "scored_lines", F.coalesce("tokens", F.lit(0)).alias("tokens"),
                      F.coalesce("matched_tokens", F.lit(0)).alias("matched_tokens"),
                      F.try_divide(F.col("matched_tokens").cast("double"), F.col("tokens")).alias("token_share"))


# DuckDB reference definitions of the jobs above (see ``common.REFERENCE_CTES``).
TOKENS_SQL = common.reference("SELECT feed_offset, line_no, token_no, token FROM tokens")
LINE_POLARITY_SQL = common.reference(
    "SELECT feed_offset, line_no, CAST(matched AS INTEGER) AS matched, polarity FROM line_scores")
LEXICON_MATCH_SQL = common.reference("SELECT feed_offset, line_no, token_no, word, score FROM matches")
LINE_SPLIT_SQL = common.reference("SELECT feed_offset, tweet_id, arrived_at, line_no, line FROM lines")
HASHTAG_EXTRACT_SQL = common.reference(
    "SELECT feed_offset, line_no, token_no, token AS hashtag FROM tokens WHERE starts_with(token, '#')")
ROUND_POLARITY_SQL = common.reference(
    "SELECT feed_offset, line_no, polarity, CAST(round_even(polarity, 0) AS BIGINT) AS rounded FROM line_scores")
HASHTAG_POLARITY_PAIRS_SQL = common.reference(
    "SELECT feed_offset, line_no, token_no, hashtag, polarity, rounded FROM occ")
TWEET_POLARITY_SQL = common.reference("""
SELECT p.feed_offset, CAST(count(x.score) AS INTEGER) AS matched,
       CASE WHEN count(x.score) > 0 THEN CAST(sum(x.score) AS DOUBLE) / count(x.score) ELSE 0.0 END AS polarity,
       CAST(round_even(CASE WHEN count(x.score) > 0 THEN CAST(sum(x.score) AS DOUBLE) / count(x.score)
                            ELSE 0.0 END, 0) AS BIGINT) AS rounded
FROM posts p
LEFT JOIN (SELECT feed_offset, lower(unnest(regexp_extract_all(text, '[#a-zA-Z][a-zA-Z0-9]*'))) AS token
           FROM posts) t ON p.feed_offset = t.feed_offset
LEFT JOIN lexicon x ON t.token = x.word
GROUP BY p.feed_offset""")
UNREACHABLE_LEXICON_KEYS_SQL = common.reference(
    "SELECT word, score FROM lexicon WHERE NOT regexp_full_match(word, '[#a-z][a-z0-9]*')")
LEXICON_WORD_HITS_SQL = common.reference("""
SELECT word, score, count(*) AS hits, count(DISTINCT (feed_offset, line_no)) AS lines
FROM matches GROUP BY word, score""")
LEXICON_GAPS_SQL = common.reference("""
SELECT token, count(*) AS occurrences FROM tokens
WHERE NOT starts_with(token, '#') AND token NOT IN (SELECT word FROM lexicon)
GROUP BY token ORDER BY occurrences DESC, token ASC LIMIT 100""")
LEXICON_COVERAGE_SQL = common.reference("""
SELECT (SELECT count(*) FROM lines) AS lines,
       (SELECT count(*) FROM line_scores WHERE matched > 0) AS scored_lines,
       (SELECT count(*) FROM tokens WHERE NOT starts_with(token, '#')) AS tokens,
       (SELECT count(*) FROM matches m WHERE NOT starts_with(m.word, '#')) AS matched_tokens,
       CAST((SELECT count(*) FROM matches m WHERE NOT starts_with(m.word, '#')) AS DOUBLE)
         / NULLIF((SELECT count(*) FROM tokens WHERE NOT starts_with(token, '#')), 0) AS token_share""")
LEXICON_LOAD_SQL = common.reference("SELECT word, score FROM lexicon")
