"""Line-level steps: split posts into lines, tokenize, match the lexicon, score.

The unit that is scored and counted is a line, not a post: a tag alone on its
own line gets that line's polarity. Everything here is narrow (no shuffle)
except the join form of lexicon lookup used for very large lexicons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import scoring, text
from tagpulse.sources.lexicon import Lexicon

# Lexicons up to this many words are broadcast to the token join; their size
# is counted when the lexicon is validated.
BROADCAST_LIMIT = 1_000_000


def line_split(posts: DataFrame, keep: tuple[str, ...] = ("feed_offset", "tweet_id", "arrived_at")) -> DataFrame:
    """One row per line of each post's text: the kept columns, line_no, line."""
    return posts.select(*keep, F.posexplode(text.split_lines(F.col("text"))).alias("line_no", "line"))


def tokenize(lines: DataFrame, keep: tuple[str, ...] = ("feed_offset", "line_no")) -> DataFrame:
    """One row per token of each line: the kept columns, token_no, token."""
    return lines.select(*keep, F.posexplode(text.tokens(F.col("line"))).alias("token_no", "token"))


def hashtag_extract(lines: DataFrame, keep: tuple[str, ...] = ("feed_offset", "line_no")) -> DataFrame:
    """One row per token starting with '#', repeats included."""
    return (tokenize(lines, keep).where(text.is_hashtag(F.col("token")))
            .withColumnRenamed("token", "hashtag"))


def _lexicon_side(lexicon: Lexicon) -> DataFrame:
    words = lexicon.words
    return F.broadcast(words) if lexicon.size <= BROADCAST_LIMIT else words


def lexicon_match(tokens_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tokens that equal a lexicon word exactly, with the word's score."""
    words = _lexicon_side(lexicon).withColumnRenamed("word", "token")
    return (tokens_df.join(words, "token", "inner")
            .select("feed_offset", "line_no", "token_no", F.col("token").alias("word"), "score"))


def _line_scores_by_join(lines: DataFrame, lexicon: Lexicon, keys: list[str]) -> DataFrame:
    # Large-lexicon form: explode tokens, join the lexicon, regroup per line.
    # ``keys`` must identify a line.
    toks = lines.select(*keys, F.explode(text.tokens(F.col("line"))).alias("token"))
    matches = toks.join(_lexicon_side(lexicon).withColumnRenamed("word", "token"), "token", "inner")
    per_line = matches.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("matched"),
                                           F.sum("score").alias("_total"))
    return (lines.join(per_line, keys, "left")
            .withColumn("matched", F.coalesce("matched", F.lit(0)))
            .withColumn("polarity", F.when(F.col("matched") > 0, F.col("_total") / F.col("matched"))
                        .otherwise(F.lit(0.0)))
            .drop("_total"))


def line_polarity(lines: DataFrame, lexicon: Lexicon,
                  keys: tuple[str, ...] = ("feed_offset", "line_no")) -> DataFrame:
    """Every line (empty ones too) with ``matched`` and ``polarity`` added."""
    if lexicon.size > scoring.INLINE_LIMIT:
        return _line_scores_by_join(lines, lexicon, list(keys))
    scorer = scoring.InlineScorer(lexicon)
    return (lines.withColumn("_tokens", text.tokens(F.col("line")))
            .withColumn("_scores", scorer.matched_scores("_tokens"))
            .withColumn("matched", F.size("_scores"))
            .withColumn("polarity", scoring.mean_polarity(F.col("_scores")))
            .drop("_tokens", "_scores"))


def round_polarity(scored_lines: DataFrame) -> DataFrame:
    return scored_lines.withColumn("rounded", scoring.round_half_even(F.col("polarity")))


def hashtag_polarity_pairs(lines: DataFrame, lexicon: Lexicon,
                           keep: tuple[str, ...] = ("feed_offset", "line_no")) -> DataFrame:
    """One row per hashtag occurrence with its whole line's polarity and rounded value."""
    scored = round_polarity(line_polarity(lines, lexicon, keep))
    return (scored.select(*keep, "polarity", "rounded",
                          F.posexplode(text.tokens(F.col("line"))).alias("token_no", "hashtag"))
            .where(text.is_hashtag(F.col("hashtag"))))


def post_polarity(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score each whole post: tokens of the entire text, line breaks as separators."""
    whole = posts.select("feed_offset", F.col("text").alias("line"))
    scored = round_polarity(line_polarity(whole, lexicon, ("feed_offset",)))
    return scored.select("feed_offset", "matched", "polarity", "rounded")


def tagged_posts(posts: DataFrame, lexicon: Lexicon, keep: tuple[str, ...] = (), by_line: bool = True) -> DataFrame:
    """Posts with a hashtag: the kept columns and ``tags``, an array of (hashtag, rounded).

    With ``by_line`` each line is scored on its own (the default unit); otherwise the
    whole post is. With an inline lexicon everything happens inside the row; a larger
    one is joined, for which the posts need a ``feed_offset``.
    """
    if lexicon.size > scoring.INLINE_LIMIT:
        cols = tuple(dict.fromkeys(("feed_offset",) + tuple(keep)))
        posts = posts.distinct()
        lines = line_split(posts, cols) if by_line else posts.select(*cols, F.lit(0).alias("line_no"), F.col("text").alias("line"))
        pairs = hashtag_polarity_pairs(lines, lexicon, (*cols, "line_no"))
        return pairs.groupBy(*cols).agg(F.collect_list(F.struct("hashtag", "rounded")).alias("tags")).select(*keep, "tags")
    scorer = scoring.InlineScorer(lexicon)
    unit_tokens = F.transform(text.split_lines(F.col("text")), text.tokens) if by_line else F.array(text.tokens(F.col("text")))
    scored = F.transform(
        F.expr("transform(_units, _toks -> named_struct('tags', filter(_toks, _t -> startswith(_t, '#')), "
               f"'scores', {scorer.matched_scores_sql('_toks')}))"),
        lambda unit: F.struct(unit["tags"].alias("tags"), scoring.round_half_even(scoring.mean_polarity(unit["scores"])).alias("rounded")))
    tags = F.flatten(F.transform(scored, lambda unit: F.transform(
        unit["tags"], lambda tag: F.struct(tag.alias("hashtag"), unit["rounded"].alias("rounded")))))
    # Every '#' starts a tag. A filter on ``tags`` itself would be moved below and tokenize and score each text again.
    tagged = posts.where(F.col("text").contains("#"))
    return tagged.select(*keep, unit_tokens.alias("_units")).select(*keep, tags.alias("tags"))


def tag_occurrences(posts: DataFrame, lexicon: Lexicon, keep: tuple[str, ...] = (), by_line: bool = True,
                    merge_copies: bool = False) -> DataFrame:
    """Hashtag occurrences with their rounded polarity: the input of every count.

    Columns: the kept post columns, ``hashtag``, ``rounded``. ``merge_copies`` drops
    copies of a feed row after scoring, so that only offsets, kept columns and tags are
    shuffled, not texts.
    """
    if merge_copies:
        cols = tuple(dict.fromkeys(("feed_offset",) + tuple(keep)))
        tagged = tagged_posts(posts, lexicon, cols, by_line).distinct()
    else:
        tagged = tagged_posts(posts, lexicon, keep, by_line)
    return tagged.select(*keep, F.inline("tags"))


def matched_words(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Lines with a scored token: ``tags`` (hashtags, repeats kept) and ``words``, an array
    of the scored tokens as (word, score)."""
    tagged = lines.select("feed_offset", "line_no", text.tokens(F.col("line")).alias("_tokens")).withColumn(
        "tags", text.hashtags(F.col("_tokens"))).where(F.size("tags") > 0)
    if lexicon.size > scoring.INLINE_LIMIT:
        tokens = tagged.select("feed_offset", "line_no", F.explode("_tokens").alias("token"))
        words = lexicon_match(tokens.withColumn("token_no", F.lit(0)), lexicon)
        found = words.groupBy("feed_offset", "line_no").agg(F.collect_list(F.struct("word", "score")).alias("words"))
        return tagged.join(found, ["feed_offset", "line_no"]).select("tags", "words")
    score = scoring.InlineScorer(lexicon).score_sql("_tok")
    pairs = F.expr(f"filter(transform(_tokens, _tok -> named_struct('word', _tok, 'score', CAST({score} AS INT))), _p -> _p.score IS NOT NULL)")
    return tagged.select("tags", pairs.alias("words")).where(F.size("words") > 0)


def lines_with_plain_counts(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Lines with ``matched`` (all matched tokens), ``plain_tokens`` (tokens not
    starting with '#') and ``plain_matched`` (those equal to a lexicon word)."""
    scored = line_polarity(lines, lexicon)
    plain = F.filter(text.tokens(F.col("line")), lambda t: ~text.is_hashtag(t))
    if lexicon.size > scoring.INLINE_LIMIT:
        words = _lexicon_side(lexicon).select(F.col("word").alias("token"))
        toks = scored.select("feed_offset", "line_no", F.explode(plain).alias("token"))
        hits = (toks.join(words, "token", "inner").groupBy("feed_offset", "line_no")
                .agg(F.count(F.lit(1)).alias("plain_matched")))
        return (scored.withColumn("plain_tokens", F.size(plain))
                .join(hits, ["feed_offset", "line_no"], "left")
                .withColumn("plain_matched", F.coalesce("plain_matched", F.lit(0))))
    scorer = scoring.InlineScorer(lexicon)
    return (scored.withColumn("_plain", plain)
            .withColumn("plain_tokens", F.size("_plain"))
            .withColumn("plain_matched", F.size(scorer.matched_scores("_plain")))
            .drop("_plain"))
