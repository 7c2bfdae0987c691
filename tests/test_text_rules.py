"""Golden cases for line splitting, tokenizing, scoring and rounding.

All lines and lexicon entries are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagpulse.functions import text as T
from tagpulse.operators import lines as L
from tagpulse.sources.lexicon import Lexicon

# A made-up lexicon covering every score from -5 to 5, plus keys no token can equal.
WORDS = [("superb", 5), ("win", 4), ("good", 3), ("fine", 2), ("okay", 1), ("meh", 0), ("doubt", -1),
         ("weak", -2), ("bad", -3), ("fraud", -4), ("vile", -5), ("not good", -2), ("so-so", -1), ("Loud", 2)]

# (line, hashtags, polarity, rounded)
GOLDEN = [
    ("good #A", ["#a"], 3.0, 3),
    ("good fine #a", ["#a"], 2.5, 2),
    ("okay fine #b", ["#b"], 1.5, 2),
    ("bad weak #b", ["#b"], -2.5, -2),
    ("okay meh #c", ["#c"], 0.5, 0),
    ("WIN #a #A", ["#a", "#a"], 4.0, 4),
    ("#good", ["#good"], 0.0, 0),
    ("good good bad #c", ["#c"], 1.0, 1),
    ("superb day", [], 5.0, 5),
    ("not good so-so Loud #d", ["#d"], 3.0, 3),
    ("#café #a_b #日本 ##x", ["#caf", "#a", "#", "#", "#x"], 0.0, 0),
    ("@bad 2fine http://example.com/x#Frag", ["#frag"], -0.5, 0),
    ("vile #2020 y#z", ["#2020", "#z"], -5.0, -5),
    ("", [], 0.0, 0),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon(words=spark.createDataFrame(WORDS, "word string, score int"), size=len(WORDS))


@pytest.fixture(scope="module")
def golden_lines(spark):
    rows = [(i, 0, line) for i, (line, _, _, _) in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, "feed_offset bigint, line_no int, line string")


def test_tokens_and_hashtags(golden_lines):
    got = {r["feed_offset"]: r["tags"] for r in golden_lines.select(
        "feed_offset", T.hashtags(T.tokens(F.col("line"))).alias("tags")).collect()}
    for i, (_, tags, _, _) in enumerate(GOLDEN):
        assert got[i] == tags


def test_polarity_and_rounding(golden_lines, lexicon):
    scored = L.round_polarity(L.line_polarity(golden_lines, lexicon)).collect()
    got = {r["feed_offset"]: (r["polarity"], r["rounded"]) for r in scored}
    for i, (_, _, polarity, rounded) in enumerate(GOLDEN):
        assert got[i] == (polarity, rounded)


def test_join_form_scores_like_inline_form(golden_lines, lexicon, monkeypatch):
    inline = {tuple(r) for r in L.line_polarity(golden_lines, lexicon).collect()}
    monkeypatch.setattr("tagpulse.functions.scoring.INLINE_LIMIT", 0)
    joined = {tuple(r) for r in L.line_polarity(golden_lines, lexicon)
              .select(*golden_lines.columns, "matched", "polarity").collect()}
    assert inline == joined


def test_leaderboard_tie_break_and_counts(spark, lexicon):
    from tagpulse.operators import aggregates as A
    posts = spark.createDataFrame([(i, line) for i, (line, _, _, _) in enumerate(GOLDEN)],
                                  "feed_offset bigint, text string")
    top = A.top_hashtags(A.hashtag_stats(L.tag_occurrences(posts, lexicon)), 10).collect()
    assert [tuple(r) for r in top] == [
        ("#a", 5, 13), ("#", 2, 0), ("#b", 2, 0), ("#c", 2, 1), ("#2020", 1, -5),
        ("#caf", 1, 0), ("#d", 1, 3), ("#frag", 1, 0), ("#good", 1, 0), ("#x", 1, 0)]


def test_a_tag_on_its_own_line_gets_that_lines_polarity(spark, lexicon):
    from tagpulse.operators import aggregates as A
    posts = spark.createDataFrame([(1, "superb\n#a")], "feed_offset bigint, text string")
    assert [tuple(r) for r in A.hashtag_stats(L.tag_occurrences(posts, lexicon)).collect()] == [("#a", 1, 0)]
    whole = A.hashtag_stats(L.tag_occurrences(posts, lexicon, by_line=False)).collect()
    assert [tuple(r) for r in whole] == [("#a", 1, 5)]


@pytest.mark.parametrize("by_line", [True, False])
def test_each_text_is_tokenized_once_to_find_its_tags(spark, lexicon, by_line):
    posts = spark.createDataFrame([(1, "good #A\nbad"), (2, "no tag"), (3, None), (4, ""), (5, "#"), (6, "x#y##z"), (6, "x#y##z")],
                                  "feed_offset bigint, text string")
    tagged = L.tagged_posts(posts, lexicon, ("feed_offset",), by_line).where("feed_offset > 0")
    got = sorted((r["feed_offset"], [t["hashtag"] for t in r["tags"]]) for r in tagged.collect())
    assert got == [(1, ["#a"]), (5, ["#"]), (6, ["#y", "#", "#z"]), (6, ["#y", "#", "#z"])]
    assert tagged._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_line_split_keeps_empty_lines(spark):
    posts = spark.createDataFrame([(1, None, None, "a\r\nb\rc\n\nd\n"), (2, None, None, "")],
                                  "feed_offset bigint, tweet_id bigint, arrived_at timestamp, text string")
    got = sorted((r["feed_offset"], r["line_no"], r["line"]) for r in L.line_split(posts).collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (1, 3, ""), (1, 4, "d"), (1, 5, ""), (2, 0, "")]


def test_display_line(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5), "ann", "hi"), (None, "ann", "hi"),
                                (dt.datetime(2024, 1, 2, 3, 4, 5), None, "hi")],
                               "created_at timestamp, screen_name string, text string")
    got = [r[0] for r in df.select(T.display_line(F.col("created_at"), F.col("screen_name"), F.col("text"))).collect()]
    placeholder = "*" * 24 + " bad or no tweet!" + "*" * 24
    assert got == ["01/02/2024, 03:04:05 ann hi", placeholder, placeholder]


def test_display_line_is_utc_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP '2024-01-02 03:04:05 UTC' AS created_at, 'ann' AS screen_name, 'hi' AS text")
        got = df.select(T.display_line(F.col("created_at"), F.col("screen_name"), F.col("text"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == "01/02/2024, 03:04:05 ann hi"


def test_inlined_lexicon_survives_awkward_keys(spark):
    from tagpulse.functions.scoring import InlineScorer
    # Made-up keys with quotes, backslashes, line breaks and accents.
    words = [("it's", 1), ("back\\slash", 2), ("new\nline", 3), ("café", 4), ("plain", 5), ("'; drop", 1)]
    lexicon = Lexicon(words=spark.createDataFrame(words, "word string, score int"), size=len(words))
    lines = spark.createDataFrame([(1, 0, "plain it's back\\slash café")], "feed_offset bigint, line_no int, line string")
    got = L.line_polarity(lines, lexicon).first()
    assert (got["matched"], got["polarity"]) == (1, 5.0)
    assert InlineScorer(lexicon).score_sql("t").count("WHEN") == 6   # one per distinct score, plus the miss test


def test_times_are_utc_in_every_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on this day, and 05:30 and 06:30 show the same there in November.
        times = [1710037800, 1730611800, 1730615400]
        rows = spark.createDataFrame([(t,) for t in times], "t bigint").select(F.timestamp_seconds("t").alias("t"))
        shown = rows.select(T.display_line(F.col("t"), F.lit("ann"), F.lit("hi")), T.report_header(F.col("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in shown] == [f"{d}, {c} ann hi" for d, c in (
        ("03/10/2024", "02:30:00"), ("11/03/2024", "05:30:00"), ("11/03/2024", "06:30:00"))]
    assert shown[0][1] == "-" * 18 + " 10/03/2024 02:30:00 " + "-" * 18


def test_unreachable_keys_match_in_full(spark, tmp_path):
    from tagpulse.plans import text as jobs
    body = '{"good": 3, "good\\n": 1, "#tag": 2, "Loud": 2}'
    spark.createDataFrame([("base.json", body)], "file_name string, body string").write.parquet(f"{tmp_path}/lexicon_files.parquet")
    assert {r["word"] for r in jobs.unreachable_lexicon_keys(spark, str(tmp_path)).collect()} == {"good\n", "Loud"}


def test_pairs_of_a_line_with_thousands_of_tags(spark):
    from tagpulse.operators import aggregates as A
    tags = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(5000)), lambda i: F.concat(F.lit("#"), i)).alias("tags"))
    assert A.hashtag_cooccurrence(tags).count() == 5000 * 4999 // 2
