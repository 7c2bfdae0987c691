"""Property tests: the Spark jobs against a plain-Python statement of the same rules.

Texts and lexicon entries are randomly made up by the tests.
"""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagpulse.operators import aggregates as A
from tagpulse.operators import lines as L
from tagpulse.sources.lexicon import Lexicon

WORDS = {"good": 3, "bad": -3, "fine": 2, "meh": 0, "vile": -5, "win": 4, "ok2": 1, "Loud": 2, "#tag": 5}
PIECES = ["good", "bad", "Fine", "MEH", "vile", "win", "ok2", "loud", "#a", "#A", "#b2", "##", "#", "#café",
          "#日本", "x#y", "@bad", "2fine", "#a_b", " ", "  ", "\n", "\r\n", "\r", "!", ",", "é", "#tag", "tag"]
TOKEN = re.compile("[#a-zA-Z][a-zA-Z0-9]*")
LOWER = {w: s for w, s in WORDS.items()}


def brute_force_stats(texts):
    """Per hashtag: occurrences and summed rounded line polarity, by the stated rules."""
    counts, scores = Counter(), Counter()
    for text in texts:
        for line in re.split("\r\n|\r|\n", text):
            tokens = [t.lower() for t in TOKEN.findall(line)]
            matched = [LOWER[t] for t in tokens if t in LOWER]
            polarity = sum(matched) / len(matched) if matched else 0.0
            rounded = round(polarity)          # Python 3 rounds halves to even
            for t in tokens:
                if t.startswith("#"):
                    counts[t] += 1
                    scores[t] += rounded
    return {t: (counts[t], scores[t]) for t in counts}


texts_strategy = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=texts_strategy)
def test_hashtag_stats_match_brute_force(spark, texts):
    lexicon = Lexicon(words=spark.createDataFrame(list(WORDS.items()), "word string, score int"), size=len(WORDS))
    posts = spark.createDataFrame(list(enumerate(texts)), "feed_offset bigint, text string")
    stats = A.hashtag_stats(L.tag_occurrences(posts, lexicon)).collect()
    got = {r["hashtag"]: (r["hashtag_count"], r["hashtag_sentiment_score"]) for r in stats}
    assert got == brute_force_stats(texts)
    for count, score in got.values():
        assert abs(score) <= 5 * count


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=texts_strategy)
def test_results_do_not_depend_on_partitioning(spark, texts):
    lexicon = Lexicon(words=spark.createDataFrame(list(WORDS.items()), "word string, score int"), size=len(WORDS))
    posts = spark.createDataFrame(list(enumerate(texts)), "feed_offset bigint, text string")
    one = A.hashtag_stats(L.tag_occurrences(posts.coalesce(1), lexicon)).collect()
    many = A.hashtag_stats(L.tag_occurrences(posts.repartition(7), lexicon)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=texts_strategy)
def test_polarity_stays_within_the_lexicon_range(spark, texts):
    lexicon = Lexicon(words=spark.createDataFrame(list(WORDS.items()), "word string, score int"), size=len(WORDS))
    lines = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "feed_offset bigint, line_no int, line string")
    for r in L.line_polarity(lines, lexicon).collect():
        assert min(WORDS.values()) <= r["polarity"] <= max(WORDS.values()) or r["matched"] == 0
