"""Feed message classification, post fields, and lexicon validation.

Every message and lexicon body here is made up for the tests, including the
deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tagpulse.sources import feed
from tagpulse.sources.lexicon import LexiconError, lexicon_entries, load_lexicon
from tagpulse.sources.tables import read_table

MESSAGES = [
    ('{"text":"good #a"}', None),
    ('{"text":""}', None),
    ('{"id":"x","text":"b"}', None),
    (' {"text":"padded"} ', None),
    ('{"text":"first","text":"last"}', None),
    ('{"limit":{"track":3}}', "missing_text"),
    ('[{"text":"a"}]', "missing_text"),
    ('null', "missing_text"),
    ('{"text":null}', "non_string_text"),
    ('{"text":12}', "non_string_text"),
    ('{"text":true}', "non_string_text"),
    ('{"text":["a"]}', "non_string_text"),
    ('{"text":"x', "invalid_json"),
    ('', "invalid_json"),
    ('\r', "invalid_json"),
    ('   ', "invalid_json"),
    ('{"text":"a"} trailing', "invalid_json"),
    ('{"text":"a"}{"text":"b"}', "invalid_json"),
    ('{"text":"a"}]', "invalid_json"),
]


def test_classification(spark):
    rows = [(i, dt.datetime(2026, 1, 1), v) for i, (v, _) in enumerate(MESSAGES)]
    df = spark.createDataFrame(rows, "feed_offset bigint, arrived_at timestamp, value string")
    got = {r["feed_offset"]: r["reason"] for r in feed.classify(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(MESSAGES)}
    texts = {r["feed_offset"]: r["text"] for r in feed.classify(df).collect()}
    assert texts[4] == "last"


def test_post_fields_are_strictly_typed(spark):
    msg = {"created_at": "Mon May 04 14:03:07 +0000 2026", "id": 2162579787229429760, "text": "café\nline",
           "user": {"id": 1311000000000000017, "screen_name": "bot"}, "lang": "en",
           "coordinates": {"type": "Point", "coordinates": [-73.5, 40]}}
    bad = {"created_at": 5, "id": "12", "text": "t", "user": {"id": "7", "screen_name": 9}, "lang": None,
           "coordinates": {"coordinates": [1, "2"]}}
    rows = [(1, dt.datetime(2026, 5, 4, 14, 3, 8), json.dumps(msg)), (2, dt.datetime(2026, 5, 4), json.dumps(bad)),
            (3, dt.datetime(2026, 5, 4), '{"id": 1.5e3, "text": "t"}')]
    df = spark.createDataFrame(rows, "feed_offset bigint, arrived_at timestamp, value string")
    got = {r["feed_offset"]: r for r in feed.posts(df).collect()}
    first = got[1]
    assert first["tweet_id"] == 2162579787229429760
    assert first["created_at"] == dt.datetime(2026, 5, 4, 14, 3, 7)
    assert first["user_id"] == "1311000000000000017"
    assert (first["screen_name"], first["lang"], first["lon"], first["lat"]) == ("bot", "en", -73.5, 40.0)
    assert first["text"] == "café\nline"
    second = got[2]
    assert [second[c] for c in ("tweet_id", "created_at", "user_id", "screen_name", "lang", "lon", "lat")] == [None] * 7
    assert got[3]["tweet_id"] is None


def test_copies_of_a_row_count_once(spark):
    row = (7, dt.datetime(2026, 1, 1), '{"text":"#a"}')
    df = spark.createDataFrame([row, row, row], "feed_offset bigint, arrived_at timestamp, value string")
    assert feed.posts(df).count() == 1


def test_only_possible_delete_notices_are_parsed(spark):
    notices = ['{"delete":{"status":{"id":1}}}', '{ "delete" : {"status":{"id":2}}}', '{"\\u0064elete":{"status":{"id":3}}}',
               '{"de\\u006Cete":{"status":{"id":4}}}', '{"dele\\u0074e":{"status":{"id":5}},"text":7}', '{"delete":{"status":{"id":1}}}']
    others = [None, '', '{"delete":{"status":{"id":6}},"text":"a post"}', '{"delete":{"status":{"id":"7"}}}', '{"delete":{"status":{"id":8}}',
              '{"Delete":{"status":{"id":9}}}', '{"text":"delete"}', '{"x":"\\u0064"}', '{"status":{"id":10}}']
    df = spark.createDataFrame([(v,) for v in notices + others], "value string")
    found = feed.withdrawn_ids(df)
    assert sorted(r["tweet_id"] for r in found.collect()) == [1, 2, 3, 4, 5]
    before_parse = found._jdf.queryExecution().optimizedPlan().toString().rpartition("Generate")[2]
    assert "Contains(value" in before_parse


def test_lexicon_last_duplicate_wins_and_keys_are_kept(spark):
    body = '{"a": 1, "B": 2, "a": 3, "caf\\u00e9": -4, "not good": -2}'
    files = spark.createDataFrame([("x.json", body)], "file_name string, body string")
    got = {r["word"]: r["score"] for r in lexicon_entries(files, "x.json").collect()}
    assert got == {"a": 3, "B": 2, "café": -4, "not good": -2}


@pytest.mark.parametrize("body", ['{"a": 1,}', '[1, 2]', '{"a": "1"}', '{"a": 1.5}', '{"a": 1} x', ''])
def test_lexicon_rejects_anything_but_an_object_of_integers(spark, tmp_path, body):
    data = tmp_path / "data"
    spark.createDataFrame([("bad.json", body)], "file_name string, body string") \
        .write.parquet(str(data / "lexicon_files.parquet"))
    with pytest.raises(LexiconError):
        load_lexicon(spark, str(data), "bad.json")


def test_lexicon_files_of_the_tables(spark, sf001):
    base = load_lexicon(spark, sf001, "base.json")
    body = read_table(spark, sf001, "lexicon_files").where("file_name = 'base.json'").first()["body"]
    expected = json.loads(body)
    assert base.size == len(expected)
    assert {r["word"]: r["score"] for r in base.words.collect()} == expected
    with pytest.raises(LexiconError):
        load_lexicon(spark, sf001, "draft.json")


def test_large_lexicon_path_validates_in_spark(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr("tagpulse.sources.lexicon.SMALL_LEXICON", 3)
    base = load_lexicon(spark, sf001, "base.json")
    assert base.pairs is None and base.size == base.words.count() > 3
    data = tmp_path / "data"
    spark.createDataFrame([("bad.json", '{"a": 1, "b": 2, "c": 3, "d": "4"}')], "file_name string, body string") \
        .write.parquet(str(data / "lexicon_files.parquet"))
    with pytest.raises(LexiconError):
        load_lexicon(spark, str(data), "bad.json")


def test_lexicon_from_a_json_file(spark, tmp_path):
    path = tmp_path / "words.json"
    path.write_text('{"good": 3,\n "bad": -2}')
    lexicon = load_lexicon(spark, "no tables are read", str(path))
    assert {tuple(r) for r in lexicon.words.collect()} == {("good", 3), ("bad", -2)}
