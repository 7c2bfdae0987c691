"""Address rules: the listed ones read literally, the mined ones on planted combinations."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagpulse.llm import urls
from tagpulse.llm.jobs import URL_RULES

ADDRESSES = [
    None, "", "no scheme", "http://A.COM/x?y=//z", "https://www.example.com/en/1#t", "https://m.example.com/en/1",
    "https://example.com/en", "https://wwwexample.com/en/", "http://a.net/es/", "http://net/fr/1", "http://a.com",
    "http://a.com?x=/", "x://y://z.com/", "http://É.COM/\n/x", "http://notexample.com/en/3", "//a.com/"]


def literal(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = lambda s, signs: s[:min([s.find(c) for c in signs if c in s] or [len(s)])]
    host = cut(rest, "/?#")
    path = cut(rest[len(host):], "?#")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for _, r in URL_RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_listed_rules(spark):
    pages = spark.createDataFrame(list(enumerate(ADDRESSES)), "page_id bigint, url string").withColumn("host", F.lit(1))
    rows = {r.page_id: r for r in urls.judge(pages, URL_RULES).collect()}
    assert len(rows) == len(ADDRESSES)
    for i, url in enumerate(ADDRESSES):
        assert (rows[i].host, rows[i].path, rows[i].rule) == literal(url)
        assert rows[i].verdict == (dict((r, v) for v, r in URL_RULES).get(rows[i].rule, rows[i].verdict))
    assert urls.judge(pages.limit(0), URL_RULES).count() == 0


def test_mined_combinations(spark):
    # "win" alone is fine and "casino" alone is fine; only both together are bad.
    seen = [("casino-news", "allow"), ("win-news", "allow"), ("casino-win", "block"), ("garden", "allow")] * 25
    labelled = spark.createDataFrame([(f"http://{h}.com/{i}", v) for i, (h, v) in enumerate(seen)], "url string, label string")
    host, path = urls.split_url(F.col("url"))
    rules = urls.mine(labelled.select(urls.tokens(host, path).alias("tokens"), "label"))
    assert (["host:casino", "host:win"], "block") in [(r.needs, r.label) for r in rules.collect()]
    new = spark.createDataFrame([("http://casino-win.org/5",), ("http://win-news.org/5",), ("http://other.org/5",)], "url string")
    new = new.select(urls.tokens(host, path).alias("tokens"))
    found = {tuple(r.tokens): r.label for r in urls.match(new, rules).collect()}
    assert found[("host:casino", "host:org", "host:win", "path:0")] == "block"
    assert found[("host:news", "host:org", "host:win", "path:0")] == "allow"
