"""Benchmark items in documents against brute force, on invented texts."""

from __future__ import annotations

import random
import re

from tagpulse.llm import decontaminate


def plain_shingles(text, size=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_equals_brute_force(spark, make_docs):
    rng = random.Random(8)
    draw = lambda n: [rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(n)]
    items = [" ".join(draw(n)) for n in (3, 5, 6, 12, 30, 60, 60)] + [None, "", "..."]
    texts = [None, "", "?!", items[0], items[0] + " more", items[1].upper() + "!"]
    for i in range(60):
        part = items[i % 7].split()
        for _ in range(rng.randrange(4)):
            part[rng.randrange(len(part))] = rng.choice(("new", "other"))
        texts.append(" ".join(draw(rng.choice((0, 10, 3000)))) + "\n" + ", ".join(part) + ". " + " ".join(draw(10)))
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(5, items[5]), (None, items[5])], "item_id bigint, text string")
    docs = make_docs(texts).withColumnRenamed("lang", "item_id")
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            wants = plain_shingles(item)
            has = plain_shingles(text, 3 if i == 0 else 5)      # the first item has three words
            if wants and len(wants & has) >= 0.8 * len(wants) - 1e-9:
                expected[d, i] = round(len(wants & has) / len(wants), 9)
    rows = decontaminate.find_items(docs.union(docs.limit(9)), benchmark).collect()
    assert {(r.doc_id, r.item_id): round(r.containment, 9) for r in rows} == expected
    assert len(rows) == len(expected) > 20 and sum(i == 0 and d > 4 for d, i in expected) > 2
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}


def test_empty_tables(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "a b c d e f")], "item_id bigint, text string")
    docs = make_docs(["a b c d e f"])
    assert decontaminate.find_items(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find_items(docs.limit(0), benchmark).count() == 0
    assert decontaminate.find_items(docs, benchmark).count() == 1
