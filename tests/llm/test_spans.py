"""Repeated runs of sentences against brute force, on invented texts."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from tagpulse.llm import spans


@given(st.text(alphabet="ab .!?\n\t", max_size=60))
def test_sentences_join_to_the_text(text):
    assert "".join(spans.sentences(text)) == text


def plain(texts, length, long_words):
    """Texts after removal, comparing every run with all earlier ones."""
    seen, out = set(), []
    for text in texts:
        pieces = spans.sentences(text or "")
        real = [i for i, s in enumerate(pieces) if s.split()]
        gone = set()
        for i in range(len(real)):
            for n in range(1, length + 1):
                run = real[i:i + n]
                words = [pieces[j].lower().split() for j in run]
                if len(run) == n and (n == length or sum(map(len, words)) >= long_words):
                    key = str(words)
                    if key in seen:
                        gone |= set(range(run[0], run[-1] + 1))
                    seen.add(key)
        out.append(None if text is None else "".join(s for i, s in enumerate(pieces) if i not in gone))
    return out


def test_equals_brute_force(spark, make_docs):
    rng = random.Random(4)
    sentence = lambda: " ".join(rng.choices("abcdefghij", k=rng.choice((1, 3, 9)))).capitalize() + rng.choice(". !? ".split())
    shared = [" ".join(sentence() for _ in range(6)) for _ in range(5)]
    texts = [None, "", "\n \n", " ".join(["Ha!"] * 300)]
    for _ in range(60):
        parts = [" ".join(sentence() for _ in range(rng.randrange(8))), rng.choice(shared), sentence()]
        rng.shuffle(parts)
        texts.append(rng.choice((" ", "\n")).join(parts))
    docs = make_docs(texts).withColumnRenamed("lang", "run")
    result = spans.remove_repeats(docs.repartition(5), long_words=15)
    assert result.columns == [*docs.columns, "n_removed"]
    rows = {r.doc_id: r for r in result.collect()}
    assert [rows[i].text for i in range(len(texts))] == plain(texts, 3, 15)
    assert sum(r.n_removed > 0 for r in rows.values()) > 20
    assert spans.remove_repeats(docs.limit(0)).count() == 0


def test_long_single_sentence_and_odd_rows(spark, make_docs):
    passage = " ".join(f"word{i}" for i in range(60)) + "."
    docs = make_docs(["First. " + passage + " Last.", "Other start. " + passage + " Other end."])
    docs = docs.union(docs.where("doc_id = 1")).union(docs.selectExpr("null", "text", "lang", "source", "n_chars"))
    rows = spans.remove_repeats(docs).collect()
    assert [r.text for r in rows if r.doc_id == 0] == ["First. " + passage + " Last."]
    assert [r.text for r in rows if r.doc_id == 1] == ["Other start. Other end."] * 2
    assert sum(r.doc_id is None and passage in r.text for r in rows) == 2
