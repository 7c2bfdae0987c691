"""Repeated lines against brute force, on invented texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tagpulse.llm import lines


def shingles(text, size=5):
    return {text[i:i + size] for i in range(max(1, len(text) - size + 1))}


def similar(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) >= 0.8 * len(a | b)


def test_near_lines_stay_once(spark, make_docs):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9)))
    base = [[word() for _ in range(30)] for _ in range(40)]
    texts, places = [None, "", "\n\n"], []
    for i in range(3, 123):
        text = []
        for _ in range(3):
            words = list(base[rng.randrange(40)])
            if rng.random() < 0.6:
                words[rng.randrange(30)] = word()
            places.append((i, len(text), " ".join(words)))
            text += [rng.choice(("", " ")) + " ".join(words), *rng.choice(([], [""]))]
        texts.append("\n".join(text))
    root = list(range(len(places)))
    for b in range(len(places)):
        for a in range(b):
            if root[a] != root[b] and similar(places[a][2], places[b][2]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    gone = {places[k][:2] for k in range(len(places)) if root[k] != k}
    expected = [t and "\n".join(line for n, line in enumerate(t.split("\n")) if (i, n) not in gone) for i, t in enumerate(texts)]
    docs = make_docs(texts).withColumnRenamed("lang", "line")
    result = lines.remove_repeats(docs.repartition(4))
    assert result.columns == [*docs.columns, "n_removed"]
    rows = {r.doc_id: r for r in result.collect()}
    wrong = sum(rows[i].text != expected[i] for i in range(len(texts)))
    assert wrong <= 2  # signatures may miss one near pair in a hundred
    assert sum(r.n_removed for r in rows.values()) > 250


def test_pairs_inside_a_large_family(spark, make_docs):
    """Variants of a form letter without a common original, each with one edited copy."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    letter, texts = [word() for _ in range(50)], []
    for _ in range(300):
        own = [word() for _ in range(8)]
        texts += [" ".join(letter + own), " ".join(letter + own[:-1] + [word()])]
    assert similar(texts[0], texts[1]) and not similar(texts[0], texts[2])
    removed = {r.doc_id for r in lines.remove_repeats(make_docs(texts)).where("n_removed = 1").collect()}
    assert removed <= set(range(1, 600, 2)) and len(removed) >= 297  # one pair in a hundred may be missed


def test_dissimilar_members_of_a_family_do_not_become_pairs(spark):
    """Variants of an invented form letter that are nearly, but not quite, similar enough."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    letter = [word() for _ in range(50)]
    texts = [" ".join(letter + [word() for _ in range(8)]) for _ in range(60)]
    texts += [t[:-1] + "z" for t in texts[:20]]
    rows = spark.createDataFrame(list(enumerate(texts)), "line bigint, text string")
    signed = lines.signatures(rows, 5).join(lines.sketches(rows, 5), "line").cache()
    pairs = lines._side(signed, "a").join(lines._side(signed, "b"), F.col("a") < F.col("b"))
    kept = {(r.a, r.b) for r in pairs.where(lines._alike(0.8)).select("a", "b").collect()}
    alike = {(a, b) for b in range(80) for a in range(b) if similar(texts[a], texts[b])}
    assert {(i, 60 + i) for i in range(20)} <= alike <= kept
    assert len(kept) < 0.1 * 80 * 79 / 2


def test_short_lines_of_one_word(spark, make_docs):
    rng = random.Random(6)
    texts = []
    for _ in range(300):
        rest = "".join(rng.choices("abcdefghijklmnop", k=29))
        texts += ["x" + rest, "y" + rest]
    removed = {r.doc_id for r in lines.remove_repeats(make_docs(texts)).where("n_removed = 1").collect()}
    assert removed <= set(range(1, 600, 2)) and len(removed) >= 297  # one pair in a hundred may be missed


def test_exact_and_odd_rows(spark, make_docs):
    docs = make_docs(["One\nTwo\nOne", "Two \nThree", "中文的一行文字没有空格" * 5, "中文的一行文字没有空格" * 5 + "。"])
    docs = docs.union(docs.where("doc_id = 1")).union(docs.selectExpr("null", "text", "lang", "source", "n_chars").limit(1))
    rows = lines.remove_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.text) for r in rows if r.doc_id not in (2, 3)) == [
        ("0", "One\nTwo"), ("1", "Three"), ("1", "Three"), ("None", "One\nTwo\nOne")]
    assert {r.doc_id: r.n_removed for r in rows if r.doc_id in (2, 3)} == {2: 0, 3: 1}
    assert lines.remove_repeats(docs.limit(0)).count() == 0


def test_signatures_are_small_and_meet_for_similar_lines(spark):
    """Invented lines, each with a copy edited at one end or in the middle, and rules."""
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefghijklmnop ", k=n)).strip().ljust(n, "q") for n in range(14, 114)]
    copies = [t + "z" if len(t) < 60 else t[:len(t) // 2] + "z" + t[len(t) // 2 + 1:] for t in texts]
    rows = spark.createDataFrame(list(enumerate([*texts, *copies, "-----", "-" * 80, "=-" * 9, "=-" * 50])), "line bigint, text string")
    bands = {}
    for r in lines.signatures(rows, 5).collect():
        assert len(r.bands) <= 10
        bands.setdefault(r.line, set()).update(r.bands)
    assert sum(bool(bands[i] & bands[100 + i]) for i in range(100)) >= 98
    assert bands[200] & bands[201] and bands[202] & bands[203]
    assert not any(bands[a] & bands[b] for b in range(100) for a in range(b))
