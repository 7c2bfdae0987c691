"""Fingerprints and their groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tagpulse.llm import simhash
from tagpulse.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprint_equals_the_definition():
    for text in (None, "", " \t", "One", "one two", "É a b c d e", "a a a a a a", "A b\x0bC d\x1ce f g h",
                 "x y z " * 500):
        assert simhash.fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_close_fingerprints_share_a_key():
    rng = random.Random(5)
    a = np.array([rng.getrandbits(63) for _ in range(6000)], np.int64)
    b = np.array([x ^ sum(1 << p for p in rng.sample(range(63), i % 4)) for i, x in enumerate(a.tolist())], np.int64)
    left, right = simhash.keys(a, False), simhash.keys(b, True)
    assert (left[:, :, None] == right[:, None, :]).any(axis=(1, 2)).all()


def test_every_word_has_one_near_codeword():
    words = np.random.default_rng(3).integers(0, 1 << 23, 500)
    near = simhash.codewords(words)
    assert near.min() >= 0 and near.max() < 1 << 12
    assert {len(set(row)) for row in near.tolist()} == {1, 6}


def test_components(spark):
    chain = [(i, i + 1) for i in range(40, 60)] + [(7, 3), (3, 9), (9, 7), (5, 5), (None, 1), (100, 2)]
    chain += [(1000, i) for i in range(1001, 1300)]
    rows = components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    found = {r.node: r.component for r in rows}
    assert len(rows) == len(found)
    assert found == {**{i: 40 for i in range(41, 61)}, 7: 3, 9: 3, 100: 2, **{i: 1000 for i in range(1001, 1300)}}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_groups_equal_brute_force(spark, make_docs):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  ", "one", "ONE"]
    for _ in range(12):
        base = rng.choices(words, k=300)
        texts.append(" ".join(base))
        for _ in range(4):
            base = list(base)
            base[rng.randrange(300)] = rng.choice(words)
            texts.append(" ".join(base))
    docs = make_docs(texts).withColumnRenamed("lang", "component_id")
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = smallest_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {i: (prints[i], expected[i]) for i in prints}
    assert len(set(expected.values())) < len(texts) - 12
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_more_bits_than_the_keys_reach(spark, make_docs):
    with pytest.raises(ValueError):
        simhash.near_duplicates(make_docs(["a"]), most_bits=4)
