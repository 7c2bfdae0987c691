"""Removed byte strings against brute force, on invented texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tagpulse.llm import substrings


def plain(texts, length):
    """(n_bytes, n_removed, n_spans, kept) of each text, comparing every string."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        own = [data[i:i + length] for i in range(len(data) - length + 1)]
        gone = np.zeros(len(data) + 2, bool)
        for i, s in enumerate(own):
            if s in seen:
                gone[i + 1:i + 1 + length] = True
        seen.update(own)
        out.append((len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()),
                    bytes(b for b, g in zip(data, gone[1:], strict=False) if not g)))
    return out


def test_suffixes_come_in_sorted_order():
    rng = random.Random(1)
    parts = [bytes(rng.choices(b"ab\0", k=rng.randrange(5, 30))) for _ in range(60)]
    owner, offset = substrings.suffix_order(parts, 5)
    got = [parts[i][j:] for i, j in zip(owner.tolist(), offset.tolist(), strict=True)]
    assert got == sorted(p[j:] for p in parts for j in range(len(p) - 4))


def test_equal_strings_have_equal_names():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 400, np.uint8)
    copy = np.concatenate([rng.integers(0, 256, 77, np.uint8), data[100:220]])
    assert (substrings.names(data, 50)[100:171] == substrings.names(copy, 50)[77:148]).all()
    assert len(substrings.names(data, 50)) == 351


def test_names_that_occur_again_are_found_in_few_bytes():
    rng = np.random.default_rng(1)
    once, again = rng.integers(-2**63, 2**63 - 1, 50_000), rng.integers(-2**63, 2**63 - 1, 500)
    batches = [substrings.pack_names(part) for part in (np.concatenate([once, again, again[:200], again[:200]]), again[200:], once[:0])]
    assert sum(len(packed) for b in batches for packed in b["packed"].to_pylist()) == 4 * 51_000
    rows = pa.Table.from_batches(batches)
    found = [substrings.shared_names(rows.filter(pc.equal(rows["shelf"], shelf)))["place"].to_pylist() for shelf in set(rows["shelf"].to_pylist())]
    assert sorted(sum(found, [])) == sorted((again & (1 << substrings.BITS) - 1).tolist())


@pytest.mark.parametrize("group", [substrings.GROUP, 1])
def test_equals_brute_force(spark, make_docs, monkeypatch, group):
    monkeypatch.setattr(substrings, "GROUP", group)
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    shared = [letters(n) for n in (49, 50, 51, 60, 90, 200, 400)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 500, "x" * 300 + "y", "ab" * 400, "ab" * 300 + "c"]
    for _ in range(80):
        parts = [letters(rng.randrange(120)), rng.choice(shared), letters(rng.randrange(60)), rng.choice(shared)[rng.randrange(30):]]
        texts.append("".join(parts))
    texts += [texts[20], texts[20]]
    docs = make_docs(texts).withColumnRenamed("lang", "name").repartition(5)
    rows = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    got = [(rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) for i in range(len(texts))]
    assert got == plain(texts, 50)
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_odd_rows(spark, make_docs):
    docs = make_docs(["a passage of more than fifty bytes, which occurs in two documents"] * 2)
    docs = docs.union(docs).union(docs.selectExpr("null", "text", "lang", "source", "n_chars"))
    rows = substrings.remove_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in rows) == [("0", 0)] * 2 + [("1", 65)] * 2 + [("None", 0)] * 2


def test_tasks_sort_few_pieces_together(spark, make_docs, monkeypatch):
    """Invented passages, each in two documents between different letters."""
    compare = substrings._compare

    def watched(length):
        def use(group):
            assert len(group) <= 8_000, "too many pieces at once"
            return compare(length)(group)
        return use
    monkeypatch.setattr(substrings, "_compare", watched)
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    shared = [letters(60) for _ in range(2_500)]
    docs = make_docs([letters(40) + s + letters(40) for s in shared * 2])
    removed = [r.n_removed for r in substrings.remove_repeats(docs).orderBy("doc_id").collect()]
    assert removed[:2_500] == [0] * 2_500 and min(removed[2_500:]) >= 60
