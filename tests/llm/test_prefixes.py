"""The prefix trie against one built from whole turns in memory. All turns here are made up."""

from __future__ import annotations

import hashlib
import random

from tagpulse.llm.prefixes import build_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain(paths: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = {}, {}, {}
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
        ends.setdefault(tuple(path), []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        yield node
        for child in children.get(node, []):
            yield from below(child)

    rows = []
    for node, who in members.items():
        tree = list(below(node))
        sha = hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()
        rows.append((who[0], len(node), members[node[:-1]][0] if node else None, len(who), len(children.get(node, [])),
                     sum(n not in children for n in tree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in tree if n), sha))
    return sorted(rows, key=str)


def check(spark, paths, width):
    rows = [(c, t, role, text, "x") for c, path in paths.items() for t, (role, text) in enumerate(path)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id bigint")
    assert sorted((tuple(r) for r in build_trie(turns, ids, width).collect()), key=str) == plain(paths)


def test_equals_a_trie_in_memory(spark):
    draw = random.Random(3)
    turn = lambda d: (draw.choice(["user", "assistant"]), draw.choice(["hi", "né" * 3, "", "word " * 50]) + str(draw.randrange(2) * d))
    paths = {draw.randrange(10**6): [turn(d) for d in range(draw.randrange(7))] for _ in range(300)}
    hot = [("user", "the same question"), ("assistant", "the same answer")]
    paths |= {2_000_000 + i: hot + [("user", str(i))] * (i % 3 == 0) for i in range(300)}
    for width in (7, 5000, 10**7):
        check(spark, paths, width)


def test_long_conversations_and_texts(spark):
    long = [("user", str(i)) for i in range(400)]
    check(spark, {1: long, 2: long[:399], 3: [("user", "x" * 300_000)], 9: []}, 2)


def test_odd_rows(spark):
    rows = [(1, None, None, "b", ""), (1, 0, "user", None, ""), (1, 0, "user", None, ""), (None, 0, "user", "a", ""), (2, -1, "", "b", "")]
    got = {(r.conv_id, r.depth): r for r in build_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(1, 0), (1, 1), (1, 2), (1, 3)} and got[1, 1].n_convs == 2 and got[1, 3].n_convs == 1
    assert build_trie(spark.createDataFrame([], SCHEMA)).count() == 0
