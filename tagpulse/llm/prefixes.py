"""The prefix trie of conversations, found by vertical bitmaps.

Conversations that start with the same turns share a path of nodes, one for each distinct
sequence of first turns. Consecutive conversation ids form a shard. A shard's index maps a
turn at a position to a bitmap of the conversations that have it there. The walk goes
depth first: the bitmap of a node, cut with the index entries of the turns that follow,
gives its children; bit counts give their sizes, and conversations that end there
form the node's end list.

Nodes are named by a hash of all their turns, so that shards agree on them. Two walks are
made. After the first one it is known which conversation of all is the smallest of each
node. In the second, only the shard of that conversation counts the node as a distinct
one, so that sums over subtrees add up across shards without meeting in one place.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import settle, small

#: The root's name.
ROOT = bytes(16)
#: The hash of an end list without entries.
NO_ENDS = hashlib.sha256(b"").hexdigest()


@dataclass(slots=True)
class Node:
    """A node as one shard sees it: bitmaps of the members and of those that end here."""

    key: bytes
    up: int
    depth: int
    members: int
    ends: int


def lowest(bits: int) -> int:
    """The place of the lowest bit that is set."""
    return (bits & -bits).bit_length() - 1


def walk(paths: list[list[bytes]]) -> list[Node]:
    """The trie of some conversations, given as lists of turn hashes; parents come first."""
    index, longer = defaultdict(int), defaultdict(int)
    for i, path in enumerate(paths):
        for at, turn in enumerate(path):
            index[at, turn] |= 1 << i
            longer[at] |= 1 << i
    nodes, open_ = [], [(ROOT, -1, 0, (1 << len(paths)) - 1)]
    while open_:
        key, up, depth, members = open_.pop()
        going = members & longer[depth] if depth in longer else 0
        me = len(nodes)
        nodes.append(Node(key, up, depth, members, members ^ going))
        while going:
            turn = paths[lowest(going)][depth]
            child = going & index[depth, turn]
            open_.append((xxhash.xxh3_128_digest(key + turn), me, depth + 1, child))
            going ^= child
    return nodes


def _shard(group: pd.DataFrame) -> tuple[np.ndarray, list[list[bytes]], list[list[int]]]:
    """Ids in order, and for each its turn hashes and lengths in order."""
    group = group.sort_values(["conv_id", "turn", "role", "hash"], na_position="first")
    ids, at = np.unique(group["conv_id"].to_numpy(), return_inverse=True)
    paths, lengths = [[] for _ in ids], [[] for _ in ids]
    for i, turn, length in zip(at.tolist(), group["hash"], group["length"], strict=True):
        if turn is not None:  # a row without one says only that the id exists
            paths[i].append(turn)
            lengths[i].append(length)
    return ids, paths, lengths


def _first_walk(group: pd.DataFrame) -> pd.DataFrame:
    """Each node's smallest conversation here, and whether any goes on from it."""
    ids, paths, _ = _shard(group)
    nodes = walk(paths)
    return pd.DataFrame({"key": [n.key for n in nodes], "conv_id": ids[[lowest(n.members) for n in nodes]], "depth": [n.depth for n in nodes],
                         "goes_on": [n.ends != n.members for n in nodes]})


def _second_walk(group: pd.DataFrame) -> pd.DataFrame:
    """Each node's share of all its numbers, and its end list."""
    ids, paths, lengths = _shard(group)
    owned = group.drop_duplicates("conv_id").set_index("conv_id").loc[ids]
    since, leaf = owned["since"].fillna(np.inf).to_numpy(), owned["leaf"].eq(True).to_numpy()
    nodes = walk(paths)
    first = [lowest(n.members) for n in nodes]
    size = [n.members.bit_count() for n in nodes]
    own = [n.depth >= since[i] for n, i in zip(nodes, first, strict=True)]
    saved = [(s - o) * int(lengths[i][n.depth - 1]) if n.depth else 0 for n, i, s, o in zip(nodes, first, size, own, strict=True)]
    # The childless node of a conversation that owns one is the node that it ends in.
    leaves = [int(o and leaf[i] and n.depth == len(paths[i])) for n, i, o in zip(nodes, first, own, strict=True)]
    children = [0] * len(nodes)
    for me in range(len(nodes) - 1, 0, -1):
        up = nodes[me].up
        saved[up] += saved[me]
        leaves[up] += leaves[me]
        children[up] += own[me]

    def ends(bits: int) -> str | None:
        found = []
        while bits:
            found.append(str(ids[lowest(bits)]))
            bits &= bits - 1
        return ",".join(found) or None

    return pd.DataFrame({
        "key": [n.key for n in nodes], "parent": [nodes[n.up].key if n.depth else None for n in nodes], "conv_id": ids[first],
        "depth": [n.depth for n in nodes], "n_convs": size, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends": [ends(n.ends) for n in nodes]})


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's whole end list, from its pieces in order, one piece at a time."""
    def batch_of(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        keys, hashes = zip(*done, strict=True) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(hashes, pa.string())], ["key", "ends_sha256"])

    key, state = None, None
    for batch in batches:
        done = []
        for new, piece in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if new == key:
                state.update(b"," + piece.encode())
                continue
            if state:
                done.append((key, state.hexdigest()))
            key, state = new, hashlib.sha256(piece.encode())
        yield batch_of(done)
    if state:
        yield batch_of([(key, state.hexdigest())])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = 5000) -> DataFrame:
    """Every node of the prefix trie of all conversations.

    Takes ``turns`` (conv_id, turn, role, text) and, if conversations without any turn are
    to count too, ``conversations`` with all ids. Turns are ordered by ``turn``, null
    first, then by role and text hash; a null role or text counts as an empty one, and
    repeated rows are turns of their own. Rows without an id are left out, as are other
    columns. ``width`` ids form a shard; a task holds only 16 bytes for each turn of its
    shards, not the text. Without any conversation there is no node.

    Returns, per node: ``conv_id`` (the smallest member, a conversation that starts with
    these turns), ``depth`` (turns), ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, which it belongs to),
    ``saved_tokens`` (characters of its subtree's turns that storing each node once saves)
    and ``ends_sha256`` (hash of the ids that end here, in order, joined by commas).
    """
    known = turns.where("conv_id is not null")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = known.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"),
                          F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("hash"), F.length(text).cast("bigint").alias("length"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        hashed = hashed.unionByName(ids, allowMissingColumns=True)
    # The smallest number stands for null, which pandas would keep only by rounding the others.
    hashed = settle(hashed.withColumn("turn", F.coalesce("turn", F.lit(-2**63))).withColumn("shard", F.floor(F.col("conv_id") / width)))

    seen = hashed.groupBy("shard").applyInPandas(_first_walk, "key binary, conv_id bigint, depth bigint, goes_on boolean")
    nodes = seen.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max("goes_on").alias("goes_on"))
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("since"), F.max(~F.col("goes_on")).alias("leaf"))
    shares = settle(hashed.join(owned, "conv_id", "left").groupBy("shard").applyInPandas(
        _second_walk, "key binary, parent binary, conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
                      "saved_tokens bigint, ends string"))

    sums = (F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    nodes = settle(shares.groupBy("key").agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums))
    ends = shares.where("ends is not null").select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id") \
        .mapInArrow(_hash_ends, "key binary, ends_sha256 string")
    # A node's parent has a smaller member only if it has other children or ends.
    parents = small(nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    return nodes.join(ends, "key", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
