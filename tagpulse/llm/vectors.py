"""All pairs of vectors whose cosine reaches a threshold, by trees of covering balls.

Unit vectors at cosine ``c`` are ``sqrt(2 - 2c)`` apart, so similar vectors are close
points and the triangle inequality can rule out whole groups. The top level of the
tree is a set of balls over the corpus: a vector is compared with its own ball and only
with those others that a partner could lie in. Inside a task, each side is nested
further into balls of half the radius at each level, and both trees are walked together:
two nodes are passed over if their balls are too far apart, count as linked throughout
if their farthest points are close enough, and else are opened, down to single vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import settle
from tagpulse.llm.components import components

#: Room for rounding in the distance bounds; the cosine itself decides in the end.
SLACK = 1e-7
#: Nodes of so few vectors are compared directly.
LEAF = 64
#: Vectors that show whether smaller balls would bring the points of a node together.
PROBE = 256
#: Rows sent on at once when vectors are dealt to tasks.
PART = 20_000
#: A corpus is cut into at least so many blocks, to keep all tasks busy, unless they would
#: be smaller than this.
LEAST_BLOCKS, SMALLEST_BLOCK = 8, 4096


def units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


@dataclass
class Node:
    """A ball: the positions it holds, its centre, its reach and the balls inside it."""

    at: np.ndarray
    centre: np.ndarray
    reach: float
    inside: list[Node] = field(default_factory=list)


def _gather(x: np.ndarray, at: np.ndarray, radius: float, most: int) -> list[np.ndarray]:
    """Balls that hold ``x[at]``, or just the first ``most + 1`` if they are more."""
    groups = []
    while len(at) and len(groups) <= most:
        near = distances(x[at], x[at[:1]])[:, 0] <= radius
        groups.append(at[near])
        at = at[~near]
    return groups


def nest(x: np.ndarray, at: np.ndarray, radius: float = 1.0) -> Node:
    """Balls over ``x[at]``, each level covering its points with half the radius of the
    one above, as long as that brings points together."""
    centre = x[at[0]]
    node = Node(at, centre, float(distances(x[at], centre[None])[:, 0].max()) + SLACK)
    while radius > node.reach:
        radius /= 2
    if len(at) <= LEAF or node.reach <= 2 * SLACK:
        return node
    few = at[::-(-len(at) // PROBE)]
    if len(few) > LEAF and len(_gather(x, few, radius, len(few) // 2)) > len(few) // 2:
        return node  # scattered points: smaller balls would hold one each
    groups = _gather(x, at, radius, 2 * len(at) // LEAF)
    if len(groups) > 2 * len(at) // LEAF:
        return node
    if len(groups) > 1:
        node.inside = [nest(x, group, radius / 2) for group in groups]
    return node


class Links:
    """Link counts and connected groups of the vectors of one task."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.counts = weights, np.zeros(len(weights), np.int64)
        self.parent, self.waiting, self.size = np.arange(len(weights)), [], 0

    def whole(self, a: np.ndarray, b: np.ndarray) -> None:
        """Every vector of ``a`` is linked with every one of ``b``."""
        self.counts[a] += self.weights[b].sum()
        self.counts[b] += self.weights[a].sum()
        self.join(np.concatenate([a, b[1:]]), np.concatenate([np.full(len(a), b[0]), np.full(len(b) - 1, a[0])]))

    def pairs(self, a: np.ndarray, b: np.ndarray) -> None:
        """Each vector of ``a`` is linked with the one of ``b`` at the same place."""
        np.add.at(self.counts, a, self.weights[b])
        np.add.at(self.counts, b, self.weights[a])
        apart = self.parent[a] != self.parent[b]
        self.join(a[apart], b[apart])

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        self.waiting.append((a, b))
        self.size += len(a)
        if self.size > 1_000_000:
            self.settle()

    def settle(self) -> None:
        if not self.waiting:
            return
        a, b = (np.concatenate(x) for x in zip(*self.waiting, strict=True))
        self.waiting, self.size = [], 0
        while True:
            low, high = np.minimum(self.parent[a], self.parent[b]), np.maximum(self.parent[a], self.parent[b])
            if (low == high).all():
                return
            np.minimum.at(self.parent, high, low)
            while not np.array_equal(up := self.parent[self.parent], self.parent):
                self.parent = up


def _tiles(x: np.ndarray, rough: np.ndarray, links: Links, a: np.ndarray, b: np.ndarray, cosine: float) -> None:
    """Add every link between ``x[a]`` and ``x[b]``, or within one if it is given twice.

    Products in single precision (``rough``) rule out most pairs; those within its
    rounding of the threshold or above it are decided in double precision.
    """
    margin = (x.shape[1] + 4) * 2.0**-22
    for i in range(0, len(a), 1024):
        p = a[i:i + 1024]
        for j in range(i if a is b else 0, len(b), 1024):
            q = b[j:j + 1024]
            near = rough[p] @ rough[q].T >= np.float32(cosine - margin)
            if not near.any():
                continue
            if a is b and i == j:
                near = np.triu(near, 1)
            m, n = np.nonzero(near)
            for k in range(0, len(m), 50_000):
                left, right = p[m[k:k + 50_000]], q[n[k:k + 50_000]]
                linked = np.einsum("ij,ij->i", x[left], x[right]) >= cosine
                links.pairs(left[linked], right[linked])


def walk(x: np.ndarray, links: Links, a: Node, b: Node, cosine: float) -> None:
    """Add every link between two nodes, or within one if it is given twice."""
    near = float(np.sqrt(max(2 - 2 * cosine, 0)))
    rough, open_ = x.astype(np.float32), [(a, b)]
    while open_:
        a, b = open_.pop()
        if a is b:
            if a.inside:
                open_ += [(p, q) for i, p in enumerate(a.inside) for q in a.inside[i:]]
            else:
                _tiles(x, rough, links, a.at, a.at, cosine)
            continue
        apart = float(distances(a.centre[None], b.centre[None])[0, 0])
        if apart - a.reach - b.reach > near + SLACK:
            continue
        if apart + a.reach + b.reach < near - SLACK:
            links.whole(a.at, b.at)
        elif a.inside and (a.reach >= b.reach or not b.inside):
            open_ += [(p, b) for p in a.inside]
        elif b.inside:
            open_ += [(a, q) for q in b.inside]
        else:
            _tiles(x, rough, links, a.at, b.at, cosine)


def _compare(cosine: float):
    """Links within a group of vectors, or only between its two sides if it has two."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", ignore_index=True)
        x = units(_unpack(group.pop("packed"), group["size"].iloc[0]))
        links, side = Links(group["copies"].to_numpy()), group["side"].to_numpy()
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if len(left):
            tree = nest(x, left)
            if len(right):
                walk(x, links, tree, nest(x, right), cosine)
            elif group["within"].iloc[0]:
                walk(x, links, tree, tree, cosine)
        links.settle()
        ids = group["vec_id"].to_numpy()
        return pd.DataFrame({"vec_id": ids, "links": links.counts, "root": ids[links.parent]})[links.counts > 0]
    return compare


def _pack(vectors: np.ndarray) -> list[bytes]:
    """The bytes of each row, in single precision if no number of the batch loses by it."""
    with np.errstate(over="ignore"):
        short = vectors.astype("<f4")
    return [v.tobytes() for v in (short if (short == vectors).all() else vectors.astype("<f8"))]


def _unpack(packed: Iterable[bytes], size: int) -> np.ndarray:
    return np.array([np.frombuffer(v, "<f4" if len(v) == 4 * size else "<f8") for v in packed], float)


def _arrays(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("embedding")
    return np.asarray(column.flatten(), float).reshape(len(column), -1)


def cover(sample: np.ndarray, most: int) -> np.ndarray:
    """Centres whose balls cover a sample, the radius halved from level to level as long
    as ``most`` centres suffice."""
    level, radius = sample[:1], 2.0
    while radius > SLACK:
        radius /= 2
        centres, rest = [], sample
        while len(rest) and len(centres) <= most:
            centres.append(rest[0])
            rest = rest[distances(rest, rest[:1])[:, 0] > radius]
        if len(centres) > most:
            break
        level = np.array(centres)
    return level


def deal(batches: Iterable[pa.RecordBatch], visits: Callable, own: np.ndarray, guests: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each vector to the tasks that compare it: its block with every block of its ball
    and of the guests there, and as a guest with every block of the balls it visits. Balls have
    ``own`` blocks of vectors and ``guests`` blocks of visitors."""
    for batch in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):
        vectors, rows, tasks = _arrays(batch), [], []
        home, visiting = visits(units(vectors))
        ids = batch.column("vec_id").to_numpy()
        slot = (ids * 0x9E3779B1 >> 7) & 0xFFFFFF
        for i, ball in enumerate(home.tolist()):
            b = int(slot[i] % own[ball])
            pairs = [(ball, min(b, c), max(b, c), int(b > c), b == c) for c in range(own[ball])]
            pairs += [(ball, b, -1 - g, 0, False) for g in range(guests[ball])] if guests[ball] else []
            for other in np.flatnonzero(visiting[i]).tolist():
                g = int(slot[i] % guests[other])
                pairs += [(other, c, -1 - g, 1, False) for c in range(own[other])]
            rows += [i] * len(pairs)
            tasks += pairs
        packed = {"packed": pa.array(_pack(vectors), pa.binary()), "vec_id": batch.column("vec_id"), "copies": batch.column("copies")}
        kinds = {"ball": pa.int64(), "first": pa.int64(), "second": pa.int64(), "side": pa.int32(), "within": pa.bool_()}
        # Sent on in parts, as a vector of a large corpus meets very many blocks.
        for at in range(0, len(rows), PART):
            taken, named = pa.array(rows[at:at + PART], pa.int64()), zip(*tasks[at:at + PART], strict=True)
            yield pa.RecordBatch.from_pydict(
                {name: column.take(taken) for name, column in packed.items()}
                | {name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), named, strict=True)}
                | {"size": pa.array([vectors.shape[1]] * len(taken), pa.int32())})


def _link_equal_lengths(valid: DataFrame, cosine: float, block: int, sample: int) -> DataFrame:
    """``embedding``, ``n_links`` and ``component_id`` of the different vectors, all of one length."""
    classes = settle(valid.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    total = classes.count()
    block = min(block, max(SMALLEST_BLOCK, -(-total // LEAST_BLOCKS)))
    part = int(1_000_000 * min(1.0, sample / max(1, total)))
    drawn = classes.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < part).select("embedding").toPandas()["embedding"]
    if not len(drawn):
        drawn = classes.select("embedding").limit(1).toPandas()["embedding"]
    centres = cover(units(np.array(drawn.tolist(), float)), max(1, min(sample, total // block))) if len(drawn) else np.zeros((0, 1))
    near = float(np.sqrt(max(2 - 2 * cosine, 0))) + SLACK

    def homes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = distances(units(_arrays(batch)), centres)
                yield pa.RecordBatch.from_arrays([pa.array(away.argmin(1)), pa.array(away.min(1))], ["ball", "reach"])

    reach = np.full(len(centres), -np.inf)
    for row in classes.select("embedding").mapInArrow(homes, "ball bigint, reach double").groupBy("ball").agg(F.max("reach").alias("reach")).collect():
        reach[row["ball"]] = row["reach"] + SLACK

    def visits(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's ball, and the later balls that may hold a partner of it."""
        away = distances(x, centres)
        home = away.argmin(1)
        return home, (away <= reach + near) & (np.arange(len(centres)) > home[:, None])

    def tallies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                home, guests = visits(units(_arrays(batch)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(centres))), pa.array(np.bincount(home, minlength=len(centres))), pa.array(guests.sum(0))],
                    ["ball", "own", "guests"])

    own, guests = np.ones(len(centres), int), np.zeros(len(centres), int)
    counted = classes.select("embedding").mapInArrow(tallies, "ball bigint, own bigint, guests bigint")
    for row in counted.groupBy("ball").agg(F.sum("own").alias("own"), F.sum("guests").alias("guests")).collect():
        own[row["ball"]], guests[row["ball"]] = (max(1, -(-row[k] // block)) for k in ("own", "guests"))

    dealt = classes.select("vec_id", "copies", "embedding").mapInArrow(
        lambda batches: deal(batches, visits, own, guests), "packed binary, vec_id bigint, copies bigint, ball bigint, first bigint, second bigint, side int, within boolean, size int")
    found = settle(dealt.groupBy("ball", "first", "second").applyInPandas(_compare(cosine), "vec_id bigint, links bigint, root bigint"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    return classes.join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def link_vectors(vectors: DataFrame, cosine: float = 0.95, block: int = 65_536, sample: int = 20_000) -> DataFrame:
    """Links and connected groups of all vectors at or above a cosine, exactly.

    Takes ``vec_id`` and ``embedding`` and returns one row per input row: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id that
    links reach, itself included) and ``kept`` (whether that is the vector itself).
    Vectors that are null, empty, zero or hold a null or non-finite component link with
    nothing, and none links with one of another length; each length is compared on its own.
    Equal vectors are compared once and counted as often as they occur. ``sample`` bounds the vectors from which the top balls
    are chosen; every vector is then placed and compared. ``block`` bounds the vectors on
    each side of a task, however full a ball is; a vector is sent once for each block that it
    meets, so larger blocks mean less to send. Rows that repeat an id are vectors of
    their own in the counts; other columns are left out.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.exists("embedding", lambda v: v != 0) & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = vectors.where(usable & F.col("vec_id").isNotNull())
    lengths = sorted(r["n"] for r in valid.select(F.size("embedding").alias("n")).distinct().collect()) or [0]
    answered = reduce(DataFrame.union, (
        _link_equal_lengths(valid.where(F.size("embedding") == n), cosine, block, sample) for n in lengths))
    # Only vectors that may link look up their class; the others answer for themselves.
    result = vectors.withColumn("usable", F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull()).join(answered, "embedding", "left")
    return result.select(
        "vec_id", F.when(F.col("usable"), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
        F.when(F.col("usable"), F.coalesce("component_id", "vec_id")).otherwise(F.col("vec_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
