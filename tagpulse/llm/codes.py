"""Vector codes: each part of a vector is replaced by its nearest codebook entry.

Codebooks are learned by rounds of k-means over whole numbers, which makes every result
exact. Each part of the vectors is held in metric trees, built middle-out: anchors
far from each other take the points nearest to them, balls around them are merged
upwards into a tree, and each is split further in the same way. Every ball keeps the sum
and the count of its points. A round then walks each tree from its root with the list of
entries that may own a point; a ball inherits its parent's list and drops the entries
that another one beats everywhere in the ball. Once one is left, the ball's sum and count
go to it whole, without a look at the points.

Trees are built once, for the vectors of one batch each, and stored. In a round each
task answers with one sum and count per entry, whatever the number of its vectors.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import settle, small

#: Balls of so few points are not split, and their points are compared one by one.
LEAF = 64
#: Scaled components are held within this, so that sums and squares fit 64-bit numbers.
LARGEST = 1 << 26
#: Up to here, squared distances are exact in floating point, which is much faster.
EXACT = 1 << 53


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(vectors * float(scale)), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two whole-number matrices."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    most = max(abs(int(a.min())), abs(int(a.max())), abs(int(b.min())), abs(int(b.max())))
    if 4 * a.shape[1] * most * most < EXACT:
        x, y = a.astype(float), b.astype(float)
        return ((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)).astype(np.int64)
    return np.stack([((a - row) ** 2).sum(1) for row in b], axis=1)


@dataclass
class Balls:
    """A metric tree over points: ball ``i`` holds ``order[start[i]:end[i]]`` and, unless it
    is a leaf, is split into the balls ``left[i]`` and ``right[i]``. The root is the last."""

    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray
    centre: np.ndarray
    reach: np.ndarray
    sums: np.ndarray


def anchors(x: np.ndarray, most: int) -> list[np.ndarray]:
    """Up to ``most`` groups of rows: each new anchor is the point farthest from its own
    anchor and takes the points that are nearer to it."""
    owner = np.zeros(len(x), int)
    away = ((x - x[0]) ** 2).sum(1)
    for new in range(1, most):
        far = int(away.argmax())
        if away[far] == 0:
            break
        there = ((x - x[far]) ** 2).sum(1)
        owner[there < away] = new
        away = np.minimum(away, there)
    return [g for g in (np.flatnonzero(owner == i) for i in range(owner.max() + 1)) if len(g)]


def grow(points: np.ndarray) -> Balls:
    """The metric tree of whole-number points."""
    x = points.astype(float)
    members, kids, sums, centres, reaches = [], [], [], [], []

    def ball(at: np.ndarray, left: int = -1, right: int = -1) -> int:
        total = points[at].sum(0)
        centre = total / len(at)
        members.append(at)
        kids.append((left, right))
        sums.append(total)
        centres.append(centre)
        reaches.append(np.sqrt(((x[at] - centre) ** 2).sum(1).max()))
        return len(members) - 1

    def split(at: np.ndarray) -> int:
        groups = anchors(x[at], int(np.ceil(np.sqrt(len(at) / LEAF))) + 1) if len(at) > LEAF else []
        if len(groups) < 2:
            return ball(at)
        roots = np.array([split(at[g]) for g in groups])
        # Merge the two balls whose common ball would be the smallest, until one is left.
        while len(roots) > 1:
            c, r = np.array([centres[i] for i in roots]), np.array([reaches[i] for i in roots])
            reach = np.sqrt(((c[:, None] - c) ** 2).sum(2)) + r[:, None] + r
            np.fill_diagonal(reach, np.inf)
            i, j = np.unravel_index(reach.argmin(), reach.shape)
            merged = ball(np.concatenate([members[roots[i]], members[roots[j]]]), roots[i], roots[j])
            roots = np.append(np.delete(roots, [i, j]), merged)
        return int(roots[0])

    split(np.arange(len(points)))
    left, right = np.array(kids).T
    start, end = np.zeros(len(left), int), np.zeros(len(left), int)
    end[-1] = len(points)
    for i in range(len(left) - 1, -1, -1):  # a ball comes after those inside it
        if left[i] >= 0:
            middle = start[i] + len(members[left[i]])
            start[left[i]], end[left[i]], start[right[i]], end[right[i]] = start[i], middle, middle, end[i]
    return Balls(members[-1], start, end, left, right, np.array(centres), np.array(reaches), np.array(sums))


def owners(balls: Balls, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
    """Who owns which points, ties going to the first entry.

    Yields either a ball that lies wholly with one entry, as (ball, its points, the entry),
    or the points of a leaf, as (None, points, one entry for each).
    """
    first = np.sort(np.unique(entries, axis=0, return_index=True)[1])  # a repeated entry never owns anything
    e = entries.astype(float)
    stack = [(len(balls.start) - 1, first)]
    while stack:
        i, near = stack.pop()
        if len(near) > 1:
            away = ((e[near] - balls.centre[i]) ** 2).sum(1)
            best = int(away.argmin())
            apart = np.sqrt(((e[near] - e[near[best]]) ** 2).sum(1))
            # Beaten throughout the ball: every point is on the best entry's side of the plane between the two.
            near = near[away - away[best] <= 2 * balls.reach[i] * apart * (1 + 1e-9) + 1e-9 * away + 1e-6]
        at = balls.order[balls.start[i]:balls.end[i]]
        if len(near) == 1:
            yield i, at, near[0]
        elif balls.left[i] >= 0:
            stack += [(balls.left[i], near), (balls.right[i], near)]
        else:
            yield None, at, near[squared_distances(points[at], entries[near]).argmin(1)]


def cut(size: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, equal if its length allows it."""
    return [slice(size * p // parts, size * (p + 1) // parts) for p in range(parts)]


def _pack(**arrays: np.ndarray) -> bytes:
    file = io.BytesIO()
    np.savez(file, **arrays)
    return file.getvalue()


def _unpack(block: bytes, parts: int) -> tuple[np.ndarray, list[Balls]]:
    """The vectors of a block and the trees over their parts."""
    with np.load(io.BytesIO(block)) as f:
        return f["points"].astype(np.int64), [Balls(*(f[f"{name}{p}"] for name in Balls.__dataclass_fields__)) for p in range(parts)]


def _plant(parts: int, scale: int):
    """Stores each batch of vectors, by vector length, as whole numbers with their trees."""
    def plant(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, sizes = batch.column("embedding"), batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                points = whole_numbers(np.asarray(vectors.take(pa.array(at)).flatten(), float).reshape(len(at), size), scale)
                trees = {f"{name}{p}": value for p, part in enumerate(cut(size, parts)) for name, value in vars(grow(points[:, part])).items()}
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array([size], pa.int32()), "vec_ids": pa.array([batch.column("vec_id").take(pa.array(at)).to_pylist()], pa.list_(pa.int64())),
                    "labels": pa.array([batch.column("label").take(pa.array(at)).to_pylist()], pa.list_(pa.string())),
                    "block": pa.array([_pack(points=points.astype(np.int32), **trees)], pa.binary())})
    return plant


def _collect(books: dict[int, list[np.ndarray]], parts: int):
    """The sum and count of what each entry owns, over all blocks of a task."""
    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in book] for size, book in books.items()}
        for batch in batches:
            for size, block in zip(batch.column("size").to_pylist(), batch.column("block").to_pylist(), strict=True):
                points, trees = _unpack(block, parts)
                for p, part in enumerate(cut(size, parts)):
                    total = totals[size][p]
                    for ball, at, entry in owners(trees[p], points[:, part], books[size][p]):
                        if ball is not None:
                            total[entry, :-1] += trees[p].sums[ball]
                            total[entry, -1] += len(at)
                        else:
                            np.add.at(total, entry, np.column_stack([points[at, part], np.ones(len(at), np.int64)]))
        for size, found in totals.items():
            for p, total in enumerate(found):
                entry, place = np.nonzero(np.broadcast_to(total[:, -1:] > 0, total.shape))
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array(np.full(len(entry), size), pa.int32()), "part": pa.array(np.full(len(entry), p), pa.int32()),
                    "entry": pa.array(entry, pa.int32()), "place": pa.array(place, pa.int32()), "total": pa.array(total[entry, place])})
    return collect


def _encode(books: dict[int, list[np.ndarray]], parts: int):
    """Each vector's entries and its summed squared distance from them."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                points, trees = _unpack(row["block"], parts)
                chosen, error = np.zeros((len(points), parts), np.int64), np.zeros(len(points), np.int64)
                for p, part in enumerate(cut(row["size"], parts)):
                    for _, at, entry in owners(trees[p], points[:, part], books[row["size"]][p]):
                        chosen[at, p] = entry
                    error += ((points[:, part] - books[row["size"]][p][chosen[:, p]]) ** 2).sum(1)
                codes = ["".join(f"{c:02x}" for c in line) for line in chosen.tolist()]
                yield pa.RecordBatch.from_pydict({
                    "vec_id": pa.array(row["vec_ids"], pa.int64()), "label": pa.array(row["labels"], pa.string()), "code": pa.array(codes, pa.string()),
                    "error": pa.array(error), "size": pa.array(np.full(len(points), row["size"]), pa.int32())})
    return encode


def learn(blocks: DataFrame, books: dict[int, list[np.ndarray]], parts: int, rounds: int) -> dict[int, list[np.ndarray]]:
    """The codebooks after so many rounds: each entry becomes the floored mean of what it owns."""
    for _ in range(rounds):
        sums = blocks.select("size", "block").mapInArrow(_collect(books, parts), "size int, part int, entry int, place int, total bigint")
        totals = {key: [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in book] for key, book in books.items()}
        for size, part, entry, place, total in sums.groupBy("size", "part", "entry", "place").agg(F.sum("total")).collect():
            totals[size][part][entry, place] = total
        books = {size: [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), b) for b, t in zip(book, totals[size], strict=True)]
                 for size, book in books.items()}
    return books


def digest(books: dict[int, list[np.ndarray]]) -> str:
    """The SHA-256 of all entries' components as decimal numbers, joined by commas."""
    numbers = (str(v) for size in sorted(books) for book in books[size] for v in book.ravel().tolist())
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """The code of every vector, with codebooks learned from all of them.

    Takes ``vec_id``, ``embedding`` and ``label``. Components times ``scale`` are rounded
    down; each of ``parts`` consecutive parts has a codebook, which starts from the vectors
    with the smallest ids. Returns ``vec_id``, ``code`` (the entries, two hexadecimal digits
    each), ``error`` (squared distance), ``label_error`` (its sum over the rows of the
    same label, rows without one together) and ``codebooks_sha256``.

    Vectors that are null or hold a null or non-finite component are left out. Vectors of
    different lengths have codebooks of their own; a length that is no multiple of ``parts``
    gives parts that differ by one. Repeated rows all count. Rows without an id come last
    when codebooks start. Scaled components are held within 2^26. Other columns are left out.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hexadecimal digits a part, so at most 256 entries")
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                             F.col("label").cast("string").alias("label")).where(F.col("embedding").isNotNull() & usable)
    vectors = vectors.withColumn("size", F.size("embedding"))
    blocks = settle(vectors.mapInArrow(_plant(parts, scale), "size int, vec_ids array<bigint>, labels array<string>, block binary"))
    books = {}
    for size in sorted(r["size"] for r in blocks.select("size").distinct().collect()):
        first = vectors.where(F.col("size") == size).orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).collect()
        start = whole_numbers(np.array([r["embedding"] for r in first], float).reshape(len(first), size), scale)
        books[size] = [start[:, part] for part in cut(size, parts)]
    books = learn(blocks, books, parts, rounds)
    coded = settle(blocks.mapInArrow(_encode(books, parts), "vec_id bigint, label string, code string, error bigint, size int"))
    by_label = small(settle(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
