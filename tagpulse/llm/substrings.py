"""Byte strings of a fixed length that repeat an earlier document, removed exactly.

Equal strings must meet to be compared, but a corpus has one at every byte. So each
string is named by the smallest hash among its short substrings: equal strings have the
same name, and neighbours mostly share it, which joins them into pieces a little longer
than one string. Whole copies of a text are set aside first. Only pieces whose name occurs in several documents matter. Equal pieces
are settled by the smallest document that has them. Different pieces of one name are
sorted by a suffix order of them all, built column by column: each round inserts one
symbol of every piece into their common Burrows-Wheeler transform. Strings with a common
prefix of full length are neighbours in that order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import brief_shuffles, settle, small

#: Length of the substrings whose smallest hash names a string. Texts rarely share one of
#: this length by chance, and each string has enough of them to keep the pieces long.
PART = 24
#: Longest run of strings in a piece; only monotonous text reaches it.
LONGEST = 64
#: Names are looked up in a bit array of fixed size (32 MB). Unneeded names that share a
#: bit with a needed one cost work, never a wrong result.
BITS = 28
#: Names are gathered on so many shelves, by their last bits; of the others 32 are kept there.
SHELVES = 1 << 10
#: Different pieces of one name that a task sorts at most, and about how many of several names
#: it sorts together. The order of all their suffixes takes far more memory than they do.
GROUP, TOGETHER = 20_000, 4_000


def names(data: np.ndarray, length: int) -> np.ndarray:
    """The name of the string of ``length`` bytes that starts at each place."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    for step, factor in ((1, 0xBF58476D1CE4E5B9), (2, 0x94D049BB133111EB), (4, 0xD6E8FEB86659FD93)):
        h = h[:-step] * np.uint64(factor) + h[step:]
    h = (h[:-16] * np.uint64(0xA0761D6478BD642F) + h[8:-8]) * np.uint64(0xE7037ED1A0B428DB) + h[16:]  # three eights
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    span, wide = 1, length - PART + 1
    while span * 2 <= wide:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    return np.minimum(h[:len(h) - (wide - span)], h[wide - span:]) if wide > span else h


def pieces(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, start and end of each piece of a text: its strings of one name in a row."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    name = names(np.frombuffer(data, np.uint8), length)
    starts = np.concatenate([[0], np.flatnonzero(name[1:] != name[:-1]) + 1])
    ends = np.concatenate([starts[1:], [len(name)]])
    if (ends - starts).max() > LONGEST:
        starts = np.concatenate([np.arange(a, b, LONGEST) for a, b in zip(starts, ends, strict=True)])
        ends = np.concatenate([starts[1:], [len(name)]])
    return name[starts].view(np.int64), starts, ends + length - 1


def suffix_order(parts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Part and offset of every suffix of at least ``least`` bytes, in sorted order.

    ``before`` is the transform: the symbol in front of each suffix that is in, sorted.
    A round puts the next symbol, from the right, of every part in front of the suffix
    it inserted last. Sorting by that symbol, with ties left as they are, is then the
    order of all suffixes with the new ones among them.
    """
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    text, ends, m = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint16) + 1, np.cumsum(lengths), len(parts)
    before, newest = np.zeros(m, np.uint16), np.arange(m)
    for column in range(lengths.max()):
        live = np.flatnonzero(lengths > column)
        before[newest[live]] = text[ends[live] - 1 - column]
        part = np.full(len(before), -1, np.int32)
        part[newest[live]] = live
        order = np.argsort(before, kind="stable")[len(before) - np.count_nonzero(before):]
        new = part[order] >= 0
        grown = np.zeros(m + len(order), np.uint16)
        grown[:m] = before[:m]
        grown[m:][~new] = before[m:]
        newest[part[order[new]]] = m + np.flatnonzero(new)
        before = grown
    order = np.argsort(before, kind="stable")[len(before) - np.count_nonzero(before):]
    longer = np.zeros(len(before), np.int64)
    longer[order] = m + np.arange(len(order))
    at, owner, offset = np.arange(m), np.full(len(before), -1, np.int64), np.zeros(len(before), np.int64)
    for size in range(1, lengths.max() + 1):
        live = np.flatnonzero(lengths >= size)
        at[live] = longer[at[live]]
        if size >= least:
            owner[at[live]], offset[at[live]] = live, lengths[live] - size
    kept = owner >= 0
    return owner[kept], offset[kept]


def earlier(parts: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Part and offset of each string that also occurs in a part of a smaller document."""
    owner, offset = suffix_order(parts, length)
    text = np.frombuffer(b"".join(parts), np.uint8)
    start = np.cumsum([0, *map(len, parts)])[owner] + offset
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    same = np.zeros(len(start), bool)
    for i in range(1, len(start), 100_000):
        j = min(len(start), i + 100_000)
        same[i:j] = (windows[start[i:j]] == windows[start[i - 1:j - 1]]).all(1)
    group = np.cumsum(~same) - 1
    first = np.minimum.reduceat(docs[owner], np.flatnonzero(~same)) if len(owner) else docs[:0]
    late = first[group] < docs[owner] if len(owner) else np.zeros(0, bool)
    return owner[late], offset[late]


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _handfuls(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[list[list]]:
    """The columns as lists, a few hundred rows at a time."""
    for batch in batches:
        for part in range(0, len(batch), 200):
            yield [batch.column(name).slice(part, 200).to_pylist() for name in names]


def pack_names(found: np.ndarray) -> pa.RecordBatch:
    """Names of many texts by ``shelf``, packed as four bytes each. What matters is whether
    a name occurs again, so two of each are enough."""
    low = found.view(np.uint64)
    keys = np.sort((low & np.uint64(SHELVES - 1)) << np.uint64(32) | (low // np.uint64(SHELVES)) & np.uint64(2**32 - 1))
    keys = keys[np.concatenate([np.ones(min(2, len(keys)), bool), keys[2:] != keys[:-2]])]
    shelf, rest = (keys >> np.uint64(32)).astype(np.int32), keys.astype(np.uint32)
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), shelf[1:] != shelf[:-1]]))
    packed = [part.tobytes() for part in np.split(rest, starts[1:])] if len(keys) else []
    return pa.RecordBatch.from_arrays([pa.array(shelf[starts]), pa.array(packed, pa.binary())], ["shelf", "packed"])


def shared_names(shelf: pa.Table) -> pa.Table:
    """The last ``BITS`` bits of each name that a shelf has twice."""
    rest = np.sort(np.concatenate([np.frombuffer(packed, np.uint32) for packed in shelf["packed"].to_pylist()]))
    twice = np.unique(rest[1:][rest[1:] == rest[:-1]]).astype(np.int64)
    return pa.table({"place": (twice * SHELVES + shelf["shelf"][0].as_py()) & (1 << BITS) - 1})


def _compare(length: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        part, offset = earlier(group["piece"].tolist(), group["first_id"].to_numpy(), length)
        return pd.DataFrame({"name": group["name"].to_numpy()[part], "content": group["content"].to_numpy()[part], "offset": offset})
    return compare


def _compare_spread(rivals: DataFrame, length: int) -> DataFrame:
    """As ``earlier``, for names with more pieces than one task should hold: their strings
    are sent out one by one, each to be combined with its equals."""
    places = F.sequence(F.lit(1), F.octet_length("piece") - length + 1)
    strings = rivals.select("name", "content", "first_id", F.posexplode(
        F.transform(places, lambda at: F.substring("piece", at, length))).alias("offset", "string"))
    least = strings.groupBy("string").agg(F.min("first_id").alias("least"))
    return strings.join(least, "string").where("least < first_id").select("name", "content", "offset")


def _whole_copies(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The ranges of documents whose whole text a smaller one has, and the other documents:
    a copy adds no string that its original lacks."""
    texts = docs.where(F.octet_length("text") >= length).select(
        "doc_id", "mark", F.octet_length("text").alias("size"), F.crc32("text").alias("check"))
    first = texts.groupBy("mark", "size", "check").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    first = small(settle(first.where("first_id < last_id").drop("last_id")))
    copies = settle(texts.join(first, ["mark", "size", "check"]).where("first_id < doc_id").select(
        "doc_id", "mark", F.lit(0).alias("start"), F.col("size").alias("end")).distinct())
    return copies, docs.join(small(copies.select("doc_id", "mark")), ["doc_id", "mark"], "left_anti").select("doc_id", "text", "mark")


def repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``mark`` (a hash of the text), ``start`` and ``end`` of byte ranges that are
    covered by strings of ``length`` bytes which also start in a document of a smaller id."""
    docs = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("mark"))

    copies, docs = _whole_copies(docs, length)

    def name_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(pieces(_bytes(text), length)[0]) for (texts,) in _handfuls([batch], "text") for text in texts]
            if found:
                yield pack_names(np.concatenate(found))

    packed = docs.select("text").mapInArrow(name_rows, "shelf int, packed binary")
    met = packed.groupBy("shelf").applyInArrow(shared_names, "place bigint")
    with brief_shuffles(docs.sparkSession):
        words = met.groupBy(F.shiftright("place", 6).cast("int").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (BITS - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    needed = docs.sparkSession.sparkContext.broadcast(table)

    def piece_rows(contents: bool):
        def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, texts, marks in _handfuls(batches, "doc_id", "text", "mark"):
                found, cut = [], []
                for text in texts:
                    data = _bytes(text)
                    name, start, end = pieces(data, length)
                    bit = name & (1 << BITS) - 1
                    use = np.flatnonzero(needed.value[bit >> 6] >> (bit & 63) & 1)
                    found.append((name[use], start[use], end[use]))
                    cut += [data[a:b] for a, b in zip(start[use].tolist(), end[use].tolist(), strict=True)]
                each = [len(f[0]) for f in found]
                name, start, end = (pa.array(np.concatenate(column)) for column in zip(*found, strict=True))
                content = np.fromiter((xxhash.xxh64_intdigest(c) for c in cut), np.uint64, len(cut)).view(np.int64)
                columns = {"name": name, "content": pa.array(content), "doc_id": pa.array(np.repeat(np.array(ids), each))}
                columns |= {"piece": pa.array(cut, pa.binary())} if contents else {
                    "mark": pa.array(np.repeat(np.array(marks), each)), "start": start.cast(pa.int32()), "end": end.cast(pa.int32())}
                yield pa.RecordBatch.from_pydict(columns)
        return rows

    held = docs.mapInArrow(piece_rows(True), "name bigint, content bigint, doc_id bigint, piece binary")
    distinct = settle(held.groupBy("name", "content").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                                                          F.any_value("piece").alias("piece")))
    contested = settle(distinct.groupBy("name").agg(F.count(F.lit(1)).alias("rivals")).where("rivals > 1"))
    total, most = contested.agg(F.sum("rivals"), F.max("rivals")).first()
    rivals = distinct.join(small(contested), "name")
    groups = max(1, -(-(total or 0) // TOGETHER))
    inner = rivals.where(F.col("rivals") <= GROUP).groupBy(F.pmod("name", F.lit(groups)).alias("part")).applyInPandas(
        _compare(length), "name bigint, content bigint, offset int")
    if (most or 0) > GROUP:
        inner = inner.union(_compare_spread(rivals.where(F.col("rivals") > GROUP), length))
    inner = inner.groupBy("name", "content").agg(F.collect_set("offset").alias("offsets"))
    known = settle(distinct.select("name", "content", "first_id", "last_id").join(inner, ["name", "content"], "left")
                   .where("first_id < last_id or offsets is not null").drop("last_id"))
    places = docs.mapInArrow(piece_rows(False), "name bigint, content bigint, doc_id bigint, mark bigint, start int, end int")
    met = places.join(known, ["name", "content"])
    # All of a piece if a smaller document has it, else the strings that one has in another piece.
    inner = F.transform("offsets", lambda at: F.struct((F.col("start") + at).alias("start"), (F.col("start") + at + length).alias("end")))
    covered = F.when(F.col("first_id") < F.col("doc_id"), F.array(F.struct("start", "end"))).otherwise(inner)
    return met.select("doc_id", "mark", F.inline_outer(covered)).where("start is not null").union(copies)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """What is left of every text, as UTF-8 bytes, without strings of earlier documents.

    Removes each byte covered by a string of ``length`` bytes that also starts in a
    document with a smaller ``doc_id``; all strings are judged on the input. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (binary),
    one row per input row. A null text is empty; a row without an id loses nothing and
    takes nothing from others; rows that repeat both id and text are treated alike.
    """
    # Settled, so that the pieces' shuffle files are gone before the texts are shuffled.
    cut = settle(repeated_bytes(docs, length).groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "end")).alias("cut")))
    cut = cut.withColumnsRenamed({"doc_id": "id", "mark": "m"})
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, cuts in _handfuls(batches, "doc_id", "text", "cut"):
            out = []
            for text, spans in zip(texts, cuts, strict=True):
                data = _bytes(text)
                change = np.zeros(len(data) + 1, np.int32)
                for side, step in (("start", 1), ("end", -1)):
                    np.add.at(change, np.array([s[side] for s in spans or ()], np.int64), step)
                gone = np.cumsum(change)[:-1] > 0
                runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(len(gone) and gone[0])
                out.append((len(data), int(gone.sum()), int(runs), np.frombuffer(data, np.uint8)[~gone].tobytes()))
            columns = zip(*out, strict=True)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.withColumn("mark", F.xxhash64("text")).join(cut, (F.col("doc_id") == F.col("id")) & (F.col("mark") == F.col("m")), "left")
    return joined.select("doc_id", "text", "cut").mapInArrow(
        rows, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
