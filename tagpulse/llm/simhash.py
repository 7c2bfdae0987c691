"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidates are found by fuzzy hashing with the binary Golay code, in which every
23-bit word lies within 3 bits of exactly one codeword. A 64-bit fingerprint is cut
into three segments. If two fingerprints differ in at most 3 bits, then some two of
the segments differ in at most one bit each. If two words differ in at most one
bit, the codeword nearest to one lies within 4 bits of the other. So one fingerprint
files under its nearest codeword in one segment and the codewords within 4 bits
(at most six) in the other; its partner does the reverse, and they share a key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import settle
from tagpulse.llm.components import components

#: Generator polynomial of the Golay code, bit i standing for x^i.
GENERATOR = 0b110001110101
#: Lowest bit and width of the three segments; none is wider than a code word.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The most differing bits for which the keys find every pair.
REACH = 3


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a whole text over its word shingles, as a signed number.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    A text of fewer words than a shingle counts as one, and one of none gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64)
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(rows, "doc_id bigint, fingerprint bigint")


@cache
def _code() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of all values of each of a word's three octets, and for each syndrome
    the six bit patterns that lead to the codewords within 4 bits (the nearest first,
    and repeated where it is the only one)."""
    powers = [1]
    for _ in range(22):
        x = powers[-1] << 1
        powers.append(x ^ GENERATOR if x >> 11 else x)
    octets = np.zeros((3, 256), np.int64)
    for place, power in enumerate(powers):
        octets[place // 8] ^= np.where(np.arange(256) >> place % 8 & 1, power, 0)
    found: dict[int, list[int]] = {}
    for weight in range(5):
        for places in combinations(range(23), weight):
            syndrome = 0
            for place in places:
                syndrome ^= powers[place]
            found.setdefault(syndrome, []).append(sum(1 << p for p in places))
    return octets, np.array([(found[s] + found[s][:1] * 5)[:6] for s in range(1 << 11)])


def codewords(words: np.ndarray) -> np.ndarray:
    """The 12-bit indices of the codewords within 4 bits of each 23-bit word, six columns."""
    octets, patterns = _code()
    syndromes = octets[0][words & 255] ^ octets[1][words >> 8 & 255] ^ octets[2][words >> 16]
    return (words[:, None] ^ patterns[syndromes]) >> 11


def keys(prints: np.ndarray, mirrored: bool) -> np.ndarray:
    """The 18 keys of each fingerprint, for one side of the comparison or the other."""
    near = [codewords((prints.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1))
            for low, width in SEGMENTS]
    out = []
    for pair, (i, j) in enumerate(combinations(range(3), 2)):
        first, second = (near[i], near[j][:, :1]) if mirrored else (near[i][:, :1], near[j])
        out.append(pair << 24 | first << 12 | second)
    return np.hstack(out).astype(np.int32)


def _filed(prints: DataFrame, mirrored: bool) -> DataFrame:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            made = np.sort(keys(values, mirrored), axis=1)
            new = np.hstack([np.ones((len(made), 1), bool), made[:, 1:] != made[:, :-1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[new]), pa.array(np.repeat(values, new.sum(1)))], ["key", "fingerprint"])
    return prints.mapInArrow(rows, "key int, fingerprint bigint")


def near_links(prints: DataFrame, most_bits: int = REACH) -> DataFrame:
    """All pairs of different fingerprints in at most ``most_bits`` differing bits."""
    if not 0 <= most_bits <= REACH:
        raise ValueError(f"the keys find pairs of up to {REACH} differing bits")
    a = _filed(prints, False).withColumnRenamed("fingerprint", "a")
    b = _filed(prints, True).withColumnRenamed("fingerprint", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits
    return a.join(b, "key").where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = REACH) -> DataFrame:
    """Groups of documents linked by fingerprints in few differing bits.

    Takes ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id
    that links reach. Texts without words share the fingerprint 0 and so one group;
    repeated rows are each answered; a null id is never a group's id unless the
    group has no other. Extra columns are left out.
    """
    marked = settle(fingerprints(docs, shingle))
    # Equal texts and other copies become one fingerprint before any comparison.
    classes = settle(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = components(near_links(classes.select("fingerprint"), most_bits)).withColumnRenamed("node", "fingerprint")
    classes = classes.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = classes.join(first, "component").select("fingerprint", "component_id")
    return marked.join(found, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, most_bits: int = REACH) -> DataFrame:
    """The document with the smallest id of every group, all columns kept.

    Rows that repeat an id are one document; rows without an id stay.
    """
    others = near_duplicates(docs, shingle, most_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
