"""Benchmark items inside documents, by MinHash containment.

An item of ``m`` distinct word shingles counts as contained if a document has at least
the given share of them. Such a document lacks at most ``m - need`` of the shingles,
so it must have one of the item's ``m - need + 1`` smallest shingle hashes. Items are
therefore partitioned by size, and each size has a sketch of just that many minima,
however long the documents are. Sketches only propose; whole shingles decide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import bind, settle, small


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _windows(count: Column, size: int) -> Column:
    """The first index of each shingle; a shorter text is one shingle, an empty one none."""
    return F.when(count > 0, F.sequence(F.lit(0), F.greatest(count - size, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def _each_window(word: Column, sizes: tuple[int, ...], make: Callable[[Column, Column, int], Column]) -> Column:
    """``make(words, first index, size)`` for every window of each of the sizes."""
    one = lambda w, size: F.transform(_windows(F.size(w), size), lambda i: make(w, i, size))
    return bind(word, lambda w: F.concat(*(one(w, size) for size in sizes)))


def shingles(word: Column, *sizes: int) -> Column:
    """The distinct shingles of a word array, as texts."""
    return F.array_distinct(_each_window(word, sizes, lambda w, i, size: F.array_join(F.slice(w, i + 1, size), " ")))


def shingle_hashes(word: Column, *sizes: int) -> Column:
    """One hash per shingle of a word array, repeats included. Words that a short text lacks
    do not change the hash, so it equals that of a run of the same words."""
    return _each_window(word, sizes, lambda w, i, size: F.xxhash64(*(F.get(w, i + k) for k in range(size))))


def sketch(items: DataFrame, containment: float, size: int) -> DataFrame:
    """``item_id`` and ``minimum``: the smallest shingle hashes of each item, as many
    as its size asks for."""
    hashed = items.select("item_id", F.array_sort(F.array_distinct(shingle_hashes(F.col("word"), size))).alias("h"))
    need = F.ceil(F.size("h") * F.lit(containment) - 1e-9)
    return hashed.where("size(h) > 0").select("item_id", F.explode(F.slice("h", 1, (F.size("h") - need + 1).cast("int"))).alias("minimum"))


def find_items(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, size: int = 5) -> DataFrame:
    """Each document with each benchmark item that it contains.

    Takes ``docs`` (doc_id, text) and ``benchmark`` (item_id, text) and returns
    ``doc_id``, ``item_id`` and ``containment``, the share of the item's distinct
    shingles of XX Null texts and ids match nothing. Repeated rows count once, and of several
    texts under one id the highest share is given.
    """
    items = settle(benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
                   .select("item_id", words(F.col("text")).alias("word")))
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    short = [r[0] for r in items.select(F.size("word")).distinct().collect() if 0 < r[0] < size]
    minima = small(settle(sketch(items, containment, size).distinct()))
    hashed = docs.select("doc_id", words(F.col("text")).alias("word")).select(
        "doc_id", F.explode_outer(shingle_hashes(F.col("word"), size, *short)).alias("minimum"))
    proposed = settle(hashed.join(minima, "minimum").select("doc_id", "item_id").distinct())
    texts = docs.join(small(settle(proposed.select("doc_id").distinct())), "doc_id", "left_semi")
    texts = texts.select("doc_id", shingles(words(F.col("text")), size, *short).alias("has"))
    wanted = items.select("item_id", shingles(F.col("word"), size).alias("wants"))
    share = F.size(F.array_intersect("wants", "has")) / F.size("wants")
    found = texts.join(proposed, "doc_id").join(wanted, "item_id").select("doc_id", "item_id", share.alias("containment"))
    return found.where(F.col("containment") >= containment - 1e-9).groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, size: int = 5) -> DataFrame:
    """The documents that contain no benchmark item, all columns kept.

    Rows without an id or a text stay.
    """
    leaked = small(settle(find_items(docs, benchmark, containment, size).select("doc_id").distinct()))
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
