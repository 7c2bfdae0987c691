"""Passages that repeat across or within documents, found by runs of sentences.

Every run of a few consecutive sentences is hashed wherever it starts. Of all equal
runs in the corpus the first one stays, and the sentences of the others are removed.
Runs overlap, so a repeated passage of any length is covered from end to end.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import settle

#: A sentence ends after its stops and the white space behind them, or at a line's end.
END = re.compile(r"[.!?]+\s+|\n\s*")


def sentences(text: str) -> list[str]:
    """The text cut after each sentence; joined, the pieces give the text again."""
    cuts = [0, *(m.end() for m in END.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False) if a < b]


def runs(text: str, length: int, long_words: int) -> tuple[list[int], list[int], list[int]]:
    """Hash, first sentence and number of sentences of every run in a text.

    A run has ``length`` sentences, or fewer if they have ``long_words`` words
    together, so that passages of one or two long sentences count as well. Sentences
    are compared in lower case with white space evened out; those without a word
    stand for nothing and join the run around them.
    """
    words = [s.lower().split() for s in sentences(text)]
    at = [i for i, w in enumerate(words) if w]
    plain = [" ".join(words[i]).encode("utf-8", "replace") for i in at]
    sizes = np.cumsum([0, *(len(words[i]) for i in at)]).tolist()
    hashes, starts, lengths = [], [], []
    for i in range(len(at)):
        for n in range(1, min(length, len(at) - i) + 1):
            if n == length or sizes[i + n] - sizes[i] >= long_words:
                hashes.append(xxhash.xxh64_intdigest(b"\n".join(plain[i:i + n])) - (1 << 63))
                starts.append(at[i])
                lengths.append(at[i + n - 1] + 1 - at[i])
    return hashes, starts, lengths


def _all_runs(docs: DataFrame, length: int, long_words: int) -> DataFrame:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                piece = batch.slice(part, 500)
                found = [runs(t or "", length, long_words) for t in piece.column("text").to_pylist()]
                each = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                columns = [pa.array([x for f in found for x in f[k]], kind)
                           for k, kind in enumerate((pa.int64(), pa.int32(), pa.int32()))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, piece.column("doc_id").take(pa.array(each)), piece.column("mark").take(pa.array(each))],
                    ["run", "start", "n", "doc_id", "mark"])
    return docs.mapInArrow(rows, "run bigint, start int, n int, doc_id bigint, mark bigint")


def remove_repeats(docs: DataFrame, length: int = 3, long_words: int = 25) -> DataFrame:
    """``docs`` without the sentences of repeated runs.

    ``text`` is replaced, ``n_removed`` (sentences) is added, or replaced if there is
    such a column, and the others are kept. The first of equal runs is that of the
    smallest ``doc_id``, then the earliest. Null texts stay null. Rows without an id
    are returned as they are. Rows that repeat both id and text are one document and
    treated alike.
    """
    own = [c for c in docs.columns if c != "n_removed"]
    marked = docs.select(*own, F.xxhash64("text").alias("__mark"))
    keyed = marked.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.col("__mark").alias("mark"))
    found = _all_runs(keyed, length, long_words)
    place = F.struct("doc_id", "mark", "start")
    # Settled, so that the join below sends both sides anew and may split a very common run.
    first = settle(found.groupBy("run").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
                   .where("times > 1").drop("times"))
    later = found.join(first, "run").where(place != F.col("first"))
    cut = later.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "n")).alias("__cut"))
    cut = cut.select(F.col("doc_id").alias("__id"), F.col("mark").alias("__m"), "__cut")

    schema = docs.select(*own).schema.add("n_removed", "integer")
    at = own.index("text")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, spans in zip(batch.column(at).to_pylist(), batch.column("__cut").to_pylist(), strict=True):
                gone = {i for s in spans or () for i in range(s["start"], s["start"] + s["n"])}
                texts.append("".join(s for i, s in enumerate(sentences(text)) if i not in gone) if gone else text)
                removed.append(len(gone))
            columns = [batch.column(i) for i in range(len(own))]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int32())], [*own, "n_removed"])

    joined = marked.join(cut, (F.col("doc_id") == F.col("__id")) & (F.col("__mark") == F.col("__m")), "left")
    return joined.select(*own, "__cut").mapInArrow(rows, schema)
