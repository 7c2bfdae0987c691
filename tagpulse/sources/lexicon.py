"""Loading and validating a word-score lexicon file.

A lexicon file is one JSON object from word to integer score. Keys are kept
exactly as written (after JSON unescaping): no case folding, trimming or
Unicode normalization, so keys that tokens can never equal stay in the table
and simply never match. When a key is repeated the last occurrence wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.json import with_document
from tagpulse.sources.tables import read_table

DEFAULT_LEXICON = "base.json"
_INT_MIN, _INT_MAX = -(1 << 31), (1 << 31) - 1


class LexiconError(ValueError):
    """The lexicon file is missing or is not one JSON object of integers."""


# Lexicons up to this many entries are validated on the driver from one short
# read and kept as (word, score) pairs; larger ones are validated by Spark.
SMALL_LEXICON = 100_000


@dataclass(frozen=True)
class Lexicon:
    """A validated lexicon: its rows, the number of distinct words and, for a
    small lexicon, the (word, score) pairs themselves."""
    words: DataFrame          # word STRING, score INT
    size: int
    pairs: tuple | None = None


def lexicon_entries(files: DataFrame, file_name: str) -> DataFrame:
    """Entries of one lexicon file, unvalidated.

    Columns: ``is_object`` (false when the body is not exactly one JSON
    object), ``word`` and the entry's ``value_type`` and ``score``. A body
    that is not an object gives one row with null word.
    """
    body = files.where(F.col("file_name") == F.lit(file_name)).select("body")
    obj = with_document(body, "body", "v").select("v")
    obj = obj.withColumn("is_object",
                         F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)))
    entries = F.when(F.col("is_object"), F.variant_get("v", "$", "map<string,variant>"))
    return (obj.select("is_object", F.explode_outer(entries).alias("key", "value"))
            .select("is_object", F.col("key").alias("word"),
                    F.schema_of_variant("value").alias("value_type"),
                    F.try_variant_get("value", "$", "bigint").alias("score")))


def load_lexicon(spark: SparkSession, data_dir: str, file_name: str = DEFAULT_LEXICON) -> Lexicon:
    """Load and validate one lexicon file; fail on anything but an object of integers.

    ``file_name`` names a row of the ``lexicon_files`` table or, if it has a slash, is the
    path of a JSON file in any storage that Spark reads.

    The file is one row, so its entries come from a single short task. A
    small lexicon (at most ``SMALL_LEXICON`` entries, checked by reading one
    more) is validated from that one read and kept as pairs; a larger one is
    validated by a Spark aggregate and stays distributed.
    """
    if "/" in file_name:
        files = spark.read.text(file_name, wholetext=True).select(F.lit(file_name).alias("file_name"), F.col("value").alias("body"))
    else:
        files = read_table(spark, data_dir, "lexicon_files")
    entries = lexicon_entries(files, file_name)
    head = entries.limit(SMALL_LEXICON + 1).collect()
    if len(head) <= SMALL_LEXICON:
        return _small_lexicon(spark, head, file_name)
    bad_value = ~((F.col("value_type") == "BIGINT") & F.col("score").between(_INT_MIN, _INT_MAX))
    check = entries.agg(
        F.coalesce(F.max(F.when(~F.col("is_object"), 1)), F.lit(0)).alias("not_object"),
        F.count(F.when(F.col("word").isNotNull() & bad_value, 1)).alias("bad_values"),
        F.count("word").alias("words"),
    ).first()
    if check["not_object"]:
        raise LexiconError(f"lexicon file {file_name!r} is not one JSON object")
    if check["bad_values"]:
        raise LexiconError(f"lexicon file {file_name!r} has {check['bad_values']} non-integer scores")
    words = entries.where(F.col("word").isNotNull()).select(
        "word", F.col("score").cast("int").alias("score"))
    return Lexicon(words=words, size=int(check["words"]))


def _small_lexicon(spark: SparkSession, rows: list, file_name: str) -> Lexicon:
    if not rows:
        raise LexiconError(f"lexicon file {file_name!r} not found")
    if not all(r["is_object"] for r in rows):
        raise LexiconError(f"lexicon file {file_name!r} is not one JSON object")
    pairs = [(r["word"], r["score"]) for r in rows if r["word"] is not None]
    bad = [r for r in rows if r["word"] is not None
           and not (r["value_type"] == "BIGINT" and r["score"] is not None and _INT_MIN <= r["score"] <= _INT_MAX)]
    if bad:
        raise LexiconError(f"lexicon file {file_name!r} has {len(bad)} non-integer scores")
    words = spark.createDataFrame(pairs, "word STRING, score INT")
    return Lexicon(words=words, size=len(pairs), pairs=tuple(pairs))
