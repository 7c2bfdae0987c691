"""From raw documents to a training mixture.

Each stage takes (spark, docs, data_dir) and returns what it keeps. Between stages the
documents are written as Parquet, so a later stage never repeats an earlier one's work.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import decontaminate, lines, mixing, quality, simhash
from tagpulse.llm.common import read
from tagpulse.llm.jobs import MIXTURE
from tagpulse.session import work_root
from tagpulse.sources.fs import hadoop_fs


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of good quality."""
    return quality.keep_good(docs, read(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has, and without those left empty by it."""
    cleaned = lines.remove_repeats(docs).where((F.col("n_removed") == 0) | (F.btrim("text", F.lit(" \t\r\n")) != ""))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the mixture, with their ``rate`` and number of ``copies``."""
    return mixing.apply_mixture(docs, MIXTURE)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mixture", mix_languages),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    folder = f"{work_root(spark)}/corpus-{uuid4().hex}"
    docs, before = read(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:  # written by this run and no longer read
            _, path, fs = hadoop_fs(spark, before)
            fs.delete(path, True)
        before = f"{folder}/{name}"
    return docs
