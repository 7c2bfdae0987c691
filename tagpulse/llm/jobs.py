"""The corpus operations applied to the stored tables, with production settings.

Every job is a function of (spark, data_dir) that reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import codes, decontaminate, lines, mixing, pii, quality, simhash, spans, substrings, toxicity, urls, vectors
from tagpulse.llm.common import read

#: Listed address rules: what each says, and the host and path it holds for.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Shares of the token mixture by language.
MIXTURE = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    return quality.score_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of links and the linked group of every embedding."""
    return vectors.link_vectors(read(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for the address of every page."""
    return urls.judge(read(spark, data_dir, "pages"), URL_RULES)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use every document so that languages reach their target shares."""
    return mixing.mix(read(spark, data_dir, "documents"), MIXTURE)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return lines.remove_repeats(read(spark, data_dir, "documents")).select("doc_id", "n_removed", "text")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that repeat an earlier one."""
    cleaned = spans.remove_repeats(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_removed", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontaminate.find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once the bytes that repeat an earlier one are gone."""
    kept = substrings.remove_repeats(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document by its fingerprint."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.personal_data_report(read(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compressed code of every embedding."""
    return codes.compress(read(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document."""
    return toxicity.score_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
