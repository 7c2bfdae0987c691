"""Readers for the input tables, batch and streaming, with explicit schemas.

Every table is a Parquet dataset named ``<name>.parquet`` inside a data folder.
It may be a single file or a folder of part files; both read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.sources import fs

FEED_SCHEMA = "feed_offset BIGINT, arrived_at TIMESTAMP, value STRING"
TEXT_LINES_SCHEMA = "line_seq BIGINT, received_at TIMESTAMP, line STRING"
FOLLOWER_PAGES_SCHEMA = ("page_id BIGINT, account STRING, page_no INT, fetched_at TIMESTAMP, "
                         "next_cursor BIGINT, ids ARRAY<BIGINT>")
LEXICON_FILES_SCHEMA = "file_name STRING, body STRING"

SCHEMAS = {
    "feed_messages": FEED_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "follower_pages": FOLLOWER_PAGES_SCHEMA,
    "lexicon_files": LEXICON_FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


# Session setting that caps the files each micro-batch reads (unset: all new files).
MAX_FILES_SETTING = "spark.tagpulse.maxFilesPerTrigger"


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table with its declared schema.

    ``max_files_per_trigger`` (or the session setting ``MAX_FILES_SETTING``)
    bounds each micro-batch, so a large backlog is processed in steps.

    A folder dataset is watched as it is; a single-file dataset is watched
    through its parent folder with a file-name filter, so new part files
    dropped next to it are not picked up by mistake.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is None:
        setting = spark.conf.get(MAX_FILES_SETTING, None)
        max_files_per_trigger = int(setting) if setting else None
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


#: Inputs of more splits than this are never shuffled just to use more cores.
MOST_SPREAD_SPLITS = 64


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input that arrives in fewer splits than there are cores.

    A table of a few row groups would otherwise parse in a few tasks, so it is shuffled
    round-robin over the default parallelism. A larger one is returned as it is, however
    many cores there are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= min(cores, MOST_SPREAD_SPLITS) else df.repartition(cores)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed for batch jobs, spread over all cores when it is small."""
    return spread(read_table(spark, data_dir, "feed_messages"))
