"""Outputs written once per micro-batch, and running streams.

Spark may run a micro-batch again after a failure, with the same input and id. Rows are
written under a hidden name first and then renamed to the batch's folder. A folder that
exists is complete, so a repeated batch is skipped, and batch readers and streams may read
``batch-*`` at any time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tagpulse.sources import fs


def write_batch_once(df: DataFrame, root: str, batch_id: int, file_format: str = "parquet") -> None:
    """Write one micro-batch's rows unless its folder exists already."""
    spark, root = df.sparkSession, root.rstrip("/")
    target = f"{root}/batch-{batch_id:012d}"
    if fs.exists(spark, target):
        return
    fresh = f"{root}/_writing-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(file_format).save(fresh)
    jvm, path, file_system = fs.hadoop_fs(spark, fresh)
    if not file_system.rename(path, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"cannot move {fresh} to {target}")


def batches(root: str) -> str:
    """The path pattern of all batches written under ``root``."""
    return f"{root.rstrip('/')}/batch-*"


def any_batch(spark: SparkSession, root: str) -> bool:
    _, pattern, file_system = fs.hadoop_fs(spark, batches(root))
    return bool(file_system.globStatus(pattern))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows written by ``write_batch_once``; none if nothing was."""
    if not any_batch(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batches(root))


class Running:
    """Streams that run side by side, each one reading what the one before it writes."""

    def __init__(self, *queries):
        self.queries = queries

    def processAllAvailable(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def awaitTermination(self) -> None:
        """Wait until one of the streams ends; an error of it is raised here. Then stop the others."""
        try:
            while all(not query.awaitTermination(1) for query in self.queries):
                pass
        finally:
            self.stop()


def start(writer, trigger: str):
    """Start a stream on a processing-time trigger and return it running."""
    return writer.trigger(processingTime=trigger).start()


def run_to_end(writer, trigger: str | None = None):
    """Start a stream and run it until the input available now is processed.

    With ``trigger`` the query runs at that interval, as it would in production, and is
    stopped once everything available has been processed; otherwise it ends by itself.
    """
    if trigger:
        query = start(writer, trigger)
        query.processAllAvailable()
        query.stop()
    else:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
