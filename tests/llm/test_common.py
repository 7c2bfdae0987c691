"""Helpers of the corpus operations."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from tagpulse.llm.common import settle


def shuffle_files(spark) -> set[Path]:
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for folder in manager.localDirs() for path in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_settled_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    given = spark.conf.get(setting)
    counts = spark.range(10_000).groupBy(F.col("id") % 1_000).count()
    settled = settle(counts)
    for _ in range(100):  # files are deleted in the background
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert settled.count() == 1_000 and spark.conf.get(setting) == given
