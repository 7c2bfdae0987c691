"""Session helpers: a tuned SparkSession for the command line and tests, and the
shared work folder that jobs write their checkpoints and output tables to."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job in this library assumes: UTC wall clock for all formatted
# times, adaptive execution for skew and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Stages after a shuffle tokenize and score text, which is CPU-bound: let
    # adaptive coalescing keep small shuffles spread over more tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tagpulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster the setting must name storage that every executor shares.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tagpulse-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


#: Raised whenever jobs store their state differently, so that none resumes from a
#: checkpoint whose outputs it cannot read.
LAYOUT = 3


def job_dir(spark: SparkSession, job: str, *params) -> str:
    """A stable folder for one job and its inputs and parameters.

    Rerunning the same job on the same input resumes from the same checkpoint,
    so a restarted stream neither loses nor repeats output.
    """
    digest = hashlib.sha1(repr((LAYOUT, *params)).encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/{job}-{digest}"
