"""Listing and marking folders through Hadoop's FileSystem, so that every storage
Spark can read (local, HDFS, object stores) works the same way."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """(jvm, Hadoop Path, FileSystem) for ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    _, hpath, fs = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    _, hpath, fs = hadoop_fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def children(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the entries of a folder; empty when it does not exist."""
    _, hpath, fs = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().toString() for s in fs.listStatus(hpath)]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a folder holds Spark's (or our) ``_SUCCESS`` marker."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def mark_complete(spark: SparkSession, folder: str) -> None:
    jvm, _, fs = hadoop_fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/_SUCCESS"), True).close()


def name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]
