"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.session import work_root
from tagpulse.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored corpus table.

    Also lets Python workers import this package from where the driver found it, for
    sessions that were started without it on their path.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(table_path(data_dir, name))


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each action inside as soon as that is done.

    Otherwise they stay until the driver collects garbage, so the files of many steps
    fill the disks together.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later uses read the stored rows, so neither a loop nor a lost executor
    makes Spark repeat the work before this point, and its shuffle files can go.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    with brief_shuffles(df.sparkSession):
        return df.select("*").checkpoint()  # planned anew, under the setting


def small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df``, marked for broadcast only if a count finds at most ``most_rows`` rows.

    For settled tables of a few numbers a row, which cost little to count and, up to
    that size, little memory to hold.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    The optimizer may copy an expression to each of its uses, also into a function that
    runs for every element of an array; a bound variable is not copied.
    """
    return F.transform(F.array(value), use)[0]
