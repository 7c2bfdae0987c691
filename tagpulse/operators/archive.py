"""A stored archive of posts, one row per post id, from which withdrawn posts disappear.

Posts are spread over buckets by their id. A merge reads the buckets that its posts and
notices fall into and writes them anew, in a version folder of its own; the version's
manifest, written last, says where each bucket now is. So a merge that fails changes
nothing. A withdrawn post leaves a row with nothing but its id, so that later deliveries of
it stay out.

Nothing is ever deleted here. Folders that no reader uses any more, which may still hold the
text of withdrawn posts, are listed by ``superseded`` for whoever looks after the storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.dedup import earliest_delivery
from tagpulse.sources import fs, sinks

FIELDS = ["created_at", "user_id", "screen_name", "lang", "lon", "lat", "text"]
COLUMNS = ["tweet_id", *FIELDS, "first_arrived_at", "deliveries"]
SCHEMAS = {
    "posts": "tweet_id BIGINT, created_at TIMESTAMP, user_id STRING, screen_name STRING, lang STRING, lon DOUBLE, lat DOUBLE, text STRING, "
             "arrived_at TIMESTAMP, feed_offset BIGINT, deliveries BIGINT, withdrawn BOOLEAN",
    "deliveries": "tweet_id BIGINT, feed_offset BIGINT"}


@dataclass(frozen=True)
class Archive:
    """The archive under ``root``. Choose ``buckets`` so that one takes a few minutes to
    rewrite; another number starts another archive."""

    spark: SparkSession
    root: str
    buckets: int = 16

    def _folders(self) -> dict[tuple[str, int], str]:
        """Where each table's buckets are, by the newest complete manifest."""
        newest = sinks.latest_run(self.spark, f"{self.root}/manifests-{self.buckets}")
        return {(r["name"], r["bucket"]): r["folder"] for r in self.spark.read.parquet(newest).collect()} if newest else {}

    def _table(self, name: str, folders: dict[tuple[str, int], str]) -> DataFrame:
        paths = [folder for (table, _), folder in folders.items() if table == name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMAS[name])

    def _buckets_in(self, version: str) -> dict[tuple[str, int], str]:
        return {(name, int(fs.name(path).split("=")[1])): path for name in SCHEMAS
                for path in fs.children(self.spark, f"{version}/{name}") if fs.name(path).startswith("bucket=")}

    def read(self) -> DataFrame:
        """One row per post that was not withdrawn."""
        kept = self._table("posts", self._folders()).where("not withdrawn")
        return kept.withColumnRenamed("arrived_at", "first_arrived_at").select(*COLUMNS)

    def superseded(self) -> list[str]:
        """Bucket folders that no reader uses any more."""
        used = set(self._folders().values())
        versions = fs.children(self.spark, f"{self.root}/data-{self.buckets}")
        return sorted(path for version in versions for path in self._buckets_in(version).values() if path not in used)

    def merge(self, posts: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
        """Take in ``posts`` and the ids (``tweet_id``) of ``withdrawn`` ones; return the archive.

        A post keeps its earliest delivery, and its deliveries are counted by their offsets,
        so that merging rows again, in any order or in parts, gives the same archive. Merges
        into one archive run one after the other.
        """
        place = F.pmod(F.xxhash64("tweet_id"), F.lit(self.buckets)).cast("int")
        batch = posts.where("tweet_id is not null").select("tweet_id", "arrived_at", "feed_offset", *FIELDS).persist()
        gone = self.spark.createDataFrame([], "tweet_id BIGINT") if withdrawn is None else withdrawn.select("tweet_id")
        gone = gone.where("tweet_id is not null").distinct().persist()
        touched = {r[0] for r in batch.select("tweet_id").union(gone).select(place).distinct().collect()}
        folders = self._folders()
        stored = {key: folder for key, folder in folders.items() if key[1] in touched}
        old = self._table("posts", stored).select(*batch.columns, "withdrawn")
        delivered = self._table("deliveries", stored).union(batch.select("tweet_id", "feed_offset")).distinct().persist()
        counts = delivered.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("deliveries"))
        # A withdrawn post's row has nothing but its id, so it comes before every delivery of the post.
        known = old.unionByName(batch.withColumn("withdrawn", F.lit(False))).unionByName(
            gone.withColumn("withdrawn", F.lit(True)), allowMissingColumns=True)
        merged = earliest_delivery(known, [*FIELDS, "withdrawn"]).join(counts, "tweet_id", "left").withColumn(
            "deliveries", F.when(~F.col("withdrawn"), F.col("deliveries")))

        version = sinks.new_run_dir(f"{self.root}/data-{self.buckets}")
        for name, rows in (("posts", merged), ("deliveries", delivered)):
            rows.withColumn("bucket", place).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{version}/{name}")
        folders |= self._buckets_in(version)
        manifest = self.spark.createDataFrame([(*key, folder) for key, folder in folders.items()], "name STRING, bucket INT, folder STRING")
        sinks.write_table(manifest.coalesce(1), f"{self.root}/manifests-{self.buckets}")
        for rows in (batch, gone, delivered):
            rows.unpersist()
        return self.read()
