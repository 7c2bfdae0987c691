"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import settle


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches over ``links`` (two long columns).

    Returns ``node`` and ``component`` for every linked node but the smallest of its
    component. Null ends and links of a node to itself are ignored.

    Each round hangs a node's larger neighbours under the smallest of its
    neighbourhood and then its smaller ones likewise, until only stars are left. The
    number of links never grows, and a node with very many links is a large join key
    that adaptive execution may split, never a collected list.
    """
    a, b = links.columns
    edges = settle(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct())
    before, now = None, _stamp(edges)
    while now != before:
        edges = settle(_hang_smaller(_hang_larger(edges)))
        before, now = now, _stamp(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _stamp(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.selectExpr("high as node", "low as other").union(edges.selectExpr("low as node", "high as other"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return both.where("other > node").join(least, "node") \
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()
