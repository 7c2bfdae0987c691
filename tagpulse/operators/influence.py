"""Influence of accounts from who mentions whom.

An account passes its influence on to those it mentions, in proportion to the posts that
mention them. The equations are solved by power iteration on the distributed graph.
Accounts that mention nobody share theirs among all; as every account gets the same from
that, it changes all influences by one factor, so they are left out of the iteration and
the result is scaled to sum to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.session import work_root

#: The share of an account's influence that it passes on.
DAMPING = 0.85
#: A mention: '@' that follows no name character, and the name after it.
MENTION = "(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"


def lower_ascii(name: Column) -> Column:
    return F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def named_accounts(text: Column) -> Column:
    """The accounts that a text mentions, each once."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(MENTION), F.lit(1)), lower_ascii))


def mentions(posts: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``posts``: how many of an author's posts mention another account.

    Takes ``screen_name`` and either ``text`` or, already found in it, its ``named`` accounts.
    """
    names = F.col("named") if "named" in posts.columns else named_accounts(F.col("text"))
    named = posts.select(lower_ascii(F.col("screen_name")).alias("source"), F.explode(names).alias("target"))
    return named.where("source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("posts"))


def influence(accounts: DataFrame, links: DataFrame, tolerance: float = 1e-4, steps: int = 5) -> DataFrame:
    """``account`` and ``influence`` (sums to 1) of all ``accounts``, given links of
    (``source``, ``target``, ``posts``).

    After every ``steps`` rounds the values are stored, and the iteration ends when the last
    round has changed none of them by more than ``tolerance`` of it.
    """
    work_root(accounts.sparkSession)
    total = links.groupBy("source").agg(F.sum("posts").alias("total"))
    shares = links.join(total, "source").select("source", "target", (DAMPING * F.col("posts") / F.col("total")).alias("share")).checkpoint()
    values = accounts.select("account", F.lit(1.0).alias("value"), F.lit(0.0).alias("before"))
    while True:
        for _ in range(steps):
            passed = shares.join(values.select(F.col("account").alias("source"), "value"), "source").select(
                F.col("target").alias("account"), (F.col("share") * F.col("value")).alias("got"), F.lit(None).cast("double").alias("before"))
            own = values.select("account", F.lit(1.0).alias("got"), F.col("value").alias("before"))
            values = own.union(passed).groupBy("account").agg(F.sum("got").alias("value"), F.max("before").alias("before"))
        values = values.checkpoint()
        change, everything = values.agg(F.max(F.abs(F.col("value") - F.col("before")) / F.col("value")), F.sum("value")).first()
        if change is None or change <= tolerance:
            return values.select("account", (F.col("value") / F.lit(everything or 1.0)).alias("influence"))
