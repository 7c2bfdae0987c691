"""Web address filters: listed host and path rules, and rules mined from addresses.

The listed rules decide first. For addresses that none of them fits, frequent
combinations of address tokens are mined by FP-growth from the addresses that the
list has labelled; those that predict a label with enough support and confidence
become rules, which an index by their rarest token matches against the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, rule): the rule's host part reaches to its first slash.
Rules = Sequence[tuple[str, str]]

LABEL = "label="


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://" + pattern, 1), F.lit(""))
    host, path = part(r"([^/?#]*)"), part(r"[^/?#]*([^?#]*)")
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def listed_rule(host: Column, path: Column, rules: Rules) -> Column:
    """The longest rule that fits a host or one of its parent domains, else null."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def tokens(host: Column, path: Column) -> Column:
    """The distinct tokens of an address: host labels and their parts, path words, and
    one sign for all numbers."""
    parts = lambda text, kind: F.transform(
        F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != ""),
        lambda t: F.concat(F.lit(kind), F.when(t.rlike(r"^\p{N}+$"), "0").otherwise(t)))
    return F.array_sort(F.array_distinct(F.concat(parts(host, "host:"), parts(path, "path:"))))


def mine(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Rules from tokens to a label: ``needs`` (token array), ``label``, ``confidence``
    and ``support``, from ``labelled`` rows of ``tokens`` and ``label``.

    A rule is dropped if a more general one is at least as sure of the same label.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(LABEL), "label")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith(LABEL)).select(
        F.array_sort("antecedent").alias("needs"), F.substring(F.col("consequent")[0], len(LABEL) + 1, 100).alias("label"),
        "confidence", "support")
    # One token less at a time reaches every more general rule that is itself frequent.
    shorter = rules.select("needs", "label", "confidence", F.explode("needs").alias("without")).select(
        "needs", "label", "confidence", F.array_remove("needs", F.col("without")).alias("general"))
    covered = shorter.alias("s").join(
        rules.alias("r"), (F.col("s.general") == F.col("r.needs")) & (F.col("s.label") == F.col("r.label"))
        & (F.col("r.confidence") >= F.col("s.confidence"))).select("s.needs", "s.label").distinct()
    return rules.join(covered, ["needs", "label"], "left_anti")


def match(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest rule whose tokens all occur in a basket: ``tokens`` and ``label``.

    Each rule is filed under the one of its tokens that the fewest rules need, so a
    basket meets only rules with which it shares that token.
    """
    needed = rules.select("needs", "label", "confidence", "support", F.explode("needs").alias("token"))
    use = needed.groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    index = needed.join(use, "token").groupBy("needs", "label").agg(
        F.min(F.struct("uses", "token"))["token"].alias("token"),
        F.max(F.struct("confidence", F.size("needs").alias("size"), "support", "label")).alias("best"))
    baskets = baskets.distinct()
    found = baskets.select("tokens", F.explode("tokens").alias("token")).join(index.drop("label"), "token") \
        .where(F.size(F.array_except("needs", "tokens")) == 0)
    return found.groupBy("tokens").agg(F.max("best")["label"].alias("label"))


def judge(pages: DataFrame, rules: Rules, otherwise: str = "allow", **mining) -> DataFrame:
    """Allow or block every address in ``pages`` (page_id, url).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the listed rule that decided,
    else null) and ``verdict``: the rule's, else that of the surest mined rule, else
    ``otherwise``. Null and malformed addresses have an empty host and path and get
    ``otherwise``. One row is returned per input row; other columns are left out.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"))
    host, path = split_url(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "tokens", tokens(F.col("host"), F.col("path")))
    verdict = F.lit(None).cast("string")
    for says, rule in rules:
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    pages = pages.withColumn("listed", verdict)
    labelled = pages.where("listed is not null").select("tokens", F.col("listed").alias("label"))
    mined = match(pages.where("listed is null").select("tokens"), mine(labelled, **mining))
    return pages.join(mined, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "label", F.lit(otherwise)).alias("verdict"))
