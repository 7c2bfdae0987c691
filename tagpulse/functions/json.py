"""Parsing text columns that must hold exactly one JSON document.

``try_parse_json`` stops at the end of the first JSON value and ignores what
follows it. To reject trailing garbage the text is parsed inside a
two-element array whose second element is a sentinel string: only a text that
is exactly one JSON document yields an array of that document and the
sentinel. A repeated object key is allowed, the last occurrence winning.

The parse runs in a one-row generator, so that filters on values derived from
it (which Catalyst pushes down through projections) read the parsed column
instead of repeating the parse.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SENTINEL = "\\u0000end-of-document\\u0000"
_SENTINEL_VALUE = "\u0000end-of-document\u0000"


@contextmanager
def duplicate_keys_allowed(spark: SparkSession):
    # The variant parser takes this flag when the expression is analyzed, so it
    # is needed only while the plan is constructed.
    key = "spark.sql.variant.allowDuplicateKeys"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def with_document(df: DataFrame, column: str, alias: str) -> DataFrame:
    """``df`` plus ``alias``: the VARIANT of ``column`` when it is exactly one JSON document, else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(column), F.lit(f',"{_SENTINEL}"]')))
    with duplicate_keys_allowed(df.sparkSession):
        parsed = df.select("*", F.inline(F.array(F.struct(wrapped.alias("_w")))))
    w = F.col("_w")
    whole = (w.isNotNull()
             & (F.variant_get(w, "$[1]", "string") == F.lit(_SENTINEL_VALUE))
             & F.variant_get(w, "$[2]", "variant").isNull())
    return parsed.select(*df.columns, F.when(whole, F.variant_get(w, "$[0]", "variant")).alias(alias))
