"""Lines that repeat across documents, exactly or nearly.

Two lines are near-duplicates if the Jaccard similarity of their character shingles
reaches a threshold. Such lines also share many longer substrings, and MinHash over
these proposes groups of lines; whole shingle sets decide; and of all lines that links
connect, one stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import bind, settle, small
from tagpulse.llm.components import components

#: Substrings drawn from each line by MinHash, and their length. Edits that leave two lines at
#: a similarity of 0.8 leave them half of these substrings in common, or two in five at worst,
#: so they share a drawn one in more than 99 of 100 cases. Lines that are hardly alike share none.
DRAWS, LONG = 10, 16
#: Lines of fewer than ``BRIEF`` characters are compared by shorter substrings. Those of at
#: least ``BOTH`` characters have both kinds, as a similar line may be a little longer.
SHORT, BOTH, BRIEF = 8, 20, 24
#: Texts are cut by pieces of so many characters, as a place far into a text is slow to find,
#: and pieces by steps whose substrings are hashed in one row.
PIECE, STEP = 256, 8
#: In a bucket of up to so many lines all pairs are compared at once; in a larger one each
#: line is first compared with the most frequent line and with a few others drawn by hash.
SMALL_BUCKET, DRAWN = 8, 3
#: Lines of a large bucket that meet in one task, on each side.
BLOCK = 2000
#: Words of 64 bits in a sketch of a shingle set.
SKETCH = 16


def split_lines(docs: DataFrame) -> DataFrame:
    """Every line with a visible character: ``doc_id``, ``mark`` (a hash of the whole
    text), ``line_no``, ``text`` (trimmed) and ``line``, its hash."""
    docs = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("mark"),
        F.posexplode_outer(F.split("text", "\n", -1)).alias("line_no", "raw"))
    lines = docs.select("doc_id", "mark", "line_no", F.btrim("raw", F.lit(" \t\r")).alias("text"))
    return lines.where("text <> ''").withColumn("line", F.xxhash64("text"))


def shingle_set(text: Column, size: int) -> Column:
    """Hashes of the distinct character shingles; a shorter text is its only shingle."""
    count = lambda text: F.greatest(F.length(text) - size + 1, F.lit(1))
    def cut(text: Column, step: int, use) -> Column:
        starts = F.sequence(F.lit(1), count(text), F.lit(step))
        return F.flatten(F.transform(starts, lambda at: bind(F.substring(text, at, F.lit(step + size - 1)), use)))
    hashes = lambda part: F.array(*(F.xxhash64(F.substring(part, k + 1, size)) for k in range(STEP)))
    # The last step may reach beyond the last shingle.
    return F.array_distinct(F.slice(cut(text, PIECE, lambda piece: cut(piece, STEP, hashes)), 1, count(text)))


def signatures(lines: DataFrame, size: int) -> DataFrame:
    """``line``, how often it occurs (``times``) and its ``bands``, the hashes of substrings
    drawn by MinHash. A line that has both kinds of substrings has two rows.

    The draws differ in the value to which the nearest hash is sought, by exclusive or: that
    draws any substring with the same chance, as another hash function would, and takes far
    less time. A text that only repeats its beginning, as rules do, is also taken once as one
    period, which those of other lengths share, and counts twice.
    """
    text, length = F.col("text"), F.length("text")
    period = F.position(F.substring(text, 1, size), text, F.lit(2)) - 1
    once = F.when((period > 0) & F.startswith(text, F.substring(text, period + 1, length)), F.substring(text, F.lit(1), period + size - 1))
    kinds = F.when(length < BOTH, F.array(F.lit(SHORT))).when(length < BRIEF, F.array(F.lit(SHORT), F.lit(LONG))).otherwise(F.array(F.lit(LONG)))
    parts = lines.select("line", F.explode(F.array_compact(F.array(text, once))).alias("text")).select("line", "text", F.explode(kinds).alias("long"))
    for step, first in ((PIECE, F.lit(True)), (STEP, F.col("first"))):
        starts = F.sequence(F.lit(1), F.greatest(length - F.col("long") + 1, F.lit(1)), F.lit(step))
        parts = parts.select("*", *([first.alias("first")] if step == PIECE else []), F.explode(starts).alias("at")).select(
            "line", "long", (F.col("first") & (F.col("at") == 1)).alias("first"), F.substring(text, F.col("at"), F.col("long") + step - 1).alias("text"))
    # The last substring of a text stands for those that its last step lacks.
    parts = parts.withColumn("last", F.greatest(length - F.col("long") + 1, F.lit(1)))
    hashed = parts.select("line", "long", "first", *(
        F.xxhash64(F.substring(text, F.least(F.lit(k + 1), "last"), F.col("long"))).alias(f"h{k}") for k in range(STEP)))
    sought = [F.lit((b * 0x9E3779B97F4A7C15 + 2**63) % 2**64 - 2**63) for b in range(DRAWS)]
    least = hashed.groupBy("line", "long").agg(F.count_if("first").alias("times"), *(
        F.min(F.least(*(F.col(f"h{k}").bitwiseXOR(x) for k in range(STEP)))).alias(f"m{b}") for b, x in enumerate(sought)))
    return least.select("line", "times", F.array_distinct(F.array(*(F.col(f"m{b}").bitwiseXOR(x) for b, x in enumerate(sought)))).alias("bands"))


def _first_pairs(filed: DataFrame) -> DataFrame:
    """Pairs (a, b) of lines to compare first, from ``bucket``, ``line``, ``times`` and ``size``."""
    few = filed.where(F.col("size") <= SMALL_BUCKET).select("bucket", "line")
    every = few.withColumnRenamed("line", "a").join(few.withColumnRenamed("line", "b"), "bucket").where("a < b")
    many = filed.where(F.col("size") > SMALL_BUCKET)
    draws = (F.min(F.struct(F.xxhash64("line", F.lit(i)), "line"))["line"] for i in range(DRAWN))
    leads = many.groupBy("bucket").agg(F.array(F.max(F.struct("times", "line"))["line"], *draws).alias("leads"))
    led = many.join(leads, "bucket").select(F.explode("leads").alias("lead"), "line").where("lead <> line")
    return every.select("a", "b").union(led.select(F.least("lead", "line"), F.greatest("lead", "line"))).distinct()


def sketches(texts: DataFrame, size: int) -> DataFrame:
    """``line``, the number of its distinct shingles (``n``) and a sketch of them: each of
    its bits tells whether an odd number of shingles falls on it.

    What two sets share cancels out, so sketches differ in no more bits than the sets
    differ in shingles. That rules out most pairs below a similarity, and none above it.
    """
    sets = texts.select("line", shingle_set(F.col("text"), size).alias("set"))
    steps = sets.select("line", "set", F.explode(F.sequence(F.lit(0), F.size("set") - 1, F.lit(STEP))).alias("at"))
    each = steps.select("line", F.when(F.col("at") == 0, F.size("set")).alias("n"), *(F.get("set", F.col("at") + k).alias(f"h{k}") for k in range(STEP)))
    each = each.select("line", "n", *(F.shiftright(f"h{k}", 6).bitwiseAND(F.lit(SKETCH - 1)).alias(f"w{k}") for k in range(STEP)),
                       *(F.expr(f"shiftleft(1L, cast(h{k} & 63 as int))").alias(f"b{k}") for k in range(STEP)))
    word = lambda w: reduce(Column.bitwiseXOR, (F.when(F.col(f"w{k}") == w, F.col(f"b{k}")).otherwise(F.lit(0)) for k in range(STEP)))
    return each.groupBy("line").agg(F.max("n").alias("n"), *(F.bit_xor(word(w)).alias(f"s{w}") for w in range(SKETCH)))


def _alike(similarity: float) -> Column:
    """Whether the sketches of ``a`` and ``b`` leave it open that they are similar enough."""
    apart = reduce(Column.__add__, (F.bit_count(F.col(f"as{w}").bitwiseXOR(F.col(f"bs{w}"))) for w in range(SKETCH)))
    return apart <= (1 - similarity) / (1 + similarity) * (F.col("an") + F.col("bn")) + 1e-9


def _side(signed: DataFrame, x: str, *others: str | Column) -> DataFrame:
    marks = ("n", *(f"s{w}" for w in range(SKETCH)))
    return signed.select(F.col("line").alias(x), *others, *(F.col(c).alias(x + c) for c in marks))


def _other_pairs(filed: DataFrame, known: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of a large bucket that ``known`` components leave apart and whose
    sketches agree enough."""
    many = filed.where(F.col("size") > SMALL_BUCKET).select("bucket", "line").join(known.withColumnRenamed("node", "line"), "line", "left")
    many = settle(many.select("bucket", "line", F.coalesce("component", "line").alias("component")))
    apart = many.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"))
    apart = apart.where("low < high").select("bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    # Each line's block meets every block, so a pair meets once, wherever its lines are.
    open_ = settle(many.join(apart, "bucket").join(signed, "line").withColumn(
        "own", F.pmod(F.xxhash64("line", "bucket"), "blocks").cast("int")).withColumn("met", F.sequence(F.lit(0), F.col("blocks") - 1)))
    left = _side(open_, "a", "bucket", F.col("component").alias("ca"), F.col("own").alias("i"), F.explode("met").alias("j"))
    right = _side(open_, "b", "bucket", F.col("component").alias("cb"), F.explode("met").alias("i"), F.col("own").alias("j"))
    met = left.join(right, ["bucket", "i", "j"]).where((F.col("a") < F.col("b")) & (F.col("ca") != F.col("cb")) & _alike(similarity))
    return met.select("a", "b").distinct()


def _similar(likely: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    met = small(likely.select(F.explode(F.array("a", "b")).alias("line")).distinct())
    texts = texts.join(met, "line", "left_semi")
    near = likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    # Bound, as the optimizer would compute a set once for each mention.
    enough = bind(shingle_set(F.col("text_a"), size), lambda a: bind(shingle_set(F.col("text_b"), size), lambda b: bind(
        F.size(F.array_intersect(a, b)), lambda both: both >= similarity * (F.size(a) + F.size(b) - both) - 1e-9)))
    return near.where(enough).select("a", "b")


def near_lines(lines: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """``node`` and ``component`` of the distinct lines that links connect.

    Lines that share a bucket are compared, in a large bucket in two steps. A family of
    edited copies fills large buckets, but most of its lines resemble the common original,
    its most frequent line, or another of the few that each line is compared with first.
    Then all pairs are compared that this leaves unconnected, so the square of a family
    is spared and yet no link between its parts is missed.
    """
    signed = settle(signatures(lines, size))
    filed = signed.select("line", "times", F.explode("bands").alias("bucket"))
    shared = small(settle(filed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")))
    filed = settle(filed.join(shared, "bucket"))
    met = small(settle(filed.select("line").distinct()))
    texts = settle(lines.join(met, "line").groupBy("line").agg(F.any_value("text").alias("text")))
    signed = settle(sketches(texts, size))
    # First by sketches, so that texts are fetched only for what is left.
    likely = _first_pairs(filed).join(_side(signed, "a"), "a").join(_side(signed, "b"), "b").where(_alike(similarity))
    links = settle(_similar(settle(likely.select("a", "b")), texts, similarity, size))
    others = settle(_other_pairs(filed, components(links), signed, similarity))
    return components(links.union(_similar(others, texts, similarity, size)))


def remove_repeats(docs: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, exactly or nearly.

    ``text`` is replaced, ``n_removed`` (lines) is added, or replaced if there is such a
    column, and the others are kept. Of connected lines the one in the smallest
    ``doc_id`` stays, there the first. White space at the ends does not matter.
    Blank lines stay. Null texts stay null; rows without an id are returned as they are;
    rows that repeat both id and text are one document and treated alike.
    """
    own = [c for c in docs.columns if c != "n_removed"]
    lines = split_lines(docs)
    near = small(settle(near_lines(lines, similarity, size)).withColumnRenamed("node", "line"))
    places = lines.select("line", F.struct("doc_id", "mark", "line_no").alias("place")).join(near, "line", "left").select(
        F.coalesce("component", "line").alias("component"), "place")
    first = settle(places.groupBy("component").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"))
                   .where("times > 1").drop("times"))
    later = places.join(small(first), "component").where("place <> first").select("place.*")
    cut = small(settle(later.groupBy("doc_id", "mark").agg(F.collect_set("line_no").alias("__gone"))), 200_000)
    cut = cut.select(F.col("doc_id").alias("__id"), F.col("mark").alias("__m"), "__gone")
    joined = docs.select(*own, F.xxhash64("text").alias("__mark")).join(
        cut, (F.col("doc_id") == F.col("__id")) & (F.col("__mark") == F.col("__m")), "left")
    kept = lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "__gone"), lambda i: F.get(all_lines, i)), "\n")
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(bind(F.split("text", "\n", -1), kept))
    return joined.select(*(text.alias(c) if c == "text" else c for c in own),
                         F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone")).alias("n_removed"))
