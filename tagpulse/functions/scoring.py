"""Lexicon scoring of token arrays, inside the row.

A line's polarity is the mean score of its tokens that equal a lexicon word
(repeats and zero scores count), or 0 when none match; it is rounded to a whole
number with halves going to the even neighbour, then summed per hashtag.

The lookup is compiled into the plan as SQL text: words are grouped by score
and each group becomes a hash-set membership test (``InSet``), preceded by one
test against all words so that the common miss costs a single lookup. This
keeps scoring narrow -- no explode, join and regroup per line. It is used only
for lexicons of checked, bounded size (``INLINE_LIMIT`` words); larger ones
are joined instead (``operators.lines``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagpulse.sources.lexicon import SMALL_LEXICON, Lexicon

# Largest lexicon compiled into the plan; beyond it scoring joins the lexicon.
INLINE_LIMIT = SMALL_LEXICON


def sql_string(value: str) -> str:
    """A Spark SQL string literal for any text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class InlineScorer:
    """Token scores as one SQL expression over a lambda variable."""

    def __init__(self, lexicon: Lexicon):
        if lexicon.size > INLINE_LIMIT:
            raise ValueError(f"lexicon of {lexicon.size} words is too large to inline")
        pairs = lexicon.pairs if lexicon.pairs is not None else [
            (r["word"], r["score"]) for r in lexicon.words.collect()]
        groups: dict[int, list[str]] = {}
        for word, score in pairs:
            groups.setdefault(int(score), []).append(word)
        self._groups = {s: ", ".join(sql_string(w) for w in sorted(ws)) for s, ws in sorted(groups.items())}
        self._all = ", ".join(self._groups.values())

    def score_sql(self, var: str) -> str:
        """Score of the token ``var``, null when it is not a word."""
        if not self._all:
            return "CAST(NULL AS INT)"
        cases = " ".join(f"WHEN {var} IN ({words}) THEN {score}" for score, words in self._groups.items())
        return f"CASE WHEN {var} IN ({self._all}) THEN CASE {cases} END END"

    def matched_scores_sql(self, tokens_sql: str) -> str:
        """Scores of the tokens of an array that equal a word, in token order."""
        return (f"filter(transform({tokens_sql}, _tok -> CAST({self.score_sql('_tok')} AS INT)), "
                f"_s -> _s IS NOT NULL)")

    def matched_scores(self, tokens_column: str) -> Column:
        return F.expr(self.matched_scores_sql(tokens_column))


def mean_polarity(scores: Column) -> Column:
    """Mean of a score array as a double, 0.0 for an empty array."""
    total = F.aggregate(scores, F.lit(0).cast("bigint"), lambda acc, s: acc + s)
    n = F.size(scores)
    return F.when(n > 0, total.cast("double") / n).otherwise(F.lit(0.0))


def round_half_even(polarity: Column) -> Column:
    """Nearest whole number, halves to the even neighbour, as BIGINT."""
    return F.bround(polarity, 0).cast("bigint")
