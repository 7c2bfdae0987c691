"""tagpulse: hashtag trends and lexicon sentiment for short social posts, on Spark.

The library turns a raw feed of JSON messages (or a stream of plain text
lines) into per-hashtag counts and summed sentiment, globally, per group
and per sliding time window, in batch and as Structured Streaming jobs.

Layout:

* ``sources``   -- table readers, feed parsing and quarantine, lexicon loading, text sinks
* ``functions`` -- column expressions: line splitting, tokenizing, lexicon scoring, selections
* ``operators`` -- DataFrame-to-DataFrame steps (lines, tokens, aggregates, windows, selection)
* ``plans``     -- whole jobs that read a data folder and return a result DataFrame
* ``streaming`` -- the same jobs as checkpointed Structured Streaming queries
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
