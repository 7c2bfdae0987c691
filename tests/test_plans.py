"""Physical plan checks: no Python in the hot path, few shuffles, pruned scans, partial top-k."""

from __future__ import annotations

from tagpulse.plans import trends, windows


def _plan(df) -> str:
    """The final adaptive plan after running the query."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_leaderboard_has_two_shuffles_and_no_python(spark, sf001):
    plan = _plan(trends.top_hashtags(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "TakeOrderedAndProject" in plan


def test_feed_scan_reads_only_needed_columns(spark, sf001):
    df = trends.top_hashtags(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<feed_offset:bigint,value:string>" in text


def test_per_window_ranking_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(windows.windowed_top_hashtags(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan[plan.index("WindowGroupLimit"):] or plan.count("WindowGroupLimit") >= 2


def test_messages_are_parsed_once(spark, sf001):
    for job in (trends.hashtag_outer_join, trends.hashtag_sql_view, windows.watermark_dropped_posts):
        plan = _plan(job(spark, sf001))
        assert plan.count("FileScan parquet") - plan.count("lexicon_files.parquet") <= 1, job


def test_texts_are_scored_before_copies_are_merged(spark, sf001):
    plan = _plan(trends.top_hashtags(spark, sf001))
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffled) == 2 and "tags" in shuffled[1] and not any("text" in line for line in shuffled)


def test_windows_come_from_two_copies_of_each_pane(spark, sf001):
    from tagpulse.operators.windows import slide_panes
    panes = windows.micro_batch(spark, sf001)
    plan = slide_panes(panes)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode([0,1])" in plan
