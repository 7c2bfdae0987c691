"""The command line lists, runs and stores jobs."""

from __future__ import annotations

from tagpulse.__main__ import batch_jobs, main, stream_jobs


def test_every_listed_job_exists():
    assert "top_hashtags" in batch_jobs() and "windowed_top_hashtags" in stream_jobs()
    assert main(["--list"]) == 0


def test_run_and_store(spark, sf0001, tmp_path, capsys):
    assert main(["top_hashtags", sf0001, "--rows", "3"]) == 0
    assert "hashtag_count" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert main(["top_hashtags", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
