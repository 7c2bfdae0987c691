"""The corpus pipeline on stored documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_narrow_the_corpus(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        docs = kept.cache()
        assert 0 < docs.count() <= left
        left = docs.count()


def test_run_takes_empty_and_odd_documents(spark, odd, tmp_path):
    mixed = corpus_pipeline.run(spark, odd)
    assert mixed.where("copies < 1 or rate < 0").count() == 0 and mixed.count() > 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_left_blank_go(spark, make_docs):
    """The second text repeats the first one's lines and keeps only white space."""
    docs = make_docs(["A line of some length here.\nAnother line of some length.", "A line of some length here.\n \t\r\n\nAnother line of some length."])
    assert [r["doc_id"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()] == [0]
