"""Small invented document tables for the corpus operations."""

from __future__ import annotations

import pytest

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, first=0, **columns):
        rows = [(first + i, t, columns.get("lang", "en"), "s", len(t) if t is not None else None)
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOC_SCHEMA)
    return make
