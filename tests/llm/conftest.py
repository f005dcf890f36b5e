from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, extra string"


@pytest.fixture
def documents(spark):
    """Small document tables: rows of (doc_id, text), with a column ``extra``
    that no operator knows."""

    def make(rows, lang="en", source="a"):
        full = [(i, t, lang, source, "x") for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make
