from __future__ import annotations

import pytest

#: Documents with everything that may be odd: NULL, empty and blank texts, repeated rows, one very long
#: text, and columns named like those that the operators make.
COLUMNS = "doc_id long, text string, lang string, row string, hash string, key string, score string"


@pytest.fixture
def make_documents(spark):
    def make(texts: list, start: int = 0, lang: str | None = "en"):
        rows = [(start + i, t, lang, "row", None, "key", None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS)

    return make


@pytest.fixture
def odd_texts():
    return [None, "", "  \n\t ", "one", "É ö 日本 one two", "Same text here, again.", "Same text here, again.", "long words " * 30_000]
