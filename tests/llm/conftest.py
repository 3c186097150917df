"""Rows that every operator must survive: nulls, empty texts, repeats, and a column named like a result."""

import pytest

ODD_TEXTS = [None, "", " ", "word", "word", "\x00 \n  \n tab\t\tend  ", "日本語 👍🏽 ñandú", "a" * 5000, "one two three four five six " * 400]


@pytest.fixture
def odd_documents(spark):
    rows = [(i, t, "old") for i, t in enumerate(ODD_TEXTS)] + [(3, "word", "old"), (None, "no id", "old")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")
