"""Benchmark passages: the report's columns against a word-by-word search, with any number of automata."""

import hashlib
import random

import pandas as pd
import pytest

from tests.llm.test_text_operators import plain_words
from txnflow.llm import contamination


def plain_report(text, items, size=10):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        windows = {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
        for w in windows:
            for i in range(len(words) - len(w) + 1):
                if tuple(words[i : i + len(w)]) == w:
                    hit.update(range(i, i + len(w)))
                    found.add(str(item_id))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.fixture
def passages(odd_documents, spark):
    """Made-up texts from few words, so that passages of the items occur in many of them."""
    rng = random.Random(12)
    texts = [" ".join(rng.choices(["a", "b"], k=rng.randint(0, 60))) for _ in range(60)]
    items = [(i, " ".join(rng.choices(["a", "b"], k=rng.choice([3, 10, 12, 14])))) for i in range(12)] + [(50, None), (51, "?!"), (3, "word")]
    documents = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return documents.unionByName(odd_documents.select("doc_id", "text").where("doc_id != 3")), items


def test_report_equals_a_word_by_word_search(spark, passages, scratch):
    documents, items = passages
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    for row in contamination.contaminated_documents(spark, scratch).collect():
        assert row[1:] == plain_report(texts[row["doc_id"]], items)


def test_several_automata_find_the_same(spark, passages):
    documents, items = passages
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one, many = ({r["doc_id"]: r["contamination"] for r in contamination.find_benchmark(documents, benchmark, automaton_bytes=size).collect()} for size in (500_000, 40))
    assert one == many
    empty = contamination.find_benchmark(documents, benchmark.where("false")).collect()
    assert all(r["contamination"]["n_hit"] == 0 for r in empty)
    assert contamination.find_benchmark(documents.where("false"), benchmark).count() == 0


def test_documents_are_gathered_before_the_next_automaton():
    batches = [pd.Series(["x" * 10] * 3), pd.Series([None]), pd.Series(["x" * 40]), pd.Series(["x"])]
    assert [len(group) for group in contamination._gathered(iter(batches), 50)] == [3, 1]
    assert [len(group) for group in contamination._gathered(iter(batches), 0)] == [1] * 4
