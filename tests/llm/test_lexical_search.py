"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from txnflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(documents, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents if doc_id is not None]
    counted = [(doc_id, counts, counts.total()) for doc_id, counts in counted if counts]
    n, words = len(counted), sum(length for *_, length in counted)
    holders = Counter(t for _, counts, _ in counted for t in counts)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms(text))
    for item_id, wanted in asked.items():
        scores = []
        for doc_id, counts, length in counted:
            damping = 100 - 50 + 50 * length * n // words
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * damping))
                for t in wanted & counts.keys()
            )
            if score > 0:
                scores.append((-score, doc_id))
        if item_id is not None:
            yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1))


def made_documents(rng, n):
    """Made-up texts whose words follow a steep frequency curve, so that lists of all lengths occur."""
    vocabulary = [f"w{i}" for i in range(400)]
    return [(i, " ".join(vocabulary[min(399, int(rng.paretovariate(0.6)) - 1)] for _ in range(rng.choice([3, 20, 60])))) for i in range(n)]


@pytest.mark.parametrize("shard_bytes", [16_000_000, 20_000])
def test_ranking_equals_scores_of_all_documents(spark, odd_documents, shard_bytes):
    rng = random.Random(4)
    documents = made_documents(rng, 1500)
    documents += [(5000 + i, documents[3][1].upper()) for i in range(30)]
    made = spark.createDataFrame([(i, t, "old") for i, t in documents], odd_documents.schema).unionByName(odd_documents)
    items = [(i, documents[rng.randrange(1500)][1]) for i in range(25)] + [(3, "Ñandú 日本語 word"), (90, None), (91, "... !"), (None, "word"), (92, "unheard-of")]
    asked = spark.createDataFrame([(*item, 1.0) for item in items], "item_id long, text string, score double")
    index = lexical_search.build_index(made, shard_bytes, block=16).checkpoint()
    want = sorted(plain_search([(r["doc_id"], r["text"]) for r in made.collect()], items, 10))
    for block in (1000, 4):
        assert sorted(map(tuple, lexical_search.search(index, asked, k=10, query_block=block).collect())) == want


def test_no_documents_and_no_items(spark, no_documents):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    index = lexical_search.build_index(no_documents).checkpoint()
    assert lexical_search.search(index, items).count() == 0
    assert lexical_search.search(index, items.where("false")).count() == 0


def test_compressed_numbers_come_back():
    rng = np.random.default_rng(2)
    numbers = rng.integers(0, 1 << 40, 500) >> rng.integers(0, 40, 500)
    data, starts = lexical_search.compressed(numbers)
    assert lexical_search.decompressed(data).tolist() == numbers.tolist()
    assert lexical_search.decompressed(data[starts[7] : starts[9]]).tolist() == numbers[7:9].tolist()
