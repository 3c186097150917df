"""Runs found by the catchers against a search of every distance."""

import hashlib
import random

import numpy as np

from txnflow.llm.periodic_runs import SquareCatcher, find_runs, repetition_report


def plain_runs(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = period
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end > i and end - i + period >= max(shortest, 2 * period):
                found.setdefault((i - period, end), period)
            i = max(end, i + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def random_words(rng):
    """Made-up words from a small vocabulary, half of them ending in a loop."""
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 30]))}" for _ in range(rng.randint(0, 90))]
    if len(words) > 5 and rng.random() < 0.5:
        start = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - start) // 2))
        for i in range(start, len(words)):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_a_search_of_every_distance_however_words_are_appended():
    rng = random.Random(5)
    for _ in range(400):
        words = random_words(rng)
        hashes = np.array([hash(w) for w in words], np.int64).view(np.uint64)
        for most in (1, 7, 100):
            catcher, at = SquareCatcher(), 0
            while at < len(words):
                step = rng.randint(1, most)
                catcher.append(hashes[at : at + step])
                at += step
            assert [tuple(r) for r in catcher.runs().tolist()] == plain_runs(words)


def test_long_single_word_text_is_one_run():
    catcher = SquareCatcher()
    catcher.append(np.full(30_000, 7, np.uint64))
    assert catcher.runs().tolist() == [[0, 30_000, 1]]


def test_texts_keep_one_period_of_each_run(spark, odd_documents, no_documents):
    rng = random.Random(6)
    texts = [" \n".join(random_words(rng)) for _ in range(60)]
    made = spark.createDataFrame([(100 + i, t, "old") for i, t in enumerate(texts)], odd_documents.schema)
    for row in find_runs(odd_documents.unionByName(made), out="score").collect():
        words = (row["text"] or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row["score"]["runs"]] == runs
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert row["score"]["collapsed"].encode() == b" ".join(kept)
    assert find_runs(no_documents).count() == 0


def test_report_names_the_first_of_the_longest_runs(spark):
    # Made-up texts: two runs of twelve words, and none.
    text = "a b " * 6 + "stop " + "c d e " * 4
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = repetition_report(rows).orderBy("doc_id").collect()
    assert first[1:6] == (2, 0, 12, 2, 6000)
    assert first["runs_sha256"] == hashlib.sha256(b"0,12,2\n13,12,3\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"a b stop c d e").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert second[1:] == (0, None, None, None, None, empty, empty)
