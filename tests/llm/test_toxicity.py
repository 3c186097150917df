"""The factorization machine: its pair term, and words that are toxic only in company."""

import random
import zlib

import numpy as np
import pytest

from txnflow.llm import toxicity


def test_pair_term_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    x, weights, factors = rng.random((5, 6)), rng.normal(size=6), rng.normal(size=(6, 4))
    found = toxicity._probability(x, 0.3, weights, factors)[0]
    for row, p in zip(x, found, strict=True):
        pairs = sum(row[i] * row[j] * factors[i] @ factors[j] for i in range(6) for j in range(i + 1, 6))
        assert p == pytest.approx(1 / (1 + np.exp(-(0.3 + row @ weights + pairs))))


def test_words_that_are_toxic_only_together_are_learned(spark):
    rng = random.Random(5)
    filler = [f"word{i}" for i in range(300)]

    def text(*words):
        chosen = rng.sample(filler, 12) + list(words)
        rng.shuffle(chosen)
        return " ".join(chosen)

    # Made-up texts: an invented insult and an invented group, each harmless alone.
    kinds = [((), 0.0), (("grobnik",), 0.0), (("zorbians",), 0.0), (("zorbians",), 0.0), (("grobnik", "zorbians"), 1.0)]
    rows = [(text(*words), label) for words, label in kinds for _ in range(120)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label double"))
    for words, label in kinds:
        scores = model.score([text(*words) for _ in range(50)])
        assert np.mean((scores >= toxicity.THRESHOLD) == (label > 0)) >= 0.9


def test_company_counts_among_texts_with_a_leading_word(spark):
    # Made-up texts: beside "lead", "mate" is always toxic; elsewhere it never is.
    rows = [("lead mate", 1.0), ("lead other", 0.0), ("mate other", 0.0), ("mate third", 0.0), ("other third", 0.0)] * 8
    labelled = spark.createDataFrame(rows, "text string, label double")
    own = {w: zlib.crc32(w.encode()) % toxicity.BUCKETS for w in ("lead", "mate")}
    rate, telling = toxicity.telling_buckets(labelled, 4, frozenset([own["lead"]]))
    assert rate == pytest.approx(0.5, abs=0.05) and own["mate"] in telling
