"""Nearest vectors against all products."""

import math
import random

import pytest

from txnflow.llm.vector_search import nearest_vectors


def plain_nearest(rows, queries, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q) if q in whole else []
        yield from ((q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_nearest_equal_all_products(spark, size):
    rng = random.Random(3)
    centres = [[rng.gauss(0, size) for _ in range(40)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, size / 3) for x in rng.choice(centres)]) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 420)]  # copies, which tie
    rows += [(500, None), (501, [1.0, None]), (502, [float("nan")] * 40), (503, [float("inf")]), (504, []), (505, [size, -size]), (None, rows[7][1])]
    queries = [0, 7, 50, 403, 500, 501, 504, 505]
    vectors = spark.createDataFrame([(i, v, "old") for i, v in rows], "vec_id long, embedding array<double>, score string")
    for block in (20_000, 3):
        found = nearest_vectors(vectors, vectors.where(vectors.vec_id.isin(queries)), query_block=block)
        assert sorted(map(tuple, found.collect())) == sorted(plain_nearest(rows, queries, 5))


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, nearest_vectors(vectors, vectors).collect())) == [(1, 1, 2, 131072), (1, 2, 2, 131072), (2, 1, 1, 131072)]
    assert nearest_vectors(vectors.where("false"), vectors).count() == 0
    assert nearest_vectors(vectors, vectors.where("false")).count() == 0
