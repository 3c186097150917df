"""Connected components against a plain union-find, and the number of rounds on a long chain."""

import random

from txnflow.operators.components import connected_components


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    parent = list(range(200))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    nodes = {x for a, b in links if a != b for x in (a, b)}
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {x: top(x) for x in nodes}
    assert len(found) == len(nodes)


def test_a_long_chain_needs_few_rounds(spark):
    rounds = []
    chain = spark.range(1000).selectExpr("id a", "id + 1 b")
    assert {r["component"] for r in connected_components(chain, rounds).collect()} == {0}
    assert len(rounds) <= 20


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
