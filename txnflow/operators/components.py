"""Connected components of a graph given as a table of links.

Each round rewires every node's links to the smallest node around it, first
for its larger neighbours and then for its smaller ones, until each component
is a star around its smallest node. The number of rounds grows with the
logarithm of a component's diameter, not with the diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.session import checkpoint_root


def _attached(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to the smallest node in its neighbourhood."""
    if larger:
        near = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        near = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    # The minimum is combined before the shuffle, so a node with very many neighbours is no burden.
    least = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = near.join(least, "u")
    rewired = joined.where("v > u") if larger else joined.where("v != m")
    pairs = rewired.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not larger:
        pairs = pairs.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return pairs.where("a != b").distinct()


def connected_components(links: DataFrame, rounds: list[int] | None = None) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    The links are evaluated once and each round's result is checkpointed.
    Links with a null end or from a node to itself are ignored; a node known
    only from those is absent. ``rounds`` receives the number of links left
    after each round.
    """
    checkpoint_root(links.sparkSession)
    current = links.select("a", "b").where("a != b").distinct().checkpoint()
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).collect()[0]
        if state == before:
            break
        before = state
        if rounds is not None:
            rounds.append(state[0])
        current = _attached(_attached(current, larger=True), larger=False).checkpoint()
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
