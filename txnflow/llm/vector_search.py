"""Exact search for the vectors with the greatest inner products, by columnar branch and bound.

Vectors are compared in a vertical layout, one block of dimensions after the
other. After each block, what is still to come of a product is at most the
product of the lengths of both remainders. Candidates that cannot reach the
best ones found so far drop out, and the next block is only read for the rest.

Queries are dealt into blocks and candidates into groups; each pair of a block
and a group is one unit of work, whatever the size of the tables. Candidates
stream through it, so a unit holds its queries and one batch of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 5
SCALE = 256
# Queries held by one task at a time.
QUERY_BLOCK = 20_000
# Queries whose first block of dimensions is compared at once, and dimensions of a block.
TILE, DIMENSIONS = 128, 16
# Sums of integers below this are exact in doubles; above, they are taken in 64-bit integers.
_EXACT = 2.0**53


def _quantised(vectors: pa.Array, scale: int) -> np.ndarray:
    """Rows of floor(scale * x), shorter vectors filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[rows, columns] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return matrix


def _remainders(matrix: np.ndarray) -> np.ndarray:
    """Length of each row's remainder from each block of dimensions on, the last one zero; one row per block."""
    squares = [np.square(matrix[:, at:at + DIMENSIONS]).sum(axis=1) for at in range(0, matrix.shape[1], DIMENSIONS)]
    return np.sqrt(np.cumsum([np.zeros(len(matrix)), *squares[::-1]], axis=0)[::-1])


class BestProducts:
    """The ``k`` greatest inner products of each query with the candidates seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = _remainders(vectors)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with further candidates."""
        width = min(vectors.shape[1], self.vectors.shape[1])
        queries, vectors = self.vectors[:, :width], np.ascontiguousarray(vectors[:, :width].T)
        lengths = _remainders(vectors.T)
        if self.lengths[0].max(initial=0) * lengths[0].max(initial=0) >= _EXACT:
            queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
        for at in range(0, len(queries), TILE):
            products = queries[at:at + TILE, :DIMENSIONS] @ vectors[:DIMENSIONS]
            for i, product in enumerate(products, at):
                self._search(i, queries[i], product, ids, vectors, lengths)

    def _search(self, i: int, query: np.ndarray, product: np.ndarray, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        best, best_ids = self.best[i]
        alive = np.flatnonzero(ids != self.ids[i])
        # Half a point, and more for very long vectors, makes up for rounding in the bounds.
        slack = 0.5 + 1e-12 * self.lengths[0][i] * lengths[0].max(initial=0)
        last = len(lengths) - 1
        least = best[-1] if len(best) == self.k else -np.inf
        product = product[alive]
        if last > 1 and len(alive) > self.k:
            # The most promising candidates are finished first: they raise what the others must reach.
            bounds = product + self.lengths[min(1, len(self.lengths) - 1)][i] * lengths[1][alive]
            first = np.argpartition(-bounds, self.k - 1)[: self.k]
            least = max(least, (query @ vectors[:, alive[first]]).min())
            keep = bounds >= least - slack
            alive, product = alive[keep], product[keep]
        for block in range(1, last):
            here = slice(block * DIMENSIONS, (block + 1) * DIMENSIONS)
            product = product + query[here] @ vectors[here][:, alive]
            keep = product + self.lengths[block + 1][i] * lengths[block + 1][alive] >= least - slack
            alive, product = alive[keep], product[keep]
        scores = np.concatenate((best, product.astype(np.int64)))
        owners = np.concatenate((best_ids, ids[alive]))
        order = np.lexsort((owners, -scores))[: self.k]
        self.best[i] = scores[order], owners[order]

    def rows(self) -> pa.RecordBatch:
        counts = [len(scores) for scores, _ in self.best]
        scores, owners = (np.concatenate([b[j] for b in self.best] or [np.empty(0, np.int64)]) for j in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(self.ids, counts)), pa.array(owners), pa.array(scores)], ["query_id", "vec_id", "score"])


def _searched(k: int, scale: int):
    """Streams over rows sorted by unit of work, queries first."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, waiting, search = None, [], None
        for batch in batches:
            units, asked = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("unit", "asked"))
            cuts = [0, *(np.flatnonzero((np.diff(units) != 0) | (asked[1:] != asked[:-1])) + 1).tolist(), len(units)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                if units[a] != unit:
                    if search is not None:
                        yield search.rows()
                    unit, waiting, search = units[a], [], None
                rows = batch.slice(a, b - a)
                if asked[a]:
                    waiting.append(rows)
                    continue
                if search is None and waiting:
                    queries = pa.Table.from_batches(waiting).combine_chunks()
                    search = BestProducts(queries["id"].to_numpy(), _quantised(queries["vector"].combine_chunks(), scale), k)
                if search is not None:
                    search.add(rows.column("id").to_numpy(), _quantised(rows.column("vector"), scale))
        if search is not None:
            yield search.rows()

    return searched


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with an id and a vector of finite components whose products fit 64 bits."""
    vector = F.col("embedding")
    limit = 2.0**62 / scale**2
    squares = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    return vectors.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & (squares < limit))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, scale: int = SCALE, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` vectors with the greatest inner products for each query: query_id, rank, vec_id and score.

    Both tables have vec_id and embedding. Components are turned into
    floor(scale * x), and products of those are exact integers; equal ones
    rank by smaller vec_id. A query is not compared with rows under its own
    id. Of several queries that share an id, the greatest vector counts.
    Missing dimensions count as zero. Vectors that are null, hold a null or
    non-finite component or are too long for 64-bit products take no part,
    nor do rows without an id. Other columns are not used.
    """
    spark = vectors.sparkSession
    asked = _usable(queries, scale).groupBy("id").agg(F.max("vector").alias("vector"))
    blocks = -(-queries.count() // query_block) or 1
    groups = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // blocks)
    # Each candidate meets every block of queries, each query every group of candidates.
    own_block, own_group = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (blocks, groups))
    all_groups = F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda group: own_block * groups + group)
    all_blocks = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda block: block * groups + own_group)
    asked = asked.select(F.explode(all_groups).alias("unit"), F.lit(True).alias("asked"), "id", "vector")
    stored = _usable(vectors, scale).select(F.explode(all_blocks).alias("unit"), F.lit(False).alias("asked"), "id", "vector")
    dealt = asked.unionByName(stored).repartitionById(blocks * groups, "unit").sortWithinPartitions("unit", F.desc("asked"))
    found = dealt.mapInArrow(_searched(k, scale), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_sampled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all embeddings for each one whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
