"""Joining documents whose word shingles overlap: a chosen-path similarity join.

Two documents are linked if at least ``SIMILARITY`` of the five-word shingles
found in either occur in both. Candidates come from chosen paths: each
document picks shingles at random, but with shared randomness, so similar
documents tend to pick the same ones. Documents with the same pick form a
bucket; a bucket too large to compare is split again by a further pick. Small
buckets are compared pair by pair on exact shingle sets. Every document picks
at least one shingle each time, so none drops out of a large bucket, and equal
sets stay together to the end. Runs are repeated until a pair at the similarity
limit meets with the wanted recall, even if all its earlier buckets are large.

Copies of a text are handled as one text throughout.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.contamination import words_of
from txnflow.operators.components import connected_components
from txnflow.session import new_work_dir
from txnflow.sources import fs

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.99
# Texts compared with each other at once.
BUCKET = 2000
DEPTH = 3
_BASE = 0x9E3779B97F4A7C15
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_CODES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers spread evenly over their range."""
    x = (x ^ (x >> np.uint64(30))) * _MIXERS[0]
    x = (x ^ (x >> np.uint64(27))) * _MIXERS[1]
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        size = 1 << n.bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS


def shingles(words: list[bytes], size: int = SHINGLE) -> np.ndarray:
    """Distinct 32-bit hashes of all runs of ``size`` words, sorted; a shorter text is one run."""
    if not words:
        return np.empty(0, np.uint32)
    size = min(size, len(words))
    line = np.frombuffer(b" ".join(words), dtype=np.uint8)
    up, down = _powers(len(line) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[line] * up[: len(line)])))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate((np.zeros(1, np.int64), ends[:-1] + 1))[: len(words) - size + 1]
    hashes = _mixed((sums[ends[size - 1 :]] - sums[starts]) * down[starts])
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32))


def packed(tokens: np.ndarray) -> bytes:
    """Sorted hashes as their differences, byte by byte: the high bytes are mostly zero and compress well."""
    return np.diff(tokens, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def runs_needed(recall: float, similarity: float = SIMILARITY, depth: int = DEPTH) -> int:
    """Runs after which a pair at the similarity limit shares a path of full length with probability ``recall``."""
    kept = 1.0
    for _ in range(depth):
        # A common pick goes on; if neither text drew any, their smallest draws agree as often as the texts do.
        kept = 1 - math.exp(-kept) + math.exp(1 - 2 / similarity) * similarity * kept
    return math.ceil(math.log(1 - recall) / math.log(1 - kept))


def chosen_paths(tokens: np.ndarray, runs: int, similarity: float = SIMILARITY, depth: int = DEPTH) -> list[list[tuple[int, int]]]:
    """For each level, (parent path, path) pairs: the picks of a set of tokens that extend its earlier picks.

    If no draw is small enough for a pick, the smallest one counts.
    """
    levels: list[list[tuple[int, int]]] = [[] for _ in range(depth)]
    if not len(tokens):
        return levels
    wide = tokens.astype(np.uint64) + np.uint64(1)
    # So many tokens, less those already picked, are common to any two similar sets.
    shared = math.ceil(similarity * len(tokens) - 1e-9)
    paths = [(run, frozenset()) for run in range(runs)]
    for level in levels:
        further = []
        for parent, used in paths:
            draws = _mixed(wide * np.uint64(_BASE) ^ np.uint64((parent + 1) * 0xD6E8FEB86659FD93 % (1 << 64)))
            limit = np.uint64(((1 << 64) - 1) // max(1, shared - len(used)))
            picks = [i for i in np.flatnonzero(draws <= limit).tolist() if i not in used]
            for i in picks or [int(draws.argmin())]:
                path = int(_mixed(draws[i : i + 1] + np.uint64(1))[0])
                level.append((parent, path))
                further.append((path, used | {i}))
        paths = further
    return levels


_PREPARED = "text_key long, shingles binary, " + ", ".join(f"parents{i} array<long>, paths{i} array<long>" for i in range(1, DEPTH + 1))


def _prepare(runs: int, similarity: float):
    @F.pandas_udf(_PREPARED)
    def prepared(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            if words:
                key = int.from_bytes(hashlib.blake2b(b" ".join(words), digest_size=8).digest(), "little", signed=True)
                tokens = shingles(words)
                levels = [np.array(level, np.uint64).reshape(-1, 2).view(np.int64) for level in chosen_paths(tokens, runs, similarity)]
                rows.append((key, packed(tokens), *(side.copy() for level in levels for side in level.T)))
            else:
                rows.append((None, None, *[np.empty(0, np.int64)] * (2 * DEPTH)))
        columns = [c.split()[0] for c in _PREPARED.split(", ")]
        frame = pd.DataFrame(rows, columns=columns)
        return frame.assign(text_key=pd.array([r[0] for r in rows], dtype="Int64"))

    return prepared


def _buckets(texts: DataFrame, work: str) -> DataFrame:
    """(text_key, bucket) rows: every text's buckets with company, large ones split by longer paths.

    Bucket sizes are written below ``work``, large buckets apart, and so are
    the texts in those: Spark then knows how few they are, and only they are
    followed further.
    """
    found, large = None, None
    spark = texts.sparkSession
    for level in range(1, DEPTH + 1):
        if large is not None:
            members = chosen.join(large, "path", "left_semi").select("text_key").distinct()
            members.write.parquet(f"{work}/members{level}")
            texts = texts.join(spark.read.schema("text_key long").parquet(f"{work}/members{level}"), "text_key", "left_semi")
        rows = texts.select("text_key", F.explode(F.arrays_zip(F.col(f"parents{level}").alias("parent"), F.col(f"paths{level}").alias("path"))).alias("p")).select("text_key", "p.parent", "p.path")
        if large is not None:
            rows = rows.join(large.select(F.col("path").alias("parent")), "parent", "left_semi")
        chosen = rows
        sizes = rows.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        sizes.withColumn("large", F.col("n") > BUCKET).write.partitionBy("large").parquet(f"{work}/sizes{level}")
        sizes = spark.read.schema("path long, n long, large boolean").parquet(f"{work}/sizes{level}")
        rows = rows.join(sizes, "path")
        if level < DEPTH:
            rows = rows.where(F.col("n") <= BUCKET)
        # What no path can split, as a crowd of near copies, is dealt into blocks, and every two blocks meet in a bucket.
        blocks = F.ceil(F.col("n") / (BUCKET // 2)).cast("int")
        own = F.pmod(F.xxhash64("text_key"), blocks).cast("int")
        others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda other: other != own)
        meetings = F.transform(others, lambda other: F.xxhash64("path", F.least(own, other), F.greatest(own, other)))
        rows = rows.select("text_key", F.explode(F.when(F.col("n") <= BUCKET, F.array("path")).otherwise(meetings)).alias("bucket"))
        found = rows if found is None else found.unionByName(rows)
        if not fs.exists(spark, f"{work}/sizes{level}/large=true"):
            break
        large = spark.read.schema("path long").parquet(f"{work}/sizes{level}/large=true")
    return found


def _compare(similarity: float):
    """Streams over rows sorted by bucket; compares the texts of each bucket."""

    def links(group: pd.DataFrame) -> pd.DataFrame | None:
        n, bucket = len(group), group["bucket"].iloc[0]
        if n < 2:
            return None
        sets = [unpacked(s) for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        owners = np.repeat(np.arange(n), sizes)
        order = np.argsort(tokens, kind="stable")
        _, first, token_of, holders = np.unique(tokens[order], return_index=True, return_inverse=True, return_counts=True)
        numbers = np.empty(len(tokens), np.int64)
        numbers[order] = token_of
        owners_by_token, offsets = owners[order], np.concatenate(([0], np.cumsum(sizes)))
        copies = group["copies"].to_numpy()
        earlier: dict[int, np.ndarray] = {}
        for i, own in enumerate(group["buckets"]):
            for b in own:
                if b < bucket:
                    earlier.setdefault(b, np.zeros(n, bool))[i] = True
        label, count = np.arange(n), np.zeros(n, np.int64)
        for i in range(n):
            mine = numbers[offsets[i] : offsets[i + 1]]
            mine = mine[holders[mine] > 1]
            spans = holders[mine]
            at = np.arange(spans.sum()) + np.repeat(first[mine] - np.cumsum(spans) + spans, spans)
            common = np.bincount(owners_by_token[at], minlength=n)
            linked = common >= similarity * (sizes + sizes[i] - common) - 1e-9
            linked[i] = False
            if not linked.any():
                continue
            merged = np.unique(label[np.append(np.flatnonzero(linked), i)])
            if len(merged) > 1:
                label[np.isin(label, merged)] = merged[0]
            # A pair that meets in several buckets counts in the first of them.
            for b in group["buckets"].iloc[i]:
                if b < bucket:
                    linked &= ~earlier[b]
            count[i] = copies[linked].sum()
        keys = group["text_key"].to_numpy()
        grouped = np.bincount(label, minlength=n)[label] > 1
        return pd.DataFrame({"text_key": keys, "root": keys[label], "links": count})[grouped]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat((rest, batch), ignore_index=True)
            buckets = batch["bucket"].to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(buckets)) + 1))
            found = [links(batch.iloc[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            rest = batch.iloc[cuts[-1] :] if len(batch) else None
            if found := [f for f in found if f is not None]:
                yield pd.concat(found)
        if rest is not None and (last := links(rest)) is not None:
            yield last

    return compared


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    A class holds the documents connected by links, and is named by its
    smallest doc_id. ``n_links`` counts the documents that a document is
    linked with directly, its copies included. A text without words, null
    and empty ones included, is linked with nothing. Rows may repeat; equal
    texts under one doc_id count as copies.
    """
    spark = documents.sparkSession
    runs = runs_needed(recall, similarity)
    work = new_work_dir(spark, "jaccard-join")
    prepared = documents.select("doc_id", _prepare(runs, similarity)("text").alias("p")).select("doc_id", "p.*")
    prepared.write.parquet(f"{work}/prepared")
    rows = spark.read.parquet(f"{work}/prepared")
    copies = rows.where("text_key is not null").groupBy("text_key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    # Of all copies, one row brings the paths and shingles of the text.
    levels = rows.drop("shingles").join(copies.drop("copies"), "text_key").where("doc_id = first_id")
    levels.drop("doc_id", "first_id").write.parquet(f"{work}/levels")
    buckets = _buckets(spark.read.parquet(f"{work}/levels"), work)
    met = buckets.groupBy("text_key").agg(F.collect_set("bucket").alias("buckets")).join(copies, "text_key")
    # Written first, the texts with company have a known size; where that is small, the shingles are not shuffled to find theirs.
    met.write.parquet(f"{work}/met")
    met = spark.read.schema(met.schema).parquet(f"{work}/met")
    dealt = rows.select("text_key", "doc_id", "shingles").join(met, "text_key").where("doc_id = first_id")
    dealt = dealt.dropDuplicates(["text_key"]).withColumn("bucket", F.explode("buckets"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = dealt.repartition(parts, "bucket").sortWithinPartitions("bucket").select("text_key", "copies", "shingles", "buckets", "bucket")
    found = found.mapInPandas(_compare(similarity), "text_key long, root long, links long").checkpoint()
    classes = connected_components(found.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    placed = copies.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left").join(links, "text_key", "left")
    placed = placed.withColumn("component", F.coalesce("component", "text_key"))
    names = placed.groupBy("component").agg(F.min("first_id").alias("class_id"))
    placed = placed.join(names, "component").select("text_key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.select("doc_id", "text_key").join(placed, "text_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
