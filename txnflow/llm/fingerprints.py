"""Document fingerprints by winnowing.

A text's overlapping grams of ``GRAM`` characters are hashed; every window
of ``WINDOW`` consecutive grams contributes its smallest hash, the rightmost
one on ties, together with its position. Two texts that share any passage of
``GRAM + WINDOW - 1`` characters are therefore certain to share a hash, while
a fingerprint keeps only about one gram in ``WINDOW / 2``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 16
WINDOW = 8
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BASE = 0x9E3779B97F4A7C15


def _combined(values: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` folded over every run of ``length`` neighbours, by doubling the run."""
    done, run = None, values
    size, taken = 1, 0
    while length:
        if length & 1:
            done = run if done is None else join(done[: len(run) - taken], run[taken:], taken)
            taken += size
        length >>= 1
        if length:
            run = join(run[:-size], run[size:], size)
            size *= 2
    return done


def _join_hashes(left: np.ndarray, right: np.ndarray, offset: int) -> np.ndarray:
    return left[: len(right)] + right * np.uint64(pow(_BASE, offset, 1 << 64))


def _join_minima(left: np.ndarray, right: np.ndarray, offset: int) -> np.ndarray:
    return np.minimum(left[: len(right)], right)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Selected 32-bit gram hashes and their positions (code points) in text order.

    A text shorter than a gram counts as one gram; an empty text selects nothing.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if not len(codes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = _combined(codes + np.uint64(1), min(gram, len(codes)), _join_hashes)
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    # The hash stands above the reversed position, so the smallest key is the rightmost smallest hash.
    last = np.uint64(0xFFFFFFFF)
    keys = (hashes & ~last) | (last - np.arange(len(hashes), dtype=np.uint64))
    chosen = _combined(keys, min(window, len(keys)), _join_minima)
    chosen = chosen[np.flatnonzero(np.diff(chosen, prepend=~chosen[:1]))]
    return chosen >> np.uint64(32), (last - (chosen & last)).astype(np.int64)


def as_text(hashes: np.ndarray, positions: np.ndarray) -> str:
    """``hash@position`` entries, hashes in hexadecimal, joined by commas."""
    return ",".join([f"{h:08x}@{p}" for h, p in zip(hashes.tolist(), positions.tolist(), strict=True)])


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Share of common hashes: twice the common ones over all of both; 1.0 for two empty texts."""
    a, b = set(left.tolist()), set(right.tolist())
    return 2.0 * len(a & b) / (len(a) + len(b)) if a or b else 1.0


def fingerprint(df: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add column ``out`` with the fingerprint of ``text``; a null text counts as empty.

    All other columns stay; one already named ``out`` is replaced.
    """

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([as_text(*winnow(t or "")) for t in texts], dtype=object)

    return df.withColumn(out, of(F.col(text)))


def with_successors(documents: DataFrame, slices: int) -> DataFrame:
    """Deal documents into ``slices`` ranges of doc_id, each sorted and followed by the next range's first row.

    That borrowed row has ``borrowed`` set; the last range borrows the very
    first row. So each range can be read as a stream in which every document
    meets its successor, and texts are shuffled once. Rows without a doc_id
    sort first; rows that share one sort by text.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    at = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    steps = [i / slices for i in range(1, slices)]
    cuts = rows.select(at.alias("at")).where(F.col("at") > float("-inf")).approxQuantile("at", steps, 0.1 / slices) if steps else []
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="_at", outputCol="_slice").transform(rows.withColumn("_at", at)).drop("_at")
        rows = rows.withColumn("_slice", F.col("_slice").cast("int"))
    else:
        rows = rows.withColumn("_slice", F.lit(0))
    # One row for each range.
    firsts = [(r[0], r[1]) for r in rows.groupBy("_slice").agg(F.min(F.coalesce("doc_id", F.lit(-(1 << 63))))).orderBy("_slice").collect()]
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    lender = spark.createDataFrame(list(before.items()), "_first long, _before int")
    rows = rows.withColumn("_first", F.coalesce("doc_id", F.lit(-(1 << 63)))).join(F.broadcast(lender), "_first", "left")
    own = F.struct(F.col("_slice").alias("slice"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("_before").alias("slice"), F.lit(True).alias("borrowed"))
    rows = rows.select("doc_id", "text", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, lent))).alias("_to"))
    dealt = rows.select("doc_id", "text", "_to.slice", "_to.borrowed").repartitionById(len(splits) - 1, "slice")
    return dealt.sortWithinPartitions("slice", "borrowed", "doc_id", "text")


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprints of each document and of its text with the second half taken from its successor."""
    waiting = None
    for batch in batches:
        found = []
        for doc_id, text, borrowed in zip(batch["doc_id"], batch["text"], batch["borrowed"], strict=True):
            if borrowed and waiting is None:
                continue
            hashes, positions = winnow(text)
            if waiting is not None:
                own_id, own, own_hashes, own_print = waiting
                half = len(own) // 2
                edited = own[: len(own) - half] + text[:half]
                edited_hashes, edited_positions = winnow(edited)
                found.append(
                    (
                        own_id,
                        len(own),
                        hashlib.sha256(edited.encode()).hexdigest(),
                        own_print,
                        as_text(edited_hashes, edited_positions),
                        likeness(own_hashes, edited_hashes),
                        likeness(own_hashes, hashes),
                    )
                )
            waiting = None if borrowed else (doc_id, text, hashes, as_text(hashes, positions))
        yield pd.DataFrame(found, columns=[c.split()[0] for c in COMPARED.split(", ")])


COMPARED = (
    "doc_id string, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def compared_with_successors(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint against that of its half-rewritten text and of the next document."""
    slices = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id passes through Python as text, so that a missing one does not turn the others into floats.
    dealt = with_successors(documents, slices).withColumn("doc_id", F.col("doc_id").cast("string"))
    return dealt.select("doc_id", "text", "borrowed").mapInPandas(_compared, COMPARED).withColumn("doc_id", F.col("doc_id").cast("long"))


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how much survives when half of a text is replaced."""
    return compared_with_successors(spark.read.parquet(f"{tables_dir}/documents.parquet"))
