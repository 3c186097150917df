"""Ranked search for the documents that share the weightiest words with a query.

The index holds a shard for every few thousand documents. A shard has the
lengths of its documents and, for every word, a list of postings (document and
occurrences) in compressed blocks, each with the figures that bound the scores
inside. A search adds up a query's lists, weightiest first. Once the lists left
over cannot lift a new document among the best, they are only looked up for
the documents found so far, and a block is decompressed only if its bound says
that one of these can still get there. The best of all shards are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.session import new_work_dir

RESULTS = 50
# Text of a shard, postings of a block, and queries held by one task at a time.
SHARD_BYTES, BLOCK, QUERY_BLOCK = 16_000_000, 128, 1000
INDEX = "shard long, term string, documents long, words long, blocks binary, postings binary"
# ASCII capitals become small letters, digits, letters and all bytes of other characters stay, the rest parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: F.Column) -> F.Column:
    """The words of a text as the index has them."""
    small = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(small, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def compressed(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seven bits a byte, low ones first, the last byte of a number below 128; and where each number starts."""
    sizes = np.ones(len(numbers), np.int64)
    for bits in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        sizes += numbers >> bits > 0
    starts = np.cumsum(sizes) - sizes
    data = np.empty(int(sizes.sum()), np.uint8)
    for i in range(sizes.max(initial=0)):
        longer = np.flatnonzero(sizes > i)
        data[starts[longer] + i] = (numbers[longer] >> (7 * i) & 127) | np.where(sizes[longer] > i + 1, 128, 0)
    return data, starts


def decompressed(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 128)
    if len(ends) == len(data):
        return data.astype(np.int64)
    starts = np.concatenate(([0], ends[:-1] + 1))
    places = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * places), starts)


def _binary(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Cut bytes into values that begin at ``starts``."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _shard(number: int, ids: np.ndarray, texts: pa.Array, block: int) -> pa.RecordBatch:
    """Index rows of some documents; the one without a term holds their ids and lengths."""
    texts = pa.concat_arrays([texts.fill_null("")])
    _, offsets, data = texts.buffers()
    data = pa.py_buffer((data.to_pybytes() if data else b"").translate(_WORD_BYTES))
    words = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), offsets, data, offset=texts.offset))
    owners = np.repeat(np.arange(len(ids)), words.value_lengths().to_numpy())
    coded = words.flatten().dictionary_encode()
    codes, terms = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    if blank := np.flatnonzero(pc.equal(terms, "").to_numpy(zero_copy_only=False)).tolist():
        owners, codes = owners[codes != blank[0]], codes[codes != blank[0]]
    lengths = np.bincount(owners, minlength=len(ids))
    own = (0, None, int((lengths > 0).sum()), len(codes), None, np.stack((ids, lengths)).astype("<i8").tobytes())
    keys = np.sort(codes * len(ids) + owners)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(first, append=len(keys))
    codes, owners = np.divmod(keys[first], len(ids))
    lists = np.flatnonzero(np.diff(codes, prepend=-1))
    sizes = np.diff(lists, append=len(codes))
    steps = np.diff(owners, prepend=0)
    steps[lists] = owners[lists]
    postings, starts = compressed(np.stack((steps, counts), axis=1).ravel())
    # Of each block: its last document, most occurrences, shortest document, and where it ends in the list.
    begins = np.flatnonzero((np.arange(len(codes)) - np.repeat(lists, sizes)) % block == 0)
    ends = np.append(begins[1:], len(codes))
    if len(begins):
        bounds = np.maximum.reduceat(counts, begins), np.minimum.reduceat(lengths[owners], begins)
        tails = np.append(starts, len(postings))[2 * ends] - np.repeat(starts[2 * lists], -(-sizes // block))
        blocks = np.stack((owners[ends - 1], *bounds, tails), axis=1).astype("<u4")
        words = np.add.reduceat(counts, lists)
    else:
        blocks, words = np.empty((0, 4), "<u4"), counts
    rows = pa.RecordBatch.from_arrays(
        [
            pa.array(np.zeros(len(lists), np.int64)),
            terms.take(pa.array(codes[lists])),
            pa.array(sizes),
            pa.array(words),
            _binary(blocks.view(np.uint8).ravel(), 16 * np.searchsorted(begins, lists)),
            _binary(postings, starts[2 * lists]),
        ],
        names=[c.split()[0] for c in INDEX.split(", ")],
    )
    rows = pa.Table.from_batches([rows, pa.RecordBatch.from_pylist([dict(zip(rows.schema.names, own, strict=True))], rows.schema)]).combine_chunks()
    return rows.set_column(0, "shard", pa.array(np.full(len(rows), number))).to_batches()[0]


def build_index(documents: DataFrame, shard_bytes: int = SHARD_BYTES, block: int = BLOCK) -> DataFrame:
    """Index rows of all documents (doc_id, text), to be written as a table.

    Null and wordless texts are indexed without words. Rows without a doc_id
    are left out; repeated rows are documents of their own.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1)
            sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64))
            cuts = [0, *(np.flatnonzero(np.diff(sizes // shard_bytes)) + 1).tolist(), len(ids)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a < b:
                    yield _shard(number, ids[a:b], texts.slice(a, b - a), block)
                    number += 1

    return documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(shards, INDEX)


class _Scores:
    """How occurrences and lengths score in a collection of ``documents`` documents with ``words`` words."""

    def __init__(self, documents: int, words: int):
        self.documents, self.words = documents, words

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        return 50 + 50 * lengths.astype(np.int64) * self.documents // self.words

    @staticmethod
    def of(weight: int, occurrences: np.ndarray, damping: np.ndarray) -> np.ndarray:
        return weight * (1_000_000_000 * occurrences // (1000 * occurrences + 20 * damping))


class _List:
    """A word's postings in one shard."""

    def __init__(self, weight: int, blocks: bytes, postings: bytes, damping: np.ndarray, scores: _Scores):
        table = np.frombuffer(blocks, "<u4").reshape(-1, 4).astype(np.int64)
        self.weight, self.damping = weight, damping
        self.last, self.ends = table[:, 0], table[:, 3]
        self.bounds = scores.of(weight, table[:, 1], scores.damping(table[:, 2]))
        self.bound = int(self.bounds.max())
        self.data = np.frombuffer(postings, np.uint8)
        self.whole: tuple[np.ndarray, np.ndarray] | None = None

    def _scored(self, data: np.ndarray, before: int) -> tuple[np.ndarray, np.ndarray]:
        steps, occurrences = decompressed(data).reshape(-1, 2).T
        owners = np.cumsum(steps) + before
        return owners, _Scores.of(self.weight, occurrences, self.damping[owners])

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores."""
        if self.whole is None:
            self.whole = self._scored(self.data, 0)
        return self.whole

    def look_up(self, owners: np.ndarray, needed: np.ndarray) -> np.ndarray:
        """Scores of the given documents, which are sorted; ``needed`` is greater than 0 where a score matters.

        A document whose block cannot give it what it needs gets -1.
        """
        found = np.zeros(len(owners), np.int64)
        block = np.searchsorted(self.last, owners)
        bounds = np.append(self.bounds, 0)[block]
        found[bounds < needed] = -1
        open_blocks = np.unique(block[(bounds >= needed) & (block < len(self.last))])
        for b in open_blocks.tolist():
            data = self.data[self.ends[b - 1] if b else 0 : self.ends[b]]
            held, scores = self._scored(data, int(self.last[b - 1]) if b else 0)
            mine = np.flatnonzero((block == b) & (found == 0))
            at = np.minimum(np.searchsorted(held, owners[mine]), len(held) - 1)
            found[mine] = np.where(held[at] == owners[mine], scores[at], 0)
        return found


def _best(lists: list[_List], ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best scores and their documents among ``best`` and those of a shard."""
    lists = sorted(lists, key=lambda entry: -entry.bound)
    rest = np.cumsum([0, *(entry.bound for entry in lists[::-1])])[::-1].tolist()
    least = int(best[0][-1]) if len(best[0]) == k else 1
    totals = np.zeros(len(ids), np.int64)
    for i, entry in enumerate(lists):
        if rest[i] < least:
            break  # No document without a word so far can get there.
        owners, scores = entry.all()
        totals[owners] += scores
        if len(totals) > k:
            least = max(least, int(np.partition(totals, len(totals) - k)[len(totals) - k]))
    else:
        i = len(lists)
    alive = np.flatnonzero(totals + rest[i] >= least)
    totals = totals[alive]
    for j in range(i, len(lists)):
        gained = lists[j].look_up(alive, least - totals - rest[j + 1])
        alive, totals = alive[gained >= 0], (totals + gained)[gained >= 0]
    scores, owners = np.concatenate((best[0], totals)), np.concatenate((best[1], ids[alive]))
    order = np.lexsort((owners, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], owners[order]


def _search(k: int, documents: int, words: int):
    """Streams over index rows sorted by block of queries and shard, each shard's documents first."""
    scores = _Scores(documents, words)

    def found(best: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        items = np.repeat(np.array(list(best), np.int64), [len(s) for s, _ in best.values()])
        totals, owners = (np.concatenate([np.empty(0, np.int64), *(b[i] for b in best.values())]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(items), pa.array(owners), pa.array(totals)], ["item_id", "doc_id", "score"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, damping = None, None, None
        asked: dict[int, list[_List]] = {}
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)

        def finish_shard() -> None:
            for item, lists in asked.items():
                best[item] = _best(lists, ids, best.get(item, nothing), k)
            asked.clear()

        for batch in batches:
            for query_block, shard, term, weight, items, blocks, postings in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (query_block, shard) != place:
                    finish_shard()
                    if place is not None and query_block != place[0]:
                        yield found(best)
                        best = {}
                    place = query_block, shard
                if term is None:
                    ids, lengths = np.frombuffer(postings, "<i8").reshape(2, -1)
                    damping = scores.damping(lengths)
                    continue
                entry = _List(weight, blocks, postings, damping, scores)
                for item in items:
                    asked.setdefault(item, []).append(entry)
        finish_shard()
        yield found(best)

    return searched


def search(index: DataFrame, items: DataFrame, k: int = RESULTS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest-scoring documents for each item (item_id, text): item_id, rank, doc_id and score.

    A word weighs more the fewer documents hold it; occurrences count with
    diminishing returns, and less in long documents. Scores are integers;
    equal ones rank by smaller doc_id, and documents without a common word are
    not found. Rows that share an item_id are one item with the words of all.
    Items without an id or without words find nothing. ``index`` is read
    several times, so it should be a stored table.
    """
    spark = index.sparkSession
    asked = items.select(F.col("item_id").cast("long"), F.explode(terms_of(F.col("text"))).alias("term")).where("item_id is not null").distinct()
    blocks = -(-items.count() // query_block) or 1
    shards, lists = index.where("term is null"), index.where("term is not null")
    documents, words = shards.agg(F.sum("documents"), F.sum("words")).collect()[0]
    holders = lists.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents or 0) + 2) / (2 * F.col("df") + 1)))
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int"))
    asked = asked.groupBy("query_block", "term").agg(F.collect_list("item_id").alias("items"))
    asked = asked.join(holders.select("term", weight.alias("weight")), "term")
    columns = "query_block", "shard", "term", "weight", "items", "blocks", "postings"
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("query_block")
    tables = shards.select("*", every_block, F.lit(None).cast("long").alias("weight"), F.lit(None).cast("array<long>").alias("items"))
    rows = tables.select(*columns).unionByName(lists.join(asked, "term").select(*columns))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(parts, "query_block", "shard").sortWithinPartitions("query_block", "shard", F.asc_nulls_first("term"))
    found = dealt.mapInArrow(_search(k, documents or 0, words or 1), "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents closest in words to each benchmark item."""
    index = f"{new_work_dir(spark, 'lexical-index')}/index"
    build_index(spark.read.parquet(f"{tables_dir}/documents.parquet")).write.parquet(index)
    return search(spark.read.schema(INDEX).parquet(index), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
