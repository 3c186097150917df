"""Finding benchmark questions and answers inside training documents.

Texts are compared as words: ASCII capitals become small letters, digits,
letters and all characters beyond ASCII form words, everything else parts
them. Each benchmark item gives its windows of ``WINDOW`` consecutive words
(all its words, if fewer), and one Aho-Corasick automaton over all windows
reads a document once. Matches are mapped back to words and to positions in
the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
# Benchmark text behind one automaton, which takes about 350 times as much memory; and document text scanned
# with one automaton before the next is built, if there are several.
AUTOMATON_BYTES, SCAN_BYTES = 500_000, 64_000_000
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
FOUND = "n_words long, hit_starts array<int>, hit_ends array<int>, item_ids array<string>"


def words_of(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text; none for null."""
    # Only a space can part words here, so characters that split() might take for blanks stay inside them.
    return [w for w in (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split(b" ") if w]


def windows_of(text: str | None, size: int = WINDOW) -> set[bytes]:
    words = words_of(text)
    return {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def build_automaton(items: Iterable[tuple[str, str | None]], size: int = WINDOW) -> ahocorasick.Automaton | None:
    """Automaton over the windows of (item id, text) pairs; each window knows its words and its items."""
    owners: dict[bytes, set[str]] = {}
    for item_id, text in items:
        for window in windows_of(text, size):
            owners.setdefault(window, set()).add(item_id)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        # Each byte is read as one character, and spaces around a window keep it to whole words.
        automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, tuple(sorted(ids))))
    automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton | None, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Number of words, ranges of hit words (start, end exclusive; merged, in order), and the items found."""
    words = words_of(text)
    if automaton is None or not words:
        return len(words), [], []
    line = f" {b' '.join(words).decode('latin-1')} "
    matches = list(automaton.iter(line))
    if not matches:
        return len(words), [], []
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 32)
    last_words = np.searchsorted(spaces, [end for end, _ in matches])
    ranges = [(int(last) - length, int(last)) for last, (_, (length, _)) in zip(last_words, matches, strict=True)]
    return len(words), merged(ranges), sorted({i for _, (_, ids) in matches for i in ids})


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in ranges that neither overlap nor touch, in order."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    return found


def hit_spans(text: str, starts: Iterable[int], ends: Iterable[int]) -> list[tuple[int, int]]:
    """Positions (code points, end exclusive) in the original text of ranges of hit words."""
    spans = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", "a", text))]
    return [(spans[a][0], spans[b - 1][1]) for a, b in zip(starts, ends, strict=True)]


_BUILT: dict[str, ahocorasick.Automaton | None] = {}


def _built(items: list[tuple[str, str | None]], key: str, size: int) -> ahocorasick.Automaton | None:
    if key not in _BUILT:
        _BUILT.clear()
        _BUILT[key] = build_automaton(items, size)
    return _BUILT[key]


def find_benchmark(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    out: str = "contamination",
    window: int = WINDOW,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add struct column ``out``: n_words, n_hit, item_ids, and the hit word ranges ``hits``.

    ``benchmark`` has item_id and text. It is read in blocks of about
    ``automaton_bytes``; a worker holds the automaton of one block at a time
    and scans many documents with it before it builds the next. Null and
    wordless texts, of documents or items, match nothing; repeated items count
    once, and without items nothing is hit. All other columns stay; one
    already named ``out`` is replaced.
    """
    spark = df.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text")).where("item_id is not null")
    total = items.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    blocks = -(-total // automaton_bytes) or 1
    shared = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = sorted(((r[0], r[1]) for r in part.collect()), key=str)
        shared.append((hashlib.sha256(repr((rows, window)).encode()).hexdigest(), spark.sparkContext.broadcast(rows)))

    @F.pandas_udf(FOUND)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for group in _gathered(batches, SCAN_BYTES if len(shared) > 1 else 0):
            texts = [t for batch in group for t in batch]
            found = [(0, [], [])] * len(texts)
            for key, rows in shared:
                automaton = _built(rows.value, key, window)
                for i, t in enumerate(texts):
                    n_words, ranges, ids = scan(automaton, t)
                    found[i] = n_words, merged(found[i][1] + ranges), sorted({*found[i][2], *ids})
            rows = [(n, [a for a, _ in ranges], [b for _, b in ranges], ids) for n, ranges, ids in found]
            for batch in group:
                yield pd.DataFrame(rows[: len(batch)], columns=["n_words", "hit_starts", "hit_ends", "item_ids"])
                rows = rows[len(batch) :]

    df = df.withColumn(out, scanned(F.col(text)))
    ranges = F.arrays_zip(F.col(f"{out}.hit_starts").alias("start"), F.col(f"{out}.hit_ends").alias("end"))
    hit = F.aggregate(ranges, F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return df.withColumn(out, F.struct(f"{out}.n_words", hit.alias("n_hit"), f"{out}.item_ids", ranges.alias("hits")))


def _gathered(batches: Iterator[pd.Series], size: int) -> Iterator[list[pd.Series]]:
    """Batches in groups that hold ``size`` characters or more, but for the last."""
    group, held = [], 0
    for batch in batches:
        group.append(batch)
        held += sum(len(t) for t in batch if t) if size else 0
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document occur in the benchmark, and from which items."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).drop("text")
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.item_ids", ","), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )
