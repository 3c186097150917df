"""Periodic runs in texts: stretches of words that repeat themselves with a fixed period.

Words are appended to a growing sequence. Whenever a block of a power of two
words is complete, a catcher for it waits for the block to come again. Each
appended word completes a suffix of every block length, and the suffix is
compared with the catchers whose distance that length covers. A match means
that the words since then repeat earlier ones, so it is extended both ways to
the whole repetition; a repetition at least as long as its distance is a
square, and squares with one distance that overlap are one run.

Blocks are compared by 64-bit hashes, each made of the hashes of its halves.
All words given to one ``append`` are advanced together, length by length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12
# Words appended at once: texts are gathered until they hold that many.
WORDS_AT_ONCE = 200_000
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of blocks from those of their halves."""
    x = (left * _LEFT) ^ ((right + _RIGHT) * _RIGHT)
    x = (x ^ (x >> np.uint64(31))) * _LEFT
    return x ^ (x >> np.uint64(29))


class SquareCatcher:
    """Finds the runs of a growing sequence of at least ``shortest`` words (12 or more)."""

    def __init__(self, shortest: int = SHORTEST, longest_period: int | None = None):
        """With ``longest_period``, longer periods are not looked for."""
        if shortest < SHORTEST:
            raise ValueError(f"runs shorter than {SHORTEST} words cannot be found")
        self.shortest, self.longest_period = shortest, longest_period
        # hashes[k][i] stands for the words i to i + 2**k - 1.
        self.hashes = [np.empty(0, np.uint64)]
        # Repetitions, as first repeating word, end (exclusive) and distance; the open ones reach the last word.
        self.open = np.empty((0, 3), np.int64)
        self.closed: list[np.ndarray] = []

    def append(self, words: np.ndarray) -> None:
        """Append words, given as 64-bit hashes."""
        before, size = len(self.hashes[0]), len(self.hashes[0]) + len(words)
        self.hashes[0] = np.concatenate((self.hashes[0], words.astype(np.uint64)))
        # A repetition seen now may become a square only later, so distances over half the length count too.
        reach = size if self.longest_period is None else self.longest_period
        found = [self.open[:, [0, 2]]]
        level, nearest = 1, 1
        # Of any m successive words, 2 * block - 1 <= m, some aligned block lies inside. A run repeats at least
        # its period, and 12 words less its period, so blocks of 2 serve distances up to 6, of 4 up to 14, and so on.
        while nearest <= reach:
            block = 1 << level
            if level == len(self.hashes):
                self.hashes.append(np.empty(0, np.uint64))
            halves, known = self.hashes[level - 1], len(self.hashes[level])
            fresh = _joined(halves[known : max(known, size - block + 1)], halves[known + block // 2 : size - block // 2 + 1])
            own = self.hashes[level] = np.concatenate((self.hashes[level], fresh))
            furthest = min(6 if level == 1 else 4 * block - 2, reach)
            # Suffixes that the appended words complete, against the catchers from nearest to furthest.
            starts = np.arange(known, len(own))
            newest = (starts - nearest) // block * block
            for back in range(0, furthest - nearest + block, block):
                catcher = newest - back
                usable = np.flatnonzero((catcher >= 0) & (starts - catcher <= furthest))
                hit = usable[own[starts[usable]] == own[catcher[usable]]]
                found.append(np.stack((starts[hit], starts[hit] - catcher[hit]), axis=1))
            level, nearest = level + 1, furthest + 1
        self._extend(np.concatenate(found))

    def _extend(self, seeds: np.ndarray) -> None:
        """Extend repetitions, given as (word, distance), both ways as far as they hold."""
        size = len(self.hashes[0])
        at, distance = seeds[:, 0], seeds[:, 1]
        start, end = at.copy(), at.copy()
        for level in range(len(self.hashes) - 1, -1, -1):
            own, block = self.hashes[level], 1 << level
            for position, forward in ((start, False), (end, True)):
                going = np.arange(len(position))
                while len(going):
                    here = position[going] - (0 if forward else block)
                    there = here - distance[going]
                    fits = (there >= 0) & (here + block <= size)
                    going, here, there = going[fits], here[fits], there[fits]
                    going = going[own[here] == own[there]]
                    position[going] += block if forward else -block
                    if level < len(self.hashes) - 1:
                        break  # Twice a shorter block would have been a longer one.
        spans = np.unique(np.stack((start, end, distance), axis=1), axis=0)
        last = spans[:, 1] == size
        self.open = spans[last]
        self.closed.append(spans[~last])

    def runs(self) -> np.ndarray:
        """Rows of start, length and smallest period of all runs, by start, then period."""
        spans = np.concatenate([*self.closed, self.open])
        start, end, period = spans[:, 0] - spans[:, 2], spans[:, 1], spans[:, 2]
        long = end - start >= np.maximum(self.shortest, 2 * period)
        start, end, period = start[long], end[long], period[long]
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        # A stretch also repeats at multiples of its period.
        least = np.ones(len(start), bool)
        least[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
        rows = np.stack((start, end - start, period), axis=1)[least]
        return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _gathered(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for text in texts:
        words = (text or b"").split()
        group.append(words)
        size += len(words)
        if size >= WORDS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def _runs_of(group: list[list[bytes]], shortest: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs and collapsed text of each text of a group."""
    # Between texts stands a number of its own, so no repetition crosses from one to the next.
    marks = np.random.default_rng(len(group)).integers(0, 1 << 63, len(group), dtype=np.uint64)
    hashes = np.fromiter((h for words, mark in zip(group, marks.tolist(), strict=True) for h in (*map(hash, words), mark)), np.int64)
    catcher = SquareCatcher(shortest, max(map(len, group)) // 2)
    catcher.append(hashes.view(np.uint64))
    runs = catcher.runs()
    offsets = np.cumsum([0, *(len(words) + 1 for words in group)])
    cuts = np.searchsorted(runs[:, 0], offsets)
    for words, offset, a, b in zip(group, offsets[:-1], cuts[:-1], cuts[1:], strict=True):
        own = runs[a:b] - np.array([offset, 0, 0])
        if len(own):
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, own[:, 0] + own[:, 2], 1)
            np.add.at(steps, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
        yield own, b" ".join(words)


def find_runs(df: DataFrame, text: str = "text", out: str = "repetition", shortest: int = SHORTEST) -> DataFrame:
    """Add struct column ``out``: ``runs`` (start, length, period; counted in words from 0) and ``collapsed``.

    Words are parted by ASCII white space. A run is a stretch of ``shortest``
    words or more that holds its smallest period at least twice and cannot be
    extended. ``collapsed`` is the text with one period of each run left, its
    words parted by single spaces. Null, empty and blank texts have no runs
    and collapse to an empty text. All other columns stay; one already named
    ``out`` is replaced.
    """

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for group in _gathered(texts.cast(pa.binary()).to_pylist()):
            for own, kept in _runs_of(group, shortest):
                runs.append(own)
                collapsed.append(kept)
        offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        rows = np.concatenate([*runs, np.empty((0, 3), np.int64)])
        fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(rows[:, i])) for i in range(3)], ["start", "length", "period"])
        texts = pa.array(collapsed, pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), fields), texts], ["runs", "collapsed"])

    return df.withColumn(out, found(F.col(text)))


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, its longest one, and digests of all runs and of the collapsed text.

    Of several longest runs the one that starts first counts. ``exponent_milli``
    tells how often it holds its period, in thousandths. ``runs_sha256``
    stands for the lines ``start,length,period`` of all runs.
    """
    found = find_runs(documents.select("doc_id", "text"), out="repetition").select("doc_id", "repetition.*")
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]).cast("struct<length:long,start:long,period:long>"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", F.array_max(ranked))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
