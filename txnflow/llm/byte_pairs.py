"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary file.

A text is cut into pieces by the vocabulary's split pattern, and each piece
is merged on its own: the adjacent pair whose joined bytes have the lowest
rank merges first, the leftmost one on ties. The lowest pair is found with a
segment tree over the piece's byte positions, so a merge costs a logarithmic
number of updates at the two live neighbours, also for a piece of a million
letters. The trees of many pieces are rows of one array and advance together.

Words repeat, so a worker remembers the ids of the words it has met, up to
``CACHED_WORDS`` of them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CACHED_WORDS = 200_000
LONGEST_CACHED = 64
# Tree cells handled at once: few enough to stay in a processor's cache.
CELLS = 1 << 17
NONE = np.int64(1) << 62


def token_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Rank, which is also the id, of every token in a rank file."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}


class Decoder:
    """Turns ids back into bytes for one vocabulary, given as the bytes of its rank file."""

    def __init__(self, rank_file: bytes):
        ranks = token_ranks(rank_file)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.all_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        ids = np.frombuffer(packed, dtype="<u4").astype(np.int64)
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.all_bytes[np.arange(total) + np.repeat(self.starts[ids] - ends + lengths, lengths)].tobytes()


class Encoder:
    """Encodes texts with one vocabulary, given as the bytes of its rank file."""

    def __init__(self, rank_file: bytes):
        self.ranks = token_ranks(rank_file)
        self.size = max(self.ranks.values()) + 1
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        self.split = regex.compile(PATTERN).findall
        # A space between two other whitespace characters belongs to a longer run.
        self.inner_space = re.compile(r"\s (?:\s|\Z)").search
        # So does a line feed beside whitespace, and a stop or comma that follows anything but a letter or digit.
        self.inner_mark = re.compile(r"[.,](?<=[\W_][.,])|\n(?:(?<=\s\n)|\s|\Z)").search
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, packed as little-endian 32-bit integers."""
        packed: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                packed[i] = rank.to_bytes(4, "little")
            elif piece:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            rows = max(1, CELLS // width)
            for k in range(0, len(members), rows):
                some = members[k : k + rows]
                for i, ids in zip(some, self._merge_trees([pieces[i] for i in some], width), strict=True):
                    packed[i] = ids
        return packed

    def _merge_trees(self, pieces: list[bytes], width: int) -> Iterator[bytes]:
        n = len(pieces)
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(n, width)
        # One spare column at each end stands for "no neighbour".
        position = np.arange(width, dtype=np.int64)
        ids = np.full((n, width + 2), -1, dtype=np.int64)
        ids[:, 1:-1] = np.where(position < lengths[:, None], self.byte_ids[padded], -1)
        after = np.tile(np.minimum(np.arange(width + 2) + 1, width + 1), (n, 1))
        before = np.tile(np.maximum(np.arange(width + 2) - 1, 0), (n, 1))
        tree = np.full((n, 2 * width), NONE, dtype=np.int64)
        tree[:, width:] = self._leaf(ids[:, 1:-1], ids[:, 2:], position, width)
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half
        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            lowest = tree[rows, 1]
            left = lowest % width + 1
            right = after[rows, left]
            beyond, previous = after[rows, right], before[rows, left]
            merged = lowest // width
            ids[rows, left], ids[rows, right] = merged, -1
            after[rows, left], before[rows, beyond] = beyond, left
            # The merged token has new pairs with both neighbours, and its right half has none any more.
            pair_left = np.concatenate((merged, ids[rows, previous]))
            pair_right = np.concatenate((ids[rows, beyond], merged))
            leaves = np.concatenate((left, previous)) - 1
            values = np.concatenate((self._leaf(pair_left, pair_right, leaves, width), np.full(len(rows), NONE)))
            self._update(tree, np.tile(rows, 3), np.concatenate((leaves, right - 1)), values, width)
            rows = rows[tree[rows, 1] < NONE]
        alive = ids >= 0
        flat = ids[alive].astype("<u4").tobytes()
        ends = np.cumsum(alive.sum(axis=1)) * 4
        start = 0
        for end in ends.tolist():
            yield flat[start:end]
            start = end

    def _leaf(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """Tree value of a pair: its rank, then its position, so that the minimum is the leftmost of the lowest."""
        rank = np.where((left >= 0) & (right >= 0), self._pair_rank(left, right), NONE)
        return np.where(rank < NONE, rank * width + position, NONE)

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, leaves: np.ndarray, values: np.ndarray, width: int) -> None:
        """Set leaves and the minima above them; leaf -1, left of the first byte, is skipped."""
        inside = leaves >= 0
        rows, node = rows[inside], leaves[inside] + width
        flat, offset = tree.reshape(-1), rows * (2 * width)
        flat[offset + node] = values[inside]
        while width > 1:
            node, width = node >> 1, width >> 1
            below = offset + 2 * node
            flat[offset + node] = np.minimum(flat[below], flat[below + 1])

    def _learn(self, words: set[str]) -> None:
        """Add words (their leading space included) to the cache."""
        # Letters after at most one space are a single piece; only other words need the pattern.
        whole = [w for w in words if w[1:].isalpha() and (w[0] == " " or w[0].isalpha())]
        self.words.update(zip(whole, self.merge([w.encode() for w in whole]), strict=True))
        cut = {w: self.split(w) for w in words.difference(whole)}
        pieces = [p for p in set().union(*cut.values()) if p not in self.words]
        ids = dict(zip(pieces, self.merge([p.encode() for p in pieces]), strict=True))
        for word, found in cut.items():
            self.words[word] = b"".join([ids[p] if p in ids else self.words[p] for p in found])

    def _cut(self, text: str) -> list[str]:
        """Parts of a text that end where pieces end: mostly words, to be found in the cache.

        Every lone space starts a piece, and so do stops, commas and line
        feeds after a word. Where they stand in longer runs of their kind,
        the pattern has to decide.
        """
        if "\0" in text or self.inner_space(text):
            return self.split(text)
        parts = text.replace(" ", "\0 ")
        if not self.inner_mark(text):
            parts = parts.replace(",", "\0,").replace(".", "\0.").replace("\n", "\0\n\0")
        return parts.split("\0")

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        parts = [self._cut(text) for text in texts]
        new = set()
        for words in parts:
            new.update(filterfalse(self.words.__contains__, words))
        if len(self.words) + len(new) > CACHED_WORDS // 2:
            # The words in use move on from the older half of the cache; the others go with it.
            self.older, self.words = self.words, {}
            new = set().union(*parts)
        for word in [w for w in new if w in self.older]:
            self.words[word] = self.older[word]
            new.discard(word)
        self._learn(new)
        known = self.words.__getitem__
        packed = [b"".join(map(known, words)) for words in parts]
        for word in [w for w in new if len(w) > LONGEST_CACHED]:
            del self.words[word]
        return packed


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> Encoder:
    """The worker's encoder for this vocabulary, built on first use."""
    return Encoder(rank_file)


@lru_cache(maxsize=1)
def _decoder(rank_file: bytes) -> Decoder:
    return Decoder(rank_file)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """Bytes of a rank file, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _blocks(texts: pd.Series, most: int = 1_000_000) -> Iterator[list[str]]:
    """Runs of texts of about ``most`` characters, nulls as empty texts."""
    block, held = [], 0
    for text in texts:
        block.append(text or "")
        held += len(block[-1])
        if held >= most:
            yield block
            block, held = [], 0
    if block:
        yield block


def encode(df: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add column ``ids``: the token ids of ``text`` as packed little-endian 32-bit integers (binary).

    A null text counts as empty and has no ids. All other columns stay; one
    already named ``ids`` is replaced. The vocabulary (under a megabyte) is
    shipped to the workers, which need not see its folder.
    """
    shared = df.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        coder = _encoder(shared.value)
        return pd.Series([ids for block in _blocks(texts) for ids in coder.encode_batch(block)], dtype=object)

    # Marked so that Spark stores the ids instead of encoding again for each expression that uses them.
    return df.withColumn(ids, packed.asNondeterministic()(F.col(text)))


def decode(df: DataFrame, rank_file: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add column ``decoded``: the bytes that the packed ``ids`` stand for; null ids give null."""
    shared = df.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def unpacked(packed: pd.Series) -> pd.Series:
        coder = _decoder(shared.value)
        return pd.Series([None if p is None else coder.decode(p) for p in packed], dtype=object)

    return df.withColumn(decoded, unpacked(F.col(ids)))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    rank_file = read_vocabulary()
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(documents, rank_file).select("doc_id", "token_ids"), rank_file)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
