"""Byte-level BPE: encode a text column to token ids and decode ids back to bytes.

A text is cut by the vocabulary's split pattern.  Each piece is resolved in
two tiers: a minimal perfect hash finds pieces that are themselves tokens; the
others are merged, lowest rank first, with a heap over linked bytes, which
takes n log n steps for a piece of n bytes.

Null texts encode to no ids, and null id lists decode to no bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pieces a worker remembers, and again as many from before; bounds its memory.
REMEMBERED_PIECES = 150_000
PACKED = struct.Struct("=i").pack


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in rank order (ranks are 0, 1, 2, ...)."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _slots(hashes: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    x = hashes ^ (shift.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class WholeTokens:
    """A minimal perfect hash from every token to its rank.

    Keys are dealt into small buckets; each bucket stores the one shift that
    sends its keys to free slots.  A bucket of one key stores its slot itself,
    as a negative number, so all slots are filled.
    """

    def __init__(self, tokens: list[bytes]):
        size = len(tokens)
        self.tokens = tokens
        hashes = _hashes(tokens)
        self.buckets = size // 4 + 1
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        starts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        self.shift = np.zeros(self.buckets, np.int64)
        self.rank_at = np.zeros(size, np.int64)
        free = np.ones(size, bool)
        filled = np.diff(starts)
        for b in np.argsort(-filled, kind="stable"):
            keys = order[starts[b] : starts[b + 1]]
            if len(keys) < 2:
                break
            first, tries = 0, 32
            while True:
                shifts = np.arange(first, first + tries)
                slots = _slots(hashes[keys][None, :], shifts[:, None], size)
                ordered = np.sort(slots, axis=1)
                good = free[slots].all(axis=1) & (np.diff(ordered, axis=1) > 0).all(axis=1)
                if good.any():
                    row = int(np.argmax(good))
                    self.shift[b] = first + row
                    self.rank_at[slots[row]] = keys
                    free[slots[row]] = False
                    break
                first, tries = first + tries, 2048
        alone = np.flatnonzero(filled == 1)
        left = np.flatnonzero(free)
        self.shift[alone] = -1 - left
        self.rank_at[left] = order[starts[alone]]

    def ranks(self, pieces: list[bytes]) -> np.ndarray:
        """The rank of each piece that is a token, -1 for the others."""
        if not pieces:
            return np.empty(0, np.int64)
        hashes = _hashes(pieces)
        shift = self.shift[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        slot = np.where(shift < 0, -1 - shift, _slots(hashes, np.abs(shift), len(self.tokens)))
        rank = self.rank_at[slot]
        same = [self.tokens[r] == piece for r, piece in zip(rank.tolist(), pieces)]
        return np.where(same, rank, -1)


def merge_bytes(piece: bytes, rank_of: dict[bytes, int]) -> list[int]:
    """The ids of a piece: join the neighbours of lowest rank, leftmost first, until none join."""
    size = len(piece)
    # Parts are linked by where each ends and by where the one before it starts.
    end, before = list(range(1, size + 1)), list(range(-1, size))
    heap = []
    for start in range(size - 1):
        pair = piece[start : start + 2]
        if pair in rank_of:
            heap.append((rank_of[pair], start, start + 2))
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = end[start]
        # A part that was joined to its left ends at 0; its candidates are stale.
        if not middle or middle >= stop or end[middle] != stop:
            continue
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
            joined = piece[start : end[stop]]
            if joined in rank_of:
                heappush(heap, (rank_of[joined], start, end[stop]))
        if start:
            first = before[start]
            joined = piece[first:stop]
            if joined in rank_of:
                heappush(heap, (rank_of[joined], first, stop))
    ids, start = [], 0
    while start < size:
        stop = end[start]
        ids.append(rank_of[piece[start:stop]])
        start = stop
    return ids


class Encoder:
    """Encodes texts, remembering the ids of recent pieces."""

    def __init__(self, whole: WholeTokens, pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED_PIECES):
        self.whole = whole
        self.remembered = remembered
        self.rank_of = {token: rank for rank, token in enumerate(whole.tokens)}
        self.pattern = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of one text, as packed 32-bit integers."""
        if len(self.known) > self.remembered:
            self.older, self.known = self.known, {}
        pieces = self.pattern.findall(text)
        new = set(pieces).difference(self.known)
        if new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, pieces))

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of pieces: whole tokens by the perfect hash, the rest by merging."""
        known, older = self.known, self.older
        unseen = list(pieces.difference(older))
        known.update((piece, older[piece]) for piece in pieces.difference(unseen))
        raw = [piece.encode() for piece in unseen]
        for piece, data, rank in zip(unseen, raw, self.whole.ranks(raw).tolist()):
            ids = (rank,) if rank >= 0 else merge_bytes(data, self.rank_of)
            known[piece] = b"".join(map(PACKED, ids))


def encoder(
    spark: SparkSession, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED_PIECES
):
    """A function from a text column to a column of token ids (array<int>).

    A worker remembers up to twice ``remembered`` pieces: fewer save memory and cost time.
    The rank file is read here once and its tokens, a fixed vocabulary, are
    broadcast.
    """
    whole = WholeTokens(read_ranks(ranks_path or default_ranks_path()))
    # One encoder serves all tasks of a worker process, with what it remembers.
    shared = spark.sparkContext.broadcast(Encoder(whole, pattern, remembered))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            packed = [shared.value.encode(text.as_py() or "") for text in batch]
            ends = np.cumsum([0] + [len(ids) // 4 for ids in packed]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield pa.ListArray.from_arrays(pa.array(ends), ids)

    return encode


def decoder(spark: SparkSession, ranks_path: str | None = None):
    """A function from a column of token ids to the bytes they stand for."""
    shared = spark.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = shared.value.__getitem__
        for batch in batches:
            yield pa.array(
                [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch],
                pa.binary(),
            )

    return decode


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by single spaces, in lower-case hex."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " ").cast("binary"), 256)
