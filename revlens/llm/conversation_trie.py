"""Prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

A node is a distinct sequence of first turns; the root is the empty one.
Conversations are cut into shards, each a range of conv_id of bounded size.

1. In a shard, every (position, turn) has a bitmap of the conversations that hold
   that turn there.  A depth-first walk intersects a node's bitmap with these and
   so finds its children, their members and the conversations that end there.
2. A node that several shards found is counted as new in the first of them only.
   Sums over its subtree are then made inside every shard, and added up: no step
   is taken per level, however long the conversations are.

Only checksums and lengths of turns are shuffled, never texts.  Two turns are equal
when role and text are; null role or text count as empty.  Conversations without
turns end at the root.  Rows that share a conv_id are conversations of their own, and
rows without one are left out.  The turns of one conversation are held by one task
as checksums, 24 bytes each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Turns of the conversations that share a shard; a longer conversation has its own.
SHARD_TURNS = 1 << 15

LOCAL_NODES = (
    "shard bigint, place int, stop int, above int, depth int, key binary, length bigint,"
    " conv_id bigint, members bigint, inner boolean, ends binary"
)
SHARD_SUMS = (
    "shard bigint, key binary, shared boolean, conv_id bigint, depth bigint, parent_conv_id bigint,"
    " n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends binary"
)
NODE_COLUMNS = (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
)


def turn_marks(conversations: DataFrame) -> DataFrame:
    """(conv_id, keys, lengths): each conversation's turns as checksums and code points."""
    text = lambda t: F.coalesce(t["text"], F.lit(""))
    role = lambda t: F.coalesce(t["role"], F.lit(""))
    key = lambda t: F.unhex(F.md5(F.concat(F.char_length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    rows = conversations.filter(F.col("conv_id").isNotNull()).select("conv_id", turns.alias("turns"))
    return rows.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.transform("turns", key).alias("keys"),
        F.transform("turns", lambda t: F.char_length(text(t)).cast("bigint")).alias("lengths"),
    )


def bits_of(bitmap: int) -> np.ndarray:
    """The places of the set bits."""
    raw = np.frombuffer(bitmap.to_bytes(bitmap.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little"))


def walk_shard(ids: list[int], turns: list[list[bytes]], lengths: list[list[int]]) -> list[tuple]:
    """The nodes of one shard in depth-first order, as rows of ``LOCAL_NODES`` without the shard.

    ``ids`` ascend, so the lowest bit of a bitmap is its smallest member.
    """
    postings: dict[tuple[int, bytes | None], int] = {}
    for bit, keys in enumerate(turns):
        mark = 1 << bit
        for at in enumerate(keys):
            postings[at] = postings.get(at, 0) | mark
        end = len(keys), None
        postings[end] = postings.get(end, 0) | mark

    numbers = np.array(ids, np.int64)
    nodes: list[list] = []
    waiting = [((1 << len(ids)) - 1, 0, -1, b"", 0)]
    while waiting:
        members, depth, above, key, length = waiting.pop()
        place = len(nodes)
        ended = members & postings.get((depth, None), 0)
        first = (members & -members).bit_length() - 1
        ends = numbers[bits_of(ended)].tobytes() if ended else b""
        open_members = members & ~ended
        nodes.append([place, 0, above, depth, key, length, ids[first], members.bit_count(), open_members != 0, ends])
        while open_members:
            one = (open_members & -open_members).bit_length() - 1
            turn = turns[one][depth]
            child = open_members & postings[depth, turn]
            open_members &= ~child
            waiting.append((child, depth + 1, place, xxhash.xxh3_128_digest(key + turn), lengths[one][depth]))
    for node in reversed(nodes):
        node[1] = max(node[1], node[0] + 1)
        if node[2] >= 0:
            nodes[node[2]][1] = max(nodes[node[2]][1], node[1])
    return nodes


def local_nodes(marks: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes that each shard holds; ``place`` to ``stop`` is a node's subtree in its shard."""
    names = [field.split()[0] for field in LOCAL_NODES.split(", ")]
    types = [pa.int64(), *[pa.int32()] * 4, pa.binary(), *[pa.int64()] * 3, pa.bool_(), pa.binary()]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, turns, lengths, held = [], [], [], 0

        def found() -> Iterator[pa.RecordBatch]:
            nodes = walk_shard(ids, turns, lengths)
            for start in range(0, len(nodes), 1 << 14):
                columns = [[ids[0]] * len(nodes[start : start + (1 << 14)]), *zip(*nodes[start : start + (1 << 14)])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for conv_id, keys, sizes in zip(*(column.to_pylist() for column in batch.columns)):
                # Equal ids stay together, so that shards are told apart by their first id.
                if held >= shard_turns and conv_id != ids[-1]:
                    yield from found()
                    ids, turns, lengths, held = [], [], [], 0
                ids.append(conv_id)
                turns.append(keys)
                lengths.append(sizes)
                held += len(keys) + 1
        if ids:
            yield from found()

    in_ranges = marks.repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    return in_ranges.mapInArrow(walk, LOCAL_NODES)


def sum_shard(table: pa.Table) -> pa.Table:
    """What one shard adds to each of its nodes; ``owner`` and the columns after it are null for its own nodes."""
    table = table.sort_by("place")
    column = lambda name: table.column(name).to_numpy()
    shared = table.column("owner").is_valid().to_numpy()
    new = ~shared | (table.column("owner").fill_null(0).to_numpy() == column("shard"))
    conv_id = np.where(shared, table.column("first").fill_null(0).to_numpy(), column("conv_id"))
    inner = np.where(shared, table.column("parts").fill_null(False).to_numpy(zero_copy_only=False), column("inner"))
    members, length, above, place, stop = (column(c) for c in ("members", "length", "above", "place", "stop"))

    def below(values: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return running[stop] - running[place]

    has_parent = above >= 0
    return pa.table(
        {
            "shard": table.column("shard"),
            "key": table.column("key"),
            "shared": shared,
            "conv_id": conv_id,
            "depth": column("depth").astype(np.int64),
            "parent_conv_id": pa.array(conv_id[above], mask=~has_parent),
            "n_convs": members,
            "n_children": np.bincount(above[has_parent & new], minlength=len(above)),
            "n_leaves": below(new & ~inner),
            "saved_tokens": below((members - new) * length),
            "ends": table.column("ends"),
        }
    )


def list_digests(chunks: DataFrame) -> DataFrame:
    """(key, ends_sha256): the digest of each key's ids, whose chunks are read one after the other."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, joint = None, None, b""
        for batch in batches:
            keys, digests = [], []
            for at, ids in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
                if at != key:
                    if key is not None:
                        keys.append(key)
                        digests.append(state.hexdigest())
                    key, state, joint = at, hashlib.sha256(), b""
                state.update(joint + id_list(ids))
                joint = b","
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    rows = chunks.select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    return rows.select("key", "ends").mapInArrow(digest, "key binary, ends_sha256 string")


def id_list(ids: bytes) -> bytes:
    return ",".join(map(str, np.frombuffer(ids, np.int64).tolist())).encode()


@F.arrow_udf(T.StringType())
def ends_digest(ends: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for chunk in ends:
        yield pa.array([hashlib.sha256(id_list(ids)).hexdigest() for ids in chunk.to_pylist()], pa.string())


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening of (conv_id, turns: array of (role, text)).

    ``conv_id`` is a node's smallest member and ``depth`` its number of turns;
    ``n_leaves`` and ``saved_tokens`` count its whole subtree, itself included: the
    nodes without children, and the code points of last turns that members after the
    first repeat.  ``ends_sha256`` digests the ids of the conversations that end there.
    """
    nodes = local_nodes(turn_marks(conversations), shard_turns).checkpoint()
    shared = (
        nodes.groupBy("key")
        .agg(F.min("shard").alias("owner"), F.max("shard").alias("last"), F.min("conv_id").alias("first"), F.max("inner").alias("parts"))
        .filter("owner < last")
        .drop("last")
    )
    sums = nodes.join(shared, "key", "left").groupBy("shard").applyInArrow(sum_shard, SHARD_SUMS).checkpoint()
    own = sums.filter("not shared").withColumn("ends_sha256", ends_digest("ends"))
    joint = sums.filter("shared")
    total = joint.groupBy("key").agg(
        *[F.min(name).alias(name) for name in NODE_COLUMNS[:3]], *[F.sum(name).alias(name) for name in NODE_COLUMNS[3:7]]
    )
    digests = list_digests(joint.filter(F.octet_length("ends") > 0))
    nothing = F.lit(hashlib.sha256().hexdigest())
    merged = total.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    return own.select(*NODE_COLUMNS).unionByName(merged.select(*NODE_COLUMNS))
