"""Groups of near-duplicate texts by circulant MinHash, banding and exact Jaccard.

1. Signature: one permutation scatters a text's shingles over ``PLACES``; a second one,
   shifted circularly by k places, gives the k-th coordinate as its smallest value
   there.  Two permutations thus serve all coordinates.
2. Banding: texts that agree in all ``BAND_ROWS`` coordinates of one of ``BANDS`` bands
   share a bucket.  A pair at 80% similarity shares none with a chance of 5 in a million.
3. Verification: the pairs to compare are confirmed on their whole shingle sets.

Texts with equal sets are one text.  Buckets are sorted, not gathered: they are cut into
tiles of bounded size, and every text is first compared with the leader of its tile
only.  What these links join needs no further comparison, so a crowd of near copies
costs as many comparisons as it has members.  Only buckets that still hold several groups
are compared whole, tile by tile; what leaves that comparison are joining links, not pairs.

Texts without words are linked with nothing.  Rows that share a doc_id are one document,
which any of their texts links.  Rows without a doc_id are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.batches import TEXTS, rows_at_once
from revlens.llm.components import connected_components
from revlens.llm.membership import may_be_in
from revlens.llm.near_duplicates import GROUP_SHINGLES, group_members, open_groups, shingle_set
from revlens.session import fresh_dir

BANDS = 40
BAND_ROWS = 6
#: Places over which both permutations run.  Texts with more shingles than this fill them all,
#: so they are compared more often than their likeness asks for; no link depends on it.
PLACES = 1 << 18
#: Shingles whose coordinates are computed together.
BLOCK_SHINGLES = 1 << 16
#: Texts of one bucket that share a leader.
TILE_TEXTS = 256
#: Parts into which the copies of one text are dealt when they look up their group.
COPY_PARTS = 16

_FIRST = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def second_permutation() -> np.ndarray:
    """The shifted permutation, written twice so that every circular shift is a slice."""
    once = np.random.default_rng(20).permutation(PLACES).astype(np.uint32)
    return np.concatenate([once, once])


def places_of(shingles: np.ndarray) -> np.ndarray:
    """Where the first permutation puts shingle codes."""
    mixed = (shingles ^ shingles >> np.uint64(31)) * _FIRST
    return (mixed >> np.uint64(64 - PLACES.bit_length() + 1)).astype(np.int64)


def signatures(sets: list[np.ndarray], permutation: np.ndarray) -> np.ndarray:
    """One column of ``BANDS * BAND_ROWS`` coordinates per set; no set may be empty."""
    places = places_of(np.concatenate(sets))
    start = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    found = np.empty((BANDS * BAND_ROWS, len(sets)), np.uint32)
    for shift in range(len(found)):
        np.minimum.reduceat(permutation[shift : shift + PLACES].take(places, mode="clip"), start, out=found[shift])
    return found


def band_keys(signature: np.ndarray) -> np.ndarray:
    """(texts, BANDS): the bucket of every text in every band."""
    rows = signature.reshape(BANDS, BAND_ROWS, -1).astype(np.uint64)
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], rows.shape[2], axis=1) * _MIX
    for row in range(BAND_ROWS):
        keys = (keys ^ rows[:, row]) * _FIRST
        keys ^= keys >> np.uint64(29)
    return np.ascontiguousarray(keys.T).view(np.int64)


def _blocks(texts: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    """The shingle sets of the texts in order, about ``BLOCK_SHINGLES`` at once."""
    held, size = [], 0
    for text in texts:
        held.append(shingle_set(text.as_py() or "", width))
        size += len(held[-1])
        if size >= BLOCK_SHINGLES:
            yield held
            held, size = [], 0
    if held:
        yield held


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, content, bands): whole texts read once; no content or bands without words."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutation = second_permutation()
        for batch in batches:
            row = 0
            for sets in _blocks(batch.column("text"), width):
                worded = [s for s in sets if len(s)]
                keys = iter(band_keys(signatures(worded, permutation))) if worded else iter(())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "content", "bands"],
                )
                row += len(sets)

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>"
    )


def cut_buckets(texts: DataFrame) -> DataFrame:
    """(bucket, open, texts): each bucket of (doc, n, bands) in tiles; ``open`` if others of the bucket may exist.

    Rows are dealt by ranges of bucket and text, so a crowded bucket is spread over tasks.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        # The first and the last bucket of a task may go on in its neighbours.
        first = True

        def tiles(rows: np.ndarray, last: bool) -> pa.RecordBatch:
            buckets, docs, sizes = rows
            begin = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
            whole = np.diff(np.append(begin, len(buckets)))
            place = np.arange(len(buckets)) - np.repeat(begin, whole)
            # Tiles end after so many texts or shingles.
            amount = np.cumsum(sizes) // GROUP_SHINGLES
            start = np.flatnonzero((place % TILE_TEXTS == 0) | np.concatenate([[False], amount[1:] != amount[:-1]]))
            length = np.diff(np.append(start, len(buckets)))
            opened = length < np.repeat(whole, whole)[start]
            if first:
                opened |= buckets[start] == buckets[0]
            if last:
                opened |= buckets[start] == buckets[-1]
            kept = opened | (length > 1)
            inside = np.repeat(kept, length)
            offsets = pa.array(np.concatenate([[0], np.cumsum(length[kept])]), pa.int32())
            members = pa.StructArray.from_arrays([pa.array(docs[inside]), pa.array(sizes[inside])], ["doc", "n"])
            return pa.RecordBatch.from_arrays(
                [pa.array(buckets[start][kept]), pa.array(opened[kept]), pa.ListArray.from_arrays(offsets, members)],
                ["bucket", "open", "texts"],
            )

        for batch in batches:
            held = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(3)])], axis=1)
            start = int(np.searchsorted(held[0], held[0, -1])) if held.size else 0
            # A bucket is held until it ends or fills a tile.
            going_on = held.shape[1] - start >= TILE_TEXTS
            stop = held.shape[1] if going_on else start
            if stop:
                yield tiles(held[:, :stop], going_on)
                first, held = going_on, held[:, stop:]
        if held.size:
            yield tiles(held, True)

    rows = texts.select(F.explode("bands").alias("bucket"), "doc", "n").withColumn("place", F.xxhash64("doc"))
    return (
        rows.repartitionByRange("bucket", "place")
        .sortWithinPartitions("bucket", "place")
        .select("bucket", "doc", "n")
        .mapInArrow(cut, "bucket bigint, open boolean, texts array<struct<doc: bigint, n: bigint>>")
    )


def _near_sizes(percent: int) -> Column:
    one, two = F.col("one.n"), F.col("two.n")
    return 100 * F.least(one, two) >= percent * F.greatest(one, two)


def _ordered_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """(a, b), a < b, once each, of pairs (one, two) whose sizes allow a link."""
    a, b = F.col("one.doc"), F.col("two.doc")
    return pairs.filter((a != b) & _near_sizes(percent)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def leader_pairs(tiles: DataFrame, percent: int) -> DataFrame:
    """Every text with the leader of its tile, and the leaders of a bucket in a row."""
    lead = F.col("texts")[0]
    inside = tiles.filter(F.size("texts") > 1).select(lead.alias("one"), F.explode(F.expr("slice(texts, 2, size(texts) - 1)")).alias("two"))
    leaders = tiles.filter("open").select("bucket", lead.alias("one"))
    in_a_row = leaders.withColumn("two", F.lag("one").over(Window.partitionBy("bucket").orderBy("one")))
    return _ordered_pairs(inside.unionByName(in_a_row.drop("bucket").filter("two is not null")), percent)


def parted_links(tiles: DataFrame, components: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b): links within buckets that still hold several components; their tiles are compared whole.

    Tiles of equal texts, as near copies have them in many bands, are one.
    """
    tiles = tiles.filter("open or size(texts) > 2").withColumn("tile", F.xxhash64("texts")).select("bucket", "tile", "open", "texts.doc")
    members = tiles.select("tile", F.explode("doc").alias("doc_id")).distinct().join(components, F.col("doc_id") == F.col("node"), "left")
    members = members.select("tile", "doc_id", F.coalesce("component", "doc_id").alias("part")).checkpoint()
    held = members.groupBy("tile").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    tiles = tiles.drop("doc").join(held, "tile").checkpoint()
    alone = tiles.filter("not open and low < high").select(F.col("tile").alias("one"), F.col("tile").alias("two"))
    opened = tiles.filter("open")
    mixed = opened.groupBy("bucket").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high")
    opened = opened.join(mixed.select("bucket"), "bucket", "left_semi")
    one, two = opened.alias("one"), opened.alias("two")
    apart = F.least("one.low", "two.low") < F.greatest("one.high", "two.high")
    beside = one.join(two, (F.col("one.bucket") == F.col("two.bucket")) & (F.col("one.tile") <= F.col("two.tile")) & apart)
    pairs = alone.unionByName(beside.select(F.col("one.tile").alias("one"), F.col("two.tile").alias("two"))).distinct().checkpoint()
    wanted = pairs.select(F.explode(F.array("one", "two")).alias("tile")).distinct()
    chosen = members.join(wanted, "tile", "left_semi").select("doc_id", "part", F.col("tile").alias("group")).checkpoint()
    return open_groups(pairs, group_members(docs, chosen, width), percent)


def confirm(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sets in _blocks(batch.column("text"), width):
                ids = batch.column("doc_id").slice(row, len(sets))
                yield pa.RecordBatch.from_arrays([ids, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["doc", "shingles"])
                row += len(sets)

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    texts = docs.filter(may_be_in(wanted, "doc_id")).join(wanted, "doc_id", "left_semi")
    store = fresh_dir(docs.sparkSession, "compared-sets")
    texts.select("doc_id", "text").mapInArrow(read, "doc bigint, shingles array<bigint>").write.parquet(store)
    sets = docs.sparkSession.read.parquet(store)
    one, two = (sets.select(F.col("doc").alias(name), F.col("shingles").alias(f"set_{name}")) for name in ("a", "b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    rows = pairs.join(one, "a").join(two, "b")
    return rows.filter(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b").checkpoint()


def shared_ids(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b): links between the different texts of one doc_id."""
    several = rows.groupBy("doc_id").agg(F.min("content").alias("low"), F.max("content").alias("high")).filter("low < high")
    own = rows.join(several, "doc_id", "left_semi").select("doc_id", "content").distinct()
    return own.join(texts, "content").select(F.col("doc_id").alias("a"), F.col("doc").alias("b"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of (doc_id, text).

    Texts are linked when their intersection is at least ``percent`` of their union;
    ``component_id`` is the smallest doc_id that links reach, whose rows are ``kept``.
    Rows without a doc_id have no component and are kept.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    store = fresh_dir(spark, "sketches")
    with rows_at_once(spark, TEXTS):
        sketch(docs, width).write.parquet(store)
    rows = spark.read.parquet(store)

    worded = rows.filter("n_shingles > 0 and doc_id is not null")
    store = fresh_dir(spark, "distinct-texts")
    worded.groupBy("content").agg(
        F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.count(F.lit(1)).alias("copies")
    ).write.parquet(store)
    texts = spark.read.parquet(store)

    tiles = cut_buckets(texts).checkpoint()
    links = confirm(leader_pairs(tiles, percent).checkpoint(), docs, width, percent).unionByName(shared_ids(worded, texts)).checkpoint()
    rest = parted_links(tiles, connected_components(links), docs, width, percent)
    components = connected_components(links.unionByName(rest))

    # The copies of one text look up its component in several parts, so that no task gets them all.
    part = lambda doc: F.pmod(F.xxhash64(doc), F.lit(COPY_PARTS)).cast("int")
    parts = F.when(F.col("copies") > 1, F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))).otherwise(F.array(part("doc")))
    of_text = texts.join(components, F.col("doc") == F.col("node"), "left").select(
        "content", F.explode(parts).alias("part"), F.coalesce("component", "doc").alias("component")
    )
    found = rows.withColumn("part", part("doc_id")).join(of_text, ["content", "part"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
