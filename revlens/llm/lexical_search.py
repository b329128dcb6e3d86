"""Ranked search of whole texts by words, through K2-treaps over grids of terms and documents.

The first pass counts terms, stores each document's counts of the terms that some
query asks for, and finds how many documents hold each of them.  The second cuts the
documents into shards.  A shard's grid has a line per term and a column per document;
a filled cell holds what the term adds to the document's score.  The treap halves both
sides again and again: each quadrant that is not empty knows its largest cell.

A query follows the paths of its terms down the treap together.  The sum of their
largest cells bounds the score of every document of a range, so the most promising
ranges are opened first, and those that cannot reach the best found so far never.
The result is exact.

A term is a run of letters, digits or characters beyond ASCII, with A-Z lower-cased.
Null texts have none.  Rows that share a query_id are one query with the terms of all.
Rows without a doc_id take no part.  Equal scores go to the smaller doc_id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import fresh_dir

#: Filled cells of one shard's grid.
SHARD_CELLS = 1 << 20
#: Ranges of documents that a query opens together.
OPENED_RANGES = 512
#: Queries that are answered together, and the code points of their texts.
BLOCK_QUERIES = 1024
BLOCK_CHARS = 1 << 22

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_LOWER = bytes(b if b > 127 or b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Filled quadrants before each of the four, for every pattern of filled ones.
_BEFORE = np.array([[(filled & (1 << q) - 1).bit_count() for q in range(4)] for filled in range(16)], np.int32)


def terms(text: bytes) -> list[bytes]:
    """All terms of a text in UTF-8, in order."""
    return text.translate(_LOWER).split()


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What a term adds to a document's score, in whole numbers."""
    measure = 75 + 25 * lengths * documents // words
    return weights * (1_000_000_000 * counts // (1000 * counts + 12 * measure))


def _spread_bits(numbers: np.ndarray) -> np.ndarray:
    """Every bit moved to twice its place."""
    numbers = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        numbers = (numbers | numbers << np.uint64(shift)) & np.uint64(mask)
    return numbers


class ImpactTreap:
    """A K2-treap of (line, column, value); each level keeps its filled quadrants only."""

    def __init__(self, lines: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.depth = int(max(lines.max(), columns.max(), 1)).bit_length()
        codes = _spread_bits(lines) << np.uint64(1) | _spread_bits(columns)
        order = np.argsort(codes)
        codes, values = codes[order], values[order]
        #: From the root down: largest value of every node; its filled quadrants; its first child.
        self.largest, self.filled, self.first = [values], [], []
        for _ in range(self.depth):
            parents = codes >> np.uint64(2)
            start = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
            quadrants = np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8)
            values = np.maximum.reduceat(values, start)
            self.largest.insert(0, values)
            self.filled.insert(0, np.bitwise_or.reduceat(quadrants, start))
            self.first.insert(0, start.astype(np.int32))
            codes = parents[start]

    def best(self, lines: np.ndarray, times: np.ndarray, most: int, floor: int, names: np.ndarray):
        """(scores, names): the best columns that score at least ``floor``, best first, then by name."""
        scores, found = np.empty(0, np.int64), np.empty(0, np.int64)
        root = np.zeros((1, len(lines)), np.int32)
        waiting = [(0, np.zeros(1, np.int64), root, np.array([np.iinfo(np.int64).max]))]
        while waiting:
            level, ranges, cells, bounds = waiting.pop()
            promising = bounds >= floor
            if not promising.any():
                continue
            ranges, cells = ranges[promising], cells[promising]
            if level == self.depth:
                scores, found = top(np.append(scores, bounds[promising]), np.append(found, names[ranges]), most)
                floor = max(floor, int(scores[-1]) if len(scores) == most else 1)
                continue
            filled = np.where(cells >= 0, self.filled[level][cells], 0)
            first = self.first[level][cells]
            half = (lines >> (self.depth - level - 1) & 1) * 2
            children = []
            for side in (0, 1):
                inside = (filled >> (half + side) & 1).astype(bool)
                below = np.where(inside, first + _BEFORE[filled, half + side], -1)
                bound = np.where(inside, self.largest[level + 1][below], 0) @ times
                children.append((2 * ranges + side, below, bound))
            ranges, cells, bounds = (np.concatenate(parts) for parts in zip(*children))
            order = np.argsort(bounds)
            order = order[bounds[order] >= floor]
            # The best ranges go last, so that they are opened next.
            for stop in range(len(order) % OPENED_RANGES or OPENED_RANGES, len(order) + 1, OPENED_RANGES):
                some = order[max(0, stop - OPENED_RANGES) : stop]
                waiting.append((level + 1, ranges[some], cells[some], bounds[some]))
        return scores, found


def top(scores: np.ndarray, names: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores, equal ones by the smaller name."""
    if len(scores) > most:
        close = scores >= np.partition(scores, -most)[-most]
        scores, names = scores[close], names[close]
    order = np.lexsort((names, -scores))[:most]
    return scores[order], names[order]


def asked_counts(docs: DataFrame, asked: dict[bytes, int]) -> DataFrame:
    """(doc_id, words, terms, counts): each document's length and its counts of the asked terms, as packed numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(asked)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            lengths, lines, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms(text.as_py() or b"")
                held = Counter(map(numbers.get, words))
                held.pop(None, None)
                lengths.append(len(words))
                lines.append(np.fromiter(held, np.int32, len(held)).tobytes())
                counts.append(np.fromiter(held.values(), np.int32, len(held)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(lines, pa.binary()), pa.array(counts, pa.binary())],
                ["doc_id", "words", "terms", "counts"],
            )

    rows = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id bigint, words bigint, terms binary, counts binary").filter("words > 0")


def documents_holding(counts: DataFrame, terms: int) -> np.ndarray:
    """For each asked term, how many documents hold it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    rows = counts.select("terms").mapInArrow(add, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holding = np.zeros(terms, np.int64)
    holding[rows.column("term").to_numpy()] = rows.column("n").to_numpy()
    return holding


def search_block(docs: DataFrame, queries: list[tuple[int | None, Counter]], most: int) -> DataFrame:
    """(query_id, doc_id, score): at least the best documents of each of some queries."""
    spark = docs.sparkSession
    asked = {term: number for number, term in enumerate(sorted({t for _, wanted in queries for t in wanted}))}
    store = fresh_dir(spark, "asked-terms")
    asked_counts(docs, asked).write.parquet(store)
    counts = spark.read.parquet(store)
    documents, words = counts.agg(F.count(F.lit(1)), F.sum("words")).first()
    holding = documents_holding(counts, len(asked))
    weights = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
    paths = [
        (np.array([asked[t] for t in wanted], np.int64), np.array(list(wanted.values()), np.int64)) for _, wanted in queries
    ]
    shared = spark.sparkContext.broadcast((weights, paths, [query for query, _ in queries]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, paths, names = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in paths]
        held, size = [], 0

        def open_shard(held: list[tuple]) -> None:
            ids, lengths, cells, lines, times = (np.concatenate(parts).astype(np.int64) for parts in zip(*held))
            columns = np.repeat(np.arange(len(ids)), cells)
            values = impacts(weights[lines], times, lengths[columns], documents, words)
            filled = values > 0
            if not filled.any():
                return
            treap = ImpactTreap(lines[filled], columns[filled], values[filled])
            names_of = np.append(ids, np.zeros((1 << treap.depth) - len(ids), np.int64))
            for place, (wanted, repeats) in enumerate(paths):
                scores, found = best[place]
                floor = int(scores[-1]) if len(scores) == most else 1
                more, others = treap.best(wanted, repeats, most, floor, names_of)
                best[place] = top(np.append(scores, more), np.append(found, others), most)

        for batch in batches:
            lines, counts = (batch.column(name).to_pylist() for name in ("terms", "counts"))
            cells = np.array([len(line) // 4 for line in lines], np.int64)
            held.append(
                (
                    batch.column("doc_id").to_numpy(), batch.column("words").to_numpy(), cells,
                    np.frombuffer(b"".join(lines), np.int32), np.frombuffer(b"".join(counts), np.int32),
                )
            )
            size += int(cells.sum())
            if size >= SHARD_CELLS:
                open_shard(held)
                held, size = [], 0
        if held:
            open_shard(held)
        for name, (scores, found) in zip(names, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), pa.int64()), pa.array(found), pa.array(scores)], ["query_id", "doc_id", "score"]
            )

    return counts.filter("octet_length(terms) > 0").mapInArrow(search, "query_id bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``most`` best documents of every query, scores above 0 only.

    ``docs`` has doc_id and text, ``queries`` query_id and text.  Queries are answered
    in blocks of bounded size, each of which reads the documents once.
    """
    asked = queries.select(F.col("query_id").cast("bigint").alias("query_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = asked.agg(F.count_distinct("query_id") + 1, F.sum(F.char_length("text"))).first()
    blocks = max(1, math.ceil(size[0] / BLOCK_QUERIES), math.ceil((size[1] or 0) / BLOCK_CHARS))
    found = docs.sparkSession.createDataFrame([], "query_id bigint, doc_id bigint, score bigint")
    for block in range(blocks):
        wanted: dict[int | None, Counter] = {}
        for query, text in asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect():
            wanted.setdefault(query, Counter()).update(terms(text.encode()))
        if any(wanted.values()):
            found = found.unionByName(search_block(docs, [(q, t) for q, t in wanted.items() if t], most))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "doc_id", "score")
