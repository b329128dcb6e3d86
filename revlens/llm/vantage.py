"""Nearest neighbours by cosine with a vantage-point tree per shard of vectors.

Unit vectors are compared by straight distance, which orders pairs as the
cosine does.  A tree node keeps one vantage point and the median distance to it;
the triangle inequality tells which half cannot hold a nearer vector.  The
pruning factor relaxes that test: 1 gives exact search, larger factors skip
halves that are only unlikely to matter.

Queries and vectors meet in blocks: every shard of bounded size is searched
once for each block of queries, and the best of each shard are merged.

Vectors that are null, zero, or hold null or non-finite components take no
part, nor do vectors of another length than the query.  Ties go to the smaller
id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF_VECTORS = 256
SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096
PRUNING_FACTOR = 1.0
SEED = 5
#: Cosines that differ by less may be equal but for rounding.
TIE = 1e-12


class VantageTree:
    """A tree over unit vectors; ``order`` lists the rows so that every node is one stretch of it."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF_VECTORS, seed: int = SEED):
        self.vectors = vectors
        self.order = np.arange(len(vectors))
        self.leaf = leaf
        self.nodes: dict[tuple[int, int], tuple[int, float]] = {}
        random = np.random.default_rng(seed)
        waiting = [(0, len(vectors))]
        while waiting:
            start, stop = waiting.pop()
            if stop - start <= leaf:
                continue
            members = self.order[start:stop]
            point = members[random.integers(len(members))]
            away = _distances(vectors[point][None, :], vectors[members])[0]
            middle = len(members) // 2
            split = np.argpartition(away, middle)
            self.order[start:stop] = members[split]
            self.nodes[start, stop] = int(point), float(away[split[middle]])
            waiting += [(start, start + middle), (start + middle, stop)]

    def search(self, queries: np.ndarray, most: int, factor: float = 1.0) -> np.ndarray:
        """Rows of the ``most`` vectors nearest to each query, -1 where there are fewer.

        All queries go down the tree together, each into its nearer half first.
        """
        self.found = np.full((len(queries), most), -1)
        self.away = np.full((len(queries), most), np.inf)
        self._visit(0, len(self.order), queries, np.arange(len(queries)), factor)
        return self.found

    def _visit(self, start: int, stop: int, queries: np.ndarray, who: np.ndarray, factor: float) -> None:
        if not len(who) or start == stop:
            return
        if (start, stop) not in self.nodes:
            members = self.order[start:stop]
            away = np.hstack([self.away[who], _distances(queries[who], self.vectors[members])])
            rows = np.hstack([self.found[who], np.broadcast_to(members, (len(who), len(members)))])
            most = self.found.shape[1]
            best = np.argpartition(away, most - 1, axis=1)[:, :most]
            self.away[who] = np.take_along_axis(away, best, axis=1)
            self.found[who] = np.take_along_axis(rows, best, axis=1)
            return
        point, radius = self.nodes[start, stop]
        middle = start + (stop - start) // 2
        beyond = _distances(queries[who], self.vectors[point][None, :])[:, 0] - radius
        inside, outside = beyond <= 0, beyond > 0
        self._visit(start, middle, queries, who[inside], factor)
        self._visit(middle, stop, queries, who[outside], factor)
        reach = np.abs(beyond) * factor <= self.away[who].max(axis=1)
        self._visit(middle, stop, queries, who[inside & reach], factor)
        self._visit(start, middle, queries, who[outside & reach], factor)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (left @ right.T), 0))


def nearest_in_shard(queries: pd.DataFrame, vectors: pd.DataFrame, most: int, factor: float) -> pd.DataFrame:
    """(query_id, vec_id, score): the nearest of one shard for one block of queries."""
    asked, known = np.stack(queries["vector"]), np.stack(vectors["vector"])
    query_ids, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
    asked_norm, known_norm = np.linalg.norm(asked, axis=1), np.linalg.norm(known, axis=1)
    points, directions = asked / asked_norm[:, None], known / known_norm[:, None]
    tree = VantageTree(directions)
    # Room for the query itself and for all kept copies of the last vector.
    room, waiting, found = 2 * most + 2, np.arange(len(asked)), []
    while len(waiting):
        rows = tree.search(points[waiting], room, factor)
        place, column = np.nonzero((rows >= 0) & (ids[rows] != query_ids[waiting][:, None]))
        query, row = waiting[place], rows[place, column]
        score = np.einsum("ij,ij->i", asked[query], known[row]) / (asked_norm[query] * known_norm[row])
        scores = np.full(rows.shape, np.inf)
        scores[place, column] = score
        # Where the farthest found is as near as the last one wanted, more may be, with smaller ids.
        last = -np.sort(-np.where(np.isinf(scores), -np.inf, scores), axis=1)[:, most - 1]
        tied = (rows >= 0).all(axis=1) & (scores.min(axis=1) >= last - TIE)
        done = ~tied[place]
        found.append(pd.DataFrame({"query_id": query_ids[query[done]], "vec_id": ids[row[done]], "score": score[done]}))
        room, waiting = 4 * room, waiting[tied]
    found = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id", sort=False).head(most)


def usable_vectors(table: DataFrame) -> DataFrame:
    """(id, vector, size) of the rows of (id, vector) that have a direction."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = table.select("id", F.col("vector").cast("array<double>").alias("vector"))
    return rows.filter(
        F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    ).withColumn("size", F.size("vector"))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, most: int = 5, factor: float = PRUNING_FACTOR
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``most`` nearest vectors but itself.

    Of vectors that are equal, only the ``most`` + 1 smallest ids can appear, so
    the others are set aside before the search.
    """
    asked = usable_vectors(queries)
    copies = Window.partitionBy("vector").orderBy("id")
    known = usable_vectors(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= most + 1)
    shards = max(1, math.ceil(vectors.count() / SHARD_VECTORS))
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    each = lambda count: F.explode(F.expr(f"sequence(0L, {count - 1}L)"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("shard", each(shards))
    known = known.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).withColumn("block", each(blocks))
    keys = ["size", "shard", "block"]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_shard(left, right, most, factor)

    found = (
        asked.select(*keys, "id", "vector").groupBy(*keys)
        .cogroup(known.select(*keys, "id", "vector").groupBy(*keys))
        .applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")
