"""Mix sources to target weights by whole blocks of words.

Sainte-Laguë apportionment (highest quotients) turns the target weights into a
whole number of equal blocks per source, and each source's blocks into quotas
for its shards.  Inside a shard the documents stand in a seeded order, and the
quota selects blocks from a seeded start: whole passes first, then a run of
blocks.  Nearly all documents are therefore taken whole, once or several times.

Only one number per source and per shard reaches the driver; the shards of all
sources together are at most ``MOST_SHARDS`` plus one per source.

Blocks have ``BLOCK_WORDS`` words, or fewer where a source is so small that whole
blocks would miss its target.  Documents without words have size 0 and nothing is
taken from them.  Repeated rows, and rows without a doc_id, count each on their own.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order of their names, repeated.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source gives more than this many passes over its words.
MOST_PASSES = 3
BLOCK_WORDS = 64
#: The smallest target is at least so many blocks, unless a block has one word.
LEAST_BLOCKS = 16
SHARD_WORDS = 1_000_000
MOST_SHARDS = 4096
SEED = 17
#: A document's columns, as one, on their way through the mix.
ROW = "row"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def fill_targets(sizes: list[int], weights: list[float], most_passes: int = MOST_PASSES) -> list[float]:
    """Share the sum of all sizes by weight; no target passes its cap, what is cut is shared again."""
    targets = [0.0] * len(sizes)
    open_sources = [i for i, size in enumerate(sizes) if size]
    left = float(sum(sizes))
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if unit * weights[i] > most_passes * sizes[i]]
        for i in full or open_sources:
            targets[i] = float(most_passes * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        open_sources = [i for i in open_sources if i not in set(full)] if full else []
    return targets


def apportion(seats: int, weights: list[float], most: list[int]) -> list[int]:
    """Seats by the highest quotients weight / (2 * seats held + 1), none above its limit.

    Starts from the rounded shares and then gives or takes single seats in
    quotient order, which ends at the same quotas as dealing one by one.
    """
    seats = min(seats, sum(m for m, w in zip(most, weights) if w > 0))
    total = sum(weights)
    if seats <= 0 or total <= 0:
        return [0] * len(weights)
    held = [min(m, int(w * seats / total + 0.5)) for w, m in zip(weights, most)]
    missing = seats - sum(held)
    if missing > 0:
        gain = [(-w / (2 * h + 1), i) for i, (w, h, m) in enumerate(zip(weights, held, most)) if h < m and w > 0]
        heapq.heapify(gain)
        for _ in range(missing):
            _, i = heapq.heappop(gain)
            held[i] += 1
            if held[i] < most[i]:
                heapq.heappush(gain, (-weights[i] / (2 * held[i] + 1), i))
    elif missing < 0:
        loss = [(w / (2 * h - 1), -i) for i, (w, h) in enumerate(zip(weights, held)) if h]
        heapq.heapify(loss)
        for _ in range(-missing):
            _, i = heapq.heappop(loss)
            held[-i] -= 1
            if held[-i]:
                heapq.heappush(loss, (weights[-i] / (2 * held[-i] - 1), i))
    return held


def blocks_in(words: int, block: int) -> int:
    """A shard's words are cut into this many blocks, equal to within a word."""
    return max(1, round(words / block)) if words else 0


def plan_sources(sized: DataFrame) -> tuple[DataFrame, int]:
    """(source, shards, source_size, target, blocks), the quota of each source in blocks; and the words of a block."""
    spark = sized.sparkSession
    sums = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sums = sorted(((r["source"], r["size"]) for r in sums), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in sums]
    targets = fill_targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sums))])
    total = sum(sizes)
    block = max(1, min(BLOCK_WORDS, int(min((t for t in targets if t), default=0)) // LEAST_BLOCKS))
    per_shard = max(SHARD_WORDS, total / MOST_SHARDS)
    quotas = apportion(round(total / block), targets, [math.ceil(MOST_PASSES * s / block) for s in sizes])
    plan = spark.createDataFrame(
        [
            (source, max(1, math.ceil(size / per_shard)), size, target, quota)
            for (source, size), target, quota in zip(sums, targets, quotas)
        ],
        "source string, shards bigint, source_size bigint, target double, blocks bigint",
    )
    return plan, block


def plan_shards(placed: DataFrame, block: int) -> DataFrame:
    """(source, shard, words, cuts, quota): each source's blocks dealt to its shards."""
    rows = (
        placed.groupBy("source", "shard")
        .agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"))
        .collect()
    )
    by_source: dict = {}
    for row in sorted(rows, key=lambda r: r["shard"]):
        by_source.setdefault(row["source"], []).append(row)
    plan = []
    for source, shards in by_source.items():
        words = [row["words"] for row in shards]
        cuts = [blocks_in(w, block) for w in words]
        most = [math.ceil(MOST_PASSES * w / block) for w in words]
        quotas = apportion(shards[0]["blocks"], [float(w) for w in words], most)
        # A small shard's own blocks may be shorter or longer than others: as many of them as hold the same words.
        own = [min(MOST_PASSES * c, round(q * block * c / w)) if w else 0 for q, c, w in zip(quotas, cuts, words)]
        plan += [(source, row["shard"], w, c, q) for row, w, c, q in zip(shards, words, cuts, own)]
    return placed.sparkSession.createDataFrame(
        plan, "source string, shard bigint, words bigint, cuts bigint, quota bigint"
    )


def _sized(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select("doc_id", "source", F.xxhash64("text").alias("content"), word_count("text").alias("size"), *more)


def _mixed(docs: DataFrame, seed: int, *more: Column) -> DataFrame:
    """The columns of ``mix_sources``, and ``more`` of the same rows."""
    sized = _sized(docs).checkpoint()
    plan, block = plan_sources(sized)
    sources = F.broadcast(plan).alias("s")

    def place(rows: DataFrame) -> DataFrame:
        return rows.alias("d").join(sources, F.col("d.source").eqNullSafe(F.col("s.source"))).select(
            "d.*", "s.source_size", "s.target", "s.blocks", F.xxhash64(F.lit(seed), "d.doc_id", "d.content").alias("place"),
            F.pmod(F.xxhash64(F.lit(seed + 1), "d.doc_id"), F.col("s.shards")).alias("shard"),
        )

    shards = F.broadcast(plan_shards(place(sized), block)).alias("q")
    # Further columns are read again rather than stored.
    rows = place(_sized(docs, *more) if more else sized).alias("p").join(
        shards, F.col("p.source").eqNullSafe(F.col("q.source")) & (F.col("p.shard") == F.col("q.shard"))
    ).select("p.*", "q.words", "q.cuts", "q.quota")

    in_order = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "content").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn("stop", F.sum("size").over(in_order)).withColumn("start", F.col("stop") - F.col("size"))
    # A run of blocks from a seeded start, which may go over the shard's end to its beginning.
    rows = rows.withColumn("extra", F.expr("if(cuts = 0, 0, quota % cuts)"))
    first = F.expr(f"if(cuts = 0, 0, pmod(xxhash64({seed + 2}, source, shard), cuts))")
    rows = rows.withColumn("first", first).withColumn("last", F.col("first") + F.col("extra"))
    rows = rows.withColumn("run_start", F.expr("if(cuts = 0, 0, first * words div cuts)"))
    rows = rows.withColumn("run_stop", F.expr("if(cuts = 0, 0, least(last, cuts) * words div cuts)"))
    rows = rows.withColumn("wrap_stop", F.expr("if(cuts = 0, 0, greatest(last - cuts, 0) * words div cuts)"))
    in_run = F.expr("greatest(least(stop, run_stop) - greatest(start, run_start), 0)")
    in_wrap = F.expr("greatest(least(stop, wrap_stop) - start, 0)")
    passes = F.expr("if(cuts = 0, 0, quota div cuts)")
    return rows.select(
        "doc_id", "source", "content", "size", "source_size", "target",
        F.expr("if(stop > run_start and start < run_start, run_start - start, 0)").alias("taken_from"),
        (passes * F.col("size") + in_run + in_wrap).alias("taken"), *([ROW] if more else []),
    )


def mix_sources(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, source, content, size, source_size, target, taken_from, taken) for every row of (doc_id, source, text).

    ``taken`` counts the words that the mix takes from a document, repeats included; the
    part beyond whole passes is a run of words that begins after ``taken_from`` words.
    """
    return _mixed(docs, seed)


def take_mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that the mix is made of, with the same columns.

    A document taken n times appears n times.  The one or two documents per
    shard at which a run of blocks begins or ends also appear with just the
    words taken from them.
    """
    mixed = _mixed(docs, seed, F.struct("*").alias(ROW)).filter("taken > 0")
    rows = mixed.select("size", "taken_from", "taken", ROW, F.explode(F.expr("sequence(1L, cast(ceil(taken / size) as bigint))")).alias("pass"))
    text = F.col(ROW)["text"]
    words = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = F.array_join(F.slice(F.concat(words, words), (F.col("taken_from") + 1).cast("int"), (F.col("taken") % F.col("size")).cast("int")), "")
    taken = F.when(F.col("pass") * F.col("size") <= F.col("taken"), text).otherwise(part)
    return rows.select(*[(taken if c == "text" else F.col(ROW)[c]).alias(c) for c in docs.columns])
