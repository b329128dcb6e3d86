"""Reproducible train / holdout assignment.

Both splits hash a row key with a seed, so a row's part depends only on the
seed and its key: reruns, repartitioning and other row orders give the same
parts, and adding rows never moves another row.

``seeded_split`` cuts the hash range by weight (about-weight part sizes, one
narrow projection).  ``exact_holdout`` holds out exactly ``ceil(f·n)`` rows: a
histogram of coarse hash buckets (bounded by the bucket count, never by the
data) finds the boundary bucket, whole buckets above it are test, and only the
rows of that one bucket are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.split import HASH_RANGE, cumulative_bounds, split_hash
from revlens.session import fresh_dir

SPLIT_SEED = 2000
HASHED_WEIGHTS = (0.98, 0.01, 0.01)
HASHED_PARTS = ("train", "validation", "test")
HOLDOUT_FRACTION = 0.2
# Coarse buckets for the exact holdout histogram: 2^16 rows on the driver at most.
HOLDOUT_BUCKET_BITS = 16


def part_of(key: Column, seed: int, weights: Sequence[float], names: Sequence[str]) -> Column:
    """The part name of a key: its seeded hash falls in that part's weight range."""
    if len(weights) != len(names):
        raise ValueError("one part name per weight is needed")
    h = split_hash(key, seed)
    bounds = cumulative_bounds(list(weights))
    expr = None
    for bound, name in zip(bounds, names):
        expr = (F.when(h < F.lit(bound), F.lit(name)) if expr is None
                else expr.when(h < F.lit(bound), F.lit(name)))
    return expr.otherwise(F.lit(names[-1]))


def seeded_split(
    df: DataFrame,
    key: str,
    seed: int = SPLIT_SEED,
    weights: Sequence[float] = HASHED_WEIGHTS,
    names: Sequence[str] = HASHED_PARTS,
    part_col: str = "part",
) -> DataFrame:
    """Add the part of each row, a fixed function of seed and key."""
    return df.withColumn(part_col, part_of(F.col(key), seed, weights, names))


def exact_holdout(
    df: DataFrame,
    key: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SPLIT_SEED,
    part_col: str = "part",
    bucket_bits: int = HOLDOUT_BUCKET_BITS,
) -> DataFrame:
    """Mark exactly ``ceil(fraction·n)`` rows 'test' and the rest 'train'.

    Rows are ordered by (seeded hash, key); the last ``ceil(fraction·n)`` in
    that order are test.  The key must be unique.  Work: one aggregation to a
    histogram of at most ``2^bucket_bits`` buckets, a search for the first test
    row in a single boundary bucket, and one projection that compares every row
    with it.  The first two read nothing but the key.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    shift = 32 - bucket_bits
    hashed = df.withColumn("_h", split_hash(F.col(key), seed)).withColumn(
        "_b", F.shiftright(F.col("_h"), shift)
    )
    hist = hashed.groupBy("_b").count().collect()
    n = sum(r["count"] for r in hist)
    n_test = math.ceil(fraction * n - 1e-9) if n else 0
    if n_test == 0:
        return df.withColumn(part_col, F.lit("train"))
    # Walk buckets from the top of the hash range to the one where the quota ends.
    remaining = n_test
    for r in sorted(hist, key=lambda r: r["_b"], reverse=True):
        boundary = r["_b"]
        if r["count"] >= remaining:
            break
        remaining -= r["count"]
    inside = hashed.filter(F.col("_b") == boundary).select("_h", F.col(key).alias("_k"))
    last = inside.orderBy(F.desc("_h"), F.desc("_k")).limit(remaining)
    first_test = last.agg(F.min(F.struct("_h", "_k")).alias("cut")).first()["cut"]
    h = F.col("_h")
    is_test = (h > first_test["_h"]) | ((h == first_test["_h"]) & (F.col(key) >= F.lit(first_test["_k"])))
    part = F.when(is_test, F.lit("test")).otherwise(F.lit("train"))
    return hashed.withColumn(part_col, part).drop("_h", "_b")


def numbered_rows(df: DataFrame, key: str, out: str) -> DataFrame:
    """Number the rows from 0 in the order of a unique key, without ordering them in one task.

    Rows are stored in ranges of the key, so that a range keeps its rows however
    often it is read; each is numbered on its own, from the count of rows in
    the ranges before it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "numbered")
    df.repartitionByRange(key).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    # One row per range.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy("_range").orderBy(key)) - 1
    return rows.join(F.broadcast(starts), "_range").select(*df.columns, (F.col("_start") + place).alias(out))


__all__ = [
    "HASH_RANGE",
    "HASHED_PARTS",
    "HASHED_WEIGHTS",
    "SPLIT_SEED",
    "exact_holdout",
    "numbered_rows",
    "part_of",
    "seeded_split",
]
