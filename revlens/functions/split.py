"""Seeded, order-independent hash of a row key, used to split rows reproducibly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 1 << 32


def split_hash(key: Column, seed: int) -> Column:
    """A 32-bit hash of ``seed`` and the key, uniform over [0, 2^32).

    It is the first 8 hex digits of ``md5('<seed>:<key>')``: a fixed function
    of seed and key, so reruns, repartitioning or adding rows never move a
    row to another part.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("bigint")


def cumulative_bounds(weights: list[float]) -> list[int]:
    """Upper hash bounds of each part for normalised ``weights``."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("split weights must be non-negative with a positive sum")
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(min(HASH_RANGE, int(acc * HASH_RANGE)))
    bounds[-1] = HASH_RANGE
    return bounds
