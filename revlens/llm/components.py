"""Connected components of a large edge table, without gathering it anywhere."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.few_files import checkpoint_rows

#: Links of one task of a round; each is two numbers, so these take 16 MB.
TASK_LINKS = 1 << 20


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """(node, least): the smallest of each node and its neighbours."""
    return edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are hung on its smallest neighbour, then every node and its smaller
    neighbours are.  Each step keeps the components and shortens the paths, so
    few rounds are needed; every round is cut from the last by a checkpoint.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    links = checkpoint_rows(links.filter("node <> other").distinct())
    # Rounds hardly change the number of links, so they need no more tasks and files than these fill.
    tasks = max(1, math.ceil(links.count() / TASK_LINKS))
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        hung = (
            both.join(_smallest_neighbour(both), "node")
            .filter("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        least = _smallest_neighbour(hung)
        smaller = hung.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = (
            smaller.unionByName(least.select("node", F.col("least").alias("other")))
            .filter("node <> other")
            .distinct()
            .coalesce(tasks)
            .checkpoint()
        )
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
