"""Seeded splits: fixed parts per key whatever the partitioning; exact holdout sizes."""

import math

from pyspark.sql import functions as F

from revlens.operators.splits import exact_holdout, seeded_split


def test_seeded_split_is_independent_of_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "key")
    a = {r["key"]: r["part"] for r in seeded_split(df.repartition(3), "key").collect()}
    b = {r["key"]: r["part"] for r in seeded_split(df.repartition(11), "key").collect()}
    assert a == b
    counts = {p: sum(1 for v in a.values() if v == p) for p in ("train", "validation", "test")}
    assert counts["train"] > 4700 and counts["validation"] > 10 and counts["test"] > 10


def test_exact_holdout_sizes(spark):
    for n in (0, 1, 7, 10, 999, 4000):
        df = spark.range(0, n).select(F.concat(F.lit("k"), F.col("id")).alias("key"))
        parts = exact_holdout(df, "key", 0.2).groupBy("part").count().collect()
        by = {r["part"]: r["count"] for r in parts}
        assert by.get("test", 0) == math.ceil(0.2 * n - 1e-9)
        assert by.get("train", 0) == n - by.get("test", 0)


def test_exact_holdout_is_deterministic(spark):
    df = spark.range(0, 3000).select(F.col("id").cast("string").alias("key"))
    a = sorted(r["key"] for r in exact_holdout(df.repartition(5), "key").filter("part = 'test'").collect())
    b = sorted(r["key"] for r in exact_holdout(df.repartition(2), "key").filter("part = 'test'").collect())
    assert a == b
