"""Threshold counts, row numbers, months and fold scores against plain Python."""

import math

import pytest
from pyspark.sql import functions as F

from revlens.functions.dates import month_of
from revlens.operators import splits
from revlens.sources.tables import REVIEW_DOCS


def test_month_needs_a_real_date(spark):
    dates = {
        "8/3/2021": "2021-08", "08/03/2021": "2021-08", "2/29/2020": "2020-02", "2/29/2021": None, "13/1/2021": None,
        "8/3/21": None, " 8/3/2021": None, "8/3/2021\n": None, "2021-08-03": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(d,) for d in dates], "d string").select("d", month_of(F.col("d")).alias("m"))
    assert {r.d: r.m for r in rows.collect()} == dates


@pytest.mark.parametrize("n", [0, 1, 500])
def test_rows_are_numbered_in_key_order(spark, n):
    keys = [f"{i * 7919 % 10007:05d}é" for i in range(n)]
    frame = spark.createDataFrame([(k,) for k in keys], "k string").repartition(4)
    got = {r.k: r.number for r in splits.numbered_rows(frame, "k", "number").collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


@pytest.mark.parametrize("fraction", [0.0, 0.2, 0.5, 1.0])
def test_holdout_is_the_top_of_the_hash_order(spark, fraction):
    frame = spark.range(237).select(F.col("id").cast("string").alias("k"))
    # Few buckets, so that the cut falls inside one.
    rows = splits.exact_holdout(frame, "k", fraction, bucket_bits=3)
    rows = rows.select("k", "part", splits.split_hash(F.col("k"), splits.SPLIT_SEED).alias("h")).collect()
    ordered = sorted(rows, key=lambda r: (r.h, r.k), reverse=True)
    size = math.ceil(fraction * 237)
    assert [r.part for r in ordered] == ["test"] * size + ["train"] * (237 - size)


def _documents(spark, folder, rows):
    spark.createDataFrame(rows, REVIEW_DOCS).write.parquet(f"{folder}/review_docs.parquet")
    return str(folder)
