"""Top-k ranking per group and the vocabulary cut, against sorting in Python."""

import random

from pyspark.sql import functions as F

from revlens.operators.features import top_k_per_group, top_k_vocabulary


def test_top_k_per_group_with_hot_group(spark):
    rng = random.Random(5)
    # One group holds about a third of all rows; counts repeat so ties occur.
    data = [("hot" if i % 3 == 0 else f"g{i % 5}", f"t{i}", rng.randint(0, 30)) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, term string, n int")
    got = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("term")], 10).collect()
    by = {}
    for r in got:
        by.setdefault(r["g"], []).append((r["rank"], r["term"]))
    for g in {d[0] for d in data}:
        want = sorted((d for d in data if d[0] == g), key=lambda d: (-d[2], d[1]))[:10]
        assert [t for _, t in sorted(by[g])] == [d[1] for d in want]


def test_top_k_vocabulary_ties_by_term(spark):
    rows = [("d1", "b", 2), ("d2", "a", 2), ("d1", "c", 1), ("d3", "b", 1), ("d3", "z", 3)]
    df = spark.createDataFrame(rows, "key string, term string, count bigint")
    got = top_k_vocabulary(df, 3).orderBy("term_index").collect()
    assert [(r["term"], r["term_index"], r["total_count"], r["doc_freq"]) for r in got] == [
        ("a", 0, 2, 1),
        ("b", 1, 3, 2),
        ("z", 2, 3, 1),
    ]
