"""Circulant MinHash groups against a comparison of all pairs."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from revlens.llm import circulant_minhash, near_duplicates
from revlens.llm.near_duplicates import shingle_set


def plain_groups(rows, width, percent):
    """{row: (set size, smallest linked id)} by comparing all pairs; rows of one id are linked."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    above = list(range(len(rows)))

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for a, b in itertools.combinations(range(len(rows)), 2):
        near = sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        if None not in (rows[a][0], rows[b][0]) and sets[a] and sets[b] and (near or rows[a][0] == rows[b][0]):
            above[max(top(a), top(b))] = min(top(a), top(b))
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[top(i)] = min(doc, least.get(top(i), doc))
    return sorted((doc or -1, len(sets[i]), -1 if doc is None else least[top(i)]) for i, (doc, _) in enumerate(rows))


def found_groups(spark, rows, width, percent):
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id bigint, text string, n int, component string")
    found = circulant_minhash.near_duplicate_groups(docs, width, percent).collect()
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)
    return sorted((r.doc_id or -1, r.n_shingles, -1 if r.component_id is None else r.component_id) for r in found)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three"]
    for length in (20, 60, 200):
        base = [f"w{length}-{i}" for i in range(length)]
        for _ in range(60):
            words = list(base)
            for _ in range(rng.randint(0, length // 10)):
                words[rng.randrange(length)] = f"x{rng.random()}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = [(i + 5, text) for i, text in enumerate(texts)]
    # Repeated ids with equal and with other texts, and rows without an id.
    rows += [rows[9], (rows[10][0], "a text of its own"), (900, "a text of its own"), (None, texts[3]), (None, None)]
    assert found_groups(spark, rows, 2, 80) == plain_groups(rows, 2, 80)


def test_a_crowd_that_only_its_base_links_is_one_group(spark):
    base = [f"w{i}" for i in range(40)]
    rows = [(1000, " ".join(base))]
    for i in range(700):
        # Each copy differs from the base in three words; two copies are too different to be linked.
        words = list(base)
        for k in range(3):
            words[(i + 13 * k) % 38 + 1] = f"x{i}-{k}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = circulant_minhash.near_duplicate_groups(docs, 1, 80).groupBy("component_id").count().collect()
    assert [(r[0], r[1]) for r in found] == [(0, 701)]


def test_signatures_agree_as_often_as_sets_overlap():
    permutation = circulant_minhash.second_permutation()
    words = [f"w{i}" for i in range(3000)]
    for shared in (500, 1500, 2500):
        one, two = " ".join(words[: shared + 250]), " ".join([*words[:shared], *(f"y{i}" for i in range(250))])
        a, b = circulant_minhash.signatures([shingle_set(one, 1), shingle_set(two, 1)], permutation).T
        assert abs(np.mean(a == b) - shared / (shared + 500)) < 0.12


def test_a_very_long_text_and_an_empty_table(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = [(1, long), (2, long + " end"), (3, "short text")]
    assert found_groups(spark, rows, 5, 80) == [(1, 299_996, 1), (2, 299_997, 1), (3, 1, 3)]
    none = spark.range(0).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    assert circulant_minhash.near_duplicate_groups(none).count() == 0


def test_texts_that_only_quote_a_passage_are_not_routed_together(spark):
    rng = random.Random(8)
    passage = " ".join(f"quoted{i}" for i in range(30))
    texts = [" ".join([*(f"w{rng.random()}" for _ in range(170)), passage]) for _ in range(40)]
    copy = texts[0].replace("quoted0 ", "other ")
    docs = spark.createDataFrame(list(enumerate([*texts, copy])), "doc_id bigint, text string")
    # Without a list of common shingles, only the number of those in common tells the texts apart.
    sets = near_duplicates.describe_sets(docs, np.empty(0, np.uint64), 4, 85)
    groups = near_duplicates.partition_groups(sets).persist()
    own = {r["group"]: r["doc_id"] for r in groups.select("group", "doc_id").collect()}
    met = {frozenset((own[r["one"]], own[r["two"]])) for r in near_duplicates.routed_groups(groups).collect()}
    groups.unpersist()
    assert met <= {frozenset((0, len(texts)))}


def test_groups_that_share_too_little_with_all_others_are_left_out_of_pairs(spark):
    # Ten groups need four common leading shingles each; only the first two have so many.
    leading = {g: [1, 100 + g, *([2, 3, 4] if g < 2 else [])] for g in range(10)}
    rows = [(g, codes, 1, 4, 4) for g, codes in leading.items()]
    groups = spark.createDataFrame(rows, "group bigint, leading array<bigint>, step int, shared int, fewest int")
    met = near_duplicates.shared_rows(groups)
    assert {r["group"] for r in met.collect()} == {0, 1}
    assert [tuple(r) for r in near_duplicates.routed_groups(groups).collect()] == [(0, 1)]
