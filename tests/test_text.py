"""Text functions: sentinels, tokenisers and per-row term counts, against plain Python."""

import re
from collections import Counter

from pyspark.sql import functions as F

from revlens.functions.text import NULL_SENTINELS, null_sentinels, vocabulary_tokens, word_tokens
from revlens.operators.features import term_count_rows, whitespace_tokens

# Made-up review texts for the test, including awkward ones: empty, blank,
# newlines, repeated words, non-ASCII letters and a stop word.
TEXTS = [
    (1, "Great  location\nGREAT staff "),
    (2, ""),
    (3, "   "),
    (4, "Café crème, très bien! 42 x y_z"),
    (5, "english English ENGLISH words"),
    (6, None),
    (7, " a " + "word " * 300 + "end"),
]


def test_null_sentinels_exact_match_only(spark):
    rows = [(v,) for v in (*NULL_SENTINELS, " NA", "na", "fine", None)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(null_sentinels(F.col("v"))).collect()]
    assert got[: len(NULL_SENTINELS)] == [None] * len(NULL_SENTINELS)
    assert got[len(NULL_SENTINELS):] == [" NA", "na", "fine", None]


def test_word_tokens_match_python_regex(spark):
    df = spark.createDataFrame(TEXTS, "id long, text string")
    got = {r["id"]: r["t"] for r in df.select("id", word_tokens(F.col("text")).alias("t")).collect()}
    pattern = re.compile(r"[^\W]{2,}", re.UNICODE)
    for i, text in TEXTS:
        if text is None:
            assert got[i] is None
        else:
            assert got[i] == pattern.findall(text.lower())


def test_stop_word_only_removes_english(spark):
    df = spark.createDataFrame([(5, "english English ENGLISH words")], "id long, text string")
    got = df.select(vocabulary_tokens(F.col("text")).alias("t")).first()["t"]
    assert got == ["words"]


def test_whitespace_tokens_edges(spark):
    df = spark.createDataFrame([t for t in TEXTS if t[1] is not None], "id long, text string")
    got = {r["id"]: r["words"] for r in whitespace_tokens(df, "text").collect()}
    assert got[2] == [""]
    assert got[3] == []
    assert got[1] == ["great", "", "location", "great", "staff"]
    assert got[7][0] == "" and got[7][-1] == "end"


def test_term_counts_match_counter(spark):
    df = spark.createDataFrame(TEXTS, "id long, text string").withColumn(
        "tokens", F.coalesce(word_tokens(F.col("text")), F.array().cast("array<string>"))
    )
    got = Counter()
    for r in term_count_rows(df, ["id"], "tokens").collect():
        got[(r["id"], r["term"])] += r["count"]
    want = Counter()
    for i, text in TEXTS:
        for t in re.findall(r"[^\W]{2,}", (text or "").lower()):
            want[(i, t)] += 1
    assert got == want
