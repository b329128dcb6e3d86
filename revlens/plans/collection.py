"""Jobs over the stored review collection (``review_docs``): tokens, vocabulary and checks.

The vocabulary side reads every document, reads a missing text as the word
'nan', tokenises into lower-cased word runs and drops the configured stop
words.  The vocabulary is a distributed top-k over per-term totals (partial
aggregation, then per-task heaps), and per-document counts, IDF and unit
length are narrow Spark ML stages over a vocabulary of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import STOP_WORDS, missing_as_token, strip_and_fold, word_tokens
from revlens.operators.features import (
    VOCABULARY_SIZE,
    VocabularyVectorizer,
    count_vectorizer,
    idf_from_doc_freq,
    term_count_rows,
    top_k_vocabulary,
    vocabulary_list,
    vocabulary_term_rows,
    with_vocabulary_tokens,
)
from revlens.operators.splits import HOLDOUT_FRACTION, SPLIT_SEED, exact_holdout
from revlens.session import fresh_dir
from revlens.sources.tables import read_table, spread

KEY = "_id"

# Reference SQL (DuckDB) for the collection jobs whose results are fixed by the rows.
COLLECTION_SCAN_SQL = "SELECT _id, Review, Sentiment FROM review_docs"
MISSING_TEXT_TOKEN_SQL = "SELECT _id, Sentiment, coalesce(Review, 'nan') AS Review FROM review_docs"
_TOKENS_SQL = "regexp_extract_all(lower(coalesce(Review, 'nan')), '[\\p{L}\\p{N}_]{2,}')"
WORD_TOKENS_SQL = f"SELECT _id, Sentiment, {_TOKENS_SQL} AS tokens FROM review_docs"
STOP_WORD_REMOVAL_SQL = (
    f"SELECT _id, Sentiment, list_filter({_TOKENS_SQL}, lambda t: t <> 'english') AS tokens "
    "FROM review_docs"
)
_TERMS_SQL = f"""
SELECT _id, unnest(list_filter({_TOKENS_SQL}, lambda t: t <> 'english')) AS term FROM review_docs
"""
TOP_K_VOCABULARY_SQL = f"""
WITH c AS (
  SELECT term, count(*) AS total_count, count(DISTINCT _id) AS doc_freq
  FROM ({_TERMS_SQL}) GROUP BY term
), k AS (
  SELECT * FROM c ORDER BY total_count DESC, term LIMIT 2500
)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index,
       total_count, doc_freq
FROM k
"""
VOCABULARY_TERM_COUNTS_SQL = f"""
SELECT t._id, t.term, v.term_index, count(*) AS count
FROM ({_TERMS_SQL}) t JOIN ({TOP_K_VOCABULARY_SQL}) v USING (term)
GROUP BY t._id, t.term, v.term_index
"""
IDF_PLUS_ONE_SQL = f"""
SELECT term, doc_freq,
       ln((n + 1.0) / (doc_freq + 1.0)) + 1.0 AS idf
FROM ({TOP_K_VOCABULARY_SQL}), (SELECT count(*) AS n FROM review_docs)
"""
UNIT_LENGTH_ROWS_SQL = f"""
WITH c AS ({VOCABULARY_TERM_COUNTS_SQL})
SELECT _id, term, count / sqrt(sum(count * count) OVER (PARTITION BY _id)) AS weight FROM c
"""
LABEL_BALANCE_SQL = """
SELECT Sentiment, count(*) AS rows, count(*) FILTER (WHERE Review IS NULL) AS missing_text,
       count(DISTINCT Review) AS distinct_texts,
       count(*) / (SELECT count(*) FROM review_docs) AS share
FROM review_docs GROUP BY Sentiment
"""
# Texts compare after trimming Unicode white space at both ends and lower-casing.
_WHITE = (
    "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || "
    "chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || "
    "chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || "
    "chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)"
)
CROSS_LABEL_TEXTS_SQL = f"""
SELECT lower(trim(Review, {_WHITE})) AS text,
       count(*) FILTER (WHERE Sentiment = 1) AS positive_rows,
       count(*) FILTER (WHERE Sentiment = 0) AS negative_rows
FROM review_docs WHERE Review IS NOT NULL
GROUP BY 1
HAVING count(*) FILTER (WHERE Sentiment = 1) > 0 AND count(*) FILTER (WHERE Sentiment = 0) > 0
"""
EXACT_HOLDOUT_SQL = """
WITH h AS (
  SELECT _id, Sentiment,
         ('0x' || substr(md5('2000:' || _id), 1, 8))::BIGINT AS h,
         count(*) OVER () AS n
  FROM review_docs
), r AS (
  SELECT *, row_number() OVER (ORDER BY h DESC, _id DESC) AS r FROM h
)
SELECT _id, Sentiment, CASE WHEN r <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS part FROM r
"""


# ------------------------------------------------------------------ reading


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document (_id, Review, Sentiment), read with its declared schema."""
    return read_table(spark, data_dir, "review_docs")


def token_rows(spark: SparkSession, data_dir: str, stop_words=STOP_WORDS) -> DataFrame:
    """(_id, Sentiment, tokens): word tokens without stop words, 'nan' for a missing text."""
    docs = spread(documents(spark, data_dir))
    return with_vocabulary_tokens(docs, "Review", "tokens", stop_words).select(
        KEY, "Sentiment", "tokens"
    )


# ------------------------------------------------------------------- jobs


def collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document as a row, unchanged."""
    return documents(spark, data_dir).select(KEY, "Review", "Sentiment")


def missing_text_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """(_id, Sentiment, Review) with a missing text read as the word 'nan'."""
    docs = documents(spark, data_dir)
    return docs.select(KEY, "Sentiment", missing_as_token(F.col("Review")).alias("Review"))


def word_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(_id, Sentiment, tokens): lower-cased runs of two or more word characters."""
    docs = spread(documents(spark, data_dir))
    return docs.select(
        KEY, "Sentiment", word_tokens(missing_as_token(F.col("Review"))).alias("tokens")
    )


def stop_word_removal(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Word tokens with every configured stop word removed, order and repeats kept."""
    return token_rows(spark, data_dir, stop_words)


def vocabulary(spark: SparkSession, data_dir: str, k: int = VOCABULARY_SIZE) -> DataFrame:
    """(term, term_index, total_count, doc_freq) of the ``k`` most frequent terms."""
    rows = term_count_rows(token_rows(spark, data_dir), [KEY], "tokens")
    return top_k_vocabulary(rows, k)


def top_k_vocabulary_job(spark: SparkSession, data_dir: str, k: int = VOCABULARY_SIZE) -> DataFrame:
    """The vocabulary of the whole collection, ties broken by term, indexed alphabetically."""
    return vocabulary(spark, data_dir, k)


def _counted(spark: SparkSession, data_dir: str, k: int) -> tuple[DataFrame, list[str]]:
    terms = vocabulary_list(vocabulary(spark, data_dir, k))
    counts = count_vectorizer(terms, "tokens", "counts").transform(token_rows(spark, data_dir))
    return counts, terms


def vocabulary_term_counts(
    spark: SparkSession, data_dir: str, k: int = VOCABULARY_SIZE
) -> DataFrame:
    """(_id, term, term_index, count) for each vocabulary term a document holds."""
    counts, terms = _counted(spark, data_dir, k)
    rows = vocabulary_term_rows(counts, [KEY], terms, "counts", "count")
    return rows.select(KEY, "term", "term_index", F.col("count").cast("bigint"))


def idf_plus_one(spark: SparkSession, data_dir: str, k: int = VOCABULARY_SIZE) -> DataFrame:
    """(term, doc_freq, idf = ln((n+1)/(df+1)) + 1) per vocabulary term, n = all documents."""
    vocab = vocabulary(spark, data_dir, k)
    n = documents(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))
    return idf_from_doc_freq(vocab.select("term", "doc_freq"), n, 0, plus_one=True).select(
        "term", "doc_freq", "idf"
    )


def unit_length_rows(spark: SparkSession, data_dir: str, k: int = VOCABULARY_SIZE) -> DataFrame:
    """(_id, term, weight = count / norm) per vocabulary term a document holds."""
    counts, terms = _counted(spark, data_dir, k)
    unit = Normalizer(p=2.0, inputCol="counts", outputCol="unit").transform(counts)
    rows = vocabulary_term_rows(unit, [KEY], terms, "unit", "weight")
    return rows.filter(F.col("weight") != 0.0).select(KEY, "term", "weight")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Sentiment: rows, missing texts, distinct texts and share of all rows."""
    docs = documents(spark, data_dir)
    per = docs.groupBy("Sentiment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Review").isNull()).alias("missing_text"),
        F.count_distinct("Review").alias("distinct_texts"),
    )
    total = per.agg(F.sum("rows").alias("_all"))
    return per.crossJoin(total).select(
        "Sentiment",
        "rows",
        "missing_text",
        "distinct_texts",
        (F.col("rows") / F.col("_all")).alias("share"),
    )


def cross_label_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts (trimmed, lower-cased) stored under both labels, with row counts per label."""
    docs = documents(spark, data_dir).filter(F.col("Review").isNotNull())
    per = docs.groupBy(strip_and_fold(F.col("Review")).alias("text")).agg(
        F.count_if(F.col("Sentiment") == 1).alias("positive_rows"),
        F.count_if(F.col("Sentiment") == 0).alias("negative_rows"),
    )
    return per.filter((F.col("positive_rows") > 0) & (F.col("negative_rows") > 0))


def holdout_rows(
    spark: SparkSession, data_dir: str, fraction: float = HOLDOUT_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Every document with its part: exactly ``ceil(fraction·n)`` are 'test'."""
    return exact_holdout(documents(spark, data_dir), KEY, fraction, seed)


def exact_holdout_job(
    spark: SparkSession, data_dir: str, fraction: float = HOLDOUT_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """(_id, Sentiment, part) with exactly a fifth of the documents held out."""
    return holdout_rows(spark, data_dir, fraction, seed).select(KEY, "Sentiment", "part")


def tfidf_vectorize(spark: SparkSession, data_dir: str, k: int = VOCABULARY_SIZE) -> DataFrame:
    """(_id, part, term, weight) of unit-length TF-IDF-plus-one rows, fitted on train only."""
    parts = spread(holdout_rows(spark, data_dir))
    vec = VocabularyVectorizer("Review", k).fit(parts.filter(F.col("part") == "train"), KEY)
    out = vec.transform(parts)
    rows = vocabulary_term_rows(out, [KEY, "part"], vec.terms, "features", "weight")
    return rows.filter(F.col("weight") > 0.0).select(KEY, "part", "term", "weight")


# ---------------------------------------------------------------- heavy terms

# Support of a heavy term and the allowed count error, both as shares of all
# token occurrences.
HEAVY_SUPPORT = 0.001
HEAVY_ERROR = 0.0001


def _summarise(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """One partition's Misra-Gries summary: at most ``counters`` terms plus its token total.

    Counts are exact until the table holds twice ``counters`` terms; then
    every count drops by the (counters+1)-th largest, which removes at least
    ``counters + 1`` times that amount, so each count is under by at most
    ``tokens / (counters + 1)``.
    """
    table = pd.Series(dtype="int64")
    total = 0
    for batch in batches:
        flat = batch["tokens"].explode().dropna()
        total += int(flat.size)
        if flat.empty:
            continue
        table = table.add(flat.value_counts(), fill_value=0).astype("int64")
        if table.size > 2 * counters:
            cut = int(table.nlargest(counters + 1).iloc[-1])
            table = table[table > cut] - cut
    out = pd.DataFrame({"term": table.index.astype(object), "count": table.values.astype("int64")})
    marker = pd.DataFrame({"term": [None], "count": [total]})
    yield pd.concat([out, marker], ignore_index=True)


def approx_top_terms(
    spark: SparkSession,
    data_dir: str,
    support: float = HEAVY_SUPPORT,
    error: float = HEAVY_ERROR,
) -> DataFrame:
    """Terms whose share of all tokens reaches ``support``, with estimated counts.

    One pass over the tokens builds a Misra-Gries summary per partition
    (vectorised counting in pandas).  The summaries are stored, so that their
    token total and their terms come from the same pass, and summed by term.  Every
    estimate is under its true count by at most ``error · N``; a term is
    reported when its estimate reaches ``(support − error) · N``, so every
    term at the support is found and none below ``support − error`` is.
    """
    counters = math.ceil(1.0 / error)
    tokens = token_rows(spark, data_dir).select("tokens")
    summaries = tokens.mapInPandas(
        lambda it: _summarise(it, counters), "term string, count bigint"
    )
    path = fresh_dir(spark, "term-summaries")
    summaries.write.parquet(path)
    summaries = spark.read.parquet(path)
    # Summed per-partition summaries stay a valid under-estimate with error at
    # most N / (counters + 1); the token total rides along as the null term.
    merged = summaries.groupBy("term").agg(F.sum("count").alias("count"))
    total = merged.filter(F.col("term").isNull()).select(F.col("count").alias("_n"))
    terms = merged.filter(F.col("term").isNotNull())
    out = terms.crossJoin(F.broadcast(total)).filter(
        (F.col("count") > 0) & (F.col("count") >= (support - error) * F.col("_n"))
    )
    return out.select("term", F.col("count").alias("estimated_count"))
